"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each ``.sql`` file in this folder is named after the job it describes and runs over
views named like the tables.  Placeholders pull in shared steps:
``{points_input}`` (the whole-span detection input ``pts``), ``{detection_steps}``
(baselines, scores, rules and anomaly columns over ``pts``/``stats_input``),
``{detection_input}`` (both), ``{replay_input}`` (tick grid and per-tick anomalies
``found``) and ``{cursor_steps}`` (the watch cursor over ``found``).  A replay
file names its tick interval and lookback on a ``-- params:`` line.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).resolve().parent
_PARTS = ("points_input", "detection_steps", "replay_input", "cursor_steps")


def _part(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text().strip()


def reference_sql(name: str) -> str:
    """Reference SQL of a job with its shared steps filled in."""
    text = (_HERE / f"{name}.sql").read_text()
    text = text.replace("{detection_input}", "{points_input},\nstats_input AS (SELECT * FROM pts),\n{detection_steps}")
    for part in _PARTS:
        text = text.replace("{" + part + "}", _part(part))
    params = re.search(r"^-- params: (.*)$", text, re.MULTILINE)
    if params:
        for key, value in re.findall(r"(\w+)=(\d+)", params.group(1)):
            text = text.replace("{" + key + "}", value)
    return text


def reference_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in _PARTS)
