"""Detection rules as data, compiled to Spark column expressions.

Each rule is a condition over a scored point (``metric``, raw ``value``, series
``mean``, guarded deviation ``s``, ``z`` and ``time``) with a severity and a reason
text.  The z-score rules use the unrounded z; the fixed limits and the night rules
compare the value rounded to two decimals.  A point may fire several rules: its
severity is the highest fired, its reason the fired texts joined by '; ' in rule
order.  The same compiled expressions serve batch, replay and streaming plans.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.catalog import SEVERITIES, SEVERITY_RANK
from vigil.functions.numeric import fmt2, ge_rounded, gt_rounded
from vigil.functions.timefmt import is_night, utc_hour


@dataclass(frozen=True)
class Rule:
    """One detection rule: a name, a severity and column builders for condition and reason."""

    name: str
    severity: str
    condition: Callable[[], Column]
    reason: Callable[[], Column]


def _text(value: str) -> Callable[[], Column]:
    return lambda: F.lit(value)


def _limit(metric_cond: Callable[[], Column], limit: float) -> Callable[[], Column]:
    return lambda: metric_cond() & ge_rounded(F.col("value"), limit)


def _is(name: str) -> Callable[[], Column]:
    return lambda: F.col("metric") == F.lit(name)


def _night_above(names: Sequence[str]) -> Callable[[], Column]:
    def cond() -> Column:
        bound = F.col("mean") + F.lit(2.0) * F.col("s")
        return (
            is_night(utc_hour(F.col("time")))
            & F.col("metric").isin(list(names))
            & F.col("s").isNotNull()
            & gt_rounded(F.col("value"), bound)
        )
    return cond


def _z() -> Column:
    return F.col("z")


# The default rule set, in output order.  At most one of the three z rules fires.
DEFAULT_RULES: tuple[Rule, ...] = (
    Rule("rule_z_critical", "critical", lambda: _z() >= 4,
         lambda: F.concat(F.lit("z>=4 spike vs mean "), fmt2(F.col("mean")))),
    Rule("rule_z_major", "major", lambda: (_z() >= 3) & (_z() < 4), _text("z>=3 spike")),
    Rule("rule_z_drop", "major", lambda: _z() <= -3, _text("z<=-3 drop")),
    Rule("rule_cpu_limit", "critical", _limit(_is("cpu_utilization"), 90), _text("CPU >=90%")),
    Rule("rule_loss_limit", "critical", _limit(_is("packet_loss"), 2), _text("loss >=2%")),
    Rule("rule_latency_limit", "major", _limit(_is("latency_ms"), 150), _text("latency >=150ms")),
    Rule("rule_bandwidth_limit", "major",
         _limit(lambda: F.col("metric").startswith("if_octets_"), 50_000_000), _text("bandwidth very high")),
    Rule("rule_connections_limit", "major", _limit(_is("connections_active"), 5000), _text("connections surge")),
    Rule("rule_night_traffic", "minor", _night_above(("if_octets_in", "if_octets_out")),
         _text("night traffic spike")),
    Rule("rule_night_cpu", "minor", _night_above(("cpu_utilization",)), _text("night CPU spike")),
)

RULES_BY_NAME = {rule.name: rule for rule in DEFAULT_RULES}


def severity_name(rank: Column) -> Column:
    """Severity name of an integer rank (1 minor, 2 major, 3 critical)."""
    expr = None
    for name in SEVERITIES:
        cond = rank == F.lit(SEVERITY_RANK[name])
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def _flag(i: int) -> str:
    return f"_fired_{i}"


def fire_rules(scored: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Add ``rules`` (fired names), ``severity`` and ``reason``; null severity when nothing fired.

    Each condition is evaluated once into a flag column, then the flags are combined.
    """
    flagged = scored.select("*", *[F.coalesce(r.condition(), F.lit(False)).alias(_flag(i))
                                   for i, r in enumerate(rules)])
    fired = [F.col(_flag(i)) for i in range(len(rules))]
    ranks = [F.when(f, F.lit(SEVERITY_RANK[r.severity])) for f, r in zip(fired, rules)]
    rank = F.greatest(*ranks) if len(ranks) > 1 else ranks[0]
    names = F.array_compact(F.array(*[F.when(f, F.lit(r.name)) for f, r in zip(fired, rules)]))
    reason = F.concat_ws("; ", *[F.when(f, r.reason()) for f, r in zip(fired, rules)])
    ranked = flagged.withColumn("severity_rank", rank)
    return (
        ranked.withColumn("rules", names)
        .withColumn("severity", severity_name(F.col("severity_rank")))
        .withColumn("reason", F.when(F.col("severity_rank").isNotNull(), reason))
        .drop(*[_flag(i) for i in range(len(rules))])
    )


def anomalous(judged: DataFrame) -> DataFrame:
    """Points that fired at least one rule and carry a timestamp."""
    return judged.where(F.col("severity_rank").isNotNull() & F.col("time").isNotNull())
