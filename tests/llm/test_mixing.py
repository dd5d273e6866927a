"""The source mix: targets against a step-by-step sharing, and words taken against the targets."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from vigil.llm.mixing import plan_mix


def shared_targets(sizes: dict) -> dict:
    """Share 150% of all words by weight; what is above twice a source's words goes to the others."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {name: (5, 2, 1)[k % 3] for k, name in enumerate(names)}
    targets, left, open_names = {}, 1.5 * sum(sizes.values()), set(names)
    while open_names:
        level = left / sum(weights[n] for n in open_names)
        full = {n for n in open_names if level * weights[n] > 2 * sizes[n]}
        if not full:
            return targets | {n: level * weights[n] for n in open_names}
        targets |= {n: 2.0 * sizes[n] for n in full}
        left -= sum(2 * sizes[n] for n in full)
        open_names -= full
    return targets


@pytest.mark.parametrize("seed", range(3))
def test_sources_come_near_their_targets(spark, seed):
    draw = random.Random(seed)
    counts = {"a": 12, "b": 2000, "B": 40, "é": 300, "": 7, None: 25, "blank": 3}
    rows = [(name, 0 if name == "blank" else int(draw.paretovariate(1.2) * 5)) for name, count in counts.items() for _ in range(count)]
    docs = [(k, "\t w" * size + " " if size else draw.choice([None, "", " \n"]), name) for k, (name, size) in enumerate(rows)]
    planned = plan_mix(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r["size"] for r in planned} == {k: size for k, (_, size) in enumerate(rows)}
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for name, size in rows:
        sizes[name] += size
        longest[name] = max(longest[name], size)
    targets = shared_targets(sizes)
    for r in planned:
        name = rows[r.doc_id][0]
        assert (r.source_size, r.target) == (sizes[name], pytest.approx(targets[name]))
        assert 0 <= r.copies <= 2
        taken[name] += r.copies * r["size"]
    for name in counts:
        # Draws that share a hash range go together, two or three documents at most here.
        assert abs(taken[name] - targets[name]) <= 0.5 * longest[name] + 0.002 * sizes[name] + 1
