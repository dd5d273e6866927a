"""The search for greatest inner products against all pairs. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigil.llm import inner_products
from vigil.llm.inner_products import greatest_products

SCHEMA = "vec_id long, embedding array<double>, score string"


def expected(rows: list[tuple], asked, count: int) -> list[tuple]:
    usable = {(i, tuple(math.floor(64 * x) for x in v)) for i, v, _ in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for query, own in usable:
        if asked(query):
            scores = {(-sum(a * b for a, b in zip(own, v)), i) for i, v in usable if i != query}
            out += [(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:count], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    draw = np.random.default_rng(7)
    rows = (draw.normal(size=(700, 12)) * np.linspace(2, 0.2, 12) * draw.uniform(0.1, 3, (700, 1))).tolist()
    rows[100:300] = [rows[100]] * 200
    odd = [None, [], [0.0] * 12, [None] * 12, [math.nan] * 12, [math.inf] + [0.0] * 11, rows[5][:3]]
    return [(i, v, "x") for i, v in enumerate([*rows, *odd])] + [(20, rows[20], "x"), (None, rows[1], "x")]


def test_equals_all_pairs(spark, vectors, monkeypatch):
    for name, size in (("BLOCK", 50), ("QUERY_BLOCK", 7), ("BLOCKS_PER_TASK", 2)):
        monkeypatch.setattr(inner_products, name, size)
    found = greatest_products(spark.createDataFrame(vectors, SCHEMA).repartition(6), "vec_id % 5 = 0", count=20).collect()
    assert sorted(map(tuple, found)) == expected(vectors, lambda i: i % 5 == 0, 20)


def test_few_rows_and_none(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0], ""), (1, [-1.0, 0.5], ""), (20, [1e200, 0.0], "")], SCHEMA)
    rows = {(r.query_id, r.vec_id): r.score for r in greatest_products(few, "vec_id % 20 = 0").collect()}
    assert rows == {(0, 20): 2**63 - 1, (0, 1): 0, (20, 0): 2**63 - 1, (20, 1): -2**63}
    assert greatest_products(few.where(F.lit(False)), "vec_id % 20 = 0").collect() == []
