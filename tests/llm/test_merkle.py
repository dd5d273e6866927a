"""The Merkle manifest against a step-by-step version. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from vigil.llm.jobs import manifest_digests
from vigil.llm.merkle import fold, prove_rows, row_digest

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of ``nodes``, and the siblings before and after on each level for every one of them."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, k in zip(proofs, at):
            low = k - k % 8
            proof.append(("".join(nodes[low:k]), "".join(nodes[k + 1:low + 8])))
        nodes = [sha("".join(nodes[k:k + 8])) for k in range(0, len(nodes), 8)]
        at = [k // 8 for k in at]
    return nodes[0], proofs


def expected(rows: list[tuple]) -> list[tuple]:
    by_lang = lambda row: (row[2] is not None, (row[2] or "").encode())
    groups = [sorted(group, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for _, group in groupby(sorted(rows, key=by_lang), by_lang)]
    trees = [tree([leaf(row) for row in group]) for group in groups]
    if not rows:
        return []
    root, above = tree([subroot for subroot, _ in trees])
    out = []
    for group, (subroot, proofs), rest in zip(groups, trees, above):
        for row, proof in zip(group, proofs):
            out.append((row[0], leaf(row), subroot, root, sha("".join(a + b for a, b in proof + rest))))
    return out


def made_up(count: int) -> list[tuple]:
    draw = random.Random(5)
    langs = ["en"] * 20 + ["fr", "zz", "Zé", None]
    rows = [(i, draw.choice("ab"), draw.choice(langs), i, f"Text {i} é\n") for i in range(count)]
    return rows and [*rows, (count, None, "lone", None, None), (count + 1, "", "", 0, ""), rows[3], (5, "a", "en", 1, "same id"), (None, "a", "en", 1, "no id")]


@pytest.mark.parametrize("count", [0, 9, 700])
def test_manifest_equals_the_tree_built_step_by_step(spark, count):
    rows = made_up(count)
    docs = spark.createDataFrame(rows, COLUMNS).withColumn("proof", F.lit("x")).repartition(5)
    # One text in seven arrives damaged.
    received = F.when(F.col("doc_id") % 7 == 0, F.upper("text")).otherwise(F.col("text"))
    found = manifest_digests(docs.withColumn("received", received)).collect()
    assert sorted(map(str, (tuple(r)[:5] for r in found))) == sorted(map(str, expected(rows)))
    damaged = {leaf(r) for r in rows if r[0] is not None and r[0] % 7 == 0 and r[4] and r[4].upper() != r[4]}
    assert {r.leaf for r in found if not r.verified} == damaged
    assert all(r.verified == (r.folded_root == r.root) for r in found)


def test_one_row_and_no_rows(spark):
    one = spark.createDataFrame([(1, "x", "en", 1, "Only")], COLUMNS).withColumn("leaf", row_digest([F.col("text")]))
    row = prove_rows(one, "leaf", "lang", ["doc_id"]).withColumn("folded", fold(F.col("leaf"), F.col("proof"))).first()
    assert row.leaf == row.subroot == row.root == row.folded and row.proof == []
    assert prove_rows(one.limit(0), "leaf", "lang", ["doc_id"]).collect() == []
