"""The stages of the corpus pipeline and operators on extreme inputs. All texts and credentials are made up."""

from __future__ import annotations

import random
import time

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from vigil.llm.jobs import chat_digests
from vigil.llm.secrets import find_secrets, mask_secrets

#: Names that stages use for columns of their own.
CLASHING = ["gone", "row", "kept", "component_id", "spans", "key", "size", "source_size", "target", "copies", "copy", "id", "digest", "count", "n_words"]


def prose(seed: int, count: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 8))) for _ in range(count))


@pytest.fixture(scope="module")
def documents(spark):
    texts = [prose(k % 30, 80) for k in range(40)] + [None, "", prose(99, 80) + " password=hunter2hunter2"]
    rows = [(k, t, "en", "ab"[k % 2], len(t or "")) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return docs.withColumns({name: F.lit(f"own {name}") for name in CLASHING})


@pytest.mark.parametrize("name,stage", STAGES[:-1], ids=[name for name, _ in STAGES[:-1]])
def test_stages_keep_columns_named_like_their_own(spark, documents, name, stage):
    left = stage(spark, documents, "")
    assert left.columns == documents.columns
    rows = left.collect()
    assert rows and all(r[c] == f"own {c}" for r in rows for c in CLASHING)
    assert stage(spark, documents.limit(0), "").collect() == []
    texts = [r.text for r in rows]
    if name == "quality rules":
        assert None not in texts and "" not in texts and len(texts) >= 38
    if name == "near-duplicates":
        assert sorted(r.doc_id for r in rows) == [*range(30), 40, 41, 42]
    if name == "secrets":
        assert len(texts) == documents.count() and texts[-1].endswith(" [secret]") and None in texts


def test_last_stage_encodes_every_row(spark, documents):
    tokens = STAGES[-1][1](spark, documents, "")
    assert tokens.count() == documents.count()


def test_a_part_of_a_link_does_not_vouch_for_it(spark):
    path, commit = "Ab1" * 13 + "x", "0123456789abcdef" * 2 + "01234567"
    texts = [f"see https://files.example.org/d/{path} there", f"see https://code.example.org/c/{commit} there",
             f"see https://files.example.org/d/{path} with password=hunter2hunter2", f"password=hunter2hunter2 for https://db.example.org/{commit}"]
    found = {r.doc_id: [s.kind for s in r.spans] for r in find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found[0] == [] and found[1] == ["hex"]
    assert {"endpoint", "assign"} <= set(found[2]) and {"endpoint", "assign", "hex"} == set(found[3])


def test_time_grows_with_the_secrets_of_a_text(spark):
    taken = {}
    for count in (500, 2_000, 16_000):
        text = " ".join(f"token={k:08d}é" for k in range(count))
        docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
        begun = time.perf_counter()
        assert mask_secrets(docs).first().text == " ".join(["[secret]é"] * count)
        taken[count] = time.perf_counter() - begun
    assert taken[16_000] < 8 * taken[2_000] + 5


def test_a_conversation_of_thousands_of_turns_is_formatted(spark):
    text = F.concat(F.repeat(F.lit("a word "), 85), F.col("id").cast("string"))
    turns = spark.range(3000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), text.alias("text"))
    row = chat_digests(turns).first()
    replies = "".join("a word " * 85 + str(k) for k in range(1, 3000, 2))
    assert row.n_turns == 3000 and row.loss_chars == len(replies)
