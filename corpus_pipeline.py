"""A corpus pipeline: quality rules, near-duplicates, secrets, source mix, tokens.

``STAGES`` lists the stages in order.  Each takes a session, the documents its predecessor kept
and the folder of tables, and returns documents with the same columns; the last one returns
token ids.  ``run`` writes what each stage returns to the shared checkpoint folder and
reads it back, so that a lost executor never costs more than the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.bpe import encode_texts
from vigil.llm.mixing import mix_sources
from vigil.llm.near_duplicates import near_duplicates
from vigil.llm.quality_rules import judge_quality
from vigil.llm.secrets import mask_secrets
from vigil.llm.text import stored
from vigil.operators.sizing import fits_broadcast

TOKENIZER = "byte_bpe_50k.json"


def _without(docs: DataFrame, keys: Column, dropped: DataFrame) -> DataFrame:
    """``docs`` less the rows whose ``keys`` are in ``dropped``, a written table of one column ``gone``."""
    dropped = stored(dropped, "dropped")
    return docs.join(F.broadcast(dropped) if fits_broadcast(dropped) else dropped, keys == dropped["gone"], "left_anti")


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep; rows are judged by id and text, so null ids are no exception."""
    row = F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.md5(F.coalesce("text", F.lit(""))), "lang", "source")
    verdicts = judge_quality(docs.select(row.alias("row"), "text", "lang", "source"), id_col="row")
    return _without(docs, row, verdicts.where("NOT kept").select(F.col("row").alias("gone")).distinct())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles.

    Rows that repeat both id and text count once; those that share only an id are judged apart.
    """
    repeated = stored(docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    unique = repeated.isEmpty()
    row = F.col("doc_id") if unique else F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("digest")))
    groups = near_duplicates(docs.select(row.alias("row"), "text"), id_col="row", shingle_words=5, percent=80)
    left = _without(docs, row, groups.where("NOT kept").select(F.col("row").alias("gone")).distinct())
    if unique:
        return left
    return left.join(repeated, "doc_id", "left_anti").union(
        left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))


def mask_secret_spans(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with every secret in a text replaced by a mark and its length brought up to date."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources meet their target weights."""
    return mix_sources(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id`` and token ids of every document; the folder defaults to ``TOKENIZER_DIR``."""
    return encode_texts(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", mask_secret_spans),
    ("source mix", mix_to_targets),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
