"""Ready-to-run jobs over a folder of corpus tables, one result table each.

Every job takes a Spark session and the folder that holds ``documents.parquet``,
``labels.parquet``, ``embeddings.parquet``, ``pages.parquet`` and ``conversations.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.bpe import decode_ids, encode_texts
from vigil.llm.chat import expand_conversations, read_turns, trained_text
from vigil.llm.inner_products import greatest_products
from vigil.llm.merkle import fold, prove_rows, row_digest, siblings
from vigil.llm.mixing import plan_mix
from vigil.llm.near_duplicates import near_duplicates
from vigil.llm.neighbours import nearest_neighbours
from vigil.llm.passages import repeated_passages
from vigil.llm.quality_classifier import fit_quality_model, quality_features, score_quality
from vigil.llm.quality_rules import judge_quality
from vigil.llm.secrets import STRONG, find_secrets, span_text
from vigil.llm.text import stored
from vigil.llm.url_filter import judge_urls

#: Every fifth document, by checksum of its id, is held out when the classifier learns.
FOLDS = 5
#: A document counts as good from this score on.
GOOD_SCORE = 0.3
URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]
TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, by a classifier fitted on labels outside the held-out fold."""
    features = stored(quality_features(_table(spark, tables_dir, "documents")), "features")
    fold = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    labels = _table(spark, tables_dir, "labels").where(fold != 0).select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    model = fit_quality_model(features.join(labels, "id"))
    return score_quality(features, model).withColumnRenamed("id", "doc_id").select(
        "doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secret spans of every document, with a digest of those that are secrets by themselves."""
    found = find_secrets(_table(spark, tables_dir, "documents"))
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind, *_ in STRONG),
        F.sha2(span_text(of(*(kind for kind, *_ in STRONG))), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, and its source's target."""
    return plan_mix(_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=4, percent=80)


def apply_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return judge_quality(_table(spark, tables_dir, "documents")).drop("n_lines")


def tokenize_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document, and digests of its token ids and of the text they decode to.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    decoded = decode_ids(encode_texts(_table(spark, tables_dir, "documents"), path), path)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """What the chat examples of each conversation hold, read back from the formatted texts."""
    # Of each example only the reply is gathered, and the text of the last one, which holds all turns.
    examples = expand_conversations(turns).select(
        "conv_id", F.length("text").alias("size"), F.when(F.col("is_whole"), F.col("text")).alias("text"),
        F.struct("n_turns", trained_text(F.col("text"), F.col("loss_start"), F.col("loss_end")).alias("trained")).alias("example"))
    joined = examples.groupBy("conv_id").agg(F.sort_array(F.collect_list("example")).alias("examples"),
                                             F.element_at(F.collect_list("text"), 1).alias("text"), F.sum("size").alias("formatted_chars"))
    turns_back = read_turns(F.col("text"))
    trained = F.array_join(F.transform("examples", lambda e: e["trained"]), "")
    return joined.select(
        "conv_id", F.size(turns_back).cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform(turns_back, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"), "formatted_chars")


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path and verdict of every page's url, with the rule that decided it."""
    return judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return nearest_neighbours(_table(spark, tables_dir, "embeddings"), "vec_id % 100 = 0")


def find_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of fifty words or more that documents share."""
    return repeated_passages(_table(spark, tables_dir, "documents"))


def manifest_digests(docs: DataFrame) -> DataFrame:
    """Hash, proof and roots of every document, and whether the text that arrived still leads to the root.

    ``docs`` has the columns of documents and ``received``, each text as it was read back from a copy.
    """
    digest = lambda text: row_digest([F.col(c) for c in ("doc_id", "source", "lang", "n_chars", text)])
    rows = docs.select("doc_id", "lang", digest("text").alias("leaf"), digest("received").alias("arrived"))
    return prove_rows(rows, "leaf", "lang", ["doc_id"]).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("proof")), 256).alias("proof_sha256"),
        fold(F.col("arrived"), F.col("proof")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def rank_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty greatest inner products of every twentieth embedding."""
    return greatest_products(_table(spark, tables_dir, "embeddings"), "vec_id % 20 = 0")
