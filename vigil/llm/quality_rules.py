"""Quality rules whose cutoffs follow the corpus: quantile sketches per language and source.

Every document gets a few text statistics.  Fixed rules reject texts that are too short or
mostly repetition.  The other cutoffs are not fixed: a mergeable KLL sketch of every ratio is
built per language and source, and a document is rejected when a ratio lies far above the
upper quartile of its own group.  Sketches of groups too small to judge are merged into
their language's, and those of small languages into the corpus's.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.text import map_arrow, per_slice, stored, text_bytes, window_hashes, word_hashes
from vigil.operators.sizing import fits_broadcast

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: Groups with fewer documents use the sketches of the next wider group.
MIN_GROUP = 200
#: A ratio is an outlier above the upper quartile plus this many quartile distances.
FENCE = 6.0
#: Ratios with an adaptive cutoff, and the least quartile distance assumed for each.
RATIOS = {
    "symbol_ratio": ("n_symbols / n_words", 0.02),
    "repeat_ratio": ("n_repeat_words / n_words", 0.02),
    "duplicate_line_ratio": ("n_dup_lines / (n_lines + 10)", 0.05),
    "word_length": ("word_chars / n_words", 0.5),
}
STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]


def repeated_words(words: list[bytes], size: int = WINDOW) -> int:
    """Words inside windows of ``size`` words that occur more than once in the text."""
    windows = window_hashes(word_hashes(words), size)
    if len(windows) < 2:
        return 0
    _, inverse, counts = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[inverse] > 1)
    if not len(starts):
        return 0
    return int(size + np.minimum(np.diff(starts), size).sum())


def repeated_lines(text: bytes) -> tuple[int, int]:
    """Lines that hold a word: those equal to an earlier line, and all of them."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines)), len(lines)


def _statistics(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = text_bytes(batch, 3)
    points = pc.fill_null(pc.utf8_length(batch.column(3)), 0).to_pylist()
    rows = []
    for text, length in zip(texts, points):
        words = text.split()
        repeated, lines = repeated_lines(text)
        rows.append((len(words), length - len(text) + len(text.translate(None, SPACES)),
                     len(text) - len(text.translate(None, SYMBOLS)), repeated, repeated_words(words), lines))
    return pa.RecordBatch.from_arrays(
        [batch.column(0), batch.column(1), batch.column(2), *(pa.array(c, pa.int64()) for c in zip(*rows))],
        ["id", "lang", "source", *STATS])


def text_statistics(docs: DataFrame, id_col: str, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    """``id, lang, source`` and the statistics of every whole text; null counts as empty."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"),
                       F.col(source_col).cast("string").alias("source"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return map_arrow(rows, per_slice(_statistics, 3),
                     f"id {kind}, lang string, source string, " + ", ".join(f"{c} bigint" for c in STATS))


def base_failed() -> Column:
    """The fixed rules: too few words, or too many of them inside repeated windows."""
    return F.expr(f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words")


def _cutoff(ratio: str, sketch: str) -> Column:
    low, high = (F.expr(f"kll_sketch_get_quantile_double({sketch}, {q}D)") for q in (0.25, 0.75))
    return (high + FENCE * F.greatest(high - low, F.lit(RATIOS[ratio][1]))).alias(f"max_{ratio}")


def adaptive_cutoffs(stats: DataFrame) -> DataFrame:
    """``lang, source`` and the largest accepted value of each ratio in that group."""
    usable = stats.where(~base_failed()).select("lang", "source", *(F.expr(f"double({e})").alias(r) for r, (e, _) in RATIOS.items()))
    groups = stored(usable.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(r).alias(r) for r in RATIOS)), "sketches")
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(r).alias(r) for r in RATIOS)]
    wide = lambda df, level: df.select(*(F.col(c).alias(f"{level}_{c}") for c in df.columns))
    langs, corpus = wide(groups.groupBy("lang").agg(*merged), "by"), wide(groups.agg(*merged), "all")
    level = f"CASE WHEN n >= {MIN_GROUP} THEN %s WHEN by_n >= {MIN_GROUP} THEN by_%s ELSE all_%s END"
    chosen = groups.join(langs, F.col("lang").eqNullSafe(F.col("by_lang"))).join(F.broadcast(corpus)).select(
        "lang", "source", *(F.expr(level % (r, r, r)).alias(r) for r in RATIOS))
    return chosen.select("lang", "source", *(_cutoff(r, r) for r in RATIOS))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """One row per row of ``docs``: its statistics, ``base_failed`` and ``kept``.

    - A null or blank text has no words and fails the fixed rules.
    - Null languages and null sources are groups of their own.
    - Repeated rows are judged alike; an empty table gives an empty result.
    - Groups in which every document fails the fixed rules need no cutoffs.
    """
    stats = stored(text_statistics(docs, id_col, text_col, lang_col, source_col), "statistics")
    cutoffs = adaptive_cutoffs(stats).withColumnsRenamed({"lang": "cut_lang", "source": "cut_source"})
    cutoffs = stored(cutoffs, "cutoffs")
    joined = stats.join(F.broadcast(cutoffs) if fits_broadcast(cutoffs) else cutoffs,
                        F.col("lang").eqNullSafe(F.col("cut_lang")) & F.col("source").eqNullSafe(F.col("cut_source")), "left")
    usual = " AND ".join(f"double({e}) <= max_{r}" for r, (e, _) in RATIOS.items())
    return joined.select(
        F.col("id").alias(id_col), *STATS, base_failed().alias("base_failed"),
        F.when(base_failed(), False).otherwise(F.expr(usual)).alias("kept"))
