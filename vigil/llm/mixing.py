"""Mixing sources to target weights, in native columns only.

Sizes are summed per source, targets are shared out by weight, and a source's repetition
rate is its target over its size.  A document is emitted ``floor(rate)`` times, plus once more with
a probability equal to the fraction, decided by a hash of its id.  The limit that the hash must stay
below is set per source from the words that it would take: in a large source that is the fraction
itself, and a small one, where chance would show, still comes as near its target as its documents
allow.  No document moves between tasks for this: only sums per source and hash range are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.text import WORD_PATTERN, stored
from vigil.operators.sizing import fits_broadcast

#: Weights of the sources in the order of their names, repeating; a null source comes last.
WEIGHTS = (5, 2, 1)
#: Size of the mix as a multiple of all sizes, and of a source's part as a multiple of its own.
TOTAL_RATE = 1.5
MOST_RATE = 2.0
SEED = 17
#: Values that the hash of an id can take: a source meets its target to about half of one part in so many.
BINS = 4096


def word_count(text: Column) -> Column:
    """Number of words; null counts as none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, total_rate: float = TOTAL_RATE,
                   most_rate: float = MOST_RATE) -> DataFrame:
    """``source, source_size, target`` for the sizes ``(source, source_size)`` of distinct sources.

    Targets share ``total_rate`` times all sizes by weight.  None exceeds ``most_rate`` times its
    source's size; what is above goes to the others by weight.  Sources are sorted by the ratio
    of limit to weight: those at their limit come first, and the others share what is left.
    The windows span the table of sources, one short row each, never the documents.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.row_number().over(order) - 1
    weighed = sizes.select(
        "source", "source_size", (F.col("source_size") * most_rate).alias("most"),
        F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int")).alias("weight"))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    later = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * total_rate - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    levels = weighed.withColumn("level", left / F.sum("weight").over(later))
    open_level = F.first(F.when(F.col("most") > F.col("level") * F.col("weight"), F.col("level")), ignorenulls=True).over(everything)
    return levels.select("source", "source_size", F.coalesce(
        F.least("most", open_level * F.col("weight")), F.col("most")).alias("target"))


def _bin(id_col: str, seed: int) -> Column:
    """The document's draw: a number below ``BINS`` from a hash of its id."""
    return F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(BINS)).alias("bin")


def _draw_limits(bins: DataFrame, **options) -> DataFrame:
    """``source, source_size, target, whole, limit`` for the sizes ``(source, bin, size)`` of all draws.

    Documents are emitted ``whole`` times, and those whose draw is below ``limit`` once more.  The limit
    is where the words of these draws come nearest to what ``whole`` copies leave of the target.
    The window orders ``BINS`` rows per source at most.
    """
    targets = source_targets(bins.groupBy("source").agg(F.sum("size").alias("source_size")), **options)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = stored(targets.withColumn("whole", whole).withColumn("left", F.col("target") - F.col("whole") * F.col("source_size")), "targets")
    taken = bins.withColumn("taken", F.sum("size").over(Window.partitionBy("source").orderBy("bin"))).withColumnRenamed("source", "__source")
    best = F.min(F.struct(F.abs(F.col("taken") - F.col("left")).alias("miss"), (F.col("bin") + 1).alias("limit")))
    return (targets.join(taken, F.col("source").eqNullSafe(F.col("__source"))).groupBy("source", "source_size", "target", "whole", "left").agg(best.alias("best"))
            .select("source", "source_size", "target", "whole", F.when(F.col("best.miss") < F.col("left"), F.col("best.limit")).otherwise(0).alias("limit")))


def _with_copies(docs: DataFrame, bins: DataFrame, **options) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``, from their ``source`` and ``bin``."""
    limits = stored(_draw_limits(stored(bins, "bins"), **options), "limits").withColumnRenamed("source", "__source")
    return docs.join(F.broadcast(limits) if fits_broadcast(limits) else limits, F.col("source").eqNullSafe(F.col("__source")), "left").withColumn(
        "copies", F.col("whole") + (F.col("bin") < F.col("limit")).cast("long"))


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             seed: int = SEED, **options) -> DataFrame:
    """One row per row of ``docs``: id, ``size``, ``source_size``, ``target`` and ``copies``.

    A null text has size 0 and a null source is a source of its own.  Rows that repeat an id
    are drawn alike.  Reruns with the same seed agree.  The words taken of a source miss its target by about half
    of its longest document at most.  Sources without words are left out.  An empty table gives an empty result.
    """
    sized = stored(docs.select(F.col(id_col), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), _bin(id_col, seed)), "sizes")
    bins = sized.groupBy("source", "bin").agg(F.sum("size").alias("size"))
    return _with_copies(sized, bins, **options).select(id_col, "size", "source_size", "target", "copies")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = SEED, **options) -> DataFrame:
    """The rows of ``docs``, each as often as ``plan_mix`` says; the columns stay as they are.

    Nulls, empty texts, repeated ids and empty tables are treated as there.
    """
    bins = docs.groupBy(F.col(source_col).alias("source"), _bin(id_col, seed)).agg(F.sum(word_count(F.col(text_col))).alias("size"))
    packed = docs.select(F.col(source_col).alias("source"), _bin(id_col, seed), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    drawn = _with_copies(packed, bins, **options).where("copies > 0")
    return drawn.withColumn("copy", F.explode(F.expr("sequence(1, copies)"))).select("row.*")
