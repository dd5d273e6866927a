"""A Merkle manifest of a dataset: one hash per row, per group and for everything, with proofs.

The rows of a group are its leaves, in order.  Every ``FANOUT`` consecutive nodes make a run and a run
hashes to one node of the next level, until one node is left: the group's root.  The group
roots, in order, are the leaves of one more tree, whose root stands for the whole dataset.

Each level is one pass of lag and lead columns: the neighbours at fixed distances, masked by a
node's slot in its run and by the run's length, are its siblings, and the first row of every run
hashes the run's parent.  Windows span ``BLOCK`` nodes, a whole number of runs, so that no group is
ever in one task, however large it is.  Siblings above the lowest level are handed down from the
root, so that what is stored for proofs is a fraction of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.text import stored
from vigil.operators.sizing import fits_broadcast

FANOUT = 8
#: Nodes in one window; a multiple of ``FANOUT``.
BLOCK = FANOUT**4
STEP = "struct<before:string,after:string>"


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row's values, as lowercase hex.

    Each value counts as its length in UTF-8 bytes, a colon and the value, or as ``-`` if it is
    null, so that no two rows read the same.
    """
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(proof: Column) -> Column:
    """All sibling digests of a proof in one text, level by level and left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with their place ``pos`` within ``tree`` (from 0) and the tree's size ``n``.

    Rows are sorted into ranges and numbered within each; a table of one row per range and tree, much
    smaller than the rows, tells how many come before it.
    """
    ranged = stored(rows.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()), "ranges")
    counts = ranged.groupBy("tree", "part").agg(F.count("*").alias("held"))
    whole = Window.partitionBy("tree")
    counts = stored(counts.select("tree", "part", F.sum("held").over(whole).alias("n"),
                                  (F.sum("held").over(whole.orderBy("part")) - F.col("held")).alias("first")), "counts")
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    sized = F.broadcast(counts) if fits_broadcast(counts) else counts
    return ranged.withColumn("place", place).join(sized, ["tree", "part"]).withColumn("pos", F.col("first") + F.col("place")).drop("part", "first", "place")


def _level(nodes: DataFrame) -> DataFrame:
    """``nodes`` with their siblings as ``step`` and, on the first node of each run, the ``parent`` digest.

    A tree of one node is finished: it has no step and goes up as it is.
    """
    order = Window.partitionBy("tree", F.floor(F.col("pos") / BLOCK)).orderBy("pos")
    slot = F.col("pos") % FANOUT
    length = F.least(F.lit(FANOUT), F.col("n") - F.col("pos") + slot)
    distances = range(1, FANOUT)
    before = F.concat(*(F.when(slot >= k, F.lag("node", k).over(order)).otherwise("") for k in reversed(distances)))
    after = F.concat(*(F.when(slot + k < length, F.lead("node", k).over(order)).otherwise("") for k in distances))
    step = nodes.withColumn("step", F.when(F.col("n") > 1, F.struct(before.alias("before"), after.alias("after"))))
    parent = F.when(F.col("n") == 1, F.col("node")).otherwise(F.sha2(F.concat("node", "step.after"), 256))
    return step.withColumn("parent", F.when(slot == 0, parent))


def _grow(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels of the trees over ``(tree, pos, n, node, ...)``, and each tree's root as ``(tree, node)``."""
    levels, nodes = [], leaves
    while True:
        levels.append(stored(_level(nodes), "level"))
        nodes = levels[-1].where("parent IS NOT NULL").select(
            "tree", F.floor(F.col("pos") / FANOUT).alias("pos"), F.ceil(F.col("n") / FANOUT).alias("n"), F.col("parent").alias("node"))
        if levels[-1].where("n > 1").isEmpty():
            return levels, nodes.select("tree", "node")


def _hand_down(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest level with each node's ``proof``: its steps up to its tree's root, then the steps ``above``.

    ``above`` has ``(tree, proof)`` and any further columns to hand down.
    """
    for number, level in enumerate(reversed(levels)):
        own = F.concat(F.when(F.col("step").isNull(), F.array().cast(f"array<{STEP}>")).otherwise(F.array("step")), "proof")
        keys = ["tree"] if number == 0 else ["tree", "run"]
        joined = level.withColumn("run", F.floor(F.col("pos") / FANOUT)).join(above, keys)
        lowest = number == len(levels) - 1
        joined = joined.withColumn("proof", own).drop("step", "parent", "run")
        if lowest:
            return joined
        above = stored(joined.drop("node", "n").withColumnRenamed("pos", "run"), "proofs")
    raise ValueError("a tree has one level at least")


def prove_rows(rows: DataFrame, digest_col: str, group_col: str, order_cols: Sequence[str]) -> DataFrame:
    """``rows`` with ``subroot`` and ``root``, the hashes of their group and of everything, and a ``proof``.

    ``digest_col`` holds each row's hash, as :func:`row_digest` makes it.  The proof has one step per
    level with the siblings before and after; :func:`fold` leads from the row's hash to the root.
    Groups are ordered bytewise, a null group first; rows by ``order_cols`` (nulls first) and then by
    their hash, so that rows with equal keys have a fixed order too.

    Columns named ``subroot``, ``root`` or ``proof`` are replaced.  A group of one row is its own
    subroot; an empty table gives an empty result.
    """
    group = F.coalesce(F.concat(F.lit("+"), F.col(group_col).cast("string")), F.lit(""))
    keys = [F.col(c).alias(f"key{k}") for k, c in enumerate(order_cols)]
    packed = rows.select(group.alias("tree"), F.col(digest_col).alias("node"), *keys, F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row"))
    names = [f"key{k}" for k in range(len(order_cols))]
    levels, subroots = _grow(_numbered(stored(packed, "leaves"), [*names, "node"]).drop(*names))

    tops = stored(subroots.select(F.lit("").alias("tree"), "node", F.col("tree").alias("group")), "subroots")
    top_levels, roots = _grow(_numbered(tops, ["group"]))
    none = roots.select("tree", F.array().cast(f"array<{STEP}>").alias("proof"), F.col("node").alias("root"))
    above = _hand_down(top_levels, none).select(F.col("group").alias("tree"), "proof", F.col("node").alias("subroot"), "root")
    proven = _hand_down(levels, stored(above, "proofs"))
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("subroot", "root", "proof")]
    return proven.select(*kept, "subroot", "root", "proof")
