"""Exact search for the greatest inner products, by descending length and partial sums.

No inner product exceeds the product of both vectors' lengths (Cauchy-Schwarz).  Vectors are
therefore packed into blocks by descending length, and the longest block gives every query a first limit:
the least score that can still enter its result.  Blocks too short to reach the limit of any query
of a query block are never sent to it.  The others are taken longest first.  Their vectors are
rotated so that the first components carry most of the length (singular value decomposition); the sum
over the first components plus the product of the remaining lengths bounds the whole inner product, and
vectors that no query can want drop out before the next components are summed.  What is left is
computed exactly on the original whole numbers.

The rotation only speeds up the search: results are exact whatever it is fitted on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.text import map_arrow, stored
from vigil.operators.sizing import fits_broadcast

#: Vectors that the rotation is fitted on, at most.
SAMPLE = 10_000
#: Vectors in a block, queries in a query block, and blocks that one task takes in a row.
BLOCK, QUERY_BLOCK, BLOCKS_PER_TASK = 2_048, 1_024, 8
#: Shares of the components after which the partial sums are compared with the limits.
CHECKS = (0.125, 0.25, 0.5)
#: Whole numbers up to here are exact in double precision.
EXACT = 2.0**53
LONGEST = 2**63 - 1


def _whole(scale: float, dimensions: int):
    """Usable vectors as whole numbers, with a digest and their length."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch.column(1)))
            sizes = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
            values = np.zeros((batch.num_rows, dimensions))
            values[np.arange(dimensions) < sizes[:, None]] = batch.column(1).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
            values = np.floor(values * scale) + 0.0
            usable = np.isfinite(values).all(1)
            vectors = [row.tobytes() for row in values[usable]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(pa.array(usable)), pa.array([xxhash.xxh3_128_digest(v) for v in vectors], pa.binary()),
                 pa.array(np.linalg.norm(values[usable], axis=1)), pa.array(vectors, pa.binary())], ["id", "key", "length", "vector"])
    return run


def _matrix(vectors: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(vectors, np.float64).reshape(rows, -1)


def _pack(size: int):
    """Consecutive rows ``(id, key, length, vector)`` as blocks of up to ``size``."""
    def block(rows: list[tuple]) -> pa.RecordBatch:
        ids, keys, lengths, vectors = zip(*rows)
        return pa.RecordBatch.from_pydict({"length": [max(lengths)], "ids": [np.array(ids, np.int64).tobytes()],
                                           "keys": [b"".join(keys)], "vectors": [b"".join(vectors)]})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                held.append(row)
                if len(held) == size:
                    yield block(held)
                    held = []
        if held:
            yield block(held)
    return run


def _rests(rotated: np.ndarray, steps: list[int]) -> np.ndarray:
    """Length of each vector without its first components, for every step."""
    return np.sqrt(np.stack([(rotated[:, step:] ** 2).sum(1) for step in steps]))


def products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole-numbered vectors as long integers; those out of range become the nearest one."""
    most = np.abs(queries).sum(1).max(initial=0) * np.abs(rows).max(initial=0)
    if most < EXACT:
        return (queries @ rows.T).astype(np.int64)
    whole = [[[int(v) for v in row] for row in part] for part in (queries, rows)]
    return np.array([[max(-LONGEST - 1, min(LONGEST, sum(a * b for a, b in zip(q, r)))) for r in whole[1]] for q in whole[0]], np.int64)


class Best:
    """The greatest products found for each query of a block, and the limit that others must reach."""

    def __init__(self, queries: np.ndarray, limits: np.ndarray, rotation: np.ndarray, count: int):
        self.queries, self.limits, self.rotation, self.count = queries, limits.copy(), rotation, count
        self.steps = sorted({max(1, int(share * len(rotation))) for share in CHECKS})
        self.rotated = queries @ rotation
        self.rests, self.lengths = _rests(self.rotated, self.steps), np.linalg.norm(queries, axis=1)
        self.found = tuple(np.empty(0, np.int64) for _ in range(3))

    def wanted(self, rows: np.ndarray) -> np.ndarray:
        """Indexes of the rows that some query may want, by partial sums."""
        rotated = rows @ self.rotation
        rests, lengths = _rests(rotated, self.steps), np.linalg.norm(rows, axis=1)
        # Sums in double precision differ a little from the exact ones.
        limits = self.limits[:, None] - 1e-9 * self.lengths[:, None] * lengths.max(initial=0) - 1e-9
        left, partial, done = np.arange(len(rows)), np.zeros((len(self.queries), len(rows))), 0
        for step, own, other in zip(self.steps, self.rests, rests):
            partial += self.rotated[:, done:step] @ rotated[left, done:step].T
            keep = ~(partial + own[:, None] * other[left] < limits).all(0)
            left, partial, done = left[keep], partial[:, keep], step
        return left

    def add(self, ids: np.ndarray, rows: np.ndarray) -> None:
        """Take the rows of one block into account."""
        left = self.wanted(rows)
        if not len(left):
            return
        scores = products(self.queries, rows[left])
        query, row = np.nonzero(scores >= self.limits[:, None])
        query, score, found = (np.concatenate(pair) for pair in zip(self.found, (query, scores[query, row], ids[left[row]])))
        order = np.lexsort((found, ~score, query))
        query, score, found = query[order], score[order], found[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        last = place == self.count - 1
        self.limits[query[last]] = np.maximum(self.limits[query[last]], score[last])
        self.found = tuple(part[place < self.count] for part in (query, score, found))


def _first_limits(rotation: np.ndarray, count: int):
    """``number, limits, reach`` of each query block, from one block of rows; ``reach`` is the least length that rows need."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            limits, reach = [], []
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], np.int64)
                queries = _matrix(row["queries"], len(row["keys"]) // 16)
                best = Best(queries, np.full(len(queries), -np.inf), rotation, count)
                best.add(ids, _matrix(row["vectors"], len(ids)))
                needed = np.where(best.limits > 0, best.limits / np.maximum(best.lengths, 1), 0)
                limits.append(best.limits.tobytes())
                reach.append(float(needed.min()) * (1 - 1e-9))
            yield pa.RecordBatch.from_arrays([batch.column("number"), pa.array(limits, pa.binary()), pa.array(reach, pa.float64())], ["number", "limits", "reach"])
    return run


def _search(rotation: np.ndarray, count: int):
    """Best products of each run of rows: a query block, then blocks of rows by descending length."""
    def results(keys: bytes, best: Best) -> pa.RecordBatch:
        query, score, found = best.found
        return pa.RecordBatch.from_arrays([pa.array([keys[16 * q:16 * q + 16] for q in query], pa.binary()), pa.array(found), pa.array(score)], ["key", "found", "score"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, best = b"", None
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                if row["limits"] is not None:
                    if best:
                        yield results(keys, best)
                    keys = row["keys"]
                    best = Best(_matrix(row["vectors"], len(keys) // 16), np.frombuffer(row["limits"], np.float64), rotation, count)
                elif best:
                    ids = np.frombuffer(row["ids"], np.int64)
                    best.add(ids, _matrix(row["vectors"], len(ids)))
        if best:
            yield results(keys, best)
    return run


def _rotation(usable: DataFrame, dimensions: int) -> np.ndarray:
    sample = usable.orderBy(F.xxhash64("key", "id")).limit(SAMPLE).select("vector").toArrow().column(0).to_pylist()
    rows = _matrix(b"".join(sample), len(sample)) if sample else np.zeros((1, dimensions))
    rows = rows / (np.abs(rows).max() or 1)
    return np.linalg.svd(rows.T @ rows)[0]


def greatest_products(vectors: DataFrame, queries: str, id_col: str = "vec_id", vector_col: str = "embedding",
                      count: int = 20, scale: float = 64) -> DataFrame:
    """The ``count`` rows with the greatest inner products for every row that fits the condition ``queries``.

    Every component x is first turned into the whole number ``floor(scale * x)``.  Returns
    ``query_id, rank, <id_col>, score``: greatest score first, ties to the smaller id.  ``queries`` is a
    SQL condition on the columns of ``vectors``.

    - Null vectors and those with null or non-finite components take no part, nor do null ids.  Components
      that a shorter vector lacks count as zero.
    - A row is not its own candidate; rows that repeat an id count once per distinct vector.
    - With fewer candidates than ``count`` all are returned; an empty table gives an empty result.
    - A score beyond the range of a long integer is given as the nearest long integer.
    """
    named = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.expr(queries).alias("asked")).where("id IS NOT NULL")
    dimensions = max(named.agg(F.max(F.size("vector"))).first()[0] or 1, 1)
    usable = stored(map_arrow(named.select("id", "vector"), _whole(scale, dimensions), "id bigint, key binary, length double, vector binary"), "vectors")
    asked = usable.join(named.where("asked").select("id"), "id", "left_semi").select("id", "key", "length", "vector")
    rotation = _rotation(usable, dimensions)

    # Of equal vectors only the first ids can be in a result: copies cost nothing.
    first_ids = usable.withColumn("place", F.dense_rank().over(Window.partitionBy("key").orderBy("id"))).where(f"place <= {count + 1}")
    packed = "length double, ids binary, keys binary, vectors binary"
    by_length = lambda df: df.select("id", "key", "length", "vector").repartitionByRange(F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id")
    blocks = stored(map_arrow(by_length(first_ids.dropDuplicates(["key", "id"])), _pack(BLOCK), packed), "blocks")
    asked_blocks = stored(map_arrow(by_length(asked.dropDuplicates(["key"])), _pack(QUERY_BLOCK), packed)
                          .select(F.monotonically_increasing_id().alias("number"), "keys", F.col("vectors").alias("queries")), "queries")

    longest = blocks.orderBy(F.desc("length")).limit(1).select("ids", "vectors")
    limits = stored(map_arrow(asked_blocks.crossJoin(F.broadcast(longest)), _first_limits(rotation, count + 1), "number bigint, limits binary, reach double"), "limits")
    tasks = max(1, -(-blocks.count() // BLOCKS_PER_TASK))
    columns = ["number", "task", "length", "limits", "keys", "ids", "vectors"]
    # One small row per query block decides which blocks are sent to it.
    sent = (blocks.withColumn("task", F.pmod(F.xxhash64("ids"), F.lit(tasks))).join(F.broadcast(limits.select("number", "reach")), F.col("length") >= F.col("reach"))
            .withColumn("limits", F.lit(None).cast("binary")).select(columns))
    asking = (asked_blocks.join(limits, "number").withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1)).cast("array<bigint>")))
              .select("number", "task", F.lit(float("inf")).alias("length"), "limits", "keys", F.lit(None).cast("binary").alias("ids"), F.col("queries").alias("vectors")))
    placed = sent.union(asking).repartition("number", "task").sortWithinPartitions("number", "task", F.col("limits").isNull(), F.desc("length"))
    found = map_arrow(placed, _search(rotation, count + 1), "key binary, found bigint, score bigint").distinct()

    order = [F.desc("score"), F.col("found")]
    best = found.withColumn("place", F.row_number().over(Window.partitionBy("key").orderBy(*order))).where(f"place <= {count + 1}").drop("place")
    best = stored(best, "best")
    answers = asked.select("id", "key").distinct().join(F.broadcast(best) if fits_broadcast(best) else best, "key").where("id <> found")
    return (answers.withColumn("rank", F.row_number().over(Window.partitionBy("id").orderBy(*order))).where(f"rank <= {count}")
            .select(F.col("id").alias("query_id"), "rank", F.col("found").alias(id_col), "score"))
