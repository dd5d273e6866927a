"""Nearest neighbours over learned partitions.

An index is fitted on a bounded sample: its neighbour graph is cut into balanced partitions
with few neighbours apart, and a small neural classifier learns from a vector in which
partitions its neighbours lie.  Every vector is then stored in its likeliest partition, and a
query visits its most probable ones, where exact distances rank the candidates.  How many it
visits is set when fitting, from neighbours held out of the training.

Equal vectors are searched once.  Only the first few ids of each can appear in a result, as ties
go to the smaller id, so that copies cost nothing.  Partitions are cut into cells of
bounded size on both sides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.text import map_arrow, runs, stored

#: Vectors that the index is fitted on, at most; every vector is indexed.
SAMPLE = 10_000
#: Sample vectors per partition, and the most partitions.
PER_PARTITION = 300
MOST_PARTITIONS = 64
#: Share of held-out neighbours that the visited partitions must hold.
RECALL = 0.95
#: Stored vectors and query vectors in one cell.
CELL_ROWS, CELL_QUERIES = 20_000, 2_000
HIDDEN = 96


def _clean(dimensions: int):
    """Usable vectors as 64-bit bytes with a digest; all others are left out."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.equal(pc.list_value_length(batch.column(1)), dimensions))
            values = batch.column(1).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dimensions) + 0.0
            usable = np.isfinite(values).all(1) & values.any(1)
            vectors = [row.tobytes() for row in values[usable]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(pa.array(usable)), pa.array([xxhash.xxh3_128_digest(v) for v in vectors], pa.binary()),
                 pa.array(vectors, pa.binary())], ["id", "key", "vector"])
    return run


def nearest(rows: np.ndarray, count: int) -> np.ndarray:
    """Indexes of the ``count`` nearest other rows of every row."""
    norms, found = (rows**2).sum(1), []
    for start in range(0, len(rows), 100):
        distance = norms - 2 * rows[start:start + 100] @ rows.T
        distance[np.arange(len(distance)), np.arange(start, start + len(distance))] = np.inf
        found.append(np.argpartition(distance, count - 1, axis=1)[:, :count].copy())
    return np.concatenate(found)


def balanced_partition(rows: np.ndarray, graph: np.ndarray, parts: int, steps: int = 12) -> np.ndarray:
    """Partition of the neighbour graph into ``parts`` of nearly equal size.

    Starts from median splits along the widest direction; each step then lets every node join
    the partition that holds most of its neighbours, the most certain first, while there is room.
    """
    part = np.zeros(len(rows), int)
    groups = [np.arange(len(rows))]
    while len(groups) < parts:
        groups.sort(key=len)
        group = groups.pop()
        centred = rows[group] - rows[group].mean(0)
        direction = np.linalg.svd(centred.T @ centred)[0][:, 0]
        groups += np.array_split(group[np.argsort(centred @ direction, kind="stable")], 2)
    for number, group in enumerate(groups):
        part[group] = number
    room = int(np.ceil(len(rows) / parts * 1.05))
    for _ in range(steps):
        votes = np.zeros((len(rows), parts))
        np.add.at(votes, (np.repeat(np.arange(len(rows)), graph.shape[1]), part[graph].ravel()), 1)
        np.add.at(votes, (graph.ravel(), np.repeat(part, graph.shape[1])), 1)
        votes[np.arange(len(rows)), part] += 0.5
        free, left = np.full(parts, room), np.argsort(-votes.max(1), kind="stable")
        while len(left):
            wish = votes[left].argmax(1)
            place = np.zeros(len(left), int)
            for number in range(parts):
                chosen = np.flatnonzero(wish == number)
                place[chosen] = np.arange(len(chosen))
            fits = place < free[wish]
            part[left[fits]] = wish[fits]
            free -= np.bincount(wish[fits], minlength=parts)
            left = left[~fits]
            votes[:, free <= 0] = -1
    return part


@dataclass(frozen=True)
class Router:
    """A classifier with one hidden layer, and how many partitions a query visits."""

    mean: np.ndarray
    scale: float
    weights: list[np.ndarray]
    visits: int = 1

    def order(self, rows: np.ndarray) -> np.ndarray:
        """Partitions of every row, the most probable first."""
        first, second = self.weights
        hidden = np.maximum(_padded((rows - self.mean) / self.scale) @ first, 0)
        return np.argsort(-(_padded(hidden) @ second), axis=1, kind="stable")


def _padded(rows: np.ndarray) -> np.ndarray:
    return np.column_stack([rows, np.ones(len(rows))])


def _train(rows: np.ndarray, wanted: np.ndarray, steps: int = 300) -> Router:
    """Adam on the cross entropy between routing and where each row's neighbours lie."""
    random = np.random.default_rng(3)
    mean, scale = rows.mean(0), float(rows.std() or 1)
    inputs = _padded((rows - mean) / scale)
    weights = [random.normal(0, (2 / n) ** 0.5, (n, m)) for n, m in ((inputs.shape[1], HIDDEN), (HIDDEN + 1, wanted.shape[1]))]
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, steps + 1):
        batch = random.integers(0, len(rows), 2048)
        hidden = np.maximum(inputs[batch] @ weights[0], 0)
        scores = _padded(hidden) @ weights[1]
        chance = np.exp(scores - scores.max(1, keepdims=True))
        error = (chance / chance.sum(1, keepdims=True) - wanted[batch]) / len(batch)
        slopes = [inputs[batch].T @ ((error @ weights[1][:-1].T) * (hidden > 0)), _padded(hidden).T @ error]
        for k, slope in enumerate(slopes):
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.99 * second[k] + 0.01 * slope**2
            weights[k] = weights[k] - 0.01 * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return Router(mean, scale, weights)


def fit_router(rows: np.ndarray, neighbours: int = 10) -> Router:
    """Fit on sample ``rows``; a fifth of them is held out to set the number of visits."""
    parts = int(np.clip(len(rows) // PER_PARTITION, 1, MOST_PARTITIONS))
    if parts == 1:
        return Router(np.zeros(rows.shape[1]), 1.0, [np.zeros((rows.shape[1] + 1, 1)), np.zeros((2, 1))])
    graph = nearest(rows, neighbours)
    part = balanced_partition(rows, graph, parts)
    wanted = np.zeros((len(rows), parts))
    np.add.at(wanted, (np.repeat(np.arange(len(rows)), neighbours), part[graph].ravel()), 1 / neighbours)
    held = np.arange(len(rows)) % 5 == 0
    router = _train(rows[~held], wanted[~held])
    order = router.order(rows)
    place = np.argsort(order, axis=1)[held]
    rank = np.take_along_axis(place, order[:, 0][graph[held]], axis=1).ravel()
    return Router(router.mean, router.scale, router.weights, int(np.quantile(rank, RECALL)) + 1)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), np.float64).reshape(len(values), -1)


def _route(router: Router, visits: int):
    """``key, vector`` and the partitions of every row."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                parts = router.order(_matrix(batch.column(1)))[:, :visits]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(parts.tolist(), pa.list_(pa.int32()))], ["key", "vector", "parts"])
    return run


def _search(count: int):
    """The ``count`` nearest ids of every query in each cell."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in runs(batches, ["part", "cell", "query_cell"]):
            asked, held = (cell.filter(pc.equal(cell.column("is_query"), flag)) for flag in (True, False))
            if not asked.num_rows or not held.num_rows:
                continue
            queries, rows, ids = _matrix(asked.column("vector")), _matrix(held.column("vector")), held.column("ids").to_pylist()
            norms, keys, out = (rows**2).sum(1), asked.column("key").to_pylist(), ([], [], [])
            for start in range(0, len(queries), 200):
                part = queries[start:start + 200]
                rough = norms + (part**2).sum(1)[:, None] - 2 * part @ rows.T
                limit = np.partition(rough, min(count, len(rows)) - 1, axis=1)[:, min(count, len(rows)) - 1]
                slack = 1e-9 * (1 + norms.max() + (part**2).sum(1))
                for k, query in enumerate(part):
                    near = np.flatnonzero(rough[k] <= limit[k] + slack[k])
                    exact = np.sqrt(((rows[near] - query) ** 2).sum(1))
                    best = sorted((float(d), i) for d, n in zip(exact, near) for i in ids[n])[:count]
                    out[0].extend([keys[start + k]] * len(best))
                    out[1].extend(i for _, i in best)
                    out[2].extend(d for d, _ in best)
            yield pa.RecordBatch.from_arrays([pa.array(out[0], pa.binary()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.float64())], ["key", "found", "score"])
    return run


def nearest_neighbours(vectors: DataFrame, queries: str, id_col: str = "vec_id", vector_col: str = "embedding",
                       count: int = 10) -> DataFrame:
    """The ``count`` nearest other rows of every row that fits the condition ``queries``.

    Returns ``query_id, rank, <id_col>, score``: nearest first by Euclidean distance, ties to the
    smaller id.  ``queries`` is a SQL condition on the columns of ``vectors``.

    - The most common length is the dimension.  Vectors of other lengths, null and zero vectors,
      and those with null or non-finite components take no part.  Neither do null ids.
    - A row is not its own neighbour; rows that repeat an id count once per distinct vector.
    - With fewer candidates than ``count`` all are returned; an empty table gives an empty result.
    """
    named = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.expr(queries).alias("asked")).where("id is not null")
    common = named.groupBy(F.size("vector").alias("n")).count().where("n > 0").orderBy(F.desc("count"), "n").first()
    dimensions = common[0] if common else 1
    usable = stored(map_arrow(named.select("id", "vector"), _clean(dimensions), "id bigint, key binary, vector binary"), "vectors")
    asked = usable.join(named.where("asked").select("id"), "id", "left_semi").select("id", "key", "vector")

    sample = usable.orderBy(F.xxhash64("key", "id")).limit(SAMPLE).select("vector").distinct().toArrow()
    router = fit_router(_matrix(sample.column(0)) if sample.num_rows else np.zeros((1, dimensions)), count)

    first_ids = usable.withColumn("place", F.dense_rank().over(Window.partitionBy("key").orderBy("id"))).where(f"place <= {count + 1}")
    ids = first_ids.groupBy("key").agg(F.first("vector").alias("vector"), F.collect_set("id").alias("ids"))
    held = stored(ids, "distinct")
    held = stored(map_arrow(held.select("key", "vector"), _route(router, 1), "key binary, vector binary, parts array<int>")
                  .join(held.select("key", "ids"), "key").withColumn("part", F.col("parts")[0]).drop("parts"), "index")
    routed = stored(map_arrow(asked.select("key", "vector").dropDuplicates(["key"]), _route(router, router.visits),
                              "key binary, vector binary, parts array<int>").withColumn("part", F.explode("parts")).drop("parts"), "routed")
    cells = (held.groupBy("part").agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias("cells"))
             .join(routed.groupBy("part").agg(F.ceil(F.count("*") / CELL_QUERIES).cast("int").alias("query_cells")), "part"))

    own = lambda n: F.pmod(F.xxhash64("key"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["part", "cell", "query_cell", "is_query", "key", "vector", "ids"]
    # One row per partition, of which there are MOST_PARTITIONS at most.
    rows = held.join(F.broadcast(cells), "part").withColumn("is_query", F.lit(False)).withColumn("cell", own("cells")).withColumn("query_cell", each("query_cells"))
    wanted = (routed.join(F.broadcast(cells), "part").withColumn("is_query", F.lit(True)).withColumn("ids", F.lit(None).cast("array<bigint>"))
              .withColumn("query_cell", own("query_cells")).withColumn("cell", each("cells")))
    placed = (rows.select(columns).union(wanted.select(columns)).repartition("part", "cell", "query_cell")
              .sortWithinPartitions("part", "cell", "query_cell"))
    found = map_arrow(placed, _search(count + 1), "key binary, found bigint, score double").distinct()
    by_key = Window.partitionBy("key").orderBy("score", "found")
    best = found.withColumn("place", F.row_number().over(by_key)).where(f"place <= {count + 1}").drop("place")
    answers = asked.select("id", "key").distinct().join(best, "key").where("id <> found")
    by_query = Window.partitionBy("id").orderBy("score", "found")
    return (answers.withColumn("rank", F.row_number().over(by_query)).where(f"rank <= {count}")
            .select(F.col("id").alias("query_id"), "rank", F.col("found").alias(id_col), "score"))
