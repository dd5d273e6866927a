"""Near-duplicate documents: a multi-index Hamming join over b-bit MinHash signatures.

A document's set holds its distinct shingles of consecutive words.  The set is sketched by
``SYMBOLS`` minima of which 16 bits are kept.  The signature is split into chunks of
``CHUNK`` symbols.  Two signatures that differ in fewer than ``2 * SYMBOLS / CHUNK`` symbols
have, by the pigeonhole principle, a chunk in which at most one symbol differs; writing
each chunk once per symbol with that symbol left out lets all those pairs meet in an
equi-join.  At similarity 0.8 a pair misses every chunk with a probability of 2e-5.

Signatures that meet are confirmed on the full sets.  Documents with equal sets are one
node throughout, so exact copies cost one row.  All signatures that share a key go to
the key's hub, its least node.  A hub with many members is cut into blocks by the bytes
of their sets, and pairs of blocks are tested in separate tasks, so that no task holds a
whole group and only confirmed links leave it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.components import connected_components
from vigil.llm.text import map_arrow, per_slice, runs, stored, text_bytes, window_hashes, word_hashes
from vigil.operators.sizing import fits_broadcast

SYMBOLS = 40
CHUNK = 5
#: Bytes of shingle sets in one block of a hub's members.
BLOCK_BYTES = 8_000_000

_RANDOM = np.random.default_rng(20240229)
_FACTORS = _RANDOM.integers(0, 2**64, SYMBOLS, dtype=np.uint64) | np.uint64(1)
_OFFSETS = _RANDOM.integers(0, 2**64, SYMBOLS, dtype=np.uint64)


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes; a shorter text is one shingle, an empty one none."""
    words = word_hashes(text.lower().split())
    if not len(words):
        return words
    return np.unique(window_hashes(words, min(size, len(words))))


def set_key(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def signature(shingles: np.ndarray) -> bytes:
    """16 bits of the least value of every hash function over the set."""
    least = np.full(SYMBOLS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        part = shingles[start:start + 4096]
        least = np.minimum(least, (part[None, :] * _FACTORS[:, None] + _OFFSETS[:, None]).min(1))
    return (least >> np.uint64(48)).astype(np.uint16).tobytes()


def _sketches(size: int):
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, keys, signatures, seen = [], [], [], {}
        for text in text_bytes(batch, 1):
            if text not in seen:
                shingles = shingle_set(text, size)
                seen[text] = (len(shingles), set_key(shingles), signature(shingles)) if len(shingles) else (0, None, None)
            for column, value in zip((counts, keys, signatures), seen[text]):
                column.append(value)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.binary())],
            ["id", "n_shingles", "set_key", "signature"])
    return per_slice(run, 1)


def _chunk_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node, chunk and symbol left out of the chunk."""
    for whole in batches:
        for start in range(0, whole.num_rows, 2000):
            batch = whole.slice(start, 2000)
            symbols = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, SYMBOLS).astype(np.uint64)
            for first in range(0, SYMBOLS, CHUNK):
                for out in range(CHUNK):
                    key = np.full(len(symbols), first * CHUNK + out + 1, np.uint64)
                    for k in range(CHUNK):
                        if k != out:
                            key = (key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + symbols[:, first + k]
                    key = (key ^ (key >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch.column(0)], ["key", "node"])


def _full_sets(size: int):
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [shingle_set(text, size) for text in text_bytes(batch, 0)]
        return pa.RecordBatch.from_arrays(
            [pa.array([set_key(s) for s in sets], pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())],
            ["node", "shingles"])
    return per_slice(run, 0)


def linked_pairs(sets: list[np.ndarray], blocks: np.ndarray, across: bool, percent: int) -> list[tuple[int, int]]:
    """Links that join the sets with ``100 * |A & B| >= percent * |A | B|``, without cycles.

    ``across`` tests only pairs from different blocks.
    """
    sizes = np.array([len(s) for s in sets])
    values, flat = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    group = np.arange(len(sets))
    present = np.zeros(len(values), bool)
    found = []
    for x in range(len(sets) - 1):
        other = group[x + 1:] != group[x]
        if across:
            other &= blocks[x + 1:] != blocks[x]
        if not other.any():
            continue
        own = flat[ends[x] - sizes[x]:ends[x]]
        present[own] = True
        common = np.add.reduceat(present[flat[ends[x]:]], ends[x:-1] - ends[x], dtype=np.int64)
        present[own] = False
        near = 100 * common >= percent * (sizes[x + 1:] + sizes[x] - common)
        for y in np.flatnonzero(near & other) + x + 1:
            if group[y] != group[x]:
                group[group == group[y]] = group[x]
                found.append((x, int(y)))
    return found


def _confirm(percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right = [], []
        for tile in runs(batches, ["hub", "low", "high"]):
            rows = dict(zip(tile.column("node").to_pylist(), zip(tile.column("block").to_pylist(), tile.column("shingles").to_pylist())))
            nodes = list(rows)
            across = tile.column("low")[0] != tile.column("high")[0]
            pairs = linked_pairs([np.frombuffer(s, np.uint64) for _, s in rows.values()], np.array([b for b, _ in rows.values()]), across, percent)
            left += [nodes[x] for x, _ in pairs]
            right += [nodes[y] for _, y in pairs]
            if len(left) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(left, pa.binary()), pa.array(right, pa.binary())], ["a", "b"])
                left, right = [], []
        yield pa.RecordBatch.from_arrays([pa.array(left, pa.binary()), pa.array(right, pa.binary())], ["a", "b"])
    return run


def _links(docs: DataFrame, sketches: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Confirmed links between set keys; every near pair is linked directly or through others."""
    nodes = stored(sketches.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("id").alias("id"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n")), "nodes")
    keys = map_arrow(nodes.select("set_key", "signature"), _chunk_keys, "key bigint, node binary")
    hubs = keys.groupBy("key").agg(F.min("node").alias("hub"), F.count("*").alias("c")).where("c > 1").drop("c")
    members = stored(keys.join(hubs, "key").select("hub", "node").distinct(), "members")

    wanted = stored(members.select("node").distinct().join(nodes.select(F.col("set_key").alias("node"), "id", "n"), "node"), "wanted")
    ids = wanted.select("id").distinct()
    texts = docs.join(F.broadcast(ids) if fits_broadcast(ids) else ids, "id").select("text")
    sets = map_arrow(texts, _full_sets(shingle_words), "node binary, shingles binary")

    placed = members.join(wanted.select("node", "n"), "node")
    blocks = placed.groupBy("hub").agg(F.ceil(F.sum("n") * 8 / BLOCK_BYTES).cast("int").alias("blocks"))
    tiles = (placed.join(blocks, "hub")
             .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("hub", "node", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    filled = (tiles.join(sets, "node").select("hub", "low", "high", "node", "block", "shingles")
              .repartition("hub", "low", "high").sortWithinPartitions("hub", "low", "high"))
    return map_arrow(filled, _confirm(percent), "a binary, b binary")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per row of ``docs``: the id, ``n_shingles`` (size of its set),
    ``component_id`` (the least id reachable over links, its own included) and ``kept``
    (true for the document that stands for its group).

    - Texts are compared by words after lower-casing A to Z; a text with fewer words than a
      shingle is one shingle; null, empty and blank texts have no set and stay alone.
    - Rows without an id stay alone, with a null component, and are kept.
    - Rows that repeat an id are the same document: they stay or go together.
    - An empty table gives an empty result.  Other columns of ``docs`` are not touched.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    sketches = stored(map_arrow(docs, _sketches(shingle_words), f"id {kind}, n_shingles bigint, set_key binary, signature binary"), "sketches")
    found = connected_components(_links(docs.where("id is not null"), sketches.where("id is not null"), shingle_words, percent))
    rows = (sketches.where("id is not null and n_shingles > 0").select("id", "n_shingles", "set_key")
            .join(found.withColumnRenamed("node", "set_key"), "set_key", "left")
            .select("id", "n_shingles", F.coalesce("component", "set_key").alias("component")))
    least = rows.groupBy("component").agg(F.min("id").alias("component_id"))
    alone = sketches.where("id is null or n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return (rows.join(least, "component").select("id", "n_shingles", "component_id").union(alone)
            .select(F.col("id").alias(id_col), "n_shingles", "component_id",
                    F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))
