"""Helpers for text operators: words, word hashes and batched work on Arrow columns.

A word is a run of characters other than space and the control characters 9 to 13.
``bytes.split`` separates exactly on those, so texts are handled as UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from vigil.session import run_dir, ship_code

#: The same words as a Java regular expression, for native columns.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Bytes of text that one slice of a batch holds at most, unless a single text is longer.
SLICE_BYTES = 4_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.uint64(31)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_arrow(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package's code sent along to the Python workers."""
    ship_code()
    return df.mapInArrow(function, schema)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hash of every word, in order."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """64-bit hash of every run of ``size`` consecutive words; empty for shorter texts."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:count] * _MIX
    for k in range(1, size):
        out ^= out >> _FOLD
        out += hashes[k:k + count]
        out *= _MIX
    return out ^ (out >> _FOLD)


def slices(batches: Iterable[pa.RecordBatch], text_column: int, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each slice holds at most ``most`` bytes of text, or a single longer one.

    Keeps the memory of a Python worker bounded when a batch holds very long texts.
    """
    for batch in batches:
        lengths = batch.column(text_column).cast(pa.binary())
        sizes = np.asarray(pc.fill_null(pc.binary_length(lengths), 0), np.int64)
        start = total = 0
        for row, size in enumerate(sizes):
            if row > start and total + size > most:
                yield batch.slice(start, row - start)
                start, total = row, 0
            total += size
        if start < batch.num_rows:
            yield batch.slice(start)


def text_bytes(batch: pa.RecordBatch, text_column: int) -> list[bytes]:
    """The texts of a batch as UTF-8 bytes; null counts as empty."""
    return [value or b"" for value in batch.column(text_column).cast(pa.binary()).to_pylist()]


def runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Consecutive rows with equal ``keys`` as one table each, across batch borders.

    The input must be sorted by ``keys``.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_pylist() for k in keys]
        values = list(zip(*columns))
        start = 0
        for row, value in enumerate(values):
            if value != last:
                if row > start:
                    held.append(batch.slice(start, row - start))
                if held:
                    yield pa.Table.from_batches(held)
                held, start, last = [], row, value
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def per_slice(function: Callable[[pa.RecordBatch], pa.RecordBatch], text_column: int):
    """A ``mapInArrow`` function that applies ``function`` to bounded slices."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_column):
            yield function(part)
    return run
