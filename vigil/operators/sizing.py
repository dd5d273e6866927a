"""Join a large frame to a small one, broadcasting the small side only after measuring it.

Baselines, window statistics and tick tables grow with the fleet, not with the
number of points, but a large fleet can still make them too big to broadcast.
``sized_join`` materialises the small side once (cutting its lineage into the
session's checkpoint folder, so a lost executor does not recompute it), counts
its rows and broadcasts it only under the limit.  Beyond the limit it falls back
to a shuffle join, where adaptive execution splits partitions that a hot series
makes too large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.session import shared_dir

# Limits of a table that is broadcast to every executor: its rows, and the bytes of its values.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when ``df`` is within both limits; bytes are measured on the values written as JSON.

    Reads all of ``df`` in a distributed aggregate, so pass a materialised table.
    """
    row = F.to_json(F.struct(*(F.col(f"`{c}`") for c in df.columns)))
    rows, size = df.agg(F.count("*"), F.coalesce(F.sum(F.length(row)), F.lit(0))).first()
    return rows <= max_rows and size <= max_bytes


def sized_join(big: DataFrame, small: DataFrame, on, how: str = "left",
               broadcast="auto", max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``big.join(small, on, how)``, broadcasting ``small`` only when its size allows.

    ``broadcast`` is ``"auto"`` (materialise and count), ``True`` (the caller vouches
    for a fixed bound) or ``False`` (always shuffle).
    """
    if broadcast == "auto":
        small = materialize(small)
        broadcast = fits_broadcast(small, max_rows)
    if broadcast:
        small = F.broadcast(small)
    return big.join(small, on, how)
