"""Join helpers with an explicit, measured broadcast decision."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side is broadcast only when it has at most this many rows.  The row
# count is measured (a small aggregate job over the small side), never
# assumed from the shape of the data.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows.

    Otherwise it is returned unchanged and the join shuffles both sides, with
    adaptive skew-join splitting any hot key of the large side.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


# A side whose size follows from a bound of its rows is broadcast up to so many bytes.
BROADCAST_BYTES = 64 << 20


def broadcast_if_bounded(df: DataFrame, rows: int) -> DataFrame:
    """Mark ``df`` for broadcast if ``rows`` of its rows, which it can't exceed, stay below BROADCAST_BYTES.

    Texts are taken to be short codes.  Otherwise adaptive execution decides from the
    size that it measures.
    """
    width = df._jdf.schema().defaultSize() + 16
    return F.broadcast(df) if rows * width <= BROADCAST_BYTES else df
