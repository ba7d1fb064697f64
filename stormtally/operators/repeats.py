"""Rows of repeated keys apart from the rest, so that only they need grouping.

Repeated keys are counted from the key column alone.  They mark their places in a
filter of fixed size, which is broadcast at any data size.  A key that shares its place
with a repeated one is taken for repeated too: it costs a row in the shuffle, no more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Places of the filter; its table has a row for at most every 64 of them.
PLACES = 1 << 26


def split_repeated(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(rows whose ``key`` may be on several rows, rows whose key is on no other).

    All rows of a key are on the same side.  Keys must not be null.
    """
    place = F.pmod(F.xxhash64(key), F.lit(PLACES))
    word, bit = F.call_function("div", place, F.lit(64)), (place % 64).cast("int")
    repeated = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1)
    marks = F.broadcast(repeated.groupBy(word.alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("_bits")))
    marked = (word == F.col("_word")) & (F.getbit(F.col("_bits"), bit) == 1)
    return rows.join(marks, marked, "left_semi"), rows.join(marks, marked, "left_anti")
