"""Counter codecs of the serving cell store and the display rate text.

A serving cell holds a counter as big-endian bytes.  Written counters are
8-byte two's complement; older or foreign cells may hold 1, 2 or 4 bytes
(unsigned) or more than 8 bytes (the first 8 are the signed counter).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FAMILY = "crime"


def encode_counter(n: Column) -> Column:
    """A bigint as 8 bytes, big-endian two's complement."""
    return F.unhex(F.lpad(F.hex(n.cast("bigint")), 16, "0"))


def decode_counter(value: Column) -> Column:
    """Big-endian counter bytes as a bigint; other lengths fail the job."""
    n = F.octet_length(value)
    unsigned = F.conv(F.hex(value), 16, 10).cast("bigint")
    signed8 = F.conv(F.hex(F.substring(value, 1, 8)), 16, -10).cast("bigint")
    return (F.when(n.isin(1, 2, 4), unsigned)
            .when(n >= 8, signed8)
            .otherwise(F.raise_error(F.concat(F.lit("counter cell of unsupported length "),
                                              n.cast("string")))).cast("bigint"))


def rate_text(incidents: Column, days: Column) -> Column:
    """incidents / days as two-decimal text, ' - ' when days is 0 or either is missing.

    Hundredths are rounded half up in exact integer arithmetic:
    h = (200 n + d) div (2 d), shown as h div 100 '.' h mod 100.  Whole rates are
    split off first, so that nothing overflows and no division rounds.
    """
    def div(a: Column, b: Column) -> Column:
        return F.call_function("div", a, b)

    n, d = incidents.cast("decimal(19,0)"), F.nullif(days, F.lit(0)).cast("decimal(19,0)")
    whole = div(n, d)
    rest = div((n - whole * d) * 200 + d, d * 2)
    text = F.concat((whole + div(rest, F.lit(100))).cast("string"), F.lit("."),
                    F.lpad((rest % 100).cast("string"), 2, "0"))
    return F.when(incidents.isNull() | days.isNull() | (days == 0), F.lit(" - ")).otherwise(text)


def safe_rate(incidents: Column, days: Column) -> Column:
    """incidents / days as a double, NULL when days is 0 or NULL."""
    return F.when(days != 0, incidents.cast("double") / days.cast("double"))
