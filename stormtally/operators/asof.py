"""As-of join: attach to each left row the last right row at or before it.

Spark has no as-of join operator, and the textbook rewrite (union both sides,
``last(..., ignorenulls)`` over a window per key) sorts every left row of a
key in one task: with one weather station serving every incident, that is the
whole incident stream in one partition.

This operator never windows the left (large) side:

1. Of right rows with the same key and order key only the last one is kept, and
   they become validity intervals: row r holds from its own order key to that of
   the next right row of the same key column (found block by block, see
   ``operators.ordering``).
2. Bounded intervals are spread over buckets of the order key (one row per bucket
   they touch).  Buckets are cut by count, so that a burst of right rows has as
   many buckets as it needs.
3. Left rows equi-join that table on (key, bucket) plus the range test.  It is
   broadcast if its counted rows are few; otherwise adaptive execution decides, and
   splits hot buckets.
4. The last, open-ended interval of each key is matched by a second join
   against one row per key.

Intervals of one key are disjoint, so each left row matches at most once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormtally.operators.joins import broadcast_if_bounded
from stormtally.operators.ordering import scale_of, with_next


def asof_join(left: DataFrame, right: DataFrame, key: str, left_order: Column,
              right_order: Column, right_tiebreak: Column | None, payload: list[str],
              strict: bool = False, prefix: str = "r_", rows_per_bucket: int = 4) -> DataFrame:
    """Left rows with the payload of their as-of right row (NULLs when there is none).

    ``left_order`` / ``right_order`` are comparable long keys (e.g. a sequence
    number, or a timestamp in microseconds).  With ``strict`` the right row
    must be strictly before the left row (``right < left``), otherwise at or
    before it (``right <= left``).  Among right rows with the same order key
    the one with the greatest ``right_tiebreak`` wins; without one, order keys must
    differ.  A bucket holds about ``rows_per_bucket`` right rows, which each left row
    is compared with.
    """
    r = right.select(F.col(key).alias("_key"), right_order.alias("_start"),
                     *([right_tiebreak.alias("_tie")] if right_tiebreak is not None else []),
                     F.struct(*[F.col(c).alias(f"{prefix}{c}") for c in payload]).alias("_r"))
    r = r.where(F.col("_key").isNotNull() & F.col("_start").isNotNull())
    scale = scale_of(r, "_key", F.col("_start"), rows_per_bucket)
    if right_tiebreak is not None:
        r = r.groupBy("_key", "_start").agg(F.max_by("_r", "_tie").alias("_r"))
    intervals = with_next(r, "_key", [F.col("_start")], F.col("_start"), scale.block(F.col("_start")), "_end")

    bounded = (intervals.where(F.col("_end").isNotNull())
               .withColumn("_bucket", F.explode(F.sequence(scale.bucket(F.col("_start")), scale.bucket(F.col("_end")))))
               .select("_key", "_bucket", "_start", "_end", "_r"))
    tail = intervals.where(F.col("_end").isNull()).select(
        F.col("_key").alias("_tkey"), F.col("_start").alias("_tstart"), F.col("_r").alias("_tr"))

    lhs = left.withColumn("_k", left_order).withColumn("_lbucket", scale.bucket(F.col("_k")))
    if strict:
        in_bounded = (F.col("_start") < F.col("_k")) & (F.col("_k") <= F.col("_end"))
        in_tail = F.col("_tstart") < F.col("_k")
    else:
        in_bounded = (F.col("_start") <= F.col("_k")) & (F.col("_k") < F.col("_end"))
        in_tail = F.col("_tstart") <= F.col("_k")

    bounded = broadcast_if_bounded(bounded, scale.spread_rows)
    joined = lhs.join(bounded,
                      (F.col(key) == F.col("_key")) & (F.col("_lbucket") == F.col("_bucket")) & in_bounded,
                      "left")
    joined = joined.join(broadcast_if_bounded(tail, scale.keys), (F.col(key) == F.col("_tkey")) & in_tail, "left")
    matched = F.coalesce(F.col("_r"), F.col("_tr"))
    keep = [c for c in left.columns]
    return joined.select(*keep, *[matched[f"{prefix}{c}"].alias(f"{prefix}{c}") for c in payload])


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)
