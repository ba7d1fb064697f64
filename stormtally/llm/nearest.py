"""Nearest neighbours by exact inner products.

The vectors are dealt out to shards of bounded size by their id, the queries to
blocks; every block of queries is multiplied with every shard, and the best of
each shard are ranked once more.  So no neighbour is missed, whatever the lengths
of the vectors, and no common vector lands in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8_192
QUERY_ROWS = 16_384
#: Queries whose scores are held at once.
SCORED_ROWS = 1_024
FOUND = "query_id bigint, vec_id bigint, score double"


def usable(embedding: Column) -> Column:
    """Whether a vector can be compared: not null, not all zero, every component finite."""
    finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
           k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per query the ``k`` best vectors, by inner product and then id: query ids, ids and scores."""
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    # Of identical vectors only the first k and one for the query itself can be among the best.
    _, same = np.unique(vectors, axis=0, return_inverse=True)
    by_copy = np.argsort(same.ravel(), kind="stable")
    copies = same.ravel()[by_copy]
    number = np.arange(len(copies)) - np.searchsorted(copies, copies)
    kept = np.sort(by_copy[number <= k])
    vectors, ids = vectors[kept], ids[kept]
    longest = np.linalg.norm(vectors, axis=1).max()
    found = []
    for start in range(0, len(queries), SCORED_ROWS):
        own, own_ids = queries[start:start + SCORED_ROWS], query_ids[start:start + SCORED_ROWS]
        scores = own @ vectors.T
        scores[own_ids[:, None] == ids] = -np.inf
        least = np.partition(scores, -min(k, len(ids)), axis=1)[:, [-min(k, len(ids))]]
        # A matrix product may round equal vectors differently, by a share of the lengths; the sums below don't.
        rounding = 1e-12 * longest * np.linalg.norm(own, axis=1)[:, None]
        row, column = np.nonzero((scores >= least - rounding) & (scores > -np.inf))
        exact = (own[row] * vectors[column]).sum(axis=1)
        order = np.lexsort((ids[column], -exact, row))
        row, column, exact = row[order], column[order], exact[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append((own_ids[row[best]], ids[column[best]], exact[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each query: (query_id, rank, vec_id, score).

    Both tables have vec_id and embedding.  Nearest means the largest inner
    product, equal ones by the smaller vec_id; a query's own vec_id is left out.
    Vectors that are null, zero or hold a null or non-finite component take no
    part, nor do those of another dimension than the query.  Of rows that share
    a vec_id the nearest counts.  With fewer candidates all are returned.
    """
    vectors, queries = (
        d.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
        .select(F.col("vec_id").cast("bigint").alias("vec_id"), F.size("embedding").alias("dimension"),
                F.col("embedding").cast("array<double>").alias("embedding")) for d in (vectors, queries))
    shards, blocks = -(-vectors.count() // SHARD_ROWS), -(-queries.count() // QUERY_ROWS)

    def dealt(d: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return (d.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(max(1, parts))))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(max(1, others) - 1).cast("bigint")))))

    def both(asked: pa.Table, stored: pa.Table) -> pa.Table:
        sides = []
        for side in (asked, stored):
            flat = side["embedding"].combine_chunks()
            flat = (flat if isinstance(flat, pa.Array) else pa.concat_arrays(flat.chunks)).flatten().to_numpy()
            sides += [flat.reshape(side.num_rows, -1) if side.num_rows else None, side["vec_id"].to_numpy()]
        if not asked.num_rows or not stored.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        query_id, vec_id, score = search(*sides, k)
        return pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})

    keys = ("dimension", "block", "shard")
    found = (dealt(queries, "block", blocks, "shard", shards).groupBy(*keys)
             .cogroup(dealt(vectors, "shard", shards, "block", blocks).groupBy(*keys)).applyInArrow(both, FOUND))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
