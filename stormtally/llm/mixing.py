"""Mixing document sources to target weights by systematic sampling.

Within a source every document has the same expected number of copies, the
source's target over its size.  The documents are laid out in order of size,
their expected copies are summed up along that order, one random offset is
added, and a document is taken once for every whole number its interval passes.
Because neighbours are of about the same size, the words taken from a source
miss its target by less than its longest document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of one source and size are numbered in so many separate slices.
SLICES = 64


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Target words for each (source, source_size) row: ``share`` of all words dealt out by weight.

    Sources in code point order, null last, take the ``weights`` in turn.  No
    target exceeds ``most`` times its source's size; what is cut off goes to the
    other sources by weight: each gets its weight times one common level, or its
    cap if that is less.  Sources fill up in order of cap over weight.  The level
    that remains for a source and all after it rises while the sources before it
    are full and falls afterwards, so the common level is the highest of these.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighted = sizes.withColumns({
        "weight": F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")),
        "cap": F.col("source_size") * most})
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    levels = weighted.withColumn("level", (
        F.sum("source_size").over(everywhere) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        / F.sum("weight").over(after))
    return levels.select("source", "source_size",
                         F.least("cap", F.max("level").over(everywhere) * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                most: float = 2.0, seed: int = 17) -> DataFrame:
    """How often the mix takes each document: (doc, size, source_size, target, copies).

    ``doc`` is the whole input row, so that no column can clash; Spark reads
    only the fields that are used.  ``size`` counts words; a null or empty text
    has none and its copies add nothing.  Null sources form one source.  Rows
    repeated in the input count and are taken as separate documents.  The same
    input and seed give the same mix.
    """
    sized = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                        F.col("source").alias("source"), word_count(F.col("text")).alias("size"),
                        F.pmod(F.xxhash64("doc_id", "text"), F.lit(SLICES)).alias("slice"))
    # One row for each source, size and slice: few, however many documents there are.
    counts = sized.groupBy("source", "size", "slice").agg(F.count("*").alias("documents"))
    targets = source_targets(counts.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size")),
                             weights, share, most)
    by_size = counts.groupBy("source", "size").agg(F.sum("documents").alias("documents"))
    along = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    by_size = by_size.select("source", "size", F.coalesce(F.sum("documents").over(along), F.lit(0)).alias("smaller"))
    along = Window.partitionBy("source", "size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (counts.select("source", "size", "slice",
                            F.coalesce(F.sum("documents").over(along), F.lit(0)).alias("earlier"))
              .withColumnsRenamed({"source": "of_source", "size": "of_size"})
              .join(by_size, F.col("of_source").eqNullSafe(F.col("source")) & (F.col("of_size") == F.col("size")))
              .select("of_source", "of_size", F.col("slice").alias("of_slice"),
                      (F.col("smaller") + F.col("earlier")).alias("start"))
              .join(targets, F.col("of_source").eqNullSafe(F.col("source"))).drop("source"))
    within = Window.partitionBy("source", "size", "slice").orderBy("doc.doc_id", F.xxhash64("doc.text"))
    numbered = sized.withColumn("place", F.row_number().over(within)).join(
        starts, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("size") == F.col("of_size"))
        & (F.col("slice") == F.col("of_slice")))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.col("source"), F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)

    def upto(place: Column) -> Column:
        return F.floor(expected * place + offset)

    last = F.col("start") + F.col("place")
    return numbered.select("doc", "size", "source_size", "target",
                           (upto(last) - upto(last - 1)).cast("int").alias("copies"))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each repeated as often as it is taken."""
    taken = mix_sources(docs, **options).where("copies > 0")
    return taken.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")
