"""Corpus operators applied to the tables of one folder, with their results as digests per document."""

from __future__ import annotations

import hashlib
import os
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormtally.llm import byte_bpe, exact_dedup, jaccard_join, licenses, mixing, nearest, packing, passage_dedup, secret_scan, token_files, toxicity


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the equal text that stays and how many are equal."""
    return exact_dedup.mark_copies(table(spark, tables_dir, "documents"), columns=["doc_id"])


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words the mix of sources takes."""
    return mixing.mix_sources(table(spark, tables_dir, "documents")).select(
        "doc.doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """For every document, its byte-level BPE ids and the text decoded from them, as digests."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_bpe.encode(table(spark, tables_dir, "documents"), ranks, columns=["doc_id"], outputs={
        "n_tokens": ("bigint", lambda bpe, ids: len(ids)),
        "ids_sha256": ("string", lambda bpe, ids: hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest()),
        "decoded_sha256": ("string", lambda bpe, ids: hashlib.sha256(bpe.decode(ids.tolist())).hexdigest())})


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def similar_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the size of its shingle set and the group it is linked to."""
    return jaccard_join.similar_documents(table(spark, tables_dir, "documents"))


#: Scores from which a text counts as toxic.
TOXIC = 0.7


def held_out(doc_id: Column) -> Column:
    """A third of the documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_model(docs: DataFrame, tables_dir: str) -> toxicity.Classifier:
    labels = table(docs.sparkSession, tables_dir, "labels")
    return toxicity.learn(docs, labels.where(~held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its toxicity and whether its label was held out."""
    docs = table(spark, tables_dir, "documents")
    return toxicity.score(docs, toxicity_model(docs, tables_dir), ["doc_id"], "score").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def token_file_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """For every document, what its ids in the written token files are."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = token_files.write_tokens(table(spark, tables_dir, "documents"), tokenizer, end_id=2)
    return token_files.read_tokens(files, {
        "n_tokens": ("bigint", len),
        "ids_crc32": ("bigint", lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))})


def secrets_by_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its secrets by kind and where they stand."""
    found = secret_scan.find_secrets(table(spark, tables_dir, "documents"), ["doc_id"])

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != secret_scan.NOVEL)
    return found.select("doc_id", *map(count, secret_scan.KNOWN),
                        F.sha2(joined(known).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the licenses it names or quotes."""
    found = licenses.find_licenses(table(spark, tables_dir, "documents"), ["doc_id"])
    shares = F.transform("notices", lambda n: n["share"])
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("phrases.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("phrases.label", "notices.label")), ",").alias("labels"),
        F.when(F.size("phrases") > 0, F.lit(1.0)).otherwise(F.coalesce(F.array_max(shares), F.lit(0.0))).alias("score"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, what is left without the passages that stand earlier in the corpus."""
    cut = passage_dedup.remove_repeats(table(spark, tables_dir, "documents"), ["doc_id"])
    length = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, r: total + r["stop"] - r["start"])
    return cut.select("doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """For every piece of a document, its ids as a digest and its place in a training sequence of 4096 tokens."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer, end_id=1, outputs={
        "ids_crc32": ("bigint", lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))})
