"""Exact deduplication with a cuckoo-filter index of live text digests.

Texts are equal when they are identical after lower-casing A-Z.  Every task
first folds its own rows into an index, so a text copied millions of times
leaves each task as one entry; the entries are then merged by digest in a
second set of indexes.  Texts never leave the scan, only digests are shuffled.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormtally.llm.storage import stored

SLOTS = 4
MAX_KICKS = 200
ENTRY = "digest binary, keep_id bigint, keep_row bigint, group_size bigint"
RESULT = ("keep_id", "group_size", "kept", "text_sha256")


class CuckooIndex:
    """A map from digests to values behind a cuckoo filter.

    Each slot holds a 16-bit fingerprint; only where one matches is the stored
    digest compared, so a false hit never merges two texts.  A key lives in one
    of two buckets, the second derived from the first and the fingerprint.  When
    an insertion finds no free slot after MAX_KICKS moves, the table doubles and
    is refilled from the stored keys.
    """

    def __init__(self, buckets: int = 256):
        self._moves = random.Random(7)
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self._mask = buckets - 1
        self._prints = [0] * (buckets * SLOTS)
        self._entries: list[tuple[bytes, object] | None] = [None] * (buckets * SLOTS)
        self._size = 0

    def __len__(self) -> int:
        return self._size

    def _place(self, digest: bytes) -> tuple[int, int, int]:
        fingerprint = int.from_bytes(digest[:2], "little") or 1
        first = int.from_bytes(digest[2:10], "little") & self._mask
        return fingerprint, first, self._partner(first, fingerprint)

    def _partner(self, bucket: int, fingerprint: int) -> int:
        return bucket ^ (fingerprint * 0x5BD1E995 & self._mask)

    def _slot(self, digest: bytes) -> int:
        fingerprint, *buckets = self._place(digest)
        for bucket in buckets:
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if self._prints[slot] == fingerprint and self._entries[slot][0] == digest:
                    return slot
        return -1

    def get(self, digest: bytes):
        slot = self._slot(digest)
        return None if slot < 0 else self._entries[slot][1]

    def put(self, digest: bytes, value) -> None:
        """Insert the digest, or replace its value."""
        slot = self._slot(digest)
        if slot >= 0:
            self._entries[slot] = (digest, value)
            return
        homeless = self._insert((digest, value))
        self._size += 1
        if homeless:
            self._grow([entry for entry in self._entries if entry] + [homeless])

    def _grow(self, entries: list[tuple[bytes, object]]) -> None:
        buckets = self._mask + 1
        while True:
            buckets *= 2
            self._clear(buckets)
            if not any(self._insert(entry) for entry in entries):
                self._size = len(entries)
                return

    def _insert(self, entry: tuple[bytes, object]) -> tuple[bytes, object] | None:
        """Place an absent key; returns the entry left without a slot, if any."""
        fingerprint, first, second = self._place(entry[0])
        for bucket in (first, second):
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if not self._prints[slot]:
                    self._prints[slot], self._entries[slot] = fingerprint, entry
                    return None
        bucket = self._moves.choice((first, second))
        for _ in range(MAX_KICKS):
            slot = bucket * SLOTS + self._moves.randrange(SLOTS)
            self._prints[slot], fingerprint = fingerprint, self._prints[slot]
            self._entries[slot], entry = entry, self._entries[slot]
            bucket = self._partner(bucket, fingerprint)
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if not self._prints[slot]:
                    self._prints[slot], self._entries[slot] = fingerprint, entry
                    return None
        return entry

    def delete(self, digest: bytes) -> bool:
        slot = self._slot(digest)
        if slot < 0:
            return False
        self._prints[slot], self._entries[slot] = 0, None
        self._size -= 1
        return True

    def items(self) -> Iterator[tuple[bytes, object]]:
        return (entry for entry in self._entries if entry)


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and everything else as it is; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold entries of equal digest; entries of size 0 withdraw their digest."""
    index, withdrawn = CuckooIndex(), []
    for batch in batches:
        for digest, keep_id, keep_row, size in zip(*(c.to_pylist() for c in batch.columns)):
            if not size:
                withdrawn.append(digest)
                continue
            live = index.get(digest)
            own = (keep_id is not None, keep_id or 0, keep_row)
            index.put(digest, (max(own, live[0]), size + live[1]) if live else (own, size))
    for digest in withdrawn:
        index.delete(digest)
    rows = [(d, known[1] if known[0] else None, known[2], size) for d, (known, size) in index.items()]
    rows += [(d, None, None, 0) for d in set(withdrawn)]
    for start in range(0, len(rows), 50_000):
        digests, ids, kept_rows, sizes = zip(*rows[start:start + 50_000])
        yield pa.record_batch([pa.array(digests, pa.binary()), pa.array(ids, pa.int64()),
                               pa.array(kept_rows, pa.int64()), pa.array(sizes, pa.int64())],
                              names=["digest", "keep_id", "keep_row", "group_size"])


def mark_copies(docs: DataFrame, columns: list[str] | None = None,
                withdrawn: DataFrame | None = None) -> DataFrame:
    """Every row of ``docs`` with the group of equal texts it belongs to.

    Adds keep_id (doc_id of the row that stays, the largest), group_size, kept
    and text_sha256 (of the normalised text).  A null text counts as empty; a
    null doc_id comes before all others; of fully repeated rows one stays.
    ``columns`` are the columns of ``docs`` to return (all by default); one named
    like an added column gives way to it.  Texts of the ``withdrawn`` table leave
    the index: none of their copies is kept, keep_id is null and group_size 0.
    """
    carried = [c for c in (columns or docs.columns) if c.lower() not in RESULT]
    rows = stored(docs.select(F.struct(*[F.col(f"`{c}`") for c in carried]).alias("doc"),
                              F.col("doc_id").cast("bigint").alias("id"),
                              F.monotonically_increasing_id().alias("row"),
                              F.unhex(F.sha2(normalised(F.col("text")).cast("binary"), 256)).alias("digest")),
                  "text-digests")
    entries = rows.select("digest", F.col("id").alias("keep_id"), F.col("row").alias("keep_row"),
                          F.lit(1).cast("bigint").alias("group_size")).mapInArrow(_merge, ENTRY)
    if withdrawn is not None:
        digest = F.unhex(F.sha2(normalised(F.col("text")).cast("binary"), 256))
        none = F.lit(None).cast("bigint")
        entries = entries.unionByName(withdrawn.select(
            digest.alias("digest"), none.alias("keep_id"), none.alias("keep_row"),
            F.lit(0).cast("bigint").alias("group_size")))
    groups = (entries.repartition("digest").mapInArrow(_merge, ENTRY)
              .where("group_size != 1").withColumnRenamed("digest", "group_digest"))
    alone = F.col("group_digest").isNull()
    return (rows.join(groups, F.col("digest") == F.col("group_digest"), "left")
            .select("doc.*",
                    F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.when(alone, F.lit(1)).otherwise(F.col("group_size")).cast("bigint").alias("group_size"),
                    (alone | F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False))).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one of the largest doc_id."""
    marked = mark_copies(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("whole"),
                                     "doc_id", "text"), columns=["whole"])
    return marked.where("kept").select("whole.*")
