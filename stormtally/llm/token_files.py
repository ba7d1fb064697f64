"""Token ids in binary files of fixed-width integers, for readers that map or seek.

An id takes as few bits as the vocabulary needs.  A file is a row of blocks of
whole documents, followed by a table of where each block begins:

    block   doc_id int64[n], has_id uint8[n], ids per document int64[n], packed ids
    table   offset, documents, ids: int64[3] for each block
    footer  blocks int64, bits per id int64, MAGIC

All numbers are little-endian.  numpy unpacks a block at once, and a reader that
wants one document opens only its block.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormtally.llm.storage import new_folder, stored
from stormtally.llm.word_ids import load

MAGIC = b"TOKBITS1"
#: A block is closed once it holds so many ids.
BLOCK_IDS = 1_000_000
TEXTS_AT_ONCE = 500
FILES = "file string, documents bigint, ids bigint, first bigint"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, lowest bit first."""
    if bits == 16:  # the layout of a plain array
        return ids.astype("<u2").tobytes()
    single = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little")
    return np.packbits(single, bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, count: int) -> np.ndarray:
    if bits == 16:
        return np.frombuffer(packed, "<u2", count).astype(np.uint32)
    single = np.unpackbits(np.frombuffer(packed, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    whole = np.zeros((count, 32), np.uint8)
    whole[:, :bits] = single
    return np.packbits(whole, axis=1, bitorder="little").view("<u4").ravel()


class _Writer:
    def __init__(self, stream, bits: int):
        self._stream, self._bits, self._table = stream, bits, []
        self._open: list[tuple[int | None, np.ndarray]] = []
        self._waiting = self.documents = self.ids = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self._open.append((doc_id, ids))
        self._waiting += len(ids)
        if self._waiting >= BLOCK_IDS:
            self.flush()

    def flush(self) -> None:
        if self._open:
            doc_ids, parts = zip(*self._open)
            self._table.append((self._stream.tell(), len(parts), self._waiting))
            self._stream.write(np.array([i or 0 for i in doc_ids], "<i8").tobytes())
            self._stream.write(np.array([i is not None for i in doc_ids], np.uint8).tobytes())
            self._stream.write(np.array([len(p) for p in parts], "<i8").tobytes())
            self._stream.write(pack(np.concatenate(parts), self._bits))
            self.documents, self.ids = self.documents + len(parts), self.ids + self._waiting
            self._open, self._waiting = [], 0

    def close(self) -> None:
        self.flush()
        self._stream.write(np.array(self._table, "<i8").tobytes())
        self._stream.write(np.array([len(self._table), self._bits], "<i8").tobytes() + MAGIC)
        self._stream.close()


def read_blocks(path: str) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    """Block by block, the doc_ids of a file and the ids of each document."""
    files, inner = fs.FileSystem.from_uri(path)
    with files.open_input_file(inner) as file:
        end = file.size()
        blocks, bits = np.frombuffer(file.read_at(24, end - 24), "<i8", 2).tolist()
        table = np.frombuffer(file.read_at(24 * blocks, end - 24 - 24 * blocks), "<i8").reshape(-1, 3)
        for offset, documents, count in table.tolist():
            head = file.read_at(17 * documents, offset)
            doc_ids = np.frombuffer(head, "<i8", documents).tolist()
            known = np.frombuffer(head, np.uint8, documents, 8 * documents).tolist()
            sizes = np.frombuffer(head, "<i8", documents, 9 * documents)
            ids = unpack(file.read_at(-(-count * bits // 8), offset + 17 * documents), bits, count)
            yield [i if k else None for i, k in zip(doc_ids, known)], np.split(ids, np.cumsum(sizes)[:-1])


def write_tokens(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode the text of ``docs`` (doc_id, text) and write the ids in order of doc_id.

    Every document ends with ``end_id``; a null or empty text has only that.  Rows
    without a doc_id come first, rows that repeat one stand side by side.  Returns
    the files (file, documents, ids, start), where start counts the ids in all files
    before; files that a failed task left behind are not among them.  ``folder``
    must be one that all executors share, by default a new one in the shared folder.
    """
    spark = docs.sparkSession
    folder = folder or new_folder(spark, "token-files")
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(json.dumps(json.load(file)))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, end = load(tokenizer.value), None, np.array([end_id], np.uint32)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                doc_ids, texts = batch.slice(start, TEXTS_AT_ONCE).columns
                doc_ids = doc_ids.to_pylist()
                if writer is None:
                    path, first = f"{folder}/{uuid.uuid4().hex}.tokens", doc_ids[0]
                    files, inner = fs.FileSystem.from_uri(path)
                    files.create_dir(inner.rpartition("/")[0])
                    writer = _Writer(files.open_output_stream(inner), encoder.bits)
                ids, ends = encoder.encode(texts)
                for doc_id, first_id, last_id in zip(doc_ids, ends[:-1], ends[1:]):
                    writer.add(doc_id, np.append(ids[first_id:last_id], end))
        if writer:
            writer.close()
            yield pa.record_batch([pa.array([path]), pa.array([writer.documents]), pa.array([writer.ids]),
                                   pa.array([first], pa.int64())], names=["file", "documents", "ids", "first"])

    written = stored(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
                     .repartitionByRange(F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first())
                     .mapInArrow(write, FILES), "token-file-list")
    before = Window.orderBy(F.col("first").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return written.select("file", "documents", "ids", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))


#: Columns made from a document's ids: their type, and a function of the ids.
Outputs = dict[str, tuple[str, Callable[[np.ndarray], object]]]
TOKEN_IDS: Outputs = {"token_ids": ("array<bigint>", lambda ids: ids.astype(np.int64))}


def read_tokens(files: DataFrame, outputs: Outputs = TOKEN_IDS) -> DataFrame:
    """The documents in token files: doc_id, start (ids of all documents before) and ``outputs``."""
    functions = [function for _, function in outputs.values()]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                for doc_ids, parts in read_blocks(path):
                    starts = start + np.cumsum([0] + [len(p) for p in parts])
                    start = int(starts[-1])
                    yield pa.record_batch([pa.array(doc_ids, pa.int64()), pa.array(starts[:-1]),
                                           *[pa.array([f(p) for p in parts]) for f in functions]],
                                          names=["doc_id", "start", *outputs])

    schema = ", ".join(["doc_id bigint, start bigint", *[f"`{name}` {kind}" for name, (kind, _) in outputs.items()]])
    return files.select("file", "start").repartition(max(1, files.count())).mapInArrow(read, schema)
