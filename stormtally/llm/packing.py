"""Packing of tokenised documents into training sequences of a fixed length.

Documents are encoded and cut only where they are longer than a sequence.  The
pieces then meet in random order, and each goes to the open sequence in which it
leaves the least room (best fit).  A task keeps a fixed number of sequences open;
if one more is needed, the fullest is closed.  Free room is looked up in a bitset:
bit r stands for an open sequence with room for r tokens, so the best fit for a
piece is the lowest bit from its length on.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormtally.llm.storage import stored
from stormtally.llm.word_ids import load

TEXTS_AT_ONCE = 500
#: Sequences that a task keeps open.
OPEN = 256
#: Pieces that one task packs.  Each task can leave OPEN sequences partly filled.
PIECES = 2_000_000

#: Columns made from a piece's ids: their type, and a function of the ids.
Outputs = dict[str, tuple[str, Callable[[np.ndarray], object]]]
TOKEN_IDS: Outputs = {"token_ids": ("array<bigint>", lambda ids: ids.astype(np.int64))}


class OpenSequences:
    """The sequences that still take pieces, by the room that is left in them."""

    def __init__(self, size: int, limit: int):
        self._size, self._limit = size, limit
        self._rooms = 0
        self._open: dict[int, list[int]] = {}
        self._count = self._next = 0

    def _take(self, room: int) -> int:
        same = self._open[room]
        number = same.pop()
        if not same:
            self._rooms ^= 1 << room
        self._count -= 1
        return number

    def _keep(self, number: int, room: int) -> None:
        self._open.setdefault(room, []).append(number)
        self._rooms |= 1 << room
        self._count += 1

    def place(self, length: int) -> tuple[int, int]:
        """The number of the sequence that takes a piece of ``length``, and where in it the piece begins."""
        fitting = self._rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = self._take(room)
        else:
            room, number = self._size, self._next
            self._next += 1
        if room > length:
            self._keep(number, room - length)
            if self._count > self._limit:  # close the fullest
                self._take((self._rooms & -self._rooms).bit_length() - 1)
        return number, self._size - room


def cut(docs: DataFrame, tokenizer_path: str, end_id: int, size: int = 4096, outputs: Outputs = TOKEN_IDS) -> DataFrame:
    """The pieces of every document: doc_id, piece (from 0), start, length and ``outputs``.

    A document is its ids and ``end_id``, so that a null or empty text has one
    token.  ``start`` counts the document's ids before the piece.  Rows that repeat a
    doc_id, or have none, are documents of their own.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(json.dumps(json.load(file)))
    functions = [function for _, function in outputs.values()]

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load(tokenizer.value)
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                doc_ids, texts = batch.slice(first, TEXTS_AT_ONCE).columns
                ids, ends = encoder.encode(texts)
                ids = np.insert(ids, ends[1:], end_id)
                ends += np.arange(len(ends))
                pieces = -(-np.diff(ends) // size)
                owner = np.repeat(np.arange(len(pieces)), pieces)
                number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = number * size
                length = np.minimum(size, np.diff(ends)[owner] - start)
                at = ends[owner] + start
                own = [ids[a:a + n] for a, n in zip(at.tolist(), length.tolist())]
                yield pa.record_batch([doc_ids.take(pa.array(owner)), pa.array(number, pa.int32()), pa.array(start), pa.array(length),
                                       *[pa.array([f(i) for i in own]) for f in functions]],
                                      names=["doc_id", "piece", "start", "length", *outputs])

    schema = ", ".join(["doc_id bigint, piece int, start bigint, length bigint",
                        *[f"`{name}` {kind}" for name, (kind, _) in outputs.items()]])
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(encoded, schema)


def pack(pieces: DataFrame, size: int = 4096, limit: int = OPEN) -> DataFrame:
    """``pieces`` with the sequence that each lies in (sequence_id) and its place there (offset).

    ``pieces`` needs the columns doc_id, piece and length, at most ``size``; columns
    named like the added ones give way to them.  Sequences have no gaps.  ``pieces``
    are read twice, so they should be stored.
    """
    pieces = pieces.drop("sequence_id", "offset")
    tasks = -(-pieces.count() // PIECES) or 1
    mixed = F.xxhash64(*pieces.columns)

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, task = OpenSequences(size, limit), TaskContext.get().partitionId() << 40
        for batch in batches:
            numbers, offsets = zip(*map(sequences.place, batch.column("length").to_pylist())) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([task + n for n in numbers], pa.int64()), pa.array(offsets, pa.int64())],
                names=[*batch.schema.names, "sequence_id", "offset"])

    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema], "sequence_id bigint, offset bigint"])
    # The order is the same whenever a task is run again.
    return (pieces.repartition(tasks, mixed).sortWithinPartitions(mixed, "doc_id", "piece", "length")
            .mapInArrow(placed, schema))


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, size: int = 4096,
                   outputs: Outputs = TOKEN_IDS) -> DataFrame:
    """All ``docs`` (doc_id, text) as pieces of sequences of at most ``size`` tokens."""
    return pack(stored(cut(docs, tokenizer_path, end_id, size, outputs), "pieces"), size)
