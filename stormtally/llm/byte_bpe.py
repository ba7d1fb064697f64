"""Byte-level BPE encoding and decoding by replaying the merges over a corpus.

A text is split into pieces by a pattern, and within each piece the pair of
neighbours whose union has the lowest rank is merged until none is left.  Instead
of doing so piece by piece, every task collects the distinct pieces of a block of
documents, indexes the places of every mergeable pair, and applies each merge to
all of its places at once, in order of rank.  Only the pairs on either side of a
merged place are looked up anew.  Each document then takes the ids of its pieces.
"""

from __future__ import annotations

import base64
import functools
import heapq
import itertools
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text whose pieces are encoded together.
BLOCK_CHARS = 16_000_000
#: The index is sorted for so many ranks at a time.
RANKS_AT_ONCE = 1024
#: Places that are put into the index together; temporary arrays are no longer than this.
PLACES_AT_ONCE = 1 << 18


class ByteBpe:
    """Encoder and decoder for a file of base64 tokens and their ranks."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank)
                      for token, rank in map(bytes.split, filter(None, rank_file.splitlines()))}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self._none = max(self.tokens) + 1
        self._bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [(self.ranks[token[:cut]] * self._none + self.ranks[token[cut:]], rank)
                 for token, rank in self.ranks.items() for cut in range(1, len(token))
                 if token[:cut] in self.ranks and token[cut:] in self.ranks]
        keys, merged = np.array(sorted(pairs), np.int64).reshape(-1, 2).T
        self._keys = np.append(keys, np.iinfo(np.int64).max)
        self._merged = np.append(merged, self._none).astype(np.int32)
        #: The rank of the union of any two bytes.
        self._byte_pairs = self._union(np.repeat(self._bytes, 256), np.tile(self._bytes, 256)).astype(np.int32)

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def _union(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's union, or ``_none``."""
        wanted = left.astype(np.int64) * self._none + right
        at = np.searchsorted(self._keys, wanted)
        return np.where((self._keys[at] == wanted) & (right < self._none), self._merged[at], self._none)

    def merge_piece(self, piece: bytes) -> list[int]:
        """One piece on its own, merge by merge."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, self._none), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == self._none:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def merge_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and where each piece's ids begin (one more at the end)."""
        none, n = self._none, sum(map(len, pieces))
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        # Symbols are linked lists within the pieces; place n stands for "outside".
        text = np.frombuffer(b"".join(pieces), np.uint8)
        symbol = np.append(self._bytes[text], np.int32(none))
        after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        after[ends - 1] = n
        before[np.append(0, ends[:-1])] = n
        after[n] = before[n] = n
        union = np.full(n + 1, none, np.int32)
        union[:n - 1] = self._byte_pairs[text[:-1].astype(np.uint16) << 8 | text[1:]]
        union[ends - 1] = none
        alive, odd, index = np.ones(n, bool), [], []
        for start in range(0, n, PLACES_AT_ONCE):
            places = start + np.flatnonzero(union[start:start + PLACES_AT_ONCE] < none)
            index.append(union[places].astype(np.int64) << 32 | places)
        for low in range(0, none, RANKS_AT_ONCE):
            limit = np.int64(min(low + RANKS_AT_ONCE, none)) << 32
            now = np.concatenate([e[e < limit] for e in index])
            index = [np.concatenate([e[e >= limit] for e in index])]
            now.sort()
            now = now[np.append(True, now[1:] != now[:-1])[:len(now)]]  # a place can be listed twice, once by either neighbour
            ranks, places = (now >> 32).astype(np.int32), now.astype(np.int32)
            starts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            lists = {int(ranks[at]): [x] for at, x in zip([0, *starts], np.split(places, starts))} if len(now) else {}
            del now, ranks, places
            queue = list(lists)
            while queue:
                rank = heapq.heappop(queue)
                found = lists.pop(rank)
                at = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
                at = at[union[at] == rank]
                if not len(at):
                    continue
                right = after[at]
                overlap = right[:-1] == at[1:]
                if overlap.any():  # as in "aaa": from the left, every second one of a chain
                    order = np.arange(len(at))
                    first = np.maximum.accumulate(np.where(np.append(False, overlap), 0, order))
                    at = at[(order - first) % 2 == 0]
                    right = after[at]
                symbol[at], alive[right], union[right] = rank, False, none
                beyond = after[right]
                after[at], before[beyond] = beyond, at
                touched = np.concatenate((at, before[at]))
                touched = touched[touched < n]
                fresh = self._union(symbol[touched], symbol[after[touched]])
                union[touched] = fresh
                some = fresh < none
                if not some.any():
                    continue
                touched, fresh = touched[some], fresh[some]
                if (early := fresh < rank).any():  # another order within these pieces: done one by one below
                    odd.append(touched[early])
                    union[touched[early]] = none
                    touched, fresh = touched[~early], fresh[~early]
                soon = fresh < low + RANKS_AT_ONCE
                index.append(fresh[~soon].astype(np.int64) << 32 | touched[~soon])
                for r in np.unique(fresh[soon]).tolist():
                    if r not in lists:
                        lists[r] = []
                        heapq.heappush(queue, r)
                    lists[r].append(touched[soon][fresh[soon] == r])
        counts = np.add.reduceat(alive, np.append(0, ends[:-1])) if n else np.zeros(0, np.int64)
        ids = symbol[:n][alive]
        offsets = np.append(0, np.cumsum(counts))
        if odd:
            parts = np.split(ids, offsets[1:-1])
            for i in np.unique(np.searchsorted(ends, np.concatenate(odd), side="right")).tolist():
                parts[i] = np.array(self.merge_piece(pieces[i]), np.int32)
            ids, offsets = np.concatenate(parts), np.append(0, np.cumsum([len(p) for p in parts]))
        return ids, offsets

    def encode_block(self, texts: Iterable[str | None], pattern: str = PATTERN) -> Iterator[np.ndarray]:
        """The ids of each text; null counts as empty."""
        # The counter, unlike the dictionary's own length, leaves no cycle that keeps the pieces in memory.
        split, known = regex.compile(pattern).findall, defaultdict(itertools.count().__next__)
        found = [np.fromiter(map(known.__getitem__, split(t)), np.int32) if t else np.zeros(0, np.int32) for t in texts]
        if not known:
            yield from found
            return
        ids, offsets = self.merge_pieces([piece.encode() for piece in known])
        for pieces in found:
            starts = offsets[pieces]
            sizes = offsets[pieces + 1] - starts
            shift = starts - (np.cumsum(sizes) - sizes)
            yield ids[np.repeat(shift, sizes) + np.arange(sizes.sum())]


@functools.lru_cache(maxsize=2)
def load(rank_file: bytes) -> ByteBpe:
    """The encoder for a rank file's content, kept while the Python worker lives."""
    return ByteBpe(rank_file)


#: Columns made from a document's ids: their type, and a function of the encoder and the ids.
Outputs = dict[str, tuple[str, Callable[[ByteBpe, np.ndarray], object]]]
TOKEN_IDS: Outputs = {"token_ids": ("array<int>", lambda bpe, ids: ids)}


def encode(docs: DataFrame, rank_path: str, outputs: Outputs = TOKEN_IDS, columns: list[str] | None = None,
           pattern: str = PATTERN) -> DataFrame:
    """``docs`` with columns computed from the token ids of ``text``, by default the ids themselves.

    A null or empty text has no ids.  ``columns`` are the columns of ``docs`` to
    return (all by default); one named like an output gives way to it.  The rank
    file is read here and sent to the executors; it has a fixed size.
    """
    with open(rank_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    carried = [c for c in (columns or docs.columns) if c.lower() not in {o.lower() for o in outputs}]
    given = docs.select(F.struct(*[F.col(f"`{c}`") for c in carried], F.lit(0).alias("_")).alias("doc"), "text")
    schema = ", ".join(f"`{name}` {kind}" for name, (kind, _) in outputs.items())
    functions = [function for _, function in outputs.values()]

    def encoded(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(ranks.value)
        ids = bpe.encode_block((t.as_py() for b in batches for t in b.column(1)), pattern)
        for batch in batches:
            rows = [[f(bpe, own) for f in functions] for _, own in zip(range(batch.num_rows), ids)]
            made = [pa.array(values) for values in zip(*rows)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], names=["doc", *outputs])

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for part in _parts(batch):
                waiting.append(part)
                size += part.column(1).nbytes
                if size >= BLOCK_CHARS:
                    yield from encoded(waiting)
                    waiting, size = [], 0
        if waiting:
            yield from encoded(waiting)

    result = given.mapInArrow(blocks, f"doc {given.schema['doc'].dataType.simpleString()}, {schema}")
    return result.select(*[F.col(f"doc.`{c}`") for c in carried], *[F.col(f"`{o}`") for o in outputs])


def _parts(batch: pa.RecordBatch, rows: int = 1000) -> Iterator[pa.RecordBatch]:
    return (batch.slice(start, rows) for start in range(0, batch.num_rows, rows))
