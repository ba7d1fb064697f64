"""Removal of passages that also stand earlier in the corpus, at any byte position.

A byte goes when it lies in a string of LENGTH bytes that also starts at an earlier
place.  To bring equal strings together without moving all of them, every string is
filed under its anchor: of the GRAM bytes long substrings in it, the one of the
smallest hash.  Neighbouring strings mostly share an anchor and form one stretch.

Stretches with equal content are copies of the first.  Stretches that share an
anchor but differ may still have some strings in common, so their text is fetched,
filed once more by what stands beside the anchor, and put in order by a suffix
array, in which equal strings are neighbours.  A passage that stands in many
documents gives its anchors more stretches than one task should hold; there, every
string is hashed, and Spark finds the earliest place of each hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormtally.llm.storage import stored
from stormtally.llm.suffix_array import suffix_array

LENGTH, GRAM = 100, 40
#: Bytes of text whose anchors are found at once; longer texts are cut into overlapping pieces.
BLOCK = 1 << 21
#: Documents per part of the index.
PART_DOCS = 5_000
#: Up to so many different stretches that share an anchor are put in order together.
GROUP = 1_250
#: In place of the anchor's offset: the stretch is a copy, or one of more than GROUP that share the anchor.
COPY, CROWDED = -1, -2

_FACTOR = 0x9E3779B97F4A7C15
_SYMBOLS = np.random.default_rng(5).integers(0, 2**64, 256, np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Anchors:
    """Finds the stretches of texts; keeps the powers that its rolling hash needs."""

    def __init__(self):
        room = BLOCK + BLOCK // 2
        self._up, self._down = _powers(_FACTOR, room), _powers(pow(_FACTOR, -1, 2**64), room)

    def stretches(self, texts: list[bytes]) -> np.ndarray:
        """For each stretch: anchor hash, content hash, text, start, anchor's offset, length.

        The texts must not hold more than BLOCK and a half bytes together.
        """
        data, sizes = np.frombuffer(b"".join(texts), np.uint8), np.fromiter(map(len, texts), np.int64, len(texts))
        n = len(data)
        if n < LENGTH:
            return np.zeros((6, 0), np.int64)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_SYMBOLS[data] * self._up[:n], out=sums[1:])
        grams = _mixed((sums[GRAM:] - sums[:-GRAM]) * self._down[:n - GRAM + 1])
        # The smallest hash in each window of grams, its place in the low bits; the first of equal ones.
        least = (grams & np.uint64(0xFFFFFFFF << 32)) | np.arange(len(grams), dtype=np.uint64)
        width, span = LENGTH - GRAM + 1, 1
        while span * 2 <= width:
            least, span = np.minimum(least[:-span], least[span:]), span * 2
        if width > span:
            least = np.minimum(least[:span - width], least[width - span:])
        anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        text = np.repeat(np.arange(len(texts)), sizes)[:len(anchor)]
        starts = np.flatnonzero(np.arange(len(anchor)) + LENGTH <= np.cumsum(sizes)[text])
        if not len(starts):
            return np.zeros((6, 0), np.int64)
        anchor, text = anchor[starts], text[starts]
        new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])))
        first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1] + LENGTH
        anchor, text = anchor[new], text[new]
        shape = ((anchor - first) << 16 | last - first).view(np.uint64)
        content = _mixed((sums[last] - sums[first]) * self._down[first] + _mixed(shape))
        begins = np.cumsum(sizes) - sizes
        return np.stack([grams[anchor].view(np.int64), content.view(np.int64), text, first - begins[text],
                         anchor - first, last - first])


def _pieces(texts: Iterable[tuple[int, int, bytes]]) -> Iterator[list[tuple[int, int, int, bytes]]]:
    """Blocks of (doc, mark, offset, piece)."""
    block, size = [], 0
    for doc, mark, text in texts:
        for offset in range(0, max(1, len(text) - LENGTH + 1), BLOCK // 2):
            piece = text[offset:offset + BLOCK // 2 + LENGTH - 1]
            block.append((doc, mark, offset, piece))
            size += len(piece)
            if size >= BLOCK // 2:
                yield block
                block, size = [], 0
    if block:
        yield block


def _sides(text: bytes, start: int, anchor: int, length: int) -> Iterator[tuple[bytes, int, int]]:
    """The stretch as two, with what is filed with each: strings that reach far right of the anchor, and the others."""
    half = (LENGTH - GRAM) // 2
    anchor, end = start + anchor, start + length
    right = max(start, anchor - (LENGTH - GRAM - half))
    if right + LENGTH <= end:
        yield b"r" + text[anchor:anchor + GRAM + half], right, end
    left = min(end, right - 1 + LENGTH) if right > start else start
    if start + LENGTH <= left:
        yield b"l" + text[right - 1:anchor + GRAM], start, left


def _repeated(stretches: list[tuple[int, int, int, bytes]]) -> Iterator[tuple[int, int, int, int]]:
    """Spans (doc, mark, start, stop) of strings that stand earlier in these (doc, mark, start, text)."""
    stretches = sorted(stretches)
    first: dict[bytes, tuple[int, int, int]] = {}
    for doc, mark, start, text in stretches:
        own = first.setdefault(text, (doc, mark, start))
        if (doc, start) > (own[0], own[2]):
            yield doc, mark, start, start + len(text)
    if len(first) < 2:
        return
    joined = b"".join(first)
    owners, ends = [], []
    for text, place in first.items():
        owners += [place] * len(text)
        ends.append((ends[-1] if ends else 0) + len(text))
    begins = dict(zip(first, [0, *ends]))
    valid = bytearray(len(joined))
    for text, begin in begins.items():
        valid[begin:begin + len(text) - LENGTH + 1] = b"\1" * (len(text) - LENGTH + 1)
    offset = [i - b for text, b in begins.items() for i in range(b, b + len(text))]

    def place(i: int) -> tuple[int, int]:
        return owners[i][0], owners[i][2] + offset[i]

    order = [i for i in suffix_array([b + 1 for b in joined] + [0])[1:] if valid[i]]
    at = 0
    while at < len(order):
        string, stop = joined[order[at]:order[at] + LENGTH], at + 1
        while stop < len(order) and joined.startswith(string, order[stop]):
            stop += 1
        if stop - at > 1:
            earliest = min(map(place, order[at:stop]))
            for i in order[at:stop]:
                if place(i) > earliest:
                    yield owners[i][0], owners[i][1], place(i)[1], place(i)[1] + LENGTH
        at = stop


def _united(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The maximal runs that overlapping or touching spans cover."""
    runs: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(stop, runs[-1][1]))
        else:
            runs.append((start, stop))
    return runs


def remove_repeats(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``docs`` with what is left of ``text``: n_bytes, removed (start, stop) and kept, in UTF-8 bytes.

    Earlier means a smaller doc_id, or an earlier start in the same document; null
    doc_ids come first, and rows that share a doc_id count as one document.  A null
    text counts as empty.  ``kept`` is binary because a removed string can end within
    a character.  ``columns`` are the columns of ``docs`` to return (all by default);
    one named like an added column gives way to it.
    """
    added = ("n_bytes", "removed", "kept")
    carried = [c for c in (columns or docs.columns) if c.lower() not in added]
    # A document is found again by its id and a few bits of its text.
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 63))).alias("own"),
                        F.pmod(F.xxhash64("text"), F.lit(1 << 16)).alias("mark"),
                        F.struct(*[F.col(f"`{c}`") for c in carried], F.lit(0).alias("_")).alias("doc"), "text")
    parts = max(1, docs.count() // PART_DOCS)

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors()
        texts = ((own.as_py(), mark.as_py(), (text.as_py() or "").encode()) for b in batches for own, mark, text in zip(*b.columns))
        for block in _pieces(texts):
            gram, content, text, start, anchor, length = anchors.stretches([piece for *_, piece in block])
            own, mark, offset = np.array([b[:3] for b in block], np.int64).T
            shape = (gram & 0xFFFFFFFF) << 32 | mark[text] << 16 | anchor << 8 | length
            part = (gram.view(np.uint64) >> np.uint64(32)) % np.uint64(parts)
            by_part = np.argsort(part, kind="stable")
            present, cuts = np.unique(part[by_part], return_index=True)
            entries = np.stack([shape, content, own[text], start + offset[text]])[:, by_part]
            yield pa.record_batch([pa.array(present.astype(np.int64)), pa.array(
                [e.tobytes() for e in np.split(entries, cuts[1:], axis=1)][:len(present)], pa.binary())], names=["part", "entries"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blobs: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for part, blob in zip(*(c.to_pylist() for c in batch.columns)):
                blobs.setdefault(part, []).append(np.frombuffer(blob, np.int64).reshape(4, -1))
        for part in list(blobs):
            shape, content, own, start = np.concatenate(blobs.pop(part), axis=1)
            gram = shape >> 32
            at = np.lexsort((start, own, content, gram))
            shape, content, own, start, gram = shape[at], content[at], own[at], start[at], gram[at]
            new_gram = np.append(True, gram[1:] != gram[:-1])
            new = new_gram | np.append(True, content[1:] != content[:-1])
            first = np.flatnonzero(new)[np.cumsum(new) - 1]
            later = (own != own[first]) | (start != start[first])
            kinds = np.add.reduceat(new, np.flatnonzero(new_gram)) if len(new) else new
            kinds = kinds[np.cumsum(new_gram) - 1]
            length, anchor = shape & 0xFF, np.where(kinds > GROUP, CROWDED, shape >> 8 & 0xFF)
            for chosen, offset in ((later, np.full(len(at), COPY)), (new & (kinds > 1), anchor)):
                rows = np.flatnonzero(chosen)
                for some in np.split(rows, range(100_000, len(rows), 100_000)):
                    yield pa.record_batch([pa.array(c[some]) for c in (
                        own, shape >> 16 & 0xFFFF, start, start + length, offset)], names=["own", "mark", "start", "stop", "anchor"])

    spans = "own bigint, mark bigint, start bigint, stop bigint"
    found = stored(keyed.select("own", "mark", "text").mapInArrow(index, "part bigint, entries binary")
                   .repartition(parts, "part").mapInArrow(compare, f"{spans}, anchor bigint"), "stretches")

    def listed(rows: DataFrame, *fields: str) -> DataFrame:
        return (rows.groupBy(F.col("own").alias("of"), F.col("mark").alias("of_mark"))
                .agg(F.collect_list(F.struct(*fields)).alias("list")))

    def given(lists: DataFrame) -> DataFrame:
        return keyed.join(lists, (F.col("own") == F.col("of")) & (F.col("mark") == F.col("of_mark")), "left").select(
            "own", "mark", "doc", "text", "list")

    def fetch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for own, mark, _, text, listing in zip(*batch.columns):
                if listing.is_valid:
                    data = (text.as_py() or "").encode()
                    for s in listing.as_py():
                        for key, start, stop in _sides(data, s["start"], s["anchor"], s["stop"] - s["start"]):
                            group = int.from_bytes(hashlib.blake2b(key, digest_size=8).digest(), "little", signed=True)
                            rows.append((group, own.as_py(), mark.as_py(), start, data[start:stop]))
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], names=["side", "own", "mark", "start", "content"])

    def order(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans_of(group: list[tuple]) -> list[tuple[int, int, int, int]]:
            by_doc: dict[tuple[int, int], list[tuple[int, int]]] = {}
            for own, mark, start, stop in _repeated(group) if len(group) > 1 else ():
                by_doc.setdefault((own, mark), []).append((start, stop))
            return [(*doc, *run) for doc, runs in by_doc.items() for run in _united(runs)]

        side, group, out = None, [], []
        for batch in batches:
            for key, *stretch in zip(*(c.to_pylist() for c in batch.columns)):
                if key != side:
                    out += spans_of(group)
                    side, group = key, []
                group.append(tuple(stretch))
            if out:
                yield pa.record_batch([pa.array(c) for c in zip(*out)], names=["own", "mark", "start", "stop"])
                out = []
        if out := spans_of(group):
            yield pa.record_batch([pa.array(c) for c in zip(*out)], names=["own", "mark", "start", "stop"])

    partly = (given(listed(found.where("anchor >= 0"), "start", "stop", "anchor"))
              .mapInArrow(fetch, "side bigint, own bigint, mark bigint, start bigint, content binary")
              .repartition("side").sortWithinPartitions("side").mapInArrow(order, spans))

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c) for c in zip(*rows)], names=["string", "own", "mark", "start"])

        rows = []
        for batch in batches:
            for own, mark, _, text, listing in zip(*batch.columns):
                data, own, mark = text.as_py().encode(), own.as_py(), mark.as_py()
                for s in listing.as_py():
                    rows += [(hashlib.blake2b(data[i:i + LENGTH], digest_size=16).digest(), own, mark, i)
                             for i in range(s["start"], s["stop"] - LENGTH + 1)]
                    if len(rows) >= 50_000:
                        yield block(rows)
                        rows = []
        if rows:
            yield block(rows)

    crowded = found.where(F.col("anchor") == CROWDED)
    if not crowded.isEmpty():
        strings = (given(listed(crowded, "start", "stop")).where("list is not null")
                   .mapInArrow(hashed, "string binary, own bigint, mark bigint, start bigint"))
        place = F.struct("own", "start")
        # Stored, so that Spark knows its size: a small table is sent to all tasks, a common string in a large one is split.
        earliest = stored(strings.groupBy("string").agg(F.min(place).alias("earliest"), F.count("*").alias("n"))
                          .where("n > 1").select("string", "earliest"), "strings")
        partly = partly.unionByName(strings.join(earliest, "string").where(place > F.col("earliest")).select(
            "own", "mark", "start", (F.col("start") + LENGTH).alias("stop")))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, listing in zip(batch.column(3), batch.column(4)):
                data = (text.as_py() or "").encode()
                runs = _united((s["start"], s["stop"]) for s in listing.as_py() or ())
                sizes.append(len(data))
                removed.append([{"start": a, "stop": b} for a, b in runs])
                kept.append(b"".join(data[a:b] for a, b in zip([0, *[r[1] for r in runs]], [*[r[0] for r in runs], len(data)])))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.record_batch([batch.column(2), pa.array(sizes, pa.int64()), pa.array(removed, kind),
                                   pa.array(kept, pa.binary())], names=["doc", *added])

    covered = found.where(F.col("anchor") == COPY).select("own", "mark", "start", "stop").unionByName(partly)
    kind = keyed.schema["doc"].dataType.simpleString()
    return given(listed(covered, "start", "stop")).mapInArrow(
        cut, f"doc {kind}, n_bytes bigint, removed array<struct<start: bigint, stop: bigint>>, kept binary").select(
        *[F.col(f"doc.`{c}`") for c in carried], *added)
