"""Exact join of documents whose sets of word shingles are similar.

Two documents link when the Jaccard similarity of their sets reaches a threshold.
All shingles have one global order, rare ones first; sets that link share one of
the first few shingles of either, so only these are indexed.  Equal sets count
as one from the start.

Sets in one index list are not compared pair by pair.  At first each set is
compared with a few others, the most central ones of its lists.  From
these answers follow most others: sets joined through a common neighbour need no
comparison, and two sets whose similarity to the same neighbour differs by more
than the threshold allows can't link.  The lists are then walked once more for
what remains, with blocks of entries skipped whose position in their sets rules
out a large enough overlap.

Every set also has a sketch: a row of bits of which each shingle flips one.  Two sets
differ in at least as many shingles as their sketches do in bits, so most pairs of a
crowded list are ruled out without their sets, and no link is.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormtally.llm.components import components
from stormtally.llm.storage import stored

WORDS = 5
SIMILARITY = 75
#: Counters of the shingle frequencies; more only sharpen the order, and with it the speed.
COUNTERS = 1 << 24
COUNTER_ROWS = 64
#: Bits of the filter for sets whose shingles are needed again.
FILTER_BITS = 1 << 26
#: Documents per part of the index.
PART_DOCS = 5_000
#: Entries of an index list that are tested together.
BLOCK = 256
TEXTS_AT_ONCE = 1_000
#: Central sets of each index list, and how many of them a set is compared with at first.
CENTRES = 3
#: Numbers of 64 bits that make up a set's sketch.
SKETCH = [f"bits_{i}" for i in range(4)]
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    state = (state ^ values) * MIX
    return state ^ (state >> np.uint64(29))


def shingle_sets(texts: Iterable[str | None], words: int = WORDS) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes.

    Words are what ASCII white space divides, A-Z in lower case.  A text of fewer
    words has one shingle, all of them; one without words, or null, has none.
    Hashes of words agree between processes because Spark fixes their seed.
    """
    texts = list(texts)
    if len(texts) > TEXTS_AT_ONCE:
        return [s for start in range(0, len(texts), TEXTS_AT_ONCE)
                for s in shingle_sets(texts[start:start + TEXTS_AT_ONCE], words)]
    split = [(t or "").encode().lower().split() for t in texts]
    sizes = np.array([len(s) for s in split])
    ends = np.cumsum(sizes)
    hashes = np.fromiter((hash(w) for s in split for w in s), np.int64, ends[-1] if len(ends) else 0).view(np.uint64)
    rolled = np.full(max(0, len(hashes) - words + 1), words, np.uint64)
    for k in range(words):
        rolled = _mixed(rolled, hashes[k:k + len(rolled)])
    sets = []
    for size, end in zip(sizes.tolist(), ends.tolist()):
        if size >= words:
            sets.append(np.unique(rolled[end - size:end - words + 1]))
        else:
            short = np.full(min(size, 1), size, np.uint64)
            for value in hashes[end - size:end]:
                short = _mixed(short, value)
            sets.append(short)
    return sets


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in steps of TEXTS_AT_ONCE, so that few sets are in memory together."""
    return (b.slice(start, TEXTS_AT_ONCE) for b in batches for start in range(0, b.num_rows, TEXTS_AT_ONCE))


def _node(shingles: np.ndarray) -> int:
    """One number for a set: equal sets have the same, and no two others in practice."""
    return hash(shingles.tobytes())


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """The parity of the shingles that fall on each bit, as 64-bit numbers."""
    bits = 64 * len(SKETCH)
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _counts(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """In how many of the texts the shingles of each counter stand, as COUNTER_ROWS packed rows."""
    counts = np.zeros(COUNTERS, np.uint32)
    for some in _slices(batches):
        for shingles in shingle_sets(some.column(0).to_pylist(), words):
            np.add.at(counts, (shingles % np.uint64(COUNTERS)).astype(np.int64), 1)
    rows = counts.reshape(COUNTER_ROWS, -1)
    yield pa.record_batch([pa.array(range(COUNTER_ROWS)), pa.array([zlib.compress(r.tobytes(), 1) for r in rows])],
                          names=["row", "counts"])


def _frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """How common a shingle is, from 0 to 255, by its hash modulo COUNTERS.

    A counter holds in how many of all ``docs`` its shingles stand; the result grows with its logarithm.
    """
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, counts in zip(*(c.to_pylist() for c in batch.columns)):
                sums[row] = sums.get(row, 0) + np.frombuffer(zlib.decompress(counts), np.uint32).astype(np.int64)
        levels = [np.minimum(16 * np.log2(1 + s), 255).astype(np.uint8).tobytes() for s in sums.values()]
        yield pa.record_batch([pa.array(list(sums), pa.int64()), pa.array(levels, pa.binary())],
                              names=["row", "counts"])

    schema = "row bigint, counts binary"
    total = np.zeros((COUNTER_ROWS, COUNTERS // COUNTER_ROWS), np.uint8)
    counted = docs.select("text").mapInArrow(lambda batches: _counts(batches, words), schema)
    for row, counts in counted.repartition("row").mapInArrow(add, schema).collect():
        total[row] = np.frombuffer(counts, np.uint8)
    return total.ravel()


def _index(docs: DataFrame, similarity: int, words: int) -> DataFrame:
    """The sets of all documents, and the index lists that hold more than one set.

    Rows with a ``shingle`` are entries of its list: the set's node, its size and
    the shingle's position in it.  The others are documents: id, node, size and sketch.
    """
    order = docs.sparkSession.sparkContext.broadcast(_frequencies(docs, words))
    parts = max(1, docs.count() // PART_DOCS)
    names = ["part", "id", "node", "size", "shingle", "position", "entries", *SKETCH]
    types = [pa.int64()] * 6 + [pa.binary()] + [pa.int64()] * len(SKETCH)

    def rows(**columns) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        return pa.record_batch([pa.nulls(n, t) if c not in columns else columns[c] if isinstance(columns[c], pa.Array)
                                else pa.array(columns[c], t) for c, t in zip(names, types)], names=names)

    def entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level, done, before = order.value, set(), 0
        for some in _slices(batches):
            sets = shingle_sets(some.column(1).to_pylist(), words)
            nodes = [_node(s) if len(s) else None for s in sets]
            found = []
            for node, shingles in zip(nodes, sets):
                if node is None or node in done:
                    continue
                done.add(node)
                n = len(shingles)
                ordered = shingles[np.argsort(level[(shingles % np.uint64(COUNTERS)).astype(np.int64)], kind="stable")]
                first = ordered[:n - -(-similarity * n // 100) + 1]
                found.append(np.stack([first.view(np.int64), np.full(len(first), node), np.full(len(first), n),
                                       np.arange(len(first))]))
            own = np.arange(before, before + len(sets)) % parts  # spreads the documents' own rows
            before += len(sets)
            sketches = np.array([_sketch(s) for s in sets], np.int64).reshape(len(sets), len(SKETCH))
            yield rows(part=own, id=some.column(0), node=nodes, size=[len(s) for s in sets], **dict(zip(SKETCH, sketches.T)))
            if found:
                all_found = np.concatenate(found, axis=1)
                part = (all_found[0].view(np.uint64) >> np.uint64(20)) % np.uint64(parts)
                by_part = np.argsort(part, kind="stable")
                present, starts = np.unique(part[by_part], return_index=True)
                blobs = np.split(all_found[:, by_part], starts[1:], axis=1)
                yield rows(part=present.astype(np.int64), entries=[b.tobytes() for b in blobs])

    def lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_part: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            packed = batch.column(6).is_valid()
            yield batch.filter(pc.invert(packed))
            for part, blob in zip(batch.column(0).filter(packed).to_pylist(), batch.column(6).filter(packed).to_pylist()):
                by_part.setdefault(part, []).append(np.frombuffer(blob, np.int64).reshape(4, -1))
        for part in list(by_part):
            shingle, node, size, position = np.concatenate(by_part.pop(part), axis=1)
            at = np.lexsort((node, shingle))
            new = np.append(True, (shingle[at[1:]] != shingle[at[:-1]]) | (node[at[1:]] != node[at[:-1]]))
            at = at[new]
            same = shingle[at[1:]] == shingle[at[:-1]]
            at = at[np.append(False, same) | np.append(same, False)]
            for start in range(0, len(at), 100_000):
                some = at[start:start + 100_000]
                yield rows(shingle=shingle[some], node=node[some], size=size[some], position=position[some])

    schema = "part bigint, id bigint, node bigint, size bigint, shingle bigint, position bigint, entries binary, " + ", ".join(
        f"{bits} bigint" for bits in SKETCH)
    packed = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(entries, schema)
    return stored(packed.repartition(parts, "part").mapInArrow(lists, schema).drop("part", "entries"), "shingle-index")


def _compared(pairs: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """The distinct ``pairs`` (a, b) with the overlap and the union of their sets.

    The sets are made again from their texts, but only those that are needed: a
    filter of fixed size tells every task which nodes may be among the pairs.
    """
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    place = F.pmod("node", F.lit(FILTER_BITS))
    rows = nodes.groupBy((place / 64).cast("int").alias("row")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(node, {FILTER_BITS}) % 64 as int))")).alias("bits")).collect()
    needed = np.zeros(FILTER_BITS // 64, np.int64)
    for row, bits in rows:
        needed[row] = bits
    needed = docs.sparkSession.sparkContext.broadcast(needed)

    def shingled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for some in _slices(batches):
            found = {}
            for shingles in shingle_sets(some.column(0).to_pylist(), words):
                node = _node(shingles) if len(shingles) else None
                if node is not None and node not in done and needed.value[
                        node % FILTER_BITS // 64] >> node % FILTER_BITS % 64 & 1:
                    found[node] = shingles.view(np.int64)
            done.update(found)
            yield pa.record_batch([pa.array(list(found), pa.int64()),
                                   pa.array(list(found.values()), pa.list_(pa.int64()))], names=["node", "shingles"])

    sets = (docs.select("text").mapInArrow(shingled, "node bigint, shingles array<bigint>")
            .groupBy("node").agg(F.first("shingles").alias("shingles")))
    first, second = (sets.select(F.col("node").alias(n), F.col("shingles").alias(f"in_{n}")) for n in ("a", "b"))
    shared = F.size(F.array_intersect("in_a", "in_b")).cast("bigint")
    return (pairs.select("a", "b").distinct().join(first, "a").join(second, "b").select("a", "b", shared.alias("shared"), (
        F.size("in_a") + F.size("in_b") - shared).alias("together")))


def _early_lists(size: np.ndarray, other: np.ndarray, similarity: int) -> tuple[np.ndarray, np.ndarray]:
    """In how many index lists two sets of these sizes stand together early if they link, and what early means.

    Of the shingles they share, in order, all but the last few lie within the indexed
    part of both.  A quarter of these is asked for: each of them has so many shared ones
    after it that it stands at least the second result before the end of either set.
    Common shingles come late, so lists of common ones leave few pairs.
    """
    overlap = -(-similarity * (size + other) // (100 + similarity))
    indexed = overlap + similarity * np.maximum(size, other) // -100 + 1
    asked = 1 + (indexed - 1) // 4
    return asked, overlap - asked + 1


def _open_pairs(run: np.ndarray, similarity: int) -> Iterator[np.ndarray]:
    """The pairs (a, b) of one index list that the answers so far leave open.

    The list is sorted by size; its rows are node, size, position, root, neighbour,
    similarity to the neighbour in millionths, and the sketch.
    """
    blocks = [run[:, s:s + BLOCK] for s in range(0, run.shape[1], BLOCK)]
    for i, a in enumerate(blocks):
        for b in blocks[i:]:
            if similarity * b[1, 0] > 100 * a[1, -1]:
                break  # all further sets are too large for these
            apart = max(b[2].min() - a[2].max(), a[2].min() - b[2].max(), 0)
            overlap = min(a[1, -1], b[1, -1] - apart)
            if overlap * (100 + similarity) < similarity * (a[1, 0] + b[1, 0]):
                continue  # their positions are too far apart
            x, y = a[:6, :, None], b[:6, None, :]
            overlap = np.minimum(x[2], y[2]) + np.minimum(x[1] - x[2], y[1] - y[2])
            possible = overlap * (100 + similarity) >= similarity * (x[1] + y[1])
            # Similarities to the same set bound the one between the two; what was compared is known.
            possible &= (x[4] != y[4]) | (np.abs(x[5] - y[5]) <= (100 - similarity) * 10_000 + 1)
            possible &= (x[3] != y[3]) & (x[4] != y[0]) & (y[4] != x[0])
            at_a, at_b = np.nonzero(possible)
            differing = np.bitwise_count((a[6:, at_a] ^ b[6:, at_b]).view(np.uint64)).sum(axis=0, dtype=np.int64)
            kept = differing * (100 + similarity) <= (100 - similarity) * (a[1, at_a] + b[1, at_b])
            lists, before_end = _early_lists(a[1, at_a], b[1, at_b], similarity)
            kept &= np.minimum(a[1, at_a] - a[2, at_a], b[1, at_b] - b[2, at_b]) >= before_end
            at_a, at_b = at_a[kept], at_b[kept]
            yield np.vstack((np.sort(np.stack([a[0, at_a], b[0, at_b]]), axis=0), lists[kept]))


def _walk(batches: Iterable[pa.RecordBatch], similarity: int) -> Iterator[pa.RecordBatch]:
    """Open pairs of all index lists; the rows come sorted by shingle, then size."""
    def found(table: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.append(True, table[0, 1:] != table[0, :-1]))
        pairs = [p for run in np.split(table[1:], starts[1:], axis=1) if run[3].min() != run[3].max()
                 for p in _open_pairs(run, similarity)]
        if pairs:
            (a, b, least), lists = np.unique(np.concatenate(pairs, axis=1), axis=1, return_counts=True)
            yield pa.record_batch([pa.array(c) for c in (a, b, least, lists)], names=["a", "b", "least", "lists"])

    kept = np.zeros((7 + len(SKETCH), 0), np.int64)
    for batch in batches:
        table = np.concatenate([kept, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])], axis=1)
        last = np.flatnonzero(table[0] == table[0, -1])[0]  # the last list may go on in the next batch
        kept = table[:, last:]
        if last:
            yield from found(table[:, :last])
    if kept.shape[1]:
        yield from found(kept)


def similar_documents(docs: DataFrame, similarity: int = SIMILARITY, words: int = WORDS) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id reachable over links.  Documents without
    words have no shingles and link with nothing, not even each other; a null text
    counts as empty.  Rows with a null doc_id link like others, but give their id
    to a component only where it has no other.
    """
    index = _index(docs, similarity, words)
    entries = index.where("shingle IS NOT NULL").select("shingle", "node", "size", "position")
    documents = index.where("shingle IS NULL").select("id", "node", "size", *SKETCH)
    sketches = documents.where("node IS NOT NULL").groupBy("node").agg(*[F.first(bits).alias(bits) for bits in SKETCH])
    nodes = documents.where("node IS NOT NULL").groupBy("node").agg(F.min("id").alias("id"))
    # Each set is compared with a few central ones: those whose shingles the most sets share.
    central = entries.join(entries.groupBy("shingle").agg(F.count("*").alias("sets")), "shingle").groupBy("node").agg(
        F.sum("sets").alias("standing"))
    ranked = stored(entries.join(central, "node"), "ranked-entries")
    top = Window.partitionBy("shingle").orderBy(F.desc("standing"), F.desc("node"))
    centres = ranked.withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= CENTRES).select(
        "shingle", F.col("node").alias("centre"), F.col("size").alias("its_size"), F.col("standing").alias("its_standing"))
    least, most = F.least("size", "its_size"), F.greatest("size", "its_size")
    hoped = ((least + most) * similarity / (100 + similarity) - most * similarity / 100) / 2
    differing = sum(F.bit_count(F.col(bits).bitwiseXOR(F.col(f"its_{bits}"))) for bits in SKETCH)
    its_sketches = sketches.withColumnsRenamed({"node": "centre"} | {bits: f"its_{bits}" for bits in SKETCH})
    best = Window.partitionBy("node").orderBy(F.desc("lists"), "centre")
    asked = stored(
        ranked.join(centres, "shingle").where(least * 100 >= most * similarity)
        .where(F.struct("standing", "node") < F.struct("its_standing", "centre"))
        .groupBy("node", "centre", "size", "its_size").agg(F.count("*").alias("lists")).where(F.col("lists") >= hoped)
        .join(its_sketches, "centre").join(sketches, "node")
        .where(differing * (100 + similarity) <= (least + most) * (100 - similarity))
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= CENTRES)
        .select(F.col("node").alias("a"), F.col("centre").alias("b")), "first-pairs")

    links = F.col("shared") * 100 >= F.col("together") * similarity
    answers = stored(_compared(asked, docs, words), "answers")
    near = answers.where(links).select("a", "b")
    roots = components(near)
    known = answers.groupBy(F.col("a").alias("node")).agg(
        F.max(F.struct(F.expr("1000000L * shared div together").alias("likeness"), F.col("b").alias("neighbour"))).alias("most")
    ).select("node", "most.neighbour", "most.likeness")
    open_lists = (entries.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
                  .join(known, "node", "left").join(sketches, "node"))
    several = open_lists.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where(
        "low != high").select("shingle")
    rest = (open_lists.join(several, "shingle", "left_semi")
            .select("shingle", "node", "size", "position", "root", F.coalesce("neighbour", "node").alias("neighbour"),
                    F.coalesce("likeness", F.lit(1_000_000)).alias("likeness"), *SKETCH)
            .repartition("shingle").sortWithinPartitions("shingle", "size", "position")
            .mapInArrow(lambda batches: _walk(batches, similarity), "a bigint, b bigint, least bigint, lists bigint")
            .groupBy("a", "b").agg(F.max("least").alias("least"), F.sum("lists").alias("lists")).where("lists >= least"))
    more = _compared(stored(rest, "open-pairs"), docs, words).where(links).select("a", "b")
    roots = components(near.union(more))
    grouped = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest_id = grouped.groupBy("root").agg(F.min("id").alias("component_id"))
    labelled = grouped.join(smallest_id, "root").select(F.col("node").alias("of_node"), "component_id")
    return documents.join(labelled, F.col("node") == F.col("of_node"), "left").select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"))


def drop_similar(docs: DataFrame, similarity: int = SIMILARITY, words: int = WORDS) -> DataFrame:
    """``docs`` with one row of each group of linked documents, that of the smallest doc_id.

    A doc_id stands for one document: its rows stay or go together.  Documents
    without words and rows without a doc_id stay.
    """
    marked = similar_documents(docs, similarity, words)
    dropped = marked.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
