"""Stretches of a text that repeat with a period, such as a phrase said over and over.

A run is a stretch of consecutive words, at least EXPONENT times as long as its
smallest period and at least LENGTH words, that cannot be extended with the same
period.  Every run holds a Lyndon word of one period's length that is the longest
one at its start, for the usual order of words or the opposite one.  So the longest
Lyndon word at each place is a candidate, and two questions settle it: how far do the
words here and one period later agree, forwards and backwards?  Suffix trees of the
text and of its reversal answer both at once, as the depth of the lowest common
ancestor of two leaves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXPONENT, LENGTH = 4, 6
TEXTS_AT_ONCE = 500
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


class SuffixTree:
    """Ukkonen's suffix tree of a row of numbers from 1 on, with its end marked by a 0."""

    def __init__(self, numbers: list[int]):
        text = self._text = [*numbers, 0]
        self._size, self._width = len(text), max(text) + 1
        begin, end, link, child = [0], [0], [0], {}
        size, width = self._size, self._width
        node = edge = length = waiting = 0
        for i, symbol in enumerate(text):
            waiting, unlinked = waiting + 1, 0
            while waiting:
                if not length:
                    edge = i
                key = node * width + text[edge]
                below = child.get(key)
                if below is None:
                    child[key] = len(begin)
                    begin.append(i)
                    end.append(size)
                    link.append(0)
                    if unlinked:
                        link[unlinked] = node
                    unlinked = 0
                else:
                    first = begin[below]
                    if length >= end[below] - first:
                        step = end[below] - first
                        node, edge, length = below, edge + step, length - step
                        continue
                    if text[first + length] == symbol:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    middle = child[key] = len(begin)
                    begin += (first, i)
                    end += (first + length, size)
                    link += (0, 0)
                    begin[below] = first + length
                    child[middle * width + text[first + length]] = below
                    child[middle * width + symbol] = middle + 1
                    if unlinked:
                        link[unlinked] = middle
                    unlinked = middle
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        keys = np.fromiter(child, np.int64, len(child))
        order = np.argsort(keys)
        parents = keys[order] // width
        self._below = np.fromiter(child.values(), np.int64, len(child))[order].tolist()
        self._ranges = np.searchsorted(parents, np.arange(len(begin) + 1)).tolist()
        self._lengths = (np.array(end) - np.array(begin)).tolist()
        self._marked = (keys[order] % width == 0).tolist()

    def tour(self, opposite: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes in the order of an Euler tour, and the least depth passed before each.

        Children are visited in order of their first number, or in the ``opposite``
        order; the end of the text comes first in both.
        """
        suffixes, depths, least = [], [], 0
        below, ranges, lengths, marked, size = self._below, self._ranges, self._lengths, self._marked, self._size
        stack = [(0, 0, 0)]
        while stack:
            node, depth, above = stack.pop()
            least = min(least, above)
            low, high = ranges[node], ranges[node + 1]
            if low == high:
                suffixes.append(size - depth)
                depths.append(least)
                least = depth
                continue
            children = below[low:high]
            if not opposite:
                children.reverse()
            elif marked[low]:
                children = children[1:] + children[:1]
            stack += [(c, depth + lengths[c], depth) for c in children]
        return np.array(suffixes), np.array(depths)


class CommonPrefixes:
    """How far the suffixes at two places agree, in constant time."""

    def __init__(self, tour: tuple[np.ndarray, np.ndarray]):
        suffixes, depths = tour
        self._rank = np.empty(len(suffixes), np.int64)
        self._rank[suffixes] = np.arange(len(suffixes))
        self._least = [depths.astype(np.int32)]
        while (step := 1 << len(self._least) - 1) * 2 <= len(depths):
            self._least.append(np.minimum(self._least[-1][:-step], self._least[-1][step:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For places ``a`` and ``b``, different in each pair."""
        low, high = np.sort([self._rank[a], self._rank[b]], axis=0)
        level = np.frexp(high - low)[1] - 1
        common = np.empty(len(a), np.int64)
        for one in np.unique(level):
            at = np.flatnonzero(level == one)
            least = self._least[one]
            common[at] = np.minimum(least[low[at] + 1], least[high[at] + 1 - (1 << one)])
        return common


def _next_smaller(suffixes: np.ndarray) -> np.ndarray:
    """For each place, the next one whose suffix comes earlier: the end of the longest Lyndon word there."""
    rank = np.empty(len(suffixes), np.int64)
    rank[suffixes] = np.arange(len(suffixes))
    ranks, found = rank.tolist(), [0] * (len(suffixes) - 1)
    for i in range(len(found) - 1, -1, -1):
        at = i + 1
        while ranks[at] > ranks[i]:
            at = found[at]
        found[i] = at
    return np.array(found)


def find_runs(numbers: np.ndarray) -> np.ndarray:
    """(start, length, period) of every run of a row of numbers from 1 on, by start and then period."""
    size = len(numbers)
    if size < LENGTH:
        return np.zeros((0, 3), np.int64)
    tree = SuffixTree(numbers.tolist())
    tour = tree.tour()
    ahead, back = CommonPrefixes(tour), CommonPrefixes(SuffixTree(numbers[::-1].tolist()).tour())
    runs = []
    for suffixes in (tour[0], tree.tour(opposite=True)[0]):
        start = np.arange(size)
        after = _next_smaller(suffixes)
        period = after - start
        fits = EXPONENT * period <= size
        start, after, period = start[fits], after[fits], period[fits]
        # In the reversed text, the word before place i stands at size - i.
        first = start - back(size - start, size - after)
        length = after + ahead(start, after) - first
        enough = length >= np.maximum(LENGTH, EXPONENT * period)
        runs.append(np.stack([first, length, period], axis=1)[enough])
    return np.unique(np.concatenate(runs), axis=0)


def _may_repeat(numbers: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """(begin, end) of the stretches that can hold runs; ``owner`` is the text of each word.

    Each three neighbouring words of a run occur in it three times or more.
    """
    def counted(values: np.ndarray) -> np.ndarray:
        return pd.factorize(values)[0].astype(np.int64)

    pairs = counted(numbers[:-1] * (numbers.max() + 1) + numbers[1:])
    threes = counted(pairs[:-1] * (pairs.max() + 1) + pairs[1:])
    order = np.argsort(threes, kind="stable")
    same = (threes[order[:-2]] == threes[order[2:]]) & (owner[order[:-2]] == owner[order[2:] + 2])
    often = np.zeros(len(threes) + 2, bool)  # with a False at either end
    for shift in range(3):
        often[1 + order[shift:len(order) - 2 + shift][same]] = True
    often[1:-1] &= owner[:-2] == owner[2:]
    begin, end = np.flatnonzero(np.diff(often.astype(np.int8))).reshape(-1, 2).T
    return np.stack([begin, end + 2], axis=1)[end - begin + 2 >= LENGTH]


def runs_of_texts(words: pa.Array, sizes: np.ndarray) -> list[np.ndarray]:
    """The runs of each text; ``words`` are those of all texts in a row, ``sizes`` how many each has."""
    found: list[list[np.ndarray]] = [[] for _ in sizes]
    if len(words) >= LENGTH:
        numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64) + 1
        owner, before = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
        for begin, end in _may_repeat(numbers, owner).tolist():
            runs = find_runs(pd.factorize(numbers[begin:end])[0] + 1)
            text = owner[begin]
            found[text].append(runs + [begin - before[text], 0, 0])
    return [np.concatenate(runs) if runs else np.zeros((0, 3), np.int64) for runs in found]


def _kept(size: int, runs: np.ndarray) -> np.ndarray:
    """Which words stay if each run is cut down to its first period."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(edges[:-1]) == 0


def collapse_runs(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``docs`` with the runs of each text and the text without their repetitions.

    Adds n_words, runs (start, length and period in words, by start and then period)
    and collapsed, the words that are left with one space between them.  Words are cut
    at ASCII white space; a null text has none, like an empty one.  ``columns`` are the
    columns of ``docs`` to return (all by default); one named like an added column
    gives way to it.
    """
    added = {"n_words": "bigint", "runs": RUNS, "collapsed": "string"}
    carried = [c for c in (columns or docs.columns) if c.lower() not in added]
    given = docs.select(F.struct(*[F.col(f"`{c}`") for c in carried], F.lit(0).alias("_")).alias("doc"), "text")
    run = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def collapsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                docs, texts = batch.slice(first, TEXTS_AT_ONCE).columns
                split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts.fill_null("")))
                sizes, words = pc.list_value_length(split).to_numpy(), split.flatten()
                blank = pc.equal(pc.list_element(split, 0), "").to_numpy(zero_copy_only=False)
                words, sizes = words.filter(pc.not_equal(words, "")), np.where(blank, 0, sizes)
                found = runs_of_texts(words, sizes)
                kept = np.concatenate([_kept(n, runs) for n, runs in zip(sizes.tolist(), found)])
                ends = np.append(0, np.cumsum(np.add.reduceat(np.append(kept, 0), np.cumsum(sizes) - sizes) * (sizes > 0)))
                left = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.filter(pa.array(kept)))
                runs = [[dict(zip(("start", "length", "period"), r)) for r in own.tolist()] for own in found]
                yield pa.RecordBatch.from_arrays([docs, pa.array(sizes, pa.int64()), pa.array(runs, run), pc.binary_join(left, " ")],
                                                 names=["doc", *added])

    schema = ", ".join([f"doc {given.schema['doc'].dataType.simpleString()}", *[f"{n} {t}" for n, t in added.items()]])
    return given.mapInArrow(collapsed, schema).select(*[F.col(f"doc.`{c}`") for c in carried], *added)
