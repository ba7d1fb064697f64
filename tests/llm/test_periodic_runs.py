"""Periodic runs against a plain search, on texts made up for the test."""

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from stormtally.llm import periodic_runs


def plain_runs(words):
    """Every (start, length, period) of a maximal stretch with that smallest period."""
    found, size = set(), len(words)
    for period in range(1, size // 4 + 1):
        start = 0
        for i in range(size - period + 1):
            if i == size - period or words[i] != words[i + period]:
                length = i + period - start
                smaller = any(all(words[k] == words[k + q] for k in range(start, start + length - q)) for q in range(1, period))
                if length >= max(6, 4 * period) and not smaller:
                    found.add((start, length, period))
                start = i + 1
    return sorted(found)


@given(st.lists(st.tuples(st.lists(st.integers(1, 3), min_size=1, max_size=5), st.integers(1, 7)), max_size=5))
def test_runs_are_all_found(parts):
    words = [w for part, times in parts for w in part * times]
    assert list(map(tuple, periodic_runs.find_runs(np.array(words, np.int64)).tolist())) == plain_runs(words)


def test_texts_lose_their_repetitions(spark):
    rng = random.Random(4)
    texts = [None, "", " \n ", "no more", "no " * 5, "no " * 6, " a b\ta b a b\x0ba b a c ", "x\x1cy " * 7, "  " * 8]
    for _ in range(120):
        words = rng.choices(["rain", "Rain", "fog", "été"], k=rng.randrange(1, 30))
        period = rng.randrange(1, 6)
        texts.append(" ".join(words + words[-period:] * rng.randrange(0, 9) + rng.choices(words, k=4)))
    texts += ["a long story " * 30_000, "the same words " + texts[-1]] + texts[-3:]
    rows = [(i, t, 5) for i, t in enumerate(texts)] + [(None, "no " * 9, 5), (3, "twice", 5)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs int").repartition(4)
    found = periodic_runs.collapse_runs(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        words = [w.decode() for w in (row.text or "").encode().split()]
        runs = [tuple(r) for r in row.runs]
        assert row.n_words == len(words)
        assert runs == ([(0, 90_000, 3)] if len(words) == 90_000 else plain_runs(words))
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert periodic_runs.collapse_runs(none).columns == ["doc_id", "text", "n_words", "runs", "collapsed"]
    assert periodic_runs.collapse_runs(none).collect() == []
