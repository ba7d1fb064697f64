"""License notices in texts: exact phrases, and passages that hold most of a notice's words.

A passage matches a notice when a stretch of words not much longer than the notice
holds a given share of its distinct words.  The words of all notices are ordered by
their frequency in the whole corpus.  A match must hold one of a notice's few
rarest words, so only passages around these are looked at, and only where enough
words can still follow.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormtally.llm.per_text import with_columns

#: Words that name a license where they stand together.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Notices that stand for a license, as their publishers word them.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("apache-2", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("gpl", "This work is licensed under the GNU General Public License, version"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    *((label, f"This work is licensed under a Creative Commons Attribution-{terms} 4.0 International License") for label, terms in (
        ("cc-by-nc", "NonCommercial"), ("cc-by-nc", "Non-Commercial"), ("cc-by-sa", "ShareAlike"), ("cc-by-sa", "Share-Alike"),
        ("cc-by-nd", "NoDerivatives"), ("cc-by-nc-sa", "NonCommercial-ShareAlike"), ("cc-by-nc-sa", "Non-Commercial-Share-Alike"),
        ("cc-by-nc-nd", "NonCommercial-NoDerivatives"))),
    *((label, f"{notice} the GNU {kind} General Public License{more}") for label, kind in (("lgpl", "Lesser"), ("agpl", "Affero"))
      for notice, more in (("This program is free software: you can redistribute it and/or modify it under the terms of",
                            " as published by the Free Software Foundation"), ("This work is licensed under", ", version"))),
)
#: Words that tell related licenses apart: a passage holds those of its notice and no others.
APART = frozenset(b"noncommercial commercial sharealike alike noderivatives lesser affero".split())
CONTAINMENT = 0.85
#: How many times longer than the notice a passage may be.
STRETCH = 1.25
#: ASCII letters in lower case, digits and all bytes of other characters stay; the rest divides words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def license_words(text: str) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split()


class Notices:
    """Notices with their words ordered by frequency, ready to be looked for."""

    def __init__(self, notices: Iterable[tuple[str, str]], frequency: dict[bytes, int], containment: float = CONTAINMENT):
        self._notices, self._rare = [], {}
        for label, notice in notices:
            words = license_words(notice)
            order = sorted(set(words), key=lambda w: (frequency.get(w, 0), w))
            needed = ceil(containment * len(order))
            for place, word in enumerate(order[:len(order) - needed + 1]):
                self._rare.setdefault(word, []).append((len(self._notices), place))
            self._notices.append((label, {w: i for i, w in enumerate(order)}, needed, ceil(STRETCH * len(words))))

    def find(self, words: list[bytes]) -> list[tuple[str, int, float]]:
        """(label, first word, share of the notice's words) of every matching passage."""
        found: list[tuple[int, int, float]] = []
        if self._rare.keys().isdisjoint(words):
            return []
        for at, word in enumerate(words):
            for number, place in self._rare.get(word, ()):
                _, order, needed, length = self._notices[number]
                low, high = max(0, at - length + 1), min(len(words), at + length)
                other = [i for i in range(low, high) if words[i] in APART and words[i] not in order]
                low = max([low, *(i + 1 for i in other if i < at)])
                high = min([high, *(i for i in other if i > at)])
                # A rarer word of the notice leads to its passages itself, so it does not count here.
                near = [(i, order[w]) for i, w in enumerate(words[low:high], low) if order.get(w, -1) >= place]
                if len(near) >= needed and (best := _densest(near, length)) and best[0] >= needed and (
                        APART & order.keys()).issubset(words[best[1]:min(high, best[1] + length)]):
                    found.append((number, best[1], best[0] / len(order)))
        passages: dict[tuple[int, int], tuple[int, int, float]] = {}
        for number, start, share in sorted(found, key=lambda f: (-f[2], f[1])):
            length = self._notices[number][3]
            if not any(n == number and abs(start - other) < length for n, other in passages):
                passages[number, start] = (number, start, share)
        return sorted((self._notices[n][0], start, share) for n, start, share in passages.values())


def _densest(near: list[tuple[int, int]], length: int) -> tuple[int, int]:
    """The most distinct entries within ``length`` places, and where that stretch begins."""
    held, first, best = Counter(), 0, (0, 0)
    for at, entry in near:
        held[entry] += 1
        while at - near[first][0] >= length:
            held[near[first][1]] -= 1
            if not held[near[first][1]]:
                del held[near[first][1]]
            first += 1
        best = max(best, (len(held), near[first][0]), key=lambda b: b[0])
    return best


def phrase_places(words: list[bytes], phrases: dict[str, str]) -> list[tuple[str, int]]:
    """(label, first word) of every place where a phrase's words stand together."""
    present, places = set(words), []
    for phrase, label in phrases.items():
        wanted = license_words(phrase)
        if present.issuperset(wanted):
            places += [(label, i) for i, word in enumerate(words)
                       if word == wanted[0] and words[i:i + len(wanted)] == wanted]
    return places


def word_frequency(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often each word of a small vocabulary occurs in all of ``docs``."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(filter(vocabulary.__contains__, license_words(text.as_py() or "")))
        yield pa.record_batch([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    rows = docs.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {bytes(r.word): r.n for r in rows}


def find_licenses(docs: DataFrame, columns: list[str] | None = None, phrases: dict[str, str] = PHRASES,
                  notices: Iterable[tuple[str, str]] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """``docs`` with n_words, ``phrases`` (label, word) and ``notices`` (label, word, share).

    ``word`` is the number of the first word, from 0.  Null and empty texts have no
    words and no license.
    """
    frequency = word_frequency(docs, {w for _, notice in notices for w in license_words(notice)})
    known = Notices(notices, frequency, containment)

    def scan(text: str) -> tuple:
        words = license_words(text)
        return (len(words), [{"label": a, "word": i} for a, i in phrase_places(words, phrases)],
                [{"label": a, "word": i, "share": s} for a, i, s in known.find(words)])

    return with_columns(docs, "n_words bigint, phrases array<struct<label: string, word: bigint>>, "
                              "notices array<struct<label: string, word: bigint, share: double>>", scan, columns)
