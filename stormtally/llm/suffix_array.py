"""Suffix array by linear grouping.

Suffixes are grouped by their longest Lyndon prefix.  Groups are processed from
the highest to the lowest: for each suffix the previous position of a smaller group
is found, and that suffix is moved up to a group of its own, since its prefix now
reaches over this one.  Then the groups are already in order, and one walk over the
result emits the order within each, from every placed suffix back to the one before.
"""

from __future__ import annotations

from collections import defaultdict


def suffix_array(text: list[int]) -> list[int]:
    """The starts of all suffixes in order; the last symbol must be smaller than all others."""
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place, group, size = [0] * n, [0] * n, [0] * (n + 1)
    start = 0
    for at, i in enumerate(order):
        if text[i] != text[order[start]]:
            start = at
        place[i], group[i] = at, start
        size[start] += 1
    before = [-1] * n
    end = n
    while end:
        start = group[order[end - 1]]
        pointed: dict[int, int] = {}
        for i in sorted(order[start:end]) if end - start > 1 else (order[start],):
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = before[j]
            before[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        end = start
        if len(pointed) == 1:
            levels = (pointed,)
        else:
            by_count = defaultdict(list)
            for j, count in pointed.items():
                by_count[count].append(j)
            levels = [by_count[c] for c in sorted(by_count, reverse=True)]
        for level in levels:
            for j in level:  # to the end of its group
                own = group[j]
                size[own] -= 1
                last = own + size[own]
                other, at = order[last], place[j]
                order[last], order[at], place[j], place[other] = j, other, last, at
            for j, new in [(j, group[j] + size[group[j]]) for j in level]:
                group[j] = new
                size[new] += 1
    free, result, placed = list(range(n)), [0] * n, bytearray(n)
    result[0] = n - 1
    placed[n - 1] = 1
    for at in range(n):
        i = result[at] - 1
        while i >= 0 and not placed[i]:
            own = group[i]
            result[free[own]] = i
            free[own] += 1
            placed[i] = 1
            i = before[i]
    return result
