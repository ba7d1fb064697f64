"""Conversation repair against a plain search, on turns made up for the test."""

import hashlib
import heapq
import random
from collections import defaultdict

from stormtally.llm import conversations

SCHEMA = "conv_id bigint, turn int, role string, text string, plan string"
STATES = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """(cost, audit, role:text lines) by a search over all edits; ``turns`` are (role, text, fault)."""
    heap, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, state, lines = heapq.heappop(heap)
        if i == len(turns) and state in ("", "a"):
            return cost, audit, "\n".join(lines)
        if (i, state) in seen:
            continue
        seen.add((i, state))
        new = STATES[state]
        name = {"u": "user", "a": "assistant"}[new]
        heapq.heappush(heap, (cost + 5, audit + "I", i, new, (*lines, f"{name}:")))
        if i < len(turns):
            role, text, fault = turns[i]
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, state, lines))
            if fault not in ("blank", "duplicate"):
                cost += 5 * (fault == "truncated")
                heapq.heappush(heap, (cost + 1, audit + "R", i + 1, new, (*lines, f"{name}:{text}")))
                if role[:1] == new or (role[:1] == "s" and state == ""):
                    heapq.heappush(heap, (cost, audit + "K", i + 1, role[:1], (*lines, f"{role}:{text}")))


def faulty(turns):
    seen = set()
    for role, text in turns:
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        yield role, text, ("blank" if not end else "duplicate" if (role, text) in seen
                           else None if end in ".!?" else "truncated")
        seen.add((role, text))


def made_up(conversations=150):
    rng = random.Random(8)
    roles, texts = ["user", "assistant"] * 3 + ["system", "tool", None, ""], ["Hi.", "Yes! ", "no", "", None, " \n", "\u00a0"]
    rows = []
    for conv_id in range(conversations):
        turn = rng.choice([0, 1, None])
        for _ in range(rng.randrange(1, 12)):
            rows.append((conv_id, turn, rng.choice(roles), rng.choice(texts) if rng.random() < .5 else f"Turn {len(rows)}.", "old"))
            turn = (turn or 0) + rng.choice([1, 1, 1, 3])
    return rows


def test_repairs_are_the_cheapest(spark):
    rows = made_up()
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    want, whole = {}, defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        whole[conv_id].append((turn, role or "", text or ""))
    for conv_id, own in whole.items():
        found = list(faulty([t[1:] for t in own]))
        numbers = {t[0] for t in own} - {None}
        faults = [sum(f == kind for *_, f in found) for kind in ("blank", "duplicate", "truncated")]
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        cost, audit, text = cheapest(found)
        want[conv_id] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *faults, illegal, cost, audit,
                         hashlib.sha256(text.encode()).hexdigest())
    got = {r[0]: tuple(r[1:]) for r in conversations.repair_digests(turns).collect()}
    assert got == want
    assert {r[0]: (*r[1:], want[r[0]][-1]) for r in conversations.plan_repairs(turns).collect()} == want

    lines = defaultdict(list)
    for r in conversations.repair(turns).orderBy("conv_id", "place").collect():
        assert r.place == len(lines[r.conv_id])
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    assert {i: hashlib.sha256("\n".join(lines[i]).encode()).hexdigest() for i in want} == {i: w[-1] for i, w in want.items()}


def test_repeated_rows_and_no_rows(spark):
    rows = [(1, 0, "user", "One.", ""), (1, 0, "user", "One.", ""), (1, 1, "assistant", "Two.", ""), (2, None, None, None, "")]
    got = {r.conv_id: (r.duplicate, r.blank, r.cost, r.audit) for r in
           conversations.plan_repairs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: (1, 0, 2, "KDK"), 2: (0, 1, 2, "D")}
    assert conversations.repair_digests(spark.createDataFrame([], SCHEMA)).collect() == []
