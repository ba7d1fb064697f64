"""Repair of conversations whose turns are missing, blank, repeated, cut off or out of order.

A repaired conversation is an optional system turn and then user and assistant in
turn, at least once each, or nothing at all.  Its turns can be kept, given the other
role or deleted, and empty ones inserted; each has its price, and the cheapest
edits are taken.

Only the role and fault of each turn matter for that, so a conversation is reduced
to a signature of one letter a turn.  Signatures are read from their end: those that
end alike share the nodes of one automaton (a DAWG of suffixes), and a node holds,
for each state of the grammar, the cost to go and the first of the best edits.
Sorted by their reversed text, signatures that share an ending stand side by side,
so each node is computed once and only the nodes of the current signature are kept.
"""

from __future__ import annotations

import hashlib
import itertools
from array import array
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stormtally.llm.storage import stored

BLANKS = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = b"KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, CUT_OFF_COST = 1, 2, 5, 5
NEVER = 1 << 60

# States of the grammar: the role of the last turn kept.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: What a turn of each role leads to, where the grammar allows it.
FOLLOWS = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: The state after the user or assistant turn that may come next.
NEXT = (USER, USER, ASSISTANT, USER)
LEGAL = ("su", "ua", "au")
#: Letters of a signature: the initial of a turn's role (OTHER for unknown ones), in
#: upper case if the turn is cut off, and GONE for turns that must be deleted.
OTHER, GONE = "o", "x"

PLAN = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint"


class SuffixAutomaton:
    """Costs and best first edits for every ending of the signature read last."""

    def __init__(self):
        self._letters = ""
        self._cost, self._edit, self._then = array("q"), bytearray(), bytearray()
        self._push([(0, 0, NOTHING), (NEVER, 0, SYSTEM), (NEVER, 0, USER), (0, 0, ASSISTANT)])

    def _push(self, best: list[tuple[int, int, int]]) -> None:
        """Add a node; ``best`` is (cost, edit, state after it) for each state, without insertions."""
        def inserted(state: int) -> tuple[int, int, int]:
            return min(best[state], (best[NEXT[state]][0] + INSERT_COST, INSERT, NEXT[state]))

        best[USER], best[ASSISTANT] = inserted(USER), inserted(ASSISTANT)
        best[NOTHING], best[SYSTEM] = inserted(NOTHING), inserted(SYSTEM)
        for cost, edit, then in best:
            self._cost.append(cost)
            self._edit.append(edit)
            self._then.append(then)

    def _read(self, letter: str) -> None:
        ahead, role = self._cost[-4:], letter.lower()
        extra = CUT_OFF_COST if letter != role else 0
        best = []
        for state in range(4):
            options = [(ahead[state] + DELETE_COST, DELETE, state)]
            if letter != GONE:
                options.append((ahead[NEXT[state]] + REROLE_COST + extra, REROLE, NEXT[state]))
                if state in FOLLOWS.get(role, {}):
                    then = FOLLOWS[role][state]
                    options.append((ahead[then] + extra, KEEP, then))
            best.append(min(options))  # an edit leads to one state only, so ties are decided by its letter
        self._push(best)

    def repair(self, reversed_signature: str) -> tuple[int, str]:
        """The least cost, and the first in ASCII order of the edits that have it."""
        shared = 0
        for old, new in zip(self._letters, reversed_signature):
            if old != new:
                break
            shared += 1
        nodes = 4 * (shared + 1)
        del self._cost[nodes:], self._edit[nodes:], self._then[nodes:]
        for letter in reversed_signature[shared:]:
            self._read(letter)
        self._letters = reversed_signature
        at, edits = len(self._edit) - 4, bytearray()
        state = NOTHING
        while edit := self._edit[at + state]:
            edits.append(edit)
            state = self._then[at + state]
            if edit != INSERT:
                at -= 4
        return self._cost[-4], edits.decode()


def with_faults(turns: DataFrame) -> DataFrame:
    """Per turn, without its text: conv_id, turn, digest, initial (of the role) and fault.

    The first fault counts: ``blank``, ``duplicate`` (role and text stand earlier in
    the conversation) or ``truncated`` (no sentence end); null if there is none.
    """
    end = F.rtrim("text", F.lit(BLANKS))
    rows = turns.select("conv_id", "turn", "digest", F.substring("role", 1, 1).alias("initial"),
                        F.when(end == "", "blank").when(~F.right(end, F.lit(1)).isin(*".!?"), "truncated").alias("fault"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy(F.col("turn").asc_nulls_first()))
    return rows.withColumn("fault", F.when((earlier > 1) & ~F.col("fault").eqNullSafe("blank"), "duplicate").otherwise(F.col("fault")))


def _prepared(turns: DataFrame) -> DataFrame:
    texts = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"),
                         *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    return texts.withColumn("digest", F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary")))


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, F.col("turn").asc_nulls_first(), "digest")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while part := list(itertools.islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*part), schema)], schema=schema)


def _signed(rows: Iterable[tuple]) -> Iterator[tuple]:
    """One row per conversation: its number, what is wrong with it, and its signature."""
    for conv_id, own in itertools.groupby(rows, key=lambda row: row[0]):
        faults, signature, illegal, before = {"blank": 0, "duplicate": 0, "truncated": 0}, [], 0, None
        distinct, first, last = 0, None, None
        for _, turn, _, initial, fault in own:
            if turn is not None and turn != last:
                distinct, first, last = distinct + 1, turn if first is None else first, turn
            illegal += before is not None and before + initial not in LEGAL
            before, role = initial, initial if initial in FOLLOWS else OTHER
            if fault:
                faults[fault] += 1
                role = role.upper() if fault == "truncated" else GONE
            signature.append(role)
        gaps = last - first + 1 - distinct if distinct else 0
        yield conv_id, gaps, *faults.values(), illegal, "".join(signature)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns`` (conv_id, turn, role, text), and its cheapest repair.

    Returns conv_id, gaps (turn numbers left out between the first and the last),
    turns that are blank, duplicate or truncated, illegal (neighbours whose roles may
    not follow each other), cost, and audit: a letter for each edit, K keep, R give the
    role that must come next, D delete, I insert an empty turn.  Of equally cheap
    repairs the first in ASCII order is taken.

    Turns stand in order of their number, null first, and those of equal number in
    order of their digest.  Null roles and texts count as empty.
    """
    return _plan(_prepared(turns))


def _plan(turns: DataFrame) -> DataFrame:
    key = pa.int64()
    signed = pa.schema([("conv_id", key), *[(c.split()[0], key) for c in PLAN.split(", ")], ("signature", pa.string())])
    signatures = stored(_in_order(with_faults(turns).select("conv_id", "turn", "digest", "initial", "fault"))
                        .mapInArrow(lambda batches: _batches(_signed(_rows(batches)), signed),
                                    f"conv_id bigint, {PLAN}, signature string"), "signatures")
    planned = pa.schema([*list(signed)[:-1], ("cost", key), ("audit", pa.string())])

    def plans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = SuffixAutomaton()
        return _batches(((*row[:-1], *automaton.repair(row[-1])) for row in _rows(batches)), planned)

    # Conversations of one signature can be many; their numbers spread them over tasks.
    ending = F.reverse("signature")
    return (signatures.withColumn("signature", ending).repartitionByRange("signature", "conv_id")
            .sortWithinPartitions("signature").mapInArrow(plans, f"conv_id bigint, {PLAN}, cost bigint, audit string"))


def _edited(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """(edit, role, text) of the turns that a repaired conversation has."""
    state = NOTHING
    for edit in audit:
        role, text = next(turns) if edit != "I" else ("", "")
        if edit == "D":
            continue
        if edit == "K":
            state = FOLLOWS[role[0]][state]
        else:
            state = NEXT[state]
            role = "user" if state == USER else "assistant"
        yield edit, role, text


def _repaired(turns: DataFrame, finish: Callable[[dict, Iterator[tuple[str, str, str]]], Iterable[tuple]],
              schema: str) -> DataFrame:
    """``finish(plan row, edited turns)`` gives the result rows of each conversation, read one turn at a time."""
    texts = _prepared(turns)
    plans = stored(_plan(texts), "repairs")
    plan = F.struct(*plans.columns)
    kind = plans.select(plan.alias("plan")).schema["plan"].dataType.simpleString()
    both = _in_order(plans.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast("bigint").alias("turn"), F.lit("").alias("digest"),
                                  plan.alias("plan"), F.lit("").alias("role"), F.lit("").alias("text"))
                     .unionByName(texts.select("conv_id", F.lit(1).alias("part"), "turn", "digest",
                                               F.lit(None).cast(kind).alias("plan"), "role", "text")), "part")
    result = to_arrow_schema(StructType.fromDDL(schema))

    def edited(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for _, own in itertools.groupby(_rows(batches), key=lambda row: row[0]):
                found = next(own)[1]
                yield from finish(found, _edited(found["audit"], ((role, text) for _, _, role, text in own)))
        return _batches(rows(), result)

    return both.select("conv_id", "plan", "role", "text").mapInArrow(edited, schema)


def repair(turns: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, place (from 0), edit, role and text.

    See ``plan_repairs``.  Conversations of which nothing is left have no rows.
    """
    return _repaired(turns, lambda plan, edited: ((plan["conv_id"], i, *turn) for i, turn in enumerate(edited)),
                     "conv_id bigint, place bigint, edit string, role string, text string")


def repair_digests(turns: DataFrame) -> DataFrame:
    """The plan of each conversation, and the SHA-256 of its repaired turns, one ``role:text`` a line."""
    def digest(plan: dict, edited: Iterator[tuple[str, str, str]]) -> Iterator[tuple]:
        total, between = hashlib.sha256(), b""
        for _, role, text in edited:
            total.update(between + f"{role}:{text}".encode())
            between = b"\n"
        yield *plan.values(), total.hexdigest()

    return _repaired(turns, digest, f"conv_id bigint, {PLAN}, cost bigint, audit string, repaired_sha256 string")
