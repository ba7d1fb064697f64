"""Packing of documents into sequences, on small rows made up for the test."""

import os
import random
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stormtally.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [None, "", " \n\t ", "a\x1cb \x1f", "x\x1c\U0010ffff", "\U000f0000 q", "\u03a3\u03a3. \u0391\u03a3\x85b", "e\u0301 \u0301x",
       "it's 's o'clock!!", "\u6f22\u5b57" * 40, "x\u00b2, \u2167."]


@given(st.lists(st.integers(1, 50), max_size=200), st.integers(1, 6))
def test_best_fit_with_a_fixed_number_of_open_sequences(lengths, limit):
    sequences, rooms = packing.OpenSequences(50, limit), {}
    used = defaultdict(int)
    for length in lengths:
        number, offset = sequences.place(length)
        fitting = [room for room in rooms.values() if room >= length]
        assert 50 - offset == (min(fitting) if fitting else 50) and offset == used[number]
        used[number] += length
        rooms[number] = 50 - used[number]
        if not rooms[number]:
            del rooms[number]
        if len(rooms) > limit:
            # Of several that are equally full, the one that this class keeps is as good.
            closed = min(rooms.values())
            kept = {n for same in sequences._open.values() for n in same}
            gone = (set(rooms) - kept).pop()
            assert rooms.pop(gone) == closed


def test_pieces_hold_the_ids_of_whole_texts_and_fill_sequences_without_gaps(spark):
    rng = random.Random(5)
    texts = ODD + [" ".join(rng.choices(["storm,", "rain", "fog.", "Hail"], k=rng.randrange(1, 90))) for _ in range(60)]
    rows = list(enumerate(texts)) + [(7, "a repeated number"), (None, "no number"), (None, "no number")]
    docs = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "1 as offset", "2 as piece").repartition(3)
    got = packing.pack_documents(docs, TOKENIZER, end_id=1, size=64).collect()

    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        want += [(doc_id or -1, i // 64, i, ids[i:i + 64]) for i in range(0, len(ids), 64)]
    assert sorted((r.doc_id or -1, r.piece, r.start, r.token_ids) for r in got) == sorted(want)

    places = defaultdict(list)
    for r in got:
        assert r.length == len(r.token_ids)
        places[r.sequence_id].append((r.offset, r.length))
    for parts in places.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 64
    assert len(places) <= 1.1 * sum(r.length for r in got) / 64 + 1


def test_no_documents(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id bigint, text string"), TOKENIZER, 1).collect() == []
