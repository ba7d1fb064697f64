"""Ids of texts from the ids of parts of words, on texts made up for the test."""

import json
import os
from itertools import product

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stormtally.llm.word_ids import WordEncoder

ODD = [None, "", " \n\t ", "Été, ΣΣ. ΑΣ\x85b 漢字!! x², Ⅷ. it's 's o'clock!!", "é ́x K. \U0001e4d0. 4.0. (a)b <|endoftext|>",
       "fog. \x1c, FOG ... fog", "-" * 3000 + " " + "ab" * 3000]


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return json.load(file)


class Counting:
    """A tokenizer that counts the texts it gets."""

    def __init__(self, inner):
        self._inner, self.texts = inner, 0

    def encode(self, text, **options):
        self.texts += 1
        return self._inner.encode(text, **options)

    def encode_batch_fast(self, texts, **options):
        self.texts += len(texts)
        return self._inner.encode_batch_fast(texts, **options)


def test_many_new_words_reach_the_tokenizer_as_few_texts(tokenizer):
    encoder = WordEncoder(json.dumps(tokenizer))
    encoder._tokenizer = counting = Counting(encoder._tokenizer)
    words = ["".join(letters) for letters in product("storm", repeat=4)]
    ids, ends = encoder.encode(pa.array([" ".join(words), words[0] + "."]))
    assert ids[:ends[1]].tolist() == Tokenizer.from_str(json.dumps(tokenizer)).encode(" ".join(words)).ids
    assert counting.texts < 10


@pytest.mark.parametrize("letters", [r"[\p{L}]+", r"\p{L}{1,3}"])
def test_ids_are_those_of_whole_texts_also_if_words_are_cut(tokenizer, letters):
    changed = json.dumps(tokenizer).replace(json.dumps(r"[\p{L}]+")[1:-1], json.dumps(letters)[1:-1])
    whole = Tokenizer.from_str(changed)
    whole.encode_special_tokens = True
    encoder = WordEncoder(changed)
    for texts in (ODD, ODD[::-1], []):
        ids, ends = encoder.encode(pa.array(texts, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])] == \
            [whole.encode(t or "", add_special_tokens=False).ids for t in texts]
