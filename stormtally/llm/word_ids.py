"""Token ids of whole texts from a tokenizer that drops white space and looks at each word alone."""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Encoded parts of words that a Python worker keeps.
KNOWN_PARTS = 1_000_000
#: Parts that the tokenizer gets as one text.
PARTS_AT_ONCE = 300
#: Letters and the ASCII punctuation after them; an apostrophe can belong to a word.
PARTS = r"^(?P<letters>\p{L}*)(?P<marks>[!-&(-/:-@\[-`{-~]*)$"


def lay_out(ids: np.ndarray, ends: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``numbers`` of ``ids`` in a row, and where each begins there (one more at the end).

    Run n is ``ids[ends[n]:ends[n + 1]]``.
    """
    starts = ends[numbers]
    laid = np.append(0, np.cumsum(ends[numbers + 1] - starts))
    return ids[np.repeat(starts - laid[:-1], np.diff(laid)) + np.arange(laid[-1])], laid


class WordEncoder:
    """Encodes each distinct part of a word once, and lays out the ids of texts from there.

    Texts are cut at the ASCII white space only.  Other white space stays inside a
    word, where the tokenizer itself deals with it, so the ids are those of whole
    texts.  A word is encoded in two parts if it is letters followed by punctuation,
    between which the tokenizer must cut as well: far fewer parts than words are
    distinct.  Strings of special tokens count as ordinary text.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps all cores busy
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._tokenizer.encode_special_tokens = True
        self.bits = max(1, (self._tokenizer.get_vocab_size() - 1).bit_length())
        self._forget()

    def _forget(self) -> None:
        self._known = {"": 0}
        self._ids, self._ends = np.zeros(0, "<u4"), np.zeros(2, np.int64)

    def _encode_each(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``parts`` in a row, and how many each has."""
        found = [e.ids for e in self._tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], "<u4"), np.array([len(ids) for ids in found], np.int64)

    def _encode_letters(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for parts of letters alone, as the words of one text, which takes less time."""
        text = self._tokenizer.encode(" ".join(parts), add_special_tokens=False)
        sizes = np.bincount(np.array(text.word_ids, np.int64))
        if len(sizes) != len(parts) or not sizes.all():  # the tokenizer cuts some of them
            return self._encode_each(parts)
        return np.array(text.ids, "<u4"), sizes

    def _numbers(self, parts: list[str]) -> np.ndarray:
        """The place of each of the distinct ``parts`` among the known ones."""
        if len(self._known) + len(parts) > KNOWN_PARTS:
            self._forget()
        new = [p for p in parts if p not in self._known]
        letters, others = [p for p in new if p.isalpha()], [p for p in new if not p.isalpha()]
        if new:
            found = [self._encode_letters(letters[i:i + PARTS_AT_ONCE]) for i in range(0, len(letters), PARTS_AT_ONCE)]
            ids, sizes = map(np.concatenate, zip(*found, self._encode_each(others)))
            self._known.update(zip(letters + others, range(len(self._known), len(self._known) + len(new))))
            self._ids = np.append(self._ids, ids)
            self._ends = np.append(self._ends, self._ends[-1] + np.cumsum(sizes))
        return np.fromiter(map(self._known.__getitem__, parts), np.int64, len(parts))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in a row, and where each text's ids begin (one more at the end).

        A null text has no ids, like an empty one.
        """
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        words = split.flatten().dictionary_encode()
        cut = pc.extract_regex(words.dictionary, PARTS)
        letters = pc.coalesce(pc.struct_field(cut, "letters"), words.dictionary)
        parts = pa.concat_arrays([letters, pc.struct_field(cut, "marks").fill_null("")]).dictionary_encode()
        numbers = self._numbers(parts.dictionary.to_numpy(zero_copy_only=False).tolist())[parts.indices.to_numpy()]
        ids, ends = lay_out(self._ids, self._ends, numbers.reshape(2, -1).T.ravel())
        ids, ends = lay_out(ids, ends[::2], words.indices.to_numpy())
        return ids, ends[split.offsets.to_numpy() - split.offsets[0].as_py()]


@functools.lru_cache(maxsize=1)
def load(tokenizer: str) -> WordEncoder:
    """The encoder for a tokenizer's JSON, kept with its words while the Python worker lives."""
    return WordEncoder(tokenizer)
