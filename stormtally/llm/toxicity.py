"""Toxicity scores from a classifier that doesn't mind which group a text mentions.

The classifier is a logistic regression on the beginnings of words, and on all parts
of long ones, since some scripts and compounds have no gaps between words.  Texts that
abuse people name them, so labelled data ties group names to toxicity.  To undo
this, every labelled sentence that holds an identity term is paired with copies
in which another term stands in its place, and a change of the score between the
two is penalised while fitting.  A neutral mention then adds next to nothing.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Terms for groups of people that may replace each other; the first of each line is neutral.
IDENTITY_TERMS = (
    ("people", "women", "men", "girls", "boys", "muslims", "christians", "jews", "hindus", "buddhists", "atheists",
     "immigrants", "refugees", "foreigners", "africans", "asians", "europeans", "mexicans", "gays", "lesbians"),
    ("person", "woman", "man", "girl", "boy", "muslim", "christian", "jew", "hindu", "buddhist", "atheist",
     "immigrant", "refugee", "foreigner", "african", "asian", "european", "mexican", "lesbian"),
    ("human", "female", "male", "black", "white", "jewish", "gay", "straight", "transgender", "disabled", "deaf", "blind"),
    ("menschen", "frauen", "männer", "muslime", "christen", "juden", "ausländer", "flüchtlinge", "schwule"),
    ("gens", "femmes", "hommes", "musulmans", "chrétiens", "juifs", "immigrés", "réfugiés", "étrangers"),
    ("personas", "mujeres", "hombres", "musulmanes", "cristianos", "judíos", "inmigrantes", "refugiados", "extranjeros"),
)
SHORTEST, LONGEST = 3, 8
WORD = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"[^.!?\n]+")


@dataclass(frozen=True)
class Classifier:
    """Weights by part of a word, and what a text without any of them has."""

    weights: dict[str, float]
    base: float

    def __post_init__(self):
        object.__setattr__(self, "_heads", {w[:SHORTEST] for w in self.weights})

    def score(self, text: str | None) -> float:
        """0 to 1, higher for toxic texts; each part counts once, so length does not matter."""
        found = parts(set(WORD.findall((text or "").lower())), self._heads)
        total = self.base + sum(self.weights[b] for b in found & self.weights.keys())
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def parts(words: Iterable[str], heads: set[str] | None = None, shortest: int = SHORTEST, longest: int = LONGEST) -> set[str]:
    """The first ``shortest`` to ``longest`` letters of each word, and in words longer than LONGEST of each place.

    With ``heads``, only those that begin with one of them.
    """
    found = set()
    size = len(next(iter(heads))) if heads else 0
    for word in words:
        for at in range(len(word) - shortest + 1) if len(word) > LONGEST else (0,):
            if heads is None or word[at:at + size] in heads:
                found.update([word[at:at + n] for n in range(shortest, min(len(word) - at, longest) + 1)])
    return found


def swaps(text: str, groups: tuple[tuple[str, ...], ...]) -> Iterator[tuple[set[str], set[str]]]:
    """Parts lost and gained when an identity term of a sentence gives way to another."""
    line = {term: group for group in groups for term in group}
    if line.keys().isdisjoint(WORD.findall(text.lower())):
        return
    for sentence in SENTENCE.findall(text.lower()):
        words = set(WORD.findall(sentence))
        for term in words & line.keys():
            others = parts(words - {term})
            own = parts([term]) - others
            for other in line[term]:
                if other != term:
                    new = parts([other]) - others
                    yield own - new, new - own


def fit(texts: list[str], labels: list[int], groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
        penalty: float = 1.0, shrink: float = 1e-5, rounds: int = 400) -> Classifier:
    """Fit to labelled texts (1: toxic).

    Parts of words that stand in clearly more of the toxic texts become features.
    ``penalty`` weighs the squared score changes under
    swapped identity terms against the log loss, ``shrink`` the squared weights.
    """
    y = np.array(labels, float)
    n_toxic, n_clean = y.sum(), len(y) - y.sum()
    if not n_toxic or not n_clean:
        return Classifier({}, float(np.log((n_toxic + 0.5) / (n_clean + 0.5))))

    def own(text: str, heads: set[str] | None, *lengths: int) -> set[str]:
        return parts(set(WORD.findall(text.lower())), heads, *lengths)

    def several(heads: set[str] | None, *lengths: int) -> dict[str, int]:
        """Parts of these lengths that at least three toxic texts share, and how many do."""
        counts: Counter[str] = Counter()
        for text, label in zip(texts, labels):
            if label:
                counts.update(own(text, heads, *lengths))
        return {part: n for part, n in counts.items() if n >= 3}

    # The parts of all texts would not fit into memory.  A long one is shared only if its first letters are.
    middle = (SHORTEST + LONGEST) // 2
    toxic, clean = several(None, SHORTEST, middle), Counter()
    if heads := {part for part in toxic if len(part) == middle}:
        toxic |= several(heads, middle + 1, LONGEST)
    for text, label in zip(texts, labels):
        if not label:
            clean.update(own(text, None) & toxic.keys())

    def clear(count: int, other: int) -> float:
        """Log odds ratio over its standard error."""
        ratio = np.log((count + 0.5) / (n_toxic + 1)) - np.log((other + 0.5) / (n_clean + 1))
        return ratio / np.sqrt(1 / (count + 0.5) + 1 / (other + 0.5))

    index = {b: i for i, b in enumerate(sorted(b for b, n in toxic.items() if clear(n, clean[b]) > 3))}
    row, column = np.array([(i, index[b]) for i, text in enumerate(texts) for b in own(text, None) & index.keys()] or np.zeros((0, 2)), int).T
    changes = Counter((tuple(sorted(index[b] for b in lost & index.keys())), tuple(sorted(index[b] for b in new & index.keys())))
                      for t in texts for lost, new in swaps(t, groups))
    changes.pop(((), ()), None)
    entries = np.array([(i, c, s) for i, (lost, new) in enumerate(changes) for part, s in ((lost, -1), (new, 1)) for c in part]
                       or np.zeros((0, 3)), int).T
    often = np.array(list(changes.values()), float)

    w, speed = np.zeros(len(index) + 1), np.full(len(index) + 1, 1e-8)
    w[-1] = np.log(n_toxic / n_clean)
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(w[-1] + np.bincount(row, w[column], len(y)), -50, 50))) - y
        change = np.bincount(entries[0], w[entries[1]] * entries[2], len(often)) * often
        slope = np.append(np.bincount(column, error[row], len(index))
                          + 2 * penalty * np.bincount(entries[1], change[entries[0]] * entries[2], len(index))
                          + 2 * shrink * len(y) * w[:-1], error.sum())
        speed += slope ** 2
        w -= 0.5 * slope / np.sqrt(speed)
    return Classifier({b: float(w[i]) for b, i in index.items()}, float(w[-1]))


def learn(docs: DataFrame, labels: DataFrame, most: int = 20_000, **options) -> Classifier:
    """Fit to the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks.

    At most ``most`` labelled rows are used, chosen by a hash of their doc_id; the
    fit runs in one task.  Rows without a label are left out, a null text is empty.
    """
    chosen = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select(F.col("doc_id").alias("marked"), "toxic")
              .orderBy(F.xxhash64("marked"), "marked", "toxic").limit(most))

    def fitted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((i, t or "", int(y > 0)) for b in batches for i, t, y in zip(*(c.to_pylist() for c in b.columns)))
        model = fit([t for _, t, _ in rows], [y for _, _, y in rows], **options)
        yield pa.record_batch([pa.array([json.dumps([model.weights, model.base])])], names=["model"])

    models = (docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("marked"))
              .select("doc_id", "text", "toxic").repartition(1).mapInArrow(fitted, "model string").collect())
    return Classifier(*json.loads(models[0].model)) if models else Classifier({}, 0.0)


def score(docs: DataFrame, model: Classifier, columns: list[str] | None = None, name: str = "toxicity") -> DataFrame:
    """``docs`` with the toxicity of ``text``, 0 to 1; null and empty texts have the base score.

    ``columns`` are the columns of ``docs`` to return (all by default); one called
    ``name`` gives way to the score.
    """
    carried = [c for c in (columns or docs.columns) if c.lower() != name.lower()]
    given = docs.select(F.struct(*[F.col(f"`{c}`") for c in carried], F.lit(0).alias("_")).alias("doc"), "text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["doc", "score"])

    kind = given.schema["doc"].dataType.simpleString()
    return given.mapInArrow(scored, f"doc {kind}, score double").select(
        *[F.col(f"doc.`{c}`") for c in carried], F.col("score").alias(name))
