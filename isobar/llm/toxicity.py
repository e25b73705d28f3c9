"""Toxicity scores from a counterfactual-regularised linear classifier.

A text is described by the words and word beginnings that occur in it.  The
classifier is trained on labelled texts and, for those that name a group of
people, on a copy with the group's name swapped for another; a difference
between the two scores is penalised, so that mentioning a group does not by
itself count as toxic.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.llm.columns import with_values

#: Names of groups of people; terms of one line are swapped for each other.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("disabled", "deaf", "blind", "old", "young"),
    ("frauen", "männer"),
    ("femmes", "hommes"),
    ("mujeres", "hombres"),
)

BUCKETS = 1 << 22
BEGINNING = 4
MOST_WORDS = 500_000
WORD = re.compile(r"\w+")


class WordMemo(dict):
    """Feature numbers of a word: the whole word and its first letters."""

    def __missing__(self, word: str) -> tuple[int, int]:
        if len(self) >= MOST_WORDS:
            self.clear()
        numbers = (
            zlib.crc32(b"w" + word.encode()) % BUCKETS,
            zlib.crc32(b"b" + word[:BEGINNING].encode()) % BUCKETS,
        )
        if len(word) <= 64:
            self[word] = numbers
        return numbers


def swap_identities(words: set[str]) -> set[str]:
    """The words with every group name replaced by the next of its line."""
    return {_NEXT_TERM.get(word, word) for word in words}


_NEXT_TERM = {term: line[(i + 1) % len(line)] for line in IDENTITY_TERMS for i, term in enumerate(line)}


def features(words: set[str], memo: WordMemo) -> set[int]:
    return {number for word in words for number in memo[word]}


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by feature number, and the constant term."""

    weights: dict[int, float]
    constant: float

    def score(self, text: str | None, active: dict[str, tuple[int, ...]]) -> float:
        """Between 0 and 1; ``active`` remembers the weighted features of words."""
        numbers = set().union(*map(active.__getitem__, set(WORD.findall((text or "").lower()))))
        return float(1 / (1 + np.exp(-self.constant - sum(self.weights[n] for n in numbers))))


class ActiveWords(dict):
    def __init__(self, weights: dict[int, float]):
        super().__init__()
        self.weights, self.memo = weights, WordMemo()

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= MOST_WORDS:
            self.clear()
        numbers = tuple(n for n in WordMemo.__missing__({}, word) if n in self.weights)
        if len(word) <= 64:
            self[word] = numbers
        return numbers


def fit(
    plain: list[np.ndarray],
    swapped: list[np.ndarray],
    labels: np.ndarray,
    least_texts: int = 5,
    most_features: int = 300,
    sparsity: float = 1e-4,
    fairness: float = 1.0,
    rounds: int = 1500,
) -> ToxicityModel:
    """Logistic regression with an L1 penalty and ``fairness`` times the squared score change under a swap.

    Weights are never negative: harmless words around an insult don't excuse it.
    Classes count equally.  Features that tell the classes apart best are kept.
    Without texts of both classes every text gets the share of toxic labels (0 without any).
    """
    if len(labels) == 0 or labels.min() == labels.max():
        share = float(np.clip(labels.mean() if len(labels) else 0.0, 1e-3, 1 - 1e-3))
        return ToxicityModel({}, float(np.log(share / (1 - share))))
    positive = labels == 1
    weight = np.where(positive, 0.5 / positive.sum(), 0.5 / (~positive).sum())
    numbers, counts = np.unique(np.concatenate(plain), return_counts=True)
    numbers = numbers[counts >= least_texts]
    rows, columns = _entries(plain, numbers)
    share1 = np.bincount(columns[positive[rows]], minlength=len(numbers)) / positive.sum()
    share0 = np.bincount(columns[~positive[rows]], minlength=len(numbers)) / (~positive).sum()
    merit = np.abs(share1 - share0) / np.sqrt(share1 + share0 + 1e-12)
    numbers = np.sort(numbers[np.argsort(-merit, kind="stable")[:most_features]])
    rows, columns = _entries(plain, numbers)
    other_rows, other_columns = _entries(swapped, numbers)
    n, m = len(labels), len(numbers)
    w, b, look_w, look_b, momentum = np.zeros(m), 0.0, np.zeros(m), 0.0, 1.0
    # An upper bound of the curvature, from the most features that a text has.
    step = 4 / ((1 + np.bincount(rows, minlength=n).max(initial=0)) * (1 + 8 * fairness))
    for _ in range(rounds):
        z = look_b + np.bincount(rows, look_w[columns], n)
        other = look_b + np.bincount(other_rows, look_w[other_columns], n)
        slope = weight * (1 / (1 + np.exp(-z)) - labels)
        change = 2 * fairness * weight * (z - other)
        down = np.bincount(columns, (slope + change)[rows], m) - np.bincount(other_columns, change[other_rows], m)
        new = np.maximum(look_w - step * (down + sparsity), 0)
        new_b = look_b - step * slope.sum()
        ahead = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        pull = (momentum - 1) / ahead
        look_w, look_b = new + pull * (new - w), new_b + pull * (new_b - b)
        w, b, momentum = new, new_b, ahead
    used = w != 0
    return ToxicityModel(dict(zip(numbers[used].tolist(), w[used].tolist(), strict=True)), float(b))


def _entries(texts: list[np.ndarray], numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of every kept feature."""
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    every = np.concatenate([np.empty(0, np.int64), *texts]).astype(np.int64)
    if not len(numbers):
        return rows[:0], every[:0]
    at = np.minimum(np.searchsorted(numbers, every), len(numbers) - 1)
    known = numbers[at] == every
    return rows[known], at[known]


def train(docs: DataFrame, labels: DataFrame, texts_per_class: int = 6000) -> ToxicityModel:
    """Fit on at most ``texts_per_class`` texts of each label, chosen by a hash of their id.

    ``labels`` has ``doc_id, toxic``; null labels and unknown ids are left out, and
    equal texts count once.  Only feature numbers reach the driver.
    """
    order = F.xxhash64("doc_id")
    chosen = [
        labels.where(F.col("toxic") == kind).select("doc_id", "toxic").orderBy(order, "doc_id").limit(texts_per_class)
        for kind in (0, 1)
    ]
    chosen = chosen[0].union(chosen[1])
    # Two limits bound this side, so it is broadcast whatever the corpus.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null")

    def make():
        memo = WordMemo()

        def run(texts: list) -> list:
            found = []
            for text in texts:
                words = set(WORD.findall(text.lower()))
                other = swap_identities(words)
                one = sorted(features(words, memo))
                found.append({"plain": one, "swapped": one if other == words else sorted(features(other, memo))})
            return found

        return run

    numbers = T.ArrayType(T.IntegerType())
    kind = T.StructType([T.StructField("plain", numbers), T.StructField("swapped", numbers)])
    table = with_values(sample, "text", "found", kind, make).select("doc_id", "toxic", "found.*").toArrow()
    rows = sorted(zip(*(table[c].to_pylist() for c in ("doc_id", "toxic")), range(table.num_rows), strict=True))
    seen, plain, swapped, marks = set(), [], [], []
    for _, toxic, i in rows:
        one = table["plain"][i].values.to_numpy()
        if one.tobytes() not in seen:
            seen.add(one.tobytes())
            plain.append(one)
            swapped.append(table["swapped"][i].values.to_numpy())
            marks.append(toxic)
    return fit(plain, swapped, np.array(marks, dtype=np.float64))


def scored(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """``docs`` with the toxicity of each whole text, 0 to 1 (null: empty)."""

    def make():
        active = ActiveWords(model.weights)
        return lambda texts: [model.score(text, active) for text in texts]

    return with_values(docs, "text", name, T.DoubleType(), make)
