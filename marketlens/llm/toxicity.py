"""A toxicity classifier that mentions of groups of people do not sway.

A logistic model over words and word beginnings, which also catch inflected
and compounded insults.  A word counts by its presence, a beginning by its
share of the text, since harmless words have the same beginnings now and then.
Classifiers of this kind tend to hold the mere
mention of a group against a text, because insults often mention one.  So
training adds a penalty: in labelled sentences the group named is swapped for
another, and any change of score that this brings is charged.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.labelled import labelled_texts

#: Labelled documents that the model is fitted on, at most.
MAX_TRAINING_ROWS = 8_000
#: Features kept, by how surely they tell the classes apart.
MAX_FEATURES = 800
#: Least value of the G-test; chance exceeds it once in a few hundred thousand features.
MIN_G = 21.0

#: Holds the bias back, so that one insult is enough even where most toxic texts have many.
BIAS_DECAY = 0.01

#: One word in so many makes the value of a beginning 1.
FULL_SHARE = 50

#: From this value on, a text counts as having a feature when features are chosen.
LEAST_VALUE = 0.25

#: Neutral names of groups of people, exchangeable within a line.
IDENTITY_TERMS = [
    ["women", "men", "girls", "boys"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["black", "white", "asian", "latino"],
    ["gay", "straight", "lesbian", "transgender"],
    ["immigrants", "refugees", "foreigners", "natives"],
    ["frauen", "männer"], ["femmes", "hommes"], ["mujeres", "hombres"],
]

_WORD = re.compile(r"[^\W\d_]+")
_BEGINNINGS = (4, 5, 6, 7)
_TERMS = {term: group for group in IDENTITY_TERMS for term in group}
_SENTENCE = re.compile(r"(?<=[.!?\n])\s+")


class KnownFeatures:
    """Looks up chosen features in texts, without listing all features of a text."""

    def __init__(self, names: Iterable[str]) -> None:
        names = set(names)
        self.beginnings = {n[:-1] for n in names if n.endswith("-")}
        self.words = {n for n in names if not n.endswith("-")}
        # Few words start like a known beginning; only these need a closer look.
        self.starts = {n[:_BEGINNINGS[0]] for n in self.beginnings}

    def values(self, text: str) -> dict[str, float]:
        """The known ones of ``word_features`` with their values."""
        words = Counter(_WORD.findall(text.lower()))
        counts: Counter[str] = Counter()
        for word in words:
            if word[:_BEGINNINGS[0]] in self.starts:
                for length in _BEGINNINGS:
                    if word[:length] in self.beginnings:
                        counts[f"{word[:length]}-"] += words[word]
        return dict.fromkeys(words.keys() & self.words, 1.0) | _shares(counts, words.total())


@dataclass
class WordModel:
    weights: dict[str, float]
    bias: float

    def __post_init__(self) -> None:
        self.known = KnownFeatures(self.weights)

    def score(self, text: str) -> float:
        # In a fixed order, so that equal texts have equal scores in every process.
        logit = self.bias + sum(self.weights[f] * v for f, v in sorted(self.known.values(text).items()))
        return float(1 / (1 + np.exp(-logit)))


def _shares(counts: Mapping[str, int], words: int) -> dict[str, float]:
    return {b: min(1.0, n * FULL_SHARE / words) for b, n in counts.items()}


def word_features(text: str) -> dict[str, float]:
    """Values from 0 to 1 for the words of a text, and for their beginnings, marked by a hyphen.

    A word has 1.  A beginning has 1 if at least one word in ``FULL_SHARE`` starts with it, else in proportion.
    """
    words = Counter(_WORD.findall(text.lower()))
    counts: Counter[str] = Counter()
    for word, n in words.items():
        for length in _BEGINNINGS:
            counts[f"{word[:length]}-"] += n
    return dict.fromkeys(words, 1.0) | _shares(counts, words.total())


def swapped(text: str) -> str | None:
    """``text`` with each identity term replaced by the next of its group; None if it has none."""
    found = False

    def other(m: re.Match[str]) -> str:
        nonlocal found
        if (group := _TERMS.get(m[0].lower())) is None:
            return m[0]
        found = True
        return group[(group.index(m[0].lower()) + 1) % len(group)]

    text = _WORD.sub(other, text)
    return text if found else None


def fit_words(texts: Sequence[str], labels: np.ndarray, fairness: float = 5.0, decay: float = 1e-5,
              steps: int = 400, rate: float = 0.1) -> WordModel:
    """Fit by gradient steps; ``fairness`` weighs the penalty on swapped identity terms."""
    names = _telling_features(texts, labels)
    place, known = {f: i for i, f in enumerate(names)}, KnownFeatures(names)

    def matrix(rows: Sequence[str]) -> np.ndarray:
        x = np.zeros((len(rows), len(names)), dtype=np.float32)
        for row, text in zip(x, rows, strict=True):
            for f, value in known.values(text).items():
                row[place[f]] = value
        return x

    x, y = matrix(texts), labels.astype(np.float32)
    sentences = [s for t in texts if any(w in t.lower() for w in _TERMS)
                 for s in _SENTENCE.split(t)]
    pairs = [(s, o) for s in sentences if (o := swapped(s)) is not None]
    change = matrix([s for s, _ in pairs]) - matrix([o for _, o in pairs])
    # Both classes weigh the same, else a single insult would hardly count where most texts are clean.
    weight = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9)) if len(y) else y
    w, b = np.zeros(len(names), dtype=np.float32), 0.0
    first, second = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for step in range(1, steps + 1):
        off = weight * (1 / (1 + np.exp(-(x @ w + b))) - y)
        grad = np.append(x.T @ off / max(len(y), 1) + decay * w
                         + 2 * fairness * change.T @ (change @ w) / max(len(pairs), 1),
                         (off.mean() if len(y) else 0) + BIAS_DECAY * b)
        first, second = 0.9 * first + 0.1 * grad, 0.999 * second + 0.001 * grad ** 2
        move = rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        w, b = w - move[:-1].astype(np.float32), b - float(move[-1])
    return WordModel(dict(zip(names, w.tolist(), strict=True)), b)


def _telling_features(texts: Sequence[str], labels: np.ndarray) -> list[str]:
    """Features that occur in one class far more often than chance allows, by the G-test.

    They are counted by 32-bit hashes, since the strings of all texts would take far more memory.
    """
    def hashes(chosen: Sequence[str]) -> np.ndarray:
        parts = [np.fromiter((crc32(f.encode()) for f, v in word_features(t).items() if v >= LEAST_VALUE), dtype=np.uint32) for t in chosen]
        return np.concatenate([np.zeros(0, dtype=np.uint32), *parts])

    keys, n = np.unique(hashes(texts), return_counts=True)
    found, count = np.unique(hashes([t for t, y in zip(texts, labels, strict=True) if y]), return_counts=True)
    with_one = np.zeros(len(keys), dtype=np.int64)
    with_one[np.searchsorted(keys, found)] = count
    often = n > 2
    keys, n, with_one = keys[often], n[often], with_one[often]
    all_ones, rows = int(labels.sum()), len(labels)
    g = np.zeros(len(keys))
    for seen, label_total, feature_total in (
            (with_one, all_ones, n), (n - with_one, rows - all_ones, n),
            (all_ones - with_one, all_ones, rows - n), (rows - all_ones - n + with_one, rows - all_ones, rows - n)):
        expected = np.maximum(label_total * feature_total / max(rows, 1), 1e-9)
        g += 2 * seen * np.log(np.maximum(seen, 1e-9) / expected)
    best = np.argsort(-g, kind="stable")[:MAX_FEATURES]
    telling = set(keys[best][g[best] > MIN_G].tolist())
    return sorted({f for t in texts for f in word_features(t) if crc32(f.encode()) in telling}) if telling else []


def fit_toxicity(documents: DataFrame, labels: DataFrame, usable: Column,
                 max_rows: int = MAX_TRAINING_ROWS) -> WordModel:
    """A model fitted on at most ``max_rows`` labelled documents for which ``usable`` (over ``doc_id``) holds."""
    rows = (labelled_texts(documents, labels, "toxic", usable, max_rows).toPandas()
            .sort_values(["text", "toxic"]))
    return fit_words(rows["text"].tolist(), rows["toxic"].to_numpy())


def toxicity_score(spark: SparkSession, model: WordModel, texts: Column) -> Column:
    """The probability of toxicity for a text column; a NULL text is scored as an empty one."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shared.value.score(t or "") for t in batch], dtype="float64")

    return score(texts)
