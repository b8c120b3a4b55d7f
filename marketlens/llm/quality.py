"""A quality classifier: gradient-boosted trees over statistics of the text.

The statistics (lengths, shares of character classes, repetition of words
and lines) hold for any language.  They are computed from whole texts, in
tasks; only the statistics of a bounded labelled sample reach the driver,
where the trees are fitted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.boosting import Trees, fit_trees
from marketlens.llm.labelled import labelled_texts

#: Labelled documents that the trees are fitted on, at most.
MAX_TRAINING_ROWS = 12_000

_CLASSES = ("lower", "upper", "digit", "blank", "line_end", "stop", "symbol", "other")
_CLASS_OF = np.full(256, 7, dtype=np.uint8)
for _code, _chars in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                b"0123456789", b" \t\r", b"\n", b".,;:?'()-\"",
                                b"!#$%&*+/<=>@[\\]^_`{|}~")):
    _CLASS_OF[list(_chars)] = _code

STATISTICS = [f"share_{c}" for c in _CLASSES] + [
    "log_bytes", "log_words", "word_length", "longest_word", "distinct_words", "top_word",
    "same_as_previous", "distinct_lines", "line_length", "symbol_endings"]


def text_statistics(text: str) -> list[float]:
    """The values named in ``STATISTICS``; an empty text has zeros throughout."""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return [0.0] * len(STATISTICS)
    shares = np.bincount(_CLASS_OF[np.frombuffer(raw, dtype=np.uint8)], minlength=8) / len(raw)
    counts = Counter(words)
    lines = raw.split(b"\n")
    same = sum(map(bytes.__eq__, words, words[1:]))
    endings = sum(n for w, n in counts.items() if _CLASS_OF[w[-1]] == 6)
    return [*shares, np.log1p(len(raw)), np.log1p(len(words)), len(raw) / len(words),
            np.log1p(max(map(len, counts))), len(counts) / len(words),
            max(counts.values()) / len(words), same / len(words), len(set(lines)) / len(lines),
            np.log1p(len(raw) / len(lines)), endings / len(words)]


def _matrix(texts: pd.Series) -> np.ndarray:
    rows = [text_statistics(t or "") for t in texts]
    return np.array(rows, dtype=np.float64).reshape(len(rows), len(STATISTICS))


def fit_quality(documents: DataFrame, labels: DataFrame, usable: Column,
                max_rows: int = MAX_TRAINING_ROWS) -> Trees:
    """Trees fitted on at most ``max_rows`` labelled documents for which ``usable`` (over ``doc_id``) holds."""
    def statistics(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(_matrix(batch["text"]), columns=STATISTICS).assign(
                quality=batch["quality"].to_numpy())

    schema = ", ".join(f"{c} double" for c in STATISTICS) + ", quality int"
    rows = labelled_texts(documents, labels, "quality", usable, max_rows).mapInPandas(
        statistics, schema).toPandas()
    # In a fixed order, so that sums of floats come out alike in every run.
    rows = rows.sort_values(list(rows.columns))
    return fit_trees(rows[STATISTICS].to_numpy(), rows["quality"].to_numpy(dtype=float))


def quality_score(spark: SparkSession, model: Trees, texts: Column) -> Column:
    """The probability of good quality for a text column; a NULL text is scored as an empty one."""
    trees = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(trees.value.scores(_matrix(batch)))

    return score(texts)
