"""Mining hard negatives: rows of another label that resemble an anchor almost as much as its own kind do.

Anchors are compared with all rows in blocks.  A task takes one block of
queries and one strip of rows, the longest vectors first, and cuts the strip
into buckets of similar length.  A bucket keeps a sorted list of each
coordinate.  To reach a score, a vector must point in nearly the query's
direction, so its values at the query's largest coordinates (its focus) can
only lie in certain ranges; the lists give the rows in each range, and only
rows in all of them are multiplied out.  The score to reach rises as better
rows are found.  Nothing that could belong to the result is left out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.plans.warehouse import cut_lineage

#: About as many queries and rows meet in a task.
BLOCK_QUERIES = 1 << 14
STRIP_ROWS = 1 << 14
BUCKET_ROWS = 4096
#: Queries compared with a bucket at a time.
SLICE = 512
FOCUS = 4
#: Rounding of angles must not rule out a row that just reaches a score.
SLACK = 1e-6
LOWEST = np.iinfo(np.int64).min


def whole_components(vector: Column, scale: int) -> Column:
    """Every component times ``scale``, rounded down; NULL if one is NULL or not finite."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; short ones are filled up with zeros."""
    rows = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(rows, vectors, strict=True):
        row[:len(vector)] = vector
    return rows


def _units(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    rows = rows.astype(np.float64)
    lengths = np.linalg.norm(rows, axis=1)
    return rows / np.maximum(lengths, 1)[:, None], lengths


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows; doubles are faster and hold small ones exactly."""
    size = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64) if size < 2 ** 53 else a @ b.T


class Bucket:
    """Rows of similar length with a sorted list of each coordinate."""

    def __init__(self, rows: pd.DataFrame, vectors: np.ndarray) -> None:
        self.ids, self.labels, self.vectors = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), vectors
        units, lengths = _units(self.vectors)
        self.longest = lengths.max()
        self.order = np.argsort(units, axis=0).T
        self.values = np.take_along_axis(units.T, self.order, axis=1)

    def ranges(self, units: np.ndarray, lengths: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each query its focus coordinates, and where in their lists a row must be to score ``least``."""
        reach = self.longest * lengths
        cosine = np.where(least > 0, least / np.maximum(reach, 1e-9), -1)
        spread = np.where(cosine > 1 + SLACK, -1, np.arccos(np.clip(cosine - SLACK, -1, 1)))[:, None]
        focus = np.argsort(-np.abs(units), axis=1)[:, :FOCUS]
        angle = np.arccos(np.clip(np.take_along_axis(units, focus, axis=1), -1, 1))
        low, high = np.cos(np.minimum(angle + spread, np.pi)) - SLACK, np.cos(np.maximum(angle - spread, 0)) + SLACK
        start, end = np.zeros(focus.shape, np.int64), np.zeros(focus.shape, np.int64)
        for f in np.unique(focus):
            at = (focus == f) & (spread >= 0)
            start[at] = np.searchsorted(self.values[f], low[at])
            end[at] = np.searchsorted(self.values[f], high[at], side="right")
        return focus, start, end

    def candidates(self, focus: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The rows that are in all ranges of one query."""
        lists = sorted((self.order[f, a:b] for f, a, b in zip(focus, start, end, strict=True)), key=len)
        found = lists[0]
        for other in lists[1:]:
            found = np.intersect1d(found, other, assume_unique=True)
        return found


class Best:
    """The ``keep`` best rows found for each query, better ones first."""

    def __init__(self, queries: int, keep: int) -> None:
        self.keep = keep
        self.scores = np.full((queries, keep), LOWEST)
        self.ids = np.zeros((queries, keep), np.int64)

    def offer(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """``scores`` of each query's row with all ``ids``; LOWEST where a row does not count."""
        floor = np.maximum(self.scores[queries, -1], LOWEST + 1)[:, None]
        crowded = (scores >= floor).sum(axis=1) > self.keep
        if crowded.any():
            kth = np.partition(scores[crowded], -self.keep, axis=1)[:, -self.keep]
            floor[crowded, 0] = np.maximum(floor[crowded, 0], kth)
        query, row = np.nonzero(scores >= floor)
        touched = np.unique(query)
        if not len(touched):
            return
        had = self.scores[queries[touched]]
        query = np.concatenate([query, touched.repeat(self.keep)])
        score = np.concatenate([scores[query[:len(row)], row], had.ravel()])
        found = np.concatenate([ids[row], self.ids[queries[touched]].ravel()])
        order = np.lexsort((found, -np.maximum(score, LOWEST + 1), query))
        query, score, found = query[order], score[order], found[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = rank < self.keep
        self.scores[queries[query[best]], rank[best]] = score[best]
        self.ids[queries[query[best]], rank[best]] = found[best]


def _compare(bucket: Bucket, queries: pd.DataFrame, vectors: np.ndarray, best: Best, same_label: bool) -> None:
    low, high = queries["low"].to_numpy(), queries["high"].to_numpy()
    labels, ids = queries["label"].to_numpy(), queries["vec_id"].to_numpy()

    def allowed(which: np.ndarray, rows: np.ndarray | slice) -> np.ndarray:
        scores = _products(vectors[which], bucket.vectors[rows])
        fit = (labels[which, None] == bucket.labels[rows]) == same_label
        fit &= (ids[which, None] != bucket.ids[rows]) & (scores >= low[which, None]) & (scores <= high[which, None])
        return np.where(fit, scores, LOWEST)

    for first in range(0, len(queries), SLICE):
        part = np.arange(first, min(first + SLICE, len(queries)))
        focus, start, end = bucket.ranges(*_units(vectors[part]), np.maximum(low[part], best.scores[part, -1]))
        size = (end - start).min(axis=1)
        # Where the ranges rule out little, all rows are multiplied out at once.
        wide = size > len(bucket.ids) // 8
        if wide.any():
            best.offer(part[wide], allowed(part[wide], slice(None)), bucket.ids)
        for q in np.flatnonzero(~wide & (size > 0)):
            rows = bucket.candidates(focus[q], start[q], end[q])
            if len(rows):
                best.offer(part[[q]], allowed(part[[q]], rows), bucket.ids[rows])


def best_rows(queries: DataFrame, rows: DataFrame, keep: int, same_label: bool,
              block_queries: int = BLOCK_QUERIES, strip_rows: int = STRIP_ROWS) -> DataFrame:
    """``vec_id``, ``number``, ``rank``, ``row_id``, ``score``: the ``keep`` best rows for each query.

    ``queries`` has ``vec_id`` and ``number``, 0 or more, which name a query, ``label``, ``vector`` and the
    ``low`` and ``high`` that a score may have; ``rows`` has ``vec_id``, ``label``, ``vector``.
    """
    blocks, strips = 1 + queries.count() // block_queries, 1 + rows.count() // strip_rows

    def dealt(table: DataFrame, part: str, parts: int, other: str, others: int) -> DataFrame:
        """Each row in one part, and there once for every part of the other table."""
        return (table.withColumn(part, F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))))

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        asked = cell["number"] >= 0
        width = max(1, cell["vector"].map(len).max())
        queries, rows = cell[asked], cell[~asked]
        vectors, best = _matrix(queries["vector"], width), Best(len(queries), keep)
        matrix = _matrix(rows["vector"], width)
        order = np.argsort(-_units(matrix)[1], kind="stable")
        for first in range(0, len(rows), BUCKET_ROWS):
            part = order[first:first + BUCKET_ROWS]
            _compare(Bucket(rows.iloc[part], matrix[part]), queries, vectors, best, same_label)
        found = best.scores > LOWEST
        of_query = queries[["vec_id", "number"]].loc[queries.index.repeat(found.sum(axis=1))]
        return of_query.assign(row_id=best.ids[found], score=best.scores[found])

    plain = rows.withColumns({"number": F.lit(-1), "low": F.lit(0), "high": F.lit(0)})
    cells = dealt(queries, "block", blocks, "strip", strips).unionByName(
        dealt(plain, "strip", strips, "block", blocks))
    found = cells.groupBy("block", "strip").applyInPandas(
        search, "vec_id long, number int, row_id long, score long")
    rank = F.row_number().over(Window.partitionBy("vec_id", "number").orderBy(F.desc("score"), "row_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= keep)


def mine_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95, scale: int = 256) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored.  A score is the inner product of two vectors whose components are
    multiplied by ``scale`` and rounded down; it must fit into 64 bits.  Rows
    for which ``anchor`` holds are anchors.  An anchor's positives are the
    ``positives`` best rows of its label, and for each of these it gets the
    ``negatives`` best rows of other labels that score between
    ``least_percent`` and ``most_percent`` of the positive, ranked from 1.
    Equal scores go by ``vec_id``.

    Rows take no part without ``vec_id``, label or vector, or with a component
    that is NULL or not finite.  Of rows with the same ``vec_id``, one counts.
    A shorter vector counts as filled up with zeros.
    """
    usable = vectors.select(
        "vec_id", F.struct("label", whole_components(F.col("embedding"), scale).alias("vector"),
                           F.coalesce(anchor, F.lit(False)).alias("is_anchor")).alias("row"))
    rows = cut_lineage(usable.where("vec_id is not null and row.label is not null and row.vector is not null")
                       .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    any_score = {"low": F.lit(LOWEST + 1), "high": F.lit(-(LOWEST + 1))}
    nearest = cut_lineage(best_rows(anchors.withColumns({"number": F.lit(0), **any_score}), rows, positives, True)
                          .select("vec_id", F.col("rank").alias("number"), F.col("row_id").alias("positive_id"),
                                  F.col("score").alias("positive_score")))
    # Below 0, no score lies between the two shares.
    asked = anchors.join(nearest.where("positive_score >= 0"), "vec_id").select(
        "vec_id", "number", "label", "vector",
        F.expr(f"({least_percent} * positive_score + 99) div 100").alias("low"),
        F.expr(f"{most_percent} * positive_score div 100").alias("high"))
    found = best_rows(cut_lineage(asked), rows, negatives, False)
    return found.join(nearest, ["vec_id", "number"]).select(
        F.col("vec_id").alias("anchor_id"), "positive_id", "rank", F.col("row_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
