"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, 0 to folds - 1, from the CRC-32 of its id written as text."""
    return F.crc32(doc_id.cast("string")) % folds


def in_fold(doc_id: Column, folds: int, chosen: int) -> Column:
    """Whether a document is in fold ``chosen``; one without an id is in none."""
    return fold(doc_id, folds).eqNullSafe(chosen)


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, usable: Column,
                   max_rows: int) -> DataFrame:
    """``text`` and ``label`` of at most ``max_rows`` labelled documents for which ``usable`` holds.

    The ids with the smallest hashes are taken, so the sample is the same in
    every run and does not depend on how rows are stored.  At most
    ``max_rows`` pairs of id and label are broadcast; texts are not shuffled.
    Rows without id or label are left out, and an id labelled twice counts as 1
    if any of its labels is 1.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & usable)
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "doc_id")
            .select("text", F.col("_label").alias(label)).limit(max_rows))
