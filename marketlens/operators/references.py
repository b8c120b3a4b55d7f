"""Joining rows to the parents that a column names.

The column may be NULL in many rows, and one parent may have most of all rows.
In both cases a plain join gives one task a large part of the table.  Here rows
without a parent are spread over all partitions, and nothing stands between
the shuffles and the join, which lets adaptive execution split a partition in
which one parent's rows gather.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.plans.warehouse import cut_lineage


def _join(child: DataFrame, key: str, parents: DataFrame, how: str, spread_by: str) -> DataFrame:
    # NULL equals nothing, so these rows may have any value in a second key; all others have 0.
    child = child.withColumn("_spread", F.when(F.col(key).isNull(), F.xxhash64(spread_by)).otherwise(0))
    parents = parents.withColumn("_spread", F.col(key).isNull().cast("long"))
    return child.join(parents, [key, "_spread"], how).drop("_spread")


def without_parent(child: DataFrame, key: str, parents: DataFrame, spread_by: str) -> DataFrame:
    """Rows of ``child`` whose ``key`` is NULL or not among ``parents``, which may repeat keys."""
    return _join(child, key, parents.select(key), "left_anti", spread_by)


def unique_keys(parents: DataFrame, key: str) -> DataFrame:
    """The distinct values of ``key``, written once: their size is known, and joins start from a plain scan."""
    return cut_lineage(parents.select(key).where(F.col(key).isNotNull()).distinct())


def with_parent(child: DataFrame, key: str, parents: DataFrame, spread_by: str) -> DataFrame:
    """All rows of ``child`` with the other columns of ``parents``, in which no ``key`` repeats.

    These columns are NULL where ``key`` is NULL or has no parent.
    """
    return _join(child, key, parents, "left", spread_by)
