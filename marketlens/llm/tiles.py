"""Comparing all rows of a bucket with each other, in tiles of bounded size.

Rows that might match share a bucket.  A small bucket is one tile.  A large
one is cut into tiles along ``level``, a number by which matching rows differ
by ``radius`` at most, and its tiles meet in pairs; pairs of tiles that lie
further apart than the radius never meet.  So no task holds more than a few
tiles, however large a bucket is, and no pair of rows is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.plans.warehouse import cut_lineage

#: Rows of a tile; the last rows of one level and the first of the next may add as many again.
TILE_ROWS = 1024
CELL = ["bucket", "low_tile", "high_tile"]


def tile_cells(rows: DataFrame, node: str, radius: int, tile_rows: int = TILE_ROWS) -> DataFrame:
    """``rows`` (with ``bucket`` and ``level``) dealt to cells, which are pairs of tiles.

    Adds ``tile``, ``low_tile`` and ``high_tile``.  Rows of a cell are to be
    compared across its two tiles, or all with each other if both are the same.
    """
    levels = Window.partitionBy("bucket").orderBy("level")
    near = levels.rangeBetween(-radius, radius)
    # At most one row for each level of a bucket: these windows stay small.
    plan = (rows.groupBy("bucket", "level").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("end", F.sum("n").over(levels))
            .withColumn("total", F.sum("n").over(Window.partitionBy("bucket")))
            .where(F.col("total") > tile_rows)
            .withColumn("first", F.floor((F.col("end") - F.col("n")) / tile_rows).cast("int"))
            .withColumn("last", F.floor((F.col("end") - 1) / tile_rows).cast("int"))
            .select("bucket", "level", "first", "last", F.min("first").over(near).alias("from"),
                    F.max("last").over(near).alias("to")))
    tile = F.col("first") + F.pmod(F.xxhash64(node), F.col("last") - F.col("first") + 1).cast("int")
    return (rows.join(cut_lineage(plan), ["bucket", "level"], "left")
            .withColumn("tile", F.coalesce(tile, F.lit(0)))
            .withColumn("_other", F.explode(F.sequence(F.coalesce("from", F.lit(0)),
                                                       F.coalesce("to", F.lit(0)))))
            .withColumn("low_tile", F.least("tile", "_other"))
            .withColumn("high_tile", F.greatest("tile", "_other"))
            .drop("level", "first", "last", "from", "to", "_other"))


def compare_cells(cells: DataFrame, compare: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Run ``compare`` on the rows of each cell that has two or more."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _groups(batches):
            if len(group) > 1 and len(found := compare(group)):
                yield found

    return (cells.repartition(*CELL).sortWithinPartitions(*CELL)
            .mapInPandas(run, schema))


def _groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of each cell; cells follow each other and may go on in the next batch."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        keys = batch[CELL].to_numpy()
        starts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        if rest and (rest[-1][CELL].to_numpy()[-1] != keys[0]).any():
            yield pd.concat(rest)
            rest = []
        bounds = [0, *starts, len(batch)]
        for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
            part = batch.iloc[begin:end]
            if end == len(batch):
                rest.append(part)
            elif rest:
                yield pd.concat([*rest, part])
                rest = []
            else:
                yield part
    if rest:
        yield pd.concat(rest)


def across(group: pd.DataFrame, linked: np.ndarray) -> np.ndarray:
    """``linked`` without the pairs that another cell of the bucket compares."""
    tile = group["tile"].to_numpy()
    if group["low_tile"].iloc[0] != group["high_tile"].iloc[0]:
        linked &= tile[:, None] != tile
    return linked


def smallest_reached(nodes: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of linked nodes, and for each the smallest node that it reaches inside ``linked``.

    Links from each node to that one join the same nodes as all pairs do, with one row a node.
    """
    places = np.flatnonzero(linked.any(axis=1))
    places = places[np.argsort(nodes[places])]
    linked = linked[np.ix_(places, places)]
    label = np.arange(len(places))
    while True:
        reached = np.minimum(label, np.where(linked, label, len(places)).min(axis=1, initial=len(places)))
        reached = reached[reached]
        if (reached == label).all():
            return places, nodes[places[label]]
        label = reached
