"""Comparing every row with the one before it in an order over the whole table.

A window per key gives a key with very many rows to one task.  Here the whole
order is cut into ranges, whatever the keys, and each range is walked through
once; only its first row needs the last row of the range before.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marketlens.plans.warehouse import cut_lineage


def with_previous(rows: DataFrame, order_by: list[str], columns: list[str]) -> DataFrame:
    """``rows`` with a struct ``previous``, which holds ``columns`` of the row before.

    NULLs come first, text is ordered bytewise; ``previous`` is all NULL in the
    first row of the table.  The sorted rows are written once when this is called.
    """
    keys = [F.col(c).asc_nulls_first() for c in order_by]
    ranges = (rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn("_range", F.spark_partition_id().cast("long")))

    def shift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen = None, 0
        for batch in batches:
            if not len(batch):
                continue
            own = batch.select(columns)
            before = last or [pa.nulls(1, column.type) for column in own]
            moved = [pa.concat_arrays([one, column.slice(0, len(batch) - 1)])
                     for one, column in zip(before, own, strict=True)]
            places = pa.array(range(seen, seen + len(batch)), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch, *moved, places], names)
            last, seen = [column.slice(len(batch) - 1) for column in own], seen + len(batch)

    schema = StructType([*ranges.schema, *(StructField(f"_previous_{c}", rows.schema[c].dataType) for c in columns),
                         StructField("_place", LongType())])
    names = schema.names
    walked = cut_lineage(ranges.mapInArrow(shift, schema))
    # One row for each range.
    ends = walked.groupBy("_range").agg(F.max_by(F.struct(*columns), "_place").alias("_end"))
    ends = ends.select("_range", F.lag("_end").over(Window.orderBy("_range")).alias("previous"))
    inner = walked.where("_place > 0").select(*rows.columns, F.struct(
        *(F.col(f"_previous_{c}").alias(c) for c in columns)).alias("previous"))
    return inner.unionByName(walked.where("_place = 0").join(ends, "_range").select(*rows.columns, "previous"))
