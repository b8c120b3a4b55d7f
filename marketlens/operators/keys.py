"""Dense surrogate ids without a global window.

A window ordered over the whole table would move every row into one task.
Instead rows are range-partitioned on the ordering columns and sorted within
each partition; the partition's position and the row's position inside it
come from ``monotonically_increasing_id``.  The partitioned rows are
checkpointed first, so the sampled range boundaries and positions are fixed
even if a task is re-run.  Per-partition row counts (one row per partition,
a size bounded by the partition count) are turned into starting offsets and
broadcast back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.plans.warehouse import cut_lineage

_LOW_BITS = (1 << 33) - 1


def assign_surrogate_ids(df: DataFrame, id_col: str, order_by: list[str],
                         partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering all rows 1..N with no gaps, increasing with ``order_by``.

    NULLs sort first and text compares bytewise.  Rows equal in every
    ordering column take consecutive ids in some order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The input position breaks ties, so even a huge run of identical rows is
    # split across range partitions; identical rows may take their ids in any order.
    salted = df.withColumn("_tie", F.monotonically_increasing_id())
    keys = [F.col(c).asc_nulls_first() for c in order_by] + [F.col("_tie")]
    placed = cut_lineage(
        salted.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    located = placed.select(
        "*",
        F.shiftright(F.col("_pos"), 33).alias("_part"),
        F.col("_pos").bitwiseAND(F.lit(_LOW_BITS)).alias("_local"),
    )
    counts = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")
                          .rowsBetween(Window.unboundedPreceding, -1))).alias("_start"),
    )
    cols = [c for c in df.columns]
    return located.join(F.broadcast(offsets), "_part").select(
        (F.coalesce(F.col("_start"), F.lit(0)) + F.col("_local") + F.lit(1)).alias(id_col),
        *cols,
    )


GEO_ORDER = ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
             "geolocation_city", "geolocation_state"]


def assign_geolocation_ids(geo: DataFrame) -> DataFrame:
    """Every raw geolocation sample, repeats included, with a dense ``geolocation_id``."""
    return assign_surrogate_ids(geo.select(*GEO_ORDER), "geolocation_id", GEO_ORDER)


ASSIGN_GEOLOCATION_IDS_SQL = """
SELECT row_number() OVER (ORDER BY geolocation_zip_code_prefix NULLS FIRST,
                          geolocation_lat NULLS FIRST, geolocation_lng NULLS FIRST,
                          geolocation_city NULLS FIRST, geolocation_state NULLS FIRST)
         AS geolocation_id,
       geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city,
       geolocation_state
FROM geolocation
"""
