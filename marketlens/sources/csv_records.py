"""Splitting large CSV files into records although quoted fields hold line breaks.

Whether a line break ends a record depends on all quotes before it, so readers
that know about quoted line breaks take a file as a whole.  Here the chunks in
which Spark reads a text file are counted first: the number of quotes up to a
chunk tells whether it begins inside a quoted field.  With that, every chunk is
cut into records on its own, and only records that cross from one chunk to the
next are put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.plans.warehouse import cut_lineage

_MIN_PARTITIONS = "spark.sql.files.minPartitionNum"


def cut_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Records and parts of records, from lines in the order of their file.

    ``continued`` marks the end or middle of a record that an earlier chunk
    began, ``closed`` a part after which the record is complete.
    """
    columns = ["file", "chunk", "header", "continued", "closed", "record"]
    chunk, lines, inside, continued, header = None, [], False, False, False
    for batch in batches:
        found = []
        for line, file, start, starts_inside in batch.itertuples(index=False):
            if (file, start) != chunk:
                if lines:
                    found.append((*chunk, header, continued, False, "\n".join(lines)))
                chunk, lines, inside, continued, header = (file, start), [], starts_inside, starts_inside, start == 0
            lines.append(line)
            inside ^= line.count('"') % 2 == 1
            if not inside:
                found.append((*chunk, header, continued, True, "\n".join(lines)))
                lines, continued, header = [], False, False
        yield pd.DataFrame(found, columns=columns)
    if lines:
        yield pd.DataFrame([(*chunk, header, continued, False, "\n".join(lines))], columns=columns)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``file``, ``header``, ``record`` for every record of the CSV files under ``path``.

    ``header`` marks the first record of each file.  Empty lines outside of
    quotes are left out.  Records are written once when this is called.  A
    quote that is never closed makes the rest of its file one record.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("chunk"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    earlier = Window.partitionBy("file").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = spark.conf.get(_MIN_PARTITIONS, None)
    # Both reads must cut files alike, even if executors come or go in between.
    spark.conf.set(_MIN_PARTITIONS, before or spark.sparkContext.defaultParallelism)
    try:
        # One row for a chunk, of 128 MB by default: small enough to broadcast, which keeps lines in order.
        states = cut_lineage(lines.groupBy("file", "chunk").agg(F.sum(quotes).alias("quotes")).select(
            "file", "chunk", (F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1).alias("inside")))
        parts = cut_lineage(lines.join(F.broadcast(states), ["file", "chunk"]).select(
            "value", "file", "chunk", "inside").mapInPandas(
            cut_chunks, "file string, chunk long, header boolean, continued boolean, closed boolean, record string"))
    finally:
        spark.conf.unset(_MIN_PARTITIONS) if before is None else spark.conf.set(_MIN_PARTITIONS, before)
    whole = ~F.col("continued") & F.col("closed")
    # At most two parts for each chunk; a record begins with the one that continues none.
    in_file = Window.partitionBy("file").orderBy("chunk", F.desc("continued"))
    crossing = (parts.where(~whole)
                .withColumn("number", F.sum((~F.col("continued")).cast("int")).over(in_file))
                .groupBy("file", "number").agg(
                    F.max("header").alias("header"),
                    F.array_sort(F.collect_list(F.struct("chunk", "record"))).alias("parts"))
                .select("file", "header", F.array_join(F.col("parts.record"), "\n").alias("record")))
    records = parts.where(whole).select("file", "header", "record").unionByName(crossing)
    return records.withColumn("record", F.regexp_replace("record", "\r$", "")).where(F.trim("record") != "")
