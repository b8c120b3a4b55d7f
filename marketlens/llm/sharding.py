"""Dealing documents into shuffled shards, in two passes over external storage.

The first pass scatters documents into buckets that fit into memory, by
seeded hashes.  The second reads one bucket at a time, shuffles it by Fisher
and Yates' method and writes it, so that no task ever holds more than a bucket.

A document's shard follows from its ``doc_id`` and the number of shards alone.
One more shard draws its share evenly from all others, and no document moves
between those.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.plans.warehouse import cut_lineage

#: Bytes of text in a bucket.
BUCKET_BYTES = 16 << 20


def shard_of(doc_id: Column, shards: int, seed: int = 0) -> Column:
    """The shard, from 0, of a document.

    Shard ``k``, when it was added as the last of ``k + 1``, took every
    document whose hash for it is divisible by ``k + 1``; a document is where
    it was taken last.
    """
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(shards - 1)), F.lit(0),
        lambda shard, k: F.when(F.pmod(F.xxhash64(doc_id, k, F.lit(seed)), k + 1) == 0, k).otherwise(shard))


def write_shards(documents: DataFrame, folder: str, shards: int = 16, seed: int = 0,
                 bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write ``documents`` to a new ``folder``, in shuffled order, and return what it holds.

    Files keep the buckets of a shard together, so reading one shard, as in
    ``where("shard = 3")``, skips nearly all others.

    The result has ``document`` (all columns), ``shard`` and ``slot``, which
    counts the documents of a shard from 0 in shuffled order.  Every row is
    kept, repeated ones and those without id or text too; an empty table gives
    an empty result.  Copies are spread over a shard's buckets like all other
    rows.  For that, rows are numbered as they are read: ``documents`` should
    come from files, so that a task which runs again numbers them alike.
    """
    spark = documents.sparkSession
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // (shards * bucket_bytes)
    row = F.monotonically_increasing_id()
    scattered = documents.select(
        F.struct(*documents.columns).alias("document"), shard_of(F.col("doc_id"), shards, seed).alias("shard"),
        F.xxhash64("doc_id", row, F.lit(seed)).alias("place")).withColumn(
        "bucket", F.pmod("place", F.lit(buckets)))

    def shuffle(bucket: pa.Table) -> pa.Table:
        # Rows arrive in any order; the generator starts from theirs, so a repeated task shuffles alike.
        bucket = bucket.take(np.argsort(bucket["place"].to_numpy(), kind="stable"))
        order = np.arange(len(bucket))
        np.random.default_rng([seed, bucket["shard"][0].as_py(), bucket["bucket"][0].as_py()]).shuffle(order)
        places = pa.array(np.arange(len(bucket)), pa.int64())
        return bucket.take(order).set_column(bucket.schema.get_field_index("place"), "place", places)

    # Written as the buckets come: a sort after the Python step would contend with the one before it for memory.
    scattered.groupBy("shard", "bucket").applyInArrow(shuffle, scattered.schema).write.parquet(folder)
    written = spark.read.parquet(folder)
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # Written first, so that Spark knows that it is small and leaves the documents where they are.
    starts = cut_lineage(written.groupBy("shard", "bucket").agg(F.count("*").alias("rows")).select(
        "shard", "bucket", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start")))
    return written.join(starts, ["shard", "bucket"]).select(
        "document", "shard", (F.col("start") + F.col("place")).alias("slot"))
