"""Session settings sized to the data.

The operators never set session options themselves; a deployment chooses
them.  ``scale_settings`` gives the settings these jobs are designed for,
sized from the bytes read and the cores available: adaptive execution with
partition coalescing and skew-join splitting, shuffle partitions of about
``target_partition`` bytes each, size-checked broadcasts, bucketed scans,
and the RocksDB state store so streaming state can exceed executor memory.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MB = 1 << 20


def scale_settings(input_bytes: int, cores: int,
                   target_partition: int = 256 * MB) -> dict[str, str]:
    """Spark settings for a run reading about ``input_bytes`` on ``cores`` task slots."""
    partitions = max(2 * cores, math.ceil(input_bytes / target_partition))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition),
        # Joins broadcast a side only when its measured size is below this.
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MB),
        "spark.sql.sources.bucketing.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def build_session(app_name: str, input_bytes: int, cores: int,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A session with ``scale_settings``; ``checkpoint_dir`` is used only if none is configured."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in scale_settings(input_bytes, cores).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if not spark.sparkContext.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
        if configured:
            spark.sparkContext.setCheckpointDir(configured)
    return spark
