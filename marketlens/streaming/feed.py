"""Streaming ingestion of the order-line feed.

Landed feed files are read as a stream, and every result survives a stop
and restart with no row lost or doubled:

* ``parsed`` and ``quarantine``: every parsed row (with ``reject_reason``)
  and the invalid rows alone, written by Spark's exactly-once file sink (the
  checkpoint records the files read, the sink's log the files committed).
* ``lines``: a streaming aggregation keeping, per (order_id, order_item_id),
  the valid row with the highest feed_offset.  A later row replaces the
  earlier one in the state store, so it stops counting for its former
  seller.
* ``seller_changes``: what each micro-batch changes in the sellers' totals.  A
  line's new row counts for its seller, and the row it replaces is taken off
  that row's seller.
* ``copies``: a streaming aggregation keeping, per distinct text of the
  seven line fields, the copy with the lowest feed_offset; the others are
  re-deliveries.

The two aggregations run in update mode: each micro-batch appends only the
groups it changed.  Their values only ever move one way (the highest offset
grows, the lowest shrinks), so readers take the maximum or minimum per group
over everything appended, and a micro-batch replayed after a failure adds
nothing new.  Results therefore do not depend on batch boundaries or on the
order in which files land.  State lives in Spark's state store, in the JVM.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from marketlens.functions.calendar import hour_start
from marketlens.plans.warehouse import checkpoint_folder, save_table
from marketlens.schema import MONEY_TOTAL
from marketlens.sources.feed import LINE_FIELDS, parse_feed

FEED_SCHEMA = StructType(
    [StructField("feed_offset", LongType()), StructField("received_at", TimestampNTZType()),
     StructField("file_name", StringType())]
    + [StructField(f, StringType()) for f in LINE_FIELDS]
)

# Lines count for their event hour when they arrive at most this long after the hour ends.
ALLOWED_LATENESS = dt.timedelta(hours=48)
TEXT_FIELDS = [f"text_{f}" for f in LINE_FIELDS]
SELLER_SUMS = ["lines", "priced", "revenue"]
LINE_VALUES = ["product_id", "seller_id", "shipping_limit_date", "price", "freight_value"]


def feed_stream(spark: SparkSession, folder: str, file_glob: str = "*",
                max_files_per_trigger: int | None = None, file_format: str = "parquet",
                ) -> DataFrame:
    """Stream of raw feed rows from the files landing in ``folder``.

    ``file_format`` is 'parquet' or 'csv'.  CSV files carry a header and the
    feed columns; every line field is read as text (an empty field stays an
    empty string, as the parser expects), and each row takes the landed
    file's name when the file has no ``file_name`` column of its own.
    """
    reader = spark.readStream.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_format == "parquet":
        return reader.schema(FEED_SCHEMA).parquet(folder)
    if file_format != "csv":
        raise ValueError(f"unsupported feed format: {file_format}")
    text = (reader.schema(FEED_SCHEMA).option("header", True).option("escape", '"')
            .option("nullValue", "\u0000").option("emptyValue", "")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]").csv(folder))
    landed = F.element_at(F.split(F.input_file_name(), "/"), -1)
    return text.select(
        "feed_offset", "received_at",
        F.coalesce(F.col("file_name"), landed).alias("file_name"),
        *[F.coalesce(F.col(f), F.lit("")).alias(f) for f in LINE_FIELDS])


def _file_sink(df: DataFrame, out: str, name: str, trigger_once: bool) -> StreamingQuery:
    writer = (df.writeStream.format("parquet")
              .option("path", f"{out}/{name}")
              .option("checkpointLocation", f"{out}/_checkpoints/{name}")
              .queryName(f"{name}_{uuid.uuid4().hex[:8]}"))
    return (writer.trigger(availableNow=True) if trigger_once else writer).start()


def _update_sink(df: DataFrame, out: str, name: str, trigger_once: bool,
                 then: Callable[[SparkSession, str, int], None] | None = None) -> StreamingQuery:
    """Append each micro-batch's changed groups under ``out/name``; ``then`` follows each append."""
    path = f"{out}/{name}"

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(path)
        if then:
            then(batch.sparkSession, out, batch_id)

    writer = (df.writeStream.outputMode("update").foreachBatch(append)
              .option("checkpointLocation", f"{out}/_checkpoints/{name}")
              .queryName(f"{name}_{uuid.uuid4().hex[:8]}"))
    return (writer.trigger(availableNow=True) if trigger_once else writer).start()


def _append_seller_changes(spark: SparkSession, out: str, batch_id: int) -> None:
    """Add what one micro-batch of ``lines`` changes in each seller's totals.

    A repeated micro-batch adds the same rows again; readers count them once.
    """
    log = spark.read.parquet(f"{out}/lines").where(F.col("batch_id") <= batch_id)
    key = ["order_id", "order_item_id"]
    lines = (log.join(log.where(F.col("batch_id") == batch_id).select(*key), key, "left_semi").groupBy(*key)
             .agg(F.max("cur").alias("now"),
                  F.max(F.when(F.col("batch_id") < batch_id, F.col("cur"))).alias("before")))

    def counted(row: str, sign: int) -> Column:
        price = F.col(f"{row}.price")
        return F.struct(F.col(f"{row}.seller_id").alias("seller_id"), F.lit(sign).alias("lines"),
                        F.when(price.isNotNull(), sign).otherwise(0).alias("priced"),
                        (F.coalesce(price, F.lit(0)) * sign).cast(MONEY_TOTAL).alias("revenue"))

    replaced = F.when(F.col("before").isNull(), F.array(counted("now", 1))).otherwise(
        F.array(counted("now", 1), counted("before", -1)))
    (lines.select(F.inline(replaced)).groupBy("seller_id")
     .agg(*(F.sum(c).alias(c) for c in SELLER_SUMS))
     .withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{out}/seller_changes"))


def current_lines(parsed: DataFrame) -> DataFrame:
    """Per line key, the valid row with the highest feed_offset (streaming or batch)."""
    return (
        parsed.where(F.col("reject_reason").isNull())
        .groupBy("order_id", "order_item_id")
        .agg(F.max(F.struct("feed_offset", *LINE_VALUES, "received_at")).alias("cur"))
    )


def first_copies(parsed_with_text: DataFrame) -> DataFrame:
    """Per distinct text of the seven line fields, the copy with the lowest feed_offset."""
    return (
        parsed_with_text.groupBy(*TEXT_FIELDS)
        .agg(F.min(F.struct("feed_offset", "received_at", "file_name", "shipping_limit_date",
                            "price", "reject_reason")).alias("first"))
    )


def run_feed_streams(raw: DataFrame, out: str, trigger_once: bool = True,
                     which: tuple[str, ...] = ("parsed", "quarantine", "lines", "copies"),
                     ) -> list[StreamingQuery]:
    """Start the feed's streaming queries, each writing under ``out``.

    With ``trigger_once`` every query processes what has landed and stops;
    otherwise they keep running until stopped.  Restarting with the same
    ``out`` resumes from the checkpoints kept there.
    """
    parsed = parse_feed(raw, keep_text=True)
    plain = parsed.drop(*TEXT_FIELDS)
    starters = {
        "parsed": lambda: _file_sink(plain, out, "parsed", trigger_once),
        "quarantine": lambda: _file_sink(plain.where(F.col("reject_reason").isNotNull()), out,
                                         "quarantine", trigger_once),
        "lines": lambda: _update_sink(current_lines(plain), out, "lines", trigger_once,
                                      _append_seller_changes),
        "copies": lambda: _update_sink(first_copies(parsed), out, "copies", trigger_once),
    }
    return [starters[name]() for name in which]


def await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


def _latest_lines(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/lines").groupBy("order_id", "order_item_id") \
        .agg(F.max("cur").alias("cur"))


def _first_copies(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/copies").groupBy(*TEXT_FIELDS) \
        .agg(F.min("first").alias("first")).select("first.*")


def order_item_lines(spark: SparkSession, out: str) -> DataFrame:
    """Current line table: per (order_id, order_item_id) the valid row with the highest offset."""
    return _latest_lines(spark, out).select(
        "order_id", "order_item_id", *[f"cur.{c}" for c in LINE_VALUES],
        "cur.feed_offset", "cur.received_at")


def seller_totals(spark: SparkSession, out: str) -> DataFrame:
    """Per seller in the current line table: line count and price revenue, summed from the changes."""
    once = spark.read.parquet(f"{out}/seller_changes").groupBy("batch_id", "seller_id").agg(
        *(F.max(c).alias(c) for c in SELLER_SUMS))
    return (once.groupBy("seller_id").agg(*(F.sum(c).alias(c) for c in SELLER_SUMS))
            .where(F.col("lines") > 0)
            .select("seller_id", "lines",
                    F.when(F.col("priced") > 0, F.col("revenue")).cast(MONEY_TOTAL).alias("revenue")))


def _event_hours(spark: SparkSession, out: str) -> DataFrame:
    limit = F.expr(f"INTERVAL {int(ALLOWED_LATENESS.total_seconds() // 3600) + 1} HOURS")
    return (
        _first_copies(spark, out)
        .where(F.col("reject_reason").isNull() & F.col("shipping_limit_date").isNotNull())
        .withColumn("window_start", hour_start(F.col("shipping_limit_date")))
        .withColumn("late", F.col("received_at") > F.col("window_start") + limit)
    )


def hourly_revenue(spark: SparkSession, out: str) -> DataFrame:
    """Per event hour: counted lines, their revenue, and lines set aside as late."""
    return (
        _event_hours(spark, out)
        .groupBy("window_start")
        .agg(F.count(F.when(~F.col("late"), F.lit(1))).alias("lines"),
             F.coalesce(F.sum(F.when(~F.col("late"), F.col("price"))), F.lit(0))
             .cast(MONEY_TOTAL).alias("revenue"),
             F.count(F.when(F.col("late"), F.lit(1))).alias("late_lines"))
        .select("window_start",
                (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                "lines", "revenue", "late_lines")
    )


def late_lines(spark: SparkSession, out: str) -> DataFrame:
    """The lines set aside as late: first copies that arrived after their hour plus 48 hours."""
    return _event_hours(spark, out).where(F.col("late")) \
        .select("feed_offset", "file_name", "window_start")


def file_stats(spark: SparkSession, out: str) -> DataFrame:
    """Per landed file: rows, valid, invalid and re-delivered rows, and arrival span.

    A file's re-deliveries are its rows minus the first copies it holds.
    """
    base = spark.read.parquet(f"{out}/parsed").groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("reject_reason").isNull(), F.lit(1))).alias("valid_rows"),
        F.count(F.when(F.col("reject_reason").isNotNull(), F.lit(1))).alias("invalid_rows"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    firsts = _first_copies(spark, out).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("_first"))
    return base.join(firsts, "file_name", "left").select(
        "file_name", "rows", "valid_rows", "invalid_rows",
        (F.col("rows") - F.coalesce(F.col("_first"), F.lit(0))).alias("redelivered_rows"),
        "first_received", "last_received")


def publish_lines(spark: SparkSession, out: str, database: str,
                  table: str = "order_item_lines") -> DataFrame:
    """Write the current line table (latest valid row per line key) and return it."""
    return spark.table(save_table(order_item_lines(spark, out), database, table))


def publish_late_lines(spark: SparkSession, out: str, database: str,
                       table: str = "order_item_late_lines") -> DataFrame:
    """Write the lines set aside as late as a table and return it."""
    return spark.table(save_table(late_lines(spark, out), database, table))


def new_stream_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one stream's logs and checkpoints, under the shared checkpoint folder."""
    return f"{checkpoint_folder(spark)}/marketlens/{purpose}_{uuid.uuid4().hex[:12]}"


# The same results stated over the whole feed at once, in DuckDB SQL.
def _over_parsed(body: str) -> str:
    from marketlens.sources.feed import LOAD_ORDER_ITEM_FEED_SQL
    raw = ", ".join(f"r.{f} AS text_{f}" for f in LINE_FIELDS)
    part = ", ".join(f"text_{f}" for f in LINE_FIELDS)
    return f"""
WITH shop_parsed AS ({LOAD_ORDER_ITEM_FEED_SQL}),
shop_rows AS (
  SELECT p.*, {raw},
         row_number() OVER (PARTITION BY {", ".join(f"r.{f}" for f in LINE_FIELDS)}
                            ORDER BY p.feed_offset) AS copy_rank
  FROM shop_parsed p JOIN order_item_feed r ON r.feed_offset = p.feed_offset),
shop_lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id
                                 ORDER BY feed_offset DESC) AS rn
    FROM shop_parsed WHERE reject_reason IS NULL) WHERE rn = 1)
{body}"""


STREAM_ORDER_ITEM_FEED_SQL = _over_parsed("""
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
       feed_offset, received_at FROM shop_lines""")

STREAMING_SELLER_TOTALS_SQL = _over_parsed("""
SELECT seller_id, count(*) AS lines, CAST(sum(price) AS DECIMAL(38,2)) AS revenue
FROM shop_lines GROUP BY seller_id""")

STREAMING_FEED_HOURLY_REVENUE_SQL = _over_parsed(""",
shop_w AS (
  SELECT date_trunc('hour', shipping_limit_date) AS window_start, price,
         received_at > date_trunc('hour', shipping_limit_date) + INTERVAL 49 HOUR AS late
  FROM shop_rows WHERE copy_rank = 1 AND reject_reason IS NULL
    AND shipping_limit_date IS NOT NULL)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) FILTER (WHERE NOT late) AS lines,
       CAST(coalesce(sum(price) FILTER (WHERE NOT late), 0) AS DECIMAL(38,2)) AS revenue,
       count(*) FILTER (WHERE late) AS late_lines
FROM shop_w GROUP BY window_start""")

STREAMING_FEED_LATE_LINES_SQL = _over_parsed("""
SELECT feed_offset, file_name, date_trunc('hour', shipping_limit_date) AS window_start
FROM shop_rows WHERE copy_rank = 1 AND reject_reason IS NULL
  AND shipping_limit_date IS NOT NULL
  AND received_at > date_trunc('hour', shipping_limit_date) + INTERVAL 49 HOUR""")

STREAMING_FEED_FILE_STATS_SQL = _over_parsed("""
SELECT file_name, count(*) AS rows, count(*) FILTER (WHERE reject_reason IS NULL) AS valid_rows,
       count(*) FILTER (WHERE reject_reason IS NOT NULL) AS invalid_rows,
       count(*) FILTER (WHERE copy_rank > 1) AS redelivered_rows,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM shop_rows GROUP BY file_name""")
