"""Approximate aggregates: distinct persons and delivery-time percentiles.

HyperLogLog++ (``approx_count_distinct``) and the quantile summaries behind
``percentile_approx`` are mergeable sketches: each task builds a partial
sketch and only sketches cross the shuffle, so a month, seller or state with
a huge number of rows costs one small state, not a shuffle of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.calendar import micros_between
from marketlens.functions.text import clean_state
from marketlens.sources.extracts import distinct_rows

# Relative standard deviation of the distinct-count sketches; 1% keeps a 5%
# error bound five standard deviations away.
DISTINCT_RSD = 0.01
# Accuracy of the percentile sketches: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def _orders_with_person(orders: DataFrame, customers: DataFrame, columns: list[str]) -> DataFrame:
    o = distinct_rows(orders, "customer_orders", ["customer_id", *columns])
    c = distinct_rows(customers, "customers", ["customer_unique_id"])
    # Orders and customers are keyed, so the join keeps one row per distinct order.
    return o.join(c, "customer_id").where(F.col("customer_unique_id").isNotNull())


def approx_distinct_persons_per_month(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimated distinct persons buying in each purchase month."""
    return (
        _orders_with_person(orders.where(F.col("order_purchase_timestamp").isNotNull()),
                            customers, ["order_purchase_timestamp"])
        .groupBy(F.substring(F.col("order_purchase_timestamp").cast("string"), 1, 7).alias("month"))
        .agg(F.approx_count_distinct("customer_unique_id", DISTINCT_RSD).alias("persons"))
    )


def approx_seller_distinct_buyers(orders: DataFrame, items: DataFrame,
                                  customers: DataFrame) -> DataFrame:
    """Per seller: exact count of lines bought by known persons, estimated distinct buyers."""
    lines = distinct_rows(items, "order_items", ["seller_id"])
    return (
        lines.join(_orders_with_person(orders, customers, []), "order_id")
        .groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("lines"),
             F.approx_count_distinct("customer_unique_id", DISTINCT_RSD).alias("buyers"))
    )


def approx_delivery_days_percentiles(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state: delivered orders and approximate 50th, 90th and 99th
    percentiles of days from purchase to delivery."""
    delivered = orders.where(F.col("order_purchase_timestamp").isNotNull()
                             & F.col("order_delivered_customer_date").isNotNull())
    o = distinct_rows(delivered, "customer_orders", [
        "customer_id", "order_purchase_timestamp", "order_delivered_customer_date"])
    c = distinct_rows(customers, "customers", ["customer_state"])
    days = micros_between(F.col("order_purchase_timestamp"),
                          F.col("order_delivered_customer_date")).cast("double") / F.lit(86400e6)
    q = F.percentile_approx(days, [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        o.join(c, "customer_id")
        .groupBy(clean_state(F.col("customer_state")).alias("state"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("state", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                F.col("_q")[2].alias("p99"))
    )
