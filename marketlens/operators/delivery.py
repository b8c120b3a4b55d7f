"""Delivery reports: how sellers hand over and how lateness shows in reviews.

Means are formed from exact sums (microseconds as decimals, integer counts)
divided once, so the figures do not depend on summation order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.calendar import micros_between
from marketlens.sources.extracts import distinct_rows


def _ratio(num, den):
    return F.try_divide(num.cast("double"), den.cast("double"))


def seller_delivery_performance(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller with lines on known orders: delivery and hand-over record.

    ``lines``; ``delivered_lines`` (the order reached the customer);
    ``late_lines`` (delivered strictly after the estimate) and ``late_share``
    of delivered lines; ``avg_handover_days``, the mean of carrier hand-over
    minus the line's shipping limit in days (positive when handed over after
    the limit) over lines with a hand-over time; ``late_handover_share``, the
    share of those handed over strictly after the limit.
    """
    o = distinct_rows(orders, "customer_orders", [
        "order_delivered_carrier_date", "order_delivered_customer_date",
        "order_estimated_delivery_date"])
    lines = distinct_rows(items, "order_items", ["seller_id", "shipping_limit_date"]).join(o, "order_id")
    handover = micros_between(F.col("shipping_limit_date"),
                              F.col("order_delivered_carrier_date")).cast("decimal(38,0)")
    delivered = F.col("order_delivered_customer_date").isNotNull()
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    handed = F.col("order_delivered_carrier_date").isNotNull()
    late_handover = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    stats = lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(delivered, F.lit(1))).alias("delivered_lines"),
        F.count(F.when(late, F.lit(1))).alias("late_lines"),
        F.sum(handover).alias("_handover_us"),
        F.count(F.when(handed, F.lit(1))).alias("_handed"),
        F.count(F.when(late_handover, F.lit(1))).alias("_late_handover"),
    )
    return stats.select(
        "seller_id", "lines", "delivered_lines", "late_lines",
        _ratio(F.col("late_lines"), F.col("delivered_lines")).alias("late_share"),
        (_ratio(F.col("_handover_us"), F.col("_handed")) / F.lit(86400e6))
        .alias("avg_handover_days"),
        _ratio(F.col("_late_handover"), F.col("_handed")).alias("late_handover_share"),
    )


SELLER_DELIVERY_PERFORMANCE_SQL = """
WITH shop_l AS (
  SELECT i.seller_id, i.shipping_limit_date, o.order_delivered_carrier_date,
         o.order_delivered_customer_date, o.order_estimated_delivery_date
  FROM (SELECT DISTINCT * FROM order_items) i
  JOIN (SELECT DISTINCT * FROM customer_orders) o ON o.order_id = i.order_id)
SELECT seller_id, count(*) AS lines,
       count(order_delivered_customer_date) AS delivered_lines,
       count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date)
         AS late_lines,
       CAST(count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date)
            AS DOUBLE) / CAST(nullif(count(order_delivered_customer_date), 0) AS DOUBLE)
         AS late_share,
       CAST(sum(date_diff('microsecond', shipping_limit_date, order_delivered_carrier_date))
            AS DOUBLE) / CAST(nullif(count(order_delivered_carrier_date), 0) AS DOUBLE) / 86400e6
         AS avg_handover_days,
       CAST(count(*) FILTER (WHERE order_delivered_carrier_date > shipping_limit_date) AS DOUBLE)
         / CAST(nullif(count(order_delivered_carrier_date), 0) AS DOUBLE) AS late_handover_share
FROM shop_l GROUP BY seller_id
"""

# Delay buckets in calendar days between the estimated and the actual delivery date.
DELAY_BUCKETS = (("on_time", None, 0), ("late_1_3", 1, 3), ("late_4_7", 4, 7),
                 ("late_8_plus", 8, None))


def review_score_by_delay(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review scores by how late the reviewed order arrived.

    The delay is the delivery date minus the estimated date in calendar
    days; buckets: 'undelivered', 'on_time' (0 or earlier), 'late_1_3',
    'late_4_7', 'late_8_plus'.  Reviews without a score or of unknown orders
    are ignored.  Returns ``delay_bucket, reviews, avg_score, low_share``
    (share of scores at most 2).
    """
    o = distinct_rows(orders, "customer_orders", [
        "order_delivered_customer_date", "order_estimated_delivery_date"])
    days = F.datediff(F.to_date("order_delivered_customer_date"),
                      F.to_date("order_estimated_delivery_date"))
    bucket = F.when(F.col("order_delivered_customer_date").isNull(), F.lit("undelivered"))
    for name, lo, hi in DELAY_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (days >= lo)
        if hi is not None:
            cond = cond & (days <= hi)
        bucket = bucket.when(cond, F.lit(name))
    scores = distinct_rows(reviews.where(F.col("review_score").isNotNull()), "order_reviews",
                           ["order_id", "review_score"])
    return (
        scores.join(o, "order_id")
        .groupBy(bucket.alias("delay_bucket"))
        .agg(F.count(F.lit(1)).alias("reviews"), F.sum("review_score").alias("_s"),
             F.count(F.when(F.col("review_score") <= 2, F.lit(1))).alias("_low"))
        .select("delay_bucket", "reviews",
                _ratio(F.col("_s"), F.col("reviews")).alias("avg_score"),
                _ratio(F.col("_low"), F.col("reviews")).alias("low_share"))
    )


REVIEW_SCORE_BY_DELAY_SQL = """
WITH shop_r AS (
  SELECT r.review_score,
         CASE WHEN o.order_delivered_customer_date IS NULL THEN 'undelivered'
              WHEN CAST(o.order_delivered_customer_date AS DATE)
                   - CAST(o.order_estimated_delivery_date AS DATE) <= 0 THEN 'on_time'
              WHEN CAST(o.order_delivered_customer_date AS DATE)
                   - CAST(o.order_estimated_delivery_date AS DATE) <= 3 THEN 'late_1_3'
              WHEN CAST(o.order_delivered_customer_date AS DATE)
                   - CAST(o.order_estimated_delivery_date AS DATE) <= 7 THEN 'late_4_7'
              ELSE 'late_8_plus' END AS delay_bucket
  FROM (SELECT DISTINCT * FROM order_reviews) r
  JOIN (SELECT DISTINCT * FROM customer_orders) o ON o.order_id = r.order_id
  WHERE r.review_score IS NOT NULL)
SELECT delay_bucket, count(*) AS reviews,
       CAST(sum(review_score) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS avg_score,
       CAST(count(*) FILTER (WHERE review_score <= 2) AS DOUBLE) / CAST(count(*) AS DOUBLE)
         AS low_share
FROM shop_r GROUP BY delay_bucket
"""
