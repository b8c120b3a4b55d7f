"""Revenue reports over orders, lines and payments.

Time reports sum ``payment_value`` through the paying order's purchase time.
They pre-aggregate payments to one row per order-day before any calendar
step, so windows and roll-ups only ever see one row per day or month: the
single-partition windows below hold a few thousand rows at any data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.calendar import month_text, week_monday, week_sunday
from marketlens.operators.quality import order_sides
from marketlens.schema import MONEY_TOTAL
from marketlens.sources.extracts import distinct_rows


def paid_orders(orders: DataFrame, payments: DataFrame, columns: list[str],
                payment_columns: tuple[str, ...] = ("payment_value",)) -> DataFrame:
    """Distinct payments joined to their distinct order, with order ``columns`` attached."""
    o = distinct_rows(orders, "customer_orders", columns)
    p = distinct_rows(payments, "order_payments", list(payment_columns))
    return p.join(o, "order_id")


def _revenue_by(orders: DataFrame, payments: DataFrame, key) -> DataFrame:
    return (
        paid_orders(orders, payments, ["order_purchase_timestamp"])
        .groupBy(key.alias("k"))
        .agg(F.sum("payment_value").alias("revenue"))
    )


def _ratio(num, den):
    """num / den as doubles, NULL on a zero or NULL denominator."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def monthly_revenue_growth(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Revenue per purchase month with percentage growth over the previous month row.

    ``month, revenue, mom_growth``; a NULL purchase time forms month NULL,
    which sorts first.  Growth is NULL for the first row and when either
    revenue is NULL or the previous one is 0.
    """
    monthly = _revenue_by(orders, payments, month_text(F.col("order_purchase_timestamp"))) \
        .withColumnRenamed("k", "month")
    w = Window.orderBy(F.col("month").asc_nulls_first())
    prev = F.lag("revenue", 1).over(w)
    return monthly.select(
        "month",
        F.col("revenue").cast(MONEY_TOTAL).alias("revenue"),
        (_ratio(F.col("revenue") - prev, prev) * F.lit(100.0)).alias("mom_growth"),
    ).orderBy(F.col("month").asc_nulls_first())


MONTHLY_REVENUE_GROWTH_SQL = """
WITH shop_m AS (
  SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month,
         CAST(sum(p.payment_value) AS DECIMAL(38,2)) AS revenue
  FROM (SELECT DISTINCT * FROM order_payments) p
  JOIN (SELECT DISTINCT * FROM customer_orders) o ON o.order_id = p.order_id
  GROUP BY 1)
SELECT month, revenue,
       CAST(revenue - lag(revenue) OVER (ORDER BY month NULLS FIRST) AS DOUBLE)
         / CAST(nullif(lag(revenue) OVER (ORDER BY month NULLS FIRST), 0) AS DOUBLE) * 100.0
         AS mom_growth
FROM shop_m ORDER BY month NULLS FIRST
"""


def _daily_revenue(orders: DataFrame, payments: DataFrame) -> DataFrame:
    return _revenue_by(orders, payments, F.to_date("order_purchase_timestamp")) \
        .withColumnRenamed("k", "day")


def sales_rollup(orders: DataFrame, payments: DataFrame, week_mode: int = 1) -> DataFrame:
    """Payment revenue rolled up over (day, week, month) in that order.

    Because day comes first and fixes the other two, every day appears at
    grouping levels 0, 1 and 2 with the same revenue, plus one grand-total
    row at level 3.  ``week_mode`` 1 numbers Monday-start weeks (week 1 the
    first with four days); 0 numbers Sunday-start weeks.
    """
    week = week_monday if week_mode == 1 else week_sunday
    daily = _daily_revenue(orders, payments).select(
        "day", week(F.col("day")).alias("week"), F.month("day").alias("month"), "revenue"
    )
    level = (F.grouping("day") + F.grouping("week") + F.grouping("month")).cast("int")
    return (
        daily.rollup("day", "week", "month")
        .agg(F.sum("revenue").alias("revenue"), level.alias("grouping_level"))
        .select("day", "week", "month", "grouping_level",
                F.col("revenue").cast(MONEY_TOTAL).alias("revenue"))
        .orderBy(F.col("day").asc_nulls_first(), "grouping_level")
    )


def sales_rollup_sunday_weeks(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """The day/week/month revenue roll-up with Sunday-start week numbers."""
    return sales_rollup(orders, payments, week_mode=0)


_ROLLUP_SQL = """
WITH shop_d AS (
  SELECT CAST(o.order_purchase_timestamp AS DATE) AS day, p.payment_value
  FROM (SELECT DISTINCT * FROM order_payments) p
  JOIN (SELECT DISTINCT * FROM customer_orders) o ON o.order_id = p.order_id),
shop_w AS (SELECT day, CAST({week} AS INTEGER) AS week, CAST(month(day) AS INTEGER) AS month,
                  payment_value FROM shop_d)
SELECT day, week, month,
       CAST(grouping(day) + grouping(week) + grouping(month) AS INTEGER) AS grouping_level,
       CAST(sum(payment_value) AS DECIMAL(38,2)) AS revenue
FROM shop_w GROUP BY ROLLUP (day, week, month)
"""
SALES_ROLLUP_SQL = _ROLLUP_SQL.format(week="(dayofyear(day) + 10 - isodow(day)) // 7")
SALES_ROLLUP_SUNDAY_WEEKS_SQL = _ROLLUP_SQL.format(week="(dayofyear(day) + 6 - dayofweek(day)) // 7")


def sales_calendar_totals(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """True subtotals per day, Monday-start week, month and in total.

    ``grain, period_start, revenue``.  Weeks start on their Monday even when
    that lies in the previous month or year, which a roll-up cannot express.
    Payments of orders without a purchase time count only in the total.
    """
    daily = _daily_revenue(orders, payments).select("day", "revenue")
    day = F.col("day")
    starts = {"day": day, "week": F.date_sub(day, F.weekday(day)), "month": F.trunc(day, "month"),
              "total": F.lit(None).cast("date")}
    return (
        daily.select("revenue", F.inline(F.array(*(
            F.struct(F.lit(grain).alias("grain"), start.alias("period_start")) for grain, start in starts.items()))))
        .where((F.col("grain") == "total") | F.col("period_start").isNotNull())
        .groupBy("grain", "period_start").agg(F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"))
    )


SALES_CALENDAR_TOTALS_SQL = """
WITH shop_d AS (
  SELECT CAST(o.order_purchase_timestamp AS DATE) AS day, p.payment_value
  FROM (SELECT DISTINCT * FROM order_payments) p
  JOIN (SELECT DISTINCT * FROM customer_orders) o ON o.order_id = p.order_id)
SELECT 'day' AS grain, day AS period_start, CAST(sum(payment_value) AS DECIMAL(38,2)) AS revenue
FROM shop_d WHERE day IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'week', CAST(date_trunc('week', day) AS DATE), CAST(sum(payment_value) AS DECIMAL(38,2))
FROM shop_d WHERE day IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'month', CAST(date_trunc('month', day) AS DATE), CAST(sum(payment_value) AS DECIMAL(38,2))
FROM shop_d WHERE day IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'total', CAST(NULL AS DATE), CAST(sum(payment_value) AS DECIMAL(38,2)) FROM shop_d HAVING count(*) > 0
"""


def running_revenue(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Daily revenue, its running total and the day's share of the grand total (percent)."""
    daily = _daily_revenue(orders, payments).withColumnRenamed("day", "dt")
    upto = Window.orderBy(F.col("dt").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    return daily.select(
        "dt",
        F.col("revenue").cast(MONEY_TOTAL).alias("revenue"),
        F.sum("revenue").over(upto).cast(MONEY_TOTAL).alias("running_total"),
        (_ratio(F.col("revenue"), F.sum("revenue").over(everything)) * F.lit(100.0))
        .alias("pct_of_total"),
    ).orderBy(F.col("dt").asc_nulls_first())


RUNNING_REVENUE_SQL = """
WITH shop_d AS (
  SELECT CAST(o.order_purchase_timestamp AS DATE) AS dt, sum(p.payment_value) AS revenue
  FROM (SELECT DISTINCT * FROM order_payments) p
  JOIN (SELECT DISTINCT * FROM customer_orders) o ON o.order_id = p.order_id
  GROUP BY 1)
SELECT dt, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(sum(revenue) OVER (ORDER BY dt NULLS FIRST
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_total,
       CAST(revenue AS DOUBLE) / CAST(nullif(sum(revenue) OVER (), 0) AS DOUBLE) * 100.0
         AS pct_of_total
FROM shop_d ORDER BY dt NULLS FIRST
"""


def _daily_orders(orders: DataFrame) -> DataFrame:
    return (
        distinct_rows(orders, "customer_orders", ["order_purchase_timestamp"])
        .groupBy(F.to_date("order_purchase_timestamp").alias("dt"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def daily_orders_moving_avg(orders: DataFrame, rows: int = 7) -> DataFrame:
    """Orders per purchase date with the mean over the last ``rows`` dates that have orders."""
    w = Window.orderBy(F.col("dt").asc_nulls_first()).rowsBetween(-(rows - 1), 0)
    return _daily_orders(orders).select(
        "dt", "cnt", F.avg("cnt").over(w).alias("mov_avg")
    ).orderBy(F.col("dt").asc_nulls_first())


DAILY_ORDERS_MOVING_AVG_SQL = """
WITH shop_d AS (
  SELECT CAST(order_purchase_timestamp AS DATE) AS dt, count(*) AS cnt
  FROM (SELECT DISTINCT * FROM customer_orders) GROUP BY 1)
SELECT dt, cnt,
       avg(cnt) OVER (ORDER BY dt NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS mov_avg
FROM shop_d ORDER BY dt NULLS FIRST
"""


def daily_orders_calendar_avg(orders: DataFrame, days: int = 7) -> DataFrame:
    """Orders on every calendar day between the first and last purchase, with a
    ``days``-calendar-day moving average; days without orders count as 0.

    The calendar is generated from the one-row date range, so its size is the
    number of days covered, not the number of orders.
    """
    daily = _daily_orders(orders).where(F.col("dt").isNotNull())
    calendar = daily.agg(F.min("dt").alias("lo"), F.max("dt").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("dt")
    )
    w = Window.orderBy("dt").rowsBetween(-(days - 1), 0)
    return (
        calendar.join(daily, "dt", "left")
        .select("dt", F.coalesce(F.col("cnt"), F.lit(0)).cast("bigint").alias("cnt"))
        .select("dt", "cnt", F.avg("cnt").over(w).alias("mov_avg"))
        .orderBy("dt")
    )


DAILY_ORDERS_CALENDAR_AVG_SQL = """
WITH shop_d AS (
  SELECT CAST(order_purchase_timestamp AS DATE) AS dt, count(*) AS cnt
  FROM (SELECT DISTINCT * FROM customer_orders)
  WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1),
shop_cal AS (
  SELECT CAST(x AS DATE) AS dt
  FROM (SELECT min(dt) AS lo, max(dt) AS hi FROM shop_d) b,
       generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) g(x)),
shop_f AS (SELECT c.dt, coalesce(d.cnt, 0) AS cnt FROM shop_cal c LEFT JOIN shop_d d USING (dt))
SELECT dt, cnt, avg(cnt) OVER (ORDER BY dt ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS mov_avg
FROM shop_f ORDER BY dt
"""


def late_deliveries(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Lines of orders delivered strictly after their estimate, with each line's seller."""
    # Copies pass or fail a row filter together, so filter before de-duplicating.
    late_rows = orders.where(
        F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))
    late = distinct_rows(late_rows, "customer_orders", [
        "customer_id", "order_estimated_delivery_date", "order_delivered_customer_date",
    ])
    lines = distinct_rows(items, "order_items", ["seller_id"])
    return late.join(lines, "order_id").select(
        "order_id", "customer_id", "seller_id",
        "order_estimated_delivery_date", "order_delivered_customer_date",
    )


LATE_DELIVERIES_SQL = """
SELECT o.order_id, o.customer_id, i.seller_id, o.order_estimated_delivery_date,
       o.order_delivered_customer_date
FROM (SELECT DISTINCT * FROM customer_orders) o
JOIN (SELECT DISTINCT * FROM order_items) i ON i.order_id = o.order_id
WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date
"""


def order_totals_joined(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per-order price and payment totals as summed over every line-payment pair.

    With n lines and m payments each price counts m times and each payment n
    times; the totals are formed from per-order sums, never from the pairs.
    """
    known, lines, pays = order_sides(orders, items, payments)
    return lines.join(pays, "order_id").join(known, "order_id", "left_semi").select(
        "order_id",
        (F.col("price_sum") * F.col("m")).cast(MONEY_TOTAL).alias("price_total"),
        (F.col("pay_sum") * F.col("n")).cast(MONEY_TOTAL).alias("payment_total"),
    )


ORDER_TOTALS_JOINED_SQL = """
SELECT o.order_id, CAST(sum(i.price) AS DECIMAL(38,2)) AS price_total,
       CAST(sum(p.payment_value) AS DECIMAL(38,2)) AS payment_total
FROM (SELECT DISTINCT * FROM customer_orders) o
JOIN (SELECT DISTINCT * FROM order_items) i ON i.order_id = o.order_id
JOIN (SELECT DISTINCT * FROM order_payments) p ON p.order_id = o.order_id
GROUP BY o.order_id
"""


def order_balances(orders: DataFrame, items: DataFrame, payments: DataFrame,
                   null_freight_as_zero: bool = True) -> DataFrame:
    """Every distinct order with ``item_total`` (lines plus freight) and ``paid``."""
    known, lines, pays = order_sides(orders, items, payments, null_freight_as_zero)
    return (
        known.join(lines, "order_id", "left")
        .join(pays, "order_id", "left")
        .select("order_id",
                F.col("line_sum").cast(MONEY_TOTAL).alias("item_total"),
                F.col("pay_sum").cast(MONEY_TOTAL).alias("paid"),
                F.col("n").isNotNull().alias("_has_lines"),
                F.col("m").isNotNull().alias("_has_payments"))
    )


def payment_mismatch(orders: DataFrame, items: DataFrame, payments: DataFrame,
                     null_freight_as_zero: bool = True) -> DataFrame:
    """Orders whose lines plus freight differ from what was paid, each side summed first.

    With ``null_freight_as_zero=False`` a line without freight adds nothing,
    and an order whose lines all lack freight has no total and is skipped.
    """
    b = order_balances(orders, items, payments, null_freight_as_zero)
    return b.where(
        F.col("_has_lines") & F.col("_has_payments")
        & F.col("item_total").isNotNull() & F.col("paid").isNotNull()
        & (F.col("item_total") != F.col("paid"))
    ).select("order_id")


def payment_mismatch_skip_null_freight(orders: DataFrame, items: DataFrame,
                                       payments: DataFrame) -> DataFrame:
    """Payment mismatch where a line with NULL freight drops out of its order's total."""
    return payment_mismatch(orders, items, payments, null_freight_as_zero=False)


_MISMATCH_SQL = """
WITH shop_l AS (SELECT order_id, sum(price + {freight}) AS t
                FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
shop_p AS (SELECT order_id, sum(payment_value) AS paid
           FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id)
SELECT o.order_id FROM (SELECT DISTINCT order_id FROM customer_orders) o
JOIN shop_l l ON l.order_id = o.order_id JOIN shop_p p ON p.order_id = o.order_id
WHERE l.t IS NOT NULL AND p.paid IS NOT NULL AND l.t <> p.paid
"""
PAYMENT_MISMATCH_SQL = _MISMATCH_SQL.format(freight="coalesce(freight_value, 0)")
PAYMENT_MISMATCH_SKIP_NULL_FREIGHT_SQL = _MISMATCH_SQL.format(freight="freight_value")


def payment_reconciliation(orders: DataFrame, items: DataFrame,
                           payments: DataFrame) -> DataFrame:
    """Every order classified: no_lines, unpaid, match, overpaid or underpaid."""
    b = order_balances(orders, items, payments)
    status = (
        F.when(~F.col("_has_lines"), F.lit("no_lines"))
        .when(F.col("paid").isNull(), F.lit("unpaid"))
        .when(F.col("paid") == F.col("item_total"), F.lit("match"))
        .when(F.col("paid") > F.col("item_total"), F.lit("overpaid"))
        .otherwise(F.lit("underpaid"))
    )
    return b.select(
        "order_id", "item_total", "paid",
        (F.col("paid") - F.col("item_total")).cast(MONEY_TOTAL).alias("difference"),
        status.alias("status"),
    )


PAYMENT_RECONCILIATION_SQL = """
WITH shop_l AS (SELECT order_id, sum(price + coalesce(freight_value, 0)) AS t
                FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
shop_p AS (SELECT order_id, sum(payment_value) AS paid
           FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id)
SELECT o.order_id, CAST(l.t AS DECIMAL(38,2)) AS item_total, CAST(p.paid AS DECIMAL(38,2)) AS paid,
       CAST(p.paid - l.t AS DECIMAL(38,2)) AS difference,
       CASE WHEN l.order_id IS NULL THEN 'no_lines'
            WHEN p.paid IS NULL THEN 'unpaid'
            WHEN p.paid = l.t THEN 'match'
            WHEN p.paid > l.t THEN 'overpaid'
            ELSE 'underpaid' END AS status
FROM (SELECT DISTINCT order_id FROM customer_orders) o
LEFT JOIN shop_l l ON l.order_id = o.order_id LEFT JOIN shop_p p ON p.order_id = o.order_id
"""


def payment_type_mix(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments per purchase month and type: count, value and mean instalments."""
    return (
        paid_orders(orders, payments, ["order_purchase_timestamp"],
                    ("payment_type", "payment_installments", "payment_value"))
        .groupBy(month_text(F.col("order_purchase_timestamp")).alias("month"), "payment_type")
        .agg(F.count(F.lit(1)).alias("payments"),
             F.sum("payment_value").cast(MONEY_TOTAL).alias("value"),
             F.sum("payment_installments").alias("_inst"),
             F.count("payment_installments").alias("_n_inst"))
        .select("month", "payment_type", "payments", "value",
                _ratio(F.col("_inst"), F.col("_n_inst")).alias("avg_installments"))
    )


PAYMENT_TYPE_MIX_SQL = """
SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month, p.payment_type,
       count(*) AS payments, CAST(sum(p.payment_value) AS DECIMAL(38,2)) AS value,
       CAST(sum(p.payment_installments) AS DOUBLE) / CAST(nullif(count(p.payment_installments), 0) AS DOUBLE)
         AS avg_installments
FROM (SELECT DISTINCT * FROM order_payments) p
JOIN (SELECT DISTINCT * FROM customer_orders) o ON o.order_id = p.order_id
GROUP BY 1, 2
"""


def order_status_funnel(orders: DataFrame) -> DataFrame:
    """Distinct orders per purchase month and status."""
    return (
        distinct_rows(orders, "customer_orders", ["order_status", "order_purchase_timestamp"])
        .groupBy(month_text(F.col("order_purchase_timestamp")).alias("month"), "order_status")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


ORDER_STATUS_FUNNEL_SQL = """
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, order_status, count(*) AS orders
FROM (SELECT DISTINCT * FROM customer_orders) GROUP BY 1, 2
"""
