"""Reports on persons: RFM scores and the history of where each one lived.

Both number rows over the whole table by range partitioning instead of using a
window per person or one over all persons, so neither a very busy account nor
a very common value ends up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.keys import assign_surrogate_ids
from marketlens.plans.warehouse import cut_lineage
from marketlens.schema import MONEY_TOTAL
from marketlens.sources.extracts import distinct_rows

SCORES = 5


def _person_orders(customers: DataFrame, orders: DataFrame, columns: list[str]) -> DataFrame:
    """Dated orders of known persons, with ``columns`` of the customer record."""
    dated = orders.where(F.col("order_purchase_timestamp").isNotNull())
    known = customers.where(F.col("customer_unique_id").isNotNull())
    return distinct_rows(dated, "customer_orders", ["customer_id", "order_purchase_timestamp"]).join(
        distinct_rows(known, "customers", ["customer_unique_id", *columns]), "customer_id")


def _score(persons: DataFrame, measure: str, n: int) -> Column:
    """1 + floor(5 * b / n) for a measure, b being the number of persons with a smaller value.

    ``b`` reaches k/5 of all persons exactly if the value at that place in the
    sorted order is smaller, so the four values at these places decide.
    """
    places = [-(-k * n // SCORES) for k in range(1, SCORES)]
    ranked = assign_surrogate_ids(persons.select(measure), "place", [measure])
    at = {r["place"]: r[measure] for r in ranked.where(F.col("place").isin(places)).collect()}
    return sum(((F.col(measure) > F.lit(at[p])).cast("int") for p in places), F.lit(1))


def customer_rfm_scores(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Recency, frequency and value of every person with a dated order, each scored 1 to 5.

    Equal values get equal scores; 5 goes to the most recent, most frequent
    and most valuable buyers.  Recency counts calendar days back from the
    latest purchase of anyone.
    """
    paid = (distinct_rows(payments, "order_payments", ["payment_value"])
            .groupBy("order_id").agg(F.sum("payment_value").alias("paid")))
    persons = cut_lineage(
        _person_orders(customers, orders, []).join(paid, "order_id", "left")
        .groupBy("customer_unique_id")
        .agg(F.to_date(F.max("order_purchase_timestamp")).alias("last_day"),
             F.count(F.lit(1)).alias("frequency"),
             F.coalesce(F.sum("paid"), F.lit(0)).cast(MONEY_TOTAL).alias("monetary")))
    n, latest = persons.agg(F.count(F.lit(1)), F.max("last_day")).first()
    scores = {"r_score": "last_day", "f_score": "frequency", "m_score": "monetary"}
    return persons.select(
        "customer_unique_id", F.datediff(F.lit(latest), "last_day").alias("recency_days"),
        "frequency", "monetary",
        *((_score(persons, m, n) if n else F.lit(1)).alias(s) for s, m in scores.items()))


CUSTOMER_RFM_SCORES_SQL = """
WITH shop_paid AS (
  SELECT order_id, sum(payment_value) AS paid FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1),
shop_persons AS (
  SELECT customer_unique_id, max(CAST(order_purchase_timestamp AS DATE)) AS last_day,
         count(*) AS frequency, CAST(coalesce(sum(paid), 0) AS DECIMAL(38,2)) AS monetary
  FROM (SELECT DISTINCT * FROM customer_orders) o
  JOIN (SELECT DISTINCT * FROM customers) c ON c.customer_id = o.customer_id
  LEFT JOIN shop_paid p ON p.order_id = o.order_id
  WHERE order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL
  GROUP BY 1)
SELECT customer_unique_id, CAST(max(last_day) OVER () - last_day AS INTEGER) AS recency_days,
       frequency, monetary,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER () AS INTEGER) AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS INTEGER) AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS INTEGER) AS m_score
FROM shop_persons
"""


def customer_place_history(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One dated period per run of a person's orders from the same ZIP prefix.

    A NULL prefix is a place of its own, and a return to an earlier place
    opens a new period.  A period ends where the person's next one begins; the
    last is open.
    """
    placed = assign_surrogate_ids(
        _person_orders(customers, orders, ["customer_zip_code_prefix"])
        .select("customer_unique_id", "order_purchase_timestamp", "order_id", "customer_zip_code_prefix"),
        "at", ["customer_unique_id", "order_purchase_timestamp", "order_id"])
    before = placed.select((F.col("at") + 1).alias("at"), F.col("customer_unique_id").alias("_person"),
                           F.col("customer_zip_code_prefix").alias("_prefix"))
    starts = placed.join(before, "at", "left").where(
        ~F.col("customer_unique_id").eqNullSafe(F.col("_person"))
        | ~F.col("customer_zip_code_prefix").eqNullSafe(F.col("_prefix")))
    periods = cut_lineage(assign_surrogate_ids(
        starts.select("customer_unique_id", "customer_zip_code_prefix", "order_purchase_timestamp", "at"),
        "n", ["at"]))
    following = periods.select(
        (F.col("n") - 1).alias("n"), F.col("customer_unique_id").alias("_person"),
        F.col("order_purchase_timestamp").alias("_from"), F.col("at").alias("_at"))
    first = periods.groupBy("customer_unique_id").agg(F.min("n").alias("_first"))
    end = F.coalesce("_at", F.lit(placed.count() + 1))
    return (periods.join(following, "n", "left").join(first, "customer_unique_id")
            .select("customer_unique_id", (F.col("n") - F.col("_first") + 1).cast("int").alias("period_no"),
                    "customer_zip_code_prefix", F.col("order_purchase_timestamp").alias("valid_from"),
                    F.when(F.col("_person") == F.col("customer_unique_id"), F.col("_from")).alias("valid_to"),
                    (end - F.col("at")).alias("orders")))


CUSTOMER_PLACE_HISTORY_SQL = """
WITH shop_o AS (
  SELECT c.customer_unique_id, c.customer_zip_code_prefix, o.order_purchase_timestamp AS bought, o.order_id,
         row_number() OVER w AS k,
         lag(c.customer_zip_code_prefix) OVER w AS previous
  FROM (SELECT DISTINCT * FROM customer_orders) o
  JOIN (SELECT DISTINCT * FROM customers) c ON c.customer_id = o.customer_id
  WHERE o.order_purchase_timestamp IS NOT NULL AND c.customer_unique_id IS NOT NULL
  WINDOW w AS (PARTITION BY c.customer_unique_id ORDER BY o.order_purchase_timestamp, o.order_id)),
shop_p AS (
  SELECT *, CAST(sum(CASE WHEN k = 1 OR customer_zip_code_prefix IS DISTINCT FROM previous THEN 1 ELSE 0 END)
                 OVER (PARTITION BY customer_unique_id ORDER BY k) AS INTEGER) AS period_no
  FROM shop_o),
shop_g AS (
  SELECT customer_unique_id, period_no, min(customer_zip_code_prefix) AS customer_zip_code_prefix,
         min(bought) AS valid_from, count(*) AS orders
  FROM shop_p GROUP BY 1, 2)
SELECT customer_unique_id, period_no, customer_zip_code_prefix, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_unique_id ORDER BY period_no) AS valid_to, orders
FROM shop_g
"""
