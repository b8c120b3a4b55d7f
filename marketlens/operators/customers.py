"""Customer reports: value, behaviour, retention and the 360 view.

Reports keyed on ``customer_id`` count checkout records, as the source data
issues one record per order; pass the output of ``orders_by_person`` instead
of the raw orders (or use the ``person_*`` variants) to count people.

Per-customer work is done with partial aggregates rather than windows where
possible: an account with a very large number of orders is then reduced on
the map side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.calendar import micros_between, month_text
from marketlens.functions.text import clean_state
from marketlens.operators.cleaning import orders_by_person, rekey_to_persons
from marketlens.operators.keys import assign_surrogate_ids
from marketlens.operators.neighbours import with_previous
from marketlens.plans.warehouse import cut_lineage
from marketlens.operators.quality import CUSTOMER_COLUMNS
from marketlens.operators.sales import paid_orders
from marketlens.schema import MONEY_TOTAL
from marketlens.sources.extracts import distinct_rows


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct customer records whose customer_id appears on no order."""
    # The order side is reduced to distinct ids first: an account with a huge
    # number of orders then costs one row in the anti join.
    ordering = orders.select("customer_id").distinct()
    return distinct_rows(customers, "customers") \
        .join(ordering, "customer_id", "left_anti") \
        .select(*CUSTOMER_COLUMNS)


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT DISTINCT c.* FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM customer_orders o WHERE o.customer_id = c.customer_id)
"""


def segment(clv, low: float = 100, high: float = 500):
    """Bronze below ``low``, Silver from ``low`` to ``high`` inclusive, else Gold (NULL too)."""
    return (
        F.when(clv < F.lit(low), F.lit("Bronze"))
        .when(clv.between(F.lit(low), F.lit(high)), F.lit("Silver"))
        .otherwise(F.lit("Gold"))
    )


def customer_lifetime_value(orders: DataFrame, payments: DataFrame,
                            low: float = 100, high: float = 500) -> DataFrame:
    """Total paid per customer_id of the paying order, with its value segment.

    Orders may already be re-keyed to persons; NULL customer_id is one group.
    """
    totals = (
        paid_orders(orders, payments, ["customer_id"])
        .groupBy("customer_id")
        .agg(F.sum("payment_value").cast(MONEY_TOTAL).alias("clv"))
    )
    return totals.select("customer_id", "clv", segment(F.col("clv"), low, high).alias("segment"))


_CLV_SQL = """
WITH {orders_cte},
shop_t AS (
  SELECT o.customer_id, CAST(sum(p.payment_value) AS DECIMAL(38,2)) AS clv
  FROM (SELECT DISTINCT * FROM order_payments) p JOIN shop_orders o ON o.order_id = p.order_id
  GROUP BY o.customer_id)
SELECT customer_id, clv,
       CASE WHEN clv < 100 THEN 'Bronze' WHEN clv BETWEEN 100 AND 500 THEN 'Silver'
            ELSE 'Gold' END AS segment
FROM shop_t
"""
CUSTOMER_LIFETIME_VALUE_SQL = _CLV_SQL.format(
    orders_cte="shop_orders AS (SELECT DISTINCT * FROM customer_orders)")


def _person_orders_cte() -> str:
    return """shop_c AS (SELECT DISTINCT * FROM customers),
shop_pid AS (SELECT customer_id,
                    min(customer_id) OVER (PARTITION BY customer_unique_id) AS person_id FROM shop_c),
shop_orders AS (
  SELECT o.order_id, coalesce(p.person_id, o.customer_id) AS customer_id, o.order_status,
         o.order_purchase_timestamp, o.order_approved_at, o.order_delivered_carrier_date,
         o.order_delivered_customer_date, o.order_estimated_delivery_date
  FROM (SELECT DISTINCT * FROM customer_orders) o
  LEFT JOIN shop_pid p ON p.customer_id = o.customer_id)"""


def person_lifetime_value(orders: DataFrame, customers: DataFrame,
                          payments: DataFrame) -> DataFrame:
    """Total paid per person (orders re-keyed by ``orders_by_person``), with segment.

    The totals sum to the same grand total as ``customer_lifetime_value``;
    only the grouping changes.
    """
    return customer_lifetime_value(orders_by_person(orders, customers), payments)


PERSON_LIFETIME_VALUE_SQL = _CLV_SQL.format(orders_cte=_person_orders_cte())


def customer_order_counts(orders: DataFrame) -> DataFrame:
    """Distinct orders per customer_id, NULL as one group."""
    return (
        distinct_rows(orders, "customer_orders", ["customer_id"])
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )


CUSTOMER_ORDER_COUNTS_SQL = """
SELECT customer_id, count(*) AS order_count
FROM (SELECT DISTINCT * FROM customer_orders) GROUP BY customer_id
"""


def _category_buyers(orders: DataFrame, items: DataFrame, products: DataFrame,
                     a: str, b: str) -> DataFrame:
    """Per customer_id of orders with a line in category ``a`` or ``b``: ``has_a, has_b``.

    The category filter reaches the product scan; lines are first reduced to
    the distinct (order, category) pairs before meeting the orders.
    """
    cats = products.where(F.col("product_category_name").isin(a, b)) \
        .select("product_id", "product_category_name")
    # Only which customers bought which category matters, so repeated lines
    # and orders need no de-duplication: the flags below are maxima.
    order_cats = (
        items.select("order_id", "product_id")
        .join(cats, "product_id")
        .select("order_id", "product_category_name")
        .distinct()
    )
    return (
        order_cats.join(orders.select("order_id", "customer_id"), "order_id")
        .groupBy("customer_id")
        .agg(F.max((F.col("product_category_name") == a).cast("int")).alias("has_a"),
             F.max((F.col("product_category_name") == b).cast("int")).alias("has_b"))
    )


def bought_a_never_b(orders: DataFrame, items: DataFrame, products: DataFrame,
                     a: str = "electronics", b: str = "books") -> DataFrame:
    """Distinct buyers of category ``a`` that are not buyers of ``b``, as SQL NOT IN.

    NOT IN is NULL-aware: a NULL buyer of ``b`` empties the result, and a
    NULL buyer of ``a`` survives only when nobody bought ``b``.  Spark plans
    NOT IN as a broadcast null-aware anti join, which would broadcast every
    buyer of ``b``; instead the per-customer flags are filtered with one
    scalar summary of the ``b`` side (how many buyers, how many NULL).
    """
    flags = _category_buyers(orders, items, products, a, b)
    b_summary = flags.where(F.col("has_b") == 1).agg(F.struct(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("customer_id").isNull(), F.lit(1))).alias("nulls"),
    ).alias("s")).scalar()
    return flags.where(
        (F.col("has_a") == 1) & (F.col("has_b") == 0) & (b_summary["nulls"] == 0)
        & (F.col("customer_id").isNotNull() | (b_summary["n"] == 0))
    ).select("customer_id")


_BUYERS_SQL = """
WITH {orders_cte},
shop_buy AS (
  SELECT DISTINCT o.customer_id, p.product_category_name AS cat
  FROM (SELECT DISTINCT * FROM order_items) i
  JOIN shop_orders o ON o.order_id = i.order_id
  JOIN products p ON p.product_id = i.product_id)
"""
BOUGHT_A_NEVER_B_SQL = _BUYERS_SQL.format(
    orders_cte="shop_orders AS (SELECT DISTINCT * FROM customer_orders)") + """
SELECT DISTINCT customer_id FROM shop_buy
WHERE cat = 'electronics'
  AND customer_id NOT IN (SELECT customer_id FROM shop_buy WHERE cat = 'books')
"""


def person_bought_a_never_b(orders: DataFrame, items: DataFrame, products: DataFrame,
                            customers: DataFrame, a: str = "electronics",
                            b: str = "books") -> DataFrame:
    """Persons who bought category ``a`` and never ``b``; orders without a customer ignored."""
    flags = _category_buyers(rekey_to_persons(orders.select("order_id", "customer_id"), customers),
                             items, products, a, b)
    return flags.where(
        F.col("customer_id").isNotNull() & (F.col("has_a") == 1) & (F.col("has_b") == 0)
    ).select("customer_id")


PERSON_BOUGHT_A_NEVER_B_SQL = _BUYERS_SQL.format(orders_cte=_person_orders_cte()) + """
SELECT DISTINCT customer_id FROM shop_buy
WHERE cat = 'electronics' AND customer_id IS NOT NULL
EXCEPT
SELECT customer_id FROM shop_buy WHERE cat = 'books'
"""


def above_state_average(customers: DataFrame, orders: DataFrame,
                        payments: DataFrame) -> DataFrame:
    """Customer records whose total paid exceeds the mean total of paying customers in their state.

    The comparison is exact: ``total * n > sum`` with the state's sum and
    count of non-NULL totals, so no rounded average is involved.  Per-state
    figures come from an aggregate joined back (states are few), never from
    a window over a state, which would put a large state in one task.  The
    per-customer totals feed both sides, so they are written once (one row
    per customer, far less than the payments and orders they come from)
    instead of joining payments, orders and customers twice.
    """
    totals = cut_lineage(
        paid_orders(orders, payments, ["customer_id"])
        .groupBy("customer_id")
        .agg(F.sum("payment_value").alias("total"))
        .join(distinct_rows(customers, "customers", ["customer_state"]), "customer_id")
        .where(F.col("customer_state").isNotNull())
    )
    states = totals.groupBy("customer_state").agg(
        F.sum("total").alias("state_sum"), F.count("total").alias("state_n")
    )
    return (
        totals.join(states, "customer_state")
        .where(F.col("total").cast(MONEY_TOTAL) * F.col("state_n") > F.col("state_sum"))
        .select("customer_id")
    )


ABOVE_STATE_AVERAGE_SQL = """
WITH shop_t AS (
  SELECT c.customer_id, c.customer_state, sum(p.payment_value) AS total
  FROM (SELECT DISTINCT * FROM customers) c
  JOIN (SELECT DISTINCT * FROM customer_orders) o ON o.customer_id = c.customer_id
  JOIN (SELECT DISTINCT * FROM order_payments) p ON p.order_id = o.order_id
  GROUP BY c.customer_id, c.customer_state),
shop_s AS (SELECT customer_state, sum(total) AS s, count(total) AS n FROM shop_t GROUP BY 1)
SELECT t.customer_id FROM shop_t t JOIN shop_s s ON s.customer_state = t.customer_state
WHERE t.total * s.n > s.s
"""


def active_months(orders: DataFrame, min_months: int = 3) -> DataFrame:
    """customer_ids with orders in at least ``min_months`` distinct months, adjacent or not.

    A NULL purchase time is a month of its own, so months are counted as
    distinct rows rather than with ``count_distinct``, which skips NULL.
    """
    # Copies of an order share its month, so the (customer, month) pairs need
    # no order de-duplication.
    return (
        orders.select("customer_id", month_text(F.col("order_purchase_timestamp")).alias("ym"))
        .distinct()
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("months"))
        .where(F.col("months") >= min_months)
        .select("customer_id")
    )


ACTIVE_MONTHS_SQL = """
SELECT customer_id FROM (
  SELECT DISTINCT customer_id, strftime(order_purchase_timestamp, '%Y-%m') AS ym
  FROM customer_orders)
GROUP BY customer_id HAVING count(*) >= 3
"""


def consecutive_month_streaks(orders: DataFrame, min_months: int = 3) -> DataFrame:
    """customer_ids whose orders cover at least ``min_months`` adjacent months, with the longest run.

    Months are numbered year * 12 + month; within a run, number minus its
    rank is constant (gaps and islands), so each run is one group.
    """
    months = (
        orders.where(F.col("order_purchase_timestamp").isNotNull())
        .select("customer_id",
                (F.year("order_purchase_timestamp") * 12
                 + F.month("order_purchase_timestamp")).alias("m"))
        .distinct()
    )
    w = Window.partitionBy("customer_id").orderBy("m")
    runs = months.withColumn("_island", F.col("m") - F.row_number().over(w)) \
        .groupBy("customer_id", "_island").agg(F.count(F.lit(1)).alias("run"))
    return (
        runs.groupBy("customer_id").agg(F.max("run").alias("longest_streak"))
        .where(F.col("longest_streak") >= min_months)
    )


CONSECUTIVE_MONTH_STREAKS_SQL = """
WITH shop_m AS (
  SELECT DISTINCT customer_id,
         year(order_purchase_timestamp) * 12 + month(order_purchase_timestamp) AS m
  FROM customer_orders WHERE order_purchase_timestamp IS NOT NULL),
shop_r AS (
  SELECT customer_id, m - row_number() OVER (PARTITION BY customer_id ORDER BY m) AS g FROM shop_m),
shop_l AS (SELECT customer_id, count(*) AS run FROM shop_r GROUP BY customer_id, g)
SELECT customer_id, max(run) AS longest_streak FROM shop_l
GROUP BY customer_id HAVING max(run) >= 3
"""


def order_gaps(orders: DataFrame) -> DataFrame:
    """Calendar days since the same customer_id's previous order, per order.

    Orders are ordered by customer, purchase time (NULL first) and order_id;
    the gap ignores time of day and is NULL for a customer's first order or
    a NULL time.  An account with a large share of all orders is spread over
    many tasks.
    """
    o = distinct_rows(orders, "customer_orders", ["customer_id", "order_purchase_timestamp"])
    placed = with_previous(o, ["customer_id", "order_purchase_timestamp", "order_id"],
                           ["order_id", "customer_id", "order_purchase_timestamp"])
    same = F.col("previous.order_id").isNotNull() & F.col("customer_id").eqNullSafe(F.col("previous.customer_id"))
    gap = F.datediff(F.to_date("order_purchase_timestamp"), F.to_date("previous.order_purchase_timestamp"))
    return placed.select("customer_id", "order_id", F.when(same, gap).cast("int").alias("gap_days"))


ORDER_GAPS_SQL = """
SELECT customer_id, order_id,
       CAST(CAST(order_purchase_timestamp AS DATE)
            - CAST(lag(order_purchase_timestamp) OVER (PARTITION BY customer_id
                   ORDER BY order_purchase_timestamp NULLS FIRST, order_id) AS DATE) AS INTEGER)
         AS gap_days
FROM (SELECT DISTINCT * FROM customer_orders)
"""


def discount_tiers(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """The discount the store's rule gives each request.

    With n the customer's distinct orders (0 for a NULL or unknown customer),
    first match wins: n = 0 gives 15%; a value above 500 gives 10%; n >= 5
    gives 5%; otherwise 0%.  A NULL value skips the 500 test.
    """
    counts = customer_order_counts(orders).where(F.col("customer_id").isNotNull())
    n = F.coalesce(F.col("order_count"), F.lit(0))
    tier = (
        F.when(n == 0, F.lit("15% discount"))
        .when(F.col("order_val") > F.lit(500), F.lit("10% discount"))
        .when(n >= 5, F.lit("5% discount"))
        .otherwise(F.lit("0% discount"))
    )
    return requests.join(counts, "customer_id", "left").select(
        "request_id", "customer_id", "order_val", tier.alias("discount")
    )


DISCOUNT_TIERS_SQL = """
WITH shop_n AS (SELECT customer_id, count(*) AS n FROM (SELECT DISTINCT * FROM customer_orders)
                WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT r.request_id, r.customer_id, r.order_val,
       CASE WHEN coalesce(n.n, 0) = 0 THEN '15% discount'
            WHEN r.order_val > 500 THEN '10% discount'
            WHEN coalesce(n.n, 0) >= 5 THEN '5% discount'
            ELSE '0% discount' END AS discount
FROM discount_requests r LEFT JOIN shop_n n ON n.customer_id = r.customer_id
"""


CUSTOMER_360_COLUMNS = [
    "customer_unique_id", "customer_city", "customer_state", "order_id", "order_status",
    "order_purchase_timestamp", "order_item_id", "price", "freight_value", "product_id",
    "product_category_name", "review_score", "review_comment_message",
]


def _wide_join(customers: DataFrame, orders: DataFrame, items: DataFrame,
               products: DataFrame, reviews: DataFrame) -> DataFrame:
    """customers ⟕ orders ⟕ lines ⟕ reviews ⟕ products with every column renamed apart.

    The two joins on order_id come after the customer join so they share one
    partitioning; the product join, on a skewed key, comes last with the
    lines on its preserved side, which adaptive execution can split.
    """
    def tag(df: DataFrame, table: str) -> DataFrame:
        return df.select(*[F.col(c).alias(f"{table}__{c}") for c in df.columns])

    c = tag(distinct_rows(customers, "customers"), "customers")
    o = tag(distinct_rows(orders, "customer_orders"), "customer_orders")
    i = tag(distinct_rows(items, "order_items"), "order_items")
    p = tag(distinct_rows(products, "products"), "products")
    r = tag(distinct_rows(reviews, "order_reviews"), "order_reviews")
    # customers ⟕ orders is written as the inner join plus the customers
    # without orders: adaptive execution can split a hot customer on either
    # side of an inner join, but only the preserved side of an outer join.
    with_orders = c.join(o, F.col("customers__customer_id") == F.col("customer_orders__customer_id"))
    order_ids = orders.select(F.col("customer_id").alias("customers__customer_id")).distinct()
    without = c.join(order_ids, "customers__customer_id", "left_anti")
    joined = (
        with_orders
        .join(i, F.col("customer_orders__order_id") == F.col("order_items__order_id"), "left")
        .join(r, F.col("customer_orders__order_id") == F.col("order_reviews__order_id"), "left")
        .join(p, F.col("order_items__product_id") == F.col("products__product_id"), "left")
    )
    # Added last: without an order id, they would all meet in one task of the joins above.
    return joined.unionByName(without, allowMissingColumns=True)


def customer_360(customers: DataFrame, orders: DataFrame, items: DataFrame,
                 products: DataFrame, reviews: DataFrame, wide: bool = False) -> DataFrame:
    """One row per customer, order, line and review, customers without orders kept.

    Lines repeat once per review of their order, so prices must not be summed
    from this view.  ``product_id`` comes from products: NULL for an unknown
    product.  ``wide=True`` returns every column of the five tables
    (``customer_360_wide``).
    """
    if wide:
        return customer_360_wide(customers, orders, items, products, reviews)
    source = {
        "customer_unique_id": "customers", "customer_city": "customers",
        "customer_state": "customers", "order_id": "customer_orders",
        "order_status": "customer_orders", "order_purchase_timestamp": "customer_orders",
        "order_item_id": "order_items", "price": "order_items", "freight_value": "order_items",
        "product_id": "products", "product_category_name": "products",
        "review_score": "order_reviews", "review_comment_message": "order_reviews",
    }
    wide = _wide_join(customers, orders, items, products, reviews)
    return wide.select(*[F.col(f"{source[c]}__{c}").alias(c) for c in CUSTOMER_360_COLUMNS])


_C360_FROM = """
FROM (SELECT DISTINCT * FROM customers) c
LEFT JOIN (SELECT DISTINCT * FROM customer_orders) o ON o.customer_id = c.customer_id
LEFT JOIN (SELECT DISTINCT * FROM order_items) i ON i.order_id = o.order_id
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN order_reviews r ON r.order_id = o.order_id
"""
CUSTOMER_360_SQL = """
SELECT c.customer_unique_id, c.customer_city, c.customer_state, o.order_id, o.order_status,
       o.order_purchase_timestamp, i.order_item_id, i.price, i.freight_value, p.product_id,
       p.product_category_name, r.review_score, r.review_comment_message
""" + _C360_FROM

_WIDE_TABLES = ("customers", "customer_orders", "order_items", "products", "order_reviews")
_SHARED_NAMES = ("customer_id", "order_id", "product_id")


def customer_360_wide(customers: DataFrame, orders: DataFrame, items: DataFrame,
                      products: DataFrame, reviews: DataFrame) -> DataFrame:
    """The 360 view with all 36 columns of the five tables, in table and column order.

    Names occurring in several tables (customer_id, order_id, product_id) are
    prefixed with their table name.
    """
    frames = {"customers": customers, "customer_orders": orders, "order_items": items,
              "products": products, "order_reviews": reviews}
    wide = _wide_join(customers, orders, items, products, reviews)
    cols = []
    for t in _WIDE_TABLES:
        for c in frames[t].columns:
            name = f"{t}_{c}" if c in _SHARED_NAMES else c
            cols.append(F.col(f"{t}__{c}").alias(name))
    return wide.select(*cols)


def _wide_sql() -> str:
    from marketlens.schema import EXTRACT_SCHEMAS
    alias = {"customers": "c", "customer_orders": "o", "order_items": "i", "products": "p",
             "order_reviews": "r"}
    cols = []
    for t in _WIDE_TABLES:
        for f in EXTRACT_SCHEMAS[t].fields:
            name = f"{t}_{f.name}" if f.name in _SHARED_NAMES else f.name
            cols.append(f"{alias[t]}.{f.name} AS {name}")
    return "SELECT " + ", ".join(cols) + _C360_FROM


CUSTOMER_360_WIDE_SQL = _wide_sql()


def customer_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Persons active in each month after the month of their first purchase.

    ``cohort_month, month_offset, cohort_size, active``.  Orders are re-keyed
    to persons; orders without customer or purchase time are ignored.
    """
    month = F.year("order_purchase_timestamp") * 12 + F.month("order_purchase_timestamp") - 1
    # A person's months are a short list, whatever the number of orders.
    persons = (
        rekey_to_persons(orders.select("customer_id", "order_purchase_timestamp"), customers)
        .where(F.col("customer_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
        .groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    )
    active = (
        persons.select(F.array_min("months").alias("cohort"), F.explode("months").alias("m"))
        .groupBy("cohort", (F.col("m") - F.col("cohort")).alias("month_offset"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    # Everyone of a cohort is active in its first month.
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    cohort_text = F.format_string(
        "%04d-%02d", (F.col("cohort") / 12).cast("int"), (F.col("cohort") % 12 + 1).cast("int"))
    return active.select(
        cohort_text.alias("cohort_month"), F.col("month_offset").cast("int"),
        size.alias("cohort_size"), "active",
    )


CUSTOMER_COHORT_RETENTION_SQL = "WITH " + _person_orders_cte() + """,
shop_pm AS (
  SELECT DISTINCT customer_id,
         year(order_purchase_timestamp) * 12 + month(order_purchase_timestamp) - 1 AS m
  FROM shop_orders
  WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
shop_f AS (SELECT customer_id, min(m) AS cohort FROM shop_pm GROUP BY 1),
shop_sz AS (SELECT cohort, count(*) AS cohort_size FROM shop_f GROUP BY 1)
SELECT printf('%04d-%02d', f.cohort // 12, f.cohort % 12 + 1) AS cohort_month,
       CAST(pm.m - f.cohort AS INTEGER) AS month_offset, sz.cohort_size, count(*) AS active
FROM shop_pm pm JOIN shop_f f USING (customer_id) JOIN shop_sz sz ON sz.cohort = f.cohort
GROUP BY f.cohort, pm.m - f.cohort, sz.cohort_size
"""


def delivery_time_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state: delivered orders, mean days to deliver, share delivered late.

    Means are formed from exact integer sums (microseconds, late counts)
    divided once, so the figures do not depend on summation order.
    """
    delivered = orders.where(F.col("order_purchase_timestamp").isNotNull()
                             & F.col("order_delivered_customer_date").isNotNull())
    o = distinct_rows(delivered, "customer_orders", [
        "customer_id", "order_purchase_timestamp", "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ])
    c = distinct_rows(customers, "customers", ["customer_state"])
    # Summed as decimal(38,0): a sum of microseconds overflows a long
    # after some billions of orders.
    micros = micros_between(F.col("order_purchase_timestamp"),
                            F.col("order_delivered_customer_date")).cast("decimal(38,0)")
    late = (F.col("order_delivered_customer_date")
            > F.col("order_estimated_delivery_date")).cast("int")
    return (
        o.join(c, "customer_id")
        .groupBy(clean_state(F.col("customer_state")).alias("state"))
        .agg(F.count(F.lit(1)).alias("delivered_orders"),
             F.sum(micros).alias("_us"), F.sum(late).alias("_late"))
        .select("state", "delivered_orders",
                (F.col("_us").cast("double") / F.col("delivered_orders").cast("double")
                 / F.lit(86400e6)).alias("avg_days"),
                (F.col("_late").cast("double") / F.col("delivered_orders").cast("double"))
                .alias("late_share"))
    )


DELIVERY_TIME_BY_STATE_SQL = """
SELECT upper(trim(c.customer_state)) AS state, count(*) AS delivered_orders,
       CAST(sum(date_diff('microsecond', o.order_purchase_timestamp,
                          o.order_delivered_customer_date)) AS DOUBLE)
         / CAST(count(*) AS DOUBLE) / 86400e6 AS avg_days,
       CAST(sum(CASE WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date
                     THEN 1 ELSE 0 END) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS late_share
FROM (SELECT DISTINCT * FROM customer_orders) o
JOIN (SELECT DISTINCT * FROM customers) c ON c.customer_id = o.customer_id
WHERE o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL
GROUP BY 1
"""


def repeat_purchase_rate_by_category(orders: DataFrame, items: DataFrame, products: DataFrame,
                                     customers: DataFrame, days: int = 90) -> DataFrame:
    """Share of purchases followed by another purchase in the same category within ``days``.

    A purchase is a distinct (person, product category, purchase date), with
    orders re-keyed to persons; orders without customer or purchase time and
    lines of unknown products are left out, and a NULL category is one
    category.  A purchase repeats when the person's next purchase date in
    that category falls 1 to ``days`` days later.  Returns, per category and
    purchase month: ``product_category_name, month, purchases, repeated,
    repeat_rate``.

    The next purchase is found by position in the global (person, category,
    date) order and an equi-join on position, so one very active person
    never lands whole in one task.
    """
    o = rekey_to_persons(
        orders.where(F.col("customer_id").isNotNull()
                     & F.col("order_purchase_timestamp").isNotNull())
        .select("order_id", "customer_id", "order_purchase_timestamp"), customers)
    bought = (
        items.select("order_id", "product_id")
        .join(products.select("product_id", "product_category_name"), "product_id")
        .join(o, "order_id")
        .select("customer_id", "product_category_name",
                F.to_date("order_purchase_timestamp").alias("dt"))
        .distinct()
    )
    placed = assign_surrogate_ids(bought, "_pos",
                                  ["customer_id", "product_category_name", "dt"])
    following = placed.select((F.col("_pos") - 1).alias("_pos"),
                              F.col("customer_id").alias("_next_customer"),
                              F.col("product_category_name").alias("_next_category"),
                              F.col("dt").alias("_next_dt"))
    same = (F.col("customer_id") == F.col("_next_customer")) & \
        F.col("product_category_name").eqNullSafe(F.col("_next_category"))
    gap = F.datediff(F.col("_next_dt"), F.col("dt"))
    repeat = F.coalesce(same & (gap >= 1) & (gap <= days), F.lit(False))
    return (
        placed.join(following, "_pos", "left")
        .groupBy("product_category_name",
                 F.date_format(F.col("dt"), "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("purchases"),
             F.count(F.when(repeat, F.lit(1))).alias("repeated"))
        .select("product_category_name", "month", "purchases", "repeated",
                (F.col("repeated").cast("double") / F.col("purchases").cast("double"))
                .alias("repeat_rate"))
    )


REPEAT_PURCHASE_RATE_BY_CATEGORY_SQL = "WITH " + _person_orders_cte() + """,
shop_b AS (
  SELECT DISTINCT o.customer_id, p.product_category_name,
         CAST(o.order_purchase_timestamp AS DATE) AS dt
  FROM order_items i JOIN products p ON p.product_id = i.product_id
  JOIN shop_orders o ON o.order_id = i.order_id
  WHERE o.customer_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL),
shop_n AS (
  SELECT *, lead(dt) OVER (PARTITION BY customer_id, product_category_name ORDER BY dt)
              AS next_dt
  FROM shop_b)
SELECT product_category_name, strftime(dt, '%Y-%m') AS month, count(*) AS purchases,
       count(*) FILTER (WHERE next_dt - dt BETWEEN 1 AND 90) AS repeated,
       CAST(count(*) FILTER (WHERE next_dt - dt BETWEEN 1 AND 90) AS DOUBLE)
         / CAST(count(*) AS DOUBLE) AS repeat_rate
FROM shop_n GROUP BY 1, 2
"""
