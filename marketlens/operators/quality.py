"""Data-quality audits over the raw extracts.

Each check returns the offending rows (or a single count) so that it can be
read on its own or counted by the audit job.  Anti joins are written as
``left_anti`` joins: Catalyst keeps ``LEFT JOIN ... IS NULL`` as an outer join,
while an anti join streams the child side and never materialises the match.
References that may be NULL, or that very many rows share, are joined as
described in ``references.py``.

Every check has a DuckDB statement beside it that states the same result over
views named after the extracts; the tests compare the two.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import city_key
from marketlens.operators.references import without_parent
from marketlens.schema import FOREIGN_KEYS, MONEY_TOTAL, PRIMARY_KEYS
from marketlens.sources.extracts import distinct_rows

ORDER_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp",
    "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
]
ITEM_COLUMNS = [
    "order_id", "order_item_id", "product_id", "seller_id",
    "shipping_limit_date", "price", "freight_value",
]
CUSTOMER_COLUMNS = [
    "customer_id", "customer_unique_id", "customer_zip_code_prefix",
    "customer_city", "customer_state",
]
GEO_COLUMNS = [
    "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
    "geolocation_city", "geolocation_state",
]


def _key_text(c: str):
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values that are NULL or held by more than one raw row, per extract.

    Raw rows count, so an exactly repeated row is a violation.  Returns
    ``table_name, key_value, cnt`` with key components joined by '|'.
    """
    parts = []
    for name, keys in PRIMARY_KEYS.items():
        if name not in tables:
            continue
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        grouped = (
            tables[name].select(*keys)
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("cnt"))
            .where((F.col("cnt") > 1) | any_null)
        )
        parts.append(grouped.select(
            F.lit(name).alias("table_name"),
            F.concat_ws("|", *[_key_text(k) for k in keys]).alias("key_value"),
            F.col("cnt"),
        ))
    return reduce(DataFrame.unionByName, parts)


PRIMARY_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name,
       concat_ws('|', {', '.join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in keys)}) AS key_value,
       count(*) AS cnt
FROM {name} GROUP BY {', '.join(keys)}
HAVING count(*) > 1 OR {' OR '.join(f'{k} IS NULL' for k in keys)}"""
    for name, keys in PRIMARY_KEYS.items()
)


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Foreign-key values that match no parent row, for the declared references.

    NULL references are skipped; repeated child rows count once.  Returns
    ``reference, key_value, cnt`` where ``cnt`` counts distinct child rows.
    """
    parts = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        rows = distinct_rows(tables[child].where(F.col(col).isNotNull()), child, [col])
        # Counted before the join, so that a key with very many rows is one row in it.
        counted = rows.groupBy(col).agg(F.count(F.lit(1)).alias("cnt"))
        parts.append(
            counted.join(tables[parent].select(F.col(pcol).alias(col)), col, "left_anti").select(
                F.lit(f"{child}.{col}").alias("reference"),
                F.col(col).alias("key_value"),
                F.col("cnt"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


FOREIGN_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{child}.{col}' AS reference, c.{col} AS key_value, count(*) AS cnt
FROM (SELECT DISTINCT * FROM {child}) c
WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})
GROUP BY c.{col}"""
    for child, col, parent, pcol in FOREIGN_KEYS
)


def dq_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Persons (customer_unique_id, NULL as one) holding more than one distinct record."""
    return (
        distinct_rows(customers, "customers", ["customer_unique_id"])
        .groupBy("customer_unique_id")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .where(F.col("cnt") > 1)
    )


DQ_DUPLICATE_CUSTOMERS_SQL = """
SELECT customer_unique_id, count(*) AS cnt
FROM (SELECT DISTINCT * FROM customers)
GROUP BY customer_unique_id HAVING count(*) > 1
"""


def dq_orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct orders whose customer_id is NULL or names no customer."""
    return without_parent(distinct_rows(orders, "customer_orders"), "customer_id", customers, "order_id") \
        .select(*ORDER_COLUMNS)


DQ_ORPHAN_ORDERS_SQL = """
SELECT DISTINCT o.* FROM customer_orders o
WHERE o.customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
"""


def dq_orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct orders of any status that have no order line."""
    return distinct_rows(orders, "customer_orders") \
        .join(items.select("order_id").distinct(), "order_id", "left_anti").select(*ORDER_COLUMNS)


DQ_ORDERS_WITHOUT_ITEMS_SQL = """
SELECT DISTINCT o.* FROM customer_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)
"""


def dq_items_missing_product(items: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct order lines whose product_id is NULL or unknown."""
    return without_parent(distinct_rows(items, "order_items"), "product_id", products, "order_id") \
        .select(*ITEM_COLUMNS)


DQ_ITEMS_MISSING_PRODUCT_SQL = """
SELECT DISTINCT i.* FROM order_items i
WHERE i.product_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
"""


def dq_items_missing_order(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct order lines whose order_id is missing from the order extract."""
    return distinct_rows(items, "order_items") \
        .join(orders.select("order_id").distinct(), "order_id", "left_anti") \
        .select(*ITEM_COLUMNS)


DQ_ITEMS_MISSING_ORDER_SQL = """
SELECT DISTINCT i.* FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM customer_orders o WHERE o.order_id = i.order_id)
"""


def dq_null_categories(products: DataFrame, rows: bool = False) -> DataFrame:
    """Products without a category: one row ``null_category_count``, or the rows themselves."""
    missing = distinct_rows(products.where(F.col("product_category_name").isNull()), "products")
    if rows:
        return missing
    return missing.agg(F.count(F.lit(1)).alias("null_category_count"))


DQ_NULL_CATEGORIES_SQL = """
SELECT count(*) AS null_category_count
FROM (SELECT DISTINCT * FROM products) WHERE product_category_name IS NULL
"""


def dq_reviews_without_comment(reviews: DataFrame, rows: bool = False) -> DataFrame:
    """Reviews whose message is NULL (empty text is a comment): a count or the rows."""
    missing = distinct_rows(reviews.where(F.col("review_comment_message").isNull()),
                            "order_reviews")
    if rows:
        return missing
    return missing.agg(F.count(F.lit(1)).alias("reviews_null_comments"))


DQ_REVIEWS_WITHOUT_COMMENT_SQL = """
SELECT count(*) AS reviews_null_comments
FROM (SELECT DISTINCT * FROM order_reviews) WHERE review_comment_message IS NULL
"""


def dq_distinct_cities(customers: DataFrame, limit: int | None = 200) -> DataFrame:
    """Distinct customer cities, spellings equal up to case and accents merged.

    Each city is shown as its bytewise smallest spelling; NULL is a city of
    its own.  Ordered NULL first then by key; the first ``limit`` are kept
    (``None`` keeps all).
    """
    cities = (
        customers.select("customer_city")
        .groupBy(city_key(F.col("customer_city")).alias("_key"))
        .agg(F.min("customer_city").alias("customer_city"))
    )
    ordered = cities.orderBy(F.col("_key").asc_nulls_first())
    if limit is not None:
        ordered = ordered.limit(limit)
    return ordered.select("customer_city")


DQ_DISTINCT_CITIES_SQL = """
SELECT customer_city FROM (
  SELECT lower(strip_accents(customer_city)) AS k, min(customer_city) AS customer_city
  FROM customers GROUP BY 1
) ORDER BY k ASC NULLS FIRST LIMIT 200
"""


def dq_payment_mismatch_joined(orders: DataFrame, items: DataFrame, payments: DataFrame,
                               null_freight_as_zero: bool = True) -> DataFrame:
    """Orders whose totals differ when summed over every line-payment pairing.

    Pairing n lines with m payments counts each line m times and each payment
    n times.  The totals are computed from per-order sums and counts, so the
    n * m pairs are never materialised.
    """
    known, lines, pays = order_sides(orders, items, payments, null_freight_as_zero)
    joined = lines.join(pays, "order_id").join(known, "order_id", "left_semi")
    return joined.select(
        "order_id",
        (F.col("line_sum") * F.col("m")).cast(MONEY_TOTAL).alias("item_total"),
        (F.col("pay_sum") * F.col("n")).cast(MONEY_TOTAL).alias("payment_total"),
    ).where(
        F.col("item_total").isNotNull() & F.col("payment_total").isNotNull()
        & (F.col("item_total") != F.col("payment_total"))
    )


def order_sides(orders: DataFrame, items: DataFrame, payments: DataFrame,
                 null_freight_as_zero: bool = True) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Order keys on file, per-order line sums and per-order payment sums.

    Lines: ``order_id, line_sum`` (price plus freight), ``price_sum``, ``n``.
    Payments: ``order_id, pay_sum`` (NULL values skipped), ``m``.  The sums
    are partial aggregates, so only one row per order and task reaches the
    shuffle; all three come out hash-partitioned by order_id and join
    without a further exchange.
    """
    known = distinct_rows(orders, "customer_orders", [])
    freight = F.coalesce(F.col("freight_value"), F.lit(0)) if null_freight_as_zero \
        else F.col("freight_value")
    lines = (
        distinct_rows(items, "order_items", ["price", "freight_value"])
        .groupBy("order_id")
        .agg(F.sum(F.col("price") + freight).alias("line_sum"),
             F.sum("price").alias("price_sum"),
             F.count(F.lit(1)).alias("n"))
    )
    pays = (
        distinct_rows(payments, "order_payments", ["payment_value"])
        .groupBy("order_id")
        .agg(F.sum("payment_value").alias("pay_sum"), F.count(F.lit(1)).alias("m"))
    )
    return known, lines, pays


DQ_PAYMENT_MISMATCH_JOINED_SQL = """
WITH shop_o AS (SELECT DISTINCT * FROM customer_orders),
     shop_i AS (SELECT DISTINCT * FROM order_items),
     shop_p AS (SELECT DISTINCT * FROM order_payments),
     shop_t AS (
  SELECT o.order_id,
         CAST(sum(i.price + coalesce(i.freight_value, 0)) AS DECIMAL(38,2)) AS item_total,
         CAST(sum(p.payment_value) AS DECIMAL(38,2)) AS payment_total
  FROM shop_o o JOIN shop_i i ON i.order_id = o.order_id
                JOIN shop_p p ON p.order_id = o.order_id
  GROUP BY o.order_id)
SELECT * FROM shop_t
WHERE item_total IS NOT NULL AND payment_total IS NOT NULL AND item_total <> payment_total
"""


def dq_delivery_before_purchase(orders: DataFrame) -> DataFrame:
    """Distinct orders delivered strictly before purchase (NULL times never qualify)."""
    # Copies pass or fail a row filter together, so filter before de-duplicating.
    early = orders.where(F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp"))
    return distinct_rows(early, "customer_orders").select(*ORDER_COLUMNS)


DQ_DELIVERY_BEFORE_PURCHASE_SQL = """
SELECT DISTINCT * FROM customer_orders
WHERE order_delivered_customer_date < order_purchase_timestamp
"""


def dq_idle_sellers(sellers: DataFrame, items: DataFrame) -> DataFrame:
    """Sellers that appear on no order line."""
    # One seller may hold a large share of all lines: reduce to distinct ids first.
    return sellers.join(items.select("seller_id").distinct(), "seller_id", "left_anti") \
        .select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")


DQ_IDLE_SELLERS_SQL = """
SELECT s.* FROM sellers s
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.seller_id = s.seller_id)
"""


def dq_duplicate_zip_prefixes(geo: DataFrame) -> DataFrame:
    """ZIP prefixes with more than one distinct geolocation sample."""
    return (
        distinct_rows(geo, "geolocation")
        .groupBy("geolocation_zip_code_prefix")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .where(F.col("cnt") > 1)
    )


DQ_DUPLICATE_ZIP_PREFIXES_SQL = """
SELECT geolocation_zip_code_prefix, count(*) AS cnt
FROM (SELECT DISTINCT * FROM geolocation)
GROUP BY 1 HAVING count(*) > 1
"""


def dq_incomplete_geolocation(geo: DataFrame) -> DataFrame:
    """Distinct geolocation samples with a NULL city or state (blank text is not NULL)."""
    incomplete = geo.where(F.col("geolocation_city").isNull() | F.col("geolocation_state").isNull())
    return distinct_rows(incomplete, "geolocation").select(*GEO_COLUMNS)


DQ_INCOMPLETE_GEOLOCATION_SQL = """
SELECT DISTINCT * FROM geolocation
WHERE geolocation_city IS NULL OR geolocation_state IS NULL
"""


def city_spelling_variants(customers: DataFrame) -> DataFrame:
    """Cities spelled in several ways that differ only in case, accents or outer spaces.

    One row per spelling whose key is shared with another spelling:
    ``city_key`` (the bytewise smallest spelling with that key),
    ``customer_city`` and ``cnt``, the distinct customer rows using it.
    Counting per spelling first leaves the per-key step a handful of rows.
    """
    per_spelling = (
        distinct_rows(customers, "customers", ["customer_city"])
        .where(F.col("customer_city").isNotNull())
        .groupBy("customer_city")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .withColumn("_key", city_key(F.col("customer_city"), trim=True))
    )
    per_key = (
        per_spelling.groupBy("_key")
        .agg(F.min("customer_city").alias("city_key"), F.count(F.lit(1)).alias("_spellings"))
        .where(F.col("_spellings") > 1)
    )
    return per_spelling.join(per_key, "_key").select("city_key", "customer_city", "cnt")


CITY_SPELLING_VARIANTS_SQL = """
WITH shop_s AS (
  SELECT customer_city, count(*) AS cnt,
         lower(strip_accents(trim(customer_city))) AS k
  FROM (SELECT DISTINCT * FROM customers) WHERE customer_city IS NOT NULL
  GROUP BY customer_city),
shop_k AS (SELECT k, min(customer_city) AS city_key FROM shop_s GROUP BY k HAVING count(*) > 1)
SELECT shop_k.city_key, shop_s.customer_city, shop_s.cnt FROM shop_s JOIN shop_k USING (k)
"""


def identity_conflicts(customers: DataFrame,
                       attrs: tuple[str, ...] = ("customer_zip_code_prefix", "customer_city",
                                                 "customer_state")) -> DataFrame:
    """Persons whose records disagree on place: ``customer_unique_id, variants``."""
    # Copies of a record share its place, so the tuples need no record de-duplication.
    return (
        customers.select("customer_unique_id", *attrs)
        .distinct()
        .groupBy("customer_unique_id")
        .agg(F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") > 1)
    )


IDENTITY_CONFLICTS_SQL = """
SELECT customer_unique_id, count(*) AS variants
FROM (SELECT DISTINCT customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
      FROM customers)
GROUP BY customer_unique_id HAVING count(*) > 1
"""
