"""Cleaning: person keys, de-duplication, consolidation, flags and quarantine.

The steps are meant to run in this order: ``orders_by_person`` re-keys orders
before ``clean_dedup_customers`` drops the records those orders named, so no
order is stranded; ``clean_quarantine_orphans`` then separates whatever still
lacks a parent, losing no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import city_key
from marketlens.operators.quality import CUSTOMER_COLUMNS, ORDER_COLUMNS
from marketlens.operators.references import unique_keys, with_parent
from marketlens.plans.warehouse import cut_lineage
from marketlens.sources.extracts import distinct_rows


def person_ids(customers: DataFrame) -> DataFrame:
    """Map every customer record to its person id: ``customer_id, person_id``.

    A person's id is the bytewise smallest customer_id among the records
    sharing its customer_unique_id; all records without one form one person.
    The minimum is a partial aggregate, so a person with a huge number of
    records (or the NULL group) is reduced on the map side before the shuffle.
    """
    records = distinct_rows(customers, "customers", ["customer_unique_id"])
    first = records.groupBy("customer_unique_id").agg(F.min("customer_id").alias("person_id"))
    return records.join(
        first,
        records["customer_unique_id"].eqNullSafe(first["customer_unique_id"]),
    ).select(records["customer_id"], first["person_id"])


def rekey_to_persons(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``orders`` (any columns with customer_id) with customer_id replaced by the person id.

    Rows are neither added nor removed; a NULL or unknown customer_id is kept.
    """
    cols = orders.columns
    return (
        orders.join(person_ids(customers), "customer_id", "left")
        .withColumn("customer_id", F.coalesce(F.col("person_id"), F.col("customer_id")))
        .select(*cols)
    )


def orders_by_person(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct orders with customer_id replaced by the person id of that record.

    Orders with a NULL or unknown customer_id keep it unchanged.
    """
    return rekey_to_persons(distinct_rows(orders, "customer_orders"), customers) \
        .select(*ORDER_COLUMNS)


ORDERS_BY_PERSON_SQL = """
WITH shop_c AS (SELECT DISTINCT * FROM customers),
shop_p AS (
  SELECT c.customer_id,
         min(c.customer_id) OVER (PARTITION BY c.customer_unique_id) AS person_id
  FROM shop_c c)
SELECT o.order_id, coalesce(p.person_id, o.customer_id) AS customer_id, o.order_status,
       o.order_purchase_timestamp, o.order_approved_at, o.order_delivered_carrier_date,
       o.order_delivered_customer_date, o.order_estimated_delivery_date
FROM (SELECT DISTINCT * FROM customer_orders) o LEFT JOIN shop_p p ON p.customer_id = o.customer_id
"""


def clean_dedup_customers(customers: DataFrame) -> DataFrame:
    """One record per person: the one with the bytewise smallest customer_id.

    Implemented as a minimum over a struct led by customer_id, which picks
    the whole record and aggregates partially, so a hot person or the NULL
    group never lands whole in one task.
    """
    rest = [c for c in CUSTOMER_COLUMNS if c not in ("customer_id", "customer_unique_id")]
    return (
        distinct_rows(customers, "customers")
        .groupBy("customer_unique_id")
        .agg(F.min(F.struct("customer_id", *rest)).alias("_r"))
        .select("_r.customer_id", "customer_unique_id", *[f"_r.{c}" for c in rest])
    )


CLEAN_DEDUP_CUSTOMERS_SQL = """
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
FROM (SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY customer_id) AS rn
      FROM (SELECT DISTINCT * FROM customers))
WHERE rn = 1
"""


def clean_consolidate_geolocation(geo: DataFrame) -> DataFrame:
    """One row per ZIP prefix with the separate minimum of each column.

    The city is the non-NULL spelling that is smallest by its city key, ties
    going to the bytewise smallest spelling; the state is the bytewise
    minimum.  Minimums ignore repeated rows, so no de-duplication is needed.
    """
    city = F.col("geolocation_city")
    return (
        geo.groupBy("geolocation_zip_code_prefix")
        .agg(
            F.min("geolocation_lat").alias("geolocation_lat"),
            F.min("geolocation_lng").alias("geolocation_lng"),
            F.min(F.when(city.isNotNull(), F.struct(city_key(city).alias("k"), city.alias("c"))))
            .alias("_city"),
            F.min("geolocation_state").alias("geolocation_state"),
        )
        .select("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
                F.col("_city.c").alias("geolocation_city"), "geolocation_state")
    )


CLEAN_CONSOLIDATE_GEOLOCATION_SQL = """
SELECT geolocation_zip_code_prefix,
       min(geolocation_lat) AS geolocation_lat,
       min(geolocation_lng) AS geolocation_lng,
       arg_min(geolocation_city, (lower(strip_accents(geolocation_city)), geolocation_city))
         FILTER (WHERE geolocation_city IS NOT NULL) AS geolocation_city,
       min(geolocation_state) AS geolocation_state
FROM geolocation GROUP BY geolocation_zip_code_prefix
"""


def clean_fill_categories(products: DataFrame, fill: str = "unknown") -> DataFrame:
    """Fill NULL categories with ``fill`` and mark them in ``category_missing``.

    Products that an earlier run has filled keep their mark.
    """
    missing = F.col("product_category_name").isNull()
    if "category_missing" in products.columns:
        missing = F.col("category_missing") | missing
    cols = [c for c in products.columns if c != "category_missing"]
    return products.select(
        *[F.coalesce(F.col(c), F.lit(fill)).alias(c) if c == "product_category_name" else F.col(c)
          for c in cols],
        missing.alias("category_missing"),
    )


CLEAN_FILL_CATEGORIES_SQL = """
SELECT product_id, coalesce(product_category_name, 'unknown') AS product_category_name,
       product_name_length, product_description_length, product_photos_qty,
       product_weight_g, product_length_cm, product_height_cm, product_width_cm,
       product_category_name IS NULL AS category_missing
FROM products
"""


def clean_flag_timestamps(orders: DataFrame, distinct: bool = False) -> DataFrame:
    """Every distinct order plus ``invalid_timestamps``: delivered before purchase.

    ``distinct=True`` says the orders hold no copies, which skips the
    de-duplication.
    """
    bad = F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp")
    rows = orders if distinct else distinct_rows(orders, "customer_orders")
    return rows.select(
        *ORDER_COLUMNS, F.coalesce(bad, F.lit(False)).alias("invalid_timestamps")
    )


CLEAN_FLAG_TIMESTAMPS_SQL = """
SELECT *, coalesce(order_delivered_customer_date < order_purchase_timestamp, false)
          AS invalid_timestamps
FROM (SELECT DISTINCT * FROM customer_orders)
"""


def quarantine_flags(orders: DataFrame, items: DataFrame, customers: DataFrame,
                     products: DataFrame, distinct_orders: bool = False,
                     ) -> tuple[DataFrame, DataFrame]:
    """Distinct orders and lines, each with ``reason`` (NULL when kept).

    Orders: 'missing_customer' when customer_id is NULL or unknown.  Lines:
    the first of 'missing_order', 'order_quarantined', 'missing_product'.
    The parents' keys are written once when this is called.
    """
    known_customers = unique_keys(customers, "customer_id").withColumn("_c", F.lit(True))
    order_rows = with_parent(
        orders if distinct_orders else distinct_rows(orders, "customer_orders"),
        "customer_id", known_customers, "order_id",
    ).withColumn("reason", F.when(F.col("_c").isNull(), F.lit("missing_customer"))).drop("_c")
    order_state = order_rows.select(
        "order_id", F.col("reason").isNotNull().alias("_quarantined")
    )
    known_products = unique_keys(products, "product_id").withColumn("_p", F.lit(True))
    line_rows = (
        with_parent(distinct_rows(items, "order_items"), "product_id", known_products, "order_id")
        .join(order_state, "order_id", "left")
        .withColumn(
            "reason",
            F.when(F.col("_quarantined").isNull(), F.lit("missing_order"))
            .when(F.col("_quarantined"), F.lit("order_quarantined"))
            .when(F.col("_p").isNull(), F.lit("missing_product")),
        )
        .drop("_quarantined", "_p")
    )
    return order_rows, line_rows


def clean_quarantine_orphans(orders: DataFrame, items: DataFrame, customers: DataFrame,
                             products: DataFrame) -> DataFrame:
    """One row per distinct order and line: where it went and why.

    ``table_name, order_id, order_item_id, kept, reason``.
    """
    order_rows, line_rows = quarantine_flags(orders, items, customers, products)
    o = order_rows.select(
        F.lit("customer_orders").alias("table_name"), "order_id",
        F.lit(None).cast("int").alias("order_item_id"),
        F.col("reason").isNull().alias("kept"), "reason",
    )
    i = line_rows.select(
        F.lit("order_items").alias("table_name"), "order_id", "order_item_id",
        F.col("reason").isNull().alias("kept"), "reason",
    )
    return o.unionByName(i)


CLEAN_QUARANTINE_ORPHANS_SQL = """
WITH shop_o AS (
  SELECT o.order_id,
         CASE WHEN o.customer_id IS NULL
                OR NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
              THEN 'missing_customer' END AS reason
  FROM (SELECT DISTINCT * FROM customer_orders) o),
shop_i AS (
  SELECT i.order_id, i.order_item_id,
         CASE WHEN so.order_id IS NULL THEN 'missing_order'
              WHEN so.reason IS NOT NULL THEN 'order_quarantined'
              WHEN i.product_id IS NULL
                OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
              THEN 'missing_product' END AS reason
  FROM (SELECT DISTINCT * FROM order_items) i LEFT JOIN shop_o so ON so.order_id = i.order_id)
SELECT 'customer_orders' AS table_name, order_id, CAST(NULL AS INTEGER) AS order_item_id,
       reason IS NULL AS kept, reason FROM shop_o
UNION ALL
SELECT 'order_items', order_id, order_item_id, reason IS NULL, reason FROM shop_i
"""


def clean_reconcile_orphans(child: DataFrame, parent: DataFrame, raw_parent: DataFrame,
                            key: str, child_keys: list[str]) -> DataFrame:
    """Orphans of ``child`` against a cleaned ``parent``, marked ``recoverable``.

    An orphan is a row whose non-NULL ``key`` names no row of ``parent``;
    it is recoverable when the raw extract ``raw_parent`` still holds that
    key, meaning cleaning (not the source) lost the parent.  Returns
    ``child_keys..., missing_key, recoverable``.
    """
    # One row for each key that either table has, so that the child is joined once.
    states = cut_lineage(
        parent.select(key, F.lit(True).alias("_kept"), F.lit(False).alias("_raw"))
        .unionByName(raw_parent.select(key, F.lit(False).alias("_kept"), F.lit(True).alias("_raw")))
        .groupBy(key).agg(F.max("_kept").alias("_kept"), F.max("_raw").alias("_raw")))
    return with_parent(child.where(F.col(key).isNotNull()), key, states, child_keys[0]).where(
        ~F.coalesce("_kept", F.lit(False))).select(
        *child_keys,
        F.col(key).alias("missing_key"),
        F.coalesce("_raw", F.lit(False)).alias("recoverable"),
    )


def reconcile_marketplace_orphans(orders: DataFrame, items: DataFrame,
                                  customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orphan orders and lines after cleaning, marked recoverable from the raw extracts.

    Orders are checked against the de-duplicated customers (the records
    de-duplication drops are still in the raw extract, hence recoverable);
    lines are checked against the orders quarantine keeps.  Returns
    ``table_name, order_id, order_item_id, missing_key, recoverable``.
    """
    dedup = clean_dedup_customers(customers)
    raw_orders = distinct_rows(orders, "customer_orders", ["customer_id"])
    o = clean_reconcile_orphans(raw_orders, dedup, customers, "customer_id", ["order_id"]) \
        .select(F.lit("customer_orders").alias("table_name"), "order_id",
                F.lit(None).cast("int").alias("order_item_id"), "missing_key", "recoverable")
    order_rows, _ = quarantine_flags(orders, items, customers, products)
    kept_orders = order_rows.where(F.col("reason").isNull()).select("order_id")
    lines = distinct_rows(items, "order_items", [])
    i = clean_reconcile_orphans(lines, kept_orders, orders, "order_id",
                                ["order_id", "order_item_id"]) \
        .select(F.lit("order_items").alias("table_name"), "order_id", "order_item_id",
                "missing_key", "recoverable")
    return o.unionByName(i)


CLEAN_RECONCILE_ORPHANS_SQL = """
WITH shop_c AS (SELECT DISTINCT * FROM customers),
shop_keep AS (
  SELECT customer_id FROM (
    SELECT customer_id, row_number() OVER (PARTITION BY customer_unique_id
                                           ORDER BY customer_id) AS rn FROM shop_c)
  WHERE rn = 1),
shop_o AS (SELECT DISTINCT order_id, customer_id FROM customer_orders),
shop_kept_orders AS (
  SELECT order_id FROM shop_o o
  WHERE o.customer_id IN (SELECT customer_id FROM customers)),
shop_i AS (SELECT DISTINCT order_id, order_item_id FROM order_items)
SELECT 'customer_orders' AS table_name, o.order_id, CAST(NULL AS INTEGER) AS order_item_id,
       o.customer_id AS missing_key,
       o.customer_id IN (SELECT customer_id FROM customers) AS recoverable
FROM shop_o o
WHERE o.customer_id IS NOT NULL AND o.customer_id NOT IN (SELECT customer_id FROM shop_keep)
UNION ALL
SELECT 'order_items', i.order_id, i.order_item_id, i.order_id,
       i.order_id IN (SELECT order_id FROM customer_orders)
FROM shop_i i
WHERE i.order_id NOT IN (SELECT order_id FROM shop_kept_orders)
"""
