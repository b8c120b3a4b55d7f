"""Pipelines that publish tables: audit report, cleaned tables, clustered copies,
analysis reports and the consolidated geolocation swap.

Each pipeline takes DataFrames (or catalog tables) and a target database and
writes managed tables there; it returns a small summary read back from what
it wrote.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import cleaning, customers, products, quality, sales
from marketlens.operators import categories
from marketlens.operators.audit import audit_counts
from marketlens.operators.quality import ITEM_COLUMNS, ORDER_COLUMNS
from marketlens.plans.warehouse import cut_lineage, fresh_database, replace_table, save_table, table_name


def audit_data_quality(spark: SparkSession, tables: dict[str, DataFrame],
                       database: str) -> DataFrame:
    """Run every check, write the report as table ``audit_data_quality`` and return it."""
    name = save_table(audit_counts(tables), database, "audit_data_quality")
    return spark.table(name)


def clean_marketplace(spark: SparkSession, tables: dict[str, DataFrame],
                      database: str) -> DataFrame:
    """Publish cleaned customers, orders, lines, products and geolocation plus exceptions.

    Orders are re-keyed to persons before customers are de-duplicated, so no
    order is stranded by the de-duplication; orders and lines without a
    parent go to ``exceptions`` with their reason and nothing is lost.
    Returns ``table_name, outcome, rows`` read back from the written tables.
    """
    raw_orders, items, raw_customers = (tables["customer_orders"], tables["order_items"],
                                        tables["customers"])
    prods, geo = tables["products"], tables["geolocation"]
    # Re-keyed orders are written once and are free of copies from then on.
    rekeyed = cut_lineage(cleaning.orders_by_person(raw_orders, raw_customers))
    people = cleaning.clean_dedup_customers(raw_customers)
    flagged_orders, flagged_lines = cleaning.quarantine_flags(rekeyed, items, people, prods,
                                                              distinct_orders=True)
    flagged_orders = cut_lineage(
        cleaning.clean_flag_timestamps(rekeyed, distinct=True).join(
            flagged_orders.select("order_id", "reason"), "order_id"))
    flagged_lines = cut_lineage(flagged_lines)

    exceptions = flagged_orders.where(F.col("reason").isNotNull()).select(
        F.lit("customer_orders").alias("table_name"), "order_id",
        F.lit(None).cast("int").alias("order_item_id"), "reason",
    ).unionByName(flagged_lines.where(F.col("reason").isNotNull()).select(
        F.lit("order_items").alias("table_name"), "order_id", "order_item_id", "reason"))
    frames = {
        "customers": people,
        "customer_orders": flagged_orders.where(F.col("reason").isNull()).drop("reason"),
        "order_items": flagged_lines.where(F.col("reason").isNull()).select(*ITEM_COLUMNS),
        "products": cleaning.clean_fill_categories(prods),
        "geolocation": cleaning.clean_consolidate_geolocation(geo),
        "exceptions": exceptions,
    }
    names = dict(zip(frames, write_tables(frames, database)))
    exc = names.pop("exceptions")
    written = names

    kept = [spark.table(n).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(t).alias("table_name"), F.lit("kept").alias("outcome"), "rows")
            for t, n in written.items()]
    quarantined = spark.table(exc).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rows")).select("table_name", F.lit("exception").alias("outcome"),
                                                 "rows")
    return reduce(DataFrame.unionByName, kept + [quarantined])


def quarantine_orphans(spark: SparkSession, tables: dict[str, DataFrame], database: str) -> DataFrame:
    """Write kept ``customer_orders`` and ``order_items``, and the rest as ``exceptions`` with reasons.

    Returns one row per distinct order and line, read back from the three
    tables: ``table_name, order_id, order_item_id, kept, reason``.
    """
    orders, lines = (cut_lineage(f) for f in cleaning.quarantine_flags(
        tables["customer_orders"], tables["order_items"], tables["customers"], tables["products"]))
    listed = {
        "customer_orders": orders.select("order_id", F.lit(None).cast("int").alias("order_item_id"), "reason"),
        "order_items": lines.select("order_id", "order_item_id", "reason"),
    }
    exceptions = reduce(DataFrame.unionByName, (
        rows.where(F.col("reason").isNotNull()).select(F.lit(t).alias("table_name"), "*")
        for t, rows in listed.items()))
    kept = {"customer_orders": orders.where(F.col("reason").isNull()).select(*ORDER_COLUMNS),
            "order_items": lines.where(F.col("reason").isNull()).select(*ITEM_COLUMNS)}
    *written, audit = write_tables({**kept, "exceptions": exceptions}, database)
    columns = ["table_name", "order_id", "order_item_id", "kept", "reason"]
    item = {"customer_orders": F.lit(None).cast("int"), "order_items": F.col("order_item_id")}
    parts = [spark.table(name).select(F.lit(t).alias("table_name"), "order_id", item[t].alias("order_item_id"),
                                      F.lit(True).alias("kept"), F.lit(None).cast("string").alias("reason"))
             for t, name in zip(kept, written, strict=True)]
    return reduce(DataFrame.unionByName, [*parts, spark.table(audit).withColumn("kept", F.lit(False)).select(*columns)])


def publish_consolidated_geolocation(spark: SparkSession, database: str,
                                     table: str = "geolocation",
                                     backup_suffix: str | None = None) -> DataFrame:
    """Swap ``database.table`` for its one-row-per-prefix consolidation, keeping a backup.

    The consolidation is written under a staging name first; only then is the
    current table renamed to ``<table>_<backup_suffix>`` and the staging table
    renamed into place.  By default every run names its backup after the time
    it began.  A failure leaves the current table as it was.
    """
    backup_suffix = backup_suffix or f"backup_{datetime.now(UTC):%Y%m%d_%H%M%S_%f}"
    current = spark.table(table_name(database, table))
    consolidated = cleaning.clean_consolidate_geolocation(
        current.select(*[c for c in current.columns if c != "geolocation_id"]))
    name = replace_table(spark, consolidated, database, table, f"{table}_{backup_suffix}")
    return spark.table(name)


CLUSTERED_COPIES = (
    ("orders_by_order", "customer_orders", "order_id"),
    ("items_by_order", "order_items", "order_id"),
    ("payments_by_order", "order_payments", "order_id"),
    ("items_by_product", "order_items", "product_id"),
    ("orders_by_customer", "customer_orders", "customer_id"),
)


def cluster_order_tables(spark: SparkSession, tables: dict[str, DataFrame], database: str,
                         buckets: int | None = None) -> DataFrame:
    """Write orders, lines and payments bucketed and sorted by their join and grouping keys.

    The three copies keyed by order_id share one bucket count, so joining
    them on order_id (and grouping by it) plans without an exchange; the
    product and customer copies serve the per-product and per-customer
    aggregates the same way.  ``buckets`` defaults to the session's shuffle
    partition count; size it so a bucket file stays around a few hundred MB.
    Returns ``copy_name, cluster_key, rows``.
    """
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(copy: tuple[str, str, str]) -> str:
        name, source, key = copy
        return save_table(tables[source].repartition(n, key), database, name, bucket_by=(n, key))

    with ThreadPoolExecutor(max_workers=len(CLUSTERED_COPIES)) as pool:
        names = list(pool.map(write, CLUSTERED_COPIES))
    out = [spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(
               F.lit(copy).alias("copy_name"), F.lit(key).alias("cluster_key"), "rows")
           for name, (copy, _, key) in zip(names, CLUSTERED_COPIES)]
    return reduce(DataFrame.unionByName, out)


CLUSTER_ORDER_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{copy}' AS copy_name, '{key}' AS cluster_key, count(*) AS rows FROM {source}"
    for copy, source, key in CLUSTERED_COPIES
)


def analytics_reports(spark: SparkSession, t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The analysis suite with default parameters, by report name."""
    c, o, i, p = t["customers"], t["customer_orders"], t["order_items"], t["order_payments"]
    r, pr, s, d = t["order_reviews"], t["products"], t["sellers"], t["discount_requests"]
    return {
        "customers_without_orders": customers.customers_without_orders(c, o),
        "payment_mismatch": sales.payment_mismatch(o, i, p),
        "monthly_revenue_growth": sales.monthly_revenue_growth(o, p),
        "top_products_per_category": products.top_products_per_category(i, pr),
        "customer_lifetime_value": customers.customer_lifetime_value(o, p),
        "sales_rollup": sales.sales_rollup(o, p),
        "category_seasonality": products.category_seasonality(o, i, pr),
        "customer_360": customers.customer_360(c, o, i, pr, r),
        "bought_a_never_b": customers.bought_a_never_b(o, i, pr),
        "seller_best_product": products.seller_best_product(i),
        "product_pairs": products.product_pairs(i),
        "late_deliveries": sales.late_deliveries(o, i),
        "above_state_average": customers.above_state_average(c, o, p),
        "nth_product_per_category": products.nth_product_per_category(i, pr),
        "category_roots": categories.category_roots(pr),
        "active_months": customers.active_months(o),
        "daily_orders_moving_avg": sales.daily_orders_moving_avg(o),
        "order_gaps": customers.order_gaps(o),
        "top_sellers_per_state": products.top_sellers_per_state(s, i),
        "running_revenue": sales.running_revenue(o, p),
        "discount_tiers": customers.discount_tiers(d, o),
        "order_totals_joined": sales.order_totals_joined(o, i, p),
        "product_revenue": products.product_revenue(i, pr),
        "customer_order_counts": customers.customer_order_counts(o),
    }


def write_tables(frames: dict[str, DataFrame], database: str, parallel: int = 4) -> list[str]:
    """Write each frame as a table named by its key; up to ``parallel`` jobs at once.

    Small reports leave most executors idle; submitting several jobs from a
    few driver threads keeps the cluster busy.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return list(pool.map(lambda item: save_table(item[1], database, item[0]),
                             frames.items()))


#: What the reports read of the extracts that they join and group by order.
BY_ORDER = {
    "customer_orders": ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
                        "order_delivered_customer_date", "order_estimated_delivery_date"],
    "order_items": ITEM_COLUMNS,
    "order_payments": ["order_id", "payment_sequential", "payment_value"],
}


def _clustered_by_order(spark: SparkSession, tables: dict[str, DataFrame], database: str) -> dict[str, DataFrame]:
    """``tables`` with orders, lines and payments read from copies in ``database``, bucketed by order_id.

    Each of the three is shuffled once, here.  What reads the copies drops
    repeated rows, joins and groups by order without another exchange.
    """
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(table: str) -> DataFrame:
        rows = tables[table].select(*BY_ORDER[table]).repartition(n, "order_id").distinct()
        return spark.table(save_table(rows, database, table, bucket_by=(n, "order_id"), compression="zstd"))

    with ThreadPoolExecutor(max_workers=len(BY_ORDER)) as pool:
        return tables | dict(zip(BY_ORDER, pool.map(write, BY_ORDER), strict=True))


def publish_analytics_reports(spark: SparkSession, tables: dict[str, DataFrame],
                              database: str, parallel: int = 8) -> DataFrame:
    """Write each report as a table named after it, replacing an earlier run's.

    Most reports join or group by order, so they share copies of the extracts
    that are laid out for it; these are dropped at the end.  Several reports
    are written at a time.  Returns ``report, rows`` with the row count of
    each written table.
    """
    copies = fresh_database(spark, "by_order")
    try:
        reports = analytics_reports(spark, _clustered_by_order(spark, tables, copies))
        written = write_tables(reports, database, parallel)
    finally:
        spark.sql(f"DROP DATABASE `{copies}` CASCADE")
    out = [spark.table(name).agg(F.count(F.lit(1)).alias("rows"))
           .select(F.lit(report).alias("report"), "rows")
           for report, name in zip(reports, written)]
    return reduce(DataFrame.unionByName, out)


def _counted(label: str, sql: str, column: str = "check_name", value: str = "violations") -> str:
    return f"SELECT '{label}' AS {column}, count(*) AS {value} FROM ({sql.strip()}) shop_x"


def _audit_sql() -> str:
    q = quality
    row_checks = {
        "primary_key_violations": q.PRIMARY_KEY_VIOLATIONS_SQL,
        "foreign_key_violations": q.FOREIGN_KEY_VIOLATIONS_SQL,
        "dq_duplicate_customers": q.DQ_DUPLICATE_CUSTOMERS_SQL,
        "dq_orphan_orders": q.DQ_ORPHAN_ORDERS_SQL,
        "dq_orders_without_items": q.DQ_ORDERS_WITHOUT_ITEMS_SQL,
        "dq_items_missing_product": q.DQ_ITEMS_MISSING_PRODUCT_SQL,
        "dq_distinct_cities": q.DQ_DISTINCT_CITIES_SQL.replace("LIMIT 200", ""),
        "dq_payment_mismatch_joined": q.DQ_PAYMENT_MISMATCH_JOINED_SQL,
        "dq_delivery_before_purchase": q.DQ_DELIVERY_BEFORE_PURCHASE_SQL,
        "dq_idle_sellers": q.DQ_IDLE_SELLERS_SQL,
        "dq_duplicate_zip_prefixes": q.DQ_DUPLICATE_ZIP_PREFIXES_SQL,
        "dq_incomplete_geolocation": q.DQ_INCOMPLETE_GEOLOCATION_SQL,
        "dq_items_missing_order": q.DQ_ITEMS_MISSING_ORDER_SQL,
        "city_spelling_variants": q.CITY_SPELLING_VARIANTS_SQL,
        "identity_conflicts": q.IDENTITY_CONFLICTS_SQL,
    }
    parts = [_counted(k, v) for k, v in row_checks.items()]
    parts.append("SELECT 'dq_null_categories', null_category_count FROM ("
                 + q.DQ_NULL_CATEGORIES_SQL.strip() + ") shop_n")
    parts.append("SELECT 'dq_reviews_without_comment', reviews_null_comments FROM ("
                 + q.DQ_REVIEWS_WITHOUT_COMMENT_SQL.strip() + ") shop_r")
    return "\nUNION ALL\n".join(parts)


AUDIT_DATA_QUALITY_SQL = _audit_sql()

PUBLISH_CONSOLIDATED_GEOLOCATION_SQL = cleaning.CLEAN_CONSOLIDATE_GEOLOCATION_SQL

CLEAN_MARKETPLACE_SQL = """
WITH shop_c AS (SELECT DISTINCT * FROM customers),
shop_pid AS (SELECT customer_id,
                    min(customer_id) OVER (PARTITION BY customer_unique_id) AS person_id
             FROM shop_c),
shop_people AS (SELECT DISTINCT person_id AS customer_id FROM shop_pid),
shop_o AS (
  SELECT o.order_id, coalesce(p.person_id, o.customer_id) AS customer_id
  FROM (SELECT DISTINCT order_id, customer_id FROM customer_orders) o
  LEFT JOIN shop_pid p ON p.customer_id = o.customer_id),
shop_of AS (
  SELECT order_id, customer_id IS NULL
         OR customer_id NOT IN (SELECT customer_id FROM shop_people) AS bad FROM shop_o),
shop_if AS (
  SELECT CASE WHEN f.order_id IS NULL THEN true
              WHEN f.bad THEN true
              WHEN i.product_id IS NULL
                OR i.product_id NOT IN (SELECT product_id FROM products) THEN true
              ELSE false END AS bad
  FROM (SELECT DISTINCT * FROM order_items) i LEFT JOIN shop_of f ON f.order_id = i.order_id)
SELECT 'customers' AS table_name, 'kept' AS outcome, count(*) AS rows FROM shop_people
UNION ALL SELECT 'customer_orders', 'kept', count(*) FILTER (WHERE NOT bad) FROM shop_of
UNION ALL SELECT 'order_items', 'kept', count(*) FILTER (WHERE NOT bad) FROM shop_if
UNION ALL SELECT 'products', 'kept', count(*) FROM products
UNION ALL SELECT 'geolocation', 'kept', count(DISTINCT geolocation_zip_code_prefix)
          + max(CASE WHEN geolocation_zip_code_prefix IS NULL THEN 1 ELSE 0 END) FROM geolocation
UNION ALL SELECT 'customer_orders', 'exception', count(*) FILTER (WHERE bad) FROM shop_of
          HAVING count(*) FILTER (WHERE bad) > 0
UNION ALL SELECT 'order_items', 'exception', count(*) FILTER (WHERE bad) FROM shop_if
          HAVING count(*) FILTER (WHERE bad) > 0
"""


def _reports_sql() -> str:
    names = ["customers_without_orders", "payment_mismatch", "monthly_revenue_growth",
             "top_products_per_category", "customer_lifetime_value", "sales_rollup",
             "category_seasonality", "customer_360", "bought_a_never_b", "seller_best_product",
             "product_pairs", "late_deliveries", "above_state_average",
             "nth_product_per_category", "category_roots", "active_months",
             "daily_orders_moving_avg", "order_gaps", "top_sellers_per_state", "running_revenue",
             "discount_tiers", "order_totals_joined", "product_revenue", "customer_order_counts"]
    parts = []
    for n in names:
        for m in (categories, customers, products, sales):
            if hasattr(m, f"{n.upper()}_SQL"):
                parts.append(_counted(n, getattr(m, f"{n.upper()}_SQL"), "report", "rows"))
    return "\nUNION ALL\n".join(parts)


PUBLISH_ANALYTICS_REPORTS_SQL = _reports_sql()
