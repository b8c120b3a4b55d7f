"""Counting the violations of all data-quality checks together.

Run one by one, the checks read and de-duplicate the same extracts again and
again.  Here rows of all extracts that share a key (an order, customer, product
or seller) are counted together, one summary row for each key: it tells whether
the key is known, how often it is used and what it adds up to, which answers
every check about that key.  Counting begins before the shuffle, and nothing is
joined, so keys with very many rows do no harm.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StructField

from marketlens.functions.text import city_key
from marketlens.plans.warehouse import cut_lineage
from marketlens.schema import MONEY_TOTAL


def _copies(table: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row for each key, with ``columns`` of its rows, which are copies, and their number."""
    return table.groupBy(*keys).agg(F.count("*").alias("copies"), *(F.any_value(c).alias(c) for c in columns))


def _summary(key: str, *tables: DataFrame) -> DataFrame:
    """One row for each ``key`` of ``tables``, which add their columns up.

    Numbers are summed, and whole ones are 0 where a table has no row; other columns keep their highest value.
    """
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)

    def value(field: StructField) -> Column:
        if isinstance(field.dataType, LongType):
            return F.coalesce(F.sum(field.name), F.lit(0))
        return F.sum(field.name) if isinstance(field.dataType, DecimalType) else F.max(field.name)

    return rows.groupBy(key).agg(*(value(f).alias(f.name) for f in rows.schema if f.name != key))


def _tally(summary: DataFrame, **checks: Column) -> DataFrame:
    """``check_name``, ``violations``: the sum of each column over all rows; NULL and false add nothing."""
    total = summary.agg(*(F.coalesce(F.sum(c.cast("long")), F.lit(0)).alias(name) for name, c in checks.items()))
    return total.unpivot([], list(checks), "check_name", "violations")


def _reference(key: str, parents: str, *uses: str) -> dict[str, Column]:
    """Key checks on a summary: repeated or missing keys of the parent table, and used keys that it lacks."""
    used = sum(((F.col(c) > 0).cast("int") for c in uses), F.lit(0))
    return {
        "primary_key_violations": (F.col(parents) > 1) | (F.col(key).isNull() & (F.col(parents) > 0)),
        "foreign_key_violations": F.when(F.col(key).isNotNull() & (F.col(parents) == 0), used),
    }


def audit_counts(t: dict[str, DataFrame]) -> DataFrame:
    """``check_name``, ``violations`` for each data-quality check, also where nothing is wrong.

    ``t`` holds the eight extracts.  The numbers are those of the checks in
    ``quality.py``; every extract is de-duplicated once.  Customers, lines and
    the summary of orders are written when this is called.
    """
    one = F.lit(1).cast("long")
    with ThreadPoolExecutor() as pool:
        lines, customers = pool.map(cut_lineage, [
            _copies(t["order_items"], ["order_id", "order_item_id"],
                    ["product_id", "seller_id", "price", "freight_value"]),
            _copies(t["customers"], ["customer_id"],
                    ["customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"])])
    payments = _copies(t["order_payments"], ["order_id", "payment_sequential"], ["payment_value"])

    def repeated(number: str) -> Column:
        return ((F.col("copies") > 1) | F.col("order_id").isNull() | F.col(number).isNull()).cast("long").alias("repeated")

    early = F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp")
    orders = cut_lineage(_summary(
        "order_id",
        t["customer_orders"].select("order_id", "customer_id", early.alias("early"), one.alias("orders")),
        lines.select("order_id", one.alias("lines"), repeated("order_item_id"),
                     (F.col("price") + F.coalesce("freight_value", F.lit(0))).alias("line_sum")),
        payments.select("order_id", one.alias("payments"), repeated("payment_sequential"),
                        F.col("payment_value").alias("pay_sum")),
        t["order_reviews"].select("order_id", one.alias("reviews"))))
    known, placed = F.col("orders") > 0, F.col("order_id").isNotNull()
    # Summed over all pairings of an order's lines and payments.
    item_total = (F.col("line_sum") * F.col("payments")).cast(MONEY_TOTAL)
    payment_total = (F.col("pay_sum") * F.col("lines")).cast(MONEY_TOTAL)
    keys = _reference("order_id", "orders", "lines", "payments", "reviews")
    by_order = _tally(
        orders, **keys | {"primary_key_violations": keys["primary_key_violations"].cast("long") + F.col("repeated")},
        dq_orders_without_items=known & ~(placed & (F.col("lines") > 0)),
        dq_items_missing_order=F.when(~(placed & known), F.col("lines")),
        dq_delivery_before_purchase=known & F.col("early"),
        dq_payment_mismatch_joined=placed & known & (item_total != payment_total))

    by_customer = _summary(
        "customer_id", customers.select("customer_id", F.col("copies").alias("customers")),
        orders.where(known).select("customer_id", one.alias("orders")))
    by_product = _summary(
        "product_id", t["products"].select("product_id", one.alias("products"), F.col("product_category_name").isNull()
                                           .cast("long").alias("uncategorised")),
        lines.select("product_id", one.alias("lines")))
    by_seller = _summary("seller_id", t["sellers"].select("seller_id", one.alias("sellers")),
                         lines.select("seller_id", one.alias("lines")))

    def unknown(key: str, parents: str, uses: str) -> Column:
        return F.when(F.col(key).isNull() | (F.col(parents) == 0), F.col(uses))

    places = customers.groupBy("customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state").agg(
        F.count("*").alias("records"))
    persons = places.groupBy("customer_unique_id").agg(F.sum("records").alias("records"), F.count("*").alias("places"))
    spellings = customers.select("customer_city").distinct()
    alike = spellings.where("customer_city is not null").groupBy(city_key(F.col("customer_city"), trim=True)).agg(
        F.count("*").alias("spellings"))
    reviews = t["order_reviews"].groupBy("review_id").agg(
        F.count("*").alias("reviews"), F.count_if(F.col("review_comment_message").isNull()).alias("silent"))
    samples = t["geolocation"].distinct().groupBy("geolocation_zip_code_prefix").agg(
        F.count("*").alias("samples"),
        F.count_if(F.col("geolocation_city").isNull() | F.col("geolocation_state").isNull()).alias("incomplete"))
    counted = [
        by_order,
        _tally(by_customer, **_reference("customer_id", "customers", "orders"),
               dq_orphan_orders=unknown("customer_id", "customers", "orders")),
        _tally(by_product, **_reference("product_id", "products", "lines"),
               dq_items_missing_product=unknown("product_id", "products", "lines"),
               dq_null_categories=F.col("uncategorised")),
        _tally(by_seller, **_reference("seller_id", "sellers", "lines"),
               dq_idle_sellers=F.when(F.col("seller_id").isNull() | (F.col("lines") == 0), F.col("sellers"))),
        _tally(persons, dq_duplicate_customers=F.col("records") > 1, identity_conflicts=F.col("places") > 1),
        _tally(spellings.groupBy(city_key(F.col("customer_city"))).agg(one.alias("city")), dq_distinct_cities=F.col("city")),
        _tally(alike, city_spelling_variants=F.when(F.col("spellings") > 1, F.col("spellings"))),
        _tally(reviews, primary_key_violations=(F.col("reviews") > 1) | F.col("review_id").isNull(),
               dq_reviews_without_comment=F.col("silent")),
        _tally(samples, dq_duplicate_zip_prefixes=F.col("samples") > 1, dq_incomplete_geolocation=F.col("incomplete")),
    ]
    return reduce(DataFrame.unionByName, counted).groupBy("check_name").agg(F.sum("violations").alias("violations"))
