"""Orphan checks on tables in which one parent, or none, holds most rows."""

import re

import pytest
from pyspark.sql import functions as F

from marketlens.operators import cleaning, quality
from marketlens.operators.references import with_parent, without_parent
from marketlens.schema import EXTRACT_SCHEMAS
from marketlens.sources.extracts import distinct_rows

ROWS = 60_000
SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    # With the few partitions of a test, even a third of all rows is no large multiple of the median.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture(autouse=True)
def large_table_settings(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def filled(df, table):
    """``df`` with all columns of an extract, as NULL where it lacks them."""
    fields = EXTRACT_SCHEMAS[table].fields
    return df.select(*(F.col(f.name).cast(f.dataType) if f.name in df.columns
                       else F.lit(None).cast(f.dataType).alias(f.name) for f in fields))


@pytest.fixture(scope="module")
def shop(spark):
    """Of all orders a third has customer 0, a third has none; lines have products in the same way."""
    n, third = F.col("id"), F.col("id") % 3

    def reference(prefix):
        return F.when(third == 0, prefix + "0").when(third == 1, F.concat(F.lit(prefix), n % 1000))

    rows = spark.range(ROWS)
    orders = filled(rows.select(F.concat(F.lit("o"), n).alias("order_id"), reference("c").alias("customer_id")),
                    "customer_orders")
    items = filled(rows.select(F.concat(F.lit("o"), n).alias("order_id"), F.lit(1).alias("order_item_id"),
                               reference("p").alias("product_id")), "order_items")
    parents = spark.range(500)
    customers = filled(parents.select(F.concat(F.lit("c"), n).alias("customer_id")), "customers")
    products = filled(parents.select(F.concat(F.lit("p"), n).alias("product_id")), "products")
    return orders, items, customers.union(customers.limit(3)), products


#: Rows without a known parent: those with none, and every number from 500 of the others.
ORPHANS = ROWS // 3 + sum(i % 3 == 1 and i % 1000 >= 500 for i in range(ROWS))


def final_plan(df):
    df.collect()
    return re.search(r"== Final Plan ==(.*?)== Initial Plan ==",
                     df._jdf.queryExecution().executedPlan().toString(), re.S)[1]


def test_join_with_hot_parent_is_split(spark, shop, tmp_path):
    orders, items, customers, products = shop
    for name, df in zip(("orders", "items", "customers", "products"), shop, strict=True):
        df.write.parquet(str(tmp_path / name))
    orders, items, customers, products = (spark.read.parquet(str(tmp_path / n))
                                          for n in ("orders", "items", "customers", "products"))
    for found in (quality.dq_orphan_orders(orders, customers), quality.dq_items_missing_product(items, products)):
        plan = final_plan(found)
        join = plan.index("SortMergeJoin(skew=true)")
        # The parents' side is the last one; nothing but a sort lies between its shuffle and the join.
        assert "Aggregate" not in plan[plan.rindex("Sort ["):plan.rindex("ShuffleQueryStage")]
        assert re.search(r"hashpartitioning\(\w+#\d+, _spread#", plan[join:])
        assert found.count() == ORPHANS


def test_rows_without_reference_are_spread(spark, shop):
    orders, _, customers, _ = shop
    rows = distinct_rows(orders, "customer_orders", ["customer_id"]).where("customer_id is null")
    found = without_parent(rows, "customer_id", customers, "order_id")
    sizes = [r["count"] for r in found.groupBy(F.spark_partition_id().alias("part")).count().collect()]
    assert sum(sizes) == ROWS // 3 and max(sizes) < ROWS // 12


def test_quarantine_keeps_every_row_once(shop):
    orders, items, customers, products = shop
    flagged_orders, flagged_lines = cleaning.quarantine_flags(orders, items, customers, products)
    assert flagged_orders.where("reason is null").count() == ROWS - ORPHANS
    reasons = {r["reason"]: r["count"] for r in flagged_lines.groupBy("reason").count().collect()}
    assert reasons == {None: ROWS - ORPHANS, "order_quarantined": ORPHANS}
    assert "skew=true" in final_plan(flagged_orders)


def test_orphans_after_cleaning(shop):
    orders, _, customers, _ = shop
    found = cleaning.clean_reconcile_orphans(
        distinct_rows(orders, "customer_orders", ["customer_id"]), customers.where("customer_id != 'c0'"), customers,
        "customer_id", ["order_id"])
    counts = {(r["missing_key"] == "c0", r["recoverable"]): r["count"]
              for r in found.withColumn("missing_key", F.when(F.col("missing_key") == "c0", "c0").otherwise("other"))
              .groupBy("missing_key", "recoverable").count().collect()}
    assert counts == {(True, True): ROWS // 3 + sum(i % 3 == 1 and i % 1000 == 0 for i in range(ROWS)),
                      (False, False): ORPHANS - ROWS // 3}


def test_parents_columns_are_null_without_parent(spark):
    child = spark.createDataFrame([(1, "a"), (2, None), (3, "z"), (3, "z")], "n int, k string")
    parents = spark.createDataFrame([("a", 5), (None, 6)], "k string, v int")
    found = with_parent(child, "k", parents, "n")
    assert sorted(((r["n"], r["v"]) for r in found.collect())) == [(1, 5), (2, None), (3, None), (3, None)]
