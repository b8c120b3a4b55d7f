"""Laws between reports, invariance under repartitioning, and plan shape."""

import re

import pytest
from pyspark.sql import functions as F

from marketlens.operators import categories, customers, products, sales
from marketlens.plans import jobs
from marketlens.sources.extracts import read_extract


@pytest.fixture(scope="module")
def t(spark, data_dir):
    import os
    root = os.path.join(data_dir, "sf0.01")
    names = ("customers", "customer_orders", "order_items", "order_payments", "order_reviews",
             "products", "sellers", "geolocation", "category_edges", "discount_requests")
    return {n: read_extract(spark, root, n) for n in names}


def rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_streaks_are_active_months(t):
    streaks = {r[0] for r in customers.consecutive_month_streaks(t["customer_orders"]).collect()}
    active = {r[0] for r in customers.active_months(t["customer_orders"]).collect()}
    assert streaks <= active


def test_running_total_ends_at_rollup_total(t):
    o, p = t["customer_orders"], t["order_payments"]
    running = sales.running_revenue(o, p).collect()
    grand = sales.sales_rollup(o, p).where(F.col("grouping_level") == 3).collect()
    assert running[-1]["running_total"] == grand[0]["revenue"]
    by_grain = {r["grain"]: r["revenue"] for r in sales.sales_calendar_totals(o, p)
                .groupBy("grain").agg(F.sum("revenue").alias("revenue")).collect()}
    assert by_grain["total"] == grand[0]["revenue"]
    assert by_grain["day"] == by_grain["week"] == by_grain["month"]


def test_person_value_keeps_the_grand_total(t):
    per_id = customers.customer_lifetime_value(t["customer_orders"], t["order_payments"])
    per_person = customers.person_lifetime_value(t["customer_orders"], t["customers"],
                                                 t["order_payments"])
    def total(df):
        return df.agg(F.sum("clv")).collect()[0][0]

    assert total(per_id) == total(per_person)


def test_order_counts_sum_to_distinct_orders(t):
    counts = customers.customer_order_counts(t["customer_orders"])
    assert counts.agg(F.sum("order_count")).collect()[0][0] == \
        t["customer_orders"].select("order_id").distinct().count()


def test_pairs_are_the_head_of_all_pair_counts(t):
    head = products.product_pairs(t["order_items"]).collect()
    full = products.product_pair_counts(t["order_items"]).orderBy(
        F.col("freq").desc(), "product_A", "product_B").limit(100).collect()
    assert [tuple(r) for r in head] == [tuple(r)[:3] for r in full]


def test_mismatch_is_over_and_underpaid(t):
    o, i, p = t["customer_orders"], t["order_items"], t["order_payments"]
    flagged = {r[0] for r in sales.payment_mismatch(o, i, p).collect()}
    recon = {r[0] for r in sales.payment_reconciliation(o, i, p)
             .where(F.col("status").isin("overpaid", "underpaid")).collect()}
    assert flagged == recon


def test_results_do_not_depend_on_partitioning(spark, t):
    shuffled = {k: v.repartition(7).sortWithinPartitions(F.rand(3)) for k, v in t.items()}
    cases = [
        lambda d: sales.monthly_revenue_growth(d["customer_orders"], d["order_payments"]),
        lambda d: customers.order_gaps(d["customer_orders"]),
        lambda d: products.top_products_per_category(d["order_items"], d["products"]),
        lambda d: customers.customer_360(d["customers"], d["customer_orders"],
                                         d["order_items"], d["products"], d["order_reviews"]),
        lambda d: categories.category_subtree_revenue(spark, d["category_edges"],
                                                      d["order_items"], d["products"]),
    ]
    for case in cases:
        assert rows(case(t)) == rows(case(shuffled))


def test_category_roots_per_product(t):
    per_product = categories.category_roots(t["products"], distinct=False)
    assert per_product.count() == t["products"].count()
    assert per_product.distinct().count() == categories.category_roots(t["products"]).count()


PLAN_EXEMPT = {"impute_missing_categories"}
RANKINGS = ("top_products_per_category", "nth_product_per_category", "seller_best_product",
            "top_sellers_per_state")


def test_plans_stay_in_the_jvm(spark, small_root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for name in sorted(n for n, job in vars(jobs).items() if not n.startswith("_")
                           and getattr(job, "__module__", None) == jobs.__name__):
            if name in PLAN_EXEMPT or name.startswith("stream") or name in (
                    "load_typed_extracts", "audit_data_quality", "clean_marketplace",
                    "cluster_order_tables", "publish_analytics_reports", "assign_geolocation_ids",
                    "refresh_marketplace_from_csv"):
                continue
            df = getattr(jobs, name)(spark, small_root)
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF", plan), name
            assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
            if name in RANKINGS:
                assert "WindowGroupLimit" in plan, name
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
