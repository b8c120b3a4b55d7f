"""Jobs that write tables: what they write, what they leave alone, and reruns."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens.operators import cleaning, customers, products, quality, sales
from marketlens.plans import loading, pipelines
from marketlens.plans.warehouse import fresh_database, save_table, table_name
from marketlens.schema import CATALOG_TABLES
from marketlens.sources.extracts import read_extract
from marketlens.sources.feed import LINE_FIELDS
from tests import oracle


@pytest.fixture(scope="module")
def extracts(spark, small_root):
    return {n: read_extract(spark, small_root, n)
            for n in CATALOG_TABLES + ("discount_requests",)}


def test_audit_report_counts_every_check(spark, extracts):
    db = fresh_database(spark, "test_audit")
    report = {r["check_name"]: r["violations"]
              for r in pipelines.audit_data_quality(spark, extracts, db).collect()}
    assert len(report) == 17
    t = extracts
    assert report["dq_orphan_orders"] == quality.dq_orphan_orders(
        t["customer_orders"], t["customers"]).count()
    assert report["dq_distinct_cities"] == quality.dq_distinct_cities(
        t["customers"], limit=None).count()
    assert report["dq_null_categories"] == quality.dq_null_categories(
        t["products"]).collect()[0][0]
    assert spark.table(table_name(db, "audit_data_quality")).count() == 17


def test_clean_marketplace_loses_nothing_and_is_stable(spark, extracts):
    db = fresh_database(spark, "test_clean")
    summary = {(r["table_name"], r["outcome"]): r["rows"]
               for r in pipelines.clean_marketplace(spark, extracts, db).collect()}
    distinct_orders = extracts["customer_orders"].distinct().count()
    distinct_lines = extracts["order_items"].distinct().count()
    assert summary[("customer_orders", "kept")] + summary.get(("customer_orders", "exception"),
                                                              0) == distinct_orders
    assert summary[("order_items", "kept")] + summary.get(("order_items", "exception"), 0) == \
        distinct_lines
    # Every kept line's order and product are present; every kept order's customer too.
    kept_orders = spark.table(table_name(db, "customer_orders"))
    kept_lines = spark.table(table_name(db, "order_items"))
    people = spark.table(table_name(db, "customers"))
    assert kept_lines.join(kept_orders, "order_id", "left_anti").count() == 0
    assert kept_orders.join(people, "customer_id", "left_anti").count() == 0
    # Running again on its own output changes nothing.
    again_db = fresh_database(spark, "test_clean_again")
    cleaned = {n: spark.table(table_name(db, n)) for n in
               ("customers", "customer_orders", "order_items", "products", "geolocation")}
    summary2 = {(r["table_name"], r["outcome"]): r["rows"]
                for r in pipelines.clean_marketplace(spark, cleaned, again_db).collect()}
    assert {k: v for k, v in summary2.items() if k[1] == "kept"} == \
        {k: v for k, v in summary.items() if k[1] == "kept"}
    assert summary2.get(("customer_orders", "exception"), 0) == 0


def test_geolocation_swap_keeps_backup(spark, extracts):
    db = fresh_database(spark, "test_geo")
    raw = extracts["geolocation"]
    save_table(raw, db, "geolocation")
    swapped = pipelines.publish_consolidated_geolocation(spark, db, backup_suffix="backup")
    expected = cleaning.clean_consolidate_geolocation(raw)
    assert sorted(map(tuple, swapped.collect())) == sorted(map(tuple, expected.collect()))
    backup = spark.table(table_name(db, "geolocation_backup"))
    assert backup.exceptAll(raw).count() == 0 and raw.exceptAll(backup).count() == 0
    # A second run keeps the rows; its backup gets a new name.
    again = pipelines.publish_consolidated_geolocation(spark, db)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, expected.collect()))
    pipelines.publish_consolidated_geolocation(spark, db)
    assert spark.sql(f"SHOW TABLES IN {db}").count() == 4


def test_clustered_copies_join_without_exchange(spark, extracts):
    db = fresh_database(spark, "test_cluster")
    copies = {r["copy_name"]: r["rows"]
              for r in pipelines.cluster_order_tables(spark, extracts, db, buckets=4).collect()}
    assert copies["items_by_order"] == extracts["order_items"].count()
    o = spark.table(table_name(db, "orders_by_order"))
    i = spark.table(table_name(db, "items_by_order"))
    p = spark.table(table_name(db, "payments_by_order"))
    on_copies = sales.order_totals_joined(o, i, p)
    on_sources = sales.order_totals_joined(
        extracts["customer_orders"], extracts["order_items"], extracts["order_payments"])
    assert sorted(map(tuple, on_copies.collect())) == sorted(map(tuple, on_sources.collect()))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fresh = sales.order_totals_joined(o, i, p)
        plan = fresh._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange" not in plan
    by_product = spark.table(table_name(db, "items_by_product"))
    assert sorted(map(tuple, products.product_revenue(by_product, extracts["products"])
                      .collect())) == \
        sorted(map(tuple, products.product_revenue(extracts["order_items"],
                                                   extracts["products"]).collect()))
    by_customer = spark.table(table_name(db, "orders_by_customer"))
    assert sorted(map(tuple, customers.customer_order_counts(by_customer).collect()),
                  key=str) == \
        sorted(map(tuple, customers.customer_order_counts(extracts["customer_orders"])
                   .collect()), key=str)


def test_reports_are_replaced_on_rerun(spark, extracts, small_root):
    db = fresh_database(spark, "test_reports")
    report_df = pipelines.publish_analytics_reports(spark, extracts, db)
    ok, msg = oracle.compare(report_df, small_root, pipelines.PUBLISH_ANALYTICS_REPORTS_SQL)
    assert ok, msg
    first = {r["report"]: r["rows"] for r in report_df.collect()}
    assert len(first) == 24
    assert first["payment_mismatch"] == sales.payment_mismatch(
        extracts["customer_orders"], extracts["order_items"], extracts["order_payments"]).count()
    second = {r["report"]: r["rows"]
              for r in pipelines.publish_analytics_reports(spark, extracts, db).collect()}
    assert second == first


def test_reports_by_order_share_one_shuffle(spark, extracts, monkeypatch):
    plans, write = {}, pipelines.write_tables

    def watched(frames, *args):
        plans.update({name: df._jdf.queryExecution().executedPlan().toString() for name, df in frames.items()})
        return write(frames, *args)

    monkeypatch.setattr(pipelines, "write_tables", watched)
    db = fresh_database(spark, "test_shared")
    before = {d.name for d in spark.catalog.listDatabases()}
    pipelines.publish_analytics_reports(spark, extracts, db)
    for name in ("payment_mismatch", "order_totals_joined", "late_deliveries"):
        assert "Exchange hashpartitioning" not in plans[name], name
    assert {d.name for d in spark.catalog.listDatabases()} == before
    assert len(spark.catalog.listTables(db)) == 24


def test_typed_load_rejects_and_ids(spark, extracts, small_root):
    db = fresh_database(spark, "test_load")
    got = loading.load_typed_extracts(spark, extracts, db)
    ok, msg = oracle.compare(got, small_root, loading.LOAD_TYPED_EXTRACTS_SQL)
    assert ok, msg
    rejected = {r["table_name"]: 0 for r in got.collect()}
    for r in got.collect():
        rejected[r["table_name"]] += r["rejected"]
    for t in CATALOG_TABLES:
        assert spark.table(table_name(db, t)).count() + rejected.get(t, 0) == \
            extracts[t].count()
    geo = spark.table(table_name(db, "geolocation"))
    n = geo.count()
    ids = geo.agg(F.min("geolocation_id"), F.max("geolocation_id"),
                  F.countDistinct("geolocation_id")).collect()[0]
    assert tuple(ids) == (1, n, n)


def _sequential_batches(parsed: pd.DataFrame, existing: set) -> dict:
    """Apply feed files one at a time, as the rule reads."""
    keys = set(existing)
    out = {}
    for f in parsed.groupby("file_name").feed_offset.min().sort_values().index:
        b = parsed[parsed.file_name == f]
        if b.reject_reason.notna().any():
            out[f] = (False, "invalid_row")
            continue
        d = b[list(LINE_FIELDS)].astype(str).drop_duplicates()
        if d.duplicated(["order_id", "order_item_id"]).any():
            out[f] = (False, "conflicting_rows")
            continue
        ks = set(zip(b.order_id, b.order_item_id.astype(int)))
        if ks & keys:
            out[f] = (False, "existing_key")
            continue
        keys |= ks
        out[f] = (True, None)
    return out


def test_feed_batches_match_sequential_application(spark, odd_root):
    db = fresh_database(spark, "test_batches")
    items = read_extract(spark, odd_root, "order_items")
    save_table(items, db, "order_items")
    feed = read_extract(spark, odd_root, "order_item_feed")
    got = {r["file_name"]: (r["committed"], r["reason"])
           for r in loading.append_feed_batches(spark, feed, db).collect()}
    parsed = loading.load_order_item_feed(feed).toPandas()
    existing = set(zip(*[items.toPandas()[c] for c in ("order_id", "order_item_id")]))
    assert got == _sequential_batches(parsed, existing)
    committed = [f for f, (c, _) in got.items() if c]
    appended = parsed[parsed.file_name.isin(committed)][list(LINE_FIELDS)].drop_duplicates()
    assert spark.table(table_name(db, "order_items")).count() == items.count() + len(appended)


def test_feed_parser_odd_fields(spark):
    # Feed rows made up for the test, one malformed field each.
    rows = [
        (1, "ok", "1", "p", "s", "2023-01-02 10:00:00", "12.50", "1.5"),
        (2, "", "1", "p", "s", "2023-01-02 10:00:00", "1", "1"),
        (3, "o", "1.5", "p", "s", "2023-01-02 10:00:00", "1", "1"),
        (4, "o", "one", "p", "s", "2023-01-02 10:00:00", "1", "1"),
        (5, "o", "007", "p" * 51, "s", "2023-01-02 10:00:00", "1", "1"),
        (6, "o", "2", "", "s", "2023/01/02 10:00:00", "1", "1"),
        (7, "o", "2", "p", "s", "2023-02-30 10:00:00", "1", "1"),
        (8, "o", "2", "p", "s", "2023-01-02 10:00:60", "1", "1"),
        (9, "o", "2", "p", "s", "", "12,50", "1"),
        (10, "o", "2", "p", "s", "", "n/a", "1"),
        (11, "o", "2", "p", "s", "", "123456789", "1"),
        (12, "o", "2", "p", "s", "", "1", ""),
        (13, "o", "0", "p", "s", "", "1", ""),
        (14, "o", "2147483648", "p", "s", "", "1", ""),
        (15, "o", "2", "p", "s", "", "1", "1.234"),
        (16, "o", "2", "p", "s", "", "1\n", "1"),
    ]
    df = spark.createDataFrame(
        [(off, None, "f.csv", *rest) for off, *rest in rows],
        "feed_offset bigint, received_at timestamp_ntz, file_name string, order_id string, "
        "order_item_id string, product_id string, seller_id string, shipping_limit_date string, "
        "price string, freight_value string")
    got = {r["feed_offset"]: r for r in loading.load_order_item_feed(df).collect()}
    reasons = {k: v["reject_reason"] for k, v in got.items()}
    assert reasons == {1: None, 2: "order_id", 3: "order_item_id", 4: "order_item_id",
                       5: "product_id", 6: "shipping_limit_date", 7: "shipping_limit_date",
                       8: "shipping_limit_date", 9: "price", 10: "price", 11: "price", 12: None,
                       13: "order_item_id", 14: "order_item_id", 15: "freight_value",
                       16: "price"}
    assert got[5]["order_item_id"] == 7 and got[5]["product_id"] is None
    assert got[12]["freight_value"] is None and got[6]["product_id"] is None
    assert str(got[1]["price"]) == "12.50"
