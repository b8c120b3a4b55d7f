"""Catalog tables, CSV loading and validated appends."""

import os

import pandas as pd
from pyspark.sql import functions as F

from marketlens.plans.loading import append_batch
from marketlens.plans.warehouse import create_catalog_tables, fresh_database, save_table, table_name
from marketlens.schema import CATALOG_TABLES, CUSTOMERS
from marketlens.sources.csv import load_csv
from marketlens.sources.extracts import read_extract


def test_catalog_tables_have_declared_columns(spark):
    db = fresh_database(spark, "test_catalog")
    names = create_catalog_tables(spark, db)
    assert len(names) == len(CATALOG_TABLES)
    cols = {c.name: c.description for c in spark.catalog.listColumns(f"{db}.customers")}
    assert list(cols) == [f.name for f in CUSTOMERS.fields]
    assert cols["customer_unique_id"]
    assert create_catalog_tables(spark, db) == names


def test_csv_round_trip_with_dirty_lines(spark, small_root, tmp_path):
    for table in ("customers", "order_reviews", "order_items"):
        frame = pd.read_parquet(os.path.join(small_root, f"{table}.parquet"))
        path = str(tmp_path / f"{table}.csv")
        frame.to_csv(path, index=False, date_format="%Y-%m-%d %H:%M:%S.%f")
        loaded = load_csv(spark, table, path)
        assert loaded.where("reject_reason = 'malformed'").count() == 0
        expected = read_extract(spark, small_root, table)
        got = loaded.drop("reject_reason")
        # CSV cannot tell an empty string from a missing value; both load as NULL.
        norm = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c)
                if t == "string" else F.col(c) for c, t in expected.dtypes]
        assert got.exceptAll(expected.select(*norm)).count() == 0
        assert expected.select(*norm).exceptAll(got).count() == 0
    # Lines made up for the test: one with a field that is not a number, one city too long.
    bad = tmp_path / "bad.csv"
    bad.write_text("customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,"
                   "customer_state\nc1,u1,notanumber,x,SP\nc2,u2,12,%s,SP\nc3,u3,13,ok,RJ\n"
                   % ("y" * 101))
    reasons = {r["customer_id"]: r["reject_reason"]
               for r in load_csv(spark, "customers", str(bad)).collect()}
    assert reasons == {"c1": "malformed", "c2": "too_long:customer_city", "c3": None}


def test_append_batch_is_all_or_nothing(spark):
    db = fresh_database(spark, "test_append")
    create_catalog_tables(spark, db)
    target = table_name(db, "customers")
    save_table(spark.createDataFrame([("c1", "u1", 1, "x", "SP")], CUSTOMERS), db, "customers")
    good = spark.createDataFrame([("c2", "u2", 2, "y", "RJ")], CUSTOMERS)
    clash = spark.createDataFrame([("c3", "u3", 3, "z", "MG"), ("c1", "u9", 9, "q", "BA")],
                                  CUSTOMERS)
    assert append_batch(spark, db, "customers", good, commit=False).collect()[0]["committed"] \
        is False
    assert spark.table(target).count() == 1
    assert append_batch(spark, db, "customers", clash).collect()[0]["committed"] is False
    assert spark.table(target).count() == 1
    assert append_batch(spark, db, "customers", good).collect()[0]["committed"] is True
    assert sorted(r[0] for r in spark.table(target).collect()) == ["c1", "c2"]
    orders = spark.createDataFrame(
        [("o1", "nobody", "created", None, None, None, None, None)],
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
        "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
        "order_estimated_delivery_date timestamp_ntz")
    out = append_batch(spark, db, "customer_orders", orders,
                       parents={"customers": spark.table(target)}).collect()[0]
    assert (out["orphans"], out["committed"]) == (1, False)
    assert spark.table(table_name(db, "customer_orders")).count() == 0


def test_scale_settings_size_partitions():
    from marketlens.session import scale_settings
    small = scale_settings(10 << 20, cores=8)
    big = scale_settings(100 << 40, cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_csv_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "customers.csv").write_text(
        "customer_unique_id,extra,customer_id,customer_state,customer_city,customer_zip_code_prefix\n"
        "person,x,account,SP,campinas,1234\n")
    row = load_csv(spark, "customers", str(tmp_path / "customers.csv")).first()
    assert (row["customer_id"], row["customer_unique_id"], row["customer_zip_code_prefix"]) == ("account", "person", 1234)
    assert row["reject_reason"] is None
