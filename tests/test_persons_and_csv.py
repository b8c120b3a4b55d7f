"""Person reports, the CSV load and the lateness model on small hand-written inputs."""

import datetime as dt
from decimal import Decimal

import pytest

from marketlens.operators import lateness, persons
from marketlens.plans import jobs
from marketlens.plans.loading import load_csv_extracts
from marketlens.plans.warehouse import fresh_database, table_name
from marketlens.schema import EXTRACT_SCHEMAS
from marketlens.sources.extracts import read_extract

FILES = "file_id long, table_name string, content string"


def _rows(spark, table, *rows):
    """Rows given by their first columns; the rest are NULL."""
    schema = EXTRACT_SCHEMAS[table]
    return spark.createDataFrame([r + (None,) * (len(schema) - len(r)) for r in rows], schema)


def _order(order_id, customer_id, day):
    return order_id, customer_id, "delivered", dt.datetime(2024, 1, day, 12)


@pytest.fixture(scope="module")
def shop(spark):
    customers = _rows(spark, "customers", ("c1", "ann", 100), ("c2", "ann", 200), ("c3", "ann", 100),
                      ("c4", "bob", None), ("c5", None, 5), ("c1", "ann", 100))
    orders = _rows(spark, "customer_orders", _order("o1", "c1", 1), _order("o2", "c1", 2), _order("o3", "c2", 3),
                   _order("o4", "c3", 9), _order("o5", "c4", 5), _order("o6", "c5", 6), ("o7", "c1", "created"),
                   _order("o1", "c1", 1))
    payments = _rows(spark, "order_payments", ("o1", 1, "boleto", 1, Decimal("10.00")),
                     ("o1", 2, "boleto", 1, Decimal("5.50")), ("o3", 1, "boleto", 1, None))
    return customers, orders, payments


def test_places_return_as_a_new_period(shop):
    got = sorted(tuple(r) for r in persons.customer_place_history(*shop[:2]).collect())
    day = {d: dt.datetime(2024, 1, d, 12) for d in (1, 3, 5, 9)}
    assert got == [("ann", 1, 100, day[1], day[3], 2), ("ann", 2, 200, day[3], day[9], 1),
                   ("ann", 3, 100, day[9], None, 1), ("bob", 1, None, day[5], None, 1)]


def test_scores_count_the_persons_who_are_worse(shop):
    got = sorted(tuple(r) for r in persons.customer_rfm_scores(*shop).collect())
    assert got == [("ann", 0, 4, Decimal("15.50"), 3, 3, 3), ("bob", 4, 1, Decimal("0.00"), 1, 1, 1)]


def test_scores_of_no_one(shop):
    customers, orders, payments = shop
    assert persons.customer_rfm_scores(customers.limit(0), orders, payments).count() == 0
    assert persons.customer_place_history(customers.limit(0), orders).count() == 0


def test_csv_records_load_by_header_name(spark):
    sellers = ('seller_state,seller_city,seller_id,seller_zip_code_prefix\r\n'
               'SP,"São ""Zé"",\nnorte",s1,01040\r\n'
               'SP,"",s2,\r\n'
               'SP,x,s3\r\n'
               'SPX,x,s4,1\r\n'
               'SP,x,,1\r\n'
               'SPX,x,,1x\r\n'
               'SP, x ,s1,1\r\n')
    payments = 'order_id,payment_sequential,payment_type,payment_installments,payment_value\no1,1,boleto,1,1.234'
    database = fresh_database(spark, "csv")
    got = load_csv_extracts(spark, spark.createDataFrame(
        [(1, "sellers", sellers), (2, "order_payments", payments), (3, "products", "")], FILES), database)
    assert sorted((r["file_id"], r["fields"] and r["fields"][0] or "", r["reject_reason"] or "")
                  for r in got.collect()) == [
        (1, "", "bad_value:seller_zip_code_prefix"), (1, "", "field_count"), (1, "", "null_key"),
        (1, "s1", ""), (1, "s1", ""), (1, "s2", ""), (1, "s4", "too_long:seller_state"),
        (2, "o1", "bad_value:payment_value")]
    loaded = spark.table(table_name(database, "sellers"))
    assert sorted(map(tuple, loaded.collect()), key=str) == [
        ("s1", 1, " x ", "SP"), ("s1", 1040, 'São "Zé",\nnorte', "SP"), ("s2", None, None, "SP")]
    assert loaded.schema["seller_id"].metadata["comment"] == "Seller"
    assert spark.table(table_name(database, "load_rejects")).count() == 5
    assert spark.table(table_name(database, "products")).count() == 0


def test_whole_workflow_gives_the_same_rows_again(spark, odd_root):
    first = sorted(map(tuple, jobs.refresh_marketplace_from_csv(spark, odd_root).collect()))
    assert len(first) == 55
    assert sorted(map(tuple, jobs.refresh_marketplace_from_csv(spark, odd_root).collect())) == first


def test_lateness_ranks_held_out_orders(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    predictions = jobs.predict_late_deliveries(spark, root)
    assert predictions.where("late_probability is null or late_probability not between 0 and 1").isEmpty()
    assert lateness.ranking_quality(predictions, read_extract(spark, root, "customer_orders")) >= 0.75


def test_lateness_without_delivered_orders(spark, shop):
    customers, orders, _ = shop
    got = lateness.predict_late_deliveries(
        orders, _rows(spark, "order_items"), customers, _rows(spark, "sellers")).collect()
    assert {r["order_id"] for r in got} == {f"o{i}" for i in range(1, 8)}
    assert {r["late_probability"] for r in got} == {0.5}
