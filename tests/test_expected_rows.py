"""Reports on small hand-written extracts whose answers follow from their definitions."""

import datetime as dt
from decimal import Decimal

import pytest

from marketlens.operators import categories, cleaning, customers, products, quality
from marketlens.schema import EXTRACT_SCHEMAS


def _ts(month, day):
    return dt.datetime(2024, month, day, 12)


SHOP = {
    "customers": [("c1", "ann", 1, "rio", "RJ"), ("c2", "ann", 1, "rio", "RJ"), ("c3", "bob", 2, "rio", "RJ"),
                  ("c4", "eve", 3, "santos", "SP")],
    "customer_orders": [
        ("o1", "c1", "delivered", _ts(1, 1), None, None, _ts(1, 9), _ts(1, 5)),
        ("o2", "c2", "delivered", _ts(3, 1), None, None, _ts(3, 2), _ts(3, 9)),
        ("o3", "c3", "created", _ts(1, 7), None, None, None, _ts(1, 20)),
        ("o4", "gone", "created", _ts(2, 7), None, None, None, _ts(2, 20))],
    "order_items": [("o1", 1, "p1", "s1", _ts(1, 3), Decimal(10), Decimal(1)),
                    ("o1", 2, "p2", "s1", _ts(1, 3), Decimal(20), Decimal(2)),
                    ("o2", 1, "px", "s2", _ts(3, 3), Decimal(5), None),
                    ("o4", 1, "p1", "s2", _ts(2, 9), Decimal(7), Decimal(1))],
    "order_payments": [("o1", 1, "boleto", 1, Decimal(33)), ("o2", 1, "boleto", 1, Decimal(5)),
                       ("o3", 1, "boleto", 1, Decimal(4))],
    "order_reviews": [("r1", "o1", 2, None, None, _ts(1, 10), None), ("r2", "o1", 5, None, None, _ts(1, 11), None)],
    "products": [("p1", "toys"), ("p2", None)],
    "sellers": [("s1", 1, "rio", "RJ"), ("s2", 2, "rio", "RJ"), ("s3", 3, "rio", "RJ")],
    "category_edges": [("all", None), ("toys", "all"), ("cars", "toys"), ("lost", "nowhere")],
}


@pytest.fixture(scope="module")
def shop(spark):
    def frame(name, rows):
        schema = EXTRACT_SCHEMAS[name]
        return spark.createDataFrame([r + (None,) * (len(schema) - len(r)) for r in rows], schema)

    return {name: frame(name, rows) for name, rows in SHOP.items()}


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_foreign_keys_without_parent(shop):
    got = {tuple(r.asDict().values()) for r in quality.foreign_key_violations(shop).collect()}
    assert len(got) == 2
    assert {v for row in got for v in row if v in ("gone", "px")} == {"gone", "px"}


def test_cohorts_count_persons(shop):
    got = _sorted(customers.customer_cohort_retention(shop["customer_orders"], shop["customers"]))
    # Ann's two records are one person, who returns after two months; the unknown record of o4 stands alone.
    assert ("2024-01", 0, 2, 2) in got and ("2024-01", 2, 2, 1) in got


def test_paths_from_the_roots(spark, shop):
    assert _sorted(categories.category_hierarchy(spark, shop["category_edges"])) == [
        ("all", None, "all", 0, "all"), ("cars", "toys", "all", 2, "all > toys > cars"),
        ("toys", "all", "all", 1, "all > toys")]


def test_subtree_revenue_includes_categories_below(spark, shop):
    assert _sorted(categories.category_subtree_revenue(
        spark, shop["category_edges"], shop["order_items"], shop["products"])) == [
        ("all", 2, Decimal(17)), ("cars", 0, Decimal(0)), ("toys", 2, Decimal(17))]


def test_only_payers_above_their_states_average(shop):
    # The average of RJ is (33 + 5 + 4) / 3 = 14.
    got = customers.above_state_average(shop["customers"], shop["customer_orders"], shop["order_payments"])
    assert [r["customer_id"] for r in got.collect()] == ["c1"]


def test_scorecard_lists_idle_sellers(shop):
    got = {r["seller_id"]: r.asDict() for r in products.seller_scorecard(
        shop["sellers"], shop["order_items"], shop["customer_orders"], shop["order_reviews"]).collect()}
    assert (got["s1"]["lines"], got["s1"]["orders"], got["s1"]["revenue"]) == (2, 1, Decimal(30))
    assert got["s1"]["late_lines"] == 2 and got["s2"]["late_lines"] == 0
    assert got["s3"]["lines"] == 0
    assert 3.5 in got["s1"].values()


def test_the_360_view_keeps_customers_without_orders(shop):
    got = customers.customer_360(shop["customers"], shop["customer_orders"], shop["order_items"],
                                 shop["products"], shop["order_reviews"]).collect()
    # o1 has two lines and two reviews; c4 has no order.
    assert sorted((r["customer_unique_id"], r["order_id"] or "") for r in got) == [
        *[("ann", "o1")] * 4, ("ann", "o2"), ("bob", "o3"), ("eve", "")]


def test_orphans_are_set_apart_with_their_lines(shop):
    orders, lines = cleaning.quarantine_flags(
        shop["customer_orders"], shop["order_items"], shop["customers"], shop["products"])
    assert [r["order_id"] for r in orders.where("reason is not null").collect()] == ["o4"]
    assert sorted(r["order_id"] for r in lines.where("reason is not null").collect()) == ["o2", "o4"]
