"""Hand-built inputs for the rules that the natural Spark call gets wrong.

All ids, names and amounts below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.functions.calendar import week_monday, week_sunday
from marketlens.operators import categories, cleaning, customers, products, quality, sales
from marketlens.schema import (
    CUSTOMERS, ORDER_ITEMS, ORDER_PAYMENTS, ORDERS, PRODUCTS, SELLERS,
)

T = dt.datetime


def orders_df(spark, rows):
    full = [(oid, cid, "delivered", ts, None, None, dlv, est)
            for oid, cid, ts, dlv, est in rows]
    return spark.createDataFrame(full, ORDERS)


def items_df(spark, rows):
    full = [(oid, n, pid, sid, T(2023, 1, 1), Decimal(price), None if fr is None else Decimal(fr))
            for oid, n, pid, sid, price, fr in rows]
    return spark.createDataFrame(full, ORDER_ITEMS)


def payments_df(spark, rows):
    full = [(oid, seq, "credit_card", 1, None if v is None else Decimal(v)) for oid, seq, v in rows]
    return spark.createDataFrame(full, ORDER_PAYMENTS)


def products_df(spark, rows):
    return spark.createDataFrame([(pid, cat, None, None, None, 100, 10, 10, 10)
                                  for pid, cat in rows], PRODUCTS)


def collect_set(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture
def basket(spark):
    o = orders_df(spark, [
        ("o1", "alice", T(2023, 1, 5), None, T(2023, 2, 1)),
        ("o2", "bob", T(2023, 1, 6), None, T(2023, 2, 1)),
        ("o3", None, T(2023, 1, 7), None, T(2023, 2, 1)),
        ("o4", "carol", T(2023, 1, 8), None, T(2023, 2, 1)),
    ])
    p = products_df(spark, [("pe", "electronics"), ("pb", "books"), ("px", "toys")])
    return o, p


def test_not_in_is_null_aware(spark, basket):
    o, p = basket
    # alice buys electronics; bob both; nobody NULL buys books: alice only.
    i = items_df(spark, [("o1", 1, "pe", "s", "10", "1"), ("o2", 1, "pe", "s", "10", "1"),
                         ("o2", 2, "pb", "s", "10", "1"), ("o3", 1, "pe", "s", "10", "1")])
    assert collect_set(customers.bought_a_never_b(o, i, p), "customer_id") == [("alice",)]
    # A NULL buyer of books empties the result.
    i2 = i.unionByName(items_df(spark, [("o3", 2, "pb", "s", "10", "1")]))
    assert customers.bought_a_never_b(o, i2, p).count() == 0
    # With no buyer of books at all, the NULL buyer of electronics survives.
    i3 = items_df(spark, [("o1", 1, "pe", "s", "10", "1"), ("o3", 1, "pe", "s", "10", "1")])
    got = {r[0] for r in customers.bought_a_never_b(o, i3, p).collect()}
    assert got == {"alice", None}


def test_person_variant_ignores_null_customers(spark, basket):
    o, p = basket
    c = spark.createDataFrame([("alice", "u1", 1, "x", "SP"), ("bob", "u2", 1, "x", "SP"),
                               ("carol", "u1", 1, "x", "SP")], CUSTOMERS)
    i = items_df(spark, [("o4", 1, "pe", "s", "10", "1"), ("o2", 1, "pe", "s", "10", "1"),
                         ("o2", 2, "pb", "s", "10", "1"), ("o3", 2, "pb", "s", "10", "1")])
    # carol is re-keyed to alice, the smallest id of person u1.
    assert collect_set(customers.person_bought_a_never_b(o, i, p, c), "customer_id") == \
        [("alice",)]


def test_week_numbers(spark):
    days = spark.createDataFrame([(dt.date(2016, 1, 1),), (dt.date(2017, 1, 1),),
                                  (dt.date(2018, 12, 31),), (dt.date(2021, 1, 3),),
                                  (dt.date(2021, 1, 4),), (dt.date(2020, 12, 31),)], "d date")
    got = {r["d"]: (r["s"], r["m"]) for r in days.select(
        "d", week_sunday(F.col("d")).alias("s"), week_monday(F.col("d")).alias("m")).collect()}
    assert got[dt.date(2016, 1, 1)][0] == 0
    assert got[dt.date(2017, 1, 1)][0] == 1
    assert got[dt.date(2018, 12, 31)][0] == 52
    # Monday-start weeks stay inside the year: 2021-01-03 is week 0, Monday 01-04 week 1.
    assert got[dt.date(2021, 1, 3)][1] == 0
    assert got[dt.date(2021, 1, 4)][1] == 1
    assert got[dt.date(2020, 12, 31)][1] == 53


def test_value_segments_and_discount_tiers(spark):
    o = orders_df(spark, [(f"o{k}", cid, T(2023, 1, 1), None, T(2023, 1, 2))
                          for k, cid in enumerate(["a", "b", "c", "d", "e", "f"])])
    p = payments_df(spark, [("o0", 1, "99.99"), ("o1", 1, "100.00"), ("o2", 1, "500.00"),
                            ("o3", 1, "500.01"), ("o4", 1, None)])
    seg = {r["customer_id"]: r["segment"] for r in customers.customer_lifetime_value(o, p).collect()}
    assert seg == {"a": "Bronze", "b": "Silver", "c": "Silver", "d": "Gold", "e": "Gold"}

    five = orders_df(spark, [(f"x{k}", "five", T(2023, 1, k + 1), None, T(2023, 2, 1))
                             for k in range(5)] +
                     [(f"y{k}", "four", T(2023, 1, k + 1), None, T(2023, 2, 1)) for k in range(4)])
    req = spark.createDataFrame(
        [(1, "nobody", Decimal("900")), (2, "five", Decimal("500.01")), (3, "five", Decimal("500")),
         (4, "four", Decimal("500")), (5, "five", None), (6, None, Decimal("10"))],
        "request_id bigint, customer_id string, order_val decimal(10,2)")
    tiers = {r["request_id"]: r["discount"] for r in customers.discount_tiers(req, five).collect()}
    assert tiers == {1: "15% discount", 2: "10% discount", 3: "5% discount", 4: "0% discount",
                     5: "5% discount", 6: "15% discount"}


def test_payment_totals(spark):
    o = orders_df(spark, [("o1", "a", T(2023, 1, 1), None, T(2023, 1, 2)),
                          ("o2", "a", T(2023, 1, 1), None, T(2023, 1, 2))])
    i = items_df(spark, [("o1", 1, "p", "s", "10.00", None), ("o1", 2, "p", "s", "20.00", "5.00"),
                         ("o2", 1, "p", "s", "10.00", "1.00"), ("o2", 2, "p", "s", "20.00", "1.00")])
    p = payments_df(spark, [("o1", 1, "35.00"), ("o2", 1, "10.00"), ("o2", 2, "11.00"),
                            ("o2", 3, "12.00")])
    # Lines (10, no freight) and (20, 5) against 35: equal with freight as 0, not when skipped.
    assert collect_set(sales.payment_mismatch(o, i, p), "order_id") == [("o2",)]
    assert collect_set(sales.payment_mismatch_skip_null_freight(o, i, p), "order_id") == \
        [("o1",), ("o2",)]
    # Two lines and three payments: lines count three times, payments twice.
    joined = {r["order_id"]: (r["price_total"], r["payment_total"])
              for r in sales.order_totals_joined(o, i, p).collect()}
    assert joined["o2"] == (Decimal("90.00"), Decimal("66.00"))
    mism = {r["order_id"]: (r["item_total"], r["payment_total"])
            for r in quality.dq_payment_mismatch_joined(o, i, p).collect()}
    assert mism["o2"] == (Decimal("96.00"), Decimal("66.00"))
    status = {r["order_id"]: r["status"]
              for r in sales.payment_reconciliation(o, i, p).collect()}
    assert status == {"o1": "match", "o2": "overpaid"}


def test_dense_and_gapped_ranks(spark):
    i = items_df(spark, [("o1", 1, "a", "s1", "50", "0"), ("o2", 1, "b", "s2", "50", "0"),
                         ("o3", 1, "c", "s3", "40", "0"), ("o4", 1, "d", "s4", "30", "0")])
    p = products_df(spark, [("a", "k"), ("b", "k"), ("c", "k"), ("d", "k")])
    top = {r["product_id"]: r["rk"] for r in products.top_products_per_category(i, p, n=3).collect()}
    assert top == {"a": 1, "b": 1, "c": 2, "d": 3}
    assert collect_set(products.nth_product_per_category(i, p, n=2), "product_id") == [("c",)]
    sellers = spark.createDataFrame([("s1", 1, "x", "SP"), ("s2", 1, "x", "SP"),
                                     ("s3", 1, "x", "SP"), ("s4", 1, "x", "SP")], SELLERS)
    assert collect_set(products.top_sellers_per_state(sellers, i), "seller_id") == \
        [("s1",), ("s2",), ("s3",)]


def test_pairs_count_lines(spark):
    i = items_df(spark, [("o1", 1, "A", "s", "1", "0"), ("o1", 2, "A", "s", "1", "0"),
                         ("o1", 3, "B", "s", "1", "0"), ("o1", 4, "B", "s", "1", "0"),
                         ("o1", 5, "B", "s", "1", "0"), ("o2", 1, "A", "s", "1", "0"),
                         ("o2", 2, "B", "s", "1", "0"), ("o2", 3, None, "s", "1", "0")])
    got = products.product_pair_counts(i).collect()
    assert [(r["product_A"], r["product_B"], r["freq"], r["orders"]) for r in got] == \
        [("A", "B", 7, 2)]


def test_month_streaks_and_gaps(spark):
    o = orders_df(spark, [
        ("a1", "jan-mar-may", T(2023, 1, 1), None, T(2023, 1, 2)),
        ("a2", "jan-mar-may", T(2023, 3, 1), None, T(2023, 1, 2)),
        ("a3", "jan-mar-may", T(2023, 5, 1), None, T(2023, 1, 2)),
        ("b1", "nov-dec-jan", T(2022, 11, 30, 23, 59), None, T(2023, 1, 2)),
        ("b2", "nov-dec-jan", T(2022, 12, 1, 0, 1), None, T(2023, 1, 2)),
        ("b3", "nov-dec-jan", T(2023, 1, 15), None, T(2023, 1, 2)),
    ])
    streaks = collect_set(customers.consecutive_month_streaks(o), "customer_id", "longest_streak")
    assert streaks == [("nov-dec-jan", 3)]
    assert collect_set(customers.active_months(o), "customer_id") == \
        [("jan-mar-may",), ("nov-dec-jan",)]
    gaps = {r["order_id"]: r["gap_days"] for r in customers.order_gaps(o).collect()}
    assert gaps["b1"] is None and gaps["b2"] == 1 and gaps["a2"] == 59


def test_city_keys(spark):
    c = spark.createDataFrame(
        [("c1", "u", 1, "São Paulo", "SP"), ("c2", "u", 1, "sao paulo", "SP"),
         ("c3", "u", 1, "SAO PAULO ", "SP"), ("c4", "u", 1, None, "SP"),
         ("c5", "v", 1, "Rio", "RJ")], CUSTOMERS)
    variants = collect_set(quality.city_spelling_variants(c), "city_key", "customer_city", "cnt")
    assert variants == [("SAO PAULO ", "SAO PAULO ", 1), ("SAO PAULO ", "São Paulo", 1),
                        ("SAO PAULO ", "sao paulo", 1)]
    # Keys are not trimmed here: the trailing space makes a city of its own.
    cities = [r[0] for r in quality.dq_distinct_cities(c).collect()]
    assert cities == [None, "Rio", "São Paulo", "SAO PAULO "]
    assert [r[0] for r in quality.dq_distinct_cities(c, limit=2).collect()] == [None, "Rio"]


def test_cleaning_is_idempotent(spark):
    c = spark.createDataFrame(
        [("c2", "u1", 1, "x", "SP"), ("c1", "u1", 2, "y", "RJ"), ("c1", "u1", 2, "y", "RJ"),
         ("c9", None, 3, "z", "MG"), ("c7", None, 4, "w", "BA"), ("c5", "u2", 5, "v", "SP")],
        CUSTOMERS)
    once = cleaning.clean_dedup_customers(c)
    assert collect_set(once, "customer_id", "customer_unique_id") == \
        [("c1", "u1"), ("c5", "u2"), ("c7", None)]
    assert collect_set(cleaning.clean_dedup_customers(once), "customer_id") == \
        collect_set(once, "customer_id")
    g = spark.createDataFrame(
        [(1, Decimal("-1.5"), Decimal("2.0"), "Zeta", "sp"), (1, Decimal("-2.5"), Decimal("3.0"),
                                                              "agua", None),
         (1, Decimal("-2.0"), Decimal("1.0"), None, "SP"), (2, Decimal("0"), Decimal("0"), None,
                                                            None)],
        "geolocation_zip_code_prefix int, geolocation_lat decimal(9,6), "
        "geolocation_lng decimal(9,6), geolocation_city string, geolocation_state string")
    first = cleaning.clean_consolidate_geolocation(g)
    rows = {r[0]: tuple(r)[1:] for r in first.collect()}
    assert rows[1] == (Decimal("-2.5"), Decimal("1.0"), "agua", "SP")
    assert rows[2] == (Decimal("0"), Decimal("0"), None, None)
    again = {r[0]: tuple(r)[1:] for r in cleaning.clean_consolidate_geolocation(first).collect()}
    assert again == rows


def test_seller_customer_distance_matches_haversine(spark, data_dir):
    import math
    import os

    import pandas as pd

    from marketlens.sources.extracts import read_extract
    root = os.path.join(data_dir, "odd")
    names = ("customer_orders", "order_items", "customers", "sellers", "geolocation")
    t = {n: read_extract(spark, root, n) for n in names}
    got = {(r["order_id"], r["order_item_id"]): r for r in products.seller_customer_distance(
        t["customer_orders"], t["order_items"], t["customers"], t["sellers"],
        t["geolocation"]).collect()}
    pts = cleaning.clean_consolidate_geolocation(t["geolocation"]).toPandas() \
        .set_index("geolocation_zip_code_prefix")
    o = t["customer_orders"].toPandas().drop_duplicates("order_id")
    c = t["customers"].toPandas().drop_duplicates("customer_id")
    lines = t["order_items"].toPandas().drop_duplicates(["order_id", "order_item_id"]) \
        .merge(o[["order_id", "customer_id"]], on="order_id") \
        .merge(c[["customer_id", "customer_zip_code_prefix"]], on="customer_id") \
        .merge(t["sellers"].toPandas()[["seller_id", "seller_zip_code_prefix"]], on="seller_id")
    assert len(lines) == len(got)

    def point(prefix):
        if pd.isna(prefix) or prefix not in pts.index:
            return None
        row = pts.loc[prefix]
        return float(row["geolocation_lat"]), float(row["geolocation_lng"])

    for r in lines.itertuples():
        a, b = point(r.seller_zip_code_prefix), point(r.customer_zip_code_prefix)
        d = got[(r.order_id, r.order_item_id)]["distance_km"]
        if a is None or b is None:
            assert d is None
            continue
        p1, p2 = math.radians(a[0]), math.radians(b[0])
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * \
            math.sin(math.radians(b[1] - a[1]) / 2) ** 2
        assert d == pytest.approx(2 * 6371 * math.asin(math.sqrt(h)), rel=1e-9, abs=1e-9)


def test_pairs_of_an_order_cut_into_chunks(spark, monkeypatch):
    lines = [("o1", i, f"p{i % 40:02}") for i in range(60)] + [("o2", 1, "p00"), ("o2", 2, "p01")]
    items = spark.createDataFrame(lines, "order_id string, order_item_id int, product_id string")
    whole = sorted(map(tuple, products.product_pair_counts(items).collect()))
    monkeypatch.setattr(products, "CHUNK_PRODUCTS", 7)
    assert sorted(map(tuple, products.product_pair_counts(items).collect())) == whole
    assert len(whole) == 40 * 39 // 2 and whole[0] == ("p00", "p01", 5, 2)


def test_category_tree_with_over_a_million_paths(spark):
    # Seven layers of eleven categories, each of which lies under all of the layer above.
    layers = [[f"{layer}-{i}" for i in range(11 if layer < 6 else 1)] for layer in range(7)]
    edges = [(c, None) for c in layers[0]]
    edges += [(c, above) for upper, lower in zip(layers, layers[1:]) for c in lower for above in upper]
    paths = categories.category_hierarchy(spark, spark.createDataFrame(edges, "category string, parent_category string"))
    counts = {r["depth"]: r["count"] for r in paths.groupBy("depth").count().collect()}
    assert counts == {d: 11 ** (d + 1) for d in range(6)} | {6: 11 ** 6}
    assert paths.schema["depth"].dataType.simpleString() == "int"


def test_category_paths_end_at_the_depth_limit(spark):
    chain = spark.createDataFrame([("0", None)] + [(str(i + 1), str(i)) for i in range(9)] + [("0", "9")],
                                  "category string, parent_category string")
    assert categories.category_hierarchy(spark, chain, max_depth=4).count() == 5
    assert categories.category_hierarchy(spark, chain).count() == 10
    assert categories.category_hierarchy(spark, chain.limit(0)).count() == 0
