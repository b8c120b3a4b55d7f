"""Approximate aggregates against exact answers, and the category model's quality."""

import math
import os

import pytest

from marketlens.operators import approx
from marketlens.operators.imputation import holdout_accuracy, impute_missing_categories
from marketlens.sources.extracts import read_extract
from tests import oracle

EXACT_PERSONS = """
SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month,
       count(DISTINCT c.customer_unique_id) AS persons
FROM (SELECT DISTINCT * FROM customer_orders) o
JOIN (SELECT DISTINCT * FROM customers) c ON c.customer_id = o.customer_id
WHERE c.customer_unique_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL
GROUP BY 1
"""

EXACT_BUYERS = """
SELECT i.seller_id, count(*) AS lines, count(DISTINCT c.customer_unique_id) AS buyers
FROM (SELECT DISTINCT * FROM order_items) i
JOIN (SELECT DISTINCT * FROM customer_orders) o ON o.order_id = i.order_id
JOIN (SELECT DISTINCT * FROM customers) c ON c.customer_id = o.customer_id
WHERE c.customer_unique_id IS NOT NULL
GROUP BY 1
"""

DELIVERY_DAYS = """
SELECT upper(trim(c.customer_state)) AS state,
       date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date)
         / 86400e6 AS days
FROM (SELECT DISTINCT * FROM customer_orders) o
JOIN (SELECT DISTINCT * FROM customers) c ON c.customer_id = o.customer_id
WHERE o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL
"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_distinct_persons_within_five_percent(spark, root):
    got = {r["month"]: r["persons"] for r in approx.approx_distinct_persons_per_month(
        read_extract(spark, root, "customer_orders"),
        read_extract(spark, root, "customers")).collect()}
    _, exact = oracle.duckdb_rows(root, EXACT_PERSONS)
    assert set(got) == {m for m, _ in exact}
    for month, n in exact:
        assert abs(got[month] - n) <= 0.05 * n


def test_distinct_buyers_within_five_percent(spark, root):
    got = {r["seller_id"]: (r["lines"], r["buyers"]) for r in approx.approx_seller_distinct_buyers(
        read_extract(spark, root, "customer_orders"), read_extract(spark, root, "order_items"),
        read_extract(spark, root, "customers")).collect()}
    _, exact = oracle.duckdb_rows(root, EXACT_BUYERS)
    assert set(got) == {s for s, _, _ in exact}
    for seller, lines, buyers in exact:
        assert got[seller][0] == lines
        assert abs(got[seller][1] - buyers) <= 0.05 * buyers


def test_delivery_percentiles_within_rank_bounds(spark, root):
    got = {r["state"]: r for r in approx.approx_delivery_days_percentiles(
        read_extract(spark, root, "customer_orders"),
        read_extract(spark, root, "customers")).collect()}
    _, rows = oracle.duckdb_rows(root, DELIVERY_DAYS)
    by_state: dict = {}
    for state, days in rows:
        by_state.setdefault(state, []).append(days)
    assert set(got) == set(by_state)
    for state, values in by_state.items():
        values.sort()
        n = len(values)
        assert got[state]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [k + 1 for k, v in enumerate(values) if v == got[state][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_category_model_form_and_accuracy(spark, data_dir):
    for sf in ("sf0.001", "sf0.1"):
        prods = read_extract(spark, os.path.join(data_dir, sf), "products")
        pred = impute_missing_categories(prods)
        seen = {r[0] for r in prods.where("product_category_name IS NOT NULL")
                .select("product_category_name").distinct().collect()}
        rows = pred.collect()
        assert all(r["predicted_category"] in seen for r in rows)
        expected = prods.where("product_category_name IS NULL OR substring(product_id, -1, 1) "
                               "IN ('0', '1')").count()
        assert len(rows) == expected == len({r["product_id"] for r in rows})
        labelled = {r[0] for r in prods.where("product_category_name IS NOT NULL")
                    .select("product_id").collect()}
        assert all(r["in_holdout"] == (r["product_id"] in labelled) for r in rows)
        acc = holdout_accuracy(pred, prods).collect()[0]
        if acc["n"] >= 500:
            assert acc["accuracy"] >= 0.5
