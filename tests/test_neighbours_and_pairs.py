"""One pass over a global order, and the pair report that counts few pairs."""

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from marketlens.operators import customers, neighbours, products
from marketlens.operators.neighbours import with_previous
from tests.test_references import filled


@pytest.mark.parametrize("batch", ["7", "10000"])
def test_every_row_meets_the_one_before(spark, batch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    rows = spark.range(1000).select((F.col("id") * 7 % 1000).alias("n"), F.lit("x").alias("same"),
                                    F.when(F.col("id") % 2 == 0, F.col("id")).alias("half"))
    found = with_previous(rows, ["same", "n"], ["n", "half"]).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    half = {r["n"]: r["half"] for r in found}
    assert len(half) == 1000
    assert all(tuple(r["previous"] or (None, None)) == ((r["n"] - 1, half[r["n"] - 1]) if r["n"] else (None, None))
               for r in found)
    assert with_previous(rows.limit(0), ["n"], ["n"]).count() == 0


def test_gaps_of_an_account_with_most_orders(spark, monkeypatch):
    n = F.col("id")
    hot = F.when(n % 10 < 7, "hot").when(n % 10 < 9, F.concat(F.lit("c"), n % 5))
    time = F.to_timestamp_ntz(F.lit("2022-01-01")) + F.make_dt_interval(n / 10)
    orders = filled(spark.range(5000).select(F.concat(F.lit("o"), F.lpad(n.cast("string"), 5, "0")).alias("order_id"),
                                             hot.alias("customer_id"), time.alias("order_purchase_timestamp")),
                    "customer_orders")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    written, write = [], neighbours.cut_lineage
    monkeypatch.setattr(neighbours, "cut_lineage", lambda df: written.append(write(df)) or written[-1])
    gaps = customers.order_gaps(orders.union(orders.limit(50)))
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert written[0].where("customer_id = 'hot'").select("_range").distinct().count() > 3
    totals = {r["customer_id"]: (r["first"], r["days"]) for r in gaps.groupBy("customer_id").agg(
        F.count_if(F.col("gap_days").isNull()).alias("first"), F.sum("gap_days").alias("days")).collect()}
    assert len(totals) == 4 and all(first == 1 for first, _ in totals.values()) and totals["hot"][1] == totals[None][1] == 499


def test_frequent_pairs_without_counting_all(spark, monkeypatch):
    # Eight products are often bought together; each of the others is bought with the first one once.
    orders = [[f"p{i}" for i in range(8) if (n >> i) & 1] for n in range(256)]
    orders += [["p0", f"q{i:04}", f"q{i + 1:04}"] for i in range(0, 3000, 2)] + [["p1", "p1", "q0001"]] * 2 + [["lone"] * 500]
    lines = [(f"o{n}", k, p) for n, order in enumerate(orders) for k, p in enumerate(order)] + [("o3", 99, None)]
    items = filled(spark.createDataFrame(lines, "order_id string, order_item_id int, product_id string"), "order_items")
    expected = Counter(tuple(sorted(pair)) for order in orders for pair in combinations(order, 2) if len(set(pair)) > 1)
    ranked = sorted(((*pair, n) for pair, n in expected.items()), key=lambda r: (-r[2], r[0], r[1]))
    built = []
    count_pairs = products._pair_counts
    monkeypatch.setattr(products, "_pair_counts", lambda rows: built.append(count_pairs(rows)) or built[-1])
    for limit in (1, 20, 28, 29, 10_000):
        assert [tuple(r) for r in products.product_pairs(items, limit).collect()] == ranked[:limit]
        if limit <= 20:
            assert built[-1].count() < 50 < len(expected)
