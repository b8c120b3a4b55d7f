"""Comparison of Spark query results with DuckDB statements over the same extracts."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from marketlens.operators import (
    categories, cleaning, customers, delivery, dictionary, keys, persons, products, quality, sales,
)
from marketlens.plans import loading, pipelines
from marketlens.sources import feed
from marketlens.streaming import feed as feed_stream

EXTRACTS = (
    "customers", "customer_orders", "order_items", "order_payments", "order_reviews",
    "products", "sellers", "geolocation", "category_edges", "discount_requests",
    "order_item_feed",
)
_MODULES = (quality, cleaning, sales, customers, products, categories, keys, delivery, persons, dictionary, loading,
            pipelines, feed, feed_stream)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def statement_for(name: str) -> str | None:
    """The DuckDB statement kept beside a query, found by its upper-case name."""
    const = f"{name.upper()}_SQL"
    for m in _MODULES:
        if hasattr(m, const):
            return getattr(m, const)
    return None


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in EXTRACTS:
        path = f"{root}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def canon(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def compare(spark_df, root: str, sql: str) -> tuple[bool, str]:
    cols, expected = duckdb_rows(root, sql)
    got = [tuple(r) for r in spark_df.collect()]
    if list(spark_df.columns) != cols:
        return False, f"columns {spark_df.columns} != {cols}"
    a, b = canon(got), canon(expected)
    if a == b:
        return True, f"{len(a)} rows"
    extra = [r for r in a if r not in b][:3]
    missing = [r for r in b if r not in a][:3]
    return False, f"spark {len(a)} rows, duckdb {len(b)}; spark-only {extra}; duckdb-only {missing}"
