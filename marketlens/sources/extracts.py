"""Reading raw extracts and collapsing their exact copies.

The raw extracts repeat some rows exactly.  For the keyed extracts, rows that
agree on the declared key are copies, so de-duplicating the key plus the
columns a query needs gives the same rows as de-duplicating whole rows while
reading only those columns.  The de-duplication hash-partitions by the first
key column, which is the column the next join uses: orders, lines and
payments all come out partitioned by ``order_id`` and join without another
exchange.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from marketlens.schema import EXTRACT_SCHEMAS

# Extracts whose rows agree on these columns only as exact copies.
COPY_KEYS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id",),
    "customer_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
}

# Extracts that never hold the same row twice.
ROWS_ONCE: frozenset[str] = frozenset(
    {"order_reviews", "products", "sellers", "discount_requests", "order_item_feed"}
)


def extract_path(root: str, name: str) -> str:
    """Location of extract ``name`` under a folder of Parquet extracts."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw extract, columns in declared order."""
    df = spark.read.parquet(extract_path(root, name))
    schema = EXTRACT_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[f.name for f in schema.fields])


def read_extracts(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: read_extract(spark, root, n) for n in names}


def distinct_rows(df: DataFrame, table: str | None = None,
                  columns: Iterable[str] | None = None) -> DataFrame:
    """Rows of extract ``table`` with exact copies collapsed, projected to ``columns``.

    For keyed extracts the key is kept next to ``columns``: copies agree on
    the key, so de-duplicating the projection equals de-duplicating whole
    rows while reading only the needed columns.  A single-column key is
    de-duplicated on the key alone, which hash-partitions the result by the
    column the next join uses (orders by order_id, customers by
    customer_id).  Either way the aggregate combines partially before its
    exchange, so even a huge group of copies collapses on the map side.
    Extracts that never repeat a row are only projected; any other table is
    de-duplicated whole before the projection, which may then hold repeats.
    """
    cols = list(columns) if columns is not None else None
    if table in COPY_KEYS:
        key = list(COPY_KEYS[table])
        if cols is not None:
            df = df.select(*(key + [c for c in cols if c not in key]))
        if len(key) == 1:
            return df.dropDuplicates(key)
        return df.distinct()
    if table in ROWS_ONCE:
        return df.select(*cols) if cols is not None else df
    df = df.distinct()
    return df.select(*cols) if cols is not None else df
