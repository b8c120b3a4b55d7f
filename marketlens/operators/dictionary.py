"""The data dictionary: what each column means and what it really holds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from marketlens.schema import CATALOG_TABLES, EXTRACT_SCHEMAS


def _profile(table: str, rows: DataFrame) -> DataFrame:
    """One row per column, from one aggregate over all rows and one over distinct values."""
    fields = EXTRACT_SCHEMAS[table].fields

    def shown(value: Column, dtype) -> Column:
        text = value.cast("string")
        return F.substring(text, 1, 19) if isinstance(dtype, TimestampNTZType) else text

    totals = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        *(a.alias(f"{name}_{i}") for i, f in enumerate(fields, 1)
          for name, a in (("n", F.count(f.name)), ("low", F.min(f.name)), ("high", F.max(f.name)))))
    described = totals.select("rows", F.inline(F.array(*(F.struct(
        F.lit(f.name).alias("column_name"), F.lit(i).alias("position"),
        F.lit(f.metadata["comment"]).alias("description"),
        (F.col("rows") - F.col(f"n_{i}")).alias("nulls"),
        shown(F.col(f"low_{i}"), f.dataType).alias("smallest"),
        shown(F.col(f"high_{i}"), f.dataType).alias("largest")) for i, f in enumerate(fields, 1)))))
    # Equal values of a column have equal texts, so all columns share one distinct pass.
    values = rows.select(F.posexplode(F.array(*(F.col(f.name).cast("string") for f in fields)))
                         .alias("place", "value")).where(F.col("value").isNotNull()).distinct()
    distinct = values.groupBy((F.col("place") + 1).alias("position")).agg(
        F.count(F.lit(1)).alias("distinct_values"))
    return described.join(distinct, "position", "left").select(
        F.lit(table).alias("table_name"), "column_name", "position", "description", "rows", "nulls",
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"), "smallest", "largest")


def data_dictionary(tables: dict[str, DataFrame]) -> DataFrame:
    """Meaning, NULLs, exact distinct values and range of every column of the eight extracts.

    Every raw row counts.  The smallest and largest values are found by value
    (text bytewise) and shown as text, times without fractions of a second.
    """
    return reduce(DataFrame.unionByName, (_profile(t, tables[t]) for t in CATALOG_TABLES))


def _column_sql(table: str, position: int, name: str, comment: str, timed: bool) -> str:
    low, high = (f"CAST({f}({name}) AS VARCHAR)" for f in ("min", "max"))
    if timed:
        low, high = f"left({low}, 19)", f"left({high}, 19)"
    return (f"SELECT '{table}' AS table_name, '{name}' AS column_name, {position} AS position, "
            f"'{comment}' AS description, count(*) AS rows, count(*) - count({name}) AS nulls, "
            f"count(DISTINCT {name}) AS distinct_values, {low} AS smallest, {high} AS largest FROM {table}")


PUBLISH_DATA_DICTIONARY_SQL = "\nUNION ALL\n".join(
    _column_sql(t, i, f.name, f.metadata["comment"], isinstance(f.dataType, TimestampNTZType))
    for t in CATALOG_TABLES for i, f in enumerate(EXTRACT_SCHEMAS[t].fields, 1))
