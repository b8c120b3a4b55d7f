"""The whole workflow in one job: load CSV files, audit, clean, and write every report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.loading import load_csv_extracts
from marketlens.plans.pipelines import audit_data_quality, clean_marketplace, publish_analytics_reports
from marketlens.plans.warehouse import table_name
from marketlens.schema import CATALOG_TABLES

CLEANED = ("customers", "customer_orders", "order_items", "products")


def refresh_marketplace(spark: SparkSession, files: DataFrame, discount_requests: DataFrame,
                        raw: str, cleaned: str, reports: str) -> DataFrame:
    """Run all four stages and return ``stage, item, rows``, counted from the written tables.

    The databases ``raw`` (with the audit report), ``cleaned`` and ``reports``
    hold the tables; a later run replaces them.  Reports read the cleaned
    customers, orders, lines and products, and the raw tables otherwise.
    """
    load_csv_extracts(spark, files, raw)
    tables = {t: spark.table(table_name(raw, t)) for t in CATALOG_TABLES}
    tables["geolocation"] = tables["geolocation"].drop("geolocation_id")
    audit = audit_data_quality(spark, tables, raw)
    kept = clean_marketplace(spark, tables, cleaned).where(F.col("outcome") == "kept")
    sources = tables | {t: spark.table(table_name(cleaned, t)) for t in CLEANED}
    written = publish_analytics_reports(spark, sources | {"discount_requests": discount_requests}, reports)

    def counted(rows: DataFrame, item: str) -> DataFrame:
        return rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(item).alias("item"), "rows")

    stages = {
        "load": reduce(DataFrame.union, (counted(tables[t], t) for t in CATALOG_TABLES)),
        "audit": audit.select("check_name", "violations"),
        "clean": kept.select("table_name", "rows").union(
            counted(spark.table(table_name(cleaned, "exceptions")), "exceptions")),
        "report": written.select("report", "rows"),
    }
    return reduce(DataFrame.union, (
        rows.toDF("item", "rows").select(F.lit(stage).alias("stage"), "item", "rows")
        for stage, rows in stages.items()))
