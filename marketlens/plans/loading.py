"""Loading extracts into the declared tables, and appending landed feed files.

``load_typed_extracts`` validates every raw row against the declared keys and
text limits, writes accepted rows to typed tables and quarantines the rest
with their reason.  ``append_feed_batches`` applies landed feed files to the
order-line table one file at a time, all or nothing per file.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.keys import assign_geolocation_ids
from marketlens.plans.warehouse import (
    checkpoint_folder, cut_lineage, fill_catalog_tables, save_table, table_name,
)
from marketlens.schema import (
    CATALOG_TABLES, EXTRACT_SCHEMAS, FOREIGN_KEYS, PRIMARY_KEYS, TEXT_LIMITS,
)
from marketlens.sources.csv_texts import parse_files, typed_rows
from marketlens.sources.feed import LINE_FIELDS, parse_feed


def reject_reason(table: str, columns: list[str]):
    """Why a raw row of ``table`` cannot be loaded, or NULL.

    'null_key' when a primary-key column is NULL; otherwise 'too_long:COL'
    for the first column, in table order, longer than its declared limit in
    characters (code points, nothing trimmed).
    """
    checks = []
    keys = PRIMARY_KEYS.get(table, ())
    if keys:
        checks.append((reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys]),
                       "null_key"))
    limits = TEXT_LIMITS.get(table, {})
    for c in columns:
        if c in limits:
            checks.append((F.length(F.col(c)) > F.lit(limits[c]), f"too_long:{c}"))
    reason = F.lit(None).cast("string")
    for cond, label in reversed(checks):
        reason = F.when(F.coalesce(cond, F.lit(False)), F.lit(label)).otherwise(reason)
    return reason


def load_typed_extracts(spark: SparkSession, tables: dict[str, DataFrame],
                        database: str) -> DataFrame:
    """Write the eight declared tables and a ``load_rejects`` table; return reject counts.

    Accepted rows keep their repeats and orphans (audits find those later);
    geolocation rows get dense ``geolocation_id`` values.  Returns
    ``table_name, reason, rejected`` for every table and reason with a reject.
    """
    rejects, accepted = [], {}
    for name in CATALOG_TABLES:
        raw = tables[name]
        cols = [f.name for f in EXTRACT_SCHEMAS[name].fields]
        tagged = raw.select(*cols).withColumn("_reason", reject_reason(name, cols))
        accepted[name] = tagged.where(F.col("_reason").isNull()).drop("_reason")
        if name == "geolocation":
            accepted[name] = assign_geolocation_ids(accepted[name])
        rejects.append(
            tagged.where(F.col("_reason").isNotNull()).select(
                F.lit(name).alias("table_name"), F.col("_reason").alias("reason"),
                F.to_json(F.struct(*cols)).alias("row_json"))
        )
    fill_catalog_tables(spark, accepted, database)
    quarantine = save_table(reduce(DataFrame.unionByName, rejects), database, "load_rejects")
    return spark.table(quarantine).groupBy("table_name", "reason") \
        .agg(F.count(F.lit(1)).alias("rejected"))


def _reject_sql() -> str:
    parts = []
    for name in CATALOG_TABLES:
        cols = [f.name for f in EXTRACT_SCHEMAS[name].fields]
        whens = []
        keys = PRIMARY_KEYS.get(name, ())
        if keys:
            whens.append(f"WHEN {' OR '.join(f'{k} IS NULL' for k in keys)} THEN 'null_key'")
        for c in cols:
            if c in TEXT_LIMITS.get(name, {}):
                whens.append(f"WHEN length({c}) > {TEXT_LIMITS[name][c]} THEN 'too_long:{c}'")
        parts.append(f"SELECT '{name}' AS table_name, CASE {' '.join(whens)} END AS reason "
                     f"FROM {name}")
    return ("SELECT table_name, reason, count(*) AS rejected FROM ("
            + " UNION ALL ".join(parts) + ") WHERE reason IS NOT NULL GROUP BY 1, 2")


LOAD_TYPED_EXTRACTS_SQL = _reject_sql()


def load_csv_extracts(spark: SparkSession, files: DataFrame, database: str) -> DataFrame:
    """Load CSV files, one per row of ``files``, into the eight declared tables.

    Accepted records go to their tables, rejected ones with their reason to
    ``load_rejects``; a later run into the same database replaces both.
    Returns every record: ``file_id, table_name, fields, reject_reason``.
    """
    records = cut_lineage(parse_files(files))
    accepted = {t: typed_rows(records, t) for t in CATALOG_TABLES}
    accepted["geolocation"] = assign_geolocation_ids(accepted["geolocation"])
    fill_catalog_tables(spark, accepted, database)
    save_table(records.where(F.col("reject_reason").isNotNull()), database, "load_rejects")
    return records


def load_order_item_feed(feed: DataFrame) -> DataFrame:
    """Every feed row parsed, with the first failing field in ``reject_reason``."""
    return parse_feed(feed)


def _batch_checks(parsed: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Per batch: raw rows, its order, and the first reason found in the batch alone.

    Reasons: 'invalid_row', then 'conflicting_rows' (two rows of the batch
    share a key with different values), then 'existing_key' (a key already in
    the table before any batch).  Batches with none of these are candidates.
    """
    line = list(LINE_FIELDS)
    rows = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("feed_offset").alias("first_offset"),
        F.max(F.col("reject_reason").isNotNull().cast("int")).alias("_invalid"),
    )
    distinct_lines = parsed.where(F.col("reject_reason").isNull()) \
        .select("file_name", *line).distinct()
    conflicts = (
        distinct_lines.groupBy("file_name", "order_id", "order_item_id")
        .agg(F.count(F.lit(1)).alias("_versions"))
        .where(F.col("_versions") > 1)
        .select("file_name").distinct().withColumn("_conflict", F.lit(1))
    )
    known = (
        distinct_lines.select("file_name", "order_id", "order_item_id")
        .join(existing_keys, ["order_id", "order_item_id"], "left_semi")
        .select("file_name").distinct().withColumn("_existing", F.lit(1))
    )
    return (
        rows.join(conflicts, "file_name", "left").join(known, "file_name", "left")
        .withColumn(
            "reason",
            F.when(F.col("_invalid") == 1, F.lit("invalid_row"))
            .when(F.col("_conflict").isNotNull(), F.lit("conflicting_rows"))
            .when(F.col("_existing").isNotNull(), F.lit("existing_key")),
        )
        .select("file_name", "rows", "first_offset", "reason")
    )


def resolve_batch_order(candidates: DataFrame, holdings: DataFrame) -> DataFrame:
    """Decide, in batch order, which candidate batches commit.

    A candidate commits unless an earlier *committed* batch holds one of its
    keys.  ``candidates`` is ``file_name, first_offset``; ``holdings`` is one
    row per (file_name, first_offset, order_id, order_item_id) for the keys
    held by two or more candidates; other keys never block anything.

    Each round works per key, never per pair of files, and only on files that
    are still undecided.  A file commits when it is the earliest of these for
    each of its keys; every other file with one of these keys is then rejected,
    and both leave the round's table, so a long chain of files that block each
    other costs as much as its open part.  The earliest undecided file is
    always decided, so the loop ends.  Decisions are written as they are made.
    """
    key = ["order_id", "order_item_id"]
    spark = candidates.sparkSession
    folder = f"{checkpoint_folder(spark)}/marketlens/{uuid.uuid4().hex}"
    candidates.join(holdings.select("file_name").distinct(), "file_name", "left_anti").select(
        "file_name", F.lit(True).alias("committed")).write.parquet(folder)
    undecided, left = holdings, holdings.count()
    while left:
        earliest = undecided.groupBy(*key).agg(F.min("first_offset").alias("_earliest"))
        held = cut_lineage(undecided.join(earliest, key))
        is_earliest = F.col("first_offset") == F.col("_earliest")
        ready = held.groupBy("first_offset").agg(F.bool_and(is_earliest).alias("_ready")).where("_ready").select(
            F.col("first_offset").alias("_earliest"), "_ready")
        # True for a file that commits, false for one that such a file blocks, else NULL.
        decided = cut_lineage(held.join(ready, "_earliest", "left").groupBy("file_name").agg(
            F.max(F.when(F.col("_ready"), is_earliest)).alias("committed")))
        decided.where("committed is not null").write.mode("append").parquet(folder)
        undecided = cut_lineage(undecided.join(decided.where("committed is null"), "file_name", "left_semi"))
        before, left = left, undecided.count()
        if left == before:
            raise RuntimeError(f"feed files with {left} keys cannot be ordered; their first offsets are not distinct")
    return spark.read.parquet(folder)


def append_feed_batches(spark: SparkSession, feed: DataFrame, database: str,
                        table: str = "order_items") -> DataFrame:
    """Append each landed feed file to ``database.table`` only if the whole file is acceptable.

    Files are batches applied in order of their smallest feed_offset.  A
    batch is rejected for 'invalid_row', 'conflicting_rows' or 'existing_key'
    (a key already in the table or in an earlier committed batch); a rejected
    batch writes nothing.  Returns ``file_name, rows, committed, reason``.

    The per-file checks are set operations over all files at once.  Only the
    dependence on earlier *committed* batches is resolved in rounds, over the
    keys that two or more candidate files hold; all committed rows are then
    appended in one write.
    """
    target = table_name(database, table)
    existing = spark.table(target).select("order_id", "order_item_id").distinct()
    parsed = cut_lineage(parse_feed(feed))
    checks = cut_lineage(_batch_checks(parsed, existing))
    candidates = checks.where(F.col("reason").isNull()).select("file_name", "first_offset")
    cand_keys = (
        parsed.join(candidates, "file_name", "left_semi")
        .select("file_name", "order_id", "order_item_id").distinct()
    )
    shared = cand_keys.groupBy("order_id", "order_item_id").agg(
        F.count(F.lit(1)).alias("_holders")).where(F.col("_holders") > 1).drop("_holders")
    holdings = cut_lineage(
        cand_keys.join(shared, ["order_id", "order_item_id"], "left_semi")
        .join(candidates, "file_name"))
    decided = resolve_batch_order(candidates, holdings)
    committed = decided.where(F.col("committed")).select("file_name")
    rows = (
        parsed.join(committed, "file_name", "left_semi")
        .select(*LINE_FIELDS).distinct()
    )
    cols = spark.table(target).columns
    rows.select(*cols).write.mode("append").insertInto(target)
    return (
        checks.join(decided, "file_name", "left")
        .select(
            "file_name", "rows",
            F.coalesce(F.col("committed"), F.lit(False)).alias("committed"),
            F.when(F.col("reason").isNotNull(), F.col("reason"))
            .when(~F.coalesce(F.col("committed"), F.lit(False)), F.lit("existing_key"))
            .alias("reason"),
        )
    )


def append_batch(spark: SparkSession, database: str, table: str, rows: DataFrame,
                 parents: dict[str, DataFrame] | None = None, commit: bool = True) -> DataFrame:
    """Append ``rows`` to ``database.table`` only if the batch keeps the table's keys valid.

    The batch is checked against the table's declared primary key (NULL or
    repeated keys, within the batch or against the table) and, for each
    declared reference whose parent is given in ``parents``, against that
    parent.  Nothing is written when a check fails or ``commit`` is false.
    Returns one row: ``rows, key_violations, orphans, committed``.
    """
    target = spark.table(table_name(database, table))
    batch = cut_lineage(rows.select(*target.columns))
    keys = list(PRIMARY_KEYS.get(table, ()))
    violations = batch.limit(0).select(F.lit(1).alias("x"))
    if keys:
        combined = target.select(*keys).unionByName(batch.select(*keys))
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        violations = combined.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")) \
            .where((F.col("n") > 1) | any_null).select(F.lit(1).alias("x"))
    orphan_parts = [batch.limit(0).select(F.lit(1).alias("x"))]
    for child, col, parent, pcol in FOREIGN_KEYS:
        if child == table and parents and parent in parents:
            orphan_parts.append(
                batch.where(F.col(col).isNotNull())
                .join(parents[parent].select(F.col(pcol).alias(col)), col, "left_anti")
                .select(F.lit(1).alias("x")))
    orphans = reduce(DataFrame.unionByName, orphan_parts)
    n_rows, n_bad, n_orphans = batch.count(), violations.count(), orphans.count()
    ok = commit and n_bad == 0 and n_orphans == 0
    if ok:
        batch.write.mode("append").insertInto(table_name(database, table))
    return spark.createDataFrame(
        [(n_rows, n_bad, n_orphans, ok)],
        "rows bigint, key_violations bigint, orphans bigint, committed boolean")
