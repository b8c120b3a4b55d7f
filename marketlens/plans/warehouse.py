"""Where jobs write: a catalog database located in the session's warehouse.

Jobs that publish tables write managed tables into a database.  Each call of
``fresh_database`` creates a new, uniquely named database under the shared
warehouse folder the session names (``spark.sql.warehouse.dir``), so runs
never collide and nothing written earlier is touched.  Replacing a table in
a given database is left to Spark's table semantics (``saveAsTable`` with
mode ``overwrite``, ``ALTER TABLE ... RENAME``).
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from marketlens.schema import CATALOG_TABLES, EXTRACT_SCHEMAS, GEOLOCATION


def fresh_database(spark: SparkSession, purpose: str) -> str:
    """Create an empty database for one run of ``purpose`` and return its name."""
    name = f"ml_{purpose}_{uuid.uuid4().hex[:12]}"
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{base}/marketlens/{name}'")
    return name


def lasting_database(spark: SparkSession, purpose: str) -> str:
    """The database that every run for ``purpose`` writes to, created by the first one.

    Its folder is a new one each time the catalog does not know the database,
    so files of an earlier catalog are never touched.
    """
    name = f"ml_{purpose}"
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{base}/marketlens/{name}_{uuid.uuid4().hex[:12]}'")
    return name


def table_name(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def save_table(df: DataFrame, database: str, table: str, mode: str = "overwrite",
               bucket_by: tuple[int, str] | None = None, **options: str) -> str:
    """Write ``df`` as managed table ``database.table`` and return its qualified name.

    ``bucket_by=(n, column)`` lays the table out in ``n`` hash buckets of
    ``column``, sorted within each bucket.  ``options`` go to the writer.
    """
    name = table_name(database, table)
    writer = df.write.mode(mode).options(**options)
    if bucket_by is not None:
        n, col = bucket_by
        writer = writer.bucketBy(n, col).sortBy(col)
    writer.saveAsTable(name)
    return name


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints (``spark.checkpoint.dir``)."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    return folder.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once under the session's checkpoint folder and return it read back.

    The written files cut the lineage: later stages, and any task re-run
    after a lost executor, read them instead of recomputing the plan.  A
    reliable ``checkpoint()`` does the same but stores uncompressed
    serialized rows; compressed Parquet costs less I/O on large inputs and is
    read back column-pruned.  Most of the bytes are hexadecimal ids, which
    zstd halves and the default codec leaves as they are.
    """
    spark = df.sparkSession
    path = f"{checkpoint_folder(spark)}/marketlens/{uuid.uuid4().hex}"
    df.write.parquet(path, compression="zstd")
    return spark.read.parquet(path)


def create_catalog_tables(spark: SparkSession, database: str) -> list[str]:
    """Create the eight declared tables, empty, with column descriptions; return their names.

    Existing tables are left as they are, so the call is safe to repeat.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    for t in CATALOG_TABLES:
        schema = GEOLOCATION if t == "geolocation" else EXTRACT_SCHEMAS[t]
        name = table_name(database, t)
        if not spark.catalog.tableExists(f"{database}.{t}"):
            spark.catalog.createTable(f"{database}.{t}", source="parquet", schema=schema)
        names.append(name)
    return names


def fill_catalog_tables(spark: SparkSession, rows: dict[str, DataFrame], database: str) -> None:
    """Put ``rows`` into the eight declared tables of ``database`` in place of what these hold."""
    names = dict(zip(CATALOG_TABLES, create_catalog_tables(spark, database), strict=True))

    def fill(table: str) -> None:
        columns = spark.table(names[table]).columns
        rows[table].select(*columns).write.insertInto(names[table], overwrite=True)

    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(fill, CATALOG_TABLES))


def replace_table(spark: SparkSession, df: DataFrame, database: str, table: str,
                  backup: str) -> str:
    """Swap ``df`` in as ``database.table``, keeping the current table as ``backup``.

    The new rows are written under a staging name first; only a complete
    write is renamed into place, so a failure leaves the current table as it
    was.  The two renames are catalog operations, done one after the other;
    if the second fails, the first is undone.
    """
    staging = f"{table}__staging"
    save_table(df, database, staging)
    current = table_name(database, table)
    spark.sql(f"ALTER TABLE {current} RENAME TO {table_name(database, backup)}")
    try:
        spark.sql(f"ALTER TABLE {table_name(database, staging)} RENAME TO {current}")
    except Exception:
        spark.sql(f"ALTER TABLE {table_name(database, backup)} RENAME TO {current}")
        raise
    return current
