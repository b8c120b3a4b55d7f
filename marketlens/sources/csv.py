"""Loading CSV extracts into the declared schemas.

The reader applies the declared schema instead of inferring one, keeps
malformed lines in a corrupt-record column instead of failing the job, and
marks over-long text, so the load never stops on dirty input and never
drops a row silently.  Review text may hold quoted line breaks, so the files
of that extract are cut into records first, as ``csv_records.py`` describes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketlens.schema import EXTRACT_SCHEMAS, TEXT_LIMITS
from marketlens.sources.csv_records import read_records

CORRUPT = "_corrupt_record"
MULTILINE_EXTRACTS = frozenset({"order_reviews"})


def _parsed(records: DataFrame, schema: StructType, header: list[str], options: dict[str, str]) -> DataFrame:
    """``records`` as columns; fails if a file has another header."""
    names = F.from_csv("record", ", ".join(f"_{i} string" for i in range(len(header) + 1)), {"escape": '"'})
    same = F.array(*(names[f"_{i}"] for i in range(len(header)))) == F.array(*map(F.lit, header))
    is_row = F.when(~F.col("header"), True).when(same & names[f"_{len(header)}"].isNull(), False).otherwise(
        F.raise_error(F.concat(F.lit("The header differs from that of other files: "), "file")).cast("boolean"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    return records.where(is_row).select(F.from_csv("record", fields, {**options, "multiLine": "true"}).alias("row")).select("row.*")


def load_csv(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Rows of a CSV extract typed by its declared schema, plus ``reject_reason``.

    ``reject_reason`` is 'malformed' for a line that does not fit the schema
    and 'too_long:COLUMN' for the first column over its declared length;
    NULL otherwise.  An empty field reads as NULL.

    Columns are found by their names in the header, in any order; columns that
    the schema lacks are left out.  All files under ``path`` must have the same
    header, else the read fails instead of mixing up columns.
    """
    schema = EXTRACT_SCHEMAS[table]
    header = spark.read.option("header", True).option("escape", '"').csv(path).columns
    if missing := sorted(set(schema.names) - set(header)):
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    found = [schema[c] if c in schema.names else StructField(c, StringType()) for c in header]
    with_corrupt = StructType([*found, StructField(CORRUPT, StringType())])
    options = {"escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
               "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]"}
    if table in MULTILINE_EXTRACTS:
        df = _parsed(read_records(spark, path), with_corrupt, header, options)
    else:
        df = spark.read.schema(with_corrupt).options(header=True, enforceSchema=False, **options).csv(path)
    reason = F.when(F.col(CORRUPT).isNotNull(), F.lit("malformed"))
    for col, limit in TEXT_LIMITS.get(table, {}).items():
        reason = reason.when(F.length(F.col(col)) > limit, F.lit(f"too_long:{col}"))
    return df.select(*[f.name for f in schema.fields], reason.alias("reject_reason"))
