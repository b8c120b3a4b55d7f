"""Reading CSV extracts that landed as rows of a table, one file per row.

Splitting a file into records needs its quoting from the start, so each file
is read by one task, a record at a time; all checks and conversions after that
are column expressions over records.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegerType, TimestampNTZType

from marketlens.schema import CATALOG_TABLES, EXTRACT_SCHEMAS, PRIMARY_KEYS, TEXT_LIMITS
from marketlens.sources.feed import parse_time

_RECORDS_AT_ONCE = 20_000


def read_records(content: str, columns: list[str]) -> Iterator[list[str | None] | None]:
    """Every record after the header as texts in the order of ``columns``.

    An empty field and a column that the header lacks are None.  A record with
    more or fewer fields than the header gives None as a whole.
    """
    csv.field_size_limit(2 ** 31 - 1)
    records = csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
    header = next(records, [])
    places = [header.index(c) if c in header else None for c in columns]
    for record in records:
        if len(record) == len(header):
            yield [record[p] or None if p is not None else None for p in places]
        else:
            yield None


def typed(text: Column, dtype: DataType) -> Column:
    """A field's text as a value of a declared type; NULL if it is not written as one."""
    if isinstance(dtype, IntegerType):
        return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast(dtype))
    if isinstance(dtype, DecimalType):
        return F.when(text.rlike(rf"^-?[0-9]+(\.[0-9]{{1,{dtype.scale}}})?\z"), text.try_cast(dtype))
    return parse_time(text) if isinstance(dtype, TimestampNTZType) else text


def _reason(table: str) -> Column:
    """Why a record of ``table`` cannot be loaded, the first that applies, or NULL."""
    fields = EXTRACT_SCHEMAS[table].fields
    text = {f.name: F.get("fields", F.lit(i)) for i, f in enumerate(fields)}
    keys, limits = PRIMARY_KEYS.get(table, ()), TEXT_LIMITS[table]
    checks = [
        (F.col("fields").isNull(), "field_count"),
        *((text[f.name].isNotNull() & typed(text[f.name], f.dataType).isNull(), f"bad_value:{f.name}")
          for f in fields if f.name not in limits),
        (reduce(Column.__or__, (text[k].isNull() for k in keys), F.lit(False)), "null_key"),
        *((F.length(text[f.name]) > limits[f.name], f"too_long:{f.name}") for f in fields if f.name in limits),
    ]
    return F.coalesce(*(F.when(failed, F.lit(label)) for failed, label in checks))


def parse_files(files: DataFrame) -> DataFrame:
    """``file_id``, ``table_name``, ``fields``, ``reject_reason`` for every record of every file.

    ``files`` has ``file_id``, ``table_name`` and ``content``.  ``fields`` are
    the texts in the declared order of the extract, whatever the file's own.
    """
    columns = {t: EXTRACT_SCHEMAS[t].names for t in CATALOG_TABLES}

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_id, table, content in batch.itertuples(index=False):
                for records in batched(read_records(content, columns[table]), _RECORDS_AT_ONCE):
                    yield pd.DataFrame({"file_id": file_id, "table_name": table, "fields": records})

    records = files.select("file_id", "table_name", "content").mapInPandas(
        split, "file_id long, table_name string, fields array<string>")
    reason = F.coalesce(*(F.when(F.col("table_name") == t, _reason(t)) for t in CATALOG_TABLES))
    return records.withColumn("reject_reason", reason)


def typed_rows(records: DataFrame, table: str) -> DataFrame:
    """The accepted records of one extract, in its declared columns and types."""
    return records.where((F.col("table_name") == table) & F.col("reject_reason").isNull()).select(
        *(typed(F.get("fields", F.lit(i)), f.dataType).alias(f.name)
          for i, f in enumerate(EXTRACT_SCHEMAS[table].fields)))
