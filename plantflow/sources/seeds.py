"""Seeding the raw tables, CSV export and import, and reads with a CSV fallback."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantflow import schemas
from plantflow.sources.warehouse import Warehouse

# CSV dialect that keeps every value intact: quotes are doubled, outer blanks
# are kept, NULL is an empty unquoted field and the empty string is "".
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "multiLine": "true",
    "encoding": "UTF-8",
}

CSV_MODES = {"overwrite": "overwrite", "if_absent": "ignore"}

# On read, a quoted empty field first becomes this marker, so that it is not
# confused with the unquoted empty field that stands for NULL.
_EMPTY_MARK = "\u0000"

REPORT_SCHEMA = "table_name string, action string, row_count bigint"


def export_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as CSV files with a header line.

    ``mode`` is 'overwrite' (replace what the path holds) or 'if_absent' (leave
    an existing path unchanged, as for the fact seed).
    """
    df.write.mode(CSV_MODES[mode]).options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by ``export_csv``, matching columns by header name."""
    raw = spark.read.options(**{**_CSV_OPTIONS, "emptyValue": _EMPTY_MARK}).option("inferSchema", "false").csv(path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    text = {f.name: F.when(raw[f.name] == _EMPTY_MARK, F.lit("")).otherwise(raw[f.name]) for f in schema.fields}
    return raw.select(*[text[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def bootstrap_tables(spark: SparkSession, store: Warehouse, seeds: Mapping[str, DataFrame]) -> DataFrame:
    """Seed each raw table that is missing or empty; leave populated tables alone.

    Returns ``table_name, action ('seeded' or 'kept'), row_count``.
    """
    report = []
    for name in schemas.RAW_TABLES:
        if store.is_empty(name):
            store.replace_with_batch(name, seeds[name], "seed")  # an empty batch may be there already
            action = "seeded"
        else:
            action = "kept"
        report.append((name, action, store.read(name, schemas.RAW_TABLES[name]).count()))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def load_seeds(spark: SparkSession, store: Warehouse, seed_paths: Mapping[str, str]) -> DataFrame:
    """Replace each raw table with its CSV seed, read with the table's schema.

    Returns ``table_name, row_count``.
    """
    report = []
    for name, schema in schemas.RAW_TABLES.items():
        seed = read_csv(spark, seed_paths[name], schema)
        stored = store.replace_with_batch(name, seed, "seed")
        report.append((name, stored.count()))
    return spark.createDataFrame(report, "table_name string, row_count bigint")


DIMENSIONS = ["machine_list", "operator_list", "status_table"]


def read_with_fallback(
    spark: SparkSession,
    read_primary: Callable[[str], DataFrame],
    csv_dir: str,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Read the three dimensions from the primary store, else all from CSV.

    All three come from one source. A primary read counts as failed when it
    raises while reading; then every table is read from ``<csv_dir>/<name>``.
    If that fails too, the error propagates: there is no partial result.
    Returns the tables and a report ``table_name, source, row_count``.
    """
    try:
        tables = {n: read_primary(n) for n in DIMENSIONS}
        counts = {n: df.count() for n, df in tables.items()}
        source = "primary"
    except (PySparkException, Py4JJavaError, OSError):
        tables = {n: read_csv(spark, f"{csv_dir.rstrip('/')}/{n}", schemas.RAW_TABLES[n]) for n in DIMENSIONS}
        counts = {n: df.count() for n, df in tables.items()}
        source = "csv"
    report = spark.createDataFrame(
        [(n, source, counts[n]) for n in DIMENSIONS], "table_name string, source string, row_count bigint"
    )
    return tables, report
