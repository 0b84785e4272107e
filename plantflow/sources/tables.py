"""Read the raw tables from a folder of Parquet files (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantflow import schemas

SCHEMAS = {
    **schemas.RAW_TABLES,
    "raw_messages": schemas.RAW_MESSAGES,
    "landed_records": schemas.LANDED_RECORDS,
    "machine_status_log": schemas.MACHINE_STATUS_LOG,
}


def table_path(folder: str, name: str) -> str:
    """The Parquet file of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One named table, read with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four raw tables of the star schema."""
    return {name: read_table(spark, folder, name) for name in schemas.RAW_TABLES}
