"""Full rebuild of the cleaned tables, the marts and the quality report.

The raw tables are read once per model layer. The four cleaned tables are
written first and read back, so the facts are shuffled for deduplication
once and every mart starts from stored, already-deduplicated data. The
quality report runs last; its failures only warn.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow import schemas
from plantflow.plans import cleaning, marts, quality
from plantflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REPORT_TABLE = "refresh_report"

CLEANERS = {
    "clean_production": ("production_list", cleaning.clean_production),
    "clean_machines": ("machine_list", cleaning.clean_machines),
    "clean_operators": ("operator_list", cleaning.clean_operators),
    "clean_status": ("status_table", cleaning.clean_status),
}


def refresh_tables(spark: SparkSession, store: Warehouse, parallel_writes: int = 4) -> DataFrame:
    """Overwrite the 4 cleaned tables, 13 marts and the quality report.

    Returns ``table_name, row_count`` for the 18 written tables, also stored
    as the ``refresh_report`` table.
    """
    written: dict[str, DataFrame] = {}
    counts: dict[str, int] = {}

    def write_all(tables: dict[str, DataFrame]) -> None:
        # Tables of one layer only read the layer below, so they are written together.
        for name, (df, n) in store.overwrite_all(tables, parallel_writes).items():
            written[name], counts[name] = df, n

    write_all({name: cleaner(store.read(raw, schemas.RAW_TABLES[raw])) for name, (raw, cleaner) in CLEANERS.items()})
    write_all(
        marts.build_marts(
            written["clean_production"], written["clean_machines"], written["clean_operators"], written["clean_status"]
        )
    )
    report, counts["quality_report"] = store.overwrite_counted("quality_report", quality.quality_report(written))
    warned = report.where(F.col("status") == "warn").select("table_name", "column_name", "check_name", "failures")
    for row in warned.collect():
        log.warning("quality check %s.%s %s: %d failures", *row)
    report = spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")
    return store.overwrite(REPORT_TABLE, report.coalesce(1))
