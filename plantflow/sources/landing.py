"""The landing zone: decoded records stored as Parquet, one folder per key date.

Landing is append-only: a key sent twice is landed twice, told apart by its
Kafka offset. Loading later picks, per key, only the latest landing that is
not yet loaded, types it by column name and appends it to the raw fact table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow import schemas
from plantflow.functions.parsing import failed, fits_int, int_text, iso_date, number_text
from plantflow.functions.text import base_name
from plantflow.sources.compaction import read_zone
from plantflow.sources.warehouse import Warehouse

LOOKBACK_DAYS = 15
LANDED_COLUMNS = schemas.DECODED_COLUMNS + ["ingest_date"]


# -- landing ----------------------------------------------------------------------------


def cluster_by_date(records: DataFrame) -> DataFrame:
    """Group records of one landing date into few tasks before writing.

    A rebalance lets adaptive execution size the write tasks: small dates are
    coalesced into one file, and a date holding a large share of the records
    is split over several tasks instead of landing in one.
    """
    return records.hint("rebalance", "ingest_date")


def land_records(records: DataFrame, path: str) -> None:
    """Append records (with ``ingest_date``) to the landing zone at ``path``.

    Records are clustered by date first (``cluster_by_date``), so a backfill
    spanning many dates writes a few files per date rather than one per task
    and date. A folder that a stream writes is refused: its readers see the
    stream's own files only, so rows added here would stay invisible.
    """
    spark = records.sparkSession
    log = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_spark_metadata")
    if log.getFileSystem(spark._jsc.hadoopConfiguration()).exists(log):
        raise ValueError(f"{path} is written by a stream; land batches in a folder of their own")
    cluster_by_date(records.select(*LANDED_COLUMNS)).write.mode("append").partitionBy("ingest_date").parquet(path)


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """The landing zone with the date from its folders and the path of the file each row landed in.

    Files are read with the declared columns, so none is opened to find its
    schema; a column that a file lacks reads as NULL, and a folder in which
    nothing has landed yet as no rows. Dates that ``compact_landing`` has
    rewritten are read from their large files.
    """
    try:
        df = read_zone(spark, path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schemas.LANDING_FILES).select(*LANDED_COLUMNS, F.lit("").alias("file_name"))
    return df.select(*LANDED_COLUMNS, "file_name")


# -- selecting what to load --------------------------------------------------------------


def scan_lookback(landed: DataFrame, as_of: dt.date | str, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Rows landed on ``as_of`` and the ``days - 1`` days before it.

    On a landing folder partitioned by ``ingest_date`` this prunes partitions,
    so older days are never listed or read.
    """
    end = F.lit(as_of).cast("date")
    return landed.where(F.col("ingest_date").between(F.date_sub(end, days - 1), end))


def pending(landed: DataFrame) -> DataFrame:
    """Rows of files whose name (after the last '/') does not contain 'processed'."""
    return landed.where(~base_name(F.col("file_name")).contains("processed"))


def latest_per_key(landed: DataFrame) -> DataFrame:
    """Among pending rows, each message key's rows with its largest offset.

    An earlier landing of a key is dropped whole. The largest offset per key is
    found with a grouped max (combined map-side), then the rows are kept with
    a semi join on (key, offset), so no key's rows are ever gathered in one
    window partition.
    """
    return latest_landings(pending(landed))


def latest_landings(rows: DataFrame) -> DataFrame:
    """Each message key's rows with its largest offset, loaded or not."""
    latest = rows.groupBy("message_key").agg(F.max("kafka_offset").alias("kafka_offset"))
    return rows.join(latest, ["message_key", "kafka_offset"], "left_semi").select(*rows.columns)


# -- typing ------------------------------------------------------------------------------

# How each typed column is read, in the order in which failures are looked for.
PARSERS = {
    "production_date": iso_date,
    "production_status": fits_int,
    "units_produced": fits_int,
    "maintenance_time": int_text,
    "maintenance_cost": number_text,
}
TYPED_ORDER = list(PARSERS)


def conform_records(
    landed: DataFrame, keep: tuple[str, ...] = (), parsers: dict[str, Callable[[Column], Column]] = PARSERS
) -> DataFrame:
    """Type landed records by column name as the raw fact table's columns.

    A value that cannot be converted becomes NULL and ``bad_column`` names the
    first such column (in ``TYPED_ORDER``); ``bad_column`` is NULL otherwise.
    ``message_key`` and ``kafka_offset`` are carried along, and so are the
    landing columns named in ``keep``.
    """
    raw = {c: F.col(c) for c in TYPED_ORDER}
    typed = {c: parsers[c](raw[c]) for c in TYPED_ORDER}
    bad = F.lit(None).cast("string")
    for c in reversed(TYPED_ORDER):
        bad = F.when(failed(raw[c], typed[c]), F.lit(c)).otherwise(bad)
    carried = [c for c in keep if c in landed.columns]
    return landed.select(
        "production_id",
        "machine_id",
        "operator_id",
        typed["production_date"].alias("production_date"),
        F.col("production_value").cast("double").alias("production_value"),
        typed["production_status"].alias("production_status"),
        typed["units_produced"].alias("units_produced"),
        F.col("maintenance").cast("boolean").alias("maintenance"),
        typed["maintenance_time"].alias("maintenance_time"),
        typed["maintenance_cost"].alias("maintenance_cost"),
        "message_key",
        "kafka_offset",
        bad.alias("bad_column"),
        *carried,
    )


# -- loading -------------------------------------------------------------------------------


class FileLedger:
    """The landed files of each batch, kept as a table of file names.

    A batch's files are listed before its rows are added to ``target``, and
    count as loaded once that batch is there. The batch's commit thus settles
    both at once: a run that stops earlier loads the same files again, and one
    that stops later does not.
    """

    TABLE = "loaded_files"

    def __init__(self, store: Warehouse, target: str = "production_list"):
        self.store = store
        self.target = target

    def unloaded(self, landed: DataFrame) -> DataFrame:
        """Pending rows of files that no committed batch holds."""
        rows = pending(landed)
        committed = set(self.store.batches(self.target))
        listed = [b for b in self.store.batches(self.TABLE) if b in committed]
        if not listed:
            return rows
        done = self.store.read_batches(self.TABLE, listed, FILE_NAMES).distinct()
        return rows.join(done, "file_name", "left_anti").select(*landed.columns)

    def record(self, rows: DataFrame, batch_id: str) -> None:
        """List the files of ``rows`` as those of batch ``batch_id``."""
        self.store.append_batch(self.TABLE, rows.select("file_name").distinct(), batch_id)


FILE_NAMES = "file_name string"


def files_id(rows: DataFrame) -> str:
    """A batch id that depends on the set of files of ``rows`` alone."""
    files = rows.select("file_name").distinct()
    n, total = files.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("file_name").cast("decimal(38,0)")), F.lit(0))).first()
    return f"files-{n}-{int(total) % 2**64:016x}"


def load_to_raw(
    store: Warehouse,
    landed: DataFrame,
    as_of: dt.date | str,
    batch_id: str | None = None,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Append the typed latest landings of the lookback window to ``production_list``.

    Steps: lookback window, files not loaded yet, latest landing per key,
    typing. Rows with a value that fails typing go to ``load_rejects`` with the
    failing column; the others are appended as one atomic batch, whose commit
    also marks its files as loaded. The batch is named after its files unless
    ``batch_id`` is given; a replayed batch is not appended twice. Returns the
    rows of this batch as stored.
    """
    ledger = FileLedger(store)
    # Both are used more than once below; keep them rather than rescan the landing zone.
    candidates = ledger.unloaded(scan_lookback(landed, as_of, days)).persist(StorageLevel.MEMORY_AND_DISK)
    typed = conform_records(latest_per_key(candidates)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        batch_id = batch_id or files_id(candidates)
        good = typed.where(F.col("bad_column").isNull()).select(*schemas.FACT_COLUMNS)
        if not store.has_batch("production_list", batch_id):
            ledger.record(candidates, batch_id)
            store.append_batch("load_rejects", typed.where(F.col("bad_column").isNotNull()), batch_id)
            store.append_batch("production_list", good, batch_id)
    finally:
        typed.unpersist()
        candidates.unpersist()
    return store.read_batch("production_list", batch_id, schemas.PRODUCTION_LIST)


def load_rejects(store: Warehouse) -> DataFrame:
    """Records that loading rejected, each once, with the column that failed.

    A load that stopped before its commit may have stored its rejects already;
    they count only with the load that completed.
    """
    return store.read_settled("load_rejects", "production_list", schemas.CONFORMED_RECORDS)


def latest_ingest_date(landed: DataFrame):
    """The most recent landing date (a one-value aggregate)."""
    return landed.agg(F.max("ingest_date")).first()[0]
