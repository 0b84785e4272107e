"""Few large files in place of the many small ones that a landing date collects.

Every micro-batch leaves at least one file per date, so a busy date soon costs
more to list and open than to read. ``compact_landing`` rewrites such dates
into ``<zone>/_compacted/version=<n>``, together with the list of files that it
replaces. The folder appears by one rename: readers see a date's old files or
its new ones, and a run that stops before that changes nothing. Files landed
meanwhile are not on the list and are read beside the large ones.

Replaced files are not deleted, as queries may still read them. They can be
removed later, by the list in ``replaced_files``. Plain Parquet readers and
file streams skip ``_compacted``, so they too find each record once, and a
stream does not take compacted records for new ones.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantflow import schemas
from plantflow.sources.warehouse import VERSION, Warehouse

COMPACTED = "_compacted"
MAX_ROWS = 1_000_000
_STORED = T.StructType([*schemas.LANDING_FILES.fields, T.StructField("file_name", T.StringType())])
_LIST = "landed_file string"


def replaced_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed files of the zone at ``path`` whose records now stand in compacted files."""
    store = Warehouse(spark, path)
    lists = [f"{store.path(COMPACTED)}/{VERSION}={v}/replaced" for v in store.versions(COMPACTED)]
    return spark.read.schema(_LIST).parquet(*lists) if lists else spark.createDataFrame([], _LIST)


def _compacted_dates(store: Warehouse) -> list[str]:
    """For each compacted date, the folder of its latest version."""
    latest = {}
    for v in store.versions(COMPACTED):
        rows = f"{COMPACTED}/{VERSION}={v}/rows"
        latest |= {d: f"{store.path(rows)}/ingest_date={d}" for d in store.partition_values(rows, "ingest_date")}
    return list(latest.values())


def _current(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """The zone's records with their place in the files, and the landed files among these.

    Only names of files pass through the driver, which lists them anyway.
    """
    def read(base: str, *paths: str) -> DataFrame:
        df = spark.read.schema(_STORED).option("basePath", base).parquet(*paths)
        return df.select(*_STORED.fieldNames(), F.col("_metadata.file_path").alias("data_file"), F.col("_metadata.row_index").alias("file_row"))

    store = Warehouse(spark, path)
    folders = _compacted_dates(store)
    landed = read(path, path)
    files = landed.inputFiles()
    if not folders:
        return landed, files
    done = {r.landed_file for r in replaced_files(spark, path).collect()}
    left = [f for f in files if f not in done]
    compacted = read(store.path(COMPACTED), *folders)
    return (compacted.unionByName(read(path, *map(unquote, left))) if left else compacted), left


def read_zone(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the landing zone once, from compacted files where there are any.

    ``file_name`` is the file in which a record landed, before and after
    compaction; ``data_file`` is the one that holds it now.
    """
    rows, _ = _current(spark, path)
    return _named(rows).drop("file_row")


def _named(rows: DataFrame) -> DataFrame:
    return rows.withColumn("file_name", F.coalesce("file_name", "data_file"))


def compact_landing(spark: SparkSession, path: str, max_rows: int = MAX_ROWS) -> int:
    """Rewrite each date that has more files than its records need; return the number of such dates.

    A date of up to ``max_rows`` records gets one file, a larger one as many as
    it takes to hold about ``max_rows`` or fewer in each. Dates already in that
    state are left alone. Of two runs at the same time, the one that ends
    second fails and changes nothing.
    """
    if max_rows < 1:
        raise ValueError("max_rows must be at least 1")
    store = Warehouse(spark, path)
    version = (store.versions(COMPACTED) or [0])[-1] + 1
    rows, landed_files = _current(spark, path)
    per_file = rows.groupBy("ingest_date", "data_file").agg(F.count("*").alias("n"))
    per_date = per_file.groupBy("ingest_date").agg(F.sum("n").alias("n"), F.count("*").alias("files"))
    needed = per_date.withColumn("parts", F.ceil(F.col("n") / max_rows).cast("int"))
    dates = needed.where("files > parts and ingest_date is not null").collect()  # one row per date
    if not dates:
        return 0

    tasks, total = [], 0
    for d in dates:
        tasks.append((d.ingest_date, total, d.parts))
        total += d.parts
    # One task per new file. A record's place in its old file decides where it goes, so a repeated task writes the same.
    plan = F.broadcast(spark.createDataFrame(tasks, "ingest_date date, first_task int, parts int"))
    chosen = _named(rows.where(F.col("ingest_date").isin([d.ingest_date for d in dates]))).join(plan, "ingest_date")
    task = F.col("first_task") + F.pmod(F.xxhash64("data_file", "file_row"), F.col("parts")).cast("int")
    large = chosen.repartitionById(total, task).select(*_STORED.fieldNames())
    folders = {f"ingest_date={d.ingest_date}" for d in dates}
    gone = [(f,) for f in landed_files if f.rsplit("/", 2)[-2] in folders]

    def write(at: str) -> None:
        large.write.partitionBy("ingest_date").parquet(f"{at}/rows")
        spark.createDataFrame(gone, _LIST).coalesce(1).write.parquet(f"{at}/replaced")

    store.commit(COMPACTED, write, f"{VERSION}={version}")
    return len(dates)
