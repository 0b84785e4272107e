"""A folder of Parquet tables: the store the jobs write to.

Each table is a sub-folder ``<root>/<name>``. Derived tables are rewritten in
full: each rewrite is a new ``version=<n>`` folder, written aside and renamed
into place, and readers take the latest. They see the old table or the new one,
also when a rewrite stops halfway, and a query that has begun goes on with the
version it began with. The version before the latest stays for such queries;
older ones are removed if the same ``Warehouse`` object wrote them. The raw fact table instead grows by *batches*: each batch is one
``load_batch=<id>`` partition, written to a staging folder and then renamed
into place, so readers see all of a batch or none of it, and a replayed batch
id finds its partition present and writes nothing.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "load_batch"
VERSION = "version"

log = logging.getLogger(__name__)


class Warehouse:
    """Tables as Parquet folders below ``root``.

    With ``database`` set, every table written is also registered in the
    session's catalog as an external table ``database.name`` over its folder,
    so it can be queried with SQL; batch-appended tables are registered with
    their ``load_batch`` partitions.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self._written: dict[str, list[int]] = {}  # versions made by this object
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    def _register(self, name: str, partitioned: bool) -> None:
        if not self.database:
            return
        ident = f"`{self.database}`.`{name}`"
        location = self._rows_path(name).replace("'", "\\'")
        try:
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {ident} USING parquet LOCATION '{location}'")
        except AnalysisException as exc:
            if "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return  # no data files yet; the first write with rows registers it
            raise
        if partitioned:
            self.spark.sql(f"ALTER TABLE {ident} RECOVER PARTITIONS")
        else:
            self.spark.sql(f"ALTER TABLE {ident} SET LOCATION '{location}'")
        self.spark.sql(f"REFRESH TABLE {ident}")

    # -- paths -------------------------------------------------------------
    def path(self, name: str) -> str:
        """The folder of table ``name``."""
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[int]:
        """Numbers of the complete versions of a rewritten table, oldest first."""
        return sorted(int(v) for v in self.partition_values(name, VERSION))

    def _rows_path(self, name: str) -> str:
        """The folder that holds the table's current rows."""
        found = self.versions(name)
        return f"{self.path(name)}/{VERSION}={found[-1]}" if found else self.path(name)

    def _fs_path(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def exists(self, name: str) -> bool:
        """True when the folder of table ``name`` exists."""
        return self._exists(self.path(name))

    def ensure(self, name: str) -> str:
        """Create the folder of ``name`` if it is missing; return its path."""
        fs, p = self._fs_path(self.path(name))
        fs.mkdirs(p)
        return self.path(name)

    # -- reads -------------------------------------------------------------
    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The table's rows; with ``schema``, its columns by name and type.

        With ``schema``, a missing table or one that holds no data files reads
        as empty, as bootstrapping treats it.
        """
        try:
            df = self.spark.read.parquet(self._rows_path(name))
        except AnalysisException as exc:
            if schema is not None and ("UNABLE_TO_INFER_SCHEMA" in str(exc) or "PATH_NOT_FOUND" in str(exc)):
                log.warning("table %s at %s holds no data; reading it as empty", name, self.path(name))
                return self.spark.createDataFrame([], schema)
            raise
        if schema is not None:
            return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        if BATCH_COLUMN in df.columns:
            df = df.drop(BATCH_COLUMN)
        return df

    def is_empty(self, name: str) -> bool:
        """True when the table is missing or has no rows (reads at most one row).

        A folder holding no data files, such as one left with only an
        unfinished staging folder, counts as empty.
        """
        if not self.exists(name):
            return True
        try:
            return self.spark.read.parquet(self._rows_path(name)).isEmpty()
        except AnalysisException as exc:
            if "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return True
            raise

    # -- writes ------------------------------------------------------------
    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table's content with ``df`` at once and return the stored table.

        ``df`` may read the table itself. Of two rewrites at the same time, the
        one that ends second fails and leaves the other's result.
        """
        number = (self.versions(name) or [0])[-1] + 1
        self.commit(name, df.write.parquet, f"{VERSION}={number}")
        own = self._written.setdefault(name, [])
        own.append(number)
        while own[0] < number - 1:
            fs, old = self._fs_path(f"{self.path(name)}/{VERSION}={own.pop(0)}")
            fs.delete(old, True)
        self._register(name, partitioned=False)
        return self.spark.read.parquet(f"{self.path(name)}/{VERSION}={number}")

    def commit(self, name: str, write: Callable[[str], None], folder: str) -> None:
        """Let ``write`` fill a new folder aside, then rename it to ``folder`` of table ``name``, which must not exist."""
        staging = f"{self.path(name)}/_staging/{folder}-{uuid.uuid4().hex[:8]}"
        write(staging)
        fs, src = self._fs_path(staging)
        _, dst = self._fs_path(f"{self.path(name)}/{folder}")
        if fs.exists(dst) or not fs.rename(src, dst):
            raise RuntimeError(f"could not commit {folder} of {name}")

    def overwrite_counted(self, name: str, df: DataFrame) -> tuple[DataFrame, int]:
        """``overwrite`` that also returns the number of rows stored.

        The count reads only the Parquet footers' row counts, not the data.
        """
        stored = self.overwrite(name, df)
        return stored, stored.count()

    def overwrite_all(self, tables: dict[str, DataFrame], parallel: int = 4) -> dict[str, tuple[DataFrame, int]]:
        """``overwrite_counted`` for several independent tables at once.

        The writes are submitted from a small thread pool so Spark runs their
        jobs side by side; the tables must not read one another.
        """
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            done = pool.map(lambda item: self.overwrite_counted(*item), tables.items())
            return dict(zip(tables, done))

    def replace_with_batch(self, name: str, df: DataFrame, batch_id: str) -> DataFrame:
        """Replace a batch-appended table's content with ``df`` as its only batch."""
        df.withColumn(BATCH_COLUMN, F.lit(batch_id)).write.mode("overwrite").partitionBy(BATCH_COLUMN).parquet(
            self.path(name)
        )
        self._register(name, partitioned=True)
        return self.read(name, df.schema)

    def has_batch(self, name: str, batch_id: str) -> bool:
        """True when batch ``batch_id`` of table ``name`` is committed."""
        return self._exists(f"{self.path(name)}/{BATCH_COLUMN}={batch_id}")

    def append_batch(self, name: str, df: DataFrame, batch_id: str) -> bool:
        """Add ``df`` as batch ``batch_id`` of table ``name``, atomically.

        Returns False, writing nothing, when the batch is already present.
        """
        final = f"{self.path(name)}/{BATCH_COLUMN}={batch_id}"
        if self._exists(final):
            return False
        self.commit(name, df.write.parquet, f"{BATCH_COLUMN}={batch_id}")
        self._register(name, partitioned=True)
        return True

    def read_batch(self, name: str, batch_id: str, schema: T.StructType) -> DataFrame:
        """The rows of one committed batch."""
        return self.spark.read.schema(schema).parquet(f"{self.path(name)}/{BATCH_COLUMN}={batch_id}")

    def read_batches(self, name: str, batch_ids: list[str], schema: T.StructType | str) -> DataFrame:
        """The rows of several committed batches."""
        return self.spark.read.schema(schema).parquet(*(f"{self.path(name)}/{BATCH_COLUMN}={b}" for b in batch_ids))

    def read_settled(self, name: str, target: str, schema: T.StructType) -> DataFrame:
        """Rows of the batches of ``name`` that table ``target`` has committed too.

        For tables written beside ``target``: batches of runs that stopped
        before their commit to it are left out, as they are done again.
        """
        committed = set(self.batches(target))
        done = [b for b in self.batches(name) if b in committed]
        return self.read_batches(name, done, schema) if done else self.spark.createDataFrame([], schema)

    def partition_values(self, name: str, column: str) -> list[str]:
        """Values of a folder-partition column present in table ``name``."""
        if not self.exists(name):
            return []
        fs, p = self._fs_path(self.path(name))
        prefix = f"{column}="
        return sorted(
            s.getPath().getName()[len(prefix):]
            for s in fs.listStatus(p)
            if s.isDirectory() and s.getPath().getName().startswith(prefix)
        )

    def batches(self, name: str) -> list[str]:
        """Ids of the committed batches of a batch-appended table."""
        return self.partition_values(name, BATCH_COLUMN)
