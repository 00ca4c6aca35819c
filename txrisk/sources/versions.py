"""Versions of a day-partitioned table: written beside each other, switched to in one step.

A version is a list of days and of the folders that hold their rows. A new version writes only
the days that it changes and lists the stored folders of all others. It becomes current when its
list appears under ``versions/``, by one rename, after all rows are there. A stop before that
leaves the version before current and whole. Stored rows are never changed or removed, so
whoever reads an older version can finish. One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.schemas import FEATURE_TABLE_COLUMNS, FEATURE_TABLE_SCHEMA, PARTITION_COLUMNS
from txrisk.sources import feature_store

LIST_SCHEMA = "day date, base string, version string, n_rows long, covers long"
VERSIONED_SCHEMA = T.StructType([*FEATURE_TABLE_SCHEMA.fields, T.StructField("version", T.StringType())])


@dataclass(frozen=True)
class StoredDay:
    """Where the rows of one day are; ``version`` is null in a table taken over as it was."""

    day: dt.date
    base: str
    version: str | None
    n_rows: int
    covers: int = 0

    @property
    def folder(self) -> str:
        day = f"{self.base}/year={self.day.year}/month={self.day.month}/day={self.day.day}"
        return f"{day}/version={self.version}" if self.version else day


class VersionedTable:
    """The versions of a feature table stored below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _files(self, path: str):
        to_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        return to_path(path).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), to_path

    def current(self) -> int | None:
        """The number of the newest whole version, from 1."""
        folder = f"{self.root}/versions"
        files, to_path = self._files(folder)
        if not files.exists(to_path(folder)):
            return None
        return max((int(f.getPath().getName()) for f in files.listStatus(to_path(folder))), default=None)

    def days(self, number: int | None = None) -> list[StoredDay]:
        """The stored days of a version, by default the current one: one entry a day."""
        number = number or self.current()
        if number is None:
            return []
        return sorted((StoredDay(**r.asDict()) for r in self._list(number).collect()), key=lambda d: d.day)

    def _list(self, number: int) -> DataFrame:
        return self.spark.read.schema(LIST_SCHEMA).json(f"{self.root}/versions/{number}")

    def read(self, number: int | None = None) -> DataFrame:
        """The rows of a version, by default the current one."""
        days = self.days(number)
        found = self.spark.createDataFrame([], FEATURE_TABLE_SCHEMA)
        for i, base in enumerate(sorted({(d.base, d.version is None) for d in days})):
            folders = [d.folder for d in days if (d.base, d.version is None) == base]
            schema = FEATURE_TABLE_SCHEMA if base[1] else VERSIONED_SCHEMA
            rows = self.spark.read.schema(schema).option("basePath", base[0]).parquet(*folders).select(*FEATURE_TABLE_COLUMNS)
            found = found.unionByName(rows) if i else rows
        return found

    def adopt(self, path: str) -> int:
        """Take a table stored by day at ``path`` as the next version, without copying it."""
        stored = self.spark.read.schema(FEATURE_TABLE_SCHEMA).parquet(path)
        return self._switch([StoredDay(day, path.rstrip("/"), None, n) for day, n in _rows_by_day(stored)])

    def publish(
        self, rows: DataFrame, replaces: Callable[[dt.date], bool] = lambda day: True, covers: int = 0, by_day: bool = False
    ) -> int:
        """Make ``rows`` the content of all days that ``replaces`` accepts; other days stay.

        ``covers`` is kept with the version, for the caller to know what it has taken in. ``by_day``
        says that ``rows`` lie by day already, so that they are not dealt out again.
        """
        base, version = f"{self.root}/days", f"v{uuid.uuid4().hex[:12]}"
        kept = [d for d in self.days() if not replaces(d.day)]
        feature_store.write_partitioned(
            rows.withColumn("version", F.lit(version)), base, mode="append", partitions=[*PARTITION_COLUMNS, "version"], by_day=by_day
        )
        written = self.spark.read.schema(VERSIONED_SCHEMA).parquet(base).where(F.col("version") == version)
        new = [StoredDay(day, base, version, n) for day, n in _rows_by_day(written)]
        return self._switch([StoredDay(**{**asdict(d), "covers": covers}) for d in kept + new])

    def _switch(self, days: list[StoredDay]) -> int:
        number = (self.current() or 0) + 1
        draft, final = f"{self.root}/drafts/{uuid.uuid4().hex}", f"{self.root}/versions/{number}"
        self.spark.createDataFrame([tuple(asdict(d).values()) for d in days], LIST_SCHEMA).coalesce(1).write.json(draft)
        files, to_path = self._files(final)
        files.mkdirs(to_path(f"{self.root}/versions"))
        if files.exists(to_path(final)) or not files.rename(to_path(draft), to_path(final)):
            raise RuntimeError(f"version {number} was published by another writer")
        return number


def _rows_by_day(table: DataFrame) -> list[tuple[dt.date, int]]:
    """Row counts from the files' own statistics; one row a day reaches the Spark driver."""
    counts = table.groupBy(*PARTITION_COLUMNS).count().collect()
    return [(dt.date(r.year, r.month, r.day), r["count"]) for r in counts]
