"""Loading landed files into the raw store, with a manifest of what was loaded.

The raw store is Parquet partitioned by source file, so reloading a file replaces
exactly that file's rows (dynamic partition overwrite). The manifest is an
append-only table of loaded names and lengths, written only after the data: a retry
after a crash reloads the same file over itself and nothing is loaded twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.schemas import RAW_SCHEMA
from txrisk.sources import listing as ls
from txrisk.sources.landing import PARSED_COLUMNS, numbered_lines, parse_lines

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("run", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
RAW_STORE_SCHEMA = T.StructType([T.StructField("line_no", T.LongType())] + RAW_SCHEMA.fields + [T.StructField("file_name", T.StringType())])


class RawStore:
    """The raw store at ``path`` and its ingest manifest at ``manifest``."""

    def __init__(self, spark: SparkSession, path: str, manifest: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.manifest = manifest.rstrip("/")

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    def manifest_rows(self) -> DataFrame:
        if self._exists(self.manifest):
            return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest)
        return self.spark.createDataFrame([], MANIFEST_SCHEMA)

    def ingested(self, listing: DataFrame) -> DataFrame:
        """Ingested files: the store's listing, overridden by names and lengths the manifest recorded."""
        listed = ls.store_listing(listing, "ingested").select("name", "length", F.lit(0).alias("_src"), F.lit(0).cast("long").alias("_run"))
        loaded = self.manifest_rows().select("name", "length", F.lit(1).alias("_src"), F.col("run").alias("_run"))
        both = listed.unionByName(loaded)
        latest = both.groupBy("name").agg(F.max_by("length", F.struct("_src", "_run")).alias("length"))
        return latest

    def rows(self) -> DataFrame:
        """Everything loaded so far, in the parsed column order."""
        if not self._exists(self.path):
            return self.spark.createDataFrame([], RAW_STORE_SCHEMA).select(*PARSED_COLUMNS)
        return self.spark.read.schema(RAW_STORE_SCHEMA).parquet(self.path).where("line_no is not null").select(*PARSED_COLUMNS)

    def _write(self, parsed: DataFrame) -> None:
        # Range-partitioned by file and line: a large file is written by many tasks, each
        # holding a contiguous run of its lines, and no task writes to many file folders.
        (
            parsed.repartitionByRange("file_name", "line_no")
            .sortWithinPartitions("file_name", "line_no")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("file_name")
            .parquet(self.path)
        )

    def _record(self, files: DataFrame) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        files.select(
            "name", F.col("length").cast("long"), F.col("run").cast("long"), F.lit(now).alias("loaded_at")
        ).write.mode("append").parquet(self.manifest)

    def load(self, files: DataFrame, lines: DataFrame) -> DataFrame:
        """Parse and load the lines of ``files`` (name, length, run), replacing their earlier rows;
        then record them. Returns per file its parsed row count."""
        chosen = files.select(F.col("name").alias("file_name"))
        parsed = parse_lines(lines.join(chosen, "file_name", "left_semi"))
        # A row without a line number per file: one that holds no rows now is overwritten too.
        marks = [F.col(c) if c == "file_name" else F.lit(None).cast(parsed.schema[c].dataType).alias(c) for c in parsed.columns]
        self._write(parsed.union(chosen.select(*marks)))
        self._record(files)
        counts = (
            self.rows().join(chosen, "file_name", "left_semi").groupBy("file_name").agg(F.count(F.lit(1)).alias("n_rows"))
        )
        return files.join(counts, files["name"] == counts["file_name"], "left").select(
            *[files[c] for c in files.columns], F.coalesce(counts["n_rows"], F.lit(0)).cast("long").alias("n_rows")
        )


def ingest_next_file(store: RawStore, listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Load the first pending landed file by name; nothing when none is pending.

    Returns that file's parsed rows as stored.
    """
    landing = ls.store_listing(listing, "landing")
    nxt = ls.pending(landing, store.ingested(listing)).agg(F.min("name").alias("name")).first()["name"]
    if nxt is None:
        return store.rows().where(F.lit(False))
    length = landing.where(F.col("name") == nxt).agg(F.max("length")).first()[0]
    runs = store.manifest_rows().agg(F.max("run")).first()[0] or 0
    files = store.spark.createDataFrame([(nxt, length, runs + 1)], "name string, length long, run long")
    store.load(files, lines)
    return store.rows().where(F.col("file_name") == nxt)


def ingest_next_text(store: RawStore, landing_dir: str) -> str | None:
    """Load the first text file of ``landing_dir``, by name, that is not yet ingested; its name, if any.

    Only that file is read.
    """
    files = ls.file_manifest(store.spark, landing_dir).withColumn("store", F.lit("landing"))
    waiting = ls.pending(ls.store_listing(files, "landing"), store.ingested(files))
    found = waiting.agg(F.min_by(F.struct("name", "path"), "name")).first()[0]
    if found is None:
        return None
    ingest_next_file(store, files, numbered_lines(store.spark, found["path"]))
    return found["name"]


def ingest_until_caught_up(store: RawStore, listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Load every pending file once, in name order, as successive incremental runs would.

    Run k takes the pending name of rank k, so all runs are loaded in one distributed
    write keyed by file; each file's run number goes to the manifest. Returns
    (run, file_name, n_rows).
    """
    landing = ls.store_listing(listing, "landing")
    queue = ls.pending_files(landing, store.ingested(listing))
    runs = store.manifest_rows().agg(F.max("run")).first()[0] or 0
    files = queue.select("name", "length", (F.col("rank") + F.lit(runs)).alias("run")).checkpoint(eager=True)
    loaded = store.load(files, lines)
    return loaded.select((F.col("run") - F.lit(runs)).alias("run"), F.col("name").alias("file_name"), "n_rows")


def ingest_backfill(store: RawStore, listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Load every landed file missing from the ingested store or changed in length there.

    Returns (name, length, reason, n_rows); files with equal name and length are left alone.
    """
    landing = ls.store_listing(listing, "landing")
    todo = ls.changed_or_missing(landing, store.ingested(listing))
    runs = store.manifest_rows().agg(F.max("run")).first()[0] or 0
    files = todo.select("name", "length", "reason", F.lit(runs + 1).cast("long").alias("run")).checkpoint(eager=True)
    loaded = store.load(files.select("name", "length", "run"), lines)
    return files.join(loaded.select("name", "n_rows"), "name").select("name", "length", "reason", "n_rows")
