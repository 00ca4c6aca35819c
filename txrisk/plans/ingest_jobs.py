"""Jobs over the landing store: parse landed lines, list stores, ingest, backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import quality
from txrisk.session import new_location, use_utc
from txrisk.sources import ingest, landing
from txrisk.sources import listing as ls
from txrisk.sources.tables import read_table


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_table(spark, tables_dir, "file_listing"), read_table(spark, tables_dir, "landing_lines")


def new_raw_store(spark: SparkSession) -> ingest.RawStore:
    root = new_location(spark, "raw-store")
    return ingest.RawStore(spark, f"{root}/raw", f"{root}/manifest")


def parse_landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every yielding landed line parsed into the nine raw columns."""
    _, lines = _inputs(spark, tables_dir)
    return landing.parse_lines(lines)


def list_store_files(spark: SparkSession, tables_dir: str, store: str = "landing") -> DataFrame:
    """The files of one store with their position in name order."""
    listing, _ = _inputs(spark, tables_dir)
    return ls.store_files(listing, store)


def pending_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files not yet ingested, ranked by name."""
    listing, _ = _inputs(spark, tables_dir)
    return ls.pending_files(ls.store_listing(listing, "landing"), ls.store_listing(listing, "ingested"))


def ingest_next_file(spark: SparkSession, tables_dir: str, store: ingest.RawStore | None = None) -> DataFrame:
    """One incremental ingest run into a raw store; returns the rows it loaded."""
    listing, lines = _inputs(spark, tables_dir)
    return ingest.ingest_next_file(store or new_raw_store(spark), listing, lines)


def ingest_backfill(spark: SparkSession, tables_dir: str, store: ingest.RawStore | None = None) -> DataFrame:
    """Load all missing or changed landed files; returns what was loaded and why."""
    listing, lines = _inputs(spark, tables_dir)
    return ingest.ingest_backfill(store or new_raw_store(spark), listing, lines)


def ingest_until_caught_up(spark: SparkSession, tables_dir: str, store: ingest.RawStore | None = None) -> DataFrame:
    """Ingest pending files one per run until none is pending; one row per run."""
    listing, lines = _inputs(spark, tables_dir)
    return ingest.ingest_until_caught_up(store or new_raw_store(spark), listing, lines)


def load_landed_text(spark: SparkSession, landing_dir: str, store: ingest.RawStore | None = None) -> DataFrame:
    """Load the text files of ``landing_dir`` that are new or have changed into a raw store.

    Returns the lines of the folder that the feature job cannot use, with the fields at fault.
    """
    use_utc(spark)
    lines = landing.numbered_lines(spark, landing_dir)
    files = ls.file_manifest(spark, landing_dir).withColumn("store", F.lit("landing"))
    ingest.ingest_backfill(store or new_raw_store(spark), files, lines)
    parsed = landing.parse_lines(lines, carry=("file_name", "line_no", "line"))
    judged = parsed.select("file_name", "line_no", "line", quality.bad_fields(parsed).alias("bad_fields"))
    return judged.where(F.size("bad_fields") > 0)
