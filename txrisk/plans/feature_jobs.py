"""Jobs over the raw payments table of a data folder: profiles, cleaning and features.

Each job takes the session and the folder holding the input tables, and returns a
DataFrame; jobs that write (the feature table, refreshes, exports) write under the
session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from txrisk.functions import time as tf
from txrisk.operators import quality, serving, windows
from txrisk.plans.features import (
    feature_rows,
    publish_arrived,
    refresh_from,
    register_stored,
    run_feature_job,
    stored_features,
    stored_path,
)
from txrisk.schemas import FEATURE_TABLE_COLUMNS, FEATURE_TABLE_SCHEMA
from txrisk.session import new_location, use_utc
from txrisk.sources import feature_store
from txrisk.sources.landing import parse_lines, scan_lines
from txrisk.sources.tables import read_table
from txrisk.sources.versions import VersionedTable


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "transactions")


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean, _ = quality.clean_transactions(_raw(spark, tables_dir))
    return clean


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows read, before cleaning."""
    return quality.row_count(_raw(spark, tables_dir))


def missing_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null (or NaN amount) count of every raw column."""
    return quality.missing_profile(_raw(spark, tables_dir))


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in, kept, dropped, and kept rows with an unreadable time."""
    return quality.cleaning_audit(_raw(spark, tables_dir))


def drop_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows without any missing value, repeats kept."""
    return quality.drop_incomplete(_raw(spark, tables_dir))


def derive_time_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repaired time text, parsed time, calendar parts and flags."""
    return quality.derive_time_columns(_raw(spark, tables_dir))


def label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per fraud label and scenario."""
    return quality.label_counts(_raw(spark, tables_dir))


def feature_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete raw rows set aside by the feature job for an unreadable time, for repair and replay."""
    return quality.set_aside(_raw(spark, tables_dir))


def build_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the feature table by day (replacing it) and return it as stored."""
    location = new_location(spark, "feature-build")
    build = run_feature_job(_raw(spark, tables_dir), f"{location}/table", rejects_path=f"{location}/rejects")
    register_stored(spark, tables_dir, build.path)
    return feature_store.scan_features(spark, build.path)


def customer_spending_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable payment with its customer's trailing 1, 7 and 30-day count and mean amount."""
    clean = _clean(spark, tables_dir)
    feats = windows.customer_spending_windows(clean).withColumnRenamed("sec", "_sec")
    keyed = clean.select("transaction_id", "customer_id", "ts", tf.epoch_seconds("ts").alias("_sec"))
    return keyed.join(feats, ["customer_id", "_sec"]).select(
        "transaction_id", "customer_id", "ts", *[c for c in feats.columns if c.startswith("customer_id_")]
    )


def terminal_hour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions and frauds per terminal and hour bucket."""
    return windows.terminal_hour_counts(_clean(spark, tables_dir))


def _per_payment_terminal(clean: DataFrame, table: DataFrame) -> DataFrame:
    keyed = clean.select("transaction_id", "terminal_id", "ts", tf.time_bucket("ts").alias("bucket"))
    cols = [c for c in table.columns if c not in ("terminal_id", "bucket")]
    return keyed.join(table, ["terminal_id", "bucket"]).select("transaction_id", "terminal_id", "ts", *cols)


def terminal_delayed_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable payment with its terminal's delayed 1, 7 and 30-day count and fraud share."""
    clean = _clean(spark, tables_dir)
    return _per_payment_terminal(clean, windows.terminal_delayed_risk(windows.terminal_hour_counts(clean)))


def terminal_trailing_label_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable payment with its terminal's fraud and transaction totals up to its own bucket."""
    clean = _clean(spark, tables_dir)
    return _per_payment_terminal(
        clean, windows.terminal_trailing_label_totals(windows.terminal_hour_counts(clean))
    )


def incremental_feature_refresh(spark: SparkSession, tables_dir: str, start: str = "2019-11-01") -> DataFrame:
    """Rebuild the stored table's days from ``start`` on as a new version; return the rebuilt days."""
    table = VersionedTable(spark, new_location(spark, "feature-refresh"))
    table.adopt(stored_path(spark, tables_dir))
    return refresh_from(_raw(spark, tables_dir), table, start)


def publish_late_payments(table: VersionedTable, raw: DataFrame, late: DataFrame) -> DataFrame:
    """Bring the current version of a feature table up to date with ``late`` payments, part of ``raw``.

    Returns per day its rows before and after, and whether it was written anew.
    """
    use_utc(table.spark)
    before = {d.day: d for d in table.days()}
    publish_arrived(table, raw, late)
    rows = [
        (d.day, before[d.day].n_rows if d.day in before else 0, d.n_rows, d.day not in before or d.folder != before[d.day].folder)
        for d in table.days()
    ]
    return table.spark.createDataFrame(rows, "feature_date date, n_before long, n_after long, changed boolean")


def serving_features(
    spark: SparkSession, tables_dir: str, as_of: str = "2019-11-15 12:30:00", table: str | None = None
) -> DataFrame:
    """Every customer's and terminal's history as of a moment in UTC, stored for look-up by id.

    ``table`` names the stored table, by default a new one.
    """
    path = new_location(spark, "serving-features")
    histories = serving.histories_as_of(stored_features(spark, tables_dir), dt.datetime.fromisoformat(as_of))
    return serving.store_for_lookup(histories, table or path.rsplit("/", 1)[1].replace("-", "_"), path)


def export_feature_table(
    spark: SparkSession, tables_dir: str, target: str | None = None, options: dict | None = None
) -> DataFrame:
    """Copy the feature table to ``target`` (any Hadoop URI) replacing it, and read it back."""
    target = target or new_location(spark, "export") + "/features"
    features = stored_features(spark, tables_dir)
    feature_store.export_table(features, target, options)
    return feature_store.scan_features(spark, target, options)


def features_from_landed_files(spark: SparkSession, tables_dir: str, landing_dir: str) -> DataFrame:
    """Feature rows of the payments in the text files of ``landing_dir``, with their file names.

    The stored payments are the history behind the rolling features. All rows go to a new
    feature table, those with an unreadable time to a folder beside it.
    """
    landed = parse_lines(scan_lines(spark, landing_dir)).drop("line_no")
    raw = _raw(spark, tables_dir).unionByName(landed, allowMissingColumns=True)
    location = new_location(spark, "landed-features")
    build = run_feature_job(raw, f"{location}/table", rejects_path=f"{location}/rejects", carry=("file_name",))
    stored = spark.read.schema(f"{FEATURE_TABLE_SCHEMA.toDDL()}, file_name string").parquet(build.path)
    return stored.where("file_name is not null").select("file_name", *FEATURE_TABLE_COLUMNS)


def all_feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature rows computed lazily, without writing."""
    return feature_rows(_raw(spark, tables_dir))
