"""The feature job: raw payments to the model-ready, day-partitioned feature table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import changes, quality, windows
from txrisk.schemas import FEATURE_TABLE_COLUMNS, LABEL_DELAY_DAYS, WINDOW_DAYS
from txrisk.session import new_location, small_parts, use_utc, written
from txrisk.sources import feature_store
from txrisk.sources.tables import read_table, table_version
from txrisk.sources.versions import VersionedTable


def feature_rows(raw: DataFrame, roll_date: bool = False, carry: tuple = ()) -> DataFrame:
    """Lazily: clean, parse time, calendar flags, rolling customer spend, delayed terminal risk.

    Rows with a null or NaN are dropped and rows whose time does not parse are set
    aside; the rest come out once each, repeats included, in the 27 feature columns and
    the columns of ``raw`` named in ``carry``.
    """
    return features_of(quality.clean_transactions(raw, roll_date=roll_date)[0], carry)


def features_of(clean: DataFrame, carry: tuple = (), **dealt) -> DataFrame:
    """Feature rows of usable payments that carry ``ts``, lying by day; ``dealt`` as in :func:`windows.with_spending`."""
    # The time as text and the calendar follow from ``ts``, so they need not be moved with the rows.
    rows = windows.with_rolling_features(clean.drop("tx_datetime"), **dealt)
    timed = quality.with_calendar(rows).withColumn("tx_datetime", F.col("ts").cast("string"))
    return timed.select(*FEATURE_TABLE_COLUMNS, *carry)


#: About how many payments a task of the feature job holds; more would be sorted on disk.
TASK_ROWS = 100_000


def write_features(
    clean: DataFrame, write: Callable[[DataFrame], Any], carry: tuple = (), asked: Callable[[Column], Column] | None = None
) -> Any:
    """Call ``write`` with the rows of :func:`features_of`, for tables of any size.

    Payments are counted by day first and dealt out so that no task holds many more than
    ``TASK_ROWS`` of them. ``asked`` is a condition on the date of the payments to write.
    """
    date = F.to_date("ts")
    by_day = (clean if asked is None else clean.where(asked(date))).groupBy(date.alias("day")).count()
    busiest, total, last = by_day.agg(F.max("count"), F.sum("count"), F.max("day")).first()
    slices, tasks = 1 + (busiest or 0) // TASK_ROWS, 1 + (total or 0) // TASK_ROWS
    # Payments count in windows up to a month later; nothing is moved to days after the last payment.
    reached = lambda day: (day <= F.lit(last)) & (F.lit(True) if asked is None else asked(day))
    with small_parts(clean.sparkSession, tasks):
        return write(features_of(clean, carry, asked=reached, slices=slices, tasks=tasks))


@dataclass
class FeatureBuild:
    """Where a build wrote its table and what it saw on the way."""

    path: str
    rejects_path: str | None
    profile: dict = field(default_factory=dict)
    audit: dict = field(default_factory=dict)


def run_feature_job(raw: DataFrame, path: str, rejects_path: str | None = None, carry: tuple = ()) -> FeatureBuild:
    """Profile the raw rows, write the feature table by day replacing it, and set aside rows whose
    time does not parse.

    The raw rows are read and their times parsed once, into a table of typed columns; profile,
    rejects and features read the columns that they need from there.
    """
    spark = raw.sparkSession
    use_utc(spark)
    feature_store.prepare_write(spark)
    # A time that parses is stored once, not also as text.
    typed = quality.with_parsed_time(raw).withColumn("tx_datetime", F.when(F.col("ts").isNull(), F.col("tx_datetime")))
    parsed = written(typed, "parsed-rows").withColumn("tx_datetime", F.coalesce("tx_datetime", F.col("ts").cast("string")))
    stats = parsed.agg(*quality.profile_aggs(parsed), *quality.audit_aggs(parsed)).first().asDict()
    complete = quality.drop_incomplete(parsed)
    if rejects_path:
        complete.where(F.col("ts").isNull()).write.mode("overwrite").parquet(rejects_path)
    clean = complete.where(F.col("ts").isNotNull())
    write_features(clean, lambda rows: feature_store.write_partitioned(rows, path, by_day=True), carry)
    audit = {k: stats.pop(k) for k in ("rows_in", "rows_kept", "rows_dropped", "rows_bad_time")}
    return FeatureBuild(path=path, rejects_path=rejects_path, profile=stats, audit=audit)


def publish_days(
    table: VersionedTable, clean: DataFrame, start: dt.date, last: dt.date, asked: Callable[[dt.date | Column], bool | Column],
    covers: int = 0, days=WINDOW_DAYS, delay: int = LABEL_DELAY_DAYS,
) -> int:
    """Publish a version with the days for which ``asked`` is true, all from ``start`` to ``last``, worked
    out from the usable payments ``clean``; other days keep their files.

    Frames reach back at most ``delay + max(days)`` days (terminal risk) and one hour
    bucket, so rows older than that plus a day of margin are not read into the windows.
    """
    # The windows see only recent history; the filter sits before them in the plan.
    recent = clean.where(F.to_date("ts").between(start - dt.timedelta(days=delay + max(days) + 1), last))
    return write_features(recent, lambda rows: table.publish(rows, asked, covers, by_day=True), asked=asked)


def publish_arrived(table: VersionedTable, raw: DataFrame, arrived: DataFrame, covers: int = 0) -> int | None:
    """Publish a version of the feature table that takes in ``arrived`` payments, part of ``raw``.

    Only the days that they change are worked out and written anew: those they lie on and those
    with a payment in whose rolling features they count. Returns the current version's number.
    """
    clean, new = quality.clean_transactions(raw)[0], quality.clean_transactions(arrived)[0]
    earliest = new.agg(F.min("ts")).first()[0]
    if earliest is None:
        return table.current()
    with small_parts(table.spark):
        changed = sorted(r.day for r in changes.changed_days(clean.where(F.col("ts") >= F.lit(earliest)), new).collect())
    within = lambda day: day.isin(changed) if isinstance(day, Column) else day in changed
    return publish_days(table, clean, changed[0], changed[-1], within, covers)


def refresh_from(raw: DataFrame, table: VersionedTable, start) -> DataFrame:
    """Publish a version with all days from ``start`` on rebuilt; days before it keep their files.

    Returns the rebuilt rows as stored.
    """
    start = start if isinstance(start, dt.date) else dt.date.fromisoformat(str(start))
    publish_days(table, quality.clean_transactions(raw)[0], start, dt.date.max, lambda day: day >= start)
    return table.read().where(F.make_date("year", "month", "day") >= F.lit(start))


_BUILT: dict[tuple, str] = {}


def _build_key(spark: SparkSession, tables_dir: str) -> tuple:
    return spark.sparkContext.applicationId, tables_dir, table_version(spark, tables_dir, "transactions")


def register_stored(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Make ``path`` the stored feature table of ``tables_dir`` for this session."""
    _BUILT[_build_key(spark, tables_dir)] = path


def stored_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the feature table of ``tables_dir`` is stored; built again when its payments change."""
    use_utc(spark)
    key = _build_key(spark, tables_dir)
    path = _BUILT.get(key)
    if path is None:
        path = new_location(spark, "features") + "/table"
        run_feature_job(read_table(spark, tables_dir, "transactions"), path)
        _BUILT[key] = path
    return path


def stored_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table of ``tables_dir``.

    Downstream jobs read it like the nightly table, so their period filters prune day
    directories.
    """
    return feature_store.scan_features(spark, stored_path(spark, tables_dir))

