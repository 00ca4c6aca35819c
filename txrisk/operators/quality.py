"""Profiling and cleaning of raw payment rows.

Each profile is a single aggregate, so one pass over the data answers it; the
feature job gathers the null profile and the cleaning counts in one such pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.functions import time as tf
from txrisk.schemas import RAW_COLUMNS


def _missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN for floating columns; text columns count only nulls."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def complete_condition(df: DataFrame, columns=None) -> Column:
    """True when none of ``columns`` is null or NaN."""
    columns = columns or [c for c in RAW_COLUMNS if c in df.columns]
    cond = F.lit(True)
    for name in columns:
        cond = cond & ~_missing(df, name)
    return cond


def bad_fields(df: DataFrame) -> Column:
    """Names of the raw columns for which the feature job would drop or set aside a row: null or
    NaN ones, and a time that is not valid after its repair."""
    bad_time = tf.parse_timestamp(tf.repair_hour_24("tx_datetime")).isNull()
    fault = lambda c: _missing(df, c) | bad_time if c == "tx_datetime" else _missing(df, c)
    return F.filter(F.array(*[F.when(fault(c), F.lit(c)) for c in RAW_COLUMNS]), lambda c: c.isNotNull())


def drop_incomplete(df: DataFrame, columns=None) -> DataFrame:
    """Rows without a null or NaN in any of ``columns`` (default: the nine raw ones)."""
    return df.where(complete_condition(df, columns))


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def missing_profile(df: DataFrame, columns=None) -> DataFrame:
    """One row: the null-or-NaN count of every column, under the column's own name."""
    return df.agg(*profile_aggs(df, columns))


def with_parsed_time(df: DataFrame, roll_date: bool = False) -> DataFrame:
    """Repair hour 24 in ``tx_datetime`` in place and parse it into ``ts``."""
    repaired = tf.repair_hour_24("tx_datetime", roll_date=roll_date)
    return df.withColumn("tx_datetime", repaired).withColumn("ts", tf.parse_timestamp("tx_datetime"))


def audit_aggs(df: DataFrame) -> list[Column]:
    """Cleaning counts of raw rows, with their parsed time in ``ts`` or not."""
    complete = complete_condition(df)
    time = F.col("ts") if "ts" in df.columns else tf.parse_timestamp(tf.repair_hour_24("tx_datetime"))
    bad_time = complete & time.isNull()
    return [
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(complete).cast("long").alias("rows_kept"),
        F.count_if(~complete).cast("long").alias("rows_dropped"),
        F.count_if(bad_time).cast("long").alias("rows_bad_time"),
    ]


def profile_aggs(df: DataFrame, columns=None) -> list[Column]:
    columns = columns or [c for c in RAW_COLUMNS if c in df.columns]
    return [F.count_if(_missing(df, c)).cast("long").alias(c) for c in columns]


def cleaning_audit(df: DataFrame) -> DataFrame:
    """Rows in, kept and dropped by :func:`drop_incomplete`, and kept rows whose time is unreadable."""
    return df.agg(*audit_aggs(df))


def label_counts(df: DataFrame) -> DataFrame:
    """Rows per (label, scenario); a null is a group of its own."""
    return df.groupBy("tx_fraud", "tx_fraud_scenario").agg(F.count(F.lit(1)).alias("n"))


def derive_time_columns(df: DataFrame) -> DataFrame:
    """Repaired text, parsed time, calendar parts and weekend and night flags."""
    repaired = tf.repair_hour_24("tx_datetime")
    out = df.where(F.col("tx_datetime").isNotNull()).select(
        "transaction_id", "tx_datetime", repaired.alias("repaired")
    )
    out = out.withColumn("ts", tf.parse_timestamp("repaired"))
    return out.select(
        "transaction_id",
        "tx_datetime",
        "repaired",
        "ts",
        *[c.alias(n) for n, c in tf.calendar_columns("ts").items()],
        tf.weekend_flag("ts").alias("is_weekend"),
        tf.night_flag("ts").alias("is_night"),
    )


def with_calendar(rows: DataFrame) -> DataFrame:
    """Rows that carry ``ts`` with their calendar parts and weekend and night flags."""
    flags = {"is_weekend": tf.weekend_flag("ts"), "is_night": tf.night_flag("ts")}
    return rows.withColumns({**tf.calendar_columns("ts"), **flags})


def clean_transactions(raw: DataFrame, roll_date: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into usable rows and rows set aside for an unreadable time.

    Usable rows have all nine columns, a repaired ``tx_datetime`` and a ``ts``.
    Repeated rows stay separate rows.
    """
    parsed = with_parsed_time(drop_incomplete(raw), roll_date=roll_date)
    return parsed.where(F.col("ts").isNotNull()), parsed.where(F.col("ts").isNull())


def set_aside(raw: DataFrame) -> DataFrame:
    """Complete raw rows that the feature job sets aside because their time does not parse,
    with the repaired text that failed."""
    parsed = with_parsed_time(drop_incomplete(raw).withColumn("raw_datetime", F.col("tx_datetime")))
    return parsed.where(F.col("ts").isNull()).select(
        *RAW_COLUMNS[:1], F.col("raw_datetime").alias("tx_datetime"), F.col("tx_datetime").alias("repaired"),
        *RAW_COLUMNS[2:],
    )
