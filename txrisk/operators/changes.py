"""Which days of the feature table change when payments arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions import time as tf
from txrisk.schemas import LABEL_DELAY_DAYS, TERMINAL_BUCKET_SECONDS, WINDOW_DAYS
from txrisk.operators.windows import DAY_SECONDS


def _reached_days(rows: DataFrame, arrived: DataFrame, key: str, at: Column, per_day: int, least: int, most: int) -> DataFrame:
    """Days with a row that lies ``least`` to ``most`` time units after an arrived row of its key.

    Only the first and last unit of each key and day matter, as the reach is longer than two
    days: of the days that it touches, at most one end of it cuts each.
    """
    def ends(df: DataFrame, prefix: str) -> DataFrame:
        timed = df.select(F.col(key), at.alias("at")).withColumn("d", tf.floor_div("at", per_day))
        return timed.groupBy(key, "d").agg(F.min("at").alias(f"{prefix}_first"), F.max("at").alias(f"{prefix}_last"))

    ahead = F.explode(F.sequence(F.lit(least // per_day), F.lit(-(-most // per_day)))).alias("ahead")
    sources = ends(arrived, "new").select("*", ahead).withColumn("d", F.col("d") + F.col("ahead"))
    cut = (F.col("last") - F.col("new_first") >= least) & (F.col("first") - F.col("new_last") <= most)
    found = ends(rows, "row").withColumnsRenamed({"row_first": "first", "row_last": "last"}).join(sources, [key, "d"])
    return found.where(cut).select("d")


def changed_days(rows: DataFrame, arrived: DataFrame, days=WINDOW_DAYS, delay: int = LABEL_DELAY_DAYS) -> DataFrame:
    """The days (column ``day``) on which ``arrived`` payments lie or count in a rolling feature.

    Both tables hold usable payments with ``ts``; ``rows`` includes the arrived ones. The longest
    of the windows must be longer than two days.
    """
    per_day = DAY_SECONDS // TERMINAL_BUCKET_SECONDS
    spending = _reached_days(rows, arrived, "customer_id", F.unix_seconds("ts"), DAY_SECONDS, 0, max(days) * DAY_SECONDS)
    bucket = tf.time_bucket("ts", TERMINAL_BUCKET_SECONDS)
    risk = _reached_days(rows, arrived, "terminal_id", bucket, per_day, delay * per_day + 1, (delay + max(days)) * per_day)
    own = arrived.select(tf.floor_div(F.unix_seconds("ts"), DAY_SECONDS).alias("d"))
    return spending.union(risk).union(own).distinct().select(F.date_from_unix_date(F.col("d").cast("int")).alias("day"))
