"""Histories as of one moment, for features of new payments without a search through old ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions import time as tf
from txrisk.operators.windows import DAY_SECONDS
from txrisk.schemas import LABEL_DELAY_DAYS, TERMINAL_BUCKET_SECONDS, WINDOW_DAYS

CUSTOMER, TERMINAL = "customer", "terminal"


def _totals(rows: DataFrame, entity: str, key: str, value: str, at: Column, least: int, per_day: int, days) -> DataFrame:
    """Count and sum of ``value`` per ``key`` over rows of age ``least`` to N days, for each N."""
    aged = rows.select(F.col(key).alias("entity_id"), F.col(value).cast("double").alias("value"), at.alias("age"))
    first = least // per_day * per_day
    within = lambda n: F.col("age") <= first + n * per_day
    columns = []
    for n in days:
        columns.append(F.count_if(within(n)).alias(f"nb_tx_{n}day"))
        columns.append(F.coalesce(F.sum(F.when(within(n), F.col("value"))), F.lit(0.0)).alias(f"total_{n}day"))
    grouped = aged.where(F.col("age") >= least).where(within(max(days))).groupBy("entity_id").agg(*columns)
    return grouped.select(F.lit(entity).alias("entity"), "*")


def histories_as_of(features: DataFrame, as_of: dt.datetime, days=WINDOW_DAYS, delay: int = LABEL_DELAY_DAYS) -> DataFrame:
    """One row per customer and terminal with payments in its longest frame before ``as_of``, in UTC.

    ``total_Nday`` sums a customer's amounts or a terminal's frauds over the same frames as the
    rolling features, which :func:`features_of_new` completes for a payment made at ``as_of``.
    """
    now = int(as_of.replace(tzinfo=dt.timezone.utc).timestamp())
    per_day = DAY_SECONDS // TERMINAL_BUCKET_SECONDS
    # Only the days that a frame reaches are read.
    reach = F.make_date("year", "month", "day").between(as_of.date() - dt.timedelta(days=max(days) + delay + 1), as_of.date())
    rows = features.where(reach)
    seconds = F.lit(now) - F.unix_seconds("ts")
    hours = F.lit(now // TERMINAL_BUCKET_SECONDS) - tf.time_bucket("ts", TERMINAL_BUCKET_SECONDS)
    customers = _totals(rows, CUSTOMER, "customer_id", "tx_amount", seconds, 0, DAY_SECONDS, days)
    return customers.unionByName(_totals(rows, TERMINAL, "terminal_id", "tx_fraud", hours, delay * per_day + 1, per_day, days))


def store_for_lookup(histories: DataFrame, name: str, path: str, buckets: int = 64) -> DataFrame:
    """Save histories as table ``name`` at ``path``, apart by entity and bucketed by id.

    A join with payments on ``entity_id`` shuffles the payments only, not the stored side.
    """
    (
        histories.write.mode("overwrite").option("path", path)
        .partitionBy("entity").bucketBy(buckets, "entity_id").sortBy("entity_id").saveAsTable(name)
    )
    return histories.sparkSession.table(name).select(*histories.columns)


def features_of_new(payments: DataFrame, stored: DataFrame, days=WINDOW_DAYS) -> DataFrame:
    """Payments made at the moment of the stored histories, with their rolling features."""
    def side(entity: str, key: str, prefix: str) -> DataFrame:
        rows = stored.where(F.col("entity") == entity).drop("entity")
        return rows.withColumnsRenamed({"entity_id": key, **{c: prefix + c for c in rows.columns if c != "entity_id"}})

    known = lambda c: F.coalesce(F.col(c), F.lit(0))
    out = payments.join(side(CUSTOMER, "customer_id", "_c_"), "customer_id", "left").join(side(TERMINAL, "terminal_id", "_t_"), "terminal_id", "left")
    made = {}
    for n in days:
        count, risky = known(f"_c_nb_tx_{n}day") + 1, known(f"_t_nb_tx_{n}day")
        made[f"customer_id_nb_tx_{n}day_window"] = count
        made[f"customer_id_avg_amount_{n}day_window"] = (known(f"_c_total_{n}day") + F.col("tx_amount")) / count
        made[f"terminal_id_nb_tx_{n}day_window"] = risky
        made[f"terminal_id_risk_{n}day_window"] = F.when(risky > 0, F.col(f"_t_total_{n}day") / risky).otherwise(F.lit(0.0))
    return out.select(*payments.columns, *[c.alias(name) for name, c in made.items()])
