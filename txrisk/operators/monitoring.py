"""The scoring service's data work over its request log: validation, scoring, counters, alerts.

Validation follows the service's request schema: a POST to ``/predict/`` must carry a
JSON object with all 18 fields in convertible form, else it gets status 422. GET
``/`` and ``/metrics`` get 200. Other requests have no defined status and take no part
in the counters. Interval counters use tumbling windows aligned to midnight UTC.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions import codec
from txrisk.operators.models import score_batch
from txrisk.schemas import MESSAGE_FIELDS

PREDICT_PATH = "/predict/"


def _is_predict() -> Column:
    return (F.col("method") == "POST") & (F.col("path") == PREDICT_PATH)


def validate_requests(log: DataFrame) -> DataFrame:
    """Each request with ``status`` and ``bad_fields`` plus the converted 18 fields (prefixed ``f_``)."""
    checked = codec.with_checked_request(log.select("request_id", "ts", "method", "path", "body"), F.col("body"))
    is_predict = _is_predict()
    is_get_ok = (F.col("method") == "GET") & F.col("path").isin("/", "/metrics")
    status = (
        F.when(is_predict, F.when(F.size("_bad") == 0, F.lit(200)).otherwise(F.lit(422)))
        .when(is_get_ok, F.lit(200))
    )
    bad = F.when(is_predict, F.col("_bad"))
    return checked.select(
        "request_id", "ts", "method", "path", status.cast("int").alias("status"), bad.alias("bad_fields"),
        *[F.col(f"f_{n}") for n in MESSAGE_FIELDS],
    )


def _score_valid(validated: DataFrame, model: PipelineModel, scoreable: Column) -> DataFrame:
    """Score every row in one pass: rows that are not ``scoreable`` go through the model with
    zeroed inputs and get their prediction nulled, so no row is read twice and the model
    never sees a missing value."""
    inputs = {
        n: F.when(scoreable, F.col(f"f_{n}")).otherwise(F.lit(0).cast(validated.schema[f"f_{n}"].dataType))
        for n in MESSAGE_FIELDS
        if n != "ts"
    }
    prepared = validated.withColumns(inputs).withColumn("_scoreable", scoreable)
    scored = score_batch(prepared, model)
    return scored.withColumn("prediction", F.when(F.col("_scoreable"), F.col("prediction")))


def score_requests(validated: DataFrame, model: PipelineModel) -> DataFrame:
    """POST ``/predict/`` requests with a prediction for the valid ones (null for 422)."""
    predict = validated.where(_is_predict())
    scored = _score_valid(predict, model, F.col("status") == 200)
    return scored.select("request_id", "ts", "status", "prediction")


def windowed_counts(log: DataFrame, value: Column, name: str, interval: str) -> DataFrame:
    """Per tumbling window of ``ts``: requests with a defined status matching ``value``.

    Only windows holding at least one request with a defined status appear. The window
    filter is applied to the aggregate, not to the rows: rows keep flowing through the
    wide validation projection unfiltered, which keeps the optimizer's constraint
    inference small, and on a stream every entry still advances the watermark.
    """
    defined = F.col("status").isNotNull()
    counted = log.groupBy(F.window("ts", interval).alias("w")).agg(
        F.count_if(defined).alias("_defined"),
        F.count_if(defined & F.coalesce(value, F.lit(False))).cast("long").alias(name),
    )
    return counted.where(F.col("_defined") > 0).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), name
    )


def service_counts(scored_log: DataFrame, interval: str = "12 hours") -> DataFrame:
    """Per interval: requests with a defined status, rejected ones and predicted frauds."""
    defined = F.col("status").isNotNull()
    counted = scored_log.groupBy(F.window("ts", interval).alias("w")).agg(
        F.count_if(defined).alias("n_requests"),
        F.count_if(F.col("status") == 422).alias("n_rejects"),
        F.count_if(defined & (F.col("prediction") == 1.0)).alias("n_fraud"),
    )
    return counted.where(F.col("n_requests") > 0).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_requests", "n_rejects", "n_fraud"
    )


def fraud_per_interval(scored_log: DataFrame, interval: str = "12 hours") -> DataFrame:
    """Predicted frauds per interval and their running total over earlier intervals.

    ``scored_log`` holds the requests with the predictions of scored ones. The running
    total runs over the per-interval table, one row per interval, so its size is set by
    the time span, not by the request volume.
    """
    per = windowed_counts(scored_log, F.col("prediction") == 1.0, "n_fraud", interval)
    total = F.sum("n_fraud").over(Window.orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0))
    return per.withColumn("running_total", total.cast("long"))


def rejects_per_interval(validated: DataFrame, interval: str = "12 hours") -> DataFrame:
    return windowed_counts(validated, F.col("status") == 422, "n_rejects", interval)


def requests_by_status(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("status").isNotNull()).groupBy("path", "status").agg(F.count(F.lit(1)).alias("n"))


def reject_alert(validated: DataFrame, interval: str = "12 hours", threshold: int = 10) -> DataFrame:
    """Intervals with strictly more than ``threshold`` rejected requests."""
    return rejects_per_interval(validated, interval).where(F.col("n_rejects") > threshold)


def scored_log(validated: DataFrame, model: PipelineModel) -> DataFrame:
    """Every request, with the prediction of scored ones (null for the rest)."""
    scored = _score_valid(validated, model, _is_predict() & (F.col("status") == 200))
    return scored.select("request_id", "ts", "status", "prediction")
