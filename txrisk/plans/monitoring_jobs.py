"""Jobs over the scoring service's request log: validation, scoring, dashboard counters, alerts."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import models, monitoring
from txrisk.session import use_utc
from txrisk.sources.tables import read_table

INTERVAL = "12 hours"


def _validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return monitoring.validate_requests(read_table(spark, tables_dir, "requests"))


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged request with its status and failing fields."""
    return _validated(spark, tables_dir).select("request_id", "ts", "path", "status", "bad_fields")


def score_requests(spark: SparkSession, tables_dir: str, model: PipelineModel | None = None) -> DataFrame:
    """Each scoring request with its status and, when valid, the model's prediction."""
    model = model or models.rule_scorecards()["latest"]
    return monitoring.score_requests(_validated(spark, tables_dir), model)


def fraud_predictions_per_interval(
    spark: SparkSession, tables_dir: str, model: PipelineModel | None = None, interval: str = INTERVAL
) -> DataFrame:
    """Predicted frauds per interval and their running total."""
    model = model or models.rule_scorecards()["latest"]
    return monitoring.fraud_per_interval(monitoring.scored_log(_validated(spark, tables_dir), model), interval)


def rejects_per_interval(spark: SparkSession, tables_dir: str, interval: str = INTERVAL) -> DataFrame:
    """Rejected (422) requests per interval."""
    return monitoring.rejects_per_interval(_validated(spark, tables_dir), interval)


def requests_by_path_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per path and status."""
    return monitoring.requests_by_status(_validated(spark, tables_dir))


def reject_alert(spark: SparkSession, tables_dir: str, interval: str = INTERVAL, threshold: int = 10) -> DataFrame:
    """Intervals with more than ``threshold`` rejects."""
    return monitoring.reject_alert(_validated(spark, tables_dir), interval, threshold)
