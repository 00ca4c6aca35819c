"""Jobs for analysts and model owners: thresholds, review queue, terminals, drift, lost payments."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import messages, review, selection
from txrisk.plans.features import stored_features
from txrisk.plans.model_jobs import TRAIN_PERIOD, score_feature_table
from txrisk.session import use_utc
from txrisk.sources.tables import read_table


def threshold_choice(spark: SparkSession, tables_dir: str, model: PipelineModel | None = None) -> DataFrame:
    """Acceptance metrics of the validation period at every threshold, the best one marked."""
    return review.threshold_choice(score_feature_table(spark, tables_dir, model))


def review_queue(
    spark: SparkSession, tables_dir: str, per_day: int = 100, model: PipelineModel | None = None
) -> DataFrame:
    """The payments of each validation day that the model is least sure of."""
    return review.review_queue(score_feature_table(spark, tables_dir, model), per_day)


def terminal_risk_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments, frauds and delayed risk of every terminal and day."""
    return review.terminal_risk_by_day(stored_features(spark, tables_dir))


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the model inputs in scoreable payment messages are from the train period's."""
    train = selection.time_range(stored_features(spark, tables_dir), *TRAIN_PERIOD)
    live = messages.decode_with_reason(read_table(spark, tables_dir, "messages")).where("reason is null")
    return review.feature_drift(train, live)


def scoring_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message key with its payments and results: scored, lost, rejected or unknown."""
    use_utc(spark)
    return messages.reconcile(read_table(spark, tables_dir, "messages"))
