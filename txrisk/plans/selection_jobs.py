"""Jobs that choose and order feature rows: periods, days, samples, splits, vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import models, quality, selection
from txrisk.plans.features import stored_features
from txrisk.sources import feature_store
from txrisk.sources.tables import read_table
from txrisk.session import use_utc

REPLAY_DAY = "2019-11-10"
VALIDATION_PERIOD = ("2019-10-28", "2019-11-05")


def order_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable payments numbered in global time order (ts, id, amount)."""
    use_utc(spark)
    clean, _ = quality.clean_transactions(read_table(spark, tables_dir, "transactions"))
    ranked = selection.order_by_time(clean.select("transaction_id", "ts", "tx_amount"))
    return ranked.select("position", "transaction_id", "ts", "tx_amount")


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` feature rows in time order."""
    return selection.preview(stored_features(spark, tables_dir), n)


def read_one_day(spark: SparkSession, tables_dir: str, date: str = REPLAY_DAY) -> DataFrame:
    """One stored day without its partition columns."""
    return feature_store.scan_day(stored_features(spark, tables_dir), date)


def select_period(
    spark: SparkSession, tables_dir: str, start: str = VALIDATION_PERIOD[0], end: str = VALIDATION_PERIOD[1]
) -> DataFrame:
    """Feature rows from ``start`` midnight through ``end`` midnight."""
    return selection.time_range(stored_features(spark, tables_dir), start, end)


def assign_split_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows labelled train, test or validation by the fixed periods."""
    split = selection.temporal_split(stored_features(spark, tables_dir))
    return split.select("transaction_id", "ts", "tx_fraud", "split")


def select_recent_days(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Feature rows of the last ``days`` days before the newest row."""
    return selection.recent_period(stored_features(spark, tables_dir), days)


def sample_transactions(
    spark: SparkSession, tables_dir: str, date: str = REPLAY_DAY, n: int = 10, seed: int = 0
) -> DataFrame:
    """A small repeatable random sample of one stored day."""
    return selection.sample_rows(read_one_day(spark, tables_dir, date), n=n, seed=seed)


def stratified_split(spark: SparkSession, tables_dir: str, test_share: float = 0.3, seed: int = 1) -> DataFrame:
    """Feature rows split 70/30 into train and test with equal fraud shares."""
    split = selection.stratified_split(stored_features(spark, tables_dir), test_share=test_share, seed=seed, keep=["transaction_id"])
    return split.select("transaction_id", "tx_fraud", "side")


def feature_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feature row's fifteen model inputs as one ordered array."""
    features = stored_features(spark, tables_dir)
    return features.select("transaction_id", "tx_fraud", models.feature_array().alias("features"))


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feature row's model inputs centred and scaled by mean and sample deviation."""
    features = stored_features(spark, tables_dir)
    return models.standardize(features).select("transaction_id", "scaled")


def validation_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.time_range(stored_features(spark, tables_dir), *VALIDATION_PERIOD)
