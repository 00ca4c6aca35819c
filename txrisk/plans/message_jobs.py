"""Jobs over message topics: decode, quarantine, encode, publish, score as a stream, read back."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import messages, models, selection
from txrisk.plans.model_jobs import score_feature_table
from txrisk.plans.selection_jobs import REPLAY_DAY, read_one_day
from txrisk.session import new_location, use_utc
from txrisk.sources import topics
from txrisk.sources.tables import read_table, stream_location
from txrisk.streaming import scoring


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "messages")


def topic_files(spark: SparkSession, tables_dir: str) -> dict:
    """File-transport options reading the ``messages`` table of a data folder as a topic."""
    return stream_location(spark, tables_dir, "messages")


def decode_transaction_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment messages decoded into the 18 typed scoring fields."""
    return messages.decode_transaction_messages(_topic(spark, tables_dir))


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment messages that cannot be scored, with the reason."""
    return messages.quarantine_bad_messages(_topic(spark, tables_dir))


def decode_result_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result messages with topic position and decoded fields."""
    return messages.decode_result_messages(_topic(spark, tables_dir))


def result_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per topic partition with offset range."""
    return messages.result_message_counts(_topic(spark, tables_dir))


def encode_transaction_messages(spark: SparkSession, tables_dir: str, date: str = REPLAY_DAY) -> DataFrame:
    """One stored day as payment messages."""
    return messages.encode_transaction_messages(read_one_day(spark, tables_dir, date))


def encode_result_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored validation rows as result messages."""
    return messages.encode_result_messages(score_feature_table(spark, tables_dir))


def request_replay(spark: SparkSession, tables_dir: str, date: str = REPLAY_DAY) -> DataFrame:
    """One stored day as scoring-request bodies in time order."""
    return messages.request_bodies(read_one_day(spark, tables_dir, date))


def fraud_request_replay(spark: SparkSession, tables_dir: str, date: str = REPLAY_DAY) -> DataFrame:
    """One stored day's frauds as scoring-request bodies in time order."""
    return messages.request_bodies(read_one_day(spark, tables_dir, date), fraud_only=True)


def publish_day_sample(
    spark: SparkSession,
    tables_dir: str,
    date: str = REPLAY_DAY,
    n: int = 10,
    seed: int = 0,
    transport: str = topics.FILES,
    options: dict | None = None,
) -> DataFrame:
    """Sample a stored day, publish it to topic 'transactions', and return what was written."""
    options = options or {"path": new_location(spark, "topic")}
    sample = selection.sample_rows(read_one_day(spark, tables_dir, date), n=n, seed=seed)
    encoded = messages.encode_transaction_messages(sample).checkpoint(eager=True)
    topics.publish_batch(encoded, messages.PAYMENTS_TOPIC, transport, options)
    return encoded


def run_scoring_stream(
    spark: SparkSession,
    source: DataFrame,
    model: PipelineModel,
    location: str,
    transport: str = topics.FILES,
    options: dict | None = None,
) -> DataFrame:
    """Score a topic stream until it has no more input; return the results topic decoded.

    A broker is reached with ``options``; file results go to a folder under ``location``.
    """
    results_path = f"{location}/results-topic"
    sink = {"path": results_path} if transport == topics.FILES else options or {}
    query = scoring.start_scoring(
        source, model, transport, sink, f"{location}/rejects", f"{location}/checkpoints",
        available_now=True,
    )
    query.awaitTermination()
    if transport == topics.FILES:
        return scoring.read_scored_results(spark.read.parquet(results_path))
    return scoring.read_scored_results(topics.read_topic(spark, messages.RESULTS_TOPIC, transport, sink))


def stream_scoring_job(
    spark: SparkSession,
    tables_dir: str,
    model: PipelineModel | None = None,
    transport: str = topics.FILES,
    options: dict | None = None,
) -> DataFrame:
    """Stream the payments topic from the earliest offset, score, publish; return the results.

    ``transport`` and its connection ``options`` say where the topics are, by default in the
    message table of ``tables_dir``.
    """
    use_utc(spark)
    model = model or models.rule_scorecards()["latest"]
    source = topics.read_topic(
        spark, messages.PAYMENTS_TOPIC, transport, options or topic_files(spark, tables_dir), stream=True
    )
    out = run_scoring_stream(spark, source, model, new_location(spark, "scoring-stream"), transport, options)
    return out.select("partition", "offset", "transaction_id", "ts", "tx_fraud", "probability", "prediction")


def scoring_loop(spark: SparkSession, tables_dir: str, model: PipelineModel | None = None) -> DataFrame:
    """Publish a sample of a day, score it as a stream, read and decode the results."""
    use_utc(spark)
    model = model or models.rule_scorecards()["latest"]
    location = new_location(spark, "scoring-loop")
    options = {"path": f"{location}/payments-topic"}
    publish_day_sample(spark, tables_dir, transport=topics.FILES, options=options)
    source = topics.read_topic(spark, messages.PAYMENTS_TOPIC, topics.FILES, options, stream=True)
    out = run_scoring_stream(spark, source, model, location)
    return out.select("transaction_id", "ts", "tx_fraud", "probability", "prediction")
