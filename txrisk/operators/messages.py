"""Payment and result messages on a topic, and replayed scoring requests.

A topic is any DataFrame with a broker's columns (key, value, topic, partition,
offset, ...), read in batch or as a stream; all operators here are stateless
projections, so they serve both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions import codec
from txrisk.functions import time as tf
from txrisk.operators.ranking import global_position
from txrisk.schemas import MODEL_FEATURES

PAYMENTS_TOPIC = "transactions"
RESULTS_TOPIC = "results"


def encode_transaction_messages(features: DataFrame) -> DataFrame:
    """Feature rows to (key, value): the id as text and the 18 scoring fields as JSON."""
    return features.select(
        F.col("transaction_id").cast("string").alias("key"), codec.encode_message_value().alias("value")
    )


def decode_transaction_messages(topic: DataFrame, name: str = PAYMENTS_TOPIC) -> DataFrame:
    """Payment messages to partition, offset and the 18 typed fields (bad or absent ones null)."""
    msgs = topic.where(F.col("topic") == name)
    parsed = codec.with_parsed_message(msgs, codec.as_text("value"))
    return parsed.select("partition", "offset", *codec.message_fields())


def decode_with_reason(topic: DataFrame, name: str = PAYMENTS_TOPIC, carry: tuple = ()) -> DataFrame:
    """Decoded payment messages with their key text and ``reason``: null when scoreable,
    'bad_value' when the value is not a JSON object, else 'bad_feature' when a model input
    is missing or NaN. ``carry`` adds columns of the topic."""
    msgs = topic.where(F.col("topic") == name)
    parsed = codec.with_parsed_message(msgs, codec.as_text("value"))
    decoded = parsed.select(
        "partition", "offset", F.col("key").cast("string").alias("key"), *carry, "_is_object", *codec.message_fields()
    )
    reason = (
        F.when(~F.col("_is_object"), F.lit("bad_value"))
        .when(~codec.features_complete(MODEL_FEATURES), F.lit("bad_feature"))
    )
    return decoded.withColumn("reason", reason).drop("_is_object")


def quarantine_bad_messages(topic: DataFrame, name: str = PAYMENTS_TOPIC) -> DataFrame:
    """Messages that cannot be scored, with the reason, instead of failing the stream."""
    return decode_with_reason(topic, name).where(F.col("reason").isNotNull()).select(
        "partition", "offset", "key", "reason"
    )


def reconcile(topic: DataFrame) -> DataFrame:
    """Per key of either topic: messages sent and results, the first of each, and what became of it.

    A payment is scored when a result has its key, lost when it could have been scored,
    else rejected; results without a payment are unknown. Messages without a key are left out.
    """
    key, time = F.col("key").alias("id"), F.col("timestamp").alias("at")
    sent = decode_with_reason(topic, carry=(key, time)).select("id", "at", F.lit(True).alias("is_sent"), F.col("reason").isNull().alias("scoreable"))
    results = topic.where(F.col("topic") == RESULTS_TOPIC).select(key, time, F.lit(False), F.lit(False))
    is_sent = F.col("is_sent")
    by_key = sent.union(results).where("id is not null").groupBy("id").agg(
        F.count_if(is_sent).alias("n_sent"), F.count_if(~is_sent).alias("n_results"),
        F.min(F.when(is_sent, F.col("at"))).alias("first_sent"), F.min(F.when(~is_sent, F.col("at"))).alias("first_result"),
        F.bool_or("scoreable").alias("scoreable"),
    )
    state = (
        F.when(F.col("n_sent") == 0, "unknown").when(F.col("n_results") > 0, "scored")
        .when(F.col("scoreable"), "lost").otherwise("rejected")
    )
    delay = (F.unix_micros("first_result") - F.unix_micros("first_sent")) / F.lit(1e6)
    return by_key.select(
        F.col("id").cast("string").alias("key"), "n_sent", "n_results", "first_sent", "first_result",
        delay.alias("delay_seconds"), state.alias("state"),
    )


def encode_result_messages(scored: DataFrame) -> DataFrame:
    """Scored rows to result messages (key = id as text)."""
    return scored.select(
        F.col("transaction_id").cast("string").alias("key"), codec.encode_result_value().alias("value")
    )


def decode_result_messages(topic: DataFrame, name: str = RESULTS_TOPIC) -> DataFrame:
    """Result messages with their position, key text and decoded fields."""
    msgs = topic.where(F.col("topic") == name)
    parsed = codec.with_parsed_result(msgs, codec.as_text("value"))
    return parsed.select("partition", "offset", F.col("key").cast("string").alias("key"), *codec.result_fields())


def result_message_counts(topic: DataFrame) -> DataFrame:
    """Messages per (topic, partition) with the smallest and largest offset, as a consumer reports."""
    return topic.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_messages"), F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset")
    )


def request_bodies(day_rows: DataFrame, fraud_only: bool = False, path: str = "/predict/") -> DataFrame:
    """One stored day as scoring-request bodies in time order: (seq, path, body).

    ``seq`` is the exact rank by time then id, computed without a single-task sort.
    """
    rows = day_rows.where(F.col("tx_fraud") == 1) if fraud_only else day_rows
    bodies = rows.select(
        "ts", "transaction_id", "tx_amount",
        codec.encode_message_value(tf.format_request_time).alias("body"),
    )
    ranked = global_position(bodies, [F.col("ts"), F.col("transaction_id"), F.col("body")], name="seq")
    return ranked.select("seq", F.lit(path).alias("path"), "body")
