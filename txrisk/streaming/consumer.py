"""Following the results topic: decode each result message with its position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from txrisk.operators import messages
from txrisk.streaming.scoring import read_scored_results, source_position


def start_result_consumer(
    topic_stream: DataFrame, path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Append decoded result messages to ``path``; resumes from ``checkpoint``."""
    decoded = messages.decode_result_messages(topic_stream)
    w = decoded.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.outputMode("append").start()


def start_results_once(
    topic_stream: DataFrame, path: str, checkpoint: str, repeats_within: str = "1 hour", available_now: bool = False
) -> StreamingQuery:
    """Append each payment message's result to ``path`` once, though the topic may repeat it.

    Results are told apart by the position of their payment message in the headers, so a payment
    sent twice keeps two results. Positions are remembered for ``repeats_within`` of broker time.
    """
    placed = topic_stream.withWatermark("timestamp", repeats_within).withColumns(
        {"_partition": source_position("partition"), "_offset": source_position("offset")}
    )
    once = read_scored_results(placed.dropDuplicatesWithinWatermark(["_partition", "_offset"]))
    w = once.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.outputMode("append").start()
