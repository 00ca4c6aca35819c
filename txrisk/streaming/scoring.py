"""Scoring payment messages as they arrive and publishing results to the results topic.

The stream is stateless: each message is decoded, checked and scored on its own with
a model loaded once at start. Messages that cannot be scored go to a reject output
with the reason instead of failing the query. Progress lives in checkpoints, so a
restart resumes where the last committed batch ended; the file sinks are exactly-once.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions import codec
from txrisk.operators import messages, models
from txrisk.sources import topics


def score_messages(source: DataFrame, model: PipelineModel) -> tuple[DataFrame, DataFrame]:
    """(results, rejects) from a payment topic, batch or stream.

    Results carry the source position, the decoded id, time and label, the fraud
    probability and the prediction; rejects carry the position, key and reason.
    """
    decoded = messages.decode_with_reason(source)
    good = decoded.where(F.col("reason").isNull()).drop("reason")
    scored = models.score_batch(good, model)
    results = scored.select(
        "partition", "offset", "transaction_id", "ts", "tx_fraud", "probability", "prediction"
    )
    rejects = decoded.where(F.col("reason").isNotNull()).select("partition", "offset", "key", "reason")
    return results, rejects


def result_messages(results: DataFrame) -> DataFrame:
    """Results as topic messages, with the source position in the headers."""
    headers = F.array(
        F.struct(F.lit("source_partition").alias("key"), F.col("partition").cast("string").cast("binary").alias("value")),
        F.struct(F.lit("source_offset").alias("key"), F.col("offset").cast("string").cast("binary").alias("value")),
    )
    return results.select(
        F.col("transaction_id").cast("string").alias("key"),
        codec.encode_result_value("probability").alias("value"),
        headers.alias("headers"),
    )


def start_scoring(
    source: DataFrame,
    model: PipelineModel,
    transport: str,
    sink_options: dict,
    rejects_path: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the scoring stream: results to topic 'results', rejects to ``rejects_path``.

    One query reads each micro-batch once; the batch is decoded and scored once (kept in
    memory for its two writes) and written to both outputs. File outputs go to one folder
    per batch id, overwritten on a retry, so a replayed batch replaces itself instead of
    adding rows; a broker receives results at least once.
    """
    decoded = messages.decode_with_reason(source)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        good = batch.where(F.col("reason").isNull()).drop("reason")
        scored = models.score_batch(good, model).select(
            "partition", "offset", "transaction_id", "ts", "tx_fraud", "probability", "prediction"
        )
        out = result_messages(scored)
        if transport == topics.KAFKA:
            topics.publish_batch(out, messages.RESULTS_TOPIC, transport, sink_options)
        else:
            topics.as_topic_rows(out, messages.RESULTS_TOPIC).write.mode("overwrite").parquet(
                f"{sink_options['path']}/batch={batch_id}"
            )
        rejects = batch.where(F.col("reason").isNotNull()).select("partition", "offset", "key", "reason")
        rejects.write.mode("overwrite").parquet(f"{rejects_path}/batch={batch_id}")
        batch.unpersist()

    writer = decoded.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def source_position(part: str) -> Column:
    """The ``partition`` or ``offset`` of the payment message, as a result's headers give it."""
    return F.filter("headers", lambda x: x["key"] == f"source_{part}")[0]["value"].cast("string")


def read_scored_results(topic_rows: DataFrame) -> DataFrame:
    """Published results decoded, with the source position taken from the headers."""
    rows = topic_rows.where(F.col("topic") == messages.RESULTS_TOPIC)
    parsed = codec.with_parsed_result(rows, codec.as_text("value"))
    return parsed.select(
        source_position("partition").cast("int").alias("partition"),
        source_position("offset").cast("long").alias("offset"),
        *codec.result_fields(),
    )


def start_debug_sink(results: DataFrame, output_format: str = "console", query_name: str | None = None) -> StreamingQuery:
    """Print (or keep in memory, with ``memory``) each micro-batch of results for an operator.

    Results are shown as id, time, label, probability pair and prediction, in append mode.
    """
    shown = results.select(
        "transaction_id", "ts", "tx_fraud", models.probability_pair("probability").alias("probability"), "prediction"
    )
    writer = shown.writeStream.format(output_format).outputMode("append")
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def start_printing(source: DataFrame, model: PipelineModel, printed_path: str, checkpoint: str) -> StreamingQuery:
    """Print every scored result of each micro-batch, and keep what was printed.

    Rows are fetched for printing one partition at a time. Runs until the input is drained.
    """

    def print_batch(batch: DataFrame, batch_id: int) -> None:
        path = f"{printed_path}/batch={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        print(f"Batch {batch_id}: {', '.join(batch.columns)}")
        for row in batch.sparkSession.read.schema(batch.schema).parquet(path).toLocalIterator():
            print(*row, sep=", ")

    shown = score_messages(source, model)[0].select(
        "transaction_id", "ts", "tx_fraud", models.probability_pair("probability").alias("probability"), "prediction"
    )
    writer = shown.writeStream.foreachBatch(print_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()
