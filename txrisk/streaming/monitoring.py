"""The service's request log as a stream: scoring, counters and the reject alert.

Interval counts use event-time windows with a watermark, so entries written up to
``lateness`` after later ones still count, each closed window is emitted once, and
state older than the watermark is dropped. The watermark sits on the raw log, so every
entry advances event time, even one without a defined status. Progress and state live
in checkpoints.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txrisk.operators import monitoring


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def start_request_scoring(
    log: DataFrame, model: PipelineModel, path: str, checkpoint: str, available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Validate and score each POST /predict/ request once; results appended to ``path``."""
    scored = monitoring.score_requests(monitoring.validate_requests(log), model)
    w = scored.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return _trigger(w.outputMode("append"), available_now, processing_time).start()


def start_reject_alert(
    log: DataFrame, path: str, checkpoint: str, interval: str = "12 hours", threshold: int = 10,
    lateness: str = "2 hours", available_now: bool = False, processing_time: str | None = None,
) -> StreamingQuery:
    """Emit every closed interval with more than ``threshold`` rejects, once, to ``path``."""
    validated = monitoring.validate_requests(log.withWatermark("ts", lateness))
    counts = monitoring.windowed_counts(validated, F.col("status") == 422, "n_rejects", interval)
    alerts = counts.where(F.col("n_rejects") > threshold)
    w = alerts.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return _trigger(w.outputMode("append"), available_now, processing_time).start()


def start_fraud_counter(
    log: DataFrame, model: PipelineModel, path: str, checkpoint: str, interval: str = "12 hours",
    lateness: str = "2 hours", available_now: bool = False, processing_time: str | None = None,
) -> StreamingQuery:
    """Predicted frauds per closed interval, each valid request scored once, appended to ``path``."""
    scored = monitoring.scored_log(monitoring.validate_requests(log.withWatermark("ts", lateness)), model)
    counts = monitoring.windowed_counts(scored, F.col("prediction") == 1.0, "n_fraud", interval)
    w = counts.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return _trigger(w.outputMode("append"), available_now, processing_time).start()


def start_status_counters(
    log: DataFrame, path: str, checkpoint: str, available_now: bool = False, processing_time: str | None = None,
) -> StreamingQuery:
    """Keep requests-by-path-and-status counts current; each batch replaces the table at ``path``.

    The counts per (path, status) are small and bounded, so complete mode rewrites them
    whole; a retried batch writes the same table again.
    """
    counts = monitoring.requests_by_status(monitoring.validate_requests(log))

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    w = counts.writeStream.outputMode("complete").foreachBatch(replace).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, processing_time).start()


def start_dashboard(
    log: DataFrame, model: PipelineModel, path: str, checkpoint: str, interval: str = "12 hours", threshold: int = 10,
    lateness: str = "2 hours", available_now: bool = False, processing_time: str | None = None,
) -> StreamingQuery:
    """Append each closed interval's requests, rejects, predicted frauds, their running total, and
    whether rejects exceed ``threshold``, to ``path``.

    Intervals close in the order of time, so a total goes on from the last one that earlier
    batches wrote. Each batch has a folder of its own, which a retry replaces; one row an interval
    gets there, however busy it was.
    """
    scored = monitoring.scored_log(monitoring.validate_requests(log.withWatermark("ts", lateness)), model)
    counts = monitoring.service_counts(scored, interval).withColumn("alert", F.col("n_rejects") > threshold)
    written = f"{counts.schema.toDDL()}, running_total long, batch long"

    def add_total(closed: DataFrame, batch: int) -> None:
        before = 0
        if batch:
            earlier = closed.sparkSession.read.schema(written).parquet(path).where(F.col("batch") < batch)
            before = earlier.agg(F.max("running_total")).first()[0] or 0
        so_far = F.sum("n_fraud").over(Window.orderBy("window_start")) + before
        closed.withColumn("running_total", so_far).write.mode("overwrite").parquet(f"{path}/batch={batch}")

    w = counts.writeStream.outputMode("append").foreachBatch(add_total)
    return _trigger(w.option("checkpointLocation", checkpoint), available_now, processing_time).start()
