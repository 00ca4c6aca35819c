"""Picking up newly landed files continuously and appending their parsed rows.

Landed files arrive as line tables (file_name, line_no, line), one or more files per
landed file. The file source remembers every file it has taken in its checkpoint, so
each is loaded once whatever order it arrives in, and a restart skips none.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from txrisk.schemas import LANDING_LINES_SCHEMA
from txrisk.sources.landing import parse_lines


def start_landing_ingest(
    spark: SparkSession,
    landing_dir: str,
    raw_path: str,
    checkpoint: str,
    files_per_batch: int = 100,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Stream landed line files from ``landing_dir`` into the raw store, partitioned by source file."""
    lines = (
        spark.readStream.schema(LANDING_LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )
    parsed = parse_lines(lines)
    w = (
        parsed.writeStream.format("parquet")
        .option("path", raw_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("file_name")
        .outputMode("append")
    )
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()
