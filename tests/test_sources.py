"""File listings, raw CSV scans, header CSV copies and the debug sink."""

import datetime as dt
import os

from txrisk.session import new_location
from txrisk.sources.listing import file_manifest
from txrisk.streaming.scoring import start_debug_sink


def _write_text(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_manifest_lists_names_and_lengths(spark):
    folder = new_location(spark, "test-landing-files")
    _write_text(f"{folder}/2019-12-02.txt", "abc\n")
    _write_text(f"{folder}/2019-12-01.txt", "a\n")
    rows = {(r.name, r.length) for r in file_manifest(spark, folder).collect()}
    assert rows == {("2019-12-01.txt", 2), ("2019-12-02.txt", 4)}


def test_debug_sink_shows_each_result(spark):
    folder = new_location(spark, "test-debug")
    rows = [(1, dt.datetime(2019, 12, 1), 0, 0.25, 0.0), (2, dt.datetime(2019, 12, 1), 1, 0.75, 1.0)]
    spark.createDataFrame(
        rows, "transaction_id long, ts timestamp, tx_fraud int, probability double, prediction double"
    ).write.parquet(f"{folder}/in")
    stream = spark.readStream.schema(
        "transaction_id long, ts timestamp, tx_fraud int, probability double, prediction double"
    ).parquet(f"{folder}/in")
    q = start_debug_sink(stream, output_format="memory", query_name="debug_results")
    q.processAllAvailable()
    q.stop()
    shown = spark.table("debug_results").orderBy("transaction_id").collect()
    assert [r.probability for r in shown] == [[0.75, 0.25], [0.25, 0.75]]
