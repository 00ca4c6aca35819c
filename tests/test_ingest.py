"""Incremental ingest, backfill and the landed-file stream keep every file exactly once."""

import datetime as dt

from pyspark.sql import functions as F

from txrisk.schemas import FILE_LISTING_SCHEMA, LANDING_LINES_SCHEMA
from txrisk.session import new_location
from txrisk.sources import ingest
from txrisk.streaming.ingest import start_landing_ingest

T0 = dt.datetime(2019, 12, 1)


def _inputs(spark):
    listing = spark.createDataFrame(
        [
            ("landing", "a.txt", "s3://landing/a.txt", 10, T0),
            ("landing", "b.txt", "s3://landing/b.txt", 20, T0),
            ("landing", "c.txt", "s3://landing/c.txt", 30, T0),
            ("ingested", "a.txt", "hdfs://raw/a.txt", 11, T0),
        ],
        FILE_LISTING_SCHEMA,
    )
    lines = spark.createDataFrame(
        [
            ("b.txt", 1, "# header"),
            ("b.txt", 2, "1,2019-12-01 00:00:01,5,17,9.99,1,0,0,0"),
            ("b.txt", 3, ""),
            ("b.txt", 4, "2,2019-12-01 24:00:02,5,17,12a,2,0,0,0"),
            ("c.txt", 1, "3,2019-12-02 00:00:01,6,18,1.5,3,1,1,2,extra"),
        ],
        LANDING_LINES_SCHEMA,
    )
    return listing, lines


def _store(spark):
    root = new_location(spark, "test-raw")
    return ingest.RawStore(spark, f"{root}/raw", f"{root}/manifest")


def test_next_file_runs_take_b_then_c_then_nothing(spark):
    listing, lines = _inputs(spark)
    store = _store(spark)
    first = ingest.ingest_next_file(store, listing, lines).collect()
    assert {r.file_name for r in first} == {"b.txt"} and len(first) == 2
    second = ingest.ingest_next_file(store, listing, lines).collect()
    assert {r.file_name for r in second} == {"c.txt"}
    assert ingest.ingest_next_file(store, listing, lines).count() == 0
    assert store.rows().count() == 3


def test_rerun_after_lost_manifest_loads_nothing_twice(spark):
    listing, lines = _inputs(spark)
    store = _store(spark)
    ingest.ingest_next_file(store, listing, lines)
    # Simulate a crash between the data write and the manifest: point at a fresh manifest.
    retry = ingest.RawStore(spark, store.path, store.manifest + "-lost")
    ingest.ingest_next_file(retry, listing, lines)
    assert retry.rows().where(F.col("file_name") == "b.txt").count() == 2


def test_backfill_then_nothing_left(spark):
    listing, lines = _inputs(spark)
    store = _store(spark)
    got = {(r.name, r.reason, r.n_rows) for r in ingest.ingest_backfill(store, listing, lines).collect()}
    assert got == {("a.txt", "changed", 0), ("b.txt", "missing", 2), ("c.txt", "missing", 1)}
    assert ingest.ingest_backfill(store, listing, lines).count() == 0


def test_until_caught_up_numbers_runs_in_name_order(spark):
    listing, lines = _inputs(spark)
    store = _store(spark)
    runs = [(r.run, r.file_name, r.n_rows) for r in ingest.ingest_until_caught_up(store, listing, lines).orderBy("run").collect()]
    assert runs == [(1, "b.txt", 2), (2, "c.txt", 1)]
    assert ingest.ingest_until_caught_up(store, listing, lines).count() == 0


def test_landing_stream_takes_each_file_once_across_restarts(spark):
    _, lines = _inputs(spark)
    landing = new_location(spark, "test-landing")
    out = new_location(spark, "test-landing-out")
    lines.where(F.col("file_name") == "b.txt").write.parquet(f"{landing}/b")
    q = start_landing_ingest(spark, landing, f"{out}/raw", f"{out}/ck", available_now=True)
    q.awaitTermination()
    lines.where(F.col("file_name") == "c.txt").write.parquet(f"{landing}/c")
    for _ in range(2):
        q = start_landing_ingest(spark, landing, f"{out}/raw", f"{out}/ck", available_now=True)
        q.awaitTermination()
    rows = spark.read.parquet(f"{out}/raw").groupBy("file_name").count().collect()
    assert {(r.file_name, r["count"]) for r in rows} == {("b.txt", 2), ("c.txt", 1)}


def test_store_listing_of_both_stores_matches_sql(spark, data_dir):
    from tests import sql_compare
    from txrisk.plans import ingest_jobs
    from txrisk.plans.reference_sql import STORE_FILES

    tables = f"{data_dir}/odd"
    for store in ("landing", "ingested"):
        got = sql_compare.rows_of_spark(ingest_jobs.list_store_files(spark, tables, store=store))
        sql = (
            "SELECT row_number() OVER (ORDER BY name) AS position, name, path, length FROM ("
            + STORE_FILES.format(store=store) + ")"
        )
        assert sql_compare.differences(got, sql_compare.rows_of_sql(sql_compare.duck(tables), sql)) == []
