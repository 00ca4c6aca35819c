"""Jobs without a reference statement, checked by exact round trips and batch equivalents."""

from pyspark.sql import functions as F

from txrisk.functions import codec
from txrisk.operators import messages, models, selection
from txrisk.plans import message_jobs, selection_jobs
from txrisk.plans.features import stored_features
from txrisk.schemas import MESSAGE_FIELDS


def test_request_bodies_decode_to_the_day_rows(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    replay = message_jobs.request_replay(spark, tables)
    decoded = codec.with_checked_request(replay, F.col("body"))
    assert decoded.where(F.size("_bad") > 0).count() == 0
    day = selection_jobs.read_one_day(spark, tables).select(*MESSAGE_FIELDS)
    back = decoded.select(*[F.col(f"f_{c}").cast(day.schema[c].dataType).alias(c) for c in MESSAGE_FIELDS])
    assert back.exceptAll(day).count() == 0 and day.exceptAll(back).count() == 0
    seqs = [r.seq for r in replay.orderBy("seq").collect()]
    assert seqs == list(range(1, len(seqs) + 1))
    times = [r.f_ts for r in decoded.orderBy("seq").select("f_ts").collect()]
    assert times == sorted(times)


def test_fraud_replay_holds_only_frauds(spark, data_dir):
    replay = message_jobs.fraud_request_replay(spark, f"{data_dir}/sf0.01")
    labels = replay.select(F.get_json_object("body", "$.tx_fraud").cast("int").alias("y")).distinct().collect()
    assert {r.y for r in labels} <= {1}


def test_sample_is_small_repeatable_and_from_the_day(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    day = selection_jobs.read_one_day(spark, tables)
    a = selection.sample_rows(day, n=10, seed=4)
    b = selection.sample_rows(day.repartition(7), n=10, seed=4)
    assert a.count() <= 10
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(day).count() == 0


def test_stream_scoring_matches_batch_scoring(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    streamed = message_jobs.stream_scoring_job(spark, tables)
    topic = spark.read.parquet(f"{tables}/messages.parquet")
    decoded = messages.decode_with_reason(topic).where(F.col("reason").isNull())
    batch = models.score_batch(decoded, models.rule_scorecards()["latest"]).select(
        "partition", "offset", "transaction_id", "ts", "tx_fraud",
        models.probability_pair("probability").alias("probability"), "prediction",
    )
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_scoring_loop_agrees_with_table_scores(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    looped = message_jobs.scoring_loop(spark, tables)
    assert looped.count() <= 10
    day = selection_jobs.read_one_day(spark, tables)
    scored = models.score_batch(day, models.rule_scorecards()["latest"]).select(
        "transaction_id", "ts", "tx_fraud", models.probability_pair("probability").alias("probability"), "prediction"
    )
    assert looped.exceptAll(scored).count() == 0


def test_result_messages_decode_back(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    features = stored_features(spark, tables)
    scored = models.score_batch(features, models.rule_scorecards()["latest"])
    encoded = messages.encode_result_messages(scored).select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit("results").alias("topic"), F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
    )
    back = messages.decode_result_messages(encoded).select("transaction_id", "ts", "tx_fraud", "probability", "prediction")
    want = scored.select("transaction_id", "ts", "tx_fraud", models.probability_pair("probability").alias("probability"), "prediction")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_each_copy_is_drawn_for_itself(spark, monkeypatch):
    monkeypatch.setattr(selection, "COPIES_AT_ONCE", 7)
    rows = spark.range(20).select(F.when(F.col("id") < 15, 0).otherwise(F.col("id")).alias("a"), F.lit("x").alias("b"))
    everything = selection.sample_rows(rows, n=20, seed=3).collect()
    assert sorted(everything) == sorted(rows.collect())
    sizes = [selection.sample_rows(rows, n=5, seed=s).count() for s in range(12)]
    assert max(sizes) <= 5 and 2 < sum(sizes) / len(sizes)
    assert any(r["count"] > 1 for s in range(12) for r in selection.sample_rows(rows, 5, s).groupBy("a").count().collect())
