"""Stream scoring equals batch scoring, routes bad messages aside and survives restarts."""

import json

from pyspark.sql import functions as F

from tests.helpers import payment_body
from txrisk.operators import messages, models
from txrisk.schemas import TOPIC_SCHEMA
from txrisk.session import new_location
from txrisk.sources import topics
from txrisk.streaming import scoring


def _topic(spark, path, values):
    rows = [
        (None if v is None else str(i).encode(), None if v is None else v.encode(), "transactions", 0, i, None, 0)
        for i, v in enumerate(values)
    ]
    spark.createDataFrame(rows, TOPIC_SCHEMA).withColumn("timestamp", F.current_timestamp()).write.mode(
        "append"
    ).parquet(path)


def test_stream_scores_like_batch_and_sets_bad_messages_aside(spark):
    src = new_location(spark, "test-topic")
    out = new_location(spark, "test-scoring")
    # Bodies are invented for the test: one good, one truncated, one missing a feature.
    good = json.dumps(payment_body(transaction_id=1, ts="2019-12-01T10:27:12.000Z", tx_amount=300.0))
    missing = payment_body(transaction_id=3)
    del missing["tx_amount"]
    _topic(spark, src, [good, '{"transaction_id": 2, "tx_am', json.dumps(missing)])
    model = models.rule_scorecards()["latest"]

    def run():
        stream = topics.read_topic(spark, "transactions", topics.FILES, {"path": src}, stream=True)
        scoring.start_scoring(stream, model, topics.FILES, {"path": f"{out}/results"}, f"{out}/rejects",
                              f"{out}/ck", available_now=True).awaitTermination()

    run()
    results = scoring.read_scored_results(spark.read.parquet(f"{out}/results")).collect()
    assert [(r.transaction_id, r.prediction) for r in results] == [(1, 1.0)]
    batch = models.score_batch(
        messages.decode_transaction_messages(spark.read.parquet(src)).where(F.col("transaction_id") == 1), model
    ).first()
    assert results[0].probability == [1 - batch.probability, batch.probability]
    rejects = {(r.offset, r.reason) for r in spark.read.parquet(f"{out}/rejects").collect()}
    assert rejects == {(1, "bad_value"), (2, "bad_feature")}
    run()
    assert spark.read.parquet(f"{out}/results").count() == 1
    # A new message after a restart is scored once; earlier ones are not scored again.
    _topic(spark, src, [json.dumps(payment_body(transaction_id=9, tx_amount=1.0))])
    run()
    ids = sorted(r.transaction_id for r in scoring.read_scored_results(spark.read.parquet(f"{out}/results")).collect())
    assert ids == [1, 9]


def test_encoded_messages_decode_back(spark, data_dir):
    from txrisk.plans.features import stored_features

    features = stored_features(spark, f"{data_dir}/sf0.001")
    encoded = messages.encode_transaction_messages(features).withColumn("topic", F.lit("transactions"))
    decoded = messages.decode_transaction_messages(
        encoded.select(F.col("key").cast("binary"), F.col("value").cast("binary"), "topic",
                       F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"))
    ).drop("partition", "offset")
    original = features.select(*decoded.columns)
    assert decoded.exceptAll(original).count() == 0 and original.exceptAll(decoded).count() == 0
