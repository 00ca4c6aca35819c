"""Edge cases of time parsing, frames, metrics, request validation and alerts."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.helpers import payment_body, raw_rows
from txrisk.functions import time as tf
from txrisk.operators import evaluation, monitoring, quality, selection, windows
from txrisk.operators.models import rule_scorecards
from txrisk.plans.features import feature_rows
from txrisk.schemas import REQUEST_LOG_SCHEMA


def test_hour_24_keeps_the_date_and_junk_is_null(spark):
    df = spark.createDataFrame(
        [("2019-11-24 24:24:24",), ("junk",), ("2019-11-09 24:13:05",), (" 2019-11-09 10:00:00",), ("2019-11-09 10:00",)],
        "s string",
    )
    out = df.select(tf.repair_hour_24("s").alias("r")).select("r", tf.parse_timestamp("r").alias("ts")).collect()
    assert out[0]["r"] == "2019-11-24 00:24:24"
    assert out[0]["ts"] == dt.datetime(2019, 11, 24, 0, 24, 24)
    assert out[1]["ts"] is None
    assert out[2]["r"] == "2019-11-09 00:13:05"
    assert out[3]["ts"] is None and out[4]["ts"] is None


def test_roll_date_moves_hour_24_to_the_next_day(spark):
    df = spark.createDataFrame([("2019-11-30 24:10:00",)], "s string")
    assert df.select(tf.repair_hour_24("s", roll_date=True)).first()[0] == "2019-12-01 00:10:00"


def test_weekend_night_and_bucket_flags(spark):
    days = [dt.datetime(2019, 11, d, 12) for d in (8, 9, 10, 11)]
    hours = [dt.datetime(2019, 11, 8, 0, 0, 0), dt.datetime(2019, 11, 8, 6, 59, 59),
             dt.datetime(2019, 11, 8, 7, 0, 0), dt.datetime(2019, 11, 8, 23, 59, 59)]
    df = spark.createDataFrame([(d, h) for d, h in zip(days, hours)], "d timestamp, h timestamp")
    rows = df.select(tf.weekend_flag("d").alias("w"), tf.night_flag("h").alias("n")).collect()
    assert [r.w for r in rows] == [0, 1, 1, 0]
    assert [r.n for r in rows] == [1, 1, 0, 0]
    bucket = spark.createDataFrame([(dt.datetime(2019, 11, 10),)], "t timestamp").select(tf.time_bucket("t"))
    assert bucket.first()[0] == 437040


def test_customer_frame_is_closed_at_both_ends(spark):
    raw = raw_rows(spark, [(1, 0, 7, 1, 10.0, 0), (2, 86400, 7, 1, 20.0, 0), (3, 86401, 7, 1, 60.0, 0)])
    clean, _ = quality.clean_transactions(raw)
    out = {
        r.sec: r
        for r in windows.customer_spending_windows(clean).collect()
    }
    base = int(dt.datetime(2019, 8, 22, tzinfo=dt.timezone.utc).timestamp())
    got = [(out[base + s].customer_id_nb_tx_1day_window, out[base + s].customer_id_avg_amount_1day_window)
           for s in (0, 86400, 86401)]
    assert got == [(1, 10.0), (2, 15.0), (2, 40.0)]


def test_same_second_rows_share_a_frame(spark):
    raw = raw_rows(spark, [(1, 100, 7, 1, 10.0, 0), (2, 100, 7, 1, 30.0, 0)])
    rows = feature_rows(raw).collect()
    assert [(r.customer_id_nb_tx_1day_window, r.customer_id_avg_amount_1day_window) for r in rows] == [(2, 20.0)] * 2


def test_terminal_frame_skips_the_label_delay(spark):
    h = 3600
    raw = raw_rows(spark, [(1, 0, 1, 5, 10.0, 1)] + [
        (10 + b, b * h, 2, 5, 10.0, 0) for b in (168, 169, 192, 193)
    ])
    rows = sorted(feature_rows(raw).where(F.col("tx_fraud") == 0).collect(), key=lambda r: r.transaction_id)
    assert [r.terminal_id_nb_tx_1day_window for r in rows] == [0, 1, 1, 0]
    assert [r.terminal_id_risk_1day_window for r in rows] == [0.0, 1.0, 1.0, 0.0]


def test_period_keeps_only_the_first_instant_of_the_end_day(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2019, 10, 13, 0, 0, 0),), (dt.datetime(2019, 10, 13, 0, 0, 1),)], "ts timestamp"
    )
    kept = selection.time_range(df, "2019-09-21", "2019-10-13").collect()
    assert [r.ts for r in kept] == [dt.datetime(2019, 10, 13)]


def _scored(spark, tp, fn, fp, tn):
    rows = [(1, 1.0)] * tp + [(1, 0.0)] * fn + [(0, 1.0)] * fp + [(0, 0.0)] * tn
    return spark.createDataFrame(rows, "tx_fraud int, prediction double")


def test_metrics_from_confusion_counts(spark):
    scored = _scored(spark, 3, 1, 2, 4)
    assert evaluation.fraud_recall(scored).first().recall_pct == 75.0
    assert evaluation.balanced_accuracy(scored).first().roc == pytest.approx(0.708333, abs=1e-6)
    assert evaluation.plain_accuracy(scored).first().accuracy == pytest.approx(0.7)
    acc = evaluation.acceptance_metrics(scored).first()
    assert acc.precision == pytest.approx(0.6) and acc.passes is False


def test_recall_without_hits_and_without_frauds(spark):
    assert evaluation.fraud_recall(_scored(spark, 0, 2, 1, 3)).first().recall_pct == 0.0
    assert evaluation.fraud_recall(_scored(spark, 0, 0, 1, 3)).first().recall_pct is None
    assert evaluation.balanced_accuracy(_scored(spark, 0, 0, 1, 3)).first().roc is None


def _requests(spark, bodies, start=dt.datetime(2019, 12, 1, 1)):
    rows = [(i, start + dt.timedelta(minutes=i), "POST", "/predict/", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, REQUEST_LOG_SCHEMA)


def test_request_count_conversions(spark):
    name = "customer_id_nb_tx_1day_window"
    bodies = [json.dumps(payment_body(**{name: v})) for v in ("4", 4.0, 4.5, "x", None)]
    absent = payment_body()
    del absent[name]
    bodies.append(json.dumps(absent))
    out = monitoring.validate_requests(_requests(spark, bodies)).orderBy("request_id").collect()
    assert [r.status for r in out] == [200, 200, 422, 422, 422, 422]
    assert out[2].bad_fields == [name] and out[0].bad_fields == []


def test_request_that_is_not_an_object(spark):
    out = monitoring.validate_requests(_requests(spark, ["[]", "", None, "{}"])).orderBy("request_id").collect()
    assert [r.bad_fields for r in out[:3]] == [["body"]] * 3
    assert out[3].status == 422 and len(out[3].bad_fields) == 18


def test_alert_fires_above_ten_rejects(spark):
    bad = json.dumps({"transaction_id": 1})
    first = _requests(spark, [bad] * 10, start=dt.datetime(2019, 12, 1, 1))
    second = _requests(spark, [bad] * 11, start=dt.datetime(2019, 12, 1, 13)).withColumn(
        "request_id", F.col("request_id") + 100
    )
    alerts = monitoring.reject_alert(monitoring.validate_requests(first.unionByName(second))).collect()
    assert [(a.window_start, a.n_rejects) for a in alerts] == [(dt.datetime(2019, 12, 1, 12), 11)]


def test_scorecard_decision_boundary(spark):
    df = spark.createDataFrame(
        [(224.0, 0.0), (224.5, 0.0), (200.0, 0.5)], "tx_amount double, terminal_id_risk_7day_window double"
    )
    from txrisk.operators.models import score_batch

    latest = [r.prediction for r in score_batch(df, rule_scorecards()["latest"]).collect()]
    staging = [r.prediction for r in score_batch(df, rule_scorecards()["staging"]).collect()]
    assert latest == [0.0, 1.0, 1.0]
    assert staging == [0.0, 1.0, 0.0]


def test_requests_and_messages_take_only_what_they_should(spark):
    """Bodies and times are made up; some are deliberately malformed."""
    import json

    from pyspark.sql import functions as F

    from tests.helpers import payment_body
    from txrisk.functions import codec, time as tf

    good = [payment_body(), payment_body(transaction_id="12345678901234567890"), payment_body(ts="2019-11-10T00:02:19.123456"),
            payment_body(ts="2019-11-10T00:02:19+00:00"), payment_body(tx_amount=" 4.5 ")]
    text = json.dumps(payment_body())
    bad = [text + " x", text + text, text.replace('"', "'"), json.dumps(payment_body(tx_amount="12d")), json.dumps(payment_body(tx_amount="0x1p3"))]
    rows = spark.createDataFrame([(json.dumps(b), True) for b in good] + [(b, False) for b in bad], "body string, ok boolean")
    checked = codec.with_checked_request(rows, F.col("body"))
    assert [(r.body, r._bad) for r in checked.collect() if (r._bad == []) != r.ok] == []
    times = {"2019-11-10T00:02:19Z": True, "2019-11-10T00:02:19.000Z": True, "2019-11-10 00:02:19": True,
             "2019-11-10T00:02:19": False, "2019-11-10T00:02:19+03": False, "2019-11-10 00:02:19\n": False}
    parsed = spark.createDataFrame([(t,) for t in times], "t string").select("t", tf.parse_message_time("t").alias("ts"))
    assert {r.t: r.ts is not None for r in parsed.collect()} == times


def test_reloaded_file_without_rows_loses_its_earlier_rows(spark, tmp_path):
    from txrisk.sources.ingest import RawStore

    store, files = RawStore(spark, f"{tmp_path}/raw", f"{tmp_path}/manifest"), spark.createDataFrame([("f", 9, 1)], "name string, length long, run long")
    line = "file_name string, line_no long, line string"
    store.load(files, spark.createDataFrame([("f", 1, "1,2019-11-10 00:02:19,3,4,1.5,5,6,0,0")], line))
    assert store.rows().count() == 1
    assert store.load(files, spark.createDataFrame([("f", 1, "# now empty")], line)).first().n_rows == 0
    assert store.rows().count() == 0
