"""Stored histories and daily score summaries answer as the whole table of payments would."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests import sql_compare
from tests.helpers import EPOCH_2019_08_22, raw_rows
from txrisk.operators import serving, trend
from txrisk.plans import model_jobs
from txrisk.plans.features import feature_rows
from txrisk.schemas import CUSTOMER_FEATURES, TERMINAL_FEATURES

DAY = 86400
NOW = 60 * DAY + 45000


@pytest.fixture(scope="module")
def payments():
    rng = random.Random(8)
    edges = [NOW - n * DAY + e for n in (1, 7, 30, 8, 14, 37) for e in (-3601, -1, 0, 1, 3600)]
    seconds = [NOW, NOW] + edges + [rng.randrange(NOW) for _ in range(300)]
    return [(i, s, i % 3, i % 4, rng.randint(1, 900) / 4, int(rng.random() < 0.3)) for i, s in enumerate(seconds)]


def test_histories_give_a_new_payment_its_features(spark, payments, tmp_path):
    as_of = EPOCH_2019_08_22 + dt.timedelta(seconds=NOW)
    later = [(8000 + i, NOW + 1 + i, i % 3, i % 4, 7.0, 1) for i in range(20)]
    features = feature_rows(raw_rows(spark, payments + later))
    stored = serving.store_for_lookup(serving.histories_as_of(features, as_of), "histories_test", str(tmp_path / "h"), 4)
    new = [(9000 + i, NOW, c, t, 12.5, 0) for i, (c, t) in enumerate([(0, 0), (1, 3), (77, 2), (2, 88)])]
    columns = ["transaction_id", *CUSTOMER_FEATURES, *TERMINAL_FEATURES]
    for payment in new:
        want = feature_rows(raw_rows(spark, payments + [payment])).where(F.col("transaction_id") == payment[0]).select(*columns)
        got = serving.features_of_new(raw_rows(spark, [payment]), stored).select(*columns)
        assert sql_compare.differences(sql_compare.rows_of_spark(got), sql_compare.rows_of_spark(want)) == []


def test_a_join_with_stored_histories_shuffles_only_payments(spark, payments, tmp_path):
    as_of = EPOCH_2019_08_22 + dt.timedelta(seconds=NOW)
    rows = raw_rows(spark, payments)
    stored = serving.store_for_lookup(serving.histories_as_of(feature_rows(rows), as_of), "joined_histories_test", str(tmp_path / "h"), 4)
    joined = rows.withColumnRenamed("customer_id", "entity_id").hint("merge").join(stored.where("entity = 'customer'"), "entity_id")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1


def plain_auc(rows):
    frauds, genuine = [r[1] for r in rows if r[0]], [r[1] for r in rows if not r[0]]
    won = sum((f > g) + (f == g) / 2 for f in frauds for g in genuine)
    return won / (len(frauds) * len(genuine)) if frauds and genuine else None


@pytest.mark.parametrize("exact_scores, error", [(50_000, 1e-12), (10, 0.01)])
def test_summaries_answer_for_any_period(spark, monkeypatch, exact_scores, error):
    monkeypatch.setattr(trend, "EXACT_SCORES", exact_scores)
    rng, start = random.Random(3), dt.datetime(2019, 10, 1)
    days = [0, 1, 2, 5, 6, 9, 33]
    scores = [0.0, 1.0, 0.5, 1e-9] + [rng.random() ** 4 for _ in range(60)]
    rows = [(start + dt.timedelta(days=d, hours=i % 24), int(d != 5 and i % 3 == 0), rng.choice(scores)) for d in days for i in range(50)]
    scored = spark.createDataFrame(rows, "ts timestamp, tx_fraud int, probability double").withColumn("prediction", (F.col("probability") >= 0.5).cast("double"))
    found = {(r.end_date, r.days): r for r in trend.quality_of_periods(trend.summarise_days(scored)).collect()}
    assert len(found) == 3 * len(days)
    for (end, length), r in found.items():
        within = [(f, p) for t, f, p in rows if 0 <= (end - t.date()).days < length]
        assert (r.n_rows, r.n_fraud) == (len(within), sum(f for f, _ in within))
        assert r.n_missed == sum(f and p < 0.5 for f, p in within)
        want = plain_auc(within)
        assert r.auc is None if want is None else abs(r.auc - want) < error


def test_a_new_day_adds_its_summary_only(spark, payments, tmp_path):
    tables, summaries = tmp_path / "tables", tmp_path / "summaries"
    raw_rows(spark, [p for p in payments if p[1] < 50 * DAY]).write.parquet(f"{tables}/transactions.parquet")
    model_jobs.model_quality_trend(spark, str(tables), summaries=str(summaries))
    before = {str(p): p.stat().st_mtime_ns for p in summaries.rglob("*.parquet")}
    raw_rows(spark, [p for p in payments if p[1] >= 50 * DAY]).write.mode("append").parquet(f"{tables}/transactions.parquet")
    grown = sql_compare.rows_of_spark(model_jobs.model_quality_trend(spark, str(tables), summaries=str(summaries)))
    after = {str(p): p.stat().st_mtime_ns for p in summaries.rglob("*.parquet")}
    assert before.items() < after.items()
    assert sql_compare.differences(grown, sql_compare.rows_of_spark(model_jobs.model_quality_trend(spark, str(tables)))) == []
