"""Trained models clear a quality floor, survive save and load, and metrics agree with Spark's."""

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.helpers import raw_rows
from txrisk.operators import evaluation, models, selection
from txrisk.plans import model_jobs
from txrisk.plans.features import stored_features
from txrisk.plans.model_jobs import TEST_PERIOD, TRAIN_PERIOD
from txrisk.session import new_location


def test_logistic_model_quality_and_roundtrip(spark, data_dir):
    features = stored_features(spark, f"{data_dir}/sf0.1")
    model = models.train_logistic(selection.time_range(features, *TRAIN_PERIOD))
    test = selection.time_range(features, *TEST_PERIOD)
    scored = models.score_batch(test, model)
    frauds = test.where(F.col("tx_fraud") == 1).count()
    roc = evaluation.balanced_accuracy(scored).first().roc
    assert frauds >= 50 and roc >= 0.65
    store = models.ModelStore(new_location(spark, "test-models"))
    store.save(model, "latest")
    again = models.score_batch(test, store.load("latest"))
    assert scored.select("prediction").exceptAll(again.select("prediction")).count() == 0
    hard = BinaryClassificationEvaluator(rawPredictionCol="prediction", labelCol="label").evaluate(
        scored.withColumn("label", F.col("tx_fraud").cast("double"))
    )
    assert abs(hard - roc) < 1e-9


def test_forest_quality_and_repeatable_scores(spark, data_dir):
    features = stored_features(spark, f"{data_dir}/sf0.1")
    train, test = (selection.time_range(features, *p) for p in (TRAIN_PERIOD, TEST_PERIOD))
    first, again = (models.score_batch(test, models.train_forest(train, seed=7)) for _ in range(2))
    assert evaluation.balanced_accuracy(first).first().roc >= 0.65
    shown = [df.select("transaction_id", F.round("probability", 9)) for df in (first, again)]
    assert shown[0].exceptAll(shown[1]).count() == 0


def test_second_append_of_a_run_keeps_the_first(spark):
    log = new_location(spark, "test-metrics")
    for value in (0.5, 0.75):
        evaluation.log_metrics(evaluation.metrics_table(spark, {"ROC": value}), log, "validate", "r1")
    assert sorted(r.value for r in evaluation.read_run_metrics(spark, log, run="r1").collect()) == [0.5, 0.75]


def test_auc_from_probability_matches_pair_count(spark):
    rows = [(0.1, 0), (0.4, 1), (0.4, 0), (0.35, 1), (0.8, 1), (0.2, 0), (0.4, 1)]
    df = spark.createDataFrame(rows, "probability double, tx_fraud int")
    pos = [p for p, y in rows if y == 1]
    neg = [p for p, y in rows if y == 0]
    pairs = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg) / (len(pos) * len(neg))
    assert abs(evaluation.roc_auc(df).first().auc - pairs) < 1e-12


def test_stratified_split_keeps_class_shares(spark, data_dir):
    features = stored_features(spark, f"{data_dir}/sf0.001")
    split = selection.stratified_split(features, seed=3)
    counts = {(r.tx_fraud, r.side): r["count"] for r in split.groupBy("tx_fraud", "side").count().collect()}
    for label in (0, 1):
        total = counts.get((label, "train"), 0) + counts.get((label, "test"), 0)
        assert abs(counts.get((label, "test"), 0) - 0.3 * total) <= 1
    again = selection.stratified_split(features.repartition(3), seed=3)
    assert split.exceptAll(again).count() == 0


def test_stratified_split_sends_cuts_to_the_rows(spark):
    rows = spark.range(1000).select("id", (F.col("id") % 10 == 0).cast("int").alias("tx_fraud"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = selection.stratified_split(rows)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan


def test_standardized_features_have_zero_mean(spark, data_dir):
    features = stored_features(spark, f"{data_dir}/sf0.001")
    scaled = models.standardize(features)
    first = scaled.select(F.avg(F.col("scaled")[0]), F.stddev_samp(F.col("scaled")[0])).first()
    assert abs(first[0]) < 1e-9 and abs(first[1] - 1.0) < 1e-9


def test_nightly_cycle_logs_training_and_validation(spark, data_dir):
    from txrisk.plans.nightly import nightly_cycle
    from txrisk.session import new_location
    from txrisk.sources.ingest import RawStore

    root = new_location(spark, "test-nights")
    nights = [nightly_cycle(spark, f"{data_dir}/sf0.001", root).collect() for _ in range(2)]
    loaded = RawStore(spark, f"{root}/raw", f"{root}/manifest").manifest_rows().orderBy("run").collect()
    assert [r.run for r in loaded] == [1, 2] and loaded[0].name < loaded[1].name
    rows = nights[1]
    assert {(r.experiment, r.metric) for r in rows} == {
        ("train", m) for m in ("ROC-train", "ROC-test", "Acc-train", "Acc-test")
    } | {("validate", m) for m in ("ROC-latest", "Acc-latest", "ROC-staging", "Acc-staging")}
    assert len({r.run for r in rows}) == 1


def test_backtest_plays_only_weeks_with_payments(spark, tmp_path):
    day = 86400
    weeks = [(n, n * day // 4 + 11 * day, n % 9, n % 7, 300.0 if n % 5 == 0 else 20.0, int(n % 5 == 0)) for n in range(260)]
    far = raw_rows(spark, [(999, 0, 1, 1, 5.0, 0)]).withColumn("tx_datetime", F.lit("2999-01-01 10:00:00"))
    raw_rows(spark, weeks).union(far).write.parquet(f"{tmp_path}/transactions.parquet")
    found = model_jobs.retraining_backtest(spark, str(tmp_path)).orderBy("week_start").collect()
    start, last = dt.date(2019, 10, 21), dt.date(2999, 1, 1)
    assert [(r.week_start - start).days for r in found] == [0, 7, 14, (last - start).days // 7 * 7]
    assert (found[0].roc, found[0].recall_pct) == (found[0].first_roc, found[0].first_recall_pct) == (1.0, 100.0)
    assert (found[3].n_train, found[3].n_test, found[3].roc) == (0, 1, None)
    assert sum(r.n_test for r in found[:3]) == sum(w[1] >= 60 * day for w in weeks)


def test_search_saves_the_best_candidate(spark, data_dir, tmp_path):
    store, log = models.ModelStore(f"{tmp_path}/models"), f"{tmp_path}/log"
    candidates = [("forest", {"num_trees": 1, "max_depth": 0}), *model_jobs.CANDIDATES[:2]]
    found = model_jobs.model_search(spark, f"{data_dir}/sf0.01", candidates, store, log).collect()
    assert [r.chosen for r in found].count(True) == 1
    best = next(r for r in found if r.chosen)
    assert best.roc == max(r.roc for r in found) and best.candidate == min(r.candidate for r in found if r.roc == best.roc)
    assert spark.read.parquet(log).count() == 2 * len(found)
    assert store.load("latest").stages
