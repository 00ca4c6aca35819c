"""Jobs that train, score, compare and record fraud models."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import evaluation, models, selection, trend
from txrisk.plans.features import stored_features
from txrisk.plans.selection_jobs import VALIDATION_PERIOD, validation_rows
from txrisk.session import new_location
from txrisk.sources.tables import exists

TRAIN_PERIOD = ("2019-09-21", "2019-10-13")
TEST_PERIOD = ("2019-10-21", "2019-10-27")


def deployed_models(spark: SparkSession) -> models.ModelStore:
    """A model store holding the shipped rule scorecards as 'latest' and 'staging'."""
    store = models.ModelStore(new_location(spark, "models"))
    for name, model in models.rule_scorecards().items():
        store.save(model, name)
    return store


def _scored_validation(spark: SparkSession, tables_dir: str, model: PipelineModel | None = None) -> DataFrame:
    model = model or models.rule_scorecards()["latest"]
    return models.score_batch(validation_rows(spark, tables_dir), model)


def score_feature_table(spark: SparkSession, tables_dir: str, model: PipelineModel | None = None) -> DataFrame:
    """Validation-period feature rows with fraud probability and prediction."""
    scored = _scored_validation(spark, tables_dir, model)
    return scored.select("transaction_id", "ts", "tx_fraud", "probability", "prediction")


def balanced_accuracy_roc(spark: SparkSession, tables_dir: str, model: PipelineModel | None = None) -> DataFrame:
    return evaluation.balanced_accuracy(_scored_validation(spark, tables_dir, model))


def roc_auc_from_probability(spark: SparkSession, tables_dir: str, model: PipelineModel | None = None) -> DataFrame:
    return evaluation.roc_auc(_scored_validation(spark, tables_dir, model))


def fraud_recall(spark: SparkSession, tables_dir: str, model: PipelineModel | None = None) -> DataFrame:
    return evaluation.fraud_recall(_scored_validation(spark, tables_dir, model))


def acceptance_metrics(spark: SparkSession, tables_dir: str, model: PipelineModel | None = None) -> DataFrame:
    return evaluation.acceptance_metrics(_scored_validation(spark, tables_dir, model))


def plain_accuracy(spark: SparkSession, tables_dir: str, model: PipelineModel | None = None) -> DataFrame:
    return evaluation.plain_accuracy(_scored_validation(spark, tables_dir, model))


def compare_models(spark: SparkSession, tables_dir: str, store: models.ModelStore | None = None) -> DataFrame:
    """The same metrics for 'latest' and 'staging' on the validation rows."""
    store = store or deployed_models(spark)
    rows = validation_rows(spark, tables_dir)
    scored = {name: models.score_batch(rows, store.load(name)) for name in ("latest", "staging")}
    return evaluation.compare_models(scored)


def promotion_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether 'latest' beats 'staging' on both ROC and recall."""
    return evaluation.promotion_verdict(compare_models(spark, tables_dir))


def missed_fraud_by_scenario(spark: SparkSession, tables_dir: str, model: PipelineModel | None = None) -> DataFrame:
    """Validation-period frauds per scenario: how many the model misses and their amount."""
    return evaluation.missed_fraud_by_scenario(_scored_validation(spark, tables_dir, model))


def monthly_missed_fraud_loss(spark: SparkSession, tables_dir: str, model: PipelineModel | None = None) -> DataFrame:
    model = model or models.rule_scorecards()["latest"]
    return evaluation.monthly_missed_fraud_loss(models.score_batch(stored_features(spark, tables_dir), model))


def model_save_load(spark: SparkSession, tables_dir: str, model: PipelineModel | None = None) -> DataFrame:
    """Predictions of a model before saving and after loading it back, side by side."""
    model = model or models.rule_scorecards()["latest"]
    store = models.ModelStore(new_location(spark, "models"))
    store.save(model, "latest")
    store.save(models.rule_scorecards()["staging"], "staging")
    loaded = store.load("latest")
    rows = validation_rows(spark, tables_dir)
    before = models.score_batch(rows, model).withColumnRenamed("prediction", "prediction_before").drop("probability")
    after = models.score_batch(before, loaded).withColumnRenamed("prediction", "prediction_after")
    return after.select("transaction_id", "prediction_before", "prediction_after")


def _train_and_score(spark: SparkSession, tables_dir: str, fit) -> DataFrame:
    features = stored_features(spark, tables_dir)
    model = fit(selection.time_range(features, *TRAIN_PERIOD))
    scored = models.score_batch(selection.time_range(features, *TEST_PERIOD), model)
    return scored.select("transaction_id", "tx_fraud", "probability", "prediction")


def train_logistic_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit logistic regression on the train period; score the test period."""
    return _train_and_score(spark, tables_dir, models.train_logistic)


def train_forest_model(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    """Fit the random forest on the train period; score the test period."""
    return _train_and_score(spark, tables_dir, lambda df: models.train_forest(df, seed=seed))


def _period_metrics(scored: DataFrame, suffix: str) -> dict:
    row = evaluation.confusion(scored).select(
        evaluation.roc_of_counts().alias("roc"), evaluation.recall_pct_of_counts().alias("acc")
    ).first()
    return {f"ROC-{suffix}": row["roc"], f"Acc-{suffix}": row["acc"]}


def training_job(
    spark: SparkSession,
    tables_dir: str,
    store: models.ModelStore | None = None,
    metrics_log: str | None = None,
    experiment: str = "train",
    features: DataFrame | None = None,
    run: str | None = None,
) -> DataFrame:
    """Fit on the train period, evaluate both periods, save as 'latest', log the metrics."""
    store = store or models.ModelStore(new_location(spark, "models"))
    metrics_log = metrics_log or new_location(spark, "run-metrics")
    features = features if features is not None else stored_features(spark, tables_dir)
    train = selection.time_range(features, *TRAIN_PERIOD)
    model = models.train_logistic(train)
    store.save(model, "latest")
    values = {}
    values.update(_period_metrics(models.score_batch(train, model), "train"))
    values.update(_period_metrics(models.score_batch(selection.time_range(features, *TEST_PERIOD), model), "test"))
    ordered = {k: values[k] for k in ("ROC-train", "ROC-test", "Acc-train", "Acc-test")}
    table = evaluation.metrics_table(spark, ordered)
    evaluation.log_metrics(table, metrics_log, experiment, run or uuid.uuid4().hex)
    return table


def validation_metrics(
    spark: SparkSession, tables_dir: str, store: models.ModelStore, features: DataFrame | None = None
) -> DataFrame:
    """ROC-latest, Acc-latest, ROC-staging, Acc-staging as (metric, value) rows.

    The comparison has one row per model, so it is small enough to pivot on the Spark driver.
    """
    if features is None:
        comparison = compare_models(spark, tables_dir, store)
    else:
        rows = selection.time_range(features, *VALIDATION_PERIOD)
        comparison = evaluation.compare_models(
            {name: models.score_batch(rows, store.load(name)) for name in ("latest", "staging")}
        )
    by_model = {r["model"]: r for r in comparison.collect()}
    values = {}
    for name in ("latest", "staging"):
        row = by_model.get(name)
        values[f"ROC-{name}"] = row["roc"] if row else None
        values[f"Acc-{name}"] = row["recall_pct"] if row else None
    return evaluation.metrics_table(spark, values)


def validation_job(
    spark: SparkSession,
    tables_dir: str,
    store: models.ModelStore | None = None,
    metrics_log: str | None = None,
    experiment: str = "validate",
    features: DataFrame | None = None,
    run: str | None = None,
) -> DataFrame:
    """Compare 'latest' with 'staging' on the validation period and log the four metrics."""
    store = store or deployed_models(spark)
    metrics_log = metrics_log or new_location(spark, "run-metrics")
    metrics = validation_metrics(spark, tables_dir, store, features)
    evaluation.log_metrics(metrics, metrics_log, experiment, run or uuid.uuid4().hex)
    return metrics


def retraining_backtest(
    spark: SparkSession, tables_dir: str, first_week: str = "2019-10-21", metrics_log: str | None = None
) -> DataFrame:
    """Replay weekly retraining: each week's own model against the first week's, on that week's rows.

    Only weeks with payments are played, so a single one far in the future costs one week.

    A week's model learns from the payments of 30 to 8 days before it. Metrics are null for a
    week whose train period has no rows. Each week's metrics go to the run-metrics log.
    """
    metrics_log = metrics_log or new_location(spark, "run-metrics")
    features, start = stored_features(spark, tables_dir), dt.date.fromisoformat(first_week)

    def fit(week: dt.date) -> tuple[int, PipelineModel | None]:
        train = selection.time_range(features, week - dt.timedelta(days=30), week - dt.timedelta(days=8))
        n_train = train.count()
        return n_train, models.train_logistic(train) if n_train else None

    number = F.floor(F.datediff("ts", F.lit(start)) / 7).cast("int").alias("number")
    weeks = features.where(F.to_date("ts") >= F.lit(start)).groupBy(number).agg(
        F.count("*").alias("n_test"), F.count_if(F.col("tx_fraud") == 1).alias("n_fraud")
    )
    first, rows = fit(start), []
    for found in weeks.orderBy("number").collect():
        week = start + dt.timedelta(days=7 * found.number)
        n_train, own = fit(week) if found.number else first
        test = selection.time_range(features, week, week + dt.timedelta(days=6), whole_end_day=True)
        scored = {name: models.score_batch(test, m) for name, m in (("own", own), ("first", first[1])) if m}
        values = {r["model"]: (r["roc"], r["recall_pct"]) for r in evaluation.compare_models(scored).collect()} if scored else {}
        metrics = [*values.get("own", (None, None)), *values.get("first", (None, None))]
        rows.append((week, n_train, found.n_test, found.n_fraud, *metrics))
        named = dict(zip(("ROC", "Acc", "ROC-first", "Acc-first"), metrics))
        evaluation.log_metrics(evaluation.metrics_table(spark, named), metrics_log, "backtest", week.isoformat())
    return spark.createDataFrame(
        rows,
        "week_start date, n_train long, n_test long, n_fraud long, roc double, recall_pct double, "
        "first_roc double, first_recall_pct double",
    )


def model_quality_trend(
    spark: SparkSession, tables_dir: str, model: PipelineModel | None = None, summaries: str | None = None
) -> DataFrame:
    """How well the model ranks frauds in the 1, 7 and 30 days up to each day with payments.

    ``summaries`` is a folder that keeps one summary a day; only days without one are scored.
    """
    summaries = summaries or new_location(spark, "score-summaries")
    features = stored_features(spark, tables_dir)
    if exists(spark, summaries):
        known = [r.day for r in spark.read.parquet(summaries).select("day").distinct().collect()]
        features = features.where(~F.make_date("year", "month", "day").isin(known))
    scored = models.score_batch(features, model or models.rule_scorecards()["latest"])
    trend.summarise_days(scored).write.mode("append").partitionBy("day").parquet(summaries)
    stored = spark.read.schema("day date, odds double, n_fraud long, n_genuine long, n_missed long").parquet(summaries)
    return trend.quality_of_periods(stored)


#: Classifiers and settings to try, in order of preference at equal quality.
CANDIDATES = (
    ("logistic", {}),
    ("logistic", {"balanced": True}),
    ("logistic", {"l2": 0.01}),
    ("logistic", {"balanced": True, "l2": 0.01}),
    ("forest", {}),
    ("forest", {"max_depth": 10}),
)


def model_search(
    spark: SparkSession, tables_dir: str, candidates=CANDIDATES, store: models.ModelStore | None = None, metrics_log: str | None = None
) -> DataFrame:
    """Fit each candidate on the train period and save the one best on the test period as 'latest'.

    One row a candidate, with its metrics, which also go to the run-metrics log.
    """
    store = store or models.ModelStore(new_location(spark, "models"))
    metrics_log = metrics_log or new_location(spark, "run-metrics")
    features, run = stored_features(spark, tables_dir), uuid.uuid4().hex
    train, test = selection.time_range(features, *TRAIN_PERIOD).persist(), selection.time_range(features, *TEST_PERIOD).persist()
    fit = {"logistic": models.train_logistic, "forest": models.train_forest}
    rows, best = [], None
    for number, (classifier, settings) in enumerate(candidates, 1):
        model = fit[classifier](train, **settings)
        metrics = _period_metrics(models.score_batch(test, model), "test")
        evaluation.log_metrics(evaluation.metrics_table(spark, metrics), metrics_log, "search", f"{run}-{number}")
        rows.append([number, classifier, metrics["ROC-test"], metrics["Acc-test"]])
        quality = -1.0 if metrics["ROC-test"] is None else metrics["ROC-test"]
        if best is None or quality > best[0]:
            best = (quality, number, model)
    train.unpersist()
    test.unpersist()
    store.save(best[2], "latest")
    return spark.createDataFrame(
        [(*row, row[0] == best[1]) for row in rows], "candidate int, classifier string, roc double, recall_pct double, chosen boolean"
    )


def record_run_metrics(
    spark: SparkSession, tables_dir: str, experiment: str = "validate", run: str = "r1", metrics_log: str | None = None
) -> DataFrame:
    """Append the validation metrics to the run-metrics log and read this run back."""
    metrics_log = metrics_log or new_location(spark, "run-metrics")
    metrics = validation_metrics(spark, tables_dir, deployed_models(spark))
    evaluation.log_metrics(metrics, metrics_log, experiment, run)
    return evaluation.read_run_metrics(spark, metrics_log, experiment, run)
