"""Model metrics from one confusion aggregate, model comparison and the run-metrics log.

The jobs' "ROC" of a hard 0/1 prediction is balanced accuracy, (TPR + TNR) / 2, and
their "accuracy" is recall in percent. Every metric of a scored table comes from a
single pass computing the four confusion counts.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T



def _is(c: str, v) -> Column:
    return F.coalesce(F.col(c) == F.lit(v), F.lit(False))


def confusion_aggs(label: str = "tx_fraud", prediction: str = "prediction") -> list[Column]:
    pos, hit = _is(label, 1), _is(prediction, 1.0)
    neg, miss = _is(label, 0), _is(prediction, 0.0)
    return [
        F.count_if(pos & hit).cast("long").alias("tp"),
        F.count_if(neg & hit).cast("long").alias("fp"),
        F.count_if(pos & miss).cast("long").alias("fn"),
        F.count_if(neg & miss).cast("long").alias("tn"),
        F.count(F.lit(1)).alias("n_rows"),
    ]


def confusion(scored: DataFrame, label: str = "tx_fraud", prediction: str = "prediction") -> DataFrame:
    return scored.agg(*confusion_aggs(label, prediction))


def _div(a: Column, b: Column) -> Column:
    return F.try_divide(a.cast("double"), b.cast("double"))


def roc_of_counts() -> Column:
    """(TP/(TP+FN) + TN/(TN+FP)) / 2; null when a class is absent."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return (_div(tp, tp + fn) + _div(tn, tn + fp)) / F.lit(2.0)


def recall_pct_of_counts() -> Column:
    """100 * TP / (TP + FN): 0.0 with frauds but no hit, null without frauds."""
    tp, fn = F.col("tp"), F.col("fn")
    return _div(F.lit(100.0) * tp, tp + fn)


def balanced_accuracy(scored: DataFrame) -> DataFrame:
    return confusion(scored).select(roc_of_counts().alias("roc"))


def fraud_recall(scored: DataFrame, label: str = "tx_fraud", prediction: str = "prediction") -> DataFrame:
    hit = _is(label, 1) & _is(prediction, 1.0)
    agg = scored.agg(
        F.count_if(_is(label, 1)).cast("long").alias("frauds"), F.count_if(hit).cast("long").alias("hits")
    )
    return agg.select("frauds", "hits", _div(F.lit(100.0) * F.col("hits"), F.col("frauds")).alias("recall_pct"))


def acceptance_of_counts(
    min_precision: float = 0.95, max_fp_share: float = 0.05, max_fn_share: float = 0.02
) -> list[Column]:
    """The four counts, precision, shares of all rows and whether they meet the targets."""
    tp, fp, fn, n = F.col("tp"), F.col("fp"), F.col("fn"), F.col("n_rows")
    precision = _div(tp, tp + fp)
    fp_share, fn_share = _div(fp, n), _div(fn, n)
    passes = F.coalesce(
        (precision >= F.lit(min_precision)) & (fp_share < F.lit(max_fp_share)) & (fn_share <= F.lit(max_fn_share)),
        F.lit(False),
    )
    return [
        *map(F.col, ("tp", "fp", "fn", "tn")),
        precision.alias("precision"), fp_share.alias("fp_share"), fn_share.alias("fn_share"), passes.alias("passes"),
    ]


def acceptance_metrics(
    scored: DataFrame, min_precision: float = 0.95, max_fp_share: float = 0.05, max_fn_share: float = 0.02
) -> DataFrame:
    """Business targets: precision at least 95%, false positives under 5% and false negatives
    at most 2% of all rows."""
    return confusion(scored).select(*acceptance_of_counts(min_precision, max_fp_share, max_fn_share))


def plain_accuracy(scored: DataFrame, label: str = "tx_fraud", prediction: str = "prediction") -> DataFrame:
    correct = F.coalesce(F.col(prediction) == F.col(label).cast("double"), F.lit(False))
    return scored.agg(F.avg(correct.cast("double")).alias("accuracy"))


def roc_auc(scored: DataFrame, score: str = "probability", label: str = "tx_fraud") -> DataFrame:
    """Area under the ROC curve of a continuous score, ties counting one half; null for one class.

    Uses Spark's evaluator without binning, which sorts distinct scores in a distributed way.
    """
    spark: SparkSession = scored.sparkSession
    counts = scored.agg(F.count_if(_is(label, 1)).alias("p"), F.count_if(_is(label, 0)).alias("n")).first()
    schema = T.StructType([T.StructField("auc", T.DoubleType())])
    if not counts["p"] or not counts["n"]:
        return spark.createDataFrame([(None,)], schema)
    data = scored.where(F.col(label).isin(0, 1)).select(
        F.col(score).cast("double").alias("score"), F.col(label).cast("double").alias("label")
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="label", metricName="areaUnderROC", numBins=0
    )
    return spark.createDataFrame([(float(evaluator.evaluate(data)),)], schema)


def compare_models(scored_by_model: dict[str, DataFrame]) -> DataFrame:
    """One row per model: rows scored, ROC (balanced accuracy) and recall in percent."""
    parts = [df.select(F.lit(name).alias("model"), "tx_fraud", "prediction") for name, df in scored_by_model.items()]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    counts = stacked.groupBy("model").agg(*confusion_aggs())
    return counts.select(
        "model", "n_rows", roc_of_counts().alias("roc"), recall_pct_of_counts().alias("recall_pct")
    )


def promotion_verdict(comparison: DataFrame, candidate: str = "latest", current: str = "staging") -> DataFrame:
    """Promote when the candidate's ROC and recall are both strictly higher than the current model's."""
    def pick(name: str, c: str) -> Column:
        return F.max(F.when(F.col("model") == name, F.col(c)))

    agg = comparison.agg(
        pick(candidate, "roc").alias("r1"), pick(current, "roc").alias("r0"),
        pick(candidate, "recall_pct").alias("a1"), pick(current, "recall_pct").alias("a0"),
    )
    promote = F.coalesce((F.col("r1") > F.col("r0")) & (F.col("a1") > F.col("a0")), F.lit(False))
    return agg.select(
        promote.alias("promote"),
        (F.col("r1") - F.col("r0")).alias("roc_gain"),
        (F.col("a1") - F.col("a0")).alias("recall_gain"),
    )


def monthly_missed_fraud_loss(scored: DataFrame, cap: float = 500000.0) -> DataFrame:
    """Per (year, month) of ts: amount and count of frauds predicted genuine, against the cap."""
    missed = _is("tx_fraud", 1) & _is("prediction", 0.0)
    agg = scored.groupBy(F.year("ts").alias("year"), F.month("ts").alias("month")).agg(
        F.coalesce(F.sum(F.when(missed, F.col("tx_amount"))), F.lit(0.0)).alias("missed_amount"), F.count_if(missed).cast("long").alias("n_missed")
    )
    return agg.select("year", "month", "missed_amount", "n_missed", (F.col("missed_amount") > F.lit(cap)).alias("over_cap"))


def missed_fraud_by_scenario(scored: DataFrame) -> DataFrame:
    """Per fraud scenario: frauds, frauds the model missed, and the missed amount."""
    fraud = _is("tx_fraud", 1)
    missed = fraud & _is("prediction", 0.0)
    agg = scored.where(fraud).groupBy("tx_fraud_scenario").agg(
        F.count(F.lit(1)).alias("frauds"),
        F.count_if(missed).cast("long").alias("missed"),
        F.coalesce(F.sum(F.when(missed, F.col("tx_amount"))), F.lit(0.0)).alias("missed_amount"),
    )
    return agg.select(
        "tx_fraud_scenario", "frauds", "missed", "missed_amount",
        _div(F.lit(100.0) * F.col("missed"), F.col("frauds")).alias("missed_pct"),
    )


def metrics_table(spark: SparkSession, values: dict[str, float | None]) -> DataFrame:
    schema = T.StructType([T.StructField("metric", T.StringType()), T.StructField("value", T.DoubleType())])
    return spark.createDataFrame([(k, None if v is None else float(v)) for k, v in values.items()], schema)


def log_metrics(metrics: DataFrame, path: str, experiment: str, run: str) -> DataFrame:
    """Append (experiment, run, metric, value) rows to the run-metrics log; never overwrite."""
    rows = metrics.select(
        F.lit(experiment).alias("experiment"), F.lit(run).alias("run"), F.col("metric"), F.col("value").cast("double")
    )
    rows.write.mode("append").parquet(path)
    return rows


def read_run_metrics(spark: SparkSession, path: str, experiment: str | None = None, run: str | None = None) -> DataFrame:
    log = spark.read.parquet(path)
    if experiment is not None:
        log = log.where(F.col("experiment") == experiment)
    if run is not None:
        log = log.where(F.col("run") == run)
    return log.select("experiment", "run", "metric", "value")
