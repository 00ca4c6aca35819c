"""Feature vectors, scaling, classifiers, scoring and a named model store.

Every model here is a Spark ML ``PipelineModel`` so that fitted classifiers and fixed
scorecards share one save, load and score path, in batch and on streams.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.schemas import MODEL_FEATURES


def feature_array(columns=MODEL_FEATURES) -> Column:
    """The model inputs as one array of doubles, in model order, unscaled."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def assembler(columns=MODEL_FEATURES, output: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(columns), outputCol=output)


def standardize(df: DataFrame, columns=MODEL_FEATURES, output: str = "scaled") -> DataFrame:
    """``(x - mean) / sample deviation`` per feature, 0.0 where the deviation is 0.

    Fitting is one global aggregate (partial sums per task); the statistics, two
    numbers per feature, are applied as literals.
    """
    stats = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(columns)],
        *[F.stddev_samp(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(columns)],
    ).first()
    parts = []
    for i, c in enumerate(columns):
        mean, dev = stats[f"m{i}"], stats[f"s{i}"]
        x = F.col(c).cast("double")
        if mean is None or dev is None or dev == 0.0 or dev != dev:
            parts.append(F.lit(0.0))
        else:
            parts.append((x - F.lit(mean)) / F.lit(dev))
    return df.withColumn(output, F.array(*parts))


def _margin_sql(intercept: float, weights: dict[str, float]) -> str:
    terms = [repr(float(intercept))] + [f"{float(w)!r} * `{c}`" for c, w in weights.items()]
    return "(" + " + ".join(terms) + ")"


def scorecard(intercept: float, weights: dict[str, float]) -> PipelineModel:
    """A fixed logistic scorecard as a model: margin = intercept + sum(weight * feature).

    Adds ``probability`` as ``[1 - p, p]`` with ``p = 1 / (1 + exp(-margin))`` and
    ``prediction`` 1.0 when the margin is positive.
    """
    m = _margin_sql(intercept, weights)
    p = f"(1D / (1D + exp(-{m})))"
    statement = (
        f"SELECT *, array(1D - {p}, {p}) AS probability, "
        f"CASE WHEN {m} > 0 THEN 1D ELSE 0D END AS prediction FROM __THIS__"
    )
    return PipelineModel(stages=[SQLTransformer(statement=statement)])


# The shipped rule scorecards: an amount rule, and the amount rule plus the terminal's
# delayed fraud share. They serve as 'staging' and 'latest' until a trained model is promoted.
STAGING_RULE = (-7.0, {"tx_amount": 1.0 / 32.0})
LATEST_RULE = (-7.0, {"tx_amount": 1.0 / 32.0, "terminal_id_risk_7day_window": 8.0})


def rule_scorecards() -> dict[str, PipelineModel]:
    return {"latest": scorecard(*LATEST_RULE), "staging": scorecard(*STAGING_RULE)}


def _label_double(df: DataFrame, label: str) -> DataFrame:
    return df.withColumn(label, F.col(label).cast("double"))


def train_logistic(
    df: DataFrame, label: str = "tx_fraud", columns=MODEL_FEATURES, balanced: bool = False, l2: float = 0.0
) -> PipelineModel:
    """Assembler plus logistic regression with Spark's defaults (intercept, threshold 0.5).

    ``balanced`` weighs rows so that frauds and genuine payments count equally in total.
    """
    lr, rows = LogisticRegression(featuresCol="features", labelCol=label, regParam=l2), _label_double(df, label)
    if balanced:
        n, frauds = rows.agg(F.count("*"), F.count_if(F.col(label) == 1)).first()
        weight = F.when(F.col(label) == 1, n / 2 / max(frauds, 1)).otherwise(n / 2 / max(n - frauds, 1))
        lr, rows = lr.setWeightCol("_weight"), rows.withColumn("_weight", weight)
    return Pipeline(stages=[assembler(columns), lr]).fit(rows)


def train_forest(
    df: DataFrame, label: str = "tx_fraud", seed: int = 0, columns=MODEL_FEATURES, num_trees: int = 20, max_depth: int = 5
) -> PipelineModel:
    """Assembler plus a random forest: 20 trees of depth at most 5, Gini impurity, fixed seed."""
    rf = RandomForestClassifier(
        featuresCol="features", labelCol=label, numTrees=num_trees, maxDepth=max_depth, impurity="gini", seed=seed
    )
    return Pipeline(stages=[assembler(columns), rf]).fit(_label_double(df, label))


def score_batch(df: DataFrame, model: PipelineModel) -> DataFrame:
    """``df`` plus ``probability`` (of fraud, a double) and ``prediction`` (0.0 or 1.0)."""
    helper = ("features", "rawPrediction", "probability", "prediction")
    base = df.drop(*[c for c in helper if c in df.columns])
    out = model.transform(base)
    prob = out.schema["probability"].dataType
    vec = out["probability"] if isinstance(prob, T.ArrayType) else vector_to_array(out["probability"])
    return out.select(
        *[F.col(c) for c in base.columns],
        F.element_at(vec, 2).alias("probability"),
        F.col("prediction").cast("double").alias("prediction"),
    )


def probability_pair(c: str = "probability") -> Column:
    """``[1 - p, p]`` from a fraud probability ``p``."""
    p = F.col(c)
    return F.array(F.lit(1.0) - p, p)


class ModelStore:
    """Models saved by name (for example 'latest' and 'staging') under one folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, model: PipelineModel, name: str) -> str:
        model.write().overwrite().save(self.path(name))
        return self.path(name)

    def load(self, name: str) -> PipelineModel:
        return PipelineModel.load(self.path(name))
