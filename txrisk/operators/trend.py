"""Daily summaries of a model's scores, from which any period's ranking quality can be read.

A summary counts frauds and genuine payments by their log-odds of fraud. It keeps the log-odds as
they are on a day with few different ones, and rounds them to a thousandth on others, so that a
day takes at most some 75,000 rows, however many payments it has. Summaries of several days add
up. Counts read from them are exact. The area under the ROC curve is exact for days with few
scores; else it is off by at most half the share of (fraud, genuine) pairs whose log-odds lie
within the same thousandth but are not equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIGITS = 3
#: A day with more different scores has them rounded.
EXACT_SCORES = 50_000
#: Beyond these log-odds a probability is 0 or 1 in double precision.
MOST = 37.0
COUNTS = ("n_fraud", "n_genuine", "n_missed")


def summarise_days(scored: DataFrame) -> DataFrame:
    """``day, odds, n_fraud, n_genuine, n_missed`` from scored payments with ``ts`` and ``tx_fraud``."""
    p = F.col("probability")
    odds = F.when(p <= 0, -MOST).when(p >= 1, MOST).otherwise(F.greatest(F.lit(-MOST), F.least(F.lit(MOST), F.ln(p / (1 - p)))))
    fraud = F.col("tx_fraud") == 1
    counted = scored.groupBy(F.to_date("ts").alias("day"), odds.alias("odds")).agg(
        F.count_if(fraud).alias("n_fraud"), F.count_if(~fraud).alias("n_genuine"),
        F.count_if(fraud & (F.col("prediction") == 0)).alias("n_missed"),
    )
    many = counted.groupBy("day").agg((F.count("*") > EXACT_SCORES).alias("many"))
    kept = F.when(F.col("many"), F.round("odds", DIGITS)).otherwise(F.col("odds"))
    return counted.join(many, "day").groupBy("day", kept.alias("odds")).agg(*[F.sum(c).alias(c) for c in COUNTS])


def quality_of_periods(summaries: DataFrame, days=(1, 7, 30)) -> DataFrame:
    """``end_date, days, n_rows, n_fraud, n_missed, auc`` for the periods that end on each stored day."""
    ends = summaries.select(F.col("day").alias("end_date")).distinct()
    period = F.explode(F.array(*map(F.lit, days))).alias("days")
    ahead = F.explode(F.sequence(F.lit(0), F.col("days") - 1)).alias("ahead")
    counts = [F.sum(c).alias(c) for c in COUNTS]
    spread = summaries.select("*", period).select("*", ahead).withColumn("end_date", F.date_add("day", F.col("ahead")))
    scores = spread.join(ends, "end_date", "left_semi").groupBy("end_date", "days", "odds").agg(*counts)
    below = Window.partitionBy("end_date", "days").orderBy("odds").rowsBetween(Window.unboundedPreceding, -1)
    outranked = F.coalesce(F.sum("n_genuine").over(below), F.lit(0)) + F.col("n_genuine") / 2
    won = scores.withColumn("won", F.col("n_fraud") * outranked)
    total = won.groupBy("end_date", "days").agg(*counts, F.sum("won").alias("won"))
    pairs = F.col("n_fraud").cast("double") * F.col("n_genuine")
    return total.select(
        "end_date", "days", (F.col("n_fraud") + F.col("n_genuine")).alias("n_rows"), "n_fraud", "n_missed",
        F.when(pairs > 0, F.col("won") / pairs).alias("auc"),
    )
