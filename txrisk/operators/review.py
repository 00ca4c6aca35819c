"""Tables for the people who watch the model: thresholds, doubtful payments, risky terminals, drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.operators.evaluation import acceptance_of_counts
from txrisk.schemas import LABEL_DELAY_DAYS, MODEL_FEATURES, WINDOW_DAYS
from txrisk.session import shared_root


def threshold_choice(scored: DataFrame, max_fp_share: float = 0.05) -> DataFrame:
    """Acceptance metrics at each probability threshold of 0 to 99 percent, the best one marked.

    The best threshold misses the fewest frauds while false alarms stay under
    ``max_fp_share`` of all rows; the highest of equals wins. Rows are counted once, by how
    many thresholds they exceed, so the windows below run over 101 rows.
    """
    p = F.col("probability")
    near = F.floor(p * 100)
    above = near - 1 + sum((p > (near + d) / F.lit(100.0)).cast("int") for d in (-1, 0, 1))
    exceeded = F.greatest(F.lit(0), F.least(F.lit(100), above)).cast("int")
    label = F.col("tx_fraud")
    found = scored.select(exceeded.alias("exceeded"), label, F.lit(1).alias("one"))
    every = scored.sparkSession.range(101).select(F.col("id").cast("int"), F.lit(None).cast("int"), F.lit(0))
    counts = found.union(every).groupBy("exceeded").agg(
        F.count_if(label == 1).alias("frauds"), F.count_if(label == 0).alias("genuine"), F.sum("one").alias("n")
    )
    hits, everything = Window.orderBy(F.desc("exceeded")), Window.partitionBy()
    table = counts.select(
        (F.col("exceeded") - 1).alias("threshold_pct"),
        F.sum("frauds").over(hits).alias("tp"), F.sum("genuine").over(hits).alias("fp"),
        F.sum("frauds").over(everything).alias("all_frauds"), F.sum("genuine").over(everything).alias("all_genuine"),
        F.sum("n").over(everything).alias("n_rows"),
    ).where("threshold_pct >= 0")
    table = table.withColumns({"fn": F.col("all_frauds") - F.col("tp"), "tn": F.col("all_genuine") - F.col("fp")})
    table = table.select("threshold_pct", *acceptance_of_counts(max_fp_share=max_fp_share))
    allowed = F.coalesce(F.col("fp_share") < max_fp_share, F.lit(False))
    rank = F.row_number().over(Window.orderBy(allowed.desc(), "fn", F.desc("threshold_pct")))
    return table.withColumn("chosen", allowed & (rank == 1))


def review_queue(scored: DataFrame, per_day: int = 100) -> DataFrame:
    """Each day's ``per_day`` payments whose fraud probability is nearest to one half.

    A payment with several rows on a day is represented by its most doubtful one, the
    earliest of equals.
    """
    doubt = F.struct(F.abs(F.col("probability") - 0.5).alias("distance"), "ts", "probability")
    payments = scored.groupBy(F.to_date("ts").alias("review_date"), "transaction_id").agg(F.min(doubt).alias("row"))
    order = Window.partitionBy("review_date").orderBy("row.distance", "transaction_id")
    queue = payments.withColumn("position", F.row_number().over(order)).where(F.col("position") <= per_day)
    return queue.select("review_date", "position", "transaction_id", "row.ts", "row.probability")


def terminal_risk_by_day(features: DataFrame, days=WINDOW_DAYS, delay: int = LABEL_DELAY_DAYS) -> DataFrame:
    """Per terminal and day: payments, frauds, and the risk known by the start of that day.

    The risk over N days covers the N days that ended ``delay`` days before. Windows run over
    one row per terminal and day, however busy the terminal.
    """
    daily = features.groupBy("terminal_id", F.to_date("ts").alias("tx_date")).agg(
        F.count(F.lit(1)).alias("n_tx"), F.sum("tx_fraud").cast("long").alias("n_fraud")
    )
    by_day = Window.partitionBy("terminal_id").orderBy(F.unix_date("tx_date"))
    known = []
    for n in days:
        frame = by_day.rangeBetween(-(delay + n), -(delay + 1))
        n_tx, n_fraud = (F.coalesce(F.sum(c).over(frame), F.lit(0)) for c in ("n_tx", "n_fraud"))
        risk = F.coalesce(F.try_divide(n_fraud.cast("double"), n_tx), F.lit(0.0))
        known += [n_tx.alias(f"terminal_id_nb_tx_{n}day_window"), risk.alias(f"terminal_id_risk_{n}day_window")]
    return daily.select("*", *known)


def feature_drift(train: DataFrame, live: DataFrame, columns=MODEL_FEATURES) -> DataFrame:
    """Per feature: numbers and means of its values in both tables, and the greatest distance
    between their cumulative distributions (0 equal, 1 apart).

    Different values are counted first and dealt out by range, so that running shares need
    no task to hold a whole feature: each range adds the totals of the ranges before it.
    """
    shared_root(train.sparkSession)
    listed = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns]))
    both = train.select(listed.alias("v"), F.lit(1).alias("t")).union(live.select(listed.alias("v"), F.lit(0).alias("t")))
    counts = both.where("v.value is not null").groupBy("v.feature", "v.value").agg(
        F.sum("t").alias("train"), F.sum(1 - F.col("t")).alias("live")
    )
    dealt = counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()).checkpoint()
    whole = Window.partitionBy("feature")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sides = ("train", "live")
    parts = dealt.groupBy("feature", "part").agg(*[F.sum(s).alias(f"part_{s}") for s in sides]).select(
        "feature", "part",
        *[F.coalesce(F.sum(f"part_{s}").over(earlier), F.lit(0)).alias(f"before_{s}") for s in sides],
        *[F.sum(f"part_{s}").over(whole).alias(f"n_{s}") for s in sides],
    )
    running = Window.partitionBy("feature", "part").orderBy("value")
    share = {s: F.try_divide(F.col(f"before_{s}") + F.sum(s).over(running), F.col(f"n_{s}")) for s in sides}
    gaps = dealt.join(parts, ["feature", "part"]).withColumn("gap", F.abs(share["train"] - share["live"]))
    mean = lambda s: F.try_divide(F.sum(F.when(F.col(s) > 0, F.col("value") * F.col(s))), F.sum(s)).alias(f"mean_{s}")
    found = gaps.groupBy("feature").agg(
        *[F.max(f"n_{s}").alias(f"n_{s}") for s in sides], *map(mean, sides), F.max("gap").alias("distance")
    )
    names = train.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    return names.join(found, "feature", "left").fillna(0, ["n_train", "n_live"])
