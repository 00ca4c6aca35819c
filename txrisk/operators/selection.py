"""Choosing rows: time periods, recent days, samples, splits and time order."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.operators.ranking import global_position
from txrisk.schemas import PARTITION_COLUMNS

# Fixed periods of the training and validation jobs: (name, first day, last day).
SPLIT_PERIODS = (
    ("train", "2019-09-21", "2019-10-13"),
    ("test", "2019-10-21", "2019-10-27"),
    ("validation", "2019-10-28", "2019-11-05"),
)

TIME_ORDER = ["ts", "transaction_id", "tx_amount"]


def _date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def _midnight(value) -> dt.datetime:
    d = _date(value)
    return dt.datetime(d.year, d.month, d.day)


def in_period(start, end, whole_end_day: bool = False) -> Column:
    """``start`` midnight <= ts <= ``end`` midnight (or the end day's last instant)."""
    lo = _midnight(start)
    hi = _midnight(end) + (dt.timedelta(days=1) - dt.timedelta(microseconds=1) if whole_end_day else dt.timedelta(0))
    return F.col("ts").between(F.lit(lo), F.lit(hi))


def time_range(df: DataFrame, start, end, whole_end_day: bool = False) -> DataFrame:
    """Rows in the period; on a day-partitioned table the day bounds prune directories."""
    cond = in_period(start, end, whole_end_day)
    if {"year", "month", "day"} <= set(df.columns):
        day = F.make_date("year", "month", "day")
        cond = cond & day.between(F.lit(_date(start)), F.lit(_date(end)))
    return df.where(cond)


def temporal_split(df: DataFrame, periods=SPLIT_PERIODS, name: str = "split") -> DataFrame:
    """Label rows with the period they fall in; rows outside every period are left out."""
    if set(PARTITION_COLUMNS) <= set(df.columns):  # stored by day: read only the periods' days
        day = F.make_date(*PARTITION_COLUMNS)
        in_days = [day.between(F.lit(_date(start)), F.lit(_date(end))) for _, start, end in periods]
        df = df.where(reduce(or_, in_days))
    label = None
    for period, start, end in periods:
        cond = in_period(start, end)
        label = F.when(cond, F.lit(period)) if label is None else label.when(cond, F.lit(period))
    return df.withColumn(name, label).where(F.col(name).isNotNull())


def recent_period(df: DataFrame, days: int) -> DataFrame:
    """Rows with ts later than the table's greatest ts minus ``days`` days."""
    if set(PARTITION_COLUMNS) <= set(df.columns):  # stored by day: leave out older days unread
        day = F.make_date(*PARTITION_COLUMNS)
        newest = df.agg(F.max(day)).first()[0]
        df = df if newest is None else df.where(day >= F.lit(newest - dt.timedelta(days=days + 1)))
    latest = df.select(F.max("ts")).scalar()
    return df.where(F.col("ts") > latest - F.make_dt_interval(F.lit(days)))


def fraud_only(df: DataFrame) -> DataFrame:
    return df.where(F.col("tx_fraud") == 1)


#: Ranges of the row hash whose sizes are counted to find where a split cuts.
HASH_RANGES = 4096
COPIES_AT_ONCE = 10_000


def row_hash(df: DataFrame, seed: int) -> Column:
    """A uniform number in [0, 1) from the row's content: the same whatever the row order."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    return (F.abs(h % F.lit(1 << 53)).cast("double")) / F.lit(float(1 << 53))


def sample_rows(df: DataFrame, n: int = 10, seed: int = 0) -> DataFrame:
    """Keep each row with chance ``n / rows``, then cut to ``n``; repeatable for a seed.

    The draw hashes the row's content and, for exact copies, the copy's number, so it does
    not depend on partitioning and each copy is drawn for itself. Copies are counted by hash; rows
    themselves are read again only to find the at most ``n`` that were drawn.
    """
    chance = n / max(df.count(), 1)
    content = [F.xxhash64(F.lit(s), *[F.col(c) for c in df.columns]) for s in (seed, seed + 1)]
    keyed = df.withColumn("_key", F.struct(content[0].alias("a"), content[1].alias("b")))
    copies = keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("_n"))
    # Numbers from 1 to the count, made in runs, so no row holds them all.
    start = F.explode(F.sequence(F.lit(0), F.col("_n") - 1, F.lit(COPIES_AT_ONCE).cast("long"))).alias("_start")
    numbers = copies.select("_key", "_n", start).select(
        "_key", F.explode(F.sequence(F.col("_start") + 1, F.least("_n", F.col("_start") + COPIES_AT_ONCE))).alias("_copy")
    )
    drawn = numbers.withColumn("_u", row_hash(numbers, seed)).where(F.col("_u") < chance)
    drawn = drawn.orderBy("_u", "_key").limit(n).groupBy("_key").agg(F.collect_list("_u").alias("_draws"))
    found = keyed.select("_key", F.struct(*df.columns).alias("_row")).join(F.broadcast(drawn), "_key")
    once = found.groupBy("_key").agg(F.first("_row").alias("_row"), F.first("_draws").alias("_draws"))
    return once.select("_row", F.explode("_draws").alias("_u")).orderBy("_u").select("_row.*")


def stratified_split(
    df: DataFrame, label: str = "tx_fraud", test_share: float = 0.3, seed: int = 1, name: str = "side",
    keep: list[str] | None = None,
) -> DataFrame:
    """Each row gets 'train' or 'test'; per label value with c rows, round(test_share * c) are 'test'.

    Rows of a label are dealt by a hash of their content, lowest first, so the split is exact and
    repeatable whatever the input order. Counts of hash ranges tell in which range a label's cut
    lies; only the rows of that range are sorted.
    Only the columns in ``keep`` (default all) and the label are returned.
    """
    kept = [c for c in df.columns if keep is None or c in keep or c == label]
    rows = df.select(*kept, row_hash(df, seed).alias("_u")).withColumn("_range", F.floor(F.col("_u") * HASH_RANGES))
    counts = rows.groupBy(F.col(label).alias("_label"), "_range").agg(F.count(F.lit(1)).alias("_n"))
    of_label = Window.partitionBy("_label")
    before = F.sum("_n").over(of_label.orderBy("_range")) - F.col("_n")
    quota = F.round(F.sum("_n").over(of_label) * F.lit(test_share))
    cuts = counts.select("_label", "_n", F.col("_range").alias("_cut"), before.alias("_before"), quota.alias("_quota"))
    cuts = cuts.where((F.col("_before") < F.col("_quota")) & (F.col("_before") + F.col("_n") >= F.col("_quota")))
    # One row a label: sent to the rows, which then stay where they are.
    dealt = rows.join(F.broadcast(cuts), F.col(label).eqNullSafe(F.col("_label")), "left")
    in_cut = F.coalesce(F.col("_range") == F.col("_cut"), F.lit(False))
    whole = dealt.where(~in_cut).withColumn(name, F.when(F.col("_range") < F.col("_cut"), "test").otherwise("train"))
    ranked = global_position(dealt.where(in_cut), [label, "_u", *kept])
    first = ranked.groupBy(F.col(label).alias("_of")).agg(F.min("position").alias("_first"))
    ranked = ranked.join(first, F.col(label).eqNullSafe(F.col("_of")))
    test = F.col("position") - F.col("_first") < F.col("_quota") - F.col("_before")
    cut = ranked.withColumn(name, F.when(test, "test").otherwise("train"))
    return whole.select(*kept, name).unionByName(cut.select(*kept, name))


def order_by_time(df: DataFrame, order=TIME_ORDER) -> DataFrame:
    """Rows with their 1-based position in global time order."""
    return global_position(df, [F.col(c) for c in order])


def preview(df: DataFrame, n: int = 20, order=TIME_ORDER) -> DataFrame:
    """The first ``n`` rows in time order, numbered; a distributed top-k, not a full sort."""
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("long").alias("position"), *df.columns)
