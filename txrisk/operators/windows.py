"""Rolling customer-spend and delayed terminal-risk features.

Both feature families are functions of a small key, so they are computed on
pre-aggregated tables and joined back to the payments:

* Customer features depend only on (customer, second). Spark re-adds a sliding
  RANGE frame each time it moves, and a busy customer's frame can be huge, so the
  trailing sums are put together from running sums instead: whole days before today
  come from a per-(customer, day) table, and the two partial days at the frame's ends
  from running sums inside one (customer, day) partition. Sums are only added, never
  subtracted, so one infinite or huge amount touches no frame but those it lies in. The
  partial day at the lower end is brought into today's partition as a copy shifted
  by N days. No task ever holds more than a few days of one customer's distinct
  seconds, however hot the customer.
* Terminal features depend only on (terminal, hour bucket). The per-bucket counts
  hold at most one row per terminal and hour, so their windows stay small even
  for a terminal that carries a large share of all payments.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions import time as tf
from txrisk.schemas import LABEL_DELAY_DAYS, TERMINAL_BUCKET_SECONDS, WINDOW_DAYS

DAY_SECONDS = 86400


def customer_spending_windows(
    clean: DataFrame,
    key: str = "customer_id",
    days=WINDOW_DAYS,
    amount: str = "tx_amount",
) -> DataFrame:
    """Per (key, second): count and mean amount over ``[t - N days, t]``, both ends closed.

    ``clean`` needs ``key``, ``ts`` and ``amount``; repeated rows count each time.
    Returns ``key``, ``sec`` (epoch seconds) and two columns per window:
    ``{key}_nb_tx_{N}day_window`` and ``{key}_avg_amount_{N}day_window``.
    """
    return spending_of_seconds(customer_second_totals(clean, key, amount), key, days)


def customer_second_totals(clean: DataFrame, key: str = "customer_id", amount: str = "tx_amount") -> DataFrame:
    """Payments and their sum per (key, second): the pre-aggregate behind the spending windows."""
    base = clean.select(F.col(key), tf.epoch_seconds("ts").alias("sec"), F.col(amount).alias("amount"))
    return base.groupBy(key, "sec").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"))


def epoch_day(sec: str | Column = "sec") -> Column:
    return tf.floor_div(sec, DAY_SECONDS)


def spending_of_seconds(
    totals: DataFrame, key: str = "customer_id", days=WINDOW_DAYS, asked: DataFrame | None = None
) -> DataFrame:
    """:func:`customer_spending_windows` from the totals of :func:`customer_second_totals`.

    ``asked`` limits the result to some days of some keys (columns ``key`` and ``d``, the epoch
    day); the totals of the days before still count in their windows.
    """
    per_sec = totals.withColumn("d", epoch_day())

    # Whole days strictly between the frame's two partial days.
    per_day = per_sec.groupBy(key, "d").agg(F.sum("n").alias("dn"), F.sum("s").alias("ds"))
    by_day = Window.partitionBy(key).orderBy("d")
    day_cols = []
    for n in (n for n in days if n > 1):
        frame = by_day.rangeBetween(1 - n, -1)
        day_cols += [F.sum("dn").over(frame).alias(f"dn{n}"), F.sum("ds").over(frame).alias(f"ds{n}")]
    day_totals = per_day.select(key, "d", *day_cols)

    # Today's rows up to t (kind 0), and for each N the day N days back shifted onto today
    # (kind N), counted from t - N days on. One generator makes all copies in a single pass.
    copies = F.explode(F.array(*[F.lit(k) for k in (0, *days)])).alias("kind")
    stacked = per_sec.select(key, "d", "sec", "n", "s", copies).withColumns(
        {"d": F.col("d") + F.col("kind"), "sec": F.col("sec") + F.col("kind") * F.lit(DAY_SECONDS)}
    )
    if asked is not None:
        stacked = stacked.join(asked, [key, "d"], "left_semi")
    in_day = Window.partitionBy(key, "d").orderBy("sec")
    upto = in_day.rangeBetween(Window.unboundedPreceding, 0)
    from_here = Window.partitionBy(key, "d").orderBy(F.desc("sec")).rangeBetween(Window.unboundedPreceding, 0)
    is_query = F.col("kind") == 0
    running = [
        F.sum(F.when(is_query, F.col("n"))).over(upto).alias("qn"),
        F.sum(F.when(is_query, F.col("s"))).over(upto).alias("qs"),
    ]
    for n in days:
        is_n = F.col("kind") == n
        running += [
            F.sum(F.when(is_n, F.col("n"))).over(from_here).alias(f"cn{n}"),
            F.sum(F.when(is_n, F.col("s"))).over(from_here).alias(f"cs{n}"),
        ]
    partial = stacked.select(key, "d", "sec", "kind", *running).where(is_query)

    joined = partial.join(day_totals, [key, "d"], "left")
    out = [F.col(key), F.col("sec")]
    for n in days:
        parts = lambda whole, first: [F.coalesce(F.col(c), F.lit(0)) for c in ([whole] if n > 1 else []) + [first]]
        count = sum(parts(f"dn{n}", f"cn{n}"), F.col("qn"))
        total = sum(parts(f"ds{n}", f"cs{n}"), F.col("qs"))
        out += [
            count.cast("long").alias(f"{key}_nb_tx_{n}day_window"),
            (total / count).alias(f"{key}_avg_amount_{n}day_window"),
        ]
    return joined.select(*out)


def terminal_hour_counts(
    clean: DataFrame, key: str = "terminal_id", bucket_seconds: int = TERMINAL_BUCKET_SECONDS, label: str = "tx_fraud"
) -> DataFrame:
    """Transactions and frauds per (key, time bucket): the pre-aggregate behind terminal risk."""
    return clean.groupBy(F.col(key), tf.time_bucket("ts", bucket_seconds).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_tx"), F.sum(F.col(label)).cast("long").alias("n_fraud")
    )


def _buckets(days: float, bucket_seconds: int) -> int:
    return math.ceil(days * DAY_SECONDS / bucket_seconds)


def terminal_trailing_label_totals(
    counts: DataFrame,
    key: str = "terminal_id",
    delay: int = LABEL_DELAY_DAYS,
    days=WINDOW_DAYS,
    bucket_seconds: int = TERMINAL_BUCKET_SECONDS,
) -> DataFrame:
    """Per (key, bucket b): frauds and transactions in buckets ``[b - D, b]`` and ``[b - L_N, b]``.

    ``D`` covers the label delay and ``L_N`` the delay plus N days, both in buckets.
    ``counts`` is the output of :func:`terminal_hour_counts`.
    """
    w = Window.partitionBy(key).orderBy("bucket")
    d = _buckets(delay, bucket_seconds)
    frame = w.rangeBetween(-d, 0)
    cols = [F.sum("n_fraud").over(frame).alias("nb_fraud_delay"), F.sum("n_tx").over(frame).alias("nb_tx_delay")]
    for n in days:
        frame = w.rangeBetween(-_buckets(delay + n, bucket_seconds), 0)
        cols += [
            F.sum("n_fraud").over(frame).alias(f"nb_fraud_delay_window_{n}"),
            F.sum("n_tx").over(frame).alias(f"nb_tx_delay_window_{n}"),
        ]
    return counts.select(key, "bucket", *cols)


def terminal_delayed_risk(
    counts: DataFrame,
    key: str = "terminal_id",
    delay: int = LABEL_DELAY_DAYS,
    days=WINDOW_DAYS,
    bucket_seconds: int = TERMINAL_BUCKET_SECONDS,
) -> DataFrame:
    """Per (key, bucket b): transactions and fraud share in buckets ``[b - L_N, b - D - 1]``.

    The frame ends before the label delay, so labels of the last ``delay`` days, the
    row's own included, never reach the feature. An empty frame gives 0 and 0.0.
    """
    w = Window.partitionBy(key).orderBy("bucket")
    d = _buckets(delay, bucket_seconds)
    cols = []
    for n in days:
        frame = w.rangeBetween(-_buckets(delay + n, bucket_seconds), -d - 1)
        nb = F.coalesce(F.sum("n_tx").over(frame), F.lit(0))
        frauds = F.coalesce(F.sum("n_fraud").over(frame), F.lit(0))
        cols += [nb.alias(f"_n{n}"), frauds.alias(f"_f{n}")]
    framed = counts.select(key, "bucket", *cols)
    out = [F.col(key), F.col("bucket")]
    for n in days:
        nb = F.col(f"_n{n}")
        out += [
            nb.cast("long").alias(f"{key}_nb_tx_{n}day_window"),
            F.when(nb > 0, F.col(f"_f{n}").cast("double") / nb.cast("double"))
            .otherwise(F.lit(0.0))
            .alias(f"{key}_risk_{n}day_window"),
        ]
    return framed.select(*out)


def with_spending(
    rows: DataFrame, clean: DataFrame, key: str = "customer_id", days=WINDOW_DAYS, amount: str = "tx_amount",
    slices: int = 8, tasks: int | None = None, asked: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """``rows`` with the columns of :func:`customer_spending_windows`, without a join.

    ``clean`` holds the same payments, if with fewer columns. Everything that a day's payments
    need meets in one shuffle: the payments, copies of those N days before with key, time and amount
    only, and one row a customer with the totals of the whole days between. A day is dealt to
    ``slices`` groups of customers, so the result lies by day, ready to be written. ``tasks`` share
    the groups evenly, in turn; by default the session's settings say how many there are. Times are
    taken to the second.

    ``asked`` tells by date which days ``rows`` is limited to; for others nothing is moved.
    """
    sec = tf.epoch_seconds("ts")
    at = [epoch_day(sec).alias("_d"), F.pmod(sec, F.lit(DAY_SECONDS)).cast("int").alias("_t")]
    narrow = clean.select(key, F.col(amount), *at)
    # Most customers pay at most once a day, so one move of the payments is less than two of their daily totals.
    per_day = narrow.select(key, "_d", amount).repartition(key).groupBy(key, "_d").agg(
        F.count(F.lit(1)).alias("_dn"), F.sum(amount).alias("_ds")
    )
    between = []
    for n in (n for n in days if n > 1):
        frame = Window.partitionBy(key).orderBy("_d").rangeBetween(1 - n, -1)
        between += [F.sum("_dn").over(frame).alias(f"_dn{n}"), F.sum("_ds").over(frame).alias(f"_ds{n}")]
    # They stand before the day's first second, where the running frames of all payments see them.
    totals = per_day.select(key, "_d", *between).select(
        key, "_d", F.lit(-1).alias("_t"), F.lit(-1).alias("_kind"),
        F.struct(*[c for n in days if n > 1 for c in (f"_dn{n}", f"_ds{n}")]).alias("_whole"),
    )
    copies = narrow.withColumn("_kind", F.explode(F.array(*[F.lit(n) for n in days]))).withColumn("_d", F.col("_d") + F.col("_kind"))
    # What only the payments themselves have is one column, so that the copies stay narrow.
    rest = [c for c in rows.columns if c not in (key, "ts", amount)]
    own = rows.select(key, amount, F.struct(*rest).alias("_row"), F.lit(0).alias("_kind"), *at)
    moved = copies.unionByName(totals, allowMissingColumns=True)
    if asked is not None:
        moved = moved.where(asked(F.date_from_unix_date(F.col("_d").cast("int"))))
    stacked = own.unionByName(moved, allowMissingColumns=True)
    group = (F.col("_d") * slices + F.pmod(F.hash(key), F.lit(slices))).cast("int").alias("_group")
    stacked = stacked.select(*[c for c in stacked.columns if c != "_d"], group)
    stacked = stacked.repartitionById(tasks, "_group") if tasks else stacked.repartition("_group")

    running = lambda order: Window.partitionBy("_group", key).orderBy(order).rangeBetween(Window.unboundedPreceding, 0)
    upto, from_here = running(F.col("_t")), running(F.desc("_t"))
    total = lambda kind, value, frame: F.coalesce(F.sum(F.when(F.col("_kind") == kind, value)).over(frame), F.lit(0))
    one, parts = F.lit(1), {"_whole": F.max("_whole").over(upto)}
    parts["_qn"], parts["_qs"] = total(0, one, upto), total(0, F.col(amount), upto)
    for n in days:
        parts[f"_cn{n}"], parts[f"_cs{n}"] = total(n, one, from_here), total(n, F.col(amount), from_here)
    time = F.timestamp_seconds(tf.floor_div("_group", slices) * DAY_SECONDS + F.col("_t")).alias("ts")
    summed = stacked.select(key, time, amount, "_row", "_kind", *[c.alias(f"{name}_") for name, c in parts.items()]).where("_kind = 0")
    whole = lambda name: F.coalesce(F.col(f"_whole_.{name}"), F.lit(0))
    out = []
    for n in days:
        added = lambda days_between, first, today: sum([whole(f"{days_between}{n}")] if n > 1 else [], F.lit(0)) + F.col(f"{first}{n}_") + F.col(today)
        count = added("_dn", "_cn", "_qn_")
        out += [
            count.cast("long").alias(f"{key}_nb_tx_{n}day_window"),
            (added("_ds", "_cs", "_qs_") / count).alias(f"{key}_avg_amount_{n}day_window"),
        ]
    return summed.select(*[F.col(f"_row.{c}") if c in rest else F.col(c) for c in rows.columns], *out)


def with_rolling_features(
    clean: DataFrame,
    customer_key: str = "customer_id",
    terminal_key: str = "terminal_id",
    days=WINDOW_DAYS,
    delay: int = LABEL_DELAY_DAYS,
    bucket_seconds: int = TERMINAL_BUCKET_SECONDS,
    slices: int = 8,
    tasks: int | None = None,
    asked: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Adds the customer and terminal features to cleaned rows that carry ``ts``.

    The narrow terminal features come first, so that rows are moved with few columns. The result
    lies by day, dealt as :func:`with_spending` does it. With ``asked``, a condition on a date, only
    the payments of such days come out; all others are history, read for the windows alone.
    """
    terminal = terminal_delayed_risk(
        terminal_hour_counts(clean, key=terminal_key, bucket_seconds=bucket_seconds),
        key=terminal_key,
        delay=delay,
        days=days,
        bucket_seconds=bucket_seconds,
    ).withColumnRenamed("bucket", "_bucket")
    wanted = clean
    if asked is not None:
        wanted = clean.where(asked(F.to_date("ts")))
        second = lambda n: F.to_date(F.timestamp_seconds(F.col("_bucket") * bucket_seconds + n))
        terminal = terminal.where(asked(second(0)) | asked(second(bucket_seconds - 1)))
    terminal = terminal.withColumnRenamed(terminal_key, "_terminal")
    same = (F.col(terminal_key) == F.col("_terminal")) & (tf.time_bucket("ts", bucket_seconds) == F.col("_bucket"))
    rows = wanted.join(terminal, same).drop("_terminal", "_bucket")
    return with_spending(rows, clean, customer_key, days, slices=slices, tasks=tasks, asked=asked)


def join_rolling_features(
    rows: DataFrame, customer: DataFrame, terminal: DataFrame, customer_key: str = "customer_id",
    terminal_key: str = "terminal_id", bucket_seconds: int = TERMINAL_BUCKET_SECONDS,
) -> DataFrame:
    """``rows`` with the features of their customer's second and their terminal's time bucket."""
    customer, terminal = customer.withColumnRenamed("sec", "_sec"), terminal.withColumnRenamed("bucket", "_bucket")
    keyed = rows.withColumns({"_sec": tf.epoch_seconds("ts"), "_bucket": tf.time_bucket("ts", bucket_seconds)})
    joined = keyed.join(customer, [customer_key, "_sec"]).join(terminal, [terminal_key, "_bucket"])
    return joined.drop("_sec", "_bucket")
