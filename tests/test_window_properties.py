"""Rolling features against a brute-force loop, and independence from row order."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import raw_rows
from txrisk.operators import quality, windows
from txrisk.plans import features
from txrisk.plans.features import feature_rows, features_of
from txrisk.session import small_parts, written

DAY = 86400
HOUR = 3600

payments = st.lists(
    st.tuples(
        st.integers(0, 45 * DAY),           # seconds since the start
        st.sampled_from([1, 2, 3, 5, 5, 5]),  # customer; 5 is hot
        st.sampled_from([17, 17, 17, 18]),    # terminal; 17 is hot
        st.integers(-500, 50000).map(lambda c: c / 100.0),
        st.integers(0, 1),
    ),
    min_size=1,
    max_size=60,
)


def brute_force(rows):
    out = []
    for i, (s, c, t, a, f) in enumerate(rows):
        rec = {}
        for n in (1, 7, 30):
            frame = [r for r in rows if r[1] == c and s - n * DAY <= r[0] <= s]
            rec[f"customer_id_nb_tx_{n}day_window"] = len(frame)
            rec[f"customer_id_avg_amount_{n}day_window"] = sum(r[3] for r in frame) / len(frame)
            b = s // HOUR
            tf = [r for r in rows if r[2] == t and b - 168 - 24 * n <= r[0] // HOUR <= b - 169]
            rec[f"terminal_id_nb_tx_{n}day_window"] = len(tf)
            rec[f"terminal_id_risk_{n}day_window"] = sum(r[4] for r in tf) / len(tf) if tf else 0.0
        out.append((i, rec))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=payments)
def test_features_equal_brute_force(spark, rows):
    # Repeat one row to check that repeats count each time.
    rows = rows + rows[:1]
    raw = raw_rows(spark, [(i, s, c, t, a, f) for i, (s, c, t, a, f) in enumerate(rows)])
    got = {}
    for r in feature_rows(raw).collect():
        got.setdefault(r.transaction_id, []).append(r.asDict())
    for i, want in brute_force(rows):
        row = got[i][0]
        for k, v in want.items():
            assert abs(row[k] - v) <= 1e-9 * max(1.0, abs(v)), (k, row[k], v)


def test_result_does_not_depend_on_row_order(spark):
    rows = [(i, (i * 7919) % (40 * DAY), i % 4, 17 + i % 2, (i % 50) * 1.25, int(i % 11 == 0)) for i in range(300)]
    a = raw_rows(spark, rows)
    b = raw_rows(spark, list(reversed(rows))).repartition(5)

    for x, y in zip(*(sorted(feature_rows(t).collect(), key=lambda r: r.transaction_id) for t in (a, b)), strict=True):
        for left, right in zip(x, y, strict=True):
            assert math.isclose(left, right, rel_tol=1e-12) if isinstance(left, float) else left == right


def test_amounts_are_averaged_as_they_are(spark):
    rows = [(1, 100, 5, 17, 0.125, 0), (2, 200, 6, 17, float("inf"), 0), (3, 40 * DAY, 6, 17, 7.5, 0)]
    got = {r.transaction_id: r.customer_id_avg_amount_30day_window for r in feature_rows(raw_rows(spark, rows)).collect()}
    assert got == {1: 0.125, 2: float("inf"), 3: 7.5}


def test_feature_rows_lie_by_day(spark):
    rows = [(i, (i * 7919) % (40 * DAY), i % 7, 17 + i % 2, (i % 50) * 1.25, 0) for i in range(400)]
    clean = quality.clean_transactions(raw_rows(spark, rows))[0]
    part = F.spark_partition_id().alias("part")
    placed = features_of(clean, slices=1, tasks=9).select("year", "month", "day", part).distinct().collect()
    assert len(placed) == len({r[:3] for r in placed}) > 30 and len({r.part for r in placed}) > 1


def test_tasks_get_equal_numbers_of_days(spark):
    rows = [(i, i * DAY // 10, i % 7, 17 + i % 2, 1.25, 0) for i in range(360)]
    clean = quality.clean_transactions(raw_rows(spark, rows))[0]
    part = F.spark_partition_id().alias("part")
    placed = features_of(clean, slices=1, tasks=9).groupBy(part).count().collect()
    assert [r["count"] for r in placed] == [40] * 9


def test_asked_days_have_the_features_of_the_whole_table(spark):
    rows = [(i, (i * 7919) % (50 * DAY), i % 4, 17 + i % 2, (i % 50) * 1.25, int(i % 5 == 0)) for i in range(400)]
    clean = quality.clean_transactions(raw_rows(spark, rows))[0]
    days = [dt.date(2019, 9, 20), dt.date(2019, 10, 5)]
    found = lambda df: sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())
    asked = features_of(clean, asked=lambda day: day.isin(days))
    want = found(features_of(clean).where(F.to_date("ts").isin(days)))
    assert found(asked) == want and len(want) > 10


def test_shuffle_settings_hold_for_one_job_only(spark):
    names = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes")
    before = [spark.conf.get(n) for n in names]
    with small_parts(spark, 500):
        assert spark.conf.get(names[0]) == "500"
    assert [spark.conf.get(n) for n in names] == before


def test_nothing_is_moved_to_days_after_the_last_payment(spark, monkeypatch):
    rows = [(i, i * DAY, 1, 17, 1.25, 0) for i in range(5)]
    clean = quality.clean_transactions(raw_rows(spark, rows))[0]
    last = clean.agg(F.max(F.to_date("ts"))).first()[0]
    month = clean.select(F.explode(F.sequence(F.to_date("ts"), F.date_add(F.to_date("ts"), 30))).alias("day"))
    monkeypatch.setattr(features, "features_of", lambda clean, carry, asked, **dealt: month.where(asked(F.col("day"))))
    assert features.write_features(clean, lambda df: df.agg(F.max("day"), F.count_distinct("day")).first()) == (last, 5)
    before = last - dt.timedelta(days=2)
    asked = features.write_features(clean, lambda df: df.agg(F.max("day")).first()[0], asked=lambda day: day <= before)
    assert asked == before


def test_stored_rows_lie_in_small_files(spark):
    stored = written(spark.range(0, 100, 1, 1), "small-files", rows_a_file=30)
    assert len(stored.inputFiles()) == 4 and stored.count() == 100


def test_spending_moves_the_history_of_a_customer_once(spark):
    rows = [(i, i * DAY, i % 2, 17, 1.25, 0) for i in range(9)]
    clean = quality.clean_transactions(raw_rows(spark, rows))[0]
    plan = windows.with_spending(clean, clean)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 2
