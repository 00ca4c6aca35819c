"""Physical plans: no Python evaluation in the feature job, pruning on period reads."""

from txrisk.operators import selection
from txrisk.plans.features import feature_rows, stored_features
from txrisk.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_job_stays_in_the_jvm(spark, data_dir):
    plan = _plan(feature_rows(read_table(spark, f"{data_dir}/sf0.001", "transactions")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "rangepartitioning" not in plan.lower()


def test_period_read_prunes_day_directories(spark, data_dir):
    features = stored_features(spark, f"{data_dir}/sf0.001")
    plan = _plan(selection.time_range(features, "2019-10-28", "2019-11-05"))
    assert "PartitionFilters: [" in plan and "make_date" in plan


def test_recent_days_and_split_periods_read_only_their_days(spark, data_dir):
    features = stored_features(spark, f"{data_dir}/sf0.001")
    for df in (selection.recent_period(features, 7), selection.temporal_split(features)):
        filters = [x for x in _plan(df).splitlines() if "PartitionFilters: [" in x]
        assert any("make_date" in x for x in filters)


def test_changed_payments_reach_the_stored_features(spark, tmp_path):
    from tests.helpers import raw_rows
    from txrisk.plans import features

    table = f"{tmp_path}/transactions.parquet"
    raw_rows(spark, [(1, 100, 5, 17, 2.5, 0)]).write.parquet(table)
    assert features.stored_features(spark, str(tmp_path)).count() == 1
    raw_rows(spark, [(2, 200, 5, 17, 2.5, 0)]).write.mode("append").parquet(table)
    assert features.stored_features(spark, str(tmp_path)).count() == 2


def test_refresh_empties_days_without_rows_and_leaves_older_days(spark, tmp_path):
    from tests.helpers import raw_rows
    from txrisk.plans import features
    from txrisk.sources.versions import VersionedTable

    day, path = 86400, f"{tmp_path}/features"
    rows = [(n, n * day, 5, 17, 2.5, 0) for n in range(4)]
    features.run_feature_job(raw_rows(spark, rows), path)
    table = VersionedTable(spark, f"{tmp_path}/versions")
    table.adopt(path)
    older = {str(p): p.stat().st_mtime_ns for p in (tmp_path / "features").rglob("*.parquet")}
    features.refresh_from(raw_rows(spark, [rows[0], rows[1], rows[3]]), table, "2019-08-23")
    assert sorted(r[0] for r in table.read().select("transaction_id").collect()) == [0, 1, 3]
    assert sorted(r[0] for r in table.read(1).select("transaction_id").collect()) == [0, 1, 2, 3]
    assert table.days()[0] == table.days(1)[0] and [d.folder.startswith(path) for d in table.days()] == [True, False, False]
    assert len(older) == 4 and older == {str(p): p.stat().st_mtime_ns for p in (tmp_path / "features").rglob("*.parquet")}


def test_feature_table_without_usable_rows_is_empty(spark, tmp_path):
    from tests.helpers import raw_rows
    from txrisk.plans import features
    from txrisk.sources import feature_store

    unusable = raw_rows(spark, [(1, 100, 5, 17, float("nan"), 0)])
    features.run_feature_job(unusable, f"{tmp_path}/features")
    assert feature_store.scan_features(spark, f"{tmp_path}/features").count() == 0
