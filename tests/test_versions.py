"""Versions of the feature table: readers keep theirs, a stop loses nothing, and changed days equal a full rebuild."""

import random

import pytest

from tests import sql_compare
from tests.helpers import raw_rows
from txrisk.operators import models
from txrisk.plans import nightly
from txrisk.plans.features import feature_rows, publish_arrived
from txrisk.sources import ingest
from txrisk.sources.versions import VersionedTable

DAY = 86400


@pytest.fixture(scope="module")
def payments():
    rng = random.Random(6)
    spread = [(i, rng.randint(0, 80) * DAY + rng.choice([0, 500, 86399]), rng.randint(1, 40), rng.randint(1, 40), 2.5, i % 2) for i in range(300)]
    late = [(900, 20 * DAY + 500, 1, 1, 8.0, 1), (901, 20 * DAY + 86399, 2, 3, 8.0, 0), (901, 20 * DAY + 86399, 2, 3, 8.0, 0)]
    return spread, late


def test_changed_days_equal_a_full_rebuild_and_others_keep_their_files(spark, tmp_path, payments):
    before, late = payments
    table = VersionedTable(spark, str(tmp_path))
    assert table.current() is None and table.read().count() == 0
    table.publish(feature_rows(raw_rows(spark, before)))
    old, old_rows = table.read(), sql_compare.rows_of_spark(table.read())
    raw = raw_rows(spark, before + late)
    assert publish_arrived(table, raw, raw_rows(spark, late), covers=4) == 2
    want = sql_compare.rows_of_spark(feature_rows(raw))
    assert sql_compare.differences(sql_compare.rows_of_spark(table.read()), want) == []
    assert sql_compare.rows_of_spark(old) == old_rows
    by_day = lambda rows: {d: sorted(map(repr, (r for r in rows if r[9][:10] == d))) for d in {r[9][:10] for r in rows}}
    then, now = by_day(old_rows), by_day(want)
    kept = {d.day.isoformat() for d in table.days() if d.folder in {o.folder for o in table.days(1)}}
    assert kept == {d for d in now if then.get(d) == now[d]} and 0 < len(kept) < len(now)


def test_a_stop_before_the_switch_leaves_the_old_version(spark, tmp_path, payments, monkeypatch):
    table = VersionedTable(spark, str(tmp_path))
    table.publish(feature_rows(raw_rows(spark, payments[0])))
    with monkeypatch.context() as m:
        m.setattr(VersionedTable, "_switch", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.publish(feature_rows(raw_rows(spark, payments[1])))
    assert table.current() == 1 and table.read().count() == len(payments[0])
    table.publish(feature_rows(raw_rows(spark, payments[1])))
    assert table.current() == 2 and table.read().count() == len(payments[1])


def test_nights_go_on_where_the_last_call_stopped(spark, tmp_path, payments):
    landing = tmp_path / "landing"
    landing.mkdir()
    for n in (1, 2):
        (landing / f"f{n}.txt").write_text(f"{n},2019-10-2{n} 10:00:00,1,1,5.0,1,1,0,0\n# note\nbroken\n")
    store = ingest.RawStore(spark, f"{tmp_path}/raw", f"{tmp_path}/manifest")
    table, model_store = VersionedTable(spark, f"{tmp_path}/features"), models.ModelStore(f"{tmp_path}/models")
    model_store.save(models.rule_scorecards()["staging"], "staging")
    history = [(i, 40 * DAY + i * 1000, i % 7, i % 5, float(i), i % 2) for i in range(200)]
    first = raw_rows(spark, history).selectExpr("transaction_id as line_no", "*", "'before' as file_name")
    first.write.partitionBy("file_name").parquet(store.path)
    run = lambda nights: [tuple(r)[:4] for r in nightly.consecutive_nights(str(landing), store, table, model_store, f"{tmp_path}/log", nights).collect()]
    assert run(1) == [(1, "f1.txt", 2, 201)]
    # A file loaded just before a crash is still taken in by the next night.
    ingest.ingest_next_text(store, str(landing))
    assert run(1) == [(1, None, 0, 202)]
    assert spark.read.parquet(f"{tmp_path}/log").count() == 2 * 8
