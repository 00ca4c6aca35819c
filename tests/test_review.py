"""Drift distances against a plain loop, printed results, and features of landed text files."""

import pytest

from tests.helpers import raw_rows
from txrisk.operators import review
from txrisk.plans import feature_jobs


def test_drift_distance_matches_a_plain_loop(spark):
    train = [(float(i % 7), float("inf") if i == 3 else i / 3) for i in range(40)]
    live = [(float(i % 5), None) for i in range(25)]
    frame = lambda rows: spark.createDataFrame(rows, "a double, b double")
    got = {r.feature: r for r in review.feature_drift(frame(train), frame(live), ["a", "b"]).collect()}
    share = lambda rows, x: sum(r[0] <= x for r in rows) / len(rows)
    want = max(abs(share(train, x) - share(live, x)) for x in range(8))
    assert got["a"].distance == pytest.approx(want) and (got["a"].n_train, got["a"].n_live) == (40, 25)
    assert got["a"].mean_live == pytest.approx(2.0)
    assert (got["b"].n_live, got["b"].mean_live, got["b"].distance) == (0, None, None)


def test_landed_text_files_see_stored_payments(spark, tmp_path):
    raw_rows(spark, [(1, 100, 5, 17, 2.0, 0)]).write.parquet(f"{tmp_path}/transactions.parquet")
    (tmp_path / "landing").mkdir()
    line = "2,2019-08-22 00:10:00,5,17,4.0,600,0,0,0\n"  # landed twice
    (tmp_path / "landing" / "a.txt").write_text(f"# header\n{line}\n{line}3,junk,5,17,4.0,600,0,0,0\n")
    rows = feature_jobs.features_from_landed_files(spark, str(tmp_path), f"{tmp_path}/landing").collect()
    assert [(r.file_name, r.transaction_id) for r in rows] == [("a.txt", 2)] * 2
    assert {(r.customer_id_nb_tx_1day_window, r.customer_id_avg_amount_1day_window) for r in rows} == {(3, 10 / 3)}
