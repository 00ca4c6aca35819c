"""Landed text files: line numbers whatever the splits, loading once, and unusable lines. All lines are made up."""

import pytest
from pyspark.sql import functions as F

from txrisk.plans import ingest_jobs
from txrisk.schemas import RAW_COLUMNS

GOOD = "{i},2019-12-01 24:00:05,5,17,12.5,10,0,0,0"
ODD = [
    "# a note", "", "7,2019-12-01 10:00:00,5,17,NaN,10,0,0,0", "8,junk,5,17,1.0,10,0,0,0", "9,2019-12-01 10:00:00,5",
    " 10 , 2019-12-01 10:00:00 ,5,17,\"3.5\",10,0,0,0,extra", "11,,4.5,17,1.0,10,0,x,0",
]


@pytest.fixture
def landed(tmp_path):
    files = {"2019-12-01-001-01.txt": [GOOD.format(i=i) for i in range(3000)] + ODD, "b+c %.txt": ODD * 40, "empty.txt": []}
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(line + "\n" for line in lines))
    return str(tmp_path), files


def test_files_are_loaded_once_and_faults_named(spark, landed):
    folder, files = landed
    store = ingest_jobs.new_raw_store(spark)
    for _ in range(2):
        faults = ingest_jobs.load_landed_text(spark, folder, store)
    found = {r.line_no: r.bad_fields for r in faults.where(F.col("file_name").startswith("2019")).collect()}
    assert found == {
        3003: ["tx_amount"], 3004: ["tx_datetime"], 3005: RAW_COLUMNS[3:], 3007: ["tx_datetime", "customer_id", "tx_fraud"],
    }
    assert faults.count() == 4 + 4 * 40
    loaded = {r.file_name: r["count"] for r in store.rows().groupBy("file_name").count().collect()}
    assert loaded == {"2019-12-01-001-01.txt": 3005, "b+c %.txt": 200}
    assert sorted(r.name for r in store.manifest_rows().collect()) == sorted(loaded)
