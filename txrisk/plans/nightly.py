"""The nightly chain: ingest the next landed file, rebuild features, retrain, validate.

Each step reads what the previous one wrote, as the scheduled jobs do; the cycle's
metrics land in one run-metrics log under a shared run id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import evaluation, models, quality
from txrisk.plans import model_jobs
from txrisk.plans.features import publish_arrived, run_feature_job, write_features
from txrisk.schemas import RAW_COLUMNS
from txrisk.session import new_location, use_utc
from txrisk.sources import feature_store, ingest
from txrisk.sources.tables import read_table
from txrisk.sources.versions import VersionedTable


def nightly_cycle(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run one cycle and return its logged metrics (experiment, run, metric, value).

    ``root`` keeps the ingested files and the metrics log from night to night, so that each
    night loads the next file; without it the cycle starts from an empty store. Features
    and models go to a folder of their own for each run.
    """
    use_utc(spark)
    root = root or new_location(spark, "nightly")
    run = uuid.uuid4().hex
    night = f"{root}/runs/{run}"
    store = ingest.RawStore(spark, f"{root}/raw", f"{root}/manifest")
    ingest.ingest_next_file(
        store, read_table(spark, tables_dir, "file_listing"), read_table(spark, tables_dir, "landing_lines")
    )
    raw = read_table(spark, tables_dir, "transactions").unionByName(store.rows().select(*RAW_COLUMNS))
    build = run_feature_job(raw, f"{night}/features", rejects_path=f"{night}/rejects")
    features = feature_store.scan_features(spark, build.path)
    model_store = models.ModelStore(f"{night}/models")
    model_store.save(models.rule_scorecards()["staging"], "staging")
    log = f"{root}/run-metrics"
    model_jobs.training_job(spark, tables_dir, model_store, log, "train", features=features, run=run)
    model_jobs.validation_job(spark, tables_dir, model_store, log, "validate", features=features, run=run)
    return evaluation.read_run_metrics(spark, log, run=run)


def update_features(store: ingest.RawStore, table: VersionedTable) -> None:
    """Bring the feature table up to date with all files loaded since its current version.

    The version keeps the number of the last loading run that it covers, so files loaded before
    a crash are taken in by the next night.
    """
    days, raw = table.days(), store.rows()
    loaded = store.manifest_rows()
    last = loaded.agg(F.max("run")).first()[0] or 0
    if not days:
        clean = quality.clean_transactions(raw)[0]
        write_features(clean, lambda rows: table.publish(rows, covers=last, by_day=True))
        return
    new = loaded.where(F.col("run") > days[0].covers).select(F.col("name").alias("file_name")).distinct()
    publish_arrived(table, raw, raw.join(new, "file_name", "left_semi"), covers=last)


def consecutive_nights(
    landing_dir: str, store: ingest.RawStore, table: VersionedTable, model_store: models.ModelStore, metrics_log: str, nights: int = 3
) -> DataFrame:
    """Run the nightly chain several nights in a row; one row a night.

    Each night loads the next landed text file, updates the feature table by the days that the
    file changes, retrains 'latest', and compares it with 'staging', which ``model_store`` must
    hold. All state is in the given places, so a later call goes on with the next file.
    """
    spark, rows = store.spark, []
    use_utc(spark)
    for night in range(1, nights + 1):
        run = uuid.uuid4().hex
        name = ingest.ingest_next_text(store, landing_dir)
        n_loaded = store.rows().where(F.col("file_name") == name).count() if name is not None else 0
        update_features(store, table)
        features = table.read()
        model_jobs.training_job(spark, "", model_store, metrics_log, "train", features=features, run=run)
        metrics = model_jobs.validation_job(spark, "", model_store, metrics_log, "validate", features=features, run=run)
        value = {r.metric: r.value for r in metrics.collect()}
        better = [None not in (new, old) and new > old for new, old in (
            (value["ROC-latest"], value["ROC-staging"]), (value["Acc-latest"], value["Acc-staging"])
        )]
        rows.append((night, name, n_loaded, sum(d.n_rows for d in table.days()), all(better)))
    return spark.createDataFrame(rows, "night int, file_name string, n_loaded long, n_features long, promote boolean")
