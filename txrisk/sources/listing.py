"""File listings of the landing store and the ingested raw store.

Names compare exactly (case and spaces matter) and sort by their UTF-8 bytes, which
is Spark's native string order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators.ranking import global_position


def file_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """List a directory's files (name, path, length, modified_at) without reading their bytes.

    Files without a single byte are left out.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(directory)
    return files.select(
        F.substring_index("path", "/", -1).alias("name"),
        "path",
        "length",
        F.col("modificationTime").alias("modified_at"),
    )


def store_listing(listing: DataFrame, store: str) -> DataFrame:
    return listing.where(F.col("store") == store).select("name", "path", "length", "modified_at").dropDuplicates(["name"])


def store_files(listing: DataFrame, store: str) -> DataFrame:
    """Every file of one store with its 1-based position in name order."""
    files = store_listing(listing, store).select("name", "path", "length")
    return global_position(files, [F.col("name")]).select("position", "name", "path", "length")


def pending(landing: DataFrame, ingested: DataFrame) -> DataFrame:
    """Landing files whose name is not among the ingested names (lengths and paths ignored)."""
    return landing.join(ingested.select("name").distinct(), "name", "left_anti")


def pending_files(landing: DataFrame, ingested: DataFrame) -> DataFrame:
    """Pending landing files ranked by name; rank 1 is the next to ingest."""
    files = pending(landing, ingested).select("name", "path", "length")
    return global_position(files, [F.col("name")], name="rank").select("rank", "name", "path", "length")


def changed_or_missing(landing: DataFrame, ingested: DataFrame) -> DataFrame:
    """Landing files absent from the ingested store ('missing') or there with another length ('changed')."""
    ing = ingested.select("name", F.col("length").alias("_ingested_length"))
    joined = landing.select("name", "path", "length").join(ing, "name", "left")
    reason = (
        F.when(F.col("_ingested_length").isNull(), F.lit("missing"))
        .when(F.col("_ingested_length") != F.col("length"), F.lit("changed"))
    )
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("_ingested_length")
