"""Reading the input tables of a data folder, one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any Hadoop file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def stream_location(spark: SparkSession, tables_dir: str, name: str) -> dict:
    """Options that read one table of a data folder as a stream of files.

    A table stored as a folder is read as that folder; a table stored as a single file is
    picked out of the data folder by name.
    """
    path = table_path(tables_dir, name)
    if is_directory(spark, path):
        return {"path": path}
    return {"path": tables_dir, "pathGlobFilter": f"{name}.parquet"}


def table_version(spark: SparkSession, tables_dir: str, name: str) -> tuple:
    """The paths, sizes and modification times of a table's files in all its folders, on any
    Hadoop file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    listed, found = fs.listFiles(hpath, True), []
    while listed.hasNext():
        f = listed.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
