"""Parquet trip tables.

`data_dir` is any folder URI Spark can read (local, HDFS, object store); each
table is one Parquet dataset named after it. Reads are lazy and select no
columns themselves, so Catalyst prunes the scan to what a plan uses and pushes
its filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIP_RECORDS = "trip_records"
TRIP_LINES = "trip_lines"
FEED_FILES = "feed_files"


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` under `data_dir`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch DataFrame over table `name`."""
    return spark.read.parquet(table_path(data_dir, name))


def read_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trips in arrival order: `seq` is the arrival offset."""
    return read_table(spark, data_dir, TRIP_RECORDS)


def read_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw delivered lines with their `seq` and `source_file`."""
    return read_table(spark, data_dir, TRIP_LINES)


def read_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery manifest: one row per file with the instant it landed."""
    return read_table(spark, data_dir, FEED_FILES)


def _status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath) if fs.exists(hpath) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists, on whatever file system it names."""
    return _status(spark, path) is not None


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder `path` unless it exists."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def _is_directory(spark: SparkSession, path: str) -> bool:
    status = _status(spark, path)
    return status is not None and status.isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Streaming DataFrame over the files of table `name`.

    File streams need a fixed schema; it is taken from the table itself. A
    table stored as a folder of part files is streamed from that folder; a
    table stored as one file is streamed from `data_dir`, restricted to that
    file so sibling tables are never picked up.
    """
    path = table_path(data_dir, name)
    # Without an age limit, files that arrive with an old timestamp after a restart are read too.
    reader = spark.readStream.option("maxFileAge", "36500d").schema(read_table(spark, data_dir, name).schema)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
