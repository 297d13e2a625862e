"""Delivered trip files read as text, one row per line, in arrival order.

Arrival order is file after file (by file name), line after line. Spark's
text reader splits large files across tasks and does not number lines, so
order is recovered from the scan itself:

* each split of a file is identified by the file path and the split's byte
  offset (`_metadata.file_block_start`), and a split is always read whole,
  in line order, by one task;
* a row id that rises line by line within the task then orders the lines of
  each split. Batch scans use `monotonically_increasing_id()`; streams, which
  reject it, count rows per task in a vectorised UDF (a retried task re-reads
  its split in the same order, so the count is reproducible).

So (file name, path, split offset, row id) orders every line with no shuffle
and no file is ever read whole. Exact 1-based line numbers (`scan_lines`)
add one small aggregate: lines per split, summed over the earlier splits of
the same file, joined back on the split. Spark may cut a file differently each
time it scans it, so the lines are first written with their split and row.

A line ends at "\\n" or "\\r\\n"; a carriage return elsewhere belongs to its
line. A break at the very end of a file does not start an extra empty line.
"""

from __future__ import annotations

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.session import work_path

# Columns that order the lines of a scan or stream (file, split, row in split).
ARRIVAL_ORDER = ["source_file", "_path", "_split", "_row"]
STREAM_ARRIVAL_ORDER = ARRIVAL_ORDER
# Columns that order the files of a stream by landing, ties by name.
LANDING_ORDER = ["_landed", "source_file", "_path"]
LINE_SCHEMA = "source_file string, _path string, _split long, _row long, line string"


def _line() -> Column:
    """The text up to the newline, without the carriage return of a "\\r\\n" break."""
    return F.regexp_replace("value", r"\r\z", "").alias("line")


def scan_line_splits(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every file under `path` with the columns of `ARRIVAL_ORDER` and `line`."""
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
        _line(),
    )


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file under `path`: source_file, line_no (1-based) and line.

    The table of splits has one row per split and is written too, so that
    Spark knows its size: it is broadcast while small, and no text is shuffled.
    """
    copy, starts = work_path(spark, "lines"), work_path(spark, "line-splits")
    scan_line_splits(spark, path).write.parquet(copy)
    splits = spark.read.schema(LINE_SCHEMA).parquet(copy)
    per_split = splits.groupBy("_path", "_split").agg(F.min("_row").alias("_first_row"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_lines").over(earlier), F.lit(0))
    per_split.select("_path", "_split", (before - F.col("_first_row") + 1).alias("_shift")).write.parquet(starts)
    shifts = spark.read.schema("_path string, _split long, _shift long").parquet(starts)
    return splits.join(shifts, ["_path", "_split"]).select(
        "source_file", (F.col("_row") + F.col("_shift")).alias("line_no"), "line"
    )


def task_row_position() -> Column:
    """Position of each row within its task: 0, 1, 2, ... in reading order.

    Evaluated in Arrow batches, which arrive in the task's row order; the
    count carries over from one batch to the next and starts again in every
    task (keyed by task attempt). Marked nondeterministic so that the
    optimizer keeps it next to the scan.
    """
    counts: dict[int, int] = {}

    @F.pandas_udf("long")
    def position(anchor: pd.Series) -> pd.Series:
        task = TaskContext.get().taskAttemptId()
        start = counts.pop(task, 0)
        counts.clear()
        counts[task] = start + len(anchor)
        return pd.Series(range(start, start + len(anchor)), dtype="int64")

    return position.asNondeterministic()(F.col("_metadata.file_block_start"))


def stream_lines(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """Streaming lines of files landing in `path`, with the columns of `ARRIVAL_ORDER` and `LANDING_ORDER`, and `line`.

    Files are taken oldest first by modification time, `files_per_trigger`
    at a time, and read in splits like a batch scan.
    """
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_trigger)
        .option("maxFileAge", "36500d")
        .text(path, lineSep="\n")
        .select(
            F.col("_metadata.file_name").alias("source_file"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_split"),
            task_row_position().alias("_row"),
            F.col("_metadata.file_modification_time").alias("_landed"),
            _line(),
        )
    )
