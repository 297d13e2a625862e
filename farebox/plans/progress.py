"""Per-file progress of a streaming report over delivered files.

The streaming jobs read one file per trigger in landing order (ties by
name). This report states, per file, what such a job sees and does: lines
read, lines it can decode, qualifying trips, trips it drops as late and its
watermark after the file. It is computed as a batch replay so it can be run
for any delivery history, for either report:

* one scan of the lines counts them per file and window end;
* files are numbered in landing order, and the watermark before each file is
  a running maximum over the files (both one parallel pass over the small
  per-file table);
* a trip is late when its window ends at or before the watermark after the
  previous file, less any allowed delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import fields as fld
from farebox.functions import times
from farebox.operators import decode
from farebox.operators import trips as trip_ops
from farebox.operators.prefix import running_aggregates
from farebox.plans import ingest
from farebox.plans.reports import AIRPORT_WINDOW, LONG_TRIP_WINDOW
from farebox.session import checkpointed
from farebox.sources.tables import read_feed_files, read_trip_lines


def _report_lines(lines: DataFrame, report: str) -> DataFrame:
    used = fld.AIRPORT_FIELDS if report == "airport" else fld.LONG_TRIP_FIELDS
    condition = trip_ops.airport_condition() if report == "airport" else trip_ops.long_trip_condition()
    size = AIRPORT_WINDOW if report == "airport" else LONG_TRIP_WINDOW
    decoded = decode.decode_columns(lines, used, keep=("source_file",))
    qualifying = F.col("valid") & condition
    event = times.event_time(F.col("pickup_ts"))
    return decoded.select(
        "source_file",
        "valid",
        qualifying.alias("qualifying"),
        F.when(qualifying, F.unix_micros(event)).alias("event_us"),
        F.when(qualifying, F.unix_micros(trip_ops.window_bounds(event, size)[1])).alias("window_end_us"),
    )


def stream_file_progress(
    lines: DataFrame, feed_files: DataFrame, report: str = "airport", watermark_delay_seconds: int = 0
) -> DataFrame:
    """One row per delivered file: file_name, batch_no, lines, valid_lines,
    qualifying, late_rows and watermark_after, for the streaming `report`
    ("airport" or "long_trip"; validity counts the fields that report reads).
    `watermark_after` is the latest qualifying event time so far; a row is
    late when its window ends at or before that of the previous file minus
    `watermark_delay_seconds`.

    The lines are scanned once, into counts per file and window end (one row
    per file and window its trips fall in, plus one for the rest of its
    lines). Everything after that works on those small tables.
    """
    per_window = _report_lines(lines, report).groupBy("source_file", "window_end_us").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("valid"), F.lit(1))).alias("n_valid"),
        F.count(F.when(F.col("qualifying"), F.lit(1))).alias("n_qualifying"),
        F.max("event_us").alias("max_event_us"),
    )
    # Used twice below; checkpointing the small table keeps the lines to one scan.
    per_window = checkpointed(per_window)
    per_file = per_window.groupBy("source_file").agg(
        F.sum("n_lines").alias("lines"),
        F.sum("n_valid").alias("valid_lines"),
        F.sum("n_qualifying").alias("qualifying"),
        F.max("max_event_us").alias("file_max_us"),
    )
    manifest = feed_files.select("file_name", "arrived_at")
    files = manifest.join(per_file, manifest.file_name == per_file.source_file, "left").select(
        "file_name",
        "arrived_at",
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in ("lines", "valid_lines", "qualifying")],
        "file_max_us",
        F.lit(1).cast("bigint").alias("_one"),
    )
    marked = running_aggregates(
        files,
        ["arrived_at", "file_name"],
        [("_one", "batch_no", "sum", True), ("file_max_us", "watermark_before_us", "max", False)],
    )
    windows = per_window.where(F.col("window_end_us").isNotNull()).select(
        F.col("source_file").alias("file_name"), "window_end_us", "n_qualifying"
    )
    threshold = F.col("watermark_before_us") - F.lit(watermark_delay_seconds * 1_000_000)
    late = F.when(F.col("window_end_us") <= threshold, F.col("n_qualifying"))
    return (
        marked.join(windows, "file_name", "left")
        .groupBy("file_name", "batch_no", "lines", "valid_lines", "qualifying", "watermark_before_us", "file_max_us")
        .agg(F.coalesce(F.sum(late), F.lit(0).cast("bigint")).alias("late_rows"))
        .select(
            "file_name",
            "batch_no",
            "lines",
            "valid_lines",
            "qualifying",
            "late_rows",
            F.timestamp_micros(F.greatest("watermark_before_us", "file_max_us")).alias("watermark_after"),
        )
    )


def run_stream_file_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file progress of the streaming airport report over trip_lines and feed_files."""
    return stream_file_progress(read_trip_lines(spark, data_dir), read_feed_files(spark, data_dir), "airport")


def run_stream_long_trip_file_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file progress of the streaming long-trip report over trip_lines and feed_files."""
    return stream_file_progress(read_trip_lines(spark, data_dir), read_feed_files(spark, data_dir), "long_trip")


# DuckDB statement over the trip_lines and feed_files views. Validity and the
# event time rule are those of ingest.DECODE_TRIPS_SQL and
# reports.TIMED_TRIP_RECORDS_SQL.
def _progress_sql(report: str) -> str:
    used = fld.AIRPORT_FIELDS if report == "airport" else fld.LONG_TRIP_FIELDS
    size = 3600000 if report == "airport" else 10800000
    condition = (
        "vendor_id IS NOT NULL AND passenger_count >= 2 AND rate_code = 2"
        if report == "airport"
        else "vendor_id IS NOT NULL AND date_diff('second', pickup_ts, dropoff_ts) >= 1200"
    )
    decoded = (
        f"SELECT source_file, ({ingest.valid_sql(used)}) AS valid, "
        f"{ingest.int_sql(0)} AS vendor_id, {ingest.time_sql(1)} AS pickup_ts, {ingest.time_sql(2)} AS dropoff_ts, "
        f"{ingest.int_sql(3)} AS passenger_count, {ingest.int_sql(5)} AS rate_code FROM trip_lines"
    )
    return f"""
WITH trip_records AS ({decoded}),
timed AS (
  SELECT *,
         coalesce(valid, false) AND {condition} AS qualifying,
         CASE WHEN timezone('America/New_York', timezone('UTC', pickup_ts + INTERVAL 4 HOUR)) = pickup_ts
              THEN epoch_ms(pickup_ts) + 4 * 3600000
              ELSE epoch_ms(pickup_ts) + 5 * 3600000 END AS event_ms
  FROM trip_records
),
files AS (SELECT file_name, row_number() OVER (ORDER BY arrived_at, file_name) AS batch_no FROM feed_files),
per_file AS (
  SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE valid) AS valid_lines,
         count(*) FILTER (WHERE qualifying) AS qualifying,
         max(event_ms) FILTER (WHERE qualifying) AS file_max
  FROM timed GROUP BY source_file
),
marked AS (
  SELECT f.file_name, f.batch_no, p.lines, p.valid_lines, p.qualifying, p.file_max,
         max(p.file_max) OVER (ORDER BY f.batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm_before
  FROM files f LEFT JOIN per_file p ON p.source_file = f.file_name
),
late AS (
  SELECT t.source_file, count(*) AS late_rows
  FROM timed t JOIN marked m ON t.source_file = m.file_name
  WHERE t.qualifying AND (t.event_ms // {size} + 1) * {size} <= m.wm_before
  GROUP BY t.source_file
)
SELECT m.file_name, m.batch_no, coalesce(m.lines, 0) AS lines, coalesce(m.valid_lines, 0) AS valid_lines,
       coalesce(m.qualifying, 0) AS qualifying, coalesce(l.late_rows, 0) AS late_rows,
       to_timestamp(greatest(m.wm_before, m.file_max) / 1000) AS watermark_after
FROM marked m LEFT JOIN late l ON l.source_file = m.file_name
"""


STREAM_FILE_PROGRESS_SQL = _progress_sql("airport")
STREAM_LONG_TRIP_FILE_PROGRESS_SQL = _progress_sql("long_trip")
