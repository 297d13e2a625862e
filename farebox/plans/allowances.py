"""How long should the streaming airport report wait for late trips?

A replay of the delivery history for every allowance at once. The lines are
read once, into counts per file, vendor and window; how late a file's trips
come to a window then says from which allowance on they would have counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import fields as fld
from farebox.operators import decode
from farebox.operators import trips as trip_ops
from farebox.operators.prefix import running_max
from farebox.plans.reports import AIRPORT_WINDOW
from farebox.plans.upkeep import TIMED_TRIP_LINES_SQL
from farebox.session import written
from farebox.sources.tables import read_feed_files, read_trip_lines

MAX_ALLOWANCE_HOURS = 12
HOUR_US = 3600 * 1_000_000
OUTCOMES = ("complete_windows", "cut_windows", "lost_windows", "open_windows")


def lateness_allowance_plan(lines: DataFrame, feed_files: DataFrame, max_hours: int = MAX_ALLOWANCE_HOURS) -> DataFrame:
    """Per allowance of 0 to `max_hours` hours: late trips, and what becomes of the report's windows.

    Files are read one per trigger by arrived_at, ties by name. A qualifying
    trip is late when its window ends at or before the latest qualifying event
    time of earlier files minus the allowance. Every vendor and window counts
    as open (it ends after the final watermark and is not published), lost (all
    its trips were late), cut (some were) or complete.
    """
    decoded = decode.decode_trips(lines, used=fld.AIRPORT_FIELDS, keep=("source_file",))
    timed = trip_ops.with_window(trip_ops.with_event_time(trip_ops.airport_trips(decoded)), AIRPORT_WINDOW)
    counts = written(
        timed.groupBy("source_file", "vendor_id", F.unix_micros("window_end").alias("end_us"))
        .agg(F.count(F.lit(1)).alias("trips"), F.max(F.unix_micros("event_time")).alias("last_us")),
        "trips-per-file-and-window",
    )
    last_per_file = counts.groupBy(F.col("source_file").alias("file_name")).agg(F.max("last_us").alias("last_us"))
    files = feed_files.select("file_name", "arrived_at").join(last_per_file, "file_name", "left")
    marked = running_max(files, ["arrived_at", "file_name"], "last_us", "before_us")
    late_by = F.floor((F.col("before_us") - F.col("end_us")) / HOUR_US)
    final_us = counts.agg(F.max("last_us")).first()[0]
    # One row per vendor, window and number of whole hours its trips came late (null or negative: in time).
    windows = (
        counts.join(marked.select(F.col("file_name").alias("source_file"), "before_us"), "source_file")
        .groupBy("vendor_id", "end_us", late_by.alias("late_by")).agg(F.sum("trips").alias("trips"))
    )
    allowances = F.explode(F.sequence(F.lit(0), F.lit(max_hours))).alias("allowance_hours")
    late = F.coalesce(F.sum(F.when(F.col("late_by") >= F.col("allowance_hours"), F.col("trips"))), F.lit(0))
    judged = (
        windows.select("*", allowances).groupBy("allowance_hours", "vendor_id", "end_us")
        .agg(F.sum("trips").alias("trips"), late.alias("late"))
    )
    outcome = (
        F.when(F.col("end_us") > F.lit(final_us) - F.col("allowance_hours") * F.lit(HOUR_US), "open_windows")
        .when(F.col("late") == F.col("trips"), "lost_windows").when(F.col("late") > 0, "cut_windows").otherwise("complete_windows")
    )
    totals = judged.withColumn("outcome", outcome).groupBy("allowance_hours").agg(
        F.sum("late").alias("late_trips"), *[F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES]
    )
    every = lines.sparkSession.range(max_hours + 1).select(F.col("id").cast("int").alias("allowance_hours"))
    return every.join(totals, "allowance_hours", "left").na.fill(0)


def run_lateness_allowance_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plan over trip_lines and feed_files."""
    return lateness_allowance_plan(read_trip_lines(spark, data_dir), read_feed_files(spark, data_dir))


LATENESS_ALLOWANCE_PLAN_SQL = TIMED_TRIP_LINES_SQL + """
, files AS (SELECT file_name, row_number() OVER (ORDER BY arrived_at, file_name) AS n FROM feed_files
), q AS (
  SELECT vendor_id, event_ms, event_ms // 3600000 AS w, n FROM timed JOIN files ON source_file = file_name
  WHERE passenger_count >= 2 AND rate_code = 2
), marks AS (
  SELECT n, max(latest) OVER (ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM (SELECT n, max(event_ms) AS latest FROM files LEFT JOIN q USING (n) GROUP BY n)
), judged AS (
  SELECT h, vendor_id, w, count(*) AS trips, count(*) FILTER (WHERE (w + 1 + h) * 3600000 <= mark) AS late
  FROM q JOIN marks USING (n), range(13) AS hours(h) GROUP BY h, vendor_id, w
), named AS (SELECT *, (w + 1 + h) * 3600000 > (SELECT max(event_ms) FROM q) AS still_open FROM judged)
SELECT CAST(h AS INTEGER) AS allowance_hours, CAST(sum(late) AS BIGINT) AS late_trips,
       count(*) FILTER (WHERE late = 0 AND NOT still_open) AS complete_windows,
       count(*) FILTER (WHERE late BETWEEN 1 AND trips - 1 AND NOT still_open) AS cut_windows,
       count(*) FILTER (WHERE late = trips AND NOT still_open) AS lost_windows,
       count(*) FILTER (WHERE still_open) AS open_windows
FROM named GROUP BY h
"""
