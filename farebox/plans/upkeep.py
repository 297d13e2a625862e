"""A stored airport report kept up to date, one day's deliveries at a time.

The store holds two tables:

* `parts`: what each load adds to each vendor and window, partitioned by
  pickup day and load. A load writes only its own partitions, and writes the
  same ones when it runs again, so it never counts twice.
* `report`: the report itself, partitioned by pickup day. After a load the days
  it touched are put together again from their parts; all others keep their
  files. Parts are a row per vendor, hour and load, so no trip is read again.

A run that dies halfway is mended by running the load again. An hour never
crosses midnight in New York, so a window lies in one pickup day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import times
from farebox.operators import decode
from farebox.operators import trips as trip_ops
from farebox.plans import ingest, reports
from farebox.session import work_path
from farebox.sources.tables import path_exists, read_feed_files, read_trip_lines

PART_SCHEMA = (
    "vendor_id int, window_start timestamp, first_pickup timestamp_ntz, first_seq long, last_dropoff timestamp_ntz, "
    "last_seq long, passengers long, pickup_day date, load date"
)
REPORT_SCHEMA = (
    "vendor_id int, window_start timestamp, first_pickup string, last_dropoff string, passengers long, loads long, last_load date, "
    "pickup_day date"
)


def _overwrite_partitions(df: DataFrame, path: str, by: list[str]) -> None:
    """Write `df`, replacing only the partitions it has rows for."""
    df.repartition(*by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def load_parts(trips: DataFrame, load: dt.date) -> DataFrame:
    """What the `trips` of one load add to each vendor and window of the airport report."""
    timed = trip_ops.with_event_time(trip_ops.airport_trips(trips))
    start, _ = trip_ops.window_bounds(F.col("event_time"), reports.AIRPORT_WINDOW)
    return (
        timed.groupBy("vendor_id", start.alias("window_start"))
        .agg(
            F.min_by("pickup_ts", "seq").alias("first_pickup"), F.min("seq").alias("first_seq"),
            F.max_by("dropoff_ts", "seq").alias("last_dropoff"), F.max("seq").alias("last_seq"),
            F.sum("passenger_count").alias("passengers"),
        )
        .withColumns({"pickup_day": times.pickup_day(F.col("first_pickup")), "load": F.lit(load)})
    )


def fold_in_load(trips: DataFrame, load: dt.date, store: str) -> None:
    """Add the `trips` (with their seq) of the load of one day to the report in `store`."""
    spark = trips.sparkSession
    _overwrite_partitions(load_parts(trips, load), f"{store}/parts", ["pickup_day", "load"])
    if not path_exists(spark, f"{store}/parts"):
        return
    parts = spark.read.schema(PART_SCHEMA).parquet(f"{store}/parts")
    touched = [r.pickup_day for r in parts.where(F.col("load") == F.lit(load)).select("pickup_day").distinct().collect()]
    report = (
        parts.where(F.col("pickup_day").isin(touched)).groupBy("vendor_id", "window_start", "pickup_day")
        .agg(
            times.wall_text(F.min_by("first_pickup", "first_seq")).alias("first_pickup"),
            times.wall_text(F.max_by("last_dropoff", "last_seq")).alias("last_dropoff"),
            F.sum("passengers").alias("passengers"),
            F.count(F.lit(1)).alias("loads"),
            F.max("load").alias("last_load"),
        )
    )
    _overwrite_partitions(report, f"{store}/report", ["pickup_day"])


def stored_report(spark: SparkSession, store: str) -> DataFrame:
    """The report in `store`: vendor, window, first pickup, last drop-off, passengers, and how many loads and which last gave it."""
    if not path_exists(spark, f"{store}/report"):
        return spark.createDataFrame([], REPORT_SCHEMA).drop("pickup_day")
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{store}/report").drop("pickup_day")


def run_airport_report_upkeep(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Fold all of trip_lines into a new `store`, one load per UTC day on which files arrived.

    The lines are first dealt to their days, as if delivered to one folder a
    day, so that each load reads only its own.
    """
    store = store or work_path(spark, "airport-report-store")
    inbox = work_path(spark, "lines-by-day")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("arrived_at") / 86400).cast("int"))
    files = read_feed_files(spark, data_dir).select(F.col("file_name").alias("source_file"), day.alias("load"))
    read_trip_lines(spark, data_dir).join(files, "source_file").write.partitionBy("load").parquet(inbox)
    loads = [r.load for r in files.select("load").distinct().orderBy("load").collect()]
    lines = spark.read.schema("seq long, source_file string, line string, load date").parquet(inbox)
    for load in loads:
        fold_in_load(decode.decode_trips(lines.where(F.col("load") == F.lit(load))), load, store)
    return stored_report(spark, store)



# DuckDB: trip_lines decoded as a trip_records view, with event times.
TIMED_TRIP_LINES_SQL = (
    f"WITH trip_records AS ({ingest.DECODE_TRIPS_SQL}),\n" + reports.TIMED_TRIP_RECORDS_SQL.strip().removeprefix("WITH ")
)

AIRPORT_REPORT_UPKEEP_SQL = TIMED_TRIP_LINES_SQL + """
, loads AS (SELECT file_name, CAST(timezone('UTC', arrived_at) AS DATE) AS load FROM feed_files)
SELECT vendor_id, to_timestamp(event_ms // 3600000 * 3600) AS window_start,
       strftime(arg_min_null(pickup_ts, seq), '%Y-%m-%d %H:%M:%S') AS first_pickup,
       strftime(arg_max_null(dropoff_ts, seq), '%Y-%m-%d %H:%M:%S') AS last_dropoff,
       CAST(sum(passenger_count) AS BIGINT) AS passengers, count(DISTINCT load) AS loads, max(load) AS last_load
FROM timed JOIN loads ON source_file = file_name
WHERE passenger_count >= 2 AND rate_code = 2
GROUP BY vendor_id, event_ms // 3600000
"""
