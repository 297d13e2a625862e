"""The two trip reports and their typed and drill-down variants.

* Airport report: per vendor and one-hour event-time window, trips at the
  airport flat fare (rate code 2) with at least two passengers: first pickup,
  last drop-off and total passengers.
* Long-trip report: per vendor and three-hour window holding at least five
  trips of twenty wall-clock minutes or more: day, trip count, first pickup
  and last drop-off.

Each report is a DataFrame -> DataFrame function, so the same plan serves
batch tables, decoded text and streams. Plans compile to
scan -> filter -> partial aggregate -> shuffle on (vendor, window) -> final
aggregate, with no Python in the data path. The `run_*` functions bind a
plan to the tables of a data folder.

Each `*_SQL` constant states the same result as DuckDB SQL over views named
after the tables; the tests compare the Spark plans with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import times
from farebox.operators import trips as trip_ops
from farebox.operators.windows import window_summary
from farebox.session import written
from farebox.sources.tables import read_trip_records

AIRPORT_WINDOW = "1 hour"
LONG_TRIP_WINDOW = "3 hours"
MIN_BUSY_TRIPS = 5


def airport_windows(
    trips: DataFrame,
    size: str = AIRPORT_WINDOW,
    min_passengers: int = trip_ops.MIN_AIRPORT_PASSENGERS,
    rate_code: int = trip_ops.AIRPORT_RATE_CODE,
    order_by: str | list[str] = "seq",
    watermark_delay: str | None = None,
) -> DataFrame:
    """Typed airport aggregate per vendor and window, before formatting."""
    qualifying = trip_ops.airport_trips(trips, min_passengers, rate_code)
    return window_summary(qualifying, size, order_by=order_by, watermark_delay=watermark_delay).select(
        "vendor_id", "window_start", "window_end", "first_pickup", "last_dropoff", "passengers", "trips"
    )


def format_airport_report(windows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Report rows: vendor, first pickup and last drop-off as text, passengers.

    `keep` names typed columns to carry along after the report columns.
    """
    return windows.select(
        "vendor_id",
        times.wall_text(F.col("first_pickup")).alias("first_pickup"),
        times.wall_text(F.col("last_dropoff")).alias("last_dropoff"),
        F.col("passengers").cast("bigint").alias("passengers"),
        *keep,
    )


def airport_report(trips: DataFrame, **options) -> DataFrame:
    """Hourly airport report; `options` are those of `airport_windows`."""
    return format_airport_report(airport_windows(trips, **options))


def busy_long_trip_windows(
    trips: DataFrame,
    size: str = LONG_TRIP_WINDOW,
    min_seconds: int = trip_ops.MIN_LONG_TRIP_SECONDS,
    min_trips: int = MIN_BUSY_TRIPS,
    order_by: str | list[str] = "seq",
    watermark_delay: str | None = None,
) -> DataFrame:
    """Typed long-trip aggregate per vendor and window with at least `min_trips`.

    The threshold applies after counting (a HAVING clause). `pickup_day` is
    the date of the first-arrived trip; it is not a grouping key, so the one
    window a day that spans local midnight stays whole.
    """
    qualifying = trip_ops.long_trips(trips, min_seconds)
    summary = window_summary(
        qualifying,
        size,
        order_by=order_by,
        with_passengers=False,
        min_trips=min_trips,
        watermark_delay=watermark_delay,
    )
    return summary.select(
        "vendor_id",
        "window_start",
        "window_end",
        times.pickup_day(F.col("first_pickup")).alias("pickup_day"),
        "trips",
        "first_pickup",
        "last_dropoff",
    )


def format_long_trip_report(windows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Report rows: vendor, day text, trips, first pickup and last drop-off text.

    `keep` names typed columns to carry along after the report columns.
    """
    return windows.select(
        "vendor_id",
        times.day_text(F.col("pickup_day")).alias("pickup_day"),
        "trips",
        times.wall_text(F.col("first_pickup")).alias("first_pickup"),
        times.wall_text(F.col("last_dropoff")).alias("last_dropoff"),
        *keep,
    )


def long_trip_report(trips: DataFrame, **options) -> DataFrame:
    """Three-hourly long-trip report; `options` are those of `busy_long_trip_windows`."""
    return format_long_trip_report(busy_long_trip_windows(trips, **options))


def vendor_window_summary(trips: DataFrame, size: str = AIRPORT_WINDOW, order_by: str = "seq") -> DataFrame:
    """Hourly activity per vendor over every trip with a known vendor."""
    return window_summary(trips, size, order_by=order_by).select(
        "vendor_id", "window_start", "trips", "passengers", "first_pickup", "last_dropoff"
    )


def vendor_airport_share(
    trips: DataFrame, size: str = AIRPORT_WINDOW, rate_code: int = trip_ops.AIRPORT_RATE_CODE
) -> DataFrame:
    """Share of each vendor's trips per window that are airport flat fares, whatever the passenger count."""
    timed = trip_ops.with_event_time(trips.where("vendor_id is not null and pickup_ts is not null"))
    counts = (
        trip_ops.with_window(timed, size)
        .groupBy("vendor_id", "window_start")
        .agg(F.count(F.lit(1)).alias("trips"), F.count_if(F.col("rate_code") == rate_code).alias("airport_trips"))
    )
    return counts.withColumn("airport_share", F.col("airport_trips") / F.col("trips"))


def vendor_daily_trips(trips: DataFrame, min_seconds: int = trip_ops.MIN_LONG_TRIP_SECONDS) -> DataFrame:
    """Trips and long trips per vendor and local pickup day (wall clock, not the window grid)."""
    is_long = times.trip_seconds(F.col("pickup_ts"), F.col("dropoff_ts")) >= min_seconds
    return (
        trips.where(F.col("vendor_id").isNotNull())
        .groupBy("vendor_id", times.pickup_day(F.col("pickup_ts")).alias("pickup_day"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count(F.when(is_long, F.lit(1))).alias("long_trips"),
        )
    )


def long_trips_in_busy_windows(
    trips: DataFrame,
    size: str = LONG_TRIP_WINDOW,
    min_seconds: int = trip_ops.MIN_LONG_TRIP_SECONDS,
    min_trips: int = MIN_BUSY_TRIPS,
) -> DataFrame:
    """Every long trip in a window the long-trip report lists, with its window.

    Busy windows are found by a pre-aggregated count (one row per vendor and
    window), then joined back to the trips. That side is bounded by vendors x
    windows, so adaptive execution broadcasts it once its real size is known;
    no group is ever gathered into one task.
    """
    qualifying = trip_ops.with_window(
        trip_ops.with_event_time(trip_ops.long_trips(trips, min_seconds)), size
    ).select(
        "seq",
        "vendor_id",
        "pickup_ts",
        "dropoff_ts",
        times.trip_minutes(F.col("pickup_ts"), F.col("dropoff_ts")).alias("trip_minutes"),
        "window_start",
    )
    busy = (
        qualifying.groupBy("vendor_id", "window_start")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_trips)
        .select("vendor_id", "window_start")
    )
    # Written and read back, the small table's size is known before the join is planned, so the trips stay put.
    busy = written(busy, "busy-windows")
    return qualifying.join(busy, ["vendor_id", "window_start"], "left_semi").select(
        "seq", "vendor_id", "pickup_ts", "dropoff_ts", "trip_minutes", "window_start"
    )


def run_airport_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly airport report over the trip_records table."""
    return airport_report(read_trip_records(spark, data_dir))


def run_long_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-hourly long-trip report over the trip_records table."""
    return long_trip_report(read_trip_records(spark, data_dir))


def run_airport_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed hourly airport aggregate over trip_records."""
    return airport_windows(read_trip_records(spark, data_dir))


def run_busy_long_trip_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed three-hourly long-trip aggregate over trip_records."""
    return busy_long_trip_windows(read_trip_records(spark, data_dir))


def run_vendor_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly activity per vendor over trip_records."""
    return vendor_window_summary(read_trip_records(spark, data_dir))


def run_vendor_airport_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly airport share per vendor over trip_records."""
    return vendor_airport_share(read_trip_records(spark, data_dir))


def run_vendor_daily_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and long trips per vendor and day over trip_records."""
    return vendor_daily_trips(read_trip_records(spark, data_dir))


def run_long_trips_in_busy_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill-down of the long-trip report's windows over trip_records."""
    return long_trips_in_busy_windows(read_trip_records(spark, data_dir))


# DuckDB: trip_records with the pickup's New York event time in epoch
# milliseconds. New York is UTC-4 or UTC-5. Daylight time is used when it
# reproduces the wall clock (this also picks the earlier instant of an
# ambiguous autumn time); otherwise standard time, which also moves a spring
# gap time forward by the gap.
TIMED_TRIP_RECORDS_SQL = """
WITH timed AS (
  SELECT *,
         CASE WHEN timezone('America/New_York', timezone('UTC', pickup_ts + INTERVAL 4 HOUR)) = pickup_ts
              THEN epoch_ms(pickup_ts) + 4 * 3600000
              ELSE epoch_ms(pickup_ts) + 5 * 3600000 END AS event_ms
  FROM trip_records
  WHERE pickup_ts IS NOT NULL
)
"""

AIRPORT_WINDOWS_SQL = TIMED_TRIP_RECORDS_SQL + """
SELECT vendor_id,
       to_timestamp((event_ms // 3600000) * 3600) AS window_start,
       to_timestamp((event_ms // 3600000 + 1) * 3600) AS window_end,
       arg_min_null(pickup_ts, seq) AS first_pickup,
       arg_max_null(dropoff_ts, seq) AS last_dropoff,
       CAST(sum(passenger_count) AS BIGINT) AS passengers,
       count(*) AS trips
FROM timed
WHERE vendor_id IS NOT NULL AND passenger_count >= 2 AND rate_code = 2
GROUP BY vendor_id, event_ms // 3600000
"""

AIRPORT_REPORT_SQL = TIMED_TRIP_RECORDS_SQL + """
SELECT vendor_id,
       strftime(arg_min_null(pickup_ts, seq), '%Y-%m-%d %H:%M:%S') AS first_pickup,
       strftime(arg_max_null(dropoff_ts, seq), '%Y-%m-%d %H:%M:%S') AS last_dropoff,
       CAST(sum(passenger_count) AS BIGINT) AS passengers
FROM timed
WHERE vendor_id IS NOT NULL AND passenger_count >= 2 AND rate_code = 2
GROUP BY vendor_id, event_ms // 3600000
"""

BUSY_LONG_TRIP_WINDOWS_SQL = TIMED_TRIP_RECORDS_SQL + """
SELECT vendor_id,
       to_timestamp((event_ms // 10800000) * 10800) AS window_start,
       to_timestamp((event_ms // 10800000 + 1) * 10800) AS window_end,
       CAST(arg_min_null(pickup_ts, seq) AS DATE) AS pickup_day,
       count(*) AS trips,
       arg_min_null(pickup_ts, seq) AS first_pickup,
       arg_max_null(dropoff_ts, seq) AS last_dropoff
FROM timed
WHERE vendor_id IS NOT NULL AND date_diff('second', pickup_ts, dropoff_ts) >= 1200
GROUP BY vendor_id, event_ms // 10800000
HAVING count(*) >= 5
"""

LONG_TRIP_REPORT_SQL = TIMED_TRIP_RECORDS_SQL + """
SELECT vendor_id,
       strftime(arg_min_null(pickup_ts, seq), '%Y-%m-%d') AS pickup_day,
       count(*) AS trips,
       strftime(arg_min_null(pickup_ts, seq), '%Y-%m-%d %H:%M:%S') AS first_pickup,
       strftime(arg_max_null(dropoff_ts, seq), '%Y-%m-%d %H:%M:%S') AS last_dropoff
FROM timed
WHERE vendor_id IS NOT NULL AND date_diff('second', pickup_ts, dropoff_ts) >= 1200
GROUP BY vendor_id, event_ms // 10800000
HAVING count(*) >= 5
"""

VENDOR_WINDOW_SUMMARY_SQL = TIMED_TRIP_RECORDS_SQL + """
SELECT vendor_id,
       to_timestamp((event_ms // 3600000) * 3600) AS window_start,
       count(*) AS trips,
       CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS passengers,
       arg_min_null(pickup_ts, seq) AS first_pickup,
       arg_max_null(dropoff_ts, seq) AS last_dropoff
FROM timed
WHERE vendor_id IS NOT NULL
GROUP BY vendor_id, event_ms // 3600000
"""

VENDOR_AIRPORT_SHARE_SQL = TIMED_TRIP_RECORDS_SQL + """
SELECT vendor_id,
       to_timestamp((event_ms // 3600000) * 3600) AS window_start,
       count(*) AS trips,
       count(*) FILTER (WHERE rate_code = 2) AS airport_trips,
       count(*) FILTER (WHERE rate_code = 2) / count(*) AS airport_share
FROM timed
WHERE vendor_id IS NOT NULL
GROUP BY vendor_id, event_ms // 3600000
"""

VENDOR_DAILY_TRIPS_SQL = """
SELECT vendor_id,
       CAST(pickup_ts AS DATE) AS pickup_day,
       count(*) AS trips,
       count(*) FILTER (WHERE date_diff('second', pickup_ts, dropoff_ts) >= 1200) AS long_trips
FROM trip_records
WHERE vendor_id IS NOT NULL
GROUP BY vendor_id, CAST(pickup_ts AS DATE)
"""

LONG_TRIPS_IN_BUSY_WINDOWS_SQL = TIMED_TRIP_RECORDS_SQL + """
, qualifying AS (
  SELECT seq, vendor_id, pickup_ts, dropoff_ts,
         CAST(trunc(date_diff('second', pickup_ts, dropoff_ts) / 60) AS BIGINT) AS trip_minutes,
         event_ms // 10800000 AS w
  FROM timed
  WHERE vendor_id IS NOT NULL AND date_diff('second', pickup_ts, dropoff_ts) >= 1200
), busy AS (
  SELECT vendor_id, w FROM qualifying GROUP BY vendor_id, w HAVING count(*) >= 5
)
SELECT q.seq, q.vendor_id, q.pickup_ts, q.dropoff_ts, q.trip_minutes,
       to_timestamp(q.w * 10800) AS window_start
FROM qualifying q JOIN busy b ON q.vendor_id = b.vendor_id AND q.w = b.w
"""
