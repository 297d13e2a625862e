"""Per-trip derived columns and the report filters, as table queries.

Each query keeps `seq`, so its rows line up one-to-one with the trips they
come from. They are single narrow stages (scan, project, maybe filter): no
shuffle at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import times
from farebox.operators import trips as trip_ops
from farebox.sources.tables import read_trip_records


def trip_minutes(trips: DataFrame) -> DataFrame:
    """seq and whole wall-clock minutes, truncated toward zero."""
    return trips.select("seq", times.trip_minutes(F.col("pickup_ts"), F.col("dropoff_ts")).alias("trip_minutes"))


def pickup_day(trips: DataFrame) -> DataFrame:
    """seq, local pickup date and its 'yyyy-MM-dd' text."""
    day = times.pickup_day(F.col("pickup_ts"))
    return trips.select("seq", day.alias("pickup_day"), times.day_text(day).alias("pickup_day_text"))


def assign_event_time(trips: DataFrame, zone: str = times.NEW_YORK) -> DataFrame:
    """seq and the event-time instant of the pickup on the `zone` clock."""
    return trips.select("seq", times.event_time(F.col("pickup_ts"), zone).alias("event_time"))


def tumble(trips: DataFrame, size: str) -> DataFrame:
    """seq and the bounds of its tumbling event-time window of `size`."""
    timed = trip_ops.with_window(trip_ops.with_event_time(trips.select("seq", "pickup_ts")), size)
    return timed.select("seq", "window_start", "window_end")


def format_times(trips: DataFrame) -> DataFrame:
    """seq with pickup and drop-off rendered as 'yyyy-MM-dd HH:mm:ss'."""
    return trips.select(
        "seq",
        times.wall_text(F.col("pickup_ts")).alias("pickup_text"),
        times.wall_text(F.col("dropoff_ts")).alias("dropoff_text"),
    )


def filter_airport_trips(trips: DataFrame, **options) -> DataFrame:
    """Trips feeding the airport report, in its working columns."""
    return trip_ops.airport_trips(trips, **options).select(
        "seq", "vendor_id", "pickup_ts", "dropoff_ts", "passenger_count"
    )


def filter_long_trips(trips: DataFrame, **options) -> DataFrame:
    """Trips feeding the long-trip report, with their local pickup day."""
    return trip_ops.long_trips(trips, **options).select(
        "seq",
        "vendor_id",
        times.pickup_day(F.col("pickup_ts")).alias("pickup_day"),
        "pickup_ts",
        "dropoff_ts",
    )


def run_trip_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole wall-clock minutes of every trip in trip_records."""
    return trip_minutes(read_trip_records(spark, data_dir))


def run_pickup_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local pickup date of every trip in trip_records."""
    return pickup_day(read_trip_records(spark, data_dir))


def run_assign_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time instant of every trip in trip_records."""
    return assign_event_time(read_trip_records(spark, data_dir))


def run_tumble_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hour window of every trip in trip_records."""
    return tumble(read_trip_records(spark, data_dir), "1 hour")


def run_tumble_3h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-hour window of every trip in trip_records."""
    return tumble(read_trip_records(spark, data_dir), "3 hours")


def run_format_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup and drop-off text of every trip in trip_records."""
    return format_times(read_trip_records(spark, data_dir))


def run_filter_airport_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of trip_records that feed the airport report."""
    return filter_airport_trips(read_trip_records(spark, data_dir))


def run_filter_long_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of trip_records that feed the long-trip report."""
    return filter_long_trips(read_trip_records(spark, data_dir))


# DuckDB statements of the same columns over the trip_records view. The event
# time rule is the one in reports.TIMED_TRIP_RECORDS_SQL.
_EVENT_MS = """CASE WHEN timezone('America/New_York', timezone('UTC', pickup_ts + INTERVAL 4 HOUR)) = pickup_ts
            THEN epoch_ms(pickup_ts) + 4 * 3600000
            ELSE epoch_ms(pickup_ts) + 5 * 3600000 END"""

TRIP_MINUTES_SQL = """
SELECT seq, CAST(trunc(date_diff('second', pickup_ts, dropoff_ts) / 60) AS BIGINT) AS trip_minutes
FROM trip_records
"""

PICKUP_DAY_SQL = """
SELECT seq, CAST(pickup_ts AS DATE) AS pickup_day, strftime(pickup_ts, '%Y-%m-%d') AS pickup_day_text
FROM trip_records
"""

ASSIGN_EVENT_TIME_SQL = f"""
SELECT seq, to_timestamp(({_EVENT_MS}) / 1000) AS event_time
FROM trip_records
"""

TUMBLE_1H_SQL = f"""
SELECT seq,
       to_timestamp((({_EVENT_MS}) // 3600000) * 3600) AS window_start,
       to_timestamp((({_EVENT_MS}) // 3600000 + 1) * 3600) AS window_end
FROM trip_records
"""

TUMBLE_3H_SQL = f"""
SELECT seq,
       to_timestamp((({_EVENT_MS}) // 10800000) * 10800) AS window_start,
       to_timestamp((({_EVENT_MS}) // 10800000 + 1) * 10800) AS window_end
FROM trip_records
"""

FORMAT_TIMES_SQL = """
SELECT seq,
       strftime(pickup_ts, '%Y-%m-%d %H:%M:%S') AS pickup_text,
       strftime(dropoff_ts, '%Y-%m-%d %H:%M:%S') AS dropoff_text
FROM trip_records
"""

FILTER_AIRPORT_TRIPS_SQL = """
SELECT seq, vendor_id, pickup_ts, dropoff_ts, passenger_count
FROM trip_records
WHERE vendor_id IS NOT NULL AND passenger_count >= 2 AND rate_code = 2
"""

FILTER_LONG_TRIPS_SQL = """
SELECT seq, vendor_id, CAST(pickup_ts AS DATE) AS pickup_day, pickup_ts, dropoff_ts
FROM trip_records
WHERE vendor_id IS NOT NULL AND date_diff('second', pickup_ts, dropoff_ts) >= 1200
"""
