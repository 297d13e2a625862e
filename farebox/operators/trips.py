"""Row-level trip operators: the filters that feed each report and the
derived columns (duration, day, event time, window, text) they rely on.

All are narrow transformations built from native expressions, so they fuse
into the scan's code-generated stage; simple predicates reach the Parquet
reader as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions import times

# Report defaults: airport flat-fare trips with company, and trips of at
# least twenty minutes.
AIRPORT_RATE_CODE = 2
MIN_AIRPORT_PASSENGERS = 2
MIN_LONG_TRIP_SECONDS = 20 * 60


def airport_condition(min_passengers: int = MIN_AIRPORT_PASSENGERS, rate_code: int = AIRPORT_RATE_CODE) -> Column:
    """Known vendor, at least `min_passengers` and the airport rate code (nulls fail)."""
    return (
        F.col("vendor_id").isNotNull()
        & (F.col("passenger_count") >= min_passengers)
        & (F.col("rate_code") == rate_code)
    )


def long_trip_condition(min_seconds: int = MIN_LONG_TRIP_SECONDS) -> Column:
    """Known vendor and a wall-clock duration of at least `min_seconds`."""
    return F.col("vendor_id").isNotNull() & (
        times.trip_seconds(F.col("pickup_ts"), F.col("dropoff_ts")) >= min_seconds
    )


def airport_trips(
    trips: DataFrame,
    min_passengers: int = MIN_AIRPORT_PASSENGERS,
    rate_code: int = AIRPORT_RATE_CODE,
) -> DataFrame:
    """Trips that feed the hourly airport report; repeated rows stay."""
    return trips.where(airport_condition(min_passengers, rate_code))


def long_trips(trips: DataFrame, min_seconds: int = MIN_LONG_TRIP_SECONDS) -> DataFrame:
    """Trips that feed the three-hourly long-trip report; repeated rows stay."""
    return trips.where(long_trip_condition(min_seconds))


def with_event_time(trips: DataFrame, zone: str = times.NEW_YORK) -> DataFrame:
    """Adds `event_time`, the instant of the pickup on the `zone` clock."""
    return trips.withColumn("event_time", times.event_time(F.col("pickup_ts"), zone))


def window_bounds(time_col: Column, size: str) -> tuple[Column, Column]:
    """Start and end instants of the tumbling `size` window holding `time_col`.

    Windows are [start, end) on the UTC epoch grid with no offset, so a
    three-hour window starts at 23:00 or 22:00 New York time, not midnight.
    Computed arithmetically: `F.window` in a plain projection would also
    filter out rows whose time is null.
    """
    size_us = F.expr(f"INTERVAL '{size}'").cast("interval second").cast("bigint") * 1_000_000
    micros = F.unix_micros(time_col)
    start = micros - F.pmod(micros, size_us)
    return F.timestamp_micros(start), F.timestamp_micros(start + size_us)


def with_window(trips: DataFrame, size: str, time_col: str = "event_time") -> DataFrame:
    """Adds `window_start` and `window_end` of the tumbling `size` window of `time_col`."""
    start, end = window_bounds(F.col(time_col), size)
    return trips.withColumn("window_start", start).withColumn("window_end", end)
