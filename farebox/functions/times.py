"""Wall-clock and event-time helpers for trip timestamps.

Trip times are New York wall-clock readings stored as TIMESTAMP_NTZ. Two
clocks matter:

* Durations, days and printed text use the wall clock as written, so a
  daylight-saving change never alters them (01:55 to 03:05 on the spring
  night is 70 minutes).
* Windows use the event-time instant at which New York clocks showed the
  pickup. A time in the spring gap moves forward by the gap, and a time in
  the autumn overlap takes the earlier (daylight) instant.

None of these depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEW_YORK = "America/New_York"


def event_time(wall: Column, zone: str = NEW_YORK) -> Column:
    """Instant (TIMESTAMP) at which clocks in `zone` showed the zone-less `wall` time.

    make_timestamp resolves gaps forward and overlaps to the earlier offset,
    the usual java.time rules, independently of the session time zone.
    """
    return F.make_timestamp(
        F.year(wall),
        F.month(wall),
        F.dayofmonth(wall),
        F.hour(wall),
        F.minute(wall),
        F.second(wall),
        F.lit(zone),
    )


def trip_seconds(pickup: Column, dropoff: Column) -> Column:
    """Whole seconds from pickup to drop-off on the wall clock (may be negative).

    Subtracting zone-less timestamps gives a day-time interval without any
    zone; timestamp_diff would instead shift across the session zone's own
    daylight-saving change.
    """
    return (dropoff - pickup).cast("interval second").cast("bigint")


def trip_minutes(pickup: Column, dropoff: Column) -> Column:
    """Whole wall-clock minutes of a trip, truncated toward zero (-61 s gives -1)."""
    seconds = trip_seconds(pickup, dropoff)
    return ((seconds - seconds % 60) / 60).cast("bigint")


def pickup_day(wall: Column) -> Column:
    """Calendar date of a wall-clock time, as written."""
    return F.to_date(wall)


def wall_text(wall: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of a TIMESTAMP_NTZ value, exactly as stored.

    Casting keeps the stored reading; date_format would pass it through the
    session zone and move times that fall into that zone's DST gap.
    """
    return F.substring(wall.cast("string"), 1, 19)


def day_text(day: Column) -> Column:
    """'yyyy-MM-dd' text of a date."""
    return day.cast("string")
