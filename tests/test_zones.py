"""Turnaround, spells and speeds on small rows with results written out by hand."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from farebox.plans.speeds import speed_profile, speed_summaries
from farebox.plans.zones import airport_return_fares, busy_pickup_spells
from tests.support import as_tuples


def _trips(spark, rows):
    """Trips from (seq, vendor, pickup, drop-off, from zone, to zone); times are hours, minutes and seconds of one day."""
    schema = "seq long, vendor_id int, pickup string, dropoff string, pu_location_id int, do_location_id int"
    day = lambda c: F.concat(F.lit("2019-11-05 "), F.col(c)).cast("timestamp_ntz").alias(f"{c}_ts")
    return spark.createDataFrame(rows, schema).select("*", day("pickup"), day("dropoff"), F.lit(2).alias("rate_code"))


def _clock(column: str):
    return F.from_utc_timestamp(column, "America/New_York").cast("timestamp_ntz").cast("string").substr(12, 8)


def test_next_pickup_within_a_quarter_of_an_hour(spark):
    rows = [
        (1, 1, "10:00:00", "10:20:00", 7, 132),
        (2, 1, "10:35:00", "10:50:00", 132, 7),  # exactly 15 minutes after the first drop-off
        (3, 1, "10:35:00", "11:00:00", 132, 7),  # begins together with 2, arrived later
        (4, 1, "10:00:01", "10:19:59", 7, 132),  # one second too early for them
        (5, 2, "10:21:00", "10:40:00", 132, 9),  # another vendor
        (6, None, "10:22:00", "10:40:00", 132, 9),
        (7, 1, "10:50:00", "10:50:00", 7, 9),  # no time passed: no drop-off, no pickup
        (8, 1, "10:50:00", "11:10:00", 7, 9),  # begins as 2 is dropped
    ]
    got = airport_return_fares(_trips(spark, rows))
    assert as_tuples(got.select("seq", _clock("dropped_at"), F.coalesce("next_seq", F.lit(-1)), F.coalesce("wait_seconds", F.lit(-1)))) == [
        (1, "10:20:00", 2, 900), (2, "10:50:00", 8, 0), (3, "11:00:00", -1, -1), (4, "10:19:59", -1, -1), (5, "10:40:00", -1, -1), (8, "11:10:00", -1, -1),
    ]
    plan = got._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_spells_end_after_more_than_ten_quiet_minutes(spark):
    times = ["09:40:00", "09:50:00", "10:00:00", "10:00:00", "10:10:00", "10:20:01", "10:25:00", "10:30:00", "10:31:00"]
    rows = [(i, 1, t, "23:00:00", 5, 6) for i, t in enumerate(times)] + [(99, None, "10:15:00", "23:00:00", 5, 6), (98, 2, "10:15:00", "23:00:00", 5, 6)]
    got = lambda trips: as_tuples(busy_pickup_spells(trips).select("vendor_id", "pu_location_id", _clock("spell_start"), _clock("spell_end"), "trips"))
    assert got(_trips(spark, rows)) == [(1, 5, "09:40:00", "10:10:00", 5)]
    joined = [*rows, (50, 1, "10:15:00", "23:00:00", 5, 6)]
    assert got(_trips(spark, joined)) == [(1, 5, "09:40:00", "10:31:00", 10)]


def test_merged_speed_summaries_keep_quantiles_close(spark):
    rng = random.Random(5)
    start = dt.datetime(2019, 11, 1, 8)
    rows = [(3, start + dt.timedelta(days=i % 5), 1 + i % 5 + rng.random() * 20) for i in range(20000)] + [(3, start, 0.0)]
    trips = spark.createDataFrame(rows, "pu_location_id int, pickup_ts timestamp_ntz, trip_distance double").withColumn(
        "dropoff_ts", F.expr("pickup_ts + interval 1 hour")
    )
    summaries = speed_summaries(trips)
    assert summaries.count() == 5
    (row,) = speed_profile(summaries).collect()
    speeds = sorted(miles for _, _, miles in rows if miles > 0)
    assert (row.pu_location_id, row.hour_of_day, row.trips) == (3, 8, 20000)
    for share, speed in ((0.1, row.slow_mph), (0.5, row.median_mph), (0.9, row.fast_mph)):
        assert abs((speeds.index(speed) + 1) / len(speeds) - share) <= 0.01
