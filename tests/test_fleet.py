"""Fleet figures and the trip archive on small rows with results written out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from farebox.plans.archive import archive_trips
from farebox.plans.fleet import route_trip_times, vendor_daily_revenue, vendor_peak_load
from tests.support import as_tuples, lines_frame


def _trips(spark, rows):
    frame = spark.createDataFrame(rows, "seq long, vendor_id int, pickup string, dropoff string, fare double")
    money = [F.col("fare").alias(c) for c in ("fare_amount", "tip_amount", "tolls_amount", "total_amount")]
    stamps = [F.col(c).cast("timestamp_ntz").alias(f"{c}_ts") for c in ("pickup", "dropoff")]
    zones = [F.lit(1).alias("pu_location_id"), F.lit(2).alias("do_location_id")]
    return frame.select("seq", "vendor_id", *stamps, *zones, *money)


def test_resent_trips_are_billed_once(spark):
    day = "2019-11-02 10:00:00", "2019-11-02 10:30:00"
    rows = [(1, 1, *day, 10.1), (2, 1, *day, 10.1), (3, 1, *day, -0.2), (4, None, *day, 5.0), (5, None, *day, 5.0)]
    got = {r.vendor_id: (r.trips, r.fares, r.total) for r in vendor_daily_revenue(_trips(spark, rows)).collect()}
    assert got == {1: (2, 9.9, 9.9), None: (1, 5.0, 5.0)}


def test_peak_load_over_quiet_hours_and_touching_trips(spark):
    rows = [
        (1, 1, "2019-11-05 10:10:00", "2019-11-05 13:00:00", 1.0),
        (2, 1, "2019-11-05 10:20:00", "2019-11-05 10:30:00", 1.0),
        (3, 1, "2019-11-05 10:30:00", "2019-11-05 10:40:00", 1.0),
        (4, 1, "2019-11-05 15:00:00", "2019-11-05 15:00:00", 1.0),
        (5, None, "2019-11-05 10:00:00", "2019-11-05 11:00:00", 1.0),
    ]
    at = lambda text: int(dt.datetime.fromisoformat(f"{text}-05:00").timestamp())
    got = vendor_peak_load(_trips(spark, rows)).select(
        "vendor_id", F.unix_seconds("window_start"), "peak_trips", F.unix_seconds("peak_at")
    )
    assert as_tuples(got) == [
        (1, at("2019-11-05T10:00:00"), 2, at("2019-11-05T10:20:00")),
        (1, at("2019-11-05T11:00:00"), 1, at("2019-11-05T11:00:00")),
        (1, at("2019-11-05T12:00:00"), 1, at("2019-11-05T12:00:00")),
    ]


def test_route_times_are_exact(spark):
    rows = [(m, None, "2019-11-05 10:00:00", f"2019-11-05 10:{m:02d}:59", 1.0) for m in range(1, 11)]
    rows += [(90, 1, "2019-11-05 10:00:00", "2019-11-05 09:00:00", 1.0), (91, 1, "2019-11-05 10:00:00", "2019-11-05 10:00:00", 1.0)]
    assert as_tuples(route_trip_times(_trips(spark, rows))) == [(1, 2, 10, 5.5, 9, 0)]


def test_archive_keeps_each_trip_once_and_sets_the_rest_aside(spark, tmp_dir):
    money = "10.50,0,0.5,+1,0,0.3,12.30"
    good = f"1,2019-11-05 10:00:00,2019-11-05 10:05:00,1,0.5,1,N,4,5,1,{money},2.5"
    bare = f",2019-11-05 10:00:00,2019-11-05 10:05:00,,0.5,,,4,5,,{money},"
    # Lines made up for the test, each with one fault.
    bad = [good.replace("0.5,1,N", ".5,1,N"), good.rsplit(",", 1)[0], good.replace(",4,5,", ",,5,"), "", "vendor,pickup", good.replace("10.50", "5.")]
    lines = lines_frame(spark, "\n".join([good, *bad, f"{good}\r", bare, f"{good},junk"]))
    kept = archive_trips(lines, f"{tmp_dir}/archive", f"{tmp_dir}/quarantine").orderBy("seq").collect()
    assert [(r.seq, r.vendor_id, r.tip_amount, r.congestion_surcharge) for r in kept] == [(0, 1, 1.0, 2.5), (80, None, 1.0, None)]
    aside = spark.read.parquet(f"{tmp_dir}/quarantine").orderBy("seq").collect()
    assert [(r.seq, r.source_file, r.line) for r in aside] == [((i + 1) * 10, "trips.csv", line) for i, line in enumerate(bad)]
