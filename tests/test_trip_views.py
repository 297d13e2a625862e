"""Per-trip windows, daily and hourly counts, drill-down and line checks on rows with results written out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from farebox.plans import ingest, progress, reports, trip_columns
from tests.support import as_tuples

# seq, vendor, pickup, drop-off, passengers; made up for the tests. On 2019-11-03 New York clocks went back at 02:00.
TRIPS = [
    (1, 1, "2019-11-02 22:59:59", "2019-11-02 23:19:59", 2),
    (2, 1, "2019-11-02 23:00:00", "2019-11-02 23:19:59", None),
    (3, 1, "2019-11-03 01:30:00", "2019-11-03 01:50:00", 1),
    (4, 1, "2019-11-03 00:10:00", "2019-11-03 00:40:00", 3),
    (5, 1, "2019-11-03 00:05:00", "2019-11-03 00:30:59", 1),
    (6, 1, "2019-11-03 00:05:00", "2019-11-03 00:30:59", 1),
    (7, 1, "2019-11-03 01:59:59", "2019-11-03 03:00:00", 1),
    (8, 2, "2019-11-03 02:00:00", "2019-11-03 02:30:00", 4),
    (9, None, "2019-11-03 00:00:00", "2019-11-03 01:00:00", None),
]


def _trips(spark):
    frame = spark.createDataFrame(TRIPS, "seq long, vendor_id int, pickup string, dropoff string, passenger_count int")
    return frame.select("seq", "vendor_id", "passenger_count", *[F.col(c).cast("timestamp_ntz").alias(f"{c}_ts") for c in ("pickup", "dropoff")])


def _utc(text: str) -> int:
    return int(dt.datetime.fromisoformat(f"2019-11-{text}:00+00:00").timestamp())


def _windows(spark, size):
    found = trip_columns.tumble(_trips(spark), size)
    return {r[0]: (r[1], r[2]) for r in found.select("seq", F.unix_seconds("window_start"), F.unix_seconds("window_end")).collect()}


def test_one_hour_windows_over_the_clock_change(spark):
    starts = {1: "03T02:00", 2: "03T03:00", 3: "03T05:00", 4: "03T04:00", 5: "03T04:00", 6: "03T04:00", 7: "03T05:00", 8: "03T07:00", 9: "03T04:00"}
    assert _windows(spark, "1 hour") == {seq: (_utc(s), _utc(s) + 3600) for seq, s in starts.items()}


def test_three_hour_windows_start_at_eleven_in_summer_and_at_one_in_winter(spark):
    starts = {1: "03T00:00", 8: "03T06:00"} | dict.fromkeys((2, 3, 4, 5, 6, 7, 9), "03T03:00")
    assert _windows(spark, "3 hours") == {seq: (_utc(s), _utc(s) + 3 * 3600) for seq, s in starts.items()}


def test_daily_trips_follow_the_wall_clock(spark):
    second, third = dt.date(2019, 11, 2), dt.date(2019, 11, 3)
    assert as_tuples(reports.vendor_daily_trips(_trips(spark))) == [(1, second, 2, 1), (1, third, 5, 5), (2, third, 1, 1)]


def test_hourly_summary_takes_first_and_last_by_arrival(spark):
    got = reports.vendor_window_summary(_trips(spark)).select(
        "vendor_id", F.unix_seconds("window_start"), "trips", "passengers", *[F.date_format(c, "d HH:mm:ss") for c in ("first_pickup", "last_dropoff")]
    )
    assert as_tuples(got) == [
        (1, _utc("03T02:00"), 1, 2, "2 22:59:59", "2 23:19:59"),
        (1, _utc("03T03:00"), 1, 0, "2 23:00:00", "2 23:19:59"),
        (1, _utc("03T04:00"), 3, 5, "3 00:10:00", "3 00:30:59"),
        (1, _utc("03T05:00"), 2, 2, "3 01:30:00", "3 03:00:00"),
        (2, _utc("03T07:00"), 1, 4, "3 02:00:00", "3 02:30:00"),
    ]


def test_drill_down_lists_the_long_trips_of_busy_windows(spark):
    got = reports.long_trips_in_busy_windows(_trips(spark)).select("seq", "vendor_id", "trip_minutes", F.unix_seconds("window_start"))
    start = _utc("03T03:00")
    assert as_tuples(got) == [(3, 1, 20, start), (4, 1, 30, start), (5, 1, 25, start), (6, 1, 25, start), (7, 1, 60, start)]
    assert reports.long_trips_in_busy_windows(_trips(spark).where("seq <> 7")).count() == 0


def test_unusable_lines_per_file(spark):
    good = "1,2019-11-05 10:00:00,2019-11-05 10:05:00,1,0.5,1"
    lines = {
        "a.csv": ["vendor,pickup,dropoff,passengers,distance,rate", good, good.replace(",1,0.5", ",1.0,0.5"), good.rsplit(",", 1)[0], good + ",x"],
        "b.csv": ["", good.replace("11-05 10:05", "11-31 10:05"), "+" + good, good.replace(" 10:00", "T10:00")],
        "c.csv": [good],
    }
    rows = [(i, name, line) for name, texts in lines.items() for i, line in enumerate(texts)]
    frame = spark.createDataFrame(rows, "seq long, source_file string, line string")
    assert as_tuples(ingest.invalid_lines_by_file(frame)) == [("a.csv", 5, 3, 1), ("b.csv", 4, 3, 3), ("c.csv", 1, 0, 0)]


def test_long_trip_progress_per_file(spark):
    trip = lambda begin, end: f"1,2019-11-05 {begin}:00,2019-11-05 {end}:00,1,0.5,1"
    # The second file's first trip belongs to a window that the first file closed.
    files = {"a.csv": [trip("10:30", "11:00"), trip("13:30", "14:00"), trip("15:00", "15:10")], "b.csv": [trip("09:00", "09:30"), trip("14:00", "14:20"), ""]}
    lines = spark.createDataFrame([(i, name, line) for name, texts in files.items() for i, line in enumerate(texts)], "seq long, source_file string, line string")
    landed = spark.createDataFrame([("b.csv", dt.datetime(2019, 11, 6)), ("a.csv", dt.datetime(2019, 11, 5))], "file_name string, arrived_at timestamp")
    got = progress.stream_file_progress(lines, landed, "long_trip").withColumn("watermark_after", F.unix_seconds("watermark_after"))
    assert as_tuples(got) == [("a.csv", 1, 3, 3, 2, 0, _utc("05T18:30")), ("b.csv", 2, 3, 2, 2, 1, _utc("05T19:00"))]
