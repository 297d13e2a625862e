"""Field decoders on edge values, including under other session time zones."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from farebox.functions import fields as fld
from farebox.functions import times

INTS = [
    ("2147483647", 2147483647),
    ("-2147483648", -2147483648),
    ("2147483648", None),
    ("-2147483649", None),
    ("+0", 0),
    ("-0", 0),
    ("0007", 7),
    ("", None),
    (" 2", None),
    ("2 ", None),
    ("2\r", None),
    ("2.0", None),
    ("1e3", None),
    ("V2", None),
    ("+", None),
    ("٢", None),  # an Arabic-Indic digit: not ASCII, so rejected
]

TIMES = [
    ("2019-11-01 00:00:00", "2019-11-01 00:00:00"),
    ("2019-03-10 02:30:00", "2019-03-10 02:30:00"),
    ("2020-02-29 23:59:59", "2020-02-29 23:59:59"),
    ("2019-02-29 12:00:00", None),
    ("2019-11-31 12:00:00", None),
    ("2019-11-01 24:00:00", None),
    ("2019-11-01 23:60:00", None),
    ("2019-11-01T00:00:00", None),
    ("2019-11-01 00:00:00.5", None),
    ("2019-11-01 00:00", None),
    ("2019-1-01 00:00:00", None),
    ('"2019-11-01 00:00:00"', None),
    ("2019-11-01 00:00:00Z", None),
    ("2019-11-01 00:00:00\r", None),
]


@pytest.mark.parametrize("text, value", INTS)
def test_decode_int(spark, text, value):
    got = spark.createDataFrame([(text,)], "t string").select(fld.decode_int(F.col("t")).alias("v")).first().v
    assert got == value


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Apia"])
def test_decode_time_in_any_zone(spark, session_zone, zone):
    session_zone(zone)
    df = spark.createDataFrame(TIMES, "t string, want string")
    got = df.select("want", times.wall_text(fld.decode_time(F.col("t"))).alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_split_keeps_empty_and_trailing_pieces(spark):
    df = spark.createDataFrame([("a,,b,",), ("",), (",",)], "line string")
    got = [r.p for r in df.select(fld.split_fields(F.col("line")).alias("p")).collect()]
    assert got == [["a", "", "b", ""], [""], ["", ""]]


def test_first_problem_names_the_field(spark):
    df = spark.createDataFrame([("1,2019-11-01 00:00:00,2019-11-01 00:30:00,x,,2",), ("1,2019-11-01",)], "line string")
    parts = fld.split_fields(F.col("line"))
    got = [r.p for r in df.select(fld.first_problem(parts, fld.AIRPORT_FIELDS).alias("p")).collect()]
    assert got == ["field 3 (passenger_count) is malformed", "field 1 (pickup_ts) is malformed"]


def test_trip_minutes_truncate_toward_zero(spark):
    rows = [("2019-11-01 00:00:00", "2019-11-01 00:00:59"), ("2019-11-01 00:01:01", "2019-11-01 00:00:00"),
            ("2019-11-01 00:00:59", "2019-11-01 00:00:00"), ("2019-11-01 00:00:00", "2019-11-03 00:00:00")]
    df = spark.createDataFrame(rows, "p string, d string").select(
        F.col("p").cast("timestamp_ntz").alias("p"), F.col("d").cast("timestamp_ntz").alias("d")
    )
    got = [r.m for r in df.select(times.trip_minutes(F.col("p"), F.col("d")).alias("m")).collect()]
    assert got == [0, -1, 0, 2880]


def test_data_root_is_given():
    assert os.environ["TEST_DATA_DIR"]
