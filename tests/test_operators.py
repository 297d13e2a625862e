"""Operators checked against brute-force Python on small inputs built here."""

from __future__ import annotations

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farebox.operators.prefix import running_max
from farebox.operators.prefix import row_number, running_aggregate
from farebox.operators.windows import window_summary
from farebox.plans.reports import vendor_airport_share
from farebox.sources.report_csv import read_report_csv, write_report_csv
from farebox.sources.text_files import scan_line_splits, scan_lines


def _fold(rows, kind, inclusive):
    out, acc = {}, None
    for key, value in sorted(rows):
        before = acc
        if value is not None:
            acc = value if acc is None else (max(acc, value) if kind == "max" else acc + value)
        out[key] = acc if inclusive else before
    if kind == "sum":
        out = {k: (v or 0) for k, v in out.items()}
    return out


@settings(max_examples=8, deadline=None)
@given(
    values=st.lists(st.one_of(st.none(), st.integers(-10**12, 10**12)), min_size=0, max_size=60),
    slices=st.integers(1, 7),
    kind=st.sampled_from(["max", "sum"]),
    inclusive=st.booleans(),
)
def test_running_aggregate_matches_fold(spark, values, slices, kind, inclusive):
    keys = random.Random(len(values)).sample(range(10**6), len(values))
    rows = list(zip(keys, values))
    df = spark.createDataFrame(rows, "k bigint, v bigint").repartition(3)
    got = {r.k: r.out for r in running_aggregate(df, ["k"], "v", "out", kind, inclusive, slices).collect()}
    assert got == _fold(rows, kind, inclusive)


def test_row_number_over_composite_key(spark):
    rows = [(t, name) for t in (5, 1, 3) for name in ("b", "a")]
    df = spark.createDataFrame(rows, "t int, name string")
    got = sorted((r.t, r.name, r.n) for r in row_number(df, ["t", "name"], "n").collect())
    assert [n for *_, n in got] == [1, 2, 3, 4, 5, 6]


def test_window_summary_two_levels_equals_one(spark):
    # Trips made up for the test: three files, two vendors, rows in arrival order.
    rng = random.Random(7)
    rows = []
    for file_no in range(3):
        for row in range(40):
            minute = rng.randrange(0, 240)
            rows.append(
                (f"f{file_no}", file_no * 100 + row, rng.choice([1, 2]), f"2019-06-01 {minute // 60:02d}:{minute % 60:02d}:00", rng.randrange(0, 5))
            )
    df = spark.createDataFrame(rows, "source_file string, pos bigint, vendor_id int, t string, passenger_count int")
    df = df.selectExpr("*", "cast(t as timestamp_ntz) as pickup_ts", "cast(t as timestamp_ntz) + interval 30 minutes as dropoff_ts")
    one = window_summary(df, "1 hour", order_by="pos").collect()
    two = window_summary(df, "1 hour", order_by=["source_file", "pos"]).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, two))


def _write(folder, name, data: bytes):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as out:
        out.write(data)


def test_scan_lines_numbers_lines_across_splits(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "in")
    lines = [f"{i},{'y' * (i % 50)}" for i in range(3000)]
    lines[10] = "x" * 20000
    lines[11] = ""
    _write(folder, "big.csv", ("\r\n".join(lines) + "\r\n").encode())
    _write(folder, "small.csv", b"a\nb\rc\n\nlast")
    _write(folder, "empty.csv", b"")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert scan_line_splits(spark, folder).select("_path", "_split").distinct().count() > 10
        got = {(r.source_file, r.line_no): r.line for r in scan_lines(spark, folder).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = {("big.csv", i + 1): line for i, line in enumerate(lines)}
    expected.update({("small.csv", i + 1): v for i, v in enumerate(["a", "b\rc", "", "last"])})
    assert got == expected


def test_report_csv_single_file_replaced(spark, tmp_dir):
    path = os.path.join(tmp_dir, "report")
    schema = "vendor_id INT, first_pickup STRING, last_dropoff STRING, passengers BIGINT"
    first = spark.createDataFrame([(1, "2019-06-01 00:00:00", "2019-06-01 00:30:00", 3)], schema)
    second = spark.createDataFrame(
        [(2, "2019-06-01 01:00:00", "2019-06-01 01:30:00", 4), (4, "2019-06-01 02:00:00", "2019-06-01 02:30:00", 9)],
        schema,
    ).repartition(4)
    write_report_csv(first, path)
    write_report_csv(second, path)
    data = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(data) == 1
    with open(os.path.join(path, data[0])) as text:
        assert text.read().splitlines() == [
            "2,2019-06-01 01:00:00,2019-06-01 01:30:00,4",
            "4,2019-06-01 02:00:00,2019-06-01 02:30:00,9",
        ]
    assert sorted(tuple(r) for r in read_report_csv(spark, path, schema).collect()) == sorted(
        tuple(r) for r in second.collect()
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_report_is_independent_of_partitioning(spark, sf0001, partitions):
    from farebox.plans import reports
    from farebox.sources.tables import read_trip_records

    trips = read_trip_records(spark, sf0001)
    base = sorted(map(tuple, reports.airport_report(trips).collect()))
    shuffled = trips.repartition(partitions).sortWithinPartitions("pickup_ts")
    assert sorted(map(tuple, reports.airport_report(shuffled).collect())) == base


@settings(max_examples=6, deadline=None)
@given(
    minutes=st.lists(st.integers(0, 24 * 60), min_size=1, max_size=80),
    report=st.sampled_from(["airport", "long_trip"]),
)
def test_late_flag_agrees_with_watermark(spark, minutes, report):
    from farebox.plans.event_time import with_late_flag, with_lateness

    # Trips made up for the test: arrival order is list order, pickups jump around one day.
    rng = random.Random(sum(minutes))
    rows = [
        (
            i * 7,
            rng.choice([1, 2]),
            f"2019-11-03 {m // 60 % 24:02d}:{m % 60:02d}:00",
            rng.choice([10, 25, 40]),
            rng.choice([1, 2, 3]),
            rng.choice([1, 2]),
        )
        for i, m in enumerate(minutes)
    ]
    df = spark.createDataFrame(rows, "seq bigint, vendor_id int, t string, minutes int, passenger_count int, rate_code int")
    trips = df.selectExpr(
        "seq", "vendor_id", "cast(t as timestamp_ntz) as pickup_ts",
        "cast(t as timestamp_ntz) + make_dt_interval(0, 0, minutes, 0) as dropoff_ts", "passenger_count", "rate_code",
    )
    by_window = {r.seq: r.late for r in with_late_flag(trips, report).collect()}
    by_watermark = {r.seq: r.late for r in with_lateness(trips, report).collect()}
    assert by_window == by_watermark


def _reader_lines(data: str) -> list[str]:
    # Only "\n" and "\r\n" end a line; a break at the very end does not start another line.
    lines = data.split("\n")
    return [line.removesuffix("\r") for line in (lines if lines[-1] else lines[:-1])]


@settings(max_examples=5, deadline=None)
@given(
    files=st.lists(
        st.lists(st.tuples(st.integers(0, 300), st.sampled_from(["\n", "\r\n", "\r"])), min_size=0, max_size=60),
        min_size=1,
        max_size=3,
    ),
    split_bytes=st.sampled_from([512, 1024, 4096]),
)
def test_scan_lines_matches_reader_rules(spark, files, split_bytes):
    import tempfile

    folder = tempfile.mkdtemp(prefix="farebox-lines-")
    expected = {}
    for n, spec in enumerate(files):
        # Made-up file contents: numbered lines of varying length and line breaks.
        data = "".join(f"{n}:{i}:{'z' * length}{brk}" for i, (length, brk) in enumerate(spec))
        _write(folder, f"file{n}.txt", data.encode())
        for i, line in enumerate(_reader_lines(data)):
            expected[(f"file{n}.txt", i + 1)] = line
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        got = {(r.source_file, r.line_no): r.line for r in scan_lines(spark, folder).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == expected


def test_running_maximum_keeps_large_integers(spark):
    rows = spark.createDataFrame([(1, 2**53 + 1), (2, None), (3, 5)], "seq long, v long")
    got = {r.seq: r.m for r in running_max(rows, ["seq"], "v", "m").collect()}
    assert got == {1: None, 2: 2**53 + 1, 3: 2**53 + 1}


def test_scan_lines_survives_a_change_of_parallelism(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "in")
    _write(folder, "one.csv", b"".join(b"%d\n" % i for i in range(50_000)))
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", "4")
        lines = scan_lines(spark, folder)
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", "16")
        assert lines.where(F.col("line").cast("long") + 1 == F.col("line_no")).count() == 50_000
        assert "Exchange hashpartitioning" not in lines._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_airport_share_counts_every_trip_of_the_hour(spark):
    trips = spark.createDataFrame(
        [(1, "2019-06-01 10:05:00", 2), (1, "2019-06-01 10:59:59", None), (1, "2019-06-01 11:00:00", 1), (None, "2019-06-01 10:00:00", 2)],
        "vendor_id int, t string, rate_code int",
    ).selectExpr("vendor_id", "cast(t as timestamp_ntz) as pickup_ts", "rate_code")
    got = vendor_airport_share(trips).selectExpr("vendor_id", "unix_seconds(window_start)", "trips", "airport_trips", "airport_share")
    assert sorted(map(tuple, got.collect())) == [(1, 1559397600, 2, 1, 0.5), (1, 1559401200, 1, 0, 0.0)]
