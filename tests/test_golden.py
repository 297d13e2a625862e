"""Hand-written trip lines with known report output.

All trip lines here are made up for the tests. Line order is arrival order.
Each case runs twice: decoded from a table of lines, and file to file
through the batch job.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from farebox.functions import fields as fld
from farebox.operators import decode
from farebox.operators.decode import InvalidTripLineError
from farebox.plans import jobs, reports, trip_columns
from farebox.sources.report_csv import read_report_csv
from tests.support import as_tuples, csv_rows, lines_frame

CASE_AIRPORT_EDGES = """1,2019-06-01 00:05:00,2019-06-01 01:30:00,2,x,2
2,2019-06-01 00:10:00,2019-06-01 00:50:00,6,x,2,extra,fields
1,2019-06-01 00:20:00,2019-06-01 00:55:00,1,x,2
1,2019-06-01 00:30:00,2019-06-01 00:45:00,4,x,1
1,2019-06-01 00:59:59,2019-06-01 01:25:00,3,x,2
1,2019-06-01 01:00:00,2019-06-01 01:40:00,2,x,2"""

EXPECTED_AIRPORT_EDGES = """1,2019-06-01 00:05:00,2019-06-01 01:25:00,5
2,2019-06-01 00:10:00,2019-06-01 00:50:00,6
1,2019-06-01 01:00:00,2019-06-01 01:40:00,2"""

# Vendor 1 has exactly five qualifying trips in the window that runs from
# 23:00 to 02:00 New York time (20:00 counts; 19:59 and a negative duration
# do not); vendor 2 has four there and a fifth in the next window.
CASE_LONG_TRIP_EDGES = """1,2019-05-31 23:00:00,2019-05-31 23:20:00,1,x,1
2,2019-05-31 23:05:00,2019-05-31 23:45:00,1,x,1
1,2019-05-31 23:30:30,2019-05-31 23:50:29,1,x,1
1,2019-05-31 23:50:00,2019-06-01 03:00:00,1,x,1
2,2019-06-01 00:05:00,2019-06-01 00:45:00,1,x,1
1,2019-06-01 00:15:00,2019-06-01 00:50:00,1,x,1
2,2019-06-01 00:35:00,2019-06-01 01:15:00,1,x,1
1,2019-06-01 00:40:00,2019-06-01 00:10:00,1,x,1
1,2019-06-01 01:10:00,2019-06-01 01:45:00,1,x,1
2,2019-06-01 01:20:00,2019-06-01 02:00:00,1,x,1
1,2019-06-01 01:59:59,2019-06-01 02:30:00,1,x,1
2,2019-06-01 02:00:00,2019-06-01 02:40:00,1,x,1"""

EXPECTED_LONG_TRIP_EDGES = "1,2019-05-31,5,2019-05-31 23:00:00,2019-06-01 02:30:00"

# Arrival order decides first and last, not time order.
CASE_UNSORTED = """1,2019-06-01 00:40:00,2019-06-01 01:20:00,2,x,2
1,2019-06-01 00:10:00,2019-06-01 00:50:00,3,x,2
1,2019-06-01 00:25:00,2019-06-01 01:35:00,4,x,2
1,2019-06-01 00:30:00,2019-06-01 01:05:00,2,x,2"""

EXPECTED_UNSORTED = "1,2019-06-01 00:40:00,2019-06-01 01:05:00,11"

# Spring gap (02:30 does not exist) and autumn overlap (01:30 happens twice).
CASE_DST = """1,2019-03-10 01:55:00,2019-03-10 03:05:00,2,x,2
1,2019-03-10 02:30:00,2019-03-10 03:40:00,2,x,2
1,2019-03-10 03:10:00,2019-03-10 03:50:00,3,x,2
1,2019-11-03 01:30:00,2019-11-03 01:10:00,4,x,2"""

EXPECTED_DST = """1,2019-03-10 01:55:00,2019-03-10 03:05:00,2
1,2019-03-10 02:30:00,2019-03-10 03:50:00,5
1,2019-11-03 01:30:00,2019-11-03 01:10:00,4"""

ZONES = ["UTC", "America/New_York", "America/Los_Angeles", "Asia/Kolkata"]


def _airport_from_table(spark, text):
    trips = decode.decode_trips(lines_frame(spark, text))
    return as_tuples(reports.airport_report(trips))


def _long_from_table(spark, text):
    trips = decode.decode_trips(lines_frame(spark, text), used=fld.LONG_TRIP_FIELDS)
    return as_tuples(reports.long_trip_report(trips))


def _write_files(folder, files: dict[str, str]) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", newline="") as out:
            out.write(text)
    return folder


@pytest.mark.parametrize(
    "text, expected",
    [(CASE_AIRPORT_EDGES, EXPECTED_AIRPORT_EDGES), (CASE_UNSORTED, EXPECTED_UNSORTED), (CASE_DST, EXPECTED_DST)],
)
def test_airport_report_cases(spark, text, expected):
    assert _airport_from_table(spark, text) == csv_rows(expected)


def test_long_trip_report_case(spark):
    assert _long_from_table(spark, CASE_LONG_TRIP_EDGES) == csv_rows(EXPECTED_LONG_TRIP_EDGES)


@pytest.mark.parametrize("zone", ZONES)
def test_dst_case_in_any_session_zone(spark, session_zone, zone):
    session_zone(zone)
    assert _airport_from_table(spark, CASE_DST) == csv_rows(EXPECTED_DST)
    trips = decode.decode_trips(lines_frame(spark, CASE_DST))
    minutes = [r.trip_minutes for r in trip_columns.trip_minutes(trips).orderBy("seq").collect()]
    assert minutes == [70, 70, 40, -20]
    instants = trip_columns.assign_event_time(trips).orderBy("seq").select(F.unix_seconds("event_time").alias("t"))
    expected = ["2019-03-10 06:55", "2019-03-10 07:30", "2019-03-10 07:10", "2019-11-03 05:30"]
    assert [r.t for r in instants.collect()] == [
        int(datetime.strptime(t, "%Y-%m-%d %H:%M").replace(tzinfo=timezone.utc).timestamp()) for t in expected
    ]


def test_airport_job_file_to_file(spark, tmp_dir):
    # Two files: arrival order is file name order, then line order.
    folder = _write_files(
        os.path.join(tmp_dir, "in"),
        {"a.csv": CASE_UNSORTED + "\n", "b.csv": CASE_DST},
    )
    out = os.path.join(tmp_dir, "out")
    jobs.airport_report_job(spark, folder, out, on_error="drop")
    got = as_tuples(read_report_csv(spark, out, jobs.AIRPORT_REPORT_SCHEMA))
    assert got == csv_rows(EXPECTED_UNSORTED + "\n" + EXPECTED_DST)
    data_files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(data_files) == 1


def test_arrival_order_spans_files(spark, tmp_dir):
    # One window whose rows are split over two files; the file named first arrived first.
    folder = _write_files(
        os.path.join(tmp_dir, "in"),
        {
            "f2.csv": "1,2019-06-01 00:10:00,2019-06-01 00:50:00,3,x,2\n",
            "f1.csv": "1,2019-06-01 00:40:00,2019-06-01 01:20:00,2,x,2\r\n1,2019-06-01 00:20:00,2019-06-01 01:35:00,4,x,2\r\n",
        },
    )
    out = os.path.join(tmp_dir, "out")
    jobs.airport_report_job(spark, folder, out, on_error="drop")
    got = as_tuples(read_report_csv(spark, out, jobs.AIRPORT_REPORT_SCHEMA))
    assert got == [(1, "2019-06-01 00:40:00", "2019-06-01 00:50:00", 9)]


def test_long_trip_job_file_to_file(spark, tmp_dir):
    folder = _write_files(os.path.join(tmp_dir, "in"), {"trips.csv": CASE_LONG_TRIP_EDGES})
    out = os.path.join(tmp_dir, "out")
    jobs.long_trip_report_job(spark, folder, out, on_error="drop")
    got = as_tuples(read_report_csv(spark, out, jobs.LONG_TRIP_REPORT_SCHEMA))
    assert got == csv_rows(EXPECTED_LONG_TRIP_EDGES)


# Bad lines, made up for the tests: (line, usable by the airport report, usable by the long-trip report).
BAD_LINES = [
    ("vendor,pickup,dropoff,passengers,x,rate", False, False),
    ("", False, False),
    ("1,2019-06-01 00:00:00,2019-06-01 00:30:00", False, True),
    ("1,2019-06-01 00:00:00,2019-06-01 00:30:00,,x,2", False, True),
    ("1,2019-06-01 00:00:00,2019-06-01 00:30:00, 2,x,2", False, True),
    ("1,2019-06-01 00:00:00,2019-06-01 00:30:00,2.0,x,2", False, True),
    ("1,2019-06-01 00:00:00,2019-06-01 00:30:00,2,x,", False, True),
    ('1,"2019-06-01 00:00:00",2019-06-01 00:30:00,2,x,2', False, False),
    ("1,2019-06-01T00:00:00,2019-06-01 00:30:00,2,x,2", False, False),
    (",2019-06-01 00:00:00,2019-06-01 00:05:00,1,x,1", False, False),
    ("V2,2019-06-01 00:00:00,2019-06-01 00:05:00,1,x,1", False, False),
    ("1,2019-02-30 10:00:00,2019-02-30 10:30:00,2,x,2", False, False),
    ("1,2019-11-31 10:00:00,2019-12-01 10:30:00,2,x,2", False, False),
    ("1,2019-06-01 24:00:00,2019-06-02 00:30:00,2,x,2", False, False),
    ("99999999999,2019-06-01 00:00:00,2019-06-01 00:30:00,2,x,2", False, False),
    ("1,2019-06-01 00:00:00,2019-06-01 00:30:00,2,x,2\r", False, True),
    ("+1,2019-06-01 00:00:00,2019-06-01 00:30:00,+2,x,2,N\r", True, True),
    ("1,2019-06-01 00:00:00,2019-06-01 00:30:00,2,x,2,extra", True, True),
]


@pytest.mark.parametrize("line, airport_ok, long_ok", BAD_LINES)
def test_line_validity(spark, line, airport_ok, long_ok):
    lines = lines_frame(spark, line)
    assert decode.decode_trips(lines).count() == int(airport_ok)
    assert decode.decode_trips(lines, used=fld.LONG_TRIP_FIELDS).count() == int(long_ok)
    flagged = decode.invalid_lines(lines).collect()
    assert len(flagged) == int(not airport_ok)
    if flagged:
        assert flagged[0].bad_for_long_trip == (not long_ok)


def test_strict_mode_raises_and_writes_nothing(spark, tmp_dir):
    folder = _write_files(
        os.path.join(tmp_dir, "in"),
        {"trips.csv": "VendorID,pickup,dropoff,passengers,distance,rate\n" + CASE_UNSORTED},
    )
    out = os.path.join(tmp_dir, "out")
    with pytest.raises(InvalidTripLineError, match="trips.csv"):
        jobs.airport_report_job(spark, folder, out, on_error="raise")
    assert not os.path.exists(out)
    jobs.airport_report_job(spark, folder, out, on_error="drop")
    assert as_tuples(read_report_csv(spark, out, jobs.AIRPORT_REPORT_SCHEMA)) == csv_rows(EXPECTED_UNSORTED)


def test_strict_mode_accepts_clean_input(spark, tmp_dir):
    folder = _write_files(os.path.join(tmp_dir, "in"), {"trips.csv": CASE_LONG_TRIP_EDGES})
    out = os.path.join(tmp_dir, "out")
    jobs.long_trip_report_job(spark, folder, out, on_error="raise")
    assert as_tuples(read_report_csv(spark, out, jobs.LONG_TRIP_REPORT_SCHEMA)) == csv_rows(EXPECTED_LONG_TRIP_EDGES)


def test_command_line_runs_batch_job(spark, tmp_dir):
    from farebox.__main__ import main

    folder = _write_files(os.path.join(tmp_dir, "in"), {"trips.csv": CASE_AIRPORT_EDGES})
    out = os.path.join(tmp_dir, "out")
    main(["airport", "--input", folder, "--output", out, "--skip-bad-lines"])
    assert as_tuples(read_report_csv(spark, out, jobs.AIRPORT_REPORT_SCHEMA)) == csv_rows(EXPECTED_AIRPORT_EDGES)


def test_strict_decode_of_line_table_names_the_header(spark, sf0001):
    from farebox.plans import ingest

    with pytest.raises(InvalidTripLineError, match=r"field 0 \(vendor_id\) is malformed"):
        ingest.run_decode_trips(spark, sf0001, on_error="raise")


@pytest.mark.parametrize("job", [jobs.airport_report_job, jobs.long_trip_report_job])
@pytest.mark.parametrize(
    "text, fails",
    [("", False), ("VendorID,tpep_pickup_datetime\n", True), ("1,2019-06-01 00:05:00,2019-06-01 00:10:00,1,x,1\n", False)],
)
def test_strict_mode_without_qualifying_trips(spark, tmp_dir, job, text, fails):
    """An empty file and one short city trip give an empty report; a header alone is still an unusable line."""
    folder, out = os.path.join(tmp_dir, "in"), os.path.join(tmp_dir, "out")
    os.makedirs(folder)
    with open(os.path.join(folder, "trips.csv"), "w") as file:
        file.write(text)
    if fails:
        with pytest.raises(InvalidTripLineError, match="missing|malformed"):
            job(spark, folder, out)
        assert not os.path.exists(out)
    else:
        job(spark, folder, out)
        assert read_report_csv(spark, out, "vendor_id INT").count() == 0
