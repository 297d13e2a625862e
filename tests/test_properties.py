"""Reports equal a plain-Python fold over the same trips, whatever the
partitioning or session time zone.

Trips are generated here (made up for the tests) around both 2019
daylight-saving changes, so pickups fall in the spring gap and the autumn
overlap.
"""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from hypothesis import given, settings
from hypothesis import strategies as st

from farebox.plans import reports

NEW_YORK = ZoneInfo("America/New_York")
BASES = [datetime(2019, 3, 10, 0, 0), datetime(2019, 11, 2, 22, 0), datetime(2019, 6, 1, 0, 0)]


def _event_seconds(wall: datetime) -> int:
    # fold=0: a gap time takes the offset before the change (moves forward), an
    # overlap time its first (daylight) occurrence.
    return int(wall.replace(tzinfo=NEW_YORK, fold=0).timestamp())


def _fold(trips, size, keep, min_trips=None):
    groups = defaultdict(list)
    for t in trips:
        if keep(t):
            groups[(t["vendor_id"], _event_seconds(t["pickup"]) // size)].append(t)
    out = {}
    for key, rows in groups.items():
        rows.sort(key=lambda r: r["seq"])
        if min_trips and len(rows) < min_trips:
            continue
        out[key] = (rows[0]["pickup"], rows[-1]["dropoff"], len(rows), sum(r["passengers"] for r in rows))
    return out


def _text(ts: datetime) -> str:
    return ts.strftime("%Y-%m-%d %H:%M:%S")


@settings(max_examples=5, deadline=None)
@given(
    seed=st.integers(0, 10**6),
    n=st.integers(1, 150),
    partitions=st.integers(1, 6),
    zone=st.sampled_from(["UTC", "America/New_York", "America/Los_Angeles", "Australia/Lord_Howe"]),
)
def test_reports_equal_python_fold(spark, seed, n, partitions, zone):
    rng = random.Random(seed)
    base = rng.choice(BASES)
    seqs = rng.sample(range(10**6), n)
    trips = []
    for seq in seqs:
        pickup = base + timedelta(seconds=rng.randrange(0, 8 * 3600))
        trips.append(
            {
                "seq": seq,
                "vendor_id": rng.choice([1, 2, 4, None]),
                "pickup": pickup,
                "dropoff": pickup + timedelta(seconds=rng.choice([-300, 0, 1199, 1200, 1201, 3000])),
                "passengers": rng.randrange(0, 5),
                "rate_code": rng.choice([1, 2, 2, 5]),
            }
        )
    rows = [
        (t["seq"], t["vendor_id"], _text(t["pickup"]), _text(t["dropoff"]), t["passengers"], t["rate_code"]) for t in trips
    ]
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(
            rows, "seq bigint, vendor_id int, p string, d string, passenger_count int, rate_code int"
        ).selectExpr(
            "seq", "vendor_id", "cast(p as timestamp_ntz) as pickup_ts", "cast(d as timestamp_ntz) as dropoff_ts",
            "passenger_count", "rate_code",
        ).repartition(partitions)
        airport = sorted(tuple(r) for r in reports.airport_report(df).collect())
        long_trips = sorted(tuple(r) for r in reports.long_trip_report(df).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")

    expected_airport = _fold(
        trips, 3600, lambda t: t["vendor_id"] is not None and t["passengers"] >= 2 and t["rate_code"] == 2
    )
    assert airport == sorted(
        (v, _text(first), _text(last), passengers) for (v, _), (first, last, _, passengers) in expected_airport.items()
    )
    expected_long = _fold(
        trips,
        3 * 3600,
        lambda t: t["vendor_id"] is not None and (t["dropoff"] - t["pickup"]).total_seconds() >= 1200,
        min_trips=5,
    )
    assert long_trips == sorted(
        (v, first.strftime("%Y-%m-%d"), count, _text(first), _text(last))
        for (v, _), (first, last, count, _) in expected_long.items()
    )


def test_event_seconds_rule():
    assert datetime.fromtimestamp(_event_seconds(datetime(2019, 3, 10, 2, 30)), timezone.utc).hour == 7
    assert datetime.fromtimestamp(_event_seconds(datetime(2019, 11, 3, 1, 30)), timezone.utc).hour == 5


def _random_line(rng: random.Random) -> str:
    # Made-up trip lines, some deliberately broken.
    pickup = datetime(2019, 11, 3, 0, 0) + timedelta(seconds=rng.randrange(0, 6 * 3600))
    dropoff = pickup + timedelta(seconds=rng.choice([-60, 600, 1199, 1200, 2400]))
    fields = [
        rng.choice(["1", "2", "4", "", "V2", "+2"]),
        _text(pickup) if rng.random() > 0.05 else _text(pickup).replace(" ", "T"),
        _text(dropoff),
        rng.choice(["1", "2", "3", " 2", "2.0", ""]),
        "1.5",
        rng.choice(["1", "2", "2", "5", ""]),
        "N",
    ]
    if rng.random() < 0.05:
        fields = fields[:3]
    return ",".join(fields)


@settings(max_examples=4, deadline=None)
@given(seed=st.integers(0, 10**6), files=st.integers(1, 4))
def test_file_jobs_equal_the_table_path(spark, seed, files):
    import os
    import tempfile

    from farebox.functions import fields as fld
    from farebox.operators import decode
    from farebox.plans import jobs
    from farebox.sources.report_csv import read_report_csv

    rng = random.Random(seed)
    folder = tempfile.mkdtemp(prefix="farebox-prop-")
    inbox = os.path.join(folder, "in")
    os.makedirs(inbox)
    rows, seq = [], 0
    for n in range(files):
        lines = [_random_line(rng) for _ in range(rng.randrange(1, 120))]
        with open(os.path.join(inbox, f"f{n}.csv"), "w") as out:
            out.write("\n".join(lines) + "\n")
        for line in lines:
            rows.append((seq, f"f{n}.csv", line))
            seq += 1
    table = spark.createDataFrame(rows, "seq bigint, source_file string, line string")
    for job, used, report, schema in (
        (jobs.airport_report_job, fld.AIRPORT_FIELDS, reports.airport_report, jobs.AIRPORT_REPORT_SCHEMA),
        (jobs.long_trip_report_job, fld.LONG_TRIP_FIELDS, reports.long_trip_report, jobs.LONG_TRIP_REPORT_SCHEMA),
    ):
        out = os.path.join(folder, job.__name__)
        job(spark, inbox, out, on_error="drop")
        from_files = sorted(tuple(r) for r in read_report_csv(spark, out, schema).collect())
        from_table = sorted(tuple(r) for r in report(decode.decode_trips(table, used=used)).collect())
        assert from_files == from_table
