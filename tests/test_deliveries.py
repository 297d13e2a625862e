"""Late, repeated and reordered deliveries: corrections, stored report, takings, layouts and allowances.

All trip lines here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from farebox.operators.decode import decode_trips
from farebox.plans import corrections, layouts, reports, upkeep
from farebox.plans.allowances import lateness_allowance_plan
from farebox.sources import published
from farebox.streaming import file_jobs, takings
from tests.support import as_tuples, lines_frame

REPORT = ["vendor_id", "first_pickup", "last_dropoff", "passengers"]


def _line(pickup: str, passengers: int = 2, vendor: int = 1, total: str = "10.00") -> str:
    """An airport trip of half an hour on one morning."""
    hour, minute = int(pickup[:2]), int(pickup[3:])
    end = f"{hour + (minute + 30) // 60:02d}:{(minute + 30) % 60:02d}"
    return f"{vendor},2019-11-05 {pickup}:00,2019-11-05 {end}:00,{passengers},3.5,2,N,4,5,1,9,0,0,1,0,0,{total},"


def _deliver(folder: str, number: int, *lines: str) -> None:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"trips_{number}.csv")
    with open(path, "w") as file:
        file.writelines(f"{line}\n" for line in lines)
    os.utime(path, (1_700_000_000 + number, 1_700_000_000 + number))


# 08:00 is published whole; 09:00 is cut short by the late file 4; vendor 2's
# 08:00 comes late altogether; 11:00 is still open at the end.
DELIVERIES = [[_line("08:10")], [_line("09:10")], [_line("11:00")], [_line("09:20", 5), _line("08:30", 3, vendor=2)]]


def test_corrections_complete_the_published_report(spark, tmp_dir, monkeypatch):
    inbox, root = f"{tmp_dir}/inbox", f"{tmp_dir}/report"
    for number, lines in enumerate(DELIVERIES):
        _deliver(inbox, number, *lines)
    file_jobs.run_report_job(spark, inbox, published.version_path(root, 0), f"{tmp_dir}/checkpoint", "airport")
    read = lambda: as_tuples(file_jobs.read_job_output(spark, published.current_path(spark, root), "airport"))
    before = read()
    assert [row[3] for row in before] == [2, 2]

    def broken(report, path):
        report.write.option("header", "false").csv(f"{path}/_temporary/0")
        raise OSError("the disk is full")

    with monkeypatch.context() as patched:
        patched.setattr(published, "write_report_csv", broken)
        with pytest.raises(OSError, match="disk"):
            corrections.correct_published_report(spark, inbox, root)
    assert read() == before

    fixes = corrections.correct_published_report(spark, inbox, root)
    assert sorted((r.vendor_id, r.action, r.first_pickup[11:16], r.last_dropoff[11:16], r.passengers) for r in fixes.collect()) == [
        (1, "add", "11:00", "11:30", 2), (1, "replace", "09:10", "09:50", 7), (2, "add", "08:30", "09:00", 3),
    ]
    lines = lines_frame(spark, "\n".join(line for lines in DELIVERIES for line in lines))
    assert read() == as_tuples(reports.airport_report(decode_trips(lines)))
    assert corrections.correct_published_report(spark, inbox, root).count() == 0


def _files(folder: str) -> dict[str, float]:
    return {os.path.join(d, n): os.stat(os.path.join(d, n)).st_mtime_ns for d, _, names in os.walk(folder) for n in names if "part-" in n}


def test_loads_fold_into_the_stored_report(spark, tmp_dir):
    days = ["2019-11-05", "2019-11-06"]
    text = "\n".join([_line("08:10"), _line("08:20", 3).replace(days[0], days[1]), _line("08:05", 4)])
    trips = decode_trips(lines_frame(spark, text))
    first, second, late = (trips.where(F.col("seq") == seq) for seq in (0, 10, 20))
    store = f"{tmp_dir}/store"
    upkeep.fold_in_load(second, dt.date(2019, 11, 6), store)
    upkeep.fold_in_load(first.unionByName(late), dt.date(2019, 11, 7), store)
    untouched = _files(f"{store}/report/pickup_day={days[1]}")
    upkeep.fold_in_load(trips.where("seq < 0"), dt.date(2019, 11, 8), store)
    for _ in range(2):
        upkeep.fold_in_load(late.withColumn("seq", F.lit(-5).cast("long")), dt.date(2019, 11, 9), store)
    assert _files(f"{store}/report/pickup_day={days[1]}") == untouched
    got = sorted((r.first_pickup, r.last_dropoff[11:16], r.passengers, r.loads, str(r.last_load)) for r in upkeep.stored_report(spark, store).collect())
    assert got == [("2019-11-05 08:05:00", "08:35", 10, 2, "2019-11-09"), ("2019-11-06 08:20:00", "08:50", 3, 1, "2019-11-06")]


def test_empty_store_has_an_empty_report(spark, tmp_dir):
    upkeep.fold_in_load(decode_trips(lines_frame(spark, "header")), dt.date(2019, 11, 5), f"{tmp_dir}/store")
    assert upkeep.stored_report(spark, f"{tmp_dir}/store").count() == 0


def test_resent_trips_count_once_and_late_ones_are_set_aside(spark, tmp_dir):
    inbox = f"{tmp_dir}/inbox"
    run = lambda: takings.run_takings_job(spark, inbox, f"{tmp_dir}/out", f"{tmp_dir}/checkpoint")
    _deliver(inbox, 0, _line("08:10"), _line("08:10"), _line("08:20", total="5.55"), "header")
    _deliver(inbox, 1, _line("08:10"), _line("08:30", total="-1.05"), _line("08:40").replace("1,", ",", 1))
    run()
    assert takings.read_takings(spark, f"{tmp_dir}/out").count() == 0
    _deliver(inbox, 2, _line("08:20", total="5.55"), _line("09:30"))
    # Both come after 08:00 has closed: one is new, the other was counted before.
    _deliver(inbox, 3, _line("08:50", total="7.00"), _line("08:10"), _line("08:50", total="7.00"))
    _deliver(inbox, 4, _line("10:00"))
    run()
    run()
    got = takings.read_takings(spark, f"{tmp_dir}/out").select("vendor_id", F.minute("window_start"), "trips", "total")
    assert as_tuples(got) == [(1, 0, 1, 10.0), (1, 0, 3, 14.5)]
    assert spark.read.parquet(f"{tmp_dir}/out/trips/late").count() == 3
    assert [r.total_amount for r in takings.unbilled_trips(spark, f"{tmp_dir}/out").collect()] == [7.0]


def test_each_file_is_read_by_its_own_header(spark, tmp_dir):
    inbox = f"{tmp_dir}/inbox"
    _deliver(inbox, 0, "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,RatecodeID", "1,2019-11-05 08:00:00,2019-11-05 08:30:00,2,5", "2,,,1,1")
    _deliver(inbox, 1, "ratecodeid,x,PASSENGER_COUNT,tpep_dropoff_datetime,vendorid,tpep_pickup_datetime", "", "5,?,2,2019-11-05 08:30:00,1,2019-11-05 08:00:00,more\r")
    _deliver(inbox, 2, "VendorID,VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,RatecodeID", "1,1,2019-11-05 08:00:00,2019-11-05 08:30:00,2,5")
    _deliver(inbox, 3, "1,2019-11-05 08:00:00,2019-11-05 08:30:00,2,5")
    table = layouts.load_mixed_layouts(spark, inbox, f"{tmp_dir}/trips", f"{tmp_dir}/unreadable")
    rows = sorted((r.source_file, r.line_no, r.vendor_id, str(r.pickup_ts)[11:], str(r.dropoff_ts)[11:], r.passenger_count, r.rate_code) for r in table.collect())
    assert rows == [(name, line, 1, "08:00:00", "08:30:00", 2, 5) for name, line in (("trips_0.csv", 2), ("trips_1.csv", 3))]
    assert sorted(r.source_file for r in spark.read.parquet(f"{tmp_dir}/unreadable").collect()) == ["trips_2.csv", "trips_3.csv"]


def test_allowances_on_one_late_file(spark):
    rows = [(i, f"f{i}", line) for i, lines in enumerate(DELIVERIES) for line in lines]
    lines = spark.createDataFrame(rows, "seq long, source_file string, line string")
    files = spark.createDataFrame([(f"f{i}", dt.datetime(2019, 11, 6, i)) for i in range(4)], "file_name string, arrived_at timestamp")
    got = {r.allowance_hours: tuple(r)[1:] for r in lateness_allowance_plan(lines, files, max_hours=3).collect()}
    # late trips; windows complete, cut, lost, open
    assert got == {0: (2, 1, 1, 1, 1), 1: (2, 1, 1, 1, 1), 2: (1, 1, 0, 1, 2), 3: (0, 0, 0, 0, 4)}
    assert as_tuples(lateness_allowance_plan(lines.limit(0), files, max_hours=1)) == [(0, 0, 0, 0, 0, 0), (1, 0, 0, 0, 0, 0)]


def test_takings_do_not_depend_on_the_files_in_a_trigger(spark, tmp_dir):
    _deliver(f"{tmp_dir}/inbox", 0, _line("08:10"), _line("08:20"))
    _deliver(f"{tmp_dir}/inbox", 1, _line("08:10"), _line("09:30"))
    _deliver(f"{tmp_dir}/inbox", 2, _line("08:40"), _line("09:30"), _line("10:05"))
    for files, triggers in ((1, 3), (2, 2), (3, 1)):
        out = f"{tmp_dir}/out{files}"
        takings.run_takings_job(spark, f"{tmp_dir}/inbox", out, f"{tmp_dir}/checkpoint{files}", files)
        got = takings.read_takings(spark, out).select(F.hour("window_start"), "trips", "total")
        assert as_tuples(got) == [(13, 2, 20.0), (14, 1, 10.0)]
        assert spark.read.parquet(f"{out}/trips/late").count() == 1
        assert len([name for name in os.listdir(f"{out}/trips/late") if name.startswith("batch_id")]) == triggers
