"""Streaming reports: closing windows, late rows, restarts and update mode.

Trip lines are made up for the tests. Files land one per trigger, oldest
first; each file's modification time is set to fix the landing order.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from farebox.operators import decode
from farebox.plans import reports
from farebox.streaming import file_jobs, table_reports
from tests.support import as_tuples, csv_rows

# Five deliveries. File 2 closes the 00:00 window exactly at its end; file 4
# holds one late row (for the closed 00:00 window) and one out-of-order row
# (for the open 02:00 window); file 5 fails the filter, so it does not close
# the 02:00 window.
DELIVERIES = [
    "1,2019-06-01 00:10:00,2019-06-01 00:50:00,2,x,2\n1,2019-06-01 00:40:00,2019-06-01 01:20:00,3,x,2\n",
    "1,2019-06-01 01:00:00,2019-06-01 01:45:00,2,x,2\n",
    "1,2019-06-01 02:15:00,2019-06-01 02:55:00,4,x,2\n",
    "1,2019-06-01 00:20:00,2019-06-01 01:00:00,6,x,2\n1,2019-06-01 02:05:00,2019-06-01 02:35:00,2,x,2\n",
    "1,2019-06-01 05:00:00,2019-06-01 05:30:00,1,x,1\n",
]

APPEND_EXPECTED = """1,2019-06-01 00:10:00,2019-06-01 01:20:00,5
1,2019-06-01 01:00:00,2019-06-01 01:45:00,2"""

BATCH_EXPECTED = """1,2019-06-01 00:10:00,2019-06-01 01:00:00,11
1,2019-06-01 01:00:00,2019-06-01 01:45:00,2
1,2019-06-01 02:15:00,2019-06-01 02:35:00,6"""


def _deliver(folder: str, index: int) -> None:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"trips_{index:03d}.csv")
    with open(path, "w") as out:
        out.write(DELIVERIES[index])
    stamp = 1_700_000_000 + index * 60
    os.utime(path, (stamp, stamp))


def _paths(tmp_dir):
    return [os.path.join(tmp_dir, p) for p in ("inbox", "out", "checkpoint")]


def test_append_drops_late_row_and_withholds_open_window(spark, tmp_dir):
    inbox, out, checkpoint = _paths(tmp_dir)
    for i in range(len(DELIVERIES)):
        _deliver(inbox, i)
    query = file_jobs.run_report_job(spark, inbox, out, checkpoint, "airport")
    assert as_tuples(file_jobs.read_job_output(spark, out, "airport")) == csv_rows(APPEND_EXPECTED)
    dropped = sum(p["stateOperators"][0]["numRowsDroppedByWatermark"] for p in query.recentProgress)
    assert dropped == 1


def test_restart_continues_without_loss_or_repeats(spark, tmp_dir):
    inbox, out, checkpoint = _paths(tmp_dir)
    for i in range(2):
        _deliver(inbox, i)
    file_jobs.run_report_job(spark, inbox, out, checkpoint, "airport")
    first = as_tuples(file_jobs.read_job_output(spark, out, "airport"))
    assert first == csv_rows("1,2019-06-01 00:10:00,2019-06-01 01:20:00,5")
    file_jobs.run_report_job(spark, inbox, out, checkpoint, "airport")
    assert as_tuples(file_jobs.read_job_output(spark, out, "airport")) == first
    for i in range(2, len(DELIVERIES)):
        _deliver(inbox, i)
    file_jobs.run_report_job(spark, inbox, out, checkpoint, "airport")
    assert as_tuples(file_jobs.read_job_output(spark, out, "airport")) == csv_rows(APPEND_EXPECTED)


def test_batch_over_same_files_keeps_every_window(spark, tmp_dir):
    lines = "".join(DELIVERIES).rstrip("\n").split("\n")
    frame = spark.createDataFrame([(i, "f", line) for i, line in enumerate(lines)], "seq bigint, source_file string, line string")
    got = as_tuples(reports.airport_report(decode.decode_trips(frame)))
    assert got == csv_rows(BATCH_EXPECTED)


def test_one_hour_delay_keeps_moderately_late_rows(spark, tmp_dir):
    # Deliveries 0, 1 and 3 only: the 00:20 trip arrives after the watermark
    # reached 01:00, which closes its window unless an hour of delay is allowed.
    results = {}
    for delay in ("0 seconds", "1 hour"):
        inbox, out, checkpoint = _paths(os.path.join(tmp_dir, delay.replace(" ", "_")))
        for i in (0, 1, 3):
            _deliver(inbox, i)
        file_jobs.run_report_job(spark, inbox, out, checkpoint, "airport", watermark_delay=delay)
        results[delay] = as_tuples(file_jobs.read_job_output(spark, out, "airport"))
    assert results["0 seconds"] == csv_rows(APPEND_EXPECTED)
    assert results["1 hour"] == csv_rows("1,2019-06-01 00:10:00,2019-06-01 01:00:00,11")


def test_table_stream_restart_adds_nothing(spark, sf0001, tmp_dir):
    from farebox.sources.tables import TRIP_RECORDS, stream_table

    out, checkpoint = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "checkpoint")
    trips = stream_table(spark, sf0001, TRIP_RECORDS)
    first = table_reports.run_stream_report(spark, trips, "airport", "t", out, checkpoint).count()
    again = table_reports.run_stream_report(spark, trips, "airport", "t", out, checkpoint).count()
    assert first > 0 and again == first


def test_update_mode_final_state_equals_batch(spark, sf0001):
    from farebox.sources.tables import TRIP_RECORDS, read_trip_records, stream_table

    trips = stream_table(spark, sf0001, TRIP_RECORDS)
    final = table_reports.run_update_report(spark, trips, "long_trip", "u")
    batch = reports.long_trip_report(read_trip_records(spark, sf0001))
    assert as_tuples(final) == as_tuples(batch)


def test_latest_versions_picks_newest_batch(spark):
    changes = spark.createDataFrame(
        [
            (1, 0, "a", "x", "y", 3, 0),
            (1, 0, "a", "x", "z", 5, 2),
            (2, 0, "b", "x", "y", 7, 1),
        ],
        "vendor_id int, window_start int, first_pickup string, pickup_day string, last_dropoff string, trips bigint, batch_id int",
    )
    got = as_tuples(table_reports.latest_versions(changes.withColumn("window_start", F.col("window_start")), "long_trip"))
    assert got == [(1, "x", 5, "a", "z"), (2, "x", 7, "b", "y")]


def test_progress_replay_matches_a_real_stream(spark, tmp_dir):
    from farebox.plans.progress import stream_file_progress

    inbox, out, checkpoint = _paths(tmp_dir)
    for i in range(len(DELIVERIES)):
        _deliver(inbox, i)
    query = file_jobs.run_report_job(spark, inbox, out, checkpoint, "airport")
    dropped = [p["stateOperators"][0]["numRowsDroppedByWatermark"] for p in query.recentProgress if p["numInputRows"]]

    lines, manifest = [], []
    for i, text in enumerate(DELIVERIES):
        name = f"trips_{i:03d}.csv"
        manifest.append((name, 1_700_000_000 + i * 60))
        lines += [(i * 100 + j, name, line) for j, line in enumerate(text.rstrip("\n").split("\n"))]
    replay = stream_file_progress(
        spark.createDataFrame(lines, "seq bigint, source_file string, line string"),
        spark.createDataFrame(manifest, "file_name string, s long").select(
            "file_name", F.timestamp_seconds("s").alias("arrived_at")
        ),
    ).orderBy("batch_no").collect()
    assert [r.late_rows for r in replay] == dropped == [0, 0, 0, 1, 0]
    assert [r.lines for r in replay] == [2, 1, 1, 2, 1]
    assert [r.qualifying for r in replay] == [2, 1, 1, 2, 0]


def test_final_watermarks_match_a_real_stream(spark, sf0001, tmp_dir):
    from farebox.plans.event_time import stream_watermarks
    from farebox.sources.tables import TRIP_RECORDS, read_trip_records, stream_table

    expected = {
        r.report: r.watermark_ms for r in stream_watermarks(read_trip_records(spark, sf0001))
        .select("report", F.unix_millis("watermark").alias("watermark_ms")).collect()
    }
    for report in ("airport", "long_trip"):
        query = table_reports.run_to_end(
            table_reports.start_append_report(
                stream_table(spark, sf0001, TRIP_RECORDS),
                report,
                os.path.join(tmp_dir, report, "out"),
                os.path.join(tmp_dir, report, "checkpoint"),
            )
        )
        last = query.recentProgress[-1]["eventTime"]["watermark"]
        spark_ms = spark.sql(f"SELECT unix_millis(to_timestamp('{last}')) AS ms").first().ms
        assert spark_ms == expected[report]


def test_stream_reads_large_files_in_splits(spark, tmp_dir):
    # One made-up file of 3,000 airport trips in a single hour, pickups running
    # backwards in time, so first and last depend on arrival order across splits.
    inbox, out, checkpoint = _paths(tmp_dir)
    os.makedirs(inbox)
    lines = [
        f"1,2019-06-01 00:{59 - i % 60:02d}:{i % 60:02d},2019-06-01 01:{i % 60:02d}:00,2,x,2,{'pad' * (i % 40)}"
        for i in range(3000)
    ]
    with open(os.path.join(inbox, "big.csv"), "w") as text:
        text.write("\n".join(lines) + "\n")
    with open(os.path.join(inbox, "later.csv"), "w") as text:
        text.write("1,2019-06-01 03:00:00,2019-06-01 03:30:00,2,x,2\n")
    os.utime(os.path.join(inbox, "big.csv"), (1_700_000_000, 1_700_000_000))
    os.utime(os.path.join(inbox, "later.csv"), (1_700_000_060, 1_700_000_060))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        file_jobs.run_report_job(spark, inbox, out, checkpoint, "airport")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    first, last = lines[0].split(","), lines[-1].split(",")
    assert as_tuples(file_jobs.read_job_output(spark, out, "airport")) == [(1, first[1], last[2], 6000)]


def test_table_stream_reads_a_folder_of_part_files(spark, sf0001, tmp_dir):
    from farebox.sources.tables import TRIP_RECORDS, read_trip_records, stream_table

    folder = os.path.join(tmp_dir, "tables")
    read_trip_records(spark, sf0001).repartition(3).write.parquet(os.path.join(folder, "trip_records.parquet"))
    single = table_reports.run_stream_report(
        spark, stream_table(spark, sf0001, TRIP_RECORDS), "airport", "single",
        os.path.join(tmp_dir, "a"), os.path.join(tmp_dir, "ca"),
    )
    parts = table_reports.run_stream_report(
        spark, stream_table(spark, folder, TRIP_RECORDS), "airport", "parts",
        os.path.join(tmp_dir, "b"), os.path.join(tmp_dir, "cb"),
    )
    assert as_tuples(parts) == as_tuples(single) and len(as_tuples(parts)) > 0


def test_command_line_runs_stream_job(spark, tmp_dir):
    from farebox.__main__ import main

    inbox, out, checkpoint = _paths(tmp_dir)
    for i in range(len(DELIVERIES)):
        _deliver(inbox, i)
    main(["stream-airport", "--input", inbox, "--output", out, "--checkpoint", checkpoint])
    assert as_tuples(file_jobs.read_job_output(spark, out, "airport")) == csv_rows(APPEND_EXPECTED)


def test_update_mode_over_empty_input(spark, tmp_dir):
    from farebox.sources.tables import stream_table

    folder = os.path.join(tmp_dir, "empty")
    schema = "seq bigint, vendor_id int, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, passenger_count int, rate_code int"
    spark.createDataFrame([], schema).write.parquet(os.path.join(folder, "trip_records.parquet"))
    got = table_reports.run_update_report(spark, stream_table(spark, folder, "trip_records"), "airport", "empty")
    assert got.count() == 0 and got.columns == ["vendor_id", "first_pickup", "last_dropoff", "passengers"]


def test_progress_replay_follows_the_delay(spark, tmp_dir):
    from farebox.plans.progress import stream_file_progress

    chosen = (0, 1, 3)
    lines, manifest = [], []
    for i in chosen:
        name = f"trips_{i:03d}.csv"
        manifest.append((name, 1_700_000_000 + i * 60))
        lines += [(i * 100 + j, name, line) for j, line in enumerate(DELIVERIES[i].rstrip("\n").split("\n"))]
    frames = (
        spark.createDataFrame(lines, "seq bigint, source_file string, line string"),
        spark.createDataFrame(manifest, "file_name string, s long").select(
            "file_name", F.timestamp_seconds("s").alias("arrived_at")
        ),
    )
    for delay, seconds, expected in (("0 seconds", 0, [0, 0, 1]), ("1 hour", 3600, [0, 0, 0])):
        inbox, out, checkpoint = _paths(os.path.join(tmp_dir, str(seconds)))
        for i in chosen:
            _deliver(inbox, i)
        query = file_jobs.run_report_job(spark, inbox, out, checkpoint, "airport", watermark_delay=delay)
        dropped = [p["stateOperators"][0]["numRowsDroppedByWatermark"] for p in query.recentProgress if p["numInputRows"]]
        replay = stream_file_progress(*frames, watermark_delay_seconds=seconds).orderBy("batch_no").collect()
        assert [r.late_rows for r in replay] == dropped == expected


def _backlog(spark, paths, report="airport", **options):
    file_jobs.run_backlog_job(spark, *paths, report, **options)
    return as_tuples(file_jobs.read_job_output(spark, paths[1], report))


def test_files_of_one_trigger_have_their_own_watermarks(spark, tmp_dir):
    paths = _paths(tmp_dir)
    for i in range(len(DELIVERIES)):
        _deliver(paths[0], i)
    assert _backlog(spark, paths) == csv_rows(APPEND_EXPECTED)
    assert os.listdir(f"{paths[2]}/trips/late") == ["batch_id=0"]
    late = spark.read.parquet(f"{paths[2]}/trips/late")
    assert [(r.source_file, r.passenger_count) for r in late.collect()] == [("trips_003.csv", 6)]


def test_backlog_allows_for_the_delay(spark, tmp_dir):
    for delay, expected in (("0 seconds", APPEND_EXPECTED), ("1 hour", "1,2019-06-01 00:10:00,2019-06-01 01:00:00,11")):
        paths = _paths(os.path.join(tmp_dir, delay.replace(" ", "_")))
        for i in (0, 1, 3):
            _deliver(paths[0], i)
        assert _backlog(spark, paths, watermark_delay=delay) == csv_rows(expected)


def test_backlog_continues_after_a_stop(spark, tmp_dir):
    paths = _paths(tmp_dir)
    for i in range(2):
        _deliver(paths[0], i)
    first = csv_rows("1,2019-06-01 00:10:00,2019-06-01 01:20:00,5")
    assert _backlog(spark, paths) == first and _backlog(spark, paths) == first
    for i in range(2, len(DELIVERIES)):
        _deliver(paths[0], i)
    assert _backlog(spark, paths, files_per_trigger=2) == csv_rows(APPEND_EXPECTED)


def test_backlog_counts_long_trips_by_file(spark, tmp_dir):
    # Made up: the second file closes 00:00-03:00 UTC, so the sixth trip of that window, in the third, is late.
    paths = _paths(tmp_dir)
    os.makedirs(paths[0])
    day = "2019-06-01"
    early = "".join(f"1,{day} 20:{i}0:00,{day} 21:{i}0:00\n" for i in range(5))
    for i, text in enumerate((early, f"1,{day} 23:30:00,{day} 23:55:00\n", f"1,{day} 20:55:00,{day} 22:00:00\n")):
        with open(f"{paths[0]}/{i}.csv", "w") as out:
            out.write(text)
        os.utime(f"{paths[0]}/{i}.csv", (1_700_000_000 + i, 1_700_000_000 + i))
    assert _backlog(spark, paths, "long_trip") == [(1, day, 5, f"{day} 20:00:00", f"{day} 21:40:00")]
