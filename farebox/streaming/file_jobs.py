"""The reports as streaming jobs over trip files landing in a folder.

Files are picked up oldest first, one per trigger by default, decoded
(unusable lines skipped), and fed to the report's streaming aggregation.
The watermark is the latest qualifying event time seen so far minus the
allowed delay; a row whose window already ended at the watermark of the
previous trigger is dropped as late, and each window is appended to the CSV
output once, when the watermark passes its end.

`run_backlog_job` gives the same report with many files per trigger, for
folders in which thousands of files wait: it first sets aside the trips that
are late by their own file's watermark, then reports the others.

Progress (which files were read), window state and the output's commit log
all live under the checkpoint and output folders, so the job can be stopped
and restarted at any point: files are never read twice and windows are
never lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farebox.functions import fields as fld
from farebox.operators import decode
from farebox.operators import trips as trip_ops
from farebox.plans import reports
from farebox.sources.report_csv import read_report_csv
from farebox.sources.text_files import LANDING_ORDER, STREAM_ARRIVAL_ORDER, stream_lines
from farebox.streaming.sorting import FILES_PER_TRIGGER, start_sorting, stream_sorted
from farebox.streaming.table_reports import report_schema, run_to_end, start_append_report

# Per report: the trips it counts, its window and the trip columns it reads.
SORTED = {
    "airport": (trip_ops.airport_trips, reports.AIRPORT_WINDOW, "passenger_count int, rate_code int"),
    "long_trip": (trip_ops.long_trips, reports.LONG_TRIP_WINDOW, ""),
}
SORTED_SCHEMA = "source_file string, _path string, _split long, _row long, vendor_id int, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz"


def stream_trips(spark: SparkSession, input_dir: str, report: str, files_per_trigger: int = 1) -> DataFrame:
    """Streaming trips decoded from files landing in `input_dir`, for `report`."""
    used = fld.AIRPORT_FIELDS if report == "airport" else fld.LONG_TRIP_FIELDS
    lines = stream_lines(spark, input_dir, files_per_trigger)
    return decode.decode_trips(lines, used=used, on_error="drop", keep=(*STREAM_ARRIVAL_ORDER, "_landed"))


def start_report_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    report: str,
    watermark_delay: str = "0 seconds",
    files_per_trigger: int = 1,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start `report` over the files available in `input_dir`; it stops once they are read."""
    trips = stream_trips(spark, input_dir, report, files_per_trigger)
    return start_append_report(
        trips,
        report,
        output_dir,
        checkpoint_dir,
        watermark_delay,
        order_by=STREAM_ARRIVAL_ORDER,
        output_format="csv",
        state_partitions=state_partitions,
    )


def run_report_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    report: str,
    watermark_delay: str = "0 seconds",
    files_per_trigger: int = 1,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Run `report` over the files available now and wait for it to finish."""
    return run_to_end(
        start_report_job(
            spark, input_dir, output_dir, checkpoint_dir, report, watermark_delay, files_per_trigger, state_partitions
        )
    )


def run_backlog_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    report: str,
    watermark_delay: str = "0 seconds",
    files_per_trigger: int = FILES_PER_TRIGGER,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Run `report` over the files available now, `files_per_trigger` at a time, with the rows of one file per trigger.

    The late trips are kept at `{checkpoint_dir}/trips/late`. Run it again with
    the same folders when more files have landed, or after a stop. A checkpoint
    of `run_report_job` cannot be continued here, nor the other way round.
    """
    qualifying, size, more = SORTED[report]
    schema = ", ".join(filter(None, (SORTED_SCHEMA, more)))
    trips = trip_ops.with_event_time(qualifying(stream_trips(spark, input_dir, report, files_per_trigger)))
    sorted_dir, columns = f"{checkpoint_dir}/trips", [column.split()[0] for column in schema.split(", ")]
    run_to_end(start_sorting(trips, columns, sorted_dir, f"{checkpoint_dir}/sorting", size, watermark_delay))
    return run_to_end(
        start_append_report(
            stream_sorted(spark, f"{sorted_dir}/in_time", schema),
            report,
            output_dir,
            f"{checkpoint_dir}/report",
            watermark_delay,
            order_by=STREAM_ARRIVAL_ORDER,
            output_format="csv",
            state_partitions=state_partitions,
        )
    )


def read_job_output(spark: SparkSession, output_dir: str, report: str) -> DataFrame:
    """All report rows the job has committed to `output_dir`."""
    return read_report_csv(spark, output_dir, report_schema(report))
