"""The two reports as file-to-file batch jobs.

Each job reads a folder of delivered trip files, decodes only the fields its
report uses, and writes the report as one headerless CSV file, replacing
earlier output. Arrival order comes from the scan itself (file name, split,
row), so no line numbering pass is needed.

With on_error="drop" bad lines are skipped. In strict mode, the default
(on_error="raise"), every line is checked, including lines the report's
filter would discard, in the same single pass that computes the report; if
any is unusable the job fails naming the first one, before anything is
written, and the output path is left untouched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farebox.functions import fields as fld
from farebox.operators import decode
from farebox.plans import reports
from farebox.session import checkpointed, work_path
from farebox.sources.report_csv import read_report_csv, write_report_csv
from farebox.sources.tables import read_trip_records
from farebox.sources.text_files import ARRIVAL_ORDER, scan_line_splits

AIRPORT_REPORT_SCHEMA = "vendor_id INT, first_pickup STRING, last_dropoff STRING, passengers BIGINT"
LONG_TRIP_REPORT_SCHEMA = "vendor_id INT, pickup_day STRING, trips BIGINT, first_pickup STRING, last_dropoff STRING"


def decoded_trips(spark: SparkSession, input_path: str, used: tuple[int, ...], on_error: str) -> DataFrame:
    """Trips decoded from the files under `input_path`, with their arrival-order columns.

    With on_error="raise" this checks every line first (a separate scan); the
    report jobs below fold that check into their single pass instead.
    """
    lines = scan_line_splits(spark, input_path)
    return decode.decode_trips(
        lines, used=used, on_error=on_error, keep=tuple(ARRIVAL_ORDER), locate=("source_file",)
    )


def _report_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    used: tuple[int, ...],
    report: Callable[..., DataFrame],
    on_error: str,
) -> None:
    """Scan, decode, report and write, reading every input line once.

    In strict mode the scan also observes how many lines are unusable and
    which one arrived first. The small report is checkpointed (which runs the
    scan), the observation is checked, and only then is anything written, so
    a bad line leaves the output path untouched. When no trip qualifies,
    adaptive execution drops the empty plan together with what it observed, so
    the lines are then checked by a scan of their own.
    """
    if on_error not in decode.ON_ERROR:
        raise ValueError(f"on_error must be one of {decode.ON_ERROR}, not {on_error!r}")
    lines = scan_line_splits(spark, input_path)
    decoded = decode.decode_columns(lines, used, keep=(*ARRIVAL_ORDER, "line"))
    observation = None
    if on_error == "raise":
        observation = Observation("unusable trip lines")
        bad = ~F.col("valid")
        arrival = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
        decoded = decoded.observe(
            observation,
            F.count(F.when(bad, F.lit(1))).alias("unusable"),
            F.min_by(F.when(bad, F.struct("source_file", "line")), F.when(bad, arrival)).alias("first"),
        )
    trips = decode.keep_rows(decoded.drop("line"), "valid")
    rows = report(trips, order_by=ARRIVAL_ORDER)
    if observation is not None:
        rows = checkpointed(rows)
        if rows.isEmpty():
            decode.check_lines(lines, used, where=("source_file",))
        elif (seen := observation.get)["unusable"]:
            first = seen["first"]
            problem = (
                spark.createDataFrame([(first["line"],)], "line string")
                .select(fld.first_problem(fld.split_fields(F.col("line")), used).alias("p"))
                .first()
                .p
            )
            raise decode.InvalidTripLineError(
                f"{seen['unusable']} unusable trip line(s); first in {first['source_file']}: "
                f"{problem}: {first['line'][:120]!r}"
            )
    write_report_csv(rows, output_path)


def airport_report_job(spark: SparkSession, input_path: str, output_path: str, on_error: str = "raise") -> None:
    """Hourly airport report from trip files under `input_path` to one CSV file at `output_path`."""
    _report_job(spark, input_path, output_path, fld.AIRPORT_FIELDS, reports.airport_report, on_error)


def long_trip_report_job(spark: SparkSession, input_path: str, output_path: str, on_error: str = "raise") -> None:
    """Three-hourly long-trip report from trip files under `input_path` to one CSV file."""
    _report_job(spark, input_path, output_path, fld.LONG_TRIP_FIELDS, reports.long_trip_report, on_error)


def run_sink_report_csv(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the airport report over trip_records as one CSV file and read it back."""
    output_path = output_path or work_path(spark, "airport_report_csv")
    write_report_csv(reports.airport_report(read_trip_records(spark, data_dir)), output_path)
    return read_report_csv(spark, output_path, AIRPORT_REPORT_SCHEMA)
