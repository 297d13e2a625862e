"""The reports as Structured Streaming queries.

The batch plans are reused verbatim on a streaming DataFrame; the only
additions are an event-time watermark and the output mode:

* append: a window is written once, when the watermark (the latest
  qualifying event time minus the allowed delay) reaches its end. Rows for a
  window that has already closed are dropped as late. Windows still open
  when the input ends stay in state and are not written.
* update: every change of a window's row is written, open windows included,
  and nothing is dropped. Changes land in a change table keyed by vendor and
  window; the latest version of each key is the report.

Progress and window state live in a checkpoint, so a restarted query resumes
where it stopped without losing or repeating windows.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox.plans import reports
from farebox.session import work_path
from farebox.sources.tables import TRIP_RECORDS, path_exists, stream_table

REPORTS = ("airport", "long_trip")


def report_windows(trips: DataFrame, report: str, watermark_delay: str | None, order_by: str | list[str] = "seq") -> DataFrame:
    """Typed windows of `report` ('airport' or 'long_trip') over `trips`."""
    if report == "airport":
        return reports.airport_windows(trips, order_by=order_by, watermark_delay=watermark_delay)
    if report == "long_trip":
        return reports.busy_long_trip_windows(trips, order_by=order_by, watermark_delay=watermark_delay)
    raise ValueError(f"unknown report {report!r}; expected one of {REPORTS}")


def format_report(windows: DataFrame, report: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Report text columns for typed `windows` of `report`, plus `keep`."""
    if report == "airport":
        return reports.format_airport_report(windows, keep)
    return reports.format_long_trip_report(windows, keep)


def report_schema(report: str) -> str:
    """Output columns of `report` as a DDL string."""
    if report == "airport":
        return "vendor_id INT, first_pickup STRING, last_dropoff STRING, passengers BIGINT"
    return "vendor_id INT, pickup_day STRING, trips BIGINT, first_pickup STRING, last_dropoff STRING"


def start_append_report(
    trips: DataFrame,
    report: str,
    output_dir: str,
    checkpoint_dir: str,
    watermark_delay: str = "0 seconds",
    order_by: str | list[str] = "seq",
    output_format: str = "parquet",
    query_name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start `report` over streaming `trips`, appending closed windows to `output_dir`.

    The query processes what is available now and stops; run it again with
    the same `checkpoint_dir` to continue after new input arrives.
    """
    rows = format_report(report_windows(trips, report, watermark_delay, order_by), report)
    spark = trips.sparkSession
    writer = (
        rows.writeStream.outputMode("append")
        .format(output_format)
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    if output_format == "csv":
        writer = writer.option("header", "false").option("quote", "")
    if query_name:
        writer = writer.queryName(query_name)
    with stream_settings(spark, state_partitions):
        return writer.start()


@contextmanager
def stream_settings(spark: SparkSession, state_partitions: int):
    """Settings a report query captures when it starts; restored afterwards.

    * Late rows are compared with the watermark of the trigger before. By
      default Spark compares incoming rows with the watermark from two
      triggers back, so that chained stateful operators see consistent
      input; a report has one stateful operator, and a row whose window
      closed at the previous trigger must be dropped, not merged into an
      emitted window.
    * The window state is split into `state_partitions` parts. State holds
      one row per vendor and open window, and partial aggregation leaves at
      most that many rows per input task to shuffle, so this stays small
      whatever the input size. Spark records the number in the checkpoint on
      the first start; restarts keep it.
    """
    wanted = {
        "spark.sql.streaming.statefulOperator.allowMultiple": "false",
        "spark.sql.shuffle.partitions": str(state_partitions or spark.sparkContext.defaultParallelism),
    }
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def run_stream_report(
    spark: SparkSession,
    trips: DataFrame,
    report: str,
    name: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    watermark_delay: str = "0 seconds",
    order_by: str | list[str] = "seq",
) -> DataFrame:
    """Run `report` over streaming `trips` to the end of the available input.

    Returns the rows written so far (a batch read of the output folder, which
    only sees committed micro-batches).
    """
    output_dir = output_dir or work_path(spark, f"{name}-out")
    checkpoint_dir = checkpoint_dir or work_path(spark, f"{name}-checkpoint")
    run_to_end(
        start_append_report(trips, report, output_dir, checkpoint_dir, watermark_delay, order_by)
    )
    return spark.read.schema(report_schema(report)).parquet(output_dir)


def start_update_report(
    trips: DataFrame,
    report: str,
    changes_dir: str,
    checkpoint_dir: str,
    order_by: str | list[str] = "seq",
    state_partitions: int | None = None,
    watermark_delay: str | None = None,
) -> StreamingQuery:
    """Start `report` in update mode, recording each window change in `changes_dir`.

    Each micro-batch's changed rows are written under their batch id
    (overwriting that batch's folder on a retry, so replays never duplicate).
    Without `watermark_delay` every window stays in state and nothing is
    dropped; a never-ending stream should pass a delay, after which windows
    older than the watermark leave the state and their late rows are dropped.
    """
    windows = report_windows(trips, report, watermark_delay, order_by)
    rows = format_report(windows, report, keep=("window_start",))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes_dir}/batch_id={batch_id}")

    writer = (
        rows.writeStream.outputMode("update")
        .foreachBatch(write_changes)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    with stream_settings(trips.sparkSession, state_partitions):
        return writer.start()


def latest_versions(changes: DataFrame, report: str) -> DataFrame:
    """The newest row of every (vendor, window) key in a change table."""
    cols = [c.split()[0] for c in report_schema(report).split(", ")]
    latest = changes.groupBy("vendor_id", "window_start").agg(
        F.max_by(F.struct(*[c for c in cols if c != "vendor_id"]), "batch_id").alias("row")
    )
    return latest.select("vendor_id", *[F.col(f"row.{c}").alias(c) for c in cols if c != "vendor_id"])


def run_update_report(spark: SparkSession, trips: DataFrame, report: str, name: str) -> DataFrame:
    """Run `report` in update mode to the end of the input; latest row per window."""
    changes_dir = work_path(spark, f"{name}-changes")
    checkpoint_dir = work_path(spark, f"{name}-checkpoint")
    run_to_end(start_update_report(trips, report, changes_dir, checkpoint_dir))
    if not path_exists(spark, changes_dir):
        return spark.createDataFrame([], report_schema(report))
    return latest_versions(spark.read.parquet(changes_dir), report)


def run_stream_airport_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport report over trip_records read as a stream, closed windows only."""
    trips = stream_table(spark, data_dir, TRIP_RECORDS)
    return run_stream_report(spark, trips, "airport", "stream_airport_report")


def run_stream_long_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-trip report over trip_records read as a stream, closed windows only."""
    trips = stream_table(spark, data_dir, TRIP_RECORDS)
    return run_stream_report(spark, trips, "long_trip", "stream_long_trip_report")


def run_stream_airport_report_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport report over trip_records in update mode; final version per window."""
    trips = stream_table(spark, data_dir, TRIP_RECORDS)
    return run_update_report(spark, trips, "airport", "stream_airport_report_update")


def run_stream_long_trip_report_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-trip report over trip_records in update mode; final version per window."""
    trips = stream_table(spark, data_dir, TRIP_RECORDS)
    return run_update_report(spark, trips, "long_trip", "stream_long_trip_report_update")


# DuckDB statements of the append-mode results over the trip_records view:
# the batch report restricted to windows that end at or before the final
# watermark (the largest qualifying event time; zero delay, one trigger).
def _closed_windows_sql(report_sql: str, size_ms: int, condition: str) -> str:
    return report_sql.rstrip() + (
        "\nHAVING " if "HAVING" not in report_sql else "\n   AND "
    ) + (
        f"(min(event_ms) // {size_ms} + 1) * {size_ms} <= "
        f"(SELECT max(event_ms) FROM timed WHERE {condition})\n"
    )


STREAM_AIRPORT_REPORT_SQL = _closed_windows_sql(
    reports.AIRPORT_REPORT_SQL, 3600000, "vendor_id IS NOT NULL AND passenger_count >= 2 AND rate_code = 2"
)
STREAM_LONG_TRIP_REPORT_SQL = _closed_windows_sql(
    reports.LONG_TRIP_REPORT_SQL,
    10800000,
    "vendor_id IS NOT NULL AND date_diff('second', pickup_ts, dropoff_ts) >= 1200",
)
