"""Completing the published airport report after late deliveries.

The streaming job publishes each window once. Trips that come later, and the
windows still open when the input ends, are missing from its report. The
correction job compares that report with a batch report over all files and
publishes the completed one in its place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import fields as fld
from farebox.functions import times
from farebox.operators import trips as trip_ops
from farebox.plans import reports
from farebox.plans.jobs import AIRPORT_REPORT_SCHEMA, decoded_trips
from farebox.session import written
from farebox.sources.published import current_path, publish
from farebox.sources.report_csv import read_report_csv
from farebox.sources.text_files import ARRIVAL_ORDER

KEY = ["vendor_id", "window_start"]
VALUES = ["first_pickup", "last_dropoff", "passengers"]


def with_report_window(report: DataFrame) -> DataFrame:
    """Adds `window_start` to airport report rows: the window that holds their first pickup."""
    pickup = times.event_time(F.col("first_pickup").cast("timestamp_ntz"))
    return report.withColumn("window_start", trip_ops.window_bounds(pickup, reports.AIRPORT_WINDOW)[0])


def report_corrections(complete: DataFrame, published: DataFrame) -> DataFrame:
    """Rows of `complete` that `published` lacks ("add") or has with other values ("replace").

    Both are airport reports with `window_start`. Rows that agree are left out.
    """
    old = published.select(*KEY, F.struct(*VALUES).alias("old"))
    action = F.when(F.col("old").isNull(), "add").when(F.col("old") != F.struct(*VALUES), "replace")
    return (
        complete.join(old, KEY, "left").select(*KEY, action.alias("action"), *VALUES).where("action is not null")
    )


def apply_corrections(published: DataFrame, corrections: DataFrame) -> DataFrame:
    """`published` with the corrections put in place of, or added to, its rows."""
    columns = [*KEY, *VALUES]
    return published.join(corrections, KEY, "left_anti").select(*columns).unionByName(corrections.select(*columns))


def correct_published_report(spark: SparkSession, input_path: str, report_root: str) -> DataFrame:
    """Complete the airport report published at `report_root` from all trip files under `input_path`.

    Returns the corrections. Unusable lines are skipped, as in the stream. The
    completed report becomes the newest version at `report_root`; until it is
    finished the earlier one stays current, so a failed run can simply be run again.
    """
    trips = decoded_trips(spark, input_path, fld.AIRPORT_FIELDS, "drop")
    complete = reports.format_airport_report(reports.airport_windows(trips, order_by=ARRIVAL_ORDER), ("window_start",))
    current = current_path(spark, report_root)
    rows = read_report_csv(spark, current, AIRPORT_REPORT_SCHEMA) if current else spark.createDataFrame([], AIRPORT_REPORT_SCHEMA)
    published = with_report_window(rows)
    corrections = written(report_corrections(complete, published), "report-corrections")
    publish(apply_corrections(published, corrections).select("vendor_id", *VALUES), report_root)
    return corrections
