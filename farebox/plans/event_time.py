"""The reports under per-record event-time semantics, and the rows they drop.

Rows are taken one at a time in arrival (`seq`) order. The watermark before
a row is the largest event time among the qualifying rows that arrived
earlier; rows that fail the report's filter never move it. A qualifying row
whose window ends at or before that watermark is late and left out, while
out-of-order rows for windows still open count. At the end of the input every
window is emitted.

The reports need only whether a row is late, which follows from per-window
minima of seq (`with_late_flag`). Listing late rows with the watermark that
excluded them needs the watermark itself: a running maximum in arrival
order (`farebox.operators.prefix.running_max`), computed slice by slice in
parallel over the few rows that matter to it. Everything else is the ordinary report plan over the rows kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.operators import trips as trip_ops
from farebox.operators.prefix import running_max
from farebox.plans import reports
from farebox.session import written
from farebox.sources.tables import read_trip_records

WINDOWS = {"airport": reports.AIRPORT_WINDOW, "long_trip": reports.LONG_TRIP_WINDOW}


def qualifying_trips(trips: DataFrame, report: str) -> DataFrame:
    """Rows that pass `report`'s filter (and so move its watermark)."""
    if report == "airport":
        return trip_ops.airport_trips(trips)
    if report == "long_trip":
        return trip_ops.long_trips(trips)
    raise ValueError(f"unknown report {report!r}")


def with_lateness(trips: DataFrame, report: str, delay_seconds: int = 0) -> DataFrame:
    """Qualifying trips (seq, vendor_id, pickup_ts) with `window_start`, `window_end`, `watermark` and `late`.

    `watermark` is the largest event time of earlier qualifying rows minus
    `delay_seconds` (null before the first one); `late` is true when the
    row's window ends at or before it.
    """
    timed = trip_ops.with_window(trip_ops.with_event_time(qualifying_trips(trips, report)), WINDOWS[report])
    timed = timed.select(
        "seq", "vendor_id", "pickup_ts", "window_start", "window_end", F.unix_micros("event_time").alias("_event_us")
    )
    marked = running_max(timed, ["seq"], "_event_us", "_watermark_us")
    watermark = F.timestamp_micros(F.col("_watermark_us") - F.lit(delay_seconds * 1_000_000))
    return (
        marked.withColumn("watermark", watermark)
        .withColumn("late", F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False)))
        .drop("_event_us", "_watermark_us")
    )


def with_late_flag(trips: DataFrame, report: str) -> DataFrame:
    """Qualifying trips with `window_start` and `late`, without computing watermarks.

    A row is late exactly when some qualifying row that arrived earlier has
    an event time at or after the row's window end, that is, lies in a later
    window. So it suffices to know, per window, the smallest seq of any
    qualifying row in the windows after it: one aggregate to a row per
    window, a suffix minimum over that small table (bounded by the time span
    covered, not by the number of trips) and a join back.
    """
    timed = trip_ops.with_window(trip_ops.with_event_time(qualifying_trips(trips, report)), WINDOWS[report])
    per_window = timed.groupBy("window_start").agg(F.min("seq").alias("_first_seq"))
    after = Window.orderBy(F.col("window_start").desc()).rowsBetween(Window.unboundedPreceding, -1)
    thresholds = per_window.select("window_start", F.min("_first_seq").over(after).alias("_first_seq_after"))
    # Written and read back, the small table's size is known before the join is planned, so the trips stay put.
    thresholds = written(thresholds, "window-thresholds")
    return (
        timed.join(thresholds, "window_start", "left")
        .withColumn("late", F.coalesce(F.col("seq") > F.col("_first_seq_after"), F.lit(False)))
        .drop("_first_seq_after")
    )


def late_trips(trips: DataFrame, report: str) -> DataFrame:
    """Each qualifying row dropped as late, with its window and the watermark that excluded it.

    Only the late rows need their watermark, and of all qualifying rows only
    the first one to arrive with an event time can raise it. So the running
    maximum is taken over the late rows and one row per distinct event time.
    """
    flagged = with_late_flag(trips, report)
    late = flagged.where("late").select("seq", "vendor_id", "pickup_ts", "window_start", F.lit(None).cast("long").alias("_event_us"))
    raising = flagged.groupBy(F.unix_micros("event_time").alias("_event_us")).agg(F.min("seq").alias("seq"))
    marked = running_max(late.unionByName(raising, allowMissingColumns=True), ["seq"], "_event_us", "_watermark_us")
    return marked.where("_event_us is null").select(
        "seq", "vendor_id", "pickup_ts", "window_start", F.timestamp_micros("_watermark_us").alias("watermark")
    )


def event_time_report(trips: DataFrame, report: str) -> DataFrame:
    """`report` over the qualifying rows that are not late."""
    kept = with_late_flag(trips, report).where(~F.col("late")).drop("event_time", "window_start", "window_end", "late")
    if report == "airport":
        return reports.airport_report(kept)
    return reports.long_trip_report(kept)


def run_airport_report_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport report over trip_records with per-record late rows left out."""
    return event_time_report(read_trip_records(spark, data_dir), "airport")


def run_long_trip_report_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-trip report over trip_records with per-record late rows left out."""
    return event_time_report(read_trip_records(spark, data_dir), "long_trip")


def run_late_airport_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport trips of trip_records dropped as late, with their watermark."""
    return late_trips(read_trip_records(spark, data_dir), "airport")


def run_late_long_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long trips of trip_records dropped as late, with their watermark."""
    return late_trips(read_trip_records(spark, data_dir), "long_trip")


def stream_watermarks(trips: DataFrame) -> DataFrame:
    """Final watermark of each report over the whole input, and the end of its last closed window.

    Both are plain global aggregates (map-side combined), one row per report.
    """
    rows = []
    for report, size in WINDOWS.items():
        seconds = 3600 if size == reports.AIRPORT_WINDOW else 3 * 3600
        top = trip_ops.with_event_time(qualifying_trips(trips, report)).agg(
            F.max("event_time").alias("watermark")
        )
        closed = F.timestamp_seconds(F.floor(F.unix_seconds("watermark") / seconds) * seconds)
        rows.append(top.select(F.lit(report).alias("report"), "watermark", closed.alias("closed_until")))
    return rows[0].unionByName(rows[1])


def run_stream_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final watermark of each report over trip_records."""
    return stream_watermarks(read_trip_records(spark, data_dir))


# DuckDB statements. The watermark before a row is a window maximum over
# earlier qualifying rows; the event time rule is reports.TIMED_TRIP_RECORDS_SQL.
_FILTERS = {
    "airport": "vendor_id IS NOT NULL AND passenger_count >= 2 AND rate_code = 2",
    "long_trip": "vendor_id IS NOT NULL AND date_diff('second', pickup_ts, dropoff_ts) >= 1200",
}
_WINDOW_MS = {"airport": 3600000, "long_trip": 10800000}


def _marked_sql(report: str) -> str:
    size = _WINDOW_MS[report]
    return reports.TIMED_TRIP_RECORDS_SQL + f"""
, q AS (
  SELECT *, event_ms // {size} AS w,
         max(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm_ms
  FROM timed WHERE {_FILTERS[report]}
), marked AS (
  SELECT *, coalesce((w + 1) * {size} <= wm_ms, false) AS late FROM q
)
"""


def _late_sql(report: str) -> str:
    size = _WINDOW_MS[report]
    return _marked_sql(report) + f"""
SELECT seq, vendor_id, pickup_ts, to_timestamp(w * {size // 1000}) AS window_start,
       to_timestamp(wm_ms / 1000) AS watermark
FROM marked WHERE late
"""


LATE_AIRPORT_TRIPS_SQL = _late_sql("airport")
LATE_LONG_TRIPS_SQL = _late_sql("long_trip")

AIRPORT_REPORT_EVENT_TIME_SQL = _marked_sql("airport") + """
SELECT vendor_id,
       strftime(arg_min_null(pickup_ts, seq), '%Y-%m-%d %H:%M:%S') AS first_pickup,
       strftime(arg_max_null(dropoff_ts, seq), '%Y-%m-%d %H:%M:%S') AS last_dropoff,
       CAST(sum(passenger_count) AS BIGINT) AS passengers
FROM marked WHERE NOT late
GROUP BY vendor_id, w
"""

LONG_TRIP_REPORT_EVENT_TIME_SQL = _marked_sql("long_trip") + """
SELECT vendor_id,
       strftime(arg_min_null(pickup_ts, seq), '%Y-%m-%d') AS pickup_day,
       count(*) AS trips,
       strftime(arg_min_null(pickup_ts, seq), '%Y-%m-%d %H:%M:%S') AS first_pickup,
       strftime(arg_max_null(dropoff_ts, seq), '%Y-%m-%d %H:%M:%S') AS last_dropoff
FROM marked WHERE NOT late
GROUP BY vendor_id, w
HAVING count(*) >= 5
"""

STREAM_WATERMARKS_SQL = reports.TIMED_TRIP_RECORDS_SQL + f"""
SELECT 'airport' AS report, to_timestamp(max(event_ms) / 1000) AS watermark,
       to_timestamp((max(event_ms) // 3600000) * 3600) AS closed_until
FROM timed WHERE {_FILTERS["airport"]}
UNION ALL
SELECT 'long_trip' AS report, to_timestamp(max(event_ms) / 1000) AS watermark,
       to_timestamp((max(event_ms) // 10800000) * 10800) AS closed_until
FROM timed WHERE {_FILTERS["long_trip"]}
"""
