"""Every table query against its DuckDB statement over the same tables."""

from __future__ import annotations

import pytest

from farebox.plans import (
    allowances, archive, event_time, fleet, ingest, jobs, progress, reports, trip_columns, upkeep, zones,
)
from farebox.streaming import table_reports
from tests.support import assert_same_rows

CASES = {
    "airport_report": (reports.run_airport_report, reports.AIRPORT_REPORT_SQL),
    "long_trip_report": (reports.run_long_trip_report, reports.LONG_TRIP_REPORT_SQL),
    "airport_windows": (reports.run_airport_windows, reports.AIRPORT_WINDOWS_SQL),
    "busy_long_trip_windows": (reports.run_busy_long_trip_windows, reports.BUSY_LONG_TRIP_WINDOWS_SQL),
    "vendor_window_summary": (reports.run_vendor_window_summary, reports.VENDOR_WINDOW_SUMMARY_SQL),
    "vendor_airport_share": (reports.run_vendor_airport_share, reports.VENDOR_AIRPORT_SHARE_SQL),
    "vendor_daily_trips": (reports.run_vendor_daily_trips, reports.VENDOR_DAILY_TRIPS_SQL),
    "vendor_daily_revenue": (fleet.run_vendor_daily_revenue, fleet.VENDOR_DAILY_REVENUE_SQL),
    "vendor_peak_load": (fleet.run_vendor_peak_load, fleet.VENDOR_PEAK_LOAD_SQL),
    "route_trip_times": (fleet.run_route_trip_times, fleet.ROUTE_TRIP_TIMES_SQL),
    "airport_return_fares": (zones.run_airport_return_fares, zones.AIRPORT_RETURN_FARES_SQL),
    "busy_pickup_spells": (zones.run_busy_pickup_spells, zones.BUSY_PICKUP_SPELLS_SQL),
    "lateness_allowance_plan": (allowances.run_lateness_allowance_plan, allowances.LATENESS_ALLOWANCE_PLAN_SQL),
    "airport_report_upkeep_job": (upkeep.run_airport_report_upkeep, upkeep.AIRPORT_REPORT_UPKEEP_SQL),
    "trip_archive_job": (archive.run_trip_archive_job, archive.TRIP_ARCHIVE_SQL),
    "long_trips_in_busy_windows": (reports.run_long_trips_in_busy_windows, reports.LONG_TRIPS_IN_BUSY_WINDOWS_SQL),
    "trip_minutes": (trip_columns.run_trip_minutes, trip_columns.TRIP_MINUTES_SQL),
    "pickup_day": (trip_columns.run_pickup_day, trip_columns.PICKUP_DAY_SQL),
    "assign_event_time": (trip_columns.run_assign_event_time, trip_columns.ASSIGN_EVENT_TIME_SQL),
    "tumble_1h": (trip_columns.run_tumble_1h, trip_columns.TUMBLE_1H_SQL),
    "tumble_3h": (trip_columns.run_tumble_3h, trip_columns.TUMBLE_3H_SQL),
    "format_times": (trip_columns.run_format_times, trip_columns.FORMAT_TIMES_SQL),
    "filter_airport_trips": (trip_columns.run_filter_airport_trips, trip_columns.FILTER_AIRPORT_TRIPS_SQL),
    "filter_long_trips": (trip_columns.run_filter_long_trips, trip_columns.FILTER_LONG_TRIPS_SQL),
    "split_trip_fields": (ingest.run_split_trip_fields, ingest.SPLIT_TRIP_FIELDS_SQL),
    "decode_int_fields": (ingest.run_decode_int_fields, ingest.DECODE_INT_FIELDS_SQL),
    "decode_time_fields": (ingest.run_decode_time_fields, ingest.DECODE_TIME_FIELDS_SQL),
    "decode_trips": (ingest.run_decode_trips, ingest.DECODE_TRIPS_SQL),
    "invalid_trip_lines": (ingest.run_invalid_trip_lines, ingest.INVALID_TRIP_LINES_SQL),
    "invalid_lines_by_file": (ingest.run_invalid_lines_by_file, ingest.INVALID_LINES_BY_FILE_SQL),
    "airport_report_event_time": (event_time.run_airport_report_event_time, event_time.AIRPORT_REPORT_EVENT_TIME_SQL),
    "long_trip_report_event_time": (
        event_time.run_long_trip_report_event_time,
        event_time.LONG_TRIP_REPORT_EVENT_TIME_SQL,
    ),
    "late_airport_trips": (event_time.run_late_airport_trips, event_time.LATE_AIRPORT_TRIPS_SQL),
    "late_long_trips": (event_time.run_late_long_trips, event_time.LATE_LONG_TRIPS_SQL),
    "stream_watermarks": (event_time.run_stream_watermarks, event_time.STREAM_WATERMARKS_SQL),
    "stream_file_progress": (progress.run_stream_file_progress, progress.STREAM_FILE_PROGRESS_SQL),
    "stream_long_trip_file_progress": (
        progress.run_stream_long_trip_file_progress,
        progress.STREAM_LONG_TRIP_FILE_PROGRESS_SQL,
    ),
    "sink_report_csv": (jobs.run_sink_report_csv, reports.AIRPORT_REPORT_SQL),
    "stream_airport_report": (table_reports.run_stream_airport_report, table_reports.STREAM_AIRPORT_REPORT_SQL),
    "stream_long_trip_report": (
        table_reports.run_stream_long_trip_report,
        table_reports.STREAM_LONG_TRIP_REPORT_SQL,
    ),
    "stream_airport_report_update": (table_reports.run_stream_airport_report_update, reports.AIRPORT_REPORT_SQL),
    "stream_long_trip_report_update": (
        table_reports.run_stream_long_trip_report_update,
        reports.LONG_TRIP_REPORT_SQL,
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, name):
    run, sql = CASES[name]
    assert_same_rows(run(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name", ["airport_report", "long_trip_report", "late_long_trips", "trip_minutes", "tumble_3h"])
def test_independent_of_session_zone(spark, sf001, session_zone, name):
    session_zone("America/Los_Angeles")
    run, sql = CASES[name]
    assert_same_rows(run(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_tables(spark, data_root, name):
    import os

    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables beside the scale folders")
    run, sql = CASES[name]
    assert_same_rows(run(spark, odd), sql, odd)
