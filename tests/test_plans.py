"""Physical plan shape of the reports: what a large run depends on."""

from __future__ import annotations

import contextlib
import io
import re

from farebox.plans import reports
from farebox.sources.tables import read_trip_records

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_airport_report_plan(spark, sf001):
    plan = _plan(reports.airport_report(read_trip_records(spark, sf001)))
    scan = plan[plan.index("Scan parquet") :]
    pushed = re.search(r"PushedFilters: \[(.*)\]", scan).group(1)
    for predicate in ("IsNotNull(vendor_id)", "GreaterThanOrEqual(passenger_count,2)", "EqualTo(rate_code,2)"):
        assert predicate in pushed
    schema = re.search(r"ReadSchema: struct<(.*)>", scan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == sorted(
        ["seq", "vendor_id", "pickup_ts", "dropoff_ts", "passenger_count", "rate_code"]
    )
    assert len(re.findall(r"Arguments: hashpartitioning", plan)) == 1
    assert "SortAggregate" not in plan
    assert "HashAggregate" in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_long_trip_report_plan(spark, sf001):
    plan = _plan(reports.long_trip_report(read_trip_records(spark, sf001)))
    assert "IsNotNull(vendor_id)" in plan
    assert len(re.findall(r"Arguments: hashpartitioning", plan)) == 1
    assert "SortAggregate" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_drill_down_joins_a_pre_aggregated_side(spark, sf001):
    df = reports.long_trips_in_busy_windows(read_trip_records(spark, sf001))
    df.collect()
    plan = _plan(df)
    assert "LeftSemi" in plan
    assert not any(node in plan for node in PYTHON_NODES)
