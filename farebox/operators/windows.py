"""Per-vendor tumbling-window summaries in arrival order.

A window's `first_pickup` is the pickup of the row that arrived first and
its `last_dropoff` the drop-off of the row that arrived last: arrival order,
not time order, so an early trip that ends late does not set the last
drop-off. Arrival is an explicit ordering column (`seq`), which turns "first"
and "last" into `min_by` / `max_by`. Those are ordinary declarative
aggregates, so Spark combines them map-side before the shuffle and the same
plan runs unchanged as a streaming aggregation over a state store.

The grouping key is (vendor, window), not vendor alone, so a vendor holding
most of the rows still spreads over many reducers, and partial aggregation
leaves at most one row per key and input partition to shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.operators.trips import window_bounds, with_event_time


def _order_key(order_by: str | list[str]) -> Column:
    if isinstance(order_by, str):
        return F.col(order_by)
    if len(order_by) == 1:
        return F.col(order_by[0])
    return F.struct(*[F.col(c) for c in order_by])


def _summary_aggs(order: Column, with_passengers: bool) -> list[Column]:
    aggs = [
        F.min_by("pickup_ts", order).alias("first_pickup"),
        F.max_by("dropoff_ts", order).alias("last_dropoff"),
        F.count(F.lit(1)).alias("trips"),
    ]
    if with_passengers:
        aggs.append(F.sum("passenger_count").alias("passengers"))
    return aggs


def _two_level(timed: DataFrame, window: Column, order_by: list[str], with_passengers: bool) -> DataFrame:
    """Aggregate by (vendor, window, order prefix) first, then by (vendor, window).

    The first level orders by the last (bigint) order column, so it stays a
    hash aggregate and is combined map-side; only its much smaller output is
    ordered by the composite prefix in the second level.
    """
    prefix, last = order_by[:-1], order_by[-1]
    partial = timed.groupBy("vendor_id", window, *prefix).agg(*_summary_aggs(F.col(last), with_passengers))
    order = F.struct(*[F.col(c) for c in prefix])
    aggs = [
        F.min_by("first_pickup", order).alias("first_pickup"),
        F.max_by("last_dropoff", order).alias("last_dropoff"),
        F.sum("trips").alias("trips"),
    ]
    if with_passengers:
        aggs.append(F.sum("passengers").alias("passengers"))
    return partial.groupBy("vendor_id", "window_start").agg(*aggs)


def window_summary(
    trips: DataFrame,
    size: str,
    order_by: str | list[str] = "seq",
    with_passengers: bool = True,
    min_trips: int | None = None,
    watermark_delay: str | None = None,
) -> DataFrame:
    """One row per vendor and `size` window holding trips.

    Columns: vendor_id, window_start, window_end, first_pickup, last_dropoff,
    trips and, with `with_passengers`, passengers (sum of non-null counts, 0
    when all are null). `order_by` names the arrival-order column, or several
    columns ordered lexicographically (such as file, split and row); on a
    batch input several columns are aggregated in two levels. `min_trips`
    keeps only windows with that many rows. `watermark_delay` declares an
    event-time watermark for streaming input; it must follow any filter so
    that rejected rows do not move it.

    Batch input groups on the window start computed arithmetically (one
    bigint-backed key, event time evaluated once per row); streaming input
    groups on `F.window`, which the watermark needs to close windows.
    """
    known = trips.where(F.col("vendor_id").isNotNull() & F.col("pickup_ts").isNotNull())
    timed = with_event_time(known)
    if watermark_delay is not None:
        timed = timed.withWatermark("event_time", watermark_delay)
    if trips.isStreaming:
        summary = (
            timed.groupBy("vendor_id", F.window("event_time", size).alias("window"))
            .agg(*_summary_aggs(_order_key(order_by), with_passengers))
            .withColumn("window_start", F.col("window.start"))
            .withColumn("window_end", F.col("window.end"))
        )
    else:
        start, _ = window_bounds(F.col("event_time"), size)
        window = start.alias("window_start")
        if isinstance(order_by, list) and len(order_by) > 1:
            summary = _two_level(timed, window, order_by, with_passengers)
        else:
            summary = timed.groupBy("vendor_id", window).agg(*_summary_aggs(_order_key(order_by), with_passengers))
        summary = summary.withColumn("window_end", F.col("window_start") + F.expr(f"INTERVAL '{size}'"))
    if min_trips is not None:
        summary = summary.where(F.col("trips") >= min_trips)
    cols = ["vendor_id", "window_start", "window_end", "first_pickup", "last_dropoff", "trips"]
    if with_passengers:
        cols.append(F.coalesce(F.col("passengers"), F.lit(0).cast("bigint")).alias("passengers"))
    return summary.select(*cols)
