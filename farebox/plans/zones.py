"""Vendors' work in a zone: turnaround after airport drop-offs and busy spells.

A busy zone can hold a large part of all trips, so nothing here gathers a
vendor's trips in a zone. Trips are first reduced to one row per second, and
what is ordered is either one quarter of an hour of seconds or the few spells
left of each hour: both are bounded by the clock, not by the number of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions import times
from farebox.operators import trips as trip_ops
from farebox.plans.reports import TIMED_TRIP_RECORDS_SQL
from farebox.sources.tables import read_trip_records

RETURN_SECONDS = 15 * 60
PAUSE_SECONDS = 10 * 60
MIN_SPELL_TRIPS = 5
HOUR = 3600


def airport_return_fares(
    trips: DataFrame, within: int = RETURN_SECONDS, rate_code: int = trip_ops.AIRPORT_RATE_CODE
) -> DataFrame:
    """After each airport flat-fare drop-off, the vendor's next flat-fare pickup in that zone.

    Columns: seq, vendor_id, do_location_id, dropped_at, next_seq and
    wait_seconds, the last two null when no pickup begins within `within`
    seconds (0 and `within` included). Of pickups beginning in the same second
    the smallest seq is taken. One pickup may follow several drop-offs. Trips
    without a vendor or that end no later than they begin are left out.

    Seconds are dealt into blocks of `within` seconds. A pickup stands in its
    own block and in the one before it, where it may follow a drop-off; within
    a block the next pickup is a running minimum from the latest second back.
    """
    begin = F.unix_seconds(times.event_time(F.col("pickup_ts")))
    fares = (
        trips.where("vendor_id is not null and dropoff_ts > pickup_ts").where(F.col("rate_code") == rate_code)
        .select(
            "seq", "vendor_id", "pu_location_id", "do_location_id", begin.alias("begin"),
            (begin + times.trip_seconds(F.col("pickup_ts"), F.col("dropoff_ts"))).alias("end"),
        )
    )
    block = F.floor(F.col("at") / within)
    pickups = (
        fares.groupBy("vendor_id", F.col("pu_location_id").alias("zone"), F.col("begin").alias("at")).agg(F.min("seq").alias("first_seq"))
        .select("vendor_id", "zone", F.explode(F.array(block - 1, block)).alias("block"), "at", "first_seq")
    )
    drops = (
        fares.select("vendor_id", F.col("do_location_id").alias("zone"), F.col("end").alias("at")).distinct()
        .select("vendor_id", "zone", block.alias("block"), "at", F.lit(None).cast("long").alias("first_seq"))
    )
    later = Window.partitionBy("vendor_id", "zone", "block").orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, 0)
    pickup = F.when(F.col("first_seq").isNotNull(), F.struct("at", "first_seq"))
    moments = (
        pickups.withColumn("drop", F.lit(False)).unionByName(drops.withColumn("drop", F.lit(True)))
        .withColumn("next", F.min(pickup).over(later))
        .where(F.col("drop") & (F.col("next.at") - F.col("at") <= within))
        .select(
            "vendor_id", F.col("zone").alias("do_location_id"), F.col("at").alias("end"),
            F.col("next.first_seq").alias("next_seq"), (F.col("next.at") - F.col("at")).alias("wait_seconds"),
        )
    )
    return fares.join(moments, ["vendor_id", "do_location_id", "end"], "left").select(
        "seq", "vendor_id", "do_location_id", F.timestamp_seconds("end").alias("dropped_at"), "next_seq", "wait_seconds"
    )


def busy_pickup_spells(trips: DataFrame, pause: int = PAUSE_SECONDS, min_trips: int = MIN_SPELL_TRIPS) -> DataFrame:
    """Spells in which a vendor's pickups in a zone followed each other by at most `pause` seconds.

    Columns: vendor_id, pu_location_id, spell_start, spell_end (event times of
    the first and last pickup) and trips, for spells of at least `min_trips`.
    Trips without a vendor are left out; arrival order never matters.

    Session windows run twice: over the seconds of one hour, then over the
    spells that the hours left, each as long as it lasted. Spark merges session
    windows that touch, so a pickup exactly `pause` seconds later still belongs.
    """
    keys = ["vendor_id", "pu_location_id"]
    begin = F.unix_seconds(times.event_time(F.col("pickup_ts"))).alias("at")
    seconds = trips.where("vendor_id is not null").groupBy(*keys, begin).agg(F.count(F.lit(1)).alias("trips"))
    hour = (F.col("at") - F.pmod("at", F.lit(HOUR))).alias("hour")
    hourly = (
        seconds.withColumn("time", F.timestamp_seconds("at"))
        .groupBy(*keys, hour, F.session_window("time", f"{pause} seconds"))
        .agg(F.min("at").alias("begin"), F.max("at").alias("end"), F.sum("trips").alias("trips"))
    )
    lasting = F.concat((F.col("end") - F.col("begin") + pause).cast("string"), F.lit(" seconds"))
    return (
        hourly.select(*keys, "begin", "end", "trips", F.timestamp_seconds("begin").alias("time"), lasting.alias("gap"))
        .groupBy(*keys, F.session_window("time", F.col("gap")))
        .agg(
            F.timestamp_seconds(F.min("begin")).alias("spell_start"),
            F.timestamp_seconds(F.max("end")).alias("spell_end"),
            F.sum("trips").alias("trips"),
        )
        .where(F.col("trips") >= min_trips)
        .drop("session_window")
    )


def run_airport_return_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport turnaround over trip_records."""
    return airport_return_fares(read_trip_records(spark, data_dir))


def run_busy_pickup_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busy spells over trip_records."""
    return busy_pickup_spells(read_trip_records(spark, data_dir))


AIRPORT_RETURN_FARES_SQL = TIMED_TRIP_RECORDS_SQL + """
, fares AS (
  SELECT seq, vendor_id, pu_location_id, do_location_id, event_ms // 1000 AS b,
         event_ms // 1000 + date_diff('second', pickup_ts, dropoff_ts) AS e
  FROM timed WHERE vendor_id IS NOT NULL AND rate_code = 2 AND dropoff_ts > pickup_ts
), best AS (
  SELECT d.seq, min((p.b, p.seq)) AS n
  FROM fares d JOIN fares p ON p.vendor_id = d.vendor_id AND p.pu_location_id = d.do_location_id AND p.b BETWEEN d.e AND d.e + 900
  GROUP BY d.seq
)
SELECT seq, vendor_id, do_location_id, to_timestamp(e) AS dropped_at, n[2] AS next_seq, n[1] - e AS wait_seconds
FROM fares LEFT JOIN best USING (seq)
"""

BUSY_PICKUP_SPELLS_SQL = TIMED_TRIP_RECORDS_SQL + """
, marked AS (
  SELECT vendor_id, pu_location_id, event_ms,
         event_ms - lag(event_ms, 1, -1000000000000000) OVER (PARTITION BY vendor_id, pu_location_id ORDER BY event_ms) > 600000 AS opens
  FROM timed WHERE vendor_id IS NOT NULL
), numbered AS (
  SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY vendor_id, pu_location_id ORDER BY event_ms) AS spell FROM marked
)
SELECT vendor_id, pu_location_id, to_timestamp(min(event_ms) / 1000) AS spell_start,
       to_timestamp(max(event_ms) / 1000) AS spell_end, count(*) AS trips
FROM numbered GROUP BY vendor_id, pu_location_id, spell HAVING count(*) >= 5
"""
