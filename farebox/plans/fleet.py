"""Fleet figures over the typed trips: daily revenue, peak load and travel times.

Every figure is first reduced to small rows on the map side (one per second,
or per minute value), so that a vendor or route with most of the trips sends
no more rows to one task than any other of the same time span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions import times
from farebox.operators import trips as trip_ops
from farebox.plans.reports import TIMED_TRIP_RECORDS_SQL
from farebox.sources.tables import read_trip_records

HOUR = 3600


def vendor_daily_revenue(trips: DataFrame) -> DataFrame:
    """What each vendor's trips earned per local pickup day, in dollars rounded to cents.

    Records equal in everything but seq are one trip sent again and are billed
    once. Refunds are negative and lower the sums. Trips without a vendor
    form rows of their own, with a null vendor_id.
    """
    billed = trips.select(*[c for c in trips.columns if c != "seq"]).distinct()
    sums = {"fares": "fare_amount", "tips": "tip_amount", "tolls": "tolls_amount", "total": "total_amount"}
    return billed.groupBy("vendor_id", times.pickup_day(F.col("pickup_ts")).alias("pickup_day")).agg(
        F.count(F.lit(1)).alias("trips"), *[F.round(F.sum(column), 2).alias(name) for name, column in sums.items()]
    )


def route_trip_times(trips: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of trip minutes per pair of zones, and its long trips.

    Trips that end no later than they begin are left out. The percentile is
    the smallest occurring value that nine tenths of the trips do not exceed.
    """
    route = ["pu_location_id", "do_location_id"]
    seconds = times.trip_seconds(F.col("pickup_ts"), F.col("dropoff_ts"))
    per_value = (
        trips.where(F.col("dropoff_ts") > F.col("pickup_ts"))
        .groupBy(*route, times.trip_minutes(F.col("pickup_ts"), F.col("dropoff_ts")).alias("minutes"))
        .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(seconds >= trip_ops.MIN_LONG_TRIP_SECONDS, 1)).alias("long"))
    )
    whole = Window.partitionBy(*route)
    ranked = per_value.withColumn("upto", F.sum("n").over(whole.orderBy("minutes"))).withColumn("all", F.sum("n").over(whole))

    def least(condition):
        return F.min(F.when(condition, F.col("minutes")))

    middle = least(F.col("upto") * 2 >= F.col("all")) + least(F.col("upto") * 2 > F.col("all"))
    return ranked.groupBy(*route).agg(
        F.sum("n").alias("trips"),
        (middle / 2).alias("median_minutes"),
        least(F.col("upto") * 10 >= F.col("all") * 9).alias("p90_minutes"),
        F.sum("long").alias("long_trips"),
    )


def vendor_peak_load(trips: DataFrame) -> DataFrame:
    """The most trips each vendor had under way at one moment of every hour, and when first.

    A trip is under way from its event time for its wall-clock duration, the
    end exclusive. Hours in which no trip was under way have no row.

    Starts and ends become changes of the load, summed per second. The load
    carried over from earlier hours comes from the net change per hour, so
    only those few rows are ever ordered over a vendor's whole history.
    """
    begin = F.unix_seconds(times.event_time(F.col("pickup_ts")))
    timed = trips.where("vendor_id is not null").select(
        "vendor_id", begin.alias("begin"), times.trip_seconds(F.col("pickup_ts"), F.col("dropoff_ts")).alias("seconds")
    )
    change = F.explode(
        F.array(
            F.struct(F.col("begin").alias("at"), F.lit(1).cast("long").alias("change")),
            F.struct((F.col("begin") + F.col("seconds")).alias("at"), F.lit(-1).cast("long").alias("change")),
        )
    )
    changes = (
        timed.where("seconds > 0").select("vendor_id", change.alias("c")).groupBy("vendor_id", F.col("c.at").alias("at"))
        .agg(F.sum("c.change").alias("change"))
    )
    hour = (F.col("at") - F.pmod("at", F.lit(HOUR))).alias("hour")
    history = Window.partitionBy("vendor_id").orderBy("hour")
    hourly = changes.groupBy("vendor_id", hour).agg(F.sum("change").alias("net")).select(
        "vendor_id", "hour", F.sum("net").over(history).alias("carried"), F.lead("hour").over(history).alias("next")
    )
    carried = hourly.where("carried > 0").select(
        "vendor_id", F.explode(F.sequence(F.col("hour") + HOUR, F.col("next"), F.lit(HOUR))).alias("at"), F.col("carried").alias("change")
    )
    steps = changes.union(carried).groupBy("vendor_id", hour, "at").agg(F.sum("change").alias("change"))
    load = F.sum("change").over(Window.partitionBy("vendor_id", "hour").orderBy("at")).alias("load")
    peak = F.max(F.struct("load", (-F.col("at")).alias("before"))).alias("peak")
    return (
        steps.select("vendor_id", "hour", "at", load).groupBy("vendor_id", "hour").agg(peak).where("peak.load > 0")
        .select(
            "vendor_id",
            F.timestamp_seconds("hour").alias("window_start"),
            F.col("peak.load").alias("peak_trips"),
            F.timestamp_seconds(-F.col("peak.before")).alias("peak_at"),
        )
    )


def run_vendor_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue per vendor over trip_records."""
    return vendor_daily_revenue(read_trip_records(spark, data_dir))


def run_route_trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travel times per route over trip_records."""
    return route_trip_times(read_trip_records(spark, data_dir))


def run_vendor_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly peak load per vendor over trip_records."""
    return vendor_peak_load(read_trip_records(spark, data_dir))


VENDOR_DAILY_REVENUE_SQL = """
SELECT vendor_id, CAST(pickup_ts AS DATE) AS pickup_day, count(*) AS trips,
       round(sum(fare_amount), 2) AS fares, round(sum(tip_amount), 2) AS tips,
       round(sum(tolls_amount), 2) AS tolls, round(sum(total_amount), 2) AS total
FROM (SELECT DISTINCT * EXCLUDE (seq) FROM trip_records)
GROUP BY ALL
"""

ROUTE_TRIP_TIMES_SQL = """
SELECT pu_location_id, do_location_id, count(*) AS trips, median(minutes) AS median_minutes,
       list_sort(list(minutes))[(9 * count(*) + 9) // 10] AS p90_minutes,
       count(*) FILTER (WHERE minutes >= 20) AS long_trips
FROM (SELECT *, date_diff('second', pickup_ts, dropoff_ts) // 60 AS minutes FROM trip_records WHERE dropoff_ts > pickup_ts)
GROUP BY ALL
"""

VENDOR_PEAK_LOAD_SQL = TIMED_TRIP_RECORDS_SQL + """
, spans AS (
  SELECT vendor_id, event_ms // 1000 AS b, event_ms // 1000 + date_diff('second', pickup_ts, dropoff_ts) AS e
  FROM timed WHERE vendor_id IS NOT NULL AND dropoff_ts > pickup_ts
), changes AS (
  SELECT vendor_id, b AS moment, 1 AS change FROM spans
  UNION ALL SELECT vendor_id, e, -1 FROM spans
  UNION ALL SELECT vendor_id, unnest(range(min(b) // 3600 * 3600, max(e) + 1, 3600)), 0 FROM spans GROUP BY vendor_id
), loads AS (
  SELECT vendor_id, moment, sum(change) OVER (PARTITION BY vendor_id ORDER BY moment) AS load FROM changes
)
SELECT vendor_id, to_timestamp(moment // 3600 * 3600) AS window_start, CAST(max(load) AS BIGINT) AS peak_trips,
       to_timestamp(-max((load, -moment))[2]) AS peak_at
FROM loads GROUP BY vendor_id, moment // 3600 HAVING max(load) > 0
"""
