"""Traffic speed per zone and hour of day, answered from stored hourly summaries.

A summary is a quantile sketch: a few kilobytes for however many trips, and
two sketches merge into one without their trips. So trips are read once, when
the hour they belong to is summarised; every later question, over any choice
of zones, dates or hours, reads the summaries only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import times
from farebox.plans.ingest import write_table
from farebox.session import work_path
from farebox.sources.tables import read_trip_records

# Items a sketch keeps per level. The error of a quantile's rank is about 0.3 % at 1,000.
SKETCH_SIZE = 1000
QUANTILES = {"slow_mph": 0.1, "median_mph": 0.5, "fast_mph": 0.9}


def speed_summaries(trips: DataFrame) -> DataFrame:
    """One row per pickup zone, date and clock hour: pu_location_id, pickup_day, hour_of_day, trips and the sketch `speeds`.

    Speed is miles per wall-clock hour. Trips with no distance, or that end no
    later than they begin, have none and are left out.
    """
    hours = times.trip_seconds(F.col("pickup_ts"), F.col("dropoff_ts")) / 3600
    moving = trips.where("trip_distance > 0 and dropoff_ts > pickup_ts").select(
        "pu_location_id",
        times.pickup_day(F.col("pickup_ts")).alias("pickup_day"),
        F.hour("pickup_ts").alias("hour_of_day"),
        (F.col("trip_distance") / hours).alias("mph"),
    )
    return moving.groupBy("pu_location_id", "pickup_day", "hour_of_day").agg(
        F.count(F.lit(1)).alias("trips"), F.kll_sketch_agg_double("mph", SKETCH_SIZE).alias("speeds")
    )


def speed_profile(summaries: DataFrame) -> DataFrame:
    """Slow, typical and fast speed per zone and hour of day, all dates of `summaries` together.

    `trips` is exact. Each speed is that of one of the trips, its rank within
    one hundredth of the tenth, half and nine tenths asked for.
    """
    merged = summaries.groupBy("pu_location_id", "hour_of_day").agg(
        F.sum("trips").alias("trips"), F.kll_merge_agg_double("speeds", SKETCH_SIZE).alias("speeds")
    )
    return merged.select(
        "pu_location_id",
        "hour_of_day",
        "trips",
        *[F.kll_sketch_get_quantile_double("speeds", F.lit(q)).alias(name) for name, q in QUANTILES.items()],
    )


def run_traffic_speed_profile(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Summarise trip_records into a new `store`, and answer from what is stored."""
    store = store or work_path(spark, "speed-summaries")
    write_table(speed_summaries(read_trip_records(spark, data_dir)), store)
    return speed_profile(spark.read.parquet(store))
