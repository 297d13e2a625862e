"""Trip times told to riders at pickup, learned from finished trips.

Trips are summed up once per rate, pickup zone and drop-off zone, and those
few rows give a typical time at every level from all trips down to one route.
A level with few trips leans on the level above it, so a rare route is judged
by its pickup zone and a zone never seen by its rate. The clock hour and the
vendor are not used: they did not lower the error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import times
from farebox.session import written
from farebox.sources.tables import read_trip_records

LEVELS = [["rate_code"], ["rate_code", "pu_location_id"], ["rate_code", "pu_location_id", "do_location_id"]]
# A level's own trips weigh as much as the level above once there are this many.
PRIOR_TRIPS = 10
LONGEST_SECONDS = 24 * 3600
# Logarithms are summed as whole millionths, which gives the same sum in any order.
UNITS = 1_000_000


def _same(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Join condition under which unknown values match each other."""
    condition = F.lit(True)
    for key in keys:
        condition = condition & left[key].eqNullSafe(right[f"_{key}"])
    return condition


def typical_times(finished: DataFrame) -> tuple[float | None, list[DataFrame]]:
    """Logarithm of the typical minutes of all trips (None without any), and of those at each level.

    A level's table has its keys with a leading underscore and `log_minutes`.
    Trips that end no later than they begin or last a day or more are left out.
    """
    seconds = times.trip_seconds(F.col("pickup_ts"), F.col("dropoff_ts"))
    units = F.round(F.log(seconds / 60) * UNITS).cast("long")
    routes = written(
        finished.where((seconds > 0) & (seconds < LONGEST_SECONDS))
        .groupBy(*LEVELS[-1])
        .agg(F.count(F.lit(1)).alias("trips"), F.sum(units).alias("units")),
        "route-sums",
    )
    overall = routes.agg(F.sum("units") / F.sum("trips") / UNITS).first()[0]
    tables: list[DataFrame] = []
    for depth, keys in enumerate(LEVELS):
        sums = routes.groupBy(*keys).agg(F.sum("trips").alias("trips"), F.sum("units").alias("units"))
        above = F.lit(overall).cast("double")
        if depth:
            parent = tables[-1].withColumnRenamed("log_minutes", "above")
            sums, above = sums.join(parent, _same(sums, parent, LEVELS[depth - 1])), F.col("above")
        leaning = (F.col("units") / UNITS + PRIOR_TRIPS * above) / (F.col("trips") + PRIOR_TRIPS)
        tables.append(sums.select(*[sums[key].alias(f"_{key}") for key in keys], leaning.alias("log_minutes")))
    return overall, tables


def trip_time_estimates(finished: DataFrame, starting: DataFrame) -> DataFrame:
    """seq and estimated_minutes for every trip of `starting`, learned from `finished`.

    An estimate depends on the trip's rate and zones only. Without any usable
    finished trip all estimates are null.
    """
    overall, levels = typical_times(finished)
    trips, known = starting.select("seq", *LEVELS[-1]), [F.lit(overall).cast("double")]
    for depth, (keys, table) in enumerate(zip(LEVELS, levels, strict=True)):
        # Written and read back, each table's size is known before the join is planned.
        table = written(table.withColumnRenamed("log_minutes", f"_log{depth}"), "typical-times")
        trips = trips.join(table, _same(trips, table, keys), "left").drop(*[f"_{key}" for key in keys])
        known.insert(0, F.col(f"_log{depth}"))
    return trips.select("seq", F.exp(F.coalesce(*known)).alias("estimated_minutes"))


def run_trip_time_estimates(spark: SparkSession, data_dir: str, day: str = "2019-11-07") -> DataFrame:
    """Estimates for the trips of trip_records that start on `day` or later, from those that ended before it."""
    trips = read_trip_records(spark, data_dir)
    midnight = F.lit(day).cast("timestamp_ntz")
    return trip_time_estimates(trips.where(F.col("dropoff_ts") < midnight), trips.where(F.col("pickup_ts") >= midnight))
