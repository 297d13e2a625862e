"""Trip time estimates: how near they come, and what they may rest on."""

from __future__ import annotations

import math
import statistics

from pyspark.sql import functions as F

from farebox.plans.estimates import PRIOR_TRIPS, run_trip_time_estimates, trip_time_estimates
from farebox.sources.tables import read_trip_records


def _trips(spark, rows):
    frame = spark.createDataFrame(rows, "seq long, rate_code int, pu_location_id int, do_location_id int, minutes double")
    begin = F.lit("2019-11-05 10:00:00").cast("timestamp_ntz")
    return frame.select("*", begin.alias("pickup_ts"), (begin + F.make_dt_interval(mins=F.col("minutes").cast("int"))).alias("dropoff_ts"))


def test_rare_routes_lean_on_their_zone_rate_and_all_trips(spark):
    finished = [(i, 1, 1, 2, 10.0) for i in range(30)] + [(i, 1, 3, 2, 40.0) for i in range(30)]
    finished += [(90, None, 9, 9, 20.0), (91, 1, 1, 2, 0.0), (92, 1, 1, 2, -5.0), (93, 1, 1, 2, 1440.0)]
    starting = [(1, 1, 1, 2, 5.0), (2, 1, 1, 77, 5.0), (3, 1, 88, 77, 5.0), (4, 5, 88, 77, 5.0), (5, None, 9, 9, 5.0), (6, 1, 1, 2, -9.0)]
    got = {r.seq: math.log(r.estimated_minutes) for r in trip_time_estimates(_trips(spark, finished), _trips(spark, starting)).collect()}
    low, high, odd = (math.log(m) for m in (10, 40, 20))
    lean = lambda total, n, above: (total + PRIOR_TRIPS * above) / (n + PRIOR_TRIPS)
    overall = (30 * low + 30 * high + odd) / 61
    rate = lean(30 * low + 30 * high, 60, overall)
    zone = lean(30 * low, 30, rate)
    unknown = lean(odd, 1, lean(odd, 1, lean(odd, 1, overall)))
    want = {1: lean(30 * low, 30, zone), 2: zone, 3: rate, 4: overall, 5: unknown, 6: lean(30 * low, 30, zone)}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-5 for k in want)


def test_nothing_finished_gives_null_estimates(spark):
    trips = _trips(spark, [(1, 1, 1, 2, 5.0)])
    assert [tuple(r) for r in trip_time_estimates(trips.limit(0), trips).collect()] == [(1, None)]
    assert trip_time_estimates(trips, trips.limit(0)).count() == 0


def test_next_day_error_is_well_below_that_of_the_median(spark, sf001):
    trips = read_trip_records(spark, sf001).withColumn("minutes", F.expr("(unix_micros(timestamp(dropoff_ts)) - unix_micros(timestamp(pickup_ts))) / 6e7"))
    rows = trips.select("seq", "minutes", F.expr("dropoff_ts < timestamp_ntz'2019-11-07'").alias("finished")).collect()
    usual = statistics.median(r.minutes for r in rows if r.finished and 0 < r.minutes < 1440)
    minutes = {r.seq: r.minutes for r in rows}
    estimates = {r.seq: r.estimated_minutes for r in run_trip_time_estimates(spark, sf001).collect()}
    assert len(estimates) == trips.where("pickup_ts >= timestamp_ntz'2019-11-07'").count()
    judged = [k for k in estimates if 0 < minutes[k] < 1440]
    assert sum(abs(estimates[k] - minutes[k]) for k in judged) <= 0.85 * sum(abs(usual - minutes[k]) for k in judged)
