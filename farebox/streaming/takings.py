"""Live takings: hourly trips and dollars per vendor from trip files as they land.

Two streaming queries follow each other, many files per trigger:

* the sorting query keeps every trip, those in time and those too late for
  their hour by the files landed before their own, so that late ones can be
  billed afterwards. It also picks the trips to count, each once: a copy of a
  trip falls into the same hour, so only the trips of hours still open are
  carried on to the next trigger, never the whole history;
* the takings query adds up the trips picked and appends an hour when the
  watermark passes its end. Its state holds one row per vendor and open hour.

Every trigger overwrites its own folders, so one run again after a stop
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox.functions import times
from farebox.operators.decode import keep_rows
from farebox.plans.archive import TRIP_FIELDS, decode_all_fields
from farebox.sources.tables import make_folder, path_exists
from farebox.sources.text_files import LANDING_ORDER
from farebox.streaming.sorting import FILES_PER_TRIGGER, start_sorting, stream_sorted, window_end_us
from farebox.streaming.table_reports import run_to_end, stream_settings

HOUR = "1 hour"
TRIP_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in TRIP_FIELDS.items())
TAKINGS_SCHEMA = "vendor_id int, window_start timestamp, trips long, total double"


def stream_whole_trips(spark: SparkSession, input_dir: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Streaming trips with all their fields, `event_time` and their file's place in `LANDING_ORDER`, from files landing in `input_dir`.

    Unusable lines and trips without a vendor are skipped.
    """
    lines = (
        spark.readStream.option("maxFilesPerTrigger", files_per_trigger).option("maxFileAge", "36500d")
        .text(input_dir, lineSep="\n").select(
            F.col("_metadata.file_modification_time").alias("_landed"),
            F.col("_metadata.file_name").alias("source_file"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("value").alias("line"),
        )
    )
    trips = keep_rows(decode_all_fields(lines, keep=tuple(LANDING_ORDER)), "valid").where("vendor_id is not null")
    return trips.withColumn("event_time", times.event_time(F.col("pickup_ts")))


def start_takings(trips: DataFrame, output_dir: str, checkpoint_dir: str, state_partitions: int | None = None) -> StreamingQuery:
    """Append the takings of every closed hour of streaming `trips`, each trip given once, to `output_dir`."""
    timed = trips.withColumn("event_time", times.event_time(F.col("pickup_ts"))).withWatermark("event_time", "0 seconds")
    takings = timed.groupBy("vendor_id", F.window("event_time", HOUR).alias("window")).agg(
        F.count(F.lit(1)).alias("trips"), F.round(F.sum("total_amount"), 2).alias("total")
    )
    writer = (
        takings.select("vendor_id", F.col("window.start").alias("window_start"), "trips", "total")
        .writeStream.outputMode("append").format("parquet").option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True)
    )
    with stream_settings(trips.sparkSession, state_partitions):
        return writer.start()


def start_sorting_trips(trips: DataFrame, sorted_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Sort streaming `trips` below `sorted_dir` into `late` and `in_time`, and put those to count, each once, into `counted`."""
    spark = trips.sparkSession
    make_folder(spark, f"{sorted_dir}/counted")

    def pick_new(in_time: DataFrame, batch_id: int, latest: int | None) -> None:
        before = f"{sorted_dir}/open/batch_id={batch_id - 1}"
        copies = in_time.withColumn("new", F.lit(True))
        if path_exists(spark, before):
            copies = copies.unionByName(spark.read.parquet(before).withColumn("new", F.lit(False)))
        once = copies.groupBy(*TRIP_FIELDS).agg(F.min("new").alias("new")).persist()
        once.where("new").drop("new").write.mode("overwrite").parquet(f"{sorted_dir}/counted/batch_id={batch_id}")
        still_open = once.withColumn("event_time", times.event_time(F.col("pickup_ts"))).where(window_end_us(HOUR) > F.lit(latest).cast("long"))
        still_open.select(*TRIP_FIELDS).write.mode("overwrite").parquet(f"{sorted_dir}/open/batch_id={batch_id}")
        once.unpersist()

    return start_sorting(trips, list(TRIP_FIELDS), sorted_dir, checkpoint_dir, HOUR, then=pick_new)


def run_takings_job(spark: SparkSession, input_dir: str, output_dir: str, checkpoint_dir: str, files_per_trigger: int = FILES_PER_TRIGGER) -> None:
    """Bring takings and sorted trips up to date with the files in `input_dir`.

    Run it again with the same folders when more files have landed, or after a
    stop: each file is read once, each hour appended once. `output_dir` gets
    the folders `takings` and `trips`.
    """
    trips = stream_whole_trips(spark, input_dir, files_per_trigger)
    run_to_end(start_sorting_trips(trips, f"{output_dir}/trips", f"{checkpoint_dir}/sorting"))
    counted = stream_sorted(spark, f"{output_dir}/trips/counted", TRIP_SCHEMA)
    run_to_end(start_takings(counted, f"{output_dir}/takings", f"{checkpoint_dir}/takings"))


def read_takings(spark: SparkSession, output_dir: str) -> DataFrame:
    """Takings of all closed hours: vendor_id, window_start, trips and total dollars."""
    return spark.read.schema(TAKINGS_SCHEMA).parquet(f"{output_dir}/takings")


def unbilled_trips(spark: SparkSession, output_dir: str) -> DataFrame:
    """Late trips that the takings lack, each once.

    A counted trip can be sent again after its hour has closed. That copy is
    late too, but has been billed, so a trip counts only if none of its copies
    came in time. Only trips picked up in the same second as a late one are compared.
    """
    late = spark.read.parquet(f"{output_dir}/trips/late").select(*TRIP_FIELDS).withColumn("late", F.lit(True))
    moments = late.select("pickup_ts").distinct()
    in_time = spark.read.parquet(f"{output_dir}/trips/in_time").select(*TRIP_FIELDS).join(moments, "pickup_ts", "left_semi")
    copies = late.unionByName(in_time.withColumn("late", F.lit(False))).groupBy(*TRIP_FIELDS)
    return copies.agg(F.min("late").alias("late")).where("late").drop("late")
