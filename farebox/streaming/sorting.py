"""Telling late trips from those in time, file by file, with many files in a trigger.

A stream's own watermark moves once per trigger, so it tells exactly which trips
came too late for their window only if every trigger reads a single file. A
trigger has a fixed cost, which a backlog of thousands of small files pays
thousands of times. Here a trigger takes many files, and each trip is compared
with the watermark that the files landed before its own had reached: the result
is that of one file per trigger, whatever the number.

The latest event time is carried from one trigger to the next in a table of its
own. Every trigger overwrites its own folders, so one run again after a stop
changes nothing. A stream that reads the trips in time afterwards has no late
ones to drop, and its watermark closes the same windows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox.operators import trips as trip_ops
from farebox.sources.tables import make_folder, path_exists
from farebox.sources.text_files import LANDING_ORDER

FILES_PER_TRIGGER = 2000


def with_file_watermark(trips: DataFrame, earlier: int | None) -> DataFrame:
    """Adds `file_watermark` to `trips`: the latest event time, in microseconds, of the files landed before the trip's.

    `earlier` is that of the files read before these. The running maximum is
    taken over one row per file.
    """
    latest = trips.groupBy(*LANDING_ORDER).agg(F.max(F.unix_micros("event_time")).alias("_latest"))
    before = Window.orderBy(*LANDING_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    mark = F.greatest(F.max("_latest").over(before), F.lit(earlier).cast("long"))
    return trips.join(F.broadcast(latest.select("_path", mark.alias("file_watermark"))), "_path")


def window_end_us(size: str) -> Column:
    """End of the `size` window of `event_time`, in microseconds."""
    return F.unix_micros(trip_ops.window_bounds(F.col("event_time"), size)[1])


def start_sorting(
    trips: DataFrame,
    columns: list[str],
    sorted_dir: str,
    checkpoint_dir: str,
    size: str,
    watermark_delay: str = "0 seconds",
    then: Callable[[DataFrame, int, int | None], None] | None = None,
) -> StreamingQuery:
    """Write `columns` of streaming `trips` below `sorted_dir`: `late` holds those too late for their `size` window, `in_time` the others.

    `trips` need `event_time` and the columns of `LANDING_ORDER`. `then` is
    called in every trigger with the trips in time, the trigger's number and
    the latest event time so far, in microseconds.
    """
    spark = trips.sparkSession
    make_folder(spark, f"{sorted_dir}/in_time")
    delay_us = F.expr(f"INTERVAL '{watermark_delay}'").cast("interval second").cast("bigint") * 1_000_000

    def sort_batch(batch: DataFrame, batch_id: int) -> None:
        before = f"{sorted_dir}/watermark/batch_id={batch_id - 1}"
        earlier = spark.read.parquet(before).first()[0] if path_exists(spark, before) else None
        batch = batch.persist()
        late = F.coalesce(window_end_us(size) <= F.col("file_watermark") - delay_us, F.lit(False))
        judged = with_file_watermark(batch, earlier).withColumn("_late", late)
        for name, condition in (("late", F.col("_late")), ("in_time", ~F.col("_late"))):
            judged.where(condition).select(*columns).write.mode("overwrite").parquet(f"{sorted_dir}/{name}/batch_id={batch_id}")
        latest = batch.agg(F.greatest(F.max(F.unix_micros("event_time")), F.lit(earlier).cast("long"))).first()[0]
        if then is not None:
            then(spark.read.parquet(f"{sorted_dir}/in_time/batch_id={batch_id}"), batch_id, latest)
        mark = spark.range(1).select(F.lit(latest).cast("long").alias("watermark_us"))
        mark.write.mode("overwrite").parquet(f"{sorted_dir}/watermark/batch_id={batch_id}")
        batch.unpersist()

    return (
        trips.writeStream.foreachBatch(sort_batch).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    )


def stream_sorted(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Streaming trips from a `folder` that a sorting query fills, such as `in_time`."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d").option("recursiveFileLookup", "true")
    return reader.parquet(folder)
