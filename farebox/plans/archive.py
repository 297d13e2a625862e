"""Loading delivered lines into a full-width trip archive.

Every line ends up in one of three places: the archive, the quarantine, or
nowhere because it repeats an archived trip. Decoding is one projection of
native expressions; only usable trips are shuffled, on all of their values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import fields as fld
from farebox.plans.ingest import int_sql, time_sql, write_table
from farebox.session import work_path, written
from farebox.sources.tables import read_trip_lines

# Columns of a trip line in field order, with their types.
TRIP_FIELDS = {
    "vendor_id": "int",
    "pickup_ts": "timestamp_ntz",
    "dropoff_ts": "timestamp_ntz",
    "passenger_count": "int",
    "trip_distance": "double",
    "rate_code": "int",
    "store_and_fwd_flag": "string",
    "pu_location_id": "int",
    "do_location_id": "int",
    "payment_type": "int",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
}
# Fields that may be empty, which gives null.
OPTIONAL = ("vendor_id", "passenger_count", "rate_code", "store_and_fwd_flag", "payment_type", "congestion_surcharge")
NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def _decoded(text: Column, kind: str) -> Column:
    if kind == "int":
        return fld.decode_int(text)
    if kind == "timestamp_ntz":
        return fld.decode_time(text)
    if kind == "double":
        return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.when(text != "", text)


def decode_all_fields(lines: DataFrame, keep: tuple[str, ...] = ("seq", "source_file", "line")) -> DataFrame:
    """The `keep` columns with all trip columns and `valid`, whether the line is a whole trip."""
    parts = fld.split_fields(F.regexp_replace("line", r"\r\z", ""))
    columns, valid = [], F.lit(True)
    for index, (name, kind) in enumerate(TRIP_FIELDS.items()):
        text = fld.field(parts, index)
        value = _decoded(text, kind)
        columns.append(value.alias(name))
        usable = value.isNotNull() | (text == "") if name in OPTIONAL else value.isNotNull()
        valid = valid & F.coalesce(usable, F.lit(False))
    return lines.select(*keep, *columns, valid.alias("valid"))


def archive_trips(lines: DataFrame, archive: str, quarantine: str) -> DataFrame:
    """Write the trips of `lines` to `archive` and unusable lines to `quarantine`; returns the archive.

    Of lines equal in all trip columns the one with the smallest seq stays.
    Neither path may exist yet. The lines are read and decoded once, into a
    table that keeps the text of unusable lines only; both outputs come from it.
    """
    decoded = decode_all_fields(lines).withColumn("line", F.when(~F.col("valid"), F.col("line")))
    decoded = written(decoded, "decoded-lines")
    write_table(decoded.where("not valid").select("seq", "source_file", "line"), quarantine)
    once = decoded.where("valid").groupBy(*TRIP_FIELDS).agg(F.min("seq").alias("seq")).select("seq", *TRIP_FIELDS)
    write_table(once, archive)
    return lines.sparkSession.read.parquet(archive)


def run_trip_archive_job(
    spark: SparkSession, data_dir: str, archive: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Load all of trip_lines into a new archive, each trip once."""
    archive = archive or work_path(spark, "trip-archive")
    return archive_trips(read_trip_lines(spark, data_dir), archive, quarantine or work_path(spark, "trip-quarantine"))


def _value_sql(index: int, kind: str) -> str:
    """DuckDB: value of the field at 0-based `index` of column `line`, null when unreadable."""
    piece = f"string_split(line, ',')[{index + 1}]"
    if kind == "double":
        return f"CASE WHEN regexp_full_match({piece}, '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST({piece} AS DOUBLE) END"
    return {"int": int_sql(index), "timestamp_ntz": time_sql(index), "string": f"nullif({piece}, '')"}[kind]


_VALUES = ", ".join(f"{_value_sql(i, kind)} AS {name}" for i, (name, kind) in enumerate(TRIP_FIELDS.items()))
_USABLE = " AND ".join(
    f"({name} IS NOT NULL" + (f" OR string_split(line, ',')[{i + 1}] = '')" if name in OPTIONAL else ")")
    for i, name in enumerate(TRIP_FIELDS)
)
TRIP_ARCHIVE_SQL = f"""
SELECT min(seq) AS seq, {', '.join(TRIP_FIELDS)}
FROM (SELECT seq, line, {_VALUES} FROM (SELECT seq, regexp_replace(line, '\\r$', '') AS line FROM trip_lines))
WHERE {_USABLE}
GROUP BY ALL
"""
