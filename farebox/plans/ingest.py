"""Ingest of the raw trip feed (the trip_lines table): field splitting,
decoding, the typed trips table, and quarantine and validation reports.

Every query reads each line once in a single narrow stage; only the
per-file summary shuffles, and that after map-side combining to one row per
file and partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import fields as fld
from farebox.operators import decode
from farebox.session import work_path
from farebox.sources.tables import read_trip_lines


def decode_int_fields(lines: DataFrame) -> DataFrame:
    """seq with vendor, passengers and rate code as integers (null when absent or malformed)."""
    parts = fld.split_fields(F.col("line"))
    return lines.select(
        "seq",
        *[fld.decode_int(fld.field(parts, i)).alias(name) for i, name in fld.INT_FIELDS.items()],
    )


def decode_time_fields(lines: DataFrame) -> DataFrame:
    """seq with pickup and drop-off as wall-clock times (null when absent or malformed)."""
    parts = fld.split_fields(F.col("line"))
    return lines.select(
        "seq",
        *[fld.decode_time(fld.field(parts, i)).alias(name) for i, name in fld.TIME_FIELDS.items()],
    )


def invalid_lines_by_file(lines: DataFrame) -> DataFrame:
    """Per source file: all lines, and lines each report would reject."""
    parts = fld.split_fields(F.col("line"))
    bad_airport = ~fld.all_valid(fld.decoded_fields(parts, fld.AIRPORT_FIELDS))
    bad_long = ~fld.all_valid(fld.decoded_fields(parts, fld.LONG_TRIP_FIELDS))
    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(bad_airport, F.lit(1))).alias("invalid_airport"),
        F.count(F.when(bad_long, F.lit(1))).alias("invalid_long_trip"),
    )


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write `df` as Parquet at `path`; by default `path` must not exist yet."""
    df.write.mode(mode).parquet(path)


def run_split_trip_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """First six positional fields of every line of trip_lines."""
    return decode.split_fields(read_trip_lines(spark, data_dir))


def run_decode_int_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer fields of every line of trip_lines."""
    return decode_int_fields(read_trip_lines(spark, data_dir))


def run_decode_time_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time fields of every line of trip_lines."""
    return decode_time_fields(read_trip_lines(spark, data_dir))


def run_decode_trips(spark: SparkSession, data_dir: str, output: str | None = None, on_error: str = "drop") -> DataFrame:
    """Decode trip_lines into the typed trips table, write it, and read it back."""
    output = output or work_path(spark, "decoded_trips")
    write_table(decode.decode_trips(read_trip_lines(spark, data_dir), on_error=on_error), output)
    return spark.read.parquet(output)


def run_invalid_trip_lines(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Quarantine the lines the airport report cannot use, write them, and read them back."""
    output = output or work_path(spark, "quarantined_lines")
    write_table(decode.invalid_lines(read_trip_lines(spark, data_dir)), output)
    return spark.read.parquet(output)


def run_invalid_lines_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file, lines each report would reject."""
    return invalid_lines_by_file(read_trip_lines(spark, data_dir))


# DuckDB statements over the trip_lines view. Pieces come from
# string_split (1-based lists); the shapes match farebox.functions.fields.
_PARTS = "string_split(line, ',')"


def int_sql(index: int) -> str:
    """DuckDB: integer at 0-based `index` of column `line`, null when absent or malformed."""
    piece = f"{_PARTS}[{index + 1}]"
    return f"CASE WHEN regexp_full_match({piece}, '[+-]?[0-9]+') THEN TRY_CAST({piece} AS INTEGER) END"


def time_sql(index: int) -> str:
    """DuckDB: wall-clock time at 0-based `index` of column `line`, null when absent or malformed."""
    piece = f"{_PARTS}[{index + 1}]"
    return (
        f"CASE WHEN regexp_full_match({piece}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({piece}, '%Y-%m-%d %H:%M:%S') END"
    )


def valid_sql(used: tuple[int, ...]) -> str:
    """DuckDB: true when every field in `used` decodes."""
    return " AND ".join(
        f"({time_sql(i) if i in fld.TIME_FIELDS else int_sql(i)}) IS NOT NULL" for i in used
    )


SPLIT_TRIP_FIELDS_SQL = f"""
SELECT seq, CAST(len({_PARTS}) AS INTEGER) AS n_fields,
       {_PARTS}[1] AS field_0, {_PARTS}[2] AS field_1, {_PARTS}[3] AS field_2,
       {_PARTS}[4] AS field_3, {_PARTS}[5] AS field_4, {_PARTS}[6] AS field_5
FROM trip_lines
"""

DECODE_INT_FIELDS_SQL = f"""
SELECT seq, {int_sql(0)} AS vendor_id, {int_sql(3)} AS passenger_count, {int_sql(5)} AS rate_code
FROM trip_lines
"""

DECODE_TIME_FIELDS_SQL = f"""
SELECT seq, {time_sql(1)} AS pickup_ts, {time_sql(2)} AS dropoff_ts
FROM trip_lines
"""

DECODE_TRIPS_SQL = f"""
SELECT seq, source_file, {int_sql(0)} AS vendor_id, {time_sql(1)} AS pickup_ts, {time_sql(2)} AS dropoff_ts,
       {int_sql(3)} AS passenger_count, {int_sql(5)} AS rate_code
FROM trip_lines
WHERE {valid_sql(fld.AIRPORT_FIELDS)}
"""

INVALID_TRIP_LINES_SQL = f"""
SELECT seq, source_file, line, NOT ({valid_sql(fld.LONG_TRIP_FIELDS)}) AS bad_for_long_trip
FROM trip_lines
WHERE NOT ({valid_sql(fld.AIRPORT_FIELDS)})
"""

INVALID_LINES_BY_FILE_SQL = f"""
SELECT source_file, count(*) AS lines,
       count(*) FILTER (WHERE NOT ({valid_sql(fld.AIRPORT_FIELDS)})) AS invalid_airport,
       count(*) FILTER (WHERE NOT ({valid_sql(fld.LONG_TRIP_FIELDS)})) AS invalid_long_trip
FROM trip_lines
GROUP BY source_file
"""
