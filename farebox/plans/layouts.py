"""Loading trip files whose column order differs from file to file.

Every file's first line names its columns. The positions of the columns the
reports need are read from it once per file, joined to the file's lines by
name, and each line is decoded at its own file's positions. The table of
positions has one row per file; it is written first, so that Spark broadcasts
it while it is small and shuffles the lines only if it must.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import fields as fld
from farebox.operators.decode import keep_rows
from farebox.plans.ingest import write_table
from farebox.session import written
from farebox.sources.text_files import scan_lines

# Trip columns and the header names they are delivered under, in lower case.
HEADER_NAMES = {
    "vendor_id": "vendorid",
    "pickup_ts": "tpep_pickup_datetime",
    "dropoff_ts": "tpep_dropoff_datetime",
    "passenger_count": "passenger_count",
    "rate_code": "ratecodeid",
}


def header_positions(headers: DataFrame) -> DataFrame:
    """Per header `line`: the 0-based position of each trip column, and `usable`, whether each is named exactly once.

    Case does not matter.
    """
    names = fld.split_fields(F.lower("line"))
    once = F.lit(True)
    for name in HEADER_NAMES.values():
        once = once & (F.size(names) - F.size(F.array_remove(names, name)) == 1)
    positions = [(F.array_position(names, name) - 1).cast("int").alias(f"at_{column}") for column, name in HEADER_NAMES.items()]
    return headers.select("*", *positions, once.alias("usable"))


def decode_by_header(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Typed trips of `lines` (source_file, line_no, line), each file read by its row of `header_positions`.

    Lines with an unusable field, and all lines of a file without a usable
    header, give no row.
    """
    usable = headers.where("usable").drop("line", "usable")
    parts = fld.split_fields(F.col("line"))
    times = fld.TIME_FIELDS.values()
    decoded = {c: (fld.decode_time if c in times else fld.decode_int)(F.get(parts, F.col(f"at_{c}"))) for c in HEADER_NAMES}
    valid = fld.all_valid(dict(enumerate(decoded.values())))
    typed = lines.where("line_no > 1").join(usable, "source_file").select(
        "source_file", "line_no", *[value.alias(name) for name, value in decoded.items()], valid.alias("valid")
    )
    return keep_rows(typed, "valid")


def load_mixed_layouts(spark: SparkSession, input_path: str, table: str, unreadable: str) -> DataFrame:
    """Load every trip file under `input_path` into a new typed `table`; returns the table.

    Files without a usable header are listed at `unreadable` with their first
    line. File names must be unique below `input_path`; neither output may exist yet.
    """
    lines = scan_lines(spark, input_path)
    headers = written(header_positions(lines.where("line_no = 1").drop("line_no")), "file-headers")
    write_table(headers.where("not usable").select("source_file", F.col("line").alias("header")), unreadable)
    write_table(decode_by_header(lines, headers), table)
    return spark.read.parquet(table)
