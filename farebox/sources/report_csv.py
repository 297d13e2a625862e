"""Report output as one headerless, unquoted CSV file.

A report is small (one row per vendor and window), so it is gathered into
a single partition after the aggregation has run at full parallelism
(`repartition(1)` adds a shuffle of the small result; `coalesce(1)` would
instead pull the final aggregation itself into one task). Rows are sorted
for a stable file. Writing replaces any earlier output at the same path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_report_csv(report: DataFrame, path: str, sort_by: tuple[str, ...] | None = None) -> None:
    """Write `report` to `path` as a folder holding exactly one CSV data file."""
    ordered = report.repartition(1).sortWithinPartitions(*(sort_by or report.columns[:2]))
    (
        ordered.write.mode("overwrite")
        .option("header", "false")
        .option("quote", "")
        .option("escapeQuotes", "false")
        .csv(path)
    )


def read_report_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a report CSV folder back with the given DDL `schema`."""
    return spark.read.schema(schema).option("header", "false").option("mode", "FAILFAST").csv(path)
