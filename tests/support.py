"""Helpers shared by the tests: comparing Spark results with DuckDB SQL, and
building trip lines and tables from literal rows."""

from __future__ import annotations

import collections
import os

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("trip_records", "trip_lines", "feed_files", "events")


def spark_rows(df: DataFrame) -> list[tuple]:
    """Rows with instants as epoch microseconds and wall-clock values as text."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(field.dataType, (T.TimestampNTZType, T.DateType)):
            c = c.cast("string")
        cols.append(c.alias(field.name))
    return [tuple(r) for r in df.select(*cols).collect()]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[tuple], list[str]]:
    """Rows of `sql` over the tables of `data_dir`, normalised like `spark_rows`."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    rel = con.sql(sql)
    cols = []
    for name, typ in zip(rel.columns, rel.types):
        typ = str(typ)
        if typ.startswith("TIMESTAMP WITH"):
            cols.append(f'epoch_us("{name}")')
        elif typ == "TIMESTAMP":
            cols.append(f"strftime(\"{name}\", '%Y-%m-%d %H:%M:%S')")
        elif typ == "DATE":
            cols.append(f'CAST("{name}" AS VARCHAR)')
        else:
            cols.append(f'"{name}"')
    rows = [tuple(r) for r in con.sql(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()]
    return rows, list(rel.columns)


def assert_same_rows(df: DataFrame, sql: str, data_dir: str) -> None:
    """`df` holds exactly the rows of `sql` (as a multiset), with the same column names."""
    expected, columns = duckdb_rows(sql, data_dir)
    assert df.columns == columns
    got = collections.Counter(spark_rows(df))
    want = collections.Counter(expected)
    assert got == want, f"only in Spark: {list((got - want).items())[:5]}; only in SQL: {list((want - got).items())[:5]}"


def lines_frame(spark: SparkSession, text: str, source_file: str = "trips.csv") -> DataFrame:
    """A trip_lines-shaped table from literal text, one row per line, seq in line order."""
    rows = [(i * 10, source_file, line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "seq bigint, source_file string, line string")


def as_tuples(df: DataFrame) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def csv_rows(text: str) -> list[tuple]:
    """Expected report rows from literal CSV, numbers typed."""
    out = []
    for line in text.strip().split("\n"):
        out.append(tuple(int(v) if v.lstrip("-").isdigit() else v for v in line.split(",")))
    return sorted(out)
