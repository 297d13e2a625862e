"""Places of regular-expression matches, as native column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def located(text: Column, pattern: Column, measure: Callable[[Column], Column] = F.length) -> Column:
    """Every match of `pattern` in `text`, left to right, as (start, end, text).

    The text between matches and the matches themselves are measured in turn,
    by default in code points, and their sums are the places.
    """
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match")
    )
    found = "array<struct<start: long, end: long, text: string>>"
    zero = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(found).alias("found"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + measure(part["gap"])
        end = start + F.coalesce(measure(part["match"]), F.lit(0))
        span = F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"), part["match"].alias("text"))
        more = F.when(part["match"].isNull(), state["found"]).otherwise(F.concat(state["found"], F.array(span)))
        return F.struct(end.cast("long").alias("at"), more.cast(found).alias("found"))

    return F.aggregate(parts, zero, step)["found"]
