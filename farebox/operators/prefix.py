"""Running maximum or sum in arrival order, computed in parallel.

Per-record event-time processing asks, for every row, for the largest value
among the rows that arrived before it; numbering files in arrival order
asks for a running count. A window function ordered over the whole table
would pull every row into one task. Instead:

1. Range-partition the rows on the order columns and sort each partition.
   Range partitioning samples the keys, so slices are balanced even when the
   keys are dense in one place, and adaptive execution merges neighbouring
   ranges until each slice is about its advisory partition size (it starts
   from `spark.sql.adaptive.coalescePartitions.initialPartitionNum`, or the
   shuffle partition count, which a large input needs set high enough). The sorted slices are checkpointed into the
   shared checkpoint folder: both passes below then see exactly the same
   slices, and a lost executor never forces a re-sort.
2. Aggregate each slice (one row per slice) and, over that tiny table,
   combine all earlier slices: the slice's carry-in.
3. Join the carry-in to its slice (broadcast; the table has one row per
   slice) and finish inside each partition with a vectorised cumulative
   maximum or sum over Arrow batches.

Work and memory per task stay proportional to one slice at any scale.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.session import checkpointed

_KINDS = ("max", "sum")
# Stands for "nothing yet" in a running maximum.
_LEAST = -(2**63)


def _cumulative(specs: list[tuple[str, str, str, bool]]):
    """Finishes each slice: `specs` holds (value, out, kind, inclusive) per output."""

    def run(batches):
        carried = None
        for pdf in batches:
            if carried is None and not pdf.empty:
                carried = []
                for i in range(len(specs)):
                    carried.append(int(pdf[f"_carry{i}"].iloc[0]))
            outputs = {}
            for i, (value, out, kind, inclusive) in enumerate(specs):
                if pdf.empty:
                    outputs[out] = pd.array([], dtype="Int64")
                    continue
                step = np.maximum.accumulate if kind == "max" else np.cumsum
                vals = pdf[f"_value{i}"].to_numpy(dtype="int64")
                running = step(np.concatenate((np.array([carried[i]], "int64"), vals)))
                picked = running[1:] if inclusive else running[:-1]
                carried[i] = running[-1]
                result = pd.array(picked, dtype="Int64")
                if kind == "max":
                    result[picked == _LEAST] = pd.NA
                outputs[out] = result
            yield pdf.drop(columns=[f"{name}{i}" for i in range(len(specs)) for name in ("_carry", "_value")]).assign(**outputs)

    return run


def running_aggregates(
    df: DataFrame,
    order_by: list[str],
    specs: list[tuple[str, str, str, bool]],
    slices: int | None = None,
) -> DataFrame:
    """Adds one bigint column per (value, out, kind, inclusive) in `specs`, in one pass.

    `out` is the `kind` ("max" or "sum") of bigint `value` over the rows
    before it in `order_by` order (which must be unique per row); with
    `inclusive` the row itself counts. Null values never count; a running
    maximum is null while nothing has counted yet, a running sum is 0.
    """
    for _, _, kind, _ in specs:
        if kind not in _KINDS:
            raise ValueError(f"kind must be one of {_KINDS}")
    # Without a fixed count, adaptive execution merges neighbouring ranges up to
    # its advisory partition size, so slices are sized by bytes, not by setting.
    ranged = df.repartitionByRange(slices, *order_by) if slices else df.repartitionByRange(*order_by)
    ranged = checkpointed(ranged.sortWithinPartitions(*order_by))
    ranged = ranged.withColumn("_slice", F.spark_partition_id())
    totals = [
        (F.max(value) if kind == "max" else F.sum(value)).alias(f"_total{i}")
        for i, (value, _, kind, _) in enumerate(specs)
    ]
    per_slice = ranged.groupBy("_slice").agg(*totals)
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carries = [
        (F.max(f"_total{i}") if kind == "max" else F.sum(f"_total{i}")).over(earlier).alias(f"_carry{i}")
        for i, (_, _, kind, _) in enumerate(specs)
    ]
    carry = per_slice.select("_slice", *carries)
    # Bigints with nulls would reach Python as floats and lose digits, so nulls are replaced first.
    filled = [
        F.coalesce(F.col(column).cast("bigint"), F.lit(_LEAST if kind == "max" else 0)).alias(f"{name}{i}")
        for i, (value, _, kind, _) in enumerate(specs)
        for name, column in (("_carry", f"_carry{i}"), ("_value", value))
    ]
    staged = ranged.join(F.broadcast(carry), "_slice", "left").select(
        *df.columns, *filled
    )
    schema = T.StructType(
        list(df.schema.fields) + [T.StructField(out, T.LongType(), True) for _, out, _, _ in specs]
    )
    return staged.mapInPandas(_cumulative(specs), schema)


def running_aggregate(
    df: DataFrame,
    order_by: list[str],
    value: str,
    out: str,
    kind: str = "max",
    inclusive: bool = False,
    slices: int | None = None,
) -> DataFrame:
    """Adds bigint `out`: the `kind` ("max" or "sum") of bigint `value` over earlier rows."""
    return running_aggregates(df, order_by, [(value, out, kind, inclusive)], slices)


def running_max(df: DataFrame, order_by: list[str], value: str, out: str, inclusive: bool = False) -> DataFrame:
    """Adds `out`, the maximum of `value` over earlier rows (null before any)."""
    return running_aggregate(df, order_by, value, out, "max", inclusive)


def row_number(df: DataFrame, order_by: list[str], out: str) -> DataFrame:
    """Adds `out`, the 1-based position of each row in `order_by` order."""
    numbered = running_aggregate(df.withColumn("_one", F.lit(1).cast("bigint")), order_by, "_one", out, "sum", True)
    return numbered.drop("_one")
