"""Decoding raw trip lines into typed trips.

A line is usable for a report when every field that report reads exists
and parses (see `farebox.functions.fields`); other fields are never looked
at, so extra trailing fields or junk in unused positions are harmless. Two
error policies:

* "drop": unusable lines give no row (they can be listed separately with
  `invalid_lines`);
* "raise": any unusable line fails the job before anything is written. The
  check is a short-circuiting scan that stops at the first bad line found.

Decoding is a single projection: split once, decode the used positions,
filter. It runs inside the scan's code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions import fields as fld

ON_ERROR = ("drop", "raise")


class InvalidTripLineError(ValueError):
    """Raised in strict mode when a line lacks or garbles a field the job reads."""


def _fields(line_col: str) -> Column:
    return fld.split_fields(F.col(line_col))


def split_fields(lines: DataFrame, keep: tuple[str, ...] = ("seq",), line_col: str = "line", n: int = 6) -> DataFrame:
    """`keep` columns, the piece count and the first `n` pieces as text."""
    parts = _fields(line_col)
    return lines.select(
        *keep,
        F.size(parts).alias("n_fields"),
        *[fld.field(parts, i).alias(f"field_{i}") for i in range(n)],
    )


def keep_rows(df: DataFrame, flag: str) -> DataFrame:
    """Rows of `df` whose boolean column `flag` is true, without that column.

    A filter over decoded columns would be pushed below the projection that
    decodes them, and the filter evaluates each decoder separately, so every
    line would be split and decoded several times. Exploding a zero- or
    one-element array keeps the decision inside the projection, where shared
    subexpressions are evaluated once per row.
    """
    row = F.struct(*[F.col(c) for c in df.columns if c != flag])
    return df.select(F.explode(F.when(F.col(flag), F.array(row))).alias("_kept")).select("_kept.*")


def decode_columns(
    lines: DataFrame,
    used: tuple[int, ...] = fld.AIRPORT_FIELDS,
    keep: tuple[str, ...] = ("seq",),
    line_col: str = "line",
) -> DataFrame:
    """`keep` columns, one decoded column per used field (null when unusable) and `valid`."""
    decoded = fld.decoded_fields(_fields(line_col), used)
    named = [
        decoded[i].alias(fld.TIME_FIELDS.get(i) or fld.INT_FIELDS[i]) for i in sorted(decoded)
    ]
    return lines.select(*keep, *named, fld.all_valid(decoded).alias("valid"))


def check_lines(
    lines: DataFrame,
    used: tuple[int, ...] = fld.AIRPORT_FIELDS,
    where: tuple[str, ...] = ("seq",),
    line_col: str = "line",
) -> None:
    """Raise `InvalidTripLineError` naming the first unusable line found.

    `where` names the columns that locate a line in the message (such as
    seq, or file and line number). The scan stops at the first bad line.
    """
    parts = _fields(line_col)
    flagged = lines.select(*where, line_col, (~fld.all_valid(fld.decoded_fields(parts, used))).alias("_bad"))
    bad = keep_rows(flagged, "_bad").limit(1)
    found = bad.select(
        *where, fld.first_problem(_fields(line_col), used).alias("problem"), F.substring(line_col, 1, 120).alias("text")
    ).collect()
    if found:
        row = found[0]
        place = ", ".join(f"{c}={row[c]}" for c in where)
        raise InvalidTripLineError(f"unusable trip line ({place}): {row['problem']}: {row['text']!r}")


def decode_trips(
    lines: DataFrame,
    used: tuple[int, ...] = fld.AIRPORT_FIELDS,
    on_error: str = "drop",
    keep: tuple[str, ...] = ("seq", "source_file"),
    line_col: str = "line",
    locate: tuple[str, ...] | None = None,
) -> DataFrame:
    """Typed trips from raw lines: `keep` columns plus the decoded used fields.

    With on_error="raise" the lines are checked first and the call raises
    before returning if any is unusable (naming it by the `locate` columns,
    by default `keep`); the returned plan then decodes without further checks.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, not {on_error!r}")
    if on_error == "raise":
        check_lines(lines, used, where=locate or keep, line_col=line_col)
    return keep_rows(decode_columns(lines, used, keep, line_col), "valid")


def invalid_lines(
    lines: DataFrame,
    used: tuple[int, ...] = fld.AIRPORT_FIELDS,
    also_check: tuple[int, ...] = fld.LONG_TRIP_FIELDS,
    keep: tuple[str, ...] = ("seq", "source_file"),
    line_col: str = "line",
) -> DataFrame:
    """Lines unusable for `used`, unchanged, flagged if also unusable for `also_check`."""
    parts = _fields(line_col)
    flagged = lines.select(
        *keep,
        line_col,
        (~fld.all_valid(fld.decoded_fields(parts, also_check))).alias("bad_for_long_trip"),
        (~fld.all_valid(fld.decoded_fields(parts, used))).alias("_bad"),
    )
    return keep_rows(flagged, "_bad")
