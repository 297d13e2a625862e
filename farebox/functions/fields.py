"""Positional field access and strict decoding of delimited trip lines.

Trip feeds deliver comma-separated lines with no quoting. A field is taken
by position; the decoders accept only the exact text shapes the reports rely
on and yield null for anything else, so validity is an ordinary column that
can be filtered, counted or raised on. Everything here is a native Spark
expression: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field positions in a trip line: vendor, pickup, drop-off, passengers, rate code.
VENDOR_FIELD = 0
PICKUP_FIELD = 1
DROPOFF_FIELD = 2
PASSENGERS_FIELD = 3
RATE_CODE_FIELD = 5

# Fields each report decodes; a line missing or garbling any of them is
# unusable for that report.
AIRPORT_FIELDS = (VENDOR_FIELD, PICKUP_FIELD, DROPOFF_FIELD, PASSENGERS_FIELD, RATE_CODE_FIELD)
LONG_TRIP_FIELDS = (VENDOR_FIELD, PICKUP_FIELD, DROPOFF_FIELD)

INT_FIELDS = {VENDOR_FIELD: "vendor_id", PASSENGERS_FIELD: "passenger_count", RATE_CODE_FIELD: "rate_code"}
TIME_FIELDS = {PICKUP_FIELD: "pickup_ts", DROPOFF_FIELD: "dropoff_ts"}

# Exact text shapes. \A and \z anchor the whole value: Java's $ would also
# match before a trailing carriage return.
INT_PATTERN = r"\A[+-]?[0-9]+\z"
TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def split_fields(line: Column) -> Column:
    """Array of the comma-separated pieces of `line`; empty pieces are kept."""
    return F.split(line, ",", -1)


def field(fields: Column, index: int) -> Column:
    """The piece at 0-based `index`, or null when the line is shorter."""
    return F.get(fields, index)


def decode_int(text: Column) -> Column:
    """32-bit integer from an optional sign and ASCII digits; null otherwise.

    Spaces, decimals, letters, empty text and values beyond 32 bits all give
    null. The shape check comes first because a plain cast would trim spaces.
    """
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def decode_time(text: Column) -> Column:
    """Zone-less wall-clock time from exactly 'yyyy-MM-dd HH:mm:ss'; null otherwise.

    The cast rejects impossible calendar values such as 2019-11-31 or hour 24.
    The result is TIMESTAMP_NTZ, so the session time zone never shifts it.
    """
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def decoded_fields(fields: Column, used: tuple[int, ...]) -> dict[int, Column]:
    """Decoded column for every used position, keyed by position."""
    out = {}
    for index in used:
        raw = field(fields, index)
        out[index] = decode_time(raw) if index in TIME_FIELDS else decode_int(raw)
    return out


def all_valid(decoded: dict[int, Column]) -> Column:
    """True when every decoded field is present, i.e. the line is usable."""
    cond = F.lit(True)
    for col in decoded.values():
        cond = cond & col.isNotNull()
    return cond


def first_problem(fields: Column, used: tuple[int, ...]) -> Column:
    """Short text naming the first used field that is absent or malformed."""
    expr = F.lit(None).cast("string")
    for index in reversed(used):
        raw = field(fields, index)
        ok = decode_time(raw).isNotNull() if index in TIME_FIELDS else decode_int(raw).isNotNull()
        name = TIME_FIELDS.get(index) or INT_FIELDS[index]
        reason = F.when(raw.isNull(), F.lit(f"field {index} ({name}) is missing")).otherwise(
            F.lit(f"field {index} ({name}) is malformed")
        )
        expr = F.when(~ok, reason).otherwise(expr)
    return expr
