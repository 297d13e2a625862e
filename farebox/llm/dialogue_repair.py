"""Dialogues repaired at least cost, as lightest derivations.

A sound dialogue is empty, or an optional system turn followed by pairs of a
user's and an assistant's turn. Turns can be kept, given another role or
deleted, and empty turns inserted, each at a price. Deductions lead from an item
(the first i turns are dealt with, and the last role kept was r) over one edit to
the next item. An agenda always pops the item whose derivation is lightest by
(cost, edits as text), which is then final: each deduction only adds cost or
letters, and of two derivations of one item that cost the same neither is the
other's beginning, so the lighter one stays lighter whatever follows.

A dialogue may hold any share of all turns. Turns are therefore dealt out by
range, in order, without their texts, and derived in runs of at most RUN_TURNS
for every role that may come before; then the runs of a dialogue are
chained. Texts join their edits only at the end.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from farebox.session import written

RUN_TURNS = 512
SPACES = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
#: By the last role kept: which role may follow. "-" is the beginning; "-" and "a" may end a dialogue.
FOLLOW = {"-": "su", "s": "u", "u": "a", "a": "u"}
ENDS = "-a"
NO_TURN = -(2**63)

_KEY = ["conv", "at", "role", "digest"]
_RUNS = (
    "conv string, first long, at array<long>, role array<string>, digest array<binary>, copies array<long>, ends array<string>, n_turns long, low long, high long, "
    "blank long, duplicate long, truncated long, illegal long, before array<string>, after array<string>, cost array<long>, edits array<string>"
)
_CHOSEN = (
    "conv string, first long, before string, piece string, last boolean, gaps long, blank long, duplicate long, truncated long, "
    "illegal long, cost long, audit string"
)
_LINES = "conv string, at long, role string, digest binary, first long, place long, edit string, new_role string"


@lru_cache(maxsize=50_000)
def lightest_repairs(turns: tuple[tuple[str, str, int], ...], before: str) -> dict[str, tuple[int, str]]:
    """The lightest (cost, edits) that lead over all `turns` to each last role, from the role `before` them.

    A turn is its role's initial, its kind (`x`: has to go, `t`: cut short, or
    empty) and how often it is there; further copies have to go.
    """
    final: dict[tuple[int, str], tuple[int, str]] = {}
    agenda = [(0, "", 0, before)]
    while agenda:
        cost, edits, i, role = heapq.heappop(agenda)
        if (i, role) in final:
            continue
        final[i, role] = cost, edits
        for new in FOLLOW[role]:
            if new in ROLES:
                heapq.heappush(agenda, (cost + INSERT, edits + "I", i, new))
        if i == len(turns):
            continue
        own, kind, copies = turns[i]
        rest = (copies - 1) * DELETE, "D" * (copies - 1)
        heapq.heappush(agenda, (cost + DELETE + rest[0], edits + "D" + rest[1], i + 1, role))
        if kind != "x":
            price = cost + rest[0] + (TRUNCATED if kind == "t" else 0)
            for new in FOLLOW[role]:
                if new == own:
                    heapq.heappush(agenda, (price + KEEP, edits + "K" + rest[1], i + 1, new))
                elif new in ROLES:
                    heapq.heappush(agenda, (price + REROLE, edits + "R" + rest[1], i + 1, new))
    return {role: found for (i, role), found in final.items() if i == len(turns)}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _table(held, schema)
            held = []
    if held:
        yield _table(held, schema)


def _illegal(first: str, second: str) -> bool:
    return first + second not in ("su", "ua", "au")


def _run(rows: list[dict], opens: bool) -> tuple:
    """One row of _RUNS from neighbouring turns; `opens`: no turn of the dialogue comes before them."""
    initials = [r["role"][:1] for r in rows]
    turns = tuple((c, r["kind"] if r["kind"] in "xt" else "x", r["copies"]) for c, r in zip(initials, rows, strict=True))
    blank = sum(r["copies"] for r in rows if r["kind"] == "b")
    again = sum(r["copies"] if r["kind"] == "x" else r["copies"] - 1 for r in rows if r["kind"] != "b")
    illegal = sum(_illegal(a, b) for a, b in zip(initials, initials[1:], strict=False))
    illegal += sum(r["copies"] - 1 for r in rows)  # a role never follows itself
    numbers = [r["at"] for r in rows if r["at"] != NO_TURN]
    ways = [(b, a, *found) for b in ("-" if opens else FOLLOW) for a, found in lightest_repairs(turns, b).items()]
    return (
        rows[0]["conv"], rows[0]["pos"], [r["at"] for r in rows], [r["role"] for r in rows], [r["digest"] for r in rows],
        [r["copies"] for r in rows], [initials[0], initials[-1]], len(set(numbers)), min(numbers, default=None), max(numbers, default=None),
        blank, again, sum(r["kind"] == "t" for r in rows), illegal, *([w[k] for w in ways] for k in range(4)),
    )


def _derive(schema: pa.Schema):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        held: list[dict] = []
        opens = False
        for row in _rows(batches):
            if held:
                same = row["conv"] == held[0]["conv"]
                follows = row["pos"] == held[-1]["pos"] + 1
                if not (same and follows) or len(held) == RUN_TURNS:
                    yield _run(held, opens)
                    held, opens = [], follows and not same
            held.append(row)
        if held:
            yield _run(held, opens)

    return lambda batches: _in_batches(runs(batches), schema)


def _chain(schema: pa.Schema):
    """Picks each run's way so that the whole dialogue is lightest; the runs come sorted by dialogue and place."""

    def finish(runs: list[dict], ways: dict) -> Iterator[tuple]:
        cost, audit, last = min((ways[role] for role in ENDS if role in ways), key=lambda w: w[:2])
        pieces = []
        while last:
            last, before, piece = last
            pieces.append((before, piece))
        totals = {name: sum(r[name] for r in runs) for name in ("blank", "duplicate", "truncated", "illegal", "n_turns")}
        for a, b in zip(runs, runs[1:], strict=False):
            totals["illegal"] += _illegal(a["ends"][1], b["ends"][0])
            totals["n_turns"] -= a["high"] is not None and a["high"] == b["low"]
        numbers = [r[k] for r in runs for k in ("low", "high") if r[k] is not None]
        gaps = max(numbers) - min(numbers) + 1 - totals["n_turns"] if numbers else 0
        for i, (run, (before, piece)) in enumerate(zip(runs, reversed(pieces), strict=True)):
            whole = (gaps, *(totals[n] for n in ("blank", "duplicate", "truncated", "illegal")), cost, audit)
            last_run = i == len(runs) - 1
            yield (run["conv"], run["first"], before, piece, last_run, *(whole if last_run else [None] * 7))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        runs: list[dict] = []
        ways: dict = {}
        for row in _rows(batches):
            if runs and row["conv"] != runs[0]["conv"]:
                yield from finish(runs, ways)
                runs = []
            if not runs:
                ways = {"-": (0, "", None)}
            found: dict = {}
            for before, after, cost, edits in zip(row["before"], row["after"], row["cost"], row["edits"], strict=True):
                if before in ways:
                    so_far = ways[before]
                    way = (so_far[0] + cost, so_far[1] + edits, (so_far[2], before, edits))
                    if after not in found or way[:2] < found[after][:2]:
                        found[after] = way
            ways = found
            runs.append({k: row[k] for k in row if k not in ("before", "after", "cost", "edits")})
        if runs:
            yield from finish(runs, ways)

    return lambda batches: _in_batches(chain(batches), schema)


def _apply(schema: pa.Schema):
    """Each turn left or inserted by the chosen edits: its key, new role and place."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for run in _rows(batches):
            role, turn, copies = run["before"], -1, iter(run["copies"])
            left = 0
            for place, edit in enumerate(run["piece"]):
                if edit == "I":
                    role = FOLLOW[role][-1]
                    yield (run["conv"], None, None, None, run["first"], place, edit, ROLES[role])
                    continue
                if left == 0:
                    turn, left = turn + 1, next(copies)
                left -= 1
                if edit == "D":
                    continue
                own = run["role"][turn]
                role = own[:1] if edit == "K" else FOLLOW[role][-1]
                key = (run["at"][turn], own, run["digest"][turn])
                yield (run["conv"], *key, run["first"], place, edit, own if edit == "K" else ROLES[role])

    return lambda batches: _in_batches(lines(batches), schema)


def _arrow(ddl: str, spark: SparkSession) -> pa.Schema:
    return to_arrow_schema(spark.createDataFrame([], ddl).schema)


def _keyed(turns: DataFrame) -> DataFrame:
    """`turns` with keys that are never null; equal keys mean equal turns."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select(
        F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("conv"),
        F.coalesce(F.col("turn").cast("long"), F.lit(NO_TURN)).alias("at"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.unhex(F.md5(text.cast("binary"))).alias("digest"),
        text.alias("text"),
    )


def repair_dialogues(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each dialogue of `turns` (conv_id, turn, role, text), and its repaired turns.

    The report has a row per conv_id: gaps in the turn numbers, turns that are
    blank, repeat an earlier role and text, or are cut short (the first of these
    faults counts), neighbours whose roles may not follow each other, the cost
    of the repair and its edits in order (Keep, Rerole, Delete, Insert).

    Repaired turns have conv_id, their order (`run`, `place`), edit, role and
    text. A null role or text is one space, turns without a number come first,
    turns with the same number go by role and then by a hash of the text. Rows
    with a null conv_id are one dialogue. Other columns are ignored.
    """
    spark, kind = turns.sparkSession, turns.schema["conv_id"].dataType
    keyed = _keyed(turns)
    bare = F.rtrim("text", F.lit(SPACES))
    fault = F.when(bare == "", "b").when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "t").otherwise("")
    marks = keyed.select(*_KEY, fault.alias("fault")).groupBy(*_KEY).agg(F.count(F.lit(1)).alias("copies"), F.max("fault").alias("fault"))
    earliest = marks.groupBy("conv", "role", "digest").agg(F.min("at").alias("earliest"))
    again = (F.col("at") > F.col("earliest")) & (F.col("fault") != "b")
    marks = marks.join(earliest, ["conv", "role", "digest"]).select(*_KEY, "copies", F.when(again, "x").otherwise(F.col("fault")).alias("kind"))
    order = ["conv", "at", "role", "digest"]
    placed = marks.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("pos", F.monotonically_increasing_id())
    runs = written(written(placed, "dialogue-turns").mapInArrow(_derive(_arrow(_RUNS, spark)), _RUNS), "dialogue-runs")

    ways = runs.drop("at", "role", "digest", "copies").repartition("conv").sortWithinPartitions("conv", "first")
    chosen = written(ways.mapInArrow(_chain(_arrow(_CHOSEN, spark)), _CHOSEN), "dialogue-edits")
    conv_id = F.when(F.col("conv") != "", F.substring("conv", 2, 2**31 - 1)).cast(kind).alias("conv_id")
    report = chosen.where("last").select(conv_id, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    edits = runs.select("conv", "first", "at", "role", "digest", "copies").join(chosen.select("first", "before", "piece"), "first")
    lines = edits.mapInArrow(_apply(_arrow(_LINES, spark)), _LINES)
    texts = keyed.groupBy(*_KEY).agg(F.any_value("text").alias("text"))
    repaired = lines.join(texts, _KEY, "left").select(
        conv_id, F.col("first").alias("run"), "place", "edit", F.col("new_role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return report, repaired


def dialogue_hashes(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each dialogue's `role:text` lines, read in order and never held together."""
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        conv, state = None, None
        for row in _rows(batches):
            line = f"{row['role']}:{row['text']}".encode()
            if state is None or row["conv_id"] != conv:
                if state is not None:
                    yield conv, state.hexdigest()
                conv, state = row["conv_id"], hashlib.sha256(line)
            else:
                state.update(b"\n" + line)
        if state is not None:
            yield conv, state.hexdigest()

    ddl = f"conv_id {kind}, repaired_sha256 string"
    schema = _arrow(ddl, repaired.sparkSession)
    return repaired.repartition("conv_id").sortWithinPartitions("conv_id", "run", "place").select("conv_id", "role", "text").mapInArrow(
        lambda batches: _in_batches(digest(batches), schema), ddl
    )
