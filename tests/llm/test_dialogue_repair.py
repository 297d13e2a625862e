"""Repaired dialogues against trying out all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import defaultdict

from farebox.llm import dialogue_repair
from farebox.llm.dialogue_repair import dialogue_hashes, repair_dialogues

NEW = ("user", "assistant")
SOUND = re.compile(r"(s?(ua)+)?")
SPACE = " \t\n\x0b\f\r"


def _cheapest(rows: list[tuple[str, str, str]]) -> tuple[int, str, list[str]]:
    """The least (cost, edits) of all ways to edit each of `rows` (role, text, fault) and insert up to two turns anywhere."""
    choices = []
    for role, text, fault in rows:
        own = [(2, "D", [])]
        if fault not in ("blank", "duplicate"):
            extra = 5 * (fault == "truncated")
            own.append((extra, "K", [(role, text)]))
            own += [(1 + extra, "R", [(new, text)]) for new in ("user", "assistant") if new != role]
        choices.append(own)
    inserted = [(5 * len(new), "I" * len(new), [(role, "") for role in new]) for new in ((), *[(r,) for r in NEW], NEW, NEW[::-1])]
    slots = [inserted]
    for own in choices:
        slots += [own, inserted]
    ways = []
    for way in itertools.product(*slots):
        turns = [turn for _, _, new in way for turn in new]
        if SOUND.fullmatch("".join(role[:1] for role, _ in turns)):
            ways.append((sum(w[0] for w in way), "".join(w[1] for w in way), [f"{role}:{text}" for role, text in turns]))
    return min(ways, key=lambda w: w[:2])


def _expected(turns: list[tuple]) -> dict:
    groups = defaultdict(list)
    for conv, turn, role, text in turns:
        groups[conv].append((turn, role, text))
    out = {}
    for conv, rows in groups.items():
        digest = lambda text: hashlib.md5(text.encode()).digest()
        rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], digest(r[2])))
        seen, marked = set(), []
        for _, role, text in rows:
            bare = text.rstrip(SPACE)
            fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""
            seen.add((role, text))
            marked.append((role, text, fault))
        numbers = [t for t, _, _ in rows if t is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        count = lambda fault: sum(f == fault for _, _, f in marked)
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
        cost, audit, lines = _cheapest(marked)
        sha = hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None
        out[conv] = (gaps, count("blank"), count("duplicate"), count("truncated"), illegal, cost, audit, sha)
    return out


def _turns(seed: int, dialogues: int, longest: int) -> list[tuple]:
    rng = random.Random(seed)
    texts = ["Hello.", "Why?", "Well", " ", "", None, "Yes!\n", "No.", "Then"] + [f"Line {k}." for k in range(12)]
    roles = ["user", "assistant"] * 4 + ["system", "tool", None]
    rows = []
    for conv in range(dialogues):
        for turn in range(rng.randrange(1, longest)):
            row = (conv or None, rng.choice([turn, turn, turn, turn + 1, None]), rng.choice(roles), rng.choice(texts))
            rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _repaired(spark, turns: list[tuple]) -> dict:
    frame = spark.createDataFrame([(*t, "x", 0) for t in turns], "conv_id long, turn long, role string, text string, pos string, first int")
    report, repaired = repair_dialogues(frame)
    hashes = {r.conv_id: r.repaired_sha256 for r in dialogue_hashes(repaired).collect()}
    return {r.conv_id: (*tuple(r)[1:], hashes.get(r.conv_id)) for r in report.collect()}


def test_repairs_are_the_cheapest(spark):
    turns = _turns(1, 150, 4)
    assert _repaired(spark, turns) == _expected(turns)


def test_long_dialogues_are_chained_from_short_runs(spark, monkeypatch):
    turns = _turns(2, 12, 80)
    whole = _repaired(spark, turns)
    monkeypatch.setattr(dialogue_repair, "RUN_TURNS", 3)
    assert _repaired(spark, turns) == whole


def test_empty_table_and_one_very_long_text(spark):
    frame = spark.createDataFrame([(1, 0, "user", "word " * 400_000 + "end."), (1, 1, "assistant", "Yes.")], "conv_id long, turn long, role string, text string")
    report, repaired = repair_dialogues(frame)
    assert [r.audit for r in report.collect()] == ["KK"] and repaired.count() == 2
    report, repaired = repair_dialogues(frame.limit(0))
    assert report.count() == 0 and dialogue_hashes(repaired).count() == 0
