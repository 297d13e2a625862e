"""Packed sequences: every id once, no gaps, little padding."""

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from farebox.llm.packing import SEQUENCE, default_tokenizer, pack, plan_patterns, run_packing
from farebox.sources.tables import read_table


def _check(rows, texts):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert set(pieces) == set(texts)
    for doc_id, text in texts.items():
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= SEQUENCE
    return sum(len(ids) for ids in pieces.values()), len(sequences)


def test_documents_round_trip(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = run_packing(spark, folder).collect()
    texts = {r.doc_id: r.text for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()}
    _, sequences = _check(rows, texts)
    assert sum(r.length for r in rows) >= 0.97 * SEQUENCE * sequences


def test_odd_texts(spark):
    texts = {1: None, 2: "", 3: "word " * 30_000, 4: "a<|endoftext|>b", 5: "x" * 50_000, 6: " \n\n é "} | {k: "same text" for k in range(10, 60)}
    docs = spark.createDataFrame([(k, t, 5) for k, t in texts.items()], "doc_id long, text string, size int")
    _check(pack(docs, default_tokenizer()).collect(), texts)
    assert pack(docs.limit(0), default_tokenizer()).count() == 0


def test_plan_is_close_to_the_least_number():
    rng = np.random.default_rng(0)
    counts = {s: int(rng.integers(0, 2 * (260 - s))) for s in range(1, 257)}  # enough small items to fill every gap
    plan = plan_patterns(counts, 256)
    used = defaultdict(int)
    for pattern, times in plan:
        assert sum(s * n for s, n in pattern.items()) <= 256
        for size, n in pattern.items():
            used[size] += n * times
    assert dict(used) == {s: n for s, n in counts.items() if n}
    assert sum(t for _, t in plan) <= 1.01 * sum(s * n for s, n in counts.items()) / 256 + 2
