"""Linked tokens of two vocabularies against loops over every token pair."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from farebox.llm import token_links
from farebox.llm.packing import default_tokenizer
from farebox.llm.token_links import run_token_links, scored_links
from farebox.sources.tables import read_table

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _byte_of() -> dict[str, int]:
    """Bytes by the characters that stand for them in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _expected(texts: list[tuple[int, str | None]]) -> list[tuple]:
    first = Tokenizer.from_file(default_tokenizer())
    first.encode_special_tokens = True
    second, chars = SentencePieceProcessor(model_file=PIECES), _byte_of()
    rows, held, counts = [], [], Counter()
    for doc_id, text in texts:
        if not text:
            a = b = []
        else:
            a = [(i, bytes(chars[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("\u2581", " ").encode())
                 for i in second.encode(text) for p in [second.id_to_piece(i)]]
            if {b"".join(t for _, t in side) for side in (a, b)} != {b" " + text.encode()}:
                a = b = []
        ends = [set(), set()]
        for side, tokens in enumerate((a, b)):
            at = 0
            for _, token in tokens:
                at += len(token)
                ends[side].add(at)
        groups = [([], []) for _ in ends[0] & ends[1]]
        for side, tokens in enumerate((a, b)):
            at = group = 0
            for i, token in tokens:
                at += len(token)
                groups[group][side].append(i)
                group += at in ends[0] & ends[1]
        links = Counter((i, j) for x, y in groups for i in x for j in y)
        counts.update(links.keys())
        held.append(links)
        line = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        digest = hashlib.sha256(line.encode()).hexdigest() if a else ""
        rows.append((doc_id, len(a), len(b), len(groups), sum(links.values()), digest))
    best = Counter()
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    scores = [(sum(n for p, n in links.items() if counts[p] == best[p[0]]), sum(n * counts[p] for p, n in links.items())) for links in held]
    return [(*row[:5], *score, row[5]) for row, score in zip(rows, scores, strict=True)]


COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


@pytest.mark.parametrize("broadcast", [0, 10**6])
def test_odd_texts(spark, monkeypatch, broadcast):
    monkeypatch.setattr(token_links, "BROADCAST_PAIRS", broadcast)
    texts = ["", None, " ", "a", "Straße, naïve café 🙂🙂 — 日本語のテキスト", "a<|endoftext|>b</s><0x0A>", "\u2581 is a piece mark", "x" * 5000, "tabs\tand\r\nlines\n\n  ", "\ufb01ne \u00a0 \x00", "été " * 3000]
    rows = [*enumerate(texts), (4, texts[4]), (None, texts[3])]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, row int, a string")
    got = [tuple(r) for r in scored_links(docs, default_tokenizer(), PIECES).select(*COLUMNS).collect()]
    assert sorted(got, key=lambda r: (r[0] is None, r[0] or 0, r)) == sorted(_expected(rows), key=lambda r: (r[0] is None, r[0] or 0, r))
    assert scored_links(docs.limit(0), default_tokenizer(), PIECES).count() == 0


def test_all_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    texts = [tuple(r) for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()]
    assert sorted(tuple(r)[:8] for r in run_token_links(spark, folder).collect()) == sorted(_expected(texts))
