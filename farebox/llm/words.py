"""Word boundaries and 64-bit word hashes of many texts at once, with numpy.

Texts are handled as UTF-8 bytes. A word is a maximal run of word bytes, so
every character outside ASCII belongs to a word whole. Work is done on slices
of whole texts of a few megabytes; one longer text forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
PIECE_BYTES = 1 << 20

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
ALNUM = (_BYTES >= 0x80) | ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122))
NOT_SPACE = (_BYTES != 0x20) & ~((_BYTES >= 0x09) & (_BYTES <= 0x0D))

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_CODES = np.random.default_rng(17).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < length:
        size = max(length, PIECE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


class Words:
    """The words of a list of texts: byte spans, and the first word of each text."""

    def __init__(self, texts: list[bytes | None], word_bytes: np.ndarray, lower: bool):
        parts = [text or b"" for text in texts]
        data = np.frombuffer(b" ".join(parts) + b" ", np.uint8)
        self.data = LOWER[data] if lower else data
        inside = np.concatenate(([False], word_bytes[self.data]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[0::2], edges[1::2]
        offsets = np.cumsum([0] + [len(part) + 1 for part in parts])
        #: Text i has words first[i] to first[i + 1].
        self.first = np.searchsorted(self.starts, offsets)

    def hashes(self, ends: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of every word's bytes, or of those before `ends`."""
        cut = self.ends if ends is None else ends
        out, i, n = np.empty(len(self.starts), np.uint64), 0, len(self.starts)
        while i < n:
            base = self.starts[i]
            j = max(i + 1, int(np.searchsorted(self.ends, base + PIECE_BYTES, "right")))
            piece = self.data[base : self.ends[j - 1]]
            up, down = _power_tables(len(piece) + 1)
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_CODES[piece] * up[: len(piece)], dtype=np.uint64)))
            starts = self.starts[i:j] - base
            out[i:j] = (sums[cut[i:j] - base] - sums[starts]) * down[starts]
            i = j
        return mix(out)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of `size` consecutive word hashes."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _BASE + words[k : k + n]
    return mix(total)


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes | None]]]:
    """Consecutive slices of a string column as bytes, `most` long unless one text is longer, each with its first row number."""
    texts: list[bytes | None] = []
    first = size = 0
    for row, value in enumerate(column.cast(pa.binary())):
        text = value.as_py()
        if texts and size + len(text or b"") > most:
            yield first, texts
            texts, first, size = [], row, 0
        texts.append(text)
        size += len(text or b"")
    if texts:
        yield first, texts
