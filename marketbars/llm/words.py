"""Vectorised word splitting and hashing over Arrow text columns.

A word is a maximal run of word bytes of the UTF-8 text, by default with A-Z
lower-cased.
Both alphabets below are unions of ASCII characters and of everything beyond
ASCII, so splitting bytes equals splitting characters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

#: Bytes looked at in one go; bounds the memory of the temporary arrays.
PIECE_BYTES = 1 << 17
#: Longer words are hashed one by one, since the sums below repeat themselves in some very long ones.
LONG_WORD = 512

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _alphabet(outside: list[range]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    for codes in outside:
        table[codes.start : codes.stop] = False
    return table


#: Anything but the ASCII white space characters.
NOT_SPACE = _alphabet([range(0x09, 0x0E), range(0x20, 0x21)])
#: ASCII letters and digits, and everything beyond ASCII.
LETTERS_DIGITS = _alphabet([range(0x00, 0x30), range(0x3A, 0x41), range(0x5B, 0x61), range(0x7B, 0x80)])

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _tables or len(_tables["up"]) < n:
        _tables["up"], _tables["down"] = _powers(_BASE, 2 * n), _powers(_BASE_INVERSE, 2 * n)
    return _tables["up"], _tables["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Word hashes of a column; row i owns hashes[first[i]:first[i + 1]]."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows end to end, and where each row begins (null: empty)."""
    column = column.cast(pa.large_string()).fill_null("")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if len(column) == 0 or data is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]]
    return raw, bounds - bounds[0]


def split_words(column: pa.Array, alphabet: np.ndarray, fold_case: bool = True, stem_bytes: int = 0) -> Words:
    """Hash every word of every row; texts of any length are read whole, piece by piece.

    With ``stem_bytes``, only so many bytes of each word count.
    """
    raw, bounds = text_bytes(column)
    row_starts = np.unique(bounds)
    hashes, starts, begin = [], [], 0
    while begin < len(raw):
        end = min(begin + PIECE_BYTES, len(raw))
        while end < len(raw):  # end the piece outside any word
            stops = np.flatnonzero(~alphabet[raw[begin:end]])
            if len(stops):
                end = begin + int(stops[-1]) + 1
                break
            end = min(end + PIECE_BYTES, len(raw))
        piece = raw[begin:end]
        inside = alphabet[piece]
        breaks = row_starts[np.searchsorted(row_starts, begin, "right") : np.searchsorted(row_starts, end)] - begin
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        opens[breaks] = inside[breaks]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:]
        closes[breaks - 1] = inside[breaks - 1]
        word_from, word_to = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        if stem_bytes:
            word_to = np.minimum(word_to, word_from + stem_bytes)
        up, down = _power_tables(len(piece) + 1)
        total = np.zeros(len(piece) + 1, dtype=np.uint64)
        folded = LOWER[piece] if fold_case else piece
        np.cumsum((folded.astype(np.uint64) + np.uint64(1)) * up[: len(piece)], out=total[1:])
        own = mix((total[word_to] - total[word_from]) * down[word_from])
        for i in np.flatnonzero(word_to - word_from > LONG_WORD).tolist():
            own[i] = xxhash.xxh64_intdigest(folded[word_from[i] : word_to[i]].tobytes())
        hashes.append(own)
        starts.append(word_from + begin)
        begin = end
    starts = np.concatenate(starts) if starts else np.empty(0, np.int64)
    return Words(
        np.concatenate(hashes) if hashes else np.empty(0, np.uint64),
        np.searchsorted(starts, bounds).astype(np.int64),
    )


def runs_of(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for every run of ``length`` consecutive words (none if there are fewer)."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(length):
        out = out * np.uint64(_BASE) + hashes[i : i + n]
    return mix(out)
