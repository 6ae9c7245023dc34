"""Whole texts as numpy arrays of word codes, for use inside ``mapInArrow`` tasks.

A word code is a 64-bit hash of the word's bytes (``A-Z`` read as ``a-z``). Every byte has a random
64-bit value; a word's sum of value times base**position does not depend on where it stands, so all
words of a batch are hashed in a few array operations. Texts are worked through in pieces of fixed
length, also inside one very long text or word, so temporary memory does not grow with the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

U64 = np.uint64
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 1
_PIECE = 1 << 19
_RANDOM = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.int64).astype(U64) * U64(2) + U64(1)


def _byte_values(separators: bytes) -> np.ndarray:
    values = _RANDOM.copy()
    values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


#: Words are runs of anything but white space (space, tab, line feed to carriage return).
SPACED = _byte_values(b" \t\n\x0b\x0c\r")
#: Words are runs of ASCII letters and digits and all non-ASCII characters.
ALPHANUMERIC = _byte_values(bytes(b for b in range(128) if not (48 <= b < 58 or 65 <= b < 91 or 97 <= b < 123)))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, U64)
    filled = 1
    while filled < n:
        take = min(filled, n - filled)
        out[filled : filled + take] = out[:take] * U64(pow(base, filled, 1 << 64))
        filled += take
    return out


_POW = _powers(_BASE, _PIECE)
_INV = _powers(pow(_BASE, -1, 1 << 64), _PIECE)


class Words(NamedTuple):
    """Words of a batch of texts: those of text ``i`` are ``bounds[i]:bounds[i + 1]``; spans are byte positions."""

    code: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit codes over all bits (the finishing steps of splitmix64)."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x = x * U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


def flat_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array and the texts' offsets in it; NULL is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return flat, at - at[0]


def find_words(flat: np.ndarray, offsets: np.ndarray, values: np.ndarray = SPACED) -> Words:
    """Codes and byte spans of all words, hashed piece by piece; a word never crosses two texts."""
    codes, starts, ends = [], [], []
    for low in range(0, len(flat), _PIECE):
        part = values[flat[low : low + _PIECE]]
        inside = part != 0
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cuts = offsets[np.searchsorted(offsets, low) : np.searchsorted(offsets, low + len(part))] - low
        first[cuts] = inside[cuts]
        before = cuts[cuts > 0] - 1
        last[before] = inside[before]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        if not len(start):
            continue
        part *= _POW[: len(part)]
        code = np.add.reduceat(part, start) * _INV[start]
        start, end = start + low, end + low
        if codes and ends[-1][-1] == low == start[0] and not _is_offset(offsets, low):
            # the word goes on from the piece before
            length = int(ends[-1][-1] - starts[-1][-1])
            codes[-1][-1:] += code[:1] * U64(pow(_BASE, length, 1 << 64))
            ends[-1][-1] = end[0]
            code, start, end = code[1:], start[1:], end[1:]
            if not len(start):
                continue
        codes.append(code)
        starts.append(start)
        ends.append(end)
    if not codes:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, U64), none, none, np.zeros(len(offsets), np.int64))
    start = np.concatenate(starts)
    return Words(mix(np.concatenate(codes)), start, np.concatenate(ends), np.searchsorted(start, offsets))


def _is_offset(offsets: np.ndarray, position: int) -> bool:
    i = np.searchsorted(offsets, position)
    return i < len(offsets) and offsets[i] == position


def ngram_codes(codes: np.ndarray, n: int) -> np.ndarray:
    """Codes of all runs of ``n`` consecutive words; run ``i`` starts at word ``i``."""
    if len(codes) < n:
        return np.zeros(0, U64)
    out = np.full(len(codes) - n + 1, U64(n))
    for k in range(n):
        out *= U64(_BASE)
        out += codes[k : len(codes) - n + 1 + k]
    return mix(out)


def text_slices(batches: Iterator[pa.RecordBatch], text: str = "text", max_bytes: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Cut batches by rows so that a slice holds about ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        _, offsets = flat_bytes(batch.column(text))
        low = 0
        while low < batch.num_rows:
            high = int(np.searchsorted(offsets, offsets[low] + max_bytes, side="right")) - 1
            high = min(max(high, low + 1), batch.num_rows)
            yield batch.slice(low, high - low)
            low = high


def span_codes(flat: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Codes of the spans that begin at ``starts`` and reach to the next start or the end; letter case counts."""
    out = np.zeros(len(starts), U64)
    ends = np.append(starts[1:], len(flat))
    k = 0
    while k < len(starts):
        low = int(starts[k])
        stop = int(np.searchsorted(ends, low + _PIECE, side="right"))
        if stop == k:
            # one span longer than a piece
            parts = [span_codes(flat[a : min(a + _PIECE, ends[k])], np.zeros(1, np.int64))[0] for a in range(low, int(ends[k]), _PIECE)]
            out[k] = ngram_codes(np.array(parts, U64), len(parts))[0]
            k += 1
            continue
        part = _RANDOM[flat[low : ends[stop - 1]]]
        part *= _POW[: len(part)]
        at = starts[k:stop] - low
        out[k:stop] = mix(np.add.reduceat(part, at) * _INV[at])
        k = stop
    return out
