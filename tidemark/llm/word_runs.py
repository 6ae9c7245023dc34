"""Runs of repeated words: stretches of a text that repeat with a period, found by block convolution.

For each power of two B a text is cut into blocks of B words. The sums of squared differences between a block
and the words that follow it at distance B to 2B - 1 come from one convolution, an exact integer transform
modulo a prime; a sum of zero is an occurrence. A run with a period in that range and at least four periods long
holds two neighbouring blocks that both recur at that period, so these distances are extended, word by word,
to the whole run.

Two exact tests keep this near linear: a block can only recur if each of its words does so within 2B words, and
distances that a run of a shorter period already explains are its multiples.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import text_slices

#: Prime 15 * 2**27 + 1 with the primitive root 31: products of residues fit into 64 bits.
PRIME, ROOT = 2013265921, 31
_P = np.uint64(PRIME)
_CELLS = 1 << 20
LEAST_PERIODS, LEAST_WORDS = 4, 6

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _twiddles(half: int, inverse: bool) -> np.ndarray:
    """Powers 0 to ``half - 1`` of a root of unity of order ``2 * half``."""
    base = pow(ROOT, (PRIME - 1) // (2 * half), PRIME)
    if inverse:
        base = pow(base, -1, PRIME)
    out = np.ones(half, np.uint64)
    filled = 1
    while filled < half:
        out[filled : 2 * filled] = out[:filled] * np.uint64(pow(base, filled, PRIME)) % _P
        filled *= 2
    return out


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, with its values in bit-reversed order."""
    shape, half = rows.shape, rows.shape[1] // 2
    while half:
        a = rows.reshape(shape[0], -1, 2, half)
        low, high = a[:, :, 0], a[:, :, 1]
        rows = np.stack([(low + high) % _P, (low + _P - high) * _twiddles(half, False) % _P], 2)
        half //= 2
    return rows.reshape(shape)


def inverse_transform(rows: np.ndarray) -> np.ndarray:
    """Undo :func:`transform`."""
    shape, half = rows.shape, 1
    while half < shape[1]:
        a = rows.reshape(shape[0], -1, 2, half)
        low, high = a[:, :, 0], a[:, :, 1] * _twiddles(half, True) % _P
        rows = np.stack([(low + high) % _P, (low + _P - high) % _P], 2)
        half *= 2
    return rows.reshape(shape) * np.uint64(pow(shape[1], -1, PRIME)) % _P


def recurrences(values: np.ndarray, squares: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(block, distance)`` of each recurrence of ``values[start : start + size]`` at distance ``size`` to ``2 * size - 1``.

    ``squares`` are the running sums of squared values. Both arrays reach ``3 * size`` past the last start.
    """
    found, distances = [], []
    step = max(1, _CELLS // (2 * size))
    for low in range(0, len(starts), step):
        at = starts[low : low + step, None]
        block = np.zeros((len(at), 2 * size), np.uint64)
        block[:, -np.arange(size)] = values[at + np.arange(size)]
        window = values[at + size + np.arange(2 * size)]
        product = inverse_transform(transform(block) * transform(window) % _P)[:, :size]
        there = at + size + np.arange(size)
        sums = squares[at + size] - squares[at] + squares[there + size] - squares[there]
        row, shift = np.nonzero(sums % _P == 2 * product % _P)
        found.append(row + low)
        distances.append(shift + size)
    return np.concatenate(found), np.concatenate(distances)


def _equal_stretches(codes: np.ndarray, low: int, high: int, distance: int) -> np.ndarray:
    """``(from, to)`` of the stretches between ``low`` and ``high`` whose words recur at ``distance``."""
    same = np.zeros(high - low + 2, np.int8)
    same[1:-1] = codes[low:high] == codes[low + distance : high + distance]
    return np.flatnonzero(np.diff(same)).reshape(-1, 2) + low


def find_runs(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """All runs of several texts as rows ``(start, length, period)``, sorted by start, then period.

    ``codes`` are the word numbers of all texts, those of text ``i`` at ``bounds[i]:bounds[i + 1]``; starts count
    from the first text's first word. A run has its smallest period, at least four periods and six words, and
    can't be extended.
    """
    runs = np.zeros((0, 3), np.int64)
    total = len(codes)
    if not total:
        return runs
    lengths = np.diff(bounds)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    order = np.lexsort((codes, owner))
    again = (codes[order][1:] == codes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    gap = np.full(total, np.iinfo(np.int64).max)
    gap[order[:-1][again]] = np.diff(order)[again]

    most = int(lengths.max())
    values = np.random.default_rng(7).integers(1, PRIME, int(codes.max()) + 1, dtype=np.uint64)[codes]
    values = np.concatenate([values, np.zeros(most + 4, np.uint64)])
    squares = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * values % _P)])
    size = 1
    while LEAST_PERIODS * size <= most:
        blocks = np.where(lengths >= LEAST_PERIODS * size, lengths // size, 0)
        text = np.repeat(np.arange(len(lengths)), blocks)
        number = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        starts = bounds[text] + number * size
        # the last block may be followed by a rest; its maximum can only be too high at the end of a text
        recurs = np.maximum.reduceat(gap, np.stack([starts, starts + size], 1).ravel().clip(max=total - 1))[::2] < 2 * size
        pair = recurs[1:] & recurs[:-1] & (text[1:] == text[:-1])
        keep = np.flatnonzero(np.append(pair, False) | np.append(False, pair))
        if len(keep):
            runs = _add_runs(runs, codes, bounds, values, squares, starts[keep], text[keep], keep + text[keep], size)
        size *= 2
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _add_runs(
    runs: np.ndarray, codes: np.ndarray, bounds: np.ndarray, values: np.ndarray, squares: np.ndarray,
    starts: np.ndarray, text: np.ndarray, number: np.ndarray, size: int,
) -> np.ndarray:
    """``runs`` and those with a period from ``size`` to ``2 * size - 1``; neighbouring blocks have neighbouring numbers."""
    block, distance = recurrences(values, squares, starts, size)
    inside = starts[block] + distance + size <= bounds[text[block] + 1]
    block, distance = block[inside], distance[inside]
    if not len(block):
        return runs
    order = np.lexsort((block, distance))
    block, distance = block[order], distance[order]
    new = np.append(True, (np.diff(number[block]) != 1) | (np.diff(distance) != 0))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(block)) - 1
    first, last = first[last > first], last[last > first]
    low, high, distance, text = starts[block[first]], starts[block[last]] + size, distance[first], text[block[first]]
    if len(runs) and len(low):
        by_start = runs[np.argsort(runs[:, 0])]
        reach = np.append(-1, np.maximum.accumulate(by_start[:, 0] + by_start[:, 1]))
        fresh = reach[np.searchsorted(by_start[:, 0], low, side="right")] < high + distance
        low, high, distance, text = low[fresh], high[fresh], distance[fresh], text[fresh]
    found = [runs]
    for a, b, d, t in zip(low.tolist(), high.tolist(), distance.tolist(), text.tolist(), strict=True):
        spans = _equal_stretches(codes, max(a - size, int(bounds[t])), min(b + size, int(bounds[t + 1]) - d), d)
        length = spans[:, 1] - spans[:, 0] + d
        rows = np.stack([spans[:, 0], length, np.full(len(spans), d)], 1)
        found.append(rows[length >= max(LEAST_PERIODS * d, LEAST_WORDS)])
    return np.concatenate(found)


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    for batch in text_slices(batches, "_text", 1 << 21):
        words = [(text or b"").split() for text in batch.column("_text").cast(pa.binary()).to_pylist()]
        bounds = np.cumsum([0, *map(len, words)])
        numbers: dict[bytes, int] = {}
        codes = np.fromiter((numbers.setdefault(w, len(numbers)) for text in words for w in text), np.int64, bounds[-1])
        runs = find_runs(codes, bounds)
        edges = np.zeros(len(codes) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(edges)[:-1] == 0
        cuts = np.searchsorted(runs[:, 0], bounds)
        short = []
        for i, text in enumerate(words):
            if cuts[i] < cuts[i + 1]:
                text = [text[k] for k in np.flatnonzero(kept[bounds[i] : bounds[i + 1]]).tolist()]
            short.append(b" ".join(text).decode())
        runs[:, 0] -= np.repeat(bounds[:-1], np.diff(cuts))
        parts = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], fields=list(kind.value_type))
        lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), parts)
        columns = [batch.column(i) for i in range(batch.num_columns - 1)]
        yield pa.record_batch([*columns, lists, pa.array(short, pa.string())], [*batch.schema.names[:-1], "runs", "collapsed"])


def collapse_runs(texts: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Find the runs of repeated words in every whole text and cut each to its first period.

    Words are separated by white space (space, tab to carriage return) and numbered from 0. Returns the columns
    ``keep`` (default: all but the text), ``runs`` (start, length and period in words, by start, then period)
    and ``collapsed``, the words left, joined by one space. A NULL text has no words. Each row is worked on by
    itself, so repeated rows and ids, NULL ids and other columns don't matter; columns named ``runs`` or
    ``collapsed`` are replaced.
    """
    keep = [c for c in texts.columns if c != text_col] if keep is None else keep
    kept = [F.col(f"`{c}`") for c in keep if c not in ("runs", "collapsed")]
    rows = texts.select(*kept, F.col(f"`{text_col}`").alias("_text"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]]
    return rows.mapInArrow(_collapse, ", ".join([*fields, f"runs {RUNS}", "collapsed string"]))


def runs_report(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per text its number of runs, its strongest run, and digests of all runs and of the collapsed text.

    The strongest run has the most periods (``exponent_milli`` thousandths); of several the first, then that of the
    shortest period. Without runs it is NULL. ``runs_sha256`` covers a line ``start,length,period`` per run.
    """
    found = collapse_runs(texts, text_col, [id_col])
    ranked = F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("times"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length")
    ))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.col("best")
    return found.withColumn("best", F.array_max(ranked)).select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        (-best["start"]).alias("start"),
        best["length"].alias("length"),
        (-best["period"]).alias("period"),
        F.expr("best.length * 1000 div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
