"""Benchmark passages in texts, found by Wu-Manber search over words.

A window is ``window`` consecutive words of a benchmark item; an item of fewer words is one window.
The search looks at the last two words of a possible window: a shift table says how many words it can
skip, a table of last word pairs selects the windows to test, and word-by-word comparison confirms them.
Stretches of many texts are searched at the same time, one array step for all.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import ALPHANUMERIC, U64, find_words, flat_bytes, ngram_codes, text_slices
from tidemark.session import new_run_dir

#: Benchmark words searched for in one pass over the texts; this bounds what a task holds of the benchmark.
PASS_WORDS = 4_000_000
_TABLE_BITS = 20
_STRETCH = 256
_SPAN = "struct<start:int,stop:int>"


class Patterns(NamedTuple):
    """Windows of one length, ordered by the code of their last words."""

    length: int
    words: np.ndarray
    last: np.ndarray
    items: list[list[str]]
    shifts: np.ndarray


def _slot(codes: np.ndarray) -> np.ndarray:
    return (codes >> U64(64 - _TABLE_BITS)).astype(np.int64)


def build_patterns(items: list[tuple[str | None, str | None]], window: int) -> list[Patterns]:
    """Search tables for (item id, text) pairs, one for each window length that occurs."""
    found = find_words(*flat_bytes(pa.array([text for _, text in items], pa.string())), ALPHANUMERIC)
    windows: dict[int, dict[bytes, set[str]]] = {}
    for (item, _), low, high in zip(items, found.bounds[:-1], found.bounds[1:], strict=True):
        length = min(window, int(high - low))
        for at in range(low, high - length + 1) if length else ():
            names = windows.setdefault(length, {}).setdefault(found.code[at : at + length].tobytes(), set())
            if item is not None:
                names.add(item)
    tables = []
    for length, known in windows.items():
        words = np.frombuffer(b"".join(known), U64).reshape(-1, length)
        block = min(2, length)
        blocks = np.stack([ngram_codes(row, block) for row in words])
        order = np.argsort(blocks[:, -1], kind="stable")
        names = [sorted(x) for x in known.values()]
        shifts = np.full(1 << _TABLE_BITS, length - block + 1, np.uint8 if length < 255 else np.int64)
        for at in range(blocks.shape[1]):
            shifts[_slot(blocks[:, at])] = blocks.shape[1] - 1 - at
        tables.append(Patterns(length, words[order], blocks[order, -1], [names[i] for i in order], shifts))
    return tables


def search(codes: np.ndarray, bounds: np.ndarray, table: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """(first word, window) of every occurrence; an occurrence lies within one text."""
    block = min(2, table.length)
    blocks = ngram_codes(codes, block)
    first, stop = bounds[:-1] + table.length - 1, bounds[1:]
    pieces = np.maximum(0, -(-(stop - first) // _STRETCH))
    inner = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    at = np.repeat(first, pieces) + inner * _STRETCH
    stop = np.minimum(at + _STRETCH, np.repeat(stop, pieces))
    places, windows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while len(at):
        last = blocks[at - block + 1]
        shift = table.shifts[_slot(last)].astype(np.int64)
        here = np.flatnonzero(shift == 0)
        if len(here):
            low = np.searchsorted(table.last, last[here])
            count = np.searchsorted(table.last, last[here], side="right") - low
            test = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            start = np.repeat(at[here], count) - table.length + 1
            for k in range(table.length):
                same = codes[start + k] == table.words[test, k]
                start, test = start[same], test[same]
            places.append(start)
            windows.append(test)
        at = at + np.maximum(shift, 1)
        going = at < stop
        at, stop = at[going], stop[going]
    return np.concatenate(places), np.concatenate(windows)


def _hits(tables: list[Patterns]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = find_words(*flat_bytes(batch.column("text")), ALPHANUMERIC)
            cover = np.zeros(len(found.code) + 1, np.int64)
            items: dict[int, set[str]] = {}
            for table in tables:
                start, window = search(found.code, found.bounds, table)
                np.add.at(cover, start, 1)
                np.add.at(cover, start + table.length, -1)
                text = np.searchsorted(found.bounds, start, side="right") - 1
                for row, k in np.unique(np.stack([text, window], 1), axis=0).tolist():
                    items.setdefault(row, set()).update(table.items[k])
            hit = np.cumsum(cover)[:-1] > 0
            starts, stops = hit.copy(), hit.copy()
            starts[1:] &= ~hit[:-1]
            stops[:-1] &= ~hit[1:]
            full = found.bounds[:-1][np.diff(found.bounds) > 0]
            starts[full] = hit[full]
            stops[full[1:] - 1] = hit[full[1:] - 1]
            starts, stops = np.flatnonzero(starts), np.flatnonzero(stops) + 1
            text = np.searchsorted(found.bounds, starts, side="right") - 1
            rows: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for row, a, b in zip(text.tolist(), (starts - found.bounds[text]).tolist(), (stops - found.bounds[text]).tolist(), strict=True):
                rows[row].append({"start": a, "stop": b})
            spans = pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))
            names = pa.array([sorted(items.get(i, ())) for i in range(batch.num_rows)], pa.list_(pa.string()))
            n_words = pa.array(np.diff(found.bounds))
            yield pa.record_batch([batch.column("id"), n_words, spans, names], ["id", "n_words", "spans", "items"])

    return run


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the spans of each text that overlap or touch."""
    for batch in batches:
        lists = batch.column("spans")
        shift = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()) << 32
        spans = lists.flatten()
        start, stop = (spans.field(i).to_numpy() + shift for i in range(2))
        order = np.argsort(start)
        start, reach = start[order], np.maximum.accumulate(stop[order])
        first = np.append(True, start[1:] > reach[:-1])[: len(start)]
        start, stop = start[first], reach[np.append(first[1:], True)[: len(first)]]
        ends = pa.array(np.searchsorted(start, np.arange(len(lists) + 1) << 32).astype(np.int32))
        both = pa.StructArray.from_arrays([pa.array((x & 0xFFFFFFFF).astype(np.int32)) for x in (start, stop)], ["start", "stop"])
        columns = {name: batch.column(name) for name in batch.schema.names} | {"spans": pa.ListArray.from_arrays(ends, both)}
        yield pa.record_batch(list(columns.values()), list(columns))


def _patterns(items: DataFrame, window: int) -> list[Patterns]:
    table = items.select("item", "text").toArrow()
    return build_patterns(list(zip(table.column("item").to_pylist(), table.column("text").to_pylist(), strict=True)), window)


def _search_by_pass(texts: DataFrame, items: DataFrame, window: int, passes: int) -> DataFrame:
    """Hits of all items, searched for part by part; only one part's tables exist at a time."""
    spark = texts.sparkSession
    folder = new_run_dir(spark, "contamination")
    items.withColumn("pass", F.pmod(F.xxhash64("item", "text"), F.lit(passes))).write.partitionBy("pass").parquet(f"{folder}/items")
    items = spark.read.schema("item string, text string, pass int").parquet(f"{folder}/items")
    # ids may repeat or be NULL, so every text gets a number
    texts.select(F.struct(F.monotonically_increasing_id().alias("row"), "id").alias("id"), "text").write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    schema = f"id {texts.schema['id'].dataType.simpleString()}, n_words long, spans array<{_SPAN}>, items array<string>"
    for number in range(passes):
        tables = _patterns(items.where(F.col("pass") == number), window)
        texts.mapInArrow(_hits(tables), schema).write.parquet(f"{folder}/hits/pass={number}")
    found = spark.read.parquet(f"{folder}/hits").groupBy("id").agg(
        F.max("n_words").alias("n_words"),
        F.flatten(F.collect_list("spans")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    return found.mapInArrow(_merge_spans, schema).withColumn("id", F.col("id.id"))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", window: int = 13, percent: int = 5,
) -> DataFrame:
    """Which texts repeat benchmark passages, where, and of which items.

    Returns one row per text: ``id_col``, ``n_words``, ``n_hit`` (words inside any occurrence of a window),
    ``spans`` (word positions of the hits), ``items`` (their ids as sorted strings), ``contaminated`` (at
    least ``percent`` per cent of the words are hit, and at least one). Words are runs of ASCII letters and
    digits and non-ASCII characters, with ``A-Z`` as ``a-z``. NULL and empty texts have no words, and items
    without words are never found; a NULL item id counts as hits but is not listed. An empty benchmark
    leaves every text clean. Repeated and NULL text ids stay rows of their own. A benchmark of more than
    :data:`PASS_WORDS` words is searched for in parts.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    passes = 1 + (items.agg(F.sum(F.char_length("text"))).first()[0] or 0) // 4 // PASS_WORDS
    if passes > 1:
        found = _search_by_pass(texts, items, window, passes)
    else:
        schema = f"id {texts.schema['id'].dataType.simpleString()}, n_words long, spans array<{_SPAN}>, items array<string>"
        found = texts.mapInArrow(_hits(_patterns(items, window)), schema)
    merge = "aggregate(spans, struct(0L AS upto, 0L AS n), (s, x) -> struct(greatest(s.upto, bigint(x.stop)) AS upto, s.n + greatest(0L, x.stop - greatest(s.upto, bigint(x.start))) AS n), s -> s.n)"
    found = found.withColumn("n_hit", F.expr(merge))
    contaminated = (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))
    return found.select(F.col("id").alias(id_col), "n_words", "n_hit", "spans", "items", contaminated.alias("contaminated"))
