"""Token-id files: tokenised texts in id order, compressed by a pair grammar per block.

Re-Pair replaces frequent pairs of ids by new symbols (rules), round after round. A file holds, per
block of texts, the remaining symbols, the rules, and how many ids each rule stands for, so any text
of a block is decoded from the few symbols that cover it. Files are Parquet, written by Spark.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.words import flat_bytes, span_codes, text_slices

#: Least uses of a pair that becomes a rule.
LEAST = 8
_KNOWN_SPANS = 1_000_000
#: New spans that are encoded as one text.
_JOINED = 1024
_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_PLAIN = np.isin(np.arange(256), list((string.ascii_letters + string.digits).encode()))
_BLOCK_SCHEMA = "part int, before long, ids array<long>, lengths array<int>, tokens long, first_symbol int, rules binary, spans binary, symbols binary"


def run_starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins in a sorted array."""
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)])


class SpanEncoder:
    """Encodes texts by their distinct spans: white space and the characters up to the next white space or mark.

    Byte-level splitting never joins a character with white space after it, so a text's ids are those of
    its spans. Spans also end between an ASCII letter or digit and a punctuation mark, if the tokenizer always
    splits there; words then are the same spans whatever follows them. Each distinct span is encoded once and remembered, up to a fixed number of spans. Texts that
    contain the name of an added token are encoded whole, because such names are cut out before splitting.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        names = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile(b"|".join(map(re.escape, names))) if names else None
        # a piece has one character per byte
        self.widths = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for piece, number in self.tokenizer.get_vocab(with_added_tokens=False).items():
            self.widths[number] = len(piece)
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str if self.tokenizer.pre_tokenizer else None
        self.marks = np.zeros(256, bool)
        self.marks[[ord(c) for c in string.punctuation if split and all(split(x + c + x)[0][0] == x for x in "a1")]] = True
        self._forget()

    def _forget(self) -> None:
        # span codes in order, and for each the number of its entry in lengths
        self.codes, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def encode(self, flat: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts with ``end_id`` after each, and the number of ids of each text."""
        whole = self._with_added_tokens(flat, offsets)
        if not len(whole):
            ids, at = self._encode_by_spans(flat, offsets)
            return np.insert(ids, at[1:], end_id), np.diff(at) + 1
        texts = [flat[offsets[i] : offsets[i + 1]].tobytes().decode("utf-8", "replace") for i in whole]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        size = np.diff(offsets)
        by_spans = np.ones(len(size), bool)
        by_spans[whole] = False
        ids, at = self._encode_by_spans(flat[np.repeat(by_spans, size)], np.append(0, np.cumsum(size * by_spans)))
        ids = np.insert(ids, np.repeat(at[whole], [len(x) for x in found]), np.fromiter(chain.from_iterable(found), np.int32))
        lengths = np.diff(at)
        lengths[whole] = [len(x) for x in found]
        return np.insert(ids, np.cumsum(lengths), end_id), lengths + 1

    def _with_added_tokens(self, flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Numbers of the texts in which the name of an added token may occur."""
        spans = [match.span() for match in self.added.finditer(flat.tobytes())] if self.added else []
        # a match across the end of a text can hide one in the next text, so both count
        return np.unique(np.searchsorted(offsets, np.array([(a, b - 1) for a, b in spans], np.int64).ravel(), side="right") - 1)

    def _encode_by_spans(self, flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and where each text begins and the last one ends among them."""
        starts = self._starts(flat, offsets)
        distinct = pc.dictionary_encode(pa.array(span_codes(flat, starts)))
        keys = distinct.dictionary.to_numpy()
        order = np.argsort(keys)
        rank = np.empty(len(keys), np.int64)
        rank[order] = np.arange(len(keys))
        which, keys = rank[distinct.indices.to_numpy()], keys[order]
        if len(self.codes) > _KNOWN_SPANS:
            self._forget()
        at = np.searchsorted(self.codes, keys)
        known = np.append(self.codes, np.uint64(0))[at] == keys
        known &= at < len(self.codes)
        slots = np.append(self.slots, 0)[at]
        new = np.flatnonzero(~known)
        if len(new):
            # any place where the span stands will do
            place = np.empty(len(keys), np.int64)
            place[which] = np.arange(len(which))
            found_at = place[new]
            begin, end = starts[found_at], np.append(starts[1:], len(flat))[found_at]
            # after a character that is surely no white space, a span that begins with white space can be joined
            alone = ~_SPACE[flat[begin]] | _SPACE[flat[end - 1]] | (flat[end - 1] >= 128)
            by_kind = np.argsort(alone, kind="stable")
            found, lengths = self._encode_spans(flat.tobytes(), begin[by_kind], end[by_kind], int((~alone).sum()))
            slots[new[by_kind]] = len(self.lengths) + np.arange(len(new))
            merged = np.append(self.codes, keys[new])
            ordered = np.argsort(merged, kind="stable")
            self.codes, self.slots = merged[ordered], np.append(self.slots, slots[new])[ordered]
            self.ids, self.lengths = np.append(self.ids, found), np.append(self.lengths, lengths)
        slot = slots[which]
        length, begin = self.lengths[slot], (np.cumsum(self.lengths) - self.lengths)[slot]
        done = np.append(0, np.cumsum(length))
        ids = self.ids[np.repeat(begin - done[:-1], length) + np.arange(done[-1])]
        return ids, done[np.searchsorted(starts, offsets)]

    def _encode_spans(self, data: bytes, begin: np.ndarray, end: np.ndarray, joined: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all spans and their number per span; the first ``joined`` spans are encoded many at a time."""
        spans = [data[a:b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
        texts = [b"".join(spans[i : min(i + _JOINED, joined)]) for i in range(0, joined, _JOINED)] + spans[joined:]
        found = self.tokenizer.encode_batch_fast([text.decode("utf-8", "replace") for text in texts], add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in found), np.int32)
        reached, wanted = np.cumsum(self.widths[ids]), np.cumsum(end - begin)
        last = np.searchsorted(reached, wanted)
        if not len(ids) or reached[-1] != wanted[-1] or (reached[last] != wanted).any():
            raise ValueError("the tokenizer file does not split texts into pieces of their bytes")
        return ids, np.diff(last, prepend=-1)

    def _starts(self, flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Text starts, marks after a letter or digit, and white space after a character that is surely none itself."""
        space = _SPACE[flat]
        cut = space.copy()
        cut[1:] &= ~space[:-1]
        wide = np.flatnonzero(cut[2:] & (flat[1:-1] >= 128)) + 2 if len(flat) > 2 else np.zeros(0, np.int64)
        # U+0085, U+00A0 and the spaces from U+1680 to U+3000 begin with these bytes
        cut[wide[(flat[wide - 2] == 0xC2) | ((flat[np.maximum(wide - 3, 0)] >= 0xE1) & (flat[np.maximum(wide - 3, 0)] <= 0xE3))]] = False
        cut[1:] |= self.marks[flat[1:]] & _PLAIN[flat[:-1]]
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        return np.flatnonzero(cut)


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_file: str) -> SpanEncoder:
    """One encoder per Python process, so that later tasks find the tokenizer loaded and common spans known."""
    return SpanEncoder(tokenizer_file)


def compress(ids: np.ndarray, first_symbol: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs until none pays off: (symbols, rules as pairs, ids that each rule stands for).

    A pair that is too rare can't become frequent again, so later rounds count only the places where a pair
    was frequent or has a new symbol.
    """
    seq, rules, spans, symbols = ids.astype(np.int64), [np.zeros((0, 2), np.int64)], np.ones(first_symbol, np.int64), first_symbol
    at = np.arange(len(seq) - 1)
    while len(at):
        ordered, order = _sorted_with_places(seq[at], seq[at + 1], symbols)
        edge = run_starts(ordered)
        uses = np.diff(edge, append=len(ordered))
        often = uses >= LEAST
        first = order[edge[often]]
        pair = np.stack([seq[at[first]], seq[at[first] + 1]], 1)
        number = np.full(len(at), -1)
        number[order[np.repeat(often, uses)]] = np.repeat(np.arange(len(pair)), uses[often])
        uses, frequent = uses[often], np.flatnonzero(number >= 0)
        at, number = at[frequent], number[frequent]
        take = _apart(at, uses[number])
        kept = np.bincount(number[take], minlength=len(pair)) >= LEAST // 2
        if not kept.any():
            break
        take &= kept[number]
        name = np.cumsum(kept) - 1 + symbols
        pair = pair[kept]
        rules.append(pair)
        spans = np.append(spans, spans[pair].sum(1))
        symbols += len(pair)
        done = at[take]
        seq[done] = name[number[take]]
        stay = np.ones(len(seq), bool)
        stay[done + 1] = False
        # frequent pairs that are still there are counted again, and those on both sides of new symbols
        live = np.zeros(len(seq), bool)
        live[at] = True
        live[done[done > 0] - 1] = True
        ends = done[done > 1]
        live[ends[~stay[ends - 1]] - 2] = True
        seq, live = seq[stay], live[stay]
        at = np.flatnonzero(live[:-1])
    return seq, np.concatenate(rules), spans[first_symbol:]


def _sorted_with_places(left: np.ndarray, right: np.ndarray, symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the pairs in order and where each stood. Sorting numbers that hold both is several times as fast as an argsort."""
    width, room = int(symbols).bit_length(), len(left).bit_length()
    pairs = left << width | right
    if 2 * width + room > 63:
        order = np.argsort(pairs)
        return pairs[order], order
    both = np.sort(pairs << room | np.arange(len(pairs)))
    return both >> room, both & ((1 << room) - 1)


def _apart(at: np.ndarray, gain: np.ndarray) -> np.ndarray:
    """Which pairs to replace so that none overlap: the one that gains more, every other one among equals."""
    beside = at[1:] - at[:-1] == 1
    before, after = beside & (gain[:-1] > gain[1:]), beside & (gain[:-1] < gain[1:])
    free = np.ones(len(at), bool)
    free[1:] &= ~before
    free[:-1] &= ~after
    # pairs that follow an equal one
    equal = np.flatnonzero(free[1:] & free[:-1] & beside & ~before & ~after) + 1
    heads = run_starts(equal - np.arange(len(equal)))
    nth = np.arange(len(equal)) - np.repeat(heads, np.diff(heads, append=len(equal)))
    free[equal[nth % 2 == 0]] = False
    return free


def expand(symbols: np.ndarray, first_symbol: int, rules: np.ndarray) -> np.ndarray:
    """The ids that the symbols stand for."""
    size = np.ones(first_symbol + len(rules), np.int64)
    while (size[first_symbol:] != (longer := size[rules].sum(1))).any():
        size[first_symbol:] = longer
    ends = np.cumsum(size[symbols])
    out, begin = np.empty(ends[-1] if len(ends) else 0, np.int64), ends - size[symbols]
    while len(symbols):
        inner = symbols >= first_symbol
        out[begin[~inner]] = symbols[~inner]
        pair, begin = rules[symbols[inner] - first_symbol], begin[inner]
        symbols, begin = pair.T.ravel(), np.concatenate([begin, begin + size[pair[:, 0]]])
    return out


def decode_range(start: int, stop: int, first_symbol: int, rules: np.ndarray, spans: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block, from the symbols that cover them only."""
    size = np.append(np.ones(first_symbol, np.int64), spans)[symbols]
    ends = np.cumsum(size)
    low, high = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left") + 1
    skipped = int(ends[low - 1]) if low else 0
    return expand(symbols[low:high], first_symbol, rules)[start - skipped : stop - skipped]


def _encode_blocks(tokenizer_file: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_file)
        first_symbol = encoder.tokenizer.get_vocab_size()
        names = [x.split()[0] for x in _BLOCK_SCHEMA.split(", ")]
        before = 0
        for batch in text_slices(batches, max_bytes=1 << 22):
            ids, lengths = encoder.encode(*flat_bytes(batch.column("text")), end_id)
            symbols, rules, spans = compress(ids, first_symbol)
            packed = [x.astype("<u4").tobytes() for x in (rules, spans, symbols)]
            row = [TaskContext.get().partitionId(), before, batch.column("id").to_pylist(), lengths.tolist(), len(ids), first_symbol, *packed]
            kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int64(), pa.int32(), *[pa.binary()] * 3]
            yield pa.record_batch([pa.array([x], kind) for x, kind in zip(row, kinds, strict=True)], names)
            before += len(ids)

    return run


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            block = {name: batch.column(name)[row] for name in batch.schema.names}
            rules, symbols = (np.frombuffer(block[x].as_buffer(), "<u4").astype(np.int64) for x in ("rules", "symbols"))
            ids = expand(symbols, block["first_symbol"].as_py(), rules.reshape(-1, 2)).astype("<u4")
            lengths = block["lengths"].values.to_numpy().astype(np.int64)
            ends = np.cumsum(lengths)
            data = pa.array([ids[a:b].tobytes() for a, b in zip(ends - lengths, ends, strict=True)], pa.binary())
            begin = pa.array(block["start"].as_py() + ends - lengths)
            yield pa.record_batch([block["ids"].values, begin, pa.array(lengths), data], ["id", "start", "n_tokens", "token_ids"])


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0) -> None:
    """Tokenise every text, append ``end_id``, and write the ids to ``path`` in ascending id order.

    NULL and empty texts have the end id only. The name of an added token inside a text becomes that token,
    as the tokenizer has it by default.
    Repeated ids stay separate texts; NULL ids come first. Further columns are ignored, and an empty
    table writes files without blocks. Texts are sorted by range, so only one text must fit in memory.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(_encode_blocks(tokenizer_file, end_id), _BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per text: ``id``, ``start`` (ids of all texts before it), ``n_tokens``, ``token_ids``.

    ``token_ids`` holds the ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(path)
    # one row per written part, so small at any size
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("start"))
    placed = blocks.join(F.broadcast(parts), "part").withColumn("start", F.col("start") + F.col("before"))
    return placed.mapInArrow(_decode_blocks, "id long, start long, n_tokens long, token_ids binary")
