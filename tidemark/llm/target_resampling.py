"""Importance resampling towards a target distribution, on hashed n-gram counts.

Every text's separators are collapsed to single spaces. An overlapped regular-expression scan then gives, at each
word, the span of its longest n-gram; shorter ones end with the words inside it. The CRC-32 of each n-gram's bytes
picks one of a fixed number of buckets. A text's weight is the summed log-ratio of its buckets' shares in the target
and in the corpus; adding Gumbel noise to the weights and keeping the highest draws without replacement in
proportion to them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import text_slices
from tidemark.session import new_run_dir, shared_dir

#: ASCII letters, as lower case, digits and all bytes of other characters stay; anything else separates words.
_CLEAN = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b > 127 else b + 32 if 65 <= b < 91 else 32 for b in range(256))
_LONG = 64


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ 0xEDB88320, table >> 1).astype(np.uint32)
    return table


_CRC = _crc_table()


def ngram_pattern(longest: int) -> regex.Pattern:
    """Whole words at a word's start, up to ``longest`` of them, between single spaces."""
    return regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){0,%d}+(?![^ ])" % (longest - 1))


def extend_crcs(crcs: np.ndarray, flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 values after the bytes ``flat[start:end]`` of each row, given those before them."""
    lengths = ends - starts
    out = crcs.copy()
    for i in np.flatnonzero(lengths > _LONG).tolist():
        out[i] = zlib.crc32(flat[starts[i] : ends[i]], int(crcs[i]))
    short = np.flatnonzero(lengths <= _LONG)
    order = short[np.argsort(-lengths[short].astype(np.int8), kind="stable")]
    at, state = starts[order], ~crcs[order]
    more = np.searchsorted(-lengths[order], -np.arange(_LONG + 1))
    for k in range(_LONG):
        n = more[k]
        if not n:
            break
        part = state[:n]
        state[:n] = _CRC[(part ^ flat[at[:n] + k]) & 255] ^ part >> 8
    out[order] = ~state
    return out


def ngram_buckets(texts: list[bytes | None], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of every n-gram of the texts in turn, with each text's number of n-grams and of words."""
    pattern = ngram_pattern(longest)
    clean = [b" ".join((text or b"").translate(_CLEAN).split()) for text in texts]
    spans = [np.fromiter(chain.from_iterable(m.span() for m in pattern.finditer(text, overlapped=True)), np.int64) for text in clean]
    words = np.array([len(s) // 2 for s in spans], np.int64)
    size = np.array([len(text) + 1 for text in clean], np.int64)
    spans = (np.concatenate(spans).reshape(-1, 2) if len(spans) else np.zeros((0, 2), np.int64)) + np.repeat(np.cumsum(size) - size, words)[:, None]
    flat = np.frombuffer(b" ".join(clean) + b" ", np.uint8)
    starts, reach = spans.T
    word_ends = np.minimum(np.append(starts[1:], len(flat)) - 1, reach)
    found = np.full((len(starts), longest), -1, np.int64)
    rows, crcs, at = np.arange(len(starts)), np.zeros(len(starts), np.uint32), starts
    for n in range(longest):
        ends = word_ends[rows + n]
        crcs = extend_crcs(crcs, flat, at, ends)
        found[rows, n] = crcs % np.uint32(buckets)
        on = ends < reach[rows]
        rows, crcs, at = rows[on], crcs[on], ends[on]
    owner = np.repeat(np.arange(len(words)), words)
    return found[found >= 0], np.bincount(owner, (found >= 0).sum(1), len(words)).astype(np.int64), words


def _width(buckets: int) -> np.dtype:
    return np.dtype("<u2" if buckets <= 1 << 16 else "<u4")


def _features(longest: int, buckets: int):
    width = _width(buckets)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "_text", 1 << 21):
            found, counts, words = ngram_buckets(batch.column("_text").cast(pa.binary()).to_pylist(), longest, buckets)
            offsets = np.append(0, np.cumsum(counts * width.itemsize)).astype(np.int32)
            data = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(found.astype(width).tobytes())])
            columns = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.record_batch([*columns, pa.array(words), data], [*batch.schema.names[:-1], "_words", "_buckets"])

    return run


def _flat_buckets(column: pa.Array, width: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All bucket numbers of a column written by :func:`_features`, and how many each row has."""
    at = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    flat = np.frombuffer(data, np.uint8)[at[0] : at[-1]].view(width) if data is not None and len(at) else np.zeros(0, width)
    return flat, np.diff(at) // width.itemsize


def _count(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(_flat_buckets(batch.column(0), _width(buckets))[0], minlength=buckets)
        yield pa.record_batch([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    return run


def _weigh(gains: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, counts = _flat_buckets(batch.column(batch.num_columns - 1), _width(len(gains)))
            sums = np.append(0, np.cumsum(gains[flat]))
            ends = np.cumsum(counts)
            weight = sums[ends] - sums[ends - counts]
            columns = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.record_batch([*columns, pa.array(counts.astype(np.int64)), pa.array(weight)], [*batch.schema.names[:-1], "n_features", "weight"])

    return run


def hash_ngrams(texts: DataFrame, keep: list[str], text_col: str, longest: int, buckets: int, path: str) -> DataFrame:
    """Scan every text once and store its words' number and its n-grams' buckets at ``path``."""
    rows = texts.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text_col}`").alias("_text"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]]
    rows.mapInArrow(_features(longest, buckets), ", ".join([*fields, "_words long", "_buckets binary"])).write.parquet(path)
    return texts.sparkSession.read.parquet(path)


def bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs; one number per bucket reaches Spark's driver."""
    counted = hashed.select("_buckets").mapInArrow(_count(buckets), "bucket long, n long").groupBy("bucket").sum("n")
    out = np.zeros(buckets, np.int64)
    for bucket, n in counted.collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's smoothed share in the target to that in the corpus."""
    size = len(corpus)
    s, t = corpus.astype(np.float64), target.astype(np.float64)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + size) / ((s + 1) * (t.sum() + size)))).astype(np.int64)


def resample(
    texts: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, longest: int = 3, buckets: int = 10_000,
    seed: int = 42, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the texts of at least ``least_words`` words so that their n-grams resemble ``target``'s.

    Returns for every text ``id_col``, ``n_features`` (its n-grams), ``weight`` (their summed gains), ``score`` (with
    noise from ``seed`` and the id) and ``rank``, from 1 by falling score, then id; NULL if not drawn. NULL and
    empty texts have no n-grams. Rows with equal ids get equal noise and are ranked one by one; rows with a NULL id
    have no score and are never drawn or counted.
    """
    spark = texts.sparkSession
    shared_dir(spark)
    path = new_run_dir(spark, "resample")
    hashed = hash_ngrams(texts, [id_col], text_col, longest, buckets, f"{path}/texts")
    wanted = hash_ngrams(target, [], target_text_col, longest, buckets, f"{path}/target")
    gains = bucket_gains(bucket_counts(hashed, buckets), bucket_counts(wanted, buckets))
    kind = hashed.schema[id_col].dataType.simpleString()
    rows = hashed.select(F.col(f"`{id_col}`").alias("id"), "_words", "_buckets")
    weighed = rows.mapInArrow(_weigh(gains), f"id {kind}, words long, n_features long, weight long")
    uniform = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    ranked = _numbered(scored.withColumn("able", F.col("id").isNotNull() & (F.col("words") >= least_words)))
    drawn = F.col("able") & (F.col("number") * 100 <= F.col("texts") * percent)
    return ranked.select(F.col("id").alias(id_col), "n_features", "weight", "score", F.when(drawn, F.col("number")).alias("rank"))


def _numbered(scored: DataFrame) -> DataFrame:
    """Number the ``able`` rows by falling score, then id, and add how many there are.

    Rows are sorted over all partitions; only the partitions' row counts are added up in one place.
    """
    order = [F.desc("able"), F.desc("score"), F.asc("id")]
    row = F.monotonically_increasing_id()
    placed = scored.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = placed.withColumn("part", F.shiftright(row, 33)).withColumn("place", row.bitwiseAND((1 << 33) - 1)).checkpoint()
    sizes = placed.where("able").groupBy("part").count().collect()
    before, total = {}, 0
    for part, count in sorted(sizes):
        before[part] = total
        total += count
    spark = scored.sparkSession
    parts = spark.createDataFrame(list(before.items()), "part long, before long")
    return placed.join(F.broadcast(parts), "part", "left").select(
        "id", "n_features", "weight", "score", "able", (F.col("before") + F.col("place") + 1).alias("number"), F.lit(total).alias("texts")
    )
