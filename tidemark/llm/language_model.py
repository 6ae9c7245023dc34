"""Text scores from a log-bilinear language model and corpus word counts.

The most frequent words have vectors of their own. Every task fits the vectors on all its training texts by
noise-contrastive estimation; Spark then averages them, weighted by how often each task met the word. All other words share one place in the model and are told apart by their counts over all training texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.log_bilinear import Contexts, LogBilinear, Trainer, log_chances, untrained
from tidemark.llm.words import U64, find_words, flat_bytes, text_slices
from tidemark.session import new_run_dir

#: Words whose counts every task holds; the others are looked up by a join.
FREQUENT = 1 << 17
#: Words that have vectors, at most, and how often they must occur in training.
VECTORS = 1 << 14
LEAST_COUNT = 20
_END = U64(1)
_FLUSH = 2_000_000


class ScoringTables(NamedTuple):
    """Frequent words by code, with their counts and their numbers in the model: 0 other words, 1 text end."""

    words: np.ndarray
    counts: np.ndarray
    numbers: np.ndarray


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Word codes of all texts with an end code after each, and where each text begins."""
    found = find_words(*flat_bytes(batch.column("text")))
    codes = np.insert(found.code, found.bounds[1:], _END)
    return codes, found.bounds + np.arange(len(found.bounds))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words, counts = np.zeros(0, U64), np.zeros(0, np.int64)
    for batch in text_slices(batches):
        codes, _ = _tokens(batch)
        new, n = np.unique(codes, return_counts=True)
        words, place = np.unique(np.concatenate([words, new]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, n])).astype(np.int64)
        if len(words) > _FLUSH:
            yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])
            words, counts = words[:0], counts[:0]
    yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def _find(tables: ScoringTables, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each token in the tables, and whether it is there."""
    place = np.minimum(np.searchsorted(tables.words, codes), len(tables.words) - 1)
    return place, tables.words[place] == codes


def _contexts(own: np.ndarray, starts: np.ndarray) -> Contexts:
    """Tokens with the two before them; texts begin after two ends."""
    one, two = np.ones_like(own), np.ones_like(own)
    one[1:], two[2:] = own[:-1], own[:-2]
    two[np.minimum(starts[:-1] + 1, len(own) - 1)] = 1
    one[starts[:-1]] = two[starts[:-1]] = 1
    return Contexts(own, one, two)


def _learn(tables: ScoringTables, model: LogBilinear, counts: np.ndarray):
    """Vectors after one pass over a task's texts: a row for each word it met, then one for each class."""
    width = model.near.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, met = Trainer(model, counts), np.zeros(len(counts), np.int64)
        for batch in text_slices(batches, max_bytes=1 << 20):
            codes, starts = _tokens(batch)
            place, held = _find(tables, codes)
            own = np.where(held, tables.numbers[place], 0)
            trainer.learn(_contexts(own, starts))
            met += np.bincount(own, minlength=len(met))
        if not met.any():
            return
        at, classes = np.flatnonzero(met), trainer.model.classes
        words = np.concatenate([x[at] for x in trainer.model[1:4]], 1)
        rows = np.concatenate([words, np.pad(classes, ((0, 0), (0, 2 * width)))])
        number = np.concatenate([at, len(met) + np.arange(len(classes))]).astype(np.int32)
        weight = np.concatenate([met[at], np.full(len(classes), met.sum())])
        yield pa.record_batch([pa.array(number), pa.array(weight), *map(pa.array, rows.T.copy())], ["number", "n", *_columns(width)])

    return run


def _columns(width: int) -> list[str]:
    return [f"v{i}" for i in range(3 * width)]


def fit_model(training: DataFrame, tables: ScoringTables, counts: np.ndarray) -> LogBilinear:
    """Average of the models that the tasks fit on their parts of ``training``, all from the same beginning."""
    model = untrained(counts)
    width = model.near.shape[1]
    names = _columns(width)
    fitted = training.mapInArrow(_learn(tables, model, counts), "number int, n long, " + ", ".join(f"{name} float" for name in names))
    means = [(F.sum(F.col(name) * F.col("n")) / F.sum("n")).cast("float").alias(name) for name in names]
    found = fitted.groupBy("number").agg(*means).toArrow()
    number = found.column("number").to_numpy()
    rows = np.stack([found.column(name).to_numpy() for name in names], 1) if len(number) else np.zeros((0, 3 * width), np.float32)
    word = number < len(counts)
    for k, vectors in enumerate((model.near, model.far, model.target)):
        vectors[number[word]] = rows[word, k * width : (k + 1) * width]
    model.classes[number[~word] - len(counts)] = rows[~word, :width]
    return model


def _score(tables: ScoringTables, model: LogBilinear, total: int, distinct: int, other: float):
    base = np.log10(total + distinct + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=1 << 20):
            codes, starts = _tokens(batch)
            place, held = _find(tables, codes)
            own = np.where(held, tables.numbers[place], 0)
            log_count = np.where(held, np.log10(tables.counts[place] + 1.0), 0.0)
            chance = log_chances(model, _contexts(own, starts)) / np.log(10) + np.where(own == 0, log_count - other, 0.0)
            known = held & (tables.counts[place] > 0)
            sums = [np.add.reduceat(x, starts[:-1]) for x in (log_count - base, chance, known.astype(np.int64))]
            rare = np.append(0, np.cumsum(~held))[starts]
            lists = pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(codes[~held].view(np.int64)))
            columns = [batch.column("id"), batch.column("held_out"), pa.array(np.diff(starts)), pa.array(sums[2]), pa.array(sums[0]), pa.array(sums[1]), lists]
            yield pa.record_batch(columns, ["id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare"])

    return run


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the texts that are not ``held_out`` and score all texts.

    Tokens are runs of non-white-space, with ``A-Z`` as ``a-z``, and one end per text; NULL and empty texts
    are an end only. Returns ``id_col``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 of add-one smoothed word frequencies, summed) and ``score``
    (log10 probability of the text under the model). Repeated and NULL ids stay rows of their own. Without any training text every
    token is unknown. Words beyond the most frequent ones are looked up by a join on their code.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "scores")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).alias("text"))
    training = texts.where("not held_out").select("text")

    counts = training.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts.write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.count("*").alias("distinct")).first()
    top = counts.orderBy((F.col("word") == int(_END)).desc(), F.desc("n"), "word").limit(FREQUENT).toArrow()
    words, n = top.column("word").to_numpy().view(U64), top.column("n").to_numpy()
    if not len(words):
        words, n = np.array([_END]), np.zeros(1, np.int64)

    # the text end comes first, then words by falling count
    own = max(1, int((n[1:VECTORS] >= LEAST_COUNT).sum()) + 1)
    other_total, other_distinct = size["total"] - int(n[:own].sum()), max(0, size["distinct"] - own)
    numbers = np.where(np.arange(len(words)) < own, np.arange(len(words)) + 1, 0)
    order = np.argsort(words)
    tables = ScoringTables(words[order], n[order], numbers[order])
    model = fit_model(training, tables, np.append(other_total, n[:own]).astype(np.float64))
    other = np.log10(other_total + other_distinct + 1)
    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double, rare array<long>"
    texts.mapInArrow(_score(tables, model, size["total"], size["distinct"], other), schema).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")

    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("gain"))
    gain = F.coalesce("gain", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(size["total"]).cast("long").alias("train_tokens"), (F.col("base_score") + gain).alias("base_score"), (F.col("score") + gain).alias("score"),
    )
