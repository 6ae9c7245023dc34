"""Language identification by error-correcting output codes.

Every language has a codeword of bits. For each bit, a naive Bayes classifier over hashed byte n-grams
predicts whether a text's language has it; the codeword with the least weighted loss wins. Languages
that several bits tell apart survive a wrong bit, and a close second codeword marks an ambiguous text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import U64, flat_bytes, mix, text_slices

UNKNOWN = "und"
_ORDERS = (1, 2, 3)
_FEATURE_BITS = 13
_LOWER = np.arange(256, dtype=U64)
_LOWER[65:91] += U64(32)


class LanguageModel(NamedTuple):
    """Languages, their codewords (+1/-1), and per bit the n-gram weights and the bit's reliability."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray


def _features(flat: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per order, the feature numbers of the n-grams that start at each byte, and where each text's own n-grams stop."""
    code = np.zeros(len(flat), U64)
    for order in range(1, max(_ORDERS) + 1):
        code = (code[: len(flat) - order + 1] << U64(8)) | _LOWER[flat[order - 1 :]]
        if order in _ORDERS:
            stops = np.maximum(offsets[:-1], offsets[1:] - order + 1)
            yield ((mix(code + U64(order << 32))) >> U64(64 - _FEATURE_BITS)).astype(np.int64), stops


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Feature counts per language over all of a task's texts."""
    counts: dict[str, np.ndarray] = {}
    for batch in text_slices(batches, max_bytes=1 << 20):
        flat, offsets = flat_bytes(batch.column("text"))
        names = batch.column("lang").to_pylist()
        known = {name: i for i, name in enumerate(sorted(set(names)))}
        lang = np.repeat(np.array([known[x] for x in names], np.int64), np.diff(offsets)) << _FEATURE_BITS
        for feature, stops in _features(flat, offsets):
            inside = np.arange(len(feature)) < np.repeat(stops, np.diff(offsets))[: len(feature)]
            seen = np.bincount((feature + lang[: len(feature)])[inside], minlength=len(known) << _FEATURE_BITS).reshape(len(known), -1)
            for name, i in known.items():
                counts[name] = counts.get(name, 0) + seen[i]
    for name, seen in counts.items():
        at = np.flatnonzero(seen)
        yield pa.record_batch([pa.array([name] * len(at)), pa.array(at.astype(np.int32)), pa.array(seen[at])], ["lang", "feature", "n"])


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """Codewords of ``n`` languages: all splits of up to 5 languages, else random even splits."""
    if n <= 5:
        splits = np.arange(1, max(2, 1 << max(0, n - 1)))
        bits = (splits[None, :] >> np.arange(n)[:, None]) & 1
        return np.where(bits[:, : max(1, len(splits))], 1.0, -1.0)
    rng = np.random.default_rng(seed)
    columns = [rng.permutation(np.arange(n) % 2) for _ in range(int(12 * np.ceil(np.log2(n))))]
    return np.stack(columns, 1) * 2.0 - 1


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit on all labelled texts; rows with a NULL text or language are left out.

    What reaches Spark's driver is a table of languages by ``2**13`` features, at any corpus size.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    counts = rows.mapInArrow(_count, "lang string, feature int, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(counts.column("lang").to_pylist()))
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((0, 0)), np.zeros(0))
    table = np.zeros((len(languages), 1 << _FEATURE_BITS))
    row = np.searchsorted(np.array(languages), np.array(counts.column("lang").to_pylist()))
    table[row, counts.column("feature").to_numpy()] = counts.column("n").to_numpy()
    codes = codewords(len(languages))
    share = (table + 0.5) / (table + 0.5).sum(1, keepdims=True)
    weights, reliability = [], []
    for bit in codes.T:
        yes, no = (share[bit == side].mean(0) if (bit == side).any() else share.mean(0) for side in (1, -1))
        weights.append(np.log(yes / no))
        reliability.append(((yes - no) * weights[-1]).sum())
    reliability = np.array(reliability)
    return LanguageModel(languages, codes, np.array(weights), reliability / max(reliability.max(initial=0), 1e-9))


def _predict(model: LanguageModel, closeness: float, text_col: str, returned: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col, 1 << 20):
            flat, offsets = flat_bytes(batch.column(text_col))
            margins = np.zeros((len(model.weights), batch.num_rows))
            for feature, stops in _features(flat, offsets):
                low, high = np.minimum(offsets[:-1], len(feature)), np.minimum(stops, len(feature))
                for bit, weights in enumerate(model.weights):
                    total = np.append(0.0, np.cumsum(weights[feature]))
                    margins[bit] += total[high] - total[low]
            loss = np.logaddexp(0, -model.codes[:, :, None] * np.clip(margins, -30, 30)[None])
            loss = (loss * model.reliability[:, None]).sum(1)
            chance = np.exp(loss.min(0) - loss)
            chance /= chance.sum(0)
            best, ordered = chance.argmax(0), np.sort(chance, 0)
            second = ordered[-2] if len(ordered) > 1 else np.zeros(batch.num_rows)
            letters = batch.column("has_letters").to_numpy(zero_copy_only=False).astype(bool)
            lang = [model.languages[i] if ok else UNKNOWN for i, ok in zip(best.tolist(), letters.tolist(), strict=True)]
            score = np.where(letters, ordered[-1], 0.0)
            ambiguous = letters & (second > closeness * ordered[-1])
            columns = [pa.array(lang, pa.string()), pa.array(score), pa.array(ambiguous)]
            kept = [batch.column(name) for name in returned]
            yield pa.record_batch([*kept, *columns], [*returned, "lang_pred", "score", "ambiguous"])

    return run


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text", keep: list[str] | None = None, closeness: float = 0.5) -> DataFrame:
    """Language of every text: the columns ``keep``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    A text that is NULL, empty or without any letter, and any text if the model knows no language, gets
    ``und`` with score 0. ``ambiguous`` marks texts whose second codeword has over ``closeness`` times the
    chance of the first. Labels and other columns are never inputs. Columns of ``docs`` that are kept must
    not have the names of the three new ones.
    """
    keep = keep or ["doc_id"]
    if not model.languages:
        return docs.select(*keep, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("ambiguous"))
    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(*dict.fromkeys([*keep, text_col]), letters.alias("has_letters"))
    schema = docs.select(*keep).schema.add("lang_pred", "string").add("score", "double").add("ambiguous", "boolean")
    return rows.mapInArrow(_predict(model, closeness, text_col, keep), schema)
