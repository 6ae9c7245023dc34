"""The log-bilinear model against plain sums, and on text whose next word is known."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import language_model, log_bilinear


def test_probabilities_equal_plain_sums():
    counts = np.array([50.0, 900, 700, 300, 200, 90, 80, 40, 30, 30, 20, 20, 20])
    model = log_bilinear.untrained(counts, width=4, classes=4)
    tokens = np.arange(len(counts))
    for one, two in ((0, 1), (5, 12)):
        got = np.exp(log_bilinear.log_chances(model, log_bilinear.Contexts(tokens, np.full_like(tokens, one), np.full_like(tokens, two))))
        context = [*(model.near[one] + model.far[two])[:-1].tolist(), 1.0]
        classes = [math.exp(sum(a * b for a, b in zip(context, row.tolist(), strict=True))) for row in model.classes]
        want = []
        for number, (first, stop) in enumerate(zip(model.edges[:-1], model.edges[1:], strict=True)):
            inner = [math.exp(sum(a * b for a, b in zip(context, row.tolist(), strict=True))) for row in model.target[first:stop]]
            want += [classes[number] / sum(classes) * x / sum(inner) for x in inner]
        assert got == pytest.approx(want, rel=1e-4) and got.sum() == pytest.approx(1, rel=1e-4)


def test_training_learns_what_follows():
    own = np.tile(np.arange(40), 2000)
    counts = np.bincount(own).astype(float)
    tokens = log_bilinear.Contexts(own, np.roll(own, 1), np.roll(own, 2))
    before = log_bilinear.untrained(counts, classes=6)
    trainer = log_bilinear.Trainer(before, counts)
    for _ in range(10):
        trainer.learn(tokens)
    low, high = (log_bilinear.log_chances(m, tokens).mean() for m in (before, trainer.model))
    assert low == pytest.approx(-math.log(40), abs=0.2) and high > low / 2


def test_scores_of_held_out_texts_beat_word_counts(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    total = language_model.score_texts(docs, F.col("doc_id") % 5 == 0).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert total[1] < total[0] < 0
