import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.nearest_vectors import chi_square_quantile, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, cell int, query int"


def brute_force(rows, k):
    good = [(i, np.array(v, np.float64)) for i, v, *_ in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    out = {}
    for i, v in good:
        if i % 10 == 0:
            scores = [(-(v @ w) / np.sqrt((v @ v) * (w @ w)), j) for j, w in good if j != i and len(w) == len(v)]
            out[i] = sorted((round(s, 12), j) for s, j in scores)[:k]
    return out


def found(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((round(-r.score, 12), r.vec_id))
        assert len(out[r.query_id]) == r["rank"]
    return out


def test_quantile():
    assert chi_square_quantile(0.95, 8) == pytest.approx(15.5073, abs=1e-3)


def test_recall_on_random_and_clustered_vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((30, 32))
    spread = np.concatenate([rng.standard_normal((3000, 32)), centres[rng.integers(0, 30, 6000)] + 0.3 * rng.standard_normal((6000, 32))])
    rows = [(i, v, 0, 0) for i, v in enumerate(spread.astype(np.float32).tolist())]
    got = found(nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect())
    assert sorted(got) == list(range(0, len(rows), 10))
    unit = spread / np.linalg.norm(spread, axis=1, keepdims=True)
    cosines = unit[::10] @ unit.T
    cosines[np.arange(len(cosines)), np.arange(0, len(rows), 10)] = -2
    want = np.argsort(-cosines, axis=1)[:, :5].tolist()
    hits = sum(len({j for _, j in got[10 * i]} & set(near)) for i, near in enumerate(want))
    assert hits >= 0.95 * 5 * len(want)


def test_copies_ties_and_unusable_vectors(spark):
    one, other = [1.0, 2.0, 3.0, 4.0], [4.0, 3.0, 2.0, 1.0]
    rows = [(i, one, 1, 1) for i in range(200, 0, -1)] + [(300 + i, other, 1, 1) for i in range(3)]
    bad = [None, [], [0.0] * 4, [1.0, None, 1.0, 1.0], [float("nan")] * 4, [float("inf"), 1.0, 1.0, 1.0]]
    rows += [(400 + 10 * i, v, 1, 1) for i, v in enumerate(bad)] + [(500, [1.0, 1.0], 1, 1), (501, [1.0, 0.0], 1, 1), (510, [5.0], 1, 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = found(nearest_vectors(table, F.col("vec_id") % 10 == 0).collect())
    assert got == {i: near for i, near in brute_force(rows, 5).items() if near}
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0
