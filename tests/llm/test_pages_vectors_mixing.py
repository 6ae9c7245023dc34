"""Page texts, embedding links and source mixing on small rows with odd cases."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import embedding_links, source_mixing
from tidemark.llm.components import connected_components


def test_embedding_links(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 24))
    near = base[:20] + rng.normal(size=(20, 24)) * 0.15
    vectors = [*base.tolist(), *near.tolist(), base[0].tolist(), base[0].tolist(), None, [], [0.0] * 24, [None] * 24, [float("nan")] * 24]
    labels = [i % 2 for i in range(20)] * 3 + [0, None] + [0] * 5
    frame = spark.createDataFrame(list(zip(range(len(vectors)), vectors, labels, strict=True)), "vec_id long, embedding array<double>, label int")
    links = {i: set() for i in range(len(vectors))}
    for a in range(61):
        for b in range(61):
            x, y = np.array(vectors[a]), np.array(vectors[b])
            if a != b and labels[a] == labels[b] and x @ y >= 0.93 * np.linalg.norm(x) * np.linalg.norm(y):
                links[a].add(b)
    got = {r.vec_id: r for r in embedding_links.link_embeddings(frame).collect()}
    assert {i: r.n_links for i, r in got.items()} == {i: len(x) for i, x in links.items()}
    assert got[60].component_id == 0 and not got[60].kept and got[61].kept
    assert embedding_links.link_embeddings(frame.limit(0)).count() == 0


def test_embedding_links_of_repeated_and_null_ids(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [0.0, 1.0], 0), (1, [0.0, 1.0], 0), (None, [1.0, 0.01], 0), (None, [-1.0, 0.0], 0), (4, None, 0), (4, [0.01, 1.0], 0)]
    got = embedding_links.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    want = [(0, 0, 0, True), (0, 1, 1, False), (1, 1, 1, True), (1, 2, 1, True), (1, 2, 1, True), (4, 0, 4, True), (4, 2, 1, False)]
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in got) == want


def test_mixing_reaches_targets(spark):
    rows = [(i, "hot" if i % 3 else f"s{i % 4}", "en" if i % 7 else None) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string")
    out = source_mixing.sample_mixture(docs, {"source": F.col("source"), "lang": F.col("lang")}, power=0.5).cache()
    assert out.count() == 4000
    for name in ("source", "lang"):
        sizes = {r[0]: (r["n"] ** 0.5, r["w"]) for r in out.groupBy(name).agg(F.count("*").alias("n"), F.sum("mix_weight").alias("w")).collect()}
        want, got = (sum(x[k] for x in sizes.values()) for k in (0, 1))
        assert all(w / got == pytest.approx(n / want, rel=0.01) for n, w in sizes.values())
    expected, kept = out.agg(F.sum("mix_probability"), F.count_if("mix_kept")).first()
    assert abs(expected - kept) < 5 * expected**0.5
    assert source_mixing.sample_mixture(docs.limit(0), {"lang": F.col("lang")}).count() == 0


def test_a_rare_cell_does_not_thin_out_the_others(spark):
    rows = [(i, "big" if i % 10 else "small", 1000) for i in range(5000)]
    for more in ([], [(5000, "new", 1)]):
        docs = spark.createDataFrame(rows + more, "doc_id long, source string, size int")
        out = source_mixing.sample_mixture(docs, {"source": F.col("source")}, mass=F.col("size"), share=0.8)
        chance = {r.source: r.p for r in out.groupBy("source").agg(F.max("mix_probability").alias("p")).collect()}
        assert chance["small"] == 1 and chance.get("new", 1) == 1
        assert chance["big"] == pytest.approx((0.8 * 5000 - 500) / 4500, rel=1e-3)
    assert source_mixing.sample_mixture(docs, {"source": F.col("source")}, share=1.0).where("mix_kept").count() == 5001


def test_components_of_a_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    assert {(r.node, r.component) for r in connected_components(chain).collect()} == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}
