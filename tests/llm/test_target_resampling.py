import hashlib
import math
import re
import zlib
from collections import Counter

from tidemark.llm.target_resampling import resample

LONG = "b" * 3000


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), Counter(zlib.crc32(g.encode()) % 10_000 for g in grams)


def plain_resample(docs, target, percent, least_words):
    hashed = [features(text) for _, text in docs]
    corpus, wanted = sum((c for _, c in hashed), Counter()), sum((features(t)[1] for t in target), Counter())
    s, t = corpus.total(), wanted.total()

    def gain(b):
        return math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000))))

    rows = []
    for (doc_id, _), (n, counts) in zip(docs, hashed, strict=True):
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(b) * k for b, k in counts.items())
        rows.append([doc_id, counts.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n])
    able = sorted((r for r in rows if r[4] >= least_words), key=lambda r: (-r[3], r[0]))
    ranks = {id(r): i + 1 for i, r in enumerate(able[: percent * len(able) // 100])}
    return [(*r[:4], ranks.get(id(r))) for r in rows]


def test_draw_equals_plain_version(spark):
    texts = [None, "", " ,, ", "One", f"{LONG} é漢 {LONG}x", "A-b c9!d", *(f"the {i % 7} cat; sat on\tmat {i % 5} " * (i % 9) for i in range(60))]
    docs = list(enumerate(texts)) + [(7, texts[60]), (7, texts[60])]
    target = ["The cat sat on 3 mats", None, "the 1 cat"]
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, weight int, part int").repartition(5)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    got = [tuple(r) for r in resample(table, goal, percent=30, least_words=4).collect()]
    by_row = lambda r: (r[0], r[4] or 0)
    assert sorted(got, key=by_row) == sorted(plain_resample(docs, target, 30, 4), key=by_row)


def test_no_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (None, None)], "doc_id long, text string")
    goal = spark.createDataFrame([], "text string")
    assert {(r.n_features, r.score, r["rank"]) for r in resample(docs, goal, 100, 1).collect()} == {(9, None, None), (0, None, None)}
    assert resample(docs.limit(0), goal).count() == 0
