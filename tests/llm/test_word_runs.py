import random

import numpy as np

from tidemark.llm.word_runs import collapse_runs, find_runs, runs_report


def plain_runs(x: list) -> list[tuple[int, int, int]]:
    """Every run by comparing all words at all distances."""
    out = []
    for q in range(1, len(x) // 4 + 1):
        i = 0
        while i + q < len(x):
            j = i
            while j + q < len(x) and x[j] == x[j + q]:
                j += 1
            part = x[i : j + q]
            smallest = not any(part[r:] == part[:-r] for r in range(1, q))
            if j > i and len(part) >= max(6, 4 * q) and smallest:
                out.append((i, len(part), q))
            i = j + 1
    return sorted(out, key=lambda run: (run[0], run[2]))


def repetitive_text(rng: random.Random) -> list[int]:
    x = [rng.randrange(rng.randint(1, 5)) for _ in range(rng.randrange(90))]
    if len(x) > 9 and rng.random() < 0.7:
        start, period = rng.randrange(len(x)), rng.randint(1, 14)
        for i in range(start + period, len(x)):
            x[i] = x[i - period]
        if rng.random() < 0.5:
            x[rng.randrange(len(x))] = 9
    return x


def test_runs_equal_plain_search():
    rng = random.Random(3)
    for _ in range(400):
        texts = [repetitive_text(rng) for _ in range(rng.randint(1, 4))]
        bounds = np.cumsum([0, *map(len, texts)])
        want = [(int(bounds[i]) + s, n, q) for i, x in enumerate(texts) for s, n, q in plain_runs(x)]
        got = find_runs(np.array([w for x in texts for w in x], np.int64), bounds)
        assert [tuple(row) for row in got.tolist()] == want


def test_long_texts_of_one_word_and_of_long_periods():
    n = 50_000
    for x, want in ((np.zeros(n, np.int64), [0, n, 1]), (np.arange(n) % 4099, [0, n, 4099])):
        assert find_runs(x, np.array([0, n])).tolist() == [want]


def test_collapsed_texts_and_odd_rows(spark):
    rows = [
        (1, "x  a b\ta b a b a b y", 5), (1, "x  a b\ta b a b a b y", 5), (None, "no no no no no no", 6),
        (2, None, 7), (3, "", 8), (4, "  ", 9), (5, "No no No no No no é", 10),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert set(got[1].asDict()) == {"doc_id", "runs", "collapsed"}
    assert (got[1].collapsed, [tuple(r) for r in got[1].runs]) == ("x a b y", [(1, 8, 2)])
    assert got[None].collapsed == "no"
    assert [got[i].collapsed for i in (2, 3, 4)] == ["", "", ""]
    assert got[5].collapsed == "No no No no No no é"
    report = runs_report(docs)
    assert report.count() == len(rows)
    best = report.where("doc_id = 1").first()
    assert (best.n_runs, best.start, best.length, best.period, best.exponent_milli) == (1, 1, 8, 2, 4000)
    assert report.where("doc_id = 2").first().start is None
    assert collapse_runs(docs.limit(0)).count() == 0
