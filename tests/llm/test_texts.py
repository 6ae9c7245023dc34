"""Text operators against plain Python versions, on small rows with odd cases."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import contamination, jobs, language, language_model, parity_join, piece_counts, secret_scan, token_files
from tidemark.llm.words import find_words, flat_bytes

LONG = " ".join(f"w{i % 977} é{i % 31}" for i in range(60_000))
BASE = [f"word{i}" for i in range(120)]
TEXTS = [
    None, "", "  \n ", "one", "One", "two words", " ".join(BASE), " ".join(BASE), " ".join(BASE[:60] + ["new"] + BASE[61:]),
    " ".join(BASE[:20] + list("abcdefghijklmnop") + BASE[36:]), "a\x0bb\tc  漢字　x  y", LONG, "!!! ??? 123", "Le chat est là", "The cat is there",
]
SCHEMA = "doc_id long, text string, lang string, source string, id string, size int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "fr" if text and "é" in text else "en", None if i % 5 == 0 else f"s{i % 3}", "clash", i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text, pattern="[^\x20\x09-\x0d]+"):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_words_across_pieces():
    texts = ["ab Cd", "x" * 1_300_000 + " cd", "", "cd"]
    found = find_words(*flat_bytes(pa.array(texts)))
    assert found.bounds.tolist() == [0, 2, 4, 4, 5]
    assert found.code[1] == found.code[3] == found.code[4] != found.code[2]


@pytest.mark.parametrize(("ngram", "similar"), [(3, 90), (5, 80)])
def test_jaccard_groups(docs, ngram, similar):
    sets = []
    for text in TEXTS:
        w = words(text)
        sets.append({tuple(w[i : i + ngram]) for i in range(max(1, len(w) - ngram + 1))} if w else set())
    component = list(range(len(TEXTS)))
    for _ in TEXTS:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= similar * len(x | y):
                    component[a] = min(component[a], component[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in parity_join.jaccard_groups(docs, ngram=ngram, similar=similar).collect()}
    assert got == {i: (len(sets[i]), component[i]) for i in range(len(TEXTS))}


def test_jaccard_groups_with_null_ids(spark):
    text = " ".join(BASE)
    docs = spark.createDataFrame([(None, text), (7, text), (None, text + " x"), (3, text + " y"), (None, None)], "doc_id long, text string")
    got = sorted(tuple(r) for r in parity_join.jaccard_groups(docs).select(F.coalesce("doc_id", F.lit(-1)), "n_shingles", F.coalesce("component_id", F.lit(-1))).collect())
    assert got == [(-1, 0, -1), (-1, 118, -1), (-1, 119, -1), (3, 119, 3), (7, 118, 3)]


def test_names_of_added_tokens(spark, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(jobs.tokenizer_path())
    texts = ["a b", "a <|endoftext|> b", "", "c<|endoftext|>", None, "<|endof", "text|> d\n e", "<|endoftext|><|endoftext|>"]
    token_files.write_token_files(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), f"{tmp_path}/t", jobs.tokenizer_path())
    got = [np.frombuffer(r.token_ids, "<u4").tolist() for r in token_files.read_token_files(spark, f"{tmp_path}/t").orderBy("id").collect()]
    assert got == [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] for text in texts]
    assert 50256 in got[1]


def test_token_files_round_trip(spark, docs, empty, tmp_path):
    from tokenizers import Tokenizer

    path = jobs.tokenizer_path()
    tokenizer = Tokenizer.from_file(path)
    token_files.write_token_files(docs, f"{tmp_path}/t", path)
    start = 0
    for row in token_files.read_token_files(spark, f"{tmp_path}/t").orderBy("id").collect():
        want = [*tokenizer.encode(TEXTS[row.id] or "", add_special_tokens=False).ids, 0]
        assert (row.start, np.frombuffer(row.token_ids, "<u4").tolist()) == (start, want)
        start += len(want)
    token_files.write_token_files(empty, f"{tmp_path}/e", path)
    assert token_files.read_token_files(spark, f"{tmp_path}/e").count() == 0


def test_grammar_random_access():
    ids = np.random.default_rng(1).zipf(1.3, 50_000) % 500
    symbols, rules, spans = token_files.compress(ids, 500)
    assert len(symbols) < len(ids) and (token_files.expand(symbols, 500, rules) == ids).all()
    assert (token_files.decode_range(777, 4321, 500, rules, spans, symbols) == ids[777:4321]).all()


def test_contamination(spark, docs, empty):
    items = [(1, " ".join(BASE[5:30])), (10, " ".join(BASE[5:18])), (2, "Two, words!"), (None, "one"), (3, None), (4, "...")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = {}
    for item, text in items:
        w = words(text, pattern)
        for i in range(max(0, len(w) - min(13, len(w)) + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + 13]), set()).add(item)
    for row in contamination.find_contamination(docs, benchmark).collect():
        w, hit, found = words(TEXTS[row.doc_id], pattern), set(), set()
        for window, names in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= names
        assert (row.n_words, row.n_hit, row.items) == (len(w), len(hit), sorted(str(x) for x in found if x is not None))
        assert row.contaminated == (bool(hit) and 20 * len(hit) >= len(w))
    assert not contamination.find_contamination(docs, benchmark.limit(0)).where("contaminated").count()
    assert contamination.find_contamination(empty, benchmark).count() == 0


def test_contamination_in_parts(spark, monkeypatch):
    items = [(i, " ".join(BASE[i * 7 : i * 7 + 20])) for i in range(12)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    text = " ".join(BASE[:50] + ["new"] + BASE[70:])
    docs = spark.createDataFrame([(1, text), (1, text), (1, "clean"), (None, text), (None, "clean"), (2, None)], "doc_id long, text string")
    whole = sorted(map(repr, contamination.find_contamination(docs, benchmark).collect()))
    monkeypatch.setattr(contamination, "PASS_WORDS", 100)
    assert sorted(map(repr, contamination.find_contamination(docs, benchmark).collect())) == whole and len(whole) == 6


def test_missing_languages_are_filled_in(spark, small_dir):
    known = spark.read.parquet(f"{small_dir}/documents.parquet").where("text rlike '[a-z]'")
    unlabelled = known.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.identify_language(spark, unlabelled, small_dir).count() == known.count()
    hidden = known.withColumn("truth", F.col("lang")).withColumn("lang", F.when(F.col("doc_id") % 4 != 0, F.col("lang")))
    filled = corpus_pipeline.identify_language(spark, hidden, small_dir).where("doc_id % 4 = 0 and truth is not null")
    assert filled.where("lang = truth").count() > 0.9 * filled.count() > 0


def test_language(docs, empty, spark, small_dir):
    known = spark.read.parquet(f"{small_dir}/documents.parquet")
    model = language.train(known.where("doc_id % 2 = 0"))
    held = language.predict(known.where("doc_id % 2 = 1"), model, keep=["doc_id", "lang"])
    assert held.where("lang = lang_pred").count() > 0.9 * held.count()
    got = {r.doc_id: r for r in language.predict(docs, model, keep=["doc_id", "text"]).collect()}
    assert [i for i, r in got.items() if r.lang_pred == "und"] == [0, 1, 2, 12] and got[11].text == LONG
    assert all(0 <= r.score <= 1 for r in got.values())
    assert language.predict(docs, language.train(empty)).where("lang_pred = 'und'").count() == len(TEXTS)


def test_piece_counts(docs):
    pieces = set(piece_counts.byte_pieces(jobs.tokenizer_path())) | {bytes([b]) for b in range(256)}

    def greedy(word):
        at = count = 0
        while at < len(word):
            at = next(stop for stop in range(min(len(word), at + 130), at, -1) if word[at:stop] in pieces)
            count += 1
        return count

    for row in piece_counts.count_tokens(docs, jobs.tokenizer_path()).collect():
        text = (TEXTS[row.doc_id] or "").encode()
        spans = Counter(re.findall(rb" ?[^\x20\x09-\x0d]+|[\x20\x09-\x0d]+(?= [^\x20\x09-\x0d])|[\x20\x09-\x0d]+", text))
        assert (row.n_words, row.n_pieces) == (len(re.findall(rb"[^\x20\x09-\x0d]+", text)), sum(n * greedy(span) for span, n in spans.items()))


def test_scores(docs, empty):
    tokens = [[*words(text), None] for text in TEXTS]
    seen = Counter(t for i, text in enumerate(tokens) if i % 4 for t in text)
    total = sum(seen.values())
    for row in language_model.score_texts(docs, docs["doc_id"] % 4 == 0).collect():
        text = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(text), sum(seen[t] > 0 for t in text), total)
        assert row.base_score == pytest.approx(sum(math.log10((seen[t] + 1) / (total + len(seen) + 1)) for t in text))
        assert row.score < 0
    assert language_model.score_texts(empty, empty["doc_id"] > 0).count() == 0


def test_scores_of_repeated_and_null_ids(spark, monkeypatch):
    texts = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "g a g")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    known = []
    for frequent in (language_model.FREQUENT, 3):
        monkeypatch.setattr(language_model, "FREQUENT", frequent)
        rows = language_model.score_texts(docs, F.lit(False)).collect()
        known.append(sorted((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in rows))
    assert known[0] == known[1] and all(n == seen for _, n, seen, _ in known[0])


def test_secrets(spark):
    # Credentials are made up for this test.
    copied, own = "AKIA" + "EXAMPLE0" * 2, "0123456789abcdef" * 2
    texts = [f"é key {copied}", f"{copied} x", f"again {copied}", f"api_key = '{own}' secret=token:abcdefgh", None, "", "password: short token=abc"]
    rows = [(i, text, f"s{i}") for i, text in enumerate(texts)]
    got = {r.doc_id: r for r in secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert [(s.start, s.kind, s.stop) for s in got[0].spans] == [(6, 1, 26)] and [tuple(x) for x in got[0].examples] == [(6, 26)]
    assert [(s.start, s.kind, s.stop) for s in got[3].spans] == [(0, 0, 43), (11, 2, 43)]
    assert [tuple(x) for x in got[3].live] == [(11, 43)]
    assert not got[4].spans and not got[5].spans and not got[6].spans


def test_secrets_of_repeated_ids_and_many_matches(spark):
    # Credentials are made up for this test.
    many = " ".join(f"token=é{i} token=abc{i:06d}" for i in range(1000))
    rows = [(1, f"token={'a1b2c3' * 4}", "s"), (1, "nothing", "s"), (None, f"token={'d4e5f6' * 4}", "s"), (2, many, "t")]
    got = secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()
    assert sorted((r.doc_id or 0, len(r.spans), len(r.live)) for r in got) == [(0, 2, 1), (1, 0, 0), (1, 2, 1), (2, 1000, 1000)]
    want = [m.span() for m in re.finditer("token=abc[0-9]+", many)]
    assert next([(s.start, s.stop) for s in r.spans] for r in got if r.doc_id == 2) == want


def test_language_of_a_text_ignores_its_neighbours(spark, small_dir):
    model = language.train(spark.read.parquet(f"{small_dir}/documents.parquet"))
    texts = ["de", "the", "de", "é", "de", "", "de"]
    got = language.predict(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1), model).collect()
    assert len({(r.lang_pred, round(r.score, 9)) for r in got if texts[r.doc_id] == "de"}) == 1
