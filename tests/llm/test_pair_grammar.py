"""The pair grammar against plain counting, and token ids against the tokenizer."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import parity_join, token_files
from tidemark.llm.words import U64, flat_bytes


def test_grammar_ends_when_no_pair_is_frequent():
    rng = np.random.default_rng(6)
    for _ in range(200):
        ids = rng.integers(0, rng.integers(1, 9), rng.integers(0, 600))
        symbols, rules, spans = token_files.compress(ids, 10)
        assert (token_files.expand(symbols, 10, rules) == ids).all()
        assert [len(token_files.expand(np.array([10 + k]), 10, rules)) for k in range(len(rules))] == spans.tolist()
        # count pairs as they can be replaced: those that overlap count once
        left, last = Counter(), {}
        for i, pair in enumerate(zip(symbols[:-1].tolist(), symbols[1:].tolist(), strict=True)):
            if last.get(pair) != i - 1:
                left[pair] += 1
                last[pair] = i
        assert max(left.values(), default=0) < token_files.LEAST


def test_ids_of_odd_texts_equal_the_tokenizer():
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR names no folder with tokenizer files")
    encoder = token_files.SpanEncoder(path)
    rng = random.Random(2)
    # made-up texts of letters, digits, marks and white space in any order
    texts = ["".join(rng.choice("ab Z19'’.,;:!?-_()\"\t\n é漢  s'll're%$#@~`|\\/<>") for _ in range(rng.randint(0, 50))) for _ in range(5000)]
    ids, _ = encoder.encode(*flat_bytes(pa.array(texts)), 0)
    assert ids.tolist() == [i for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False) for i in [*e.ids, 0]]


def test_ids_stay_the_same_once_spans_are_known():
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR names no folder with tokenizer files")
    encoder = token_files.SpanEncoder(path)
    # made-up texts; later batches mix known and new words
    batches = [["one two", "two, one"], ["three one two", "", "two"], ["one two", "four three"]]
    for texts in batches:
        ids, _ = encoder.encode(*flat_bytes(pa.array(texts)), 0)
        assert ids.tolist() == [i for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False) for i in [*e.ids, 0]]


def test_sketch_distance_never_exceeds_the_difference():
    rng = np.random.default_rng(8)
    for _ in range(200):
        common, one, two = (rng.integers(0, 1 << 62, rng.integers(0, n)).astype(U64) for n in (9000, 400, 400))
        a, b = (parity_join.parity_sketch(np.unique(np.concatenate([common, x]))) for x in (one, two))
        assert parity_join.hamming(a, b) <= len(set(one.tolist()) ^ set(two.tolist()))
