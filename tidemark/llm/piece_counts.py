"""Token counts by greedy longest match, in one pass over each distinct word and stretch of white space.

Pieces that begin a word hold the space before it, so a word is matched together with that space. All other
white space, such as line breaks and indentation, is matched by itself.

The vocabulary is a trie over bytes. Where a word leaves the trie, a failure link leads to the node of
what is left after the pieces that are certain by then, and the number of those pieces is stored with the
link. So pieces are counted without being built, and no byte is read twice.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import Words, find_words, flat_bytes, span_codes, text_slices


class PieceAutomaton(NamedTuple):
    """Edges as sorted ``node * 256 + byte`` with their targets; per node its failure link and pieces popped."""

    edges: np.ndarray
    targets: np.ndarray
    fail: np.ndarray
    popped: np.ndarray


def byte_pieces(tokenizer_file: str) -> list[bytes]:
    """The pieces of a byte-level tokenizer file as bytes; printable stand-ins are turned back."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    back = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    return [bytes(back[c] for c in piece) for piece in vocabulary if all(c in back for c in piece)]


def build_automaton(pieces: list[bytes]) -> PieceAutomaton:
    """Automaton of the pieces; single bytes that are no piece count as pieces, so every word has a count."""
    children: list[dict[int, int]] = [{}]
    whole = [False]
    for piece in [*pieces, *(bytes([b]) for b in range(256))]:
        node = 0
        for byte in piece:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                whole.append(False)
            node = children[node][byte]
        whole[node] = node > 0
    fail, popped = [0] * len(children), [0] * len(children)
    queue = deque([0])
    while queue:
        parent = queue.popleft()
        for byte, node in children[parent].items():
            queue.append(node)
            if whole[node]:
                popped[node] = 1
                continue
            # the pieces of the parent, then as many more as it takes until the byte can follow
            at, count = fail[parent], popped[parent]
            while byte not in children[at]:
                count += popped[at]
                at = fail[at]
            fail[node], popped[node] = children[at][byte], count
    edges = sorted((node * 256 + byte, to) for node, out in enumerate(children) for byte, to in out.items())
    edge, target = np.array(edges, np.int64).T
    return PieceAutomaton(edge, target, np.array(fail), np.array(popped))


def count_pieces(automaton: PieceAutomaton, flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Pieces of each word ``flat[start:end]``; all words advance together, one byte a step."""
    order = np.argsort(starts - ends, kind="stable")
    starts, lengths = starts[order], (ends - starts)[order]
    node, count = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
    rising = -lengths
    for step in range(int(lengths[0]) if len(lengths) else 0):
        live = int(np.searchsorted(rising, -step))
        at, byte = np.arange(live), flat[starts[:live] + step].astype(np.int64)
        while len(at):
            key = node[at] * 256 + byte
            edge = np.minimum(np.searchsorted(automaton.edges, key), len(automaton.edges) - 1)
            found = automaton.edges[edge] == key
            node[at[found]] = automaton.targets[edge[found]]
            at, byte = at[~found], byte[~found]
            count[at] += automaton.popped[node[at]]
            node[at] = automaton.fail[node[at]]
    while (open_words := np.flatnonzero(node)).size:
        count[open_words] += automaton.popped[node[open_words]]
        node[open_words] = automaton.fail[node[open_words]]
    out = np.empty_like(count)
    out[order] = count
    return out


def piece_spans(flat: np.ndarray, offsets: np.ndarray, words: Words) -> np.ndarray:
    """Starts of the spans that are matched: words with a space before them, and the other white space between."""
    begins = np.zeros(len(flat) + 1, bool)
    begins[offsets] = True
    spaced = ~begins[words.start]
    spaced[spaced] = flat[words.start[spaced] - 1] == 32
    begins[words.start - spaced] = True
    begins[words.end] = True
    return np.flatnonzero(begins[:-1])


def _count_texts(automaton: PieceAutomaton):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            flat, offsets = flat_bytes(batch.column("text"))
            found = find_words(flat, offsets)
            starts = piece_spans(flat, offsets, found)
            _, first, place = np.unique(span_codes(flat, starts), return_index=True, return_inverse=True)
            pieces = count_pieces(automaton, flat, starts[first], np.append(starts[1:], len(flat))[first])[place]
            total = np.append(0, np.cumsum(pieces))[np.searchsorted(starts, offsets)]
            yield pa.record_batch([batch.column("id"), pa.array(np.diff(found.bounds)), pa.array(np.diff(total))], ["id", "n_words", "n_pieces"])

    return run


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_words`` and ``n_pieces`` of every text, by greedy longest match.

    Words are runs of non-white-space. Pieces are matched within a word and the space before it, and within
    the white space left between. NULL, empty and blank texts have no words, NULL and empty ones no pieces. Repeated and NULL ids are kept as they are, further columns are ignored.
    """
    automaton = build_automaton(byte_pieces(tokenizer_file))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, n_words long, n_pieces long"
    return texts.mapInArrow(_count_texts(automaton), schema).withColumnRenamed("id", id_col)
