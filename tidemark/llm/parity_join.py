"""Near-duplicate texts by an exact n-gram Jaccard join over parity sketches.

A text is the set of its distinct runs of ``ngram`` words. Each set element flips one bit of a very wide
sketch, cut into blocks; a block is kept as the XOR of its elements' codes. The number of blocks in which
two sketches differ is at most their Hamming distance, and so at most the number of elements that are in
one set only. A Jaccard similarity of at least ``similar``/100 bounds that number by
``D = (100 - similar) * (size_a + size_b) / (100 + similar)``, so of ``D + 1 + 2 * spare`` blocks at least
``1 + 2 * spare`` agree. Texts join on agreeing blocks within size bands. Texts that meet are first compared by
short sketches: if their Hamming distance is above ``D``, they can't link. Full sets are built for the
others only, and decide.

Every text leaves out its ``spare`` weakest blocks (fewest elements). Agreeing blocks are equally strong
in both texts, so the strongest agreeing ones are never left out on either side: nothing is lost, while
near-empty blocks, which unrelated texts share, are gone. In the same way, every text then leaves out the
``spare`` blocks that most texts share, such as those of a common passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.words import U64, find_words, flat_bytes, mix, ngram_codes, text_slices
from tidemark.session import new_run_dir

#: Bits of the filter that limits the second reading of texts to candidates; 2 MB at any corpus size.
FILTER_BITS = 24
#: Block keys that a task gathers before it sends them on, and bytes of text worked on at a time.
_CHUNK_ROWS, _SLICE = 1 << 19, 1 << 21
#: Least width of a sketch in bits.
_SKETCH = 2048
#: Sets of one group that are compared with each other in one step.
_BLOCK = 1024


def _sets(batch: pa.RecordBatch, ngram: int) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram codes of every text; a text of fewer words has one code of all its words."""
    words = find_words(*flat_bytes(batch.column("text")))
    grams = ngram_codes(words.code, ngram)
    for low, high in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if high - low >= ngram:
            part = np.sort(grams[low : high - ngram + 1])
            keep = np.ones(len(part), bool)
            np.not_equal(part[1:], part[:-1], out=keep[1:])
            yield part[keep]
        else:
            yield ngram_codes(words.code[low:high], high - low) if high > low else grams[:0]


def _fingerprint(codes: np.ndarray) -> tuple[int, int]:
    return int(codes.sum(dtype=U64).view(np.int64)), int(mix(codes + U64(1)).sum(dtype=U64).view(np.int64))


def _bands(size: int, similar: int) -> Iterator[tuple[int, int]]:
    """(band, greatest difference) pairs in which a set of this size can meet an equal or other set.

    A pair belongs to the band of its larger set; a set also enters the next band if a set there can be
    similar to it. Bands too small for any difference are left out: only equal sets link in them.
    """
    low, band = 2, 0
    while low * similar <= size * 100:
        high = low + max(1, low // 2)
        most = (100 - similar) * 2 * (high - 1) // (100 + similar)
        if size < high and most:
            yield band, most
        low, band = high, band + 1


def _spare(most: int) -> int:
    return max(2, most // 5)


def _blocks(codes: np.ndarray, band: int, most: int) -> np.ndarray:
    """Join keys of all but the set's weakest blocks."""
    spare = _spare(most)
    n = most + 1 + 2 * spare
    # codes are sorted, so each block is a run of them
    edges = np.searchsorted(codes, (np.arange(n, dtype=U64) * U64((1 << 64) // n)))
    edges = np.append(edges, len(codes))
    summed = np.append(U64(0), np.bitwise_xor.accumulate(mix(codes)))
    keys = mix((summed[edges[1:]] ^ summed[edges[:-1]]) + mix(np.arange(n, dtype=U64) + U64(band << 32)))
    strength = np.minimum(np.diff(edges), 255).astype(U64)
    order = (strength << U64(56)) | (keys >> U64(8))
    return keys[np.argpartition(order, spare)[spare:]]


def _fingerprints(ngram: int, similar: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=_SLICE):
            rows = [
                (len(codes), min((_spare(most) for _, most in _bands(len(codes), similar)), default=0), *_fingerprint(codes))
                for codes in _sets(batch, ngram)
            ]
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.record_batch([batch.column("id"), *map(pa.array, columns)], ["id", "size", "spare", "one", "two"])

    return run


def _stars(key: np.ndarray, member: np.ndarray) -> pa.RecordBatch:
    """Each (key, member) with the smallest member of its key among these rows."""
    order = np.lexsort((member, key))
    key, member = key[order], member[order]
    first = np.ones(len(key), bool)
    np.not_equal(key[1:], key[:-1], out=first[1:])
    near = member[first][np.cumsum(first) - 1]
    return pa.record_batch([pa.array(key.view(np.int64)), pa.array(member), pa.array(near)], ["key", "id", "near"])


def _signatures(ngram: int, similar: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, members, rows, seen = [], [], 0, set()
        for batch in text_slices(batches, max_bytes=_SLICE):
            for doc, codes in zip(batch.column("id").to_pylist(), _sets(batch, ngram), strict=True):
                mark = _fingerprint(codes)
                if mark in seen:
                    continue
                seen.add(mark)
                for band, most in _bands(len(codes), similar):
                    keys.append(_blocks(codes, band, most))
                    members.append(np.full(len(keys[-1]), doc, np.int64))
                    rows += len(keys[-1])
                if rows >= _CHUNK_ROWS:
                    yield _stars(np.concatenate(keys), np.concatenate(members))
                    keys, members, rows, seen = [], [], 0, set()
        if rows:
            yield _stars(np.concatenate(keys), np.concatenate(members))

    return run


def parity_sketch(codes: np.ndarray) -> np.ndarray:
    """Bits flipped once per set element, packed; at least two bits per element, so that few flips cancel out."""
    width = max(_SKETCH, 1 << (2 * len(codes)).bit_length())
    flips = np.bincount((codes & U64(width - 1)).astype(np.int64), minlength=width)
    return np.packbits((flips & 1).astype(np.uint8), bitorder="little")


def fold(sketch: np.ndarray, size: int) -> np.ndarray:
    """The sketch as if built with ``size`` bytes; distances can only shrink."""
    while len(sketch) > size:
        sketch = sketch[: len(sketch) // 2] ^ sketch[len(sketch) // 2 :]
    return sketch


def hamming(a: np.ndarray, b: np.ndarray) -> int:
    """Number of differing bits, at most the number of elements that are in one set only."""
    size = min(len(a), len(b))
    return int(np.bitwise_count(fold(a, size) ^ fold(b, size)).sum())


def _candidates(ngram: int, bits: np.ndarray, pack: Callable[[np.ndarray], np.ndarray]):
    """Size and ``pack``-ed set of every text that the filter ``bits`` lets through."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=_SLICE):
            cell = mix(batch.column("id").to_numpy(zero_copy_only=False).astype(np.int64).view(U64)) >> U64(64 - FILTER_BITS)
            wanted = (bits[(cell >> U64(3)).astype(np.int64)] >> (cell & U64(7)).astype(np.uint8)) & 1
            batch = batch.filter(pa.array(wanted.astype(bool)))
            sets = [(len(codes), pack(codes).tobytes()) for codes in _sets(batch, ngram)]
            sizes, packed = zip(*sets, strict=True) if sets else ((), ())
            yield pa.record_batch([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(packed, pa.binary())], ["id", "size", "packed"])

    return run


def _filter_bits(ids: DataFrame) -> np.ndarray:
    """A bit field of fixed size with a bit set for every id, gathered as partial fields."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = mix(batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(U64)) >> U64(64 - FILTER_BITS)
            byte, bit = (cell >> U64(3)).astype(np.int32), np.left_shift(1, (cell & U64(7)).astype(np.int32)).astype(np.int32)
            yield pa.record_batch([pa.array(byte), pa.array(bit)], ["byte", "bit"])

    cells = ids.mapInArrow(run, "byte int, bit int").groupBy("byte").agg(F.bit_or("bit").alias("bit")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    bits[cells.column(0).to_numpy()] = cells.column(1).to_numpy()
    return bits


def _linked(codes: np.ndarray, other: np.ndarray, similar: int) -> bool:
    common = int((other[np.minimum(np.searchsorted(other, codes), len(other) - 1)] == codes).sum())
    return 100 * common >= similar * (len(codes) + len(other) - common)


def _near_pivots(similar: int):
    """Whether the sketches of a text and its pivot leave room for a link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("packed"), batch.column("pivot_packed"), strict=True)
            apart = np.array([hamming(*(np.frombuffer(x.as_buffer(), np.uint8) for x in pair)) for pair in pairs], np.int64)
            sizes = batch.column("size").to_numpy() + batch.column("pivot_size").to_numpy()
            near = apart * (100 + similar) <= sizes * (100 - similar)
            yield batch.select(["node", "pivot"]).append_column("near", pa.array(near))

    return run


def _near_in_cell(similar: int):
    """Those texts of one cell whose sketches leave room for a link with another text of it."""

    def run(table: pa.Table) -> pa.Table:
        sketches = [np.frombuffer(x.as_buffer(), np.uint8) for x in table.column("packed")]
        size = min(map(len, sketches))
        bits = np.unpackbits(np.stack([fold(x, size) for x in sketches]), axis=1).astype(np.float32) * 2 - 1
        apart = (8 * size - bits @ bits.T) / 2
        sizes = table.column("size").to_numpy()
        near = apart * (100 + similar) <= (sizes[:, None] + sizes) * (100 - similar)
        np.fill_diagonal(near, False)
        return table.select(["node", "pivot", "low", "high"]).filter(pa.array(near.any(1)))

    return run


def _pivot_links(similar: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = zip(batch.column("packed"), batch.column("pivot_packed"), strict=True)
            linked = [_linked(np.frombuffer(x.as_buffer(), U64), np.frombuffer(p.as_buffer(), U64), similar) for x, p in sets]
            yield batch.select(["node", "pivot"]).append_column("linked", pa.array(linked, pa.bool_()))

    return run


def _block_links(similar: int):
    """Groups among the sets of one cell; at most two blocks of sets, compared by matrix products."""

    def run(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        sets = [np.frombuffer(x.as_buffer(), U64) for x in table.column("packed")]
        sizes = np.array([len(x) for x in sets])
        _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sets)), sizes)
        shared = seen[column] > 1
        order = np.argsort(column[shared], kind="stable")
        row, column = row[shared][order], np.cumsum(seen > 1)[column[shared][order]] - 1
        common = np.zeros((len(sets), len(sets)), np.float32)
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            part = slice(*np.searchsorted(column, [low, low + 4096]))
            dense = np.zeros((len(sets), 4096), np.float32)
            dense[row[part], column[part] - low] = 1
            common += dense @ dense.T
        link = 100 * common.astype(np.int64) >= similar * (sizes[:, None] + sizes - common.astype(np.int64))
        np.fill_diagonal(link, True)
        label = np.arange(len(sets))
        while True:
            low = np.where(link, label, len(sets)).min(1)
            if (low == label).all():
                break
            label = low
        moved = label != np.arange(len(sets))
        return pa.table({"node": nodes[moved], "pivot": nodes[label[moved]]})

    return run


class Candidates:
    """Sketches or sets of chosen texts, built from the texts and stored."""

    def __init__(self, texts: DataFrame, ngram: int, folder: str):
        self.texts, self.ngram, self.folder = texts, ngram, folder

    def packed(self, nodes: DataFrame, pack: Callable[[np.ndarray], np.ndarray], name: str) -> DataFrame:
        """``id``, ``size`` and ``packed`` of all ``nodes``, and of a few other texts that the filter lets through."""
        run = _candidates(self.ngram, _filter_bits(nodes.distinct()), pack)
        self.texts.mapInArrow(run, "id long, size long, packed binary").write.parquet(f"{self.folder}/{name}")
        return self.texts.sparkSession.read.parquet(f"{self.folder}/{name}")


def _with_both(pairs: DataFrame, packed: DataFrame) -> DataFrame:
    joined = pairs.join(packed.toDF("node", "size", "packed"), "node")
    return joined.join(packed.toDF("pivot", "pivot_size", "pivot_packed"), "pivot")


def jaccard_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ngram: int = 3, similar: int = 90) -> DataFrame:
    """Group texts whose n-gram sets have a Jaccard similarity of at least ``similar`` per cent.

    Returns one row per text: ``id_col``, ``n_shingles`` (set size), ``component_id`` (smallest id that is
    reachable by links, itself included). Words are runs of non-white-space, compared with ``A-Z`` as
    ``a-z``. NULL, empty and blank texts have an empty set and link with nothing; a text of fewer than
    ``ngram`` words is one run of all its words. Ids must be whole numbers and not repeated; a text with a
    NULL id has its set size, but no component, and links with nothing. Further columns are ignored. An empty
    table gives no rows.

    Texts that share a block are compared with the first text among them. Only where some do not link with
    it, all texts that met there are compared with each other, in cells of two blocks of sets, which return
    groups rather than pairs; so no link is lost and no task holds a whole group.
    Blocks are first reduced within tasks, so a block shared by a third of all texts sends a few rows per
    task to the shuffle.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "jaccard")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    texts.mapInArrow(_fingerprints(ngram, similar), "id long, size long, spare long, one long, two long").write.parquet(f"{folder}/marks")
    marks = spark.read.parquet(f"{folder}/marks")
    whole = ["size", "one", "two"]
    classes = marks.where("size > 0 and id is not null").groupBy(*whole).agg(F.min("id").alias("same"))
    first_equal = F.when(F.col("id").isNotNull(), F.coalesce("same", "id"))
    marks.join(classes, whole, "left").select("id", "size", "spare", first_equal.alias("same")).write.parquet(f"{folder}/texts")
    sized = spark.read.parquet(f"{folder}/texts")
    same = sized.select("id", "same")

    texts = texts.where("id is not null")
    # One row per key and task stands for its members; the others only need their task's first member.
    near = texts.mapInArrow(_signatures(ngram, similar), "key long, id long, near long")
    alone = F.when(F.col("id") == F.col("near"), F.lit(0)).otherwise(F.col("id"))
    first = F.min("near").over(Window.partitionBy("key", alone))
    members = near.select("key", "id", first.alias("first")).where("id != first")
    members.write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    # Members as first texts of equal sets; only keys that still join two of them matter.
    ends = members.select("key", "id").union(members.select("key", F.col("first").alias("id")))
    ends = ends.join(same, "id").select("key", F.col("same").alias("node")).distinct()
    ends.write.parquet(f"{folder}/all_ends")
    ends = spark.read.parquet(f"{folder}/all_ends")
    # Every text leaves out its most widely shared keys.
    shared = ends.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    widest = Window.partitionBy("node").orderBy(F.desc("n"), "key")
    ends = ends.join(shared, "key").withColumn("place", F.row_number().over(widest))
    ends = ends.join(sized.select(F.col("id").alias("node"), "spare"), "node").where("place > spare").select("key", "node")
    ends.write.parquet(f"{folder}/ends")
    ends = spark.read.parquet(f"{folder}/ends")
    texts_of = Candidates(texts, ngram, folder)
    sketches = texts_of.packed(ends.select("node"), parity_sketch, "sketches")

    pivots = ends.groupBy("key").agg(F.min("node").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    pairs = ends.join(pivots, "key").where("node != pivot").select("node", "pivot").distinct()
    met = _with_both(pairs, sketches).mapInArrow(_near_pivots(similar), "node long, pivot long, near boolean")
    met.write.parquet(f"{folder}/met")
    met = spark.read.parquet(f"{folder}/met")

    near = met.where("near").select("node", "pivot")
    sets = texts_of.packed(near.select("node").union(near.select("pivot")), np.asarray, "pivot_sets")
    linked = _with_both(near, sets).mapInArrow(_pivot_links(similar), "node long, pivot long, linked boolean")
    linked.write.parquet(f"{folder}/compared")
    compared = spark.read.parquet(f"{folder}/compared").union(met.where("not near"))

    # Texts that met under one pivot without all linking with it are compared block by block: first their
    # sketches, then the sets of those that are near another text.
    open_pivots = compared.groupBy("pivot").agg(F.count("*").alias("n"), F.min("linked").alias("done")).where("n > 1 and not done")
    blocks = F.ceil(F.col("n") / _BLOCK).cast("int")
    under = compared.select("node", "pivot").join(open_pivots, "pivot")
    under = under.select("node", "pivot", blocks.alias("blocks"), F.pmod(F.xxhash64("node"), blocks).cast("int").alias("block"))
    cells = under.select("node", "pivot", "block", F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
    cells = cells.select("node", "pivot", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    cell = ["pivot", "low", "high"]
    close = cells.join(sketches.withColumnRenamed("id", "node"), "node").groupBy(*cell)
    close.applyInArrow(_near_in_cell(similar), "node long, pivot long, low int, high int").write.parquet(f"{folder}/close")
    close = spark.read.parquet(f"{folder}/close")
    sets = texts_of.packed(close.select("node"), np.asarray, "cell_sets")
    rest = close.join(sets.withColumnRenamed("id", "node"), "node").groupBy(*cell).applyInArrow(_block_links(similar), "node long, pivot long")
    links = compared.where("linked").select("node", "pivot").union(rest)
    groups = connected_components(links, "node", "pivot")

    named = groups.select(F.col("node").alias("same"), "component")
    return sized.join(named, "same", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component", "same").alias("component_id")
    )
