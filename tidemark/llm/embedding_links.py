"""Near-duplicate embeddings by cross-polytope hashing.

A vector is turned by random signs and fast Hadamard transforms; the largest coordinate and its sign are
one hash. Two hashes make a bucket. Every vector also enters the buckets of its second-best coordinates,
and pairs that share a bucket in any table are verified by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.session import shared_dir


def hadamard(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row; the width is a power of two."""
    width, step = x.shape[1], 1
    while step < width:
        x = x.reshape(len(x), -1, 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], 2)
        step *= 2
    return x.reshape(-1, width)


def bucket_codes(vectors: np.ndarray, tables: int, seed: int) -> np.ndarray:
    """Bucket numbers, one row per vector: for each table the own bucket and two neighbours."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), width))
    padded[:, : vectors.shape[1]] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rng = np.random.default_rng(seed)
    out = []
    for table in range(tables):
        best, second = [], []
        for _ in range(2):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * rng.choice([-1.0, 1.0], width)) / np.sqrt(width)
            top = np.argpartition(np.abs(turned), -2, axis=1)[:, -2:]
            value = np.take_along_axis(turned, top, 1)
            larger = np.abs(value).argmax(1)
            code = top * 2 + (value < 0)
            rows = np.arange(len(vectors))
            best.append(code[rows, larger])
            second.append(code[rows, 1 - larger])
        for a, b in ((best[0], best[1]), (second[0], best[1]), (best[0], second[1])):
            out.append((table * 2 * width + a) * 2 * width + b)
    return np.stack(out, 1)


def _buckets(tables: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                vectors = part.column("vector").flatten().to_numpy().reshape(-1, size).astype(np.float64)
                codes = bucket_codes(vectors, tables, seed)
                lists = pa.array(list(codes), pa.list_(pa.int64()))
                yield pa.record_batch([part.column("id"), part.column("label"), part.column("size"), lists], ["id", "label", "size", "buckets"])

    return run


def _cosine_links(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for i, (a, b) in enumerate(zip(batch.column("left"), batch.column("right"), strict=True)):
                a, b = (v.values.to_numpy(zero_copy_only=False).astype(np.float64) for v in (a, b))
                keep[i] = a @ b >= least * np.sqrt((a @ a) * (b @ b))
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return run


def link_embeddings(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    cosine: float = 0.93, tables: int = 12, seed: int = 5,
) -> DataFrame:
    """Link vectors of equal label and length with a cosine of at least ``cosine``.

    Returns ``id_col``, ``n_links`` (vectors linked directly), ``component_id`` (smallest id reachable) and
    ``kept`` (it is its own component id) for every row. Vectors that are NULL, all zero, or hold a NULL or
    non-finite value link with nothing, nor do those with a NULL label. Equal vectors are one class from the
    start, so any number of copies costs one hash entry. Rows with repeated ids stay rows of their own, and
    one with a NULL id takes part without naming a component. Pairs are found with high probability, never
    below the threshold; more ``tables`` find more.
    """
    shared_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    usable = F.coalesce(F.expr(
        "label is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x != 0)"
    ), F.lit(False))
    good = rows.where(usable).withColumn("size", F.size("vector"))
    classes = good.groupBy("label", "vector", "size").agg(F.min("id").alias("least"), F.count("*").alias("copies"))
    classes = classes.withColumn("class", F.monotonically_increasing_id()).checkpoint()

    one = classes.select(F.col("class").alias("id"), "label", "size", "vector")
    kind = one.schema["label"].dataType.simpleString()
    entries = one.mapInArrow(_buckets(tables, seed), f"id long, label {kind}, size int, buckets array<long>")
    entries = entries.select("id", F.explode("buckets").alias("bucket"), "label", "size").checkpoint()
    pairs = entries.toDF("a", "bucket", "label", "size").join(entries.toDF("b", "bucket", "label", "size"), ["bucket", "label", "size"])
    pairs = pairs.where("a < b").select("a", "b").distinct()
    found = one.select("id", "vector")
    joined = pairs.join(found.toDF("a", "left"), "a").join(found.toDF("b", "right"), "b")
    links = joined.mapInArrow(_cosine_links(cosine), "a long, b long").checkpoint()

    both = links.union(links.select("b", "a")).join(classes.select(F.col("class").alias("b"), "copies"), "b")
    linked = both.groupBy(F.col("a").alias("class")).agg(F.sum("copies").alias("linked"))
    groups = connected_components(links).toDF("class", "group")
    named = groups.join(classes.select("class", "least"), "class").groupBy("group").agg(F.min("least").alias("component"))
    groups = groups.join(named, "group").select("class", "component")
    result = classes.join(linked, "class", "left").join(groups, "class", "left").select(
        "label", "vector", "size", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
        F.coalesce("component", "least").alias("component_id"),
    )
    alone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    out = good.join(result, ["label", "vector", "size"]).select("id", "n_links", "component_id").union(alone)
    return out.select(F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
