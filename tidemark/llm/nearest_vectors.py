"""Approximate nearest neighbours by stable random projections and kd-trees.

Vectors of length 1 are projected to a few dimensions by Gaussian directions. A projected squared distance, divided
by the true one, then follows a chi-square distribution. So once a query has verified its nearest candidates so far,
anything whose projected distance lies above that distribution's upper quantile times their distance is a nearer
vector only with a small, stated probability, and the search can stop.

The projected space is cut into cells by a kd-tree fitted on a bounded sample; cells are packed into blocks of
bounded size, each with a kd-tree of its own. A query first searches its own cell. The distance reached there tells
which other cells can still hold nearer vectors, and these are searched too, leaf by leaf in order of their
projected distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import new_run_dir, shared_dir

#: At most so many vectors are read to place the cells; all vectors are indexed.
SAMPLE = 65_536
#: Vectors and queries in one unit of work, and vectors in a leaf of a block's tree.
BLOCK, PACK, LEAF = 4096, 512, 128


def directions(size: int, dims: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, size]).standard_normal((size, dims))


def chi_square_quantile(p: float, dims: int) -> float:
    """Value that a chi-square variable of an even number of dimensions exceeds with probability ``1 - p``."""
    low, high = 0.0, 1000.0 + 10 * dims
    for _ in range(100):
        x = (low + high) / 2
        above = math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(dims // 2))
        low, high = (x, high) if above > 1 - p else (low, x)
    return high


def split_points(points: np.ndarray, leaf: int) -> list[np.ndarray]:
    """Row numbers of the leaves of a kd-tree: halves along the widest dimension until ``leaf`` rows are left."""
    out, todo = [], [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        if len(rows) <= leaf:
            out.append(rows)
            continue
        part = points[rows]
        dim = int(np.ptp(part, axis=0).argmax())
        order = np.argpartition(part[:, dim], len(rows) // 2)
        todo += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return out


def cell_boxes(points: np.ndarray, cells: int) -> np.ndarray:
    """Boxes ``(cell, low or high, dimension)`` that fill the whole space, each with about as many of ``points``."""
    dims = points.shape[1]
    todo, out = [(points, np.array([[-np.inf] * dims, [np.inf] * dims]), cells)], []
    while todo:
        part, box, n = todo.pop()
        spread = np.ptp(part, axis=0) if len(part) > 1 else np.zeros(dims)
        if n <= 1 or not spread.any():
            out.append(box)
            continue
        dim = int(spread.argmax())
        cut = np.median(part[:, dim])
        if cut == part[:, dim].min():
            cut = np.nextafter(cut, np.inf)
        left, right = box.copy(), box.copy()
        left[1, dim] = right[0, dim] = cut
        below = part[:, dim] < cut
        todo += [(part[below], left, n // 2), (part[~below], right, n - n // 2)]
    return np.stack(out)


def box_distances(points: np.ndarray, boxes: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every box; 0 inside."""
    out = np.zeros((len(points), len(boxes)))
    for d in range(points.shape[1]):
        x = points[:, d, None]
        out += np.maximum(np.maximum(boxes[None, :, 0, d] - x, x - boxes[None, :, 1, d]), 0) ** 2
    return out


def home_cells(points: np.ndarray, boxes: np.ndarray) -> np.ndarray:
    """The cell that holds each point; upper sides belong to the next cell."""
    out = np.zeros(len(points), np.int64)
    for low in range(0, len(points), 1024):
        part = points[low : low + 1024, None]
        out[low : low + 1024] = ((boxes[None, :, 0] <= part) & (part < boxes[None, :, 1])).all(2).argmax(1)
    return out


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def _by_size(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        for size in np.unique(sizes).tolist():
            yield size, batch.filter(pa.array(sizes == size))


def _project(dims: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, part in _by_size(batches):
            points = _unit(_matrix(part.column("vector"))) @ directions(size, dims, seed)
            yield pa.record_batch([pa.array(list(points), pa.list_(pa.float64()))], ["point"])

    return run


def _place(boxes: np.ndarray, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, part in _by_size(batches):
            cells = home_cells(_unit(_matrix(part.column("vector"))) @ directions(size, boxes.shape[2], seed), boxes)
            yield pa.record_batch([*part.columns, pa.array(cells)], [*part.schema.names, "cell"])

    return run


def _route(boxes: np.ndarray, seed: int, limit: float):
    """Queries with every other cell whose projected distance passes the stopping test."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, part in _by_size(batches):
            for low in range(0, part.num_rows, 256):
                some = part.slice(low, 256)
                points = _unit(_matrix(some.column("vector"))) @ directions(size, boxes.shape[2], seed)
                near = box_distances(points, boxes) <= limit * some.column("bound").to_numpy()[:, None]
                near[np.arange(len(points)), some.column("cell").to_numpy()] = False
                row, cell = np.nonzero(near)
                chosen = some.take(pa.array(row))
                yield pa.record_batch([*(chosen.column(c) for c in ("id", "size", "vector", "bound")), pa.array(cell)], ["id", "size", "vector", "bound", "cell"])

    return run


def search_block(queries: np.ndarray, bounds: np.ndarray, vectors: np.ndarray, turn: np.ndarray, limit: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    """``(query, vector)`` row numbers of each query's ``k`` nearest vectors of a block, or fewer beyond its bound.

    All vectors have length 1; distances are squared. Leaves are taken in order of projected distance until the
    next one fails the chi-square test against the ``k``-th distance so far.
    """
    points, seen = vectors @ turn, queries @ turn
    leaves = split_points(points, LEAF)
    boxes = np.stack([np.stack([points[rows].min(0), points[rows].max(0)]) for rows in leaves])
    away = box_distances(seen, boxes)
    order = away.argsort(1)
    best = np.full((len(queries), k), np.inf)
    which = np.full((len(queries), k), -1)
    worst = bounds.copy()
    active = np.arange(len(queries))
    for turn_number in range(len(leaves)):
        leaf = order[active, turn_number]
        on = away[active, leaf] <= limit * worst[active]
        active, leaf = active[on], leaf[on]
        if not len(active):
            break
        for number in np.unique(leaf).tolist():
            q, rows = active[leaf == number], leaves[number]
            distance = np.hstack([best[q], np.maximum(2 - 2 * queries[q] @ vectors[rows].T, 0)])
            names = np.hstack([which[q], np.broadcast_to(rows, (len(q), len(rows)))])
            keep = np.argpartition(distance, k - 1, axis=1)[:, :k]
            best[q], which[q] = np.take_along_axis(distance, keep, 1), np.take_along_axis(names, keep, 1)
            worst[q] = np.minimum(bounds[q], best[q].max(1))
    found, place = np.nonzero(which >= 0)
    return found, which[found, place]


def _search(dims: int, seed: int, limit: float, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                size = batch.column("size")[i].as_py()
                queries, block = batch.column("queries")[i].values, batch.column("block")[i].values
                wanted, given = _matrix(queries.field("vector")), _matrix(block.field("vector"))
                bounds = queries.field("bound").to_numpy()
                a, b = search_block(_unit(wanted), bounds, _unit(given), directions(size, dims, seed), limit, k)
                left, right = wanted[a], given[b]
                score = (left * right).sum(1) / (np.sqrt((left * left).sum(1)) * np.sqrt((right * right).sum(1)))
                copies = block.field("ids").take(pa.array(b))
                each = np.repeat(np.arange(len(a)), copies.value_lengths().to_numpy())
                query, near, score = queries.field("id").to_numpy()[a[each]], copies.flatten().to_numpy(), score[each]
                order = np.lexsort((near, -score, query))
                order = order[query[order] != near[order]]
                query = query[order]
                first = np.arange(len(query)) - np.searchsorted(query, query) < k
                yield pa.record_batch([query[first], near[order][first], score[order][first]], ["query", "near", "score"])

    return run


def _packed(rows: DataFrame, size: int, counts: DataFrame, fields: list[str], name: str) -> DataFrame:
    """Rows of each cell in packs of about ``size``, dealt by a hash of the id; ``counts`` has the rows of each cell."""
    packs = F.ceil(F.col("rows") / size)
    dealt = rows.join(counts, ["size", "cell"]).withColumn("pack", F.pmod(F.xxhash64("id"), packs))
    return dealt.groupBy("size", "cell", "pack").agg(F.collect_list(F.struct(*fields)).alias(name)).drop("pack")


def _first(rows: DataFrame, keys: list[str], order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each key with their ``rank``; others are cut before the shuffle."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
    dims: int = 8, certainty: float = 0.98, seed: int = 11,
) -> DataFrame:
    """The ``k`` other vectors with the largest cosine for every row for which ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, ``id_col`` and ``score``, the cosine in double precision; ties go to the
    smaller id. Each true neighbour is missed with a probability of at most ``1 - certainty``. ``dims`` is even.

    Only vectors of equal length are compared. Vectors that are NULL, empty, all zero, or hold a NULL or non-finite
    value take no part, nor do rows with a NULL id. Of equal vectors only the ``k + 1`` smallest ids can be
    neighbours, so copies beyond these are searched for but not searched. Repeated ids aren't allowed.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    path = new_run_dir(spark, "nearest")
    limit = chi_square_quantile(certainty, dims)
    rows = vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    usable = "id is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x != 0)"
    rows = rows.where(usable).withColumn("size", F.size("vector"))

    total = rows.count()
    sample = rows.sample(min(1.0, SAMPLE / max(1, total)), seed).limit(2 * SAMPLE).mapInArrow(_project(dims, seed), "point array<double>")
    points = np.array([r.point for r in sample.collect()] or [[0.0] * dims])
    boxes = cell_boxes(points, max(1, min(2 * total // BLOCK, len(points) // 16)))

    kind = rows.schema["vector"].dataType.simpleString()
    placed = rows.mapInArrow(_place(boxes, seed), f"id long, vector {kind}, asks boolean, size int, cell long")
    placed.write.parquet(f"{path}/placed")
    placed = spark.read.parquet(f"{path}/placed")
    candidates = _first(placed, ["size", "vector"], [F.asc("id")], k + 1).groupBy("size", "vector")
    candidates = candidates.agg(F.first("cell").alias("cell"), F.min("id").alias("id"), F.collect_list("id").alias("ids"))
    candidates.write.parquet(f"{path}/candidates")
    candidates = spark.read.parquet(f"{path}/candidates")
    # one row per cell and vector length
    held = candidates.groupBy("size", "cell").agg(F.count("*").alias("rows"))
    _packed(candidates, BLOCK, held, ["id", "ids", "vector"], "block").write.parquet(f"{path}/blocks")
    blocks = spark.read.parquet(f"{path}/blocks")

    def searched(queries: DataFrame, name: str) -> DataFrame:
        asked = queries.groupBy("size", "cell").agg(F.count("*").alias("rows"))
        work = _packed(queries, PACK, asked, ["id", "vector", "bound"], "queries").join(blocks, ["size", "cell"])
        work = work.repartition(F.xxhash64(F.col("queries")[0]["id"], F.col("block")[0]["id"]))
        found = work.mapInArrow(_search(dims, seed, limit, k + 1), "query long, near long, score double")
        found.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    nearest = [F.desc("score"), F.asc("near")]
    queries = placed.where("asks")
    home = searched(queries.withColumn("bound", F.lit(4.0)), "home")
    bound = _first(home, ["query"], nearest, k).where(F.col("rank") == k).select(F.col("query").alias("id"), (2 - 2 * F.col("score") + 1e-9).alias("reached"))
    onward = queries.join(bound, "id", "left").select("id", "size", "vector", F.coalesce("reached", F.lit(4.0)).alias("bound"), "cell")
    away = onward.mapInArrow(_route(boxes, seed, limit), f"id long, size int, vector {kind}, bound double, cell long")
    found = _first(home.union(searched(away, "away")), ["query"], nearest, k)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("near").alias(id_col), "score")
