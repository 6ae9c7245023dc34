"""Rewriting a partitioned table's many small files into fewer, right-sized ones, partition by partition."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.entities import ORDERS, Entity
from tidemark.plans.load_jobs import open_store
from tidemark.plans.loads import apply_deliveries, read_silver
from tidemark.sources.snapshots import read_entity
from tidemark.sources.tables import LayerStore

TARGET_BYTES = 128 * 1024 * 1024


def compact_silver(store: LayerStore, entity: Entity, target_bytes: int = TARGET_BYTES) -> int:
    """Rewrite silver partitions that have more files than their size calls for; return how many were rewritten.

    Sizes come from file metadata. Partitions that are in shape, and all rows, stay as they are, so a second run
    writes nothing.
    """
    part = entity.partition[0]
    state = store.state("silver", entity.table)
    wanted = {}
    for folder, sizes in store.file_sizes("silver", entity.table).items():
        files = max(1, math.ceil(sum(sizes) / target_bytes))
        if len(sizes) > files:
            wanted[folder] = files
    if not wanted:
        return 0
    names = {folder: folder.split("=")[-1] for folder in wanted}
    label = F.coalesce(F.col(part).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))
    files = F.create_map(*[F.lit(x) for folder, n in wanted.items() for x in (names[folder], n)])[label]
    rows = read_silver(store, entity).where(label.isin(list(names.values())))
    # a partition's rows are dealt to as many tasks as it gets files
    dealt = rows.repartition(sum(wanted.values()), part, F.pmod(F.xxhash64(*entity.clean_key), files))
    kept = {k: v for k, v in state.facts.items() if k != "rows"}
    store.amend(dealt, "silver", entity.table, [part], lambda folder: folder in wanted, kept)
    return len(wanted)


def _partition_files(store: LayerStore, entity: Entity, suffix: str) -> DataFrame:
    """Rows and data files per partition."""
    part = entity.partition[0]
    rows = read_silver(store, entity).groupBy(part).agg(F.count("*").alias(f"rows_{suffix}"))
    found = [
        (None if folder.endswith("__HIVE_DEFAULT_PARTITION__") else int(folder.split("=")[-1]), len(sizes))
        for folder, sizes in store.file_sizes("silver", entity.table).items()
    ]
    files = store.spark.createDataFrame(found, f"_part int, files_{suffix} bigint")
    return rows.join(files, F.col(part).eqNullSafe(F.col("_part"))).drop("_part")


def order_partition_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and files of every order year, as the deliveries left them and after compaction."""
    store = open_store(spark, "partitions")
    apply_deliveries(store, ORDERS, read_entity(spark, base_dir, ORDERS))
    before = _partition_files(store, ORDERS, "before")
    compact_silver(store, ORDERS)
    after = _partition_files(store, ORDERS, "after").withColumnRenamed("order_year", "_year")
    joined = before.join(after, F.col("order_year").eqNullSafe(F.col("_year")))
    return joined.select("order_year", "rows_before", "rows_after", "files_before", "files_after")
