"""Jobs that run entity loads end to end and return a published or derived table.

Each job writes its layer tables under a fresh folder inside the session's
shared folder (``spark.checkpoint.dir``), so runs never interfere.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidemark.entities import (
    CALENDAR,
    CUSTOMERS,
    DELIVERED_AT,
    ENTITIES,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    RATES,
    STORES,
    Entity,
)
from tidemark.operators.capture import HASH, INGESTED_AT
from tidemark.operators.history import IS_CURRENT, UPDATED_AT, VALID_FROM, VALID_TO, VALIDITY, current_state
from tidemark.plans.common import ts
from tidemark.plans.duck_sql import versions_sql
from tidemark.plans.loads import apply_deliveries, load_batch, log_mark, publish, read_log, read_silver, rebuild_silver, serving_name, stored_log
from tidemark.session import new_run_dir
from tidemark.sources.snapshots import delivery, delivery_times, read_entity, table_path
from tidemark.sources.tables import LayerStore, instant


def open_store(spark: SparkSession, name: str) -> LayerStore:
    """A layer store in a fresh run folder, with a database of its own for its serving views."""
    root = new_run_dir(spark, name)
    return LayerStore(spark, f"{root}/tables", re.sub(r"\W", "_", root.rsplit("/", 1)[-1]))


def load_entity(spark: SparkSession, base_dir: str, entity: Entity) -> DataFrame:
    """Load every delivery of ``entity`` in delivery order and return its serving view."""
    store = open_store(spark, entity.label)
    apply_deliveries(store, entity, read_entity(spark, base_dir, entity))
    return store.view(serving_name(entity))


def customers_history_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers end to end with version history; returns current customers."""
    return load_entity(spark, base_dir, CUSTOMERS)


def products_history_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products end to end with version history; returns current products."""
    return load_entity(spark, base_dir, PRODUCTS)


def stores_history_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores end to end with version history; returns current stores."""
    return load_entity(spark, base_dir, STORES)


def orders_current_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders end to end as current state partitioned by order year; returns published orders."""
    return load_entity(spark, base_dir, ORDERS)


def orderlines_current_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines end to end as current state on (OrderKey, LineNumber); returns published lines."""
    return load_entity(spark, base_dir, ORDER_LINES)


def calendar_reference_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar end to end, newest row per day, new columns carried through; returns published days."""
    return load_entity(spark, base_dir, CALENDAR)


def rates_reference_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exchange rates end to end, newest rate per day and pair; returns published rates."""
    return load_entity(spark, base_dir, RATES)


def all_entities_delta_load(spark: SparkSession, base_dir: str, parallel: int = 7) -> DataFrame:
    """All seven entities loaded in one run, each as one batch of its deliveries, with layer counts.

    The entity loads are independent, so up to ``parallel`` run at once from
    driver threads; Spark schedules their jobs side by side. Only counts come
    back to the driver.
    """
    from concurrent.futures import ThreadPoolExecutor

    store = open_store(spark, "all")

    def load_one(entity: Entity) -> tuple:
        # One batch into an empty store: the appended rows are the log's distinct
        # (key, fingerprint) pairs and the published rows are gold, both observed
        # during their writes.
        [report] = apply_deliveries(store, entity, read_entity(spark, base_dir, entity), one_batch=True
        )
        silver = read_silver(store, entity)
        return (
            entity.table,
            report.logged_rows,
            silver.count() if silver is not None else 0,
            report.gold_rows if report.published else 0,
            report.rejected_rows,
            len(report.failed_checks),
        )

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        out = list(pool.map(load_one, ENTITIES.values()))
    names = ["entity", "log_rows", "silver_rows", "gold_rows", "rejected_rows", "failed_checks"]
    schema = StructType([StructField(names[0], StringType())] + [StructField(n, LongType()) for n in names[1:]])
    return spark.createDataFrame(out, schema)


def silver_rebuild_from_bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer history rebuilt in place from the stored log alone, with gold republished from it."""
    store = open_store(spark, "rebuild")
    apply_deliveries(store, CUSTOMERS, read_entity(spark, base_dir, CUSTOMERS), one_batch=True)
    rebuild_silver(store, CUSTOMERS)
    publish(store, CUSTOMERS)
    return read_silver(store, CUSTOMERS).select("customer_key", *VALIDITY)


def _arrival_order(times, late: tuple[str, ...]) -> list:
    late_set = {t for t in times if t.isoformat(sep=" ") in late}
    return [t for t in times if t not in late_set] + sorted(late_set)


def scd2_incremental(spark: SparkSession, base_dir: str, late: tuple[str, ...] = ("2025-01-06 09:00:00",)) -> DataFrame:
    """Customer deliveries applied one by one in arrival order, with the history's counts after each step."""
    store = open_store(spark, "incremental")
    rows = read_entity(spark, base_dir, CUSTOMERS)
    out = []
    for t in _arrival_order(delivery_times(rows), late):
        load_batch(store, CUSTOMERS, delivery(rows, t), on_reject="quarantine")
        silver = read_silver(store, CUSTOMERS)
        counts = silver.agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_if(F.col(IS_CURRENT)).alias("current"),
        ).first()
        log_rows = read_log(store, CUSTOMERS).select("CustomerKey", HASH).distinct().count()
        out.append((t, log_rows, counts["versions"], counts["current"], counts["versions"] - counts["current"]))
    schema = "step_delivered_at timestamp_ntz, log_rows bigint, versions bigint, current_versions bigint, closed_versions bigint"
    return spark.createDataFrame(out, schema)


def scd1_partitioned(spark: SparkSession, base_dir: str, last: str = "2025-01-06 18:00:00") -> DataFrame:
    """Orders upserted into a table partitioned by order year; per partition its orders and
    whether the delivery at ``last`` touched it."""
    store = open_store(spark, "partitioned")
    rows = read_entity(spark, base_dir, ORDERS)
    apply_deliveries(store, ORDERS, rows)
    silver = read_silver(store, ORDERS)
    counts = silver.groupBy("order_year").agg(F.count(F.lit(1)).alias("orders"))
    log = read_log(store, ORDERS)
    made_current = silver.where(F.col(UPDATED_AT) == ts(last)).select(
        F.col("order_key").alias("OrderKey"), F.col("order_year").alias("_new_year")
    )
    before = current_state(log.where(F.col(INGESTED_AT) < ts(last)), ORDERS).select(
        "OrderKey", F.year("OrderDate").alias("_old_year"), F.lit(True).alias("_known")
    )
    moved = made_current.join(before, "OrderKey", "left")
    touched = (
        moved.select(F.col("_new_year").alias("order_year"))
        .unionByName(moved.where("_known").select(F.col("_old_year").alias("order_year")))
        .distinct()
        .withColumn("_touched", F.lit(True))
    )
    return counts.join(touched, counts.order_year.eqNullSafe(touched.order_year), "left").select(
        counts.order_year.cast("int").alias("order_year"),
        "orders",
        F.coalesce(F.col("_touched"), F.lit(False)).alias("touched_by_last"),
    )


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (file metadata only)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


def compact(spark: SparkSession, src: str, dst: str, target_bytes: int = 128 * 1024 * 1024,
            partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Rewrite the Parquet table at ``src`` into files of about ``target_bytes`` at ``dst``.

    The file count comes from the input size; rows are spread round-robin, so
    no key skew shapes a file. A partitioned table keeps its partitioning and is
    rebalanced per partition by adaptive execution. Rows are unchanged.
    """
    df = spark.read.parquet(src)
    n = max(1, math.ceil(input_bytes(spark, src) / target_bytes))
    if partition_by:
        out = df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
    else:
        out = df.repartition(n).write
    out.mode("errorifexists").parquet(dst)
    return spark.read.parquet(dst)


def compact_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order-line table rewritten into right-sized files, rows unchanged."""
    root = new_run_dir(spark, "compact")
    return compact(spark, table_path(base_dir, ORDER_LINES.table), f"{root}/orderline_snaps").select(
        *ORDER_LINES.columns, DELIVERED_AT
    )


def serving_ages(store: LayerStore, entities: Sequence[Entity]) -> DataFrame:
    """Keys of every entity's serving view by the time at which their current row was first seen."""
    parts = []
    for entity in entities:
        silver = read_silver(store, entity)
        since = silver.where(F.col(IS_CURRENT)).withColumnRenamed(VALID_FROM, UPDATED_AT) if entity.policy == "history" else silver
        shown = store.view(serving_name(entity)).join(since.select(*entity.clean_key, UPDATED_AT), entity.clean_key)
        parts.append(shown.groupBy(F.lit(entity.table).alias("entity"), F.col(UPDATED_AT).alias("current_since")).agg(F.count("*").alias("rows")))
    return reduce(DataFrame.unionAll, parts)


def layer_progress(store: LayerStore, entities: Sequence[Entity]) -> DataFrame:
    """How far log, silver and gold of every entity have come, and how many keys wait for gold.

    Times come from what each layer's last write noted; only the log rows that gold lacks are read.
    """
    times, waiting = [], []
    for entity in entities:
        log = store.state("log", entity.table)
        if log is None:
            continue
        states = [log, store.state("silver", entity.table), store.state("gold", entity.table)]
        times.append((entity.table, *[instant(s.facts.get("newest")) if s else None for s in states]))
        behind = stored_log(store, entity, log_mark(store, entity, "gold")).select(*entity.key).distinct()
        waiting.append(behind.agg(F.lit(entity.table).alias("entity"), F.count("*").alias("pending_keys")))
    schema = "entity string, log_newest timestamp_ntz, silver_newest timestamp_ntz, gold_newest timestamp_ntz"
    progress = store.spark.createDataFrame(times, schema)
    if not waiting:
        return progress.selectExpr("*", "0L as pending_keys", "false as lagging")
    return progress.join(reduce(DataFrame.unionAll, waiting), "entity").withColumn("lagging", F.col("pending_keys") > 0)


def history_write_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versions opened and closed by each delivery of the history entities, and the history rows its load wrote."""
    out = []
    histories = []
    for entity in (CUSTOMERS, PRODUCTS, STORES):
        store = open_store(spark, f"volume-{entity.label}")
        rows = read_entity(spark, base_dir, entity)
        for t in delivery_times(rows):
            report = load_batch(store, entity, delivery(rows, t), on_reject="quarantine")
            out.append((entity.table, t, report.silver_rows_written))
        silver = read_silver(store, entity)
        changes = silver.select(F.col(VALID_FROM).alias("delivered_at"), F.lit(1).alias("opened"), F.lit(0).alias("closed"))
        ends = silver.where(~F.col(IS_CURRENT)).select(VALID_TO, F.lit(0), F.lit(1))
        counts = changes.unionAll(ends).groupBy("delivered_at").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
        histories.append(counts.withColumn("entity", F.lit(entity.table)))
    loads = spark.createDataFrame(out, "entity string, delivered_at timestamp_ntz, rows_written bigint")
    joined = loads.join(reduce(DataFrame.unionByName, histories), ["entity", "delivered_at"], "left").fillna(0, ["opened", "closed"])
    # one row per entity and delivery
    running = Window.partitionBy("entity").orderBy("delivered_at")
    return joined.select("entity", "delivered_at", "opened", "closed", F.sum(F.col("opened") - F.col("closed")).over(running).alias("current_versions"), "rows_written")


SERVING_AGES_SQL = " union all ".join(
    f"select '{e.table}' as entity, current_since, count(*) as rows from (with {versions_sql(e)} select _valid_from as current_since from ver where _is_current) group by all"
    for e in ENTITIES.values()
)


def _write_volume_sql(entity: Entity) -> str:
    return f"""
select '{entity.table}' as entity, d.delivered_at, count(*) filter (_valid_from = d.delivered_at) as opened,
       count(*) filter (_valid_to = d.delivered_at) as closed,
       count(*) filter (_valid_from <= d.delivered_at and _valid_to > d.delivered_at) as current_versions,
       case when opened > 0 then current_versions + closed else 0 end as rows_written
from (select distinct delivered_at from {entity.table}) d, (with {versions_sql(entity)} select _valid_from, _valid_to from ver)
group by d.delivered_at"""


HISTORY_WRITE_VOLUME_SQL = " union all ".join(_write_volume_sql(e) for e in (CUSTOMERS, PRODUCTS, STORES))
