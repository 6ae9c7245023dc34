"""Erasing personal data for good: from every layer, and from whatever is delivered later.

The keys of erased people stay on a lasting list. Their personal columns are blanked in all stored rows, by rewriting
only the folders that hold them, and in later deliveries before these are stored. Fingerprints are kept: they tell that
an old row was seen before, so loading it again adds no version. A fingerprint is a one-way digest of a whole row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.entities import CUSTOMERS, Entity
from tidemark.operators.history import IS_CURRENT, VALID_FROM
from tidemark.plans.duck_sql import versions_sql
from tidemark.plans.load_jobs import open_store
from tidemark.plans.loads import apply_deliveries, blanked, load_batch, read_silver, serving_name, update_silver
from tidemark.sources.snapshots import delivery, delivery_times, read_entity
from tidemark.sources.tables import LayerStore, folder_number


def blank_rows(store: LayerStore, layer: str, entity: Entity, keys: DataFrame, columns: Sequence[str], partition_by: Sequence[str], **facts) -> None:
    """Set ``columns`` to NULL in rows with one of ``keys``, rewriting only the writes that hold such rows."""
    table = entity.table
    state = store.state(layer, table)
    if state is None:
        return
    rows = store.read(layer, table, number_col="_write")
    # at most one number per load
    held = {r[0] for r in rows.join(keys, keys.columns, "left_semi").select("_write").distinct().collect()}
    marked = rows.where(F.col("_write").isin(list(held))).join(keys.withColumn("_gone", F.lit(True)), keys.columns, "left")
    kept = {k: v for k, v in state.facts.items() if k != "rows"}
    store.amend(blanked(marked, state.schema.names, columns, entity), layer, table, partition_by, lambda folder: folder_number(folder) in held, {**kept, **facts})


def erase(store: LayerStore, entity: Entity, keys: DataFrame) -> list[str]:
    """Blank the personal columns of ``keys`` in every layer and keep them blank in all later loads.

    Returns folders of earlier runs that still hold old files and that the storage's owner has to remove; those
    written through this store object are deleted here.
    """
    update_silver(store, entity)
    store.append(keys.select(*entity.key).where(~entity.null_key()).distinct(), "erased", entity.table)
    gone = store.read("erased", entity.table)
    if gone is None:
        return []
    gone = gone.distinct()
    for layer in ("landing", "quarantine", "log"):
        blank_rows(store, layer, entity, gone, entity.pii, ())
    clean = gone.toDF(*entity.clean_key)
    columns = [entity.clean_name(c) for c in entity.pii]
    published = store.state("gold", entity.table)
    log = store.state("log", entity.table).number
    partition = [entity.partition[0]] if entity.partition else []
    blank_rows(store, "silver", entity, clean, columns, [IS_CURRENT] if entity.policy == "history" else partition, log=log)
    if published:
        blank_rows(store, "gold", entity, clean, columns, partition if entity.publish_partition else (), log=log)
        store.republish_view(serving_name(entity), "gold", entity.table)
    return [path for layer in ("landing", "quarantine", "log", "silver", "gold") for path in store.purge(layer, entity.table)]


def erase_former_customers(spark: SparkSession, base_dir: str, ended_before: str = "2025-01-06") -> DataFrame:
    """Load all customers, erase those whose last known end date has passed, and load a delivery again.

    Returns every version with its personal columns and whether it was erased.
    """
    store = open_store(spark, "erasure")
    rows = read_entity(spark, base_dir, CUSTOMERS)
    apply_deliveries(store, CUSTOMERS, rows, one_batch=True)
    former = read_silver(store, CUSTOMERS).where(F.col(IS_CURRENT) & (F.col("end_dt") < F.lit(ended_before).cast("date")))
    erase(store, CUSTOMERS, former.select(F.col("customer_key").alias("CustomerKey")))
    load_batch(store, CUSTOMERS, delivery(rows, delivery_times(rows)[0]), on_reject="quarantine")
    erased = store.read("erased", CUSTOMERS.table)
    silver = read_silver(store, CUSTOMERS)
    if erased is None:
        marked = silver.withColumn("erased", F.lit(False))
    else:
        marked = silver.join(erased.distinct().select(F.col("CustomerKey").alias("customer_key"), F.lit(True).alias("erased")), "customer_key", "left")
    personal = [CUSTOMERS.clean_name(c) for c in CUSTOMERS.pii]
    return marked.select("customer_key", VALID_FROM, F.coalesce("erased", F.lit(False)).alias("erased"), *personal)


_SHOWN = ", ".join(
    f"case when not erased then {f'try_cast(trim({c}) as date)' if c in CUSTOMERS.date_text else c} end as {CUSTOMERS.clean_name(c)}" for c in CUSTOMERS.pii
)
ERASED_VERSIONS_SQL = f"""
with {versions_sql(CUSTOMERS)},
marked as (select *, coalesce(max(case when _is_current then EndDT end) over (partition by CustomerKey) < DATE '2025-01-06', false) as erased from vrows)
select CustomerKey as customer_key, _valid_from, erased, {_SHOWN} from marked
"""
