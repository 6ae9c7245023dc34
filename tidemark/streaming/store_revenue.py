"""Orders and revenue per store from two related streams: order headers and order lines.

Both streams load their entity's current state. After each micro-batch the amounts of the orders it touched are
worked out anew and replace the old ones, so a correction takes back what it corrects. Lines whose order has not come
yet are held in the same table, without counting, until it does. Every step depends on stored tables alone: any order
of arrival, restarts and replayed files give the same totals.
"""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.entities import ORDER_LINES, ORDERS
from tidemark.plans.duck_sql import versions_sql
from tidemark.plans.loads import log_mark, read_silver, stored_log
from tidemark.sources.tables import LayerStore
from tidemark.streaming.snapshot_stream import start_snapshot_stream

AMOUNTS = "order_amounts"
#: Amounts are added up as decimals, so that their order makes no difference.
MONEY = "decimal(38,9)"


def update_amounts(store: LayerStore) -> None:
    """Bring the amounts per order up to date with the current orders and lines."""
    state = store.state("gold", AMOUNTS)
    marks = {e.table: log_mark(store, e, "silver") for e in (ORDERS, ORDER_LINES)}
    done = state.facts if state else {}
    if all(done.get(table, 0) == mark for table, mark in marks.items()):
        return
    changed = [stored_log(store, e, done.get(e.table, 0)) for e in (ORDERS, ORDER_LINES)]
    keys = [log.select(F.col("OrderKey").alias("order_key")) for log in changed if log is not None]
    touched = (keys[0].union(keys[1]) if len(keys) == 2 else keys[0]).distinct()
    orders, lines = read_silver(store, ORDERS), read_silver(store, ORDER_LINES)
    per_order = f"order_key bigint, lines bigint, revenue {MONEY}"
    sums = store.spark.createDataFrame([], per_order)
    if lines is not None:
        sums = lines.join(touched, "order_key", "left_semi").groupBy("order_key").agg(F.count("*").alias("lines"), F.sum(F.col("net_price").cast(MONEY)).alias("revenue"))
    known = store.spark.createDataFrame([], "order_key bigint, store_key bigint, arrived boolean")
    if orders is not None:
        known = orders.join(touched, "order_key", "left_semi").select("order_key", "store_key", F.lit(True).alias("arrived"))
    fresh = known.join(sums, "order_key", "full").select(
        "order_key", "store_key", F.coalesce("arrived", F.lit(False)).alias("arrived"),
        F.coalesce("lines", F.lit(0)).alias("lines"), F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
    )
    old = store.read("gold", AMOUNTS)
    if old is not None:
        fresh = fresh.unionByName(old.join(touched, "order_key", "left_anti"))
    store.replace(fresh, "gold", AMOUNTS, facts=marks)


def revenue_by_store(store: LayerStore) -> DataFrame:
    """Orders that have arrived, their lines and revenue, per store; orders without a store are one group."""
    amounts = store.read("gold", AMOUNTS)
    if amounts is None:
        return store.spark.createDataFrame([], "store_key bigint, orders bigint, lines bigint, revenue double")
    return amounts.where("arrived").groupBy("store_key").agg(
        F.count("*").alias("orders"), F.sum("lines").alias("lines"), F.sum("revenue").cast("double").alias("revenue")
    )


def run_revenue_streams(spark: SparkSession, store: LayerStore, orders_dir: str, lines_dir: str, checkpoint_dir: str) -> None:
    """Take in every order and line file that has arrived, both streams side by side, then stop."""
    one_at_a_time = Lock()

    def refresh() -> None:
        with one_at_a_time:
            update_amounts(store)

    queries = [
        start_snapshot_stream(spark, entity, folder, store, f"{checkpoint_dir}/{entity.label}", after_batch=refresh)
        for entity, folder in ((ORDERS, orders_dir), (ORDER_LINES, lines_dir))
    ]
    for query in queries:
        query.awaitTermination()
    # a run that stopped between a load and its refresh is completed here
    refresh()


STORE_REVENUE_SQL = f"""
with o as (with {versions_sql(ORDERS)} select OrderKey, StoreKey from vrows where _is_current),
l as (with {versions_sql(ORDER_LINES)} select OrderKey, NetPrice from vrows where _is_current),
s as (select OrderKey, count(*) as n, sum(cast(NetPrice as decimal(38,9))) as amount from l group by 1)
select StoreKey as store_key, count(*) as orders, cast(coalesce(sum(n), 0) as bigint) as lines, cast(coalesce(sum(amount), 0) as double) as revenue
from o left join s using (OrderKey) group by 1
"""
