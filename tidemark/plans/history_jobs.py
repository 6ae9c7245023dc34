"""Jobs over version history and current state.

Each job takes the folder holding the delivered snapshot tables and returns a
DataFrame; none writes anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.entities import CUSTOMERS, DELIVERED_AT, ORDER_LINES, ORDERS, PRODUCTS
from tidemark.operators.capture import HASH, INGESTED_AT, delivery_winners, first_seen, log_compare_latest
from tidemark.operators.history import (
    IS_CURRENT,
    LOADED_AT,
    UPDATED_AT,
    VALID_FROM,
    VALID_TO,
    VALIDITY,
    as_of,
    changed_columns,
    latest_per_key,
    mixed_history,
    version_skeleton,
    with_previous,
)
from tidemark.plans.common import accepted_rows, entity_current, entity_log, entity_versions, renamed, ts
from tidemark.plans.duck_sql import accept_sql, fingerprint_sql, versions_sql

#: Columns that open a new customer version in the mixed policy (address columns).
ADDRESS_COLUMNS = ["StreetAddress", "City", "State", "ZipCode", "Country"]


def product_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full product history: price, cost and colour per version with half-open validity."""
    v = entity_versions(spark, base_dir, PRODUCTS)
    return v.select(*renamed(PRODUCTS, ["ProductKey", "Price", "Cost", "Color"]), *VALIDITY)


def order_line_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-line history on the composite key (OrderKey, LineNumber)."""
    v = entity_versions(spark, base_dir, ORDER_LINES)
    cols = ["OrderKey", "LineNumber", "Quantity", "UnitPrice", "NetPrice"]
    return v.select(*renamed(ORDER_LINES, cols), *VALIDITY)


def customer_versions_latest_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer history where every change against the previous delivery opens a version.

    Returns to earlier values are recorded: A -> B -> A gives three versions.
    """
    log = log_compare_latest(accepted_rows(spark, base_dir, CUSTOMERS), CUSTOMERS)
    skeleton = version_skeleton(log.select(*CUSTOMERS.key, HASH, INGESTED_AT), CUSTOMERS.key)
    rows = log.select(*CUSTOMERS.columns, F.col(INGESTED_AT).alias(VALID_FROM))
    v = skeleton.join(rows, on=[*CUSTOMERS.key, VALID_FROM], how="inner")
    return v.select(*renamed(CUSTOMERS, ["CustomerKey", "StreetAddress", "Occupation"]), *VALIDITY)


def customer_mixed_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer history where address columns open versions and the rest overwrite in place."""
    v = mixed_history(entity_log(spark, base_dir, CUSTOMERS), CUSTOMERS, ADDRESS_COLUMNS)
    cols = ["CustomerKey", "StreetAddress", "Occupation", "Vehicle"]
    return v.select(*renamed(CUSTOMERS, cols), *VALIDITY)


def customers_as_of(spark: SparkSession, base_dir: str, at: str = "2025-01-06 15:00:00") -> DataFrame:
    """Each customer's values as they stood at instant ``at``."""
    v = as_of(entity_versions(spark, base_dir, CUSTOMERS), ts(at))
    return v.select(*renamed(CUSTOMERS, ["CustomerKey", "City", "StreetAddress", "Occupation"]))


def current_and_previous_address(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current street address of every customer and that of the version before it."""
    v = with_previous(entity_versions(spark, base_dir, CUSTOMERS), CUSTOMERS.key, ["StreetAddress"])
    return v.where(F.col(IS_CURRENT)).select(
        F.col("CustomerKey").alias("customer_key"),
        F.col("StreetAddress").alias("current_address"),
        F.col("_prev_StreetAddress").alias("previous_address"),
        F.col(VALID_FROM).alias("changed_at"),
    )


def product_change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product history as change events naming the columns that changed."""
    cols = PRODUCTS.columns
    v = with_previous(entity_versions(spark, base_dir, PRODUCTS), PRODUCTS.key, cols)
    first = F.col("_prev_is_first")
    return v.select(
        F.col("ProductKey").alias("product_key"),
        F.col(VALID_FROM).alias("changed_at"),
        F.when(first, F.lit("insert")).otherwise(F.lit("update")).alias("op"),
        F.when(first, F.array().cast("array<string>")).otherwise(changed_columns(cols)).alias("changed_columns"),
    )


def version_churn_top(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` customers with the most versions, ties to the smaller key."""
    firsts = first_seen(accepted_rows(spark, base_dir, CUSTOMERS), CUSTOMERS, DELIVERED_AT)
    sk = version_skeleton(firsts, CUSTOMERS.key)
    counts = sk.groupBy("CustomerKey").agg(
        F.count(F.lit(1)).alias("versions"), F.min(VALID_FROM).alias("first_valid_from")
    )
    top = counts.orderBy(F.col("versions").desc(), F.col("CustomerKey").asc()).limit(n)
    # The ranking window runs over the n rows kept by the top-k, never the table.
    w = Window.orderBy(F.col("versions").desc(), F.col("CustomerKey").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        F.col("CustomerKey").alias("customer_key"),
        "versions",
        "first_valid_from",
    )


def customer_reversions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose values return to an earlier state, which history-mode capture does not record."""
    winners = delivery_winners(accepted_rows(spark, base_dir, CUSTOMERS), CUSTOMERS).select(
        "CustomerKey", HASH, DELIVERED_AT
    )
    by_key = Window.partitionBy("CustomerKey").orderBy(DELIVERED_AT)
    by_hash = Window.partitionBy("CustomerKey", HASH)
    flagged = winners.select(
        "CustomerKey",
        DELIVERED_AT,
        F.lag(HASH).over(by_key).alias("_prev"),
        HASH,
        F.min(DELIVERED_AT).over(by_hash).alias("_first"),
    ).where(F.col("_prev").isNotNull() & (F.col("_prev") != F.col(HASH)) & (F.col("_first") < F.col(DELIVERED_AT)))
    return flagged.groupBy("CustomerKey").agg(
        F.min(DELIVERED_AT).alias("reverted_at"),
        F.min_by("_first", DELIVERED_AT).alias("first_seen_at"),
        F.count(F.lit(1)).alias("reversions"),
    ).withColumnRenamed("CustomerKey", "customer_key")


def _cosmetic(entity, versions: DataFrame) -> DataFrame:
    cols = entity.columns
    text_cols = {f.name for f in entity.schema.fields if f.dataType.simpleString() == "string"}
    v = with_previous(versions, entity.key, cols)
    differs = {c: ~F.col(c).eqNullSafe(F.col("_prev_" + c)) for c in cols}

    def norm(c):
        return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))

    ok = F.lit(True)
    for c in cols:
        if c in text_cols:
            same = norm(F.col(c)) == norm(F.col("_prev_" + c))
            ok = ok & (~differs[c] | F.coalesce(same, F.lit(False)))
        else:
            ok = ok & ~differs[c]
    return v.where(~F.col("_prev_is_first") & ok).select(
        F.lit(entity.label).alias("entity"),
        F.col(entity.key[0]).cast("bigint").alias("business_key"),
        F.col(VALID_FROM).alias("changed_at"),
        changed_columns(cols).alias("columns"),
    )


def cosmetic_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer and product versions that differ from the previous one only by case or outer white space."""
    return _cosmetic(CUSTOMERS, entity_versions(spark, base_dir, CUSTOMERS)).unionByName(
        _cosmetic(PRODUCTS, entity_versions(spark, base_dir, PRODUCTS))
    )


def backdated_customer_versions(spark: SparkSession, base_dir: str, at: str = "2025-01-06 09:00:00") -> DataFrame:
    """Versions of the customers restated by the back-dated delivery at ``at``.

    Versions are placed by delivery time whatever the arrival order, so the
    late delivery cuts the interval that held its instant.
    """
    rows = accepted_rows(spark, base_dir, CUSTOMERS)
    restated = rows.where(F.col(DELIVERED_AT) == ts(at)).select("CustomerKey").distinct()
    v = entity_versions(spark, base_dir, CUSTOMERS).join(restated, "CustomerKey", "left_semi")
    return v.select(*renamed(CUSTOMERS, ["CustomerKey", "Occupation"]), *VALIDITY)


def vanished_customers(spark: SparkSession, base_dir: str, last_full: str = "2025-01-07 00:00:00") -> DataFrame:
    """Customers absent from the last full snapshot; they stay current because deliveries never delete."""
    rows = accepted_rows(spark, base_dir, CUSTOMERS)
    per_key = rows.groupBy("CustomerKey").agg(
        F.max(DELIVERED_AT).alias("last_delivered_at"),
        F.max((F.col(DELIVERED_AT) == ts(last_full)).cast("int")).alias("_in_last"),
    )
    return per_key.where(F.col("_in_last") == 0).select(
        F.col("CustomerKey").alias("customer_key"), "last_delivered_at"
    )


def order_current_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current order per key with first-load and last-change times."""
    c = entity_current(spark, base_dir, ORDERS)
    return c.select(*renamed(ORDERS, ORDERS.columns), LOADED_AT, UPDATED_AT)


def order_line_current_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current order line per (OrderKey, LineNumber) with load and change times."""
    c = entity_current(spark, base_dir, ORDER_LINES)
    return c.select(*renamed(ORDER_LINES, ORDER_LINES.columns), LOADED_AT, UPDATED_AT)


def order_line_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest delivered row of every order line, taken as delivered."""
    rows = accepted_rows(spark, base_dir, ORDER_LINES)
    latest = latest_per_key(rows, ORDER_LINES.key, DELIVERED_AT)
    cols = ["OrderKey", "LineNumber", "Quantity", "UnitPrice", "NetPrice"]
    return latest.select(*renamed(ORDER_LINES, cols), DELIVERED_AT)


def late_arriving_orders(
    spark: SparkSession, base_dir: str, initial: str = "2025-01-06 06:00:00", threshold_days: int = 30
) -> DataFrame:
    """Orders first delivered after the initial load whose order date lies well before that."""
    rows = accepted_rows(spark, base_dir, ORDERS)
    per_delivery = rows.groupBy("OrderKey", DELIVERED_AT).agg(F.max("OrderDate").alias("_date"))
    first = per_delivery.groupBy("OrderKey").agg(
        F.min(DELIVERED_AT).alias("first_delivered_at"), F.min_by("_date", DELIVERED_AT).alias("order_date")
    )
    lag = F.datediff(F.to_date("first_delivered_at"), F.col("order_date"))
    return first.where(
        (F.col("first_delivered_at") > ts(initial)) & F.col("order_date").isNotNull() & (lag > threshold_days)
    ).select(F.col("OrderKey").alias("order_key"), "order_date", "first_delivered_at", lag.cast("int").alias("lag_days"))


def order_year_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose order year changed between their first delivery and their current state."""
    rows = accepted_rows(spark, base_dir, ORDERS)
    firsts = (
        delivery_winners(rows, ORDERS)
        .groupBy("OrderKey")
        .agg(F.min_by(F.year("OrderDate"), DELIVERED_AT).alias("from_year"))
    )
    current = entity_current(spark, base_dir, ORDERS).select(
        "OrderKey", F.year("OrderDate").alias("to_year"), F.col(UPDATED_AT).alias("moved_at")
    )
    j = firsts.join(current, "OrderKey")
    return j.where(
        F.col("from_year").isNotNull() & F.col("to_year").isNotNull() & (F.col("from_year") != F.col("to_year"))
    ).select(F.col("OrderKey").alias("order_key"), "from_year", "to_year", "moved_at")




# Reference SQL (DuckDB) stating the results above from scratch.

PRODUCT_VERSIONS_SQL = f"""
with {versions_sql(PRODUCTS)}
select ProductKey as product_key, Price as price, Cost as cost, Color as color, _valid_from, _valid_to, _is_current
from vrows
"""

ORDER_LINE_VERSIONS_SQL = f"""
with {versions_sql(ORDER_LINES)}
select OrderKey as order_key, LineNumber as line_number, Quantity as quantity, UnitPrice as unit_price,
       NetPrice as net_price, _valid_from, _valid_to, _is_current
from vrows
"""

CUSTOMERS_AS_OF_SQL = f"""
with {versions_sql(CUSTOMERS)}
select CustomerKey as customer_key, City as city, StreetAddress as street_address, Occupation as occupation
from vrows where _valid_from <= TIMESTAMP '2025-01-06 15:00:00' and TIMESTAMP '2025-01-06 15:00:00' < _valid_to
"""

CURRENT_AND_PREVIOUS_SQL = f"""
with {versions_sql(CUSTOMERS)},
w as (select *, lag(StreetAddress) over (partition by CustomerKey order by _valid_from) as prev from vrows)
select CustomerKey as customer_key, StreetAddress as current_address, prev as previous_address,
       _valid_from as changed_at
from w where _is_current
"""

ORDER_CURRENT_SQL = f"""
with {versions_sql(ORDERS)}
select OrderKey as order_key, CustomerKey as customer_key, StoreKey as store_key, OrderDate as order_date,
       DeliveryDate as delivery_date, CurrencyCode as currency_code, _loaded_at, _valid_from as _updated_at
from vrows where _is_current
"""

ORDER_LINE_CURRENT_SQL = f"""
with {versions_sql(ORDER_LINES)}
select OrderKey as order_key, LineNumber as line_number, ProductKey as product_key, Quantity as quantity,
       UnitPrice as unit_price, NetPrice as net_price, UnitCost as unit_cost, _loaded_at,
       _valid_from as _updated_at
from vrows where _is_current
"""

VERSION_CHURN_TOP_SQL = f"""
with {versions_sql(CUSTOMERS)},
c as (select CustomerKey, count(*) as versions, min(_valid_from) as first_valid_from from ver group by 1)
select cast(row_number() over (order by versions desc, CustomerKey) as int) as rank, CustomerKey as customer_key,
       versions, first_valid_from
from c order by versions desc, CustomerKey limit 20
"""

VANISHED_CUSTOMERS_SQL = f"""
with {versions_sql(CUSTOMERS)}
select CustomerKey as customer_key, max(delivered_at) as last_delivered_at from acc group by 1
having max(case when delivered_at = TIMESTAMP '2025-01-07 00:00:00' then 1 else 0 end) = 0
"""

CUSTOMER_REVERSIONS_SQL = f"""
with acc as (select *, {fingerprint_sql(CUSTOMERS)} as h from customer_snaps where {accept_sql(CUSTOMERS)}),
win as (select CustomerKey, delivered_at, max(h) as h from acc group by all),
f as (select *, lag(h) over (partition by CustomerKey order by delivered_at) as prev,
             min(delivered_at) over (partition by CustomerKey, h) as first_t from win),
r as (select * from f where prev is not null and prev <> h and first_t < delivered_at)
select CustomerKey as customer_key, min(delivered_at) as reverted_at, arg_min(first_t, delivered_at) as first_seen_at,
       count(*) as reversions
from r group by 1
"""

ORDER_LINE_LATEST_SQL = f"""
with acc as (select *, {fingerprint_sql(ORDER_LINES)} as h from orderline_snaps
             where OrderKey is not null and LineNumber is not null),
r as (select *, row_number() over (partition by OrderKey, LineNumber order by delivered_at desc, h desc) as rn from acc)
select OrderKey as order_key, LineNumber as line_number, Quantity as quantity, UnitPrice as unit_price,
       NetPrice as net_price, delivered_at
from r where rn = 1
"""

LATE_ARRIVING_ORDERS_SQL = """
with acc as (select * from order_snaps where OrderKey is not null),
f as (select OrderKey, min(delivered_at) as first_delivered_at from acc group by 1),
d as (select f.OrderKey, f.first_delivered_at, max(a.OrderDate) as order_date
      from f join acc a on a.OrderKey = f.OrderKey and a.delivered_at = f.first_delivered_at group by all)
select OrderKey as order_key, order_date, first_delivered_at,
       cast(date_diff('day', order_date, cast(first_delivered_at as date)) as int) as lag_days
from d where first_delivered_at > TIMESTAMP '2025-01-06 06:00:00' and order_date is not null
  and date_diff('day', order_date, cast(first_delivered_at as date)) > 30
"""

ORDER_YEAR_MOVES_SQL = f"""
with {versions_sql(ORDERS)},
firstrow as (select OrderKey, year(OrderDate) as from_year from (
   select *, row_number() over (partition by OrderKey order by delivered_at, h desc) as rn from acc) where rn = 1),
cur as (select OrderKey, year(OrderDate) as to_year, _valid_from as moved_at from vrows where _is_current)
select OrderKey as order_key, from_year, to_year, moved_at from firstrow join cur using (OrderKey)
where from_year is not null and to_year is not null and from_year <> to_year
"""
