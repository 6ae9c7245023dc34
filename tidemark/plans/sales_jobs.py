"""Jobs that bring orders, lines, products, stores, customers and rates together.

"Current" rows are those of the change log: per key the values first seen latest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.entities import CUSTOMERS, DELIVERED_AT, ORDER_LINES, ORDERS, PRODUCTS, RATES, STORES, Entity
from tidemark.operators.history import LOADED_AT, VALID_FROM, VALID_TO
from tidemark.operators.quality import duplicate_keys
from tidemark.plans.common import entity_current, entity_versions, renamed
from tidemark.plans.duck_sql import versions_sql
from tidemark.plans.load_jobs import open_store
from tidemark.sources.snapshots import read_entity

#: Reference name, referring table and column, table and column that it points to.
REFERENCES = (
    ("order_customer", ORDERS, "CustomerKey", CUSTOMERS, "CustomerKey"),
    ("order_store", ORDERS, "StoreKey", STORES, "StoreKey"),
    ("line_order", ORDER_LINES, "OrderKey", ORDERS, "OrderKey"),
    ("line_product", ORDER_LINES, "ProductKey", PRODUCTS, "ProductKey"),
)


class DuplicateSalesError(RuntimeError):
    """The sales table holds an order line twice and was not published."""


def _current(spark: SparkSession, base_dir: str, entity: Entity, columns: list[str]) -> DataFrame:
    return entity_current(spark, base_dir, entity).select(*renamed(entity, columns))


def sales_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current order line with its order, product, store and customer; NULL where one is missing."""
    lines = _current(spark, base_dir, ORDER_LINES, ORDER_LINES.columns)
    orders = _current(spark, base_dir, ORDERS, ORDERS.columns)
    products = entity_current(spark, base_dir, PRODUCTS).select(
        F.col("ProductKey").alias("product_key"), F.col("ProductName").alias("product_name"), F.col("CategoryName").alias("category_name")
    )
    stores = entity_current(spark, base_dir, STORES).select(F.col("StoreKey").alias("store_key"), F.col("CountryName").alias("store_country"))
    customers = entity_current(spark, base_dir, CUSTOMERS).select(
        F.col("CustomerKey").alias("customer_key"), F.col("CountryFull").alias("customer_country")
    )
    # Stores and customers join the orders, which are fewer than the lines.
    orders = orders.join(stores, "store_key", "left").join(customers, "customer_key", "left")
    return lines.join(orders, "order_key", "left").join(products, "product_key", "left").select(
        *lines.columns, "customer_key", "store_key", "order_date", "delivery_date", "currency_code",
        "product_name", "category_name", "store_country", "customer_country",
    )


def publish_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the sales table to gold, check that each line stands once, and point ``serving_sales`` at it."""
    store = open_store(spark, "sales")
    store.replace(sales_lines(spark, base_dir), "gold", "sales")
    sales = store.read("gold", "sales")
    if duplicate_keys(sales, ["order_key", "line_number"]).limit(1).count():
        raise DuplicateSalesError("an order line stands in the sales table more than once")
    store.publish_view("serving_sales", "gold", "sales")
    return store.view("serving_sales")


def revenue_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, orders, revenue and cost per order month, category and store country, with subtotals.

    ``level`` says how many of the three columns a row is grouped by, from the left.
    """
    lines = _current(spark, base_dir, ORDER_LINES, ["OrderKey", "ProductKey", "Quantity", "NetPrice", "UnitCost"])
    orders = _current(spark, base_dir, ORDERS, ["OrderKey", "StoreKey", "OrderDate"])
    products = _current(spark, base_dir, PRODUCTS, ["ProductKey", "CategoryName"])
    stores = entity_current(spark, base_dir, STORES).select(F.col("StoreKey").alias("store_key"), F.col("CountryName").alias("store_country"))
    month = F.trunc("order_date", "month").alias("order_month")
    placed = orders.join(stores, "store_key", "left").select("order_key", month, "store_country")
    sold = lines.join(placed, "order_key", "left").join(products, "product_key", "left")
    totals = sold.rollup("order_month", "category_name", "store_country").agg(
        (3 - F.bit_count(F.grouping_id())).cast("int").alias("level"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_key").alias("orders"),
        F.sum("net_price").alias("revenue"),
        F.sum(F.col("unit_cost") * F.col("quantity")).alias("cost"),
    )
    return totals.select("level", "order_month", "category_name", "store_country", "lines", "orders", "revenue", "cost")


def order_values_local(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current order's value in US dollars and in its own currency, at the last rate known on its date."""
    orders = entity_current(spark, base_dir, ORDERS).select(
        F.col("OrderKey").alias("order_key"), F.upper("CurrencyCode").alias("currency_code"), F.col("OrderDate").alias("order_date")
    )
    lines = _current(spark, base_dir, ORDER_LINES, ["OrderKey", "NetPrice"])
    rates = read_entity(spark, base_dir, RATES).where((F.upper("FromCurrency") == "USD") & F.col("Exchange").isNotNull())
    newest = F.max(F.struct(DELIVERED_AT, "Exchange"))
    daily = rates.groupBy(F.upper("ToCurrency").alias("currency_code"), F.col("Date").alias("day")).agg(newest.alias("newest"))
    daily = daily.select("currency_code", "day", F.struct(F.col("day").alias("rate_date"), F.col("newest.Exchange").alias("exchange")).alias("rate"))
    # One row per currency and day, so the window stays small whatever the number of orders.
    asked = orders.select("currency_code", F.col("order_date").alias("day")).distinct().withColumn("rate", F.lit(None).cast(daily.schema["rate"].dataType))
    days = daily.unionByName(asked).where("day is not null").groupBy("currency_code", "day").agg(F.max("rate").alias("rate"))
    last = F.last("rate", ignorenulls=True).over(Window.partitionBy("currency_code").orderBy("day"))
    known = days.select("currency_code", F.col("day").alias("order_date"), last.alias("rate"))
    amounts = lines.groupBy("order_key").agg(F.sum("net_price").alias("amount_usd"))
    return orders.join(known, ["currency_code", "order_date"], "left").join(amounts, "order_key", "left").select(
        "order_key", "currency_code", "rate.rate_date", "rate.exchange", "amount_usd", (F.col("amount_usd") * F.col("rate.exchange")).alias("amount_local")
    )


def order_ship_to(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order with the customer address that was valid when the order was first loaded."""
    orders = entity_current(spark, base_dir, ORDERS).select(
        F.col("OrderKey").alias("order_key"), F.col("CustomerKey").alias("customer_key"), F.col(LOADED_AT).alias("first_loaded_at")
    )
    addresses = entity_versions(spark, base_dir, CUSTOMERS).select("CustomerKey", "StreetAddress", "City", "ZipCode", VALID_FROM, VALID_TO)
    held = (
        (F.col("customer_key") == F.col("CustomerKey"))
        & (F.col(VALID_FROM) <= F.col("first_loaded_at"))
        & (F.col("first_loaded_at") < F.col(VALID_TO))
    )
    return orders.join(addresses, held, "left").select(
        "order_key", "customer_key", "first_loaded_at", F.col("StreetAddress").alias("street_address"),
        F.col("City").alias("city"), F.col("ZipCode").alias("zip_code"), F.col(VALID_FROM).alias("address_since"),
    )


def reference_integrity(spark: SparkSession, base_dir: str) -> DataFrame:
    """References per delivery whose target was unknown then, and those whose target never came.

    Rows are counted per key and delivery before the join, so a key that many rows share is one row there.
    """

    def report(name: str, source: Entity, column: str, target: Entity, target_column: str) -> DataFrame:
        uses = read_entity(spark, base_dir, source).groupBy(F.col(column).alias("key"), DELIVERED_AT).agg(F.count(column).alias("n"))
        known = read_entity(spark, base_dir, target).groupBy(F.col(target_column).alias("key")).agg(F.min(DELIVERED_AT).alias("since"))
        never = F.col("key").isNotNull() & F.col("since").isNull()
        unknown = never | (F.col("since") > F.col(DELIVERED_AT))
        return uses.join(known, "key", "left").groupBy(F.lit(name).alias("reference"), DELIVERED_AT).agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(unknown, F.col("n")).otherwise(0)).alias("unknown_rows"),
            F.count_if(unknown).alias("unknown_keys"),
            F.sum(F.when(never, F.col("n")).otherwise(0)).alias("never_delivered_rows"),
        )

    return reduce(DataFrame.unionByName, (report(*reference) for reference in REFERENCES))


def _current_sql(entity: Entity) -> str:
    return f"(with {versions_sql(entity)} select * from vrows where _is_current)"


SALES_LINES_SQL = f"""
select l.OrderKey, l.LineNumber, l.ProductKey, l.Quantity, l.UnitPrice, l.NetPrice, l.UnitCost, o.CustomerKey, o.StoreKey,
       o.OrderDate, o.DeliveryDate, o.CurrencyCode, p.ProductName, p.CategoryName, s.CountryName, c.CountryFull
from {_current_sql(ORDER_LINES)} l
left join {_current_sql(ORDERS)} o on o.OrderKey = l.OrderKey
left join {_current_sql(PRODUCTS)} p on p.ProductKey = l.ProductKey
left join {_current_sql(STORES)} s on s.StoreKey = o.StoreKey
left join {_current_sql(CUSTOMERS)} c on c.CustomerKey = o.CustomerKey
"""

REVENUE_ROLLUP_SQL = f"""
with s as (
  select l.*, cast(date_trunc('month', o.OrderDate) as date) as m, p.CategoryName as c, s.CountryName as n
  from {_current_sql(ORDER_LINES)} l
  left join {_current_sql(ORDERS)} o on o.OrderKey = l.OrderKey
  left join {_current_sql(PRODUCTS)} p on p.ProductKey = l.ProductKey
  left join {_current_sql(STORES)} s on s.StoreKey = o.StoreKey)
select cast(3 - grouping(m) - grouping(c) - grouping(n) as int) as level, m as order_month, c as category_name, n as store_country,
       count(*) as lines, count(distinct OrderKey) as orders, sum(NetPrice) as revenue, sum(UnitCost * Quantity) as cost
from s group by rollup (m, c, n)
"""

ORDER_VALUES_LOCAL_SQL = f"""
with o as (select OrderKey, upper(CurrencyCode) as code, OrderDate from {_current_sql(ORDERS)}),
r as (
  select OrderKey, Date, Exchange from o join rate_snaps on upper(FromCurrency) = 'USD' and upper(ToCurrency) = code
    and Date <= OrderDate and Exchange is not null
  qualify row_number() over (partition by OrderKey order by Date desc, delivered_at desc, Exchange desc) = 1),
a as (select OrderKey, sum(NetPrice) as usd from {_current_sql(ORDER_LINES)} group by 1)
select o.OrderKey as order_key, code as currency_code, r.Date as rate_date, r.Exchange as exchange, usd as amount_usd, usd * Exchange as amount_local
from o left join r using (OrderKey) left join a using (OrderKey)
"""

ORDER_SHIP_TO_SQL = f"""
select o.OrderKey as order_key, o.CustomerKey as customer_key, o._loaded_at as first_loaded_at, c.StreetAddress as street_address,
       c.City as city, c.ZipCode as zip_code, c._valid_from as address_since
from {_current_sql(ORDERS)} o
left join (with {versions_sql(CUSTOMERS)} select * from vrows) c
  on c.CustomerKey = o.CustomerKey and c._valid_from <= o._loaded_at and o._loaded_at < c._valid_to
"""

REFERENCE_INTEGRITY_SQL = " union all ".join(
    f"""
select '{name}' as reference, a.delivered_at, count(a.{column}) as rows,
       count(*) filter (a.{column} is not null and (since is null or since > a.delivered_at)) as unknown_rows,
       count(distinct a.{column}) filter (since is null or since > a.delivered_at) as unknown_keys,
       count(*) filter (a.{column} is not null and since is null) as never_delivered_rows
from {source.table} a left join (select {key} as k, min(delivered_at) as since from {target.table} group by 1) on k = a.{column}
group by a.delivered_at"""
    for name, source, column, target, key in REFERENCES
)
