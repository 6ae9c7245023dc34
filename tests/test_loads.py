"""End-to-end loads equal the one-shot computations; reruns and moves behave."""

from pyspark.sql import functions as F

from tidemark.entities import CUSTOMERS, ORDERS, PRODUCTS
from tidemark.operators.capture import conform
from tidemark.plans import history_jobs, load_jobs, privacy_jobs
from tidemark.plans.loads import load_batch, read_log, read_silver
from tidemark.sources.snapshots import delivery, delivery_times, read_entity


def test_customer_load_equals_one_shot(spark, odd_dir):
    got = load_jobs.customers_history_load(spark, odd_dir).collect()
    want = privacy_jobs.current_customers(spark, odd_dir).collect()
    assert sorted(got) == sorted(want)


def test_order_load_moves_between_years_and_reruns_change_nothing(spark, odd_dir):
    store = load_jobs.open_store(spark, "test-orders")
    rows = read_entity(spark, odd_dir, ORDERS)
    times = delivery_times(rows)
    for t in times:
        load_batch(store, ORDERS, delivery(rows, t), on_reject="quarantine")
    silver = sorted(read_silver(store, ORDERS).collect())
    log_rows = read_log(store, ORDERS).count()
    # Rerun every delivery: nothing changes, timestamps included.
    for t in times:
        load_batch(store, ORDERS, delivery(rows, t), on_reject="quarantine")
    assert sorted(read_silver(store, ORDERS).collect()) == silver
    assert read_log(store, ORDERS).count() == log_rows
    cur = read_silver(store, ORDERS)
    assert cur.groupBy("order_key").count().where("count > 1").count() == 0
    assert cur.where(~F.col("order_year").eqNullSafe(F.year("order_date"))).count() == 0
    want = history_jobs.order_current_state(spark, odd_dir).collect()
    assert sorted(cur.select(*want[0].__fields__).collect()) == sorted(want)


def test_backdated_arrival_equals_rebuild(spark, small_dir):
    inc = load_jobs.scd2_incremental(spark, small_dir).collect()
    rebuilt = load_jobs.silver_rebuild_from_bronze(spark, small_dir)
    assert inc[-1].versions == rebuilt.count()
    assert inc[-1].current_versions == rebuilt.where("_is_current").count()


def test_added_column_never_reinserts_unchanged_rows(spark, small_dir):
    import dataclasses

    from tidemark.entities import CALENDAR
    from tidemark.operators.capture import conform

    store = load_jobs.open_store(spark, "test-evolution")
    rows = read_entity(spark, small_dir, CALENDAR)
    first, second = delivery_times(rows)[:2]
    narrow = dataclasses.replace(CALENDAR, ddl=CALENDAR.ddl.replace(", HolidayName string", ""))
    old = conform(delivery(rows, first).drop("HolidayName"), narrow, strict=True)
    load_batch(store, narrow, old, on_reject="quarantine")
    load_batch(store, CALENDAR, delivery(rows, second), on_reject="quarantine")
    after_two = read_log(store, CALENDAR).count()
    # A third load re-sending the first delivery, now with the column, adds nothing.
    load_batch(store, CALENDAR, delivery(rows, first), on_reject="quarantine")
    assert read_log(store, CALENDAR).count() == after_two
    assert read_silver(store, CALENDAR).where("holiday_name is not null").count() > 0


def orders(spark, *rows):
    schema = "OrderKey long, CustomerKey long, StoreKey long, OrderDate string, DeliveryDate string, CurrencyCode string, delivered_at string"
    full = [(key, 7, 1, day, None, "EUR", f"2025-01-06 {hour}:00:00") for key, day, hour in rows]
    df = spark.createDataFrame(full, schema)
    return df.withColumns({"OrderDate": F.to_date("OrderDate"), "DeliveryDate": F.to_date("DeliveryDate"), "delivered_at": F.col("delivered_at").cast("timestamp_ntz")})


def test_interrupted_load_is_completed_by_the_next_delivery(spark):
    from tidemark.plans.loads import append_to_log, land
    from tidemark.sources.tables import LayerStore

    store = load_jobs.open_store(spark, "test-interrupted")
    load_batch(store, ORDERS, orders(spark, (1, "2020-05-01", "06")))
    # Stops after the log append; order 1 moves to another year.
    mixed = orders(spark, (1, "2020-05-01", "06"), (1, "2021-05-01", "12"), (2, None, "12"))
    land(store, ORDERS, mixed)
    append_to_log(store, ORDERS)
    # A new process gets a delivery that repeats known content.
    fresh = LayerStore(spark, store.root)
    report = load_batch(fresh, ORDERS, orders(spark, (2, None, "18")))
    assert report.published
    got = {(r.order_key, r.order_year) for r in read_silver(fresh, ORDERS).collect()}
    assert got == {(1, 2021), (2, None)}


def test_order_loads_without_change_or_with_a_null_year_only(spark):
    store = load_jobs.open_store(spark, "test-null-year")
    for hour in ("06", "12"):
        assert load_batch(store, ORDERS, orders(spark, (5, None, hour))).published
    load_batch(store, ORDERS, orders(spark, (5, None, "18"), (6, None, "18")))
    assert {(r.order_key, r.order_year) for r in read_silver(store, ORDERS).collect()} == {(5, None), (6, None)}


def test_quarantine_holds_a_refused_row_once(spark):
    store = load_jobs.open_store(spark, "test-quarantine")
    batch = orders(spark, (None, "2020-01-01", "06"), (3, "2020-01-01", "06"))
    for _ in range(2):
        load_batch(store, ORDERS, batch, on_reject="quarantine")
    assert store.read("quarantine", ORDERS.table).count() == 1


def test_rows_that_share_a_fingerprint_give_one_version(spark):
    schema = "ProductKey long, ProductCode string, ProductName string, delivered_at string"
    # made up: both rows read "a||b||c" once their columns are joined
    rows = [(1, "a||b", "c", "2025-01-06 06:00:00"), (1, "a", "b||c", "2025-01-06 06:00:00")]
    found = spark.createDataFrame(rows, schema).withColumn("delivered_at", F.col("delivered_at").cast("timestamp_ntz"))
    batch = conform(found, PRODUCTS)
    store = load_jobs.open_store(spark, "test-collision")
    report = load_batch(store, PRODUCTS, batch)
    assert (report.logged_rows, report.gold_rows, report.published) == (1, 1, True)
