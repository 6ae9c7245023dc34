"""The stored layers: failed writes, drifted deliveries, lasting views, recovery, erasure and compaction."""

import hashlib
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.oracle import diff, duck_rows
from tidemark.entities import Entity
from tidemark.operators import capture
from tidemark.operators.capture import ContractError, build_log, log_candidates
from tidemark.operators.history import IS_CURRENT, current_state, versions
from tidemark.plans import common, compaction, erasure, load_jobs, privacy_jobs
from tidemark.plans.loads import load_batch, load_or_refuse, read_log, read_silver, recover, serving_name
from tidemark.sources.tables import AppendOnlyError

THING = Entity(table="thing_snaps", label="things", ddl="K bigint, V string, D date", key=("K",), policy="history", pii=("V",))
DATED = Entity(table="dated_snaps", label="dated", ddl="K bigint, V string, D date", key=("K",), policy="current", partition=("year", "D"))
START = datetime(2025, 1, 6)


def things(spark, *rows):
    """Made-up rows: key, value, year (or None) and the hour of the delivery."""
    full = [(k, v, None if y is None else datetime(y, 5, 1).date(), START + timedelta(hours=h)) for k, v, y, h in rows]
    return spark.createDataFrame(full, "K bigint, V string, D date, delivered_at timestamp_ntz")


@pytest.mark.parametrize("layer", ["landing", "log", "silver", "gold"])
def test_load_after_a_failed_write(spark, layer):
    store = load_jobs.open_store(spark, "test-failed")
    first = things(spark, (1, "a", 2020, 6))
    load_batch(store, THING, first)
    broken = first.select("K", F.raise_error(F.lit("made to fail")).cast("string").alias("V"))
    before = store.state(layer, THING.table)
    with pytest.raises(Exception, match="made to fail"):
        store.append(broken, layer, THING.table)
    assert store.state(layer, THING.table) == before
    assert load_batch(store, THING, things(spark, (1, "b", 2020, 12))).published
    assert [r.v for r in store.view("serving_things").collect()] == ["b"]


@pytest.mark.parametrize("entity", [THING, DATED])
def test_any_arrival_order_gives_the_one_shot_tables(spark, entity):
    rows = [(1, "a", 2020, 6), (1, "b", 2021, 9), (1, "a", 2020, 12), (2, "x", None, 9), (2, "y", 2020, 12), (3, "c", 2022, 6), (3, "d", 2022, 6), (4, "n", 2021, 12)]
    everything = things(spark, *rows)
    log = build_log(everything, entity)
    columns = ["_valid_from", "_valid_to", IS_CURRENT] if entity is THING else ["_loaded_at", "_updated_at"]
    want = (versions if entity is THING else current_state)(log, entity).select("K", "V", *columns)
    want = sorted(map(tuple, want.collect()), key=repr)
    for hours in ((6, 9, 12), (12, 6, 9), (9, 12, 6)):
        store = load_jobs.open_store(spark, "test-order")
        for hour in hours:
            load_batch(store, entity, things(spark, *[r for r in rows if r[3] == hour]))
        silver = read_silver(store, entity)
        assert sorted(map(tuple, silver.select("k", "v", *columns).collect()), key=repr) == want
        if entity is DATED:
            years = {f.split("year=")[1] for f in store.state("silver", entity.table).folders}
            assert years == {"__HIVE_DEFAULT_PARTITION__" if r.year is None else str(r.year) for r in silver.select("year").distinct().collect()}


def test_drifted_deliveries(spark):
    store = load_jobs.open_store(spark, "test-drift")
    load_batch(store, THING, things(spark, (1, "a", 2020, 6), (2, "b", 2020, 6)))
    before = {layer: store.state(layer, THING.table) for layer in ("landing", "log", "silver", "gold")}
    later = things(spark, (1, "c", 2020, 12), (2, "b", 2020, 12))
    with pytest.raises(ContractError):
        load_batch(store, THING, later.drop("V"))
    assert load_or_refuse(store, THING, later.drop("V")).faults == {"V": "declared but missing"}
    assert load_or_refuse(store, THING, later.withColumn("D", F.col("D").cast("string"))).faults == {"D": "declared date, found string"}
    assert {layer: store.state(layer, THING.table) for layer in before} == before
    report = load_batch(store, THING, later.select("D", "V", "delivered_at", "K").withColumn("NewColour", F.lit("red")))
    assert (report.logged_rows, report.published) == (1, True)
    assert "NewColour" in read_log(store, THING).columns
    shown = store.view("serving_things").select("k", "v", "new_colour").collect()
    assert sorted(map(tuple, shown)) == [(1, "c", "red"), (2, "b", None)]


def test_lost_layers_are_rebuilt_from_the_log(spark):
    store = load_jobs.open_store(spark, "test-recovery")
    for entity in (THING, DATED):
        load_batch(store, entity, things(spark, (1, "a", 2020, 6), (1, "b", 2021, 9), (2, "c", None, 9)))
    want = {e.table: sorted(map(tuple, read_silver(store, e).collect()), key=repr) for e in (THING, DATED)}
    logs = {e.table: store.state("log", e.table) for e in (THING, DATED)}
    for entity in (THING, DATED):
        for layer in ("silver", "gold"):
            store.replace(store.read(layer, entity.table).limit(0), layer, entity.table)
        spark.sql(f"DROP VIEW `{store.database}`.{serving_name(entity)}")
    for _ in range(2):
        assert all(r.published for r in recover(store, [THING, DATED]))
        assert {e.table: sorted(map(tuple, read_silver(store, e).collect()), key=repr) for e in (THING, DATED)} == want
    other = spark.newSession()
    assert sorted(r.v for r in other.table(f"`{store.database}`.serving_things").collect()) == ["b", "c"]
    assert other.table(f"`{store.database}`.serving_dated").count() == 2
    with pytest.raises(AppendOnlyError):
        store.replace(read_log(store, THING), "log", THING.table)
    assert {e.table: store.state("log", e.table) for e in (THING, DATED)} == logs
    # loads go on from the rebuilt tables
    load_batch(store, THING, things(spark, (2, "d", None, 12)))
    assert sorted(r.v for r in store.view("serving_things").collect()) == ["b", "d"]


def test_masked_view_over_unmasked_tables(spark):
    store = load_jobs.open_store(spark, "test-masked")
    load_batch(store, THING, things(spark, (1, "secret", 2020, 6), (2, None, 2020, 6)), mask_env="dev")
    shown = {r.k: r.v for r in spark.newSession().table(f"`{store.database}`.serving_things").collect()}
    assert len(shown[1]) == 64 and shown[2] is None
    assert "secret" in {r.v for r in store.read("gold", THING.table).collect()}


def stored_values(store, table):
    """Every value in any data file of the table's layers, as text."""
    found = set()
    for layer in ("landing", "quarantine", "log", "silver", "gold"):
        for file in Path(f"{store.root}/{layer}/{table}".removeprefix("file:")).rglob("*.parquet"):
            for column in pq.ParquetFile(file).read().to_pydict().values():
                found.update(map(str, column))
    return found


def test_erased_values_are_gone_from_every_file_and_stay_gone(spark):
    store = load_jobs.open_store(spark, "test-erase")
    rows = [(1, "Ann", 2020, 6), (1, "Anna", 2020, 9), (2, "Bob", 2020, 6), (3, "Cyd", 2020, 6)]
    load_batch(store, THING, things(spark, *rows[:1], *rows[2:]))
    load_batch(store, THING, things(spark, rows[1]), mask_env="dev")
    left = erasure.erase(store, THING, spark.createDataFrame([(1,), (None,)], "K bigint"))
    assert left == []
    assert not {"Ann", "Anna"} & stored_values(store, THING.table)
    assert {"Bob", "Cyd"} <= stored_values(store, THING.table)
    versions_before = read_silver(store, THING).count()
    load_batch(store, THING, things(spark, *rows))
    assert not {"Ann", "Anna"} & stored_values(store, THING.table)
    assert read_silver(store, THING).count() == versions_before
    # the masked view stays masked, and a new version of an erased key holds no personal data either
    assert len(store.view("serving_things").where("k = 2").first().v) == 64
    load_batch(store, THING, things(spark, (1, "Annie", 2024, 12)))
    assert {(r.v, r.d.year) for r in read_silver(store, THING).where("k = 1").collect()} == {(None, 2020), (None, 2024)}
    assert "Annie" not in stored_values(store, THING.table)


def test_erased_customers_equal_reference_sql(spark, odd_dir):
    only_job, only_sql = diff(erasure.erase_former_customers(spark, odd_dir).collect(), duck_rows(odd_dir, erasure.ERASED_VERSIONS_SQL))
    assert not only_job and not only_sql


def test_loads_write_no_closed_version_again(spark, small_dir):
    only_job, only_sql = diff(load_jobs.history_write_volume(spark, small_dir).collect(), duck_rows(small_dir, load_jobs.HISTORY_WRITE_VOLUME_SQL))
    assert not only_job and not only_sql


def test_compaction_keeps_rows_and_settles(spark):
    store = load_jobs.open_store(spark, "test-compaction")
    load_batch(store, DATED, things(spark, *[(i, "v", 2020 + i % 2 if i % 5 else None, 6) for i in range(200)]).repartition(6))
    silver = read_silver(store, DATED)
    facts = store.state("silver", DATED.table).facts
    store.amend(silver.repartition(7), "silver", DATED.table, ["year"], lambda folder: True, facts)
    rows = sorted(map(tuple, read_silver(store, DATED).collect()))
    assert compaction.compact_silver(store, DATED) == 3
    assert all(len(sizes) == 1 for sizes in store.file_sizes("silver", DATED.table).values())
    assert sorted(map(tuple, read_silver(store, DATED).collect())) == rows
    assert compaction.compact_silver(store, DATED) == 0


def test_masked_summary_counts_surnames(spark, odd_dir):
    got = {(r.country, r.customers, r.distinct_surnames) for r in privacy_jobs.masked_serving_summary(spark, odd_dir).collect()}
    plain = privacy_jobs.current_customers(spark, odd_dir).groupBy("country").agg(F.count("*").alias("n"), F.count_distinct("surname").alias("s"))
    assert got == {tuple(r) for r in plain.collect()}


def moved_rows(df):
    """Lines of the physical plan that deal rows out by key."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def test_candidates_and_log_meet_in_one_shuffle(spark):
    log = log_candidates(things(spark, (1, "a", 2020, 6), (2, "x", 2020, 9)), THING)
    later = things(spark, (1, "a", 2020, 12), (1, "b", 2020, 12), (2, "x", 2020, 6), (2, "x", 2020, 9), (3, "n", None, 12))
    new = log_candidates(later, THING, log=log.localCheckpoint())
    assert len(moved_rows(new)) == 1
    # (2, x) was logged for 9 o'clock and turns out to have been there at 6
    assert sorted((r.K, r.V, r["_ingested_at"].hour) for r in new.collect()) == [(1, "b", 12), (2, "x", 6), (3, "n", 12)]


def test_more_rows_go_to_more_tasks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(capture, "TASK_ROWS", 2)
    things(spark, *[(k, "a", 2020, 6) for k in range(60)]).write.parquet(f"{tmp_path}/thing_snaps.parquet")
    assert common.entity_versions(spark, str(tmp_path), THING).rdd.getNumPartitions() == 30


def test_partitioned_writes_do_not_sort(spark):
    store = load_jobs.open_store(spark, "test-open-files")
    store.replace(things(spark, (1, "a", 2020, 6), (2, "b", 2021, 6), (3, "c", 2020, 6)).withColumn("year", F.year("D")), "gold", "dated", ["year"])
    assert len(store.state("gold", "dated").folders) == 2
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 0


def test_fingerprints_are_stored_only_for_erased_rows(spark):
    store = load_jobs.open_store(spark, "test-digests")
    first = things(spark, (1, "a", 2020, 6), (2, "b", 2020, 6))
    load_batch(store, THING, first)
    want = {(r.K, r["_dedup_hash"]) for r in build_log(first, THING).collect()}
    assert {r["_dedup_hash"] for r in store.read("log", THING.table).collect()} == {None}
    erasure.erase(store, THING, spark.createDataFrame([(1,)], "K bigint"))
    assert {r.K for r in store.read("log", THING.table).where("_dedup_hash is not null").collect()} == {1}
    assert {(r.K, r["_dedup_hash"]) for r in read_log(store, THING).collect()} == want
    assert load_batch(store, THING, things(spark, (1, "a", 2020, 12), (2, "b", 2020, 12))).logged_rows == 0


@pytest.mark.parametrize("entity", [THING, DATED])
def test_log_notes_sole_rows_and_landing_keeps_one_delivery(spark, entity):
    store = load_jobs.open_store(spark, "test-sole")
    load_batch(store, entity, things(spark, (1, "a", 2020, 9), (2, "b", 2020, 9), (3, "c", 2020, 9), (3, "d", 2020, 9)))
    load_batch(store, entity, things(spark, (1, "a", 2020, 12), (2, "x", 2021, 12), (4, "n", 2021, 12)))
    load_batch(store, entity, things(spark, (1, "a", 2020, 6), (5, "o", 2020, 6)))
    noted = {(r.K, r.V, r._ingested_at.hour): r._sole for r in store.read("log", entity.table).collect()}
    assert {row for row, sole in noted.items() if sole} == {(1, "a", 9), (2, "b", 9), (4, "n", 12)}
    assert len(noted) == 8
    assert len(list(Path(store.path("landing", entity.table).removeprefix("file:")).glob("g=*"))) == 1
    current = read_silver(store, entity).where(IS_CURRENT if entity is THING else "true")
    assert sorted((r.k, r.v) for r in current.collect()) == [(1, "a"), (2, "x"), (3, max("cd", key=lambda v: _digest(3, v))), (4, "n"), (5, "o")]


def _digest(key, value):
    return hashlib.sha256(f"{key}||{value}||2020-05-01".encode()).hexdigest()
