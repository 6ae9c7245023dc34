"""Properties: arrival order and batching never change the history; invariants always hold."""

from datetime import datetime, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.entities import Entity
from tidemark.operators.capture import build_log, log_candidates, unseen, with_fingerprint
from tidemark.operators.history import versions
from tidemark.operators.quality import history_violations

THING = Entity(table="thing_snaps", label="things", ddl="K bigint, V string", key=("K",), policy="history")
BASE = datetime(2025, 1, 6)

# Made-up deliveries: a few keys, a few values (including NULL and a value that
# only differs by case), repeated rows and conflicting rows inside one delivery.
delivery_rows = st.lists(
    st.tuples(st.integers(1, 4), st.sampled_from(["a", "A", "b", None, "a "])), min_size=0, max_size=6
)
deliveries = st.lists(delivery_rows, min_size=1, max_size=3)


def frame(spark, data):
    rows = [(k, v, BASE + timedelta(hours=6 * i)) for i, d in enumerate(data) for k, v in d]
    return spark.createDataFrame(rows, "K bigint, V string, delivered_at timestamp_ntz")


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=deliveries, order_seed=st.randoms(use_true_random=False))
def test_incremental_in_any_order_equals_one_shot(spark, data, order_seed):
    df = frame(spark, data)
    one_shot = sorted(versions(build_log(df, THING), THING).drop("_loaded_at").collect(), key=repr)
    order = list(range(len(data)))
    order_seed.shuffle(order)
    log = None
    for i in order:
        batch = df.where(F.col("delivered_at") == F.lit(BASE + timedelta(hours=6 * i)))
        cand = log_candidates(with_fingerprint(batch, THING), THING)
        new = unseen(cand, log, THING)
        log = new if log is None else log.unionByName(new)
        # A rerun of the same delivery appends nothing.
        assert unseen(cand, log, THING).count() == 0
    incremental = sorted(versions(log, THING).drop("_loaded_at").collect(), key=repr)
    assert incremental == one_shot
    flagged = history_violations(versions(log, THING), ["K"])
    bad = flagged.where(F.col("_multi_current") | F.col("_gap") | F.col("_overlap")).count()
    assert bad == 0


def test_load_fails_on_rejects_after_quarantine(spark, data_root):
    from tidemark.entities import CUSTOMERS
    from tidemark.plans.load_jobs import open_store
    from tidemark.plans.loads import RejectedRowsError, load_batch
    from tidemark.sources.snapshots import read_entity

    store = open_store(spark, "test-rejects")
    rows = read_entity(spark, f"{data_root}/odd", CUSTOMERS)
    with pytest.raises(RejectedRowsError):
        load_batch(store, CUSTOMERS, rows)
    quarantine = store.read("quarantine", CUSTOMERS.table)
    assert quarantine is not None and quarantine.count() > 0
    assert set(r.reason for r in quarantine.select("reason").distinct().collect()) <= {"null_key", "bad_value"}
    # Nothing reached the log.
    assert store.read("log", CUSTOMERS.table) is None


def test_secure_view_follows_current_user(spark):
    from tidemark.plans.privacy_jobs import restrict_rows, secure_view

    user = spark.sql("select current_user()").first()[0]
    # Made-up published rows and grants.
    published = spark.createDataFrame([(1, "Europe"), (2, "Asia"), (3, "Europe")], "customer_key bigint, continent string")
    grants = spark.createDataFrame([(user, "Europe"), ("someone_else", "Asia")], "reader string, continent string")
    secure_view(published, grants, "continent", "test_secure")
    assert sorted(r[0] for r in spark.table("test_secure").select("customer_key").collect()) == [1, 3]
    per_reader = restrict_rows(published, grants, "continent").collect()
    assert sorted((r.reader, r.customer_key) for r in per_reader) == sorted([(user, 1), (user, 3), ("someone_else", 2)])
