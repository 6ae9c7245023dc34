"""Change capture and history on small hand-built deliveries, including odd rows."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tidemark.entities import Entity
from tidemark.operators.capture import HASH, INGESTED_AT, build_log, log_compare_latest, unseen, log_candidates, with_fingerprint
from tidemark.operators.history import current_state, expire, open_end, versions
from tidemark.operators.quality import validity_gaps, validity_overlaps

THING = Entity(table="thing_snaps", label="things", ddl="K bigint, V string, N double", key=("K",), policy="history")
T = [datetime(2025, 1, 6, h) for h in (6, 9, 12, 18)]


def rows(spark, data):
    return spark.createDataFrame(data, "K bigint, V string, N double, delivered_at timestamp_ntz")


def test_reversion_is_not_a_change_by_default(spark):
    df = rows(spark, [(1, "A", 1.0, T[0]), (1, "B", 1.0, T[1]), (1, "A", 1.0, T[2])])
    v = versions(build_log(df, THING), THING).orderBy("_valid_from").collect()
    assert [r.V for r in v] == ["A", "B"]
    assert v[-1]._is_current and v[0]._valid_to == v[1]._valid_from
    latest = log_compare_latest(with_fingerprint(df, THING), THING).orderBy(INGESTED_AT).collect()
    assert [r.V for r in latest] == ["A", "B", "A"]


def test_conflict_in_one_delivery_keeps_greater_fingerprint(spark):
    df = rows(spark, [(1, "A", None, T[0]), (1, "B", None, T[0]), (1, "B", None, T[0])])
    log = build_log(df, THING)
    assert log.count() == 2
    v = versions(log, THING).collect()
    assert len(v) == 1
    assert v[0][HASH] == max(r[HASH] for r in log.collect())
    assert v[0]._valid_to == open_end_value(spark)


def open_end_value(spark):
    return spark.range(1).select(open_end()).first()[0]


def test_rerun_and_backdated_delivery(spark):
    first = rows(spark, [(1, "A", 1.0, T[0]), (2, "X", None, T[0])])
    later = rows(spark, [(1, "B", 1.0, T[2]), (2, "X", None, T[2])])
    back = rows(spark, [(1, "B", 1.0, T[1])])
    log = log_candidates(with_fingerprint(first, THING), THING)
    step = unseen(log_candidates(with_fingerprint(later, THING), THING), log, THING)
    log = log.unionByName(step)
    # Rerunning the same delivery appends nothing.
    assert unseen(log_candidates(with_fingerprint(later, THING), THING), log, THING).count() == 0
    # The back-dated delivery moves B's first sighting to 09:00.
    log = log.unionByName(unseen(log_candidates(with_fingerprint(back, THING), THING), log, THING))
    v = versions(log, THING).where("K = 1").orderBy("_valid_from").collect()
    assert [(r.V, r._valid_from) for r in v] == [("A", T[0]), ("B", T[1])]
    cur = current_state(log, THING).where("K = 2").first()
    assert cur._loaded_at == T[0] and cur._updated_at == T[0]


def test_expire_is_idempotent(spark):
    df = spark.createDataFrame(
        [(1, T[0]), (1, T[2]), (2, T[1])], "K bigint, _valid_from timestamp_ntz"
    ).select("K", "_valid_from", open_end().alias("_valid_to"), F.lit(True).alias("_is_current"))
    once = expire(df, ["K"])
    twice = expire(once, ["K"])
    assert sorted(once.collect()) == sorted(twice.collect())
    k1 = once.where("K = 1").orderBy("_valid_from").collect()
    assert k1[0]._valid_to == T[2] and not k1[0]._is_current and k1[1]._is_current


def test_overlaps_match_brute_force(spark):
    rnd = random.Random(7)
    data = []
    base = datetime(2025, 1, 1)
    for k in range(30):
        for _ in range(rnd.randint(1, 6)):
            start = base + timedelta(hours=rnd.randint(0, 20))
            data.append((k, start, start + timedelta(hours=rnd.randint(0, 8))))
    df = spark.createDataFrame(data, "K bigint, _valid_from timestamp_ntz, _valid_to timestamp_ntz")
    got = sorted(tuple(r) for r in validity_overlaps(df, ["K"]).collect())
    want = sorted(
        (a[0], a[1], a[2], b[1], b[2])
        for a in data
        for b in data
        if a[0] == b[0] and a[1] < b[1] and a[2] > b[1]
    )
    assert got == want
    gaps = validity_gaps(df, ["K"]).count()
    assert gaps > 0
