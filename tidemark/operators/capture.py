"""Change capture from full snapshots.

A delivery is a full snapshot of an entity stamped with ``delivered_at``. Change
capture keeps an append-only *log* holding each distinct row of a key once,
identified by its fingerprint ``_dedup_hash`` and stamped with the earliest
delivery that carried it (``_ingested_at``).

Two comparison modes exist:

``history`` (default)
    A row is new when its (key, fingerprint) was never seen at or before its
    delivery. A return to an earlier state (A -> B -> A) adds nothing, so B
    stays current.
``latest``
    A row is new when its fingerprint differs from the key's row in the key's
    previous delivery, so A -> B -> A records three entries.

All operators are pure DataFrame functions of (state, batch). A batch may hold
any number of deliveries; the result does not depend on the order in which
batches arrive, because every row carries its own delivery time.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.entities import DELIVERED_AT, Entity
from tidemark.functions.hashing import fingerprint

HASH = "_dedup_hash"
INGESTED_AT = "_ingested_at"
REASON = "_reject_reason"


class ContractError(ValueError):
    """A delivered table lacks declared columns or holds them with another type; ``faults`` names them."""

    def __init__(self, table: str, faults: dict[str, str]):
        super().__init__(f"{table}: " + "; ".join(f"{column} {fault}" for column, fault in faults.items()))
        self.faults = faults


def extra_columns(df: DataFrame, entity: Entity) -> list[str]:
    """Delivered columns that the entity doesn't declare; names with a leading underscore are the library's own."""
    return [c for c in df.columns if c not in entity.columns and c != DELIVERED_AT and not c.startswith("_")]


def conform(
    df: DataFrame, entity: Entity, keep: Sequence[str] = (DELIVERED_AT,), strict: bool = False
) -> DataFrame:
    """Select the entity's declared columns in declared order, plus ``keep``.

    A declared column that is absent is added as a typed NULL, so a column that
    appears in later deliveries reads NULL in stored rows written before it; with
    ``strict`` (a new delivery) an absent column fails. A column present with
    another type always fails. Columns neither declared nor kept are dropped.
    """
    found = {f.name: f.dataType for f in df.schema.fields}
    faults = {
        f.name: f"declared {f.dataType.simpleString()}, found {found[f.name].simpleString()}" if f.name in found else "declared but missing"
        for f in entity.schema.fields
        if (f.name in found or strict) and found.get(f.name) != f.dataType
    }
    if faults:
        raise ContractError(entity.table, faults)
    cols = [F.col(f.name) if f.name in found else F.lit(None).cast(f.dataType).alias(f.name) for f in entity.schema.fields]
    return df.select(*cols, *[F.col(f"`{c}`") for c in keep if c in found])


def reject_reason(entity: Entity) -> Column:
    """Why a delivered row is refused: ``null_key``, ``bad_value`` or NULL when accepted."""
    return F.when(entity.null_key(), F.lit("null_key")).when(entity.bad_value(), F.lit("bad_value"))


def accepted(df: DataFrame, entity: Entity) -> DataFrame:
    """Rows that pass the entity's acceptance rules, unchanged."""
    return df.where(reject_reason(entity).isNull())


def with_fingerprint(df: DataFrame, entity: Entity, name: str = HASH) -> DataFrame:
    """Add the change-detection fingerprint over key then business columns; one that a row already has stays."""
    made = fingerprint(df, entity.fingerprint_columns)
    return df.withColumn(name, F.coalesce(F.col(name), made) if name in df.columns else made)


def log_candidates(
    rows: DataFrame, entity: Entity, extra: Sequence[str] = (), log: DataFrame | None = None, sole: str | None = None, count: int = 0
) -> DataFrame:
    """Collapse delivered rows to one per key and fingerprint, stamped with its earliest delivery.

    Should different rows share a fingerprint, the one delivered first stands for all of
    them, of several the least. ``extra`` columns are carried along; they are part of the
    row, not of the fingerprint. With ``log``, rows that it has seen at or before their time
    are left out, as :func:`unseen` does, but both are dealt by key in the same shuffle. ``sole`` names a column to add:
    whether a row is the only one of its key. Logged rows count, unless their fingerprint was now delivered with an
    earlier time. ``count`` is how many rows there are in all, see :func:`deal_by_key`.
    """
    known = [HASH] if HASH in rows.columns else []
    found = rows.select(*entity.columns, *[F.col(f"`{c}`") for c in extra], *known, F.col(DELIVERED_AT).alias(INGESTED_AT))
    alone = {sole: F.count("*").over(Window.partitionBy(*entity.key)) == 1} if sole else {}
    if log is None:
        return earliest(found, entity, count=count).withColumns(alone)
    # of a wide row the fingerprint is the shorter part, of a narrow one the values it is made from
    wide = len(entity.columns) > 8
    seen = with_fingerprint(log, entity).select(*entity.key, HASH, INGESTED_AT) if wide else log.select(*entity.columns, HASH, INGESTED_AT)
    # false sorts first: at the same time the logged row counts as the earlier one
    both = found.withColumn("_new", F.lit(True)).unionByName(seen.withColumn("_new", F.lit(False)), allowMissingColumns=True)
    return earliest(both, entity, "_new", count=count).withColumns(alone).where("_new").drop("_new")


#: Rows of a key-wise step that one task takes at a time.
TASK_ROWS = 500_000


def deal_by_key(rows: DataFrame, key: Sequence[str], count: int = 0) -> DataFrame:
    """Bring the rows of a key together. Of ``count`` rows no task gets many more than :data:`TASK_ROWS`.

    Delivered rows compress so well that partitions of the usual size in bytes hold millions of them, which take far
    more memory once they are sorted.
    """
    tasks = math.ceil(count / TASK_ROWS)
    number = [tasks] if tasks > rows.sparkSession.sparkContext.defaultParallelism else []
    return rows.repartition(*number, *[F.col(k) for k in key])


def earliest(log: DataFrame, entity: Entity, *then: str, count: int = 0, having: str | None = None) -> DataFrame:
    """One row per key and fingerprint: the one first seen, of several the least, by the columns ``then`` before others.

    Rows are dealt by key alone, so that windows over a key's versions need no further shuffle. Missing
    fingerprints are made after that: a digest doesn't compress and would be most of what is moved. ``having`` names
    a flag to take away: keys without any row that has it set are left out.
    """
    others = [F.col(f"`{c}`") for c in log.columns if c not in (*entity.key, HASH, INGESTED_AT, *then, having)]
    w = Window.partitionBy(*entity.key, HASH).orderBy(INGESTED_AT, *then, *others)
    dealt = deal_by_key(log, entity.key, count)
    if having:
        dealt = dealt.withColumn(having, F.max(having).over(Window.partitionBy(*entity.key))).where(having).drop(having)
    return with_fingerprint(dealt, entity).withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def unseen(candidates: DataFrame, log: DataFrame | None, entity: Entity) -> DataFrame:
    """Candidates whose (key, fingerprint) the log has not seen at or before their time.

    The log is append-only, so a back-dated delivery that brings a fingerprint
    first stored with a later time appends it again with the earlier time; the
    effective first sighting is the minimum (see :func:`first_seen`). Rerunning
    any delivery appends nothing.
    """
    if log is None:
        return candidates
    seen = log.select(
        *[F.col(k).alias(f"_seen_{k}") for k in entity.key],
        F.col(HASH).alias("_seen_hash"),
        F.col(INGESTED_AT).alias("_seen_at"),
    )
    cond = [F.col(k) == F.col(f"_seen_{k}") for k in entity.key]
    cond += [F.col(HASH) == F.col("_seen_hash"), F.col("_seen_at") <= F.col(INGESTED_AT)]
    return candidates.join(seen, on=cond, how="left_anti")


def first_seen(rows: DataFrame, entity: Entity, at: str = INGESTED_AT) -> DataFrame:
    """(key, fingerprint, first time) of log rows, or of delivered rows with ``at`` their delivery; narrow and unique."""
    return rows.groupBy(*entity.key, HASH).agg(F.min(at).alias(INGESTED_AT))


def build_log(rows: DataFrame, entity: Entity) -> DataFrame:
    """The log a sequence of loads produces from accepted rows, in one pass."""
    return log_candidates(rows, entity)


def delivery_winners(rows: DataFrame, entity: Entity, hash_col: str = HASH) -> DataFrame:
    """One row per key and delivery: the greatest fingerprint wins, exact repeats collapse."""
    w = Window.partitionBy(*entity.key, DELIVERED_AT).orderBy(F.col(hash_col).desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def log_compare_latest(rows: DataFrame, entity: Entity) -> DataFrame:
    """Log entries in ``latest`` mode from fingerprinted rows.

    Each delivery is reduced to one row per key (greatest fingerprint). Walking a
    key's deliveries in time order, a row enters when the key is new or its
    fingerprint differs from the key's row in its previous delivery.
    """
    winners = delivery_winners(rows, entity)
    w = Window.partitionBy(*entity.key).orderBy(DELIVERED_AT)
    prev = F.lag(HASH).over(w)
    return (
        winners.withColumn("_prev_hash", prev)
        .where(F.col("_prev_hash").isNull() | (F.col("_prev_hash") != F.col(HASH)))
        .select(*entity.columns, HASH, F.col(DELIVERED_AT).alias(INGESTED_AT))
    )


def cleanse(log: DataFrame, entity: Entity, extra: Sequence[str] = (INGESTED_AT,)) -> DataFrame:
    """Typed snake_case view of log rows: renamed and cast, nothing trimmed, filtered or defaulted."""
    cols = [entity.cleansed_value(c).alias(entity.clean_name(c)) for c in entity.columns]
    return log.select(*cols, *extra)


#: Marks that keys are hashed to by :func:`mark_keys`; a table of them has at most a 64th as many rows.
MARKS = 1 << 24


def _mark(key: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(MARKS))


def mark_keys(keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """The marks of the given keys as words of 64 bits: small enough to send everywhere, however many keys there are."""
    words = keys.select(_mark(key).alias("_at")).selectExpr("shiftright(_at, 6) as _word", "shiftleft(1L, cast(_at & 63 as int)) as _bits")
    return words.groupBy("_word").agg(F.bit_or("_bits").alias("_bits"))


def with_marked(rows: DataFrame, marks: DataFrame, key: Sequence[str], name: str = "_marked") -> DataFrame:
    """Add whether a row's key may be among those marked. False is certain, so such rows need not be moved to find out."""
    at = rows.withColumn("_at", _mark(key)).withColumn("_word", F.expr("shiftright(_at, 6)"))
    found = at.join(F.broadcast(marks), "_word", "left")
    return found.withColumn(name, F.expr("coalesce(shiftright(_bits, cast(_at & 63 as int)) & 1, 0) = 1")).drop("_at", "_word", "_bits")
