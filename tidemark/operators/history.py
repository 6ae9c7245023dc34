"""Version history (SCD type 2), current state (SCD type 1) and newest-row views.

Every operator derives from the log's first sightings: per key, each distinct
fingerprint counts once, at the earliest delivery that carried it. Two
fingerprints first seen in the same delivery are a conflict inside one
snapshot; the greater fingerprint wins so the outcome does not depend on row
order, and the other never becomes a version. That leaves at most one version
per key and delivery, ordered by time:

* ``_valid_from`` = the version's first sighting,
* ``_valid_to``   = the next version's ``_valid_from``, else :data:`OPEN_END`,
* ``_is_current`` = true on the last version only.

Intervals of a key therefore touch, never overlap and are never empty.

Plan shape. Rows are dealt by key once, without their fingerprints; repeats collapse and versions are cut
by windows over that one distribution. The log is never joined with itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.entities import Entity
from tidemark.operators.capture import HASH, INGESTED_AT, earliest

VALID_FROM = "_valid_from"
VALID_TO = "_valid_to"
IS_CURRENT = "_is_current"
LOADED_AT = "_loaded_at"
UPDATED_AT = "_updated_at"
VALIDITY = [VALID_FROM, VALID_TO, IS_CURRENT]


def open_end() -> Column:
    """End of an open validity interval, 9999-12-31 23:59:59 (timestamp without time zone)."""
    return F.lit("9999-12-31 23:59:59").cast("timestamp_ntz")


def version_skeleton(firsts: DataFrame, key: Sequence[str], hash_col: str = HASH) -> DataFrame:
    """Versions from first sightings ``(key..., hash_col, _ingested_at)``.

    Returns key, ``hash_col``, ``_valid_from``, ``_valid_to``, ``_is_current``
    and ``_loaded_at`` (the key's first version start).
    """
    key = list(key)
    # One version per key and instant: the greater fingerprint. The aggregate runs
    # partially before the shuffle, so no key sends more than one row per delivery.
    per_instant = firsts.groupBy(*key, INGESTED_AT).agg(F.max(hash_col).alias(hash_col))
    w = Window.partitionBy(*key).orderBy(INGESTED_AT)
    nxt = F.lead(INGESTED_AT).over(w)
    return per_instant.select(
        *key,
        hash_col,
        F.col(INGESTED_AT).alias(VALID_FROM),
        F.coalesce(nxt, open_end()).alias(VALID_TO),
        nxt.isNull().alias(IS_CURRENT),
        F.min(INGESTED_AT).over(Window.partitionBy(*key)).alias(LOADED_AT),
    )


def versions(log: DataFrame, entity: Entity, unique: bool = False, count: int = 0, having: str | None = None) -> DataFrame:
    """Full version history of the log: its columns with ``_valid_from``, ``_valid_to``, ``_is_current``, ``_loaded_at``.

    ``unique`` says that the log holds every key and fingerprint once, as a freshly built one does; a stored
    log may hold a fingerprint again with the earlier time of a back-dated delivery. ``count`` and ``having`` are
    those of :func:`~tidemark.operators.capture.earliest`.
    """
    rows = log if unique else earliest(log, entity, count=count, having=having)
    order = Window.partitionBy(*entity.key).orderBy(INGESTED_AT, F.desc(HASH))
    # One version per key and instant: the greater fingerprint comes first.
    rows = rows.withColumn("_before", F.lag(INGESTED_AT).over(order)).where("_before is null or _before != _ingested_at")
    w = Window.partitionBy(*entity.key).orderBy(INGESTED_AT)
    nxt = F.lead(INGESTED_AT).over(w)
    return rows.select(
        *[F.col(f"`{c}`") for c in log.columns if c not in (INGESTED_AT, having)],
        F.col(INGESTED_AT).alias(VALID_FROM),
        F.coalesce(nxt, open_end()).alias(VALID_TO),
        nxt.isNull().alias(IS_CURRENT),
        F.first(INGESTED_AT).over(w).alias(LOADED_AT),
    )


def sole_versions(log: DataFrame) -> DataFrame:
    """:func:`versions` of log rows that are the only ones of their keys: each is open from its first sighting on."""
    return log.withColumns({VALID_FROM: F.col(INGESTED_AT), VALID_TO: open_end(), IS_CURRENT: F.lit(True), LOADED_AT: F.col(INGESTED_AT)}).drop(INGESTED_AT)


def current_state(log: DataFrame, entity: Entity, unique: bool = False) -> DataFrame:
    """One row per key: the current version with ``_loaded_at`` and ``_updated_at``.

    ``_loaded_at`` is the key's first sighting and ``_updated_at`` the first
    sighting of its current fingerprint, so re-delivering unchanged rows, or an
    old delivery applied late, never moves either.
    """
    rows = versions(log, entity, unique).where(F.col(IS_CURRENT))
    return rows.withColumnRenamed(VALID_FROM, UPDATED_AT).drop(VALID_TO, IS_CURRENT)


def expire(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Close open rows that have a strictly later sibling; closed rows stay as they are.

    An open row gets ``_valid_to`` = the earliest later ``_valid_from`` of its key
    and ``_is_current`` false. Idempotent: expiring twice changes nothing.
    """
    w = Window.partitionBy(*key).orderBy(VALID_FROM)
    # Rows are unique per (key, _valid_from), so the next row's start is the
    # earliest strictly later start.
    later = F.lead(VALID_FROM).over(w)
    is_open = F.col(IS_CURRENT) & (F.col(VALID_TO) == open_end())
    return history.select(
        *[c for c in history.columns if c not in (VALID_TO, IS_CURRENT)],
        F.when(is_open & later.isNotNull(), later).otherwise(F.col(VALID_TO)).alias(VALID_TO),
        F.when(is_open & later.isNotNull(), F.lit(False)).otherwise(F.col(IS_CURRENT)).alias(IS_CURRENT),
    )


def as_of(history: DataFrame, at: Column) -> DataFrame:
    """Versions valid at instant ``at``: ``_valid_from <= at < _valid_to``."""
    return history.where((F.col(VALID_FROM) <= at) & (at < F.col(VALID_TO)))


def with_previous(history: DataFrame, key: Sequence[str], columns: Sequence[str], prefix: str = "_prev_") -> DataFrame:
    """Add each column's value in the key's previous version as ``<prefix><column>``."""
    w = Window.partitionBy(*key).orderBy(VALID_FROM)
    return history.select(
        "*",
        *[F.lag(c).over(w).alias(prefix + c) for c in columns],
        (F.row_number().over(w) == 1).alias(prefix + "is_first"),
    )


def changed_columns(columns: Sequence[str], prefix: str = "_prev_") -> Column:
    """Sorted names of ``columns`` whose value differs, NULL-safely, from ``<prefix><column>``."""
    names = [F.when(~F.col(c).eqNullSafe(F.col(prefix + c)), F.lit(c)) for c in sorted(columns)]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def latest_per_key(rows: DataFrame, key: Sequence[str], time_col: str, hash_col: str = HASH) -> DataFrame:
    """Newest delivered row per key, ties broken by the greater fingerprint.

    Unlike change capture a return to earlier values is taken as delivered.
    ``row_number() = 1`` is planned as a group limit that also runs before the
    shuffle, so repeats of a key are cut map-side.
    """
    w = Window.partitionBy(*key).orderBy(F.col(time_col).desc(), F.col(hash_col).desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def mixed_history(log: DataFrame, entity: Entity, tracked: Sequence[str]) -> DataFrame:
    """History where only ``tracked`` columns open versions; the others overwrite in place.

    Versions come from first sightings of the tracked fingerprint (key and
    tracked columns). Each version's other columns are those of the newest log
    row of the key inside the version's interval whose tracked values equal the
    version's; ties go to the greater full fingerprint.
    """
    from tidemark.functions.hashing import fingerprint

    tracked_hash = "_scd_hash"
    cols = list(entity.key) + [c for c in tracked if c not in entity.key]
    log_t = log.withColumn(tracked_hash, fingerprint(log, cols))
    firsts = log_t.groupBy(*entity.key, tracked_hash).agg(F.min(INGESTED_AT).alias(INGESTED_AT))
    skeleton = version_skeleton(firsts, entity.key, tracked_hash)
    # Log rows of the key with the version's tracked values, inside its interval.
    cand = skeleton.join(log_t, on=[*entity.key, tracked_hash], how="inner")
    cand = cand.where((F.col(INGESTED_AT) >= F.col(VALID_FROM)) & (F.col(INGESTED_AT) < F.col(VALID_TO)))
    w = Window.partitionBy(*entity.key, VALID_FROM).orderBy(F.col(INGESTED_AT).desc(), F.col(HASH).desc())
    return (
        cand.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(*entity.columns, tracked_hash, *VALIDITY)
    )
