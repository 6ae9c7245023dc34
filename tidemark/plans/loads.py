"""End-to-end entity loads: landing -> log -> silver -> checks -> gold -> serving.

``load_batch`` applies one batch of deliveries (one or many; every row carries
its ``delivered_at``) to the layer tables of a :class:`LayerStore`:

1. **Contract** - a batch that lacks a declared column, or holds one with another type, is refused whole before
   anything is written. Columns that aren't declared travel along through every layer; they are no change by
   themselves.
2. **Landing** - the batch replaces the entity's landing table, each refused row with the reason. Personal data of
   erased keys is blanked here, after fingerprinting (see :mod:`tidemark.plans.erasure`).
3. **Quarantine** - refused rows are appended with their reason. With ``on_reject="fail"`` the load stops there.
4. **Log** - distinct accepted rows whose (key, fingerprint) the log has not seen at or before their delivery are
   appended. The log is never rewritten by a load.
5. **Silver** - keys with log rows that silver doesn't hold yet are brought up to date. New rows that are later than
   everything stored only touch current rows: a closed version is never read or written again. Back-dated rows re-cut
   their keys from the whole log. A load that stopped after step 4 is completed by the next one, whatever it brings.
6. **Checks** - NULL keys, one row (or one current row) per key, no gaps and no overlaps; a failed check stops the
   entity before gold.
7. **Gold** - current rows with business columns only, and a lasting serving view over it, optionally pseudonymised.

Rerunning any delivery changes nothing. Each silver and gold state notes up to which log write it goes.

Fingerprints follow from the stored values and are made when they are needed. Landing and log store them only for rows
whose values were blanked.

The log notes which rows were the only ones of their key. Most keys never change, so silver takes their rows as they are
and moves only the others, with the stored rows they may replace.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.entities import DELIVERED_AT, Entity
from tidemark.functions.hashing import fingerprint, pseudonym_sql
from tidemark.functions.text import snake_case
from tidemark.operators.capture import (
    HASH,
    INGESTED_AT,
    REASON,
    ContractError,
    conform,
    deal_by_key,
    extra_columns,
    log_candidates,
    mark_keys,
    reject_reason,
    with_fingerprint,
    with_marked,
)
from tidemark.operators.history import IS_CURRENT, LOADED_AT, UPDATED_AT, VALID_FROM, VALID_TO, VALIDITY, sole_versions, versions
from tidemark.operators.quality import history_violations
from tidemark.sources.snapshots import delivery, delivery_times
from tidemark.sources.tables import LayerStore, folder_number, instant

#: Log column telling how many columns a row's fingerprint covers.
WIDTH = "_width"
#: Log column telling whether a row was the only one of its key when it was logged.
SOLE = "_sole"
#: Flag of log rows that silver lacks.
ADDED = "_added"


class RejectedRowsError(RuntimeError):
    """Rows were refused and the load was asked to fail on rejects (they are in the quarantine)."""


@dataclass
class LoadReport:
    entity: str
    landed_rows: int = 0
    rejected_rows: int = 0
    logged_rows: int = 0
    silver_rows_written: int = 0
    gold_rows: int = 0
    #: Columns at fault, if the whole delivery was refused.
    faults: dict[str, str] = field(default_factory=dict)
    failed_checks: list[str] = field(default_factory=list)
    #: Whether gold holds everything that is logged.
    published: bool = False


# -- landing and log --------------------------------------------------------------
def hide_erased(store: LayerStore, entity: Entity, rows: DataFrame) -> DataFrame:
    """Blank the personal columns of rows whose key is on the entity's lasting list of erased keys.

    Only these rows get a stored fingerprint, that of the values they were delivered with.
    """
    rows = rows.withColumn(HASH, F.lit(None).cast("string"))
    erased = store.read("erased", entity.table)
    if erased is None:
        return rows
    gone = erased.select(*entity.key).distinct().withColumn("_gone", F.lit(True))
    joined = rows.join(gone, list(entity.key), "left")
    return blanked(joined, rows.columns, entity.pii, entity)


def blanked(marked: DataFrame, columns: Sequence[str], personal: Sequence[str], entity: Entity) -> DataFrame:
    """``columns`` of ``marked``, the ``personal`` ones NULL where ``_gone`` is set; such rows keep their old fingerprint."""
    gone = F.col("_gone").isNotNull()
    out = {c: F.when(~gone, F.col(c)) for c in personal}
    if HASH in columns:
        covered = [c for c in entity.fingerprint_columns if c in columns]
        out[HASH] = F.coalesce(HASH, F.when(gone, fingerprint(marked, covered)))
    return marked.select(*[out[c].alias(c) if c in out else F.col(f"`{c}`") for c in columns])


def land(store: LayerStore, entity: Entity, batch: DataFrame) -> dict:
    """Replace the landing table with ``batch``; return its row count, earliest delivery and number of refused rows."""
    rows = conform(batch, entity, keep=[*extra_columns(batch, entity), DELIVERED_AT], strict=True)
    rows = rows.withColumn(REASON, reject_reason(entity))
    landed = store.replace(
        hide_erased(store, entity, rows), "landing", entity.table,
        measure={"since": F.min(DELIVERED_AT), "rejected": F.count(REASON)},
    )
    store.purge("landing", entity.table)
    return landed


def quarantine(store: LayerStore, entity: Entity, refused: DataFrame) -> None:
    """Append refused rows that the quarantine does not hold yet, so a repeated load adds none."""

    def digest(df: DataFrame) -> Column:
        # NULL fields are left out of the text, so a column added later makes no difference
        return F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in sorted(df.columns)])), 256)

    stored = store.read("quarantine", entity.table)
    if stored is not None:
        known = stored.select(digest(stored).alias("_row")).distinct()
        refused = refused.withColumn("_row", digest(refused)).join(known, "_row", "left_anti").drop("_row")
    store.append(refused, "quarantine", entity.table)


def screen(store: LayerStore, entity: Entity, batch: DataFrame, on_reject: str = "fail") -> dict:
    """Land ``batch`` and put its refused rows into the quarantine; unless told otherwise, refused rows stop the load."""
    landed = land(store, entity, batch)
    if landed["rejected"]:
        refused = store.read("landing", entity.table).where(F.col(REASON).isNotNull())
        quarantine(store, entity, refused.withColumnRenamed(REASON, "reason").drop(HASH))
        if on_reject == "fail":
            raise RejectedRowsError(f"{landed['rejected']} rows of {entity.table} refused; see the quarantine")
    return landed


def stored_log(
    store: LayerStore, entity: Entity, since: int = 0, complete: bool = True, number_col: str | None = None
) -> DataFrame | None:
    """The log as stored, or its rows written after number ``since``, conformed to the entity's current columns.

    Rows logged before columns were declared read those columns as NULL. Fingerprints cover the columns declared now,
    so an unchanged row is never logged again; the stored files are never rewritten. Unless ``complete``, only stored
    fingerprints are given, and whoever deals the rows by key makes the others; what was noted in ``_sole`` comes along.
    ``number_col`` adds the number of each row's write.
    """
    state = store.state("log", entity.table)
    if state is None:
        return None
    width = len(entity.fingerprint_columns)
    log = store.read("log", entity.table, since, number_col)
    log = conform(log, entity, keep=[*extra_columns(log, entity), HASH, INGESTED_AT, WIDTH, SOLE, *([number_col] if number_col else [])])
    if state.facts["least_width"] < width:
        log = log.withColumn(HASH, F.when(F.col(WIDTH) >= width, F.col(HASH)))
    log = log.drop(WIDTH)
    return with_fingerprint(log.drop(SOLE), entity) if complete else log


def append_to_log(store: LayerStore, entity: Entity) -> int:
    """Append the landing table's unseen accepted rows to the log; return how many were appended."""
    landed = store.read("landing", entity.table)
    accepted = landed.where(F.col(REASON).isNull())
    log = stored_log(store, entity, complete=False)
    count = landed.count() + (log.count() if log is not None else 0)
    new = log_candidates(accepted, entity, extra_columns(landed, entity), log, SOLE, count)
    # stored only where the values no longer give it
    new = new.withColumn(HASH, F.nullif(F.col(HASH), fingerprint(new, entity.fingerprint_columns)))
    width, state = len(entity.fingerprint_columns), store.state("log", entity.table)
    newest = F.max(INGESTED_AT)
    if state:
        known = F.lit(state.facts["newest"]).cast("timestamp_ntz")
        newest = F.greatest(newest, known)
        # a back-dated row may stand for one that is logged with a later time
        new = new.withColumn(SOLE, F.col(SOLE) & (F.col(INGESTED_AT) > known))
    return store.append(
        new.withColumn(WIDTH, F.lit(width)), "log", entity.table,
        facts={"least_width": min(width, state.facts["least_width"]) if state else width},
        measure={"since": F.min(INGESTED_AT), "newest": newest},
    )["rows"]


def read_log(store: LayerStore, entity: Entity, complete: bool = True) -> DataFrame:
    log = stored_log(store, entity, complete=complete)
    if log is None:
        raise RuntimeError(f"no log for {entity.table}")
    return log


# -- silver -------------------------------------------------------------------------
def _partition_by(entity: Entity) -> list[str]:
    """How silver is stored: a history by whether a version is current, current state by its declared partition."""
    if entity.policy == "history":
        return [IS_CURRENT]
    return [entity.partition[0]] if entity.partition else []


def _with_others(log: DataFrame) -> DataFrame:
    """Log rows whose key had another row when they were logged. Every key with several rows has at least one."""
    return log.where(~F.coalesce(F.col(SOLE), F.lit(False))) if SOLE in log.columns else log


def recut(entity: Entity, log: DataFrame, count: int, having: str | None = None) -> DataFrame:
    """Silver rows of the keys in ``log``, from these ``count`` log rows alone; with ``having``, of keys with a row so flagged."""
    history = entity.policy == "history"
    if SOLE in log.columns:
        marked = with_marked(log, mark_keys(_with_others(log), entity.key), entity.key).drop(SOLE)
        several, single = (marked.where(cond).drop("_marked") for cond in ("_marked", "not _marked"))
        rows = versions(several, entity, count=count).unionByName(sole_versions(single))
    else:
        rows = versions(log, entity, count=count, having=having)
    if not history:
        rows = rows.where(F.col(IS_CURRENT)).withColumnRenamed(VALID_FROM, UPDATED_AT)
    columns = [entity.cleansed_value(c).alias(entity.clean_name(c)) for c in entity.columns]
    columns += [F.col(f"`{c}`").alias(snake_case(c)) for c in extra_columns(log, entity)]
    if entity.partition:
        columns.append(entity.partition_value().alias(entity.partition[0]))
    return rows.select(*columns, *(VALIDITY if history else (LOADED_AT, UPDATED_AT)))


def _recut_of(store: LayerStore, entity: Entity, added: DataFrame) -> DataFrame:
    """Silver rows of the keys in ``added``, the log rows that silver lacks, from the whole log, which is dealt once."""
    log = stored_log(store, entity, complete=False, number_col=ADDED).drop(SOLE)
    marked = with_marked(log, mark_keys(added, entity.key), entity.key).where("_marked").drop("_marked")
    return recut(entity, marked.withColumn(ADDED, F.col(ADDED) > log_mark(store, entity, "silver")), log.count(), ADDED)


def log_mark(store: LayerStore, entity: Entity, layer: str) -> int:
    """Up to which log write a layer goes; 0 if it is missing or was emptied."""
    state = store.state(layer, entity.table)
    return state.facts.get("log", 0) if state else 0


def _progress(store: LayerStore, entity: Entity) -> dict:
    log = store.state("log", entity.table)
    return {"log": log.number, "newest": log.facts["newest"]}


def rebuild_silver(store: LayerStore, entity: Entity) -> int:
    """Rewrite the whole silver table, under its own name, from the stored log; the log is only read."""
    log = read_log(store, entity, complete=False)
    fresh = recut(entity, log, log.count())
    return store.replace(fresh, "silver", entity.table, _partition_by(entity), _progress(store, entity))["rows"]


def update_silver(store: LayerStore, entity: Entity) -> int:
    """Bring silver up to date with the log; return how many rows were written."""
    done = log_mark(store, entity, "silver")
    loads = store.states_since("log", entity.table, done)
    if not loads:
        return 0
    if not done:
        return rebuild_silver(store, entity)
    stored_to = instant(store.state("silver", entity.table).facts["newest"])
    in_order = min(instant(load.facts["since"]) for load in loads) > stored_to
    added = stored_log(store, entity, done, complete=False)
    if entity.policy == "history":
        return (_append_versions if in_order else _recut_versions)(store, entity, added)
    return _replace_current(store, entity, added, in_order)


def _affected(entity: Entity, added: DataFrame) -> DataFrame:
    """Keys in ``added`` under their names in silver."""
    return added.select(*[F.col(k).alias(entity.clean_name(k)) for k in entity.key]).distinct()


def _append_versions(store: LayerStore, entity: Entity, added: DataFrame) -> int:
    """Add versions that are later than all stored ones and close those they follow."""
    later = _with_others(added).select(*[F.col(k).alias(entity.clean_name(k)) for k in entity.key], INGESTED_AT)
    first = later.groupBy(*entity.clean_key).agg(F.min(INGESTED_AT).alias("_next"))
    current = with_marked(store.read("silver", entity.table).where(F.col(IS_CURRENT)), mark_keys(later, entity.clean_key), entity.clean_key)
    followed = current.where("_marked").join(first, entity.clean_key, "left")
    followed = followed.withColumns({VALID_TO: F.coalesce("_next", VALID_TO), IS_CURRENT: F.col("_next").isNull()}).drop("_next")
    rows = recut(entity, added, added.count()).unionByName(followed.unionByName(current.where("not _marked")).drop("_marked"), allowMissingColumns=True)
    return store.amend(
        rows, "silver", entity.table, [IS_CURRENT], lambda folder: folder.endswith(f"{IS_CURRENT}=true"), _progress(store, entity)
    )["rows"]


def _recut_versions(store: LayerStore, entity: Entity, added: DataFrame) -> int:
    """Cut the affected keys anew; of the closed versions only folders that hold these keys are rewritten."""
    affected = _affected(entity, added)
    fresh = _recut_of(store, entity, added)
    old = store.read("silver", entity.table, number_col="_write")
    # at most one number per load
    held = old.where(~F.col(IS_CURRENT)).join(affected, entity.clean_key, "left_semi").select("_write").distinct()
    touched = [row[0] for row in held.collect()]
    rest = old.where(F.col(IS_CURRENT) | F.col("_write").isin(touched)).drop("_write").join(affected, entity.clean_key, "left_anti")
    return store.amend(
        fresh.unionByName(rest, allowMissingColumns=True), "silver", entity.table, [IS_CURRENT],
        lambda folder: folder.endswith(f"{IS_CURRENT}=true") or folder_number(folder) in touched, _progress(store, entity),
    )["rows"]


def _replace_current(store: LayerStore, entity: Entity, added: DataFrame, in_order: bool) -> int:
    """Replace the affected keys' rows, rewriting only partitions that hold or get them."""
    old = store.read("silver", entity.table)
    fresh = recut(entity, added, added.count()) if in_order else _recut_of(store, entity, added)
    changed = _affected(entity, _with_others(added))
    marks = mark_keys(changed, entity.clean_key)
    drop, kept = (lambda folder: True), old
    if entity.partition:
        part = entity.partition[0]
        holding = with_marked(old, marks, entity.clean_key).where("_marked").join(changed, entity.clean_key, "left_semi")
        holding = holding.select(part).union(fresh.select(part)).distinct()
        # at most one value per partition; NULL is a partition of its own
        touched = [row[0] for row in holding.collect()]
        names = {f"{part}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for v in touched}
        drop = lambda folder: folder.split("/")[1] in names
        known = F.col(part).isin([v for v in touched if v is not None])
        kept = old.where(known | F.col(part).isNull() if None in touched else known)
    both = fresh.withColumn("_new", F.lit(True)).unionByName(kept.withColumn("_new", F.lit(False)), allowMissingColumns=True)
    both = with_marked(both, marks, entity.clean_key)
    # Old and new rows of changed keys meet in one shuffle. A key keeps its first sighting; old rows stay where there is no new one.
    of_key = Window.partitionBy(*entity.clean_key)
    changing = deal_by_key(both.where("_marked"), entity.clean_key, 0 if in_order else old.count())
    rows = changing.withColumns({"_newest": F.max("_new").over(of_key), LOADED_AT: F.min(LOADED_AT).over(of_key)})
    rows = rows.where("_new = _newest").drop("_newest").unionByName(both.where("not _marked")).drop("_new", "_marked")
    return store.amend(rows, "silver", entity.table, _partition_by(entity), drop, _progress(store, entity))["rows"]


def read_silver(store: LayerStore, entity: Entity) -> DataFrame:
    return store.read("silver", entity.table)


def silver_checks(entity: Entity, silver: DataFrame) -> dict[str, int]:
    """Offending row counts of every check on a silver table, in one job."""
    key = entity.clean_key
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    if entity.policy == "history":
        flagged = history_violations(deal_by_key(silver.select(*key, *VALIDITY), key, silver.count()), key)
        row = flagged.agg(
            F.count_if(null_key).alias("not_null"),
            F.count_if(F.col("_multi_current")).alias("one_current"),
            F.count_if(F.col("_gap")).alias("no_gaps"),
            F.count_if(F.col("_overlap")).alias("no_overlaps"),
        ).first()
    else:
        # nearly every key has one row, so counting before the rows are dealt would only fill memory
        per_key = deal_by_key(silver.select(*key), key, silver.count()).groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
        row = per_key.agg(
            F.sum(F.when(null_key, F.col("_n")).otherwise(0)).alias("not_null"),
            F.count_if(F.col("_n") > 1).alias("unique_key"),
        ).first()
    return {k: int(v or 0) for k, v in row.asDict().items()}


# -- gold and serving -----------------------------------------------------------------
def gold_rows(entity: Entity, silver: DataFrame) -> DataFrame:
    """Current rows with business columns only (and the partition column when published)."""
    current = silver.where(F.col(IS_CURRENT)) if entity.policy == "history" else silver
    hidden = () if not entity.partition or entity.publish_partition else (entity.partition[0],)
    return current.select(*[F.col(f"`{c}`") for c in silver.columns if not c.startswith("_") and c not in hidden])


def serving_name(entity: Entity) -> str:
    return f"serving_{entity.label}"


def publish(store: LayerStore, entity: Entity, mask_env: str | None = None) -> int:
    """Replace gold with silver's current rows and point the serving view at it; return the gold row count.

    Outside the environment ``prod`` the view, but never a table, shows pseudonyms instead of personal data.
    """
    silver = store.state("silver", entity.table)
    rows = gold_rows(entity, read_silver(store, entity))
    partition_by = [entity.partition[0]] if entity.partition and entity.publish_partition else []
    facts = {k: silver.facts[k] for k in ("log", "newest")}
    count = store.replace(rows, "gold", entity.table, partition_by, facts)["rows"]
    masked = entity.pii if mask_env not in (None, "prod") else ()
    store.publish_view(serving_name(entity), "gold", entity.table, {entity.clean_name(c): pseudonym_sql(entity.clean_name(c)) for c in masked})
    return count


Checks = Callable[[Entity, DataFrame], dict[str, int]]


def check_and_publish(store: LayerStore, entity: Entity, report: LoadReport, mask_env: str | None = None, checks: Checks = silver_checks) -> LoadReport:
    """Publish silver if gold is behind it and every check passes."""
    if log_mark(store, entity, "gold") != log_mark(store, entity, "silver"):
        report.failed_checks = [name for name, rows in checks(entity, read_silver(store, entity)).items() if rows]
        if not report.failed_checks:
            report.gold_rows = publish(store, entity, mask_env)
    log = store.state("log", entity.table)
    report.published = log is not None and log_mark(store, entity, "gold") == log.number
    return report


def load_batch(
    store: LayerStore, entity: Entity, batch: DataFrame, on_reject: str = "fail", mask_env: str | None = None,
    checks: Checks = silver_checks,
) -> LoadReport:
    """Apply one batch of deliveries of ``entity`` to every layer; see the module text."""
    report = LoadReport(entity.table)
    landed = screen(store, entity, batch, on_reject)
    report.landed_rows, report.rejected_rows = landed["rows"], landed["rejected"]
    report.logged_rows = append_to_log(store, entity)
    report.silver_rows_written = update_silver(store, entity)
    return check_and_publish(store, entity, report, mask_env, checks)


def load_or_refuse(store: LayerStore, entity: Entity, batch: DataFrame, **options) -> LoadReport:
    """As :func:`load_batch`, but a delivery that breaks the declared schema is reported instead of raised."""
    try:
        return load_batch(store, entity, batch, **options)
    except ContractError as error:
        return LoadReport(entity.table, faults=error.faults)


def apply_deliveries(
    store: LayerStore, entity: Entity, rows: DataFrame, one_batch: bool = False, on_reject: str = "quarantine", **options
) -> list[LoadReport]:
    """Load the deliveries in ``rows`` in delivery order, each as its own batch, or all as one batch."""
    batches = [rows] if one_batch else [delivery(rows, t) for t in delivery_times(rows)]
    return [load_batch(store, entity, batch, on_reject, **options) for batch in batches]


def recover(store: LayerStore, entities: Sequence[Entity], mask_env: str | None = None) -> list[LoadReport]:
    """Rebuild silver, gold and the serving views of ``entities`` in place from their logs, in this order.

    Each entity is checked before it is published. The logs are only read. Rebuilding twice gives the same tables.
    """
    reports = []
    for entity in entities:
        report = LoadReport(entity.table, silver_rows_written=rebuild_silver(store, entity))
        report.failed_checks = [name for name, rows in silver_checks(entity, read_silver(store, entity)).items() if rows]
        if not report.failed_checks:
            report.gold_rows, report.published = publish(store, entity, mask_env), True
        reports.append(report)
    return reports
