"""Shared steps of the jobs: read an entity, accept, fingerprint, log, version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.entities import Entity
from tidemark.operators.capture import accepted, log_candidates, with_fingerprint
from tidemark.operators.history import current_state, versions
from tidemark.sources.snapshots import read_entity


def ts(text: str) -> Column:
    """A timestamp-without-time-zone literal, e.g. ``ts("2025-01-06 18:00:00")``."""
    return F.lit(text).cast("timestamp_ntz")


def accepted_rows(spark: SparkSession, base_dir: str, entity: Entity) -> DataFrame:
    """Accepted delivered rows of the entity with their fingerprint ``_dedup_hash``."""
    return with_fingerprint(accepted(read_entity(spark, base_dir, entity), entity), entity)


def entity_log(spark: SparkSession, base_dir: str, entity: Entity) -> DataFrame:
    """The append-only log all deliveries produce (history comparison mode)."""
    rows = read_entity(spark, base_dir, entity)
    return log_candidates(accepted(rows, entity), entity, count=rows.count())


def entity_versions(spark: SparkSession, base_dir: str, entity: Entity) -> DataFrame:
    """Version history of the entity with delivered column names."""
    return versions(entity_log(spark, base_dir, entity), entity, unique=True)


def entity_current(spark: SparkSession, base_dir: str, entity: Entity) -> DataFrame:
    """Current state per key with ``_loaded_at`` and ``_updated_at``."""
    return current_state(entity_log(spark, base_dir, entity), entity, unique=True)


def renamed(entity: Entity, columns: list[str]) -> list[Column]:
    """Delivered columns under their snake_case names."""
    return [F.col(c).alias(entity.clean_name(c)) for c in columns]
