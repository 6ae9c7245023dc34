"""Reading delivered snapshot tables.

A snapshot table stacks every delivery of one entity; ``delivered_at`` tells the
deliveries apart. Tables are Parquet files named ``<table>.parquet`` under a
base folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.entities import DELIVERED_AT, Entity
from tidemark.operators.capture import conform


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """A snapshot table as delivered."""
    return spark.read.parquet(table_path(base_dir, table))


def read_entity(spark: SparkSession, base_dir: str, entity: Entity) -> DataFrame:
    """An entity's declared columns in declared order, plus ``delivered_at``."""
    return conform(read_table(spark, base_dir, entity.table), entity)


def delivery_times(df: DataFrame) -> list[datetime]:
    """Distinct delivery times in time order.

    Only the handful of distinct stamps reaches the driver, never rows; it
    drives per-delivery loads the way a file listing would.
    """
    rows = df.select(DELIVERED_AT).distinct().orderBy(DELIVERED_AT).collect()
    return [r[0] for r in rows if r[0] is not None]


def delivery(df: DataFrame, at: datetime) -> DataFrame:
    """The rows of one delivery."""
    return df.where(F.col(DELIVERED_AT) == F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz"))
