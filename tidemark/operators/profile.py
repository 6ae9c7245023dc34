"""Profiles of delivered snapshots, computed before loading to watch the source.

Every profile first collapses exact repeats with a partial aggregate before the
shuffle, so a row resent millions of times costs one row after the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.entities import DELIVERED_AT, Entity

COPIES = "_copies"


def distinct_rows(df: DataFrame, time_col: str = DELIVERED_AT) -> DataFrame:
    """Distinct rows per delivery (NULLs equal) with their number of copies."""
    cols = [c for c in df.columns if c != time_col]
    return df.groupBy(time_col, *cols).agg(F.count(F.lit(1)).alias(COPIES))


def non_null_key(entity: Entity):
    cond = F.lit(True)
    for k in entity.key:
        cond = cond & F.col(k).isNotNull()
    return cond


def delivery_profile(df: DataFrame, entity: Entity) -> DataFrame:
    """Rows, NULL-key rows, exact repeats, distinct keys and conflicting keys per delivery.

    One chain of aggregates: distinct rows with copies, then per (delivery, key)
    the variants and copies, then per delivery. NULL keys form their own groups.
    """
    d = distinct_rows(df)
    null_key = ~non_null_key(entity)
    per_key = d.groupBy(DELIVERED_AT, *entity.key).agg(
        F.count(F.lit(1)).alias("_variants"),
        F.sum(COPIES).alias("_rows"),
        F.max(null_key.cast("int")).alias("_null_key"),
    )
    per_delivery = per_key.groupBy(DELIVERED_AT).agg(
        F.sum("_rows").alias("total_rows"),
        F.sum(F.when(F.col("_null_key") == 1, F.col("_rows")).otherwise(0)).alias("null_key_rows"),
        (F.sum("_rows") - F.sum("_variants")).alias("repeated_rows"),
        F.count_if(F.col("_null_key") == 0).alias("distinct_keys"),
        F.count_if((F.col("_null_key") == 0) & (F.col("_variants") > 1)).alias("conflicting_keys"),
    )
    return per_delivery.select(
        F.lit(entity.table).alias("entity"),
        DELIVERED_AT,
        *[F.col(c).cast("bigint").alias(c) for c in
          ("total_rows", "null_key_rows", "repeated_rows", "distinct_keys", "conflicting_keys")],
    )


def null_profile(df: DataFrame, entity_name: str, columns: Sequence[str]) -> DataFrame:
    """Rows and NULL rows of every column per delivery, in one aggregate."""
    agg = df.groupBy(DELIVERED_AT).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    )
    long = agg.unpivot([DELIVERED_AT, "rows"], list(columns), "column_name", "null_rows")
    return long.select(F.lit(entity_name).alias("entity"), DELIVERED_AT, "column_name", "rows", "null_rows")


def conflicting_keys(df: DataFrame, entity: Entity, key_text) -> DataFrame:
    """Keys delivered with two or more different rows in one delivery."""
    d = distinct_rows(df).where(non_null_key(entity))
    return (
        d.groupBy(DELIVERED_AT, *entity.key)
        .agg(F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") > 1)
        .select(F.lit(entity.table).alias("entity"), DELIVERED_AT, key_text.alias("key_text"), "variants")
    )


def resend_profile(df: DataFrame, entity_name: str) -> DataFrame:
    """Per delivery with a predecessor: rows added and removed against the previous delivery.

    Each distinct row is followed through the deliveries that hold it with one
    window partitioned by the row itself, so no delivery is compared with
    another by a join and every window group is one row's few sightings.
    """
    cols = [c for c in df.columns if c != DELIVERED_AT]
    present = df.groupBy(*cols, DELIVERED_AT).agg(F.lit(1).alias("_one")).drop("_one")
    times = df.select(DELIVERED_AT).distinct()
    order = Window.orderBy(DELIVERED_AT)
    # One row per delivery: its predecessor and successor (a handful of rows).
    seq = times.select(
        DELIVERED_AT,
        F.lag(DELIVERED_AT).over(order).alias("_prev_t"),
        F.lead(DELIVERED_AT).over(order).alias("_next_t"),
    )
    by_row = Window.partitionBy(*[F.col(c) for c in cols]).orderBy(DELIVERED_AT)
    seen = present.join(seq, DELIVERED_AT).select(
        DELIVERED_AT,
        "_prev_t",
        "_next_t",
        F.lag(DELIVERED_AT).over(by_row).alias("_row_prev"),
        F.lead(DELIVERED_AT).over(by_row).alias("_row_next"),
    )
    added = seen.where(
        F.col("_prev_t").isNotNull() & (F.col("_row_prev").isNull() | (F.col("_row_prev") != F.col("_prev_t")))
    ).groupBy(DELIVERED_AT).agg(F.count(F.lit(1)).alias("added_rows"))
    removed = (
        seen.where(F.col("_next_t").isNotNull() & (F.col("_row_next").isNull() | (F.col("_row_next") != F.col("_next_t"))))
        .groupBy(F.col("_next_t").alias(DELIVERED_AT))
        .agg(F.count(F.lit(1)).alias("removed_rows"))
    )
    out = seq.where(F.col("_prev_t").isNotNull()).join(added, DELIVERED_AT, "left").join(removed, DELIVERED_AT, "left")
    a = F.coalesce(F.col("added_rows"), F.lit(0)).cast("bigint")
    r = F.coalesce(F.col("removed_rows"), F.lit(0)).cast("bigint")
    return out.select(
        F.lit(entity_name).alias("entity"),
        DELIVERED_AT,
        F.col("_prev_t").alias("previous_delivered_at"),
        a.alias("added_rows"),
        r.alias("removed_rows"),
        ((a == 0) & (r == 0)).alias("identical"),
    )


def approx_key_counts(df: DataFrame, entity: Entity, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL keys per delivery.

    ``relative_sd`` = 0.01 keeps estimates well inside a 5 % error while each
    partial aggregate holds a fixed-size sketch, independent of the row count.
    """
    key_hash = F.xxhash64(*[F.col(k) for k in entity.key])
    return (
        df.where(non_null_key(entity))
        .groupBy(DELIVERED_AT)
        .agg(F.approx_count_distinct(key_hash, relative_sd).alias("approx_keys"))
        .select(F.lit(entity.table).alias("entity"), DELIVERED_AT, F.col("approx_keys").cast("bigint"))
    )
