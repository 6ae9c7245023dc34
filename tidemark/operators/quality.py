"""Data-quality checks.

A check returns the offending rows and passes when there are none. Every check
is one aggregate or one window over the checked table, so checks scale with it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.history import IS_CURRENT, VALID_FROM, VALID_TO


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, null_rows)`` for every column in ``columns``, in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "null_rows")


def duplicate_keys(df: DataFrame, key: Sequence[str], count_name: str = "row_count") -> DataFrame:
    """Keys (non-NULL in every column) held by two or more rows, with their row count."""
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return (
        df.where(cond)
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def key_text(columns: Sequence[str], separator: str = "|") -> Column:
    """Key columns as text joined by ``separator`` (dates yyyy-MM-dd, text as delivered)."""
    return F.concat_ws(separator, *[F.col(c).cast("string") for c in columns])


def multiple_current(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys with more than one row flagged current: ``(key..., offending_rows)``."""
    return (
        history.where(F.col(IS_CURRENT))
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("offending_rows"))
        .where(F.col("offending_rows") > 1)
    )


def validity_gaps(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Intervals whose end differs from the start of the key's next interval.

    Adds ``next_valid_from``; the last interval of a key is never reported.
    Overlapping neighbours are reported too, since their end also differs.
    """
    w = Window.partitionBy(*key).orderBy(VALID_FROM)
    nxt = history.withColumn("next_valid_from", F.lead(VALID_FROM).over(w))
    return nxt.where(F.col("next_valid_from").isNotNull() & (F.col("next_valid_from") != F.col(VALID_TO)))


def history_violations(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Flag every history row breaking an invariant, in one window pass over the key.

    Adds ``_multi_current`` (its key has more than one current row), ``_gap``
    (its end differs from the next start) and ``_overlap`` (it starts before an
    earlier-starting row of the key ends, or shares its start with another).
    Cheaper than listing overlap pairs; use it to decide pass or fail.
    """
    by_key = Window.partitionBy(*key)
    ordered = by_key.orderBy(VALID_FROM, VALID_TO)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    nxt = F.lead(VALID_FROM).over(ordered)
    prev_from = F.lag(VALID_FROM).over(ordered)
    return history.select(
        "*",
        (F.count_if(F.col(IS_CURRENT)).over(by_key) > 1).alias("_multi_current"),
        F.coalesce(nxt != F.col(VALID_TO), F.lit(False)).alias("_gap"),
        (
            F.coalesce(F.max(VALID_TO).over(before) > F.col(VALID_FROM), F.lit(False))
            | F.coalesce(prev_from == F.col(VALID_FROM), F.lit(False))
        ).alias("_overlap"),
    )


def validity_overlaps(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Every ordered pair (a, b) of one key with ``a.from < b.from`` and ``a.to > b.from``.

    Touching intervals and equal starts are not overlaps. The pairs are found
    without comparing every pair of a key: with the key's intervals sorted by
    start, the partners of ``a`` are exactly the intervals ranked after all
    starts <= ``a.from`` and up to the last start < ``a.to``. Both ranks come from
    one running count over start and probe events, then each ``a`` expands to
    its partners' ranks, which an equi-join resolves. Work is proportional to
    the rows plus the pairs reported.
    """
    key = list(key)
    ranked = history.select(
        *key,
        F.col(VALID_FROM).alias("_from"),
        F.col(VALID_TO).alias("_to"),
        F.row_number().over(Window.partitionBy(*key).orderBy(VALID_FROM, VALID_TO)).alias("_rank"),
    )
    # Events: each start counts 1. A probe at a.from sorts after starts at the
    # same time (counts starts <= a.from); a probe at a.to sorts before them
    # (counts starts < a.to).
    starts = ranked.select(*key, F.col("_from").alias("_t"), F.lit(1).alias("_order"), F.lit(1).alias("_start"),
                           F.lit(None).cast("long").alias("_probe_rank"), F.lit(None).cast("string").alias("_side"))
    lo = ranked.select(*key, F.col("_from").alias("_t"), F.lit(2).alias("_order"), F.lit(0).alias("_start"),
                       F.col("_rank").cast("long").alias("_probe_rank"), F.lit("lo").alias("_side"))
    hi = ranked.select(*key, F.col("_to").alias("_t"), F.lit(0).alias("_order"), F.lit(0).alias("_start"),
                       F.col("_rank").cast("long").alias("_probe_rank"), F.lit("hi").alias("_side"))
    events = starts.unionByName(lo).unionByName(hi)
    running = Window.partitionBy(*key).orderBy("_t", "_order").rowsBetween(Window.unboundedPreceding, 0)
    counted = events.withColumn("_seen", F.sum("_start").over(running)).where(F.col("_probe_rank").isNotNull())
    bounds = counted.groupBy(*key, "_probe_rank").pivot("_side", ["lo", "hi"]).agg(F.first("_seen"))
    spans = bounds.where(F.col("hi") > F.col("lo")).select(
        *key,
        F.col("_probe_rank").alias("_a_rank"),
        F.explode(F.sequence(F.col("lo") + 1, F.col("hi"))).alias("_b_rank"),
    )
    a = ranked.select(*key, F.col("_rank").alias("_a_rank"), F.col("_from").alias("a_valid_from"),
                      F.col("_to").alias("a_valid_to"))
    b = ranked.select(*key, F.col("_rank").alias("_b_rank"), F.col("_from").alias("b_valid_from"),
                      F.col("_to").alias("b_valid_to"))
    return spans.join(a, [*key, "_a_rank"]).join(b, [*key, "_b_rank"]).select(
        *key, "a_valid_from", "a_valid_to", "b_valid_from", "b_valid_to"
    )
