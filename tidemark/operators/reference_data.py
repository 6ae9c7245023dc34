"""Reference data: calendar rows from the calendar formulas, and rate roll-forward."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import CALENDAR_COLUMNS, calendar_columns

#: Calendar columns that have a formula (every delivered calendar column but HolidayName).
FORMULA_COLUMNS = CALENDAR_COLUMNS


def calendar_after(dates: DataFrame, date_col: str, n: int) -> DataFrame:
    """The calendar rows of the ``n`` days after the greatest ``date_col`` in ``dates``.

    The maximum is one aggregate; the new days are generated from it, so the
    output has exactly ``n`` rows whatever the size of ``dates``.
    """
    last = dates.agg(F.max(date_col).alias("_last"))
    days = last.select(F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", n))).alias("_d"))
    cols = calendar_columns(F.col("_d"))
    return days.select(*[c.alias(name) for name, c in cols.items()])


def calendar_mismatches(rows: DataFrame, date_col: str, time_col: str, columns: Sequence[str]) -> DataFrame:
    """Delivered calendar values that disagree with the formulas, one row per (time, date, column).

    Comparison is on text, exact; a NULL never matches.
    """
    expected = calendar_columns(F.col(date_col))
    pairs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(c).cast("string").alias("delivered_value"),
            expected[c].cast("string").alias("expected_value"),
        )
        for c in columns
    ]
    exploded = rows.where(F.col(date_col).isNotNull()).select(
        time_col, F.col(date_col).alias("date"), F.explode(F.array(*pairs)).alias("_p")
    )
    bad = exploded.select(time_col, "date", "_p.*").where(
        ~F.coalesce(F.col("delivered_value") == F.col("expected_value"), F.lit(False))
    )
    return bad.groupBy(time_col, "date", "column_name").agg(
        F.min("delivered_value").alias("delivered_value"), F.first("expected_value").alias("expected_value")
    )


def roll_forward(current: DataFrame, date_col: str, pair: Sequence[str]) -> DataFrame:
    """Copy every pair of the latest date to the next day, unless that day already has it.

    ``current`` holds one row per (date, pair...). The latest date is one
    aggregate; the copy is a filter on it and an anti join on the next day.
    """
    last = current.agg(F.max(date_col).alias("_last"))
    on_last = current.join(last, current[date_col] == last["_last"], "inner").select(
        F.date_add(F.col(date_col), 1).alias(date_col), *[c for c in current.columns if c != date_col]
    )
    existing = current.select(date_col, *pair)
    return on_last.join(existing, [date_col, *pair], "left_anti").select(*current.columns)
