"""Jobs over reference data: calendar extension and checks, exchange-rate roll-forward."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.entities import CALENDAR, DELIVERED_AT, RATES
from tidemark.operators.capture import accepted
from tidemark.operators.reference_data import FORMULA_COLUMNS, calendar_after, calendar_mismatches, roll_forward
from tidemark.sources.snapshots import read_entity, read_table


def calendar_extension(spark: SparkSession, base_dir: str, n: int = 31) -> DataFrame:
    """Calendar rows for the ``n`` days after the last delivered date, unless already present."""
    delivered = read_table(spark, base_dir, CALENDAR.table)
    new = calendar_after(delivered, "Date", n)
    present = delivered.where(F.col("DateKey").isNotNull()).select("DateKey")
    return new.join(present, "DateKey", "left_anti").select(*FORMULA_COLUMNS)


def calendar_formula_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered calendar value that disagrees with the calendar formulas."""
    delivered = read_table(spark, base_dir, CALENDAR.table)
    checked = [c for c in FORMULA_COLUMNS if c != "Date"]
    return calendar_mismatches(delivered, "Date", DELIVERED_AT, checked).select(
        DELIVERED_AT, "date", "column_name", "delivered_value", "expected_value"
    )


def current_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest delivered rate per (Date, FromCurrency, ToCurrency); a tie goes to the greater rate, NULL last."""
    from pyspark.sql import Window

    rows = accepted(read_entity(spark, base_dir, RATES), RATES)
    w = Window.partitionBy(*RATES.key).orderBy(F.col(DELIVERED_AT).desc(), F.col("Exchange").desc_nulls_last())
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(*RATES.columns)


def rates_roll_forward(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every currency pair of the latest rate date copied to the next day, unless present."""
    rolled = roll_forward(current_rates(spark, base_dir), "Date", ["FromCurrency", "ToCurrency"])
    return rolled.select(
        F.col("Date").alias("date"),
        F.col("FromCurrency").alias("from_currency"),
        F.col("ToCurrency").alias("to_currency"),
        F.col("Exchange").alias("exchange"),
    )


# Reference SQL (DuckDB) stating the results above from scratch.

CALENDAR_EXTENSION_SQL = """
with d as (select unnest(generate_series((select max(Date) from calendar_snaps) + 1,
                                         (select max(Date) from calendar_snaps) + 31, interval 1 day))::date as Date)
select Date, cast(strftime(Date, '%Y%m%d') as int) as DateKey, year(Date) as Year,
       'Q' || quarter(Date) || '-' || year(Date) as YearQuarter, year(Date) * 100 + quarter(Date) as YearQuarterNumber,
       quarter(Date) as Quarter, strftime(Date, '%B %Y') as YearMonth, strftime(Date, '%b %Y') as YearMonthShort,
       year(Date) * 100 + month(Date) as YearMonthNumber, strftime(Date, '%B') as Month, strftime(Date, '%b') as MonthShort,
       month(Date) as MonthNumber, strftime(Date, '%A') as DayofWeek, strftime(Date, '%a') as DayofWeekShort,
       dayofweek(Date) + 1 as DayofWeekNumber,
       case when dayofweek(Date) between 1 and 5 then 1 else 0 end as WorkingDay,
       case when dayofweek(Date) between 1 and 5 then 1 else 0 end as WorkingDayNumber
from d
"""

RATES_ROLL_FORWARD_SQL = """
with acc as (select * from rate_snaps where Date is not null and FromCurrency is not null and ToCurrency is not null),
cur as (select * from (select *, row_number() over (partition by Date, FromCurrency, ToCurrency
                                                    order by delivered_at desc, Exchange desc nulls last) as rn from acc)
        where rn = 1),
last as (select max(Date) as d from cur)
select c.Date + 1 as date, c.FromCurrency as from_currency, c.ToCurrency as to_currency, c.Exchange as exchange
from cur c, last where c.Date = last.d
  and not exists (select 1 from cur n where n.Date = last.d + 1 and n.FromCurrency = c.FromCurrency
                  and n.ToCurrency = c.ToCurrency)
"""
