"""Date validation and the calendar formulas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def iso_date_or_null(text: Column) -> Column:
    """The date written as ``yyyy-MM-dd`` in ``text`` (after trimming), else NULL.

    Only real calendar dates pass: ``1988-13-40`` and ``2023-02-30`` give NULL.
    """
    t = F.trim(text)
    return F.when(t.rlike(_ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def is_blank_or_iso_date(text: Column) -> Column:
    """True when ``text`` is NULL, blank after trimming, or a real ``yyyy-MM-dd`` date."""
    return text.isNull() | (F.trim(text) == "") | iso_date_or_null(text).isNotNull()


def date_key(d: Column) -> Column:
    """``yyyyMMdd`` of a date as an int."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


#: Calendar attribute names, in delivered order.
CALENDAR_COLUMNS = [
    "Date", "DateKey", "Year", "YearQuarter", "YearQuarterNumber", "Quarter", "YearMonth", "YearMonthShort",
    "YearMonthNumber", "Month", "MonthShort", "MonthNumber", "DayofWeek", "DayofWeekShort", "DayofWeekNumber",
    "WorkingDay", "WorkingDayNumber",
]


def calendar_columns(d: Column) -> dict[str, Column]:
    """The seventeen calendar attributes of date ``d``, by their delivered column names.

    Day of week counts Sunday as 1; working days are Monday to Friday.
    """
    year = F.year(d)
    quarter = F.quarter(d)
    month = F.month(d)
    dow = F.dayofweek(d)
    working = F.when(dow.between(2, 6), F.lit(1)).otherwise(F.lit(0))
    return {
        "Date": d,
        "DateKey": date_key(d),
        "Year": year,
        "YearQuarter": F.concat(F.lit("Q"), quarter.cast("string"), F.lit("-"), year.cast("string")),
        "YearQuarterNumber": (year * 100 + quarter).cast("int"),
        "Quarter": quarter,
        "YearMonth": F.date_format(d, "MMMM yyyy"),
        "YearMonthShort": F.date_format(d, "MMM yyyy"),
        "YearMonthNumber": (year * 100 + month).cast("int"),
        "Month": F.date_format(d, "MMMM"),
        "MonthShort": F.date_format(d, "MMM"),
        "MonthNumber": month,
        "DayofWeek": F.date_format(d, "EEEE"),
        "DayofWeekShort": F.date_format(d, "EEE"),
        "DayofWeekNumber": dow,
        "WorkingDay": working,
        "WorkingDayNumber": working,
    }
