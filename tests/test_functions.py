"""Canonical text, fingerprints, date validation and names."""

from pyspark.sql import functions as F

from tidemark.entities import CALENDAR, CUSTOMERS
from tidemark.functions.hashing import NULL_MARKER, fingerprint
from tidemark.functions.text import double_text, snake_case


def test_double_text_plain_notation(spark):
    values = [1e7, 1.0e-4, 123.45, 0.1, -0.000934, 100.0, 1234567.0, 12345678.9, -2.5e-7, 3.0e20]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = [r[0] for r in df.select(double_text(F.col("d"))).collect()]
    assert got == [
        "10000000.0", "0.0001", "123.45", "0.1", "-0.000934", "100.0", "1234567.0", "12345678.9",
        "-0.00000025", "300000000000000000000.0",
    ]
    # Every text reads back to the same double.
    assert [float(s) for s in got] == values


def test_fingerprint_laws(spark):
    df = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (1, "x", None)], "k bigint, a string, b string")
    h = [r[0] for r in df.select(fingerprint(df, ["k", "a", "b"])).collect()]
    assert len(set(h)) == 3, "NULL and empty string must differ"
    swapped = [r[0] for r in df.select(fingerprint(df, ["k", "b", "a"])).collect()]
    assert h[0] != swapped[0], "column order matters"
    import hashlib

    expected = hashlib.sha256(f"1||{NULL_MARKER}||x".encode()).hexdigest()
    assert h[0] == expected


def test_separator_collision_is_real(spark):
    # Made-up values that move the separator between columns.
    df = spark.createDataFrame([(1, "a||b", "c"), (1, "a", "b||c")], "k bigint, a string, b string")
    h = [r[0] for r in df.select(fingerprint(df, ["k", "a", "b"])).collect()]
    assert h[0] == h[1]


def test_birthday_rules(spark):
    rows = [("1988-02-29",), ("1988-13-40",), ("  ",), (None,), ("31/12/1979",), (" 1990-01-02 ",), ("2023-02-29",)]
    df = spark.createDataFrame(rows, "Birthday string")
    got = [r[0] for r in df.select(CUSTOMERS.bad_value()).collect()]
    assert got == [False, True, False, False, True, False, True]


def test_snake_case_names():
    assert snake_case("CustomerKey") == "customer_key"
    assert snake_case("StartDT") == "start_dt"
    assert snake_case("YearQuarterNumber") == "year_quarter_number"
    assert CALENDAR.clean_name("DayofWeek") == "day_of_week"
    assert CALENDAR.clean_name("DayofWeekShort") == "day_of_week_short"
