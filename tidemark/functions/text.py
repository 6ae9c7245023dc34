"""Canonical text forms of column values.

Change detection compares rows through a fingerprint of their values written as
text, so the text form of every type must be stable:

* integers in decimal,
* doubles as the shortest decimal that reads back to the same double, always in
  plain (never scientific) notation and always with at least one fraction digit,
  e.g. ``10000000.0``, ``0.000934``, ``-2.5``,
* dates as ``yyyy-MM-dd``,
* strings unchanged.

Everything here is a JVM-side ``Column`` expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

# The JVM prints doubles outside [1e-3, 1e7) as <digit>.<digits>E<exponent>.
_SCI = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"


def double_text(c: Column) -> Column:
    """Plain-notation text of a double: shortest round-trip digits, one fraction digit at least.

    Spark casts a double to the JVM's ``Double.toString`` form, which switches to
    scientific notation for large and small magnitudes. This rewrites that form
    into plain notation with string functions only. NaN and infinities keep the
    JVM spelling.
    """
    s = c.cast("string")
    sign = F.regexp_extract(s, _SCI, 1)
    digits = F.concat(F.regexp_extract(s, _SCI, 2), F.regexp_extract(s, _SCI, 3))
    exp = F.regexp_extract(s, _SCI, 4).cast("int")
    n_int = exp + F.lit(1)
    # exponent >= 0: the first e+1 digits form the integer part (zero padded),
    # the remaining digits without trailing zeros form the fraction.
    int_part = F.rpad(F.substr(digits, F.lit(1), n_int), n_int, F.lit("0"))
    fraction = F.regexp_replace(F.substr(digits, n_int + 1, F.lit(1 << 20)), "0+$", "")
    big = F.concat(int_part, F.lit("."), F.when(fraction == "", F.lit("0")).otherwise(fraction))
    # exponent < 0: 0.<-e-1 zeros><digits without trailing zeros>
    small = F.concat(
        F.lit("0."),
        F.repeat(F.lit("0"), -exp - F.lit(1)),
        F.regexp_replace(digits, "0+$", ""),
    )
    plain = F.concat(sign, F.when(exp >= 0, big).otherwise(small))
    # Only scientific forms contain 'E' (NaN and Infinity do not), so the
    # regular expressions run for those values alone.
    return F.when(s.contains("E"), plain).otherwise(s)


def value_text(c: Column, data_type: DataType) -> Column:
    """Text form of a column of the given type, as used by fingerprints and key labels."""
    if isinstance(data_type, (DoubleType, FloatType)):
        return double_text(c.cast("double"))
    if isinstance(data_type, StringType):
        return c
    # Integers, dates (yyyy-MM-dd), booleans and timestamps use Spark's cast.
    return c.cast("string")


def snake_case(name: str) -> str:
    """``CustomerKey`` -> ``customer_key``, ``StartDT`` -> ``start_dt``, ``delivered_at`` unchanged."""
    s = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", name)
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", s)
    return s.lower()
