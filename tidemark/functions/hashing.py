"""Row fingerprints and pseudonymisation.

A fingerprint is the lower-case hex SHA-256 of the row's values as text (see
:mod:`tidemark.functions.text`), NULL written as U+2400, joined by ``||``, in the
order the columns are given. Comparing one stored fingerprint is how change
capture avoids comparing every column.

The separator is not escaped, so two rows whose values move ``||`` between
neighbouring columns, or hold the literal NULL marker, share a fingerprint;
:func:`tidemark.operators.profile.hash_collisions` finds such rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import value_text

# Marker written for NULL inside a fingerprint (U+2400, SYMBOL FOR NULL) and the separator.
NULL_MARKER = "␀"
SEPARATOR = "||"


def fingerprint(df: DataFrame, columns: Sequence[str]) -> Column:
    """SHA-256 fingerprint of ``columns`` of ``df``, in the order given."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [F.coalesce(value_text(F.col(c), types[c]), F.lit(NULL_MARKER)) for c in columns]
    return F.sha2(F.concat_ws(SEPARATOR, *parts), 256)


def pseudonym_sql(column: str) -> str:
    """:func:`pseudonymise` as SQL, for stored views."""
    return f"sha2(CAST(`{column}` AS STRING), 256)"


def pseudonymise(c: Column) -> Column:
    """Lower-case hex SHA-256 of the value's text; NULL stays NULL.

    Equal inputs give equal outputs, so joins and distinct counts on masked
    columns still work. Short values can be guessed by hashing candidates, so
    this is pseudonymisation, not anonymisation.
    """
    return F.sha2(c.cast("string"), 256)
