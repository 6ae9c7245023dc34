"""Column expressions: canonical text, fingerprints, masking and calendar formulas."""

from tidemark.functions.dates import calendar_columns, date_key, is_blank_or_iso_date, iso_date_or_null
from tidemark.functions.hashing import NULL_MARKER, SEPARATOR, fingerprint, pseudonymise
from tidemark.functions.text import double_text, snake_case, value_text

__all__ = [
    "NULL_MARKER",
    "SEPARATOR",
    "calendar_columns",
    "date_key",
    "double_text",
    "fingerprint",
    "is_blank_or_iso_date",
    "iso_date_or_null",
    "pseudonymise",
    "snake_case",
    "value_text",
]
