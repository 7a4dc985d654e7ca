"""Helpers for parsing, normalizing and comparing meta values, which are all stored as strings."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum number of digits guaranteed to fit in a bigint.
MAX_NUMBER_DIGITS = 18


def as_column(column: Column | str) -> Column:
    """Return a ``Column`` given either a column or a column name."""
    return F.col(column) if isinstance(column, str) else column


def as_number(text: Column | str, max_digits: int = MAX_NUMBER_DIGITS) -> Column:
    """Parse ASCII digits as a bigint. Leading zeros are allowed; signs, spaces and other characters yield null."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("bigint"))


def bit_length(text: Column | str) -> Column:
    """Return the bit length of a numeric value, for bucketing sizes on a log scale."""
    return F.length(F.bin(as_number(text)))


def normalize_name(text: Column | str) -> Column:
    """Lowercase a host, user or file name and trim surrounding spaces. Empty names yield null."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def equals_ignore_case(text: Column | str, literal: str) -> Column:
    """Check whether the text equals ``literal``, ignoring case for ASCII letters only."""
    return as_column(text).rlike(rf"(?i)\A{re.escape(literal)}\z")


def contains_ignore_case(text: Column | str, substring: str) -> Column:
    """Check whether the text contains the literal ``substring``, ignoring case for ASCII letters only."""
    return as_column(text).rlike(f"(?i){re.escape(substring)}")
