"""Cleaning rules for text, codes and dates."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_WHITESPACE = " \t\r\n"
_DATE_PATTERN = (
    rf"\A[{_WHITESPACE}]*(?!0000)[0-9]{{4}}(-[0-9]{{2}}){{0,2}}[{_WHITESPACE}]*\z"
)


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def clean(text: ColumnOrName) -> Column:
    """Trim spaces, tabs, CR and LF from both ends, returning null if the result is empty."""
    return F.nullif(F.btrim(text, F.lit(_WHITESPACE)), F.lit(""))


def clean_code(text: ColumnOrName) -> Column:
    """Clean and uppercase a status, study type, phase, sponsor class or intervention type."""
    return F.upper(clean(text))


def normalize_text(text: ColumnOrName) -> Column:
    """Clean and lowercase text for matching and grouping."""
    return F.lower(clean(text))


def read_date(text: ColumnOrName) -> Column:
    """Parse `yyyy-MM-dd`, `yyyy-MM` or `yyyy`, defaulting a missing month or day to 1; null for other input.

    The format is validated first because a cast alone accepts single-digit components and trailing text.
    """
    text = as_column(text)
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def is_invalid_date(text: ColumnOrName) -> Column:
    """Return whether `text` is present but not a valid date; false for null or blank values."""
    return clean(text).isNotNull() & read_date(text).isNull()


def lookup_value(text: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Look up `text` in a small, static `mapping`, returning null if the key is missing."""
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(mapping)), "map<string, string>"), text
    )


def sorted_distinct(array_col: ColumnOrName) -> Column:
    """Return the distinct non-null elements of an array, sorted by code point."""
    return F.sort_array(F.array_except(array_col, F.array(F.lit(None))))


def sorted_distinct_lower(array_col: ColumnOrName) -> Column:
    """Lowercase an array of already cleaned strings, then apply `sorted_distinct`."""
    return sorted_distinct(F.transform(array_col, lambda text: F.lower(text)))
