"""Field extraction from raw CSV lines, and strict parsers that return null for invalid values.

Spark's built-in casts are too lenient for dirty exports: they accept padding, ``1d``, ``yes`` and
similar values. Each parser here validates the text against a regex before casting.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    lit,
    octet_length,
    regexp_extract,
    replace,
    substr,
    substring_index,
    transform,
    when,
)

DIGITS = r"[0-9]++"
INTEGER = r"[+-]?[0-9]++"
DECIMAL = r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"

# Matches an opening quote and everything up to the next quote not preceded by a backslash.
_QUOTED_FIELD_PREFIX = r'"(?>[^"]*)(?:(?<=\\)"(?>[^"]*))*+'


def evaluate_once(value: Column) -> Column:
    """Wrap an expression so it is evaluated once per row, even if a downstream filter uses it.

    Predicate pushdown copies a projected expression into the filter, which doubles the cost of
    parsing. Spark does not do this for generator expressions.
    """
    return explode(array(value))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def make_unique_name(name: str, existing_names: Iterable[str]) -> str:
    """Append underscores to ``name`` until it differs from all existing names, ignoring case."""
    lowercase_names = {existing.lower() for existing in existing_names}
    while name.lower() in lowercase_names:
        name += "_"
    return name


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire text matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def extract_field_from_end(line: Column, place: int) -> Column:
    """Extract the field at ``place`` from the right (1 is the last); null if the line is too short.

    Indexing from the right tolerates extra commas in earlier fields, and scans only the end of the
    line regardless of how long those fields are.
    """
    if place < 1:
        raise ValueError("place counts from 1")
    tail = substring_index(line, ",", -place)
    if place == 1:
        return tail
    trailing_fields = substring_index(line, ",", 1 - place)
    return when(
        octet_length(trailing_fields) < octet_length(line),
        substring_index(tail, ",", 1),
    )


def extract_quoted_field(line: Column, index: int) -> Column:
    r"""Extract the field at zero-based ``index`` of a quoted CSV line; null if empty or missing.

    A quoted field extends to its closing quote or to the end of the line, and ``\"`` inside it is
    an escaped quote. Text between the closing quote and the next comma is dropped.
    """
    skip_pattern = rf'(?:{_QUOTED_FIELD_PREFIX}"?+)?+[^,]*+,'
    raw = regexp_extract(
        line, rf"\A(?:{skip_pattern}){{{index}}}({_QUOTED_FIELD_PREFIX}|[^,]*+)", 1
    )
    unquoted = replace(substr(raw, lit(2)), lit('\\"'), lit('"'))
    return (
        when(raw.isin("", '"'), None).when(raw.startswith('"'), unquoted).otherwise(raw)
    )


def parse_digits(text: Column) -> Column:
    """Parse a string of only ASCII digits, as a double to avoid integer overflow."""
    return when(matches(text, DIGITS), text).cast("double")


def parse_int(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 32-bit integer; null if out of range."""
    return when(matches(text, INTEGER), text).try_cast("int")


def parse_boolean(text: Column) -> Column:
    """Parse exactly ``true`` or ``false``, ignoring case."""
    return when(matches(text, "(?i)true|false"), text).cast("boolean")


def is_finite(number: Column) -> Column:
    """Return whether a number is finite; false for null, NaN and positive or negative infinity."""
    return number.isNotNull() & (F.abs(number) < float("inf"))


def quote_sql_string(text: str) -> str:
    """Escape a string as a SQL literal, for statements that cannot be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_name(name: str) -> str:
    """Quote a column name with backticks so it is safe to use in SQL and ``col``."""
    return "`" + name.replace("`", "``") + "`"
