"""Text normalization and tokenization, without stop word removal or stemming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    trim,
)

# In Java regexes, Alnum matches ASCII letters and digits. A token is any alphanumeric sequence
# other than a single letter.
SEPARATOR_PATTERN = r"\P{Alnum}+"
TOKEN_PATTERN = r"\p{Alnum}{2,}|\d"


def normalize_text(text: Column | str) -> Column:
    """Lowercase, trim spaces, then replace each run of characters outside a-z0-9 with a space."""
    return regexp_replace(trim(lower(text)), SEPARATOR_PATTERN, " ")


def split_words(text: Column | str) -> Column:
    """Split normalized text on spaces, keeping single letters and empty strings at either end."""
    return split(normalize_text(text), " ")


def tokens(text: Column | str) -> Column:
    """Extract lowercase tokens: words of two or more characters, and single digits."""
    return regexp_extract_all(lower(text), lit(TOKEN_PATTERN), 0)
