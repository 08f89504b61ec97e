"""Parser for rental listing exports: dirty CSV with commas and line breaks in free-text fields.

All required fields come after the free text, so they are indexed from the end of the line and
quotes are ignored. Headers need no special handling because their price field is not numeric.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import btrim, col, lit, when

from tallyplane.functions.fields import (
    extract_field_from_end,
    evaluate_once,
    parse_digits,
)

# One-based position of each field, counted from the end of the line.
FIELD_POSITIONS_FROM_END = {
    "district": 12,
    "room_type": 8,
    "price": 7,
    "nights": 6,
    "reviews": 5,
    "days": 1,
}
TEXT_FIELDS = ("district", "room_type")


def _extract_field(position: int) -> Column:
    line = col("line")
    # Trimming scans the whole line, so only trim lines with a leading or trailing tab.
    is_padded = line.startswith("\t") | line.endswith("\t")
    return extract_field_from_end(
        when(is_padded, btrim(line, lit("\t"))).otherwise(line), position
    )


def extract_listing_fields(lines: DataFrame, *field_names: str) -> DataFrame:
    """Append the named fields of ``line`` as strings; a field is null if the line is too short."""
    return lines.withColumns(
        {name: _extract_field(FIELD_POSITIONS_FROM_END[name]) for name in field_names}
    )


def parse_listings(lines: DataFrame, *field_names: str) -> DataFrame:
    """Append ``price`` and the named fields; numeric fields are null unless all ASCII digits."""
    priced_df = lines.withColumn(
        "price",
        evaluate_once(parse_digits(_extract_field(FIELD_POSITIONS_FROM_END["price"]))),
    )
    numeric_columns = {
        name: parse_digits(col(name)) for name in field_names if name not in TEXT_FIELDS
    }
    return extract_listing_fields(priced_df, *field_names).withColumns(numeric_columns)


def parse_priced_listings(lines: DataFrame, *field_names: str) -> DataFrame:
    """Append ``price`` and the named fields, keeping only lines with a valid price."""
    return parse_listings(lines, *field_names).filter(col("price").isNotNull())


def select_invalid_price_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with a missing or invalid price, unchanged."""
    return parse_listings(lines).filter(col("price").isNull()).drop("price")
