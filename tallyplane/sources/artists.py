"""Parser for artist catalog exports: ten comma-delimited fields, one header line and no quoting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get, size, split
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructType

from tallyplane.functions.fields import parse_boolean, parse_int
from tallyplane.sources.tables import ARTISTS_SCHEMA

_PARSERS = {
    StringType(): lambda text: text,
    IntegerType(): parse_int,
    BooleanType(): parse_boolean,
}


def parse_artists(records: DataFrame) -> DataFrame:
    """Parse ``line`` by position and append the typed columns of the artists schema.

    Every comma is a delimiter. Missing fields and unparseable values become null, and extra fields
    are dropped. Empty strings are preserved, whereas Spark's CSV reader treats them as null.
    """
    columns = {
        field.name: _PARSERS[field.dataType](get("_fields", index))
        for index, field in enumerate(StructType.fromDDL(ARTISTS_SCHEMA))
    }
    split_df = records.withColumn("_fields", split("line", ","))
    return split_df.withColumns(columns).drop("_fields")


def is_valid_record(line: Column) -> Column:
    """Check that a line has an id and exactly the schema's field count, so no column is shifted."""
    num_fields = len(StructType.fromDDL(ARTISTS_SCHEMA))
    return ~line.startswith(",") & (size(split(line, ",")) == num_fields)
