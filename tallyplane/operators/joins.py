"""Join strategies that handle skewed join keys."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StructType,
    TimestampType,
)

from tallyplane.functions.fields import quote_name, make_unique_name

BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 16
# Key counts are aggregated into this many hash buckets, which bounds the cost of finding hot keys.
_NUM_HASH_BUCKETS = 1 << 16
# The splits of a hot key are assigned to tasks at random, so they must be small to balance load.
_SPLITS_PER_TASK = 16
# A Bloom filter has at most this many 64-bit words, and each key sets a few bits in one of them.
FILTER_WORDS = 1 << 20
_BLOOM_BITS_PER_KEY = 3
_UNHASHABLE_TYPE_PATTERN = re.compile("map<|variant")


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate: the on-disk size for a stored table, conservative otherwise."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _measure_memory_bytes(df: DataFrame) -> int:
    """Measure the in-memory size of a table that is small on disk, using a single task."""
    widths = (
        _width(col(quote_name(field.name)), field.dataType) for field in df.schema
    )
    return (
        df.coalesce(1).agg(F.sum(sum(widths, lit(_ROW_OVERHEAD_BYTES)))).first()[0] or 0
    )


def _width(value: Column, kind: DataType) -> Column:
    """Return a value's size in a row, in bytes: one word plus any variable-length data."""
    word_bytes = lit(8).cast("long")
    if isinstance(kind, StructType):
        return sum(
            (_width(value[field.name], field.dataType) for field in kind), word_bytes
        )
    if isinstance(kind, ArrayType):
        data_bytes = aggregate(
            value, word_bytes, lambda acc, x: acc + _width(x, kind.elementType)
        )
    elif isinstance(kind, (NumericType, BooleanType, DateType, TimestampType)):
        return word_bytes
    else:
        data_bytes = octet_length(value.cast("string"))
    return word_bytes + coalesce(data_bytes, lit(0))


def measure_size_if_small(df: DataFrame) -> int | None:
    """Return the in-memory size, or None without a scan if the estimate is too big to broadcast."""
    return (
        _measure_memory_bytes(df)
        if estimate_size_bytes(df) <= BROADCAST_BYTES
        else None
    )


def fits_broadcast(df: DataFrame, table_bytes: int | None = None) -> bool:
    """Return whether the table is small enough in memory to broadcast.

    The on-disk size alone is not enough, as highly compressible rows can produce tiny files.
    """
    if estimate_size_bytes(df) > BROADCAST_BYTES:
        return False
    return (
        _measure_memory_bytes(df) if table_bytes is None else table_bytes
    ) <= BROADCAST_BYTES


class KeyFrequencies:
    """Join key counts (key columns, then a count column), analyzed for skew on first use.

    Joins that share an instance salt their lookup table identically, so Spark shuffles that table
    once for all of them.
    """

    def __init__(self, counts_df: DataFrame):
        self._counts = counts_df

    @cached_property
    def hot_slots(self) -> dict[int, int]:
        """The number of salts for each hash bucket that needs more than one."""
        key_cols = [f"key_{i}" for i in range(len(self._counts.columns) - 1)]
        by_bucket = self._counts.toDF(*key_cols, "count").groupBy(
            _hash_bucket(key_cols).alias("slot")
        )
        return _find_hot_buckets(by_bucket.agg(F.sum("count").alias("load")))


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    usage: DataFrame | KeyFrequencies | None = None,
    table_bytes: int | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to ``lookup_df`` using null-safe equality.

    A small lookup table is broadcast, so ``rows`` is not shuffled; materialize a computed table
    first so that its size is known. Larger tables use ``salted_join``. Measuring the lookup table
    requires a scan unless ``table_bytes`` provides its in-memory size.
    """
    if fits_broadcast(lookup_df, table_bytes):
        return _null_safe_join(rows, broadcast(lookup_df), on, how)
    if estimate_size_bytes(lookup_df) <= BROADCAST_BYTES:
        # Force a sort-merge join, or Spark would auto-broadcast based on the on-disk size.
        lookup_df = lookup_df.hint("merge")
    return salted_join(rows, lookup_df, on, how, usage)


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a large table with a semi join on ``keys``, if they are small enough to broadcast.

    Otherwise the table is returned unchanged. Use this to avoid shuffling the full table in a
    later join.
    """
    if estimate_size_bytes(df) > BROADCAST_BYTES and fits_broadcast(keys):
        return _null_safe_join(df, broadcast(keys), keys.columns, "left_semi")
    return df


def apply_bloom_filter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows that match ``keys``, plus some false positives, without shuffling ``df``.

    Only a Bloom filter of at most ``FILTER_WORDS`` rows is broadcast, regardless of the number of
    keys. The false positive rate is about 6% at ten million keys and nearly 100% at a hundred
    million. Use it before a selective join on a wide table. Null keys match each other.
    """
    key_hash = xxhash64(
        *(col(quote_name(name)).cast(df.schema[name].dataType) for name in keys.columns)
    )
    word_index = shiftrightunsigned(key_hash, 32) % FILTER_WORDS
    bitmask = lit(0).cast("long")
    for i in range(_BLOOM_BITS_PER_KEY):
        bit_index = shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        bitmask = bitmask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    index_col, word_col = (
        make_unique_name(name, df.columns) for name in ("_place", "_word")
    )
    bloom_df = keys.groupBy(word_index.alias(index_col)).agg(
        bit_or(bitmask).alias(word_col)
    )
    may_match = (col(index_col) == word_index) & (
        col(word_col).bitwiseAND(bitmask) == bitmask
    )
    return df.join(broadcast(bloom_df), may_match, "left_semi")


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    usage: DataFrame | KeyFrequencies | None = None,
) -> DataFrame:
    """Run a shuffle join that salts each hot key in proportion to its share of the rows.

    The lookup rows for a hot key are replicated once per salt. Detecting hot keys requires a scan
    of ``rows``, unless ``usage`` provides cheaper key counts (key columns, then a count column).
    """
    if not isinstance(usage, KeyFrequencies):
        usage = KeyFrequencies(rows.select(*on, lit(1)) if usage is None else usage)
    bucket = _hash_bucket(on)
    hot_buckets = usage.hot_slots
    if not hot_buckets:
        return _null_safe_join(rows, lookup_df, on, how)

    map_entries = ", ".join(
        f"{bucket_id}L, {n_salts}L" for bucket_id, n_salts in hot_buckets.items()
    )
    is_hot = bucket.isin(list(hot_buckets))
    n_salts = expr(f"map({map_entries})")[bucket]
    # The salt must not depend on row order, or a retried task could send a row to a different
    # partition. Including the partition ID spreads out exact duplicate rows.
    hashable_cols = [
        quote_name(name)
        for name, dtype in rows.dtypes
        if not _UNHASHABLE_TYPE_PATTERN.search(dtype)
    ]
    row_hash = xxhash64(*hashable_cols, spark_partition_id())
    row_salt = when(is_hot, pmod(row_hash, n_salts)).otherwise(0)
    exploded_salts = explode(sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0)))
    salt_col = make_unique_name("_salt", rows.columns + lookup_df.columns)
    salted_df = rows.withColumn(salt_col, row_salt)
    replicated_df = lookup_df.withColumn(salt_col, exploded_salts)
    return _null_safe_join(salted_df, replicated_df, [*on, salt_col], how).drop(
        salt_col
    )


def _hash_bucket(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), _NUM_HASH_BUCKETS)


def _find_hot_buckets(bucket_counts_df: DataFrame) -> dict[int, int]:
    """Return the number of salts for each hash bucket that needs more than one, largest first."""
    n_partitions = get_shuffle_partitions(bucket_counts_df)
    bucket_counts = bucket_counts_df.toArrow().sort_by([("load", "descending")])
    buckets = bucket_counts["slot"].to_numpy()
    counts = bucket_counts["load"].to_numpy()
    n_salts = np.ceil(
        counts
        / counts.sum()
        * min(_SPLITS_PER_TASK * n_partitions, _NUM_HASH_BUCKETS // 4)
    ).astype(int)
    return dict(zip(buckets[n_salts > 1].tolist(), n_salts[n_salts > 1].tolist()))


def _null_safe_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    key_aliases = {
        key: make_unique_name(f"_table_{key}", rows.columns + lookup_df.columns)
        for key in on
    }
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return rows.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
