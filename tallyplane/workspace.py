"""Storage for intermediate results that survives executor loss.

All data is written under the shared directory configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyplane.files import ManagedDirectory
from tallyplane.functions.fields import quote_sql_string

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_log = logging.getLogger(__name__)
_active_scratch: ContextVar[ScratchSpace | None] = ContextVar("scratch", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared directory. Local sessions fall back to a temporary one, removed on exit."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    temp_dir = ManagedDirectory(spark, f"file:{tempfile.gettempdir()}", "tallyplane")
    sc.setCheckpointDir(temp_dir.path)
    temp_dir.remove_on_exit()
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, for output with no explicit destination."""
    path = ManagedDirectory(spark, get_shared_root(spark), f"tallyplane-{purpose}").path
    _log.info("Storing %s in %s", purpose, path)
    return path


def create_temp_database(spark: SparkSession) -> str:
    """Create an empty database in the shared directory and return its name."""
    name = f"tallyplane_{uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {quote_sql_string(new_temp_path(spark, 'database'))}"
    )
    _log.info("Created database %s", name)
    return name


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to temporary Parquet files and return a DataFrame that reads them lazily.

    The result has a known size, and later scans can prune its columns and row groups. The files
    are deleted when the enclosing ``releasing_steps`` block exits, or else on application exit.
    """
    return (_active_scratch.get() or ScratchSpace()).store(rows)


@contextmanager
def releasing_steps() -> Iterator[None]:
    """Delete everything materialized in the block on exit. Write out final results before then."""
    with ScratchSpace() as scratch:
        token = _active_scratch.set(scratch)
        try:
            yield
        finally:
            _active_scratch.reset(token)


class ScratchSpace:
    """Tracks a job's intermediate results and deletes any left when its ``with`` block exits."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, ManagedDirectory] = {}

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to Parquet files in the shared directory and read them back."""
        spark = rows.sparkSession
        temp_dir = ManagedDirectory(spark, get_shared_root(spark), "tallyplane-step")
        rows.write.parquet(temp_dir.path)
        temp_dir.remove_on_exit()
        materialized_df = spark.read.schema(rows.schema).parquet(temp_dir.path)
        self._folders[materialized_df] = temp_dir
        return materialized_df

    def release(self, *dfs: DataFrame) -> None:
        """Delete the files backing DataFrames from ``store``. They must not be read again."""
        for df in dfs:
            self._folders.pop(df).remove()

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._folders)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint, preserving partitioning and row order."""
    sc = rows.sparkSession.sparkContext
    root = get_shared_root(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return rows.checkpoint()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from in-memory rows via Arrow, so scans need no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
