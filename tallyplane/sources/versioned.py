"""A versioned Parquet table with atomic commits.

Spark cannot overwrite a table while reading it, and a failure partway through an overwrite would
lose the table. Each commit therefore writes a new directory and then publishes a small manifest
listing the table's current data directories. A commit has no effect until its manifest is
published, so it is safe to retry. Manifests are named by version, so if two writers commit the
same version, the second one fails.

A writer deletes its own data directories once they are superseded. It never deletes those from a
previous run; ``unused_folders`` lists them for external cleanup.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import call_function, col
from pyspark.sql.types import StructType

from tallyplane import files
from tallyplane.operators.joins import lookup_join

_MANIFEST_DIR = "_manifests"
# Compact a delta directory into its predecessor when that is at most this many times larger.
# This keeps the directory count and write amplification logarithmic in the table size.
_SIZE_RATIO = 2


class VersionedTable:
    """A versioned table at ``path``. With ``partition_by``, commits overwrite per partition."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._written: list[files.ManagedDirectory] = []

    def version(self) -> int:
        """Return the latest committed version, or -1 if there are no commits."""
        return self._last_manifest()["version"]

    def read(self) -> DataFrame:
        """Read the latest snapshot, which stays readable until the commit after next."""
        manifest = self._last_manifest()
        if manifest["version"] < 0:
            raise FileNotFoundError(f"No table has been committed at {self.path}")
        return self._merged(list(manifest["folders"].values()), manifest)

    def commit(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df`` as ``version``, which defaults to the next version."""
        previous, manifest = self._begin(df, version)
        dir_name = self._write(df, manifest)
        if self.partition_by is None:
            manifest["folders"] = {dir_name: dir_name}
        else:
            partitions = files.list_directory(self.spark, f"{self.path}/{dir_name}")
            manifest["folders"] = previous["folders"] | {
                p: f"{dir_name}/{p}" for p in partitions
            }
        self._publish(previous, manifest)

    def merge(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        combine: Mapping[str, str] | None = None,
        version: int | None = None,
    ) -> None:
        """Upsert ``changes``, replacing all existing rows that have the same keys.

        If ``combine`` maps each non-key column to ``sum``, ``min`` or ``max``, the table has one
        row per key and changes are aggregated into it instead. Changes are merged on read, so a
        commit writes only the changes, apart from compaction.
        """
        previous, manifest = self._begin(changes, version)
        manifest["rule"] = {"keys": list(keys), "combine": combine and dict(combine)}
        if (
            self.partition_by
            or previous.get("rule", manifest["rule"]) != manifest["rule"]
        ):
            raise ValueError(
                f"The table at {self.path} is partitioned, or merged by another rule"
            )
        dir_names = [*previous["folders"].values(), self._write(changes, manifest)]
        sizes = [files.size(self.spark, f"{self.path}/{name}") for name in dir_names]
        compact_from = len(dir_names) - 1
        while compact_from and sizes[compact_from - 1] <= _SIZE_RATIO * sum(
            sizes[compact_from:]
        ):
            compact_from -= 1
        if compact_from < len(dir_names) - 1:
            dir_names[compact_from:] = [
                self._write(self._merged(dir_names[compact_from:], manifest), manifest)
            ]
        manifest["folders"] = dict(zip(dir_names, dir_names))
        self._publish(previous, manifest)

    def unused_folders(self) -> list[str]:
        """Return the paths of data directories not referenced by the last two commits."""
        manifests = self._recent_manifests(2)
        referenced = _get_referenced_folders(manifests)
        latest_prefix = _version_prefix(self.version())
        dir_names = [
            name
            for name in files.list_directory(self.spark, self.path)
            if "v" < name < latest_prefix
        ]
        return [f"{self.path}/{name}" for name in dir_names if name not in referenced]

    def _merged(self, dir_names: list[str], manifest: dict) -> DataFrame:
        """Read data directories, given oldest first, and apply later changes to earlier rows."""
        reader = self.spark.read.schema(StructType.fromJson(manifest["schema"]))
        paths = [f"{self.path}/{name}" for name in dir_names]
        if "rule" not in manifest or len(paths) == 1:
            return reader.parquet(*paths)
        keys = manifest["rule"]["keys"]
        combine = manifest["rule"]["combine"]
        if combine:
            df = reader.parquet(*paths)
            agg_exprs = [
                call_function(func, col(name)).alias(name)
                for name, func in combine.items()
            ]
            return df.groupBy(*keys).agg(*agg_exprs).select(df.columns)
        unchanged_dfs = [
            lookup_join(
                reader.parquet(path),
                reader.parquet(*paths[i:]).select(*keys),
                keys,
                "left_anti",
            )
            for i, path in enumerate(paths[:-1], 1)
        ]
        return reduce(DataFrame.unionByName, unchanged_dfs, reader.parquet(paths[-1]))

    def _recent_manifests(self, count: int) -> list[dict]:
        manifest_dir = f"{self.path}/{_MANIFEST_DIR}"
        names = files.list_directory(self.spark, manifest_dir)[-count:]
        return [
            json.loads(files.read_text(self.spark, f"{manifest_dir}/{name}"))
            for name in names
        ]

    def _last_manifest(self) -> dict:
        empty_manifest = {
            "version": -1,
            "partition_by": self.partition_by,
            "folders": {},
        }
        return next(iter(self._recent_manifests(1)), empty_manifest)

    def _begin(self, df: DataFrame, version: int | None) -> tuple[dict, dict]:
        """Validate a commit and return the previous manifest and a new one without ``folders``."""
        previous = self._last_manifest()
        version = previous["version"] + 1 if version is None else version
        if version <= previous["version"]:
            raise ValueError(
                f"Version {version} does not follow {previous['version']} at {self.path}"
            )
        if self.partition_by != previous["partition_by"]:
            raise ValueError(
                f"The table at {self.path} has partition_by={previous['partition_by']}"
            )
        schema = df.schema.jsonValue()
        return previous, {
            "version": version,
            "partition_by": self.partition_by,
            "schema": schema,
        }

    def _write(self, df: DataFrame, manifest: dict) -> str:
        """Write ``df`` to a new data directory and return the directory name."""
        data_dir = files.ManagedDirectory(
            self.spark, self.path, _version_prefix(manifest["version"])
        )
        self._written.append(data_dir)
        if self.partition_by is None:
            df.write.parquet(data_dir.path)
        else:
            # Partition by a copy of the column so the original stays in the data files and
            # partitions from different commits can be read as one table.
            output_df = df.withColumn("table_partition", col(self.partition_by))
            output_df.write.parquet(data_dir.path, partitionBy="table_partition")
        return data_dir.name

    def _publish(self, previous: dict, manifest: dict) -> None:
        path = f"{self.path}/{_MANIFEST_DIR}/{manifest['version']:012d}.json"
        files.publish_text(self.spark, path, json.dumps(manifest))
        referenced = _get_referenced_folders([previous, manifest])
        for data_dir in self._written:
            if data_dir.name not in referenced:
                data_dir.remove()
        self._written = [
            data_dir for data_dir in self._written if data_dir.name in referenced
        ]


def _version_prefix(version: int) -> str:
    return f"v{version:012d}"


def _get_referenced_folders(manifests: Sequence[dict]) -> set[str]:
    return {
        path.split("/")[0]
        for manifest in manifests
        for path in manifest["folders"].values()
    }
