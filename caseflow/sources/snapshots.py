"""Versioned outputs with atomic replacement.

Each version is written once to its own folder and never moved. ``manifest.json``, stored alongside those folders,
points to the current version, so a commit only replaces that one small file. A writer can therefore fail at any point:
readers see either the old version or the new one, and in-flight reads of the old version can continue.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import reduce
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caseflow.sources import files

MANIFEST = "manifest.json"
VERSION_PREFIX = "version-"

Manifest = dict[str, Any]


class IncompleteOutput(FileNotFoundError):
    """Raised when a required table is missing or only partially written."""


@dataclass(frozen=True)
class PendingVersion:
    """An uncommitted version that is not yet visible to readers.

    On commit, its metadata (``notes``) and the versions it references (``uses``) are recorded in the manifest.
    """

    name: str
    folder: str
    notes: Manifest = field(default_factory=dict)
    uses: set[str] = field(default_factory=set)


class VersionManager:
    """Creates and commits versions of the output at ``path``. Assumes a single writer.

    Versions created by this instance are deleted once they are abandoned or older than the previous version. Versions
    from other writers are left for their owner to clean up; :mod:`caseflow.sources.leftovers` lists them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        self._made: set[str] = set()

    def draft(self) -> PendingVersion:
        """Allocate a pending version with a unique folder path."""
        name = f"{VERSION_PREFIX}{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"
        self._made.add(name)
        return PendingVersion(name, f"{self._path}/{name}")

    def switch_to(self, pending: PendingVersion) -> None:
        """Commit a fully written pending version as the current one, without copying or moving data."""
        in_use = sorted({pending.name, *pending.uses})
        previous = find_manifest(self._spark, self._path).get("in_use", [])
        manifest = {
            "version": pending.name,
            "in_use": in_use,
            "previous": previous,
            **pending.notes,
        }
        files.replace_json(self._spark, f"{self._path}/{MANIFEST}", manifest)
        self._remove(self._made - {*in_use, *previous})

    @contextmanager
    def replacement(self) -> Iterator[PendingVersion]:
        """Yield a pending version, committing it on success and deleting it if the block raises."""
        pending = self.draft()
        try:
            yield pending
        except BaseException:
            self._remove({pending.name})
            raise
        self.switch_to(pending)

    def _remove(self, versions: set[str]) -> None:
        for version in versions:
            file_system, folder = files.resolve_path(
                self._spark, f"{self._path}/{version}"
            )
            file_system.delete(folder, True)
        self._made -= versions


def find_manifest(spark: SparkSession, path: str) -> Manifest:
    """Return an output's manifest, or an empty dict if it has no committed version."""
    return (
        files.read_json(spark, f"{path}/{MANIFEST}")
        if files.exists(spark, f"{path}/{MANIFEST}")
        else {}
    )


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Return an output's manifest, raising :class:`IncompleteOutput` if it has no committed version."""
    if manifest := find_manifest(spark, path):
        return manifest
    raise IncompleteOutput(f"{path} is missing or only partly written")


def get_current_folder(spark: SparkSession, path: str) -> str:
    """Return the current version's folder, or ``path`` itself if it is an unversioned file or folder."""
    manifest = find_manifest(spark, path)
    return f"{path}/{manifest['version']}" if manifest else path


def write_table(df: DataFrame, pending: PendingVersion, *partition_cols: str) -> int:
    """Write ``df`` to a pending version as Parquet and return the row count observed during the write."""
    observation = Observation()
    df.observe(observation, F.count("*").alias("n_rows")).write.partitionBy(
        list(partition_cols)
    ).parquet(pending.folder)
    pending.notes.update(
        data=pending.name, schema=df.schema.jsonValue(), **observation.get
    )
    return observation.get["n_rows"]


def write_snapshot(df: DataFrame, path: str) -> int:
    """Create or replace a Parquet table and return the number of rows written."""
    with VersionManager(df.sparkSession, path).replacement() as pending:
        return write_table(df, pending)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table pinned to its current version, regardless of when the DataFrame is evaluated."""
    manifest = read_manifest(spark, path)
    reader = spark.read.schema(StructType.fromJson(manifest["schema"]))
    if not manifest.get("partitions"):
        return reader.parquet(f"{path}/{manifest['data']}")

    def read_partitions(version: str) -> DataFrame:
        folders = (
            f"{path}/{version}/{name}"
            for name, owner in manifest["partitions"].items()
            if owner == version
        )
        return reader.option("basePath", f"{path}/{version}").parquet(*folders)

    return reduce(
        DataFrame.union,
        map(read_partitions, sorted(set(manifest["partitions"].values()))),
    )


def write_and_read_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Create or replace a Parquet table and read it back."""
    write_snapshot(df, path)
    return read_snapshot(df.sparkSession, path)


def replace_partitions(
    df: DataFrame, path: str, partition_col: str, also: Iterable = ()
) -> int:
    """Atomically overwrite the partitions present in ``df`` or listed in ``also``, leaving the rest unchanged.

    Each value gets its own folder, so ``partition_col`` must have low cardinality, such as a month column.
    Return the number of rows written.
    """
    spark = df.sparkSession
    dropped_partitions = {f"{partition_col}={value}" for value in also}
    with VersionManager(spark, path).replacement() as pending:
        n_rows = write_table(df, pending, partition_col)
        existing = find_manifest(spark, path).get("partitions", {})
        partitions = {
            name: version
            for name, version in existing.items()
            if unquote(name) not in dropped_partitions
        }
        partitions |= dict.fromkeys(
            files.list_names(spark, pending.folder), pending.name
        )
        pending.notes.update(partitions=partitions, n_rows=None)
        pending.uses.update(partitions.values())
    return n_rows


def write_if_absent(df: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    """Atomically write an unversioned Parquet folder unless a previous attempt already did, then read it back."""
    spark = df.sparkSession
    if not files.exists(spark, path):
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
        df.write.partitionBy(list(partition_cols)).parquet(temp_path)
        files.rename(spark, temp_path, path)
    if not files.exists(spark, f"{path}/_SUCCESS"):
        raise IncompleteOutput(f"{path} is only partly written")
    return spark.read.schema(df.schema).parquet(path)
