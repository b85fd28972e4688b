"""Incrementally updated tables that must stay readable if an update fails partway through.

New rows are always written to a new folder, followed by a small JSON commit record listing the table's folders.
Superseded folders are never deleted here, because a reader may still be scanning them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.sources import files
from caseflow.sources.tables import empty_table

Record = dict[str, Any]

BUCKET = "bucket"


def repartition_by_bucket(df: DataFrame, bucket: Column) -> DataFrame:
    """Add the bucket column and rebalance on it, so partitioned writes avoid small files but split large buckets."""
    return df.withColumn(BUCKET, bucket).hint("rebalance", BUCKET)


@dataclass(frozen=True)
class CommitLog:
    """Single-writer log stored as a folder of numbered JSON records. Each record is committed atomically."""

    spark: SparkSession
    folder: str

    def records(self) -> list[Record]:
        """Return all records, oldest first."""
        return [self._read(name) for name in files.list_names(self.spark, self.folder)]

    def latest(self) -> Record:
        """Return the latest record, or an empty dict if the log is empty."""
        names = files.list_names(self.spark, self.folder)
        return self._read(names[-1]) if names else {}

    def append(self, record: Record) -> None:
        """Append a record with the next sequence number."""
        sequence_number = self.latest().get("number", 0) + 1
        files.commit_json(
            self.spark,
            self.folder,
            f"{sequence_number:012d}.json",
            {**record, "number": sequence_number},
        )

    def _read(self, name: str) -> Record:
        return files.read_json(self.spark, f"{self.folder}/{name}")


@dataclass(frozen=True)
class MergeOnReadTable:
    """A merge-on-read Parquet table with one row per key.

    An upsert writes only the incoming rows. Reads merge each key's rows using the aggregates in ``combine``, or keep
    the latest row by default. Folders with the same upsert count are compacted ``folders_per_merge`` at a time, which
    keeps the folder count low with only logarithmic write amplification. If ``bucket``, a low-cardinality expression
    over the keys, is set, the data is partitioned by it and key lookups scan only the matching buckets.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    combine: Sequence[Column] = ()
    folders_per_merge: int = 8
    bucket: Column | None = None

    def notes(self) -> Record:
        """Return the metadata stored with the latest commit, such as the writer's progress."""
        return self._journal.latest().get("notes", {})

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the table as of the latest commit, optionally filtered to the keys in ``only``."""
        return self._read(list(self._folders()), only)

    def replace(self, df: DataFrame, notes: Record | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._journal.append(
            {"folders": {self._write(df, version=1): 1}, "notes": notes or {}}
        )

    def upsert(self, df: DataFrame, notes: Record | None = None) -> None:
        """Upsert ``df``, which must contain at most one row per key."""
        folders = self._folders()
        version = sum(folders.values()) + 1
        folders[self._write(df, version)] = n_upserts = 1
        while (
            len(to_compact := [name for name, n in folders.items() if n == n_upserts])
            >= self.folders_per_merge
        ):
            n_upserts = sum(folders.pop(name) for name in to_compact)
            folders[self._write(self._read(to_compact), version)] = n_upserts
        self._journal.append({"folders": folders, "notes": notes or {}})

    @property
    def _journal(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/journal")

    def _folders(self) -> dict[str, int]:
        """Return the upsert count of each active data folder, keyed by folder name."""
        return self._journal.latest().get("folders", {})

    def _write(self, df: DataFrame, version: int) -> str:
        folder = f"rows-{uuid4().hex}"
        conformed_df = df.to(empty_table(self.spark, self.schema).schema)
        df = conformed_df.withColumn("_version", F.lit(version))
        writer = (
            df.write
            if self.bucket is None
            else repartition_by_bucket(df, self.bucket).write.partitionBy(BUCKET)
        )
        writer.parquet(f"{self.path}/{folder}")
        return folder

    def _read(self, folders: Sequence[str], only: DataFrame | None = None) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        if paths and only is not None and self.bucket is not None:
            partitions = {
                f"{BUCKET}={row[0]}"
                for row in only.select(self.bucket).distinct().collect()
            }
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in partitions & {*files.list_names(self.spark, path)}
            ]
        if not paths:
            return empty_table(self.spark, self.schema)
        df = self.spark.read.schema(f"{self.schema}, _version int").parquet(
            *paths, recursiveFileLookup=True
        )
        columns = df.drop("_version").columns
        if only is not None:
            df = df.join(
                only.select(*self.keys).distinct(), list(self.keys), "left_semi"
            )
        if len(folders) == 1:
            return df.select(*columns)
        if self.combine:
            return df.groupBy(*self.keys).agg(*self.combine).select(*columns)
        return (
            df.groupBy(*self.keys)
            .agg(F.max_by(F.struct(*columns), "_version").alias("_row"))
            .select("_row.*")
        )
