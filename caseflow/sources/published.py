"""Publish text files for a static site. Browsers cannot list folders, so a manifest indexes every file.

``manifest.json`` holds the current ``data`` folder and a list of ``files`` sorted by ``path``, each with its size in
``bytes``. All paths are relative to the manifest. Long lists are paginated: executors write JSON Lines index pages,
and the manifest lists those instead, with the ``first`` and ``last`` path that each covers. Long lists of pages are
paginated recursively. This keeps the manifest small, and locating a file takes only a few requests at any scale.
"""

import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import count
from math import ceil
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from caseflow.sources import files
from caseflow.sources.snapshots import (
    PendingVersion,
    IncompleteOutput,
    Manifest,
    VersionManager,
    read_manifest,
)

ENTRIES_PER_PAGE = 1_000

# ``n_bytes`` is the total size of the data indexed by a page. Data file entries have only ``path`` and ``bytes``.
_MANIFEST_ENTRY_SCHEMA = (
    "path string, bytes bigint, first string, last string, n_bytes bigint"
)


@dataclass(frozen=True)
class TextSize:
    """Number of lines and bytes written."""

    n_lines: int
    n_bytes: int


def write_lines(
    df: DataFrame,
    path: str,
    *partition_cols: str,
    lines_per_file: int = 0,
    notes: Mapping[str, Any] | None = None,
) -> TextSize:
    """Create or replace a set of UTF-8 text files from the ``value`` column, adding ``notes`` to the manifest.

    The new version is committed only if the total size of its files matches the number of bytes written.
    """
    observation = Observation()
    n_bytes = F.coalesce(F.sum(F.octet_length("value") + 1), F.lit(0))
    observed_df = df.observe(
        observation, F.count("*").alias("n_lines"), n_bytes.alias("n_bytes")
    )
    with VersionManager(df.sparkSession, path).replacement() as pending:
        _create_writer(observed_df, lines_per_file).partitionBy(
            list(partition_cols)
        ).text(f"{pending.folder}/data")
        size = TextSize(**observation.get)
        entries = _top_entries(df.sparkSession, pending)
        if (
            stored_bytes := sum(
                entry.get("n_bytes", entry["bytes"]) for entry in entries
            )
        ) != size.n_bytes:
            raise IncompleteOutput(
                f"{size.n_bytes} bytes were written to {path}, but its files hold {stored_bytes}"
            )
        pending.notes.update(
            notes or {},
            data=f"{pending.name}/data",
            n_bytes=size.n_bytes,
            files=entries,
        )
    return size


def get_data_folder(spark: SparkSession, path: str) -> str:
    """Return the data folder of the current version."""
    return f"{path}/{read_manifest(spark, path)['data']}"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines of the current version into the ``value`` column."""
    return spark.read.option("recursiveFileLookup", True).text(
        get_data_folder(spark, path)
    )


def list_manifest_files(
    spark: SparkSession, path: str, manifest: Manifest, folder: str = ""
) -> Iterator[str]:
    """List the data files under ``folder`` as a browser client would, reading only the index pages that cover it."""
    prefix = f"{manifest['data']}/{folder}".removesuffix("/") + "/"

    def walk_entries(entries: list[dict]) -> Iterator[str]:
        for entry in entries:
            if "first" not in entry:
                yield from [entry["path"]] if entry["path"].startswith(prefix) else []
            elif entry["first"][: len(prefix)] <= prefix <= entry["last"]:
                page = files.read_bytes(spark, f"{path}/{entry['path']}")
                yield from walk_entries(
                    [json.loads(line) for line in page.splitlines()]
                )

    return walk_entries(manifest["files"])


def _top_entries(spark: SparkSession, draft: PendingVersion) -> list[dict]:
    """List a pending version's files on the executors and paginate until the top-level entries fit in the manifest."""

    def to_relative_path(path: str) -> Column:
        return F.concat(
            F.lit(f"{draft.name}/"), F.substring_index(path, f"/{draft.name}/", -1)
        ).alias("path")

    def scan_files(folder: str) -> DataFrame:
        df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(f"{draft.folder}/{folder}")
        )
        return df.select(
            to_relative_path("path"), F.col("length").alias("bytes"), "content"
        )

    entries_df = scan_files("data").drop("content")
    sort_col = "path"
    for level in count(1):
        top_entries = entries_df.orderBy(sort_col).take(ENTRIES_PER_PAGE + 1)
        if len(top_entries) <= ENTRIES_PER_PAGE:
            return [entry.asDict() for entry in top_entries]
        # Each task writes up to about ENTRIES_PER_PAGE pages, so nearly all pages are full.
        partitioned_df = entries_df.repartitionByRange(
            ceil(entries_df.count() / ENTRIES_PER_PAGE**2), sort_col
        )
        _create_writer(
            partitioned_df.sortWithinPartitions(sort_col), ENTRIES_PER_PAGE
        ).json(f"{draft.folder}/pages/{level}")
        lines = F.explode(
            F.split(F.rtrim(F.col("content").cast("string"), F.lit("\n")), "\n")
        ).alias("line")
        page_lines_df = scan_files(f"pages/{level}").select("path", "bytes", lines)
        sort_col = "first"
        by_page = page_lines_df.withColumn(
            "it", F.from_json("line", _MANIFEST_ENTRY_SCHEMA)
        ).groupBy("path", "bytes")
        entries_df = by_page.agg(
            F.min(F.coalesce("it.first", "it.path")).alias("first"),
            F.max(F.coalesce("it.last", "it.path")).alias("last"),
            F.sum(F.coalesce("it.n_bytes", "it.bytes")).alias("n_bytes"),
        )


def _create_writer(df: DataFrame, rows_per_file: int) -> DataFrameWriter:
    """Create a writer that limits rows per file and skips the ``_SUCCESS`` marker.

    The manifest already signals completion and would not list the marker file.
    """
    return df.write.option("maxRecordsPerFile", rows_per_file).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
