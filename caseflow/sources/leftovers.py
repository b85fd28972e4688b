"""Find versions superseded by later runs. They are listed but not deleted, since they may still have active readers."""

from collections.abc import Iterator

from pyspark.sql import SparkSession

from caseflow.sources import files
from caseflow.sources.maintained import CommitLog
from caseflow.sources.snapshots import VERSION_PREFIX, find_manifest


def find_superseded_folders(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the folders under ``folder`` that no current or previous version references.

    Only call this while no job is writing to ``folder``.
    """
    file_system, hadoop_path = files.resolve_path(spark, folder)
    if not file_system.isDirectory(hadoop_path) or files.exists(
        spark, f"{folder}/_SUCCESS"
    ):
        return
    manifest = find_manifest(spark, folder)
    commit = CommitLog(spark, f"{folder}/journal").latest()
    in_use = {
        *manifest.get("in_use", ()),
        *manifest.get("previous", ()),
        *commit.get("folders", ()),
    }
    in_use.add((commit.get("current") or {}).get("folder"))
    for name in files.list_names(spark, folder):
        if name.startswith(
            (VERSION_PREFIX, "rows-", "marts-") if commit else VERSION_PREFIX
        ):
            yield from [] if name in in_use else [f"{folder}/{name}"]
        elif not (manifest or commit):
            yield from find_superseded_folders(spark, f"{folder}/{name}")
