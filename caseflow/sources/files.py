"""Helpers for small metadata files and folder listings on any Hadoop file system configured in Spark."""

import json
from contextlib import closing
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_HDFS_SCHEMES = ("hdfs", "viewfs", "webhdfs", "swebhdfs")


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as required by the catalog."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder to ``new_path``, which must not already exist."""
    file_system, target = resolve_path(spark, new_path)
    if file_system.exists(target) or not file_system.rename(
        resolve_path(spark, path)[1], target
    ):
        raise FileExistsError(f"could not move {path} to {new_path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if the folder is missing."""
    file_system, hadoop_path = resolve_path(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    names = (entry.getPath().getName() for entry in entries)
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    file_system, hadoop_path = resolve_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_bytes(spark, path))


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Create or overwrite a small file with compact UTF-8 JSON."""
    _write(*resolve_path(spark, path), content)


def replace_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create or replace a small JSON file, so readers see either the old or the new content in full.

    On local disks and HDFS, a temp file is renamed over the target. Object store writes are already atomic.
    """
    file_system, target = resolve_path(spark, path)
    temp_path = target.suffix(f".draft-{uuid4().hex}")
    hadoop = spark._jvm.org.apache.hadoop.fs
    scheme = file_system.getUri().getScheme()
    if scheme == "file":
        # Use the raw file system to avoid a checksum file, which would need a second rename.
        _write(file_system.getRawFileSystem(), temp_path, content)
        if not file_system.getRawFileSystem().rename(temp_path, target):
            raise OSError(f"could not replace {path}")
    elif scheme in _HDFS_SCHEMES:
        _write(file_system, temp_path, content)
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(
            file_system.getUri(), file_system.getConf()
        ).rename(temp_path, target, options)
    else:
        _write(file_system, target, content)


def commit_json(spark: SparkSession, folder: str, name: str, content: Any) -> None:
    """Atomically add a new JSON file to a folder, so readers never see a partial write."""
    temp_path = f"{folder}/_draft-{uuid4().hex}"
    write_json(spark, temp_path, content)
    rename(spark, temp_path, f"{folder}/{name}")


def _write(file_system: JavaObject, hadoop_path: JavaObject, content: Any) -> None:
    text = json.dumps(
        content, ensure_ascii=False, allow_nan=False, separators=(",", ":")
    )
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())
