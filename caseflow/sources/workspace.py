"""Intermediate tables, stored in the cluster's shared checkpoint directory to survive executor loss."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from caseflow.session import session_settings
from caseflow.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
LOCAL_FOLDER_VARIABLE = "CASEFLOW_LOCAL_DIR"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_intermediates: ContextVar[list[str] | None] = ContextVar(
    "intermediate_tables", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to ``CASEFLOW_LOCAL_DIR`` in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir and sc.master.partition("[")[0] == "local":
        checkpoint_dir = os.environ.get(LOCAL_FOLDER_VARIABLE)
    if not checkpoint_dir:
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return checkpoint_dir


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Write ``df`` to an intermediate Parquet table and read it back.

    This truncates the lineage like a checkpoint while preserving column pruning and accurate size statistics.
    ``partition_cols`` come last in the result, and filters on them benefit from partition pruning.
    """
    return _write_and_clean_shuffle(
        df, new_intermediate_path(df.sparkSession), *partition_cols
    )


def keeping_only_result[**P](
    operator: Callable[P, DataFrame],
) -> Callable[P, DataFrame]:
    """Decorate a multi-pass operator to materialize its result and delete its intermediate tables."""

    @wraps(operator)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        spark = next(
            value for value in (*args, *kwargs.values()) if isinstance(value, DataFrame)
        ).sparkSession
        path = new_intermediate_path(spark)
        with discarding_intermediates(spark):
            return _write_and_clean_shuffle(operator(*args, **kwargs), path)

    return wrapper


@contextmanager
def discarding_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables :func:`materialize` created in the block. For jobs that end by writing their result."""
    scoped_paths: list[str] = []
    token = _scoped_intermediates.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_intermediates.reset(token)
        for path in scoped_paths:
            file_system, hadoop_path = files.resolve_path(spark, path)
            file_system.delete(hadoop_path, True)


def new_intermediate_path(spark: SparkSession) -> str:
    """Return a new intermediate table path, registered for cleanup by the enclosing :func:`discarding_intermediates`."""
    path = new_temp_path(spark, "intermediate")
    scoped_paths = _scoped_intermediates.get()
    if scoped_paths is not None:
        scoped_paths.append(path)
    return path


def _write_and_clean_shuffle(
    df: DataFrame, path: str, *partition_cols: str
) -> DataFrame:
    """Write ``df`` and read it back, deleting its shuffle files without waiting for garbage collection."""
    with session_settings(df.sparkSession, {_SHUFFLE_CLEANUP: "true"}):
        df.write.partitionBy(list(partition_cols)).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
