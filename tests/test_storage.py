"""Test intermediate tables, overwrites and merge-on-read tables, including interrupted writes."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from caseflow.sources import documents, files
from caseflow.sources.leftovers import find_superseded_folders
from caseflow.sources.maintained import MergeOnReadTable
from caseflow.sources.published import read_lines, write_lines
from caseflow.sources.snapshots import IncompleteOutput, read_snapshot
from caseflow.sources.workspace import (
    discarding_intermediates,
    keeping_only_result,
    materialize,
    get_checkpoint_dir,
)
from tests.support import make_df, collect_sorted


def test_intermediates_use_checkpoint_dir_and_cleanup_is_scoped_to_context(spark):
    def write_intermediate_file() -> Path:
        return Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)

    retained_file = write_intermediate_file()
    with discarding_intermediates(spark):
        discarded_file = write_intermediate_file()
    assert retained_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert retained_file.exists() and not discarded_file.exists()


def test_iterative_operator_retains_only_final_result(spark):
    @keeping_only_result
    def increment_ids(df):
        for _ in range(3):
            df = materialize(df.selectExpr("id + 1 AS id"))
        return df

    initial_entries = files.list_names(spark, get_checkpoint_dir(spark))
    assert collect_sorted(increment_ids(spark.range(1))) == [(3,)]
    assert (
        len(files.list_names(spark, get_checkpoint_dir(spark)))
        == len(initial_entries) + 1
    )


def test_cluster_without_checkpoint_dir_raises():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=sc))


def test_reading_incomplete_snapshot_raises(spark, tmp_path):
    with pytest.raises(IncompleteOutput):
        read_snapshot(spark, str(tmp_path))


def test_overwrite_removes_stale_partitions_even_in_dynamic_mode(
    spark, tmp_path, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for layer in ("old", "new"):
        size = write_lines(
            make_df("layer string, value string", [(layer, f"{layer} ñ")]),
            str(tmp_path),
            "layer",
        )
    assert collect_sorted(read_lines(spark, str(tmp_path))) == [("new ñ",)]
    assert (size.n_lines, size.n_bytes) == (1, 7)


def test_upserts_keep_latest_row_across_compactions_and_failures(spark, tmp_path):
    schema = "key int, value string"
    table = MergeOnReadTable(spark, str(tmp_path), schema, ["key"], folders_per_merge=2)
    assert collect_sorted(table.read()) == []
    for rows in (
        [(1, "a"), (2, "a")],
        [(1, "b")],
        [(3, "x")],
        [(2, "x")],
        [(2, None)],
        [(3, "y")],
        [(3, "c")],
    ):
        table.upsert(make_df(schema, rows), {"size": len(rows)})
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("value", F.raise_error("stopped").cast("string")),
            {"size": 99},
        )
    active_dirs = {
        Path(urlparse(file).path).parent for file in table.read().inputFiles()
    }
    assert len(active_dirs) == 3
    assert (
        set(map(Path, find_superseded_folders(spark, table.path)))
        == set(tmp_path.glob("rows-*")) - active_dirs
        != set()
    )
    assert collect_sorted(table.read()) == [(1, "b"), (2, None), (3, "c")]
    assert table.notes() == {"size": 1}


def test_committed_record_is_never_overwritten(spark, tmp_path):
    files.commit_json(spark, str(tmp_path), "1.json", {"name": "ñ"})
    with pytest.raises(FileExistsError):
        files.commit_json(spark, str(tmp_path), "1.json", {})
    assert files.list_names(spark, str(tmp_path)) == ["1.json"]
    assert files.read_json(spark, f"{tmp_path}/1.json") == {"name": "ñ"}
