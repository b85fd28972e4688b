"""Tests for atomic version switching and paginated manifests that index any number of files."""

import json
import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from caseflow.session import create_isolated_session
from caseflow.sources import files, published
from caseflow.sources.layers import register_table
from caseflow.sources.leftovers import find_superseded_folders
from caseflow.sources.published import list_manifest_files, read_lines, write_lines
from caseflow.sources.snapshots import (
    IncompleteOutput,
    VersionManager,
    read_manifest,
    read_snapshot,
    replace_partitions,
    write_and_read_snapshot,
    write_table,
)
from tests.support import read_published_json, make_df, collect_sorted


class SimulatedCrash(BaseException):
    """Simulates the writer process being killed."""


@pytest.mark.parametrize(
    "written",
    ["", '{"version":"ver', None],
    ids=["at once", "halfway", "before the rename"],
)
def test_crash_during_version_switch_preserves_previous_version(
    spark, tmp_path, monkeypatch, written
):
    def write_and_crash(_, handle, content):
        Path(handle.toUri().getPath()).write_text(
            json.dumps(content) if written is None else written
        )
        raise SimulatedCrash

    write_and_read_snapshot(spark.range(1), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "_write", write_and_crash)
        write_and_read_snapshot(spark.range(2), str(tmp_path))
    assert collect_sorted(read_snapshot(spark, str(tmp_path))) == [(0,)]
    assert write_and_read_snapshot(spark.range(3), str(tmp_path)).count() == 3


def test_version_switch_is_atomic_and_does_not_move_data_files(spark, tmp_path):
    version_manager = VersionManager(spark, str(tmp_path))
    manifest_path = tmp_path / "manifest.json"
    with version_manager.replacement() as draft:
        write_table(spark.range(5), draft)
        inodes = {path: path.stat().st_ino for path in Path(draft.folder).iterdir()}
    with ThreadPoolExecutor() as pool:
        switch_future = pool.submit(
            lambda: [version_manager.switch_to(draft) for _ in range(25)]
        )
        while not switch_future.done():
            assert json.loads(manifest_path.read_text())["n_rows"] == 5
    assert len(switch_future.result()) == 25
    assert {path: path.stat().st_ino for path in inodes} == inodes


def test_writer_deletes_only_its_own_old_and_uncommitted_versions(spark, tmp_path):
    write_and_read_snapshot(spark.range(1), str(tmp_path))
    (other_writer_dir,), version_manager, version_names = (
        tmp_path.glob("version-*"),
        VersionManager(spark, str(tmp_path)),
        [],
    )
    for _ in range(3):
        Path(version_manager.draft().folder).mkdir()
        with version_manager.replacement() as draft:
            Path(draft.folder).mkdir()
        version_names.append(draft.name)
    assert {path.name for path in tmp_path.glob("version-*")} == {
        other_writer_dir.name,
        *version_names[-2:],
    }
    assert list(find_superseded_folders(spark, str(tmp_path))) == [
        str(other_writer_dir)
    ]


def test_replace_partitions_overwrites_targets_together_and_preserves_others(
    spark, tmp_path
):
    def replace_and_collect(
        rows: list[tuple], extra_partitions: tuple = ()
    ) -> list[tuple]:
        replace_partitions(
            make_df("value int, part string", rows),
            str(tmp_path),
            "part",
            extra_partitions,
        )
        return collect_sorted(read_snapshot(spark, str(tmp_path)))

    assert replace_and_collect([]) == []
    replace_and_collect([(1, "a"), (2, "b: c"), (3, "d")])
    old_snapshot_df = read_snapshot(spark, str(tmp_path))
    replace_and_collect([(4, "a")])
    assert replace_and_collect([(5, "a")], extra_partitions=("b: c",)) == [
        (3, "d"),
        (5, "a"),
    ]
    assert old_snapshot_df.count() == 3
    assert all(
        not list(Path(folder).rglob("*.parquet"))
        for folder in find_superseded_folders(spark, str(tmp_path))
    )


def test_registered_table_exposes_latest_version_to_existing_session(spark, tmp_path):
    other_session = create_isolated_session(spark)
    for df in make_df("A int", [(1,)]), make_df("A int, B string", [(2, "x")]):
        write_and_read_snapshot(df, f"{tmp_path}/a table")
        register_table(spark, "switching", "numbers", f"{tmp_path}/a table")
        assert collect_sorted(
            other_session.sql("SELECT * FROM switching.numbers")
        ) == collect_sorted(df)
    assert other_session.table("switching.numbers").columns == ["a", "b"]


def test_paginated_manifest_indexes_all_files_and_limits_fetches_per_tile(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(published, "ENTRIES_PER_PAGE", 3)
    lines_df = spark.range(60, numPartitions=1).selectExpr(
        "id % 20 AS tile", "string(id) AS value"
    )
    write_lines(lines_df, f"{tmp_path}/tiles", "tile", lines_per_file=2)
    root = shutil.copytree(tmp_path / "tiles", tmp_path / "copy")
    manifest = read_manifest(spark, str(root))

    def get_indexed_sizes(entries: list[dict]) -> dict[str, int]:
        assert len(entries) <= 3
        pages = (
            (root / entry["path"]).read_text().splitlines()
            for entry in entries
            if "first" in entry
        )
        child_sizes = (
            get_indexed_sizes([json.loads(line) for line in page]) for page in pages
        )
        return {entry["path"]: entry["bytes"] for entry in entries} | {
            k: v for sizes in child_sizes for k, v in sizes.items()
        }

    stored_sizes = {
        str(path.relative_to(root)): path.stat().st_size
        for path in root.glob("*/**/[!.]*")
        if path.is_file()
    }
    assert get_indexed_sizes(manifest["files"]) == stored_sizes
    assert len(list(list_manifest_files(spark, str(root), manifest))) == 40

    fetches = []
    original_read_bytes = files.read_bytes
    monkeypatch.setattr(
        files,
        "read_bytes",
        lambda *args: fetches.append(args) or original_read_bytes(*args),
    )
    assert sorted(read_published_json(root, "tile=1")) == [1, 21, 41]
    assert len(fetches) <= 6


def test_truncated_output_is_not_published(spark, tmp_path, monkeypatch):
    def truncate_file_and_list_entries(session, draft):
        next(
            path for path in Path(draft.folder).rglob("part-*") if path.stat().st_size
        ).write_text("x")
        return original_top_entries(session, draft)

    write_lines(make_df("value string", [("old",)]), str(tmp_path))
    original_top_entries = published._top_entries
    monkeypatch.setattr(published, "_top_entries", truncate_file_and_list_entries)
    with pytest.raises(IncompleteOutput, match="4 bytes were written"):
        write_lines(make_df("value string", [("new",)]), str(tmp_path))
    assert collect_sorted(read_lines(spark, str(tmp_path))) == [("old",)]
