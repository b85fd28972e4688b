"""Test the published site files as a browser client would read them."""

import json
import shutil
from collections import Counter
from pathlib import Path

import pytest

from caseflow.plans import maps, site
from caseflow.plans.definitions import load_definition
from caseflow.sources.documents import LINES_SCHEMA, Export
from tests.support import (
    ts,
    read_published_json,
    make_df,
    run_sql,
    read_stored_bytes,
    make_task,
    collect_sorted,
    write_inputs,
)


@pytest.fixture(scope="module")
def out_dir(spark, small_data, tmp_path_factory) -> Path:
    directory = tmp_path_factory.mktemp("out")
    site.publish_site(spark, small_data, str(directory))
    return directory


def test_copied_site_matches_individual_job_outputs(
    spark, small_data, out_dir, tmp_path
):
    copy_dir = shutil.copytree(out_dir / "site", tmp_path / "elsewhere")
    steps = sorted(
        run_sql(small_data, load_definition("task_history")).to_pylist(),
        key=lambda step: step["step_no"],
    )
    cards = run_sql(small_data, load_definition("case_cards")).to_pylist()
    expected = {
        ("tramites", card["tramite_id"]): (card["municipio"], 1) for card in cards
    }
    expected |= {
        ("tareas", step["tramite_id"]): (step["nombre"], step["step_no"])
        for step in steps
    }
    for row in maps.publish_polygon_layers(spark, small_data).collect():
        name = json.loads(row.properties).get(
            "MpNombre" if row.layer == "municipality" else "MUNICIPIO"
        )
        expected[row.layer, row.fid] = name, sum(map(len, row.coords))
    for row in maps.publish_river_layer(spark, small_data).collect():
        expected["river", row.fid] = row.n_quebrada, sum(map(len, row.coords))
    for row in maps.publish_river_labels(spark, small_data).collect():
        expected["river_labels", row.fid] = row.n_quebrada, 1
    items = collect_sorted(site.read_site_items(spark, str(copy_dir)))
    assert [item[:4] for item in items] == sorted(
        (*key, *value) for key, value in expected.items()
    )
    assert len(Counter(item[0] for item in items)) == 6
    assert all((copy_dir / item[4]).is_file() for item in items)


def test_history_items_parse_only_last_task(spark):
    def make_history_line(
        case_id: int, first_step: int, *name_codes: int | None
    ) -> tuple:
        tasks = [
            [1, code, "2024-01-10 08:00", None, 2, 0.2, 1, 0, None, 0, None]
            for code in name_codes
        ]
        return (
            json.dumps(
                {"id": case_id, "from": first_step, "x": tasks}, separators=(",", ":")
            ),
            "tareas",
            "x",
            0,
            "file",
        )

    labels = [
        (f'[{code},"{label}"]', "tareas", "n", 0, "file")
        for code, label in enumerate(["Abrir", "Cerrar"])
    ]
    lines = [
        make_history_line(7, 10_001, 0, 1),
        make_history_line(7, 9_001, 1, 0, 0),
        make_history_line(8, 1, 1, None),
        *labels,
    ]
    items_df = site._history_items(
        Export(make_df(f"{LINES_SCHEMA}, file_path string", lines))
    )
    assert collect_sorted(items_df, "item_id", "label", "n_entries") == [
        (7, "Cerrar", 5),
        (8, None, 2),
    ]
    assert "StructField(x," not in items_df._jdf.queryExecution().analyzed().toString()


def test_manifest_lists_all_file_sizes_and_resolves_history_shard(out_dir):
    root = out_dir / "site"
    manifest = json.loads((root / "manifest.json").read_text())
    file_sizes = {
        str(path.relative_to(root)): path.stat().st_size
        for path in root.glob("*/**/[!.]*")
        if path.is_file()
    }
    assert {entry["path"]: entry["bytes"] for entry in manifest["files"]} == file_sizes
    assert manifest["n_bytes"] == sum(file_sizes.values())
    assert len(read_published_json(root, manifest["datasets"]["bounds"])) == 3
    case_id, *_ = read_published_json(
        root, f"{manifest['datasets']['tramites']}/section=t"
    )[0]
    shard_dir = manifest["history"]["folder"].replace(
        "{id % shards}", str(case_id % manifest["history"]["shards"])
    )
    assert any(line["id"] == case_id for line in read_published_json(root, shard_dir))
    assert b"funcionario" not in read_stored_bytes(root)


def test_failed_quality_check_preserves_previous_release(spark, out_dir, tmp_path):
    copy_dir = shutil.copytree(out_dir, tmp_path / "out")
    duplicate_holidays = [
        {"id_nolaboral": holiday_id, "d_dia": ts("2024-01-01")} for holiday_id in (1, 2)
    ]
    invalid_data_dir = write_inputs(
        tmp_path / "data",
        permit_tasks=[make_task(1)],
        nonworking_days=duplicate_holidays,
    )
    assert site.publish_site(spark, invalid_data_dir, str(copy_dir)).isEmpty()
    assert (copy_dir / "site/manifest.json").read_bytes() == (
        out_dir / "site/manifest.json"
    ).read_bytes()
    assert len(list((copy_dir / "site").glob("version-*"))) == 1
