"""Tests for the weekly refresh and dashboard export. All personal names are fictitious."""

import json
import shutil
from pathlib import Path

import pytest

from caseflow import cli
from caseflow.plans import dashboard, loads, marts
from caseflow.plans.refresh import Stage, refresh, weekly_refresh
from caseflow.session import create_isolated_session
from caseflow.settings import PERSONAL_COLUMNS, REPORT_TIME
from caseflow.sources.documents import LINES_SCHEMA, Export
from caseflow.sources.layers import GOLD, Layers
from caseflow.sources.snapshots import IncompleteOutput
from tests.support import (
    ts,
    read_published_json,
    make_df,
    physical_plan,
    read_stored_bytes,
    make_task,
    collect_sorted,
    write_inputs,
)

TABLES = {
    "permit_tasks": [
        make_task(
            1,
            name="Auto de inicio",
            latitud="6.25",
            longitud="-75.5",
            tercero="Beto Ficticio",
        ),
        make_task(
            2,
            name="Firmas",
            funcionario="Ana Pruebez",
            finalizatarea=None,
            municipio="peñón",
        ),
        make_task(3, case=2, name='di "sí"\nya\\'),
    ],
    "signers": [("Ana Pruebez", 1, "Firmantes")],
}
DUPLICATE_DAYS_OFF = [{"id_nolaboral": n, "d_dia": ts("2024-01-01")} for n in (1, 2)]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("data"), **TABLES)


@pytest.fixture(scope="module")
def finished(spark, data_dir, tmp_path_factory) -> Path:
    out_dir = tmp_path_factory.mktemp("out")
    assert (
        refresh(spark, data_dir, str(out_dir), REPORT_TIME, ingest=" Sí").reached
        is Stage.EXPORT
    )
    return out_dir


def section(out_dir: Path, document: str, name: str) -> list[str]:
    data_subdir = json.loads((out_dir / "dashboard" / "manifest.json").read_text())[
        "data"
    ]
    parts = (
        out_dir / "dashboard" / data_subdir / f"document={document}" / f"section={name}"
    ).rglob("part-*")
    return sorted(
        line for part in parts for line in part.read_text(encoding="utf-8").splitlines()
    )


def get_mtimes(folder: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


def test_documents_are_compact_json_with_explicit_nulls_and_unescaped_unicode(finished):
    assert section(finished, "tramites", "t") == [
        "[1,0,0,null,null,null,2,2,2.00,0.20,6.25,-75.5,0]",
        "[2,1,1,null,null,null,1,0,null,null,null,null,null]",
    ]
    assert section(finished, "tramites", "m") == ['[0,"Peñón"]', '[1,"Sin municipio"]']
    assert section(finished, "tramites", "kpis") == [
        '{"n":2,"gps":1,"mun":2,"avg_d":0.20,"avg_h":2.00,"nt":3,"ng":1}'
    ]
    assert section(finished, "tramites", "g") == section(finished, "tareas", "g")
    assert section(finished, "tareas", "x")[1] == (
        '{"id":2,"from":1,"x":[[3,2,"2024-01-10 08:00","2024-01-10 10:00",2.00,0.20,1,0,null,0,null]]}'
    )
    assert json.loads(*section(finished, "tramites", "header")).keys() == {
        "ts",
        "src",
        "nota_geo",
    }
    groups = [json.loads(line) for line in section(finished, "tramites", "grupos")]
    assert [(group["i"], group["g"], group["ah"]) for group in groups] == [
        (0, "Firmantes", None),
        (1, "Sin grupo", 2),
    ]


def test_export_round_trips_case_cards_and_task_history(spark, data_dir, finished):
    export = Export.read(spark, f"{finished}/dashboard")
    assert collect_sorted(export.case_cards()) == collect_sorted(
        dashboard.case_cards(spark, data_dir)
    )
    assert collect_sorted(export.history()) == collect_sorted(
        dashboard.task_history(spark, data_dir)
    )


def test_history_lengths_are_computed_without_json_parsing(spark):
    step = '[1,0,"2024-01-10 08:00",null,2.00,0.20,1,0,null,0,null]'
    chunks = [(-7, 1, 1_000), (-7, 1_001, 2), (2**63 - 1, 1, 1), ("null", 1, 3)]
    lines = [
        f'{{"id":{case},"from":{first},"x":[{",".join([step] * count)}]}}'
        for case, first, count in chunks
    ]
    lengths = Export(
        make_df(LINES_SCHEMA, [(line, "tareas", "x", 0) for line in lines])
    ).history_lengths()
    assert collect_sorted(lengths) == [(None, 3), (-7, 1_002), (2**63 - 1, 1)]
    assert "json" not in physical_plan(lengths).lower()


def test_report_includes_all_sections_and_warns_on_large_export(
    spark, finished, caplog
):
    report = Export.read(spark, f"{finished}/dashboard").report(warn_bytes=100)
    sizes = {
        (document, name): (entries, size)
        for document, name, entries, size in collect_sorted(report)
    }
    assert len(sizes) == 15
    assert sizes["tramites", "c"] == (0, 0)
    assert sizes["tareas", "x"] == (
        3,
        sum(len(line) + 1 for line in section(finished, "tareas", "x")),
    )
    assert "more than a browser" in caplog.text


def test_case_history_shard_can_be_located_from_manifest(finished):
    (layout,) = read_published_json(
        finished / "dashboard", "document=tareas/section=layout/shard=0"
    )
    lines = read_published_json(
        finished / "dashboard",
        f"document=tareas/section=x/shard={1 % layout['shards']}",
    )
    assert [len(line["x"]) for line in lines if line["id"] == 1] == [2]


def test_cases_payload_includes_task_only_labels(spark, data_dir, finished, tmp_path):
    dashboard.export_cases_payload(spark, data_dir, str(tmp_path))
    labels = collect_sorted(
        Export.read(spark, f"{tmp_path}/cases_payload").dictionaries("tramites")
    )
    assert labels == collect_sorted(
        Export.read(spark, f"{finished}/dashboard").dictionaries("tramites")
    )
    assert ("a", 0, "Sin agrupación") in labels


def test_registered_gold_tables_are_visible_to_other_sessions(spark, finished):
    for _ in range(2):
        Layers(spark, str(finished), stored=(GOLD,)).register()
    assert collect_sorted(
        create_isolated_session(spark).table("gold.case_mart"), "tramite_id"
    ) == [(1,), (2,)]


def test_catalog_describes_all_relations_without_pii_columns(spark, data_dir):
    catalog = marts.catalog_layers(spark, data_dir, prefix="trial_")
    columns = {
        (relation, name): tuple(rest)
        for relation, name, *rest in collect_sorted(catalog)
    }
    assert columns["permit_tasks", "finalizatarea"] == ("bronze", "timestamp_ntz", 3, 1)
    assert columns["nonworking_days", "d_dia"] == ("bronze", "date", 0, 0)
    assert columns["timed_tasks", "horas_habiles"] == ("silver", "decimal(18,4)", 3, 1)
    assert columns["case_mart", "latitud"] == ("gold", "double", 2, 1)
    assert len({relation for relation, _ in columns}) == 7
    assert not {name for _, name in columns} & set(PERSONAL_COLUMNS)
    assert not any(
        table.isTemporary
        for table in create_isolated_session(spark).catalog.listTables("trial_gold")
    )


def test_output_contains_no_pii(finished):
    output_bytes = read_stored_bytes(finished)
    assert b"firmantes" in output_bytes
    assert not any(
        word in output_bytes
        for word in (b"pruebez", b"ficticio", b"funcionario", b"tercero")
    )


def test_failed_check_leaves_gold_and_previous_export_unchanged(
    spark, finished, tmp_path
):
    out_dir = shutil.copytree(finished, tmp_path / "out")
    mtimes_before = get_mtimes(out_dir / "dashboard"), get_mtimes(out_dir / "gold")
    invalid_data_dir = write_inputs(
        tmp_path / "data", **TABLES, nonworking_days=DUPLICATE_DAYS_OFF
    )
    assert weekly_refresh(spark, invalid_data_dir, str(out_dir)).isEmpty()
    assert (
        get_mtimes(out_dir / "dashboard"),
        get_mtimes(out_dir / "gold"),
    ) == mtimes_before
    assert cli.main(["refresh", invalid_data_dir, str(out_dir)]) == 1


def test_stopped_run_resumes_from_bronze_without_raw_tables(
    spark, data_dir, finished, tmp_path
):
    out_dir = tmp_path / "out"
    refresh(
        spark, data_dir, str(out_dir), REPORT_TIME, ingest=True, stop_after=Stage.SILVER
    )
    assert not (out_dir / "gold").exists()
    bronze_mtimes = get_mtimes(out_dir / "bronze")
    refresh(
        spark,
        write_inputs(tmp_path / "nothing"),
        str(out_dir),
        REPORT_TIME,
        ingest="no",
    )
    assert get_mtimes(out_dir / "bronze") == bronze_mtimes
    for document, name in (("tramites", "grupos"), ("tramites", "t"), ("tareas", "x")):
        assert section(out_dir, document, name) == section(finished, document, name)


def test_missing_or_partially_loaded_bronze_raises(
    spark, data_dir, finished, tmp_path, monkeypatch
):
    with pytest.raises(IncompleteOutput, match="ingest on"):
        refresh(spark, data_dir, str(tmp_path / "new"), REPORT_TIME)

    def raise_interrupted(*_):
        raise InterruptedError

    out_dir = str(shutil.copytree(finished, tmp_path / "out"))
    monkeypatch.setattr(loads, "store_group_map", raise_interrupted)
    with pytest.raises(InterruptedError):
        refresh(spark, data_dir, out_dir, REPORT_TIME, ingest=True)
    with pytest.raises(IncompleteOutput, match="ingest on"):
        refresh(spark, data_dir, out_dir, REPORT_TIME)


def test_cli_lists_and_runs_jobs(spark, data_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "case_mart" in capsys.readouterr().out
    assert (
        cli.main(
            [
                "run",
                "timed_tasks",
                data_dir,
                "--now",
                "2024-01-10T09:00",
                "--save",
                f"{tmp_path}/result",
            ]
        )
        == 0
    )
    assert (
        collect_sorted(
            spark.read.parquet(f"{tmp_path}/result"), "horas_habiles_hasta_hoy"
        )
        == [(1,)] * 3
    )
    with pytest.raises(SystemExit, match="does not take now"):
        cli.main(["run", "text_keys", data_dir, "--now", "2024-01-10"])
