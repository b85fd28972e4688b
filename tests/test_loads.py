"""Tests for ingesting source files into the bronze layer. All names and malformed values are synthetic."""

import json
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from caseflow import cli
from caseflow.functions.projection import RIVER_GRID
from caseflow.operators.staging import stage_tasks
from caseflow.plans import loads, marts
from caseflow.plans.imports import WrongCrs, import_table
from caseflow.sources.tables import read_table
from tests.support import ts, make_df, collect_sorted, write_inputs


@pytest.mark.parametrize(
    "job", [loads.load_calendar, loads.load_task_extract, loads.build_group_map]
)
def test_missing_input_raises(spark, tmp_path, job):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        job(spark, str(tmp_path))


def cells(*extract_ids: int, **values: str) -> list[dict]:
    return [
        {"fila": n, "extract_id": extract_id, **values}
        for n, extract_id in enumerate(extract_ids)
    ]


def test_row_counts_reconcile_when_reloaded_extract_is_empty(spark, tmp_path):
    file_ts = ts("2026-01-01")
    out_dir = str(tmp_path / "out")
    files = [
        (1, "a.csv", file_ts, file_ts, ["tercero", "Orden", "CodFuncionario"]),
        (2, "b.csv", file_ts, file_ts, []),
    ]

    def reconcile(name: str, rows: list[dict]) -> list[tuple]:
        data_dir = write_inputs(tmp_path / name, extract_files=files, extract_rows=rows)
        return collect_sorted(loads.reconcile_loads(spark, data_dir, out_dir))

    assert reconcile("first", cells(1, 2, 2, 3)) == [
        (1, 1, 1, 1, "CODFUNCIONARIO,TERCERO", True),
        (2, 2, 2, 2, "", True),
    ]
    assert reconcile("second", cells(1, 1)) == [
        (1, 2, 2, 2, "CODFUNCIONARIO,TERCERO", True),
        (2, 0, 0, 0, "", True),
    ]


def test_staging_parses_dates_stored_as_strings(spark):
    staged = stage_tasks(
        make_df(
            "extract_rows", cells(1, iniciatarea="45301.5", finalizatarea="pendiente")
        )
    )
    assert collect_sorted(staged, "fecha_inicia_tarea", "fecha_finaliza_tarea") == [
        (ts("2024-01-10 12:00"), None)
    ]


def test_imports_csv_and_geojson_as_input_tables(spark, tmp_path):
    line = {"type": "LineString", "coordinates": [[0, 1], [2_000, 3]]}
    exports = {
        "permit_tasks": "ORDEN,CodTramite,TAREA,INICIATAREA,FINALIZATAREA,NOTA\n"
        "2.0,7,Auto de inicio,45289.5,2024-01-02 08:30,x\n1,7,Recibir,,,\n",
        "nonworking_days": "ID_NOLABORAL,D_DIA,WEEKDAY_NUM\n1,2024-01-01,1\n",
        "river_shapes": json.dumps(
            {"features": [{"properties": {"RIO": 1.0}, "geometry": line}, {}]}
        ),
    }
    data_dir = str(tmp_path / "data")
    for name, text in exports.items():
        (tmp_path / name).write_text(text)
        assert (
            cli.main(
                ["import", name, str(tmp_path / name), data_dir, "--crs", "EPSG:3116"]
            )
            == 0
        )
    mart = marts.task_mart(spark, data_dir)
    assert collect_sorted(mart, "fila", "horas_habiles", "contar_dias_habiles") == [
        (1, 6.5, "SI"),
        (2, None, "NO"),
    ]
    assert collect_sorted(
        read_table(spark, data_dir, "river_shapes"), "fid", "rio", "geom"
    ) == [
        (1, 1, ("LineString", [[[(0, 1), (2_000, 3)]]])),
        (2, None, None),
    ]


@pytest.mark.parametrize("one_per_line", [False, True])
def test_imported_rows_are_numbered_by_file_name_and_position(
    spark, tmp_path, configure, one_per_line
):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    configure("spark.sql.files.openCostInBytes", "1")
    (tmp_path / "in").mkdir()
    for name, rows in (
        ("part1.csv", range(1, 3)),
        ("part2.csv", range(3, 2_000)),
        ("part3.csv", range(2_000, 2_010)),
    ):
        (tmp_path / "in" / name).write_text(
            "".join(f"{cell}\n" for cell in ("ORDEN", *rows))
        )
    import_table(
        spark,
        "permit_tasks",
        f"{tmp_path}/in",
        str(tmp_path),
        one_per_line=one_per_line,
    )
    imported = read_table(spark, str(tmp_path), "permit_tasks")
    assert collect_sorted(imported, "fila", "orden") == [
        (n, n) for n in range(1, 2_010)
    ]


def test_import_reprojects_wgs84_and_rejects_invalid_crs(spark, tmp_path):
    origin = [RIVER_GRID.central_meridian, RIVER_GRID.origin_latitude]
    line = {"type": "LineString", "coordinates": [origin, origin]}
    (tmp_path / "in").mkdir()
    for name, rivers in (("a.json", [1]), ("b.json", [2, 3])):
        features = (
            json.dumps({"properties": {"RIO": river}, "geometry": line})
            for river in rivers
        )
        (tmp_path / "in" / name).write_text("\n".join(features))
    for crs in (None, "EPSG:1", RIVER_GRID.crs):
        with pytest.raises(WrongCrs):
            import_table(
                spark,
                "river_shapes",
                f"{tmp_path}/in",
                str(tmp_path),
                crs,
                one_per_line=True,
            )
    import_table(
        spark,
        "river_shapes",
        f"{tmp_path}/in",
        str(tmp_path),
        "EPSG:4326",
        one_per_line=True,
    )
    rivers = read_table(spark, str(tmp_path), "river_shapes").selectExpr(
        "fid", "rio", "geom.coords[0][0][0]"
    )
    assert collect_sorted(rivers) == [
        (n, n, pytest.approx((1e6, 1e6))) for n in (1, 2, 3)
    ]
