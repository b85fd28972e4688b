"""Test reports against hand-calculated values on a small dataset. Tasks default to two working hours."""

from datetime import date
from decimal import Decimal

import pytest

from caseflow.cli import discover_jobs
from tests.support import ts, make_task, collect_sorted, write_inputs

POINT = {"latitud": "6.25", "longitud": "-75.5"}
FIRST_CASE_ATTRIBUTES = {"municipio": "alfa", "clasificacionpermiso": "Agua", **POINT}
TASKS = [
    make_task(1, name="Auto de inicio", estadosgc="Usuario", **FIRST_CASE_ATTRIBUTES),
    # One hour at the end of January, and two at the start of February.
    make_task(
        2,
        iniciatarea=ts("2024-01-31 16:30"),
        finalizatarea=ts("2024-02-01 09:30"),
        **FIRST_CASE_ATTRIBUTES,
    ),
    make_task(
        3,
        order=2,
        iniciatarea=ts("2024-01-31 16:30"),
        finalizatarea=ts("2024-02-01 09:30"),
        **FIRST_CASE_ATTRIBUTES,
    ),
    make_task(
        4,
        case=2,
        name="Auto  de inicio",
        latitudvisita="-75.5",
        longitudvisita="6.25",
        **POINT,
    ),
    make_task(
        5,
        case=2,
        iniciatarea=ts("2026-06-24 12:00"),
        finalizatarea=None,
        latitud="6,2",
        longitud="-75.5",
    ),
]
EXTRACT_ROWS = [
    {
        "fila": fila,
        "extract_id": extract,
        "codtramite": case,
        "orden": "1",
        "tarea": "Ver",
        "estadotarea": state,
    }
    for fila, extract, case, state in [
        (1, 1, "7", "a"),
        (2, 1, "7", "b"),
        (3, 1, "8", "a"),
        (4, 2, "7.0", "b"),
    ]
]
JANUARY = ts("2026-01-01")
FEBRUARY = ts("2026-02-01")

# Job name -> (filter condition, selected columns, expected rows).
EXPECTED = {
    "check_missed_milestones": ("true", "*", [(2, None, 4)]),
    "check_repeated_tasks": ("true", "*", [(1, 1, 3)]),
    "check_coordinates": (
        "true",
        "*",
        [("TRAMITE", "not a number", 1, 1, 5), ("VISITA", "swapped", 1, 1, 4)],
    ),
    "check_calendar_coverage": (
        "true",
        "*",
        [(2024, 1, 1, 2, 4, 2), (2026, 0, 0, 0, 1, 1)],
    ),
    "check_join_cardinality": ("true", "*", [(7, 1, "ver", 1, 2, 1)]),
    "extract_changes": (
        "true",
        "*",
        [(2, 7, 1, "ver", "changed", "estadotarea"), (2, 8, 1, "ver", "removed", None)],
    ),
    "case_state_history": (
        "true",
        "tramite_id version_no valid_from valid_to n_tareas",
        [
            (7, 1, JANUARY, FEBRUARY, 2),
            (7, 2, FEBRUARY, None, 1),
            (8, 1, JANUARY, FEBRUARY, 1),
        ],
    ),
    "infer_bronze_types": (
        "column_name = 'CODTRAMITE'",
        "extract_id n_filled n_blank bronze_type",
        [(1, 3, 0, "integer"), (2, 1, 0, "float")],
    ),
    "task_bottlenecks": (
        "true",
        "*",
        [
            ("agua", "auto de inicio", 2, 1, 2, 2, 2, 0.25),
            ("agua", "revisar", 1, 2, 6, 3, 3, 0.75),
        ],
    ),
    "slowest_cases": ("true", "*", [(1, "Alfa", 1, Decimal("0.8"), 3, 2, 3)]),
    # The wait from the 10th at 10:00 to the 31st at 16:30 is 7.5 hours + 14 full working days + 9 hours. The second
    # case waits 7.5 hours + 639 full working days + 4.5 hours.
    "group_handoffs": (
        "true",
        "*",
        [
            ("Sin grupo", "Sin grupo", 2, 2, 6_402),
            ("Usuario", "Sin grupo", 1, 1, 156.5),
        ],
    ),
    "monthly_group_hours": (
        "grupo_sgc = 'Sin grupo'",
        "month_start n_tasks working_seconds",
        [(date(2024, 1, 1), 3, 4 * 3_600), (date(2024, 2, 1), 2, 4 * 3_600)],
    ),
    "open_task_aging": ("true", "*", [("Sin grupo", "5-15", 1, 1, 5, 5, 5)]),
    "case_kpi_totals": (
        "total_level IN (3, 7)",
        "municipio n_cases n_located avg_days",
        [
            ("*", 2, 2, Decimal("0.8")),
            ("Alfa", 1, 1, Decimal("0.8")),
            ("Sin municipio", 1, 1, None),
        ],
    ),
    "case_time_by_group": ("true", "*", [(1, 0, 0, 0, 0, 0, 2, 6, 0), (2, *[0] * 8)]),
    "case_tile_counts": (
        "zoom = 10",
        "*",
        [(10, 297, 494, 2, 0, Decimal("0.8"), 6.25, -75.5)],
    ),
    "case_hotspots": (
        "true",
        "tramite_id tile_x hotspot_id n_cases n_tiles",
        [(n, 76_094, 1, 2, 1) for n in (1, 2)],
    ),
    "group_coverage": (
        "true",
        "*",
        [("Sin grupo", 1, 3, 5, 4, 1, 3), ("Usuario", 2, 1, 5, 4, 1, 3)],
    ),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("data"),
        permit_tasks=TASKS,
        nonworking_days=[
            {"id_nolaboral": day, "d_dia": ts(f"2024-01-{day:02}")} for day in (1, 13)
        ],
        extract_files=[
            (1, "a.csv", JANUARY, JANUARY, []),
            (2, "b.csv", FEBRUARY, FEBRUARY, []),
        ],
        extract_rows=EXTRACT_ROWS,
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_values(spark, data_dir, name):
    condition, columns, expected = EXPECTED[name]
    assert (
        collect_sorted(
            discover_jobs()[name](spark, data_dir).where(condition), *columns.split()
        )
        == expected
    )
