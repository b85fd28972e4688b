"""Tests for the business rules of the gold tables and their reports, using hand-built cases."""

from datetime import date

import pytest

from caseflow.operators.quality import QualityError
from caseflow.operators.search import search_cases
from caseflow.plans import dashboard, marts, workload
from caseflow.session import create_isolated_session
from caseflow.sources.layers import GOLD, SILVER, Layers
from tests.support import ts, make_task, collect_sorted, write_inputs


def test_primary_milestone_takes_precedence_over_earlier_fallback(spark, tmp_path):
    tasks = [
        make_task(1, 1, name="Actuación Jurídica"),
        make_task(2, 1, name="auto de inicio "),
        make_task(3, 1, name="Auto de Inicio"),
        make_task(4, 2, name="Recibir"),
        make_task(5, 2, name="ACTUACION JURIDICA"),
        make_task(6, 3, name="Auto  de inicio"),
    ]
    mart_df = marts.task_mart(spark, write_inputs(tmp_path, permit_tasks=tasks))
    assert collect_sorted(
        mart_df, "fila", "orden_inicio_conteo", "contar_dias_habiles"
    ) == [
        (1, 2, "NO"),
        (2, 2, "SI"),
        (3, 2, "SI"),
        (4, 5, "NO"),
        (5, 5, "SI"),
        (6, None, "NO"),
    ]


def test_decided_task_counts_only_if_finished_by_decision_date(spark, tmp_path):
    decision_date = ts("2024-01-10")
    tasks = [
        make_task(1, name="Auto de inicio", finalizatarea=None),
        make_task(2, fechadecide=decision_date, finalizatarea=None),
        make_task(3, fechadecide=decision_date, finalizatarea=ts("2024-01-10 23:00")),
        make_task(4, fechadecide=decision_date, finalizatarea=ts("2024-01-11 00:00")),
    ]
    mart_df = marts.task_mart(spark, write_inputs(tmp_path, permit_tasks=tasks))
    assert [
        flag for _, flag in collect_sorted(mart_df, "fila", "contar_dias_habiles")
    ] == ["SI", "NO", "SI", "NO"]


def test_case_uses_entire_latest_task_and_latest_valid_coordinates(spark, tmp_path):
    tasks = [
        make_task(1, order=1, latitud="6.2", longitud="-75.5", municipio="first"),
        make_task(
            2,
            order=2,
            latitud="6.2",
            longitud="0",
            latitudvisita="5.9",
            longitudvisita="-75.3",
        ),
        make_task(3, order=3, codtarea=None, decision="last"),
        make_task(
            4,
            order=3,
            codtarea=9,
            municipio="not last",
            latitud="6.2",
            longitudvisita="-75.5",
        ),
    ]
    case = marts.case_mart(spark, write_inputs(tmp_path, permit_tasks=tasks)).first()
    assert (case.municipio, case.decision) == (None, "last")
    assert (case.latitud, case.longitud, case.origen_coordenada) == (
        5.9,
        -75.3,
        "VISITA",
    )
    assert (
        case.n_tareas,
        case.n_tareas_sgc,
        case.horas_habiles_sgc,
        case.horas_habiles_todas,
    ) == (4, 0, None, 8)


def test_null_case_id_fails_data_quality_check(spark, tmp_path):
    with pytest.raises(QualityError, match="case_id_not_null"):
        marts.stage_tasks(
            spark, write_inputs(tmp_path, permit_tasks=[make_task(1, case=None)])
        )


def test_stored_layers_are_overwritten_and_can_be_attached_to_another_session(
    spark, tmp_path
):
    out_dir = str(tmp_path / "out")
    for n_tasks in (3, 2):
        data_dir = write_inputs(
            tmp_path / str(n_tasks),
            permit_tasks=[make_task(n, case=n) for n in range(n_tasks)],
        )
        marts.build_layers(spark, data_dir, out_dir)
    other_session = create_isolated_session(spark)
    Layers(other_session, out_dir, stored=(SILVER, GOLD)).attach()
    assert tuple(
        other_session.sql(
            "SELECT count(*), sum(horas_habiles_todas) FROM gold_case_mart"
        ).first()
    ) == (2, 4)
    assert "funcionario" not in spark.table("bronze_tasks").columns


def test_dominant_labels_break_ties_by_last_group_and_first_unit(spark, tmp_path):
    units_by_case = {1: "AABBC", 2: "BAAB", 3: "AB ", 4: "  ", 5: "A  "}
    tasks = [
        make_task(10 * case_id + n, case_id, estadosgc=unit, agrupacion=f"etapa {n}")
        for case_id, units in units_by_case.items()
        for n, unit in enumerate(units)
    ]
    assert collect_sorted(
        dashboard.dominant_labels(spark, write_inputs(tmp_path, permit_tasks=tasks))
    ) == [
        (1, "C", "A"),
        (2, "B", "B"),
        (3, "Sin grupo", "A"),
        (4, "Sin grupo", "Etapa 1"),
        (5, "A", "A"),
    ]


@pytest.fixture
def three_permits(spark, tmp_path) -> str:
    permits = [
        (101, "Concesión de AGUAS", "Tolmira"),
        (102, "Agua de pozo", "Osdrava"),
        (203, None, "Tolmira"),
    ]
    tasks = [
        make_task(
            case_id, case_id, clasificacionpermiso=permit_class, municipio=municipality
        )
        for case_id, permit_class, municipality in permits
    ]
    return write_inputs(tmp_path, permit_tasks=tasks)


def test_cases_without_coordinates_are_found_by_id_or_class(spark, three_permits):
    assert collect_sorted(
        dashboard.case_detail(spark, three_permits, case_ids=[203, 9]),
        "tramite_id",
        "lat",
    ) == [(203, None)]
    assert collect_sorted(
        dashboard.case_detail(spark, three_permits, class_term="CONCESIÓN"),
        "tramite_id",
    ) == [(101,)]


def test_search_requires_all_terms_and_ranks_whole_word_matches_higher(
    spark, three_permits
):
    index_df = dashboard.case_search(spark, three_permits)

    def get_scores(query: str) -> dict[int, int]:
        return dict(
            collect_sorted(search_cases(index_df, query), "tramite_id", "score")
        )

    assert get_scores("ÁGUA") == {101: 4, 102: 8}
    assert get_scores("agua en tolm").keys() == {101}
    assert get_scores("10").keys() == {101, 102}
    assert get_scores("de la") == get_scores("zzz") == {}


def test_net_case_time_merges_overlaps_and_counts_gaps_as_idle(spark, tmp_path):
    intervals = [
        ("01-08 07:30", "06-03 07:30"),
        ("04-01 08:00", "04-01 09:00"),
        ("06-03 09:30", "06-03 10:30"),
    ]
    tasks = [
        make_task(
            n,
            name="Auto de inicio",
            iniciatarea=ts(f"2024-{start}"),
            finalizatarea=ts(f"2024-{end}"),
        )
        for n, (start, end) in enumerate([*intervals, intervals[-1]])
    ]
    result_df = workload.net_case_time(
        spark, write_inputs(tmp_path, permit_tasks=[*tasks, make_task(9, case=2)])
    )
    long_task_hours = 21 * 50
    assert collect_sorted(result_df) == [
        (1, 4, (long_task_hours + 3) * 3600, (long_task_hours + 1) * 3600, 7200),
        (2, 0, 0, 0, 0),
    ]


def test_backlog_includes_task_start_and_excludes_task_end(spark, tmp_path):
    tasks = [
        make_task(
            1, iniciatarea=ts("2024-01-08 06:00"), finalizatarea=ts("2024-01-22 06:00")
        )
    ]
    backlog_df = workload.weekly_backlog(
        spark, write_inputs(tmp_path, permit_tasks=tasks)
    )
    assert collect_sorted(backlog_df, "monday") == [
        (date(2024, 1, 8),),
        (date(2024, 1, 15),),
    ]
