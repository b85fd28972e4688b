"""Tests that each of the ten quality checks counts its violations and that any single failure blocks publishing gold."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.operators import cases, quality
from caseflow.operators.layout import CaseLayout
from caseflow.operators.staging import DAY_OFF
from caseflow.plans import marts
from caseflow.plans.inputs import Inputs
from caseflow.sources.layers import GOLD, Layers
from caseflow.sources.workspace import materialize
from tests.support import ts, make_task, write_inputs

# Check name -> (relation to corrupt, column, value to set on both rows, expected failure count).
FAULTS = {
    "case_id_not_null": ("tasks", "tramite_id", None, 2),
    "order_not_null": ("tasks", "tarea_orden", None, 2),
    "hours_present": ("tasks", "horas_habiles", None, 2),
    "durations_non_negative": ("tasks", "dias_habiles_mix", -0.0001, 2),
    "flag_accepted": ("tasks", "contar_dias_habiles", "si", 2),
    "case_unique": ("cases", "tramite_id", 7, 1),
    "case_not_null": ("cases", "n_tareas_sgc", None, 2),
    "calendar_not_null": ("calendar", DAY_OFF, None, 2),
    "calendar_id_unique": ("calendar", "id_nolaboral", 7, 1),
    "calendar_date_unique": ("calendar", DAY_OFF, "2024-05-01", 1),
}


@pytest.fixture(scope="module")
def sound(spark, tmp_path_factory) -> dict[str, DataFrame]:
    days = [{"id_nolaboral": n, "d_dia": ts(f"2024-01-0{n}")} for n in (1, 2)]
    tasks = [make_task(1), make_task(2, case=2)]
    inputs = Inputs(
        spark,
        write_inputs(
            tmp_path_factory.mktemp("data"), permit_tasks=tasks, nonworking_days=days
        ),
    )
    relations = {
        "tasks": inputs.task_mart,
        "cases": inputs.case_mart,
        "calendar": inputs.staged_calendar,
    }
    return {name: materialize(relation) for name, relation in relations.items()}


def test_valid_relations_pass_all_checks(sound):
    assert quality.count_gate_failures(**sound) == dict.fromkeys(FAULTS, 0)


@pytest.mark.parametrize("check", FAULTS)
def test_failed_check_is_counted_and_blocks_publishing(
    spark, sound, tmp_path, monkeypatch, check
):
    name, column, value, count = FAULTS[check]
    invalid = sound | {
        name: sound[name].withColumn(
            column, F.lit(value).cast(sound[name].schema[column].dataType)
        )
    }
    layers = Layers(spark, str(tmp_path), stored=(GOLD,))
    layers.publish(invalid["calendar"], "stage_calendar")
    monkeypatch.setattr(marts, "counted_tasks", lambda tasks: tasks)
    monkeypatch.setattr(cases, "case_mart", lambda _: invalid["cases"])
    assert marts.replace_gold(
        layers, CaseLayout(1, []).arrange(invalid["tasks"]), n_tasks=2
    ) == {check: count}
    assert list((tmp_path / GOLD).iterdir()) == []


def test_single_pass_rollup_counts_all_task_check_failures(sound):
    invalid_values = {
        column: value for name, column, value, _ in FAULTS.values() if name == "tasks"
    }
    tasks = sound["tasks"].withColumns(
        {column: F.lit(value) for column, value in invalid_values.items()}
    )
    tasks = tasks.select(
        *(F.col(field.name).cast(field.dataType) for field in sound["tasks"].schema)
    )
    assert (
        list(quality.count_failures(quality.CheckedRollUp.of(tasks)).values())
        == [2] * 5
    )


def test_enforced_check_raises_when_invalid_row_is_read(sound):
    tasks = sound["tasks"].withColumn(
        "contar_dias_habiles", F.lower("contar_dias_habiles")
    )
    with pytest.raises(Exception, match="failed check: flag_accepted"):
        quality.enforce_row_checks(
            quality.build_task_checks(tasks, only=["flag_accepted"])
        ).select("fila").collect()
