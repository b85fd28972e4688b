"""Tests that compare approximate aggregates with exact results and evaluate models on holdout cases."""

import math
from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from caseflow.models import absorption, case_days, work_group
from caseflow.models.holdout import TEST, in_split
from caseflow.operators.kpis import approx_distinct_cases
from caseflow.plans import forecasts, workload
from caseflow.plans.definitions import load_definition
from caseflow.plans.inputs import Inputs
from caseflow.sources.workspace import materialize
from tests.support import ts, make_df, run_sql, make_task, collect_sorted, write_inputs


@pytest.fixture(scope="module")
def tasks(medium_data) -> list[dict]:
    return run_sql(medium_data, load_definition("grouped_tasks")).to_pylist()


def test_percentile_rank_error_is_within_half_percent(spark, medium_data, tasks):
    hours = defaultdict(list)
    for row in tasks:
        if row["horas_habiles"] is not None:
            hours[row["grupo_sgc"], row["fecha_inicia_tarea"].year].append(
                row["horas_habiles"]
            )
    estimates = collect_sorted(workload.approx_hours_percentiles(spark, medium_data))
    assert {row[:2]: row[2] for row in estimates} == {
        key: len(values) for key, values in hours.items()
    }
    for group, year, n, *percentiles in estimates:
        values = sorted(hours[group, year])
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            low = max(math.floor((quantile - 0.005) * n), 1)
            high = min(math.ceil((quantile + 0.005) * n), n)
            assert values[low - 1] <= value <= values[high - 1]


def test_approx_distinct_cases_error_is_within_five_percent(spark, medium_data, tasks):
    case_ids = defaultdict(list)
    for row in tasks:
        if start := row["fecha_inicia_tarea"]:
            for span in (f"{start:%Y-%m}", f"{start:%Y}", "all"):
                case_ids[row["grupo_sgc"], span].append(row["tramite_id"])
    assert collect_sorted(workload.approx_distinct_cases(spark, medium_data)) == [
        (*key, len(ids), pytest.approx(len(set(ids)), rel=0.05))
        for key, ids in sorted(case_ids.items())
    ]


def test_approx_distinct_cases_is_invariant_to_duplicates_and_partitioning(spark):
    tasks_df = spark.range(60_000).selectExpr(
        "id AS tramite_id",
        "'g' AS grupo_sgc",
        "make_timestamp_ntz(2024, id % 2 + 1, 1, 0, 0, 0) AS fecha_inicia_tarea",
    )
    counts, counts_with_duplicates = (
        collect_sorted(approx_distinct_cases(df), "time_span", "approx_cases")
        for df in (tasks_df.coalesce(1), tasks_df.union(tasks_df).repartition(7))
    )
    assert counts == counts_with_duplicates
    assert [count for _, count in counts] == pytest.approx(
        [60_000, 30_000, 30_000, 60_000], rel=0.05
    )


def test_remaining_hours_satisfy_markov_chain_equations(spark, medium_data, tasks):
    closed_case_ids = {row["tramite_id"] for row in tasks if row["fecha_fin_tramite"]}
    steps = sorted(
        (row["tramite_id"], row["step_no"], row["tarea_id"], row["horas_habiles"])
        for row in tasks
        if row["tramite_id"] in closed_case_ids and row["tarea_id"] is not None
    )
    transitions = Counter(
        (prev[2], curr[2]) for prev, curr in pairwise(steps) if prev[0] == curr[0]
    )
    result = {
        row.tarea_id: row
        for row in forecasts.remaining_hours(spark, medium_data).collect()
    }
    assert {task_type: row.n_tasks for task_type, row in result.items()} == Counter(
        step[2] for step in steps
    )
    for task_type, row in result.items():
        hours = [
            float(step[3])
            for step in steps
            if step[2] == task_type and step[3] is not None
        ]
        outgoing = {
            target: n
            for (source, target), n in transitions.items()
            if source == task_type
        }
        downstream_hours = (
            sum(n * result[target].remaining_hours for target, n in outgoing.items())
            / row.n_tasks
        )
        assert row.n_last == row.n_tasks - sum(outgoing.values())
        assert row.mean_hours == pytest.approx(sum(hours) / max(len(hours), 1))
        assert row.remaining_hours == pytest.approx(row.mean_hours + downstream_hours)


def test_remaining_hours_include_rework(spark, tmp_path):
    sequences = [[1, 1, None, 2], *[[1, 2]] * 98]
    rows = [
        make_task(
            10 * case + n,
            case,
            codtarea=task_type,
            terminatramite=ts("2024-02-01") if n == 0 else None,
        )
        for case, sequence in enumerate(sequences)
        for n, task_type in enumerate(sequence)
    ]
    data_dir = write_inputs(
        tmp_path, permit_tasks=[*rows, make_task(-1, case=-1, codtarea=3)]
    )
    assert collect_sorted(forecasts.remaining_hours(spark, data_dir)) == [
        (1, 100, 0, 2, pytest.approx(2 / 0.99 + 2, rel=1e-9)),
        (2, 99, 99, 2, pytest.approx(2, rel=1e-9)),
    ]


def test_long_markov_chain_converges_in_few_iterations(spark, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        absorption,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    states = range(1, 1_101)
    transitions = [
        (state, target, 0.5)
        for state in states
        for target in (state, state + 1)
        if target in states
    ]
    rewards = make_df("state bigint, reward double", [(state, 3.0) for state in states])
    totals = absorption.expected_totals(
        rewards, make_df("state bigint, target bigint, chance double", transitions)
    )
    assert collect_sorted(totals) == [
        (state, pytest.approx(6 * (1_101 - state), rel=1e-9)) for state in states
    ]
    assert len(materialized_dfs) < 20


def test_rare_features_affect_prediction_among_many_common_features(spark):
    common_rows = [(n, "train", 1.0, [f"class={n // 3}"]) for n in range(3_300)]
    rows = [
        *common_rows,
        (-1, "train", 500.0, ["rare", "also rare"]),
        (-2, "score", None, []),
    ]
    examples = make_df(
        "tramite_id bigint, split_name string, actual_days double, traits array<string>",
        rows,
    )
    days = dict(
        collect_sorted(
            case_days.predict(case_days.fit(examples), examples),
            "tramite_id",
            "predicted_days",
        )
    )
    assert days[-1] > 2 * days[-2]


def test_case_days_model_outperforms_median_baseline(spark, large_data):
    predictions = forecasts.predict_case_days(spark, large_data)
    error = case_days.evaluate_holdout_error(predictions)
    assert error.n_test >= 300 and error.model <= 0.8 * error.baseline
    assert all(
        0 <= days < math.inf
        for (days,) in collect_sorted(predictions, "predicted_days")
    )


def test_work_group_model_outperforms_majority_class_baseline(spark, medium_data):
    predictions = forecasts.predict_work_group(spark, medium_data)
    accuracy = work_group.evaluate_holdout_accuracy(predictions)
    assert accuracy.n_test >= 1_000 and accuracy.model >= accuracy.baseline + 0.3
    valid_predictions = predictions.where(
        "predicted_group IS NOT NULL AND confidence BETWEEN 0 AND 1"
    )
    assert (
        valid_predictions.count()
        == pq.read_metadata(f"{medium_data}/permit_tasks.parquet").num_rows
    )


def test_holdout_labels_do_not_leak_into_predictions(spark, small_data):
    inputs = Inputs(spark, small_data)
    for model, examples, label_col, new_label in (
        (
            case_days,
            materialize(case_days.build_case_examples(inputs.case_mart, inputs.places)),
            "actual_days",
            999,
        ),
        (
            work_group,
            materialize(work_group.build_task_examples(inputs.staged_tasks)),
            "known_group",
            "Usuario",
        ),
    ):
        relabeled = examples.withColumn(
            label_col, F.when(in_split(TEST), new_label).otherwise(F.col(label_col))
        )
        before, after = (
            collect_sorted(model.predict(model.fit(df), examples))
            for df in (examples, relabeled)
        )
        assert before == after


@pytest.mark.parametrize(
    ("case", "days", "group"), [(5, 0, None), (1, 0.2, "Usuario")], ids=["none", "one"]
)
def test_models_handle_zero_or_one_training_case(spark, tmp_path, case, days, group):
    labeled = make_task(
        1,
        case,
        name="Auto de inicio",
        estadosgc="Usuario",
        fechadecide=ts("2024-02-01"),
    )
    data_dir = write_inputs(
        tmp_path,
        permit_tasks=[labeled, make_task(2, case=2, name=None, municipio="unseen")],
    )
    assert (
        collect_sorted(forecasts.predict_case_days(spark, data_dir), "predicted_days")
        == [(days,)] * 2
    )
    assert (
        collect_sorted(forecasts.predict_work_group(spark, data_dir), "predicted_group")
        == [(group,)] * 2
    )
