"""Regression tests for the physical plans that most affect performance at scale."""

import re

import pytest

from caseflow.cli import discover_jobs
from caseflow.plans.inputs import Inputs
from tests.support import physical_plan, count_input_and_shuffle_rows


@pytest.mark.usefixtures("as_if_huge")
def test_case_mart_does_not_shuffle_task_level_string_columns(
    spark, small_data, configure
):
    configure("spark.sql.maxMetadataStringLength", "2000")
    scans = re.findall(
        r"ReadSchema: (struct<fila.*)",
        physical_plan(Inputs(spark, small_data).case_mart),
    )
    assert scans and not any("string" in schema for schema in scans)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    ("name", "table", "most_read", "most_shuffled"),
    [
        ("task_history", "permit_tasks", 2.5, 1.1),
        ("group_stats", "permit_tasks", 2.5, 1.1),
        ("case_mart", "permit_tasks", 3.5, 1.2),
        ("task_mart", "permit_tasks", 3.5, 1.1),
        ("build_layers", "permit_tasks", 4.3, 1.3),
        ("classify_work_group", "permit_tasks", 2.1, 0.1),
        ("case_cards", "permit_tasks", 2.1, 1.1),
        ("headline_kpis", "permit_tasks", 2.1, 1.1),
        ("export_dashboard", "permit_tasks", 7, 3),
        ("weekly_refresh", "permit_tasks", 12, 4),
        ("quality_gate", "extract_rows", 4, 1.9),
    ],
)
def test_read_and_shuffle_amplification_is_bounded(
    spark, medium_data, name, table, most_read, most_shuffled
):
    n_rows = Inputs(spark, medium_data).table(table).count()
    read_ratio, shuffle_ratio = (
        count / n_rows
        for count in count_input_and_shuffle_rows(
            spark, lambda: discover_jobs()[name](spark, medium_data)
        )
    )
    assert 1 <= read_ratio <= most_read and shuffle_ratio <= most_shuffled, (
        read_ratio,
        shuffle_ratio,
    )


def test_anchors_and_step_numbers_share_window_operator(spark, small_data):
    windows = re.findall(
        r"- Window .*tramite_id.*", physical_plan(Inputs(spark, small_data).steps.rows)
    )
    assert len(windows) == 2 and any(
        "min(" in window and "row_number(" in window for window in windows
    )


def test_repartition_by_case_directly_follows_file_scan(spark, small_data):
    plan = physical_plan(Inputs(spark, small_data).steps.rows)
    (child_node,) = re.findall(
        r"Exchange .*REPARTITION_BY_NUM.*\n(?:.*ColumnarToRow\n)?(.*)", plan
    )
    assert "FileScan" in child_node


def test_business_hours_prunes_columns_and_avoids_shuffle(spark, small_data):
    plan = physical_plan(discover_jobs()["business_hours"](spark, small_data))
    assert (
        "ReadSchema: struct<fila:bigint,iniciatarea:timestamp_ntz,finalizatarea:timestamp_ntz>"
        in plan
    )
    assert not re.search("Exchange|Join|Generate", plan)


def test_aging_pushes_down_open_task_filter(spark, small_data):
    plan = physical_plan(discover_jobs()["open_task_aging"](spark, small_data))
    assert re.search(r"PushedFilters: \[[^]]*IsNull\(finalizatarea\)", plan)


def test_ranking_applies_window_group_limit_before_shuffle(spark, small_data):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        physical_plan(discover_jobs()["slowest_cases"](spark, small_data)),
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "name",
    [
        "task_history",
        "case_cards",
        "headline_kpis",
        "suggest_group_rules",
        "weekly_backlog",
        "net_case_time",
    ],
)
def test_task_jobs_avoid_python_udfs_and_use_only_equi_joins(spark, small_data, name):
    assert not re.search(
        "Python|InArrow|Cartesian|NestedLoop",
        physical_plan(discover_jobs()[name](spark, small_data)),
    )


@pytest.mark.parametrize(
    "name", ["task_mart", "case_profile", "task_history", "monthly_group_hours"]
)
def test_codegen_methods_are_below_jit_size_limit(spark, small_data, name):
    result = discover_jobs()[name](spark, small_data)
    result.collect()
    stages = result._jdf.queryExecution().debug().codegenToSeq()
    assert (
        max(
            stages.apply(index)._3().maxMethodCodeSize()
            for index in range(stages.size())
        )
        < 8000
    )
