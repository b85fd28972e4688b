"""Tests that bucketing by case avoids redundant work and that skewed cases are still split across partitions."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from caseflow.operators import layout, memo, steps
from caseflow.operators.cases import case_mart
from caseflow.operators.heavy_hitters import HeavyHitters, heavy_hitters
from caseflow.operators.layout import CaseLayout
from caseflow.operators.staging import stage_tasks
from caseflow.plans import loads
from caseflow.plans.inputs import Inputs
from caseflow.plans.refresh import Stage, refresh
from caseflow.settings import CASE, REPORT_TIME
from caseflow.sources.case_tables import read_by_case, write_by_case
from caseflow.sources.snapshots import read_snapshot, write_and_read_snapshot
from tests.support import (
    largest_partition_share,
    physical_plan,
    make_task,
    collect_sorted,
    write_inputs,
)

pytestmark = pytest.mark.usefixtures("as_if_huge")

SHUFFLE_PATTERN = re.compile(r"(?<!Broadcast)Exchange ")


def test_bucketed_table_is_not_sorted_by_case_again(spark, tmp_path):
    df = spark.range(100).selectExpr(
        f"nullif(id % 7, 3) AS {CASE}", "string(id) AS name"
    )
    write_by_case(CaseLayout(2, []).arrange(df), f"{tmp_path}/tasks")
    cases = read_by_case(spark, f"{tmp_path}/tasks").transform(
        lambda part: part.groupBy(CASE).agg(F.max("name"))
    )
    status_store = spark._jsparkSession.sharedState().statusStore()
    write_by_case(cases, f"{tmp_path}/cases")
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = status_store.executionsList().takeRight(4)
    plans = [
        executions.apply(index).physicalPlanDescription()
        for index in range(executions.size())
    ]
    plans = [plan for plan in plans if "SortAggregate" in plan]
    assert plans and not any(
        re.search(rf"Arguments: \[{CASE}#\w+ ASC NULLS FIRST], false", plan)
        for plan in plans
    )
    assert collect_sorted(read_snapshot(spark, f"{tmp_path}/cases")) == collect_sorted(
        df.groupBy(CASE).agg(F.max("name"))
    )


def test_restart_does_not_recompute_heavy_hitters(spark, tmp_path, monkeypatch):
    data_dir = write_inputs(tmp_path / "in", permit_tasks=[make_task(1), make_task(2)])
    exported = []
    refresh(
        spark,
        data_dir,
        f"{tmp_path}/out",
        REPORT_TIME,
        ingest=True,
        stop_after=Stage.SILVER,
    )
    monkeypatch.setattr(
        memo, "heavy_hitters", lambda *_: pytest.fail("the tasks were sketched again")
    )
    refresh(
        spark,
        data_dir,
        f"{tmp_path}/out",
        REPORT_TIME,
        export=lambda dashboard: exported.append(dashboard.n_steps),
    )
    assert exported == [2]


def test_skewed_case_is_stored_and_numbered_across_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "MAX_WHOLE_CASE_ROWS", 20_000)
    case_expr = f"if(id % 3 = 0, 0, id % 1000 + 1) AS {CASE}"
    df = spark.range(120_000).selectExpr(
        "id AS fila", case_expr, "1 AS tarea_orden", "1 AS tarea_id"
    )
    bucketed = CaseLayout.of(spark, heavy_hitters(df, key=CASE)).arrange(df)
    assert write_by_case(bucketed, str(tmp_path), standing=F.col(CASE) == 0) == {
        "n_rows": 120_000,
        "standing": 40_000,
    }
    stored = read_by_case(spark, str(tmp_path))
    assert collect_sorted(stored.crowded.groupBy(CASE).count()) == [(0, 40_000)]
    assert read_snapshot(spark, str(tmp_path)).count() == 120_000
    numbered = steps.with_step_numbers(stored)
    assert largest_partition_share(numbered.rows, "step_no") < 0.2
    assert collect_sorted(numbered.crowded.where(steps.IS_LAST), "fila", "step_no") == [
        (119_997, 40_000)
    ]


def test_unbucketed_table_is_repartitioned_on_read_and_empty_table_keeps_columns(
    spark, tmp_path
):
    df = spark.range(10).select(
        F.col("id").alias("fila"), (F.col("id") % 3).alias(CASE)
    )
    write_and_read_snapshot(df, f"{tmp_path}/plain")
    bucketed = read_by_case(spark, f"{tmp_path}/plain")
    assert collect_sorted(bucketed.rows) == collect_sorted(df)
    write_by_case(
        bucketed.transform(lambda part: part.where("fila < 0")),
        f"{tmp_path}/it's empty",
    )
    empty_df = read_by_case(spark, f"{tmp_path}/it's empty").rows
    assert (empty_df.columns, empty_df.count()) == (df.columns, 0)


def test_bucket_count_scales_with_row_count(spark):
    n_buckets = [
        CaseLayout.of(spark, HeavyHitters(n_rows, {}, {})).n_buckets
        for n_rows in (0, 10**6, 10**9, 10**13)
    ]
    assert n_buckets == [1, 8, 250, 100_000]


def test_case_summary_uses_hash_aggregate_after_single_shuffle(spark, small_data):
    plan = physical_plan(Inputs(spark, small_data).case_summary())
    post_shuffle_plan = plan.partition("Exchange")[0]
    assert (
        "HashAggregate" in post_shuffle_plan
        and "SortAggregate" not in post_shuffle_plan
    )
    assert len(SHUFFLE_PATTERN.findall(plan)) == 1
