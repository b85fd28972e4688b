"""Derive the task columns that depend on other tasks in the same case.

Cases contained in a single partition use shuffle-free windows and joins. Hot (``crowded``) cases use salted joins and
sliced windows to produce the same result.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from caseflow.functions.columns import built_once
from caseflow.operators.cases import ANCHOR, milestone, task_mart, with_counted_flag
from caseflow.operators.heavy_hitters import HeavyHitters
from caseflow.operators.layout import ByCase
from caseflow.operators.ordering import with_row_number
from caseflow.operators.rules import RuleSet
from caseflow.operators.work_groups import (
    assign_groups,
    first_group_per_key,
    with_mapped_group,
)
from caseflow.settings import CASE, STEP, TASK_ORDER, WORK_GROUP
from caseflow.sources.workspace import materialize

IS_LAST = "is_last_step"


def build_case_steps(classified: ByCase) -> ByCase:
    """Add the mapped work group, task mart columns and step numbers to classified tasks."""

    def transform_regular_cases(df: DataFrame) -> DataFrame:
        return with_counted_flag(
            df.withColumn(WORK_GROUP, first_group_per_key()).withColumns(
                _anchor_and_step_columns()
            )
        )

    def transform_hot_cases(crowded: DataFrame) -> DataFrame:
        return _number_hot_case_steps(
            task_mart(with_mapped_group(materialize(crowded)))
        )

    return classified.transform(transform_regular_cases, transform_hot_cases)


def counted_tasks(tasks: ByCase) -> ByCase:
    """Add the task mart columns to the tasks."""
    anchor = _anchor_position(Window.partitionBy(CASE))
    return tasks.transform(
        lambda df: with_counted_flag(df.withColumn(ANCHOR, anchor)), task_mart
    )


def assign_groups_by_bucket(
    tasks: ByCase, group_map: ByCase, rules: RuleSet, common: HeavyHitters | None = None
) -> ByCase:
    """Apply :func:`assign_groups` per bucket, after aligning the group map with the tasks' layout."""
    if group_map.layout != tasks.layout:
        group_map = tasks.layout.arrange(group_map.rows)
    return tasks.transform(
        lambda df: assign_groups(df, rules, group_map.whole, common, co_located=True),
        lambda crowded: assign_groups(crowded, rules, group_map.crowded, common),
    )


def with_step_numbers(tasks: ByCase) -> ByCase:
    """Add a 1-based ``step_no`` within each case and an ``is_last_step`` flag."""
    return tasks.transform(
        lambda df: df.withColumns(_step_number_columns()), _number_hot_case_steps
    )


def _task_order_window() -> WindowSpec:
    return Window.partitionBy(CASE).orderBy(*map(F.asc_nulls_last, TASK_ORDER))


def _anchor_position(case_window: WindowSpec) -> Column:
    return F.min(F.when(F.isnotnull(CASE), milestone())).over(case_window)["position"]


@built_once
def _step_number_columns() -> dict[str, Column]:
    return {
        STEP: F.row_number().over(_task_order_window()).cast("bigint"),
        IS_LAST: F.lead(F.lit(1)).over(_task_order_window()).isNull(),
    }


@built_once
def _anchor_and_step_columns() -> dict[str, Column]:
    """Return the anchor and step columns. The anchor window is ordered only so both share one pass over each case."""
    case_window = _task_order_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {ANCHOR: _anchor_position(case_window), **_step_number_columns()}


def _number_hot_case_steps(crowded: DataFrame) -> DataFrame:
    crowded = materialize(crowded)
    # Safe to broadcast: a layout has a bounded number of hot cases.
    step_counts = F.broadcast(
        crowded.groupBy(F.col(CASE).alias("_case")).agg(F.count("*").alias("_n_steps"))
    )
    return (
        with_row_number(crowded, TASK_ORDER, STEP, within=[CASE])
        .join(step_counts, F.col(CASE).eqNullSafe(F.col("_case")))
        .withColumn(IS_LAST, F.col(STEP) == F.col("_n_steps"))
        .drop("_case", "_n_steps")
    )
