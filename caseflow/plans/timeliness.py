"""Jobs that report current and historical timeliness of permit decisions."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators import timeliness
from caseflow.operators.month_ends import (
    MONTH_END,
    build_month_end_snapshots,
    list_month_ends,
)
from caseflow.plans.inputs import Inputs, resolve_output_dir
from caseflow.settings import REPORT_TIME
from caseflow.sources.snapshots import read_snapshot, replace_partitions
from caseflow.sources.workspace import discarding_intermediates

# History path, relative to the output directory. Kept separate from the marts, which every refresh overwrites together.
CASE_MONTHS_PATH = "gold_history/case_months"


def case_deadlines(
    spark: SparkSession,
    data_dir: str,
    allowed_days: int = 60,
    now: datetime = REPORT_TIME,
) -> DataFrame:
    """Compute each permit's deadline and whether it was decided late or is currently overdue.

    The deadline is ``allowed_days`` working days after the start milestone.
    """
    inputs = Inputs(spark, data_dir)
    return timeliness.compute_case_deadlines(
        inputs.task_mart, inputs.calendar, allowed_days, now
    )


def decision_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival curves: the share of each permit class still undecided, by counted working days elapsed."""
    return timeliness.compute_decision_curves(Inputs(spark, data_dir).case_mart)


def task_rework(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the task types repeated within a case and the working time spent on that rework."""
    return timeliness.compute_task_rework(Inputs(spark, data_dir).task_mart)


def backfill_month_ends(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first: date = date(2018, 1, 1),
    last: date = date(2026, 6, 1),
) -> DataFrame:
    """Backfill month-end snapshots of every case from ``first`` to ``last`` and return the full history.

    The history is partitioned by month. Partitions in the range are overwritten atomically; the rest are unchanged.
    """
    if not (month_ends := list_month_ends(first, last)):
        raise ValueError(f"there is no month from {first} to {last}")
    path = f"{resolve_output_dir(spark, out_dir)}/{CASE_MONTHS_PATH}"
    with discarding_intermediates(spark):
        snapshots_df = build_month_end_snapshots(
            Inputs(spark, data_dir).timed_tasks, first, last
        )
        replace_partitions(
            snapshots_df.hint("rebalance", MONTH_END), path, MONTH_END, also=month_ends
        )
    return read_snapshot(spark, path).select(snapshots_df.columns)
