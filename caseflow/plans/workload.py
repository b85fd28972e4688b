"""Reports on working time distribution, backlogs and bottlenecks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators import kpis, workload
from caseflow.operators.durations import with_business_hours, with_durations
from caseflow.plans.inputs import Inputs
from caseflow.settings import REPORT_TIME

# First and last weekly refresh covered by the task log (Mondays at 06:00).
FIRST_REFRESH = datetime(2018, 1, 1, 6)
LAST_REFRESH = datetime(2026, 6, 29, 6)


def open_task_aging(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Bin each work group's open tasks by age in working days."""
    inputs = Inputs(spark, data_dir)
    return workload.open_task_aging(
        with_durations(inputs.classified_tasks, inputs.calendar, now), now
    )


def case_kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate case counts and working time for every combination of municipality, permit class and start year."""
    inputs = Inputs(spark, data_dir)
    return kpis.case_kpi_totals(inputs.case_mart, inputs.places)


def task_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tasks by counted working time in each permit class."""
    return kpis.task_bottlenecks(Inputs(spark, data_dir).task_mart)


def slowest_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten permits by counted working time in each municipality, each with its longest task."""
    inputs = Inputs(spark, data_dir)
    return kpis.slowest_cases(inputs.task_mart, inputs.places)


def case_time_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each case's counted working time by work group, separating office time from applicant time."""
    return kpis.case_time_by_group(Inputs(spark, data_dir).steps.rows)


def group_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and wait time of case handoffs between work groups."""
    inputs = Inputs(spark, data_dir)
    return workload.group_handoffs(
        inputs.classified_tasks, inputs.calendar, keys_from=inputs.staged_tasks
    )


def weekly_backlog(
    spark: SparkSession,
    data_dir: str,
    first: datetime = FIRST_REFRESH,
    last: datetime = LAST_REFRESH,
) -> DataFrame:
    """Compute each work group's backlog of open tasks as of every weekly refresh."""
    return workload.weekly_backlog(
        Inputs(spark, data_dir).classified_tasks, first, last
    )


def monthly_group_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each task's working time to the months it spans, and aggregate by work group."""
    inputs = Inputs(spark, data_dir)
    return workload.monthly_group_hours(inputs.classified_tasks, inputs.calendar)


def net_case_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each case's idle time and net working time, counting overlapping intervals once."""
    inputs = Inputs(spark, data_dir)
    return workload.net_case_time(inputs.task_mart, inputs.calendar)


def approx_hours_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of working time per work group and year."""
    inputs = Inputs(spark, data_dir)
    return kpis.approx_hours_percentiles(
        with_business_hours(inputs.classified_tasks, inputs.calendar)
    )


def approx_distinct_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct cases each work group handled per month, per year and overall."""
    return kpis.approx_distinct_cases(Inputs(spark, data_dir).classified_tasks)
