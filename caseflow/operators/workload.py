"""Workload metrics: backlog, handoffs between work groups and working time by period."""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.numbers import DURATION_TYPE, integer_divide, sum_durations
from caseflow.functions.timestamps import timestamp_literal_sql, timestamp_ntz_literal
from caseflow.functions.worktime import WorkCalendar, timestamp_to_seconds_sql
from caseflow.operators.cases import is_counted
from caseflow.operators.durations import (
    DAYS_TO_DATE,
    HOURS,
    with_business_hours,
    with_business_clock,
)
from caseflow.operators.ordering import with_previous_row
from caseflow.settings import CASE, ROW, TASK_END, TASK_ORDER, TASK_START, WORK_GROUP
from caseflow.sources.workspace import materialize

# Lower bounds of the age bands for open tasks, in working days.
AGE_BANDS = (0, 5, 15, 60)

# A case's intervals are merged in buckets of this many working seconds to limit window partition size.
_TIME_BUCKET_SECONDS = 2**19


def open_task_aging(timed_tasks: DataFrame, now: datetime) -> DataFrame:
    """Aggregate tasks open at ``now`` by work group and working-day age band, including the oldest task in each."""
    age = F.col(DAYS_TO_DATE)
    bands = (
        F.when(age < upper, f"{lower}-{upper}") for lower, upper in pairwise(AGE_BANDS)
    )
    return (
        timed_tasks.where(
            F.isnull(TASK_END) & (F.col(TASK_START) <= timestamp_ntz_literal(now))
        )
        .groupBy(
            WORK_GROUP, F.coalesce(*bands, F.lit(f"{AGE_BANDS[-1]}+")).alias("age_band")
        )
        .agg(
            F.count("*").alias("n_tasks"),
            F.countDistinct(CASE).alias("n_cases"),
            sum_durations(age).alias("total_days"),
            F.max(age).alias("max_days"),
            F.min_by(ROW, F.struct(TASK_START, ROW)).alias("oldest_fila"),
        )
    )


def group_handoffs(
    tasks: DataFrame, calendar: WorkCalendar, keys_from: DataFrame | None = None
) -> DataFrame:
    """Count handoffs between consecutive tasks and sum their wait time for each pair of work groups."""
    projected = tasks.select(CASE, *TASK_ORDER, WORK_GROUP, TASK_START, TASK_END)
    handoffs = (
        with_previous_row(projected, TASK_ORDER, within=[CASE], keys_from=keys_from)
        .where(F.isnotnull("previous"))
        .withColumn("released", F.col("previous")[TASK_END])
    )
    return (
        with_business_hours(handoffs, calendar, "released", TASK_START)
        .groupBy(
            F.col("previous")[WORK_GROUP].alias("from_group"),
            F.col(WORK_GROUP).alias("to_group"),
        )
        .agg(
            F.count("*").alias("n_steps"),
            F.countDistinct(CASE).alias("n_cases"),
            F.coalesce(sum_durations(HOURS), F.lit(0).cast(DURATION_TYPE)).alias(
                "wait_hours"
            ),
        )
    )


def compute_weekly_throughput(tasks: DataFrame) -> DataFrame:
    """Aggregate finished tasks and their hours by work group and completion week. Supports streaming input."""
    end_date = F.col(TASK_END).cast("date")
    return (
        tasks.where(F.isnotnull(TASK_END))
        .groupBy(
            F.date_sub(end_date, F.weekday(end_date)).alias("week_start"), WORK_GROUP
        )
        .agg(
            F.count("*").alias("n_tasks"),
            F.count(HOURS).alias("n_timed"),
            sum_durations(HOURS).alias("total_hours"),
            F.max(HOURS).alias("max_hours"),
        )
    )


def weekly_backlog(
    tasks: DataFrame, period_start: datetime, period_end: datetime
) -> DataFrame:
    """Count open tasks per work group at weekly snapshots from ``period_start`` through ``period_end``.

    Tasks that are open over the same range of weeks are pre-aggregated before the range is exploded.
    """

    def ceil_week_index(column: str) -> Column:
        """Return the index of the first weekly snapshot at or after the timestamp in ``column``."""
        elapsed_seconds = F.expr(
            f"CAST({column} - {timestamp_literal_sql(period_start)} AS DECIMAL(18,6))"
        )
        return F.ceil(elapsed_seconds / (7 * 86400)).cast("int")

    final_week = (period_end - period_start).days // 7
    return (
        tasks.where(F.isnotnull(TASK_START))
        .withColumns(
            {
                "first_week": F.greatest(ceil_week_index(TASK_START), F.lit(0)),
                "last_week": F.least(ceil_week_index(TASK_END) - 1, F.lit(final_week)),
            }
        )
        .where(F.col("first_week") <= F.col("last_week"))
        .groupBy(WORK_GROUP, "first_week", "last_week")
        .agg(F.count("*").alias("n_open"), F.min(TASK_START).alias("oldest_start"))
        .withColumn("week", F.explode(F.sequence("first_week", "last_week")))
        .groupBy(
            F.date_add(F.lit(period_start.date()), 7 * F.col("week")).alias("monday"),
            WORK_GROUP,
        )
        .agg(
            F.sum("n_open").alias("n_open"), F.min("oldest_start").alias("oldest_start")
        )
    )


def monthly_group_hours(tasks: DataFrame, calendar: WorkCalendar) -> DataFrame:
    """Allocate each work group's working seconds to calendar months and count the contributing tasks.

    Each task is split into its first month (head), full months and last month (tail). Tasks with the same first and
    last month are pre-aggregated before the range is exploded, so the cost per task does not grow with its duration.
    """
    first_month = F.col("first_month")
    last_month = F.col("last_month")
    month = F.col("month_start")
    spans = (
        tasks.where(F.col(TASK_START) < F.col(TASK_END))
        .withColumns(
            {
                "first_month": F.trunc(TASK_START, "month"),
                "last_month": F.trunc(TASK_END, "month"),
            }
        )
        .withColumns(
            {
                "head_end": _midnight(F.add_months(first_month, 1)),
                "tail_start": _midnight(last_month),
            }
        )
        .transform(
            _replace_with_clock_readings,
            calendar,
            TASK_START,
            "head_end",
            "tail_start",
            TASK_END,
        )
    )
    head_seconds = F.least(TASK_END, "head_end") - F.col(TASK_START)
    tail_seconds = F.col(TASK_END) - F.col("tail_start")
    months = (
        spans.groupBy(WORK_GROUP, first_month, last_month)
        .agg(
            F.count("*").alias("n"),
            _task_time_aggregates(head_seconds).alias("head"),
            _task_time_aggregates(tail_seconds).alias("tail"),
        )
        .withColumn(
            "offset",
            F.explode(
                F.sequence(
                    F.lit(0), F.months_between(last_month, first_month).cast("int")
                )
            ),
        )
        .withColumn("month_start", F.add_months(first_month, "offset"))
        .withColumns(
            {"opens": _midnight(month), "closes": _midnight(F.add_months(month, 1))}
        )
        .transform(_replace_with_clock_readings, calendar, "opens", "closes")
    )
    full_month = F.struct(
        F.col("n").alias("n_tasks"),
        (F.col("n") * (F.col("closes") - F.col("opens"))).alias("seconds"),
    )
    allocation = (
        F.when(month == first_month, F.col("head"))
        .when(month == last_month, F.col("tail"))
        .otherwise(full_month)
    )
    return (
        months.groupBy(month, WORK_GROUP)
        .agg(
            F.sum(allocation["n_tasks"]).alias("n_tasks"),
            F.sum(allocation["seconds"]).alias("working_seconds"),
        )
        .where(F.col("working_seconds") > 0)
    )


def _midnight(day: Column) -> Column:
    return day.cast("timestamp_ntz")


def _replace_with_clock_readings(
    df: DataFrame, calendar: WorkCalendar, *moments: str
) -> DataFrame:
    return with_business_clock(df, calendar, {name: name for name in moments})


def _task_time_aggregates(seconds: Column) -> Column:
    return F.struct(
        F.count_if(seconds > 0).alias("n_tasks"), F.sum(seconds).alias("seconds")
    )


def net_case_time(tasks: DataFrame, calendar: WorkCalendar) -> DataFrame:
    """Compute gross, net (overlaps merged) and idle working seconds over each case's counted tasks.

    Intervals are ordered by start, and each contributes only the time after the maximum preceding end. Intervals with
    the same start are pre-aggregated, then processed by time bucket, so no window partition holds an entire large case.
    """
    is_interval = is_counted() & F.expr(
        f"{timestamp_to_seconds_sql(TASK_END)} > {timestamp_to_seconds_sql(TASK_START)}"
    )
    start, end = F.col("start"), F.col("end")
    intervals = materialize(
        tasks.select(
            CASE,
            F.when(is_interval, F.col(TASK_START)).alias("start"),
            F.when(is_interval, F.col(TASK_END)).alias("end"),
        )
        .transform(_replace_with_clock_readings, calendar, "start", "end")
        .groupBy(CASE, start)
        .agg(
            F.count(end).alias("n"),
            F.sum(end - start).alias("gross"),
            F.max(end).alias("end"),
        )
        .withColumn(
            "stretch",
            F.coalesce(integer_divide(start, _TIME_BUCKET_SECONDS), F.lit(-1)),
        )
    )

    def max_preceding_end(partition_by: list[str], order_by: str) -> Column:
        return F.max(end).over(
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    preceding_bucket_ends = (
        intervals.groupBy(CASE, "stretch")
        .agg(F.max(end).alias("end"))
        .select(
            CASE, "stretch", max_preceding_end([CASE], "stretch").alias("carried_end")
        )
    )
    covered_until = F.greatest(
        start, "carried_end", max_preceding_end([CASE, "stretch"], "start")
    )
    return (
        intervals.join(preceding_bucket_ends, [CASE, "stretch"], "left")
        .withColumn("net", F.greatest(end - covered_until, F.lit(0)))
        .groupBy(CASE)
        .agg(
            F.sum("n").alias("n_intervals"),
            F.sum("gross").alias("gross_seconds"),
            F.sum("net").alias("net_seconds"),
            (F.max(end) - F.min(start) - F.sum("net")).alias("idle_seconds"),
        )
        .fillna(0, ["gross_seconds", "idle_seconds"])
    )
