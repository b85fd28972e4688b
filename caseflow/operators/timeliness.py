"""Permit timeliness metrics: deadlines, time-to-decision survival curves and task rework."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.numbers import DURATION_TYPE
from caseflow.functions.text import fold_text
from caseflow.functions.timestamps import timestamp_literal_sql, timestamp_ntz_literal
from caseflow.functions.worktime import (
    WorkCalendar,
    seconds_to_timestamp_sql,
    timestamp_to_seconds_sql,
)
from caseflow.operators.cases import ANCHOR, is_counted
from caseflow.operators.durations import HOURS
from caseflow.operators.kpis import CASE_DAYS
from caseflow.settings import CASE, POSITION, ROW, TASK_START


def compute_case_deadlines(
    tasks: DataFrame, calendar: WorkCalendar, allowed_days: int, now: datetime
) -> DataFrame:
    """Compute each case's start time, deadline (``allowed_days`` working days later) and status from the task mart.

    Decided cases are 'on_time' or 'late' based on the decision date. Undecided cases are 'running' or 'overdue', with
    ``seconds_left`` giving the working time from ``now`` to the deadline (negative once exceeded). Cases with no
    started milestone task are 'not_started'.
    """
    if allowed_days < 1:
        raise ValueError(
            f"a permit must be allowed at least one working day, not {allowed_days}"
        )
    start_seconds = F.min(
        F.when(
            F.col(POSITION) == F.col(ANCHOR),
            F.expr(timestamp_to_seconds_sql(TASK_START)),
        )
    )
    status = (
        F.when(F.isnull("due_at"), "not_started")
        .when(F.col("decided") <= F.col("due_at").cast("date"), "on_time")
        .when(F.isnotnull("decided"), "late")
        .when(timestamp_ntz_literal(now) > F.col("due_at"), "overdue")
        .otherwise("running")
    )
    seconds_left = F.col("due_reading") - F.expr(
        calendar.reading_sql(timestamp_to_seconds_sql(timestamp_literal_sql(now)))
    )
    return (
        tasks.where(F.isnotnull(CASE))
        .groupBy(CASE)
        .agg(
            start_seconds.alias("started"),
            F.max("fecha_decide").cast("date").alias("decided"),
        )
        .withColumn(
            "due_reading",
            F.expr(calendar.reading_sql("started"))
            + allowed_days * calendar.shift.seconds,
        )
        .withColumn("due_second", F.expr(calendar.second_reaching_sql("due_reading")))
        .withColumns(
            {
                "clock_start": F.expr(seconds_to_timestamp_sql("started")),
                "due_at": F.expr(seconds_to_timestamp_sql("due_second")),
            }
        )
        .withColumns(
            {
                "status": status,
                "seconds_left": F.when(F.isnull("decided"), seconds_left),
            }
        )
        .select(CASE, "clock_start", "due_at", "status", "seconds_left")
    )


def compute_decision_curves(cases: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier curves of the share of cases pending after each counted working day, per class and overall.

    Undecided cases are right-censored at their elapsed duration. Cases are aggregated per day before the windows are
    applied, so the size of a window partition does not depend on the number of cases.
    """
    daily_counts = (
        cases.where(F.isnotnull(CASE_DAYS))
        .select(
            fold_text("clasificacion_permiso").alias("clase"),
            F.ceil(CASE_DAYS).cast("bigint").alias("day_no"),
            "fecha_decide",
        )
        .withColumn("is_total", F.explode(F.lit([False, True])))
        .groupBy(
            "is_total",
            F.when(F.col("is_total"), "*").otherwise(F.col("clase")).alias("clase"),
            "day_no",
        )
        .agg(
            F.count("fecha_decide").alias("n_decided"),
            F.count_if(F.isnull("fecha_decide")).alias("n_undecided"),
        )
    )
    curve_window = Window.partitionBy("is_total", "clase")
    at_risk = F.sum(F.col("n_decided") + F.col("n_undecided")).over(
        curve_window.orderBy(F.desc("day_no"))
    )
    share_pending = F.product(1 - F.col("n_decided") / F.col("n_at_risk")).over(
        curve_window.orderBy("day_no")
    )
    return daily_counts.withColumn("n_at_risk", at_risk).select(
        "is_total",
        "clase",
        "day_no",
        "n_at_risk",
        "n_decided",
        "n_undecided",
        share_pending.alias("share_pending"),
    )


def compute_task_rework(tasks: DataFrame) -> DataFrame:
    """Count the cases that repeated each task type at a later position in the task mart, and sum the rework hours.

    Rows are deduplicated by case, task type and position, keeping the first, so duplicates do not count as rework.
    """

    def sum_hours(hours: Column) -> Column:
        return F.coalesce(F.sum(hours), F.lit(0)).cast(DURATION_TYPE)

    hour_columns = {
        "hours": F.col(HOURS),
        "counted": F.when(is_counted(), F.col(HOURS)),
    }
    return (
        tasks.where(F.isnotnull("tarea_id"))
        .groupBy(CASE, "tarea_id", POSITION)
        .agg(
            *(
                F.min_by(F.coalesce(value, F.lit(0)), ROW).alias(name)
                for name, value in hour_columns.items()
            )
        )
        .groupBy(CASE, "tarea_id")
        .agg(
            (F.count("*") - 1).alias("n_redone"),
            F.min_by("hours", POSITION).alias("first_hours"),
            *(
                (F.sum(name) - F.min_by(name, POSITION)).alias(f"redone_{name}")
                for name in hour_columns
            ),
        )
        .groupBy("tarea_id")
        .agg(
            F.count("*").alias("n_cases"),
            F.count_if(F.col("n_redone") > 0).alias("n_cases_redone"),
            F.sum("n_redone").alias("n_redone"),
            sum_hours(F.col("first_hours")).alias("first_hours"),
            sum_hours(F.col("redone_hours")).alias("redone_hours"),
            sum_hours(F.col("redone_counted")).alias("counted_redone_hours"),
        )
    )
