"""Point-in-time month-end snapshots of every case, built from one extract without replaying the log per month.

A task's contribution to its case changes in only a few months: when it enters the log, ends or is decided, and when a
milestone changes the case's anchor. Tasks are evaluated only in those months, and running sums of their deltas give
all other months. Months are indexed as year * 12 + month - 1.
"""

from calendar import monthrange
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from caseflow.functions.numbers import DURATION_TYPE
from caseflow.operators.cases import ANCHOR, is_counted, milestone, with_counted_flag
from caseflow.operators.durations import DAYS, HOURS
from caseflow.operators.joins import balanced_join
from caseflow.operators.sizing import materialize_for_join
from caseflow.settings import CASE, TASK_END, TASK_START

MONTH_END = "month_end"


def list_month_ends(start: date, end: date) -> list[date]:
    """Return the last day of every month from the month of ``start`` to the month of ``end``, inclusive."""
    months = (
        divmod(index, 12)
        for index in range(_date_to_month_index(start), _date_to_month_index(end) + 1)
    )
    return [
        date(year, month + 1, monthrange(year, month + 1)[1]) for year, month in months
    ]


def build_month_end_snapshots(
    timed_tasks: DataFrame, start: date, end: date
) -> DataFrame:
    """Return each case's anchor, task counts, counted durations and decision date as of each month end.

    A task enters the log at its start time, or at its end time if the start is null. End and decision dates after a
    month end are treated as unknown in that snapshot. A month's rows do not depend on the requested date range.
    """
    entry_month = _timestamp_to_month_index(F.coalesce(TASK_START, TASK_END))
    tasks = timed_tasks.where(
        F.isnotnull(CASE) & (entry_month <= _date_to_month_index(end))
    )
    tasks = tasks.withColumn(
        "month", F.greatest(entry_month, F.lit(_date_to_month_index(start)))
    )
    deltas = _compute_monthly_deltas(
        balanced_join(tasks, materialize_for_join(_find_anchor_changes(tasks)), [CASE]),
        _date_to_month_index(end),
    )

    sum_cols = deltas.drop(CASE, "month", ANCHOR, "fecha_decide").columns
    valid_months = F.sequence(
        "month",
        F.lead("month", 1, _date_to_month_index(end) + 1).over(_case_month_window())
        - 1,
    )
    window_exprs = {
        name: F.sum(name).over(_case_month_window()) for name in sum_cols
    } | {"months": valid_months}
    return (
        deltas.withColumns(
            window_exprs
            | {"fecha_decide": F.max("fecha_decide").over(_case_month_window())}
        )
        .withColumn("month", F.explode("months"))
        .select(
            F.expr("last_day(make_date(month div 12, month % 12 + 1, 1))").alias(
                MONTH_END
            ),
            CASE,
            ANCHOR,
            "n_tareas",
            "n_tareas_sgc",
            "n_open",
            *(
                F.when(F.col("n_timed") > 0, F.col(name))
                .cast(DURATION_TYPE)
                .alias(f"{name}_sgc")
                for name in (HOURS, DAYS)
            ),
            "fecha_decide",
        )
    )


def _find_anchor_changes(tasks: DataFrame) -> DataFrame:
    """For each case with a milestone, collect the month and new position of every anchor change into ``moves``."""
    return (
        tasks.select(CASE, "month", milestone().alias("milestone"))
        .where(F.isnotnull("milestone"))
        .groupBy(CASE, "month")
        .agg(F.min("milestone").alias("milestone"))
        .withColumn(
            "earlier",
            F.min("milestone").over(
                _case_month_window().rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .where(F.isnull("earlier") | (F.col("milestone") < F.col("earlier")))
        .groupBy(CASE)
        .agg(F.collect_list(F.struct("month", "milestone.position")).alias("moves"))
    )


def _compute_monthly_deltas(tasks: DataFrame, end_month: int) -> DataFrame:
    """Return the anchor, latest decision date and delta of each measure, per case and month with an event.

    Each task state adds its measures in the month it starts and retracts them in the month the next state starts.
    """
    task_events = F.array(
        "month",
        _timestamp_to_month_index(F.col(TASK_END)),
        _timestamp_to_month_index(F.col("fecha_decide")),
    )
    events = F.array_union(task_events, F.coalesce("moves.month", F.array()))
    anchor = F.array_max(
        F.filter("moves", lambda change: change["month"] <= F.col("month"))
    )["position"]
    as_of_dates = {
        name: F.when(
            _timestamp_to_month_index(F.col(name)) <= F.col("month"), F.col(name)
        )
        for name in (TASK_END, "fecha_decide")
    }
    states = (
        tasks.withColumn(
            "events",
            F.sort_array(
                F.filter(events, lambda month: month.between(F.col("month"), end_month))
            ),
        )
        .drop("month")
        .select("*", F.posexplode("events").alias("turn", "month"))
        .withColumns(
            {ANCHOR: anchor, "until": F.get("events", F.col("turn") + 1), **as_of_dates}
        )
        .transform(with_counted_flag)
    )
    is_timed = is_counted() & F.isnotnull(TASK_END) & F.isnotnull(HOURS)
    measures = {
        "n_tareas": F.lit(1),
        "n_tareas_sgc": is_counted().cast("int"),
        "n_open": F.isnull(TASK_END).cast("int"),
        "n_timed": is_timed.cast("int"),
        **{name: F.when(is_timed, F.col(name)) for name in (HOURS, DAYS)},
    }
    is_state_start = F.col("begins")
    return (
        states.withColumn(
            "begins",
            F.explode(
                F.when(F.isnull("until"), F.lit([True])).otherwise(F.lit([True, False]))
            ),
        )
        .groupBy(
            CASE,
            F.when(is_state_start, F.col("month"))
            .otherwise(F.col("until"))
            .alias("month"),
        )
        .agg(
            F.max(F.when(is_state_start, F.col(ANCHOR))).alias(ANCHOR),
            F.max("fecha_decide").alias("fecha_decide"),
            *(
                F.sum(F.when(is_state_start, value).otherwise(-value)).alias(name)
                for name, value in measures.items()
            ),
        )
    )


def _case_month_window() -> WindowSpec:
    return Window.partitionBy(CASE).orderBy("month")


def _date_to_month_index(day: date) -> int:
    return day.year * 12 + day.month - 1


def _timestamp_to_month_index(timestamp: Column) -> Column:
    return F.year(timestamp) * 12 + F.month(timestamp) - 1
