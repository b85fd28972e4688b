"""Per-row business-time durations. These are projections only, so they need no shuffle and support streaming."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.timestamps import timestamp_literal_sql
from caseflow.functions.worktime import (
    WorkCalendar,
    day_number_sql,
    seconds_to_working_days_sql,
    elapsed_seconds_sql,
    seconds_to_hours_sql,
    timestamp_to_seconds_sql,
)
from caseflow.settings import TASK_END, TASK_START

HOURS = "horas_habiles"
DAYS = "dias_habiles"
HOURS_TO_DATE = "horas_habiles_hasta_hoy"
DAYS_TO_DATE = "dias_habiles_hasta_hoy"
DAYS_OR_AGE = "dias_habiles_mix"
DURATION_COLUMNS = (HOURS, HOURS_TO_DATE, DAYS, DAYS_TO_DATE, DAYS_OR_AGE)


def is_timed() -> Column:
    """Return whether a task has both timestamps, and thus hours. Unlike a filter on hours, this can be pushed down."""
    return F.isnotnull(TASK_START) & F.isnotnull(TASK_END)


def with_business_clock(
    df: DataFrame, calendar: WorkCalendar, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Add cumulative business-time columns. ``column_mapping`` maps each new column to its source timestamp column.

    Using two projections stops Spark from repeating the timestamp conversion for each term of the expression.
    """
    seconds_df = df.withColumns(
        {
            name: F.expr(timestamp_to_seconds_sql(f"`{timestamp_col}`"))
            for name, timestamp_col in column_mapping.items()
        }
    )
    return seconds_df.withColumns(
        {name: F.expr(calendar.reading_sql(f"`{name}`")) for name in column_mapping}
    )


def with_business_hours(
    df: DataFrame,
    calendar: WorkCalendar,
    start_col: str = TASK_START,
    end_col: str = TASK_END,
) -> DataFrame:
    """Add ``working_seconds``, hours and days between two timestamps: null if either is missing, 0 if reversed."""
    return (
        with_business_clock(df, calendar, {"_started": start_col, "_ended": end_col})
        .select(
            *df.columns,
            F.expr(elapsed_seconds_sql("_started", "_ended")).alias("working_seconds"),
        )
        .withColumns(
            {
                HOURS: F.expr(seconds_to_hours_sql("working_seconds")),
                DAYS: F.expr(
                    seconds_to_working_days_sql("working_seconds", calendar.shift)
                ),
            }
        )
    )


def with_durations(
    tasks: DataFrame, calendar: WorkCalendar, now: datetime
) -> DataFrame:
    """Add five durations: hours and days to the task's end, both capped at ``now``, and days falling back to age."""
    # ``least`` ignores the null end of an open task, so its duration runs until ``now``.
    capped_end = f"least(_ended, {calendar.reading_sql(timestamp_to_seconds_sql(timestamp_literal_sql(now)))})"
    closed_days, days_to_date = (
        seconds_to_working_days_sql(seconds_col, calendar.shift)
        for seconds_col in ("_closed", "_so_far")
    )
    return (
        with_business_clock(
            tasks, calendar, {"_started": TASK_START, "_ended": TASK_END}
        )
        .selectExpr(
            "*",
            f"{elapsed_seconds_sql('_started', '_ended')} AS _closed",
            f"{elapsed_seconds_sql('_started', capped_end)} AS _so_far",
        )
        .selectExpr(
            "* EXCEPT (_started, _ended, _closed, _so_far)",
            f"{seconds_to_hours_sql('_closed')} AS {HOURS}",
            f"{seconds_to_hours_sql('_so_far')} AS {HOURS_TO_DATE}",
            f"{closed_days} AS {DAYS}",
            f"{days_to_date} AS {DAYS_TO_DATE}",
            f"coalesce({closed_days}, {days_to_date}) AS {DAYS_OR_AGE}",
        )
    )


def count_holidays_between(
    calendar: WorkCalendar, start_col: str, end_col: str
) -> Column:
    """Count the weekday holidays strictly between the dates in two columns. Null or reversed dates give 0."""
    holidays_through_start = calendar.holidays_before_sql(
        f"({day_number_sql(f'`{start_col}`')} + 1)"
    )
    holidays_before_end = calendar.holidays_before_sql(day_number_sql(f"`{end_col}`"))
    return F.expr(f"int(greatest({holidays_before_end} - {holidays_through_start}, 0))")


def is_business_day(calendar: WorkCalendar, timestamp_col: str) -> Column:
    """Return whether ``timestamp_col`` falls on a weekday that is not a holiday, or null if it is null."""
    return F.expr(calendar.is_working_day_sql(day_number_sql(f"`{timestamp_col}`")))
