"""Jobs that compute working time per task."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.columns import block_filter_pushdown
from caseflow.functions.sql import register_sql_functions
from caseflow.functions.timestamps import timestamp_ntz_literal
from caseflow.functions.worktime import weekdays_between
from caseflow.operators import durations
from caseflow.operators.durations import DAYS, HOURS
from caseflow.operators.ordering import top_n_per_key
from caseflow.plans.inputs import Inputs
from caseflow.settings import (
    CASE,
    OFFICE_SHIFT,
    POSITION,
    REPORT_TIME,
    ROW,
    TASK_END,
    TASK_ORDER,
    TASK_START,
    Shift,
)

_EXTRACT_TIMES_SQL = """
SELECT
    fila,
    inicio,
    fin,
    weekdays_between(inicio, fin) AS n_weekdays,
    shift_hours(inicio, fin) AS first_day_hours,
    business_hours(inicio, fin) AS horas_habiles
FROM (
    SELECT fila, parse_mixed_timestamp(iniciatarea) AS inicio, parse_mixed_timestamp(finalizatarea) AS fin
    FROM {cells}
)
"""


def business_hours(
    spark: SparkSession, data_dir: str, shift: Shift = OFFICE_SHIFT
) -> DataFrame:
    """Compute each task's working seconds, hours and days, excluding nights, weekends and holidays."""
    inputs = Inputs(spark, data_dir, shift=shift)
    timed_df = durations.with_business_hours(inputs.staged_tasks, inputs.calendar)
    return timed_df.select(ROW, "working_seconds", HOURS, DAYS)


def holidays_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the weekdays each task spans and the holidays strictly between its start and end."""
    inputs = Inputs(spark, data_dir)
    return inputs.staged_tasks.select(
        ROW,
        weekdays_between(TASK_START, TASK_END).alias("n_weekdays"),
        durations.count_holidays_between(inputs.calendar, TASK_START, TASK_END).alias(
            "n_holidays"
        ),
    )


def flag_business_days(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Flag whether each task's start, end, and end capped at ``now`` fall on business days."""
    inputs = Inputs(spark, data_dir)
    timestamp_cols = {
        "es_habil_ini": TASK_START,
        "es_habil_fin": TASK_END,
        "es_habil_fin_hoy": "capped_end",
    }
    return inputs.staged_tasks.withColumn(
        "capped_end", F.least(TASK_END, timestamp_ntz_literal(now))
    ).select(
        ROW,
        *(
            durations.is_business_day(inputs.calendar, col).alias(flag)
            for flag, col in timestamp_cols.items()
        )
    )


def sql_time_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL time functions and use them to compute durations from the text extracts."""
    inputs = Inputs(spark, data_dir)
    register_sql_functions(spark, inputs.calendar)
    return spark.sql(_EXTRACT_TIMES_SQL, cells=inputs.table("extract_rows"))


def preview_timed_tasks(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the first ``count`` tasks with positive working time, to spot-check a new build."""
    sort_cols = [F.asc_nulls_last(name) for name in (CASE, *TASK_ORDER)]
    timed_df = Inputs(spark, data_dir).timed_tasks.withColumn(
        HOURS, block_filter_pushdown(F.col(HOURS))
    )
    preview_df = timed_df.where(F.col(HOURS) > 0).orderBy(*sort_cols).limit(count)
    return top_n_per_key(preview_df, [], sort_cols, count).select(
        "rank_no", CASE, POSITION, "tarea_nombre", TASK_START, TASK_END, HOURS, DAYS
    )
