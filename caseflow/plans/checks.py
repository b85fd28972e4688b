"""Data quality jobs. An empty result means the check passed, except for jobs that report counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.numbers import parse_long
from caseflow.functions.text import fold_text
from caseflow.operators import audits, cases, quality
from caseflow.operators.durations import with_durations
from caseflow.operators.extracts import TRACKED_DATES
from caseflow.operators.ingest import EXTRACT, cast_text_columns
from caseflow.operators.joins import union_all
from caseflow.operators.privacy import find_rows_with_person_names
from caseflow.operators.staging import DAY_OFF, stage_tasks
from caseflow.operators.work_groups import with_task_key
from caseflow.plans.extracts import get_oldest_and_newest_extracts
from caseflow.plans.inputs import Inputs
from caseflow.settings import (
    CASE,
    EMPLOYEE,
    POSITION,
    ROW,
    TASK_END,
    TASK_KEY,
    TASK_START,
)

ACCEPTED_VALUES = {
    cases.COUNTED_FLAG: (cases.YES, cases.NO),
    "estado_tarea": ("Pendiente", "Terminada", "Devuelta"),
    "estado_tramite": ("En curso", "Terminado", "Suspendido", "Anulado"),
}


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all ten checks on each extract's marts, and report the failures and whether the extract can be published."""
    inputs = Inputs(spark, data_dir)
    staged = stage_tasks(
        cast_text_columns(inputs.table("extract_rows"), TRACKED_DATES), keep=[EXTRACT]
    )
    tasks = cases.task_mart(
        with_durations(staged, inputs.calendar, inputs.now), scope=[EXTRACT]
    )
    return quality.quality_gate(tasks, inputs.staged_calendar, [EXTRACT])


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing or unparseable case ids and task positions in the extracts, with their raw values."""
    raw_rows = Inputs(spark, data_dir).table("extract_rows")
    required = raw_rows.unpivot(
        [ROW, EXTRACT], ["codtramite", "orden"], "column_name", "raw_value"
    )
    return required.where(parse_long("raw_value").isNull()).select(
        ROW, "column_name", EXTRACT, "raw_value"
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate values of the keys that should uniquely identify a task or a non-working day."""
    inputs = Inputs(spark, data_dir)
    unique_keys = {
        "case_order": (inputs.staged_tasks, [CASE, POSITION]),
        "case_order_task": (inputs.staged_tasks, [CASE, POSITION, "tarea_id"]),
        "calendar_id": (inputs.staged_calendar, ["id_nolaboral"]),
        "calendar_date": (inputs.staged_calendar, [DAY_OFF]),
    }
    return union_all(
        [
            quality.check_unique(df, key_columns).select(
                F.lit(name).alias("check_name"),
                F.concat_ws("|", *key_columns).alias("key_text"),
                "n_rows",
            )
            for name, (df, key_columns) in unique_keys.items()
        ]
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state and flag values in the task mart that are not in ``ACCEPTED_VALUES``."""
    return quality.check_accepted_values(
        cases.task_mart(Inputs(spark, data_dir).staged_tasks), ACCEPTED_VALUES
    )


def check_task_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tasks with missing required times or negative durations, one row per failed check."""
    timed_tasks = Inputs(spark, data_dir).timed_tasks
    violations = {
        **quality.build_task_checks(
            timed_tasks, only=("hours_present", "durations_non_negative")
        ).offences,
        "start_present": quality.is_null_when(TASK_START, F.isnotnull(TASK_END)),
        "end_present": quality.is_null_when(
            TASK_END, fold_text("estado_tarea") == "terminada"
        ),
        "elapsed_non_negative": F.col(TASK_END) < F.col(TASK_START),
    }
    return quality.check_rows(timed_tasks, violations).select(ROW, "check_name", CASE)


def check_join_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the join keys on which the oldest extract, if not deduplicated, would fan out the newest one's tasks."""
    lookup, tasks = (
        with_task_key(stage_tasks(df))
        for df in get_oldest_and_newest_extracts(Inputs(spark, data_dir))
    )
    return quality.check_join_cardinality(tasks, lookup, TASK_KEY)


def check_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tasks whose name contains an employee name, with the match count. The names and text are omitted."""
    inputs = Inputs(spark, data_dir)
    person_names = (
        inputs.table("permit_tasks")
        .select(EMPLOYEE)
        .union(inputs.table("signers").select("signer_name"))
    )
    return find_rows_with_person_names(
        inputs.staged_tasks.select(ROW, CASE, "tarea_nombre"),
        "tarea_nombre",
        person_names,
    )


def check_calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per year, weekend days missing from the calendar and tasks outside it, whose holidays are unknown."""
    inputs = Inputs(spark, data_dir)
    return quality.check_calendar_coverage(inputs.staged_tasks, inputs.staged_calendar)


def check_missed_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cases where a misspelled milestone causes time to be counted from the wrong task, or not at all."""
    return audits.find_missed_milestones(Inputs(spark, data_dir).staged_tasks)


def check_repeated_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cases with duplicate tasks in the extract, and the counted hours that the duplicates add."""
    return audits.find_duplicate_tasks(Inputs(spark, data_dir).task_mart)


def check_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmappable coordinates by reason: incomplete, non-numeric, swapped, zero or out of bounds."""
    return audits.count_invalid_coordinates(
        Inputs(spark, data_dir).table("permit_tasks")
    )
