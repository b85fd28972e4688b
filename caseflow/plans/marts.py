"""Jobs that build, validate and publish the silver and gold layers."""

import logging
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.numbers import sum_durations
from caseflow.functions.worktime import WorkCalendar
from caseflow.operators import cases, kpis, quality, staging
from caseflow.operators.durations import HOURS, with_durations
from caseflow.operators.ingest import conform_calendar, drop_pii
from caseflow.operators.joins import union_all
from caseflow.operators.layout import ByCase
from caseflow.operators.ordering import with_row_number
from caseflow.operators.steps import counted_tasks
from caseflow.plans import loads
from caseflow.plans.inputs import Inputs, resolve_output_dir
from caseflow.session import create_isolated_session
from caseflow.settings import (
    CASE,
    OFFICE_SHIFT,
    POSITION,
    REPORT_TIME,
    ROW,
    TASK_START,
    Shift,
)
from caseflow.sources.bronze import UnbalancedLoad
from caseflow.sources.case_tables import read_by_case, write_by_case
from caseflow.sources.layers import BRONZE, GOLD, SILVER, Layers, register_table
from caseflow.sources.snapshots import VersionManager
from caseflow.sources.workspace import discarding_intermediates, materialize

log = logging.getLogger(__name__)

_KEY_CHECKS = ("case_id_not_null", "order_not_null")


def stage_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the task log with its fixed silver schema. Fail if any task has a null case ID or position."""
    staged_df = Inputs(spark, data_dir).staged_tasks
    quality.require_checks_pass(quality.build_task_checks(staged_df, only=_KEY_CHECKS))
    return Layers(spark).publish(staged_df, "stage_tasks")


def stage_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the calendar with its fixed silver schema, logging null or duplicate IDs and dates."""
    staged_df = Inputs(spark, data_dir).staged_calendar
    quality.count_failures(quality.build_calendar_checks(staged_df))
    return Layers(spark).publish(staged_df, "stage_calendar")


def timed_tasks(
    spark: SparkSession,
    data_dir: str,
    now: datetime = REPORT_TIME,
    shift: Shift = OFFICE_SHIFT,
) -> DataFrame:
    """Validate and publish the staged tasks to silver with their working time, both at close and as of ``now``."""
    timed_df = Inputs(spark, data_dir, now, shift).timed_tasks
    quality.require_checks_pass(
        quality.build_task_checks(
            timed_df, only=("hours_present", "durations_non_negative")
        )
    )
    return Layers(spark).publish(timed_df, "timed_tasks")


def task_mart(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Publish timed tasks to gold with their case's start milestone, flagging those that count toward its duration."""
    inputs = Inputs(spark, data_dir, now)
    quality.require_checks_pass(
        quality.build_task_checks(inputs.staged_tasks, only=_KEY_CHECKS)
    )
    tasks = quality.enforce_row_checks(
        quality.build_task_checks(inputs.task_mart, only=["flag_accepted"])
    )
    return Layers(spark).publish(tasks, "task_mart", GOLD)


def case_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per case to gold, with working time since its start milestone, latest attributes and location."""
    cases_df = materialize(Inputs(spark, data_dir).case_mart)
    quality.require_checks_pass(quality.build_case_checks(cases_df))
    return Layers(spark).publish(cases_df, "case_mart", GOLD)


def publish_bronze(catalog: Layers, tasks: DataFrame, calendar_df: DataFrame) -> None:
    """Register the task and calendar sources in bronze, dropping PII columns."""
    catalog.publish(drop_pii(tasks), "tasks", BRONZE)
    catalog.publish(conform_calendar(calendar_df), "calendar", BRONZE)


def publish_silver(
    catalog: Layers, now: datetime, shift: Shift = OFFICE_SHIFT
) -> WorkCalendar:
    """Build the three silver tables from the published bronze tables and return the calendar used for durations."""
    staged_df = catalog.publish(
        staging.stage_tasks(catalog.table(BRONZE, "tasks")), "stage_tasks"
    )
    calendar_df = catalog.publish(
        staging.stage_calendar(catalog.table(BRONZE, "calendar")), "stage_calendar"
    )
    calendar = WorkCalendar.from_days_off(calendar_df, staging.DAY_OFF, shift)
    catalog.publish(with_durations(staged_df, calendar, now), "timed_tasks")
    return calendar


def replace_gold(
    catalog: Layers, bucketed_tasks: ByCase, n_tasks: int
) -> dict[str, int]:
    """Build both marts with the bucketing of the timed tasks, and commit them atomically if all ten checks pass.

    Returns the failure count of each failed check. Raises ``UnbalancedLoad`` if the task count differs from
    ``n_tasks``, for example when a bronze file is missing.
    """
    spark, failed_checks = catalog.spark, {}
    with suppress(quality.QualityError), VersionManager(
        spark, f"{catalog.root}/{GOLD}"
    ).replacement() as new_version:
        task_path = f"{new_version.folder}/task_mart"
        case_path = f"{new_version.folder}/case_mart"
        tasks = counted_tasks(bucketed_tasks)
        metrics = write_by_case(
            tasks, task_path, **quality.build_task_checks(tasks.whole).offences
        )
        if (n_rows := metrics.pop("n_rows")) != n_tasks:
            raise UnbalancedLoad(
                f"{n_tasks} tasks were loaded, but storage holds {n_rows}"
            )
        write_by_case(
            read_by_case(spark, task_path).transform(cases.case_mart), case_path
        )
        case_checks = quality.build_case_checks(read_by_case(spark, case_path).rows)
        metrics |= quality.count_failures(
            case_checks,
            quality.build_calendar_checks(catalog.table(SILVER, "stage_calendar")),
        )
        if failed_checks := {name: count for name, count in metrics.items() if count}:
            log.warning("gold stays as it was; failed checks: %s", failed_checks)
            raise quality.QualityError(f"failed checks: {failed_checks}")
    catalog.attach()
    return failed_checks


def build_layers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = REPORT_TIME,
) -> DataFrame:
    """Publish and validate all five silver and gold tables, and return summary metrics for each.

    The tables are persisted if ``out_dir`` is given, and registered as views otherwise.
    """
    inputs = Inputs(spark, data_dir)
    catalog = Layers(spark, out_dir, stored=(SILVER, GOLD) if out_dir else ())
    publish_bronze(
        catalog, inputs.table("permit_tasks"), inputs.table("nonworking_days")
    )
    publish_silver(catalog, now)
    tasks = catalog.publish(
        cases.task_mart(catalog.table(SILVER, "timed_tasks")), "task_mart", GOLD
    )
    # Validate the published task mart, compute its metrics and build the case mart in a single pass.
    rollup = quality.CheckedRollUp.of(tasks)
    cases_df = catalog.publish(rollup.cases, "case_mart", GOLD)
    calendar_df = catalog.table(SILVER, "stage_calendar")
    quality.count_failures(
        rollup,
        quality.build_case_checks(cases_df),
        quality.build_calendar_checks(calendar_df),
    )

    n_rows = F.count("*").alias("n_rows")
    n_cases = F.countDistinct(CASE).alias("n_cases")
    n_tasks = F.coalesce(F.sum("n_tareas"), F.lit(0)).alias("n_rows")
    task_hours, case_hours = (
        sum_durations(name).alias("total_hours")
        for name in (HOURS, "horas_habiles_todas")
    )
    metrics = {
        (SILVER, "stage_tasks"): catalog.table(SILVER, "stage_tasks").agg(
            n_rows, n_cases
        ),
        (SILVER, "stage_calendar"): calendar_df.agg(n_rows),
        (SILVER, "timed_tasks"): catalog.table(SILVER, "timed_tasks").agg(
            n_rows, n_cases, task_hours
        ),
        (GOLD, "task_mart"): rollup.groups.agg(n_tasks, n_cases, case_hours),
        (GOLD, "case_mart"): cases_df.agg(n_rows, n_cases, case_hours),
    }
    return union_all(
        [
            totals_df.select(
                F.lit(name).alias("relation_name"), F.lit(layer).alias("layer"), "*"
            )
            for (layer, name), totals_df in metrics.items()
        ]
    )


def catalog_layers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = REPORT_TIME,
    prefix: str = "",
) -> DataFrame:
    """Write all three layers, register them as persistent catalog tables, and profile every column.

    Each namespace is ``prefix`` followed by the layer name. Profiling runs in an isolated session that resolves the
    tables only by their catalog names.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    catalog = Layers(spark, out_dir, stored=(SILVER, GOLD))
    publish_bronze(
        catalog,
        *(
            load(spark, data_dir, out_dir)
            for load in (loads.load_task_extract, loads.load_calendar)
        ),
    )
    publish_silver(catalog, now)
    with discarding_intermediates(spark):
        tasks = catalog.publish(
            cases.task_mart(catalog.table(SILVER, "timed_tasks")), "task_mart", GOLD
        )
    catalog.publish(cases.case_mart(tasks), "case_mart", GOLD)
    bronze_dirs = {
        (BRONZE, "permit_tasks"): loads.TASKS,
        (BRONZE, "nonworking_days"): loads.CALENDAR,
    }
    paths = {
        table_key: f"{out_dir}/{subdir}" for table_key, subdir in bronze_dirs.items()
    } | catalog.stored_tables()
    for (layer, name), path in paths.items():
        register_table(spark, prefix + layer, name, path)
    isolated_session = create_isolated_session(spark)
    tables = {
        (layer, name): isolated_session.sql(f"SELECT * FROM `{prefix}{layer}`.{name}")
        for layer, name in paths
    }
    return union_all(
        [_profile_columns(df, layer, name) for (layer, name), df in tables.items()]
    )


def case_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's latest valid location, from the case or a site visit. Missing locations are not imputed."""
    return cases.get_case_locations(Inputs(spark, data_dir).staged_tasks)


def task_row_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive, deterministic row numbers across the whole task log, in case and task order."""
    sort_cols = [CASE, POSITION, "tarea_id", TASK_START, ROW]
    return with_row_number(
        Inputs(spark, data_dir).staged_tasks.select(*sort_cols), sort_cols, "tarea_rn"
    ).select(ROW, "tarea_rn")


def hours_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals for the timed tasks."""
    return kpis.profile_task_hours(Inputs(spark, data_dir).timed_tasks)


def case_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals for the case mart."""
    return kpis.case_profile(Inputs(spark, data_dir).case_mart)


def _profile_columns(df: DataFrame, layer: str, name: str) -> DataFrame:
    """Return one row per column with its data type, row count and null count, using a single scan."""
    struct_exprs = ", ".join(
        f"struct('{column}' AS column_name, '{layer}' AS layer, '{dtype}' AS data_type, count(*) AS n_rows, "
        f"count(*) - count(`{column}`) AS n_null)"
        for column, dtype in df.dtypes
    )
    stats_df = df.selectExpr(f"array({struct_exprs}) AS columns")
    return stats_df.selectExpr(f"'{name}' AS relation_name", "inline(columns)")
