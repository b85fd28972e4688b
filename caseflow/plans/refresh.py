"""Weekly pipeline from the raw extract to the dashboard documents. The export runs only if every check passes.

Tasks are shuffled by case once, when written to bronze. The group map and both marts preserve that bucketing, so
start milestone lookups, roll-ups, step numbering and the join of gold to the group map all run per bucket.
"""

from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from datetime import datetime
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators.dashboard import Dashboard
from caseflow.operators.durations import with_durations
from caseflow.operators.heavy_hitters import HeavyHitters
from caseflow.operators.staging import stage_tasks
from caseflow.operators.steps import assign_groups_by_bucket, with_step_numbers
from caseflow.plans import loads, marts
from caseflow.plans.dashboard import EXPORT, SOURCES
from caseflow.plans.inputs import Inputs, resolve_output_dir
from caseflow.session import session_settings
from caseflow.settings import CASE, REPORT_TIME
from caseflow.sources import bronze, documents, files
from caseflow.sources.case_tables import BUCKETED_JOIN_SETTINGS, read_by_case
from caseflow.sources.layers import GOLD, Layers
from caseflow.sources.snapshots import IncompleteOutput, read_manifest
from caseflow.sources.workspace import discarding_intermediates

# Values that enable ingestion. Any other value leaves the stored bronze layer unchanged.
_TRUTHY_VALUES = ("1", "true", "yes", "si", "sí")

# Records whether all three bronze loads come from the same completed ingest, and the heavy hitters found in the tasks.
_INGEST_STATE_PATH = "bronze/_ingest_state.json"


class Stage(Enum):
    """Pipeline stages in execution order. Gold is complete only after its checks pass."""

    BRONZE = "bronze"
    SILVER = "silver"
    GOLD = "gold"
    EXPORT = "export"


@dataclass(frozen=True)
class RunResult:
    """The last stage that a run completed, and the checks that failed."""

    reached: Stage
    failed_checks: dict[str, int] = field(default_factory=dict)


def refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    now: datetime,
    ingest: bool | str = False,
    stop_after: Stage = Stage.EXPORT,
    export: Callable[[Dashboard], object] | None = None,
) -> RunResult:
    """Reload bronze if ``ingest`` is enabled, rebuild and validate silver and gold from stored bronze, then export.

    With ingestion disabled, the raw extract and calendar are never read, so the same call resumes an interrupted run.
    If a check fails, the stored gold layer and any previous export are left unchanged. Pass an ``export`` callback to
    override the default export, which writes the two dashboard documents to ``out_dir``.
    """
    inputs = Inputs(spark, data_dir)
    if str(ingest).strip().lower() in _TRUTHY_VALUES:
        _ingest(inputs, out_dir)
    heavy_hitters = _require_bronze(spark, out_dir)
    catalog = Layers(spark, out_dir, stored=(GOLD,))
    task_path = f"{out_dir}/{loads.TASKS}"
    calendar_df = bronze.read_bronze(spark, f"{out_dir}/{loads.CALENDAR}")
    marts.publish_bronze(catalog, bronze.read_bronze(spark, task_path), calendar_df)
    if stop_after is Stage.BRONZE:
        return RunResult(stop_after)
    calendar = marts.publish_silver(catalog, now)
    if stop_after is Stage.SILVER:
        return RunResult(stop_after)
    tasks = bronze.read_tasks_by_case(spark, task_path)
    n_tasks = read_manifest(spark, task_path)["n_rows"]
    with discarding_intermediates(spark):
        timed_tasks = tasks.transform(
            lambda df: with_durations(stage_tasks(df), calendar, now)
        )
        if failed_checks := marts.replace_gold(catalog, timed_tasks, n_tasks):
            return RunResult(Stage.SILVER, failed_checks)
        if stop_after is Stage.GOLD:
            return RunResult(stop_after)
        (export or partial(_export, spark, f"{out_dir}/{EXPORT}"))(
            _build_dashboard(inputs, catalog, n_tasks, heavy_hitters)
        )
    return RunResult(Stage.EXPORT)


def weekly_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = REPORT_TIME,
) -> DataFrame:
    """Run the full pipeline and return the decoded cases from the export, each with its exported task count.

    Returns an empty DataFrame if a check fails.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    export = _read_run_export(
        spark, out_dir, refresh(spark, data_dir, out_dir, now, ingest=True)
    )
    return (
        export.case_cards()
        .join(export.history_lengths(), CASE, "left")
        .fillna(0, ["n_history"])
    )


def refresh_after_stop(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = REPORT_TIME,
) -> DataFrame:
    """Simulate a recovery: stop before gold, resume without ingestion, and return the exported work group stats.

    Returns an empty DataFrame if a check fails.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    refresh(spark, data_dir, out_dir, now, ingest=True, stop_after=Stage.SILVER)
    return _read_run_export(
        spark, out_dir, refresh(spark, data_dir, out_dir, now, ingest=False)
    ).group_stats()


def _ingest(inputs: Inputs, out_dir: str) -> None:
    """Overwrite the bronze layer and save the tasks' heavy hitters in the ingest state file."""
    spark = inputs.spark
    state_path = f"{out_dir}/{_INGEST_STATE_PATH}"
    # Fail fast on a missing input, while the previous bronze layer is still marked complete.
    calendar_df, raw_df, *_ = map(
        inputs.table, ("nonworking_days", "permit_tasks", "group_rules", "signers")
    )
    files.replace_json(spark, state_path, {"finished": False})
    bronze.load_calendar(calendar_df, f"{out_dir}/{loads.CALENDAR}")
    bronze.load_tasks_by_case(
        raw_df, inputs.heavy_hitters.n_rows, inputs.layout, f"{out_dir}/{loads.TASKS}"
    )
    loads.store_group_map(inputs, f"{out_dir}/{loads.GROUP_MAP}")
    files.replace_json(
        spark, state_path, {"finished": True, "common": asdict(inputs.heavy_hitters)}
    )


def _require_bronze(spark: SparkSession, out_dir: str) -> HeavyHitters | None:
    """Raise unless ingestion has completed, and return the saved heavy hitters, if any."""
    state_path = f"{out_dir}/{_INGEST_STATE_PATH}"
    state = (
        files.read_json(spark, state_path) if files.exists(spark, state_path) else {}
    )
    if not state.get("finished"):
        raise IncompleteOutput(
            f"{out_dir} has no complete bronze layer; run again with ingest on"
        )
    return HeavyHitters(**state["common"]) if "common" in state else None


def _build_dashboard(
    inputs: Inputs, catalog: Layers, n_tasks: int, common: HeavyHitters | None
) -> Dashboard:
    paths = f"{catalog.folder(GOLD)}/task_mart", f"{catalog.root}/{loads.GROUP_MAP}"
    tasks, group_map = (read_by_case(inputs.spark, path) for path in paths)
    with session_settings(inputs.spark, BUCKETED_JOIN_SETTINGS):
        steps = with_step_numbers(
            assign_groups_by_bucket(tasks, group_map, inputs.rules, common)
        )
        return Dashboard.of(steps, n_tasks, inputs.places, common)


def _export(spark: SparkSession, path: str, dashboard: Dashboard) -> None:
    documents.export_dashboard(dashboard, path, SOURCES)
    documents.Export.read(spark, path).report()


def _read_run_export(
    spark: SparkSession, out_dir: str, outcome: RunResult
) -> documents.Export:
    """Read this run's export, or return an empty one if the run did not complete the export stage."""
    if outcome.reached is not Stage.EXPORT:
        return documents.Export.empty(spark)
    return documents.Export.read(spark, f"{out_dir}/{EXPORT}")
