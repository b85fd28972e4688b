"""Jobs that diff and merge successive full extracts."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators import cases, extracts
from caseflow.operators.durations import with_business_hours
from caseflow.operators.extracts import TRACKED_COLUMNS, TRACKED_DATES, Extract
from caseflow.operators.ingest import EXTRACT, cast_text_columns
from caseflow.operators.staging import stage_tasks
from caseflow.plans.inputs import Inputs, resolve_output_dir
from caseflow.settings import TASK_KEY
from caseflow.sources.maintained import MergeOnReadTable
from caseflow.sources.snapshots import write_and_read_snapshot
from caseflow.sources.tables import EXTRACT_COLUMNS

log = logging.getLogger(__name__)

_VERSION_TYPE = "struct<cutoff_at:timestamp_ntz,extract_id:bigint>"
_MERGED_SCHEMA = (
    "tramite_id bigint, tarea_orden bigint, tarea_norm string, "
    + "".join(f"{name} {EXTRACT_COLUMNS[name]}, " for name in TRACKED_COLUMNS)
    + f"first_seen {_VERSION_TYPE}, last_seen {_VERSION_TYPE}, is_removed boolean"
)


def get_oldest_and_newest_extracts(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """Return the typed rows of the oldest and newest extracts, without dates. Both are empty if there is no extract."""
    typed_rows = cast_text_columns(inputs.table("extract_rows"), date_columns=())
    return extracts.filter_by_extracts(
        typed_rows, inputs.extracts[:1]
    ), extracts.filter_by_extracts(typed_rows, inputs.extracts[-1:])


def extract_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tasks added, removed or updated between consecutive extracts."""
    inputs = Inputs(spark, data_dir)
    return extracts.extract_changes(
        cast_text_columns(inputs.table("extract_rows"), TRACKED_DATES), inputs.extracts
    )


def merged_tasks(spark: SparkSession, out_dir: str) -> MergeOnReadTable:
    """Return the merge-on-read table of all tasks seen in any merged extract."""
    return MergeOnReadTable(spark, f"{out_dir}/merged_tasks", _MERGED_SCHEMA, TASK_KEY)


def merge_into(
    table: MergeOnReadTable, typed_rows: DataFrame, source_extracts: Sequence[Extract]
) -> dict[int, int]:
    """Merge extracts one at a time, and return the number of rows skipped for a missing key, by extract id."""
    missing_key_rows = extracts.filter_by_extracts(typed_rows, source_extracts).where(
        ~extracts.has_task_key()
    )
    skipped_counts = {extract.extract_id: 0 for extract in source_extracts} | dict(
        missing_key_rows.groupBy(EXTRACT).count().collect()
    )
    versions = extracts.get_task_versions(typed_rows)
    for extract in source_extracts:
        max_recency = max(extract.recency, table.notes().get("newest", []))
        merged = extracts.merge_task_versions(
            table.read(),
            extracts.filter_by_extracts(versions, [extract]),
            extract,
            max_recency[1],
        )
        table.replace(merged, {"newest": max_recency})
        log.info(
            "merged extract %d; ignored %d rows without a key",
            extract.extract_id,
            skipped_counts[extract.extract_id],
        )
    return skipped_counts


def merge_extracts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the extracts in arrival order, keeping each task's latest version and soft-deleting removed tasks."""
    inputs = Inputs(spark, data_dir)
    table = merged_tasks(spark, resolve_output_dir(spark, out_dir))
    typed_rows = cast_text_columns(inputs.table("extract_rows"), TRACKED_DATES)
    merge_into(table, typed_rows, extracts.sort_by_arrival(inputs.extracts))
    return table.read().select(
        *TASK_KEY,
        *TRACKED_COLUMNS,
        F.col("first_seen")[EXTRACT].alias("first_extract_id"),
        F.col("last_seen")[EXTRACT].alias("last_extract_id"),
        "is_removed",
    )


def case_state_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every version of each case across the extracts, with its validity period (SCD Type 2)."""
    inputs = Inputs(spark, data_dir)
    typed_rows = cast_text_columns(inputs.table("extract_rows"), TRACKED_DATES).where(
        extracts.has_task_key()
    )
    timed_tasks = with_business_hours(
        stage_tasks(typed_rows, keep=[EXTRACT]), inputs.calendar
    )
    states = cases.case_mart(
        cases.task_mart(timed_tasks, scope=[EXTRACT]), scope=[EXTRACT]
    )
    history = extracts.case_state_history(states, inputs.extracts)
    return write_and_read_snapshot(
        history, f"{resolve_output_dir(spark, out_dir)}/case_state_history"
    )
