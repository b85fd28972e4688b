"""Change data capture between consecutive full extracts."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.text import fold_text
from caseflow.functions.timestamps import timestamp_ntz_literal
from caseflow.operators.ingest import EXTRACT
from caseflow.operators.ordering import first_row_per_key
from caseflow.settings import CASE, POSITION, ROW, TASK_KEY, TASK_NAME

# Bronze columns compared to detect corrected tasks, and the case columns that define a case version.
TRACKED_DATES = ("iniciatarea", "finalizatarea", "fechadecide")
TRACKED_COLUMNS = ("estadotarea", "estadosgc", *TRACKED_DATES)
CASE_STATE_COLUMNS = ("estado_tramite", "decision", "n_tareas", "dias_habiles_sgc")


class Extract(NamedTuple):
    """A delivered extract. Extracts sort from oldest to newest by cutoff time, not by arrival time."""

    cutoff_at: datetime
    extract_id: int
    arrived_at: datetime

    @property
    def recency(self) -> list:
        """Sort key of cutoff time and id that keeps its ordering after a JSON round trip."""
        return [self.cutoff_at.isoformat(timespec="microseconds"), self.extract_id]


def list_delivered_extracts(manifest_df: DataFrame, raw_df: DataFrame) -> list[Extract]:
    """Return the extracts in ``manifest_df`` that have rows in ``raw_df``, oldest first."""
    delivered_df = manifest_df.join(raw_df.select(EXTRACT).distinct(), EXTRACT)
    return sorted(
        Extract(*row) for row in delivered_df.select(*Extract._fields).collect()
    )


def sort_by_arrival(extracts: Sequence[Extract]) -> list[Extract]:
    """Return the extracts sorted by arrival time, then by id."""
    return sorted(
        extracts, key=lambda extract: (extract.arrived_at, extract.extract_id)
    )


def filter_by_extracts(df: DataFrame, extracts: Sequence[Extract]) -> DataFrame:
    """Return the rows that belong to the given extracts."""
    return df.where(F.col(EXTRACT).isin([extract.extract_id for extract in extracts]))


def has_task_key() -> Column:
    """Return whether a bronze row has a case id and a position, which are needed to match it across extracts."""
    return F.isnotnull("codtramite") & F.isnotnull("orden")


def get_task_versions(bronze: DataFrame) -> DataFrame:
    """Deduplicate bronze rows by extract and task key, keeping the tracked columns of the first row."""
    key_columns = (
        F.col("codtramite").alias(CASE),
        F.col("orden").alias(POSITION),
        fold_text("tarea").alias(TASK_NAME),
    )
    keyed_df = bronze.where(has_task_key()).select(
        EXTRACT, *key_columns, ROW, *TRACKED_COLUMNS
    )
    return first_row_per_key(keyed_df, [EXTRACT, *TASK_KEY], [ROW]).drop(ROW)


def extract_changes(bronze: DataFrame, extracts: Sequence[Extract]) -> DataFrame:
    """Return the tasks added, removed or changed in each extract relative to the previous one, in a single pass.

    Each window partition holds at most one row per extract.
    """
    versions = _with_extract_sequence(get_task_versions(bronze), extracts)
    task_window = Window.partitionBy(*TASK_KEY).orderBy("turn")
    extract_seq = F.col("turn")
    changed_names = (
        F.when(~F.col(name).eqNullSafe(F.lag(name).over(task_window)), name)
        for name in TRACKED_COLUMNS
    )
    compared_df = versions.withColumns(
        {
            "is_new": F.lag(extract_seq, default=0).over(task_window)
            != extract_seq - 1,
            "vanishes": F.lead(extract_seq, default=len(extracts) + 1).over(task_window)
            != extract_seq + 1,
            "differing": F.concat_ws(",", *changed_names),
        }
    )

    def build_change_event(
        kind: str, event_seq: Column, changed_columns: Column | None = None
    ) -> Column:
        return F.struct(
            F.try_element_at(_ids(extracts), event_seq).alias(EXTRACT),
            F.lit(kind).alias("change_kind"),
            F.lit(changed_columns).cast("string").alias("changed_columns"),
        )

    upsert_event = F.when(
        F.col("is_new"), build_change_event("added", extract_seq)
    ).when(
        (extract_seq > 1) & (F.col("differing") != ""),
        build_change_event("changed", extract_seq, F.col("differing")),
    )
    delete_event = F.when(
        F.col("vanishes"), build_change_event("removed", extract_seq + 1)
    )
    return (
        compared_df.select(*TASK_KEY, F.inline(F.array(upsert_event, delete_event)))
        .where(F.isnotnull("change_kind"))
        .select(EXTRACT, *TASK_KEY, "change_kind", "changed_columns")
    )


def merge_task_versions(
    target_df: DataFrame, versions: DataFrame, extract: Extract, latest_extract_id: int
) -> DataFrame:
    """Upsert one extract's task versions into ``target_df``. Merges are idempotent and order-independent."""
    extract_version = F.struct(
        timestamp_ntz_literal(extract.cutoff_at).alias("cutoff_at"), EXTRACT
    )
    incoming_df = versions.withColumns(
        {"first_seen": extract_version, "last_seen": extract_version}
    ).drop(EXTRACT)
    return (
        target_df.drop("is_removed")
        .unionByName(incoming_df)
        .groupBy(*TASK_KEY)
        .agg(
            F.max_by(F.struct(*TRACKED_COLUMNS), "last_seen").alias("newest"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .select(*TASK_KEY, "newest.*", "first_seen", "last_seen")
        .withColumn("is_removed", F.col("last_seen")[EXTRACT] != latest_extract_id)
    )


def case_state_history(cases: DataFrame, extracts: Sequence[Extract]) -> DataFrame:
    """Build an SCD Type 2 history from all extracts' case marts, collapsing consecutive extracts with the same state."""
    case_window = Window.partitionBy(CASE).orderBy("turn")
    state = F.struct(*CASE_STATE_COLUMNS)
    is_same_version = (F.lag("turn").over(case_window) == F.col("turn") - 1) & (
        F.lag(state).over(case_window) == state
    )
    cutoffs = F.array(
        *(timestamp_ntz_literal(extract.cutoff_at) for extract in extracts)
    ).cast("array<timestamp_ntz>")
    return (
        _with_extract_sequence(cases, extracts)
        .withColumn("starts_version", F.when(is_same_version, 0).otherwise(1))
        .withColumn("version_no", F.sum("starts_version").over(case_window).cast("int"))
        .groupBy(CASE, "version_no", *CASE_STATE_COLUMNS)
        .agg(
            F.try_element_at(cutoffs, F.min("turn")).alias("valid_from"),
            F.try_element_at(cutoffs, F.max("turn") + 1).alias("valid_to"),
        )
        .select(CASE, "version_no", "valid_from", "valid_to", *CASE_STATE_COLUMNS)
    )


def _ids(extracts: Sequence[Extract]) -> Column:
    return F.lit([extract.extract_id for extract in extracts]).cast("array<bigint>")


def _with_extract_sequence(df: DataFrame, extracts: Sequence[Extract]) -> DataFrame:
    """Filter to the given extracts and add ``turn``, the 1-based position of each row's extract in ``extracts``."""
    extract_seq = F.array_position(_ids(extracts), F.col(EXTRACT)).cast("int")
    return filter_by_extracts(df, extracts).withColumn("turn", extract_seq)
