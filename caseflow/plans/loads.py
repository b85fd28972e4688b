"""Jobs that ingest source data into the bronze layer."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.labels import NO_GROUP
from caseflow.functions.timestamps import parse_mixed_timestamp
from caseflow.operators import ingest, work_groups
from caseflow.operators.extracts import sort_by_arrival, filter_by_extracts
from caseflow.operators.ingest import EXTRACT
from caseflow.operators.staging import TASK_COLUMN_MAPPING
from caseflow.plans.inputs import Inputs, resolve_output_dir
from caseflow.settings import ROW, WORK_GROUP
from caseflow.sources import bronze
from caseflow.sources.case_tables import write_by_case
from caseflow.sources.snapshots import (
    IncompleteOutput,
    VersionManager,
    read_snapshot,
    write_table,
)
from caseflow.sources.tables import DATE_COLUMNS, read_table
from caseflow.sources.workspace import discarding_intermediates, materialize

log = logging.getLogger(__name__)

# Table paths relative to the output directory.
CALENDAR = "bronze/calendar"
TASKS = "bronze/tasks"
EXTRACTS = "bronze/extracts"
GROUP_MAP = "bronze/group_map"
LATEST_EXTRACT = "bronze/latest_extract"

_READ_RESULT_SCHEMA = (
    "extract_id bigint, reader_name string, seen_extract_id bigint, "
    "n_rows bigint, n_cases bigint, first_fila bigint, last_fila bigint"
)


def load_calendar(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the bronze calendar of non-working days and return the stored rows."""
    path = f"{resolve_output_dir(spark, out_dir)}/{CALENDAR}"
    bronze.load_calendar(read_table(spark, data_dir, "nonworking_days"), path)
    return bronze.read_bronze(spark, path)


def load_task_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the bronze task table with the full extract, without PII columns, and return the stored rows."""
    path = f"{resolve_output_dir(spark, out_dir)}/{TASKS}"
    bronze.load_tasks(Inputs(spark, data_dir).table("permit_tasks"), path)
    return bronze.read_bronze(spark, path)


def load_text_extracts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each text extract as a typed bronze snapshot without PII columns, and return the stored rows."""
    path = f"{resolve_output_dir(spark, out_dir)}/{EXTRACTS}"
    bronze.load_extracts(read_table(spark, data_dir, "extract_rows"), path)
    return bronze.read_extracts(spark, path)


def reconcile_loads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load and audit each extract in the manifest: rows read, written and stored, and PII columns dropped."""
    manifest, raw_rows = (
        read_table(spark, data_dir, name) for name in ("extract_files", "extract_rows")
    )
    return bronze.reconcile_loads(
        manifest, raw_rows, f"{resolve_output_dir(spark, out_dir)}/{EXTRACTS}"
    )


def replace_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate a writer crash and retry while overwriting a table with each extract, and return what readers see.

    The first attempt writes all its rows but neither commits nor cleans up. 'after_stop' reads the table at that
    point, 'held' opens it at that point but reads it after the retry, and 'after_switch' opens it after the retry.
    """
    inputs = Inputs(spark, data_dir)
    path = f"{resolve_output_dir(spark, out_dir)}/{LATEST_EXTRACT}"
    version_manager = VersionManager(spark, path)
    read_results = []
    with discarding_intermediates(spark):
        loaded = materialize(bronze.extract_rows(inputs.table("extract_rows")))

        def read_snapshot_or_empty() -> DataFrame:
            try:
                return read_snapshot(spark, path)
            except IncompleteOutput:
                return loaded.limit(0)

        def record_read_result(
            extract_id: int, reader_name: str, df: DataFrame
        ) -> None:
            stats = df.agg(
                F.max(EXTRACT),
                F.count("*"),
                F.countDistinct("codtramite"),
                F.min(ROW),
                F.max(ROW),
            )
            read_results.append((extract_id, reader_name, *stats.first()))

        for extract in sort_by_arrival(inputs.extracts):
            rows = filter_by_extracts(loaded, [extract])
            write_table(rows, version_manager.draft())
            record_read_result(
                extract.extract_id, "after_stop", read_snapshot_or_empty()
            )
            pre_commit_snapshot = read_snapshot_or_empty()
            with version_manager.replacement() as staging_path:
                write_table(rows, staging_path)
            record_read_result(extract.extract_id, "held", pre_commit_snapshot)
            record_read_result(
                extract.extract_id, "after_switch", read_snapshot_or_empty()
            )
    return spark.createDataFrame(read_results, _READ_RESULT_SCHEMA)


def build_group_map(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify the raw tasks before the employee column is dropped, and overwrite the PII-free group map."""
    path = f"{resolve_output_dir(spark, out_dir)}/{GROUP_MAP}"
    store_group_map(Inputs(spark, data_dir), path)
    return read_snapshot(spark, path)


def store_group_map(inputs: Inputs, path: str) -> None:
    """Overwrite the group map at ``path`` using the task log's partition layout, and log its row counts."""
    lookup = inputs.layout.arrange(inputs.classified_tasks).transform(
        work_groups.group_map
    )
    counts = write_by_case(lookup, path, unclassified=F.col(WORK_GROUP) == NO_GROUP)
    n_raw = inputs.heavy_hitters.n_rows
    n_written = counts["n_rows"]
    n_unclassified = counts["unclassified"]
    log.info(
        "group map: %d raw, %d kept, %d classified, %d not",
        n_raw,
        n_written,
        n_written - n_unclassified,
        n_unclassified,
    )


def infer_bronze_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the bronze type and date unit of each column in each extract, to reveal schema drift."""
    return ingest.infer_bronze_types(read_table(spark, data_dir, "extract_rows"))


def parse_mixed_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the text extracts' staged date columns, detecting the format per value to handle mixed formats."""
    dates = (
        parse_mixed_timestamp(name).alias(TASK_COLUMN_MAPPING[name])
        for name in DATE_COLUMNS
        if name in TASK_COLUMN_MAPPING
    )
    return read_table(spark, data_dir, "extract_rows").select(ROW, *dates)
