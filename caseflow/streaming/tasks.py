"""Task-level tables updated incrementally from a stream of raw tasks.

No watermark is used: tasks can arrive years late or end decades in the future, and all of them must be counted.
Classification drops the employee column before any data reaches the state store or a table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caseflow.functions.numbers import DURATION_TYPE
from caseflow.functions.worktime import WorkCalendar
from caseflow.operators.durations import DAYS, HOURS, with_business_hours
from caseflow.operators.rules import RuleSet
from caseflow.operators.work_groups import (
    SignerLookup,
    classify_raw_tasks,
    build_group_map_entries,
)
from caseflow.operators.workload import compute_weekly_throughput
from caseflow.settings import CASE, POSITION, ROW, TASK_KEY, TASK_NAME, WORK_GROUP
from caseflow.sources.maintained import MergeOnReadTable
from caseflow.streaming.arrivals import Progress, is_replay


def read_timed_tasks(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`append_timed_tasks`. The file sink's metadata log excludes uncommitted batches."""
    id_fields = f"{ROW} bigint, {CASE} bigint, {POSITION} bigint"
    return spark.read.schema(
        f"{id_fields}, {HOURS} {DURATION_TYPE}, {DAYS} {DURATION_TYPE}, {WORK_GROUP} string"
    ).parquet(path)


def append_timed_tasks(
    tasks: DataFrame,
    calendar: WorkCalendar,
    rules: RuleSet,
    signers: SignerLookup,
    path: str,
    config: Progress,
) -> StreamingQuery:
    """Append each anonymised task with its durations and work group exactly once. See :func:`read_timed_tasks`."""
    timed_tasks = with_business_hours(
        classify_raw_tasks(tasks, rules, signers), calendar
    )
    output_df = timed_tasks.select(ROW, CASE, POSITION, HOURS, DAYS, WORK_GROUP)
    return config.start(output_df.writeStream.format("parquet").option("path", path))


def throughput_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return the table of weekly totals per work group."""
    metric_fields = f"n_tasks bigint, n_timed bigint, total_hours {DURATION_TYPE}, max_hours {DURATION_TYPE}"
    return MergeOnReadTable(
        spark,
        path,
        f"week_start date, {WORK_GROUP} string, {metric_fields}",
        ["week_start", WORK_GROUP],
    )


def maintain_weekly_throughput(
    tasks: DataFrame,
    calendar: WorkCalendar,
    rules: RuleSet,
    signers: SignerLookup,
    path: str,
    config: Progress,
) -> StreamingQuery:
    """Stream upserts into the :func:`throughput_table` at ``path``. State is one small entry per week and group."""
    table = throughput_table(tasks.sparkSession, path)
    totals = compute_weekly_throughput(
        with_business_hours(classify_raw_tasks(tasks, rules, signers), calendar)
    )
    # Replays are idempotent: a replayed batch starts from the same state and upserts the same totals.
    return config.start(
        totals.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: table.upsert(batch_df)
        )
    )


def group_map_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return the work-group lookup table. Rows with the same key are merged independently of batch order."""
    key_fields = f"{CASE} bigint, {POSITION} bigint, {TASK_NAME} string"
    schema = f"{key_fields}, {WORK_GROUP} string, first_fila bigint, n_rows bigint"
    merge_aggregates = (
        F.min_by(WORK_GROUP, "first_fila").alias(WORK_GROUP),
        F.min("first_fila").alias("first_fila"),
        F.sum("n_rows").alias("n_rows"),
    )
    return MergeOnReadTable(spark, path, schema, TASK_KEY, merge_aggregates)


def maintain_group_map(
    tasks: DataFrame, rules: RuleSet, signers: SignerLookup, path: str, config: Progress
) -> StreamingQuery:
    """Stream upserts into the :func:`group_map_table` at ``path``.

    The lookup has about as many rows as the task log, so state is kept in the table rather than on the executors.
    """
    table = group_map_table(tasks.sparkSession, path)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_replay(table, batch_id):
            table.upsert(build_group_map_entries(batch_df), {"batch_id": batch_id})

    classified = classify_raw_tasks(tasks, rules, signers).select(
        *TASK_KEY, ROW, WORK_GROUP
    )
    return config.start(classified.writeStream.foreachBatch(upsert_batch))
