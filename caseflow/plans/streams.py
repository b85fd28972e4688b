"""Streaming jobs that use a data directory's calendar, rules and signers as of query start.

Each query watches the ``landing`` directory and maintains a table at ``path``. Readers for these tables are in
``caseflow.streaming``.
"""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from caseflow.plans.inputs import Inputs
from caseflow.streaming import tasks
from caseflow.streaming.arrivals import Progress, read_task_stream
from caseflow.streaming.case_clock import CaseTotalsTable
from caseflow.streaming.extracts import PublishedMarts


def follow_timed_tasks(
    spark: SparkSession, data_dir: str, landing: str, path: str, progress: Progress
) -> StreamingQuery:
    """Anonymise and classify incoming tasks, compute their durations, and append each exactly once."""
    inputs = Inputs(spark, data_dir)
    stream_df = read_task_stream(spark, landing)
    return tasks.append_timed_tasks(
        stream_df, inputs.calendar, inputs.rules, inputs.signers, path, progress
    )


def follow_case_clock(
    spark: SparkSession, data_dir: str, landing: str, path: str, progress: Progress
) -> StreamingQuery:
    """Maintain the counted working time of each case, handling late-arriving start milestones."""
    return CaseTotalsTable(spark, path).maintain(
        read_task_stream(spark, landing), Inputs(spark, data_dir).calendar, progress
    )


def follow_weekly_throughput(
    spark: SparkSession, data_dir: str, landing: str, path: str, progress: Progress
) -> StreamingQuery:
    """Maintain weekly counts and hours of completed tasks per work group."""
    inputs = Inputs(spark, data_dir)
    stream_df = read_task_stream(spark, landing)
    return tasks.maintain_weekly_throughput(
        stream_df, inputs.calendar, inputs.rules, inputs.signers, path, progress
    )


def follow_group_map(
    spark: SparkSession, data_dir: str, landing: str, path: str, progress: Progress
) -> StreamingQuery:
    """Update the work group lookup table as tasks arrive, so it does not go stale."""
    inputs = Inputs(spark, data_dir)
    stream_df = read_task_stream(spark, landing)
    return tasks.maintain_group_map(
        stream_df, inputs.rules, inputs.signers, path, progress
    )


def follow_extracts(
    spark: SparkSession, data_dir: str, landing: str, path: str, progress: Progress
) -> StreamingQuery:
    """Replace the published marts whenever a newer extract lands and passes its checks."""
    return PublishedMarts(spark, path).follow(
        landing, Inputs(spark, data_dir).staged_calendar, progress
    )
