"""Streaming ingestion from a landing directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from caseflow.sources.maintained import MergeOnReadTable
from caseflow.sources.tables import SCHEMAS


@dataclass(frozen=True)
class Progress:
    """Checkpoint location and trigger interval for a stream. All executors must be able to reach the checkpoint.

    Without an ``interval`` (e.g. '5 minutes'), the stream processes available data and stops; the next run resumes.
    """

    checkpoint: str
    interval: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start or resume the stream."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )


def read_task_stream(
    spark: SparkSession, landing_dir: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw task rows from the Parquet files that arrive in ``landing_dir``."""
    reader = spark.readStream.schema(SCHEMAS["permit_tasks"])
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(landing_dir)


def is_replay(table: MergeOnReadTable, batch_id: int) -> bool:
    """Return whether this batch is already committed to ``table``, whose writer must record each ``batch_id``.

    Spark replays only the latest batch. An earlier id means the checkpoint was replaced and raises an error,
    because skipping such batches would silently lose tasks.
    """
    last_batch_id = table.notes().get("batch_id", -1)
    if batch_id < last_batch_id:
        raise RuntimeError(
            f"{table.path} is at batch {last_batch_id}, but the stream's checkpoint is at batch {batch_id}"
        )
    return batch_id == last_batch_id
