"""Republish the marts whenever a newer extract arrives and passes its data quality checks.

An extract may span many files, so the stream reads manifests: each delivery writes its rows first and its manifest
last. Each extract's marts are written to new directories, then a single commit log record stores both the outcome
and the published location. Readers therefore switch to both tables atomically.
"""

import logging
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from caseflow.functions.worktime import WorkCalendar
from caseflow.operators.cases import case_mart, task_mart
from caseflow.operators.durations import with_durations
from caseflow.operators.extracts import Extract
from caseflow.operators.ingest import EXTRACT, drop_pii, cast_text_columns
from caseflow.operators.quality import (
    CheckedRollUp,
    build_calendar_checks,
    build_case_checks,
    count_failures,
)
from caseflow.operators.staging import DAY_OFF, stage_tasks
from caseflow.sources import files
from caseflow.sources.maintained import CommitLog, Record
from caseflow.sources.snapshots import read_snapshot, write_and_read_snapshot
from caseflow.sources.tables import SCHEMAS, empty_table
from caseflow.sources.workspace import discarding_intermediates
from caseflow.streaming.arrivals import Progress

log = logging.getLogger(__name__)

PUBLISHED = "published"
OLDER = "older"
FAULTY = "faulty"
EMPTY = "empty"

_MANIFEST_SCHEMA = "extract_id bigint, cutoff_at timestamp_ntz, arrived_at timestamp_ntz, folder string"


def deliver_extract(raw_df: DataFrame, extract: Extract, landing_dir: str) -> None:
    """Write an extract's raw text rows to the landing directory, then commit its manifest."""
    name = f"{extract.extract_id}-{uuid4().hex}"
    raw_df.write.parquet(f"{landing_dir}/rows/{name}")
    manifest = {
        EXTRACT: extract.extract_id,
        "cutoff_at": extract.cutoff_at.isoformat(),
        "arrived_at": extract.arrived_at.isoformat(),
        "folder": f"rows/{name}",
    }
    files.commit_json(
        raw_df.sparkSession, f"{landing_dir}/manifests", f"{name}.json", manifest
    )


class PublishedMarts:
    """The task and case marts at ``path``, built from the latest extract that passed its quality checks."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        self._journal = CommitLog(spark, f"{path}/journal")

    def follow(
        self, landing_dir: str, staged_calendar: DataFrame, config: Progress
    ) -> StreamingQuery:
        """Start a streaming query that loads and validates each extract in ``landing_dir``, in arrival order."""
        calendar = WorkCalendar.from_days_off(staged_calendar, DAY_OFF)

        def process_batch(manifests: DataFrame, _: int) -> None:
            processed = {record["delivery"] for record in self._journal.records()}
            pending = manifests.orderBy("arrived_at", EXTRACT, "folder").select(
                *Extract._fields, "folder"
            )
            for *extract_fields, folder in pending.toLocalIterator():
                if folder not in processed:
                    raw_df = self._spark.read.schema(SCHEMAS["extract_rows"]).parquet(
                        f"{landing_dir}/{folder}"
                    )
                    decision = self._decide(
                        Extract(*extract_fields), raw_df, staged_calendar, calendar
                    )
                    self._journal.append({"delivery": folder, **decision})

        files.make_folder(self._spark, f"{landing_dir}/manifests")
        manifests = (
            self._spark.readStream.schema(_MANIFEST_SCHEMA)
            .option("mode", "FAILFAST")
            .json(f"{landing_dir}/manifests")
        )
        return config.start(manifests.writeStream.foreachBatch(process_batch))

    def decisions(self) -> list[Record]:
        """Return each delivery's record, in order, with its ``extract_id``, ``outcome`` and ``failed_checks``."""
        return self._journal.records()

    def tasks(self) -> DataFrame:
        """Return the published task mart with its ``extract_id``. Empty until an extract passes validation."""
        current = self._journal.latest().get("current")
        if current is None:
            return _build_task_mart(
                empty_table(self._spark, SCHEMAS["extract_rows"]),
                WorkCalendar(),
                datetime.now(),
            )
        return read_snapshot(self._spark, f"{self._path}/{current['folder']}/task_mart")

    def cases(self) -> DataFrame:
        """Return the published case mart with its ``extract_id``. Empty until an extract passes validation."""
        current = self._journal.latest().get("current")
        if current is None:
            return case_mart(self.tasks(), scope=[EXTRACT])
        return read_snapshot(self._spark, f"{self._path}/{current['folder']}/case_mart")

    def _decide(
        self,
        extract: Extract,
        raw_df: DataFrame,
        days_off: DataFrame,
        calendar: WorkCalendar,
    ) -> Record:
        current = self._journal.latest().get("current")
        failed_checks = {}
        if raw_df.isEmpty():
            outcome = EMPTY
        else:
            with discarding_intermediates(self._spark):
                tasks = _build_task_mart(raw_df, calendar, extract.cutoff_at)
                rollup = CheckedRollUp.of(tasks, scope=[EXTRACT])
                failure_counts = count_failures(
                    rollup,
                    build_case_checks(rollup.cases),
                    build_calendar_checks(days_off),
                )
                failed_checks = {
                    name: count for name, count in failure_counts.items() if count
                }
                is_stale = current and extract.recency <= current["recency"]
                outcome = FAULTY if failed_checks else OLDER if is_stale else PUBLISHED
                if outcome == PUBLISHED:
                    current = {
                        "recency": extract.recency,
                        "folder": f"marts-{uuid4().hex}",
                    }
                    write_and_read_snapshot(
                        tasks, f"{self._path}/{current['folder']}/task_mart"
                    )
                    write_and_read_snapshot(
                        rollup.cases, f"{self._path}/{current['folder']}/case_mart"
                    )
        log.info("extract %d: %s %s", extract.extract_id, outcome, failed_checks or "")
        return {
            EXTRACT: extract.extract_id,
            "outcome": outcome,
            "failed_checks": failed_checks,
            "current": current,
        }


def _build_task_mart(
    raw_df: DataFrame, calendar: WorkCalendar, as_of: datetime
) -> DataFrame:
    staged = stage_tasks(cast_text_columns(drop_pii(raw_df)), keep=[EXTRACT])
    return task_mart(with_durations(staged, calendar, as_of))
