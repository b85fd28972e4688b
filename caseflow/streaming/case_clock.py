"""Incremental aggregation of counted working time per case, supporting out-of-order tasks.

Each batch is aggregated by case and position and stored in a ledger. Usually these totals are simply added to the
case's row. A case is recomputed from the ledger only when a late milestone changes its anchor, so the cost of
updating a large case in every batch depends only on its new tasks. The table and ledger are partitioned by case id
range, and each batch reads only the affected partitions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caseflow.functions.numbers import DURATION_TYPE, integer_divide, sum_durations
from caseflow.functions.worktime import WorkCalendar
from caseflow.operators.cases import ANCHOR, milestone, precedes_decision
from caseflow.operators.durations import DAYS, HOURS, with_business_hours
from caseflow.operators.joins import balanced_join, union_all
from caseflow.operators.staging import stage_tasks
from caseflow.settings import CASE, POSITION
from caseflow.sources.maintained import BUCKET, MergeOnReadTable, repartition_by_bucket
from caseflow.sources.snapshots import write_if_absent
from caseflow.sources.workspace import discarding_intermediates, materialize
from caseflow.streaming.arrivals import Progress, is_replay

# Case ids increase over time, so a batch spans few buckets. Bucket ids wrap around to cap the partition count.
CASES_PER_BUCKET = 1_000_000
_N_BUCKETS = 16_384

_OVERALL_COLUMNS = ("n_tareas", "horas_habiles_todas")
_COUNTED_COLUMNS = ("n_tareas_sgc", "horas_habiles_sgc", "dias_habiles_sgc")
_SCHEMA = (
    f"{CASE} bigint, milestone struct<priority:bigint,position:bigint>, n_tareas bigint, n_tareas_sgc bigint, "
    f"horas_habiles_sgc {DURATION_TYPE}, dias_habiles_sgc {DURATION_TYPE}, horas_habiles_todas {DURATION_TYPE}"
)


def build_ledger_entries(tasks: DataFrame, calendar: WorkCalendar) -> DataFrame:
    """Return each raw task's contribution to its case. Counted values apply only at or after the case's anchor."""
    counted_cols = (
        F.when(precedes_decision(), value)
        for value in (F.lit(1), F.col(HOURS), F.col(DAYS))
    )
    timed_tasks = with_business_hours(
        stage_tasks(tasks).where(F.isnotnull(CASE)), calendar
    )
    entries = timed_tasks.select(
        CASE, POSITION, milestone(), F.lit(1), HOURS, *counted_cols
    )
    return entries.toDF(
        CASE, POSITION, "milestone", *_OVERALL_COLUMNS, *_COUNTED_COLUMNS
    )


class CaseTotalsTable:
    """Incrementally updated case totals and their ledger, stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._ledger = f"{path}/ledger"
        self._bucket = F.pmod(integer_divide(CASE, CASES_PER_BUCKET), _N_BUCKETS)
        self._cases = MergeOnReadTable(
            spark, f"{path}/cases", _SCHEMA, [CASE], bucket=self._bucket
        )

    def maintain(
        self, tasks: DataFrame, calendar: WorkCalendar, config: Progress
    ) -> StreamingQuery:
        """Start a streaming query that updates the table from raw tasks."""
        return config.start(
            build_ledger_entries(tasks, calendar).writeStream.foreachBatch(
                self.add_batch
            )
        )

    def read(self) -> DataFrame:
        """Return one row per case with its anchor, task counts and working time."""
        anchor = F.col("milestone.position").alias(ANCHOR)
        return self._cases.read().select(
            CASE, anchor, "n_tareas", *_COUNTED_COLUMNS, "horas_habiles_todas"
        )

    def add_batch(self, entries: DataFrame, batch_id: int) -> None:
        """Upsert the cases affected by a batch from :func:`build_ledger_entries`. Replaying a batch is a no-op."""
        if is_replay(self._cases, batch_id):
            return
        with discarding_intermediates(self._spark):
            batch_totals = repartition_by_bucket(
                _totals_by_position(entries), self._bucket
            )
            batch_totals = write_if_absent(
                batch_totals, f"{self._ledger}/batch={batch_id}", BUCKET
            )
            existing = self._cases.read(only=batch_totals)
            updated = materialize(_overall_totals(existing, batch_totals))
            reanchored = updated.where("moved").select(CASE, "milestone")

            counted_dfs = [
                existing.join(reanchored, CASE, "left_anti").select(
                    CASE, *_COUNTED_COLUMNS
                ),
                _filter_from_anchor(batch_totals, updated),
            ]
            if buckets := reanchored.agg(F.collect_set(self._bucket)).first()[0]:
                history_filter = (F.col("batch") < batch_id) & F.col(BUCKET).isin(
                    buckets
                )
                ledger = self._spark.read.schema(batch_totals.schema).parquet(
                    self._ledger
                )
                counted_dfs.append(
                    _filter_from_anchor(ledger.where(history_filter), reanchored)
                )
            counted_totals = (
                union_all(counted_dfs)
                .groupBy(CASE)
                .agg(*_sum_aggregates(_COUNTED_COLUMNS))
            )
            self._cases.upsert(
                updated.join(counted_totals, CASE, "left").fillna(0, ["n_tareas_sgc"]),
                {"batch_id": batch_id},
            )


def _totals_by_position(entries: DataFrame) -> DataFrame:
    return entries.groupBy(CASE, POSITION).agg(
        F.min("milestone").alias("milestone"),
        *_sum_aggregates(_OVERALL_COLUMNS + _COUNTED_COLUMNS),
    )


def _overall_totals(existing: DataFrame, batch_totals: DataFrame) -> DataFrame:
    """Compute anchor-independent totals per affected case. ``moved`` flags existing cases whose anchor changed."""
    old_anchor = F.min(F.when(F.col("is_stored"), F.col("milestone.position")))
    anchor_changed = (F.count("is_stored") > 0) & ~old_anchor.eqNullSafe(
        F.min("milestone")["position"]
    )
    return (
        union_all([existing.withColumn("is_stored", F.lit(True)), batch_totals])
        .groupBy(CASE)
        .agg(
            F.min("milestone").alias("milestone"),
            *_sum_aggregates(_OVERALL_COLUMNS),
            anchor_changed.alias("moved"),
        )
    )


def _filter_from_anchor(ledger: DataFrame, cases: DataFrame) -> DataFrame:
    anchors = cases.select(CASE, F.col("milestone.position").alias(ANCHOR))
    joined = balanced_join(ledger, anchors, [CASE], "inner", row_id=[CASE, POSITION])
    return joined.where(F.col(POSITION) >= F.col(ANCHOR)).select(
        CASE, *_COUNTED_COLUMNS
    )


def _sum_aggregates(names: tuple[str, ...]) -> list[Column]:
    return [
        (F.sum(name) if name.startswith("n_") else sum_durations(name)).alias(name)
        for name in names
    ]
