"""Estimate the remaining working time of a case once it reaches a given task type.

Closed cases are modelled as paths through an absorbing Markov chain whose states are task types. The expected
remaining time for a type is its mean duration plus the expected remaining time of the next type, which gives one
linear equation per type.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.models.absorption import expected_totals
from caseflow.operators.durations import HOURS
from caseflow.operators.joins import balanced_join, union_all
from caseflow.operators.ordering import with_row_number, with_previous_row
from caseflow.operators.sizing import materialize_for_join
from caseflow.settings import CASE, TASK_ORDER
from caseflow.sources.workspace import keeping_only_result, materialize

TASK_TYPE = "tarea_id"


@keeping_only_result
def remaining_hours(timed: DataFrame) -> DataFrame:
    """Return the task count, final-task count, mean hours and expected remaining hours per type, over closed cases."""
    transitions = materialize(_aggregate_transitions(timed))
    incoming = transitions.select(
        F.col("to_type").alias(TASK_TYPE), "n", "hours", "n_timed"
    )
    outgoing = transitions.where(F.isnotnull("from_type")).select(
        F.col("from_type").alias(TASK_TYPE), F.col("n").alias("left")
    )
    type_stats = materialize(
        union_all([incoming, outgoing])
        .groupBy(TASK_TYPE)
        .agg(
            F.sum("n").alias("n_tasks"),
            (F.sum("n") - F.coalesce(F.sum("left"), F.lit(0))).alias("n_last"),
            F.coalesce(
                F.try_divide(F.sum("hours").cast("double"), F.sum("n_timed")),
                F.lit(0.0),
            ).alias("mean_hours"),
        )
    )
    type_stats = materialize(with_row_number(type_stats, [TASK_TYPE], "state"))
    targets = type_stats.select(
        F.col(TASK_TYPE).alias("to_type"), F.col("state").alias("target")
    )
    edges = transitions.join(
        type_stats.withColumnRenamed(TASK_TYPE, "from_type"), "from_type"
    ).join(targets, "to_type")
    transition_probs = edges.select(
        "state", "target", (F.col("n") / F.col("n_tasks")).alias("chance")
    )
    totals = expected_totals(
        type_stats.select("state", F.col("mean_hours").alias("reward")),
        transition_probs,
    )
    return type_stats.join(
        totals.withColumnRenamed("total", "remaining_hours"), "state"
    ).drop("state")


def _aggregate_transitions(timed: DataFrame) -> DataFrame:
    """Aggregate counts and hours per pair of consecutive task types. ``from_type`` is null for a case's first task."""
    closed_cases = timed.where(F.isnotnull("fecha_fin_tramite")).select(CASE).distinct()
    typed_tasks = timed.where(F.isnotnull(TASK_TYPE)).select(CASE, *TASK_ORDER, HOURS)
    closed_case_tasks = balanced_join(
        typed_tasks, materialize_for_join(closed_cases), [CASE], "left_semi"
    )
    return (
        with_previous_row(
            closed_case_tasks, TASK_ORDER, within=[CASE], keys_from=typed_tasks
        )
        .groupBy(
            F.col("previous")[TASK_TYPE].alias("from_type"),
            F.col(TASK_TYPE).alias("to_type"),
        )
        .agg(
            F.count("*").alias("n"),
            F.sum(HOURS).alias("hours"),
            F.count(HOURS).alias("n_timed"),
        )
    )
