"""Test concurrent step execution."""

from threading import Barrier

import pytest

from caseflow.session import run_concurrently


def test_steps_run_concurrently_and_inherit_job_group(spark):
    sc = spark.sparkContext
    start_barrier = Barrier(3, timeout=60)

    def run_step(n_rows: int) -> tuple[int, str]:
        start_barrier.wait()
        return spark.range(n_rows).count(), sc.getLocalProperty("spark.jobGroup.id")

    sc.setLocalProperty("spark.jobGroup.id", "weekly")
    try:
        results = run_concurrently(
            spark, lambda: run_step(1), lambda: run_step(2), lambda: run_step(3)
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert results == [(1, "weekly"), (2, "weekly"), (3, "weekly")]


def test_step_exception_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
