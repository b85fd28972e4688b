"""Test that recomputing lost shuffle output produces the same rows."""

import pytest

from caseflow.cli import discover_jobs
from tests.support import collect_sorted


def get_shuffle_statuses(spark):
    """Return the map output statuses of all registered shuffles, keyed by shuffle ID."""
    statuses = spark._jsc.sc().env().mapOutputTracker().shuffleStatuses()
    return spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(statuses)


def drop_shuffle_output(spark, spared: set[int]) -> int:
    """Simulate executor loss by unregistering every second map output of each shuffle not in ``spared``."""
    tracker = spark._jsc.sc().env().mapOutputTracker()
    statuses = get_shuffle_statuses(spark)
    n_dropped = 0
    for shuffle_id in set(statuses) - spared:
        for index, map_status in list(enumerate(statuses[shuffle_id].mapStatuses()))[
            ::2
        ]:
            if map_status is not None:
                tracker.unregisterMapOutput(shuffle_id, index, map_status.location())
                n_dropped += 1
    return n_dropped


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("name", ["task_row_numbers", "task_history", "group_handoffs"])
def test_job_recovers_from_partial_shuffle_output_loss(spark, medium_data, name):
    result_df = discover_jobs()[name](spark, medium_data)
    # Shuffles of completed queries can be cleaned up at any time, even between being listed and being read.
    completed_shuffle_ids = set(get_shuffle_statuses(spark))
    expected = collect_sorted(result_df)
    assert drop_shuffle_output(spark, spared=completed_shuffle_ids) > 0
    assert collect_sorted(result_df) == expected
