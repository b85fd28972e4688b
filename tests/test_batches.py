"""Tests that package code is shipped with Spark tasks, so executors do not need it installed."""

import pickle
import subprocess
import sys

from caseflow.operators.batches import PortableBroadcast
from caseflow.settings import OFFICE_SHIFT


def test_broadcast_value_loads_without_package_and_is_not_serialized_with_tasks(
    spark, tmp_path
):
    broadcast = PortableBroadcast(spark, (OFFICE_SHIFT, "x" * 100_000))
    script = "import pickle, sys; sys.modules['caseflow'] = None; print(pickle.load(open(sys.argv[1], 'rb'))[0].seconds)"
    result = subprocess.run(
        [sys.executable, "-c", script, broadcast._broadcast._path],
        cwd=tmp_path,
        capture_output=True,
    )
    assert result.stdout.strip() == b"36000", result.stderr
    assert len(pickle.dumps(broadcast)) < 1_000
