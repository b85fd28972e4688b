"""Test that streams and merges match batch results regardless of micro-batch boundaries, arrival order or restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from caseflow.operators.durations import with_business_hours
from caseflow.operators.extracts import Extract
from caseflow.operators.ingest import cast_text_columns
from caseflow.operators.work_groups import build_group_map_entries
from caseflow.operators.workload import compute_weekly_throughput
from caseflow.plans import streams
from caseflow.plans.extracts import merge_into, merged_tasks
from caseflow.plans.inputs import Inputs
from caseflow.sources.leftovers import find_superseded_folders
from caseflow.sources.maintained import CommitLog
from caseflow.sources.tables import SCHEMAS
from caseflow.streaming import tasks
from caseflow.streaming.arrivals import Progress
from caseflow.streaming.case_clock import (
    CASES_PER_BUCKET,
    CaseTotalsTable,
    build_ledger_entries,
)
from caseflow.streaming.extracts import PublishedMarts, deliver_extract
from tests.awkward import UNLISTED_EMPLOYEE, make_edge_case_tables
from tests.support import (
    make_arrow_table,
    ts,
    make_df,
    read_stored_bytes,
    make_task,
    collect_sorted,
    write_inputs,
)

TABLES = make_edge_case_tables(seed=2)


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory) -> Inputs:
    return Inputs(spark, write_inputs(tmp_path_factory.mktemp("data"), **TABLES))


def run_stream_with_replay(start_stream, inputs: Inputs, base_dir: Path) -> str:
    """Stream the tasks in three random batches, replaying the second to simulate a crash before its commit."""
    landing_dir = base_dir / "landing"
    checkpoint_dir = base_dir / "out" / "progress"
    landing_dir.mkdir()
    shuffled_tasks = random.Random(0).sample(
        TABLES["permit_tasks"], len(TABLES["permit_tasks"])
    )
    for batch_id in range(3):
        pq.write_table(
            make_arrow_table(SCHEMAS["permit_tasks"], shuffled_tasks[batch_id::3]),
            landing_dir / f"{batch_id}.parquet",
        )
        query = start_stream(
            inputs.spark,
            inputs.data_dir,
            str(landing_dir),
            f"{base_dir}/out/table",
            Progress(str(checkpoint_dir)),
        )
        query.awaitTermination()
        if batch_id == 1:
            for name in ("1", ".1.crc"):
                (checkpoint_dir / "commits" / name).unlink()
    assert UNLISTED_EMPLOYEE.encode() not in read_stored_bytes(base_dir / "out")
    return f"{base_dir}/out/table"


def test_each_task_is_appended_exactly_once(spark, inputs, tmp_path):
    result_df = tasks.read_timed_tasks(
        spark, run_stream_with_replay(streams.follow_timed_tasks, inputs, tmp_path)
    )
    assert collect_sorted(result_df) == collect_sorted(
        with_business_hours(inputs.classified_tasks, inputs.calendar),
        *result_df.columns,
    )


def test_weekly_throughput_includes_late_arriving_tasks(spark, inputs, tmp_path):
    table = tasks.throughput_table(
        spark,
        run_stream_with_replay(streams.follow_weekly_throughput, inputs, tmp_path),
    )
    timed_tasks_df = with_business_hours(inputs.classified_tasks, inputs.calendar)
    assert collect_sorted(table.read()) == collect_sorted(
        compute_weekly_throughput(timed_tasks_df)
    )


def test_group_map_uses_lowest_row_number_regardless_of_arrival_order(
    spark, inputs, tmp_path
):
    table = tasks.group_map_table(
        spark, run_stream_with_replay(streams.follow_group_map, inputs, tmp_path)
    )
    assert collect_sorted(table.read()) == collect_sorted(
        build_group_map_entries(inputs.classified_tasks)
    )


def test_streaming_case_totals_match_case_mart(spark, inputs, tmp_path):
    totals_df = CaseTotalsTable(
        spark, run_stream_with_replay(streams.follow_case_clock, inputs, tmp_path)
    ).read()
    assert collect_sorted(totals_df) == collect_sorted(
        inputs.case_mart.join(inputs.anchors, "tramite_id", "left"), *totals_df.columns
    )


def test_late_arriving_milestone_moves_anchor_in_either_direction(
    spark, inputs, tmp_path
):
    table = CaseTotalsTable(spark, str(tmp_path))
    batches = [
        ([make_task(3), make_task(9)], (None, 0, None)),
        ([make_task(2, name="Actuación jurídica")], (2, 3, 6)),
        ([make_task(10, name="Auto de inicio", finalizatarea=None)], (10, 1, None)),
        ([make_task(1, name="Auto de inicio")], (1, 5, 8)),
    ]
    for batch_id, (rows, expected) in enumerate(batches):
        table.add_batch(
            build_ledger_entries(make_df("permit_tasks", rows), inputs.calendar),
            batch_id,
        )
        assert collect_sorted(
            table.read(), "orden_inicio_conteo", "n_tareas_sgc", "horas_habiles_sgc"
        ) == [expected]
    with pytest.raises(RuntimeError, match="checkpoint is at batch 0"):
        table.add_batch(
            build_ledger_entries(
                make_df("permit_tasks", [make_task(11)]), inputs.calendar
            ),
            0,
        )


def test_batch_reads_only_affected_buckets(spark, inputs, tmp_path):
    table = CaseTotalsTable(spark, str(tmp_path))
    other_case_id = 5 * CASES_PER_BUCKET
    table.add_batch(
        build_ledger_entries(
            make_df("permit_tasks", [make_task(2), make_task(3, case=other_case_id)]),
            inputs.calendar,
        ),
        0,
    )
    # Corrupt the other bucket's files so that any attempt to read them fails.
    original_contents = {
        file: file.read_bytes() for file in tmp_path.rglob("bucket=5/part-*")
    }
    for file in original_contents:
        file.write_bytes(b"unreadable")
    table.add_batch(
        build_ledger_entries(
            make_df("permit_tasks", [make_task(1, name="Auto de inicio")]),
            inputs.calendar,
        ),
        1,
    )
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert len(original_contents) == 2 and collect_sorted(
        table.read(), "tramite_id", "n_tareas_sgc"
    ) == [(1, 2), (other_case_id, 0)]


def make_extract(extract_id: int) -> Extract:
    return Extract(ts(f"2026-0{extract_id}-01"), extract_id, ts("2026-07-01"))


def cells(extract_id: int, *case_ids: str | None) -> list[dict]:
    # The employee name is synthetic test data.
    common_fields = {
        "extract_id": extract_id,
        "orden": "1",
        "estadotarea": f"state {extract_id}",
        "funcionario": "Ana Pruebez",
    }
    return [
        {"fila": 10 * extract_id + n, "codtramite": case_id, **common_fields}
        for n, case_id in enumerate(case_ids)
    ]


def test_only_newer_valid_extract_replaces_published_marts(
    spark, inputs, tmp_path, monkeypatch
):
    landing_dir = f"{tmp_path}/landing"
    path = f"{tmp_path}/out"
    marts = PublishedMarts(spark, path)

    def process_pending_extracts() -> list[tuple]:
        streams.follow_extracts(
            spark, inputs.data_dir, landing_dir, path, Progress(f"{path}/progress")
        ).awaitTermination()
        return collect_sorted(marts.cases(), "extract_id", "tramite_id")

    def write_extract(extract_id: int, *case_ids: str | None) -> None:
        deliver_extract(
            make_df("extract_rows", cells(extract_id, *case_ids)),
            make_extract(extract_id),
            landing_dir,
        )

    assert process_pending_extracts() == []
    write_extract(2, "20", "21")
    assert process_pending_extracts() == [(2, 20), (2, 21)]
    for delivery in ((1, "10", None), (2, "20", "21"), (5, "50", None), (6,)):
        write_extract(*delivery)
    assert process_pending_extracts() == [(2, 20), (2, 21)]

    write_extract(3, "30")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(CommitLog, "append", lambda *_: 1 / 0)
        process_pending_extracts()
    assert collect_sorted(marts.tasks(), "tramite_id") == [(20,), (21,)]
    assert process_pending_extracts() == [(3, 30)]

    assert [
        (d["extract_id"], d["outcome"], d["failed_checks"]) for d in marts.decisions()
    ] == [
        (2, "published", {}),
        (1, "faulty", {"case_id_not_null": 1}),
        (2, "older", {}),
        (5, "faulty", {"case_id_not_null": 1}),
        (6, "empty", {}),
        (3, "published", {}),
    ]
    assert b"pruebez" not in read_stored_bytes(tmp_path / "out")
    assert (
        len(list(find_superseded_folders(spark, path)))
        == len(list(Path(path).glob("marts-*"))) - 1
        == 2
    )


@pytest.mark.parametrize("arrivals", [(1, 2, 3), (3, 1, 2, 1)])
def test_merge_is_order_independent_and_idempotent(spark, tmp_path, arrivals):
    extracts_df = make_df(
        "extract_rows", [*cells(1, "7", "8"), *cells(2, "8"), *cells(3, "7", "9", None)]
    )
    table = merged_tasks(spark, str(tmp_path))
    assert merge_into(
        table,
        cast_text_columns(extracts_df),
        [make_extract(extract_id) for extract_id in arrivals],
    ) == {1: 0, 2: 0, 3: 1}
    assert collect_sorted(
        table.read(), "tramite_id", "estadotarea", "first_seen.extract_id", "is_removed"
    ) == [
        (7, "state 3", 1, False),
        (8, "state 2", 1, True),
        (9, "state 3", 3, False),
    ]
