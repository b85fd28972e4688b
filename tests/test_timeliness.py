"""Test deadlines, decision curves, rework and month-end snapshots against hand-calculated values."""

from datetime import date

import pytest

from caseflow.plans import timeliness
from tests.support import ts, make_task, collect_sorted, write_inputs

START_MILESTONE = "Auto de inicio"


def make_time_fields(start: str, end: str | None = None, **extra_fields) -> dict:
    return {"iniciatarea": ts(start), "finalizatarea": end and ts(end), **extra_fields}


def test_deadline_skips_nonworking_days_and_prefers_close_of_business_to_next_opening(
    spark, tmp_path
):
    tasks = [
        make_task(
            1,
            1,
            1,
            START_MILESTONE,
            **make_time_fields(
                "2024-03-07 06:00:00.7", fechadecide=ts("2024-03-08 23:00")
            ),
        ),
        make_task(2, 2, 1, START_MILESTONE, **make_time_fields("2024-03-07 07:30:01")),
        make_task(
            3,
            3,
            1,
            START_MILESTONE,
            **make_time_fields("2024-03-06 12:00", fechadecide=ts("2024-03-09")),
        ),
        make_task(4, 4, 1, START_MILESTONE, **make_time_fields("2024-03-07 07:30")),
        make_task(5, 4, 1, **make_time_fields("2024-03-06 16:30")),
        make_task(6, 5),
    ]
    holidays = [
        {"id_nolaboral": holiday_id, "d_dia": ts("2024-03-11")} for holiday_id in (1, 2)
    ]
    data_dir = write_inputs(tmp_path, permit_tasks=tasks, nonworking_days=holidays)
    assert collect_sorted(
        timeliness.case_deadlines(
            spark, data_dir, allowed_days=2, now=ts("2024-03-10 02:30")
        )
    ) == [
        (1, ts("2024-03-07 06:00"), ts("2024-03-08 17:30"), "on_time", None),
        (2, ts("2024-03-07 07:30:01"), ts("2024-03-12 07:30:01"), "running", 1),
        (3, ts("2024-03-06 12:00"), ts("2024-03-08 12:00"), "late", None),
        (4, ts("2024-03-06 16:30"), ts("2024-03-08 16:30"), "overdue", -3_600),
        (5, None, None, "not_started", None),
    ]


def test_decision_curves_right_censor_undecided_cases(spark, tmp_path):
    observations = [
        ("2024-01-08 17:30", True),
        ("2024-01-09 08:00", False),
        ("2024-01-10 09:00", True),
        ("2024-01-11", False),
    ]
    tasks = [
        make_task(
            case_id,
            case_id,
            1,
            START_MILESTONE,
            **make_time_fields(
                "2024-01-08", end, fechadecide=ts("2024-02-01") if is_decided else None
            ),
        )
        for case_id, (end, is_decided) in enumerate(observations)
    ]
    expected_curve = [(1, 4, 1, 0, 0.75), (2, 3, 0, 1, 0.75), (3, 2, 1, 1, 0.375)]
    actual = collect_sorted(
        timeliness.decision_curves(spark, write_inputs(tmp_path, permit_tasks=tasks))
    )
    assert actual == [
        (*group_key, *point)
        for group_key in ((False, ""), (True, "*"))
        for point in expected_curve
    ]


def test_rework_counts_later_positions_but_not_duplicate_rows(spark, tmp_path):
    tasks = [
        make_task(1, order=1, codtarea=7, finalizatarea=None),
        make_task(2, order=1, codtarea=7),
        make_task(3, order=2, codtarea=7),
        make_task(4, order=3, name=START_MILESTONE),
        make_task(5, order=4, codtarea=7),
        make_task(6, case=2, codtarea=7),
    ]
    assert collect_sorted(
        timeliness.task_rework(spark, write_inputs(tmp_path, permit_tasks=tasks))
    ) == [(7, 2, 1, 2, 2, 4, 2)]


def test_backfill_is_point_in_time_correct_and_overwrites_only_requested_months(
    spark, tmp_path
):
    def run_backfill(
        tasks: list[dict], start_month: int, end_month: int
    ) -> list[tuple]:
        data_dir = write_inputs(tmp_path / str(start_month), permit_tasks=tasks)
        date_range = date(2024, start_month, 9), date(2024, end_month, 9)
        snapshots_df = timeliness.backfill_month_ends(
            spark, data_dir, f"{tmp_path}/out", *date_range
        )
        return collect_sorted(snapshots_df.drop("dias_habiles_sgc"))

    tasks = [
        make_task(1, name="Actuación jurídica"),
        make_task(2, **make_time_fields("2024-01-31 16:30", "2024-02-01 08:30")),
        make_task(
            3,
            name=START_MILESTONE,
            **make_time_fields(
                "2024-03-29 16:30", "2024-05-02", fechadecide=ts("2024-04-30 23:59")
            ),
        ),
    ]
    expected = [
        (date(2024, 1, 31), 1, 1, 2, 2, 1, 2, None),
        (date(2024, 2, 29), 1, 1, 2, 2, 0, 4, None),
        (date(2024, 3, 31), 1, 3, 3, 1, 1, None, None),
        (date(2024, 4, 30), 1, 3, 3, 0, 1, None, ts("2024-04-30 23:59")),
    ]
    assert run_backfill(tasks, 1, 4) == run_backfill(tasks, 3, 3) == expected
    assert run_backfill([], 2, 3) == [expected[0], expected[3]]
    with pytest.raises(ValueError, match="no month"):
        run_backfill([], 5, 4)
