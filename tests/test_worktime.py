"""Tests for working time calculations against hand-computed values and a day-by-day reference implementation."""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from caseflow.functions.sql import register_sql_functions
from caseflow.functions.worktime import WorkCalendar, shift_hours, weekdays_between
from caseflow.operators import durations
from caseflow.settings import OFFICE_SHIFT, TASK_END, TASK_START, Shift
from tests.support import ts, make_df, collect_sorted

pytestmark = pytest.mark.usefixtures("spark")


def make_calendar(*days_off: date | None, shift: Shift = OFFICE_SHIFT) -> WorkCalendar:
    return WorkCalendar.from_days_off(
        make_df("day date", [(day,) for day in days_off]), "day", shift
    )


def make_intervals_df(*intervals):
    rows = [
        [ts(bound) if isinstance(bound, str) else bound for bound in interval]
        for interval in intervals
    ]
    return make_df(f"{TASK_START} timestamp_ntz, {TASK_END} timestamp_ntz", rows)


@pytest.fixture(scope="module")
def new_year(spark) -> WorkCalendar:
    return make_calendar(date(2024, 1, 1))


@pytest.mark.parametrize(
    ("start", "end", "hours"),
    [
        pytest.param("2024-01-10 08:00", "2024-01-10 16:00", 8, id="inside the shift"),
        pytest.param("2024-01-10 07:30", "2024-01-10 17:30", 10, id="whole shift"),
        pytest.param("2024-01-13 10:00", "2024-01-13 16:00", 0, id="saturday"),
        pytest.param("2024-01-01 08:00", "2024-01-01 16:00", 0, id="holiday"),
        pytest.param("2024-01-11 16:00", "2024-01-12 09:00", 3, id="overnight"),
        pytest.param("2024-01-12 16:00", "2024-01-15 09:00", 3, id="over a weekend"),
        pytest.param(
            "2023-12-29 16:00", "2024-01-02 09:00", 3, id="over a weekend and a holiday"
        ),
        pytest.param("2024-01-10 16:00", "2024-01-10 08:00", 0, id="reversed"),
        pytest.param("2024-01-10 08:00", None, None, id="open"),
        pytest.param(None, "2024-01-10 08:00", None, id="no start"),
        pytest.param(
            "2023-12-28 12:00", "2024-01-03 12:00", 30, id="whole days between"
        ),
        pytest.param("2024-01-10 18:00", "2024-01-11 07:00", 0, id="night only"),
        pytest.param("1969-12-26 16:00", "1969-12-29 09:00", 3, id="before 1970"),
    ],
)
def test_business_hours_match_hand_computed_values(new_year, start, end, hours):
    assert (
        durations.with_business_hours(make_intervals_df((start, end)), new_year)
        .first()
        .horas_habiles
        == hours
    )


def test_truncates_timestamps_to_seconds_and_derives_days_from_rounded_hours(new_year):
    intervals_df = make_intervals_df(
        ("2024-01-10 08:00:00.9", "2024-01-10 08:00:01.1"),
        ("2024-01-10 08:00", "2024-01-10 08:00:09"),
    )
    assert collect_sorted(
        durations.with_business_hours(intervals_df, new_year).drop(TASK_START, TASK_END)
    ) == [
        (1, Decimal("0.0003"), 0),
        (9, Decimal("0.0025"), Decimal("0.0003")),
    ]


@pytest.mark.parametrize("shift", [OFFICE_SHIFT, Shift(time(0), time(7, 45, 30))])
@pytest.mark.parametrize("n_days_off", [0, 400])
def test_matches_reference_implementation_before_within_and_after_calendar_range(
    shift, n_days_off
):
    rng = random.Random(n_days_off)
    days_off = [
        date(2020, 1, 1) + timedelta(rng.randrange(700)) for _ in range(n_days_off)
    ]
    start_times = [
        datetime(2019, 3, 1) + timedelta(rng.uniform(0, 1300)) for _ in range(150)
    ]
    intervals = [
        (start, start + timedelta(rng.choice([1, 9, 900]) * rng.uniform(-0.2, 1)))
        for start in start_times
    ]

    def compute_expected_row(start: datetime, end: datetime) -> tuple:
        date_range = (
            start.date() + timedelta(n)
            for n in range((end.date() - start.date()).days + 1)
        )
        weekdays = [day for day in date_range if day.weekday() < 5]
        truncated_start = start.replace(microsecond=0)
        truncated_end = end.replace(microsecond=0)
        overlaps = (
            min(truncated_end, datetime.combine(day, shift.closes))
            - max(truncated_start, datetime.combine(day, shift.opens))
            for day in weekdays
            if day not in days_off
        )
        n_holidays_between = sum(
            start.date() < day < end.date() and day in days_off for day in weekdays
        )
        return (
            start,
            sum(max(overlap.total_seconds(), 0) for overlap in overlaps),
            len(weekdays),
            n_holidays_between,
        )

    calendar = make_calendar(*days_off, None, shift=shift)
    result_df = durations.with_business_hours(
        make_intervals_df(*intervals), calendar
    ).select(
        TASK_START,
        "working_seconds",
        weekdays_between(TASK_START, TASK_END),
        durations.count_holidays_between(calendar, TASK_START, TASK_END),
    )
    assert collect_sorted(result_df) == sorted(
        compute_expected_row(*interval) for interval in intervals
    )


def test_full_date_range_does_not_overflow():
    calendar = make_calendar(date(1, 1, 2), date(9999, 12, 30))
    result_df = durations.with_business_hours(
        make_intervals_df((datetime.min, datetime.max)), calendar
    )
    assert (
        result_df.select("dias_habiles").first()[0]
        == date.max.toordinal() // 7 * 5 + 5 - 2
    )


def test_elapsed_time_is_capped_at_now_for_open_tasks_and_future_end_times(new_year):
    tasks_df = make_intervals_df(
        (None, None),
        ("2024-01-10 08:00", None),
        ("2024-01-10 08:00", "2024-01-10 09:00"),
        ("2024-01-10 08:00", "2024-01-12 08:00"),
        ("2024-01-12 08:00", None),
    )
    rows = collect_sorted(
        durations.with_durations(tasks_df, new_year, now=ts("2024-01-11 09:00"))
    )
    assert [
        tuple(value if value is None else float(value) for value in row[2:])
        for row in rows
    ] == [
        (None, None, None, None, None),
        (None, 11, None, 1.1, 1.1),
        (1, 1, 0.1, 0.1, 0.1),
        (20, 11, 2, 1.1, 2),
        (None, 0, None, 0, 0),
    ]


def test_is_business_day_excludes_weekends_not_listed_in_calendar(new_year):
    days_df = make_intervals_df(
        (None, None),
        ("2024-01-01", None),
        ("2024-01-02 23:00", None),
        ("2024-01-06", None),
    )
    flags_df = days_df.select(
        TASK_START, durations.is_business_day(new_year, TASK_START)
    )
    assert [flag for _, flag in collect_sorted(flags_df)] == [None, False, True, False]


def test_shift_hours_ignores_calendar_and_counts_only_start_date():
    intervals_df = make_intervals_df(
        (None, "2024-01-13 09:00"),
        ("2024-01-13 16:00", None),
        ("2024-01-13 16:00", "2024-01-20 09:00"),
    )
    hours_df = intervals_df.withColumn("hours", shift_hours(TASK_START, TASK_END))
    assert [row[-1] for row in collect_sorted(hours_df)] == [0, 0, Decimal("1.5")]


def test_sql_functions_use_latest_registered_calendar(spark, new_year):
    query = """
        SELECT business_hours(a, b), weekdays_between(a, b), shift_hours(a, b)
        FROM (SELECT parse_mixed_timestamp('45292.5') AS a, parse_mixed_timestamp('2024-01-02T08:30') AS b)
    """
    register_sql_functions(spark, WorkCalendar())
    assert tuple(spark.sql(query).first()) == (6.5, 2, 5.5)
    register_sql_functions(spark, new_year)
    assert tuple(spark.sql(query).first()) == (1, 2, 5.5)
    assert (
        make_intervals_df((None, None))
        .select(F.expr(f"business_hours({TASK_START}, {TASK_END})"))
        .first()[0]
        is None
    )


def test_shift_requires_positive_duration():
    with pytest.raises(ValueError, match="close after it opens"):
        Shift(time(22), time(6))
