"""Working time, computed as the difference in cumulative working seconds between two timestamps.

The cumulative value (a "reading") counts only shift time on working days. It is integer arithmetic on one timestamp,
so the cost is independent of task length and tasks are never joined to the calendar or exploded into days. Days are
numbered from Monday 0001-01-01, so ``day % 7 < 5`` is a weekday.

Functions ending in ``_sql`` take and return SQL strings, so the DataFrame API and the SQL functions registered for
analysts share one definition.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.numbers import DURATION_TYPE
from caseflow.settings import OFFICE_SHIFT, Shift

# Eight whole weeks fit into a 64-bit mask, so every mask starts on a Monday.
_DAYS_PER_MASK = 56
_WEEKDAY_MASK = sum(1 << day for day in range(_DAYS_PER_MASK) if day % 7 < 5)

# Enough bits for any day number up to the year 9999.
_DAY_BITS = 22


def day_number_sql(timestamp: str) -> str:
    """Return SQL for the day number of a date or timestamp."""
    return f"datediff(date({timestamp}), DATE'0001-01-01')"


def timestamp_to_seconds_sql(timestamp: str) -> str:
    """Return SQL for the whole seconds from the start of day 0 to a wall-clock timestamp."""
    return f"bigint({timestamp} - TIMESTAMP_NTZ'0001-01-01 00:00:00')"


def seconds_to_timestamp_sql(seconds: str) -> str:
    """Return SQL for the inverse of :func:`timestamp_to_seconds_sql`."""
    return f"(TIMESTAMP_NTZ'0001-01-01 00:00:00' + {seconds} * INTERVAL 1 SECOND)"


def elapsed_seconds_sql(start_seconds: str, end_seconds: str) -> str:
    """Return SQL for the difference between two cumulative second counts; 0 if reversed, null if either is null."""
    return f"if({end_seconds} < {start_seconds}, 0, {end_seconds} - {start_seconds})"


def seconds_to_hours_sql(seconds: str) -> str:
    """Return SQL converting non-negative seconds to hours, rounded half-up to four places."""
    return _from_ten_thousandths_sql(_hour_ten_thousandths_sql(seconds))


def seconds_to_working_days_sql(seconds: str, shift: Shift) -> str:
    """Return SQL converting non-negative seconds to working days: rounded hours / shift length, rounded again."""
    return _from_ten_thousandths_sql(
        _scale_half_up_sql(
            _hour_ten_thousandths_sql(seconds), Fraction(3600, shift.seconds)
        )
    )


def weekdays_between_sql(start: str, end: str) -> str:
    """Return SQL for :func:`weekdays_between`."""
    return f"int(greatest({_weekdays_before_sql(f'({day_number_sql(end)} + 1)')} - {_weekdays_before_sql(day_number_sql(start))}, 0))"


def weekdays_between(start_col: str, end_col: str) -> Column:
    """Count the weekdays (Monday to Friday) between the dates of two columns, inclusive; 0 if null or reversed."""
    return F.expr(weekdays_between_sql(f"`{start_col}`", f"`{end_col}`"))


def shift_hours_sql(start: str, end: str, shift: Shift) -> str:
    """Return SQL for :func:`shift_hours`."""
    midnight = f"{day_number_sql(start)} * 86400L"
    start_offset, end_offset = (
        _seconds_into_shift_sql(
            f"{timestamp_to_seconds_sql(timestamp)} - {midnight}", shift
        )
        for timestamp in (start, end)
    )
    return seconds_to_hours_sql(f"greatest({end_offset} - {start_offset}, 0)")


def shift_hours(start_col: str, end_col: str, shift: Shift = OFFICE_SHIFT) -> Column:
    """Return the hours an interval overlaps the shift on its start date, working day or not; 0 if null or empty."""
    return F.expr(shift_hours_sql(f"`{start_col}`", f"`{end_col}`", shift))


def filter_weekday_holidays(days_off_df: DataFrame, date_col: str) -> DataFrame:
    """Keep the days off that fall on Monday to Friday. Weekends are always off and must not be subtracted twice."""
    return days_off_df.where(F.weekday(F.col(date_col).cast("date")) < 5)


@dataclass(frozen=True)
class WorkCalendar:
    """A shift and its working days, stored as bitmasks (one bit per day) so they can be inlined in an expression."""

    shift: Shift = OFFICE_SHIFT
    first_mask: int = 0
    masks: tuple[int, ...] = (_WEEKDAY_MASK,)

    @classmethod
    def from_days_off(
        cls, days_off_df: DataFrame, date_col: str, shift: Shift = OFFICE_SHIFT
    ) -> "WorkCalendar":
        """Build a calendar from days off. Collects at most seven masks per year spanned, regardless of row count."""
        day = day_number_sql(f"`{date_col}`")
        holiday_masks = dict(
            filter_weekday_holidays(days_off_df, date_col)
            .groupBy(F.expr(f"{day} div {_DAYS_PER_MASK}"))
            .agg(F.expr(f"bit_or(shiftleft(1L, {day} % {_DAYS_PER_MASK}))"))
            .collect()
        )
        # Pad each end with a holiday-free mask, which is used for all days outside the listed range.
        mask_range = range(
            min(holiday_masks, default=0) - 1, max(holiday_masks, default=0) + 2
        )
        return cls(
            shift,
            mask_range.start,
            tuple(_WEEKDAY_MASK & ~holiday_masks.get(index, 0) for index in mask_range),
        )

    def working_days_before_sql(self, day: str) -> str:
        """Return SQL counting the working days before a day number."""
        weekdays_per_mask = _WEEKDAY_MASK.bit_count()
        cumulative_holidays = accumulate(
            (weekdays_per_mask - mask.bit_count() for mask in self.masks[:-1]),
            initial=0,
        )
        days_before_mask = f"{day} div {_DAYS_PER_MASK} * {weekdays_per_mask} - {self._entry(cumulative_holidays, day)}"
        return f"({days_before_mask} + bit_count({self._entry(self.masks, day)} & (shiftleft(1L, {_bit_index_sql(day)}) - 1)))"

    def holidays_before_sql(self, day: str) -> str:
        """Return SQL counting the weekday holidays before a day number."""
        return f"({_weekdays_before_sql(day)} - {self.working_days_before_sql(day)})"

    def is_working_day_sql(self, day: str) -> str:
        """Return SQL checking that a day number is a weekday and not a holiday; null for null input."""
        return f"(getbit({self._entry(self.masks, day)}, {_bit_index_sql(day)}) = 1)"

    def reading_sql(self, seconds: str) -> str:
        """Return SQL for the cumulative working seconds at a :func:`timestamp_to_seconds_sql` value; null if null."""
        day = f"({seconds} div 86400)"
        partial_day_seconds = f"if({self.is_working_day_sql(day)}, {_seconds_into_shift_sql(f'{seconds} % 86400', self.shift)}, 0)"
        return f"({self.working_days_before_sql(day)} * {self.shift.seconds} + {partial_day_seconds})"

    def second_reaching_sql(self, working_seconds: str) -> str:
        """Return SQL for the earliest :func:`timestamp_to_seconds_sql` value reaching a positive ``working_seconds``.

        On a shift boundary this is the end of the shift, never the start of the next one. Binary search finds the
        last day whose count of preceding working days does not exceed the number of full days elapsed.
        """
        whole_days, remainder = (
            f"({working_seconds} - 1) {operator} {self.shift.seconds}"
            for operator in ("div", "%")
        )
        strides = ", ".join(str(2**power) for power in reversed(range(_DAY_BITS)))
        search_step = f"if({self.working_days_before_sql('(_day + _stride)')} <= {whole_days}, _day + _stride, _day)"
        day = f"aggregate(array({strides}), 0, (_day, _stride) -> {search_step})"
        return f"({day} * 86400L + {self.shift.opening_second} + {remainder} + 1)"

    def _entry(self, values_per_mask: Iterable[int], day: str) -> str:
        index = f"least(greatest({day} div {_DAYS_PER_MASK} - ({self.first_mask}), 0), {len(self.masks) - 1})"
        # Spark constant-folds this into an array, and one JSON string is much faster to analyze than a literal per entry.
        return f"from_json('{list(values_per_mask)}', 'array<bigint>')[{index}]"


def _bit_index_sql(day: str) -> str:
    return f"int(pmod({day}, {_DAYS_PER_MASK}))"


def _weekdays_before_sql(day: str) -> str:
    return f"({day} div 7 * 5 + least({day} % 7, 5))"


def _seconds_into_shift_sql(second_of_day: str, shift: Shift) -> str:
    return (
        f"least(greatest({second_of_day} - {shift.opening_second}, 0), {shift.seconds})"
    )


def _hour_ten_thousandths_sql(seconds: str) -> str:
    return _scale_half_up_sql(seconds, Fraction(10_000, 3600))


def _scale_half_up_sql(count: str, factor: Fraction) -> str:
    return f"(({count} * {2 * factor.numerator}L + {factor.denominator}) div {2 * factor.denominator})"


def _from_ten_thousandths_sql(count: str) -> str:
    return f"CAST(CAST({count} AS DECIMAL(13,0)) * 0.0001BD AS {DURATION_TYPE})"
