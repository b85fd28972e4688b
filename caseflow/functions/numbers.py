"""Numeric parsing of string columns, and exact decimal arithmetic.

Functions ending in ``_sql`` take and return SQL strings, so the DataFrame API and the SQL functions registered for
analysts share one definition.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseflow.functions.columns import ColumnOrName, as_column, eval_once

DURATION_TYPE = "decimal(18,4)"
DISPLAY_NUMBER_TYPE = "decimal(18,2)"

# Spark's cast also accepts 'NaN', '6.2d' and hexadecimal, so validate the format first.
_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_WHOLE_NUMBER_PATTERN = r"\A *+[+-]?[0-9]++(?:\.0*+)? *+\z"
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_ZERO_PATTERN = r"\A[^1-9eE]*+(?:[eE]|\z)"


def parse_double_sql(expr: str) -> str:
    """Return SQL for :func:`parse_double`."""
    # Modulo infinity leaves finite values unchanged and turns infinite ones into NaN, so one parse is enough.
    return f"nanvl(CASE WHEN {expr} RLIKE r'{_NUMBER_PATTERN}' THEN double({expr}) % double('inf') END, double(NULL))"


def parse_double(col_name: str) -> Column:
    """Parse a string column as a finite double; null for blanks, decimal commas and other invalid input."""
    return F.expr(parse_double_sql(f"`{col_name}`"))


def parse_long(col_name: str) -> Column:
    """Parse a string column as a 64-bit integer: '12', '12.0' and '1.2e1' give 12; '7.5' and invalid input give null."""
    raw = F.col(col_name)
    decimal_value = raw.try_cast("decimal(38,19)")

    def parse_other_notation(magnitude: Column) -> Column:
        is_whole = magnitude.between(1, 1e19) & (
            decimal_value == F.floor(decimal_value)
        )
        return F.when(is_whole, decimal_value.try_cast("bigint")).when(
            (magnitude == 0) & raw.rlike(_ZERO_PATTERN), 0
        )

    integer_part = F.substring_index(raw, ".", 1).try_cast("bigint")
    return F.when(raw.rlike(_WHOLE_NUMBER_PATTERN), integer_part).otherwise(
        eval_once(F.abs(parse_double(col_name)), parse_other_notation)
    )


def is_integer(text: ColumnOrName) -> Column:
    """Check whether the text is an optional sign followed by digits and fits in 64 bits."""
    text = as_column(text)
    return text.rlike(_INTEGER_PATTERN) & text.try_cast("bigint").isNotNull()


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def safe_round(value: ColumnOrName, digits: int = 2) -> Column:
    """Round a double half-up; null for NaN and infinities, which JSON cannot represent."""
    return F.when(F.abs(value) < float("inf"), F.round(value, digits))


def round_for_display(value: ColumnOrName) -> Column:
    """Round a decimal half-up to two places."""
    return as_column(value).cast(DISPLAY_NUMBER_TYPE)


def to_ten_thousandths(duration: ColumnOrName) -> Column:
    """Convert a duration to an exact integer count of ten-thousandths."""
    return (as_column(duration) * 10_000).cast("bigint")


def from_ten_thousandths(count: ColumnOrName) -> Column:
    """Convert the result of :func:`to_ten_thousandths` back to an exact decimal."""
    return as_column(count).cast("decimal(19,0)") * F.expr("0.0001BD")


def sum_durations(value: ColumnOrName) -> Column:
    """Aggregate durations into an exact sum; null if there are no non-null values."""
    return F.sum(value).cast(DURATION_TYPE)


def exact_mean(value: ColumnOrName) -> Column:
    """Aggregate non-null decimals into their mean, rounded half-up to two places."""
    return exact_ratio(F.sum(value), F.count(value))


def exact_ratio(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded half-up to two places; null if ``count`` is 0.

    Decimal division would cause double rounding, which can round x.xx4999... up. Truncating the quotient to three
    places avoids this.
    """
    thousandths = F.when(count > 0, integer_divide(total * 1000, count))
    return round_for_display(thousandths.cast("decimal(19,0)") / 1000)
