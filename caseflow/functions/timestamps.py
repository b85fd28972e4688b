"""Parsing and formatting of wall-clock (TIMESTAMP_NTZ) timestamps, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseflow.functions.columns import ColumnOrName, as_column, eval_once_sql
from caseflow.functions.numbers import parse_double_sql

# Epoch units, finest first: (magnitude a column must exceed to be inferred as that unit, fractional-second digits).
EPOCH_UNITS = {"ns": (1e17, 9), "us": (1e14, 6), "ms": (1e11, 3), "s": (1e9, 0)}
SERIAL_DAYS_UNIT = "days"
TEXT_UNIT = "text"

_ISO_PATTERN = (
    r"\A *+(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?)? *+\z"
)
_UNIX_EPOCH = datetime(1970, 1, 1)
_SPREADSHEET_EPOCH = datetime(1899, 12, 30)
_FULL_YEAR_RANGE = (1, 9999)
_PLAUSIBLE_YEAR_RANGE = (1678, 2261)


def timestamp_literal_sql(timestamp: datetime) -> str:
    """Return the TIMESTAMP_NTZ SQL literal for a naive datetime."""
    if timestamp.tzinfo is not None:
        raise ValueError(
            f"expected local wall-clock time without a zone, got {timestamp}"
        )
    return f"TIMESTAMP_NTZ'{timestamp.isoformat(' ')}'"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. ``lit`` would shift it by the offset between the system and session time zones."""
    return F.expr(timestamp_literal_sql(timestamp))


def parse_mixed_timestamp_sql(expr: str) -> str:
    """Return SQL for :func:`parse_mixed_timestamp`."""
    case_sql = f"""CASE
        WHEN _number IS NULL THEN {_parse_iso_sql(expr)}
        WHEN _number >= 1 AND _number <= 100000 THEN {_parse_epoch_offset_sql(expr, SERIAL_DAYS_UNIT, _FULL_YEAR_RANGE)}
        WHEN _number > 1e15 THEN {_parse_epoch_offset_sql(expr, "ns", _FULL_YEAR_RANGE)}
    END"""
    return eval_once_sql("_number", parse_double_sql(expr), case_sql)


def parse_mixed_timestamp(col_name: str) -> Column:
    """Parse each value as an ISO string, a spreadsheet serial date or epoch nanoseconds; null otherwise."""
    return F.expr(parse_mixed_timestamp_sql(f"string(`{col_name}`)"))


def infer_time_unit(largest: Column, has_text: Column) -> Column:
    """Infer a date column's unit from its largest absolute value; 'text' if any value is non-numeric, null if empty."""
    unit = F.when(has_text, TEXT_UNIT)
    for name, (threshold, _) in EPOCH_UNITS.items():
        unit = unit.when(largest > threshold, name)
    return unit.when(largest.isNotNull(), SERIAL_DAYS_UNIT)


def parse_timestamp_with_unit(col_name: str, unit: str) -> Column:
    """Parse a column using a unit from :func:`infer_time_unit`; null for numbers outside the years 1678 to 2261."""
    expr = f"string(`{col_name}`)"
    if unit == TEXT_UNIT:
        return F.expr(_parse_iso_sql(expr))
    # Replace values such as '1e-999999999' with zero, since casting them to a decimal would take minutes.
    sanitized = eval_once_sql(
        "_number",
        parse_double_sql(expr),
        f"CASE WHEN _number = 0 THEN '0' WHEN _number <> 0 THEN {expr} END",
    )
    return F.expr(_parse_epoch_offset_sql(sanitized, unit, _PLAUSIBLE_YEAR_RANGE))


def format_minute(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as 'yyyy-MM-dd HH:mm', truncating seconds, or a date as 'yyyy-MM-dd'.

    Avoids ``date_format``, which shifts times that fall in a daylight saving gap of the session time zone.
    """
    return F.substring_index(as_column(timestamp).cast("string"), ":", 2)


def _parse_iso_sql(expr: str) -> str:
    return f"(CASE WHEN {expr} RLIKE r'{_ISO_PATTERN}' THEN try_cast({expr} AS TIMESTAMP_NTZ) END)"


def _parse_epoch_offset_sql(expr: str, unit: str, year_range: tuple[int, int]) -> str:
    """Return SQL parsing an epoch offset to the nearest second. Uses decimals, as a double would lose nanoseconds."""
    if unit == SERIAL_DAYS_UNIT:
        epoch, seconds = (
            _SPREADSHEET_EPOCH,
            f"bigint(round(try_cast({expr} AS DECIMAL(31,24)) * 86400))",
        )
    else:
        _, digits = EPOCH_UNITS[unit]
        epoch = _UNIX_EPOCH
        seconds = f"(round(try_cast({expr} AS DECIMAL({digits + 28},16)), {-digits}) div {10**digits})"
    bounds = datetime(year_range[0], 1, 1), datetime(year_range[1], 12, 31, 23, 59, 59)
    min_seconds, max_seconds = (
        int((bound - epoch).total_seconds()) for bound in bounds
    )
    timestamp = f"timestampadd(SECOND, _seconds, {timestamp_literal_sql(epoch)})"
    return eval_once_sql(
        "_seconds",
        seconds,
        f"CASE WHEN _seconds >= {min_seconds} AND _seconds <= {max_seconds} THEN {timestamp} END",
    )
