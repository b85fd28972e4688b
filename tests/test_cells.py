"""Tests for parsing numbers and timestamps from strings. The malformed values are synthetic."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from caseflow.functions.numbers import exact_ratio, parse_double, safe_round, parse_long
from caseflow.functions.timestamps import (
    format_minute,
    parse_mixed_timestamp,
    timestamp_ntz_literal,
)
from caseflow.operators.ingest import coerce_time_columns
from tests.support import ts, make_df, eval_expression, collect_sorted


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi", "lenient"])
def either_cast_mode(request, configure):
    configure("spark.sql.ansi.enabled", request.param)


def test_parse_double():
    expected = {" 6.25 ": 6.25, "-.5": -0.5, "+7.": 7, "1E+2": 100, "0": 0}
    invalid_values = [
        "",
        "6,2",
        "6.2d",
        "NaN",
        "Infinity",
        "1e999",
        "0x1p3",
        "6\n",
        "\t6",
        "٦",
        ".",
        "1e",
        None,
    ]
    expected |= dict.fromkeys(invalid_values)
    assert eval_expression(parse_double("value"), expected) == expected


def test_parse_long():
    expected = {
        "12": 12,
        " 12.0 ": 12,
        "-3.": -3,
        "+1.2e1": 12,
        " 5e0 ": 5,
        ".0": 0,
        "0e5": 0,
    }
    expected |= {f"{2**63 - 1}.0": 2**63 - 1, str(-(2**63)): -(2**63)}
    expected |= dict.fromkeys(
        ["7.5", "0.5", str(2**63), "1e30", "1e-999999999", "s/n", "", None]
    )
    assert eval_expression(parse_long("value"), expected) == expected


def test_exact_ratio_avoids_double_rounding():
    totals_df = make_df(
        "total decimal(28,4), n bigint",
        [(Decimal("499999.9999"), 10**8), (Decimal(1), 200), (None, 0)],
    )
    assert collect_sorted(
        totals_df.select(exact_ratio(F.col("total"), F.col("n")))
    ) == [(None,), (0,), (Decimal("0.01"),)]


def test_safe_round_returns_null_for_non_finite_values():
    rounded = eval_expression(
        safe_round("value"),
        [2.675, float("inf"), float("-inf"), float("nan"), None],
        "double",
    )
    assert [value for value in rounded.values() if value is not None] == [2.68]


def test_parse_mixed_timestamp():
    expected = {
        "2024-01-10": ts("2024-01-10"),
        " 2024-03-10T02:30 ": ts("2024-03-10 02:30"),
        "2024-01-10 08:00:01.25": ts("2024-01-10 08:00:01.25"),
        "45301": ts("2024-01-10"),
        " 45301.5 ": ts("2024-01-10 12:00"),
        "45301.00015625": ts("2024-01-10 00:00:14"),
        "1": ts("1899-12-31"),
        "1e5": ts("2173-10-14"),
        "1704873600499999999": ts("2024-01-10 08:00:00"),
        "1704873600500000000": ts("2024-01-10 08:00:01"),
        "1704873600000000": ts("1970-01-20 17:34:34"),
        "253402300799000000000": ts("9999-12-31 23:59:59"),
    }
    out_of_range = [
        "0.99",
        "100000.1",
        "1704873600",
        "1e15",
        "253402300800000000000",
        "1e300",
        "-45301",
    ]
    invalid_dates = [
        "2023-02-29",
        "2024-01-10 24:00",
        "2024-1-10",
        "2024-01-10 08",
        "2024-01-10T08:00Z",
        "0000-01-01",
    ]
    expected |= dict.fromkeys(
        [*out_of_range, *invalid_dates, "2024-01-10 08:00:01.1234567", "NaN", "", None]
    )
    assert eval_expression(parse_mixed_timestamp("value"), expected) == expected


@pytest.mark.parametrize(
    "expected",
    [
        pytest.param(
            {
                "1704873600000000000": "2024-01-10 08:00",
                "5": "1970-01-01",
                "1e25": None,
            },
            id="ns",
        ),
        pytest.param(
            {
                "1704873600500000": "2024-01-10 08:00:01",
                "-18000000000": "1969-12-31 19:00",
            },
            id="us",
        ),
        pytest.param(
            {
                "1704873600499": "2024-01-10 08:00",
                " ": None,
                "1e-999999999": "1970-01-01",
            },
            id="ms",
        ),
        pytest.param(
            {
                "9214646399": "2261-12-31 23:59:59",
                "9214646400": None,
                "-9214560001": None,
            },
            id="s",
        ),
        pytest.param(
            {"45301.5": "2024-01-10 12:00", "0": "1899-12-30", "1e9": None}, id="days"
        ),
        pytest.param({"2024-01-10": "2024-01-10", "45301": None}, id="text"),
        pytest.param({"": None, None: None}, id="nothing"),
    ],
)
def test_column_time_unit_is_inferred_from_largest_value(expected):
    raw_df = make_df(
        "cell string, moment string", [(value, value) for value in expected]
    )
    parsed_df = coerce_time_columns(raw_df, ["moment", "absent"])
    assert dict(parsed_df.collect()) == {
        value: timestamp and ts(timestamp) for value, timestamp in expected.items()
    }


def test_format_minute_truncates_seconds_and_ignores_daylight_saving():
    expected = {ts("2024-03-10 02:30:59.9"): "2024-03-10 02:30", None: None}
    assert (
        eval_expression(format_minute("value"), expected, "timestamp_ntz") == expected
    )
    assert list(
        eval_expression(format_minute("value"), [date(2024, 3, 10)], "date").values()
    ) == ["2024-03-10"]


def test_timestamp_ntz_literal_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="without a zone"):
        timestamp_ntz_literal(datetime.now(UTC))
