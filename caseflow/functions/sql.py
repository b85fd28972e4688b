"""Time calculations exposed as SQL functions for ad hoc queries on the published layers."""

from pyspark.sql import SparkSession

from caseflow.functions import worktime
from caseflow.functions.numbers import DURATION_TYPE
from caseflow.functions.timestamps import parse_mixed_timestamp_sql

_INTERVAL_PARAMS = "started TIMESTAMP_NTZ, ended TIMESTAMP_NTZ"


def register_sql_functions(
    spark: SparkSession, calendar: worktime.WorkCalendar
) -> None:
    """Register ``parse_mixed_timestamp``, ``weekdays_between``, ``shift_hours`` and ``business_hours`` in the session.

    Spark inlines them into the calling query, so they cost no more than the DataFrame versions. Call this again to
    replace them when the calendar changes.
    """
    cumulative_seconds = (
        calendar.reading_sql(worktime.timestamp_to_seconds_sql(param))
        for param in ("started", "ended")
    )
    definitions = {
        "parse_mixed_timestamp(cell STRING) RETURNS TIMESTAMP_NTZ": parse_mixed_timestamp_sql(
            "cell"
        ),
        f"weekdays_between({_INTERVAL_PARAMS}) RETURNS INT": worktime.weekdays_between_sql(
            "started", "ended"
        ),
        f"shift_hours({_INTERVAL_PARAMS}) RETURNS {DURATION_TYPE}": worktime.shift_hours_sql(
            "started", "ended", calendar.shift
        ),
        f"business_hours({_INTERVAL_PARAMS}) RETURNS {DURATION_TYPE}": worktime.seconds_to_hours_sql(
            worktime.elapsed_seconds_sql(*cumulative_seconds)
        ),
    }
    for signature, body in definitions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
