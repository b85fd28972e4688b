"""Data quality checks. A ``check_`` function returns the violations, so an empty result is a pass."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.worktime import weekdays_between
from caseflow.operators.cases import COUNTED_FLAG, NO, YES, aggregate_cases
from caseflow.operators.durations import DURATION_COLUMNS, HOURS, is_timed
from caseflow.operators.joins import union_all
from caseflow.operators.staging import DAY_OFF
from caseflow.settings import CASE, POSITION, ROW, TASK_END, TASK_START
from caseflow.sources.workspace import materialize

log = logging.getLogger(__name__)

_REQUIRED_CASE_COLUMNS = (CASE, "n_tareas", "n_tareas_sgc")


class QualityError(RuntimeError):
    """Raised when data fails a quality check and must not be published."""


def any_null(*columns: str) -> Column:
    """Flag rows in which any of the columns is null."""
    return reduce(or_, map(F.isnull, columns))


def any_negative(*columns: str) -> Column:
    """Flag rows in which any of the columns is negative. Nulls pass."""
    return reduce(or_, (F.col(column) < 0 for column in columns))


def not_in_accepted_values(column: str, accepted_values: Sequence[str]) -> Column:
    """Flag rows in which the column does not exactly match an accepted value. Nulls pass."""
    return ~F.col(column).isin(*accepted_values)


def is_null_when(column: str, condition: Column) -> Column:
    """Flag rows in which the column is null and the condition is true."""
    return F.isnull(column) & condition


def check_rows(
    df: DataFrame, row_checks: Mapping[str, Column], label_col: str = "check_name"
) -> DataFrame:
    """Return each row once for every check that flags it, with the check name in ``label_col``, in a single scan."""
    failed_checks = F.array(
        *(F.when(is_invalid, name) for name, is_invalid in row_checks.items())
    )
    return df.withColumn(label_col, F.explode(failed_checks)).where(
        F.isnotnull(label_col)
    )


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their counts in ``n_rows``. Keys that contain a null are ignored."""
    return (
        df.where(~any_null(*keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def check_accepted_values(
    df: DataFrame, accepted_values: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the values outside each column's accepted list, with their row count and first row number."""
    value_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.when(not_in_accepted_values(name, values), F.col(name)).alias(
                "bad_value"
            ),
        )
        for name, values in accepted_values.items()
    )
    return (
        df.select(ROW, F.inline(F.array(*value_structs)))
        .where(F.isnotnull("bad_value"))
        .groupBy("column_name", "bad_value")
        .agg(F.count("*").alias("n_rows"), F.min(ROW).alias("first_fila"))
    )


def check_join_cardinality(
    tasks: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the join keys on which the lookup would fan out tasks, using row counts instead of running the join."""
    sides = [
        tasks.select(*keys, F.lit(True).alias("is_task")),
        lookup.select(*keys, F.lit(False).alias("is_task")),
    ]
    return (
        union_all(sides)
        .groupBy(*keys)
        .agg(
            F.count_if("is_task").alias("n_tasks"),
            F.count_if(~F.col("is_task")).alias("n_lookup"),
        )
        .where((F.col("n_tasks") > 0) & (F.col("n_lookup") > 1))
        .withColumn("extra_rows", F.col("n_tasks") * (F.col("n_lookup") - 1))
    )


def check_calendar_coverage(tasks: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count, per year, the staged calendar's days off, its missing weekend days, and the tasks outside its range."""
    day = F.col(DAY_OFF)
    start, end = (
        F.lit(bound).cast("date")
        for bound in calendar.agg(F.min(day), F.max(day)).first()
    )
    days_off = calendar.where(day.isNotNull()).select(day).distinct()
    days_off_by_year = days_off.groupBy(F.year(day).alias("anio")).agg(
        F.count_if(F.weekday(day) < 5).alias("n_holidays"),
        F.count_if(F.weekday(day) >= 5).alias("n_weekend_days"),
    )
    out_of_range = reduce(
        or_,
        (
            ~F.col(name).cast("date").between(start, end)
            for name in (TASK_START, TASK_END)
        ),
    )
    tasks_by_year = (
        tasks.where(F.isnotnull(TASK_START))
        .groupBy(F.year(TASK_START).alias("anio"))
        .agg(
            F.count("*").alias("n_tasks"),
            F.count_if(start.isNull() | out_of_range).alias("n_outside"),
        )
    )
    covered_range = {
        "since": F.when(
            start.isNotNull(),
            F.greatest(start, F.make_date("anio", F.lit(1), F.lit(1))),
        ),
        "until": F.least(end, F.make_date("anio", F.lit(12), F.lit(31))),
    }
    weekend_days = F.greatest(
        F.datediff("until", "since") + 1, F.lit(0)
    ) - weekdays_between("since", "until")
    missing_weekend_days = (weekend_days - F.col("n_weekend_days")).alias(
        "n_missing_weekend_days"
    )
    return (
        days_off_by_year.join(tasks_by_year, "anio", "full")
        .fillna(0)
        .withColumns(covered_range)
        .select(
            "anio",
            "n_holidays",
            "n_weekend_days",
            missing_weekend_days,
            "n_tasks",
            "n_outside",
        )
    )


def require_same_count(before: DataFrame, after: DataFrame, step: str) -> None:
    """Raise :class:`QualityError` if a step that should only add columns changed the row count."""
    n_before, n_after = before.count(), after.count()
    if n_before != n_after:
        raise QualityError(f"{step} turned {n_before} rows into {n_after}")


@dataclass(frozen=True)
class CheckSuite:
    """The named checks on one relation: row-level failure conditions (``offences``) and unique key constraints."""

    relation: DataFrame
    offences: Mapping[str, Column]
    unique: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def counts(self, scope: Sequence[str] = ()) -> list[DataFrame]:
        """Return DataFrames with a failure count column per check. Row checks share the first unique check's scan."""
        row_counts = [
            F.count_if(is_invalid).alias(name)
            for name, is_invalid in self.offences.items()
        ]
        dfs = []
        for name, keys in self.unique.items():
            is_duplicate = (
                ((F.count("*") > 1) & ~any_null(*keys)).cast("bigint").alias(name)
            )
            dfs.append(
                self.relation.groupBy(*scope, *keys)
                .agg(*([] if dfs else row_counts), is_duplicate)
                .drop(*keys)
            )
        return dfs or [self.relation.groupBy(*scope).agg(*row_counts)]


@dataclass(frozen=True)
class CheckedRollUp:
    """The task mart aggregated by case id, with task check failures counted in the same pass."""

    groups: DataFrame
    names: Sequence[str]

    @classmethod
    def of(
        cls,
        tasks: DataFrame,
        scope: Sequence[str] = (),
        only: Sequence[str] | None = None,
    ) -> "CheckedRollUp":
        """Build the rollup with all the case mart columns, or just those listed in ``only``."""
        row_checks = build_task_checks(tasks).offences
        failure_counts = [
            F.count_if(is_invalid).alias(name)
            for name, is_invalid in row_checks.items()
        ]
        rollup = aggregate_cases(tasks, scope=scope, also=failure_counts)
        return cls(
            materialize(rollup.select(*scope, *only, *row_checks) if only else rollup),
            list(row_checks),
        )

    @property
    def cases(self) -> DataFrame:
        """The case mart."""
        return self.groups.where(F.isnotnull(CASE)).drop(*self.names)

    def counts(self, scope: Sequence[str] = ()) -> list[DataFrame]:
        """Return DataFrames with a failure count column per check."""
        return [self.groups.select(*scope, *self.names)]


def build_calendar_checks(calendar: DataFrame) -> CheckSuite:
    """Build the check suite for the staged calendar."""
    unique_keys = {
        "calendar_id_unique": ["id_nolaboral"],
        "calendar_date_unique": [DAY_OFF],
    }
    return CheckSuite(
        calendar, {"calendar_not_null": any_null("id_nolaboral", DAY_OFF)}, unique_keys
    )


def build_task_checks(
    tasks: DataFrame, only: Sequence[str] | None = None
) -> CheckSuite:
    """Build the check suite for the task mart. Use ``only`` to select the checks that apply to an upstream relation."""
    row_checks = {
        "case_id_not_null": any_null(CASE),
        "order_not_null": any_null(POSITION),
        "hours_present": is_null_when(HOURS, is_timed()),
        "durations_non_negative": any_negative(*DURATION_COLUMNS),
        "flag_accepted": not_in_accepted_values(COUNTED_FLAG, (YES, NO)),
    }
    return CheckSuite(tasks, {name: row_checks[name] for name in only or row_checks})


def build_case_checks(cases: DataFrame) -> CheckSuite:
    """Build the check suite for the case mart."""
    return CheckSuite(
        cases,
        {"case_not_null": any_null(*_REQUIRED_CASE_COLUMNS)},
        {"case_unique": [CASE]},
    )


def count_failures(*suites: CheckSuite | CheckedRollUp) -> dict[str, int]:
    """Run all the checks in one job, log those that fail, and return the failure count of each."""
    failures = _aggregate_failures(suites, ()).first().asDict()
    for name, count in failures.items():
        if count:
            log.warning("check %s failed %d times", name, count)
    return failures


def require_checks_pass(*suites: CheckSuite) -> None:
    """Raise :class:`QualityError` if any check fails."""
    failed_checks = {
        name: count for name, count in count_failures(*suites).items() if count
    }
    if failed_checks:
        raise QualityError(f"failed checks: {failed_checks}")


def enforce_row_checks(suite: CheckSuite) -> DataFrame:
    """Return the relation with inline row checks that raise when an invalid row is read, avoiding an extra scan."""
    guards = (
        F.when(is_invalid, F.raise_error(f"failed check: {name}"))
        for name, is_invalid in suite.offences.items()
    )
    return suite.relation.where(F.coalesce(*guards, F.lit(True)))


def count_gate_failures(
    tasks: DataFrame, cases: DataFrame, calendar: DataFrame
) -> dict[str, int]:
    """Return the failure counts of the ten quality gate checks. All must be 0 before the marts are published."""
    return count_failures(
        build_task_checks(tasks),
        build_case_checks(cases),
        build_calendar_checks(calendar),
    )


def quality_gate(
    tasks: DataFrame, calendar: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Run the ten checks for all logs keyed by ``scope`` at once. Each row includes its log's ``may_publish`` flag."""
    calendar_failures = {
        name: F.lit(count).cast("bigint")
        for name, count in count_failures(build_calendar_checks(calendar)).items()
    }
    rollup = CheckedRollUp.of(tasks, scope, only=_REQUIRED_CASE_COLUMNS)
    failures = _aggregate_failures(
        [rollup, build_case_checks(rollup.cases)], scope
    ).withColumns(calendar_failures)
    check_names = failures.drop(*scope).columns
    return (
        failures.withColumn("may_publish", F.greatest(*check_names) == 0)
        .unpivot([*scope, "may_publish"], check_names, "check_name", "failures")
        .select(*scope, "check_name", "failures", "may_publish")
    )


def _aggregate_failures(
    suites: Sequence[CheckSuite | CheckedRollUp], scope: Sequence[str]
) -> DataFrame:
    counts = union_all([df for suite in suites for df in suite.counts(scope)])
    totals = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in counts.drop(*scope).columns
    )
    return counts.groupBy(*scope).agg(*totals)
