"""Access to the input tables and the derived DataFrames that most jobs share."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from caseflow.functions.worktime import WorkCalendar
from caseflow.operators import cases, staging, work_groups
from caseflow.operators.cards import PlaceLookup, build_place_lookup
from caseflow.operators.durations import with_business_hours, with_durations
from caseflow.operators.extracts import Extract, list_delivered_extracts
from caseflow.operators.heavy_hitters import HeavyHitters, heavy_hitters
from caseflow.operators.layout import ByCase, CaseLayout, Transformation
from caseflow.operators.rules import RuleSet
from caseflow.operators.steps import build_case_steps
from caseflow.operators.summary import CARD_ATTRIBUTES, case_summary
from caseflow.session import run_concurrently
from caseflow.settings import CASE, EMPLOYEE, OFFICE_SHIFT, REPORT_TIME, Shift
from caseflow.sources.tables import read_table
from caseflow.sources.workspace import new_temp_path


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a new path under the shared checkpoint directory."""
    return out_dir or new_temp_path(spark, "output")


@dataclass(frozen=True)
class Inputs:
    """Lazy job inputs. Each query plan is built on first access, so a job computes only what it selects.

    ``labelled_texts`` lists staged columns to profile for frequent values, in addition to those used in classification.
    """

    spark: SparkSession
    data_dir: str
    now: datetime = REPORT_TIME
    shift: Shift = OFFICE_SHIFT
    labelled_texts: tuple[str, ...] = ()

    def table(self, name: str) -> DataFrame:
        """Read an input table by name."""
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def staged_calendar(self) -> DataFrame:
        return staging.stage_calendar(self.table("nonworking_days"))

    @cached_property
    def calendar(self) -> WorkCalendar:
        return WorkCalendar.from_days_off(
            self.table("nonworking_days"), "d_dia", self.shift
        )

    @cached_property
    def rules(self) -> RuleSet:
        return RuleSet(self.table("group_rules"))

    @cached_property
    def signers(self) -> work_groups.SignerLookup:
        return work_groups.build_signer_lookup(self.table("signers"))

    @cached_property
    def places(self) -> PlaceLookup:
        return build_place_lookup(self.table("place_names"))

    @cached_property
    def extracts(self) -> list[Extract]:
        return list_delivered_extracts(
            self.table("extract_files"), self.table("extract_rows")
        )

    @cached_property
    def staged_tasks(self) -> DataFrame:
        return staging.stage_tasks(self.table("permit_tasks"))

    @cached_property
    def timed_tasks(self) -> DataFrame:
        return with_durations(self.staged_tasks, self.calendar, self.now)

    @cached_property
    def anchors(self) -> DataFrame:
        return cases.find_milestone_anchors(self.staged_tasks)

    @cached_property
    def task_mart(self) -> DataFrame:
        return cases.task_mart(self.timed_tasks, self.anchors)

    @cached_property
    def case_mart(self) -> DataFrame:
        return cases.build_cases_from_timed_tasks(self.timed_tasks)

    @cached_property
    def heavy_hitters(self) -> HeavyHitters:
        """The task log's row count, frequent text values and large cases, computed in one column-pruned scan."""
        text_columns = dict.fromkeys(
            [*work_groups.CLASSIFICATION_TEXT_COLUMNS, *self.labelled_texts]
        )
        return heavy_hitters(self._tasks_with_employee, list(text_columns), key=CASE)

    @cached_property
    def layout(self) -> CaseLayout:
        return CaseLayout.of(self.spark, self.heavy_hitters)

    @cached_property
    def classified_tasks(self) -> DataFrame:
        """Staged tasks, each with the work group derived from its own column values."""
        return self._classify(self._tasks_with_employee)

    @cached_property
    def _classify(self) -> Transformation:
        """The transformation that classifies staged tasks, which must still have the employee column.

        The rule and signer lookups are sized concurrently with the heavy-hitters sketch.
        """
        frequent_values, rules, signers = run_concurrently(
            self.spark,
            lambda: self.heavy_hitters,
            lambda: self.rules.prepared(),
            lambda: self.signers,
        )
        return partial(
            work_groups.classify_work_group,
            rules=rules,
            signers=signers,
            common=frequent_values,
        )

    @cached_property
    def _raw_tasks(self) -> DataFrame:
        return self.table("permit_tasks")

    @cached_property
    def _tasks_with_employee(self) -> DataFrame:
        return staging.stage_tasks(self._raw_tasks, keep=[EMPLOYEE])

    @cached_property
    def group_map(self) -> DataFrame:
        return work_groups.group_map(self.classified_tasks)

    @cached_property
    def steps(self) -> ByCase:
        """Staged tasks with their step, working time, counted flag and work group according to the group map.

        The only shuffle runs first, so parsing and classification use balanced buckets regardless of file splits.
        """
        classify, calendar = run_concurrently(
            self.spark, lambda: self._classify, lambda: self.calendar
        )
        partitioned = self.layout.arrange(self._raw_tasks, "codtramite")
        classified = partitioned.transform(
            lambda df: classify(staging.stage_tasks(df, keep=[EMPLOYEE]))
        )
        return build_case_steps(classified).transform(
            lambda tasks: with_business_hours(tasks, calendar)
        )

    def case_summary(
        self, attributes: Sequence[str] = CARD_ATTRIBUTES, units: bool = True
    ) -> DataFrame:
        """Return a summary of each case, including the given ``attributes`` from its last task."""
        return self.steps.transform(
            lambda steps: case_summary(steps, attributes, units)
        ).rows
