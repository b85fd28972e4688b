"""Jobs that prepare and export data for the map dashboard."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators import cards, cases, kpis, search
from caseflow.operators.dashboard import Dashboard
from caseflow.operators.durations import with_business_hours
from caseflow.operators.heavy_hitters import heavy_hitters
from caseflow.operators.joins import balanced_join
from caseflow.operators.layout import CaseLayout
from caseflow.operators.sizing import materialize_for_join
from caseflow.operators.steps import build_case_steps
from caseflow.operators.work_groups import classify_raw_tasks
from caseflow.plans.inputs import Inputs, resolve_output_dir
from caseflow.session import run_concurrently
from caseflow.settings import CASE
from caseflow.sources import documents
from caseflow.sources.snapshots import write_and_read_snapshot
from caseflow.sources.workspace import discarding_intermediates, materialize

# The export's path relative to the output directory, and the tables it lists as its sources.
EXPORT = "dashboard"
SOURCES = ("gold_case_mart", "gold_task_mart")


def dominant_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the work group and the unit that handled the largest share of each case."""
    return cards.get_dominant_labels(
        Inputs(spark, data_dir).case_summary(["agrupacion_sgc"])
    )


def case_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one display-ready row per case, including cases without a location."""
    inputs = Inputs(spark, data_dir)
    summary, places = run_concurrently(
        spark, inputs.case_summary, lambda: inputs.places
    )
    return cards.case_cards(summary, places)


def group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank work groups by case count, with their task counts and mean working time."""
    return kpis.group_stats(
        Inputs(spark, data_dir).case_summary(attributes=(), units=False)
    )


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's headline KPIs."""
    inputs = Inputs(spark, data_dir)
    build_summary = partial(inputs.case_summary, ["municipio"], units=False)
    summary, places = run_concurrently(spark, build_summary, lambda: inputs.places)
    return kpis.headline_kpis(summary, places)


def task_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's tasks in order, formatted for its detail card."""
    inputs = Inputs(spark, data_dir, labelled_texts=cards.HISTORY_TEXT_COLUMNS)
    return cards.task_history(inputs.steps.rows, inputs.heavy_hitters)


def case_detail(
    spark: SparkSession,
    data_dir: str,
    case_ids: Sequence[int] | None = None,
    class_term: str = "agua",
) -> DataFrame:
    """Return the card and full task history of the selected cases.

    Selects ``case_ids`` if given, otherwise the cases whose permit class contains ``class_term``. Cases are filtered
    first, so that only their tasks are classified, timed and ordered.
    """
    inputs = Inputs(spark, data_dir)
    raw_tasks = inputs.table("permit_tasks")
    if case_ids is None:
        found = materialize_for_join(
            cards.find_cases_by_permit_class(inputs.staged_tasks, class_term).toDF(
                "codtramite"
            )
        )
        raw_tasks = balanced_join(raw_tasks, found, ["codtramite"], "left_semi")
    else:
        raw_tasks = raw_tasks.where(F.col("codtramite").isin(list(case_ids)))
    tasks = materialize(classify_raw_tasks(raw_tasks, inputs.rules, inputs.signers))
    found = heavy_hitters(tasks, cards.HISTORY_TEXT_COLUMNS, key=CASE)
    steps = with_business_hours(
        build_case_steps(CaseLayout.of(spark, found).arrange(tasks)).rows,
        inputs.calendar,
    )
    history = cards.task_history(steps, found)
    return cards.case_detail(
        cards.select_card_fields(cases.case_mart(steps), inputs.places), history
    )


def case_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an inverted index of all case cards, sorted by term so that a search reads only a few row groups."""
    path = f"{resolve_output_dir(spark, out_dir)}/search_index"
    with discarding_intermediates(spark):
        return write_and_read_snapshot(
            search.build_search_index(materialize(case_cards(spark, data_dir))).orderBy(
                "term", CASE
            ),
            path,
        )


def dictionary_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoding dictionaries for the dashboard's two documents, with codes in first-seen order."""
    return _build_dashboard(Inputs(spark, data_dir)).dictionaries.entries


def export_dashboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the static map's two JSON documents, and return each section's entry count and size in bytes."""
    path = f"{resolve_output_dir(spark, out_dir)}/{EXPORT}"
    with discarding_intermediates(spark):
        documents.export_dashboard(
            _build_dashboard(Inputs(spark, data_dir)), path, SOURCES
        )
    return documents.Export.read(spark, path).report()


def export_cases_payload(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write only the encoded case rows and their six dictionaries, and return the rows as written."""
    path = f"{resolve_output_dir(spark, out_dir)}/cases_payload"
    with discarding_intermediates(spark):
        dashboard = _build_dashboard(Inputs(spark, data_dir))
        documents.write_sections(
            documents.build_case_sections(dashboard.case_cards, dashboard.dictionaries),
            path,
        )
    return documents.Export.read(spark, path).coded_cases()


def export_tasks_payload(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write only the encoded task histories and their dictionaries, and return the tasks as written."""
    path = f"{resolve_output_dir(spark, out_dir)}/tasks_payload"
    with discarding_intermediates(spark):
        documents.write_sections(
            documents.build_task_sections(_build_dashboard(Inputs(spark, data_dir))),
            path,
        )
    return documents.Export.read(spark, path).coded_tasks()


def _build_dashboard(inputs: Inputs) -> Dashboard:
    steps, places = run_concurrently(
        inputs.spark, lambda: inputs.steps, lambda: inputs.places
    )
    return Dashboard.of(
        steps, inputs.heavy_hitters.n_rows, places, inputs.heavy_hitters
    )
