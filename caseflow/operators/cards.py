"""Case cards and task histories, formatted for display on the map."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.labels import (
    label_municipality,
    label_stage,
    label_unit,
    place_key,
    title_es,
)
from caseflow.functions.numbers import round_for_display, safe_round
from caseflow.functions.text import fold_text
from caseflow.functions.timestamps import format_minute
from caseflow.operators.cases import is_counted, last_task_value
from caseflow.operators.durations import DAYS, HOURS
from caseflow.operators.heavy_hitters import HeavyHitters
from caseflow.operators.joins import balanced_join
from caseflow.operators.memo import get_source_columns, with_memoized
from caseflow.operators.sizing import measure_size_bytes, materialize_for_join
from caseflow.operators.summary import get_case_rows
from caseflow.settings import CASE, POSITION, STEP, TASK_END, TASK_START, WORK_GROUP

# Maps each title-case display label of a staged task to its formatting function and source column.
DISPLAY_LABELS = {
    "nombre": (title_es, "tarea_nombre"),
    "proceso": (title_es, "proceso"),
    "estado_tarea": (title_es, "estado_tarea"),
    "estado_tramite": (title_es, "estado_tramite"),
    "clase": (title_es, "clasificacion_permiso"),
    "agrupacion": (label_stage, "agrupacion_sgc"),
    "unidad": (label_unit, "estado_sgc"),
}
_STEP_LABELS = {
    name: DISPLAY_LABELS[name]
    for name in ("nombre", "proceso", "estado_tarea", "agrupacion")
}

# Staged columns whose heavy hitters are used to memoize the task history labels.
HISTORY_TEXT_COLUMNS = get_source_columns(_STEP_LABELS)


class PlaceLookup(NamedTuple):
    """Lookup table of official place names by key, with its measured size, which determines the join strategy."""

    spellings: DataFrame
    n_bytes: int


def build_place_lookup(place_names: DataFrame) -> PlaceLookup:
    """Build the lookup table of official place names. The input may be of any size."""
    lookup_df = place_names.select(
        F.col("name_key").alias("_place"), F.col("place_label").alias("_official")
    )
    return PlaceLookup(lookup_df, measure_size_bytes(lookup_df))


def with_municipality_label(
    df: DataFrame, places: PlaceLookup, row_id: str = CASE
) -> DataFrame:
    """Replace the raw ``municipio`` value with its display label."""
    keyed_df = df.withColumn("_place", place_key("municipio"))
    joined_df = balanced_join(
        keyed_df,
        places.spellings,
        ["_place"],
        row_id=[row_id],
        facts_bytes=places.n_bytes,
    )
    label = label_municipality("municipio", F.col("_place"), F.col("_official"))
    return joined_df.withColumn("municipio", label).drop("_place", "_official")


def get_dominant_labels(summary: DataFrame) -> DataFrame:
    """Return the work group (``grupo``) and unit (``unidad``) with the most tasks for each case in a case summary."""
    return get_case_rows(summary).select(CASE, *_dominant_label_columns())


def _dominant_label_columns() -> list[Column]:
    """Return the ``grupo`` and ``unidad`` columns. A case with no unit falls back to its last stage."""
    return [
        F.col("grupo"),
        F.coalesce("unit", title_es("agrupacion_sgc")).alias("unidad"),
    ]


def select_card_fields(
    cases: DataFrame, places: PlaceLookup, *extra_labels: Column
) -> DataFrame:
    """Select the card fields from the case mart, labelled and rounded for display, plus any ``extra_labels``."""
    return with_municipality_label(cases, places).select(
        CASE,
        "municipio",
        *extra_labels,
        title_es("clasificacion_permiso").alias("clase"),
        title_es("estado_tramite").alias("estado"),
        "n_tareas",
        "n_tareas_sgc",
        round_for_display("horas_habiles_sgc").alias("horas"),
        round_for_display("dias_habiles_sgc").alias("dias"),
        safe_round("latitud", 6).alias("lat"),
        safe_round("longitud", 6).alias("lon"),
        F.col("origen_coordenada").alias("origen"),
    )


def case_cards(summary: DataFrame, places: PlaceLookup) -> DataFrame:
    """Build one card for each case in a case summary."""
    return select_card_fields(
        get_case_rows(summary), places, *_dominant_label_columns()
    )


def format_step_metrics() -> dict[str, Column]:
    """Return a mart task's formatted timestamps, durations and 0/1 counted flag, keyed by output column name."""
    return {
        "inicio": format_minute(TASK_START),
        "fin": format_minute(TASK_END),
        "horas": round_for_display(HOURS),
        "dias": round_for_display(DAYS),
        "contada": is_counted().cast("int"),
    }


def task_history(steps: DataFrame, common: HeavyHitters | None = None) -> DataFrame:
    """Format numbered mart tasks and their work groups for the detail card.

    ``common`` holds the heavy hitters of ``HISTORY_TEXT_COLUMNS``, if available.
    """
    display_columns = (
        "nombre",
        "inicio",
        "fin",
        "horas",
        "dias",
        "grupo",
        "agrupacion",
        "proceso",
        "contada",
        "estado_tarea",
    )
    labelled_df = with_memoized(steps, _STEP_LABELS, common)
    return labelled_df.withColumns(
        {**format_step_metrics(), "grupo": F.col(WORK_GROUP)}
    ).select(CASE, STEP, POSITION, *display_columns)


def find_cases_by_permit_class(tasks: DataFrame, term: str) -> DataFrame:
    """Return the ids of the cases whose latest permit class contains ``term``, comparing normalized text."""
    permit_classes = tasks.groupBy(CASE).agg(
        last_task_value("clasificacion_permiso").alias("class")
    )
    return permit_classes.where(
        F.isnotnull("class") & fold_text("class").contains(fold_text(F.lit(term)))
    ).select(CASE)


def case_detail(cards: DataFrame, history: DataFrame) -> DataFrame:
    """Join each step in the task history to the main fields of its case card, dropping cases without a card."""
    card_df = cards.select(
        CASE,
        "municipio",
        "clase",
        "estado",
        F.col("dias").alias("case_dias"),
        "lat",
        "lon",
    )
    step_fields = ("nombre", "inicio", "fin", "horas", "grupo", "contada")
    return balanced_join(
        history, materialize_for_join(card_df), [CASE], "inner", row_id=[CASE, STEP]
    ).select(CASE, STEP, *card_df.drop(CASE).columns, *step_fields)
