"""Gold tables: the task mart, flagging tasks that count toward case duration, and the case mart, with one row per case.

``scope`` lists extra key columns, such as an extract id, for DataFrames that hold several independent task logs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.columns import built_once, sort_key
from caseflow.functions.numbers import sum_durations
from caseflow.functions.text import milestone_key
from caseflow.operators.durations import DAYS, HOURS
from caseflow.operators.joins import balanced_join
from caseflow.operators.sizing import is_large_key, materialize_for_join, sample_weight
from caseflow.settings import (
    CASE,
    MILESTONES,
    POSITION,
    ROW,
    TASK_END,
    TASK_ORDER,
    TASK_START,
    VALID_POINT_BOX,
    BoundingBox,
)

ANCHOR = "orden_inicio_conteo"
COUNTED_FLAG = "contar_dias_habiles"
YES, NO = "SI", "NO"
OWN_POINT, VISIT_POINT = "TRAMITE", "VISITA"

_LATEST_ATTRIBUTES = (
    "municipio",
    "codigo_municipio",
    "clasificacion_permiso",
    "tipo_tramite",
    "estado_tramite",
    "decision",
    "estado_sgc",
    "agrupacion_sgc",
    "anio_inicio",
)
_DATE_COLUMNS = ("fecha_inicio_tramite", "fecha_fin_tramite", "fecha_decide")
POINT_COLUMNS = ("latitud", "longitud", "latitud_visita", "longitud_visita")

# Task mart columns read by :func:`case_mart`.
ROLLUP_INPUT_COLUMNS = (
    CASE,
    *TASK_ORDER,
    HOURS,
    DAYS,
    COUNTED_FLAG,
    *_LATEST_ATTRIBUTES,
    *_DATE_COLUMNS,
    *POINT_COLUMNS,
)


@built_once
def milestone(
    milestones: Sequence[str] = MILESTONES, name: str = "tarea_nombre"
) -> Column:
    """Return a (priority, position) struct for milestone tasks, otherwise null. The minimum per case is its anchor."""
    # Upper-casing never shortens a name, so long names can be ruled out without computing their key.
    could_match = F.length(F.trim(name)) <= max(map(len, milestones))
    priority = F.array_position(F.lit(list(milestones)), milestone_key(name))
    milestone_struct = F.struct(
        priority.alias("priority"), F.col(POSITION).alias("position")
    )
    return F.when(
        could_match & F.isnotnull(POSITION) & (priority > 0), milestone_struct
    )


@built_once
def precedes_decision() -> Column:
    """Return whether a task has no decision date, or both started and ended on or before that date."""
    decision_date, start_date, end_date = (
        F.col(name).cast("date") for name in ("fecha_decide", TASK_START, TASK_END)
    )
    return decision_date.isNull() | (
        (start_date <= decision_date) & (end_date <= decision_date)
    )


def is_counted() -> Column:
    """Return whether a task mart row counts toward its case's duration."""
    return F.col(COUNTED_FLAG) == YES


def find_milestone_anchors(
    tasks: DataFrame, milestones: Sequence[str] = MILESTONES, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the anchor (the position where counting starts) of each case that has a milestone.

    Milestones are ranked by priority, then by position. The same scan estimates ``n_rows``, which the join uses to
    split skewed cases. Those cases are included even if they have no anchor.
    """
    case_milestone = F.when(F.isnotnull(CASE), milestone(milestones))
    return materialize_for_join(
        tasks.select(
            *scope,
            CASE,
            case_milestone.alias("milestone"),
            sample_weight().alias("n_rows"),
        )
        .where(F.isnotnull("milestone") | (F.col("n_rows") > 0))
        .groupBy(*scope, CASE)
        .agg(
            F.min("milestone")["position"].alias(ANCHOR),
            F.sum("n_rows").alias("n_rows"),
        )
        .where(F.isnotnull(ANCHOR) | is_large_key("n_rows"))
    )


def task_mart(
    timed: DataFrame, anchors: DataFrame | None = None, scope: Sequence[str] = ()
) -> DataFrame:
    """Build the task mart by adding the case anchor, counted flag and case start year and month to timed tasks.

    By default, ``anchors`` is computed from ``timed`` using the standard milestones.
    """
    anchors = find_milestone_anchors(timed, scope=scope) if anchors is None else anchors
    skewed_keys = anchors.where(is_large_key("n_rows"))
    return with_counted_flag(
        balanced_join(
            timed, anchors.drop("n_rows"), [*scope, CASE], key_sizes=skewed_keys
        )
    )


def with_counted_flag(anchored: DataFrame) -> DataFrame:
    """Add the counted flag and the case start year and month to tasks that already have the anchor column."""
    return anchored.withColumns(
        {
            COUNTED_FLAG: F.when(
                _is_at_or_after_anchor() & precedes_decision(), YES
            ).otherwise(NO),
            "anio_inicio": F.year("fecha_inicio_tramite"),
            "mes_inicio": F.month("fecha_inicio_tramite"),
        }
    )


@built_once
def valid_point(box: BoundingBox = VALID_POINT_BOX) -> Column:
    """Return the first point inside ``box``: the task's, then its site visit's, else null. Pairs are never mixed."""

    def point_if_in_box(lat_col: str, lon_col: str, origin: str) -> Column:
        lat, lon = F.col(lat_col), F.col(lon_col)
        point = F.struct(
            lat.alias("latitud"),
            lon.alias("longitud"),
            F.lit(origin).alias("origen_coordenada"),
        )
        return F.when(
            lat.between(box.south, box.north) & lon.between(box.west, box.east), point
        )

    return F.coalesce(
        point_if_in_box("latitud", "longitud", OWN_POINT),
        point_if_in_box("latitud_visita", "longitud_visita", VISIT_POINT),
    )


def latest(value: Column) -> Column:
    """Aggregate to the last non-null ``value`` in task order. Wrap the value in a struct to preserve null fields."""
    return F.max_by(value, F.when(value.isNotNull(), sort_key(TASK_ORDER)))


def last_task_value(name: str) -> Column:
    """Aggregate to the value of column ``name`` on the last task, even if that value is null."""
    return latest(F.struct(name))[name]


def get_case_locations(
    tasks: DataFrame, box: BoundingBox = VALID_POINT_BOX, attributes: Sequence[str] = ()
) -> DataFrame:
    """Return each case's latest valid point (if any), its count of valid points and its last task's ``attributes``."""
    return (
        tasks.withColumn("point", valid_point(box))
        .groupBy(CASE)
        .agg(
            latest(F.col("point")).alias("point"),
            F.count("point").alias("n_points"),
            *(last_task_value(name).alias(name) for name in attributes),
        )
        .select(CASE, "point.*", "n_points", *attributes)
    )


def filter_located_cases(cases: DataFrame) -> DataFrame:
    """Return the cases that have coordinates."""
    return cases.where(F.isnotnull("latitud"))


def case_mart(
    tasks: DataFrame,
    box: BoundingBox = VALID_POINT_BOX,
    scope: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate the task mart to one row per case, dropping tasks with a null case id. Empty sums are null."""
    return aggregate_cases(tasks.where(F.isnotnull(CASE)), box, scope, also)


def aggregate_cases(
    tasks: DataFrame,
    box: BoundingBox = VALID_POINT_BOX,
    scope: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute the case mart columns and the aliased aggregates in ``also`` for each case id, including null."""
    extra_aggs = [*_counted_totals(is_counted()), F.struct(*also).alias("also")]
    return _select_mart_columns(
        _aggregate_overall_totals(tasks, box, scope, extra_aggs), *scope, "also.*"
    )


def build_cases_from_timed_tasks(
    timed: DataFrame, box: BoundingBox = VALID_POINT_BOX
) -> DataFrame:
    """Build the case mart directly from timed tasks, without building the task mart first.

    Only three columns depend on the anchor. The rest are aggregated directly from the scan, so only the position
    and durations of each task are joined to the anchors.
    """
    timed = timed.where(F.isnotnull(CASE)).withColumn(
        "anio_inicio", F.year("fecha_inicio_tramite")
    )
    overall_totals = materialize_for_join(
        _aggregate_overall_totals(
            timed, box, (), [F.min(milestone())["position"].alias(ANCHOR)]
        )
    )
    eligible_tasks = timed.where(precedes_decision()).select(
        ROW, CASE, POSITION, HOURS, DAYS
    )
    anchored = balanced_join(
        eligible_tasks, overall_totals.select(CASE, ANCHOR), [CASE], keys_from=timed
    )
    counted_totals = anchored.groupBy(CASE).agg(
        *_counted_totals(_is_at_or_after_anchor())
    )
    return _select_mart_columns(
        overall_totals.join(counted_totals, CASE, "left").fillna(0, ["n_tareas_sgc"])
    )


def _is_at_or_after_anchor() -> Column:
    return F.coalesce(POSITION, ANCHOR) >= F.col(ANCHOR)


def _counted_totals(counts: Column) -> list[Column]:
    return [
        F.count_if(counts).alias("n_tareas_sgc"),
        sum_durations(F.when(counts, F.col(HOURS))).alias("horas_habiles_sgc"),
        sum_durations(F.when(counts, F.col(DAYS))).alias("dias_habiles_sgc"),
    ]


def _aggregate_overall_totals(
    tasks: DataFrame,
    box: BoundingBox,
    scope: Sequence[str],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    """Compute the per-case totals in a single aggregation, with partial aggregation before the shuffle."""
    return (
        tasks.withColumn("point", valid_point(box))
        .groupBy(*scope, CASE)
        .agg(
            latest(F.struct(*_LATEST_ATTRIBUTES)).alias("last_task"),
            latest(F.col("point")).alias("point"),
            F.min("fecha_inicio_tramite").alias("fecha_inicio_tramite"),
            F.max("fecha_fin_tramite").alias("fecha_fin_tramite"),
            F.max("fecha_decide").alias("fecha_decide"),
            F.count("*").alias("n_tareas"),
            sum_durations(HOURS).alias("horas_habiles_todas"),
            *extra_aggs,
        )
    )


def _select_mart_columns(totals: DataFrame, *extra_columns: str) -> DataFrame:
    metric_columns = (
        "n_tareas",
        "n_tareas_sgc",
        "horas_habiles_sgc",
        "dias_habiles_sgc",
        "horas_habiles_todas",
    )
    return totals.select(
        CASE, "last_task.*", *_DATE_COLUMNS, *metric_columns, "point.*", *extra_columns
    )
