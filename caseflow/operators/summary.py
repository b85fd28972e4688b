"""Build the case summary that feeds the case cards, dominant labels and all dashboard metrics.

Aggregating strings, such as the last task's municipality, forces Spark to sort all tasks. Using the step number as the
only ordering key gives every arg-max a fixed-width buffer, which allows hash aggregation.
The last step's string attributes are carried in that row's grouping key and selected afterwards.
Durations are summed as integer ten-thousandths, because a decimal sum is too wide for Spark to store as a primitive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.columns import built_once
from caseflow.functions.labels import NO_GROUP, title_es
from caseflow.functions.numbers import (
    DURATION_TYPE,
    from_ten_thousandths,
    to_ten_thousandths,
)
from caseflow.functions.text import has_text
from caseflow.operators.cases import (
    COUNTED_FLAG,
    OWN_POINT,
    POINT_COLUMNS,
    VISIT_POINT,
    is_counted,
    valid_point,
)
from caseflow.operators.durations import DAYS, HOURS
from caseflow.operators.heavy_hitters import HeavyHitters
from caseflow.operators.memo import with_memoized
from caseflow.operators.steps import IS_LAST
from caseflow.settings import CASE, STEP, WORK_GROUP

# Card attributes taken from the last task of each case.
CARD_ATTRIBUTES = (
    "municipio",
    "clasificacion_permiso",
    "estado_tramite",
    "agrupacion_sgc",
)
SUMMARY_INPUT_COLUMNS = (
    CASE,
    STEP,
    IS_LAST,
    WORK_GROUP,
    "estado_sgc",
    HOURS,
    DAYS,
    COUNTED_FLAG,
    *POINT_COLUMNS,
)

# Duration sums per case and work group. Each has a matching non-null count named ``n_<name>``.
DURATION_SUM_COLUMNS = ("hours", "days", "counted_hours", "counted_days")
_SUM_COLUMNS = (
    "n_tasks",
    *DURATION_SUM_COLUMNS,
    *(f"n_{name}" for name in DURATION_SUM_COLUMNS),
)


def case_summary(
    steps: DataFrame,
    attributes: Sequence[str] = CARD_ATTRIBUTES,
    units: bool = True,
    common: HeavyHitters | None = None,
) -> DataFrame:
    """Aggregate steps to one row per case and work group, with ``n_tasks`` and the ``DURATION_SUM_COLUMNS``.

    Every row also includes case-level values: the case mart's counts, counted time and coordinates, the dominant
    ``grupo``, and the most frequent ``unit``. The row for the last task's group is flagged ``is_last_step`` and holds
    that task's ``attributes``. Setting ``units`` to False skips grouping by unit, which is much cheaper.
    If ``common`` provides the frequent values of ``estado_sgc``, each of their labels is computed only once.
    """
    last_step_attributes = (
        F.when(F.col(IS_LAST), F.col(name)).alias(name) for name in attributes
    )
    unit = F.when(F.lit(units), F.col("estado_sgc")).alias("estado_sgc")
    prepared = steps.withColumns(
        {
            "point": valid_point(),
            HOURS: to_ten_thousandths(HOURS),
            DAYS: to_ten_thousandths(DAYS),
        }
    )
    partial_aggs = prepared.groupBy(
        CASE, WORK_GROUP, unit, IS_LAST, *last_step_attributes
    ).agg(*_partial_aggregates())
    if common is None:
        labelled = partial_aggs.withColumn("unit", title_es("estado_sgc"))
    else:
        labelled = with_memoized(
            partial_aggs, {"unit": (title_es, "estado_sgc")}, common
        )
    group_sums = (F.col(f"group_{name}").alias(name) for name in _SUM_COLUMNS)
    return (
        labelled.select("*", *_dominant_label_window_columns())
        .select(
            CASE,
            WORK_GROUP,
            IS_LAST,
            *attributes,
            *group_sums,
            "closes_group",
            *_case_columns(),
        )
        .where("closes_group")
        .drop("closes_group")
        .withColumns(
            {name: from_ten_thousandths(name) for name in DURATION_SUM_COLUMNS}
        )
    )


def get_case_rows(summary: DataFrame) -> DataFrame:
    """Return one row per case, excluding null case ids."""
    return summary.where(is_case_row())


def is_case_row() -> Column:
    """Check whether a summary row is the one that holds its case's attributes."""
    return F.col(IS_LAST) & F.isnotnull(CASE)


@built_once
def _partial_aggregates() -> list[Column]:
    """Return the aggregates per case, work group and unit. Each case's last step is aggregated separately."""
    durations = (
        F.col(HOURS),
        F.col(DAYS),
        F.when(is_counted(), F.col(HOURS)),
        F.when(is_counted(), F.col(DAYS)),
    )
    located_step = F.when(F.isnotnull("point"), F.col(STEP))
    return [
        F.count("*").alias("n_tasks"),
        F.count_if(is_counted()).alias("n_counted"),
        F.min(STEP).alias("first_step"),
        *(
            F.sum(value).alias(name)
            for name, value in zip(DURATION_SUM_COLUMNS, durations, strict=True)
        ),
        *(
            F.count(value).alias(f"n_{name}")
            for name, value in zip(DURATION_SUM_COLUMNS, durations, strict=True)
        ),
        F.max(located_step).alias("located_step"),
        F.max_by("point.latitud", located_step).alias("latitud"),
        F.max_by("point.longitud", located_step).alias("longitud"),
        F.max_by(F.col("point.origen_coordenada") == OWN_POINT, located_step).alias(
            "is_own_point"
        ),
    ]


@built_once
def _dominant_label_window_columns() -> list[Column]:
    group_window = Window.partitionBy(CASE, WORK_GROUP)
    unit_window = Window.partitionBy(CASE, "unit")
    return [
        *(
            F.sum(name).over(group_window).alias(f"group_{name}")
            for name in _SUM_COLUMNS
        ),
        (F.col("first_step") == F.max("first_step").over(group_window)).alias(
            "closes_group"
        ),
        F.sum("n_tasks").over(unit_window).alias("unit_votes"),
    ]


@built_once
def _case_columns() -> list[Column]:
    """Return the case-level window columns.

    A tie for the most frequent group resolves to the last task's group, even if it is not among those tied.
    A tie for the most frequent unit resolves to the one seen first.
    """
    case_window = Window.partitionBy(CASE)
    group = F.col(WORK_GROUP)
    # Take the first and last of the most frequent groups by name. They are equal only if there is no tie.
    has_group = has_text(group) & (group != NO_GROUP)
    first_mode = F.min_by(
        group, F.when(has_group, F.struct(-F.col("group_n_tasks"), group))
    ).over(case_window)
    last_mode = F.max_by(
        group, F.when(has_group, F.struct("group_n_tasks", group))
    ).over(case_window)
    dominant_group = F.when(
        first_mode != last_mode, F.max_by(group, "first_step").over(case_window)
    ).otherwise(first_mode)
    unit_rank = F.when(
        F.isnotnull("unit"), F.struct(-F.col("unit_votes"), "first_step")
    )
    point_columns = "latitud", "longitud", "is_own_point"
    lat, lon, is_own_point = (
        F.max_by(name, "located_step").over(case_window) for name in point_columns
    )
    return [
        F.coalesce(dominant_group, F.lit(NO_GROUP)).alias("grupo"),
        F.min_by("unit", unit_rank).over(case_window).alias("unit"),
        F.sum("n_tasks").over(case_window).alias("n_tareas"),
        F.sum("n_counted").over(case_window).alias("n_tareas_sgc"),
        from_ten_thousandths(F.sum("counted_hours").over(case_window))
        .cast(DURATION_TYPE)
        .alias("horas_habiles_sgc"),
        from_ten_thousandths(F.sum("counted_days").over(case_window))
        .cast(DURATION_TYPE)
        .alias("dias_habiles_sgc"),
        lat.alias("latitud"),
        lon.alias("longitud"),
        F.when(is_own_point, OWN_POINT)
        .when(~is_own_point, VISIT_POINT)
        .alias("origen_coordenada"),
    ]
