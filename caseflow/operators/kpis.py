"""Totals, means and rankings over the gold tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.labels import NO_GROUP
from caseflow.functions.numbers import (
    DURATION_TYPE,
    exact_mean,
    exact_ratio,
    sum_durations,
)
from caseflow.functions.text import fold_text
from caseflow.operators import work_groups
from caseflow.operators.cards import PlaceLookup, with_municipality_label
from caseflow.operators.cases import case_mart, is_counted
from caseflow.operators.durations import HOURS, is_timed
from caseflow.operators.ordering import top_n_per_key
from caseflow.operators.summary import DURATION_SUM_COLUMNS, is_case_row
from caseflow.settings import CASE, ROW, TASK_NAME, TASK_START, WORK_GROUP
from caseflow.sources.workspace import materialize

CASE_DAYS = "dias_habiles_sgc"

# The column that receives each group's hours in a case's time split.
_GROUP_COLUMNS = {
    "h_ciudadano": work_groups.CITIZEN_SERVICE,
    "h_atencion_usuario": work_groups.USER_SERVICE,
    "h_juridica": work_groups.LEGAL,
    "h_control": work_groups.CONTROL,
    "h_documental": work_groups.RECORDS,
    "h_usuario": work_groups.APPLICANT,
    "h_sin_grupo": NO_GROUP,
}


def profile_task_hours(timed: DataFrame) -> DataFrame:
    """Control totals of the timed tasks: rows, rows with hours, and mean hours."""
    return timed.agg(
        F.count("*").alias("filas"),
        F.count(HOURS).alias("con_horas"),
        exact_mean(HOURS).alias("avg_horas_habiles"),
    )


def case_profile(cases: DataFrame) -> DataFrame:
    """Control totals of the case mart: cases, located cases, municipalities as written, and mean counted days."""
    return cases.agg(
        F.count("*").alias("tramites"),
        F.count("latitud").alias("con_coordenadas"),
        F.countDistinct("municipio").alias("municipios"),
        exact_mean(CASE_DAYS).alias("avg_dias_habiles_sgc"),
    )


def headline_kpis(summary: DataFrame, places: PlaceLookup) -> DataFrame:
    """The dashboard's one row of headline figures, from one pass over a case summary."""
    means = {"avg_d": CASE_DAYS, "avg_h": "horas_habiles_sgc"}
    of_case = {
        name: F.when(is_case_row(), F.col(name))
        for name in (CASE, "latitud", *means.values())
    }
    cells = summary.groupBy(WORK_GROUP, "municipio").agg(
        F.sum("n_tasks").alias("n_tasks"),
        *(F.count(value).alias(f"n_{name}") for name, value in of_case.items()),
        *(F.sum(of_case[name]).alias(name) for name in means.values()),
    )

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0))

    return with_municipality_label(cells, places, row_id=WORK_GROUP).agg(
        total(f"n_{CASE}").alias("n"),
        total("n_latitud").alias("gps"),
        F.countDistinct(F.when(F.col(f"n_{CASE}") > 0, F.col("municipio"))).alias(
            "mun"
        ),
        *(
            exact_ratio(F.sum(name), total(f"n_{name}")).alias(mean)
            for mean, name in means.items()
        ),
        total("n_tasks").alias("nt"),
        F.countDistinct(F.nullif(WORK_GROUP, F.lit(NO_GROUP))).alias("ng"),
    )


def group_stats(summary: DataFrame) -> DataFrame:
    """The work groups of a case summary, ranked by the cases they touch, with their tasks and mean times."""
    means = dict(zip(("ah", "ad", "ahs", "ads"), DURATION_SUM_COLUMNS, strict=True))
    totals = summary.groupBy(F.col(WORK_GROUP).alias("g")).agg(
        F.sum("n_tasks").alias("nt"),
        F.count(CASE).alias("ntr"),
        F.count_if(F.isnotnull(CASE) & F.isnotnull("latitud")).alias("gps"),
        *(
            exact_ratio(F.sum(name), F.sum(f"n_{name}")).alias(mean)
            for mean, name in means.items()
        ),
    )
    return work_groups.rank_groups(materialize(totals), "ntr", "g")


def case_kpi_totals(cases: DataFrame, places: PlaceLookup) -> DataFrame:
    """Case counts and counted days for every combination of municipality, permit class and start year; '*' is any."""
    dimensions = ("municipio", "clase", "anio")
    year = F.coalesce(F.col("anio_inicio").cast("string"), F.lit(""))
    totals = (
        with_municipality_label(cases, places)
        .withColumns({"clase": fold_text("clasificacion_permiso"), "anio": year})
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("total_level"),
            F.count("*").alias("n_cases"),
            F.count("latitud").alias("n_located"),
            F.count("fecha_decide").alias("n_decided"),
            exact_mean(CASE_DAYS).alias("avg_days"),
            F.max(CASE_DAYS).alias("max_days"),
        )
        .fillna("*", list(dimensions))
    )
    return totals.select("total_level", *totals.drop("total_level").columns)


def case_time_by_group(tasks: DataFrame) -> DataFrame:
    """Each case's counted hours with a column per official work group, one for no group and one for all others."""
    group = F.col(WORK_GROUP)
    belongs = {name: group == value for name, value in _GROUP_COLUMNS.items()}
    belongs["h_otros"] = ~group.isin(*_GROUP_COLUMNS.values())

    def hours(condition: Column) -> Column:
        return F.coalesce(
            sum_durations(F.when(is_counted() & condition, F.col(HOURS))),
            F.lit(0).cast(DURATION_TYPE),
        )

    return tasks.groupBy(CASE).agg(
        *(hours(condition).alias(name) for name, condition in belongs.items())
    )


def slowest_cases(tasks: DataFrame, places: PlaceLookup, count: int = 10) -> DataFrame:
    """The cases with most counted days in each municipality, each with its longest counted task."""
    hours = F.when(is_counted(), F.col(HOURS))
    longest = (
        F.min_by(ROW, F.when(hours.isNotNull(), F.struct(-hours, ROW))).alias(
            "longest_fila"
        ),
        F.max(hours).alias("longest_hours"),
    )
    cases = with_municipality_label(
        case_mart(tasks, also=longest).where(F.isnotnull(CASE_DAYS)), places
    )
    return top_n_per_key(cases, ["municipio"], [F.desc(CASE_DAYS), CASE], count).select(
        CASE,
        "municipio",
        "rank_no",
        CASE_DAYS,
        "n_tareas_sgc",
        "longest_fila",
        "longest_hours",
    )


def task_bottlenecks(tasks: DataFrame, count: int = 10) -> DataFrame:
    """The task names that consume most counted hours in each permit class, with exact median and 90th percentile."""
    pair = ["clase", TASK_NAME]
    histogram = materialize(
        work_groups.with_task_key(tasks.where(is_timed() & is_counted()))
        .groupBy(fold_text("clasificacion_permiso").alias("clase"), TASK_NAME, HOURS)
        .agg(F.count("*").alias("n"))
    )
    spent = sum_durations(F.col(HOURS) * F.col("n").cast("decimal(18,0)"))
    totals = histogram.groupBy(*pair).agg(
        F.sum("n").alias("n_tasks"), spent.alias("total_hours")
    )
    class_totals = totals.groupBy("clase").agg(
        F.sum("total_hours").cast("double").alias("class_hours")
    )
    share = F.try_divide(F.col("total_hours").cast("double"), "class_hours")
    return (
        top_n_per_key(totals, ["clase"], [F.desc("total_hours"), TASK_NAME], count)
        .join(class_totals, "clase")
        .join(
            exact_percentiles(
                histogram, pair, HOURS, {"p50_hours": 50, "p90_hours": 90}
            ),
            pair,
        )
        .select(
            *pair,
            "rank_no",
            "n_tasks",
            "total_hours",
            "p50_hours",
            "p90_hours",
            share.alias("share"),
        )
    )


def exact_percentiles(
    histogram: DataFrame, keys: list[str], value: str, percents: dict[str, int]
) -> DataFrame:
    """Per key, the smallest decimal ``value`` that each given percentage of the counts ``n`` does not exceed.

    Counts are accumulated over whole-number bands first and then only inside the bands that hold a percentile, so
    no task sorts all the values of a key.
    """
    banded = histogram.withColumn("band", F.floor(value))
    of_key = Window.partitionBy(*keys)
    reaches = {
        name: F.col("through") * 100 >= F.col("total") * percent
        for name, percent in percents.items()
    }
    crossed = [
        reaches[name] & (F.col("before") * 100 < F.col("total") * percent)
        for name, percent in percents.items()
    ]
    bands = (
        banded.groupBy(*keys, "band")
        .agg(F.sum("n").alias("n"))
        .withColumns(
            {
                "through": F.sum("n").over(of_key.orderBy("band")),
                "total": F.sum("n").over(of_key),
            }
        )
        .withColumn("before", F.col("through") - F.col("n"))
        .where(F.array_contains(F.array(*crossed), True))
        .select(*keys, "band", "before", "total")
    )
    return (
        banded.join(bands, [*keys, "band"])
        .withColumn(
            "through",
            F.col("before")
            + F.sum("n").over(Window.partitionBy(*keys, "band").orderBy(value)),
        )
        .groupBy(*keys)
        .agg(
            *(
                F.min(F.when(reached, F.col(value))).alias(name)
                for name, reached in reaches.items()
            )
        )
    )


def approx_hours_percentiles(tasks: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Median, 90th and 99th percentile of hours per work group and year, within ``1 / accuracy`` in rank."""
    quantiles = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
    estimates = F.percentile_approx(HOURS, list(quantiles.values()), accuracy)
    return (
        tasks.where(is_timed())
        .groupBy(WORK_GROUP, F.year(TASK_START).alias("anio"))
        .agg(
            F.count("*").alias("n_tasks"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def approx_distinct_cases(tasks: DataFrame, precision_bits: int = 13) -> DataFrame:
    """Cases per work group by start month, by year and overall, with a standard error of about 1%.

    Each task updates one theta sketch, its month's; the wider spans are unions of those sketches. A sketch keeps the
    lowest hashes of the case ids, so neither repeated rows nor their order change the estimate.
    """
    month = F.col("month").cast("string")
    spans = F.array(
        F.substring_index(month, "-", 2), F.substring_index(month, "-", 1), F.lit("all")
    )
    return (
        tasks.where(F.isnotnull(TASK_START))
        .groupBy(WORK_GROUP, F.trunc(TASK_START, "month").alias("month"))
        .agg(
            F.count("*").alias("n_tasks"),
            F.theta_sketch_agg(CASE, precision_bits).alias("cases"),
        )
        .withColumn("time_span", F.explode(spans))
        .groupBy(WORK_GROUP, "time_span")
        .agg(
            F.sum("n_tasks").alias("n_tasks"),
            F.theta_sketch_estimate(F.theta_union_agg("cases", precision_bits)).alias(
                "approx_cases"
            ),
        )
    )
