"""Data quality audits that measure how dirty data affects the gold tables' strict rules. No values are corrected."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.columns import block_filter_pushdown
from caseflow.functions.numbers import parse_double, sum_durations
from caseflow.functions.text import clean_text, fold_text
from caseflow.operators.cases import (
    ANCHOR,
    OWN_POINT,
    VISIT_POINT,
    is_counted,
    milestone,
)
from caseflow.operators.durations import HOURS
from caseflow.operators.staging import TASK_COLUMN_MAPPING
from caseflow.settings import CASE, ROW, VALID_POINT_BOX, BoundingBox


def find_missed_milestones(tasks: DataFrame) -> DataFrame:
    """Return the cases that would gain or change their anchor if milestones were matched on normalized task names."""
    strict_anchor, lenient_anchor = (
        F.min(milestone(name=name))["position"] for name in ("tarea_nombre", "folded")
    )
    return (
        tasks.withColumn("folded", fold_text("tarea_nombre"))
        .groupBy(CASE)
        .agg(strict_anchor.alias(ANCHOR), lenient_anchor.alias("lenient_anchor"))
        .where(~F.col(ANCHOR).eqNullSafe(F.col("lenient_anchor")))
    )


def find_duplicate_tasks(tasks: DataFrame) -> DataFrame:
    """Return the number of duplicate task mart rows per case and the counted hours they add.

    Duplicates match on every staged column. Rows are compared by hash, so only a few bytes per row are shuffled.
    """
    staged_values = F.struct(
        *(name for name in TASK_COLUMN_MAPPING.values() if name != ROW)
    )
    n_duplicates = F.col("count") - 1
    return (
        tasks.groupBy(
            CASE,
            F.unhex(
                F.sha2(
                    F.to_json(
                        staged_values,
                        {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"},
                    ),
                    256,
                )
            ),
            F.coalesce(F.when(is_counted(), F.col(HOURS)), F.lit(0)).alias("hours"),
        )
        .count()
        .where(n_duplicates > 0)
        .groupBy(CASE)
        .agg(
            F.sum(n_duplicates).alias("n_repeats"),
            sum_durations(F.col("hours") * n_duplicates).alias("repeated_hours"),
        )
    )


def count_invalid_coordinates(
    raw_df: DataFrame, box: BoundingBox = VALID_POINT_BOX
) -> DataFrame:
    """Count the raw coordinate pairs that fail validation, by origin and likely cause."""
    columns_by_origin = {
        OWN_POINT: ("latitud", "longitud"),
        VISIT_POINT: ("latitudvisita", "longitudvisita"),
    }
    raw_points = (
        F.struct(
            F.lit(origin).alias("origen_coordenada"),
            F.col(lat).alias("lat_text"),
            F.col(lon).alias("lon_text"),
        )
        for origin, (lat, lon) in columns_by_origin.items()
    )
    lat, lon = F.col("lat"), F.col("lon")
    is_lat_blank, is_lon_blank = (
        clean_text(name) == "" for name in ("lat_text", "lon_text")
    )

    def is_in_box(latitude: Column, longitude: Column) -> Column:
        return latitude.between(box.south, box.north) & longitude.between(
            box.west, box.east
        )

    range_error = (
        F.when(is_in_box(lon, lat), "swapped")
        .when((lat == 0) | (lon == 0), "zero")
        .when(~is_in_box(lat, lon), "outside")
    )
    parse_error = F.when(is_lat_blank != is_lon_blank, "half missing").when(
        ~is_lat_blank, "not a number"
    )
    return (
        raw_df.select(ROW, "codtramite", F.inline(F.array(*raw_points)))
        .where(F.coalesce("lat_text", "lon_text").isNotNull())
        .withColumns({"lat": parse_double("lat_text"), "lon": parse_double("lon_text")})
        .withColumn(
            "fault",
            block_filter_pushdown(
                F.when((lat + lon).isNotNull(), range_error).otherwise(parse_error)
            ),
        )
        .where(F.isnotnull("fault"))
        .groupBy("origen_coordenada", "fault")
        .agg(
            F.count("*").alias("n_tasks"),
            F.countDistinct("codtramite").alias("n_cases"),
            F.min(ROW).alias("first_fila"),
        )
    )
