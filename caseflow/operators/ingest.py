"""From delivered cells to typed bronze rows without personal data."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from caseflow.functions.numbers import is_integer, parse_double, parse_long
from caseflow.functions.timestamps import (
    parse_timestamp_with_unit,
    parse_mixed_timestamp,
    infer_time_unit,
)
from caseflow.settings import PERSONAL_COLUMNS
from caseflow.sources.tables import DATE_COLUMNS, EXTRACT_COLUMNS, INTEGER_COLUMNS

EXTRACT = "extract_id"

_TEMPORAL_TYPES = (TimestampNTZType, TimestampType, DateType)
_BRONZE_TYPES = (
    (_TEMPORAL_TYPES, "timestamp_ntz"),
    (IntegralType, "bigint"),
    (FractionalType, "double"),
    (BooleanType, "boolean"),
    (DataType, "string"),
)


def normalize_headers(df: DataFrame, upper: bool) -> DataFrame:
    """Column names in upper case, as bronze stores them, or in lower case, as everything else uses them."""
    return df.toDF(*(name.upper() if upper else name.lower() for name in df.columns))


def find_pii_columns(
    names: Iterable[str], personal: Sequence[str] = PERSONAL_COLUMNS
) -> list[str]:
    """Which personal columns occur among ``names`` in any letter case, upper-cased and in their listed order."""
    present = {name.upper() for name in names}
    return [name.upper() for name in personal if name.upper() in present]


def drop_pii(df: DataFrame, personal: Sequence[str] = PERSONAL_COLUMNS) -> DataFrame:
    """Remove whichever personal columns exist, in any letter case."""
    found = find_pii_columns(df.columns, personal)
    return df.drop(*(name for name in df.columns if name.upper() in found))


def conform_calendar(days_off: DataFrame) -> DataFrame:
    """Reduce each day off to its date. An unreadable one fails the job: as a null it would pass for a working day."""
    is_temporal = isinstance(
        days_off.select("d_dia").schema[0].dataType, _TEMPORAL_TYPES
    )
    day = (F.col("d_dia") if is_temporal else parse_mixed_timestamp("d_dia")).cast(
        "date"
    )
    unreadable = F.raise_error(
        F.concat(F.lit("unreadable day off: "), F.col("d_dia").cast("string"))
    )
    return days_off.withColumn(
        "d_dia", F.coalesce(day, F.when(F.isnotnull("d_dia"), unreadable))
    )


def conform_bronze_types(
    df: DataFrame, date_columns: Sequence[str] = DATE_COLUMNS
) -> DataFrame:
    """Give every column one of the five bronze types: timestamp, integer, float, boolean or string."""
    dated = coerce_time_columns(df, date_columns)

    def bronze_type(field: StructField) -> str:
        return next(
            name for kinds, name in _BRONZE_TYPES if isinstance(field.dataType, kinds)
        )

    return dated.selectExpr(
        *(f"CAST(`{f.name}` AS {bronze_type(f)}) AS `{f.name}`" for f in dated.schema)
    )


def coerce_time_columns(
    df: DataFrame, columns: Sequence[str] = DATE_COLUMNS, per: str | None = None
) -> DataFrame:
    """Read date columns of unknown encoding, choosing one unit per column, or per column and value of ``per``.

    One pass over all cells finds the units; they then enter the plan as constants, so the rows are not shuffled.
    Absent columns and those that already hold timestamps are skipped.
    """
    pending = [
        f.name
        for f in df.schema
        if f.name.lower() in columns and not isinstance(f.dataType, _TEMPORAL_TYPES)
    ]
    if not pending:
        return df
    part = F.lit("all rows") if per is None else F.col(per)
    found = (
        df.groupBy(part)
        .agg(*(_infer_column_time_unit(name).alias(name) for name in pending))
        .collect()
    )

    def parsed(name: str) -> Column:
        units = sorted({row[name] for row in found} - {None})
        readings = (
            F.when(
                part.isin([row[0] for row in found if row[name] == unit]),
                parse_timestamp_with_unit(name, unit),
            )
            for unit in units
        )
        return F.coalesce(*readings, F.lit(None).cast("timestamp_ntz"))

    return df.withColumns({name: parsed(name) for name in pending})


def cast_text_columns(
    cells: DataFrame, date_columns: Sequence[str] = DATE_COLUMNS
) -> DataFrame:
    """Type the all-text rows of one or more extracts. A cell that does not fit becomes null; no row is lost.

    A job that needs only some dates can name them, and the others are neither scanned nor read.
    """
    unused = {
        name: F.lit(None).cast("timestamp_ntz")
        for name in DATE_COLUMNS
        if name not in date_columns
    }
    integers = {
        name: parse_long(name)
        for name in cells.columns
        if name.lower() in INTEGER_COLUMNS
    }
    return coerce_time_columns(cells, date_columns, per=EXTRACT).withColumns(
        integers | unused
    )


def infer_bronze_types(cells: DataFrame) -> DataFrame:
    """Per extract and non-personal column: filled and blank cells, the type that fits them all, and the date unit."""
    names = [name for name in EXTRACT_COLUMNS if name not in PERSONAL_COLUMNS]
    filled = _is_non_blank("cell")
    n_filled = F.count_if(_is_non_blank("cell"))
    is_date = F.col("column_name").isin(*DATE_COLUMNS)
    bronze_type = (
        F.when(is_date, "timestamp")
        .when(n_filled == 0, "string")
        .when(F.count_if(is_integer("cell")) == n_filled, "integer")
        .when(F.count("number") == n_filled, "float")
        .when(
            F.count_if(F.col("cell").rlike(r"(?i)\A *+(?:true|false) *+\z"))
            == n_filled,
            "boolean",
        )
        .otherwise("string")
    )
    return (
        cells.unpivot(EXTRACT, names, "column_name", "cell")
        .withColumn("number", parse_double("cell"))
        .groupBy(EXTRACT, "column_name")
        .agg(
            n_filled.alias("n_filled"),
            (F.count("*") - n_filled).alias("n_blank"),
            bronze_type.alias("bronze_type"),
            F.when(is_date, _infer_time_unit(F.col("number"), filled)).alias(
                "time_unit"
            ),
        )
        .withColumn("column_name", F.upper("column_name"))
    )


def _is_non_blank(name: str) -> Column:
    return F.trim(name) != ""


def _infer_column_time_unit(name: str) -> Column:
    return _infer_time_unit(parse_double(name), _is_non_blank(name))


def _infer_time_unit(number: Column, filled: Column) -> Column:
    return infer_time_unit(
        largest=F.max(F.abs(number)), has_text=F.count(number) < F.count_if(filled)
    )
