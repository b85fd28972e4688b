"""Skew-resistant row ordering within keys, without sorting a large key in a single Spark task.

A plain window sends every row of a key to the same task. Here the table is first range-partitioned into slices of
similar size. Windows run within a slice, and the carry-over from earlier slices of the same key is aggregated
separately and joined back. A row's slice depends only on its values, so task retries are deterministic.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from caseflow.functions.columns import eval_once, sort_key
from caseflow.operators.sizing import get_shuffle_partitions

MIN_ROWS_PER_SLICE = 5_000
_MAX_SLICES = 20_000
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 8


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``. With partial aggregation, each task shuffles only one row per key."""
    value_cols = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.min_by(F.struct(*value_cols), sort_key(order)).alias("_row"))
        .select(*keys, "_row.*")
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows per key with ``rank_no``. Spark also applies the limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank_no", rank).where(F.col("rank_no") <= count)


def with_row_number(
    df: DataFrame,
    order: Sequence[str],
    name: str,
    within: Sequence[str] = (),
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add consecutive row numbers from 1, ascending with nulls last, over the whole table or per ``within`` key.

    ``order`` must be unique within a key. The key and order columns are scanned more than once; if ``df`` is
    expensive to compute, pass as ``keys_from`` a cheaper DataFrame that has those columns for the same rows.
    """
    source = df if keys_from is None else keys_from
    plan = _plan_slices(source, within, order)
    if plan is None:
        return df.withColumn(
            name, F.row_number().over(_ordered_window(within, order)).cast("bigint")
        )
    offsets = _carry(
        source.where(plan.is_cut).withColumn("_slice", plan.slice),
        within,
        F.count("*"),
        F.sum,
    )
    return (
        df.withColumn("_slice", plan.slice)
        .withColumn(
            name, F.row_number().over(_ordered_window([*within, "_slice"], order))
        )
        .transform(_join_slice_carry, offsets, within)
        .withColumn(name, F.col(name) + F.coalesce("_carry", F.lit(0)))
        .drop("_slice", "_carry")
    )


def with_previous_row(
    df: DataFrame,
    order: Sequence[str],
    within: Sequence[str] = (),
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add the entire preceding row as the struct column ``previous``, which is null for the first row of a key."""
    row = F.struct(*df.columns)
    plan = _plan_slices(df if keys_from is None else keys_from, within, order)
    if plan is None:
        return df.withColumn(
            "previous", F.lag(row).over(_ordered_window(within, order))
        )
    # The window and the carry-over need the same columns, so both reuse this shuffle and ``df`` is computed once.
    sliced = df.withColumn("_slice", plan.slice).repartition(*within, "_slice")
    return (
        sliced.withColumn(
            "previous", F.lag(row).over(_ordered_window([*within, "_slice"], order))
        )
        .transform(
            _join_slice_carry,
            _carry(sliced, within, F.max_by(row, sort_key(order)), F.last),
            within,
        )
        .withColumn("previous", F.coalesce("previous", "_carry"))
        .drop("_slice", "_carry")
    )


def _ordered_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*map(F.asc_nulls_last, order))


class _SlicePlan(NamedTuple):
    """Expressions for whether a range boundary falls within a row's key, and for the row's slice index.

    A key without a boundary is a single slice and skips the binary search.
    """

    is_cut: Column
    slice: Column


def _plan_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> _SlicePlan | None:
    """Sample the range boundaries once, or return None if the table is small enough for a single slice.

    Sample quality affects only how balanced the slices are: any boundaries give the same result.
    """
    n_rows = df.count()
    n_slices = min(
        n_rows // MIN_ROWS_PER_SLICE,
        get_shuffle_partitions(df) * _SLICES_PER_PARTITION,
        _MAX_SLICES,
    )
    if n_slices < 2:
        return None
    n_samples = n_slices * _SAMPLES_PER_SLICE
    range_key = sort_key([*keys, *order])
    key_hash = F.xxhash64(F.lit(0), *keys)
    sample = (
        df.where(F.pmod(F.xxhash64(*keys, *order), max(n_rows // n_samples, 1)) == 0)
        .select(
            F.struct(range_key.alias("place"), key_hash.alias("key_hash")).alias("row")
        )
        .limit(2 * n_samples)
    )
    boundary_rows = F.filter(
        F.sort_array(F.collect_list("row")),
        lambda _, index: index % _SAMPLES_PER_SLICE == 0,
    )
    bounds_json, key_hashes = sample.agg(
        F.to_json(boundary_rows["place"]), boundary_rows["key_hash"]
    ).first()
    bounds = F.sort_array(
        F.from_json(
            F.lit(bounds_json), ArrayType(sample.select("row.place").schema[0].dataType)
        )
    )
    is_split = key_hash.isin(set(key_hashes))
    return _SlicePlan(
        is_split,
        F.when(
            is_split, search_sorted_cuts(range_key, bounds, len(key_hashes))
        ).otherwise(0),
    )


def search_sorted_cuts(key: Column, bounds: Column, n_bounds: int) -> Column:
    """Count the sorted range boundaries that are less than or equal to ``key``, using binary search."""
    strides = F.lit([2**power for power in reversed(range(n_bounds.bit_length() or 1))])

    def binary_search(value: Column) -> Column:
        return F.aggregate(
            strides,
            F.lit(0),
            lambda acc, stride: F.when(
                F.try_element_at(bounds, acc + stride) <= value, acc + stride
            ).otherwise(acc),
        )

    return eval_once(key, binary_search)


def _carry(
    sliced: DataFrame,
    keys: Sequence[str],
    slice_agg: Column,
    fold: Callable[[str], Column],
) -> DataFrame:
    """For each slice after a key's first, apply ``fold`` to the ``slice_agg`` values of the key's preceding slices."""
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sliced.groupBy(*keys, "_slice")
        .agg(slice_agg.alias("_summary"))
        .select(
            F.struct(*keys, "_slice").alias("_continued"),
            fold("_summary").over(preceding).alias("_carry"),
        )
        .where(F.col("_carry").isNotNull())
    )


def _join_slice_carry(
    df: DataFrame, carry: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Safe to broadcast: a boundary splits at most one key, so ``carry`` has at most one row per boundary.
    return df.join(
        F.broadcast(carry), F.struct(*keys, "_slice") == F.col("_continued"), "left"
    ).drop("_continued")
