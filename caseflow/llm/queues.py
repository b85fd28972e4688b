"""Per-key prefix sums over randomly ordered rows, without sending all rows of a key to a single task."""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.operators.sizing import get_shuffle_partitions

_ROWS_PER_SLICE = 500_000
_SLICES_PER_PARTITION = 16


def with_exclusive_prefix_sum(
    df: DataFrame, key_col: str, value_col: str, sort_hash: Column, tiebreaker: str
) -> DataFrame:
    """Add ``before``: the sum of ``value_col`` over the preceding rows with the same non-null ``key_col``.

    Rows are ordered by ``sort_hash``, then ``tiebreaker``. ``sort_hash`` is a 64-bit hash, so equal-width ranges of it
    split each key into evenly sized slices. Running sums are computed within each slice, and the totals of the
    preceding slices are added through a join. ``df`` is scanned three times.
    """
    n_slices = max(
        _SLICES_PER_PARTITION * get_shuffle_partitions(df),
        ceil(df.count() / _ROWS_PER_SLICE),
    )
    sliced = df.withColumn(
        "_slice", F.shiftright(sort_hash, 64 - (n_slices - 1).bit_length())
    )

    def sum_preceding(partition_cols: list[str], *order_cols: Column | str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value_col).over(window) - F.col(value_col)

    slice_totals = sliced.groupBy(key_col, "_slice").agg(
        F.sum(value_col).alias(value_col)
    )
    slice_offsets = slice_totals.select(
        key_col, "_slice", sum_preceding([key_col], "_slice").alias("_carried")
    )
    prefix_sum = F.col("_carried") + sum_preceding(
        [key_col, "_slice"], sort_hash, tiebreaker
    )
    return sliced.join(slice_offsets, [key_col, "_slice"]).select(
        *df.columns, prefix_sum.alias("before")
    )
