"""Memoization of expensive free-text functions, evaluated once per frequent value instead of once per row."""

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.operators.heavy_hitters import HeavyHitters, heavy_hitters

# Maps each output column name to a function and the source text column it is applied to.
DerivedColumns = Mapping[str, tuple[Callable[[str], Column], str]]
# Maps a source text column to a function that adds extra columns to its lookup table.
Extensions = Mapping[str, Callable[[DataFrame], DataFrame]]


def get_source_columns(derived: DerivedColumns) -> tuple[str, ...]:
    """Return the distinct source text columns of the ``derived`` columns."""
    return tuple(dict.fromkeys(source for _, source in derived.values()))


def with_memoized(
    df: DataFrame,
    derived: DerivedColumns,
    common: HeavyHitters | None = None,
    extensions: Extensions | None = None,
) -> DataFrame:
    """Add or replace the ``derived`` columns. Every function is evaluated against the original input columns.

    Results for null and the heavy hitters of each source column are precomputed in a bounded lookup table that is
    joined to all rows. If the heavy hitters are already known, pass them as ``common`` to skip a scan. Lookup misses
    and all streaming rows are computed inline, so memoization affects only performance. ``extensions`` can read the
    derived columns. The columns they add are null on a lookup miss and absent from streaming DataFrames.
    """
    exprs = {name: func(source) for name, (func, source) in derived.items()}
    if df.isStreaming:
        return df.withColumns(exprs)
    common = common or heavy_hitters(df, get_source_columns(derived))
    joined, memoized, output_cols = df, {}, [*df.columns, *derived]
    for source in get_source_columns(derived):
        names = [name for name in derived if derived[name][1] == source]
        frequent_values = pa.table(
            {source: pa.array([None, *common.spellings[source]], pa.string())}
        )
        join_key, hit_col = f"_spelling_{source}", f"_is_known_{source}"
        lookup = df.sparkSession.createDataFrame(frequent_values).select(
            F.col(source).alias(join_key),
            F.lit(True).alias(hit_col),
            *(exprs[name].alias(name) for name in names),
        )
        if extensions and source in extensions:
            lookup = extensions[source](lookup)
            output_cols += [
                name for name in lookup.columns if name not in (join_key, hit_col)
            ]
        lookup = lookup.withColumnsRenamed({name: f"_memo_{name}" for name in names})
        joined = joined.join(
            F.broadcast(lookup), F.col(source).eqNullSafe(F.col(join_key)), "left"
        )
        memoized |= {
            name: F.when(F.isnull(hit_col), exprs[name]).otherwise(
                F.col(f"_memo_{name}")
            )
            for name in names
        }
    # The functions cannot be fused with a join, so apply them after all the joins to copy each row only once.
    return joined.withColumns(memoized).selectExpr(
        *(f"`{name}`" for name in dict.fromkeys(output_cols))
    )
