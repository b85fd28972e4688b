"""Detect a table's frequent text values and skewed keys in a single pass.

Each partition keeps a frequent-items sketch per text column, so locally frequent values are detected and memory stays
bounded on free text. The statistics affect only the execution strategy of later steps, never their results.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.operators.sizing import is_large_key, sample_weight

# A sketch of this size reports every value that accounts for at least 1/500 of its partition.
_SKETCH_SIZE = 3_000
# These two limits cap the data collected to the driver at a few megabytes.
_MAX_HEAVY_HITTERS = 20_000
_MAX_TEXT_LENGTH = 200

_ROWS, _KEYS = -1, -2


@dataclass(frozen=True)
class HeavyHitters:
    """A table's row count, frequent values per text column (``spellings``), and skewed keys' row counts by key hash."""

    n_rows: int
    spellings: Mapping[str, Sequence[str]]
    key_sizes: Mapping[int, int]


def heavy_hitters(
    df: DataFrame, text_cols: Sequence[str] = (), key: str | None = None
) -> HeavyHitters:
    """Find frequent values in ``text_cols`` and, if ``key`` is given, estimate rows per key with :func:`sample_weight`."""
    agg_exprs = [
        F.expr(f"array(struct({_ROWS} AS source, '' AS item, count(*) AS n_rows))")
    ]
    for source, name in enumerate(text_cols):
        sketch = f"approx_top_k(if(length(`{name}`) <= {_MAX_TEXT_LENGTH}, `{name}`, NULL), {_SKETCH_SIZE}, {_SKETCH_SIZE})"
        agg_exprs.append(
            F.expr(
                f"transform({sketch}, it -> struct({source} AS source, it.item, it.count AS n_rows))"
            )
        )
    if key:
        weight = sample_weight().cast("bigint").alias("n_rows")
        key_sample = F.struct(
            F.lit(_KEYS).alias("source"),
            F.xxhash64(key).cast("string").alias("item"),
            weight,
        )
        agg_exprs.append(F.collect_list(F.when(sample_weight() > 0, key_sample)))
    top_items = (
        df.groupBy(F.spark_partition_id())
        .agg(F.concat(*agg_exprs).alias("findings"))
        .select(F.inline("findings"))
        .groupBy("source", "item")
        .agg(F.sum("n_rows").alias("n_rows"))
        .where(
            F.isnotnull("item") & ((F.col("source") != _KEYS) | is_large_key("n_rows"))
        )
        .orderBy(F.desc("n_rows"), "source", "item")
    )
    counts_by_source: dict[int, dict[str, int]] = {
        source: {} for source in range(_KEYS, len(text_cols))
    }
    for source, item, n_rows in top_items.take(_MAX_HEAVY_HITTERS):
        counts_by_source[source][item] = n_rows
    return HeavyHitters(
        n_rows=counts_by_source[_ROWS].get("", 0),
        spellings={
            name: list(counts_by_source[source])
            for source, name in enumerate(text_cols)
        },
        key_sizes={
            int(key_hash): n_rows
            for key_hash, n_rows in counts_by_source[_KEYS].items()
        },
    )
