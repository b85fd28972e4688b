"""Skew-resistant joins, for data in which one key holds a large share of all rows."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.operators.sizing import MAX_SPLIT_KEYS, fits_broadcast, find_large_keys
from caseflow.settings import ROW

ROWS_PER_SALT = 4_096
_MAX_SALTS = 8_192


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def balanced_join(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    row_id: Sequence[str] = (ROW,),
    *,
    facts_bytes: int | None = None,
    keys_from: DataFrame | None = None,
    key_sizes: DataFrame | None = None,
    trust_estimates: bool = True,
) -> DataFrame:
    """Join ``rows`` (many per key) to ``facts`` (few per key) with null-safe equality, mitigating key skew.

    ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'. ``facts`` is broadcast if :func:`fits_broadcast` allows
    it. Otherwise the rows of each hot key are salted with a hash of ``row_id``, the columns that identify them, and
    ``facts`` is replicated for those keys only. Hot keys are detected in ``keys_from``, if given; in a chain of joins,
    pass the first DataFrame to avoid recomputing the earlier joins. If the large keys are already known, pass them
    with their ``n_rows`` as ``key_sizes`` to skip that scan. Streaming DataFrames are never salted.

    Spark may still broadcast a side that it estimates to be small. Its estimates ignore ``explode``, so set
    ``trust_estimates`` to False for exploded inputs.
    """
    keys = list(keys)
    if fits_broadcast(facts, facts_bytes):
        facts = F.broadcast(facts)
    elif not rows.isStreaming:
        key_hash = F.xxhash64(
            *(F.col(key).cast(rows.schema[key].dataType) for key in keys)
        )
        if key_sizes is None:
            sizes = find_large_keys(
                rows if keys_from is None else keys_from,
                [key_hash.alias("_hot_key")],
                row_id,
            )
        else:
            sizes = key_sizes.groupBy(key_hash.alias("_hot_key")).agg(
                F.sum("n_rows").alias("n_rows")
            )
        hot_keys = _select_hot_keys(sizes)
        n_salts = F.coalesce("_salts", F.lit(1))
        rows = _with_salt(rows, hot_keys, key_hash, F.pmod(F.hash(*row_id), n_salts))
        facts = _with_salt(
            facts, hot_keys, key_hash, F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        facts = facts if trust_estimates else facts.hint("merge")
        keys.append("_salt")
    return _join_on_keys(rows, facts, dict.fromkeys(keys, "<=>"), how).drop("_salt")


def co_located_join(
    rows: DataFrame, facts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join two tables bucketed identically by the first key. Only the remaining keys use null-safe equality."""
    return _join_on_keys(
        rows, facts.hint("merge"), dict.fromkeys(keys, "<=>") | {keys[0]: "="}, "left"
    )


def _join_on_keys(
    rows: DataFrame, facts: DataFrame, key_operators: Mapping[str, str], how: str
) -> DataFrame:
    right_keys = {key: f"_matched_{key}" for key in key_operators}
    condition = " AND ".join(
        f"`{key}` {operator} `{right_keys[key]}`"
        for key, operator in key_operators.items()
    )
    return rows.join(facts.withColumnsRenamed(right_keys), F.expr(condition), how).drop(
        *right_keys.values()
    )


def _select_hot_keys(sizes: DataFrame) -> DataFrame:
    """Return the largest keys with their salt counts, limited so that the result can be broadcast."""
    return (
        sizes.orderBy(F.desc("n_rows"), "_hot_key")
        .limit(MAX_SPLIT_KEYS)
        .select(
            "_hot_key",
            F.least(F.ceil(F.col("n_rows") / ROWS_PER_SALT), F.lit(_MAX_SALTS)).alias(
                "_salts"
            ),
        )
    )


def _with_salt(
    df: DataFrame, hot_keys: DataFrame, key_hash: Column, salt: Column
) -> DataFrame:
    joined = df.join(F.broadcast(hot_keys), key_hash == F.col("_hot_key"), "left")
    return joined.select(*df.columns, salt.alias("_salt"))
