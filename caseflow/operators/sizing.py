"""Estimate DataFrame size and key skew to choose an execution strategy."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.settings import ROW
from caseflow.sources.workspace import materialize

MAX_BROADCAST_BYTES = 32 * 2**20

# Keys with fewer rows are never worth splitting. Row counts are estimated by sampling one row in SAMPLE_ONE_IN.
MIN_HOT_ROWS = 8_192
SAMPLE_ONE_IN = 256
# Any key outside the 10,000 largest has under 0.01% of the rows and does not need splitting.
MAX_SPLIT_KEYS = 10_000

# Spark estimates sizes from compressed files; rows in memory are several times larger.
_ESTIMATE_SAFETY_FACTOR = 8
_BYTES_PER_ROW = 64


def row_bytes(df: DataFrame) -> Column:
    """Return the approximate in-memory size of a row of string and numeric columns."""
    return F.octet_length(F.concat_ws("", *df.columns)) + _BYTES_PER_ROW


def measure_size_bytes(df: DataFrame) -> int:
    """Measure the in-memory size of a DataFrame of string and numeric columns in a single scan."""
    return coalesce_if_small(df).agg(F.sum(row_bytes(df))).collect()[0][0] or 0


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a stored table of a few megabytes to one partition, so grouping or sorting it needs no shuffle."""
    return (
        df.coalesce(1)
        if estimate_size_bytes(df) * _ESTIMATE_SAFETY_FACTOR <= MAX_BROADCAST_BYTES
        else df
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. For a scan, this is the total file size."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame, known_bytes: int | None = None) -> bool:
    """Check whether ``df`` is known to be small, or else estimated well below the session's broadcast threshold."""
    if known_bytes is not None:
        return known_bytes <= MAX_BROADCAST_BYTES
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) * _ESTIMATE_SAFETY_FACTOR <= threshold


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize a filtered or aggregated large table, so its actual size determines the join strategy.

    The optimizer assumes a filter or aggregate is about as large as its input, and would shuffle the other side of
    the join before learning the actual size.
    """
    return df if fits_broadcast(df) else materialize(df)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sample_weight(row_id: Sequence[str] = (ROW,)) -> Column:
    """Return a row's sampling weight, or 0 if it is not sampled. ``row_id`` lists the columns that identify a row.

    The sample only affects how work is partitioned; every row is still processed. Sampling is hash-based, so it is
    deterministic across task retries.
    """
    return F.when(
        F.pmod(F.xxhash64(*row_id), SAMPLE_ONE_IN) == 0, SAMPLE_ONE_IN
    ).otherwise(0)


def is_large_key(n_rows: str) -> Column:
    """Check whether a key's row count is high enough to justify splitting it."""
    return F.col(n_rows) >= MIN_HOT_ROWS


def find_large_keys(
    df: DataFrame, keys: Sequence[Column | str], row_id: Sequence[str] = (ROW,)
) -> DataFrame:
    """Return the keys large enough to split, with ``n_rows`` estimated by :func:`sample_weight`."""
    return (
        df.where(sample_weight(row_id) > 0)
        .groupBy(*keys)
        .agg((F.count("*") * SAMPLE_ONE_IN).alias("n_rows"))
        .where(is_large_key("n_rows"))
    )


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Check whether any large key exceeds a quarter of the average row count per shuffle partition."""
    max_key_rows = find_large_keys(df, keys).agg(F.max("n_rows")).first()[0]
    return (
        max_key_rows is not None
        and max_key_rows > df.count() / get_shuffle_partitions(df) / 4
    )
