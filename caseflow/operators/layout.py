"""Partitioning by case, so that operations across the tasks of a case need no further shuffle.

A case too large for one Spark task would skew its partition. The few such cases are handled separately and stay
distributed over many partitions.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators.heavy_hitters import HeavyHitters
from caseflow.settings import CASE

# One Spark task sorts a case of up to this many rows in about a second.
MAX_WHOLE_CASE_ROWS = 200_000
MIN_BUCKET_ROWS = 10_000
_MAX_BUCKET_ROWS = 4_000_000

Transformation = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class CaseLayout:
    """The bucket count for regular cases, and the key hashes of the skewed (``crowded``) cases handled separately."""

    n_buckets: int
    crowded: list[int]

    @classmethod
    def of(cls, spark: SparkSession, found: HeavyHitters) -> "CaseLayout":
        """Build a layout with one bucket per shuffle partition, unless buckets would be too small or too large."""
        target_buckets = min(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            found.n_rows // MIN_BUCKET_ROWS,
        )
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        skewed_keys = sorted(
            key
            for key, n_rows in found.key_sizes.items()
            if n_rows > MAX_WHOLE_CASE_ROWS
        )
        return cls(
            min(
                max(target_buckets, ceil(found.n_rows / _MAX_BUCKET_ROWS), 1),
                max_buckets,
            ),
            skewed_keys,
        )

    def arrange(self, df: DataFrame, case: str = CASE) -> "ByCase":
        """Repartition regular cases into their buckets, leaving the rows of skewed cases unshuffled."""
        if not self.crowded:
            return ByCase(self, df.repartition(self.n_buckets, case), None)
        is_skewed = F.xxhash64(case).isin(self.crowded)
        return ByCase(
            self,
            df.where(~is_skewed).repartition(self.n_buckets, case),
            df.where(is_skewed),
        )


@dataclass(frozen=True)
class ByCase:
    """A table split into regular cases (``whole``), each in one partition, and any skewed cases (``crowded``)."""

    layout: CaseLayout
    whole: DataFrame
    crowded: DataFrame | None

    @property
    def rows(self) -> DataFrame:
        """The union of the regular and skewed cases."""
        return (
            self.whole if self.crowded is None else self.whole.unionByName(self.crowded)
        )

    def transform(
        self, func: Transformation, skewed_func: Transformation | None = None
    ) -> "ByCase":
        """Apply ``func`` to both parts. Skewed cases use ``skewed_func`` if given, which must give the same result."""
        skewed = None if self.crowded is None else (skewed_func or func)(self.crowded)
        return ByCase(self.layout, func(self.whole), skewed)
