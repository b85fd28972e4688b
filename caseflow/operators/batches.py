"""Helpers to run NumPy code on Arrow batches on executors, for the few steps Spark SQL cannot express."""

import pickle
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with the code pickled by value, so executors do not need this package installed."""
    _register_pickle_by_value()
    return df.mapInArrow(transform, schema)


def map_groups(
    groups: GroupedData | PandasCogroupedOps,
    transform: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Run ``applyInArrow`` with the code pickled by value. Each group is loaded in full, so it must fit in memory."""
    _register_pickle_by_value()

    def apply_to_group(group: pa.Table) -> pa.Table:
        return transform(group)

    def apply_to_cogroup(left: pa.Table, right: pa.Table) -> pa.Table:
        return transform(left, right)

    return groups.applyInArrow(
        apply_to_group if isinstance(groups, GroupedData) else apply_to_cogroup, schema
    )


class PortableBroadcast:
    """A broadcast ``value`` whose classes are pickled by value. A plain broadcast would pickle them by reference."""

    def __init__(self, spark: SparkSession, value: Any) -> None:
        _register_pickle_by_value()
        self.value = value
        self._broadcast = spark.sparkContext.broadcast(
            _PickledValue(cloudpickle.dumps(value))
        )

    @cached_property
    def value(self) -> Any:
        return self._broadcast.value

    def destroy(self) -> None:
        """Destroy the underlying broadcast variable. Tasks must not use it afterwards."""
        self._broadcast.destroy()

    def __getstate__(self) -> dict:
        return {"_broadcast": self._broadcast}


@dataclass(frozen=True)
class _PickledValue:
    """Wrapper around already pickled bytes that unpickles as the original value."""

    content: bytes

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.content,)


def _register_pickle_by_value() -> None:
    cloudpickle.register_pickle_by_value(sys.modules["caseflow"])
