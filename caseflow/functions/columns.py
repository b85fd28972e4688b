"""Column helpers shared by the other expression modules."""

import json
from collections.abc import Callable, Mapping, Sequence
from functools import lru_cache, wraps

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def built_once[**P, R](build: Callable[P, R]) -> Callable[P, R]:
    """Memoize an expression builder for calls whose arguments are all column names.

    Building each expression node takes a JVM call, and some of these expressions have hundreds of nodes.
    """
    cached_build = lru_cache(build)

    @wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> R:
        is_cacheable = all(
            isinstance(value, str) for value in (*args, *kwargs.values())
        )
        return (cached_build if is_cacheable else build)(*args, **kwargs)

    return wrapper


def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions across conditional branches. Inlining an expensive expression in
    each branch would recompute it and quickly push the generated method past the JVM's size limit for compilation.
    """
    return F.transform(F.array(value), func)[0]


def eval_once_sql(var_name: str, value: str, body: str) -> str:
    """Return SQL for :func:`eval_once`, where ``body`` refers to the value as ``var_name``."""
    return f"transform(array({value}), {var_name} -> {body})[0]"


def block_filter_pushdown(value: Column) -> Column:
    """Wrap a column to block predicate pushdown, which would inline its whole expression into each later filter."""
    return F.explode(F.array(value))


def sort_key(col_names: Sequence[str]) -> Column:
    """Build a struct that sorts rows by the given columns, ascending with nulls last."""
    fields = (
        f"isnull(`{name}`) AS n{index}, `{name}` AS v{index}"
        for index, name in enumerate(col_names)
    )
    return F.expr(f"struct({', '.join(fields)})")


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal of the given type from one JSON string, avoiding the JVM call per item of ``lit``."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def lookup_value(mapping: Mapping[str, str], key: ColumnOrName) -> Column:
    """Look up ``key`` in a small in-memory mapping; null if it is not found."""
    return F.try_element_at(nested_literal(dict(mapping), "map<string,string>"), key)
