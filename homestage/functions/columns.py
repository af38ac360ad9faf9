"""Helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    explode,
    expr,
    lit,
    sort_array,
    transform,
    when,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column or table name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def struct_of(column_names: Iterable[str]) -> Column:
    """Build a struct from the named top-level columns."""
    return expr(f"struct({', '.join(map(quoted, column_names))})")


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return a predicate that is true if no column is null. Unlike ``dropna``, it is pushed down to file scans."""
    return all_of(as_column(column).isNotNull() for column in columns)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row regardless of how often it is referenced.

    Catalyst inlines an expression into every branch that references it, which would repeat work such as JSON parsing.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so that downstream filters and projections reuse it instead of recomputing it."""
    return explode(array(value))


def positive_or_null(column: ColumnOrName) -> Column:
    """Return the value if positive, else null. The feeds use 0 and -1 as sentinels for unknown prices and sizes."""
    return when(as_column(column) > 0, as_column(column))


def join_sorted_distinct(values: Column) -> Column:
    """Deduplicate an array of strings, sort it by code point and join it with commas."""
    return array_join(sort_array(array_distinct(values)), ",")
