"""Declaratively normalize nested records into flat, keyed tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    expr,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from homestage.functions.columns import quoted

ITEM_POSITION = "item_pos"
KEPT = "kept"
OUT_OF_RANGE = "out_of_range"


@cache
def parse_schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns by name to match ``schema``. Missing columns and overflowing values raise an error."""
    target_schema = parse_schema(schema)
    missing = [name for name in target_schema.names if name not in df.columns]
    if missing:
        raise ValueError(f"The rows lack declared columns: {', '.join(missing)}")
    return df.to(target_schema)


@dataclass(frozen=True)
class Entity:
    """A mapping from nested records to one flat table. Expressions are Spark SQL evaluated against a record.

    Attributes:
        name: The table name.
        schema: The table schema, as DDL.
        keys: The columns that identify a row, compared with null-safe equality.
        source: The struct whose same-named fields populate the columns; the record itself if None.
        each: An array in the record to explode. Each element, named ``item`` in expressions, is one candidate row.
        keep_empty: Whether a null or empty array still produces one candidate row, with a null ``item``.
        derived: Expressions for the columns that aren't same-named fields of ``source``.
        conditions: Predicates that a candidate row must satisfy, keyed by rejection reason.
        required: Columns that must not be null.
        narrowed: Columns downcast from their source field. Out-of-range values become null; see ``overflows``.
    """

    name: str
    schema: str
    keys: tuple[str, ...]
    source: str | None = None
    each: str | None = None
    keep_empty: bool = False
    derived: Mapping[str, str] = field(default_factory=dict)
    conditions: Mapping[str, str] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    narrowed: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return parse_schema(self.schema).fieldNames()

    def expression(self, column: str) -> str:
        """Return the SQL expression that computes ``column`` from a row of ``items``."""
        if column not in self.narrowed:
            return self._field(column)
        return f"try_cast({self._field(column)} AS {parse_schema(self.schema)[column].dataType.simpleString()})"

    def items(self, records: DataFrame) -> DataFrame:
        """Explode the records into one row per array element, adding ``item`` and its position."""
        if self.each is None:
            return records.withColumn(ITEM_POSITION, lit(0))
        explode = posexplode_outer if self.keep_empty else posexplode
        return records.select("*", explode(self.each).alias(ITEM_POSITION, "item"))

    def candidates(
        self, records: DataFrame, passthrough_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return the table's rows before deduplication, with their array position and ``passthrough_cols``."""
        select_exprs = [
            f"{self.expression(column)} AS {quoted(column)}" for column in self.columns
        ]
        return self._kept(records).selectExpr(
            *select_exprs, ITEM_POSITION, *map(quoted, passthrough_cols)
        )

    def overflows(self, records: DataFrame) -> DataFrame:
        """Return the out-of-range values of the ``narrowed`` columns, each with its row key as JSON."""
        key = struct(*(expr(self.expression(key)).alias(key) for key in self.keys))
        stack_args = [
            f"'{column}', if({self.expression(column)} IS NULL, string({self._field(column)}), NULL)"
            for column in self.narrowed
        ]
        has_overflow = " OR ".join(
            f"{self.expression(c)} IS NULL AND {self._field(c)} IS NOT NULL"
            for c in self.narrowed
        )
        unpivoted = (
            self._kept(records)
            .where(has_overflow)
            .select(
                lit(self.name).alias("table_name"),
                to_json(key, {"ignoreNullFields": "false"}).alias("row_key"),
                expr(
                    f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, value)"
                ),
                lit(OUT_OF_RANGE).alias("reason"),
            )
        )
        return unpivoted.where("value IS NOT NULL").distinct()

    def outcomes(self) -> Column:
        """Return an array with each candidate row's first rejection reason, or 'kept' if it passes every rule."""
        outcome_expr = f"'{KEPT}'"
        for reason, rule in reversed(self._rules().items()):
            outcome_expr = f"if({rule}, {outcome_expr}, '{reason}')"
        return expr(
            f"transform({self.each}, item -> {outcome_expr})"
            if self.each
            else f"array({outcome_expr})"
        )

    def _field(self, column: str) -> str:
        return self.derived.get(
            column, f"{self.source}.{quoted(column)}" if self.source else quoted(column)
        )

    def _kept(self, records: DataFrame) -> DataFrame:
        return self.items(records).where(
            " AND ".join(f"({rule})" for rule in self._rules().values()) or "true"
        )

    def _rules(self) -> dict[str, str]:
        not_null_rule = " AND ".join(
            f"({self.expression(column)}) IS NOT NULL" for column in self.required
        )
        return {
            **self.conditions,
            **({"missing_required": not_null_rule} if not_null_rule else {}),
        }
