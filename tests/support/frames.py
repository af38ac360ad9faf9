"""Helpers for building small test DataFrames and comparing results."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from homestage.model.listing import FOR_SALE
from homestage.operators.normalize import parse_schema
from homestage.sources.datasets import SCHEMAS
from homestage.statements import inline_subqueries

BATCH_DATE = date(2024, 4, 1)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple | dict]) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing fields are null."""
    spark_schema = parse_schema(schema)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema)), spark_schema
    )


def make_listing(**overrides) -> dict:
    """Build a listing record from valid defaults and the given field overrides."""
    agents = [{"id": "A1", "name": "Al"}]
    return {
        "property_id": "P1",
        "last_update": "2024-03-31T08:00:00Z",
        "agents": agents,
        **overrides,
    }


def make_listings_df(spark: SparkSession, *records: dict) -> DataFrame:
    """Create a listings DataFrame, assigning record IDs in input order."""
    metadata = {"batch_date": BATCH_DATE, "feed": FOR_SALE, "market": "Town, ST"}
    return frame(
        spark,
        SCHEMAS["listings"],
        [{"record_id": n, **metadata, **r} for n, r in enumerate(records)],
    )


def envelope(*records) -> str:
    return json.dumps(
        {"meta": {"returned_rows": len(records)}, "properties": list(records)}
    )


def make_pages_df(
    spark: SparkSession, *bodies: str | None, day=BATCH_DATE, feed=FOR_SALE, first_id=0
) -> DataFrame:
    rows = [
        (response_id, day, feed, body)
        for response_id, body in enumerate(bodies, first_id)
    ]
    return frame(
        spark, "response_id bigint, batch_date date, feed string, body string", rows
    )


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def query_duckdb(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = conn.sql(sql if sql.startswith("WITH") else inline_subqueries(sql))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_dicts(result: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in result.collect()]


def collect_sorted_tuples(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sorted(
        (tuple(row) for row in result.select(*(columns or ["*"])).collect()), key=repr
    )


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(
            (name, _normalize_value(field)) for name, field in sorted(value.items())
        )
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return f"{value + 0.0:.10g}" if isinstance(value, float) else value


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared to 10 significant digits."""
    actual_counts, expected_counts = (
        Counter(
            map(
                _normalize_value,
                collect_dicts(rows) if isinstance(rows, DataFrame) else rows,
            )
        )
        for rows in (actual, expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:2]}\n{len(missing)} missing: {missing[:2]}"


def final_plan(result: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    result.collect()
    return result._jdf.queryExecution().executedPlan().toString()
