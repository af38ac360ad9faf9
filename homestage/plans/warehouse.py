"""A folder of keyed tables that are loaded together from the same nested records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_if, lit

from homestage.functions.columns import ColumnOrName, as_column, all_not_null, quoted
from homestage.model.tables import TABLES
from homestage.operators.dedupe import keep_last
from homestage.operators.joins import union_all
from homestage.operators.normalize import ITEM_POSITION, Entity, conform_to_schema
from homestage.runtime import checkpoint, iter_concurrent_results, run_concurrently
from homestage.sources.folders import Folder
from homestage.sources.tables import KeyedTable, Merge

_PRECEDENCE = "_precedence"


def _ranked_candidates(
    entity: Entity, records: DataFrame, precedence: ColumnOrName
) -> tuple[DataFrame, list[Column]]:
    """Return candidate rows and sort columns that favor the highest precedence, then the earliest array position."""
    candidates = entity.candidates(
        records.withColumn(_PRECEDENCE, as_column(precedence)), [_PRECEDENCE]
    )
    return candidates, [col(_PRECEDENCE), -col(ITEM_POSITION)]


def build_merge_source(
    entity: Entity, records: DataFrame, precedence: ColumnOrName
) -> DataFrame:
    """Return the rows that loading ``records`` would merge into the entity's table, deduplicated by key."""
    candidates, order_by = _ranked_candidates(entity, records, precedence)
    return conform_to_schema(
        keep_last(candidates, entity.keys, order_by), entity.schema
    )


@dataclass(frozen=True)
class Warehouse:
    """One table per entity, stored at ``<root>/<name>``. The file system alone determines which tables exist.

    Attributes:
        strict: Whether a value that overflows its column fails the load instead of being stored as null.
    """

    spark: SparkSession
    root: str
    entities: Sequence[Entity] = TABLES
    strict: bool = False

    def table(self, entity: Entity) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.root}/{entity.name}", entity.schema, entity.keys
        )

    def overflows(self) -> KeyedTable:
        """Return the audit table of values that overflowed their column in any load."""
        keys = ("table_name", "row_key", "column_name", "value", "reason")
        return KeyedTable(
            self.spark,
            f"{self.root}/overflows",
            ", ".join(f"{key} string" for key in keys),
            keys,
        )

    def check_overflows(self, records: DataFrame) -> None:
        """Record overflowing values in ``overflows``, then raise if any were found and ``strict`` is set."""
        for entity in self.entities:
            if (
                entity.narrowed
                and (merge := self.overflows().merge(entity.overflows(records))).version
                and self.strict
            ):
                row = merge.merged_rows().first()
                raise ValueError(
                    f"{row.value} doesn't fit {entity.name}.{row.column_name} of {row.row_key}"
                )

    def read(self) -> dict[str, DataFrame]:
        """Return the current snapshot of every table, keyed by name."""
        return {entity.name: self.table(entity).read() for entity in self.entities}

    def seed(self, tables: Mapping[str, DataFrame]) -> None:
        """Initialize the warehouse with copies of existing tables, which must have one row per key."""
        jobs = [
            partial(self.table(entity).replace, tables[entity.name])
            for entity in self.entities
        ]
        run_concurrently(self.spark, *jobs)

    def prepare(
        self, entity: Entity, records: DataFrame, precedence: ColumnOrName
    ) -> Merge:
        """Write the merge for one table without committing it."""
        return self.table(entity).prepare(
            *_ranked_candidates(entity, records, precedence)
        )

    def load(self, records: DataFrame, precedence: ColumnOrName) -> dict[str, Merge]:
        """Upsert the records into every table, keeping the record with the highest ``precedence`` per key.

        Tables are written concurrently but committed in order, and a failure prevents all later commits.
        Merges are idempotent, so an interrupted load can be completed by rerunning it.
        """
        jobs = [
            partial(self.prepare, entity, records, precedence)
            for entity in self.entities
        ]
        prepared = iter_concurrent_results(
            self.spark, [partial(self.check_overflows, records), *jobs]
        )
        merges = [merge.commit() for merge in islice(prepared, 1, None)]
        return {entity.name: merge for entity, merge in zip(self.entities, merges)}

    def compact(self) -> list[str]:
        """Compact every table, and return the superseded folders that earlier runs wrote."""
        superseded_paths = run_concurrently(
            self.spark, *(self.table(entity).compact for entity in self.entities)
        )
        return [path for paths in superseded_paths for path in paths]

    def register(self, database: str) -> None:
        """Create the database if needed and register the existing tables. Later merges are visible through it."""
        location = Folder(self.spark, self.root).uri()
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION :location",
            {"location": location},
        )
        tables = {entity.name: self.table(entity) for entity in self.entities}
        jobs = [
            partial(table.register, database, name)
            for name, table in tables.items()
            if table.exists()
        ]
        run_concurrently(self.spark, *jobs)


def materialize_and_union(reports: Sequence[DataFrame]) -> DataFrame:
    """Checkpoint small results and union them. A combined plan would be re-optimized after each of its many stages."""
    return union_all(
        run_concurrently(
            reports[0].sparkSession,
            *(partial(checkpoint, report) for report in reports),
        )
    )


def count_rows_by_table(
    dfs_by_table: Mapping[str, Mapping[str, DataFrame]],
) -> DataFrame:
    """Return one row of counts per table, given DataFrames keyed by table name and then by output column name."""

    def count_rows(name: str, dfs_by_measure: Mapping[str, DataFrame]) -> DataFrame:
        labeled = union_all(
            df.select(lit(measure).alias("measure"))
            for measure, df in dfs_by_measure.items()
        )
        counts = [
            count_if(col("measure") == measure).alias(measure)
            for measure in dfs_by_measure
        ]
        return labeled.select(lit(name).alias("table_name"), *counts)

    return materialize_and_union(
        [
            count_rows(name, dfs_by_measure)
            for name, dfs_by_measure in dfs_by_table.items()
        ]
    )


def merge_report(merges: Mapping[str, Merge]) -> DataFrame:
    """Report each table's row counts before and after a load, and the number of rows inserted and updated.

    Only key columns are read, in a single pass. Later loads do not affect the result.
    """

    def summarize_merge(name: str, merge: Merge) -> DataFrame:
        table = merge.table
        in_target = col("_was")
        in_source = col("_merged")
        target_keys = table.stored_keys(merge.versions_before).withColumn(
            "_old", lit(True)
        )
        source_keys = merge.merged_rows().select(*table.keys, lit(False).alias("_old"))
        presence_flags = bool_or("_old").alias("_was"), bool_or(~col("_old")).alias(
            "_merged"
        )
        return (
            target_keys.union(source_keys)
            .groupBy(*table.keys)
            .agg(*presence_flags)
            .select(
                lit(name).alias("table_name"),
                count_if(in_target).alias("rows_before"),
                count_if(~in_target).alias("inserted"),
                count_if(in_target & in_source).alias("updated"),
                count("*").alias("rows_after"),
            )
        )

    return materialize_and_union(
        [summarize_merge(name, merge) for name, merge in merges.items()]
    )


def catalog_report(
    spark: SparkSession, database: str, entities: Sequence[Entity] = TABLES
) -> DataFrame:
    """Report whether each table is registered, with row, null-key and column counts read through the catalog."""

    def describe_table(entity: Entity) -> DataFrame:
        qualified_name = f"{quoted(database)}.{quoted(entity.name)}"
        table_exists = spark.catalog.tableExists(qualified_name)
        df = (
            spark.table(qualified_name)
            if table_exists
            else spark.createDataFrame([], entity.schema)
        )
        return df.select(
            lit(entity.name).alias("table_name"),
            lit(table_exists).alias("created"),
            count("*").alias("row_count"),
            count_if(~all_not_null(*entity.keys)).alias("null_key_rows"),
            lit(len(df.columns) if table_exists else 0).alias("column_count"),
        )

    return union_all(map(describe_table, entities))


def finish_load(
    warehouse: Warehouse, records: DataFrame, precedence: ColumnOrName
) -> DataFrame:
    """Complete a possibly interrupted load, then rerun it to verify that nothing changes.

    Returns each table's row counts before and after recovery, and the number of stored rows changed by
    the rerun, which should be zero.
    """
    recovery_merges = warehouse.load(records, precedence)
    rerun_merges = warehouse.load(records, precedence)
    return count_rows_by_table(
        {
            name: {
                "rows_at_stop": recovery_merges[name].rows_before(),
                "rows_after_restart": rerun.rows_before(),
                "changed_by_repeat": rerun.changed_rows(),
            }
            for name, rerun in rerun_merges.items()
        }
    )
