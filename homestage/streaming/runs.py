"""Helpers for running streaming queries and replaying tables as streams."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from homestage.model.deliveries import split_at_date_midpoint
from homestage.runtime import spooled
from homestage.sources.folders import Folder
from homestage.sources.tables import KeyedTable


@dataclass(frozen=True)
class Inbox:
    """An append-only Parquet directory used as a streaming file source."""

    spark: SparkSession
    path: str
    schema: StructType | str

    def deliver(self, df: DataFrame) -> None:
        df.write.parquet(self.path, mode="append")

    def stream(self) -> DataFrame:
        Folder(self.spark, self.path).create()
        return self.spark.readStream.schema(self.schema).parquet(self.path)


def for_each_micro_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint_path: str,
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch(batch_df, batch_id)`` for each micro-batch.

    After a failure, the same micro-batch is passed again with the same ID.
    """
    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )


def upsert_aggregates(
    aggregated_df: DataFrame, table: KeyedTable, checkpoint_path: str
) -> DataStreamWriter:
    """Upsert a streaming aggregation into a table. Updated groups are overwritten, so retries are idempotent."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Materialize first: every action on ``batch_df`` would update the streaming state again.
        with spooled(batch_df) as updates_df:
            table.merge(updates_df)

    return for_each_micro_batch(
        aggregated_df, upsert_batch, checkpoint_path
    ).outputMode("update")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the query's last checkpoint, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    df: DataFrame,
    work_dir: str,
    build_writer: Callable[[DataFrame, str], DataStreamWriter],
) -> None:
    """Replay a table through ``build_writer(stream, checkpoint_path)`` in two runs.

    The first run processes the earlier dates. The second restarts from the checkpoint and processes the rest.
    """
    inbox = Inbox(df.sparkSession, f"{work_dir}/inbox", df.schema)
    for split_df in split_at_date_midpoint(df):
        inbox.deliver(split_df)
        run_available_now(build_writer(inbox.stream(), f"{work_dir}/checkpoint"))
