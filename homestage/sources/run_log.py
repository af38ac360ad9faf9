"""The daily run log, used to determine each run's incremental load cutoff."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from homestage.functions.times import time_literal
from homestage.operators.cutoff import SUCCESS
from homestage.sources.tables import KeyedTable

FAILED = "failed"
RUN_SCHEMA = "batch_date date, started_at timestamp_ntz, finished_at timestamp_ntz, outcome string"


def _utc_now() -> datetime:
    return datetime.now(timezone.utc)


@dataclass(frozen=True)
class RunLog:
    """Run history with one row per run and batch date, for use when the scheduler doesn't provide its own."""

    spark: SparkSession
    path: str
    clock: Callable[[], datetime] = _utc_now

    def read(self) -> DataFrame:
        return self._table().read()

    @contextmanager
    def recording(self, dates: Sequence[date]) -> Iterator[None]:
        """Log the block as a run. It is marked failed until it succeeds, so a crash never advances the cutoff."""
        run_records = self.spark.range(0, 1, 1, 1).select(
            explode(lit(sorted(set(dates)))).alias("batch_date"),
            time_literal(self.clock()).alias("started_at"),
        )
        self._table().merge(
            run_records.withColumns({"finished_at": lit(None), "outcome": lit(FAILED)})
        )
        yield
        self._table().merge(
            run_records.withColumns(
                {"finished_at": time_literal(self.clock()), "outcome": lit(SUCCESS)}
            )
        )

    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, self.path, RUN_SCHEMA, ("batch_date", "started_at")
        )
