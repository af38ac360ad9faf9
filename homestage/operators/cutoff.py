"""Cutoff filters for incrementally loading records changed since the previous successful run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, get, least, lit, split

from homestage.functions.columns import ColumnOrName, as_column
from homestage.functions.times import time_literal

SUCCESS = "success"


def fixed_cutoff(timestamp: datetime | None) -> Column:
    """Return a constant cutoff for all batches. With None, every record that has a timestamp passes."""
    return (
        lit(None).cast("timestamp_ntz")
        if timestamp is None
        else time_literal(timestamp)
    )


def previous_success_cutoff(
    runs: DataFrame, batch_date: ColumnOrName = "batch_date"
) -> Column:
    """Return each batch's cutoff: the latest start time of a successful run with an earlier batch date, or null.

    The run log is aggregated to one entry per day and embedded in the plan as a literal, so the cutoff
    needs no join and also works on streaming DataFrames.
    """
    successful_runs = runs.where(col("outcome") == SUCCESS).groupBy("batch_date")
    starts_by_date = dict(successful_runs.agg(F.max("started_at")).collect())
    if not starts_by_date:
        return fixed_cutoff(None)

    first_date = min(starts_by_date)
    starts_by_offset = {
        (run_date - first_date).days: start
        for run_date, start in starts_by_date.items()
    }
    latest_start, cutoffs = starts_by_offset[0], []
    for offset in range(max(starts_by_offset) + 1):
        latest_start = max(latest_start, starts_by_offset.get(offset, latest_start))
        cutoffs.append(latest_start.isoformat())
    cutoff_array = split(lit(",".join(cutoffs)), ",").cast("array<timestamp_ntz>")
    batch_offset = datediff(batch_date, lit(first_date))
    return get(cutoff_array, least(batch_offset, lit(len(cutoffs))) - 1)


def is_after_cutoff(timestamp: ColumnOrName, cutoff: ColumnOrName) -> Column:
    """Check that ``timestamp`` is non-null and strictly after the cutoff, if any. Never returns null."""
    timestamp = as_column(timestamp)
    return coalesce(timestamp > as_column(cutoff), timestamp.isNotNull())
