"""Common views of the ``listings`` table, which holds one row per delivered record."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from homestage.functions.columns import (
    ColumnOrName,
    as_column,
    positive_or_null,
    all_not_null,
)
from homestage.functions.fingerprints import digest, row_json
from homestage.functions.times import wall_time
from homestage.model.listing import DATE_FIELD, SEARCH_POSITION_FIELDS
from homestage.operators.dedupe import keep_first, keep_last

ARRIVAL_ORDER = ("batch_date", "record_id")
DELIVERY_COLUMNS = (
    "record_id",
    "batch_date",
    "feed",
    "market",
    *SEARCH_POSITION_FIELDS,
)

SQFT_PER_SQM = 10.7639


def update_time() -> Column:
    """Parse the listing's last update as wall-clock time; null if unparseable."""
    return wall_time(DATE_FIELD).alias("update_time")


def content_hash(listings: DataFrame) -> Column:
    """Hash all listing columns except the delivery metadata."""
    return digest(
        row_json(name for name in listings.columns if name not in DELIVERY_COLUMNS)
    )


def square_feet(size: ColumnOrName, units: ColumnOrName) -> Column:
    """Convert a building size to square feet; null for non-positive sizes and unknown units."""
    units = as_column(units)
    return positive_or_null(size) * when(units == "sqft", 1.0).when(
        units == "sqm", SQFT_PER_SQM
    )


def get_latest_delivery(
    listings: DataFrame, keys: Sequence[str], *columns: ColumnOrName
) -> DataFrame:
    """Return the selected columns of the latest delivered record for each non-null key."""
    return keep_last(
        listings.where(all_not_null(*keys)).select(*keys, *ARRIVAL_ORDER, *columns),
        keys,
        ARRIVAL_ORDER,
    )


def get_first_delivery(
    listings: DataFrame, keys: Sequence[str], *columns: ColumnOrName
) -> DataFrame:
    """Return the selected columns of the first delivered record for each non-null key."""
    return keep_first(
        listings.where(all_not_null(*keys)).select(*keys, *ARRIVAL_ORDER, *columns),
        keys,
        ARRIVAL_ORDER,
    )


def batch_date_range(df: DataFrame) -> tuple[date | None, date | None]:
    """Return the minimum and maximum ``batch_date``, or ``(None, None)`` for an empty DataFrame."""
    return tuple(df.agg(F.min("batch_date"), F.max("batch_date")).first())


def split_at_date_midpoint(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the rows into two consecutive batches at the midpoint of their ``batch_date`` range."""
    min_date, max_date = batch_date_range(df)
    in_first_half = (
        col("batch_date") <= min_date + (max_date - min_date) // 2
        if min_date
        else lit(True)
    )
    return df.where(in_first_half), df.where(~in_first_half)
