"""Convert raw listing attributes into numeric features for linear models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, concat, lit, transform, when

from homestage.functions.columns import ColumnOrName, as_column

# Values outside these bounds are placeholders or data entry errors.
PLAUSIBLE_PRICES = (10_000, 20_000_000)
PLAUSIBLE_ROOMS = (0, 20)
PLAUSIBLE_YEARS = (1800, 2030)
PLAUSIBLE_SQUARE_FEET = (100, 50_000)


def null_if_out_of_range(value: ColumnOrName, bounds: tuple[float, float]) -> Column:
    """Return the value if it is within the inclusive bounds, otherwise null."""
    return when(as_column(value).between(*bounds), as_column(value))


def to_double_array(*columns: Column) -> Column:
    """Combine numeric and boolean columns into an array of doubles, preserving nulls."""
    return array(*(column.cast("double") for column in columns))


def feature_vector(raw_features: ColumnOrName) -> Column:
    """Build a feature vector with nulls imputed as 0, followed by a missing-value indicator per feature."""
    imputed = transform(raw_features, lambda value: coalesce(value, lit(0.0)))
    missing_indicators = transform(
        raw_features, lambda value: value.isNull().cast("double")
    )
    return array_to_vector(concat(imputed, missing_indicators))


def display_flag_columns(names: Sequence[str]) -> list[Column]:
    """Return the named display flag columns, defaulting nulls to false."""
    return [coalesce(f"client_display_flags.{name}", lit(False)) for name in names]
