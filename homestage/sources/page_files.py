"""Read pages fetched by an external tool and stored one per file as ``<root>/<date>/<feed>_<date>.json.gz``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, translate, xxhash64

from homestage.sources.folders import Folder

_FEED_AND_DATE = r"\A(.+)_(\d{4}-\d\d-\d\d)"


def read_page_files(
    spark: SparkSession,
    root: str,
    dates: Sequence[date],
    feeds: Sequence[str] | None = None,
) -> DataFrame:
    """Read the selected batches as pages in the same format as the raw zone. Missing dates are skipped.

    Files may be plain or gzipped JSON and may be multiline. File names may use hyphens or underscores in the feed
    name and may have a suffix after the date, such as a page number. ``response_id`` is a hash of the file name.
    """
    batch_dirs = [
        f"{root}/{batch_date}"
        for batch_date in sorted(set(dates))
        if Folder(spark, root).holds(str(batch_date))
    ]
    file_name = col("_metadata.file_name")
    pages = spark.read.text(
        batch_dirs, wholetext=True, pathGlobFilter="*_????-??-??*.json{,.gz}"
    ).select(
        xxhash64(file_name).alias("response_id"),
        regexp_extract(file_name, _FEED_AND_DATE, 2).cast("date").alias("batch_date"),
        translate(regexp_extract(file_name, _FEED_AND_DATE, 1), "_", "-").alias("feed"),
        col("value").alias("body"),
        col("_metadata.file_path").alias("source_file"),
    )
    return pages if feeds is None else pages.where(col("feed").isin(list(feeds)))
