"""Session settings, shared working storage and concurrent job submission."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from homestage.sources.folders import Folder

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Processing eight tables concurrently exceeds the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # By default Spark adds a 4 MB open cost per file when packing files into partitions. That much gzip JSON takes
    # seconds to parse, so the default would skew the load by putting all the large files in a few tasks.
    "spark.sql.files.openCostInBytes": "64k",
    # API call logs contain response bodies of up to 1 MB, so the default 4,096-row batch wouldn't fit in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SPLIT_BYTES = 128 << 20
_JSON_LINES = {
    "file_format": "json",
    "mode": "FAILFAST",
    "maxStringLen": str(2**31 - 1),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. All jobs also run in externally created sessions."""
    builder = SparkSession.builder.appName("homestage").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in ``spark.checkpoint.dir``.

    A checkpoint directory is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="homestage-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique working directory path on shared storage."""
    return f"{shared_folder(spark)}/homestage/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate their lineage, using storage that survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return rows.checkpoint()


def stored(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table on shared storage and read it back.

    Like ``checkpoint``, this truncates the lineage. It also gives the planner accurate size statistics.
    """
    return written(rows, work_folder(rows.sparkSession, prefix))


def written(
    rows: DataFrame, path: str, file_format: str = "parquet", **options: str
) -> DataFrame:
    """Write ``rows`` to a new directory and read them back."""
    rows.write.save(path, file_format)
    return rows.sparkSession.read.load(path, file_format, rows.schema, **options)


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if the scan is too small to use half the cores. Larger scans are returned unchanged."""
    spark, files = df.sparkSession, df.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    file_sizes = (
        size for file in files for size in Folder(spark, unquote(file)).data_files()
    )
    is_small_scan = (
        2 * len(files) < parallelism
        and 2 * sum(file_sizes) < parallelism * _SPLIT_BYTES
    )
    return df.repartition(parallelism, key) if is_small_scan else df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block and unpersist them on exit, even on error."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def spooled(rows: DataFrame, large_values: bool = False) -> Iterator[DataFrame]:
    """Materialize ``rows`` to temporary files on shared storage for the duration of the block.

    Unlike caching, this survives executor loss and lets Spark coalesce the final shuffle, so a small result
    doesn't produce one file per shuffle partition. Parquet is read in batches of thousands of rows, so
    ``large_values`` switches to JSON Lines, which is read one row at a time.
    """
    spark = rows.sparkSession
    with Folder(
        spark, f"{shared_folder(spark)}/homestage"
    ).temporary_child() as temp_dir:
        yield written(
            rows, f"{temp_dir.path}/rows", **(_JSON_LINES if large_values else {})
        )


def iter_concurrent_results(
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> Iterator[T]:
    """Run independent Spark jobs concurrently and yield their results in submission order."""
    jobs = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        for future in [pool.submit(job) for job in jobs]:
            yield future.result()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results once all have finished."""
    return list(iter_concurrent_results(spark, jobs))
