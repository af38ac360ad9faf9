"""Folders of gzip JSON lines, laid out by batch: ``<root>/batch_date=2024-04-01/feed=list_for_sale/``."""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

import pandas as pd
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array_prepend,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    left,
    length,
    lit,
    octet_length,
    pandas_udf,
    to_json,
    translate,
)

from homestage.functions.columns import ColumnOrName, struct_of
from homestage.operators.normalize import parse_schema
from homestage.sources.folders import Folder

PAGE_SCHEMA = "response_id bigint, body string"
REJECT_SCHEMA = "response_id bigint, pos int, reason string, raw_text string"
FETCH_LOG_SCHEMA = "request_id bigint, calls int, landed boolean, last_status int, response_id bigint, error string"

BATCH_KEYS = ("batch_date", "feed")
# Gzip files are not splittable, so cap each one at about this many bytes of uncompressed JSON.
FILE_BYTES = 128 << 20
FULL_PAGE_BYTES = 256 << 10
RECORD_BYTES = 4 << 10

_DATE_FOLDER = "batch_date="
_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary, batch_date date, feed string"
_CORRUPT_RECORD_COLUMN = "_unreadable"
_READ_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "maxStringLen": str(2**31 - 1),
}


def _swap_feed_separators(feed: ColumnOrName) -> Column:
    """Convert a feed name to its partition value, or back. Swapping ``-`` and ``_`` keeps this reversible."""
    return translate(feed, "-_", "_-")


def _feed_name() -> Column:
    # Spark writes an empty feed name to the null partition.
    return _swap_feed_separators(coalesce("feed", lit("")))


def _batch_columns() -> list[Column]:
    return [col("batch_date"), _feed_name().alias("feed")]


def zone_key() -> Column:
    """Return a short identifier for a row's batch, such as ``2024-04-01/list_for_sale``."""
    return concat_ws("/", col("batch_date").cast("string"), translate("feed", "-", "_"))


def _get_gzip_error(content: bytes) -> str | None:
    """Return the decompression error message, or None if ``content`` is a valid, complete gzip file."""
    try:
        with gzip.open(io.BytesIO(content)) as stream:
            while stream.read(1 << 20):
                pass
    except (OSError, EOFError, zlib.error) as error:
        return str(error)
    return None


@dataclass(frozen=True)
class Zone:
    """Reads and writes a partitioned storage zone. Rows have ``batch_date``, ``feed`` and the ``schema`` columns.

    Attributes:
        schema: The stored columns. The last is a string column, which also receives malformed JSON lines on read.
        embed_json: Whether the last column holds single-line JSON to store as nested JSON instead of a string.
        row_bytes: Expected size of a large row, which sets the row limit per file. A larger row counts as several.
    """

    spark: SparkSession
    root: str
    schema: str
    embed_json: bool = False
    row_bytes: int = RECORD_BYTES

    def write(
        self,
        df: DataFrame,
        increment: int | None = None,
        batches: DataFrame | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df`` and clear any others listed in ``batches``, keeping the rest.

        Streaming jobs pass the micro-batch ID as ``increment``. The write then adds to the batch, overwriting only
        an earlier attempt at the same micro-batch. Don't mix writes with and without ``increment`` in one zone.
        """
        lines = self._lines(df)
        if batches is not None and self._folders(None):
            existing = (
                self.files()
                .select(*BATCH_KEYS)
                .distinct()
                .join(batches.select(*BATCH_KEYS).distinct(), list(BATCH_KEYS))
            )
            # A blank line is skipped on read, but forces Spark to overwrite its partition.
            lines = lines.unionByName(existing.withColumn("line", lit("")))
        self._save(lines, "overwrite", increment)

    def append(self, df: DataFrame) -> None:
        """Append rows to their partitions as new files."""
        self._save(self._lines(df), "append")

    def read(
        self,
        dates: Sequence[date] | None = None,
        feeds: Sequence[str] | None = None,
        skip_damaged: bool | DataFrame = False,
    ) -> DataFrame:
        """Read the selected partitions (all by default), adding a ``source_file`` column.

        Other dates aren't listed, other feeds aren't opened, and a missing partition yields no rows. A corrupt
        gzip file fails the read unless ``skip_damaged`` is set, which drops the whole file, including rows before
        the corruption. If the result of ``damaged_files`` is already materialized, pass it as ``skip_damaged``.
        """
        ignore_corrupt = skip_damaged is not False
        reader = self._reader().option("ignoreCorruptFiles", ignore_corrupt)
        df = self._rows(self._scan(reader, self._folders(dates), feeds))
        if not ignore_corrupt:
            return df
        corrupt_files = (
            self.damaged_files(dates, feeds) if skip_damaged is True else skip_damaged
        )
        return df.join(
            corrupt_files.select("source_file"), "source_file", "left_anti"
        ).select(*df.columns)

    def read_files(self, paths: Sequence[str]) -> DataFrame:
        """Read specific files, given their paths from ``arriving_files``."""
        return self._rows(self._scan(self._reader(), list(paths), None))

    def arriving_files(self) -> DataFrame:
        """Stream the ``path`` and ``batch_date`` of the zone's files as they arrive, without opening them."""
        Folder(self.spark, self.root).create()
        return self.spark.readStream.load(self.root, "binaryFile", _FILE_SCHEMA).select(
            "path", "batch_date"
        )

    def read_stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Stream rows from the zone's files as they arrive, oldest file first."""
        Folder(self.spark, self.root).create()
        reader = self.spark.readStream.schema(self._stored_schema()).options(
            **_READ_OPTIONS
        )
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return self._rows(reader.json(self.root))

    def files(
        self, dates: Sequence[date] | None = None, feeds: Sequence[str] | None = None
    ) -> DataFrame:
        """Return one row per file with its batch keys, ``source_file`` and ``content`` (read only if selected)."""
        if folders := self._folders(dates):
            files = self._scan(
                self.spark.read.format("binaryFile").schema(_FILE_SCHEMA),
                folders,
                feeds,
            )
        else:
            files = self.spark.createDataFrame(
                [], f"{_FILE_SCHEMA}, _metadata struct<file_path string>"
            )
        return files.select(
            *_batch_columns(),
            col("_metadata.file_path").alias("source_file"),
            "content",
        )

    def damaged_files(
        self, dates: Sequence[date] | None = None, feeds: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the files that can't be fully decompressed, with the error message in ``fault``."""

        @pandas_udf("string")
        def get_gzip_errors(contents: pd.Series) -> pd.Series:
            return contents.map(_get_gzip_error)

        error = get_gzip_errors.asNondeterministic()("content")
        return (
            self.files(dates, feeds)
            .withColumn("fault", error)
            .drop("content")
            .where("fault IS NOT NULL")
        )

    def _save(self, lines: DataFrame, mode: str, increment: int | None = None) -> None:
        partition_columns = {
            "batch_date": col("batch_date"),
            "feed": _swap_feed_separators("feed"),
        }
        if increment is not None:
            partition_columns["increment"] = lit(increment)
        writer = (
            lines.withColumns(partition_columns)
            .write.mode(mode)
            .partitionBy(*partition_columns)
        )
        writer.options(
            partitionOverwriteMode="dynamic",
            maxRecordsPerFile=max(1, FILE_BYTES // self.row_bytes),
        )
        writer.text(self.root, compression="gzip")

    def _reader(self) -> DataFrameReader:
        return (
            self.spark.read.format("json")
            .options(**_READ_OPTIONS)
            .schema(self._stored_schema())
        )

    def _lines(self, df: DataFrame) -> DataFrame:
        """Serialize each row to a JSON line, padded with one blank line per full ``row_bytes`` of its size.

        Spark rolls files over by line count, so with padding no file exceeds ``FILE_BYTES`` by more than its last row.
        """
        padding = array_repeat(
            lit(""), (octet_length("line") / self.row_bytes).cast("int")
        )
        lines = df.select(self._line().alias("line"), *BATCH_KEYS)
        return lines.withColumn("line", explode(array_prepend(padding, col("line"))))

    def _stored_schema(self) -> str:
        return f"{self.schema}, {_CORRUPT_RECORD_COLUMN} string, batch_date date, feed string"

    def _line(self) -> Column:
        *other_columns, text_column = parse_schema(self.schema).names
        if not self.embed_json:
            return to_json(struct_of([*other_columns, text_column]))
        prefix = to_json(struct_of(other_columns), {"ignoreNullFields": "false"})
        return concat(
            left(prefix, length(prefix) - 1),
            lit(f',"{text_column}":'),
            col(text_column),
            lit("}"),
        )

    def _folders(self, dates: Sequence[date] | None) -> list[str]:
        """Return the existing partition paths for ``dates``, or for all dates if None."""
        root = Folder(self.spark, self.root)
        if dates is None:
            names = [name for name in root.names() if name.startswith(_DATE_FOLDER)]
        else:
            names = filter(
                root.holds, sorted({f"{_DATE_FOLDER}{day}" for day in dates})
            )
        return [f"{root.path}/{name}" for name in names]

    def _scan(
        self, reader: DataFrameReader, paths: list[str], feeds: Sequence[str] | None
    ) -> DataFrame:
        df = (reader.option("basePath", self.root) if paths else reader).load(paths)
        return df if feeds is None else df.where(_feed_name().isin(list(feeds)))

    def _rows(self, df: DataFrame) -> DataFrame:
        *other_columns, text_column = parse_schema(self.schema).names
        return df.select(
            *other_columns,
            *_batch_columns(),
            coalesce(_CORRUPT_RECORD_COLUMN, text_column).alias(text_column),
            col("_metadata.file_path").alias("source_file"),
        )


def raw_zone(spark: SparkSession, root: str) -> Zone:
    """Return the zone for unvalidated pages, stored exactly as the service sent them."""
    return Zone(spark, root, PAGE_SCHEMA, row_bytes=FULL_PAGE_BYTES)


def curated_zone(spark: SparkSession, root: str) -> Zone:
    """Return the zone for valid JSON pages that contain only records to be staged."""
    return Zone(spark, root, PAGE_SCHEMA, embed_json=True, row_bytes=FULL_PAGE_BYTES)


def quarantine_zone(spark: SparkSession, root: str) -> Zone:
    """Return the zone for rejected pages and records, each with its rejection reason."""
    return Zone(spark, root, REJECT_SCHEMA, row_bytes=FULL_PAGE_BYTES // 4)


def fetch_log(spark: SparkSession, root: str) -> Zone:
    """Return the zone that logs the outcome of each request."""
    return Zone(spark, root, FETCH_LOG_SCHEMA)
