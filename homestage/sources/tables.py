"""Keyed Parquet tables that support upserts."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from homestage.functions.columns import ColumnOrName, quoted
from homestage.operators.dedupe import keep_last
from homestage.operators.joins import union_all, upsert, upsert_changes
from homestage.operators.normalize import conform_to_schema, parse_schema
from homestage.runtime import written
from homestage.sources.folders import Folder

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
# A compacted delta, which supersedes all earlier deltas since the snapshot.
_COMPACTED = "folded"
_VERSION_NAME = re.compile(rf"(\d{{8}})-(?:{_SNAPSHOT}|{_CHANGES}|{_COMPACTED})")
_COMMIT_MARKER = "_COMMITTED"
_COLUMNS_FILE = "_COLUMNS"
_NAMES_FOLDER = "_names"
_COMPACT_FILE_BYTES = 128 << 20


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, using null-safe key equality.

    The folder holds numbered Parquet versions: full snapshots and the deltas from later merges. A merge
    writes only its own rows, so its cost is independent of table size; a read upserts the deltas into
    the latest snapshot. A version is visible only once it has a commit marker, so readers never see a
    partial write. Nothing is overwritten, and only ``compact`` rewrites a snapshot. Concurrent writers
    are not supported.

    Attributes:
        max_changes: Number of deltas that may accumulate before they are compacted into one.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    max_changes: int = 10

    def exists(self) -> bool:
        return bool(self.versions())

    def versions(self) -> tuple[str, ...]:
        """Return the active version folders: the latest committed snapshot and the deltas after it."""
        folder = Folder(self.spark, self.path)
        active: list[str] = []
        for name in reversed(self._written()):
            is_superseded = (
                active
                and active[0].endswith(_COMPACTED)
                and not name.endswith(_SNAPSHOT)
            )
            if not is_superseded and folder.holds(f"{name}/{_COMMIT_MARKER}"):
                active.insert(0, name)
                if name.endswith(_SNAPSHOT):
                    break
        return tuple(active)

    def superseded(self) -> list[str]:
        """Return the paths of obsolete and abandoned versions, which can be deleted once no reader uses them."""
        active = self.versions()
        obsolete = [
            name
            for name in self._written()
            if active and name < active[-1] and name not in active
        ]
        return [f"{self.path}/{name}" for name in obsolete]

    def read(self, versions: Sequence[str] | None = None) -> DataFrame:
        """Read the table as of now or as of ``versions``. Later merges are not visible; a missing table is empty."""
        versions = self.versions() if versions is None else versions
        if not versions:
            return self._scan()
        snapshot, *deltas = [self._scan(name) for name in versions]
        if len(deltas) > 1:
            versioned_deltas = union_all(
                df.withColumn("_version", lit(n)) for n, df in enumerate(deltas)
            )
            deltas = [
                keep_last(versioned_deltas, self.keys, ["_version"]).drop("_version")
            ]
        return upsert(snapshot, deltas[0], self.keys) if deltas else snapshot

    def stored_keys(self, versions: Sequence[str] | None = None) -> DataFrame:
        """Return the same keys as ``read`` using a plain scan, so the result may contain duplicates."""
        return self._scan(*(self.versions() if versions is None else versions)).select(
            *map(quoted, self.keys)
        )

    def as_stored(self) -> KeyedTable:
        """Return this table with the schema of its latest committed version."""
        columns = self._columns(*self.versions()[-1:])
        return replace(
            self,
            schema=", ".join(
                f"{quoted(name)} {dtype}" for name, dtype in columns.items()
            ),
        )

    def merge(
        self, df: DataFrame, order: Sequence[ColumnOrName] | None = None
    ) -> Merge:
        """Upsert ``df``, creating the table if needed. Empty input neither creates nor changes the table.

        Input is deduplicated by key, keeping the last row by ``order``. Without ``order``, keys must be unique.
        """
        return self.prepare(df, order).commit()

    def prepare(
        self, df: DataFrame, order: Sequence[ColumnOrName] | None = None
    ) -> Merge:
        """Write the data for a ``merge``, which stays invisible to readers until it is committed.

        The schema may add columns, which are null in older rows. Dropping or retyping a column raises ValueError.
        """
        versions = self.versions()
        if conflicts := sorted(
            self._columns(*versions[-1:]).items() - self._columns().items()
        ):
            raise ValueError(
                f"The schema drops or retypes columns of {self.path}: {', '.join(map(' '.join, conflicts))}"
            )
        updates = conform_to_schema(
            keep_last(df, self.keys, order) if order else df, self.schema
        )
        if df.isEmpty():
            return Merge(self, versions, None)
        return Merge(
            self, versions, self._write(updates, _CHANGES if versions else _SNAPSHOT)
        )

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``, whose keys must be unique."""
        self.mark_committed(self._write(conform_to_schema(df, self.schema), _SNAPSHOT))

    def fold_changes(self) -> None:
        """Compact all deltas since the snapshot into one, without rewriting the snapshot."""
        self.mark_committed(self._write(self.read(self.versions()[1:]), _COMPACTED))

    def compact(self) -> list[str]:
        """Compact any deltas into a new snapshot with few files, so that reads become a plain scan.

        After the commit, superseded versions written by this run are deleted. Returns the paths of the
        remaining superseded versions, which are left to the storage lifecycle policy.
        """
        if len(versions := self.versions()) > 1:
            max_files = sum(
                len(Folder(self.spark, f"{self.path}/{name}").data_files())
                for name in versions
            )
            table = self.as_stored()
            with Folder(self.spark, self.path).temporary_child() as temp_folder:
                # Materialize first: coalescing the upsert directly would run its shuffle and sort in only a few tasks.
                merged = written(table.read(versions), f"{temp_folder.path}/rows")
                num_files = min(
                    max_files,
                    math.ceil(sum(temp_folder.data_files()) / _COMPACT_FILE_BYTES),
                )
                table.replace(merged.coalesce(num_files))
        return [
            path
            for path in self.superseded()
            if not Folder(self.spark, path).remove_if_own()
        ]

    def register(self, database: str, name: str) -> None:
        """Register the table as the view ``database.name``. The name is persisted so each commit refreshes the view."""
        registry = Folder(self.spark, f"{self.path}/{_NAMES_FOLDER}")
        entry = quote(json.dumps([database, name]), safe="")
        self._define_view(database, name)
        if not registry.holds(f"_{entry}"):
            registry.add_marker(f"_{entry}")

    def mark_committed(self, version: str) -> None:
        Folder(self.spark, self.path).add_marker(f"{version}/{_COMMIT_MARKER}")
        for entry in Folder(self.spark, f"{self.path}/{_NAMES_FOLDER}").names():
            database, name = json.loads(unquote(entry[1:]))
            if self.spark.catalog.databaseExists(quoted(database)):
                self._define_view(database, name)

    def _define_view(self, database: str, name: str) -> None:
        """Create a SQL view equivalent to ``read``, selecting the latest row per key from the current files."""
        column_types = self._columns()
        root = Folder(self.spark, self.path).uri()
        keys = list(map(quoted, self.keys))

        def build_scan_sql(version: str | None) -> str:
            stored = self._columns(version) if version else {}
            exprs = [
                quoted(c) if c in stored else f"CAST(NULL AS {dtype}) {quoted(c)}"
                for c, dtype in column_types.items()
            ]
            source = (
                f"FROM parquet.{quoted(f'{root}/{version}')}"
                if version
                else "WHERE false"
            )
            return f"SELECT {', '.join(exprs)} {source}"

        *older_scans, query = map(build_scan_sql, self.versions() or [None])
        if older_scans:
            versioned_scans = [
                f"SELECT *, {n} AS _version FROM ({sql})"
                for n, sql in enumerate([*older_scans, query])
            ]
            # An anti join would be pushed into the union and reshuffle the newer keys for each older version.
            query = f"""
                SELECT {", ".join(f"old.{quoted(column)}" for column in column_types)}
                FROM ({" UNION ALL ".join(versioned_scans[:-1])}) old
                LEFT JOIN ({" UNION ALL ".join(versioned_scans[1:])}) new
                ON {" AND ".join(f"old.{key} <=> new.{key}" for key in keys)} AND new._version > old._version
                WHERE new._version IS NULL
                UNION ALL {query}
            """
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {quoted(database)}.{quoted(name)} AS {query}"
        )

    def _columns(self, version: str | None = None) -> dict[str, str]:
        """Return the column types stored for ``version``, falling back to the declared schema."""
        folder = Folder(self.spark, self.path)
        schema_file = f"{version}/{_COLUMNS_FILE}"
        if version and folder.holds(schema_file):
            return json.loads(folder.read_text(schema_file))
        return {
            field.name: field.dataType.simpleString()
            for field in parse_schema(self.schema)
        }

    def _written(self) -> list[str]:
        return [
            name
            for name in Folder(self.spark, self.path).names()
            if _VERSION_NAME.fullmatch(name)
        ]

    def _scan(self, *versions: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{name}" for name in versions)
        )

    def _write(self, df: DataFrame, version_type: str) -> str:
        last_number = max(
            (int(_VERSION_NAME.fullmatch(name)[1]) for name in self._written()),
            default=0,
        )
        version = f"{last_number + 1:08d}-{version_type}"
        with Folder(self.spark, self.path).new_child(version) as folder:
            df.write.parquet(folder.path)
            folder.write_text(_COLUMNS_FILE, json.dumps(self._columns()))
        return version


@dataclass(frozen=True)
class Merge:
    """A single merge into a table. ``version`` is the folder it wrote, or None if the input was empty."""

    table: KeyedTable
    versions_before: tuple[str, ...]
    version: str | None

    def commit(self) -> Merge:
        if self.version:
            self.table.mark_committed(self.version)
            if len(self.versions_before) > self.table.max_changes:
                self.table.fold_changes()
        return self

    def rows_before(self) -> DataFrame:
        """Return the table's contents before the merge."""
        return self.table.read(self.versions_before)

    def merged_rows(self) -> DataFrame:
        """Return the rows that the merge inserted or updated."""
        return self.table.read([self.version] if self.version else [])

    def changed_rows(self) -> DataFrame:
        """Return the merged rows that differ from what was previously stored; see ``upsert_changes``."""
        return upsert_changes(self.rows_before(), self.merged_rows(), self.table.keys)
