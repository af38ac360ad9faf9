"""Test that zones and keyed tables round-trip data and never expose partial writes."""

import gzip
import json
import random
import shutil
import uuid
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import rand

from homestage.runtime import (
    CHECKPOINT_SETTING,
    cached,
    run_concurrently,
    spooled,
    work_folder,
)
from homestage.sources import zones
from homestage.sources.catalog import merge_into_catalog
from homestage.sources.folders import Folder
from homestage.sources.tables import KeyedTable
from homestage.sources.zones import curated_zone, raw_zone
from tests.support.frames import (
    BATCH_DATE,
    assert_same_rows,
    final_plan,
    frame,
    make_pages_df,
    settings,
    collect_sorted_tuples,
)

NEXT_BATCH_DATE = date(2024, 4, 2)
SCHEMA = "a string, b int, value int"


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ("a", "b"), max_changes=2)


@pytest.mark.parametrize(
    "feed", ["list-for-sale", "under_score-and/slash ü%20", "007", ""]
)
def test_raw_zone_round_trips_body_and_feed(spark, tmp_path, feed):
    pages_df = make_pages_df(
        spark, None, "", '{\r\n "é😀": 1}\n', "<html> \x00", feed=feed
    )
    zone = raw_zone(spark, str(tmp_path))
    zone.write(pages_df)
    assert_same_rows(zone.read([BATCH_DATE], [feed]).drop("source_file"), pages_df)


def test_curated_zone_writes_gzip_json_partitioned_by_date_and_feed(spark, tmp_path):
    curated_zone(spark, str(tmp_path)).write(
        make_pages_df(spark, '{"properties":[{"a":"é"}]}')
    )
    (file,) = (tmp_path / "batch_date=2024-04-01" / "feed=list_for_sale").glob("*.gz")
    assert json.loads(gzip.decompress(file.read_bytes())) == {
        "response_id": 0,
        "body": {"properties": [{"a": "é"}]},
    }


def test_write_overwrites_only_partitions_present_in_input(spark, tmp_path):
    zone = raw_zone(spark, str(tmp_path))
    other_partitions_df = make_pages_df(spark, "other day", day=NEXT_BATCH_DATE).union(
        make_pages_df(spark, "other feed", feed="list-sold")
    )
    zone.write(make_pages_df(spark, "old", "old too").union(other_partitions_df))
    zone.write(make_pages_df(spark, "new"))
    zone.write(make_pages_df(spark))
    assert collect_sorted_tuples(zone.read(), "body") == [
        ("new",),
        ("other day",),
        ("other feed",),
    ]


def test_missing_partition_or_zone_reads_as_empty(spark, tmp_path):
    zone = raw_zone(spark, str(tmp_path / "zone"))
    assert zone.read().isEmpty() and zone.files().isEmpty()
    zone.write(make_pages_df(spark, "page"))
    assert (
        zone.read([NEXT_BATCH_DATE]).isEmpty()
        and zone.read([BATCH_DATE], ["list-sold"]).isEmpty()
    )


def test_zone_write_preserves_session_config(spark, tmp_path):
    with settings(spark, {"spark.sql.files.openCostInBytes": "1m"}):
        spark.conf.unset("spark.sql.files.openCostInBytes")
        conf_before = spark.conf.getAll
        raw_zone(spark, str(tmp_path)).write(make_pages_df(spark, "page"))
        assert spark.conf.getAll == conf_before


def test_full_pages_are_split_across_files_below_target_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(zones, "FILE_BYTES", 2_000_000)
    raw_zone(spark, str(tmp_path)).write(
        make_pages_df(spark, *["x" * 200_000] * 40).coalesce(1)
    )
    sizes = [len(gzip.decompress(file.read_bytes())) for file in tmp_path.rglob("*.gz")]
    assert len(sizes) == 6 and max(sizes) < 2_000_000


@pytest.mark.parametrize("make_zone", [raw_zone, curated_zone])
def test_oversized_pages_trigger_earlier_file_rollover(
    spark, tmp_path, monkeypatch, make_zone
):
    monkeypatch.setattr(zones, "FILE_BYTES", 2_000_000)
    pages_df = make_pages_df(
        spark,
        *(
            json.dumps(["é" * size], ensure_ascii=False)
            for size in [500_000, 500_000, 9] * 7
        ),
    )
    zone = make_zone(spark, str(tmp_path))
    zone.write(pages_df.coalesce(1))
    lines_per_file = [
        gzip.decompress(file.read_bytes()).split() for file in tmp_path.rglob("*.gz")
    ]
    assert max(sum(map(len, lines[:-1])) for lines in lines_per_file) < 2_000_000
    assert_same_rows(zone.read().drop("source_file"), pages_df)


def test_corrupt_files_fail_read_unless_skipped(spark, tmp_path):
    zone = raw_zone(spark, str(tmp_path))
    zone.write(
        make_pages_df(spark, "sound").union(
            make_pages_df(spark, "elsewhere", feed="list-sold")
        )
    )
    # Simulate corruption with a non-gzip file and a truncated gzip file.
    partition_dir = tmp_path / "batch_date=2024-04-01" / "feed=list_for_sale"
    (partition_dir / "part-1.json.gz").write_bytes(b"this is not gzip at all")
    gzip_bytes = gzip.compress(
        b"".join(b'{"response_id":%d,"body":"lost"}\n' % n for n in range(50_000))
    )
    (partition_dir / "part-2.json.gz").write_bytes(gzip_bytes[: len(gzip_bytes) // 2])

    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        zone.read().collect()
    assert collect_sorted_tuples(zone.read([BATCH_DATE], ["list-sold"]), "body") == [
        ("elsewhere",)
    ]
    assert collect_sorted_tuples(zone.read(skip_damaged=True), "body") == [
        ("elsewhere",),
        ("sound",),
    ]
    corrupt_files = [
        Path(path).name
        for (path,) in collect_sorted_tuples(zone.damaged_files(), "source_file")
    ]
    assert corrupt_files == ["part-1.json.gz", "part-2.json.gz"]


def test_table_matches_dict_model_across_merges_and_compaction(spark, table):
    rng, model = random.Random(5), {}
    for _ in range(6):
        rows = [
            (rng.choice([None, "", "x"]), rng.choice([None, 0, 1]), value)
            for value in rng.sample(range(99), 5)
        ]
        table.merge(frame(spark, SCHEMA, rows), order=["value"])
        model.update({row[:2]: row for row in sorted(rows, key=lambda row: row[2])})
        assert collect_sorted_tuples(table.read()) == sorted(model.values(), key=repr)
        assert len(table.versions()) <= 1 + table.max_changes
        assert table.versions()[0] == "00000001-snapshot"
    assert (
        table.compact() == []
        and len(table.versions()) == len(list(Path(table.path).iterdir())) == 1
    )
    assert collect_sorted_tuples(table.read()) == sorted(model.values(), key=repr)


def test_coalesced_compaction_write_has_no_shuffle_join_or_sort(
    spark, table, monkeypatch
):
    plans, original_replace = [], KeyedTable.replace

    def spy_replace(self, rows):
        plans.append(final_plan(rows))
        original_replace(self, rows)

    for value in 1, 2, 3:
        table.merge(frame(spark, SCHEMA, [("x", 1, value), ("y", value, value)]))
    monkeypatch.setattr(KeyedTable, "replace", spy_replace)
    table.compact()
    [plan] = plans
    assert "Coalesce 1" in plan and not any(
        operator in plan for operator in ("Exchange", "Join", "Sort")
    )
    assert collect_sorted_tuples(table.read()) == [
        ("x", 1, 3),
        ("y", 1, 1),
        ("y", 2, 2),
        ("y", 3, 3),
    ]
    assert len(Folder(spark, table.path).data_files()) == 1


def test_compaction_retains_files_written_by_another_run(spark, table, tmp_path):
    for value in 1, 2:
        table.merge(frame(spark, SCHEMA, [("x", 1, value)]))
    copied_table = replace(
        table, path=str(shutil.copytree(table.path, tmp_path / "foreign"))
    )
    retained_paths = copied_table.compact()
    assert (
        len(retained_paths) == 2
        and all(Path(path).exists() for path in retained_paths)
        and collect_sorted_tuples(copied_table.read()) == [("x", 1, 2)]
    )
    compacted_versions = copied_table.versions()
    assert (
        copied_table.compact() == retained_paths
        and copied_table.versions() == compacted_versions
    )


def test_added_column_is_null_in_existing_rows(spark, table):
    table.merge(frame(spark, SCHEMA, [("old", 1, 1)]))
    evolved_table = replace(table, schema=f"{SCHEMA}, note string")
    evolved_table.merge(frame(spark, evolved_table.schema, [("new", 1, 2, "added")]))
    assert collect_sorted_tuples(evolved_table.read(), "a", "note") == [
        ("new", "added"),
        ("old", None),
    ]
    table.compact()
    assert collect_sorted_tuples(evolved_table.read(), "a", "note") == [
        ("new", "added"),
        ("old", None),
    ]
    for schema in SCHEMA, f"{SCHEMA}, note int":
        with pytest.raises(ValueError, match="drops or retypes .* note string"):
            replace(table, schema=schema).merge(frame(spark, schema, [("x", 1, 1)]))


def test_empty_merge_does_not_create_or_modify_table(spark, table):
    table.merge(frame(spark, SCHEMA, []))
    assert not Path(table.path).exists() and table.read().isEmpty()
    table.merge(frame(spark, SCHEMA, [("x", 1, 1)]))
    versions_before = table.versions()
    table.merge(frame(spark, SCHEMA, []))
    assert table.versions() == versions_before


def test_reads_are_isolated_from_failed_uncommitted_and_later_writes(spark, table):
    table.merge(frame(spark, SCHEMA, [("x", 1, 1)]))
    snapshot_df = table.read()
    fail_last_row_expr = "if(id = 399, raise_error('stop'), 0) AS value"
    failing_df = spark.range(0, 400, 1, 4).selectExpr(
        "'x' AS a", "id AS b", fail_last_row_expr
    )
    with pytest.raises(Exception, match="stop"):
        table.merge(failing_df)
    pending_write = table.prepare(frame(spark, SCHEMA, [("x", 1, 2)]))
    assert collect_sorted_tuples(table.read()) == [("x", 1, 1)]
    pending_write.commit()
    assert collect_sorted_tuples(table.read()) == [("x", 1, 2)]
    assert collect_sorted_tuples(snapshot_df) == [("x", 1, 1)]


def test_registered_table_reflects_all_writers_without_copying_data(spark, table):
    table_name = f"keyed_{uuid.uuid4().hex}"
    table.register("default", table_name)
    assert spark.table(table_name).isEmpty()
    for value in range(4):
        replace(table).merge(frame(spark, SCHEMA, [(None, 1, value), ("x", value, 0)]))
        assert collect_sorted_tuples(spark.table(table_name)) == [
            *(("x", n, 0) for n in range(value + 1)),
            (None, 1, value),
        ]
    assert len(list(Path(table.path).glob("*-snapshot"))) == 1

    evolved_table = replace(table, schema=f"{SCHEMA}, note string")
    evolved_table.merge(frame(spark, evolved_table.schema, [("x", 0, 9, "added")]))
    assert_same_rows(spark.table(table_name), evolved_table.read())
    table.compact()
    assert_same_rows(spark.table(table_name), evolved_table.read())


def test_merge_into_catalog_creates_table_then_issues_resolvable_merge(spark):
    table_name = f"default.merged_{uuid.uuid4().hex}"
    source_df = frame(spark, SCHEMA, [(None, 1, 1)])
    merge_into_catalog(source_df.limit(0), table_name, ["a", "b"], "parquet")
    assert not spark.catalog.tableExists(table_name)
    merge_into_catalog(source_df, table_name, ["a", "b"], "parquet")
    assert collect_sorted_tuples(spark.table(table_name)) == [(None, 1, 1)]
    # No built-in Spark format supports MERGE, but that error is raised only after the statement resolves.
    with pytest.raises(Exception, match="does not support MERGE"):
        merge_into_catalog(source_df, table_name, ["a", "b"], "parquet")
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
        merge_into_catalog(source_df, table_name, ["absent"], "parquet")


def test_temp_data_uses_checkpoint_dir_and_spooled_files_are_cleaned_up(spark):
    work_dir = work_folder(spark, "job")
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert work_dir.startswith(checkpoint_dir.rstrip("/")) and work_dir != work_folder(
        spark, "job"
    )
    with spooled(spark.range(3)) as df:
        file = Folder(spark, df.inputFiles()[0])
        assert df.count() == 3 and urlparse(checkpoint_dir).path in file.path
    assert not file.exists()


def test_work_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        work_folder(SimpleNamespace(sparkContext=spark_context, conf={}), "job")


def test_cached_dataframe_is_unpersisted_after_failure(spark):
    with pytest.raises(ZeroDivisionError), cached(spark.range(3).select(rand())) as df:
        run_concurrently(spark, df.count, lambda: 1 / 0)
    assert not df.storageLevel.useMemory
