"""Test table registration, compaction, schema evolution and quarantine repair. Type mismatches are synthetic."""

import json
import uuid
from collections import Counter
from functools import cache

import pytest

from homestage.model.formats import PAGED_LISTINGS, AddedColumn
from homestage.model.tables import PROPERTIES, TABLES
from homestage.operators.normalize import parse_schema
from homestage.plans import repair, upkeep
from homestage.plans.records import record_zone, separate_malformed
from homestage.sources.tables import KeyedTable
from homestage.sources.zones import Zone, quarantine_zone
from homestage.statements import inline_subqueries
from tests.support import plain_pages as plain
from tests.support.frames import (
    assert_same_rows,
    envelope,
    final_plan,
    frame,
    make_listing,
    make_pages_df,
    collect_dicts,
    query_duckdb,
    read_table_rows,
    collect_sorted_tuples,
)
from tests.test_page_jobs import expected_merged_properties


@cache
def monthly_loads(data_dir: str) -> list[dict]:
    """Return expected metrics for three monthly loads by upserting SQL-deduplicated rows into dictionaries."""
    month_filters = [
        "< '2024-02-01'",
        "BETWEEN '2024-02-01' AND '2024-02-29'",
        ">= '2024-03-01'",
    ]
    report = []
    for entity in TABLES:

        def index_by_key(rows: list[dict], entity=entity) -> dict:
            return {
                tuple(row[key] for key in entity.keys): repr(
                    [row[c] for c in entity.columns]
                )
                for row in rows
            }

        table = index_by_key(read_table_rows(data_dir, f"staged_{entity.name}"))
        for load_no, month_filter in enumerate(month_filters, start=1):
            sql = inline_subqueries(
                f"-- with: new_{entity.name}\nSELECT * FROM new_{entity.name}"
            )
            sql = sql.replace(
                "FROM listings", f"FROM (FROM listings WHERE batch_date {month_filter})"
            )
            upserts = index_by_key(query_duckdb(data_dir, sql))
            matched_keys = upserts.keys() & table.keys()
            changed_count = sum(upserts[key] != table[key] for key in matched_keys)
            table |= upserts
            counts = {
                "row_count": len(table),
                "changed": changed_count,
                "inserted": len(upserts) - len(matched_keys),
            }
            report.append(
                {
                    "load_no": load_no,
                    "table_name": entity.name,
                    **counts,
                    "matched": len(matched_keys),
                }
            )
    return report


def test_merge_registered_tables(spark, awkward_dir):
    assert_same_rows(
        upkeep.merge_registered_tables(spark, awkward_dir), monthly_loads(awkward_dir)
    )


def test_registered_table_prunes_unselected_columns(spark, tmp_path):
    schema = "id int, payload string"
    database = f"served_{uuid.uuid4().hex}"
    table = KeyedTable(spark, str(tmp_path), schema, ["id"])
    for ids, payload in (
        ([None, 1, 2, 3], "a"),
        ([None, 2, 4, 5], "b"),
        ([None, 3, 5, 6], "c"),
    ):
        table.merge(frame(spark, schema, [(key, payload) for key in ids]))
    spark.sql(f"CREATE DATABASE {database}")
    table.register(database, "items")
    registered_df = spark.table(f"{database}.items")
    assert collect_sorted_tuples(registered_df) == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
        (4, "b"),
        (5, "c"),
        (6, "c"),
        (None, "c"),
    ]
    assert "payload" not in final_plan(registered_df.select("id"))


def test_row_hashes_are_fixed_size_and_match_only_for_equal_rows(spark):
    values = [
        (0.0, []),
        (-0.0, []),
        (float("nan"), []),
        (float("nan"), []),
        (None, []),
        (None, None),
        (None, [None]),
    ]
    values += [(None, ["a,b"]), (None, ["a", "b"]), (None, ["x" * 10_000])]
    df = frame(
        spark,
        "id int, size double, tags array<string>",
        [(None, *value) for value in values],
    )
    key_hashes, row_hashes = zip(*upkeep.hash_rows(df, ["id"]).collect())
    assert [row_hashes.index(row_hash) for row_hash in row_hashes] == [
        0,
        0,
        2,
        2,
        4,
        5,
        6,
        7,
        8,
        9,
    ]
    assert all(
        key_hash == key_hashes[0] and len(key_hash + row_hash) == 24
        for key_hash, row_hash in zip(key_hashes, row_hashes)
    )


def test_compact_warehouse(spark, awkward_dir):
    row_counts = {
        (row["table_name"], row["load_no"]): row["row_count"]
        for row in monthly_loads(awkward_dir)
    }
    report = collect_dicts(upkeep.compact_warehouse(spark, awkward_dir))
    assert len(report) == len(TABLES)
    for row in report:
        assert (
            row["live_rows"] == row["stored_rows"] == row_counts[row["table_name"], 2]
        )
        assert (row["changed_rows"], row["final_rows"]) == (
            0,
            row_counts[row["table_name"], 3],
        )
        assert row["files_before"] > row["files_after"] == 1


def test_evolve_table_schema(spark, data_dir):
    def extract_added_columns(record: dict) -> dict:
        grade = plain.get_at_path(record, "energy", "grade")
        solar = plain.get_at_path(record, "energy", "solar")
        return {
            "listing_id": plain.as_text(record.get("listing_id")),
            "energy_grade": grade if isinstance(grade, str) else None,
            "energy_solar": solar if isinstance(solar, bool) else None,
        }

    valid_records = [
        (p, pos, {**r, "fingerprint": 0})
        for p in plain.pages(data_dir)
        for pos, r in enumerate(p.after(None))
    ]
    existing_rows = [
        {**extract_added_columns({}), **row}
        for row in read_table_rows(data_dir, "staged_properties")
    ]
    columns = [
        *PROPERTIES.keys,
        "listing_id",
        "last_update",
        "energy_grade",
        "energy_solar",
    ]
    expected = expected_merged_properties(
        data_dir, existing_rows, valid_records, columns, extract_added_columns
    )
    assert any(row["energy_grade"] for row in expected)
    assert_same_rows(upkeep.evolve_table_schema(spark, data_dir), expected)


def test_added_column_accepts_only_matching_json_type(spark):
    values = ["7", 7, 7.5, True, "true", None, {"b": 1}]
    records_df = frame(
        spark,
        "record string",
        [(json.dumps({"a": {"b": value}}),) for value in values] + [('{"a":1}',)],
    )
    columns = [
        AddedColumn("c", "a.b", data_type).value("record")
        for data_type in ("string", "bigint", "boolean")
    ]
    non_null_values = [
        [value for value in row if value is not None]
        for row in records_df.select(*columns).collect()
    ]
    assert non_null_values == [["7"], [7], [], [True], ["true"], [], [], []]


@pytest.mark.parametrize(
    "record, repaired, paths",
    [
        ('{"price":"-1,250","x":1e400}', '{"price":-1250,"x":1e400}', ["price"]),
        ('{"beds":"007","baths":2.0}', '{"beds":7,"baths":null}', ["beds", "baths"]),
        (
            '{"beds":"12,34","rank":"9223372036854775808"}',
            '{"beds":null,"rank":null}',
            ["beds", "rank"],
        ),
        (
            '{"price":"$5","agents":{},"office":{"advertiser_id":"3"}}',
            None,
            ["office.advertiser_id"],
        ),
        (
            '{"photos":[1,{"tags":[{"probability":"1"}]}]}',
            None,
            ["photos", "photos.tags.probability"],
        ),
    ],
)
def test_repair_record_fixes_type_mismatches_and_reports_paths(
    spark, record, repaired, paths
):
    repaired_json, repairs = repair.repair_record(
        record, parse_schema(PAGED_LISTINGS.schema), repair.KEY_FIELDS
    )
    assert [path for path, _ in repairs] == paths and repaired in (None, repaired_json)


def test_interrupted_replay_does_not_lose_or_duplicate_records(
    spark, tmp_path, monkeypatch
):
    accepted = record_zone(spark, f"{tmp_path}/accepted")
    quarantine = quarantine_zone(spark, f"{tmp_path}/quarantine")
    log = repair.repair_log(spark, f"{tmp_path}/repairs")
    mixed_df = make_pages_df(
        spark,
        envelope(
            make_listing(), make_listing(price="1,250"), make_listing(price="ask"), 7
        ),
    )
    malformed_only_df = make_pages_df(
        spark, envelope(make_listing(baths=2.5)), feed="x", first_id=1
    )
    separate_malformed(mixed_df.union(malformed_only_df), accepted, quarantine)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Zone, "write", lambda *_, **__: 1 / 0)
        repair.release_repaired(quarantine, accepted, log)
    for _ in range(2):
        repair.release_repaired(quarantine, accepted, log)
    report_df = repair.replay_report(quarantine, accepted, log)
    assert collect_sorted_tuples(
        report_df, "pos", "released", "repaired", "price", "page_records"
    ) == [
        (0, True, "baths", None, 1),
        (1, True, "price", 1250, 2),
        (2, False, None, None, 2),
        (3, False, None, None, 2),
    ]
    assert collect_sorted_tuples(log.read().selectExpr("inline(repairs)")) == [
        ("baths", "2.5"),
        ("price", '"1,250"'),
    ]


def test_replay_quarantine(spark, data_dir):
    declared_type = plain.listing_type(data_dir)
    rows = {
        (row["response_id"], row["pos"]): row
        for row in collect_dicts(repair.replay_quarantine(spark, data_dir))
    }
    rejected_keys = {
        (page.response_id, -1)
        for page in plain.pages(data_dir)
        if page.value is plain.INVALID_JSON
    }
    valid_counts = Counter()
    schema = parse_schema(PAGED_LISTINGS.schema)
    for page, pos, element in plain.elements(data_dir):
        is_valid = isinstance(element, dict) and plain.fits(element, declared_type)
        if not is_valid:
            rejected_keys.add((page.response_id, pos))
            row = rows[page.response_id, pos]
            if isinstance(element, dict):
                repaired_json, _ = repair.repair_record(
                    json.dumps(element, default=float), schema, repair.KEY_FIELDS
                )
                repaired_record = json.loads(repaired_json)
                is_valid = plain.fits(repaired_record, declared_type)
            assert (row["released"], row["price"]) == (
                is_valid,
                repaired_record.get("price") if is_valid else None,
            )
        valid_counts[page.response_id] += is_valid
    assert set(rows) == rejected_keys and any(row["released"] for row in rows.values())
    assert all(
        row["page_records"] == valid_counts[row["response_id"]] for row in rows.values()
    )
