"""Tests for the load rules, using hand-written records. Malformed JSON is synthetic test data."""

import json
import uuid
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from homestage.changes.history import merge_history, history_table, get_state_as_of
from homestage.model import tables
from homestage.model.formats import NUMBERED_LISTINGS, PAGED_LISTINGS, FeedFormat
from homestage.operators.cutoff import fixed_cutoff
from homestage.operators.normalize import Entity, parse_schema
from homestage.plans.archive import archive_listings, read_batch
from homestage.plans.change_feed import load_change_feed
from homestage.plans.curation import curate
from homestage.plans.daily import StoragePaths, run_daily_load
from homestage.plans.landing import REPLAY_FETCHER
from homestage.plans.records import record_zone, separate_malformed
from homestage.plans.staging import stage_curated
from homestage.plans.typed_feeds import filter_changed_records
from homestage.plans.warehouse import (
    Warehouse,
    catalog_report,
    finish_load,
    build_merge_source,
)
from homestage.sources.datasets import SCHEMAS, read_listings, read_tables
from homestage.sources.service import with_recorded_responses
from homestage.sources.zones import curated_zone, fetch_log, quarantine_zone
from homestage.statements import load_statement
from tests.support.awkward_data import PAGE_DATES
from tests.support.frames import (
    BATCH_DATE,
    assert_same_rows,
    envelope,
    make_listing,
    make_listings_df,
    make_pages_df,
    collect_dicts,
    query_duckdb,
    read_table_rows,
    collect_sorted_tuples,
)

FULL_LISTING = make_listing(
    address={
        "line": "1 Elm St",
        "city": "Town",
        "county": "Shire",
        "postal_code": "1",
        "neighborhoods": [
            {"id": "N1", "city": "Town", "name": "Old Town", "state_code": "QA"},
            None,
        ],
    },
    office={"id": "O1", "phones": [{"number": "555-0100", "type": "Fax"}]},
    mls={"id": "M1"},
    photos=[
        {
            "href": "h",
            "title": "T",
            "type": "Y",
            "tags": [{"label": "a", "probability": 0.1}, {"label": "b"}],
        }
    ],
    is_new_construction=True,
    client_display_flags={"is_new_construction": False},
    beds=3,
    price=100,
)


@pytest.fixture
def zones(spark, tmp_path):
    return curated_zone(spark, str(tmp_path / "curated")), quarantine_zone(
        spark, str(tmp_path / "quarantine")
    )


def staged(spark, entity, *records):
    return build_merge_source(
        entity, make_listings_df(spark, *records), NUMBERED_LISTINGS.precedence()
    )


def assert_same_warehouse(actual: Warehouse, expected: Warehouse):
    for entity in actual.entities:
        assert_same_rows(actual.table(entity).read(), expected.table(entity).read())


@pytest.mark.parametrize("name", SCHEMAS)
def test_declared_schemas_match_stored_tables(spark, sample_root, name):
    stored_df = spark.read.parquet(str(sample_root / "sf0.001" / f"{name}.parquet"))
    assert {
        field.name: field.dataType.simpleString()
        for field in parse_schema(SCHEMAS[name])
    } == dict(stored_df.dtypes)


def test_source_fields_map_to_matching_columns(spark):
    assert collect_sorted_tuples(
        staged(spark, tables.PHOTOS, FULL_LISTING), "title", "type", "tag"
    ) == [("T", "Y", "a")]
    assert collect_sorted_tuples(staged(spark, tables.PHONES, FULL_LISTING)) == [
        ("O1", "555-0100", None, "Fax")
    ]
    addresses_df = staged(spark, tables.ADDRESSES, FULL_LISTING)
    assert collect_sorted_tuples(addresses_df, "address_id", "neighborhoods") == [
        ("1 Elm St-Town-Shire-1", "N1|null")
    ]
    assert collect_sorted_tuples(
        staged(spark, tables.PROPERTIES, FULL_LISTING), "is_new_construction"
    ) == [(False,)]


@pytest.mark.parametrize("entity", tables.TABLES, ids=lambda entity: entity.name)
def test_loading_agentless_listings_is_opt_in(spark, entity):
    agentless_listings = [
        {**FULL_LISTING, "agents": None},
        {**FULL_LISTING, "agents": []},
    ]
    assert staged(spark, entity, *agentless_listings).isEmpty()
    assert staged(
        spark, tables.include_agentless_listings(entity), *agentless_listings
    ).count() == int(entity is not tables.AGENTS)


def test_incomplete_address_produces_foreign_key_but_no_address_row(spark):
    records = [
        make_listing(address={"line": "1 Elm St", "city": "Town"}),
        make_listing(property_id="P2"),
    ]
    assert collect_sorted_tuples(
        staged(spark, tables.PROPERTIES, *records), "address_id"
    ) == [("",), ("1 Elm St-Town",)]
    assert staged(spark, tables.ADDRESSES, *records).isEmpty()


def test_upsert_overwrites_row_on_status_change_and_inserts_on_price_change(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), [tables.OFFICES, tables.PROPERTIES])
    phones_only_office = {"phones": []}
    for record in (
        make_listing(
            price=100, beds=3, prop_status="for_sale", office=phones_only_office
        ),
        make_listing(
            price=100,
            prop_status="sold",
            last_update="2020-01-01",
            office=phones_only_office,
        ),
        make_listing(price=90, beds=3_000_000_000, prop_status="for_sale"),
    ):
        warehouse.load(make_listings_df(spark, record), NUMBERED_LISTINGS.precedence())
    stored_tables = warehouse.read()
    assert collect_sorted_tuples(
        stored_tables["properties"], "price", "prop_status", "beds"
    ) == [(100, "sold", None), (90, "for_sale", None)]
    assert collect_sorted_tuples(stored_tables["offices"]) == [(None,) * 6]


def test_load_creates_only_nonempty_tables_and_merges_later_batches(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), [tables.AGENTS, tables.MLS])
    database = f"test_{uuid.uuid4().hex}"
    for agent_id in "A1", "A2":
        warehouse.load(
            make_listings_df(
                spark, make_listing(agents=[{"id": agent_id, "name": ""}])
            ),
            "record_id",
        )
        warehouse.register(database)
    report_df = catalog_report(spark, database, warehouse.entities)
    assert collect_sorted_tuples(report_df) == [
        ("agents", True, 2, 0, 5),
        ("mls", False, 0, 0, 0),
    ]


def test_finish_load_resumes_after_partial_failure(spark, tmp_path):
    listings_df = make_listings_df(spark, FULL_LISTING).repartition(2)
    precedence = NUMBERED_LISTINGS.precedence()
    failing_exprs = {
        **tables.NEIGHBORHOODS.derived,
        "level": "coalesce(item.level, raise_error('power cut'))",
    }
    failing_entities = [
        replace(t, derived=failing_exprs) if t is tables.NEIGHBORHOODS else t
        for t in tables.TABLES
    ]
    with pytest.raises(Exception, match="power cut"):
        Warehouse(spark, str(tmp_path / "stopped"), failing_entities).load(
            listings_df, precedence
        )

    resumed = Warehouse(spark, str(tmp_path / "stopped"))
    uninterrupted = Warehouse(spark, str(tmp_path / "whole"))
    expected = [
        (entity.name, int(index < 4), 1, 0)
        for index, entity in enumerate(tables.TABLES)
    ]
    assert collect_sorted_tuples(
        finish_load(resumed, listings_df, precedence)
    ) == sorted(expected)
    uninterrupted.load(listings_df, precedence)
    assert_same_warehouse(resumed, uninterrupted)


def test_curation_preserves_metadata_unknown_fields_and_top_level_arrays(spark, zones):
    curated, quarantine = zones
    new_record = {"last_update": "2024-04-01T00:00:01Z", "unknown": {"a": None}}
    old_record = {"last_update": "2024-04-01"}
    bodies = [
        envelope(old_record, new_record, {"last_update": "junk"}, 7),
        json.dumps([new_record]),
        envelope(old_record),
        '{"properties":[',
        "{}",
    ]
    curate(
        make_pages_df(spark, *bodies),
        curated,
        quarantine,
        fixed_cutoff(datetime(2024, 4, 1)),
    )

    envelope_page, array_page = (
        json.loads(body)
        for _, body in collect_sorted_tuples(curated.read(), "response_id", "body")
    )
    expected_record = {**new_record, "fingerprint": array_page[0]["fingerprint"]}
    assert (envelope_page, array_page) == (
        {"meta": {"returned_rows": 4}, "properties": [expected_record]},
        [expected_record],
    )
    assert collect_sorted_tuples(
        quarantine.read(), "response_id", "pos", "reason", "raw_text"
    ) == [
        (0, 2, "bad_date", '{"last_update":"junk"}'),
        (0, 3, "not_object", "7"),
        (3, -1, "not_json", '{"properties":['),
    ]


@pytest.mark.parametrize("convert_offsets", [False, True])
def test_utc_offsets_are_ignored_unless_conversion_is_enabled(
    spark, zones, convert_offsets
):
    feed_format = FeedFormat(
        "`seen.at` string", "seen.at", "rows", convert_offsets=convert_offsets
    )
    pages_df = make_pages_df(
        spark, '{"rows":[{"seen.at":"2022-04-10T23:30:00-05:00"}]}'
    )
    curate(pages_df, *zones, fixed_cutoff(datetime(2022, 4, 11)), feed_format)
    assert zones[0].read().count() == int(convert_offsets)


def test_custom_nested_feed_requires_only_format_and_entity(spark, tmp_path, zones):
    orders_format = FeedFormat(
        "id bigint, changed string, lines array<struct<sku string, amount int>>",
        "changed",
        "orders",
    )
    order_lines = Entity(
        name="order_lines",
        schema="order_id bigint, sku string, amount int",
        keys=("order_id", "sku"),
        each="lines",
        source="item",
        derived={"order_id": "id"},
        required=("sku",),
    )
    records = [
        {
            "id": 1,
            "changed": "2024-04-03",
            "lines": [{"sku": "a", "amount": 2}, {"amount": 9}],
        },
        {"id": 1, "changed": "2024-04-02", "lines": [{"sku": "a", "amount": 1}]},
        {"id": 2, "changed": "2024-03-01", "lines": [{"sku": "too old"}]},
    ]
    curated, quarantine = zones
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), [order_lines])
    curate(
        make_pages_df(spark, json.dumps({"orders": records})),
        *zones,
        fixed_cutoff(datetime(2024, 4, 1)),
        orders_format,
    )
    stage_curated(curated, warehouse, quarantine, form=orders_format)
    assert collect_sorted_tuples(warehouse.table(order_lines).read()) == [(1, "a", 2)]


def test_history_supports_as_of_queries_and_idempotent_merges(spark, tmp_path):
    history = history_table(spark, str(tmp_path))
    for day, price in (2, 100), (5, 90), (5, 90):
        record = make_listing(
            listing_id="L1", batch_date=BATCH_DATE.replace(day=day), price=price
        )
        merge_history(history, make_listings_df(spark, record))
    prices = [
        collect_sorted_tuples(
            get_state_as_of(history.read(), BATCH_DATE.replace(day=day)), "price"
        )
        for day in (1, 2, 4, 5, 30)
    ]
    assert prices == [[], [(100,)], [(100,)], [(90,)], [(90,)]]
    assert len(history.versions()) == 2


def test_feed_format_supports_additional_date_patterns(spark):
    feed_format = FeedFormat(
        "last_update string",
        "last_update",
        date_patterns=("M/d/yyyy H:mm", "d MMM yyyy"),
    )
    date_strings = [
        "2024-01-02",
        "3/10/2024 2:30",
        "5 Feb 2024",
        "2/30/2024 0:00",
        "5 Feb 2024 or so",
        "",
        None,
    ]
    listings_df = make_listings_df(
        spark, *(make_listing(last_update=text) for text in date_strings)
    )
    expected = [
        datetime(2024, 1, 2),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 2, 5),
        None,
        None,
        None,
        None,
    ]
    assert [
        timestamp
        for _, timestamp in collect_sorted_tuples(
            listings_df.select("record_id", feed_format.typed_time())
        )
    ] == expected


def test_change_feed_matches_diff_of_tables_before_and_after_load(spark, data_dir):
    expected = []
    for entity in tables.TABLES:
        old_rows_by_key = {
            tuple(row[key] for key in entity.keys): row
            for row in read_table_rows(data_dir, f"staged_{entity.name}")
        }
        for row in query_duckdb(data_dir, load_statement(f"load_{entity.name}")):
            key = {name: row[name] for name in entity.keys}
            old_row = old_rows_by_key.get(tuple(key.values()))
            if old_row != row:
                changed_columns = old_row and ",".join(
                    name for name in entity.columns if old_row[name] != row[name]
                )
                change = {
                    "change": "update" if old_row else "insert",
                    "changed_columns": changed_columns,
                }
                expected.append({"table_name": entity.name, "row_key": key, **change})
    actual = collect_dicts(load_change_feed(spark, data_dir))
    assert_same_rows(
        [{**row, "row_key": json.loads(row["row_key"])} for row in actual], expected
    )


def test_strict_mode_raises_on_invalid_date_before_writing(spark, tmp_path, zones):
    invalid_listing = make_listing(last_update="junk")
    with pytest.raises(ValueError, match="bad_date"):
        curate(
            make_pages_df(spark, envelope(make_listing(), invalid_listing)),
            *zones,
            fixed_cutoff(None),
            strict=True,
        )
    listings_df = make_listings_df(spark, make_listing(), invalid_listing)
    with pytest.raises(ValueError, match="junk"):
        filter_changed_records(
            listings_df,
            NUMBERED_LISTINGS,
            fixed_cutoff(None),
            str(tmp_path / "bad"),
            strict=True,
        )
    assert not list(tmp_path.iterdir())

    assert (
        filter_changed_records(
            listings_df, NUMBERED_LISTINGS, fixed_cutoff(None), str(tmp_path / "bad")
        ).count()
        == 1
    )
    assert collect_sorted_tuples(
        spark.read.json(str(tmp_path / "bad")), "record_id", "reason"
    ) == [(1, "bad_date")]


def test_every_element_is_either_accepted_or_quarantined(spark, tmp_path, zones):
    accepted = record_zone(spark, str(tmp_path / "accepted"))
    quarantine = zones[1]
    page = envelope(
        make_listing(), make_listing(price="n/a"), None, make_listing(garage=2)
    )
    separate_malformed(make_pages_df(spark, page), accepted, quarantine, PAGED_LISTINGS)
    assert [
        json.loads(text)
        for _, text in collect_sorted_tuples(accepted.read(), "pos", "record")
    ] == [make_listing(), make_listing(garage=2)]
    assert collect_sorted_tuples(quarantine.read(), "pos", "reason") == [
        (1, "wrong_type"),
        (2, "not_object"),
    ]


def test_archive_round_trip_is_lossless(spark, awkward_dir, zones):
    batch_df = read_listings(spark, awkward_dir).where(
        "batch_date = '2024-01-02' AND feed = 'list-for-sale'"
    )
    edge_case_listing = make_listing(
        record_id=2**62, batch_date=date(2024, 1, 2), address={"lat": float("nan")}
    )
    batch_df = batch_df.union(make_listings_df(spark, edge_case_listing))
    archive_listings(batch_df, zones[0])
    assert_same_rows(
        read_batch(zones[0], date(2024, 1, 2), "list-for-sale").select(
            batch_df.columns
        ),
        batch_df,
    )


def test_incremental_staging_matches_bulk_staging(spark, awkward_dir, tmp_path, zones):
    curated, quarantine = zones
    dates = [date(2024, 1, 1), date(2024, 1, 2)]
    archive_listings(read_listings(spark, awkward_dir), curated)
    incremental, bulk = (
        Warehouse(spark, str(tmp_path / name)) for name in ("stepwise", "at_once")
    )
    for warehouse, batch_dates in (
        (incremental, dates[:1]),
        (incremental, dates[1:]),
        (bulk, dates),
    ):
        stage_curated(
            curated, warehouse, quarantine, batch_dates, form=NUMBERED_LISTINGS
        )
    assert_same_warehouse(incremental, bulk)


def test_daily_loads_with_rerun_match_single_backfill(spark, awkward_dir, tmp_path):
    requests_df, responses_df, runs_df = read_tables(
        spark, awkward_dir, "feed_requests", "feed_responses", "load_runs"
    )
    inputs = with_recorded_responses(requests_df, responses_df), REPLAY_FETCHER, runs_df
    daily_paths = StoragePaths.under(str(tmp_path / "daily"))
    backfill_paths = StoragePaths.under(str(tmp_path / "at_once"))
    for batch_date in [*PAGE_DATES, PAGE_DATES[-1]]:
        run_daily_load(batch_date, None, daily_paths, *inputs)
    run_daily_load(PAGE_DATES, None, backfill_paths, *inputs)

    assert_same_warehouse(
        Warehouse(spark, daily_paths.warehouse),
        Warehouse(spark, backfill_paths.warehouse),
    )
    fetch_log_df = fetch_log(spark, daily_paths.fetch_log).read()
    assert (
        fetch_log_df.count() == requests_df.count()
        and not fetch_log_df.where("NOT landed").isEmpty()
    )


def test_daily_load_is_noop_for_empty_date_or_feed(spark, awkward_dir, tmp_path):
    requests_df, responses_df, runs_df = read_tables(
        spark, awkward_dir, "feed_requests", "feed_responses", "load_runs"
    )
    paths = StoragePaths.under(str(tmp_path))
    merges = run_daily_load(
        BATCH_DATE,
        ["no-such-feed"],
        paths,
        with_recorded_responses(requests_df, responses_df),
        REPLAY_FETCHER,
        runs_df,
    )
    assert not any(merge.version for merge in merges.values())
    assert not Path(paths.warehouse).exists() and not list(tmp_path.rglob("*.gz"))
