"""Test exactly-once output when a stream crashes after writing but before committing its checkpoint."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from homestage.model.tables import AGENTS, PROPERTIES
from homestage.plans.warehouse import Warehouse
from homestage.sources.datasets import SCHEMAS
from homestage.sources.tables import KeyedTable
from homestage.sources.zones import curated_zone, raw_zone
from homestage.streaming import alerts, ingest, monitor, summaries
from homestage.streaming.runs import Inbox, run_available_now
from tests.support.frames import (
    BATCH_DATE,
    envelope,
    frame,
    make_listing,
    make_listings_df,
    make_pages_df,
    collect_sorted_tuples,
)

LATER_BATCH_DATE = BATCH_DATE + timedelta(30)
MINUTE = timedelta(minutes=1)


@pytest.fixture
def folder(tmp_path):
    return lambda name: str(tmp_path / name)


@pytest.fixture
def crash_and_restart(monkeypatch):
    """Return a runner that crashes a job right after it commits to the given table, then restarts it."""

    def run(build_query, table: KeyedTable):
        original_mark_committed = KeyedTable.mark_committed

        def commit_then_crash(self, version):
            original_mark_committed(self, version)
            if self.path == table.path:
                raise RuntimeError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="power cut"
        ):
            patch.setattr(KeyedTable, "mark_committed", commit_then_crash)
            run_available_now(build_query())
        run_available_now(build_query())

    return run


@pytest.fixture
def stream_two_days(spark, folder, crash_and_restart):
    """Return a runner that streams two days of listings, crashing and restarting on the second."""

    def run(build_query, table, first_batch: list[dict], later_batch: list[dict]):
        inbox = Inbox(spark, folder("inbox"), SCHEMAS["listings"])
        listings_df = make_listings_df(
            spark,
            *first_batch,
            *({"batch_date": LATER_BATCH_DATE, **record} for record in later_batch),
        ).coalesce(1)
        inbox.deliver(listings_df.where(f"record_id < {len(first_batch)}"))
        run_available_now(build_query(inbox.stream(), folder("checkpoint")))
        inbox.deliver(listings_df.where(f"record_id >= {len(first_batch)}"))
        crash_and_restart(
            lambda: build_query(inbox.stream(), folder("checkpoint")), table
        )

    return run


def make_priced_listing(price: int, last_update: str, **fields) -> dict:
    return make_listing(listing_id="L1", price=price, last_update=last_update, **fields)


def test_keeps_latest_version_and_counts_deliveries_once(
    spark, folder, stream_two_days
):
    table = summaries.latest_versions_table(spark, folder("table"))
    first_batch = [make_priced_listing(100, "2024-03-30")]
    later_batch = [
        make_priced_listing(90, "2024-03-01"),
        make_priced_listing(80, "junk"),
    ]
    stream_two_days(
        lambda stream, checkpoint: summaries.track_latest_versions(
            stream, table, checkpoint
        ),
        table,
        first_batch,
        later_batch,
    )
    assert collect_sorted_tuples(table.read(), "price", "deliveries") == [(100, 3)]


def test_late_updates_are_counted_separately_and_once(spark, folder, stream_two_days):
    table = summaries.daily_updates_table(spark, folder("table"))
    first_batch = [make_priced_listing(100, "2024-03-29")]
    later_batch = [make_priced_listing(200, "2024-03-29")]
    stream_two_days(
        lambda stream, checkpoint: summaries.count_daily_updates(
            stream, table, checkpoint
        ),
        table,
        first_batch,
        later_batch,
    )
    assert collect_sorted_tuples(
        table.read(), "day", "on_time", "late", "max_price"
    ) == [(date(2024, 3, 29), 1, 1, 100)]


def test_gap_over_thirty_days_starts_new_session(spark, folder, stream_two_days):
    table = summaries.sessions_table(spark, folder("table"))
    last_date = LATER_BATCH_DATE + timedelta(31)
    first_batch = [make_listing()]
    later_batch = [make_listing(), make_listing(batch_date=last_date)]
    stream_two_days(
        lambda stream, checkpoint: summaries.track_sessions(stream, table, checkpoint),
        table,
        first_batch,
        later_batch,
    )
    assert collect_sorted_tuples(
        table.read(), "first_batch", "last_batch", "deliveries"
    ) == [(BATCH_DATE, LATER_BATCH_DATE, 2), (last_date, last_date, 1)]


@pytest.mark.parametrize("dies_after", ["alerts", "prices"])
def test_each_price_change_emits_one_alert(spark, folder, stream_two_days, dies_after):
    price_alerts = alerts.price_alerts_table(spark, folder("alerts"))
    last_prices = alerts.last_prices_table(spark, folder("prices"))
    stream_two_days(
        lambda stream, checkpoint: alerts.alert_price_changes(
            stream, price_alerts, last_prices, checkpoint
        ),
        price_alerts if dies_after == "alerts" else last_prices,
        [make_priced_listing(100, "2024-03-30")],
        [
            make_priced_listing(500, "2024-03-01"),
            make_priced_listing(95, "2024-04-21"),
            make_priced_listing(90, "2024-04-20"),
        ],
    )
    assert collect_sorted_tuples(
        price_alerts.read(), "old_price", "new_price", "direction"
    ) == [(100, 90, "cut"), (90, 95, "raise")]


def test_each_new_property_is_announced_once(spark, folder, stream_two_days):
    table = alerts.announcements_table(spark, folder("table"))
    properties_df = frame(spark, "property_id string", [("old",)])
    agents_df = frame(spark, "agent_id string, name string", [("A1", "Al")])
    stream_two_days(
        lambda stream, checkpoint: alerts.announce_new_properties(
            stream, properties_df, agents_df, table, checkpoint
        ),
        table,
        [make_listing(), make_listing(property_id="old")],
        [make_listing(), make_listing(property_id="P2", agents=[])],
    )
    assert collect_sorted_tuples(
        table.read(), "property_id", "record_id", "staged_agent_name"
    ) == [("P1", 0, "Al"), ("P2", 3, None)]


@pytest.mark.parametrize("dies_after", ["outcomes", "early"])
def test_matches_early_and_late_arriving_responses_to_requests(
    spark, folder, crash_and_restart, dies_after
):
    outcomes = monitor.outcomes_table(spark, folder("outcomes"))
    early_responses = monitor.early_responses_table(spark, folder("early"))
    request_inbox, response_inbox = (
        Inbox(spark, folder(name), SCHEMAS[name])
        for name in ("feed_requests", "feed_responses")
    )
    queued_at = datetime(2024, 4, 1, 2)

    def deliver(request_ids, response_specs):
        requests = [
            {"request_id": request_id, "batch_date": BATCH_DATE, "queued_at": queued_at}
            for request_id in request_ids
        ]
        responses = [
            {
                "response_id": response_id,
                "request_id": request_id,
                "status": 200,
                "received_at": queued_at + delay_minutes * MINUTE,
            }
            for response_id, request_id, delay_minutes in response_specs
        ]
        request_inbox.deliver(frame(spark, request_inbox.schema, requests))
        response_inbox.deliver(frame(spark, response_inbox.schema, responses))

    def build_query():
        return monitor.monitor_fetches(
            request_inbox.stream(),
            response_inbox.stream(),
            outcomes,
            early_responses,
            folder("checkpoint"),
        )

    deliver([1, 2], [(10, 1, 9), (11, 3, 10), (12, 9, 0)])
    run_available_now(build_query())
    deliver([3], [(13, 1, 5), (14, 2, 11)])
    crash_and_restart(
        build_query, outcomes if dies_after == "outcomes" else early_responses
    )
    expected = [(1, True, 13), (2, False, None), (3, True, 11)]
    assert (
        collect_sorted_tuples(outcomes.read(), "request_id", "served", "response_id")
        == expected
    )
    assert collect_sorted_tuples(early_responses.read(), "response_id") == [(12,)]


def test_ingest_processes_each_file_and_rejected_record_once(
    spark, folder, crash_and_restart
):
    raw = raw_zone(spark, folder("raw"))
    warehouse = Warehouse(spark, folder("warehouse"), [AGENTS, PROPERTIES])
    quarantine = ingest.quarantine_table(spark, folder("quarantine"))
    properties = warehouse.table(PROPERTIES)

    def build_query():
        return ingest.ingest_pages(raw, warehouse, quarantine, folder("checkpoint"))

    raw.write(make_pages_df(spark, envelope(make_listing(prop_status="for_sale"))))
    run_available_now(build_query())
    # Corrupt the processed file so that any run that rereads it fails.
    for processed_file in Path(raw.root).rglob("part-*.gz"):
        processed_file.write_bytes(b"no longer gzip")
    page_df = make_pages_df(
        spark,
        envelope(make_listing(prop_status="sold", last_update="1999-01-01"), 7),
        day=LATER_BATCH_DATE,
        first_id=1,
    )
    raw.write(page_df.union(page_df))
    crash_and_restart(build_query, warehouse.table(AGENTS))
    assert collect_sorted_tuples(properties.read(), "prop_status") == [("sold",)]
    assert collect_sorted_tuples(quarantine.read(), "response_id", "pos", "reason") == [
        (1, 1, "not_object")
    ]

    versions_before = properties.versions()
    run_available_now(build_query())
    assert properties.versions() == versions_before


def test_backlog_is_merged_by_date_and_keeps_latest_records(spark, folder):
    raw = raw_zone(spark, folder("raw zone"))
    warehouse = Warehouse(spark, folder("warehouse"), [PROPERTIES])
    first_body = envelope(
        make_listing(prop_status="for_sale"),
        make_listing(property_id="P2", prop_status="for_rent"),
    )
    latest_body, stale_body = (
        envelope(make_listing(prop_status=s, last_update=t))
        for s, t in [("sold", "2001-01-01"), ("x", "")]
    )
    raw.write(
        make_pages_df(
            spark, latest_body, day=LATER_BATCH_DATE, feed="list sold%", first_id=1
        )
    )
    raw.write(
        make_pages_df(spark, first_body).union(
            make_pages_df(spark, stale_body, day=LATER_BATCH_DATE, first_id=2)
        )
    )
    quarantine = ingest.quarantine_table(spark, folder("quarantine"))
    run_available_now(
        ingest.ingest_pages(
            raw, warehouse, quarantine, folder("checkpoint"), dates_per_load=1
        )
    )
    properties = warehouse.table(PROPERTIES)
    assert len(properties.versions()) == 2 and collect_sorted_tuples(
        properties.read(), "prop_status"
    ) == [("for_rent",), ("sold",)]


@pytest.mark.parametrize("dies_after", ["quarantine", "seen"])
def test_each_distinct_record_is_curated_once(
    spark, folder, crash_and_restart, dies_after
):
    raw = raw_zone(spark, folder("raw"))
    curated = curated_zone(spark, folder("curated"))
    seen_hashes = ingest.seen_hashes_table(spark, folder("seen"))
    quarantine = ingest.quarantine_table(spark, folder("bad"))

    def build_query():
        return ingest.curate_distinct(
            raw.read_stream(), curated, seen_hashes, quarantine, folder("checkpoint")
        )

    raw.write(
        make_pages_df(spark, envelope(make_listing(rank=1), make_listing(rank=2)))
    )
    run_available_now(build_query())
    later_body = envelope(
        make_listing(page_no=9),
        make_listing(extra={"rank": 1}),
        make_listing(last_update=""),
    )
    raw.write(make_pages_df(spark, later_body, day=LATER_BATCH_DATE, first_id=1))
    crash_and_restart(
        build_query, quarantine if dies_after == "quarantine" else seen_hashes
    )
    assert collect_sorted_tuples(curated.read(), "batch_date") == [
        (BATCH_DATE,),
        (LATER_BATCH_DATE,),
    ]
    assert all(
        '"fingerprint":' in body
        for (body,) in collect_sorted_tuples(curated.read(), "body")
    )
    assert collect_sorted_tuples(quarantine.read(), "reason") == [("bad_date",)]
