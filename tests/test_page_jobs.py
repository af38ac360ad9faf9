"""Test the raw page jobs against record-by-record reference implementations in plain Python."""

from collections import Counter, defaultdict
from datetime import datetime

import pyarrow as pa

from homestage.model.tables import PROPERTIES
from homestage.plans import curation, daily, landing, records
from homestage.quality.drift import mistyped_fields, schema_drift
from homestage.quality.losses import RECORD_OUTCOMES, batch_reconciliation
from homestage.streaming.ingest import incremental_ingest, stream_curate
from tests.support import plain_pages as plain
from tests.support.frames import assert_same_rows, collect_dicts, read_table_rows
from tests.support.plain_pages import as_text, get_at_path, identity


def parse_json_column(rows: list[dict], column: str) -> list[dict]:
    """Parse a JSON column in each row so that comparisons ignore formatting."""
    return [{**row, column: identity(plain.parse(row[column]))} for row in rows]


def assert_same_grouping(labels: list, contents: list):
    assert None not in labels
    assert len(set(labels)) == len(set(contents)) == len(set(zip(labels, contents)))


def collect_sorted_by_position(df) -> list[dict]:
    return sorted(collect_dicts(df), key=lambda row: (row["response_id"], row["pos"]))


def test_raw_zone_scan(spark, data_dir):
    def build_expected_row(page):
        if page.elements is None:
            shape = "not_json" if page.value is plain.INVALID_JSON else "no_records"
        else:
            shape = "bare_array" if isinstance(page.value, list) else "envelope"
        keys = ",".join(sorted(page.value)) if isinstance(page.value, dict) else None
        count = None if page.elements is None else len(page.elements)
        return {
            "response_id": page.response_id,
            **page.batch,
            "shape": shape,
            "top_keys": keys,
            "records": count,
        }

    rows = collect_dicts(landing.raw_zone_scan(spark, data_dir))
    assert all(row.pop("source_file").endswith(".gz") for row in rows)
    assert_same_rows(rows, map(build_expected_row, plain.pages(data_dir)))


def test_unwrap_envelopes(spark, data_dir):
    expected = [
        {
            "response_id": page.response_id,
            "pos": pos,
            "kind": plain.kind(element),
            "field_count": len(element) if isinstance(element, dict) else None,
            "property_id": as_text(get_at_path(element, "property_id")),
            "record_json": identity(element),
        }
        for page, pos, element in plain.elements(data_dir)
    ]
    assert_same_rows(
        parse_json_column(
            collect_dicts(records.unwrap_envelopes(spark, data_dir)), "record_json"
        ),
        expected,
    )


def test_rewrap_envelopes(spark, data_dir):
    def build_expected_row(page, recent_records):
        is_bare_array = isinstance(page.value, list)
        returned_rows = get_at_path(page.value, "meta", "returned_rows")
        ids = [as_text(record.get("listing_id")) for record in recent_records]
        return {
            "response_id": page.response_id,
            "body": identity(
                recent_records
                if is_bare_array
                else {**page.value, "properties": recent_records}
            ),
            "bare": is_bare_array,
            "records": len(recent_records),
            "listing_ids": "|".join(
                "null" if listing_id is None else listing_id for listing_id in ids
            ),
            "returned_rows": returned_rows if type(returned_rows) is int else None,
            "sibling_keys": (
                None
                if is_bare_array
                else ",".join(sorted(set(page.value) - {"properties"}))
            ),
        }

    expected = [
        build_expected_row(page, recent_records)
        for page in plain.pages(data_dir)
        if (recent_records := page.after(datetime(2024, 4, 2)))
    ]
    assert_same_rows(
        parse_json_column(
            collect_dicts(records.rewrap_envelopes(spark, data_dir)), "body"
        ),
        expected,
    )


def test_typed_listing_scan(spark, data_dir):
    def build_expected_row(page, pos, record):
        lat = get_at_path(record, "address", "lat")
        photos = record.get("photos")
        return {
            "response_id": page.response_id,
            "pos": pos,
            **{
                name: as_text(record.get(name))
                for name in ("property_id", "last_update", "garage")
            },
            "price": record.get("price"),
            "beds": record.get("beds"),
            "city": get_at_path(record, "address", "city"),
            "lat": None if lat is None else float(lat),
            "office_advertiser_id": get_at_path(record, "office", "advertiser_id"),
            "is_pending": get_at_path(record, "client_display_flags", "is_pending"),
            "first_agent_name": get_at_path(record, "agents", 0, "name"),
            "first_tag": get_at_path(record, "photos", 0, "tags", 0, "label"),
            "photos": None if photos is None else len(photos),
        }

    valid_entries = [
        entry
        for entry in plain.records(data_dir)
        if plain.fits(entry[2], plain.listing_type(data_dir))
    ]
    assert_same_rows(
        records.typed_listing_scan(spark, data_dir),
        [build_expected_row(*entry) for entry in valid_entries],
    )


def test_quarantine_malformed(spark, data_dir):
    rejects = [
        (page, -1, "not_json", page.body)
        for page in plain.pages(data_dir)
        if page.value is plain.INVALID_JSON
    ]
    for page, pos, element in plain.elements(data_dir):
        if not isinstance(element, dict):
            rejects.append((page, pos, "not_object", identity(element)))
        elif not plain.fits(element, plain.listing_type(data_dir)):
            rejects.append((page, pos, "wrong_type", identity(element)))
    expected = [
        {
            "response_id": page.response_id,
            "pos": pos,
            **page.batch,
            "reason": reason,
            "raw_text": text,
        }
        for page, pos, reason, text in rejects
    ]
    rows = collect_dicts(records.quarantine_malformed(spark, data_dir))
    page_rows = [r for r in rows if r["pos"] < 0]
    element_rows = [r for r in rows if r["pos"] >= 0]
    assert_same_rows(page_rows + parse_json_column(element_rows, "raw_text"), expected)


def test_canonical_records(spark, data_dir):
    def has_sorted_keys(value):
        if isinstance(value, dict):
            return list(value) == sorted(value) and all(
                map(has_sorted_keys, value.values())
            )
        return not isinstance(value, list) or all(map(has_sorted_keys, value))

    rows = collect_sorted_by_position(records.canonical_records(spark, data_dir))
    originals = plain.records(data_dir)
    assert [(row["response_id"], row["pos"]) for row in rows] == [
        (p.response_id, pos) for p, pos, _ in originals
    ]
    canonical_texts, contents = [], []
    for row, (_, _, record) in zip(rows, originals):
        if plain.repeats_a_key(record):
            assert row["canonical"] is row["top_keys"] is None
            continue
        value = plain.parse(row["canonical"])
        assert identity(value) == identity(record) and has_sorted_keys(value)
        assert row["top_keys"] == ",".join(sorted(record))
        canonical_texts.append(row["canonical"])
        contents.append(identity(record))
    assert_same_grouping(canonical_texts, contents)


def test_record_fingerprints(spark, data_dir):
    entries = [
        (p.response_id, pos, identity(r))
        for p, pos, r in plain.records(data_dir)
        if not plain.repeats_a_key(r)
    ]
    positions_by_content = defaultdict(list)
    for response_id, pos, content in entries:
        positions_by_content[content].append((response_id, pos))
    expected = [
        {
            "response_id": position[0],
            "pos": position[1],
            "copies": len(positions),
            "is_first": position == min(positions),
        }
        for positions in positions_by_content.values()
        for position in positions
    ]
    rows = collect_sorted_by_position(records.record_fingerprints(spark, data_dir))
    assert_same_grouping(
        [row.pop("fingerprint") for row in rows], [content for *_, content in entries]
    )
    assert_same_rows(rows, expected)


def test_preprocess_batches(spark, data_dir):
    recent_entries = [
        (page, pos, record)
        for page in plain.pages(data_dir)
        for pos, record in enumerate(page.after(page.cutoff))
    ]
    expected = [
        {
            "response_id": page.response_id,
            "pos": pos,
            **page.batch,
            "property_id": as_text(record.get("property_id")),
            "update_time": plain.wall_time(record["last_update"]),
        }
        for page, pos, record in recent_entries
    ]
    rows = collect_sorted_by_position(curation.preprocess_batches(spark, data_dir))
    fingerprints = [row.pop("fingerprint") for row in rows]
    assert_same_rows(rows, expected)
    assert_same_grouping(
        fingerprints, [identity(record) for *_, record in recent_entries]
    )


def test_rerun_preprocess(spark, data_dir):
    expected = {}
    for cutoff in None, datetime(2024, 4, 4, 12):
        times_by_partition = defaultdict(list)
        for page in plain.pages(data_dir):
            if recent_records := page.after(cutoff):
                times_by_partition[page.batch_date, page.feed].append(
                    [plain.wall_time(r["last_update"]) for r in recent_records]
                )
        for (day, feed), times in times_by_partition.items():
            stats = {
                "pages": len(times),
                "records": sum(map(len, times)),
                "oldest_update": min(map(min, times)),
            }
            expected[day, feed] = {
                "batch_date": day,
                "feed": feed,
                **stats,
                "replaced": cutoff is not None,
            }
    assert_same_rows(curation.rerun_preprocess(spark, data_dir), expected.values())


def test_batch_reconciliation(spark, data_dir):
    def classify_element(page, element):
        if not isinstance(element, dict):
            return "not_object"
        if not (update_time := plain.wall_time(element.get("last_update"))):
            return "bad_date"
        if page.cutoff and update_time <= page.cutoff:
            return "too_old"
        if not plain.fits(element, plain.listing_type(data_dir)):
            return "wrong_type"
        return "stageable" if element.get("agents") else "no_agents"

    counts_by_batch = defaultdict(Counter)
    for page in plain.pages(data_dir):
        outcomes = [classify_element(page, element) for element in page.elements or ()]
        batch_counts = counts_by_batch[page.batch_date, page.feed]
        batch_counts.update(
            outcomes,
            pages=1,
            bad_pages=int(page.value is plain.INVALID_JSON),
            elements=len(outcomes),
        )
    expected = [
        {
            "batch_date": day,
            "feed": feed,
            **{
                name: counts[name]
                for name in ("pages", "bad_pages", "elements", *RECORD_OUTCOMES)
            },
        }
        for (day, feed), counts in counts_by_batch.items()
    ]
    assert_same_rows(batch_reconciliation(spark, data_dir), expected)


def test_schema_drift(spark, data_dir):
    def iter_fields(value, path):
        if isinstance(value, list):
            for element in value:
                yield from iter_fields(element, path)
        elif isinstance(value, dict) and path not in (
            ["sold_history"],
            ["tax_history"],
        ):
            for key, member in value.members:
                yield ".".join([*path, key]), plain.kind(member)
                yield from iter_fields(member, [*path, key])

    def is_declared(path):
        data_type = plain.listing_type(data_dir)
        for name in path.split("."):
            data_type = (
                data_type.value_type if pa.types.is_list(data_type) else data_type
            )
            if not pa.types.is_struct(data_type) or name not in data_type.names:
                return False
            data_type = data_type.field(name).type
        return True

    dates_by_field = defaultdict(list)
    for page, _, record in plain.records(data_dir):
        for field in set(iter_fields(record, [])):
            dates_by_field[field].append(page.batch_date)
    expected = [
        {
            "path": path,
            "json_type": json_type,
            "records": len(batch_dates),
            "first_batch": min(batch_dates),
            "last_batch": max(batch_dates),
            "declared": is_declared(path),
        }
        for (path, json_type), batch_dates in dates_by_field.items()
    ]
    assert_same_rows(schema_drift(spark, data_dir), expected)


def test_mistyped_fields(spark, data_dir):
    errors_by_field = defaultdict(list)
    for page, _, record in plain.records(data_dir):
        invalid_fields = [
            f.name
            for f in plain.listing_type(data_dir)
            if not plain.fits(record.get(f.name), f.type)
        ]
        for name in invalid_fields:
            errors_by_field[name].append(
                {
                    "day": page.batch_date,
                    "alone": len(invalid_fields) == 1,
                    "value": as_text(record[name]),
                }
            )
    expected = [
        {
            "field": name,
            "records": len(errors),
            "sole_cause": sum(error["alone"] for error in errors),
            "first_batch": min(error["day"] for error in errors),
            "last_batch": max(error["day"] for error in errors),
            "example": min(error["value"] for error in errors),
        }
        for name, errors in errors_by_field.items()
    ]
    assert expected
    assert_same_rows(mistyped_fields(spark, data_dir), expected)


def test_stream_curate(spark, data_dir):
    versions = defaultdict(dict)
    for record in (
        record for page in plain.pages(data_dir) for record in page.after(None)
    ):
        content = identity(
            {
                key: value
                for key, value in record.items()
                if key not in ("page_no", "rank")
            }
        )
        versions[as_text(record.get("property_id"))][content] = plain.wall_time(
            record["last_update"]
        )
    expected = [
        {
            "property_id": key,
            "versions": len(t),
            "oldest_update": min(t.values()),
            "newest_update": max(t.values()),
        }
        for key, t in versions.items()
    ]
    assert_same_rows(stream_curate(spark, data_dir), expected)


def expected_merged_properties(
    data_dir,
    existing_rows,
    incoming_entries,
    columns,
    get_extra_fields=lambda record: {},
) -> list[dict]:
    """Return the expected properties rows after upserting schema-valid records in ascending precedence order."""

    def get_precedence(entry):
        page, pos, record = entry
        update_time = plain.wall_time(record.get("last_update"))
        return (
            page.batch_date,
            update_time is not None,
            update_time or datetime.min,
            page.response_id,
            pos,
        )

    rows = list(existing_rows)
    for _, _, record in sorted(incoming_entries, key=get_precedence):
        if not plain.fits(record, plain.listing_type(data_dir)):
            continue
        address_parts = [
            get_at_path(record, "address", part)
            for part in ("line", "city", "county", "postal_code")
        ]
        text_fields = (
            "property_id",
            "list_date",
            "price_reduced_date",
            "prop_status",
            "last_update",
        )
        row = {
            **{name: as_text(record.get(name)) for name in text_fields},
            "office_id": get_at_path(record, "office", "id"),
            "mls_id": get_at_path(record, "mls", "id"),
            "address_id": "-".join(part for part in address_parts if part is not None),
            "price": record.get("price"),
            "beds": (
                record.get("beds") if abs(record.get("beds") or 0) < 2**31 else None
            ),
            **get_extra_fields(record),
        }
        rows += [
            {**row, "agent_id": get_at_path(agent, "id")}
            for agent in record.get("agents") or ()
        ]
    rows_by_key = {tuple(row[key] for key in PROPERTIES.keys): row for row in rows}
    return [{name: row[name] for name in columns} for row in rows_by_key.values()]


def test_incremental_ingest(spark, data_dir):
    result = incremental_ingest(spark, data_dir)
    assert_same_rows(
        result,
        expected_merged_properties(
            data_dir, [], plain.records(data_dir), result.columns
        ),
    )


def test_daily_batch_load(spark, data_dir):
    response_log = sorted(
        read_table_rows(data_dir, "feed_responses"), key=lambda row: -row["response_id"]
    )
    responses_by_attempt = {
        (row["request_id"], row["attempt"]): row for row in response_log
    }
    landed_ids = set()
    for request in read_table_rows(data_dir, "feed_requests"):
        responses = (
            responses_by_attempt.get((request["request_id"], attempt))
            for attempt in range(1, 6)
        )
        landed_ids.add(
            next(
                (
                    resp["response_id"]
                    for resp in responses
                    if resp and resp["status"] == 200
                ),
                None,
            )
        )
    curated = [
        (page, pos, {**record, "fingerprint": 0})
        for page in plain.pages(data_dir)
        if page.response_id in landed_ids
        for pos, record in enumerate(page.after(page.cutoff))
    ]
    result = daily.daily_batch_load(spark, data_dir)
    existing_rows = read_table_rows(data_dir, "staged_properties")
    assert_same_rows(
        result,
        expected_merged_properties(data_dir, existing_rows, curated, result.columns),
    )
