"""End-to-end tests for the CLI. The service and its API key are fakes."""

import gzip
import json
import uuid
from datetime import datetime, timedelta

import pytest

from homestage import cli
from homestage.jobs import all_jobs
from homestage.model.tables import PROPERTIES
from homestage.plans.daily import StoragePaths
from homestage.plans.warehouse import Warehouse
from homestage.sources.page_files import read_page_files
from homestage.sources.run_log import RunLog
from homestage.sources.service import ServiceResponse
from homestage.sources.zones import curated_zone, raw_zone
from tests.support.frames import (
    BATCH_DATE,
    envelope,
    frame,
    make_listing,
    make_pages_df,
    read_table_rows,
    collect_sorted_tuples,
)


@pytest.fixture
def homestage(spark, monkeypatch):
    """Return a function that runs the CLI with the test SparkSession."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def read_staged_ids(spark, root) -> list[str]:
    properties_df = (
        Warehouse(spark, StoragePaths.under(str(root)).warehouse)
        .table(PROPERTIES)
        .read()
    )
    return [
        property_id
        for (property_id,) in collect_sorted_tuples(properties_df, "property_id")
    ]


def test_list_prints_all_jobs_with_descriptions(homestage, capsys):
    homestage("list")
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_jobs()) and "daily_batch_load" in descriptions


def test_run_writes_job_output(spark, homestage, sample_root, tmp_path):
    data_dir = sample_root / "sf0.001"
    homestage(
        "run", "parse_update_times", "--data", data_dir, "--output", tmp_path / "times"
    )
    assert spark.read.parquet(str(tmp_path / "times")).count() == len(
        read_table_rows(data_dir, "listings")
    )


def test_daily_advances_cutoff_only_when_all_requests_succeed(
    spark, homestage, monkeypatch, tmp_path
):
    root = tmp_path / "root"
    pages_path = tmp_path / "pages.csv"
    headers_path = tmp_path / "headers.json"
    pages_path.write_text(
        "city,state_code,page_offset,page_limit\nTown,QA,0,2\nTown,QA,2,2\n"
    )
    headers_path.write_text(json.dumps({"X-Key": "made-up"}))

    def run_daily(day_offset: int, bodies_by_offset: dict[int, str]):
        def fake_service(request):
            should_succeed = (
                request.headers == {"X-Key": "made-up"}
                and request.offset in bodies_by_offset
            )
            return (
                ServiceResponse(200, bodies_by_offset[request.offset])
                if should_succeed
                else ServiceResponse(503)
            )

        monkeypatch.setattr(cli, "HttpService", lambda url, parameters: fake_service)
        source_args = [
            "--url",
            "https://listings.example",
            "--pages",
            pages_path,
            "--headers",
            headers_path,
            "--first-wait",
            0,
        ]
        homestage(
            "daily",
            "--root",
            root,
            "--dates",
            BATCH_DATE + timedelta(day_offset),
            "--feeds",
            "list-sold",
            *source_args,
        )

    with pytest.raises(SystemExit, match="1 request"):
        run_daily(0, {0: envelope(make_listing(property_id="first page"))})
    assert read_staged_ids(spark, root) == ["first page"]
    run_daily(
        1, {0: envelope(), 2: envelope(make_listing(property_id="missed before"))}
    )
    changed_listing = make_listing(property_id="changed", last_update="9999-01-01")
    run_daily(
        2,
        {
            0: envelope(make_listing(property_id="too old")),
            2: envelope(changed_listing),
        },
    )
    assert read_staged_ids(spark, root) == ["changed", "first page", "missed before"]


def test_curate_reads_single_page_files(spark, homestage, tmp_path):
    page = {
        "properties": [
            make_listing(property_id="old"),
            make_listing(property_id="new", last_update="2024-04-01T09:00:00Z"),
        ]
    }
    batch_dir = tmp_path / "dropped" / "2024-04-01"
    batch_dir.mkdir(parents=True)
    (batch_dir / "list_for_sale_2024-04-01.json.gz").write_bytes(
        gzip.compress(json.dumps(page).encode())
    )
    (batch_dir / "list-sold_2024-04-01_page2.json").write_text(
        json.dumps(page, indent=2)
    )
    (batch_dir / "list-sold_2024-04-01.json.tmp").write_text(json.dumps(page))
    # This file is deliberately corrupt. Its feed isn't requested, so it should never be opened.
    (batch_dir / "other_2024-04-01.json.gz").write_bytes(b"not gzip")

    batch_args = [
        "--dates",
        BATCH_DATE,
        BATCH_DATE + timedelta(1),
        "--cutoff",
        "2024-04-01T00:00:00",
    ]
    homestage(
        "curate", "--root", tmp_path, "--page-files", batch_dir.parent, *batch_args
    )
    curated_df = curated_zone(spark, StoragePaths.under(str(tmp_path)).curated).read()
    assert collect_sorted_tuples(curated_df, "batch_date", "feed") == [
        (BATCH_DATE, "list-for-sale"),
        (BATCH_DATE, "list-sold"),
    ]
    for (body,) in collect_sorted_tuples(curated_df, "body"):
        assert [record["property_id"] for record in json.loads(body)["properties"]] == [
            "new"
        ]
    assert read_page_files(
        spark, str(batch_dir.parent), [BATCH_DATE + timedelta(1)]
    ).isEmpty()


def test_stage_loads_only_selected_dates_and_registers_tables(
    spark, homestage, tmp_path
):
    selected_df = make_pages_df(spark, envelope(make_listing(property_id="chosen")))
    excluded_df = make_pages_df(
        spark,
        envelope(make_listing(property_id="other")),
        day=BATCH_DATE + timedelta(1),
    )
    curated_zone(spark, StoragePaths.under(str(tmp_path)).curated).write(
        selected_df.union(excluded_df)
    )
    database = f"test_{uuid.uuid4().hex}"
    homestage(
        "stage", "--root", tmp_path, "--dates", BATCH_DATE, "--database", database
    )
    assert collect_sorted_tuples(
        spark.table(f"{database}.properties"), "property_id"
    ) == [("chosen",)]


def test_ingest_loads_from_raw_zone(spark, homestage, tmp_path):
    raw_zone(spark, StoragePaths.under(str(tmp_path)).raw).write(
        make_pages_df(spark, envelope(make_listing()))
    )
    homestage("ingest", "--root", tmp_path)
    assert read_staged_ids(spark, tmp_path) == ["P1"]


def test_export_writes_to_given_path(spark, homestage, sample_root, tmp_path):
    homestage(
        "run",
        "address_neighborhood_bridge",
        "--data",
        sample_root / "sf0.001",
        "--export",
        tmp_path / "bridge",
    )
    assert not spark.read.parquet(str(tmp_path / "bridge")).isEmpty()
    with pytest.raises(SystemExit, match="exports nothing"):
        homestage(
            "run",
            "parse_update_times",
            "--data",
            tmp_path,
            "--export",
            tmp_path / "none",
        )


def test_refetch_forwards_parameters_and_deduplicates_pages(
    spark, homestage, monkeypatch, tmp_path
):
    def make_fake_service(url, parameters):
        return lambda request: (
            ServiceResponse(200, json.dumps(parameters))
            if request.offset == 0
            else ServiceResponse(503)
        )

    monkeypatch.setattr(cli, "HttpService", make_fake_service)
    raw = raw_zone(spark, str(tmp_path / "elsewhere"))
    raw.write(make_pages_df(spark, "unusable", feed="list-sold"))
    schema = "batch_date date, feed string, city string, state_code string, page_offset bigint, page_limit int"
    frame(
        spark,
        schema,
        [(BATCH_DATE, "list-sold", "Town", "QA", n, 2) for n in (0, 0, 2)],
    ).write.parquet(f"{tmp_path}/gaps")
    source_args = [
        "--url",
        "https://listings.example",
        "--parameter",
        "sort=a=b",
        "--first-wait",
        0,
    ]
    for _ in range(2):
        homestage(
            "refetch",
            "--root",
            tmp_path,
            "--raw",
            raw.root,
            "--gaps",
            tmp_path / "gaps",
            *source_args,
        )
        assert collect_sorted_tuples(raw.read(), "body") == [
            ("unusable",),
            ('{"sort": "a=b"}',),
        ]


def test_feed_with_custom_keys_is_staged_widened_and_compacted(
    spark, homestage, tmp_path
):
    records = [
        make_listing(property_id=day, changed=day, energy={"grade": "A"})
        for day in ("2020-01-01", "2030-01-01")
    ]
    raw_zone(spark, str(tmp_path / "in")).write(
        make_pages_df(spark, json.dumps({"homes": records}))
    )
    path_args = [
        "--raw",
        tmp_path / "in",
        "--curated",
        tmp_path / "kept",
        "--warehouse",
        tmp_path / "w",
    ]
    common_args = [
        "--root",
        tmp_path,
        *path_args,
        "--dates",
        BATCH_DATE,
        "--data-key",
        "homes",
        "--date-field",
        "changed",
    ]
    database = f"test_{uuid.uuid4().hex}"
    homestage("curate", *common_args, "--cutoff", "2025-01-01")
    homestage("stage", *common_args, "--database", database)
    homestage("widen", *common_args, "--column", "grade=energy.grade:string")
    homestage("compact", "--warehouse", tmp_path / "w")
    assert collect_sorted_tuples(
        spark.table(f"{database}.properties"), "property_id", "grade"
    ) == [("2030-01-01", "A")]
    with pytest.raises(ValueError, match="drops or retypes"):
        homestage("widen", *common_args, "--column", "grade=energy.grade:boolean")


def test_run_is_logged_as_failed_until_it_completes(spark, tmp_path):
    timestamps = [datetime(2024, 4, 1, hour) for hour in (1, 2)]
    run_log = RunLog(spark, str(tmp_path), clock=iter(timestamps).__next__)
    with run_log.recording([BATCH_DATE, BATCH_DATE]):
        assert collect_sorted_tuples(run_log.read()) == [
            (BATCH_DATE, timestamps[0], None, "failed")
        ]
    assert collect_sorted_tuples(run_log.read()) == [
        (BATCH_DATE, *timestamps, "success")
    ]
