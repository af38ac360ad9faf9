"""Test fetch retries, backoff and failure reporting. All services and credentials are fake."""

import io
import threading
import urllib.error
from urllib.response import addinfourl

from homestage.sources.datasets import SCHEMAS
from homestage.sources.service import ServiceResponse, Fetcher, HttpService
from tests.support.frames import BATCH_DATE, frame, collect_sorted_tuples

REQUEST = {
    "request_id": 7,
    "batch_date": BATCH_DATE,
    "feed": "list-sold",
    "city": "São Town",
    "state_code": "QA",
    "page_offset": 20,
    "page_limit": 10,
}


def make_scripted_responder(*statuses):
    return lambda call: ServiceResponse(
        statuses[call.attempt - 1], f"answer {call.attempt}"
    )


def test_retries_stop_at_first_success():
    delays = []
    outcome = Fetcher(
        make_scripted_responder(503, None, 200), sleep=delays.append
    ).fetch_one(REQUEST)
    assert (
        outcome["calls"],
        outcome["landed"],
        outcome["body"],
        outcome["response_id"],
    ) == (3, True, "answer 3", 7)
    assert delays == [1, 2]


def test_backoff_doubles_until_retries_are_exhausted():
    delays = []
    outcome = Fetcher(
        make_scripted_responder(*[429] * 5, 200),
        first_wait_seconds=0.5,
        sleep=delays.append,
    ).fetch_one(REQUEST)
    assert (outcome["calls"], outcome["landed"], outcome["last_status"]) == (
        5,
        False,
        429,
    )
    assert "body" not in outcome and outcome["error"] == "answer 5"
    assert delays == [0.5, 1, 2, 4]


def test_http_service_sends_query_and_handles_http_errors_and_timeouts():
    sent_requests = []

    def open_url(request, timeout):
        sent_requests.append(request)
        if len(sent_requests) == 1:
            raise TimeoutError
        if len(sent_requests) == 2:
            raise urllib.error.HTTPError(
                request.full_url, 429, "slow down", {}, io.BytesIO(b"later")
            )
        return addinfourl(io.BytesIO('["é"]'.encode()), {}, request.full_url, 200)

    service = HttpService("https://listings.example/v2/", open_url=open_url)
    outcome = Fetcher(service, {"X-Key": "made-up"}, first_wait_seconds=0).fetch_one(
        REQUEST
    )
    assert (outcome["calls"], outcome["body"]) == (3, '["é"]')
    query_string = "city=S%C3%A3o+Town&state_code=QA&offset=20&limit=10"
    assert (
        sent_requests[0].full_url
        == f"https://listings.example/v2/list-sold?{query_string}"
    )
    assert (sent_requests[0].get_method(), sent_requests[0].get_header("X-key")) == (
        "GET",
        "made-up",
    )


def test_http_service_appends_configured_query_parameters():
    def echo_url(request, timeout):
        return addinfourl(
            io.BytesIO(request.full_url.encode()), {}, request.full_url, 200
        )

    service = HttpService(
        "https://listings.example", {"sort": "newest"}, open_url=echo_url
    )
    assert Fetcher(service).fetch_one(REQUEST)["body"].endswith("&limit=10&sort=newest")


def test_fetcher_repr_omits_headers():
    assert "made-up" not in repr(
        Fetcher(make_scripted_responder(200), {"X-Key": "made-up"})
    )


def test_failed_request_does_not_affect_other_requests(spark):
    def service(call):
        if call.offset == 1:
            raise ConnectionResetError("gone")
        return ServiceResponse(200, f"page at {call.offset}")

    rows = [{**REQUEST, "request_id": i, "page_offset": i} for i in range(3)]
    outcomes_df = Fetcher(service, first_wait_seconds=0, tasks=2).fetch(
        frame(spark, SCHEMAS["feed_requests"], rows)
    )
    assert collect_sorted_tuples(outcomes_df, "request_id", "calls", "body") == [
        (0, 1, "page at 0"),
        (1, 5, None),
        (2, 1, "page at 2"),
    ]


def test_single_task_sends_concurrent_requests(spark):
    barriers = {}

    def service(call):
        barriers.setdefault("all calls", threading.Barrier(3)).wait(timeout=20)
        return ServiceResponse(200, f"page at {call.offset}")

    rows = [{**REQUEST, "request_id": i, "page_offset": i} for i in range(3)]
    outcomes_df = Fetcher(service, tasks=1, requests_per_task=3).fetch(
        frame(spark, SCHEMAS["feed_requests"], rows)
    )
    assert collect_sorted_tuples(outcomes_df, "request_id", "body") == [
        (i, f"page at {i}") for i in range(3)
    ]
