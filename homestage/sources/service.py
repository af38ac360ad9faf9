"""Call the listing service from the executors, with retries."""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from http.client import HTTPException
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, min_by, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

HTTP_OK = 200
MAX_ATTEMPTS = 5

OUTCOME_SCHEMA = """
    request_id bigint, batch_date date, feed string, calls int, landed boolean, last_status int,
    response_id bigint, body string, error string
"""
_PAGES_IN_MEMORY = 64


class ServiceRequest(NamedTuple):
    """A single attempt to fetch a page. ``context`` comes from the request's optional ``context`` column."""

    feed: str
    city: str
    state_code: str
    offset: int
    limit: int
    headers: Mapping[str, str]
    attempt: int
    context: Any = None


class ServiceResponse(NamedTuple):
    """The result of a call. ``status`` is None if no response arrived; ``response_id`` defaults to the request ID."""

    status: int | None
    body: str | None = None
    response_id: int | None = None


Service = Callable[[ServiceRequest], ServiceResponse]


@dataclass(frozen=True)
class HttpService:
    """HTTP client for the live service: ``GET <base_url>/<feed>?city=...&state_code=...&offset=...&limit=...``.

    Attributes:
        parameters: Additional query parameters for every call, such as a sort order.
    """

    base_url: str
    parameters: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30.0
    open_url: Callable = urllib.request.urlopen

    def __call__(self, call: ServiceRequest) -> ServiceResponse:
        query = {
            "city": call.city,
            "state_code": call.state_code,
            "offset": call.offset,
            "limit": call.limit,
        }
        endpoint = (
            f"{self.base_url.rstrip('/')}/{urllib.parse.quote(call.feed, safe='')}"
        )
        request = urllib.request.Request(
            f"{endpoint}?{urllib.parse.urlencode({**query, **self.parameters})}",
            headers=dict(call.headers),
        )
        try:
            response = self.open_url(request, timeout=self.timeout_seconds)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return ServiceResponse(
                response.status, response.read().decode("utf-8", errors="replace")
            )


def with_recorded_responses(
    requests: DataFrame,
    call_log: DataFrame,
    max_calls: int = MAX_ATTEMPTS,
    keys: Sequence[str] = ("request_id",),
) -> DataFrame:
    """Attach the logged responses for each request's first ``max_calls`` attempts, for use by ``recorded_service``."""
    response = struct("status", "body", "response_id")
    responses_by_attempt = [
        min_by(response, when(col("attempt") == attempt, col("response_id")))
        for attempt in range(1, max_calls + 1)
    ]
    recorded_responses = call_log.groupBy(*keys).agg(
        array(*responses_by_attempt).alias("context")
    )
    # Force a sort-merge join: bodies compress so well that Spark would underestimate this side and broadcast it.
    return requests.join(recorded_responses.hint("merge"), list(keys), "left")


def recorded_service(call: ServiceRequest) -> ServiceResponse:
    """Return the logged response for this attempt, so past days can be replayed offline."""
    logged_response = dict(enumerate(call.context or (), start=1)).get(call.attempt)
    return (
        ServiceResponse(**logged_response)
        if logged_response
        else ServiceResponse(None, "no answer was logged")
    )


@dataclass(frozen=True)
class Fetcher:
    """Fetches pages from a pluggable service.

    Attributes:
        service: Handles a single call. It is sent to the executors, so it must be picklable.
        headers: Headers sent with every call, such as an API key.
        max_calls: Maximum number of attempts per request.
        first_wait_seconds: Backoff before the first retry. It doubles with each further retry.
        tasks: Number of tasks that call the service. If None, the input partitioning is kept.
        requests_per_task: Concurrent requests per task, so that waiting on one doesn't leave the core idle.
    """

    service: Service
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_calls: int = MAX_ATTEMPTS
    first_wait_seconds: float = 1.0
    tasks: int | None = None
    requests_per_task: int = 1
    sleep: Callable[[float], None] = time.sleep

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Return one outcome row per request. A failed request gets an ``error`` and doesn't stop the others."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(OUTCOME_SCHEMA))

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(self.requests_per_task) as pool:
                for batch in batches:
                    for start in range(0, batch.num_rows, _PAGES_IN_MEMORY):
                        pending = batch.slice(start, _PAGES_IN_MEMORY).to_pylist()
                        yield pa.RecordBatch.from_pylist(
                            list(pool.map(self.fetch_one, pending)), arrow_schema
                        )

        partitioned_requests = (
            requests.repartition(self.tasks, "request_id") if self.tasks else requests
        )
        return partitioned_requests.mapInArrow(fetch_partition, OUTCOME_SCHEMA)

    def fetch_one(self, request: Mapping[str, Any]) -> dict[str, Any]:
        """Fetch one page, retrying with exponential backoff for up to ``max_calls`` attempts."""
        for attempt in range(1, self.max_calls + 1):
            response = self._call(request, attempt)
            if response.status == HTTP_OK or attempt == self.max_calls:
                break
            self.sleep(self.first_wait_seconds * 2 ** (attempt - 1))

        outcome = {name: request[name] for name in ("request_id", "batch_date", "feed")}
        outcome.update(
            calls=attempt,
            landed=response.status == HTTP_OK,
            last_status=response.status,
        )
        if response.status != HTTP_OK:
            return {**outcome, "error": response.body}
        response_id = (
            request["request_id"]
            if response.response_id is None
            else response.response_id
        )
        return {**outcome, "response_id": response_id, "body": response.body}

    def _call(self, request: Mapping[str, Any], attempt: int) -> ServiceResponse:
        search_args = (
            request[name]
            for name in ("feed", "city", "state_code", "page_offset", "page_limit")
        )
        try:
            return self.service(
                ServiceRequest(
                    *search_args, self.headers, attempt, request.get("context")
                )
            )
        except (OSError, HTTPException) as error:
            return ServiceResponse(None, repr(error))
