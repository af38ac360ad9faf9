"""Monitor whether the listing service responds to requests within the deadline."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from homestage.functions.columns import all_not_null
from homestage.model.deliveries import split_at_date_midpoint
from homestage.operators.dedupe import keep_first
from homestage.operators.joins import lookup, filter_by_keys, union_all
from homestage.runtime import run_concurrently, spooled, work_folder
from homestage.sources.datasets import read_tables
from homestage.sources.service import HTTP_OK
from homestage.sources.tables import KeyedTable
from homestage.streaming.runs import Inbox, run_available_now, for_each_micro_batch

RESPONSE_DEADLINE = timedelta(minutes=10)

_REQUEST_COLUMNS = ("request_id", "batch_date", "feed", "queued_at")
_RESPONSE_COLUMNS = ("request_id", "response_id", "received_at")


def outcomes_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = """
        request_id bigint, batch_date date, feed string, queued_at timestamp_ntz, served boolean,
        response_id bigint, received_at timestamp_ntz
    """
    return KeyedTable(spark, path, schema, ("request_id",))


def early_responses_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that buffers responses whose request hasn't been read yet."""
    schema = "request_id bigint, response_id bigint, received_at timestamp_ntz"
    return KeyedTable(spark, path, schema, ("response_id",))


def compute_outcome_updates(
    stored_outcomes: DataFrame, requests: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return outcomes for new requests, and for stored requests that now have a first or earlier on-time response."""
    unserved_defaults = {
        "served": lit(False),
        "response_id": lit(None),
        "received_at": lit(None),
    }
    known_requests = union_all([requests, stored_outcomes.select(*_REQUEST_COLUMNS)])
    is_on_time = col("received_at").between(
        col("queued_at"), col("queued_at") + RESPONSE_DEADLINE
    )
    served = (
        lookup(responses, known_requests, ["request_id"], "inner")
        .where(is_on_time)
        .withColumn("served", lit(True))
    )
    new_outcomes = union_all(
        [served, requests.withColumns(unserved_defaults)]
    ).withColumn("is_new", lit(True))
    candidates = union_all(
        [new_outcomes, stored_outcomes.withColumn("is_new", lit(False))]
    )
    best_outcomes = keep_first(
        candidates,
        ["request_id"],
        [~col("served"), "received_at", "response_id", "is_new"],
    )
    return best_outcomes.where("is_new")


def monitor_fetches(
    requests: DataFrame,
    responses: DataFrame,
    outcomes: KeyedTable,
    early_responses: KeyedTable,
    checkpoint_path: str,
) -> DataStreamWriter:
    """Join the request and response streams, keeping each request's earliest success within the deadline.

    A request is stored as unserved immediately and updated when its response arrives. A response that arrives
    first is buffered in a table. Unlike a watermarked join, this neither drops late data nor delays output.
    """
    successful_responses = responses.where(col("status") == HTTP_OK).select(
        *_RESPONSE_COLUMNS
    )
    event_stream = requests.select(*_REQUEST_COLUMNS).unionByName(
        successful_responses, allowMissingColumns=True
    )

    def process_batch(events: DataFrame, _batch_id: int) -> None:
        stored_outcomes = filter_by_keys(outcomes.read(), events, ["request_id"])
        new_requests = events.where(all_not_null("queued_at")).select(*_REQUEST_COLUMNS)
        pending_responses = union_all(
            [
                events.where(all_not_null("response_id")).select(*_RESPONSE_COLUMNS),
                early_responses.read(),
            ]
        ).distinct()
        with spooled(
            compute_outcome_updates(stored_outcomes, new_requests, pending_responses)
        ) as updates:
            outcomes.merge(updates)
        known_ids = union_all(
            [new_requests.select("request_id"), stored_outcomes.select("request_id")]
        )
        early_responses.replace(
            lookup(pending_responses, known_ids, ["request_id"], "left_anti")
        )

    return for_each_micro_batch(event_stream, process_batch, checkpoint_path)


def stream_fetch_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all requests and responses, with a restart, and report which requests were served within ten minutes."""
    root = work_folder(spark, "fetch-monitor")
    outcomes = outcomes_table(spark, f"{root}/outcomes")
    early_responses = early_responses_table(spark, f"{root}/early")
    requests, responses = read_tables(
        spark, data_dir, "feed_requests", "feed_responses"
    )
    requests = requests.select(*_REQUEST_COLUMNS)
    responses = responses.select(*_RESPONSE_COLUMNS, "batch_date", "status")
    request_inbox = Inbox(spark, f"{root}/requests", requests.schema)
    response_inbox = Inbox(spark, f"{root}/responses", responses.schema)

    for new_requests, new_responses in zip(
        split_at_date_midpoint(requests), split_at_date_midpoint(responses)
    ):
        run_concurrently(
            spark,
            partial(request_inbox.deliver, new_requests),
            partial(response_inbox.deliver, new_responses),
        )
        run_available_now(
            monitor_fetches(
                request_inbox.stream(),
                response_inbox.stream(),
                outcomes,
                early_responses,
                f"{root}/checkpoint",
            )
        )
    return outcomes.read().drop("queued_at")
