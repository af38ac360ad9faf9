"""Test reports with no exact SQL equivalent against brute-force results and their error bounds."""

import json
import math
from collections import Counter, defaultdict
from itertools import pairwise, permutations

import numpy as np
import pytest
from pyspark.sql.functions import col

from homestage.reports import estimates
from homestage.reports.brokers import agent_network_rank
from homestage.reports.exports import property_documents
from homestage.reports.histories import fit_price_index, repeat_sales_index
from tests.support import plain_pages as plain
from tests.support.frames import (
    assert_same_rows,
    make_listing,
    make_listings_df,
    collect_dicts,
    query_duckdb,
    read_table_rows,
)


def assert_counts_are_close(actual: list[dict], expected: list[dict], keys: list[str]):
    actual_by_key = {tuple(row[key] for key in keys): row for row in actual}
    assert len(actual_by_key) == len(actual) == len(expected)
    for exact in expected:
        row = actual_by_key[tuple(exact[key] for key in keys)]
        assert row["records"] == exact["records"]
        for column in set(exact) - set(keys):
            assert abs(row[column] - exact[column]) <= min(
                exact[column], max(2, 0.05 * exact[column])
            )


def test_property_documents(spark, data_dir):
    agent_names = {
        row["agent_id"]: row["name"]
        for row in read_table_rows(data_dir, "staged_agents")
    }
    property_rows = defaultdict(list)
    photos = defaultdict(list)
    for row in read_table_rows(data_dir, "staged_properties"):
        property_rows[row["property_id"]].append(row)
    for photo in sorted(
        read_table_rows(data_dir, "staged_photos"), key=lambda photo: photo["href"]
    ):
        photos[photo["property_id"]].append(
            {"href": photo["href"], "tag": photo["tag"]}
        )

    def build_expected_row(key):
        prices, agent_ids = (
            sorted({row[column] for row in property_rows[key]} - {None})
            for column in ("price", "agent_id")
        )
        agents = [
            {"agent_id": agent_id, "name": agent_names.get(agent_id)}
            for agent_id in agent_ids
        ]
        return {
            "property_id": key,
            "document": {
                "property_id": key,
                "prices": prices,
                "agents": agents,
                "photos": photos[key],
            },
            "price_count": len(prices),
            "agent_count": len(agents),
            "photo_count": len(photos[key]),
            "first_agent_name": plain.get_at_path(agents, 0, "name"),
            "first_href": plain.get_at_path(photos[key], 0, "href"),
        }

    actual = [
        {**row, "document": json.loads(row["document"])}
        for row in collect_dicts(property_documents(spark, data_dir))
    ]
    assert_same_rows(
        actual, [build_expected_row(key) for key in property_rows if key is not None]
    )


def test_agent_network_rank(spark, data_dir):
    shared_listings = defaultdict(set)
    agents_sql = "SELECT listing_id, [a.id FOR a IN agents] AS ids FROM listings WHERE listing_id NOTNULL"
    for row in query_duckdb(data_dir, agents_sql):
        for pair in permutations(set(row["ids"] or ()) - {None}, 2):
            shared_listings[pair].add(row["listing_id"])
    total_weights = Counter()
    partner_counts = Counter(agent for agent, _ in shared_listings)
    for (agent, _), listing_ids in shared_listings.items():
        total_weights[agent] += len(listing_ids)
    scores = dict.fromkeys(total_weights, 1 / len(total_weights))
    for _ in range(20):
        previous_scores = scores
        scores = dict.fromkeys(total_weights, 0.15 / len(total_weights))
        for (agent, partner), listing_ids in shared_listings.items():
            scores[agent] += (
                0.85
                * previous_scores[partner]
                * len(listing_ids)
                / total_weights[partner]
            )

    actual = agent_network_rank(spark, data_dir).collect()
    assert {row.agent_id: row.partners for row in actual} == partner_counts
    assert {row.agent_id: row.score for row in actual} == pytest.approx(
        scores, rel=1e-10
    )


def test_repeat_sales_index(spark, data_dir):
    sales = defaultdict(dict)
    history_sql = "SELECT property_id, unnest(sold_history) AS text FROM listings WHERE property_id NOTNULL"
    for row in query_duckdb(data_dir, history_sql):
        sale_date, price = (
            plain.get_at_path(plain.parse(row["text"]), field)
            for field in ("date", "price")
        )
        if (
            plain.wall_time(sale_date)
            and len(sale_date) == 10
            and type(price) is int
            and 0 < price < 2**63
        ):
            sales[row["property_id"]][sale_date] = max(
                price, sales[row["property_id"]].get(sale_date, 0)
            )
    resales = [
        (a, b)
        for history in sales.values()
        for a, b in pairwise(sorted(history.items()))
    ]
    pairs = [
        (int(a[:4]), int(b[:4]), math.log(q / p))
        for (a, p), (b, q) in resales
        if a[:4] != b[:4]
    ]
    years = sorted({year for pair in pairs for year in pair[:2]})
    design_matrix = np.array(
        [
            [(year == sell_year) - (year == buy_year) for year in years]
            for buy_year, sell_year, _ in pairs
        ]
    )
    log_index = [
        0,
        *np.linalg.lstsq(
            design_matrix[:, 1:], [log_return for *_, log_return in pairs]
        )[0],
    ]

    actual = sorted(repeat_sales_index(spark, data_dir).collect())
    assert [(row.sale_year, row.pairs) for row in actual] == list(
        zip(years, abs(design_matrix).sum(axis=0))
    )
    assert [row.price_index for row in actual] == pytest.approx(
        100 * np.exp(log_index), rel=1e-9
    )


def test_price_index_is_null_for_years_disconnected_from_base_year(spark):
    def make_sold_listing(property_id, *sales):
        history = [
            json.dumps({"date": f"{year}-05-01", "price": price})
            for year, price in sales
        ]
        return make_listing(property_id=property_id, sold_history=history)

    listings = [
        make_sold_listing("a", (2000, 10), (2004, 40)),
        make_sold_listing("b", (2002, 5), (2004, 10)),
        make_sold_listing("c", (2001, 1), (2003, 9)),
    ]
    expected = [
        (2000, 1, 100.0),
        (2001, 1, None),
        (2002, 1, 200.0),
        (2003, 1, None),
        (2004, 2, 400.0),
    ]
    index_df = fit_price_index(make_listings_df(spark, *listings))
    assert_same_rows(index_df, [dict(zip(index_df.columns, row)) for row in expected])


def test_approx_market_counts(spark, data_dir):
    exact_sql = """
        SELECT market, count(DISTINCT record_id) AS records, count(DISTINCT property_id) AS properties,
               count(DISTINCT agent.id) AS agents, count(DISTINCT office.id) AS offices
        FROM (SELECT *, unnest(list_append(agents, NULL)) AS agent FROM listings)
        GROUP BY ROLLUP (market)
    """
    actual = collect_dicts(estimates.approx_market_counts(spark, data_dir))
    assert_counts_are_close(actual, query_duckdb(data_dir, exact_sql), ["market"])


def test_approx_rolling_properties(spark, data_dir):
    exact_sql = """
        SELECT feed, b.batch_date, count(*) FILTER (l.batch_date = b.batch_date) AS records,
               count(DISTINCT property_id) FILTER (l.batch_date = b.batch_date) AS properties_1d,
               count(DISTINCT property_id) FILTER (l.batch_date > b.batch_date - 7) AS properties_7d,
               count(DISTINCT property_id) FILTER (l.batch_date > b.batch_date - 30) AS properties_30d
        FROM (SELECT DISTINCT feed, batch_date FROM listings) b JOIN listings l USING (feed)
        WHERE l.batch_date <= b.batch_date
        GROUP BY ALL
    """
    actual = collect_dicts(estimates.approx_rolling_properties(spark, data_dir))
    assert_counts_are_close(
        actual, query_duckdb(data_dir, exact_sql), ["feed", "batch_date"]
    )


def test_approx_price_quantiles(spark, data_dir):
    exact_sql = """-- with: last_in_feed
        SELECT feed, address.state_code, prop_type, list(price ORDER BY price) AS prices
        FROM last_in_feed WHERE price > 0 GROUP BY ALL
    """
    prices_by_group = {
        (row["feed"], row["state_code"], row["prop_type"]): row["prices"]
        for row in query_duckdb(data_dir, exact_sql)
    }
    actual = estimates.approx_price_quantiles(spark, data_dir).collect()
    assert {row[:3]: row.properties for row in actual} == {
        key: len(prices) for key, prices in prices_by_group.items()
    }
    for row in actual:
        for percentile in estimates.PERCENTILES:
            ranks = [
                rank
                for rank, price in enumerate(prices_by_group[row[:3]], 1)
                if price == row[f"p{percentile}"]
            ]
            assert (
                min(abs(rank - row.properties * percentile / 100) for rank in ranks)
                <= 0.01 * row.properties + 1
            )


def assert_frequent_values(actual_df, exact_counts: dict, total_records: int):
    estimated_counts = {
        (row.field, row.value): row.records for row in actual_df.collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * total_records
    } <= set(estimated_counts)
    for key, estimate in estimated_counts.items():
        assert (
            exact_counts[key] >= 0.005 * total_records
            and abs(estimate - exact_counts[key]) <= 0.005 * total_records
        )


def test_frequent_keys(spark, data_dir):
    keys_sql = """
        SELECT [market] AS market, [office.id] AS office, [a.id FOR a IN agents] AS agent,
               [p.href FOR p IN photos] AS photo
        FROM listings
    """
    rows = query_duckdb(data_dir, keys_sql)
    exact_counts = Counter(
        (field, value)
        for row in rows
        for field in row
        for value in set(row[field] or ()) - {None}
    )
    assert_frequent_values(
        estimates.frequent_keys(spark, data_dir), exact_counts, len(rows)
    )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    records_df = spark.range(0, 20_000, 1, 4).selectExpr(
        "string(id) AS market",
        "named_struct('id', if(id % 100 = 0, 'one in a hundred', string(id))) AS office",
        "array(named_struct('id', if(id % 250 = 0, 'one in 250', string(id)))) AS agents",
        "transform(sequence(1, 9), n -> named_struct('href', if(id % 50 = n, 'stock', id || '/' || n))) AS photos",
    )
    exact_counts = {
        ("office", "one in a hundred"): 200,
        ("agent", "one in 250"): 80,
        ("photo", "stock"): 3_600,
    }
    assert_frequent_values(
        estimates.find_frequent_values(records_df), exact_counts, 20_000
    )
    low_threshold_df = estimates.find_frequent_values(records_df, share=0.0001).where(
        col("records") > 1
    )
    assert {
        (row.field, row.value): row.records for row in low_threshold_df.collect()
    } == exact_counts
