"""Test generic operators against brute-force results, including skewed data where one key has a third of the rows."""

import math
import random
import statistics
from collections import defaultdict
from datetime import date, datetime
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from homestage.operators.cutoff import (
    fixed_cutoff,
    is_after_cutoff,
    previous_success_cutoff,
)
from homestage.operators.dedupe import keep_first, keep_last, nulls_last, top_per_group
from homestage.operators.graph import connected_components, linked_groups, page_rank
from homestage.operators.joins import lookup, upsert
from homestage.operators.neighbors import EARTH_RADIUS_M, nearest_neighbors
from homestage.operators.normalize import Entity, conform_to_schema
from homestage.operators.quantiles import median, percentile, value_count, value_ranks
from homestage.operators.sequences import OrderedGroups
from homestage.operators.similarity import similar_sets
from tests.support.frames import (
    assert_same_rows,
    final_plan,
    frame,
    settings,
    collect_sorted_tuples,
)


def skewed_key(rng: random.Random) -> str | None:
    return rng.choice(["hot", None, f"k{rng.randrange(200)}"])


@pytest.mark.parametrize("partitions", [1, 7])
def test_deduplication_is_independent_of_partitioning(spark, partitions):
    df = frame(
        spark,
        "key string, rank int, name string",
        [(None, None, "a"), (None, 2, "b"), (None, 1, "c")],
    )
    df = df.repartition(partitions)
    assert collect_sorted_tuples(
        keep_last(df, ["key"], ["rank"], copies=F.count("*"))
    ) == [(None, 2, "b", 3)]
    assert collect_sorted_tuples(keep_first(df, ["key"], ["rank"]), "name") == [("a",)]
    assert collect_sorted_tuples(
        keep_first(df, ["key"], [nulls_last("rank")]), "name"
    ) == [("c",)]


def test_top_per_group_limits_rows_before_shuffle(spark):
    result = top_per_group(
        spark.range(90).withColumn("key", col("id") % 2), ["key"], [desc("id")], 2
    )
    assert collect_sorted_tuples(result, "id", "place") == [
        (86, 2),
        (87, 2),
        (88, 1),
        (89, 1),
    ]
    assert "Partial" in final_plan(result)


def test_upsert_matches_null_keys_and_replaces_entire_rows(spark):
    schema = "a string, b int, value string"
    target = frame(
        spark, schema, [(None, 1, "old"), ("", 1, "stays"), (None, None, "old")]
    )
    source = frame(
        spark, schema, [(None, 1, None), (None, None, "new"), (None, 0, "added")]
    )
    expected = [
        (None, 1, None),
        ("", 1, "stays"),
        (None, None, "new"),
        (None, 0, "added"),
    ]
    assert_same_rows(upsert(target, source, ["a", "b"]), frame(spark, schema, expected))


def test_lookup_against_aggregate_uses_skew_join(spark):
    df = spark.range(0, 300_000, 1, 16).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 5000) AS key"
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with settings(spark, skew_conf):
        joined = lookup(df, df.groupBy("key").count(), ["key"])
        assert "skew=true" in final_plan(
            joined.groupBy("key").agg(F.sum(col("id") / col("count")))
        )


def test_conform_resolves_by_name_and_rejects_missing_columns_and_overflow(spark):
    df = frame(spark, "b string, extra int, a bigint", [("x", 0, 3_000_000_000)])
    assert collect_sorted_tuples(conform_to_schema(df, "a bigint, b string")) == [
        (3_000_000_000, "x")
    ]
    with pytest.raises(ValueError, match="absent"):
        conform_to_schema(df, "a bigint, absent string")
    with pytest.raises(PySparkException, match="OVERFLOW"):
        conform_to_schema(df, "a int").collect()


def test_entity_normalizes_arbitrary_nested_records(spark):
    entity = Entity(
        name="lines",
        schema="order_id int, sku string, amount int",
        keys=("order_id", "sku"),
        source="item",
        each="lines",
        derived={"order_id": "id"},
        conditions={"refund": "item.amount >= 0"},
        required=("sku",),
    )
    items = [{"sku": "a", "amount": -1}, {"amount": 1}, {"sku": "", "amount": 2}, None]
    orders = frame(
        spark,
        "id int, lines array<struct<sku string, amount int>>",
        [(1, items), (2, None)],
    )
    assert collect_sorted_tuples(entity.candidates(orders)) == [(1, "", 2, 2)]
    assert orders.select(entity.outcomes()).first()[0] == [
        "refund",
        "missing_required",
        "kept",
        "refund",
    ]


def test_cutoff_is_latest_start_time_of_previous_successful_batches(spark):
    run_log = [
        (date(2024, 1, 2), datetime(2024, 1, 2, 2), "success"),
        (date(2024, 1, 2), datetime(2024, 1, 9, 2), "success"),
        (date(2024, 1, 3), datetime(2024, 1, 20, 2), "failed"),
        (date(2024, 1, 5), datetime(2024, 1, 5, 2), "success"),
        (date(2024, 1, 7), datetime(2024, 3, 10, 2, 30), "success"),
    ]
    runs = frame(
        spark, "batch_date date, started_at timestamp_ntz, outcome string", run_log
    )
    batch_dates = frame(
        spark,
        "batch_date date",
        [(date(2024, 1, day),) for day in (1, 2, 3, 4, 7, 8, 31)],
    )
    expected = (
        [None] * 2 + [datetime(2024, 1, 9, 2)] * 3 + [datetime(2024, 3, 10, 2, 30)] * 2
    )
    assert [
        row[0] for row in batch_dates.select(previous_success_cutoff(runs)).collect()
    ] == expected
    assert collect_sorted_tuples(
        batch_dates.select(previous_success_cutoff(runs.limit(0))).distinct()
    ) == [(None,)]


def test_cutoff_is_exclusive(spark):
    timestamps = frame(
        spark,
        "time timestamp_ntz",
        [(datetime(2024, 1, day),) for day in (1, 2, 3)] + [(None,)],
    )
    result = timestamps.select(
        *(
            is_after_cutoff("time", fixed_cutoff(c))
            for c in (datetime(2024, 1, 2), None)
        )
    )
    assert list(map(tuple, result.collect())) == [
        (False, True),
        (False, True),
        (True, True),
        (False, False),
    ]


@pytest.mark.parametrize("sliced", [False, True])
def test_ordered_groups_match_sequential_computation(spark, request, sliced):
    if sliced:
        request.getfixturevalue("tiny_hot_groups")
    rng = random.Random(1)
    # Set the middle values to zero so that the filter removes entire slices.
    rows = [
        (skewed_key(rng), step, 0 if 100 < step < 450 else rng.randrange(50))
        for step in range(600)
    ]
    groups = OrderedGroups.of(
        frame(spark, "key string, step int, value int", rows), ["key"], ["step"]
    )
    assert groups.sliced == sliced
    result = (
        groups.with_previous("previous", ["value"])
        .where(col("value") > 0)
        .with_sum_before("sum", "value")
        .with_max_before("max", "value")
        .with_total("count", F.count("*"))
    )

    expected = []
    previous = {}
    filtered = defaultdict(list)
    for key, step, value in rows:
        if value > 0:
            running = {
                "previous": previous.get(key),
                "sum": sum(filtered[key]),
                "max": max(filtered[key], default=None),
            }
            expected.append({"key": key, "step": step, "value": value, **running})
            filtered[key].append(value)
        previous[key] = {"value": value}
    assert_same_rows(
        result.rows(), [{**row, "count": len(filtered[row["key"]])} for row in expected]
    )


def test_quantiles_are_exact(spark, tiny_hot_groups):
    rng = random.Random(2)
    rows = [
        (skewed_key(rng), rng.choice([None, 7, rng.randrange(1000)]))
        for _ in range(900)
    ]
    groups = defaultdict(list)
    for key, value in sorted(
        (row for row in rows if row[1] is not None), key=lambda row: row[1]
    ):
        groups[key].append(value)
    ranks = value_ranks(frame(spark, "key string, amount int", rows), ["key"], "amount")
    result = ranks.groupBy("key").agg(value_count(), median(), percentile(95))
    expected = {
        (key, len(v), statistics.median(v), v[math.ceil(len(v) * 95 / 100) - 1])
        for key, v in groups.items()
    }
    assert set(collect_sorted_tuples(result)) == expected


def test_connected_components_handle_long_chains(spark):
    chain = [(node, node + 1) for node in range(200)]
    star = [(2_000, leaf) for leaf in range(1_000, 1_100)]
    result = connected_components(
        frame(spark, "a int, b int", [*chain, *star, (5_001, 5_000), (7_000, 7_000)])
    )
    sizes = result.groupBy("group", "members").count()
    assert set(collect_sorted_tuples(sizes)) == {
        (0, 201, 201),
        (1_000, 101, 101),
        (5_000, 2, 2),
        (7_000, 1, 1),
    }


def test_connected_components_match_brute_force_on_random_graph_with_hub(spark):
    rng = random.Random(6)
    edges = [
        (rng.randrange(1_500), rng.choice([9_999, *rng.sample(range(1_500), 5)]))
        for _ in range(700)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        {"node": node, "group": min(nodes), "members": len(nodes)}
        for node, nodes in components.items()
    ]
    assert_same_rows(
        connected_components(frame(spark, "a int, b int", edges)), expected
    )


def test_plan_size_estimate_stays_bounded_after_many_contractions(spark):
    result = connected_components(
        spark.range(3_000).selectExpr("id AS a", "id + 1 AS b")
    )
    assert collect_sorted_tuples(result.select("group", "members").distinct()) == [
        (0, 3_001)
    ]
    assert (
        result._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10**2_000
    )


def test_linked_groups_ignore_null_and_high_frequency_tokens(spark):
    rows = [
        ("a", "x"),
        ("b", "x"),
        ("b", "y"),
        ("c", "y"),
        ("d", None),
        ("e", None),
    ] + [(n, "all") for n in "cde"]
    node_tokens = frame(spark, "node string, token string", rows * 2)
    expected = [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("d", "d", 1),
        ("e", "e", 1),
    ]
    assert collect_sorted_tuples(linked_groups(node_tokens, max_holders=2)) == expected


def test_page_rank_is_uniform_on_regular_graph(spark):
    ring = [(node, (node + step) % 4, 3) for node in range(4) for step in (1, -1)]
    scores = page_rank(
        frame(spark, "node int, neighbor int, weight int", ring), iterations=2
    )
    assert_same_rows(
        scores, [{"node": node, "degree": 2, "score": 0.25} for node in range(4)]
    )


def haversine(a, b) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    hav = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(hav))


def test_nearest_neighbors_are_exact_at_every_density(spark):
    rng = random.Random(3)
    # Cover a town-sized cluster, identical points within it, a sub-meter cluster, the antimeridian and the pole.
    clusters = [
        (48.1, 11.5, 0.03),
        (48.11, 11.51, 0),
        (48.09, 11.49, 3e-6),
        (-17, 180, 0.02),
        (89.99, 0, 0.01),
    ]

    def make_points(prefix, count):
        centers = [rng.choice(clusters) for _ in range(count)]
        jittered = [
            (lat + rng.uniform(-size, size), lon + rng.uniform(-size, size))
            for lat, lon, size in centers
        ]
        wrapped = [(lat, (lon + 180) % 360 - 180) for lat, lon in jittered]
        return [
            (f"{prefix}{n}", rng.choice("aaab"), lat, lon, n)
            for n, (lat, lon) in enumerate(wrapped)
        ]

    subjects = make_points("s", 150) + [("alone", "a", 0.0, 0.0, 0)]
    candidates = make_points("c", 3_000)
    expected = []
    for subject, kind, *origin, _ in subjects:
        distances = [
            (haversine(origin, coords), name, value)
            for name, other_kind, *coords, value in candidates
            if other_kind == kind
        ]
        ranked = sorted(
            (round(meters), name, value)
            for meters, name, value in distances
            if meters <= 2_000
        )
        expected += [
            (subject, rank, name, meters, value)
            for rank, (meters, name, value) in enumerate(ranked[:5], 1)
        ]
    schema = "id string, kind string, lat double, lon double, value int"
    result = nearest_neighbors(
        frame(spark, schema, subjects),
        frame(spark, schema, candidates),
        ["kind"],
        5,
        2_000,
    )
    assert collect_sorted_tuples(result) == sorted(expected, key=repr)


@pytest.mark.parametrize("threshold", [Fraction(3, 5), Fraction(1, 3)])
def test_similar_sets_finds_every_pair(spark, tiny_hot_groups, threshold):
    rng = random.Random(4)
    sets = {}
    for owner in range(200):
        base = (
            set(rng.choice(list(sets.values())))
            if sets and rng.random() < 0.5
            else set(rng.sample(range(60), 3))
        )
        sets[owner] = base | set(
            rng.sample([-1, -2, -3, rng.randrange(9_000)], rng.randrange(4))
        )
    expected = [
        {
            "owner_a": a,
            "owner_b": b,
            "shared": len(x & y),
            "similarity": len(x & y) / len(x | y),
        }
        for (a, x), (b, y) in combinations(sets.items(), 2)
        if min(len(x), len(y)) >= 4 and Fraction(len(x & y), len(x | y)) >= threshold
    ]
    members = frame(
        spark,
        "owner int, item int",
        [(owner, item) for owner in sets for item in sets[owner]] * 2,
    )
    assert_same_rows(similar_sets(members, threshold, min_size=4), expected)
