"""Tests for address, agent and relisting matching. All people and places are fictional."""

from collections import defaultdict
from itertools import combinations

from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    left,
    lit,
    month,
    transform,
    when,
)

from homestage.matching.addresses import (
    fuzzy_address_matching,
    infer_addresses,
    match_addresses,
    merge_addresses,
    repoint_properties,
)
from homestage.matching.agents import agent_identity, resolve_agent_identities
from homestage.matching.homes import relistings_by_photos
from homestage.model.tables import ADDRESSES, AGENTS
from homestage.operators import graph
from homestage.runtime import checkpoint
from homestage.sources.datasets import read_tables
from tests.support.frames import (
    assert_same_rows,
    final_plan,
    frame,
    make_listing,
    make_listings_df,
    collect_dicts,
    settings,
    query_duckdb,
    collect_sorted_tuples,
)


def test_tokens_exploded_from_small_table_are_not_broadcast(spark, monkeypatch):
    plans = []
    original_connected_components = graph.connected_components

    def connected_components_spy(edges):
        plans.append(final_plan(edges))
        return original_connected_components(edges)

    monkeypatch.setattr(graph, "connected_components", connected_components_spy)
    token_expr = "explode(transform(sequence(1, 200), n -> sha(concat(id div 2, '-', n)))) AS token"
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        groups = graph.linked_groups(
            spark.range(200).selectExpr("id AS node", token_expr)
        )
        assert sorted(collect_sorted_tuples(groups)) == [
            (node, node // 2 * 2, 2) for node in range(200)
        ]
    assert "Broadcast" not in plans[0]


def test_relistings_by_photos(spark, data_dir):
    photo_sets_sql = """
        SELECT property_id, list(DISTINCT photo.href) AS links
        FROM (SELECT property_id, unnest(photos) AS photo FROM listings)
        WHERE property_id IS NOT NULL AND photo.href IS NOT NULL
        GROUP BY property_id HAVING len(links) >= 3 ORDER BY property_id
    """
    photo_sets = [
        (row["property_id"], set(row["links"]))
        for row in query_duckdb(data_dir, photo_sets_sql)
    ]
    expected = [
        {
            "property_a": a,
            "property_b": b,
            "shared": len(x & y),
            "similarity": len(x & y) / len(x | y),
        }
        for (a, x), (b, y) in combinations(photo_sets, 2)
        if 5 * len(x & y) >= 3 * len(x | y)
    ]
    assert expected
    assert_same_rows(relistings_by_photos(spark, data_dir), expected)


def address(line, postal_code="10001", city="North Town", latitude=40.0) -> dict:
    parts = {
        "address_line": line,
        "city": city,
        "county": "Shire",
        "postal_code": postal_code,
    }
    return {
        **parts,
        "address_id": "-".join(parts.values()),
        "latitude": latitude,
        "longitude": -100.0,
    }


def test_merges_spelling_variants_and_repoints_dangling_keys(spark):
    canonical = address("12 Café Maple St")
    variants = [
        address(" 12  CAFE MAPLE STREET."),
        address("12 Café Maple St", "10001-4613", "N Town ", latitude=None),
        address("12 Café Mapel St"),
    ]
    distinct = [
        address("13 Café Maple St"),
        address("12 Café Maple Ave"),
        address("12 Café Marple St", latitude=40.01),
        address("12 Café Maple St", "20002", latitude=41.0),
        address("7 N 5th St"),
        address("7 S 6th St"),
        address("", "1"),
        address(" ", "1"),
    ]
    cases = [
        (canonical["address_id"], "P1", "kept"),
        (canonical["address_id"], "P2", "kept"),
        (variants[0]["address_id"], "P3", "merged"),
        ("12 cafe maple street-North Town-10001", "P4", "completed"),
        ("North Town-Shire-10001", "P3", "same_property"),
        ("", "P1", "same_property"),
        ("12 Café Maple St-North Town-Shire", "P5", "unmatched"),
        ("Elsewhere-Shire-30003", "P1", "unmatched"),
        ("", None, "unmatched"),
    ]
    addresses = frame(spark, ADDRESSES.schema, [canonical, *variants, *distinct])
    properties = frame(spark, "address_id string, property_id string", cases)
    matches = checkpoint(match_addresses(addresses, properties))

    def get_expected_id(method):
        return None if method == "unmatched" else canonical["address_id"]

    expected = [
        (key, property_id, get_expected_id(method), method)
        for key, property_id, method in cases
    ]
    expected += [
        (row["address_id"], None, canonical["address_id"], "merged")
        for row in variants[1:]
    ]
    expected += [
        (row["address_id"], None, row["address_id"], "kept") for row in distinct
    ]
    assert collect_sorted_tuples(matches) == sorted(expected, key=repr)
    assert_same_rows(
        merge_addresses(addresses, matches),
        frame(spark, ADDRESSES.schema, [canonical, *distinct]),
    )
    repointed = [
        (get_expected_id(method) or key, property_id)
        for key, property_id, method in cases
    ]
    assert collect_sorted_tuples(repoint_properties(properties, matches)) == sorted(
        repointed, key=repr
    )


def test_infers_missing_city_or_county_only_when_unambiguous(spark):
    neighbors = [
        address("1 Oak Rd"),
        address("2 Oak Rd", "20002"),
        address("3 Oak Rd", "20002", "Far Town"),
    ]
    new_id = "9 Elm St-North Town-Shire-10001"
    expected = {
        "9 Elm St-North Town-10001": new_id,
        "9 ELM STREET-shire-10001-4613": new_id,
        "9 Elm St-Shire-20002": None,
        "9 Elm St-North Town-Shire": None,
        "9 Elm St-Unknown Town-Shire-10001": None,
        "North Town-Shire-10001": None,
    }
    addresses = frame(
        spark, ADDRESSES.schema, [{**row, "state_code": "QA"} for row in neighbors]
    )
    properties = frame(
        spark, "address_id string, property_id string", [(key, key) for key in expected]
    )
    matches = checkpoint(match_addresses(addresses, properties))
    assert (
        dict(
            collect_sorted_tuples(
                matches.where("method != 'kept'"), "address_id", "matched_address_id"
            )
        )
        == expected
    )
    inferred = merge_addresses(addresses, matches).where("latitude IS NULL")
    assert collect_sorted_tuples(
        inferred, "address_id", "address_line", "county", "state_code"
    ) == [(new_id, "9 Elm St", "Shire", "QA")]


def test_held_out_counties_are_inferred_correctly(spark, sample_root):
    (addresses,) = read_tables(spark, str(sample_root / "sf0.1"), "staged_addresses")
    holdout, reference = addresses.randomSplit([0.1, 0.9], seed=1)
    keys = holdout.select(
        concat_ws("-", "address_line", "city", "postal_code").alias("address_id"),
        "county",
    )
    expected = dict(collect_sorted_tuples(keys))
    inferred = dict(
        collect_sorted_tuples(infer_addresses(keys, reference), "dangling_id", "county")
    )
    assert len(inferred) > 0.9 * len(expected) and inferred.items() <= expected.items()


def test_matching_covers_all_address_keys_and_merge_retains_targets(spark, data_dir):
    matches = fuzzy_address_matching(spark, data_dir)
    rows = collect_dicts(matches)
    keys_sql = """
        SELECT DISTINCT address_id, property_id FROM staged_properties FULL JOIN staged_addresses USING (address_id)
    """
    assert_same_rows(
        [{k: row[k] for k in ("address_id", "property_id")} for row in rows],
        query_duckdb(data_dir, keys_sql),
    )
    canonical_ids = {row["address_id"] for row in rows if row["method"] == "kept"}
    assert {
        row["matched_address_id"]
        for row in rows
        if row["method"] not in ("unmatched", "inferred")
    } == canonical_ids
    (addresses,) = read_tables(spark, data_dir, "staged_addresses")
    target_ids = {
        (row["matched_address_id"],) for row in rows if row["method"] != "unmatched"
    }
    assert collect_sorted_tuples(
        merge_addresses(addresses, matches), "address_id"
    ) == sorted(target_ids, key=repr)


def test_merged_addresses_agree_with_street_fields_unused_by_matching(
    spark, sample_root
):
    addresses, properties = read_tables(
        spark, str(sample_root / "sf0.1"), "staged_addresses", "staged_properties"
    )
    matched = match_addresses(addresses, properties).join(addresses, "address_id")
    street_key = concat_ws(
        " ", "street_number", "street", "street_suffix", left("postal_code", lit(5))
    )
    pairs_df = matched.dropna(
        subset=["street_number", "street", "street_suffix"]
    ).select(street_key, "matched_address_id")
    pairs = set(collect_sorted_tuples(pairs_df))
    assert (
        len(pairs)
        == len({key for key, _ in pairs})
        == len({matched_id for _, matched_id in pairs})
    )
    assert matched.where("method = 'merged'").count() > 20


def test_agent_match_requires_name_and_another_shared_attribute(spark):
    def make_agent_listing(
        agent_id, name, office_id=None, listing_id=None, **agent_fields
    ):
        return make_listing(
            agents=[{"id": agent_id, "name": name, **agent_fields}],
            office={"id": office_id},
            listing_id=listing_id,
        )

    records = [
        make_agent_listing("1", "Zoë O’Dell", "O1"),
        make_agent_listing("2", "ZOE  O'DELL ", "O1"),
        make_agent_listing("2", "Zoë Newname", "O2", "L1"),
        make_agent_listing(None, "zoe newname", None, "L1"),
        make_agent_listing("3", "Zoë O’Dell", "O9"),
        make_agent_listing("4", None, "O3"),
        make_agent_listing("", "Kim Staged", "O3"),
        make_agent_listing("5", "Pat Pictured", "O4", photo={"href": "pat.jpg"}),
        make_agent_listing("6", "Pat Pictured", "O5", photo={"href": "pat.jpg"}),
        make_agent_listing("7", "Other Person", "O5", "L1", photo={"href": "pat.jpg"}),
        make_agent_listing("8", "", "O1"),
        make_agent_listing(None, None, "O1"),
        *(
            make_agent_listing(
                f"common{n}", "Sam Common", "big" if n < 2 else f"small{n}"
            )
            for n in range(12)
        ),
    ]
    agents = frame(
        spark,
        AGENTS.schema,
        [{"agent_id": "4", "name": "Kim Staged"}, {"agent_id": "9", "name": "Gone"}],
    )
    keys_by_person = defaultdict(set)
    for row in resolve_agent_identities(
        make_listings_df(spark, *records), agents
    ).collect():
        keys_by_person[row.person_id].add(row.agent_key)
    assert {
        person_id: keys for person_id, keys in keys_by_person.items() if len(keys) > 1
    } == {
        "id:1": {"id:1", "id:2", "name:zoe newname@L1"},
        "id:4": {"id:4", "name:kim staged@O3"},
        "id:5": {"id:5", "id:6"},
    }
    assert {"id:3", "id:7", "id:8", "id:9", "id:common0", "id:common1"} <= set(
        keys_by_person
    )


def test_every_agent_id_belongs_to_exactly_one_person(spark, data_dir):
    agent_ids_sql = """
        SELECT agent_id
        FROM (SELECT unnest(agents).id AS agent_id FROM listings UNION SELECT agent_id FROM staged_agents)
        WHERE trim(agent_id) <> ''
    """
    result = agent_identity(spark, data_dir).where(
        "agent_id IS NOT NULL AND person_id IS NOT NULL"
    )
    assert_same_rows(result.select("agent_id"), query_duckdb(data_dir, agent_ids_sql))


def test_changed_agent_ids_resolve_to_same_person(spark, sample_root):
    listings, agents = read_tables(
        spark, str(sample_root / "sf0.01"), "listings", "staged_agents"
    )
    rekeyed_agents = transform(
        "agents",
        lambda a: a.withField("id", concat(a.id, lit("*"))).withField(
            "advertiser_id", lit("")
        ),
    )
    modified_listings = listings.withColumn(
        "agents",
        when(month("batch_date") == 3, rekeyed_agents).otherwise(col("agents")),
    )
    person_by_agent = dict(
        collect_sorted_tuples(
            resolve_agent_identities(modified_listings, agents).where(
                "agent_id IS NOT NULL"
            ),
            "agent_id",
            "person_id",
        )
    )
    aliased_ids = [
        agent_id for agent_id in person_by_agent if f"{agent_id}*" in person_by_agent
    ]
    assert len(aliased_ids) > 100
    assert sum(
        person_by_agent[agent_id] == person_by_agent[f"{agent_id}*"]
        for agent_id in aliased_ids
    ) >= 0.9 * len(aliased_ids)
    assert len({person_by_agent[agent_id] for agent_id in aliased_ids}) >= 0.95 * len(
        aliased_ids
    )
