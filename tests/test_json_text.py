"""Test that JSON round trips preserve values and that equal values have the same canonical form."""

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from homestage.functions.fingerprints import (
    canonical_json,
    comparable_json,
    comparable_json_without_keys,
    fingerprint,
    row_json,
)
from homestage.functions.json_text import (
    is_json,
    json_elements,
    with_added_member,
    with_member,
    without_members,
)
from homestage.operators.envelopes import replace_records
from tests.support.frames import frame
from tests.support.plain_pages import INVALID_JSON, identity, parse

texts = st.text('a1e"\\{}[],: \néＡ￿😀', max_size=4) | st.sampled_from(
    ["null", "true", "1", "{}", "rank"]
)
scalars = (
    st.none()
    | st.booleans()
    | st.integers(-(10**20), 10**20)
    | st.floats(-1e15, 1e15)
    | texts
)
values = st.recursive(
    scalars,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(texts, children, max_size=3),
)
objects = st.dictionaries(texts, values, max_size=4)
# Each example triggers a Spark job, so batch many values into one DataFrame per example.
few_examples = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def fixed_size_lists(strategy):
    return st.lists(strategy, min_size=25, max_size=25)


def evaluate_expression(spark, expression, inputs) -> list:
    return [
        row[0]
        for row in frame(spark, "text string", [(text,) for text in inputs])
        .select(expression)
        .collect()
    ]


@few_examples
@given(fixed_size_lists(st.lists(values, max_size=4)))
def test_json_elements_preserves_values(spark, arrays):
    bodies = [json.dumps(array) for array in arrays] + [
        json.dumps({"a.b": array}, indent=1) for array in arrays
    ]
    actual = evaluate_expression(spark, json_elements("text", "a.b"), bodies)
    assert [
        [json.loads(element) for element in elements] for elements in actual
    ] == arrays * 2


@few_examples
@given(fixed_size_lists(objects), st.integers(1, 12))
def test_is_json_accepts_only_complete_documents(spark, documents, num_chars):
    valid_json = [json.dumps(document) for document in documents]
    bodies = [
        variant
        for text in valid_json
        for variant in (
            text,
            text[:-num_chars],
            text[num_chars:],
            text + text[-num_chars:],
        )
    ]
    assert evaluate_expression(spark, is_json("text"), bodies) == [
        parse(body) is not INVALID_JSON for body in bodies
    ]


@few_examples
@given(fixed_size_lists(objects))
def test_setting_or_removing_members_preserves_other_members(spark, documents):
    edits = F.array(
        with_member("text", "rank", lit("[1]")),
        with_added_member(col("text"), "rank", lit("[1]")),
        without_members("text", ["rank", "a"]),
    )
    actual = evaluate_expression(
        spark,
        edits,
        [json.dumps(document, separators=(",", ":")) for document in documents],
    )
    for document, edited in zip(documents, actual):
        remaining_members = {
            key: value for key, value in document.items() if key not in ("rank", "a")
        }
        assert [json.loads(text) for text in edited] == [
            {**document, "rank": [1]}
        ] * 2 + [remaining_members]
        assert all(len(parse(text).members) == len(parse(text)) for text in edited)


@few_examples
@given(fixed_size_lists(objects))
def test_canonical_json_ignores_formatting_and_is_idempotent(spark, documents):
    compact = [json.dumps(document, ensure_ascii=False) for document in documents]
    reformatted = [
        json.dumps(dict(reversed(document.items())), indent=2) for document in documents
    ]
    canonical = evaluate_expression(spark, canonical_json("text"), compact)
    assert (
        evaluate_expression(spark, canonical_json("text"), reformatted + canonical)
        == canonical * 2
    )
    assert [identity(parse(text)) for text in canonical] == [
        identity(document) for document in documents
    ]
    assert [list(parse(text)) for text in canonical] == [
        sorted(document) for document in documents
    ]


@pytest.mark.parametrize(
    "spellings",
    [
        ["100", "100.0", "1e2", "1.00E+2"],
        ["0.0001", "1e-4", "0.00010"],
        ["0", "-0", "0.0", "-0.0", "0e0"],
        ["12345678.5", "1.23456785E7"],
        ["1000000000000000000000", "1e21"],
        ["-1" + "0" * 40, "-1e40", "-0.10E+41"],
        ["0." + "0" * 37 + "5", "5e-38"],
        ["12." + "0" * 50, "12"],
    ],
)
def test_canonical_json_normalizes_equivalent_numbers(spark, spellings):
    assert (
        len(
            set(
                evaluate_expression(
                    spark,
                    canonical_json("text"),
                    [f'{{"n":{number}}}' for number in spellings],
                )
            )
        )
        == 1
    )


@few_examples
@given(fixed_size_lists(objects))
def test_comparable_json_ignores_excluded_keys(spark, documents):
    variants = [json.dumps({"rank": 1, **document}, indent=1) for document in documents]
    variants += [
        json.dumps({**dict(reversed(document.items())), "rank": [2]})
        for document in documents
    ]
    actual = evaluate_expression(
        spark, comparable_json_without_keys("text", ["rank"]), variants
    )
    assert actual[: len(documents)] == actual[len(documents) :]
    expected_documents = [
        {key: value for key, value in document.items() if key != "rank"}
        for document in documents
    ]
    assert [identity(parse(text)) for text in actual] == [
        identity(expected) for expected in expected_documents
    ] * 2


def test_preserves_arbitrary_precision_numbers_and_lone_surrogates(spark):
    literals = [
        "9007199254740993.5",
        "1e400",
        "-2E-400",
        "2e23",
        "0.1234567890123456789012",
        "1" * 40,
        "1e-7",
    ]
    literals += [r'"cut \ud83d"', r'"\ude00😀\\ud83d"', r'{"\uD83D":": 1e400,"}']
    bodies = [
        f'{{"v": {value}, "list": [{value}, {{"deep": [ {value} ]}}]}}'
        for value in literals
    ]
    edits = struct(
        json_elements("text", "list"),
        with_member("text", "list", lit("[]")),
        canonical_json("text"),
    )
    for text, (elements, edited, canonical) in zip(
        bodies, evaluate_expression(spark, edits, bodies)
    ):
        assert list(map(parse, elements)) == parse(text)["list"]
        assert parse(edited) == {**parse(text), "list": []} and parse(
            canonical
        ) == parse(text)


def test_replace_records_preserves_siblings_regardless_of_bracket_position(spark):
    bodies = [
        '{"m":{"n":1},"a":[[1],2]}',
        '{"a":[1],"b":[2]}',
        '{"m":{"a":[1]},"a":[2]}',
        '{"m":"[","a":[1]}',
    ]
    bodies += ['{"a":[1],"m":"]"}', '{"a":[1],"m":2,"a":[3]}']
    actual = evaluate_expression(
        spark, replace_records("text", lit(["7"]), "a"), bodies
    )
    assert list(map(parse, actual)) == [{**parse(body), "a": [7]} for body in bodies]


def test_rejects_malformed_json(spark):
    malformed = [
        '{"a":[{}]},null]} <html>',
        '[1],null],"more":[[1]',
        '[1]],"values":[[2]',
    ]
    malformed += ["[1e5e5]", "[01e5]", "[{1e5:1}]"]
    assert evaluate_expression(
        spark, is_json("text") | json_elements("text", "a").isNotNull(), malformed
    ) == [False] * len(malformed)


def test_json_elements_preserves_strings_containing_json(spark):
    arrays = [
        [{"history": ['{"a":1}']}, {}],
        [{"history": ['{"a":1}']}, "{}"],
        ["[]", []],
    ]
    actual = evaluate_expression(spark, json_elements("text"), map(json.dumps, arrays))
    assert [
        [json.loads(element) for element in elements] for elements in actual
    ] == arrays


def test_distinct_values_have_distinct_fingerprints(spark):
    records = [
        '{"a":[1,2]}',
        '{"a":[2,1]}',
        '{"a":null}',
        "{}",
        '{"A":null}',
        '{"a":"é"}',
        '{"a":"e\\u0301"}',
    ]
    records += ['{"a":1}', '{"a":"1"}', '{"a":1,"a":1}']
    literals = [
        "1e400",
        "2e400",
        '"Infinity"',
        '"1e400"',
        "1" * 40,
        "1" * 39 + "2",
        '"\\ud83d"',
        '"\\ud83e"',
        '"?"',
    ]
    records += [f'{{"n":{value}}}' for value in literals]
    assert len(
        set(evaluate_expression(spark, fingerprint(comparable_json("text")), records))
    ) == len(records)


def test_fingerprint_is_stable_across_sessions(spark):
    xxhash = pytest.importorskip("xxhash")
    (actual,) = evaluate_expression(
        spark,
        fingerprint(canonical_json("text")),
        ['{ "b": 1, "a": {"d": [], "c": null} }'],
    )
    assert actual % 2**64 == xxhash.xxh64_intdigest(
        '{"a":{"c":null,"d":[]},"b":1}', seed=42
    )


def test_row_json_matches_if_and_only_if_rows_are_equal(spark):
    rows = [
        (None, None),
        ({}, None),
        (None, []),
        (None, [None]),
        (None, [""]),
        (None, [":-0.0,"]),
        (None, [":0.0,"]),
    ]
    rows += [({"x": 0.0}, None), ({"x": -0.0}, None)]
    json_df = frame(spark, "s struct<x double>, l array<string>", rows).select(
        row_json(["s", "l"])
    )
    assert json_df.distinct().count() == len(rows) - 1
