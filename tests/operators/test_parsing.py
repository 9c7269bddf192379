"""Tests for strict JSON parsing. The documents are synthetic, and many are deliberately malformed."""

import pytest

from tests.support.builders import at, frame, jan_date
from tests.support.results import rows
from tests.support.sessions import get_executed_plan
from tillhouse.operators.parsing import explode_array, flatten, unpack_json


def parse_documents(spark, schema, *documents):
    return unpack_json(frame(spark, "body string", *zip(documents)), "body", schema)


def test_malformed_or_non_object_json_yields_null_row(spark):
    invalid_documents = [
        None,
        "",
        "words",
        "[1]",
        '[{"id": 1}]',
        "7",
        '{"id": 1, "name": "a',
        '{"id": 1} x',
        "{'id': 1}",
    ]
    assert rows(parse_documents(spark, "id int, name string", *invalid_documents)) == [
        (None, None)
    ] * len(invalid_documents)


def test_trailing_content_yields_null_row(spark):
    suffixes = [
        " oops}",
        '{"id": 2}',
        ',{"id": 2}',
        "}",
        "]}",
        ',{"id": 2}] }',
        ', "more": {}',
        ",",
    ]
    assert rows(
        parse_documents(spark, "id int", *['{"id": 1}' + suffix for suffix in suffixes])
    ) == [(None,)] * len(suffixes)


def test_document_truncated_after_nested_object_yields_null_row(spark):
    truncated = [
        '{"id": 1, "inner": {"n": 2}',
        '{"id": 1, "inner": {"n": "two"}',
        '{"id": 1, "note": "a }',
    ]
    assert (
        rows(
            flatten(
                parse_documents(spark, "id int, inner struct<n int>", *truncated),
                "inner",
            )
        )
        == [(None, None)] * 3
    )


@pytest.mark.parametrize(
    ("kind", "sent", "expected"),
    [
        ("int", ["-7"], -7),
        ("int", ['"7"', "7.5", "true", "[7]", '{"n": 7}', "3000000000", "null"], None),
        ("string", ['"caf\\u00e9"', '"café"'], "café"),
        ("string", ['"7"'], "7"),
        ("string", ['"true"'], "true"),
        ("string", ["7", "-7.5", "true", '["a"]', '{"a": 1}', "null"], None),
        ("date", ['"2025-01-06"'], jan_date(6)),
        (
            "date",
            ['"2025-02-30"', '"2025-01"', '"2025-01-06 10:00:00"', "20250106"],
            None,
        ),
        (
            "timestamp",
            ['"2025-01-06 10:00:00"', '"2025-01-06 10:00:00.000000"'],
            at("2025-01-06 10:00"),
        ),
        (
            "timestamp",
            ['"2025-01-06"', '"2025-01-06 25:00:00"', '"now"', "1736157600"],
            None,
        ),
    ],
)
def test_type_mismatch_nulls_only_the_affected_field(spark, kind, sent, expected):
    documents = [f'{{"first": 1, "value": {value}, "last": 2}}' for value in sent]
    assert rows(
        parse_documents(spark, f"first int, value {kind}, last int", *documents)
    ) == [(1, expected, 2)] * len(sent)


def test_field_names_are_case_sensitive_and_unknown_fields_are_ignored(spark):
    document = '  {"ID": 1, "note": "' + "x" * 40_000 + '", "name": "a"}\n'
    assert rows(parse_documents(spark, "id int, name string", document)) == [
        (None, "a")
    ]


def test_nested_objects_are_validated_and_flattened_in_place(spark):
    documents = [
        '{"id": 1, "old": {"n": "x", "role": "a"}}',
        '{"id": 2, "old": {"n": 5, "role": 5}}',
        '{"id": 3}',
    ]
    flattened_df = flatten(
        parse_documents(spark, "old struct<n int, role string>, id int", *documents),
        "old",
    )
    assert flattened_df.columns == ["old_n", "old_role", "id"]
    assert rows(flattened_df, "id", "old_n", "old_role") == [
        (1, None, "a"),
        (2, 5, None),
        (3, None, None),
    ]


def test_explode_array_preserves_all_documents(spark):
    documents = [
        '{"id": 1, "tags": ["a", "a", null, 3]}',
        '{"id": 2, "tags": []}',
        '{"id": 3, "tags": "a"}',
    ]
    tags = explode_array(
        parse_documents(spark, "id int, tags array<string>", *documents), "tags", "tag"
    )
    assert rows(tags) == [
        (1, None),
        (1, None),
        (1, "a"),
        (1, "a"),
        (2, None),
        (3, None),
    ]


def test_field_filters_do_not_reparse_json(spark):
    filtered_df = parse_documents(spark, "a int, b int", '{"a": 1, "b": 2}').filter(
        "a > 0 AND b > 0"
    )
    assert get_executed_plan(filtered_df).count("from_json(") == 1
