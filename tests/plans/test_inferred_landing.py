"""Tests for landing JSON with schema inference. The inline responses, including malformed ones, are synthetic."""

import json
from collections import defaultdict

from batchwell.operators.json_inference import get_inferred_columns
from batchwell.plans.fires import queries
from batchwell.plans.inferred import land_with_inferred_schema
from batchwell.sources.tables import StoredTable
from tests.support import assert_rows, collect_rows, run_sql

TYPES = ["integer", "decimal", "boolean", "text", "json"]


def parse_records(body):
    try:
        value = json.loads(body)
        value = json.loads(value) if isinstance(value, str) else value
    except (TypeError, ValueError):
        return []
    return (
        value
        if isinstance(value, list) and all(isinstance(record, dict) for record in value)
        else []
    )


def infer_type(values):
    value_types = set(map(type, values))
    if value_types <= {int, float}:
        return (
            "integer"
            if value_types == {int}
            and all(-(2**63) <= value < 2**63 for value in values)
            else "decimal"
        )
    return (
        "boolean"
        if value_types == {bool}
        else "text" if value_types == {str} else "json"
    )


def test_landed_values_match_python_json_parser(spark, any_tables):
    responses = run_sql(
        "SELECT answer_id, body FROM api_answers WHERE http_status < 400", any_tables
    ).to_pylist()
    columns = defaultdict(dict)
    for response in responses:
        for record_no, record in enumerate(parse_records(response["body"])):
            for key, value in record.items():
                if value is not None:
                    columns[key][response["answer_id"], record_no] = value
    expected_types = {
        key: infer_type(values.values()) for key, values in columns.items()
    }
    for answer_id, record_no, key, inferred_type, *typed_values in collect_rows(
        queries.api_inferred_landing(spark, any_tables)
    ):
        value = typed_values.pop(TYPES.index(inferred_type))
        assert (inferred_type, typed_values) == (expected_types[key], [None] * 4)
        assert (json.loads(value) if inferred_type == "json" else value) == columns[
            key
        ].pop((answer_id, record_no))
    assert not any(columns.values())


def test_every_json_key_maps_to_typed_column_with_sanitised_name(
    spark, frame, tmp_path
):
    page = '[{"a":1,"A":1.0,"a`b":1e2,"body":null,"":true,"mixed":"1","a":2},{"mixed":[1],"big":9223372036854775808}]'
    responses_df = frame(
        "answer_id long, http_status int, body string",
        [(1, 200, page), (2, 200, "[1]"), (3, 500, "[]")],
    )
    for _ in range(2):
        accepted_df, rejected_df = land_with_inferred_schema(
            responses_df, str(tmp_path)
        )
    assert get_inferred_columns(StoredTable(spark, tmp_path).read().schema) == [
        ("_", "", "boolean"),
        ("A", "A", "decimal"),
        ("a_2", "a", "integer"),
        ("a_b", "a`b", "decimal"),
        ("big", "big", "decimal"),
        ("body_2", "body", "text"),
        ("mixed", "mixed", "json"),
    ]
    assert_rows(
        accepted_df,
        [
            (1, 0, True, 1.0, 2, 100.0, None, None, '"1"'),
            (1, 1, *[None] * 4, 2.0**63, None, "[1]"),
        ],
    )
    assert_rows(
        rejected_df.select("body", "reject_reason"),
        [("[1]", "element_not_an_object"), ("[]", "http_error")],
    )
