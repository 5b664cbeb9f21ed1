"""Test that valid edge-case payloads lose no rows and malformed payloads produce none.

All payloads are synthetic.
"""

import json
from datetime import date

import pytest

from leadlake.operators.bronze import (
    REASON_TOO_DEEP,
    get_failed_requests,
    parse_definitions,
)
from leadlake.plans.etl.cleaning import silver_answers, silver_submissions
from leadlake.plans.etl.extraction import (
    extract_questions,
    extract_submissions,
    nested_questions,
)
from leadlake.plans.inputs import load_definitions
from leadlake.plans.quality.fetches import fetch_completeness
from leadlake.plans.quality.responses import answer_schema_drift, bronze_quarantine
from tests.support import collect_sorted_rows, parse_utc, write_tables

MALFORMED_JSON_ARRAYS = [
    '[{"landing_id":"e","metadata":"x"},{"landing_id":"f","hidden":{"k":1,"k":2}}]',
    '[7, {"id": "a", "id": "b"}, null, [[]], "text", {"properties": "x", "n": 1e999}]',
    '[1, {"items": [{}, {}, {}], "fields": [{}, {}, {}]}]',
    "[[], {}]",
    "[]",
]


def build_trailing_content_variants(json_text: str) -> list[str]:
    return [
        f'{json_text},"x":1',
        f'{json_text},"ended":true}} junk',
        f'1,"value":{json_text}',
    ]


def request(request_id: int, body: str) -> dict:
    ids = {
        "page_id": request_id,
        "fetch_id": request_id,
        "form_id": f"F{request_id}",
        "page_no": 1,
    }
    fetch_metadata = {
        "run_date": date(2025, 3, 23),
        "fetched_at": parse_utc("2025-03-23"),
        "http_status": 200,
    }
    return {**ids, **fetch_metadata, "body": body}


def test_valid_payload_yields_one_row_per_element_and_malformed_payload_fails(
    spark, tmp_path
):
    bodies = [
        f'{{"items": {array}, "fields": {array}}}' for array in MALFORMED_JSON_ARRAYS
    ]
    bodies += ['{"items": 3}', *build_trailing_content_variants(bodies[0])]
    requests = [request(*indexed_body) for indexed_body in enumerate(bodies)]
    input_dir = write_tables(
        tmp_path, response_pages=requests, form_definitions=requests
    )
    array_sizes = [len(json.loads(array)) for array in MALFORMED_JSON_ARRAYS]
    for extract, key in (
        (extract_submissions, "page_id"),
        (extract_questions, "form_id"),
    ):
        assert [
            size
            for _, size in collect_sorted_rows(
                extract(spark, input_dir).groupBy(key).count()
            )
        ] == array_sizes[:-1]
    completeness_rows = collect_sorted_rows(
        fetch_completeness(spark, input_dir).select(
            "form_id", "received_items", "failed"
        )
    )
    assert [row[1:] for row in completeness_rows] == [
        (size, 0) for size in [*array_sizes, 0]
    ] + 3 * [(0, 1)]


def test_bronze_json_with_surrounding_text_is_unparsed_and_quarantined(spark, tmp_path):
    metadata_variants = build_trailing_content_variants(
        '{"referer": "https://forms.example/?utm_source=video"}'
    )
    json_pairs = zip(
        metadata_variants, build_trailing_content_variants('[{"text": "a"}]')
    )
    rows = [
        ("L", "2025-03-22T10:00:00Z", None, "2025-03-23 10:00:00", *json_pair)
        for json_pair in json_pairs
    ]
    input_dir = write_tables(tmp_path, bronze_responses=rows)
    assert silver_answers(spark, input_dir).isEmpty()
    assert collect_sorted_rows(
        silver_submissions(spark, input_dir).select("utm_source")
    ) == 3 * [(None,)]
    reasons_df = bronze_quarantine(spark, input_dir).select("reasons")
    assert collect_sorted_rows(reasons_df) == 3 * [("bad_metadata,bad_answers",)]


def test_schema_drift_reports_all_keys_despite_duplicate_keys(spark, tmp_path):
    answers_json = '[{"a":{"id":"a","id":"b"},"b":"{x"},{"c":"1","c":1,"d":null,"e":[],"f":false}, "{}"]'
    drift_df = answer_schema_drift(
        spark, write_tables(tmp_path, bronze_responses=[{"answers": answers_json}])
    )
    expected_types = ["object", "string", "number", "null", "array", "boolean"]
    assert collect_sorted_rows(drift_df.select("key_name", "json_type")) == list(
        zip("abcdef", expected_types)
    )


def test_form_exceeding_max_nesting_depth_is_reported_as_failure(spark, tmp_path):
    body = '{"fields": [{"properties": ' * 340 + "{}" + "}]}" * 340
    input_dir = write_tables(tmp_path, form_definitions=[request(1, body)])
    failed_df = get_failed_requests(
        parse_definitions(load_definitions(spark, input_dir))
    )
    assert collect_sorted_rows(failed_df.select("reason")) == [(REASON_TOO_DEEP,)]
    with pytest.raises(Exception, match="Form F1 nests more than"):
        nested_questions(spark, input_dir).collect()
