"""Edge-case tests for column functions. All contact details and malformed inputs are synthetic."""

import json
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from leadlake.functions import contacts, links, text, times
from leadlake.functions.answers import answer_value, parse_answers
from leadlake.functions.json_text import parse_array, parse_json
from leadlake.functions.titles import short_title
from leadlake.schemas import PAGE_HEADER, make_string_struct
from tests.support import configured, evaluate_column_function, parse_utc


def assert_maps(spark, function, cases, data_type="string"):
    assert (
        dict(
            zip(
                cases, evaluate_column_function(spark, function, list(cases), data_type)
            )
        )
        == cases
    )


def values_of(answers):
    return F.transform(parse_answers(answers), answer_value)


def test_quote_repair_preserves_valid_answers(spark):
    cases = {
        '[{"text": ""}, {"text": "x"}]': ["", "x"],
        r'[{"text": "say \"hi\""}]': ['say "hi"'],
        '[\n  {"text": "a\\nb"}\n]': ["a\nb"],
        '{"text": "alone"}': ["alone"],
        "[]": [],
    }
    assert_maps(spark, values_of, cases)


def test_doubly_quoted_answers_are_repaired(spark):
    doubly_quoted = [
        '[{""text"": ""x""}]',
        '"[{""text"":""x""}]"',
        '"[{"text": "x"}]"',
        '{""text"":""x""}',
    ]
    assert_maps(spark, values_of, dict.fromkeys(doubly_quoted, ["x"]))


def test_malformed_answers_return_null(spark):
    malformed = [
        None,
        "",
        " ",
        "7",
        "null",
        '[{"text": "a"}, {"te',
        "[] x",
        "{}, {}",
        "[{'text': 1}]",
    ]
    assert_maps(spark, values_of, dict.fromkeys(malformed))


def test_type_mismatch_does_not_affect_other_values(spark):
    cases = {
        '[{"number": "5"}, {"text": "ok"}]': [None, "ok"],
        '[{"number": "NaN", "date": "today"}]': ["today"],
        '[{"number": {"a": [1]}, "boolean": "yes", "choice": {"other": "own"}}]': [
            "own"
        ],
        '[null, 7, "{\\"text\\": \\"in a string\\"}", {"text": "ok"}]': [
            None,
            None,
            None,
            "ok",
        ],
        '[{"choices": {"labels": ["a"]}}]': [None],
    }
    assert_maps(spark, values_of, cases)


def test_answer_value_is_first_non_null_field(spark):
    fields = [
        ("text", "t"),
        ("email", "e"),
        ("number", 5),
        ("boolean", False),
        ("date", "d"),
    ]
    fields += [
        ("phone_number", "p"),
        ("file_url", "f"),
        ("choice", {"other": "o", "label": "l"}),
    ]
    answers = json.dumps(
        [dict(reversed(fields[start:])) for start in range(len(fields))]
    )
    assert_maps(
        spark, values_of, {answers: ["t", "e", "5.0", "false", "d", "p", "f", "l"]}
    )


def test_json_validation_matches_python_parser(spark):
    valid = (
        '{"total_items": 2, "items": [{"a": [1.5, null, "x\\"}"]}, {"b": {"c": true}}]}'
    )
    offsets = range(len(valid) + 1)
    mutations = [valid[:i] for i in offsets] + [
        valid[:i] + valid[i + 1 :] for i in offsets
    ]
    mutations += [valid[:i] + char + valid[i:] for i in offsets for char in '",]}']

    def is_json_object(candidate):
        try:
            return isinstance(json.loads(candidate), dict)
        except ValueError:
            return False

    cases = {candidate: is_json_object(candidate) for candidate in mutations}
    assert_maps(spark, lambda body: parse_json(body, PAGE_HEADER).isNotNull(), cases)


def test_json_with_leading_or_trailing_content_is_rejected(spark):
    suffixes = [
        ',"x":1',
        ',"ended":true} junk',
        ',"":null},"ended":true}',
        "}",
        "]",
        ",null",
    ]
    suffixes += ['},"x":{"y":1', ',"x":1},"y":{"z":1', '],"x":[1', '},"ended":true}']
    parsers = {'[{"text": "a"}]': values_of, '{"referer": "a"}': links.parse_metadata}
    for valid, parse in parsers.items():
        malformed = [valid + suffix for suffix in suffixes]
        malformed += [
            f'{prefix},"{key}":{valid}'
            for prefix in (1, valid)
            for key in ("", "value")
        ]
        cases = {valid: True, **dict.fromkeys(malformed, False)}
        assert_maps(spark, lambda candidate: parse(candidate).isNotNull(), cases)


def test_duplicate_json_key_does_not_drop_elements(spark):
    assert_maps(
        spark,
        values_of,
        {'[7, {"text": "a", "text": "b"}, {"text": "c"}]': [None, "b", "c"]},
    )


def test_subtrees_preserve_arbitrarily_large_numbers(spark):
    trees = ['{"a": [1e400, -2.5E+999, 10, "1e400", "Infinity"]}', "1e400", '"[1.5]"']
    page = ", ".join(f'{{"id": 0.5, "tree": {tree}}}' for tree in trees)
    schema = make_string_struct("id", "tree")
    (items,) = evaluate_column_function(
        spark, lambda c: parse_array(c, schema, subtrees=["tree"]), [f"[{page}]"]
    )
    assert [json.loads(item["tree"]) for item in items] == list(map(json.loads, trees))
    assert {item["id"] for item in items} == {"0.5"}


def test_python_32_bit_unicode_escapes_are_parsed(spark):
    network_ids = ["a\U000e0001b\U0010ffff", "\\U000e0001", "\\\U000e0001"]
    cases = {repr({"network_id": network_id}): network_id for network_id in network_ids}
    assert_maps(
        spark,
        lambda metadata: links.extract_metadata_field(metadata, "network_id"),
        cases,
    )


def test_subtrees_of_any_type_are_returned_as_json(spark):
    subtrees = [{"a": [10.0, 10, "é\n"]}, [], '{"in": "a string"}', "", 5, 2.0, True]
    page = json.dumps({"items": [{"tree": tree} for tree in subtrees]})
    (items,) = evaluate_column_function(
        spark,
        lambda c: parse_array(c, make_string_struct("tree"), "items", ["tree"]),
        [page],
    )
    assert repr([json.loads(item["tree"]) for item in items]) == repr(subtrees)


def test_number_text_uses_shortest_representation(spark):
    cases = {5.0: "5.0", 1.5: "1.5", 0.0: "0.0", 0.001: "0.001", 9999999.0: "9999999.0"}
    cases |= {
        1e7: "1.0E7",
        -1e-4: "-1.0E-4",
        2e23: "2.0E23",
        1.25e100: "1.25E100",
        None: None,
    }
    assert_maps(spark, text.number_text, cases, "double")


def test_number_text_round_trips_exactly(spark):
    rng = random.Random(1)
    numbers = [rng.uniform(-9, 9) * 10.0 ** rng.randrange(-40, 40) for _ in range(500)]
    assert (
        list(
            map(
                float,
                evaluate_column_function(spark, text.number_text, numbers, "double"),
            )
        )
        == numbers
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    cases = {" 2.5e2 ": 250.0, "-.5": -0.5, "+5.": 5.0, "1.0E7": 1e7}
    cases |= dict.fromkeys(
        ["NaN", "Infinity", "1e999", "5d", "0x1p3", "1,000", "5\n", "", None]
    )
    assert_maps(spark, text.parse_number, cases)


def test_parse_metadata_accepts_json_and_python_repr(spark):
    edge_case_fields = {
        "user_agent": 'it\'s "None"\x07\\',
        "on": True,
        "off": False,
        "network_id": None,
    }
    referer = "https://a.example/?q=None&r=True"
    cases = {
        serialize({**edge_case_fields, "referer": referer}): referer
        for serialize in (repr, json.dumps)
    }
    cases |= dict.fromkeys(
        ["[]", "", None, "{'referer': 'x', 'cut", "[{'referer': 'x'}]"]
    )
    assert_maps(
        spark, lambda metadata: links.parse_metadata(metadata)["referer"], cases
    )


def test_long_strings_are_parsed_without_truncation(spark):
    long_text = 'it\'s "long" \\ ' * 50_000
    many_keys = dict.fromkeys(map(str, range(20_000)), "")
    metadata = repr(
        {**many_keys, "user_agent": long_text, "browser": None, "referer": "last"}
    )
    assert evaluate_column_function(
        spark, lambda c: links.extract_metadata_field(c, "referer"), [metadata]
    ) == ["last"]
    assert evaluate_column_function(
        spark, values_of, [json.dumps([{"text": long_text}])]
    ) == [[long_text]]


def test_query_parameters_are_extracted_without_decoding(spark):
    cases = {
        "?utm_source=ig%20x+y": "ig%20x+y",
        "?utm_source=&utm_source=b": "",
        "?utm_source&utm_source=a=b": "a=b",
        "?x_utm_source=a&UTM_SOURCE=b": None,
        "?a=1#&utm_source=b": None,
        "?utm_source={{x}}": None,
        "?utm_source=a b": None,
        "?utm_source=a&b=%zz": None,
        "": None,
    }

    def extract_utm_source(url_suffix):
        query = links.extract_query_string(
            F.concat(F.lit("https://a.example/f"), url_suffix)
        )
        return links.extract_query_parameter(query, "utm_source")

    assert_maps(spark, extract_utm_source, cases)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_timestamp_parsers_each_accept_only_one_format(spark, ansi):
    # This time falls in a daylight saving gap, so it does not exist in the session time zone.
    dst_gap_ts = parse_utc("2025-03-09T02:30")
    invalid = [
        "2025-02-30T10:00:00Z",
        "2025-03-22T24:00:00Z",
        "2025-03-22T10:00:00.1Z",
        "",
        None,
    ]
    invalid += [
        "2025-03-22T10:00:00+01:00",
        " 2025-03-22T10:00:00Z",
        "2025-3-2 10:00:00",
    ]
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        instant_cases = {
            "2025-03-09T02:30:00Z": dst_gap_ts,
            "2025-03-09 02:30:00": None,
        }
        assert_maps(spark, times.parse_instant, instant_cases | dict.fromkeys(invalid))
        timestamp_cases = {
            "2025-03-09 02:30:00": dst_gap_ts,
            "2025-03-09T02:30:00Z": None,
        }
        assert_maps(spark, times.parse_stamp, timestamp_cases | dict.fromkeys(invalid))


def test_formatted_timestamps_and_dates_use_utc(spark):
    instant = parse_utc("2025-03-09T02:30:59.900")
    assert_maps(
        spark, times.format_stamp, {instant: "2025-03-09 02:30:59"}, "timestamp"
    )
    date_cases = {
        instant: date(2025, 3, 9),
        parse_utc("1969-12-31T23:59:59.500"): date(1969, 12, 31),
    }
    assert_maps(spark, times.utc_date, date_cases, "timestamp")


def test_parse_date_accepts_optional_time_suffix(spark):
    cases = dict.fromkeys(["2025-03-22", " 2025-03-22T23:59-08:00 "], date(2025, 3, 22))
    cases |= dict.fromkeys(["2025-02-30", "2025-3-2", "2025-03-22 10:00", "2025", ""])
    assert_maps(spark, times.parse_date, cases)


def test_short_title_uses_first_matching_keyword(spark):
    cases = {
        "Your EMAIL or phone": "email",
        "Referrer name": "name",
        "Were you referred?": "is_referred",
        "Capacity": "city",
        "Statement": "state",
        "Another country?": "country_other",
        "Country": "country",
        "Are you a resident of this state?": "is_us_citizen",
        " Anything else? ": " Anything else? ",
        "": "",
        None: None,
    }
    assert_maps(spark, short_title, cases)


def test_email_and_phone_validation(spark):
    invalid = [
        "a@b",
        "@b.c",
        "a@.c",
        "a@b.",
        "a b@c.d",
        "a@b@c.d",
        "None@none.example",
        "",
        None,
    ]
    email_cases = {" A@b.example ": True, **dict.fromkeys(invalid, False)}
    assert_maps(spark, contacts.is_usable_email, email_cases)
    invalid = ["9991234", "9" * 16, "+999 0000 0000", "", None]
    phone_cases = {
        "(999) 123-45": True,
        "9" * 15: True,
        **dict.fromkeys(invalid, False),
    }
    assert_maps(spark, contacts.is_usable_phone, phone_cases)
