"""Parsing of untrusted JSON: valid documents are parsed in full, anything else returns null."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, MapType

from leadlake.schemas import STRING, make_struct, make_string_struct

PYTHON_CONSTANTS = {"None": "null", "True": "true", "False": "false"}

# Spark's parser allows 1,000 nesting levels, and the envelope in parse_json uses two of them.
MAX_NESTING_DEPTH = 998

# Random sentinel that cannot occur in the input, used to tag content inserted by this module.
_NUMBER_MARKER = f"m{uuid.uuid4().hex}"

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_QUOTED_STRING_PATTERN = rf"'(?:[^'\\]++|\\.)*+'|{_JSON_STRING_PATTERN}"
_FLOAT_PATTERN = r"-?\d++[.eE][\d.eE+-]*+"
_PAIRED_BACKSLASHES = r"(?<!\\)((?:\\\\)*+)"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive value once however often ``func`` uses it."""
    return F.transform(F.array(value), func)[0]


def prevent_pushdown(value: Column) -> Column:
    """Wrap the value in a generator so that downstream filters do not recompute it.

    Spark pushes a predicate below a projection by inlining the projected expression, which doubles
    the cost of a JSON parse. It cannot push the predicate below a generator.
    """
    return F.explode(F.array(value))


def parse_json(
    text: Column, data_type: DataType, single_quotes: bool = False
) -> Column:
    """Parse ``text`` as ``data_type``, or return null unless it is exactly one such JSON value.

    A field with a type mismatch becomes null without affecting other fields. ``from_json`` ignores
    trailing content after the first value, so the text is embedded as the first entry of a map: it
    is a single value if and only if the next entry has the sentinel key. The parser also recovers
    from some syntax errors as it does from type mismatches, so text flagged as a corrupt record is
    validated again without the value's schema.
    """
    envelope = F.concat(
        F.lit(f'{{"{_NUMBER_MARKER}":{{"":'),
        text,
        F.lit(f',"{_NUMBER_MARKER}":null}},"ended":true}}'),
    )
    options = {
        "allowSingleQuotes": str(single_quotes),
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": "stumbled",
    }

    def parse_envelope(**fields: DataType) -> Column:
        return F.from_json(
            envelope, make_struct(ended=BooleanType(), **fields), options
        )

    def extract_if_valid(parsed: Column) -> Column:
        is_single_value = F.get(F.map_keys(parsed[_NUMBER_MARKER]), 1) == _NUMBER_MARKER
        is_valid = parsed.ended & (parsed.stumbled.isNull() | parse_envelope().ended)
        return F.when(is_single_value & is_valid, parsed[_NUMBER_MARKER][""])

    return evaluate_once(
        parse_envelope(**{_NUMBER_MARKER: MapType(STRING, data_type)}, stumbled=STRING),
        extract_if_valid,
    )


def parse_array(
    text: Column,
    element_type: DataType,
    key: str | None = None,
    subtrees: Sequence[str] = (),
) -> Column:
    """Parse the JSON array at the top level of ``text`` or under ``key``; null if there is none.

    The string fields listed in ``subtrees`` are returned as raw JSON. A single typed parse handles
    nearly all documents. Those it cannot represent (a non-object element, a subtree that is itself
    a string, a number that overflows a double) fall back to element-by-element parsing.
    """

    def parse_as_array(source: Column, data_type: DataType) -> Column:
        if key is None:
            return parse_json(source, ArrayType(data_type))
        return parse_json(source, make_struct(**{key: ArrayType(data_type)}))[key]

    # A JSON string loses its quotes when parsed as text, so use the skeleton to detect value types.
    def parse_element(marked_json: Column, skeleton: Column) -> Column:
        parsed = F.when(
            skeleton.startswith("{"),
            F.from_json(_unmark_floats(marked_json), element_type),
        )
        for name in subtrees:
            subtree, subtree_skeleton = (
                F.from_json(x, make_string_struct(name))[name]
                for x in (marked_json, skeleton)
            )
            requoted = F.btrim(F.to_json(F.array(subtree)), F.lit("[]"))
            raw_json = F.when(subtree_skeleton == "", requoted).otherwise(
                _unmark_floats(subtree)
            )
            parsed = parsed.withField(name, raw_json)
        return parsed

    def null_if_overflow(elements: Column) -> Column:
        subtree_text = F.concat_ws(",", *(elements[name] for name in subtrees))
        return F.when(~subtree_text.contains('Infinity"'), elements)

    typed_array = parse_as_array(text, element_type)
    if subtrees:
        has_string_subtree = text.rlike(rf'"(?:{"|".join(subtrees)})"\s*:\s*"')
        typed_array = F.when(
            ~has_string_subtree, evaluate_once(typed_array, null_if_overflow)
        )
    string_arrays = (
        parse_as_array(source, STRING)
        for source in (_mark_floats(text), json_skeleton(text))
    )
    fallback_array = F.when(
        parse_as_array(text, STRING).isNotNull(),
        F.zip_with(*string_arrays, parse_element),
    )
    return F.coalesce(typed_array, fallback_array)


def json_skeleton(text: Column) -> Column:
    """Replace each string value in valid JSON with an empty string, keeping keys and structure."""
    return F.regexp_replace(
        text, rf'({_JSON_STRING_PATTERN}\s*+:)|(?=(")){_JSON_STRING_PATTERN}', "$1$2$2"
    )


def _mark_floats(text: Column) -> Column:
    """Wrap the floats in valid JSON in sentinel-tagged strings so the parser cannot round them."""
    next_float_pattern = rf'\G((?:{_JSON_STRING_PATTERN}|(?!{_FLOAT_PATTERN})(?:\d++|[^"]))*+)({_FLOAT_PATTERN})'
    return F.regexp_replace(text, next_float_pattern, f'$1"{_NUMBER_MARKER}$2"')


def _unmark_floats(text: Column) -> Column:
    return F.regexp_replace(text, f'"?{_NUMBER_MARKER}([^"]*)"?', "$1")


def is_nested_too_deeply(text: Column) -> Column:
    """Check whether the text, valid JSON or not, exceeds the parser's maximum nesting depth."""
    brackets = F.split(
        F.regexp_replace(text, rf'{_JSON_STRING_PATTERN}|[^\[\]{{}}"]++|"', ""), ""
    )

    def update_depth(depth: Column, bracket: Column) -> Column:
        delta = (
            F.when(depth > MAX_NESTING_DEPTH, 0)
            .when(bracket.isin("[", "{"), 1)
            .otherwise(-1)
        )
        return depth + delta

    return F.aggregate(brackets, F.lit(0), update_depth) > MAX_NESTING_DEPTH


def parse_lenient_object(text: Column, schema: DataType) -> Column:
    """Parse a JSON object or a Python dict literal, or return null if the text is neither."""
    return F.coalesce(
        parse_json(text, schema, single_quotes=True),
        evaluate_once(
            _normalize_python_literals(text),
            lambda x: parse_json(x, schema, single_quotes=True),
        ),
    )


def _normalize_python_literals(text: Column) -> Column:
    """Convert Python constants and escape sequences to JSON, skipping constants inside strings."""
    for python_literal, json_literal in PYTHON_CONSTANTS.items():
        next_constant_pattern = rf"""\G((?:{_QUOTED_STRING_PATTERN}|(?!{python_literal})[^'"])*+){python_literal}"""
        text = F.regexp_replace(text, next_constant_pattern, f"$1{json_literal}")
    text = F.regexp_replace(text, _PAIRED_BACKSLASHES + r"\\x", r"$1\\u00")
    long_escape_pattern = (
        _PAIRED_BACKSLASHES + r"\\U(00(?:0\p{XDigit}|10)\p{XDigit}{4})"
    )
    parts = F.split(
        F.regexp_replace(
            text, long_escape_pattern, f"$1{_NUMBER_MARKER}$2{_NUMBER_MARKER}"
        ),
        _NUMBER_MARKER,
    )

    def to_json_escape(part: Column, index: Column) -> Column:
        code_point = F.conv(part, 16, 10).cast("int")
        surrogates = 0xD7C0 + F.shiftright(code_point, 10), 0xDC00 + code_point % 0x400
        surrogate_escape = F.format_string(r"\u%04x\u%04x", *surrogates)
        bmp_escape = F.format_string(r"\u%04x", code_point)
        return (
            F.when(index % 2 == 0, part)
            .when(code_point > 0xFFFF, surrogate_escape)
            .otherwise(bmp_escape)
        )

    return F.array_join(F.transform(parts, to_json_escape), "")


def unescape_csv_quotes(text: Column) -> Column:
    """Undo one level of CSV escaping: two adjacent double quotes become one."""
    return F.replace(text, F.lit('""'), F.lit('"'))


def strip_outer_quotes(text: Column) -> Column:
    """Remove the enclosing double quotes left over from CSV quoting."""
    return F.btrim(text, F.lit('"'))
