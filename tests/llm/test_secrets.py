"""Tests for secret scanning against a Python regex reference. All credentials here are fake."""

import hashlib
import random
import re
import string
import uuid

import pytest
from pyspark.sql import functions as F

from leadlake.llm.queries import secret_findings
from leadlake.llm.secrets import (
    generate_training_examples,
    find_secrets,
    train_secret_model,
    redact,
)
from tests.llm.support import collect_by_doc_id, documents, prose, read_shared_texts
from tests.support import data_dir, make_df, get_physical_plan

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}

BENIGN_IDENTIFIERS = """
    internationalization getElementsByTagName ConcurrentModificationException MAXIMUM_RETRY_ATTEMPTS
    org/apache/spark/sql well-known-trade-off quarterly_report_2024_final 4111111111111111
    XMLHttpRequestUpload Donaudampfschifffahrt ================ 2024-05-17-meeting-notes
""".split()


def plain_spans(text):
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark):
    return train_secret_model(
        generate_training_examples(documents(spark, [prose(1), prose(2), None, ""]))
    )


def spans(spark, texts, model):
    spans_per_doc = collect_by_doc_id(
        find_secrets(documents(spark, texts), model), "secrets"
    )
    return [[tuple(span.values()) for span in doc_spans] for doc_spans in spans_per_doc]


def test_shared_documents_match_reference(spark):
    findings_df = secret_findings(spark, data_dir("sf0.01"))
    rows = collect_by_doc_id(
        findings_df, "n_assign", "n_access", "n_hex", "base_sha256", "spans"
    )
    for text, (*counts, digest, serialized_spans) in zip(
        read_shared_texts(), rows, strict=True
    ):
        expected_spans = [":".join(map(str, span)) for span in plain_spans(text)]
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans) for kind in PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert (
            re.findall(r"(?:assign|access|hex):\d+:\d+", serialized_spans)
            == expected_spans
        )
        assert ("random" in serialized_spans) == bool(expected_spans)


def test_patterns_match_reference_on_edge_cases(spark, model):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_KEY",
        "Passwd",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "😀",
        "AKIA",
    ]
    fragments += ["token=", "abc", "ABCD1234", "0123456789ab", "."]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(500)]
    texts += [
        None,
        "",
        "token=12345",
        "token=123456",
        "f" * 23,
        "f" * 24,
        "AKIA" + "Z" * 15,
    ]
    texts += [
        "AKIA" + "Z" * 16,
        f"{prose(1, 100_000)} secret: abcdef",
        "é token=abcdef " * 20_000,
    ]
    actual = [
        [span for span in doc_spans if span[0] != "random"]
        for doc_spans in spans(spark, texts, model)
    ]
    assert actual == list(map(plain_spans, texts))


def test_detects_unseen_random_strings_but_not_benign_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters,
        string.ascii_uppercase,
        string.ascii_lowercase,
        "ABCDEF",
    ]
    keys = [
        "".join(rng.choices(letters + string.digits, k=32))
        for letters in 100 * alphabets
    ]
    keys += [str(uuid.UUID(int=rng.getrandbits(128))) for _ in range(100)]
    spans_per_doc = spans(spark, [f"é {key}." for key in keys], model)
    num_detected = sum(
        ("random", 2, 2 + len(key)) in doc_spans
        for key, doc_spans in zip(keys, spans_per_doc)
    )
    assert num_detected > 0.97 * len(keys)
    assert spans(spark, BENIGN_IDENTIFIERS, model) == [[]] * len(BENIGN_IDENTIFIERS)


def test_custom_training_examples_control_random_string_detection(spark):
    rows = [
        ("xy" * 20, True),
        ("xxyy" * 10, False),
        (None, True),
        ("é", False),
        ("", True),
        ("xx", None),
    ]
    examples_df = make_df(spark, rows, "token string, secret boolean")
    texts = ["xy" * 30, "xxyy" * 15]
    assert spans(spark, texts, train_secret_model(examples_df)) == [
        [("random", 0, 60)],
        [],
    ]
    assert spans(spark, texts, train_secret_model(examples_df.limit(0))) == [[], []]


def test_overlapping_secrets_are_redacted_with_one_placeholder(spark, model):
    texts = [
        f'😀 token = "{"a1" * 20}" and {"b2" * 12}',
        "password=hunter2 ok",
        "clean",
        "",
        None,
    ]
    findings_df = find_secrets(documents(spark, texts), model)
    redacted_df = findings_df.withColumn(
        "text", redact(F.col("text"), F.col("secrets"))
    )
    assert collect_by_doc_id(redacted_df, "text") == [
        '😀 [SECRET]" and [SECRET]',
        "[SECRET] ok",
        "clean",
        "",
        None,
    ]
    assert "Exchange" not in get_physical_plan(redacted_df)


def test_redacts_long_texts_at_correct_character_offsets(spark, model):
    rng = random.Random(1)
    gaps = [
        f" {''.join(rng.choices('é😀 ', k=size))}\n"
        for size in (0, 495, 510, 511, 300_000, 7)
    ]
    long_secret = "".join(rng.choices(string.ascii_letters + string.digits, k=200_000))
    findings_df = find_secrets(
        documents(spark, ["token=abcdef".join(gaps), long_secret.join(gaps)]), model
    )
    redacted_df = findings_df.withColumn(
        "text", redact(F.col("text"), F.col("secrets"))
    )
    assert collect_by_doc_id(redacted_df, "text") == 2 * ["[SECRET]".join(gaps)]
