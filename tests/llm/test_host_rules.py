"""Tests for the quality rules against reference counts, and for filtering of synthetic hosts."""

import random
from collections import Counter

import pytest

from leadlake.llm.host_rules import apply_host_rules, fit_beta_prior
from leadlake.llm.queries import rule_verdicts
from tests.llm.support import (
    collect_by_doc_id,
    junk,
    split_words,
    prose,
    read_shared_texts,
)
from tests.support import data_dir, make_df

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def make_docs_with_source(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return make_df(spark, rows_with_ids, "doc_id long, text string, source string")


def test_shared_documents_match_reference(spark):
    actual = collect_by_doc_id(
        rule_verdicts(spark, data_dir("sf0.01")), *BASE_COLUMNS, "kept"
    )
    assert actual == [
        (*counts, not counts[-1]) for counts in map(plain_counts, read_shared_texts())
    ]


def test_edge_case_texts_match_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "A",
        "b",
        "ab",
        "😀",
        "#",
        " ",
        " ",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
    ]
    half_repeated = f"{prose(1, 25)} {prose(2, 50)} {prose(1, 25)}"
    texts = [
        None,
        "",
        " \n \n",
        "a a a",
        "a a a a",
        prose(3, 49),
        prose(3, 50),
        half_repeated,
    ]
    texts += ["word " * 200_000, prose(4, 200_000)]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 200))) for _ in range(200)
    ]
    result_df = apply_host_rules(
        make_docs_with_source(spark, [(text, None) for text in texts])
    )
    assert collect_by_doc_id(result_df, *BASE_COLUMNS) == list(map(plain_counts, texts))


def test_drops_good_docs_from_low_quality_host_but_not_from_small_host(
    spark, as_if_large
):
    def make_host_rows(source, num_good, num_bad):
        return [(prose(1), source)] * num_good + [(junk(1), source)] * num_bad

    sources_under_test = ["https://www.Spam.example/a", "tiny.example", "host0", None]
    rows = [(prose(1), source) for source in sources_under_test]
    rows += make_host_rows("http://spam.example:80/b?c", 10, 190)
    rows += make_host_rows("tiny.example", 0, 2) + make_host_rows(None, 0, 50)
    rows += [row for i in range(40) for row in make_host_rows(f"host{i}", 19, 1)]
    actual = collect_by_doc_id(
        apply_host_rules(make_docs_with_source(spark, rows)),
        "host",
        "kept",
        "host_failure_rate",
    )[:4]
    hosts, kept_flags, failure_rates = zip(*actual)
    assert hosts == ("spam.example", "tiny.example", "host0", None)
    assert kept_flags == (False, True, True, True)
    assert (
        failure_rates[0] > 0.9
        and failure_rates[2] < failure_rates[1] < 0.5
        and failure_rates[3] is None
    )


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = random.Random(1)
    sizes = [rng.choice([2, 10, 500]) for _ in range(5_000)]
    host_counts = [
        (rng.binomialvariate(size, rng.betavariate(2, 8)), size) for size in sizes
    ]
    prior = fit_beta_prior(make_df(spark, host_counts, "failures long, count long"))
    assert prior == pytest.approx((2, 8), rel=0.15)
