"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from leadlake.llm import minhash
from leadlake.llm.components import star_components
from leadlake.llm.minhash import drop_near_duplicates, group_near_duplicates
from leadlake.llm.queries import near_duplicate_groups
from leadlake.llm.shingles import MinHashConfig, compute_shingles_and_signatures
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    brute_force_duplicate_groups,
    generate_words,
    prose,
    read_shared_texts,
    reference_connected_components,
)
from tests.support import data_dir, make_df, collect_sorted_rows


def collect_duplicate_groups(spark, texts, shingle_size):
    groups_df = group_near_duplicates(
        documents(spark, texts), MinHashConfig(words=shingle_size)
    )
    return collect_by_doc_id(groups_df, "n_shingles", "component_id")


def corrupt_words(words, rng, num_edits):
    """Return a copy of ``words`` with ``num_edits`` randomly chosen words replaced."""
    corrupted = list(words)
    for index in rng.sample(range(len(corrupted)), num_edits):
        corrupted[index] = f"edit{rng.random()}"
    return corrupted


def test_shared_documents_match_reference(spark):
    expected = brute_force_duplicate_groups(read_shared_texts(), 4)
    actual = collect_by_doc_id(
        near_duplicate_groups(spark, data_dir("sf0.01")),
        "n_shingles",
        "component_id",
        "kept",
    )
    assert actual == [
        (n_shingles, component_id, component_id == doc_id)
        for doc_id, (n_shingles, component_id) in enumerate(expected)
    ]


def test_short_long_and_borderline_texts(spark):
    words = [f"w{i}" for i in range(103)]
    long_text = prose(1, 100_000)
    texts = [
        None,
        "",
        " ",
        "A b",
        "a\tB\n",
        "b a",
        "É",
        "é",
        "a b c",
        "x " * 9,
        "x x x x",
    ]
    texts += [" ".join(words), " ".join(words[:83]), " ".join(words[21:])]
    texts += [
        long_text,
        f"other start {long_text}",
        f"{long_text[:50_000]} {prose(2, 50_000)}",
    ]
    expected = brute_force_duplicate_groups(texts, 4)
    assert [component_id for _, component_id in expected[-6:]] == [
        11,
        11,
        13,
        14,
        14,
        16,
    ]
    assert collect_duplicate_groups(spark, texts, 4) == expected


def test_skewed_buckets_lose_no_edges(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(minhash, "BLOCK_SETS", 16)
    rng = random.Random(1)
    base_words = generate_words(1, 130)
    chain = [generate_words(2, 100)]
    for _ in range(40):
        chain.append(corrupt_words(chain[-1], rng, 1))
    # Few pairs of variants are near-duplicates, so the first blocks alone would miss most of them.
    variants = [corrupt_words(base_words, rng, 4) for _ in range(120)]
    boilerplate = [
        generate_words(3, 80) + generate_words(10 + n, n) for n in range(1, 50)
    ]
    texts = [
        " ".join(words) for words in chain + variants + boilerplate + 30 * chain[:1]
    ]
    rng.shuffle(texts)
    assert collect_duplicate_groups(spark, texts, 5) == brute_force_duplicate_groups(
        texts, 5
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c, d = (prose(seed) for seed in range(4))
    rows = [
        (2, a),
        (1, f"{a} more"),
        (None, a),
        (3, b),
        (3, b),
        (3, f"{b} more"),
        (None, c),
        (None, c),
    ]
    rows += [(1, d), (4, ""), (4, ""), (None, None)]
    docs = make_df(
        spark,
        [(*row, n) for n, row in enumerate(rows)],
        "doc_id long, text string, row int",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = [
        (doc_id, text and text.removesuffix(" more"))
        for doc_id, text, _ in collect_sorted_rows(deduplicated_df)
    ]
    assert actual == [
        (None, None),
        (None, c),
        *sorted([(1, a), (1, d)]),
        (3, b),
        (4, ""),
        (4, ""),
    ]


def test_signature_match_rate_estimates_jaccard_similarity():
    pairs = [[f"{pair}.{i}" for i in range(200)] for pair in range(500)]
    texts = pa.array(
        " ".join(part) for words in pairs for part in (words[:180], words[20:])
    )
    config = MinHashConfig(words=1)
    signatures = np.array(
        compute_shingles_and_signatures(texts, config).field("signature").to_pylist()
    )
    matches = signatures[::2] == signatures[1::2]
    assert matches.mean() == pytest.approx(0.8, abs=0.01)
    assert matches.sum(axis=1).std() == pytest.approx(
        (200 * 0.8 * 0.2) ** 0.5, rel=0.15
    )
    assert matches.reshape(-1, config.rows).all(axis=1).mean() == pytest.approx(
        0.8**5, abs=0.02
    )


def test_star_components_handles_chains_hubs_and_random_edges(spark):
    rng = random.Random(1)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((399, n) for n in range(200, 399)),
        (7, 7),
        (999, 999),
    ]
    edges += [(rng.randrange(400, 800), rng.randrange(400, 800)) for _ in range(220)]
    expected = reference_connected_components(range(1000), edges)
    actual = collect_sorted_rows(
        star_components(make_df(spark, edges, "a long, b long"))
    )
    assert actual == [
        (vertex, root) for vertex, root in expected.items() if vertex != root
    ]
