"""Tests for benchmark decontamination against a brute-force comparison of all windows."""

import random
import re
from collections import defaultdict

import pytest

from leadlake.llm.decontamination import OverlapConfig, find_contamination
from leadlake.llm.queries import benchmark_overlaps
from tests.llm.support import (
    SCHEMAS,
    collect_by_doc_id,
    documents,
    generate_words,
    prose,
    read_shared_table,
    read_shared_texts,
)
from tests.support import data_dir, make_df


def brute_force_overlaps(texts, items):
    """Return (contaminated, lowest matching item id, max matches in a 13-word window) per text."""
    inverted_index = defaultdict(list)
    min_matches = {}
    for item_id, item_text in items:
        words = re.findall(r"[^\W_]+", (item_text or "").lower())
        min_matches[item_id] = len(words) if 8 <= len(words) < 11 else 11
        for pos, word in enumerate(words):
            inverted_index[word].append((item_id, pos))
    results = []
    for text in texts:
        positions_by_alignment = defaultdict(list)
        for pos, word in enumerate(re.findall(r"[^\W_]+", (text or "").lower())):
            for item_id, item_pos in inverted_index.get(word, ()):
                positions_by_alignment[item_id, pos - item_pos].append(pos)
        overlaps = [
            (item_id, max_matches)
            for (item_id, _), positions in positions_by_alignment.items()
            if len(positions) >= min_matches[item_id]
            and (
                max_matches := max(
                    sum(start <= pos < start + 13 for pos in positions)
                    for start in positions
                )
            )
            >= min_matches[item_id]
        ]
        item_ids, counts = zip(*overlaps or [(None, 0)])
        results.append((bool(overlaps), min(item_ids), max(counts)))
    return results


def collect_contamination_results(spark, texts, items):
    result_df = find_contamination(
        documents(spark, texts), make_df(spark, items, SCHEMAS["benchmark"])
    )
    return collect_by_doc_id(result_df, "contaminated", "item_id", "matched_words")


def test_shared_documents_match_reference(spark):
    items = [(row["item_id"], row["text"]) for row in read_shared_table("benchmark")]
    expected = brute_force_overlaps(read_shared_texts(), items)
    result_df = benchmark_overlaps(spark, data_dir("sf0.01"))
    assert (
        collect_by_doc_id(result_df, "contaminated", "item_id", "matched_words")
        == expected
    )
    assert 0 < sum(row[0] for row in expected) < 100


def test_detects_overlaps_with_words_replaced_at_any_position(spark, as_if_large):
    rng = random.Random(1)
    item_words = [
        generate_words(seed, count)
        for seed, count in enumerate([10, 11, 12, 13, 14, 20])
    ]
    items = [(item_id, " ".join(words)) for item_id, words in enumerate(2 * item_words)]
    texts = [None, "", "?!"]
    for seed in range(600):
        passage = list(rng.choice(item_words))
        for pos in rng.sample(range(len(passage)), rng.randint(0, 3)):
            passage[pos] = "replaced"
        prefix, suffix = (
            generate_words(100 + seed, rng.choice([0, 1, 9])) for _ in range(2)
        )
        texts.append(rng.choice([" ", "!!\n"]).join(prefix + passage + suffix).title())
    expected = brute_force_overlaps(texts, items)
    assert collect_contamination_results(spark, texts, items) == expected
    assert {row[2] for row in expected} == {0, 10, 11, 12, 13}


def test_short_item_requires_exact_full_match(spark):
    too_short = generate_words(1, 7)
    short = generate_words(2, 9)
    long = generate_words(3, 30)
    items = [too_short, short, long, long[:8]]
    passages = [
        too_short,
        short,
        short[:-1],
        [*short[:5], "replaced", *short[6:]],
        long[:10],
    ]
    texts = [" ".join([prose(4, 20), *passage, prose(5, 20)]) for passage in passages]
    no_match = (False, None, 0)
    actual = collect_contamination_results(
        spark, texts, list(enumerate(map(" ".join, items)))
    )
    assert actual == [no_match, (True, 1, 9), no_match, no_match, (True, 3, 8)]


def test_detects_overlap_at_end_of_long_text(spark):
    items = make_df(
        spark, [(None, prose(1, 20)), (2, None), (3, "")], SCHEMAS["benchmark"]
    )
    result_df = find_contamination(
        documents(spark, [f"{prose(2, 100_000)} {prose(1, 20)}"]), items
    )
    assert collect_by_doc_id(result_df, "contaminated", "item_id", "first_word") == [
        (True, None, 100_000)
    ]


def test_empty_benchmark_matches_nothing(spark):
    assert collect_contamination_results(spark, [prose(1)], []) == [(False, None, 0)]


def test_rejects_masks_that_could_miss_an_overlap():
    assert OverlapConfig(masks=("11010011",)).reach == 5
    with pytest.raises(ValueError, match="No mask fits"):
        OverlapConfig(masks=("111111",))
    with pytest.raises(ValueError, match="No mask fits"):
        OverlapConfig(shortest_item=6)
