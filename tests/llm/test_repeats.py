"""Tests for substring deduplication and suffix ranking against brute-force references."""

import hashlib
import random
from bisect import bisect_left

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadlake.llm import anchors, buffers, repeats
from leadlake.llm.queries import repeated_passages
from leadlake.llm.repeats import remove_repeats
from leadlake.llm.suffix_sort import compute_suffix_ranks
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    prose,
    read_shared_texts,
    reference_substring_dedup,
)
from tests.support import data_dir, make_df


def cut(spark, texts, length):
    return collect_by_doc_id(
        remove_repeats(documents(spark, texts), length), "removed", "kept_bytes"
    )


def test_shared_documents_match_reference(spark):
    texts = read_shared_texts()
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(removed_spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for text, (removed_spans, kept_bytes) in zip(
            texts, reference_substring_dedup(texts, 200)
        )
    ]
    result_df = repeated_passages(spark, data_dir("sf0.01"))
    assert (
        collect_by_doc_id(result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


def test_boundary_length_periodic_and_long_texts(spark):
    a, b, c, d = (prose(seed, 100) for seed in range(4))
    texts = [None, "", f"1{a[:200]}1", f"2{a[:200]}2", f"1{b[:199]}1", f"2{b[:199]}2"]
    texts += [
        c[:150],
        c[150:300],
        c[:300],
        "x" * 200,
        "y" * 201,
        "é" * 300_000,
        "abcdefg" * 100,
    ]
    texts += [f"{d} {prose(5, 100_000)} {d}"]
    assert cut(spark, texts, 200) == reference_substring_dedup(texts, 200)


@pytest.mark.parametrize("length", [1, 9, 40])
def test_skewed_buckets_and_small_batches_do_not_affect_results(
    spark, monkeypatch, length, as_if_large
):
    monkeypatch.setattr(repeats, "BUCKET_PIECES", 2)
    monkeypatch.setattr(repeats, "_PIECES_AT_ONCE", 50)
    monkeypatch.setattr(anchors, "_WINDOWS_AT_ONCE", 97)
    monkeypatch.setattr(buffers, "PORTION_BYTES", 1000)
    rng = random.Random(length)
    phrases = [
        "".join(rng.choices("abé", k=size)) for size in (1, 1, 2, 3, 7, 12, 25, 50)
    ]
    texts = [
        "".join(rng.choices([*phrases, "ab" * 30], k=rng.randint(0, 9)))
        for _ in range(150)
    ]
    assert cut(spark, texts, length) == reference_substring_dedup(texts, length)


def test_buckets_stay_within_size_limit_with_boilerplate(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET_PIECES", 20)
    original_repeated_windows = repeats._repeated_windows
    max_bucket_sizes = []

    def spy_repeated_windows(pieces, length):
        bucket_sizes_df = pieces.groupBy("bucket").agg(
            F.count_distinct("piece").alias("size")
        )
        max_bucket_sizes.append(bucket_sizes_df.agg(F.max("size")).first()[0])
        return original_repeated_windows(pieces, length)

    monkeypatch.setattr(repeats, "_repeated_windows", spy_repeated_windows)
    texts = [
        f"{prose(n, 30)} {prose(0, 50)} {prose(n + 500, 30)}" for n in range(1, 300)
    ]
    assert cut(spark, texts, 200) == reference_substring_dedup(texts, 200)
    assert max_bucket_sizes[0] <= 20


def test_duplicate_rows_count_as_repeats_and_text_drops_partial_characters(spark):
    rows = [(1, "same text"), (1, "same text"), (2, "1é-abc-é1"), (3, "2ĩ-abc-è2")]
    result_df = remove_repeats(make_df(spark, rows, "doc_id long, text string"), 5)
    assert collect_by_doc_id(result_df, "kept_text") == ["", "", "11", "22"]
    assert collect_by_doc_id(result_df, "kept_bytes")[2:] == [
        b"1\xc3\xa91",
        b"2\xc4\xa82",
    ]


@pytest.mark.parametrize("depth", [1, 8, 33, 200])
def test_suffix_ranks_match_sorted_order(depth):
    rng = random.Random(depth)
    passage = rng.randbytes(260)
    mutated = [
        passage[:index] + rng.randbytes(1) + passage[index + 1 :]
        for index in rng.choices(range(260), k=60)
    ]
    text = b"".join(
        [*mutated, b"\0" * 400, b"\xff\0" * 200, bytes(rng.choices(b"ab", k=2000))]
    )
    starts = np.arange(len(text) - depth + 1)
    buckets = np.array([rng.randrange(2) for _ in starts])
    keys = [
        (bucket, text[start : start + depth]) for bucket, start in zip(buckets, starts)
    ]
    sorted_keys = sorted(keys)
    ranks = compute_suffix_ranks(np.frombuffer(text, np.uint8), starts, buckets, depth)
    assert ranks.tolist() == [bisect_left(sorted_keys, key) for key in keys]
