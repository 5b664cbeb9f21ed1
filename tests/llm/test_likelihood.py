"""Tests for language-model scores against reference token counts and brute-force segmentation."""

import math
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadlake.llm.lattice import (
    Lattice,
    default_tokenizer_path,
    load_tokenizer,
    compute_piece_log_probs,
)
from leadlake.llm.likelihood import score_likelihood
from leadlake.llm.queries import document_likelihoods
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    lowered_words,
    prose,
    read_shared_texts,
)
from tests.support import data_dir

SCORE_COLUMNS = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]


@pytest.fixture(scope="module")
def model():
    return Path(default_tokenizer_path()).read_bytes()


def reference_scores(texts, train_mask, model):
    tokenized_docs = [[*lowered_words(text), None] for text in texts]
    counts = Counter(
        token
        for tokens, is_train in zip(tokenized_docs, train_mask)
        if is_train
        for token in tokens
    )
    tokenizer = load_tokenizer(model)
    piece_counts = np.zeros(len(tokenizer) + 1)
    for token, count in counts.items():
        np.add.at(piece_counts, tokenizer.encode(token) if token else -1, count)
    piece_log_probs = compute_piece_log_probs(model, piece_counts)
    lattice = Lattice.of(model, piece_log_probs)
    distinct_words = {token for tokens in tokenized_docs for token in tokens if token}
    log_probs = {
        None: piece_log_probs[-1],
        **{word: lattice.log_probability(word) for word in distinct_words},
    }
    total = counts.total()
    return [
        pytest.approx(
            (
                len(tokens),
                sum(token in counts for token in tokens),
                total,
                sum(
                    math.log10((counts[token] + 1) / (total + len(counts) + 1))
                    for token in tokens
                ),
                sum(log_probs[token] for token in tokens) / math.log(10),
            ),
            rel=1e-9,
        )
        for tokens in tokenized_docs
    ]


def test_shared_documents_match_reference(spark, model):
    texts = read_shared_texts()
    train_mask = [zlib.crc32(b"%d" % doc_id) % 7 != 2 for doc_id in range(len(texts))]
    result_df = document_likelihoods(spark, data_dir("sf0.01"))
    assert collect_by_doc_id(result_df, "held_out") == [
        not is_train for is_train in train_mask
    ]
    assert collect_by_doc_id(result_df, *SCORE_COLUMNS) == reference_scores(
        texts, train_mask, model
    )


@pytest.mark.parametrize("common_words", [0, 40])
def test_edge_case_scores_are_independent_of_common_words(
    spark, model, common_words, as_if_large
):
    texts = [None, "", " \t", "É é A a b 😀 ▁ </s>", "x" * 50_000, "the " * 200_000]
    texts += [prose(seed) for seed in range(12)]
    train_filter = F.when(F.col("doc_id") != 3, F.col("doc_id") % 2 == 1)
    train_mask = [doc_id % 2 == 1 and doc_id != 3 for doc_id in range(len(texts))]
    result_df = score_likelihood(
        documents(spark, texts), train_filter, common_words=common_words
    )
    assert collect_by_doc_id(result_df, *SCORE_COLUMNS) == reference_scores(
        texts, train_mask, model
    )


def test_training_increases_in_domain_likelihood(spark):
    docs = documents(spark, [prose(seed, 500) for seed in range(30)])
    untrained_score, trained_score = (
        collect_by_doc_id(score_likelihood(docs, train_filter), "score")[0]
        for train_filter in (F.lit(False), F.col("doc_id") > 0)
    )
    assert untrained_score < 1.5 * trained_score < 0


def test_forward_algorithm_sums_over_all_segmentations():
    piece_probs = {
        "▁": 0.1,
        "a": 0.2,
        "b": 0.1,
        "ab": 0.15,
        "▁a": 0.05,
        "bab": 0.1,
        "aéb": 0.01,
    }
    lattice = Lattice(
        ((piece, math.log(p)) for piece, p in piece_probs.items()),
        [math.log(1e-3)] * 256,
    )
    probs_with_fallback = piece_probs | {"é": 1e-6, "z": 1e-3}

    def brute_force_prob(text):
        prefixes = [
            text[:end]
            for end in range(1, len(text) + 1)
            if text[:end] in probs_with_fallback
        ]
        return (
            sum(
                probs_with_fallback[prefix] * brute_force_prob(text[len(prefix) :])
                for prefix in prefixes
            )
            if text
            else 1
        )

    for word in ("a", "ababab", "babzab", "aébé"):
        assert lattice.log_probability(word) == pytest.approx(
            math.log(brute_force_prob(f"▁{word}"))
        )
    assert -math.inf < lattice.log_probability("ab" * 10_000) < -10_000


def test_prior_is_normalized_and_follows_vocabulary_scores(model):
    tokenizer = load_tokenizer(model)
    log_probs = compute_piece_log_probs(model, np.zeros(len(tokenizer) + 1))
    assert np.exp(log_probs).sum() == pytest.approx(1)
    assert (
        log_probs[tokenizer.piece_to_id("▁the")]
        > log_probs[tokenizer.piece_to_id("▁theory")]
    )
