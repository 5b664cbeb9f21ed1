"""Document-level language-model scores based on corpus word counts and a subword lattice.

Subword pieces never span whitespace, so a text's lattice is the concatenation of its word lattices.
Each distinct word is therefore scored once, and a document's score is the sum over its words.
"""

import math
from collections.abc import Iterator
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.llm.buffers import (
    split_lowercase_words,
    sizes_to_offsets,
    iter_text_slices,
)
from leadlake.llm.frames import DOC_KEY, join_results, select_keyed_text
from leadlake.llm.lattice import (
    Lattice,
    default_tokenizer_path,
    load_tokenizer,
    compute_piece_log_probs,
)
from leadlake.operators.joins import lookup_join
from leadlake.operators.sizing import get_shuffle_partitions
from leadlake.sources.scratch import release_staged, release_shuffles, stage

# Maximum word length in the lookup table sent to every task, which bounds the table's size.
MAX_COMMON_BYTES = 48

# Per-word values that are summed for each document.
_SUM_COLUMNS = ["n_known", "base_score", "score"]


def score_likelihood(
    docs: DataFrame,
    training: Column | None = None,
    vocabulary: str | None = None,
    common_words: int = 300_000,
) -> DataFrame:
    """Add each document's log10 probability under models fitted on the ``training`` rows.

    A text's tokens are its words, with A-Z lowercased, plus one end-of-text token. ``vocabulary``
    is the path to a SentencePiece model, whose pieces are used unchanged.

    - ``n_tokens``: the number of tokens in the document.
    - ``n_known``: how many of those tokens occur in the training data.
    - ``train_tokens``: the total number of training tokens.
    - ``base_score``: the score under a word-level unigram model with add-one smoothing.
    - ``score``: the score under the subword model, marginalized over all segmentations.

    Scores for up to ``common_words`` frequent words are broadcast, and only the remaining words are
    shuffled for a join. This setting affects performance only, not the results.

    A null or empty text has only the end-of-text token. A null in ``training`` is treated as false.
    All rows are used for training by default; if none are selected, the vocabulary's own scores are
    used. IDs may be null or duplicated. Duplicate rows are preserved and each counts in training.
    Empty input gives empty output. Other columns pass through unless an output column has the same
    name.
    """
    tokenizer_bytes = Path(vocabulary or default_tokenizer_path()).read_bytes()
    is_training = F.lit(True) if training is None else training.eqNullSafe(True)
    texts = select_keyed_text(docs, is_training.alias("trains"))
    word_counts = stage(_count_words(texts))
    n_train_docs = texts.filter("trains").count()
    n_train_words, n_distinct_words = word_counts.agg(
        F.sum("trained"), F.count_if(F.col("trained") > 0)
    ).first()
    train_tokens = (n_train_words or 0) + n_train_docs
    smoothed_total = train_tokens + n_distinct_words + (n_train_docs > 0) + 1
    piece_log_probs = compute_piece_log_probs(
        tokenizer_bytes,
        np.append(_count_pieces(word_counts, tokenizer_bytes), n_train_docs),
    )

    @F.arrow_udf("double")
    def log_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lattice = Lattice.of(tokenizer_bytes, piece_log_probs)
        for words in batches:
            yield pa.array(
                map(lattice.log_probability, words.to_pylist()), pa.float64()
            )

    def build_score_columns(
        train_count: Column, natural_log_prob: Column
    ) -> list[Column]:
        return [
            (train_count > 0).cast("long").alias("n_known"),
            F.log10((train_count + 1) / smoothed_total).alias("base_score"),
            (natural_log_prob / math.log(10)).alias("score"),
        ]

    # Words are small but expensive to score, so use more partitions than the data size suggests.
    repartitioned = word_counts.repartition(get_shuffle_partitions(word_counts), "word")
    word_scores = stage(
        repartitioned.select(
            "word",
            "count",
            *build_score_columns(F.col("trained"), log_probability("word")),
        )
    )
    release_staged(word_counts)
    release_shuffles(docs.sparkSession)
    doc_scores = stage(_sum_document_scores(texts, word_scores, common_words))
    release_staged(word_scores)
    eos_scores = build_score_columns(
        F.lit(n_train_docs), F.lit(float(piece_log_probs[-1]))
    )
    n_known, base_score, score = (
        (F.col(name) + eos_score).alias(name)
        for name, eos_score in zip(_SUM_COLUMNS, eos_scores)
    )
    n_tokens = (F.col("n_words") + 1).alias("n_tokens")
    train_tokens_col = F.lit(train_tokens).cast("long").alias("train_tokens")
    return join_results(
        docs,
        doc_scores.select(
            *DOC_KEY, n_tokens, n_known, train_tokens_col, base_score, score
        ),
    )


def _count_words(texts: DataFrame) -> DataFrame:
    """Count each ``word`` across all texts (``count``) and across training texts (``trained``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                words, text_indices = split_lowercase_words(batch["text"][row_slice])
                is_training = batch["trains"][row_slice].to_numpy(zero_copy_only=False)[
                    text_indices
                ]
                encoded = words.dictionary_encode()
                word_ids, vocab_size = encoded.indices.to_numpy(), len(
                    encoded.dictionary
                )
                counts = (
                    np.bincount(ids, minlength=vocab_size)
                    for ids in (word_ids, word_ids[is_training])
                )
                yield pa.record_batch(
                    [encoded.dictionary, *counts], ["word", "count", "trained"]
                )

    schema = "word string, count long, trained long"
    partial_counts = texts.select("text", "trains").mapInArrow(count_partition, schema)
    return partial_counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in ("count", "trained"))
    )


def _count_pieces(word_counts: DataFrame, tokenizer_bytes: bytes) -> np.ndarray:
    """Count the occurrences of each subword piece in the tokenized training words."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_bytes)
        counts = np.zeros(len(tokenizer), np.int64)
        for batch in batches:
            encodings = tokenizer.encode(batch["word"].to_pylist(), num_threads=1)
            frequencies = np.repeat(
                batch["trained"].to_numpy(), [len(piece_ids) for piece_ids in encodings]
            )
            np.add.at(
                counts,
                np.fromiter(chain.from_iterable(encodings), np.int64),
                frequencies,
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    # The tokenizer needs far more memory than its input size, so split very long words into chunks.
    chunks = F.explode(F.regexp_extract_all("word", F.lit("(?s).{1,512}"), 0))
    train_words = word_counts.filter("trained > 0").select(
        chunks.alias("word"), "trained"
    )
    piece_counts = (
        train_words.mapInArrow(count_partition, "piece long, uses long")
        .groupBy("piece")
        .sum("uses")
    )
    totals = np.zeros(len(load_tokenizer(tokenizer_bytes)), np.int64)
    for piece_id, count in piece_counts.collect():
        totals[piece_id] = count
    return totals


def _is_frequent_word(word_scores: DataFrame, limit: int) -> Column:
    """Build a predicate matching at most ``limit`` of the most frequent words, without sorting them."""
    frequency_bin = F.floor(4 * F.log2("count"))
    histogram = sorted(
        word_scores.groupBy(frequency_bin).agg(F.count("*")).collect(), reverse=True
    )
    cumulative_counts = accumulate(n_words for _, n_words in histogram)
    excluded_bins = [
        bin_id
        for (bin_id, _), n_words in zip(histogram, cumulative_counts)
        if n_words > limit
    ]
    return (frequency_bin > max(excluded_bins, default=-1)) & (
        F.octet_length("word") <= MAX_COMMON_BYTES
    )


def _sum_document_scores(
    texts: DataFrame, word_scores: DataFrame, common_words: int
) -> DataFrame:
    """Return ``n_words`` and the summed word scores for each ``DOC_KEY``."""
    is_frequent = _is_frequent_word(word_scores, common_words)
    frequent_scores = (
        word_scores.filter(is_frequent)
        .select("word", *_SUM_COLUMNS)
        .toArrow()
        .combine_chunks()
    )

    @F.arrow_udf(
        "n_words long, n_known double, base_score double, score double, rare array<string>"
    )
    def sum_frequent(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _sum_frequent_word_scores(batch[row_slice], frequent_scores)
                for row_slice in iter_text_slices(batch)
            ]
        )

    partial_sums = stage(
        texts.select(*DOC_KEY, sum_frequent("text").alias("sums")).select(
            *DOC_KEY, "sums.*"
        )
    )
    rare_scores = word_scores.filter(~is_frequent)
    rare_occurrences = partial_sums.select(*DOC_KEY, F.explode("rare").alias("word"))
    scored_occurrences = lookup_join(
        rare_occurrences,
        rare_scores.drop("count"),
        ["word"],
        "inner",
        counts=rare_scores,
    )
    contributions = partial_sums.drop("rare").unionByName(
        scored_occurrences.drop("word"), allowMissingColumns=True
    )
    # Duplicate rows share a key and each contributes its words, so divide by the number of copies.
    n_copies = F.count("n_words")
    return contributions.groupBy(*DOC_KEY).agg(
        F.max("n_words").alias("n_words"),
        F.round(F.sum("n_known") / n_copies).cast("long").alias("n_known"),
        *((F.sum(name) / n_copies).alias(name) for name in ("base_score", "score")),
    )


def _sum_frequent_word_scores(texts: pa.Array, frequent_scores: pa.Table) -> pa.Array:
    words, text_indices = split_lowercase_words(texts)
    lookup_indices = (
        pc.index_in(words, frequent_scores["word"]).fill_null(-1).to_numpy()
    )
    is_frequent = lookup_indices >= 0

    def sum_per_text(
        indices: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, values, minlength=len(texts))

    columns = {"n_words": sum_per_text(text_indices)}
    for name in _SUM_COLUMNS:
        values = frequent_scores[name].to_numpy()[lookup_indices[is_frequent]]
        columns[name] = sum_per_text(text_indices[is_frequent], values).astype(float)
    offsets = sizes_to_offsets(sum_per_text(text_indices[~is_frequent])).astype(
        np.int32
    )
    columns["rare"] = pa.ListArray.from_arrays(offsets, words.filter(~is_frequent))
    return pa.record_batch(columns).to_struct_array()
