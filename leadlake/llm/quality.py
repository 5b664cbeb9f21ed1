"""Score quality by comparing compressed sizes under dictionaries built from good and bad text."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.llm.compression import build_dictionaries, make_compressed_size_fn
from leadlake.llm.frames import sample_per_label, text_or_empty
from leadlake.sources.scratch import staged

# Small blocks keep the compressor reliant on the dictionaries, which matters most with few labels.
BLOCK_BYTES = 256

# Smooth each score with this many bytes of typical text, since very short texts carry little signal.
PRIOR_BYTES = 128

# Maximum number of texts per dictionary, so that each contributes a passage and not just a word.
DICTIONARY_TEXTS = 512


@dataclass(frozen=True)
class QualityModel:
    """Two compression dictionaries and a calibration curve from savings rate to probability."""

    bad: bytes
    good: bytes
    typical_saving: float
    savings: np.ndarray
    probabilities: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4000,
    dictionary_bytes: int = 256 * 1024,
) -> QualityModel:
    """Fit the model on at most ``sample_rows`` documents per ``quality`` class (0 or 1).

    Part of the sample is used to build the dictionaries. The rest calibrates the score by isotonic
    regression, reweighted to match the class proportions in the full label set.

    Null labels and labels with a null or unknown ID are ignored. Duplicate labels count once, and
    an ID with both labels counts toward both classes. If several texts share an ID, the
    lexicographically smallest is used. With no bad examples every text scores 1; with only bad
    examples every text scores 0.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    sampled_labels = sample_per_label(
        valid_labels.selectExpr("doc_id", "int(quality) AS label"), sample_rows
    )
    examples = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("label", "draw", "count")
        .agg(F.min("text").alias("text"))
    )
    in_dictionary = (F.col("draw") % 2 == 1) & (F.col("draw") < 2 * DICTIONARY_TEXTS)
    with staged(examples) as sample:
        dictionaries = build_dictionaries(
            sample.filter(in_dictionary), dictionary_bytes
        )
        bad_dictionary = dictionaries.get(0, b"")
        good_dictionary = dictionaries.get(1, b"")

        @F.arrow_udf("long")
        def compute_bytes_saved(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compressed_sizes = make_compressed_size_fn(
                [bad_dictionary, good_dictionary], BLOCK_BYTES
            )
            return (pa.array(compressed_sizes(texts) @ [1, -1]) for texts in batches)

        holdout = sample.filter(~in_dictionary)
        # If the holdout lacks a class, calibrate on the full sample, including the dictionary texts.
        calibration = (
            holdout if holdout.select("label").distinct().count() == 2 else sample
        )
        measurements = calibration.select(
            "label", "count", compute_bytes_saved("text"), F.octet_length("text")
        )
        y, class_sizes, bytes_saved, lengths = (
            np.array(measurements.collect(), np.int64).reshape(-1, 4).T
        )

    if len(set(y)) < 2:
        return QualityModel(
            bad_dictionary,
            good_dictionary,
            0.0,
            np.zeros(1),
            np.array([float(y.all())]),
        )
    sample_weight = class_sizes / np.bincount(y)[y]
    prior_rate = float(
        np.average(bytes_saved / np.maximum(lengths, 1), weights=sample_weight)
    )
    curve = fit_isotonic_regression(
        _smoothed_savings_rate(bytes_saved, lengths, prior_rate), y, sample_weight
    )
    return QualityModel(bad_dictionary, good_dictionary, prior_rate, *curve)


def _smoothed_savings_rate(
    bytes_saved: np.ndarray, lengths: np.ndarray, prior_rate: float
) -> np.ndarray:
    return (bytes_saved + PRIOR_BYTES * prior_rate) / (lengths + PRIOR_BYTES)


def fit_isotonic_regression(
    x: np.ndarray, y: np.ndarray, sample_weight: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a non-decreasing curve with the pool adjacent violators algorithm and return its knots.

    Fitted values are smoothed to lie strictly within (0, 1), then the endpoints are extended to
    (-1, 0) and (1, 1) so that scores still rank texts on either side of the uncertain range.
    """
    unique_x, inverse = np.unique(x, return_inverse=True)
    positive_weights = np.bincount(inverse, sample_weight * y)
    total_weights = np.bincount(inverse, sample_weight)
    pools = []
    for end_x, positive, total in zip(unique_x, positive_weights, total_weights):
        start_x = end_x
        while pools and pools[-1][2] / pools[-1][3] >= positive / total:
            start_x, _, pooled_positive, pooled_total = pools.pop()
            positive = positive + pooled_positive
            total = total + pooled_total
        pools.append((start_x, end_x, positive, total))
    pool_array = np.array(pools)
    knots = pool_array[:, :2].ravel()
    probabilities = np.repeat(
        (len(x) * pool_array[:, 2] / pool_array[:, 3] + 1) / (len(x) + 2), 2
    )
    if len(pools) > 1:
        knots[[0, -1]], probabilities[[0, -1]] = (-1, 1), (0, 1)
    return knots, probabilities


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score``, the probability that the full text is good, and ``predicted`` (1 or 0).

    A score equal to the threshold predicts 1. A null or empty text is scored at the model's typical
    savings rate. No shuffle is required. Duplicate rows are preserved and empty input gives empty
    output. Other columns pass through unless an output column has the same name.
    """

    @F.arrow_udf("double")
    def predict_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressed_sizes = make_compressed_size_fn([model.bad, model.good], BLOCK_BYTES)
        for texts in batches:
            lengths = pc.binary_length(texts).to_numpy()
            savings_rate = _smoothed_savings_rate(
                compressed_sizes(texts) @ [1, -1], lengths, model.typical_saving
            )
            yield pa.array(np.interp(savings_rate, model.savings, model.probabilities))

    scored = docs.withColumn("score", predict_probability(text_or_empty()))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
