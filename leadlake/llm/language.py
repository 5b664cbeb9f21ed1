"""Language identification that picks the language whose dictionary compresses a text best."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.llm.compression import build_dictionaries, make_compressed_size_fn
from leadlake.llm.frames import sample_per_label, with_struct_fields

UNDETERMINED = "und"

BLOCK_BYTES = 4096


def _normalized_letters() -> Column:
    """Return lowercased ``text`` without digits or punctuation, or empty if it has no letters."""
    normalized = F.regexp_replace(F.lower("text"), r"[^\p{L}\p{M} ][^\p{L}\p{M}]*", " ")
    return F.when(F.col("text").rlike(r"\p{L}"), normalized).otherwise("")


def train_language_dictionaries(
    docs: DataFrame, sample_rows: int = 512, dictionary_bytes: int = 128 * 1024
) -> dict[str, bytes]:
    """Train a compression dictionary per ``lang`` on a sample of up to ``sample_rows`` texts each.

    Rows with a null language or no letters are ignored, and duplicate texts count once.
    """
    labelled_df = docs.filter(F.col("text").rlike(r"\p{L}")).selectExpr(
        "lang AS label", "text"
    )
    sample_df = sample_per_label(labelled_df, sample_rows)
    return build_dictionaries(
        sample_df.withColumn("text", _normalized_letters()), dictionary_bytes
    )


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Predict each document's language from its full text, without a shuffle.

    - ``lang_pred``: the language with the smallest compressed size; ties are broken by name.
    - ``score``: its normalized weight from 0 to 1, where each extra compressed byte halves a
      language's weight.
    - ``margin``: the relative size reduction over the runner-up; 1 if there is only one language.
    - ``lang_accepted``: ``lang_pred``, or ``und`` if the margin is below ``min_margin``, as happens
      for mixed-language texts and languages not seen in training.

    Both language columns are ``und``, with score and margin 0, if the text is null or has no
    letters, or if there are no dictionaries. Duplicate rows are preserved, and empty input produces
    empty output. Other columns pass through unless an output column has the same name.
    """
    languages = sorted(dictionaries)
    labels = np.array([*languages, UNDETERMINED], object)

    @F.arrow_udf("lang_pred string, score double, margin double, lang_accepted string")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute_sizes = make_compressed_size_fn(
            [dictionaries[language] for language in languages], BLOCK_BYTES
        )
        for texts in batches:
            best_idx, score, margin = _select_best_language(compute_sizes(texts))
            accepted_idx = np.where(margin >= min_margin, best_idx, -1)
            columns = {
                "lang_pred": pa.array(labels[best_idx], pa.string()),
                "score": score,
                "margin": margin,
                "lang_accepted": pa.array(labels[accepted_idx], pa.string()),
            }
            yield pa.record_batch(columns).to_struct_array()

    return with_struct_fields(
        docs, predict(_normalized_letters()), *predict.returnType.names
    )


def _select_best_language(
    sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's argmin (-1 if it has no non-zero size), score and margin."""
    best_idx = np.full(len(sizes), -1)
    score = np.zeros(len(sizes))
    margin = np.zeros(len(sizes))
    is_scorable = sizes.any(axis=1)
    if is_scorable.any():
        sorted_sizes = np.sort(sizes[is_scorable], axis=1)
        runner_up = sorted_sizes[:, 1] if sorted_sizes.shape[1] > 1 else np.inf
        best_idx[is_scorable] = sizes[is_scorable].argmin(axis=1)
        score[is_scorable] = 1 / np.exp2(sorted_sizes[:, :1] - sorted_sizes).sum(axis=1)
        margin[is_scorable] = 1 - sorted_sizes[:, 0] / runner_up
    return best_idx, score, margin
