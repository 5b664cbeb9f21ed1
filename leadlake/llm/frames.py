"""Shared operator helpers: word tokenization, document keys and bounded training samples."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlake.functions.json_text import evaluate_once
from leadlake.operators.joins import lookup_join
from leadlake.sources.scratch import stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key that identifies a document in intermediate tables, even with a null or duplicate ID.
DOC_KEY = ["doc_id", "text_hash"]

_SAMPLE_HASH_RANGE = 2**53


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def gaps_between(spans: Column, length: Column) -> Column:
    """Return the gaps (``start``, ``end``) before, between and after possibly overlapping spans.

    Only the first and last gaps can be empty. Starts and ends are sorted independently: a gap
    exists wherever the n-th end precedes the next start.
    """

    def make_gap(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"))

    def drop_empty_inner_gaps(gaps: Column) -> Column:
        return F.filter(
            gaps, lambda gap, i: (gap.start < gap.end) | i.isin(0, F.size(gaps) - 1)
        )

    gap_starts = F.concat(F.array(F.lit(0)), F.sort_array(spans["end"]))
    gap_ends = F.concat(F.sort_array(spans["start"]), F.array(length))
    return evaluate_once(
        F.zip_with(gap_starts, gap_ends, make_gap), drop_empty_inner_gaps
    )


def select_keyed_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``DOC_KEY``, ``text`` and ``extra_cols`` to avoid column name collisions."""
    text_hash = F.xxhash64("text").alias("text_hash")
    return docs.select("doc_id", text_hash, text_or_empty().alias("text"), *extra_cols)


def join_results(
    docs: DataFrame, results: DataFrame, also_by: Sequence[str] = ()
) -> DataFrame:
    """Left join ``results``, unique per ``DOC_KEY`` and ``also_by``, onto ``docs`` (null-safe)."""
    result_cols = [name for name in results.columns if name not in (*DOC_KEY, *also_by)]
    # Hash before the join so that the text is not shuffled unless the caller selects it.
    hash_col = f"text_hash_{uuid.uuid4().hex}"
    hashed_df = docs.drop(*result_cols).withColumn(hash_col, F.xxhash64("text"))
    key_conditions = [f"doc.{name} <=> found.{name}" for name in ("doc_id", *also_by)]
    join_condition = F.expr(
        " AND ".join([*key_conditions, f"{hash_col} = found.text_hash"])
    )
    joined_df = hashed_df.alias("doc").join(
        results.alias("found"), join_condition, "left"
    )
    return joined_df.select("doc.*", *(f"found.{name}" for name in result_cols)).drop(
        hash_col
    )


def with_struct_fields(docs: DataFrame, struct: Column, *names: str) -> DataFrame:
    """Add the named fields of ``struct`` as columns, evaluating the struct once per row."""
    temp_col = names[0]
    return docs.withColumn(temp_col, struct).withColumns(
        {name: F.col(temp_col)[name] for name in names}
    )


def held_out(num_folds: int, fold: int = 2) -> Column:
    """Return whether ``doc_id`` hashes to the holdout fold. Null IDs are never held out."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def sample_per_label(df: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct rows per non-null ``label`` using a hash of all columns.

    ``draw`` is the 1-based row number within a label, and ``count`` is the label's total number of
    distinct rows, so duplicates do not affect the result. Rows are pre-filtered map-side: apart
    from one hash per row, only about twice the limit per label is shuffled.
    """
    df, row_hash = df.filter("label IS NOT NULL"), F.xxhash64(*df.columns)
    label_counts_df = stage(
        df.groupBy("label").agg(
            F.count("*").alias("count"), F.count_distinct(row_hash).alias("kinds")
        )
    )
    distinct_counts_df = label_counts_df.selectExpr("label", "kinds AS count")
    sample_key = F.pmod(row_hash, F.lit(_SAMPLE_HASH_RANGE)) / _SAMPLE_HASH_RANGE
    candidates_df = lookup_join(
        df, distinct_counts_df, ["label"], "inner", counts=label_counts_df
    ).filter(sample_key * F.col("count") < 2 * limit + 16)
    row_number = F.row_number().over(Window.partitionBy("label").orderBy(sample_key))
    return (
        candidates_df.distinct()
        .withColumn("draw", row_number)
        .filter(F.col("draw") <= limit)
    )
