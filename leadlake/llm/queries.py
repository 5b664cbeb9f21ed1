"""Queries that run each corpus operator on the tables in a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.llm.chat import format_chats
from leadlake.llm.decontamination import find_contamination
from leadlake.llm.frames import held_out, text_or_empty
from leadlake.llm.host_rules import apply_host_rules
from leadlake.llm.language import identify_languages, train_language_dictionaries
from leadlake.llm.likelihood import score_likelihood
from leadlake.llm.minhash import group_near_duplicates
from leadlake.llm.mixing import MixConfig, mix_sources
from leadlake.llm.quality import train_quality_model, score_quality
from leadlake.llm.repeats import remove_repeats
from leadlake.llm.secrets import (
    generate_training_examples,
    find_secrets,
    train_secret_model,
)
from leadlake.llm.shingles import MinHashConfig
from leadlake.llm.tables import load

# The production mix. Unlisted sources default to the web domain.
TRAINING_MIX = MixConfig(
    domain_of_source={
        **dict.fromkeys(("src1", "src2", "src3"), "books"),
        **dict.fromkeys(("src4", "src5", "src6", "src7", "src8"), "news"),
    },
    weights={
        "domain": {"web": 0.5, "news": 0.2, "books": 0.3},
        "lang": {"en": 3.0, "de": 1.0, "es": 1.0, "fr": 1.0},
    },
    max_epochs=3,
)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = load(spark, data_dir, "documents").withColumn("held_out", held_out(4))
    predictions = identify_languages(
        docs, train_language_dictionaries(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "margin", "lang_accepted"
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing for some word substitutions."""
    docs = load(spark, data_dir, "documents")
    contamination = find_contamination(docs, load(spark, data_dir, "benchmark"))
    return contamination.select(
        "doc_id", "contaminated", "item_id", "matched_words", "first_word"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on the labels that are not held out."""
    docs = load(spark, data_dir, "documents").withColumn("held_out", held_out(4))
    model = train_quality_model(
        docs, load(spark, data_dir, "labels").filter(~held_out(4))
    )
    return score_quality(docs, model).select("doc_id", "held_out", "score", "predicted")


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation for training, with a loss mask that selects assistant messages."""
    return format_chats(load(spark, data_dir, "conversations"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the quality rules and compare its source with all other sources."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    result_columns = ["base_failed", "kept", "rule_failed", "host", "host_failure_rate"]
    return apply_host_rules(load(spark, data_dir, "documents")).select(
        "doc_id", *count_columns, *result_columns
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out one seventh from training."""
    docs = load(spark, data_dir, "documents").withColumn("held_out", held_out(7))
    score_columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return score_likelihood(docs, ~F.col("held_out")).select(
        "doc_id", "held_out", *score_columns
    )


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production mix, with one row per document for each epoch that uses it."""
    mixed = mix_sources(load(spark, data_dir, "documents"), TRAINING_MIX)
    return mixed.drop("text", "n_chars")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents sharing 80% of their four-word shingles, marking the smallest ID as kept."""
    grouped = group_near_duplicates(
        load(spark, data_dir, "documents"), MinHashConfig(words=4)
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing repeated passages of at least 200 bytes."""
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return remove_repeats(load(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's pattern matches by kind and list the spans of all detected secrets."""
    docs = load(spark, data_dir, "documents")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    pattern_kinds = ("assign", "access", "hex")
    return find_secrets(
        docs, train_secret_model(generate_training_examples(docs))
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )
