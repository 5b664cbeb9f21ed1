"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes the Spark session, the previous stage's full output, and the data directory. It
returns the ``documents`` columns and ignores any others; the last stage adds its own columns. Every
stage accepts null or duplicate IDs, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.llm.cli import run_job_cli
from leadlake.llm.decontamination import find_contamination
from leadlake.llm.minhash import drop_near_duplicates
from leadlake.llm.mixing import mix_sources
from leadlake.llm.quality import train_quality_model, score_quality
from leadlake.llm.queries import TRAINING_MIX
from leadlake.llm.secrets import (
    generate_training_examples,
    find_secrets,
    train_secret_model,
    redact,
)
from leadlake.llm.tables import TABLE_COLUMNS, load
from leadlake.sources.scratch import release_staged, stage

DOCUMENT_COLUMNS = TABLE_COLUMNS["documents"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``.

    Null and empty texts are scored like a typical text. Duplicate rows are all kept or all dropped.
    """
    model = train_quality_model(
        load(spark, sf_dir, "documents"), load(spark, sf_dir, "labels")
    )
    return (
        score_quality(docs.select(*DOCUMENT_COLUMNS), model)
        .filter("predicted = 1")
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% overlap in five-word shingles).

    Duplicate rows are reduced to one. Null and empty texts are never clustered and are all kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that overlap the benchmark.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    flagged_df = find_contamination(
        docs.select(*DOCUMENT_COLUMNS), load(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select(*DOCUMENT_COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` for the redacted texts.

    All rows are kept, including duplicates. Rows without secrets, such as null texts, are unchanged.
    """
    scanned_df = find_secrets(
        docs.select(*DOCUMENT_COLUMNS),
        train_secret_model(generate_training_examples(docs)),
    )
    redacted_df = scanned_df.withColumn("text", redact(F.col("text"), F.col("secrets")))
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to the target domain, language and source weights.

    Null and empty texts are dropped, a null language or source forms its own group, and
    duplicate rows are all sampled or all dropped.
    """
    return mix_sources(docs.select(*DOCUMENT_COLUMNS), TRAINING_MIX)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage."""
    docs = load(spark, sf_dir, "documents")
    staged_dfs = []
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
        release_staged(*staged_dfs)
        staged_dfs = [docs]
    return docs


if __name__ == "__main__":
    run_job_cli(run)
