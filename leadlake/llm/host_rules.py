"""Document-level quality rules and host-level filtering by rule failure rate."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.functions.json_text import evaluate_once
from leadlake.functions.links import extract_hostname
from leadlake.llm.frames import (
    DOC_KEY,
    WORD_PATTERN,
    join_results,
    select_keyed_text,
    words,
)
from leadlake.operators.joins import lookup_join
from leadlake.sources.scratch import stage

SYMBOL_PATTERN = r"[#*$%&|<>]"

# Bounds on the prior strength, as a document pseudo-count. Unclamped, it would be infinite if hosts
# differ only by sampling noise, and zero if every host's documents either all pass or all fail.
PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class HostRuleConfig:
    """Thresholds for the two base rules, the two host-only rules and the host failure rate."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 30
    max_host_failure_rate: float = 0.5


def apply_host_rules(
    docs: DataFrame, origin: str = "source", rules: HostRuleConfig = HostRuleConfig()
) -> DataFrame:
    """Add quality metrics over each full text, its host's failure rate and a ``kept`` flag.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    - ``base_failed``: the text has too few words or too many repeated words.
    - ``rule_failed``: ``base_failed``, too many symbols, or too many duplicate lines.
    - ``host``: the ``origin`` column, normalized to its domain if it is a URL.
    - ``host_failure_rate``: the host's ``rule_failed`` rate, shrunk towards the mean across hosts
      by a fitted beta prior, so that a few bad documents do not filter out a small host.
    - ``kept``: the base rules pass and the host failure rate does not exceed the threshold.

    A null or empty text has no words and fails. Rows with a null origin have a null host and rate,
    so only the base rules apply. IDs may be null or non-unique. Duplicate rows are preserved and
    each is counted, and empty input produces empty output. Other columns pass through unless an
    output column has the same name.
    """
    domain = F.regexp_replace(
        F.coalesce(extract_hostname(F.col(origin)), F.lower(origin)), r"^www\.", ""
    )
    metrics_df = stage(
        _evaluate_rules(select_keyed_text(docs, domain.alias("host")), rules)
    )
    host_stats_df = stage(
        metrics_df.groupBy("host").agg(
            F.count("*").alias("count"), F.count_if("rule_failed").alias("failures")
        )
    )
    known_hosts_df = host_stats_df.filter("host IS NOT NULL")
    alpha, beta = fit_beta_prior(known_hosts_df)
    smoothed_rate = (F.col("failures") + alpha) / (F.col("count") + alpha + beta)
    rates_df = known_hosts_df.select("host", smoothed_rate.alias("host_failure_rate"))
    joined_df = lookup_join(
        metrics_df.distinct(), rates_df, ["host"], counts=host_stats_df
    )
    host_passes = F.coalesce(
        F.col("host_failure_rate") <= rules.max_host_failure_rate, F.lit(True)
    )
    results_df = joined_df.withColumn("kept", ~F.col("base_failed") & host_passes)
    return join_results(docs.withColumn("host", domain), results_df, also_by=["host"])


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to per-host ``failures`` and ``count``, and return (alpha, beta).

    Uses the method of moments: the variance of the observed rates, minus the sampling variance
    expected from the host sizes. Hosts are weighted equally regardless of size.
    """
    rate = F.col("failures") / F.col("count")
    moments_df = host_stats.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("count"))
    )
    mean, variance, mean_inv_count = moments_df.first()
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    mean, strength = mean or 0.0, max_strength
    if variance and mean_inv_count < 1:
        correlation = (variance / (mean * (1 - mean)) - mean_inv_count) / (
            1 - mean_inv_count
        )
        if correlation > 0:
            strength = min(max(1 / correlation - 1, min_strength), max_strength)
    return mean * strength, (1 - mean) * strength


def _evaluate_rules(texts: DataFrame, rules: HostRuleConfig) -> DataFrame:
    def exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
        return 100 * F.col(count_col) > percent * F.col(total_col)

    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
    }
    too_short = F.col("n_words") < rules.min_words
    too_repetitive = exceeds_percent(
        "n_repeat_words", rules.max_repeat_percent, "n_words"
    )
    too_many_symbols = exceeds_percent(
        "n_symbols", rules.max_symbol_percent, "word_chars"
    )
    too_many_dup_lines = exceeds_percent(
        "n_dup_lines", rules.max_dup_line_percent, "n_lines"
    )
    return (
        texts.withColumns({"words": words(F.col("text")), "lines": lines})
        .select(
            *DOC_KEY,
            "host",
            *(count.cast("long").alias(name) for name, count in counts.items())
        )
        .withColumn("base_failed", too_short | too_repetitive)
        .withColumn(
            "rule_failed", F.col("base_failed") | too_many_symbols | too_many_dup_lines
        )
        .drop("n_lines")
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count words in repeated trigrams, sorting by 64-bit hash to make duplicates adjacent."""

    def make_trigram(pos: Column) -> Column:
        trigram_hash = F.xxhash64(tokens[pos], tokens[pos + 1], tokens[pos + 2])
        return F.struct(trigram_hash.alias("content"), pos.alias("at"))

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            previous = F.get(sorted_trigrams, i - 1)
            following = F.get(sorted_trigrams, i + 1)
            return (previous.content == trigram.content) | (
                following.content == trigram.content
            )

        spans = F.transform(
            F.filter(sorted_trigrams, is_duplicate),
            lambda x: F.sequence(x.at, x.at + 2),
        )
        return F.size(F.array_distinct(F.flatten(spans)))

    trigrams = F.transform(F.sequence(F.lit(0), F.size(tokens) - 3), make_trigram)
    return F.when(
        F.size(tokens) > 3, evaluate_once(F.sort_array(trigrams), count_covered_words)
    ).otherwise(0)
