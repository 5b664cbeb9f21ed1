"""Secret scanning with regexes and Markov models that separate random strings from identifiers."""

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.functions.json_text import evaluate_once
from leadlake.llm.frames import gaps_between, sample_per_label, text_or_empty
from leadlake.sources.scratch import stage

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 6
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
HEX_STRING_PATTERN = r"[0-9a-f]{24,}"
CANDIDATE_PATTERN = r"[A-Za-z0-9+/_=-]{16,}"

# The order breaks ties between spans with the same start offset.
SECRET_KINDS = ("assign", "access", "hex", "random")

CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_=-",
)
ALPHABET = "".join(CHARACTER_CLASSES)

# Interpolation weight of the character-class model in each transition probability. This smoothing
# stops identifiers from scoring as random just because their bigrams were not seen in training.
CLASS_WEIGHT = 0.3

# Long strings are processed in chunks of this size, never as a single array of characters.
_CHUNK_CHARS = 512

# Words that are common in source code identifiers but may be missing from prose.
CODE_WORDS = """
    account address application array async buffer build cache callback check class client column
    config connection context count create database default delete description error event exception
    factory field file format function get handler helper http image index input item json key
    length library list manager max message method module name number object option output package
    parse path process project query request response result service session set size source status
    string system table test type update user util value version view window worker write
""".split()


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios of random versus ordinary strings, one per ``ALPHABET`` bigram."""

    log_ratios: tuple[float, ...]


def generate_training_examples(
    docs: DataFrame, sample_rows: int = 2000, examples: int = 20_000
) -> DataFrame:
    """Generate synthetic training rows (``token``, ``secret``), about ``examples`` per label.

    Intended for corpora without labelled data. Negative examples are identifiers, paths, separator
    lines and numbers, built from ``CODE_WORDS`` and the words of at most ``sample_rows`` texts.
    Positive examples are hash digests in common key encodings.
    """
    labelled = docs.select(F.when(F.col("text") != "", "filled").alias("label"), "text")
    sample = stage(sample_per_label(labelled, sample_rows))
    examples_per_text = math.ceil(examples / max(sample.count(), 1))
    text_words = F.regexp_extract_all(F.lower("text"), F.lit(r"\b[a-z]{2,24}\b"), 0)
    seed_rows = sample.select("draw", text_words.alias("words")).withColumn(
        "number", F.explode(F.sequence(F.lit(1), F.lit(examples_per_text)))
    )

    def random_int(salt: int, upper_bound: Column) -> Column:
        return F.pmod(
            F.xxhash64("draw", "number", F.lit(salt)), F.greatest(upper_bound, F.lit(1))
        )

    def random_choice(salt: int, choices: Column) -> Column:
        return F.get(choices, random_int(salt, F.size(choices)).cast("int"))

    code_words = F.split(F.lit(" ".join(CODE_WORDS)), " ")
    use_text_words = (F.col("number") % 2 == 0) & (F.size("words") > 0)
    vocabulary = F.when(use_text_words, F.col("words")).otherwise(code_words)
    token_parts = seed_rows.select(
        "draw",
        "number",
        F.array(*(random_choice(salt, vocabulary) for salt in (1, 2, 3))).alias(
            "parts"
        ),
        random_int(4, F.lit(10**16)).cast("string").alias("digits"),
        F.sha2(F.concat_ws(":", "draw", "number"), 512).alias("digest"),
    )
    non_secret = random_choice(
        5, F.array(*_identifier_variants(F.col("parts"), F.col("digits")))
    )
    secret = random_choice(6, F.array(*_keys(F.col("digest"))))
    return token_parts.select(
        F.stack(F.lit(2), non_secret, F.lit(False), secret, F.lit(True)).alias(
            "token", "secret"
        )
    )


def _identifier_variants(parts: Column, digits: Column) -> list[Column]:
    pascal_case = F.array_join(F.transform(parts, lambda part: F.initcap(part)), "")
    return [
        *(F.array_join(parts, separator) for separator in ("", "_", "-", "/")),
        F.upper(F.array_join(parts, "_")),
        pascal_case,
        F.concat(pascal_case, F.left(digits, F.lit(2))),
        F.concat_ws("-", parts[0], F.left(digits, F.lit(4)), F.right(digits, F.lit(2))),
        F.concat_ws("_", parts[0], F.left(digits, F.lit(4)), parts[1]),
        F.concat_ws("=", parts[0], parts[1]),
        F.concat_ws(
            "", *(F.repeat(F.lit(char), 8) for char in CHARACTER_CLASSES[-1]), parts[0]
        ),
        digits,
    ]


def _keys(digest: Column) -> list[Column]:
    hexadecimal = F.left(digest, F.lit(40))
    base64 = F.left(F.base64(F.unhex(digest)), F.lit(40))
    alphanumeric = F.translate(base64, "+/", "")
    return [
        hexadecimal,
        F.upper(hexadecimal),
        base64,
        F.translate(base64, "+/", "-_"),
        alphanumeric,
        F.lower(alphanumeric),
        F.upper(alphanumeric),
    ]


def train_secret_model(examples: DataFrame) -> SecretModel:
    """Fit one first-order Markov chain to the ``secret`` tokens and another to the rest.

    Transitions are counted in Spark; the collected counts have at most two rows per ``ALPHABET``
    bigram. Null tokens and labels are ignored. With no examples the two chains are identical, so no
    string is classified as random.
    """
    chars = F.split("token", "")
    next_chars = F.slice(chars, 2, F.length("token"))
    bigrams = F.explode(F.zip_with(chars, next_chars, lambda a, b: F.concat(a, b)))
    counts = (
        examples.select("secret", bigrams.alias("pair"))
        .filter(F.translate("pair", ALPHABET, "") == "")
        .groupBy("secret", "pair")
        .count()
        .collect()
    )
    secret_probs, non_secret_probs = (
        _transition_probabilities(
            Counter({pair: count for label, pair, count in counts if label is target})
        )
        for target in (True, False)
    )
    return SecretModel(
        tuple(math.log(p / q) for p, q in zip(secret_probs, non_secret_probs))
    )


def _transition_probabilities(counts: Counter) -> list[float]:
    """Return character transition probabilities, interpolated with class-level probabilities."""

    def count_transitions(from_chars: str, to_chars: str) -> int:
        return sum(
            counts[first + second] for first in from_chars for second in to_chars
        )

    probabilities = []
    for source in CHARACTER_CLASSES:
        class_total = count_transitions(source, ALPHABET) + len(CHARACTER_CLASSES)
        class_probs = {}
        for target in CHARACTER_CLASSES:
            class_probs |= dict.fromkeys(
                target,
                (count_transitions(source, target) + 1) / class_total / len(target),
            )
        for first in source:
            char_total = count_transitions(first, ALPHABET)
            for second, class_prob in class_probs.items():
                char_prob = (counts[first + second] + class_prob) / (char_total + 1)
                probabilities.append(
                    CLASS_WEIGHT * class_prob + (1 - CLASS_WEIGHT) * char_prob
                )
    return probabilities


def log_likelihood_ratio(token: Column, model: SecretModel) -> Column:
    """Return the natural-log likelihood ratio that a token of ``ALPHABET`` characters is random."""
    ratios = F.lit(np.array(model.log_ratios))

    def score_char(acc: Column, char: Column) -> Column:
        code = F.position(char, F.lit(ALPHABET)) - 1
        ratio = F.get(ratios, acc.code * len(ALPHABET) + code)
        return F.struct(
            (acc.total + F.nvl(ratio, F.lit(0))).alias("total"), code.alias("code")
        )

    def score_chunk(acc: Column, chunk: Column) -> Column:
        return F.aggregate(F.split(chunk, ""), acc, score_char)

    initial = F.struct(F.lit(0.0).alias("total"), F.lit(None).cast("int").alias("code"))
    return F.aggregate(_split_into_chunks(token), initial, score_chunk).total


def _split_into_chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0)


def find_secrets(
    docs: DataFrame, model: SecretModel, min_log_ratio: float = 8.0
) -> DataFrame:
    """Add ``secrets``, the sorted spans (``kind``, ``start``, ``end``) detected in each full text.

    Offsets are zero-based code points with an exclusive end. Spans of the same kind never overlap.

    - ``assign``: a keyword such as password or token that is assigned a value of six or more
      characters.
    - ``access``: a cloud access key ID.
    - ``hex``: 24 or more lowercase hexadecimal digits.
    - ``random``: 16 or more key characters with a log-likelihood ratio >= ``min_log_ratio``.

    Null or empty text has no spans. No shuffle is needed. Duplicate rows are retained, empty input
    gives empty output, and other columns pass through, except an existing ``secrets`` column.
    """
    text = text_or_empty()

    def has_long_value(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_CHARS
        )

    def is_likely_random(match: Column) -> Column:
        return log_likelihood_ratio(match, model) >= min_log_ratio

    spans = F.concat(
        _find_match_spans(text, "assign", ASSIGNMENT_PATTERN, has_long_value),
        _find_match_spans(text, "access", ACCESS_KEY_PATTERN),
        _find_match_spans(text, "hex", HEX_STRING_PATTERN),
        _find_match_spans(text, "random", CANDIDATE_PATTERN, is_likely_random),
    )
    return docs.withColumn("secrets", F.transform(F.sort_array(spans), _drop_rank))


def _drop_rank(span: Column) -> Column:
    return F.struct(*(span[name].alias(name) for name in ("kind", "start", "end")))


def _find_match_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] = F.isnotnull,
) -> Column:
    """Return the spans of the regex matches that satisfy ``predicate``.

    Offsets are derived from the cumulative lengths of all matches and the gaps before them.
    """

    def build_span(match: Column, end: Column) -> Column:
        fields = F.struct(
            (end - F.length(match)).alias("start"),
            F.lit(SECRET_KINDS.index(kind)).alias("rank"),
            end.alias("end"),
            F.lit(kind).alias("kind"),
        )
        return F.when(predicate(match), fields)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        strides = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.array_compact(F.zip_with(matches, _prefix_sums(strides), build_span))
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return evaluate_once(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan; appending one at a time would be quadratic."""

    def add_shifted(sums: Column, level: Column) -> Column:
        shift = F.pow(F.lit(2), level).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - shift), F.lit(0))
        )

    def scan(values: Column) -> Column:
        levels = F.sequence(F.lit(0), F.floor(F.log2(F.size(values))))
        return F.aggregate(levels, values, add_shifted)

    return evaluate_once(numbers, scan)


def redact(text: Column, spans: Column, placeholder: str = "[SECRET]") -> Column:
    """Replace each group of overlapping or adjacent spans with a single placeholder."""

    # substr scans from the start of the string, so slice each gap from only the chunks it covers.
    def replace_spans(chunks: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            first, last = (
                (offset / _CHUNK_CHARS).cast("int") for offset in (gap.start, gap.end)
            )
            covering_text = F.array_join(
                F.slice(chunks, first + 1, last - first + 1), ""
            )
            return covering_text.substr(
                gap.start % _CHUNK_CHARS + 1, gap.end - gap.start
            )

        return F.array_join(
            F.transform(gaps_between(spans, F.length(text)), extract_gap), placeholder
        )

    return F.when(
        F.size(spans) > 0, evaluate_once(_split_into_chunks(text), replace_spans)
    ).otherwise(text)
