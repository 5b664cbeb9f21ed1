"""Benchmark contamination detection using spaced seeds, which tolerate word substitutions.

A mask such as ``1111101`` hashes the words at its 1 positions and ignores the rest. Masks are
chosen so that at least one avoids all substituted words, wherever they fall in an overlap. Joining
on the seed hash therefore finds every overlap, and only the surrounding words need to be compared.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.functions.json_text import evaluate_once
from leadlake.llm.frames import DOC_KEY, join_results, select_keyed_text, text_or_empty
from leadlake.operators.joins import many_to_many_join
from leadlake.sources.scratch import release_staged, stage

TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Benchmark seeds are broadcast as a Bloom filter of at most 2 ** 21 rows of 64 bits, regardless of
# benchmark size. A fuller filter passes more false positives to the join, but never drops a match.
BLOOM_SLOT_EXPR = "shiftrightunsigned(seed, 64 - 21)"
BLOOM_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in (0, 6, 12)
)


@dataclass(frozen=True)
class OverlapConfig:
    """Defines an overlap as ``window`` aligned positions with at most ``substitutions`` mismatches.

    An item too short to meet that threshold must match exactly and in full. Items with fewer than
    ``shortest_item`` words never match, since such phrases occur in clean text by chance.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111101", "1011000111")
    shortest_item: int = 8

    def __post_init__(self) -> None:
        if all(offsets[-1] >= self.shortest_item for offsets in self.offsets):
            raise ValueError(f"No mask fits in an item of {self.shortest_item} words.")
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(
                all(shift + offset not in mismatches for offset in offsets)
                for offsets in self.offsets
                for shift in range(self.window - offsets[-1])
            ):
                raise ValueError(
                    f"No mask fits between replaced words at {mismatches}."
                )

    @property
    def offsets(self) -> list[list[int]]:
        """The offsets of each mask's 1 bits, relative to its first 1 bit."""
        return [
            [i for i, bit in enumerate(mask.strip("0")) if bit == "1"]
            for mask in self.masks
        ]

    @property
    def reach(self) -> int:
        """The maximum number of positions before a seed at which its window can start."""
        return self.window - 1 - min(offsets[-1] for offsets in self.offsets)

    def needed(self, item_word_count: Column) -> Column:
        """Return the number of matching words required per window for an item of this length."""
        exact_match_words = F.greatest(item_word_count, F.lit(self.shortest_item))
        return F.least(exact_match_words, F.lit(self.window - self.substitutions))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Flag documents whose text overlaps the ``text`` of a benchmark item at any position.

    Words are lowercased runs of letters and digits. Positions past the end of either text count as
    mismatches, so by default 11 consecutive matching words form an overlap. A shorter match counts
    only if it covers an entire item of at least 8 words.

    - ``contaminated``: whether the document has an overlap.
    - ``item_id``: the smallest ID among the overlapping items; null if there is no overlap or all
      their IDs are null.
    - ``matched_words``: the maximum number of matching words in one overlap, or 0.
    - ``first_word``: the zero-based word position of the first seed in an overlap, or null.

    Null or empty texts on either side never match, nor does an empty benchmark. Duplicate items
    count once. IDs may be null or non-unique, duplicate rows are preserved, and empty input
    produces empty output. Other columns pass through unless an output column has the same name.
    """
    items_df = benchmark.select("item_id", text_or_empty().alias("text"))
    min_matches = config.needed(F.size("words") - config.reach).alias("needed")
    item_seeds_df = stage(
        _generate_seeds(items_df, ["item_id"], config)
        .groupBy("seed", _seed_context(config).alias("item_words"), min_matches)
        .agg(F.min("item_id").alias("item_id"))
    )
    doc_seeds_df = _apply_bloom_filter(
        _generate_seeds(select_keyed_text(docs), DOC_KEY, config), item_seeds_df
    )
    candidates_df = stage(
        doc_seeds_df.select(
            *DOC_KEY, "at", "seed", _seed_context(config).alias("doc_words")
        )
    )
    match_count = _max_matching_words(F.col("doc_words"), F.col("item_words"), config)
    contaminated_df = stage(
        many_to_many_join(
            candidates_df, item_seeds_df, ["seed"], match_count >= F.col("needed")
        )
        .groupBy(*DOC_KEY)
        .agg(
            F.lit(True).alias("contaminated"),
            F.min("item_id").alias("item_id"),
            F.max(match_count).alias("matched_words"),
            F.min("at").alias("first_word"),
        )
    )
    release_staged(item_seeds_df, candidates_df)
    defaults = {"contaminated": F.lit(False), "matched_words": F.lit(0)}
    return join_results(docs, contaminated_df).withColumns(
        {name: F.coalesce(name, value) for name, value in defaults.items()}
    )


def _generate_seeds(
    texts: DataFrame, key_cols: list[str], config: OverlapConfig
) -> DataFrame:
    """Generate a ``seed`` per mask and word position ``at``, with ``words`` left-padded with nulls.

    Codegen passes the ``words`` array along without copying it, but it must be sliced before any
    shuffle.
    """

    def hash_seed(mask_index: int, offsets: list[int]) -> Column:
        seed_words = [
            F.get("words", F.col("at") + (config.reach + offset)) for offset in offsets
        ]
        return F.when(
            seed_words[-1].isNotNull(), F.xxhash64(F.lit(mask_index), *seed_words)
        )

    padding = F.array_repeat(F.lit(None).cast("string"), config.reach)
    words = F.concat(
        padding, F.regexp_extract_all(F.lower("text"), F.lit(TOKEN_PATTERN), 0)
    )
    positions = F.sequence(F.lit(0), F.size("words") - config.reach)
    seeds = F.array(*(hash_seed(*mask) for mask in enumerate(config.offsets)))
    return (
        texts.select(*key_cols, words.alias("words"))
        .withColumn("at", F.explode(positions))
        .withColumn("seed", F.explode(seeds))
        .filter("seed IS NOT NULL")
    )


def _seed_context(config: OverlapConfig) -> Column:
    """Return the slice of ``words`` that covers every window that can contain the seed."""
    return F.slice("words", F.col("at") + 1, config.reach + config.window)


def _apply_bloom_filter(doc_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    bloom_df = item_seeds.groupBy(F.expr(BLOOM_SLOT_EXPR).alias("slot")).agg(
        F.bit_or(F.expr(BLOOM_MASK_EXPR)).alias("bits")
    )
    might_contain = F.expr(
        f"slot = {BLOOM_SLOT_EXPR} AND (({BLOOM_MASK_EXPR}) & ~bits) = 0"
    )
    return doc_seeds.join(F.broadcast(bloom_df), might_contain, "left_semi")


def _max_matching_words(
    doc_words: Column, item_words: Column, config: OverlapConfig
) -> Column:
    def max_window_matches(matches: Column) -> Column:
        windows = [
            F.slice(matches, shift + 1, config.window)
            for shift in range(config.reach + 1)
        ]
        return F.array_max(
            F.array(*(F.size(F.array_remove(window, False)) for window in windows))
        )

    return evaluate_once(
        F.zip_with(doc_words, item_words, lambda a, b: (a == b).eqNullSafe(True)),
        max_window_matches,
    )
