"""Skew-resistant joins that stay balanced when one key holds a large share of the rows."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.operators.sizing import fits_broadcast, get_shuffle_partitions
from leadlake.sources.scratch import stage

# A key with more rows than this is considered hot.
HOT_KEY_ROWS = 10_000

# Salts are hashed to partitions. Many small salt buckets spread evenly, whereas a few large ones
# would collide.
ROWS_PER_SALT = 1_000

# Caps the broadcast list of hot keys. A key beyond the cap joins unsalted, with the same result,
# and holds less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000

# With this many keys per 64-bit word, the Bloom filters leave about 1% of keys ambiguous.
BLOOM_KEYS_PER_WORD = 8

# Caps a broadcast Bloom filter at 8 MB. An overloaded filter leaves more keys ambiguous, and those
# are resolved by a join, with the same result.
MAX_FILTER_WORDS = 2**20

# Caps the broadcast list of false positives, which is only exceeded when the filter is overloaded.
MAX_MISTAKEN_KEYS = 100_000


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    condition: Column | None = None,
    counts: DataFrame | None = None,
    spread_by: Sequence[str] = (),
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension with few rows per key.

    A dimension within the broadcast threshold is broadcast, so the facts are not shuffled. Otherwise
    the facts of each hot key are salted across several tasks, and only the dimension rows of those
    keys are replicated. ``how`` is left, inner, left_semi or left_anti; ``condition`` is an
    additional join predicate.

    Detecting hot keys costs a scan of the facts, unless ``counts`` provides the ``count`` of each
    key. The salt is derived from the fact's input partition id and the ``spread_by`` columns. No
    other column is read to compute it.

    Spark estimates a join's size as the product of its inputs. If the dimension is itself a join
    result, pass as ``sized_like`` a stored table with at least the same row count and row width.
    """
    if fits_broadcast(dimension if sized_like is None else sized_like):
        return join_on(facts, F.broadcast(dimension), keys, how, nulls_match, condition)
    salted, replicated = _salt(facts, dimension, keys, counts, spread_by)
    joined = join_on(
        salted, replicated.drop("_salts"), [*keys, "_salt"], how, nulls_match, condition
    )
    return joined.drop("_salt")


def one_to_many_join(
    parents: DataFrame, facts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join ``parents``, which has one row per key, to a possibly skewed fact table."""
    facts = facts.dropna(subset=list(keys)).withColumn("_matched", F.lit(True))
    salted, replicated = _salt(facts, parents, keys)
    joined = replicated.join(salted, [*keys, "_salt"], "left")
    # A hot key always has facts, so an unmatched replica of its parent is a salting artifact.
    return joined.filter("_matched OR _salts IS NULL").drop(
        "_salt", "_salts", "_matched"
    )


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Inner join two tables in which a key may be hot on either side, or on both.

    The right side's rows for a hot key are split into chunks, and the left side joins to each chunk.
    """
    if fits_broadcast(right):
        return lookup_join(left, right, keys, "inner", condition=condition)
    sides = _salt(right, left, keys, spread_by=right.columns)
    chunked, replicated = (
        side.withColumnRenamed("_salt", "_chunk").drop("_salts") for side in sides
    )
    chunk_keys = [*keys, "_chunk"]
    joined = lookup_join(
        replicated,
        chunked,
        chunk_keys,
        "inner",
        condition=condition,
        spread_by=left.columns,
    )
    return joined.drop("_chunk")


def prune_to_batch_keys(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large table to the keys of a small batch, so that a later join shuffles less data.

    The table is returned unfiltered if it is small itself, or if the batch is too large to broadcast.
    """
    batch_keys = batch.select(*keys).distinct()
    if fits_broadcast(stored) or not fits_broadcast(batch_keys):
        return stored
    return join_on(stored, F.broadcast(batch_keys), keys, "left_semi", nulls_match=True)


class SemiJoinFilter(NamedTuple):
    """Bloom filters of the kept and the dropped keys, with the kept-key filter's false positives."""

    words: int
    filters: DataFrame
    mistaken: DataFrame
    mistakes: int


def build_semi_join_filter(key_flags: DataFrame, key: str) -> SemiJoinFilter | None:
    """Stage the filter for ``bloom_semi_join``, or return None if the kept keys can be broadcast."""
    if fits_broadcast(key_flags.filter("stays").select(key)):
        return None
    words = min(key_flags.count() // BLOOM_KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    filters = stage(
        key_flags.withColumns(_bloom_position(key, words))
        .groupBy("_word")
        .agg(
            F.expr("bit_or(if(stays, _bits, 0)) AS _staying"),
            F.expr("bit_or(if(stays, 0, _bits)) AS _going"),
        )
    )
    dropped_keys = key_flags.filter("stays IS NOT TRUE").select(key)
    false_positives = stage(
        _probe_bloom_filter(dropped_keys, key, words, filters, F.lit(True))
    )
    return SemiJoinFilter(words, filters, false_positives, false_positives.count())


def bloom_semi_join(
    facts: DataFrame,
    key_flags: DataFrame,
    key: str,
    bloom: SemiJoinFilter | None = None,
) -> DataFrame:
    """Return the facts whose key is flagged to keep, using an exact semi join that avoids a shuffle.

    ``key_flags`` must contain every key in the facts, with its row ``count`` and a boolean ``stays``
    flag. Null keys and keys with a null flag are dropped. Tables with the same key can share one
    ``bloom`` filter, built from their combined flags.

    When there are too many keys to broadcast, they are encoded in two Bloom filters, one of kept and
    one of dropped keys. The first filter and its false positives resolve every fact in one scan. If
    the false positives are too many to broadcast, a second scan shuffles the facts that match both
    filters and anti joins them against the false positives.
    """
    bloom = bloom or build_semi_join_filter(key_flags, key)
    if bloom is None:
        return lookup_join(
            facts, key_flags.filter("stays").select(key), [key], "left_semi"
        )

    def probe_facts(condition: Column) -> DataFrame:
        return _probe_bloom_filter(facts, key, bloom.words, bloom.filters, condition)

    if bloom.mistakes <= MAX_MISTAKEN_KEYS:
        return join_on(
            probe_facts(F.lit(True)), F.broadcast(bloom.mistaken), [key], "left_anti"
        )
    in_drop_filter = F.expr("(_going & _bits) = _bits")
    joined = lookup_join(
        probe_facts(in_drop_filter),
        bloom.mistaken,
        [key],
        "left_anti",
        counts=key_flags,
    )
    return probe_facts(~in_drop_filter).union(joined)


def _bloom_position(key: str, words: int) -> dict[str, Column]:
    key_hash = f"xxhash64(`{key}`)"
    # All three bits of a key are in the same word, so a probe needs only one lookup.
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    return {
        "_word": F.expr(f"pmod(shiftright({key_hash}, 18), {words})"),
        "_bits": F.expr(bitmask),
    }


def _probe_bloom_filter(
    df: DataFrame, key: str, words: int, filters: DataFrame, condition: Column
) -> DataFrame:
    is_match = F.expr("(_staying & _bits) = _bits") & condition
    hashed = df.filter(f"`{key}` IS NOT NULL").withColumns(_bloom_position(key, words))
    matched = join_on(
        hashed, F.broadcast(filters), ["_word"], "left_semi", condition=is_match
    )
    return matched.drop("_word", "_bits")


def _salt(
    facts: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    counts: DataFrame | None = None,
    spread_by: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Assign each fact a salt, and replicate each row of ``other`` for every salt of its key."""
    counts = facts.groupBy(*keys).count() if counts is None else counts
    num_salts = F.least(
        F.ceil(F.col("_rows") / ROWS_PER_SALT), F.lit(4 * get_shuffle_partitions(facts))
    )
    hot_keys = F.broadcast(
        counts.select(*keys, F.col("count").alias("_rows"))
        .filter(F.col("_rows") > HOT_KEY_ROWS)
        .orderBy(F.desc("_rows"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, num_salts.cast("int").alias("_salts"))
    )
    # Unlike a random salt, this one is deterministic across task retries.
    salt = F.pmod(F.hash(*spread_by, F.spark_partition_id()), F.col("_salts"))
    all_salts = F.explode(F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1))
    salted = join_on(facts, hot_keys, keys, "left", True).withColumn(
        "_salt", F.coalesce(salt, F.lit(0))
    )
    replicated = join_on(other, hot_keys, keys, "left", True).withColumn(
        "_salt", all_salts
    )
    return salted.drop("_salts"), replicated


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Equi-join on ``keys``, keeping the left column order and appending the right non-key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    equality_op = "<=>" if nulls_match else "="
    predicate = F.expr(
        " AND ".join(
            f"`{key}` {equality_op} `{alias}`" for key, alias in aliases.items()
        )
    )
    if condition is not None:
        predicate &= condition
    return left.join(right.withColumnsRenamed(aliases), predicate, how).drop(
        *aliases.values()
    )
