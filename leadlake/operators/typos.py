"""Find all string pairs at edit distance 1, using hashing instead of pairwise comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.operators.joins import lookup_join
from leadlake.sources.scratch import stage

BLOCKS = 4


def find_single_edit_pairs(df: DataFrame) -> DataFrame:
    """Return the row pairs ``a`` and ``b`` whose ``text`` values are at edit distance 1.

    The input should be staged and have distinct ``text`` values.

    Two strings differ by one substitution or insertion if and only if they share the prefix and
    suffix around one position of the longer string. Hashing every position would multiply the row
    count by the string length. Instead, each string is first hashed with each of a few wide blocks
    masked out, and only blocks whose hash matches another string's are expanded to single positions.

    All strings that share a position hash are matches, and their number is bounded by the alphabet
    size, so no comparison is wasted and there are no hot keys.
    """
    blocks = (
        df.selectExpr("*", "explode(array(length(text), length(text) + 1)) AS longer")
        .selectExpr("*", f"explode(sequence(0, {BLOCKS - 1})) AS block")
        .selectExpr(
            "* EXCEPT (block)",
            f"int(longer * block DIV {BLOCKS}) AS start",
            f"int(longer * (block + 1) DIV {BLOCKS}) AS stop",
        )
        .filter("start < stop")
        .withColumn("around", _hash_excluding_range(F.col("start"), F.col("stop")))
    )
    shared_hashes = stage(
        blocks.groupBy("around")
        .agg(F.expr("count(*) > 1 AND any(length(text) = longer) AS is_shared"))
        .filter("is_shared")
        .select("around")
    )
    positions = lookup_join(blocks, shared_hashes, ["around"], "left_semi").selectExpr(
        "*", "explode(sequence(start, stop - 1)) AS position"
    )
    variants = (
        positions.groupBy(
            _hash_excluding_range(F.col("position"), F.col("position") + 1)
        )
        .agg(F.collect_list(F.struct(*df.columns)).alias("variants"))
        .filter("size(variants) > 1")
    )
    return (
        variants.selectExpr("variants", "explode(variants) AS a")
        .selectExpr("a", "explode(variants) AS b")
        .filter("a.text < b.text AND levenshtein(a.text, b.text, 1) = 1")
        .distinct()
    )


def _hash_excluding_range(start: Column, stop: Column) -> Column:
    """Hash the prefix and suffix outside ``[start, stop)``, taking ``longer`` as the length."""
    return F.xxhash64(
        "longer", start, F.left("text", start), F.right("text", F.col("longer") - stop)
    )
