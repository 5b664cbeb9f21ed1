"""Association rule mining over pairs of answers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions.answers import is_choice_answer
from leadlake.operators.joins import lookup_join
from leadlake.plans.inputs import load_answers
from leadlake.sources.scratch import stage

_ITEM_COLUMNS = ["question_ref", "answer_value"]


def find_frequent_answer_pairs(
    answers: DataFrame, min_support_percent: float = 1
) -> DataFrame:
    """Find pairs of choice or yes/no answers in at least ``min_support_percent`` of submissions.

    As in Apriori, both items of a frequent pair must be frequent themselves. Only frequent items
    are paired, so a replayed submission's basket is bounded by their number, not by the data size.
    Identical baskets are counted first and expanded into pairs once.
    """
    choice_answers = answers.filter(is_choice_answer()).select(
        "landing_id", *_ITEM_COLUMNS
    )
    num_submissions = choice_answers.select("landing_id").distinct().count()
    is_frequent = F.col("count") * 100 >= num_submissions * min_support_percent

    # These counts include duplicates, which may admit a rare item but never drops a frequent one.
    items = choice_answers.groupBy(*_ITEM_COLUMNS).count().filter(is_frequent)
    items = stage(
        items.select(*_ITEM_COLUMNS, F.monotonically_increasing_id().alias("item"))
    )
    baskets = (
        lookup_join(choice_answers, items, _ITEM_COLUMNS, "inner")
        .groupBy("landing_id")
        .agg(F.sort_array(F.collect_set("item")).alias("basket"))
        .groupBy("basket")
        .count()
    )
    # Pairing an item with itself gives its support count.
    pair_counts = stage(
        baskets.selectExpr("count", "basket", "posexplode(basket) AS (index, a)")
        .selectExpr(
            "count", "a", "explode(slice(basket, index + 1, size(basket))) AS b"
        )
        .groupBy("a", "b")
        .agg(F.sum("count").alias("count"))
        .filter(is_frequent)
    )
    item_support = items.join(
        pair_counts.filter("a = b").selectExpr("a AS item", "count"), "item"
    )
    pairs = pair_counts.selectExpr(
        "stack(2, a, b, b, a) AS (a, b)", "count AS together"
    )
    for side in "ab":
        pairs = pairs.join(
            item_support.toDF(side, f"ref_{side}", f"value_{side}", f"with_{side}"),
            side,
        )
    return pairs.filter("ref_a < ref_b").selectExpr(
        "ref_a",
        "value_a",
        "ref_b",
        "value_b",
        "together",
        "together / with_a AS confidence",
        f"together / with_a / with_b * {num_submissions} AS lift",
    )


def answer_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate all choice and yes/no questions at once.

    One row per pair of answers to different questions with at least one percent support.
    ``confidence`` is the share of submissions with answer a that also have answer b, and a ``lift``
    above 1 means that the two co-occur more often than expected by chance.
    """
    return find_frequent_answer_pairs(load_answers(spark, data_dir))
