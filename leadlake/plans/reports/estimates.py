"""Reports based on fixed-size sketches, which are built map-side and merged in the shuffle."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlake.functions.text import normalize_text
from leadlake.functions.times import seconds_between, utc_date
from leadlake.operators.joins import lookup_join
from leadlake.operators.sizing import get_shuffle_partitions
from leadlake.plans.inputs import (
    load_answers,
    load_finished_submissions,
    load_identified_submissions,
)
from leadlake.sources.scratch import stage

# A sketch of 2 ** 14 entries has a standard error of about 0.8 percent.
HLL_PRECISION_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

COUNTERS_PER_QUESTION = 2_048
FREE_TEXT_ANSWER_TYPES = ("text", "email", "phone_number")


def estimate_reach(submissions: DataFrame, days: int = 28) -> DataFrame:
    """Estimate rolling distinct people per source and day by merging HyperLogLog sketches."""
    source_window = Window.partitionBy("source").orderBy(F.unix_date("submitted_date"))
    rolling_sketch = F.hll_union_agg("people").over(
        source_window.rangeBetween(1 - days, 0)
    )
    return (
        submissions.groupBy(
            "source", utc_date("submitted_at_ts").alias("submitted_date")
        )
        .agg(
            F.count("*").alias("submissions"),
            F.hll_sketch_agg("person", HLL_PRECISION_BITS).alias("people"),
        )
        .withColumn(f"people_{days}d", F.hll_sketch_estimate(rolling_sketch))
        .drop("people")
    )


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct people submitted in the last 28 days, per source and day.

    Returns one row per source and day with submissions. The daily ``submissions`` count is exact;
    ``people_28d`` has a standard error below one percent.
    """
    return estimate_reach(load_identified_submissions(spark, data_dir))


def estimate_durations(submissions: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 completion time in seconds, per source and overall (null source)."""
    quantiles = F.percentile_approx("seconds", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        submissions.withColumn(
            "seconds", seconds_between("landed_at_ts", "submitted_at_ts")
        )
        .filter("seconds >= 0")
        .rollup("source")
        .agg(F.count("*").alias("submissions"), quantiles.alias("quantiles"))
        .selectExpr(
            "source",
            "submissions",
            *(
                f"quantiles[{i}] AS p{percentile}_seconds"
                for i, percentile in enumerate((50, 90, 99))
            ),
        )
    )


def approx_completion_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long people take to complete the form.

    Returns one row per source, plus a grand total row with a null source. Each has the median and
    the 90th and 99th percentiles of the seconds from landing to submission.
    """
    return estimate_durations(load_finished_submissions(spark, data_dir))


def find_frequent_answers(answers: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return free-text values that make up at least ``min_percent`` of their question's answers.

    Nearly all values are unique, so grouping by value would shuffle all of them. The first pass
    counts rows in a fixed number of hash buckets per question. A frequent value must fall in a
    bucket that meets the threshold, so the second pass counts only the values in those buckets.
    The result is exact.
    """
    bucket_keys = ["question_ref", "counter"]
    is_frequent = F.col("count") * 100 >= F.col("ref_rows") * min_percent
    text_answers = (
        answers.filter(F.col("answer_type").isin(*FREE_TEXT_ANSWER_TYPES))
        .filter("question_ref IS NOT NULL AND trim(answer_value) != ''")
        .select("question_ref", normalize_text("answer_value").alias("answer"))
        .withColumn("counter", F.pmod(F.hash("answer"), F.lit(COUNTERS_PER_QUESTION)))
    )
    candidate_buckets = stage(
        text_answers.groupBy(*bucket_keys)
        .count()
        .withColumn("ref_rows", F.sum("count").over(Window.partitionBy("question_ref")))
        .filter(is_frequent)
        .drop("count")
    )
    return (
        lookup_join(text_answers, candidate_buckets, bucket_keys, "inner")
        .groupBy("question_ref", "answer", "ref_rows")
        .count()
        .filter(is_frequent)
        .selectExpr("question_ref", "answer", "count AS estimated_rows", "ref_rows")
    )


def approx_frequent_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters in free-text answers, such as placeholders and bot input.

    Returns one row per question and lowercased value that makes up at least one percent of the
    question's answers, with row counts for both the value and the question.
    """
    return find_frequent_answers(load_answers(spark, data_dir))


def estimate_overlap(submissions: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection of each source pair using theta sketches.

    The self-join pairs one sketch per source rather than individual people, once per output row.
    Sources are hashed into tiles, sized to give about four tile pairs per shuffle partition.
    """
    sketches = submissions.groupBy("source").agg(
        F.theta_sketch_agg("person", HLL_PRECISION_BITS).alias("people")
    )
    num_tiles = math.isqrt(4 * get_shuffle_partitions(submissions))
    source_tile = F.pmod(F.hash("source"), F.lit(num_tiles))
    all_tiles = F.explode(F.sequence(F.lit(0), F.lit(num_tiles - 1)))
    left = sketches.select("*", source_tile, all_tiles).toDF(
        "source_a", "a", "tile_a", "tile_b"
    )
    right = sketches.select("*", all_tiles, source_tile).toDF(
        "source_b", "b", "tile_a", "tile_b"
    )
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", HLL_PRECISION_BITS))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return (
        left.join(right, ["tile_a", "tile_b"])
        .filter("source_a < source_b")
        .withColumn("either_people", union_size)
        .withColumn("shared_people", F.least(intersection_size, "either_people"))
        .select("source_a", "source_b", "either_people", "shared_people")
    )


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many people each pair of sources has in common.

    Returns one row per source pair, with the number of people in the union and the intersection of
    their audiences. The error is about one percent of the union size.
    """
    return estimate_overlap(load_identified_submissions(spark, data_dir))
