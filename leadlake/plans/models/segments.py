"""K-means segmentation of leads by budget and weekly hours."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions.text import parse_number
from leadlake.operators.people import pivot_standard_answers
from leadlake.plans.inputs import load_answers
from leadlake.session import run_concurrently
from leadlake.sources.scratch import stage

NUM_SEGMENTS = 5

# k-means can converge to a local optimum, so several initializations run concurrently. Random
# initialization always gives k distinct centroids, which k-means|| may not with very few points.
_INIT_MODES = ("k-means||", "random", "random")


def segment_leads(answers: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Assign a ``segment``, numbered by budget, to each submission with positive budget and hours.

    k-means runs on standardized, log-transformed features. The values have low cardinality, so the
    model is fitted to the distinct points, weighted by frequency.
    """
    leads = stage(
        pivot_standard_answers(answers, "available_funding", "weekly_hours")
        .select(
            "landing_id",
            parse_number(F.col("available_funding")).alias("budget"),
            parse_number(F.col("weekly_hours")).alias("hours"),
        )
        .filter("budget > 0 AND hours > 0")
    )
    points = stage(leads.groupBy("budget", "hours").count())
    pair = F.array("budget", "hours")
    smallest_pairs = [
        row.pair
        for row in points.select(pair.alias("pair")).sort("pair").take(num_segments + 1)
    ]
    if len(smallest_pairs) <= num_segments:
        # Too few distinct points to cluster, so each point gets its own segment.
        segment_id = F.array_position(
            F.lit(smallest_pairs).cast("array<array<double>>"), pair
        )
        return leads.withColumn("segment", segment_id.cast("int"))

    feature_vector = _build_standardized_vector(leads)
    points = points.withColumn("features", feature_vector)
    model = _fit_best_kmeans(points, num_segments)

    clusters_by_budget = (
        model.transform(points)
        .groupBy("prediction")
        .agg(F.expr("sum(ln(budget) * count) / sum(count) AS level"))
        .orderBy("level", "prediction")
        .take(num_segments)
    )
    segment_id = F.array_position(
        F.lit([row.prediction for row in clusters_by_budget]), F.col("prediction")
    )
    predictions = model.transform(leads.withColumn("features", feature_vector))
    return predictions.select(*leads.columns, segment_id.cast("int").alias("segment"))


def _build_standardized_vector(leads: DataFrame) -> Column:
    log_features = [F.log("budget"), F.log("hours")]
    moments = leads.agg(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in log_features)
    ).first()
    z_scores = [
        (feature - mean) / (stddev or 1.0)
        for feature, (mean, stddev) in zip(log_features, moments)
    ]
    return array_to_vector(F.array(*z_scores))


def _fit_best_kmeans(points: DataFrame, num_segments: int) -> KMeansModel:
    """Return the model with the most non-empty clusters, breaking ties by lowest training cost."""

    def fit_candidate(seed: int, init_mode: str) -> tuple[int, float, KMeansModel]:
        kmeans = KMeans(
            k=num_segments, weightCol="count", initMode=init_mode, seed=seed
        )
        model = kmeans.setMaxIter(100).setTol(0.005).fit(points)
        num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        return -num_non_empty, model.summary.trainingCost, model

    fit_tasks = [
        partial(fit_candidate, seed, init_mode)
        for seed, init_mode in enumerate(_INIT_MODES)
    ]
    return min(
        run_concurrently(points.sparkSession, *fit_tasks), key=lambda result: result[:2]
    )[2]


def lead_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster leads into five segments, as a basis for service packages.

    Returns one row per submission with a positive budget and positive weekly hours. Segment 1 has
    the lowest budgets and segment 5 the highest.
    """
    return segment_leads(load_answers(spark, data_dir))
