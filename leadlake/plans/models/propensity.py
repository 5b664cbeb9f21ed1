"""Booking propensity model: logistic regression on a lead's answers and campaign attributes."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions.text import normalize_text, coalesce_unknown, parse_number
from leadlake.functions.times import SECONDS_PER_HOUR
from leadlake.operators.bookings import label_booked, with_invitee
from leadlake.plans.inputs import load_bookings, load_identified_submissions
from leadlake.plans.models.training import TRAIN_UNTIL, build_feature_hasher
from leadlake.sources.scratch import new_scratch_folder, stage

BOOKING_WINDOW_HOURS = 336

CATEGORICAL_QUESTIONS = (
    "annual_income",
    "employment_status",
    "career_status",
    "is_referred",
    "is_us_citizen",
    "country",
    "location",
    "heard_from",
)
TRACKING_COLUMNS = ("form_source", "utm_source", "utm_medium", "utm_campaign")
# Questions encoded only as a binary answered/unanswered indicator.
OPTIONAL_QUESTIONS = ("phone", "goal", "start_date", "cv")
# Numeric questions and their typical values. Each is encoded as log(value / typical value).
NUMERIC_QUESTION_SCALES = {"available_funding": 1_000, "weekly_hours": 10}
FEATURE_QUESTIONS = (
    *CATEGORICAL_QUESTIONS,
    *OPTIONAL_QUESTIONS,
    *NUMERIC_QUESTION_SCALES,
)

_MAX_LOG_RATIO = 3.0


def _build_features() -> dict[str, Column]:
    features = {
        name: coalesce_unknown(normalize_text(name))
        for name in (*CATEGORICAL_QUESTIONS, *TRACKING_COLUMNS)
    }
    for name in (*OPTIONAL_QUESTIONS, *NUMERIC_QUESTION_SCALES):
        features[f"has_{name}"] = normalize_text(name).isNotNull().cast("double")
    for name, scale in NUMERIC_QUESTION_SCALES.items():
        log_ratio = F.zeroifnull(F.log(parse_number(F.col(name)) / scale))
        features[name] = F.signum(log_ratio) * F.least(
            F.abs(log_ratio), F.lit(_MAX_LOG_RATIO)
        )
    return features


def train_propensity(examples: DataFrame, model_dir: str) -> None:
    """Fit the model to submissions with a ``booked`` label, and save it to a new directory."""
    features = _build_features()
    regression = LogisticRegression(
        family="binomial",
        # A fixed prior on the weights: regularization weakens as the training set grows.
        regParam=10 / examples.count(),
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    train_df = examples.withColumns(
        {**features, "label": F.col("booked").cast("double")}
    )
    Pipeline(stages=[build_feature_hasher(features), regression]).fit(train_df).save(
        model_dir
    )


def score_propensity(submissions: DataFrame, model_dir: str) -> DataFrame:
    """Add a ``score`` column using the saved model.

    ``submissions`` must contain the columns in ``FEATURE_QUESTIONS`` and ``TRACKING_COLUMNS``.
    """
    features_df = submissions.withColumn("_input", F.struct("*")).withColumns(
        _build_features()
    )
    predictions = PipelineModel.load(model_dir).transform(features_df)
    return predictions.select(
        "_input.*", vector_to_array("probability")[1].alias("score")
    )


def backtest_propensity(
    submissions: DataFrame,
    bookings: DataFrame,
    model_dir: str,
    train_until: datetime = TRAIN_UNTIL,
) -> DataFrame:
    """Train on submissions before ``train_until`` and return scores and labels for the rest."""
    inputs = submissions.select(
        "landing_id", "person", "submitted_at_ts", *FEATURE_QUESTIONS, *TRACKING_COLUMNS
    )
    labelled = stage(
        label_booked(
            inputs, with_invitee(bookings), BOOKING_WINDOW_HOURS * SECONDS_PER_HOUR
        )
    )
    is_train = F.col("submitted_at_ts") < train_until
    train_df = labelled.filter(is_train)
    test_df = labelled.filter(~is_train)
    if train_df.isEmpty():
        return test_df.select("landing_id", "booked", F.lit(0.5).alias("score"))
    train_propensity(train_df, model_dir)
    return score_propensity(test_df, model_dir).select("landing_id", "booked", "score")


def booking_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a booking propensity model, and use it to score newer leads.

    Returns one row per finished submission with an identified person from ``TRAIN_UNTIL`` on.
    ``score`` is the probability of a booking within two weeks, from a model trained only on earlier
    submissions, and ``booked`` is the observed outcome.
    """
    submissions = load_identified_submissions(spark, data_dir, *FEATURE_QUESTIONS)
    bookings = load_bookings(spark, data_dir)
    return backtest_propensity(
        submissions, bookings, new_scratch_folder(spark, "propensity-model")
    )
