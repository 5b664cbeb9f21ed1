"""Estimate a lead's budget from income, employment and career stage."""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions.text import normalize_text, coalesce_unknown, parse_number
from leadlake.operators.people import pivot_standard_answers
from leadlake.plans.inputs import load_answers, load_finished_submissions
from leadlake.plans.models.training import TRAIN_UNTIL, build_feature_hasher
from leadlake.sources.scratch import stage

PREDICTORS = ("annual_income", "employment_status", "career_status")


def estimate_budgets(
    answers: DataFrame, submissions: DataFrame, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Return the stated and estimated budget of each finished submission from ``train_until`` on.

    The model is a log-linear regression, so each answer has a multiplicative effect on the budget.
    It is fitted to the median of each combination of answers, weighted by row count. This needs
    only one pass over the training examples and is robust to outliers.
    """
    amount = parse_number(F.col("available_funding"))
    pivoted_answers = pivot_standard_answers(answers, *PREDICTORS, "available_funding")
    leads = stage(
        submissions.join(pivoted_answers, "landing_id", "left")
        .withColumns(
            {name: coalesce_unknown(normalize_text(name)) for name in PREDICTORS}
        )
        .withColumn("stated_budget", F.when(amount > 0, amount))
        .select("landing_id", "submitted_at_ts", "stated_budget", *PREDICTORS)
    )
    is_train = F.col("submitted_at_ts") < train_until
    train_groups = stage(
        leads.filter(is_train & F.isnotnull("stated_budget"))
        .groupBy(*PREDICTORS)
        .agg(
            F.percentile_approx(F.log("stated_budget"), 0.5).alias("label"),
            F.count("*").alias("examples"),
        )
    )
    test_df = leads.filter(~is_train)
    train_stats = train_groups.agg(F.sum("examples"), F.min("label"), F.max("label"))
    num_examples, min_label, max_label = train_stats.first()
    if min_label == max_label:
        # The label is constant or there is no training data, so there is nothing to fit.
        log_budget = F.lit(min_label or 0.0)
    else:
        regression = LinearRegression(
            weightCol="examples",
            regParam=2 / num_examples,
            standardization=False,
            tol=1e-4,
        )
        model = Pipeline(stages=[build_feature_hasher(PREDICTORS), regression]).fit(
            train_groups
        )
        test_df = model.transform(test_df)
        log_budget = F.greatest(
            F.lit(min_label), F.least(F.lit(max_label), "prediction")
        )
    return test_df.select(
        "landing_id", "stated_budget", F.exp(log_budget).alias("estimated_budget")
    )


def budget_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the budget of newer leads, including those who skipped the question.

    Returns one row per finished submission from ``TRAIN_UNTIL`` on. The model is trained only on
    earlier submissions, so ``stated_budget`` can be used to measure its out-of-sample error.
    """
    return estimate_budgets(
        load_answers(spark, data_dir), load_finished_submissions(spark, data_dir)
    )
