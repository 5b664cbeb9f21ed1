"""Data quality checks for the silver fact tables and the leads built from them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlake.functions.contacts import is_usable_email, is_usable_phone
from leadlake.functions.text import normalize_campaign_tag
from leadlake.functions.times import seconds_between, utc_date
from leadlake.operators.groups import deal
from leadlake.operators.joins import lookup_join
from leadlake.operators.naming import collect_columns
from leadlake.operators.silver import SilverTables, extract_choice_options
from leadlake.operators.sizing import grouping_tasks
from leadlake.plans.inputs import (
    load_answers,
    load_leads,
    load_questions,
    load_silver,
    load_submissions,
)
from leadlake.sources.scratch import stage

LATE_AFTER_DAYS = 2

# Max values per landing id, ref and input split that stay in the id's primary partition.
VALUES_KEPT_TOGETHER = 100


def find_integrity_violations(silver: SilverTables) -> DataFrame:
    """Return one row per ``problem`` and ``subject``, with the ``amount`` of rows or refs affected."""
    answer_counts = (
        silver.answers.groupBy("landing_id", "question_ref")
        .agg(
            F.expr("count(*) AS given"),
            F.expr("min(answer_value) < max(answer_value) AS differ"),
        )
        .groupBy("landing_id")
        .agg(
            F.expr("sum(given) AS answers"),
            F.expr("count_if(differ AND question_ref IS NOT NULL) AS conflicts"),
        )
    )
    submission_counts = silver.submissions.groupBy("landing_id").agg(
        F.expr("count(*) AS versions")
    )
    # Null join keys never match, so each side's null landing id gets its own row.
    landing_checks = answer_counts.join(
        submission_counts, "landing_id", "full"
    ).selectExpr(
        """stack(6,
            'answers_without_submission', landing_id, if(versions IS NULL, answers, 0),
            'submission_without_answers', landing_id, if(answers IS NULL, versions, 0),
            'repeated_submission', landing_id, if(versions > 1, versions, 0),
            'conflicting_answers', landing_id, conflicts,
            'null_key', 'form_answers.landing_id', if(landing_id IS NULL, answers, 0),
            'null_key', 'form_submissions.landing_id', if(landing_id IS NULL, versions, 0)
        ) AS (problem, subject, amount)"""
    )
    unknown_refs = (
        silver.answers.groupBy("question_ref")
        .count()
        .join(
            silver.questions.select("question_ref").distinct(),
            "question_ref",
            "left_anti",
        )
        .selectExpr(
            "if(question_ref IS NULL, 'null_key', 'unknown_question')",
            "coalesce(question_ref, 'form_answers.question_ref')",
            "count",
        )
    )
    return landing_checks.filter("subject IS NOT NULL AND amount > 0").union(
        unknown_refs
    )


def silver_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys whose rows would be dropped, fan out or conflict when the facts are joined.

    One row per problem and landing id or ref: orphaned answers, submissions without answers,
    duplicate submissions, conflicting answers, unknown questions and null keys. The result is empty
    if the tables are consistent.
    """
    return find_integrity_violations(load_silver(spark, data_dir))


def find_missing_answers(silver: SilverTables) -> DataFrame:
    """Find completed submissions with an absent or blank answer to a question all forms require."""
    always_required = (
        silver.questions.filter("question_ref IS NOT NULL")
        .groupBy("question_ref")
        .agg(F.expr("every(question_required <=> 'True') AS is_required"))
        .filter("is_required")
    )
    required_refs = [row.question_ref for row in collect_columns(always_required)]
    answered_refs = (
        silver.answers.filter(F.col("question_ref").isin(required_refs))
        .groupBy("landing_id")
        .agg(
            F.expr("collect_set(question_ref) AS present"),
            F.expr(
                "collect_set(question_ref) FILTER (WHERE trim(answer_value) != '') AS filled"
            ),
        )
    )
    completed = silver.submissions.dropna(subset=["landing_id", "submitted_at_ts"])
    required_array = F.lit(required_refs).cast("array<string>")
    missing_refs = F.array_except(required_array, F.coalesce("filled", F.array()))
    return (
        completed.select("landing_id")
        .distinct()
        .join(answered_refs, "landing_id", "left")
        .withColumn("question_ref", F.explode(missing_refs))
        .selectExpr(
            "landing_id",
            "question_ref",
            "if(array_contains(present, question_ref), 'blank', 'absent') AS reason",
        )
    )


def required_answers_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List completed submissions that are missing a required answer.

    One row per submission and unanswered question that all forms mark as required. ``reason`` is
    absent if no answer was stored, and blank if the answer is null, empty or only spaces.
    """
    return find_missing_answers(load_silver(spark, data_dir))


def find_unlisted_choices(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Find choice answers that are not among their bronze question's options and suggest a label."""
    options = stage(
        extract_choice_options(questions)
        .selectExpr("question_id", "label AS answer_value")
        .dropna()
    )
    join_keys = options.columns
    normalized_value = F.regexp_replace(F.lower("answer_value"), "[^a-z0-9]", "")
    suggestions = options.groupBy(
        "question_id", normalized_value.alias("spelling")
    ).agg(F.min("answer_value").alias("suggested_label"))
    choice_answers = answers.filter(
        "answer_type = 'choice' AND answer_value IS NOT NULL"
    )
    unlisted = (
        lookup_join(
            choice_answers.select("landing_id", *join_keys),
            options,
            join_keys,
            "left_anti",
        )
        .groupBy(*join_keys)
        .agg(
            F.expr("count(*) AS answer_rows"),
            F.expr("count(DISTINCT landing_id) AS submissions"),
        )
        .withColumn("spelling", normalized_value)
    )
    closed_ended = lookup_join(
        unlisted, options.select("question_id"), ["question_id"], "left_semi"
    )
    return lookup_join(closed_ended, suggestions, ["question_id", "spelling"]).drop(
        "spelling"
    )


def unlisted_choice_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find retired labels and free-text values among the choice answers.

    One row per question and value that is not among its options, with occurrence counts.
    ``suggested_label`` is an option that differs from the value only in case and punctuation.
    """
    return find_unlisted_choices(
        load_answers(spark, data_dir), load_questions(spark, data_dir)
    )


def _colocate_by_landing_id(answers: DataFrame, num_partitions: int) -> DataFrame:
    """Partition answers by landing id and flag each id's first row per value, per ref and overall.

    Co-located rows share a long id, so they compress well in the shuffle. Only skewed ids are
    salted, which spreads their excess values across other partitions. The same value may then be
    flagged in two partitions, so all rows of that ref carry the id in ``spread_id``.
    """
    ref_window = Window.partitionBy("landing_id", "_task", "question_ref").orderBy(
        "value"
    )
    full_ref_window = ref_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    landing_window = Window.partitionBy("landing_id", "_task").orderBy(
        "question_ref", "value"
    )

    values = answers.selectExpr("landing_id", "question_ref", "answer_value AS value")
    # Deduplicate per input split first, so that a heavily replayed id cannot overload one task.
    split_keys = ["landing_id", F.spark_partition_id()]
    deduplicated = deal(
        values.filter("landing_id IS NOT NULL"), num_partitions, split_keys
    ).distinct()
    numbered = deduplicated.withColumn("value_no", F.row_number().over(ref_window))
    salt = F.when(F.col("value_no") > VALUES_KEPT_TOGETHER, F.col("value"))
    is_skewed = F.max("value_no").over(full_ref_window) >= VALUES_KEPT_TOGETHER
    return deal(numbered, num_partitions, ["landing_id", salt]).withColumns(
        {
            "opens_value": F.row_number().over(ref_window) == F.rank().over(ref_window),
            "opens_ref": salt.isNull() & (F.row_number().over(ref_window) == 1),
            "opens_landing": salt.isNull() & (F.row_number().over(landing_window) == 1),
            "spread_id": F.when(is_skewed, F.col("landing_id")),
        }
    )


def _count_distinct_landing_ids(answers: DataFrame) -> DataFrame:
    """Count the distinct landing ids per ref and value, as ``given``.

    Each id is also counted once per ref in ``submissions``, and once overall in ``landings``.

    Nearly all answers are distinct, so map-side aggregation would hold a whole input split in
    memory. Each aggregation runs after a shuffle instead, with a partition count that scales with
    the input size.
    """
    num_partitions = grouping_tasks(answers)
    group_keys = ["value", "question_ref"]
    flagged = _colocate_by_landing_id(answers, num_partitions)
    partial_counts = flagged.groupBy("_task", *group_keys, "spread_id").agg(
        F.expr("count_if(opens_value) AS given"),
        F.expr("count_if(opens_ref) AS submissions"),
        F.expr("count_if(opens_landing) AS landings"),
    )
    # A single sort both detects ids counted in two partitions and sums each value's partial counts.
    value_window = Window.partitionBy(*group_keys).orderBy("spread_id")
    full_value_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_duplicate = F.col("spread_id") == F.lag("spread_id").over(value_window)
    totals = {
        name: F.sum(name).over(full_value_window)
        for name in ("given", "submissions", "landings")
    }
    return (
        partial_counts.drop("_task")
        .repartition(num_partitions, *group_keys)
        .withColumn("given", F.when(is_duplicate, 0).otherwise(F.col("given")))
        .withColumns({**totals, "share_no": F.row_number().over(value_window)})
        .filter("share_no = 1")
        .select(*group_keys, *totals)
    )


def profile_answers(answers: DataFrame) -> DataFrame:
    """Compute coverage, nulls, cardinality, max length and mode per ref, ignoring duplicates."""
    counts = _count_distinct_landing_ids(answers)
    profile = stage(
        counts.groupBy("question_ref").agg(
            F.expr("sum(submissions) AS submissions"),
            F.expr("sum(landings) AS landings"),
            F.expr("sum(if(value IS NULL, given, 0)) AS null_values"),
            F.expr("sum(if(value = '', given, 0)) AS empty_values"),
            F.expr("count(value) AS distinct_values"),
            F.expr("max(length(value)) AS max_length"),
            F.expr(
                "min_by(value, (-given, value)) FILTER (WHERE value IS NOT NULL) AS top_value"
            ),
            F.expr("max(given) FILTER (WHERE value IS NOT NULL) AS top_count"),
        )
    )
    total_landings = profile.agg(F.sum("landings")).scalar()
    coverage = (F.col("submissions") / total_landings).alias("coverage")
    return profile.select(*profile.columns[:2], coverage, *profile.columns[3:])


def question_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the answers to every question.

    One row per ref, with the number and share of submissions that answered it, its null, empty and
    distinct value counts, the maximum length and the most frequent value. Duplicate rows count once.
    """
    return profile_answers(load_answers(spark, data_dir))


def measure_reachability(leads: DataFrame) -> DataFrame:
    """Count the leads with a usable email or phone number per source."""
    has_email = F.col("has_email")
    has_phone = F.col("has_phone")
    contact_flags = {
        "has_email": is_usable_email("email"),
        "has_phone": is_usable_phone("phone"),
    }
    return (
        leads.withColumns(contact_flags)
        .groupBy(normalize_campaign_tag("utm_source").alias("source"))
        .agg(
            F.count("*").alias("leads"),
            F.count_if(has_email).alias("usable_email"),
            F.count_if(has_phone).alias("usable_phone"),
            F.count_if(~(has_email | has_phone)).alias("unreachable"),
        )
        .selectExpr("*", "(leads - unreachable) / leads AS reachable_share")
    )


def contact_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many leads are reachable per source.

    One row per source in the lead table, counting the leads that have a well-formed email, a
    plausible phone number, or neither. Placeholder values do not count as contact details.
    """
    return measure_reachability(load_leads(spark, data_dir))


def measure_ingestion_lag(submissions: DataFrame) -> DataFrame:
    """Compute the lag to first ingestion and the late and reingested counts per submission date."""
    lag_seconds = seconds_between("submitted", "ingested")
    lag_days = F.datediff(utc_date("ingested"), utc_date("submitted"))
    return (
        submissions.groupBy("landing_id")
        .agg(
            F.min("submitted_at_ts").alias("submitted"),
            F.min("ingested_at_ts").alias("ingested"),
            F.max("ingested_at_ts").alias("last_ingested"),
        )
        .dropna()
        .groupBy(utc_date("submitted").alias("submitted_date"))
        .agg(
            F.count("*").alias("submissions"),
            F.avg(lag_seconds).alias("mean_lag_seconds"),
            F.max(lag_seconds).alias("max_lag_seconds"),
            F.count_if(lag_days >= LATE_AFTER_DAYS).alias("late"),
            F.expr("count_if(ingested < last_ingested) AS reingested"),
        )
    )


def ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor how long submissions take to be ingested.

    One row per submission date, with the mean and maximum lag to first ingestion, and counts of the
    submissions that arrived two or more days late and of those ingested more than once.
    """
    return measure_ingestion_lag(load_submissions(spark, data_dir))
