"""Identity resolution for submissions that exact matching on email and phone fails to link."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions.answers import QUESTION_REFS
from leadlake.functions.contacts import (
    PLACEHOLDER_EMAIL,
    PLACEHOLDER_PHONE,
    extract_phone_digits,
)
from leadlake.functions.text import normalize_text
from leadlake.operators.graphs import connected_components
from leadlake.operators.joins import lookup_join
from leadlake.operators.typos import find_single_edit_pairs
from leadlake.plans.inputs import load_answers
from leadlake.sources.scratch import stage

_EMAIL = QUESTION_REFS["email"]
_PHONE = QUESTION_REFS["phone"]


def cluster_submissions(
    answers: DataFrame,
    placeholders: Sequence[str] = (PLACEHOLDER_EMAIL, PLACEHOLDER_PHONE),
) -> DataFrame:
    """Cluster landing ids that are transitively connected by shared emails or phones.

    Each submission is linked only to the smallest landing id with the same contact, so the edge
    count stays linear even for very common contacts. Submissions that share no contact are left out
    of the graph and become singleton clusters.
    """
    question_ref = F.col("question_ref")
    contact_keys = ["question_ref", "contact"]
    normalized_contact = F.when(
        question_ref == _EMAIL, normalize_text("answer_value")
    ).otherwise(extract_phone_digits("answer_value"))
    answers = answers.filter("landing_id IS NOT NULL")
    contacts = stage(
        answers.filter(question_ref.isin(_EMAIL, _PHONE))
        .select("landing_id", question_ref, normalized_contact.alias("contact"))
        .filter(~F.col("contact").isin("", *placeholders))
    )
    shared_contacts = (
        contacts.groupBy(*contact_keys)
        .agg(F.min("landing_id").alias("first"), F.max("landing_id").alias("last"))
        .filter("first < last")
        .drop("last")
    )
    edges = lookup_join(contacts, shared_contacts, contact_keys, "inner").filter(
        "first < landing_id"
    )
    components = connected_components(
        edges.selectExpr("first AS a", "landing_id AS b").distinct()
    )

    clusters = components.groupBy("component").agg(
        F.min("vertex").alias("smallest"), F.count("*").alias("size")
    )
    cluster_members = lookup_join(
        components, clusters, ["component"]
    ).withColumnRenamed("vertex", "landing_id")
    all_landing_ids = answers.select("landing_id").distinct()
    return all_landing_ids.join(cluster_members, "landing_id", "left").selectExpr(
        "landing_id",
        "coalesce(smallest, landing_id) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve submissions to people across changed emails and phones.

    Returns one row per landing id. Submissions that share an email or phone, directly or
    transitively, form a cluster identified by its smallest landing id. Placeholder contacts are
    ignored.
    """
    return cluster_submissions(load_answers(spark, data_dir))


def find_email_typos(answers: DataFrame) -> DataFrame:
    """Find email pairs at edit distance 1, with the more frequent one as ``likely_email``."""
    email_counts = stage(
        answers.filter(F.col("question_ref") == _EMAIL)
        .select("landing_id", normalize_text("answer_value").alias("text"))
        .dropna()
        .groupBy("text")
        .agg(F.count_distinct("landing_id").alias("submissions"))
    )
    return find_single_edit_pairs(email_counts).selectExpr(
        "a.text AS email_a",
        "b.text AS email_b",
        "a.submissions AS submissions_a",
        "b.submissions AS submissions_b",
        """CASE WHEN a.submissions > b.submissions THEN a.text
                WHEN a.submissions < b.submissions THEN b.text END AS likely_email""",
    )


def mistyped_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find email addresses that differ by a single typo.

    Returns one row per pair that differs by one insertion, deletion or substitution, which the lead
    table would count as two people. The address with more submissions is the ``likely_email``.
    """
    return find_email_typos(load_answers(spark, data_dir))
