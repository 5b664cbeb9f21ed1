"""Referral chain resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions.text import normalize_text
from leadlake.operators.graphs import find_tree_roots
from leadlake.operators.joins import lookup_join
from leadlake.operators.people import pivot_standard_answers
from leadlake.plans.inputs import load_answers
from leadlake.sources.scratch import stage


def extract_referrers(answers: DataFrame) -> DataFrame:
    """Return each submitter or named referrer with their ``referrer``, ignoring self-referrals."""
    return (
        pivot_standard_answers(answers, "email", "referrer_email")
        .select(
            normalize_text("email").alias("own"),
            normalize_text("referrer_email").alias("named"),
        )
        .filter("own IS NOT NULL")
        .groupBy("own")
        .agg(F.expr("min(nullif(named, own)) AS named"))
        .selectExpr("stack(2, own, named, named, null) AS (person, referrer)")
        .filter("person IS NOT NULL")
        .groupBy("person")
        .agg(F.min("referrer").alias("referrer"))
    )


def trace_referrals(answers: DataFrame) -> DataFrame:
    """Return each person's ``root``, ``depth`` and ``tree_size``; null if the chain has a cycle."""
    people = stage(extract_referrers(answers))
    descendants = find_tree_roots(
        people.filter("referrer IS NOT NULL").toDF("child", "parent")
    )
    tree_sizes = descendants.groupBy("root").agg(F.expr("count(*) + 1 AS size"))
    roots = tree_sizes.selectExpr("root AS child", "root", "0 AS depth", "size")
    tree_nodes = lookup_join(descendants, tree_sizes, ["root"]).unionByName(roots)
    return people.join(
        tree_nodes.withColumnRenamed("child", "person"), "person", "left"
    ).selectExpr(
        "person",
        "referrer",
        "if(referrer IS NULL, person, root) AS root",
        "if(referrer IS NULL, 0, int(depth)) AS depth",
        "if(referrer IS NULL, coalesce(size, 1), size) AS tree_size",
    )


def referral_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every referred lead back to the root of its referral chain.

    One row per person who submitted or was named as a referrer, with the ``root`` of their chain,
    their depth below it and the size of the root's tree. All three are null if the chain contains
    a cycle.
    """
    return trace_referrals(load_answers(spark, data_dir))
