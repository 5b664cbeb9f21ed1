"""Topic discovery in leads' free-text goals.

A goal is a sentence or two, too short for a model that estimates a topic mixture per document.
Instead, topics are detected as communities in the word co-occurrence graph, using power iteration
clustering (Lin and Cohen, ICML 2010). Each word gets a random embedding that is repeatedly averaged
with its neighbours'. Embeddings within a topic quickly align in direction, while those of different
topics do not. Each iteration is a join over the word pairs, so there is no limit on the vocabulary
size or the number of topics.
"""

from functools import reduce
from operator import add

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.operators.graphs import connected_components
from leadlake.operators.groups import top_n_per_key
from leadlake.operators.joins import lookup_join
from leadlake.operators.ordered import OrderedGroups, exclusive_running_sum
from leadlake.operators.people import pivot_standard_answers
from leadlake.plans.inputs import load_answers
from leadlake.sources.scratch import release_staged, stage

NUM_LABEL_WORDS = 4

# Each word is paired with this many following words, so the pair count is linear in text length.
COOCCURRENCE_WINDOW = 4

# Two words that co-occur in at least this share of their goals are treated as a fixed phrase, like
# "want help", rather than a topic.
_PHRASE_OVERLAP = 0.8

# Random vectors with this many dimensions are well separated, regardless of the number of topics.
_EMBEDDING_COLUMNS = [f"x{dim}" for dim in range(24)]
_NUM_ITERATIONS = 10
_SIMILARITY_THRESHOLD = 0.95

# Share of its own embedding a word retains per iteration. Without it, a word pair would oscillate.
_INERTIA = 0.25


def tokenize_goals(answers: DataFrame) -> DataFrame:
    """Tokenize each submission's goal into distinct ``words``, removing stop words."""
    words = F.regexp_extract_all(F.lower("goal"), F.lit(r"\p{L}[\p{L}\p{M}']++"), 0)
    goals = pivot_standard_answers(answers, "goal").filter("trim(goal) != ''")
    tokens = goals.select("landing_id", F.array_distinct(words).alias("tokens"))
    remover = StopWordsRemover(inputCol="tokens", outputCol="words", caseSensitive=True)
    return remover.transform(tokens).drop("tokens")


def discover_topics(goals: DataFrame) -> DataFrame:
    """Return each ``word`` in the staged goals with its goal ``count`` and topic (``theme``).

    A word that clusters with no other is flagged as ``alone`` and forms a singleton topic.
    """
    word_counts = stage(
        goals.select(F.explode("words").alias("word")).groupBy("word").count()
    )
    edges = stage(_count_cooccurrences(goals, word_counts))
    embeddings = _compute_word_embeddings(edges)
    edge_vectors = _join_word_values(
        edges.filter("word < other"),
        embeddings.select("word", F.array(*_EMBEDDING_COLUMNS)),
    )

    def dot(left: str, right: str) -> Column:
        return reduce(
            add,
            (
                F.col(left)[dim] * F.col(right)[dim]
                for dim in range(len(_EMBEDDING_COLUMNS))
            ),
        )

    norm_product = F.sqrt(dot("of_word", "of_word") * dot("of_other", "of_other"))
    similar_pairs = edge_vectors.filter(
        dot("of_word", "of_other") >= _SIMILARITY_THRESHOLD * norm_product
    )
    components = connected_components(
        similar_pairs.selectExpr("word AS a", "other AS b")
    )
    word_topics = stage(
        word_counts.join(components.toDF("word", "theme"), "word", "left").selectExpr(
            "word", "count", "coalesce(theme, word) AS theme", "theme IS NULL AS alone"
        )
    )
    release_staged(word_counts, edges, embeddings)
    return word_topics


def _join_word_values(pairs: DataFrame, word_values: DataFrame) -> DataFrame:
    """Look up the values for ``word`` and ``other``, adding ``of_word`` and ``of_other``."""
    join_keys, joined = ["word", "other"], pairs
    for key in join_keys:
        lookup = word_values.toDF(key, f"of_{key}")
        key_counts = pairs.groupBy(key).count()
        joined = lookup_join(
            joined, lookup, [key], counts=key_counts, spread_by=join_keys
        )
    return joined


def _count_cooccurrences(goals: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Return symmetric co-occurrence counts per word pair, excluding words in fixed phrases."""
    pairs = stage(
        goals.selectExpr("words", "posexplode(words) AS (place, first)")
        .selectExpr(
            "first",
            f"explode(slice(words, place + 2, {COOCCURRENCE_WINDOW})) AS second",
        )
        .groupBy(
            F.expr("least(first, second) AS word"),
            F.expr("greatest(first, second) AS other"),
        )
        .agg(F.count("*").alias("weight"))
    )
    phrase_words = stage(
        _join_word_values(pairs, word_counts)
        .filter(
            F.col("weight")
            >= _PHRASE_OVERLAP * F.greatest("of_word", "of_other", F.lit(2))
        )
        .selectExpr("explode(array(word, other)) AS word", "true AS in_phrase")
        .distinct()
    )
    topical_pairs = _join_word_values(pairs, phrase_words).filter(
        "of_word IS NULL AND of_other IS NULL"
    )
    return topical_pairs.selectExpr(
        "stack(2, word, other, other, word) AS (word, other)", "weight"
    )


def _compute_word_embeddings(edges: DataFrame) -> DataFrame:
    """Run power iteration and return each word's embedding in ``_EMBEDDING_COLUMNS``."""
    word_degrees = stage(
        edges.groupBy("word").agg(
            F.sum("weight").alias("weight"), F.count("*").alias("count")
        )
    )
    initial_embeddings = word_degrees.selectExpr(
        "*", *(f"xxhash64(word, '{x}') / 1e19 AS {x}" for x in _EMBEDDING_COLUMNS)
    )
    weighted_means = [
        F.expr(f"sum(weight * {x}) / sum(weight) AS {x}") for x in _EMBEDDING_COLUMNS
    ]
    # All embeddings would eventually converge to their weighted mean, so centre them on it.
    centroid = initial_embeddings.agg(*weighted_means).first()
    embeddings = stage(
        initial_embeddings.select(
            "word", *((F.col(x) - centroid[x]).alias(x) for x in _EMBEDDING_COLUMNS)
        )
    )
    self_loops = word_degrees.select(
        "word", "word", F.col("weight") * _INERTIA / (1 - _INERTIA)
    )
    for _ in range(_NUM_ITERATIONS):
        messages = lookup_join(
            edges.union(self_loops),
            embeddings,
            ["word"],
            counts=word_degrees,
            spread_by=["other"],
        )
        next_embeddings = stage(
            messages.groupBy(F.col("other").alias("word")).agg(*weighted_means)
        )
        release_staged(embeddings)
        embeddings = next_embeddings
    release_staged(word_degrees)
    return embeddings


def assign_goal_topics(goals: DataFrame, word_topics: DataFrame) -> DataFrame:
    """Assign each goal its dominant ``topic``.

    ``confidence`` is the share of the goal's topic words that belong to that topic. Singleton
    (``alone``) words count only if the goal has no other words. A goal without words has no topic.
    """
    goal_words = goals.select("landing_id", F.explode("words").alias("word"))
    assignments = stage(
        lookup_join(
            goal_words,
            word_topics,
            ["word"],
            counts=word_topics,
            spread_by=["landing_id"],
        )
        .groupBy("landing_id", "theme", "alone")
        .agg(F.count("*").alias("hits"), F.min("count").alias("rarest"))
        .groupBy("landing_id")
        .agg(
            F.expr("min((alone, -hits AS lead, rarest, theme)) AS best"),
            F.expr("coalesce(sum(hits) FILTER (WHERE NOT alone), sum(hits)) AS hits"),
        )
        .selectExpr("landing_id", "best.theme", "-best.lead / hits AS confidence")
    )
    topic_sizes = stage(assignments.groupBy("theme").count())
    topics_by_size = OrderedGroups(
        topic_sizes.withColumn("all", F.lit(0)), ["all"], [F.desc("count"), "theme"]
    )
    topic_ids = topics_by_size.scan(before=exclusive_running_sum(F.lit(1))).selectExpr(
        "theme", "int(before + 1) AS topic"
    )
    topic_labels = (
        top_n_per_key(
            word_topics, ["theme"], [F.desc("count"), "word"], NUM_LABEL_WORDS, "rank"
        )
        .groupBy("theme")
        .agg(
            F.expr(
                "array_join(sort_array(collect_list((rank, word))).word, ', ') AS topic_words"
            )
        )
    )
    labelled = lookup_join(
        assignments,
        stage(topic_ids.join(topic_labels, "theme")),
        ["theme"],
        counts=topic_sizes,
    )
    return goals.join(labelled, "landing_id", "left").select(
        "landing_id", "topic", "topic_words", "confidence"
    )


def goal_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover topics in the goals and assign each submission its dominant topic.

    Returns one row per submission with a goal, with the topic number, its most frequent words and
    the assignment's ``confidence``. Topics are numbered by descending goal count. The topic is null
    only if the goal contains nothing but stop words and symbols.
    """
    goals = stage(tokenize_goals(load_answers(spark, data_dir)))
    return assign_goal_topics(goals, discover_topics(goals))
