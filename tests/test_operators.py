"""Test the generic operators against brute-force results and under key skew."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from leadlake.operators import chains, graphs, joins, ordered
from leadlake.operators.groups import latest_per_key, with_group_total
from leadlake.operators.joins import (
    one_to_many_join,
    lookup_join,
    many_to_many_join,
    prune_to_batch_keys,
    bloom_semi_join,
)
from leadlake.operators.quantiles import exact_quantiles
from leadlake.operators.typos import find_single_edit_pairs
from leadlake.sources import scratch
from leadlake.sources.scratch import stage
from tests.support import (
    assert_same_rows,
    configured,
    make_df,
    largest_task_share,
    get_physical_plan,
    collect_sorted_rows,
)

KEYS = ["hot"] * 40 + [None] * 12 + ["a", "a", "b", "unknown"]
FACT_ROWS = [(key, i % 30) for i, key in enumerate(KEYS)]
LABEL_MAPPING = {"hot": "H", None: "N", "a": "A", "b": None, "unused": "U"}


@pytest.fixture
def facts(spark):
    return make_df(spark, FACT_ROWS, "key string, number int")


@pytest.fixture
def labels(spark):
    return make_df(spark, list(LABEL_MAPPING.items()), "key string, label string")


@pytest.fixture
def skewed(spark):
    """Yield 600,000 rows, a third with key 0, using 64 input and 16 shuffle partitions."""
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with configured(spark, spark_conf):
        yield spark.range(0, 600_000, 1, 64).selectExpr(
            "if(id % 3 = 0, 0, id DIV 10) AS key", "id"
        )


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_regular_join(
    facts, labels, how, nulls_match, as_if_large
):
    matched = [
        row
        for row in FACT_ROWS
        if row[0] in LABEL_MAPPING and (nulls_match or row[0] is not None)
    ]
    unmatched = [row for row in FACT_ROWS if row not in matched]
    joined = [(*row, LABEL_MAPPING[row[0]]) for row in matched]
    expected = {
        "left": joined + [(*row, None) for row in unmatched],
        "inner": joined,
        "left_semi": matched,
        "left_anti": unmatched,
    }[how]
    result_df = lookup_join(facts, labels, ["key"], how, nulls_match)
    assert "_salt" in get_physical_plan(result_df)
    assert sorted(collect_sorted_rows(result_df), key=repr) == sorted(
        expected, key=repr
    )


def test_small_dimension_is_broadcast_without_shuffling_facts(facts, labels):
    plan = get_physical_plan(lookup_join(facts, stage(labels), ["key"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("mistakes", [0, joins.MAX_MISTAKEN_KEYS])
@pytest.mark.parametrize("words", [1, 8, 1000])
def test_bloom_semi_join_is_exact_at_any_filter_saturation(
    spark, words, mistakes, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", words)
    monkeypatch.setattr(joins, "MAX_MISTAKEN_KEYS", mistakes)
    key_counts = Counter(KEYS + [f"key {i % 400}" for i in range(600)])
    keep_by_key = dict(zip(key_counts, itertools.cycle([True, True, False, None])))
    rows = list(enumerate(key_counts.elements()))
    key_flags = [(key, count, keep_by_key[key]) for key, count in key_counts.items()]
    result_df = bloom_semi_join(
        make_df(spark, rows, "number int, key string"),
        make_df(spark, key_flags, "key string, count long, stays boolean"),
        "key",
    )
    assert collect_sorted_rows(result_df) == [
        (number, key) for number, key in rows if key and keep_by_key[key]
    ]


@pytest.mark.parametrize("stays", [True, False, None])
def test_bloom_semi_join_always_drops_null_keys(facts, stays, as_if_large):
    key_flags_df = (
        facts.groupBy("key").count().withColumn("stays", F.lit(stays).cast("boolean"))
    )
    assert collect_sorted_rows(bloom_semi_join(facts, key_flags_df, "key")) == sorted(
        row for row in FACT_ROWS if row[0] and stays
    )


def test_bloom_semi_join_handles_empty_input(facts, as_if_large):
    key_flags_df = make_df(
        facts.sparkSession, [], "key string, count long, stays boolean"
    )
    assert (
        collect_sorted_rows(bloom_semi_join(facts.limit(0), key_flags_df, "key")) == []
    )


def test_one_to_many_join_keeps_unmatched_parent_once(facts, labels, as_if_large):
    assert_same_rows(
        one_to_many_join(labels, facts, ["key"]), labels.join(facts, "key", "left")
    )


def test_many_to_many_join_emits_each_pair_once_with_skew_on_both_sides(
    facts, as_if_large
):
    right_df = facts.toDF("key", "other")
    condition = F.expr("other - number IN (0, 1)")
    expected_df = facts.join(right_df, "key").filter(condition)
    assert_same_rows(
        many_to_many_join(facts, right_df, ["key"], condition), expected_df
    )


def test_joins_distribute_hot_key_across_tasks(spark, skewed):
    dimension_df = spark.range(60_000).selectExpr("id AS key", "-id AS label")
    assert largest_task_share(skewed.join(dimension_df, "key")) > 0.33
    assert (
        largest_task_share(lookup_join(skewed, dimension_df, ["key"], "inner")) < 0.12
    )
    assert largest_task_share(one_to_many_join(dimension_df, skewed, ["key"])) < 0.12
    for sides in itertools.permutations([skewed, dimension_df]):
        assert largest_task_share(many_to_many_join(*sides, ["key"])) < 0.12


def test_hot_key_in_single_partition_is_salted_by_given_columns(spark, skewed):
    dimension_df = spark.range(60_000).selectExpr("id AS key", "-id AS label")
    key_counts_df = skewed.groupBy("key").count()
    joined_df = lookup_join(
        skewed.coalesce(1),
        dimension_df,
        ["key"],
        counts=key_counts_df,
        spread_by=["id"],
    )
    assert largest_task_share(joined_df.filter("label <= 0")) < 0.12


def test_skewed_group_is_split_into_balanced_slices(skewed):
    groups = ordered.OrderedGroups(skewed, ["key"], ["id"])
    slice_counts_df = groups.rows.groupBy(ordered.SLICE_COLUMN).count()
    assert (
        max(size for _, size in collect_sorted_rows(slice_counts_df)) < 0.12 * 600_000
    )
    scanned_df = groups.scan(earlier=ordered.exclusive_running_sum(F.lit(1)))
    assert largest_task_share(scanned_df.filter("earlier >= 0")) < 0.12


def test_large_table_is_pruned_to_keys_of_small_batch(spark):
    stored_df = stage(spark.range(50_000).selectExpr("nullif(id, 0) AS key"))
    batch_df = stage(make_df(spark, [(None,), (7,), (7,), (-1,)], "key long"))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert collect_sorted_rows(
            prune_to_batch_keys(stored_df, batch_df, ["key"])
        ) == [(None,), (7,)]
        assert prune_to_batch_keys(stored_df, stored_df, ["key"]) is stored_df


def test_latest_per_key_partially_deduplicates_before_shuffle(spark):
    df = make_df(
        spark, [("a", 1), ("a", None), (None, 1), (None, 2)], "key string, at int"
    )
    latest_df = latest_per_key(df, ["key"], ["at"])
    assert "row_number(), 1, Partial" in get_physical_plan(latest_df)
    assert collect_sorted_rows(latest_df) == [(None, 2), ("a", 1)]


def test_group_totals_include_null_group(facts, as_if_large):
    expected_df = facts.withColumn(
        "total", F.sum("number").over(Window.partitionBy("key"))
    )
    assert_same_rows(with_group_total(facts, ["key"], "number", "total"), expected_df)


def test_sliced_scans_match_whole_group_scans(spark, as_if_large):
    rng = random.Random(1)
    # Values are sparse enough that some slices of the hot key contain only nulls.
    rows = [
        (key, position, rng.choice([None] * 12 + [position]))
        for position, key in enumerate(KEYS)
    ]
    value_col = F.col("value")
    df = make_df(spark, rows, "key string, at int, value int")
    scanned_df = ordered.OrderedGroups(df, ["key"], ["at"]).scan(
        before=ordered.exclusive_running_sum(value_col),
        total=ordered.group_sum(value_col),
        first=ordered.group_first(value_col),
        previous=ordered.previous_non_null(value_col),
        following=ordered.next_non_null(value_col),
    )

    def compute_expected_row(key, position, row_value):
        values = [v for k, _, v in rows if k == key and v is not None]
        preceding = [v for v in values if v < position]
        following = [v for v in values if v > position]
        group_aggregates = sum(values) if values else None, min(values, default=None)
        nearest_values = max(preceding, default=None), min(following, default=None)
        return (
            key,
            position,
            row_value,
            sum(preceding),
            *group_aggregates,
            *nearest_values,
        )

    actual = collect_sorted_rows(
        scanned_df.drop(ordered.SLICE_COLUMN, ordered.POSITION_COLUMN)
    )
    assert sorted(actual, key=lambda row: row[1]) == [
        compute_expected_row(*row) for row in rows
    ]


def test_exact_quantiles_match_numpy(spark, as_if_large):
    rng = random.Random(2)
    groups = {"hot": [rng.randrange(60) for _ in range(301)], None: [4, 9], "one": [3]}
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    histogram_df = (
        make_df(spark, rows, "key string, value int").groupBy("key", "value").count()
    )
    probabilities = {"low": 0.0, "p25": 0.25, "p90": 0.9, "high": 1.0}
    result = collect_sorted_rows(
        exact_quantiles(histogram_df, ["key"], "value", "count", probabilities)
    )
    assert len(result) == len(groups)
    for key, *actual in result:
        assert actual == pytest.approx(
            np.quantile(groups[key], list(probabilities.values()))
        )


def test_connected_components_of_chains_stars_and_cycles(spark):
    vertices = [f"v{i}" for i in range(200)]
    random.Random(3).shuffle(vertices)
    chain = vertices[:120]
    star = vertices[120:180]
    cycle = vertices[180:198]
    pair = vertices[198:]
    edges = [
        *itertools.pairwise(chain),
        *itertools.pairwise([*cycle, cycle[0]]),
        pair,
        pair,
    ]
    edges += [(star[0], leaf) for leaf in star[1:]]
    vertices_by_component = defaultdict(list)
    scratch_dirs_before = set(scratch._owned_folders)
    components_df = graphs.connected_components(
        make_df(spark, edges, "a string, b string")
    )
    assert len(scratch._owned_folders - scratch_dirs_before) == 1
    for vertex, component in collect_sorted_rows(components_df):
        vertices_by_component[component].append(vertex)
    assert sorted(vertices_by_component.values()) == sorted(
        map(sorted, (chain, star, cycle, pair))
    )


def test_component_labels_propagate_across_iterations_without_broadcast(
    spark, as_if_large
):
    edges_df = make_df(
        spark, list(itertools.pairwise(range(8))) + [(8, 9)], "a int, b int"
    )
    component_ids = [
        component
        for _, component in collect_sorted_rows(graphs.connected_components(edges_df))
    ]
    assert (
        component_ids == 8 * component_ids[:1] + 2 * component_ids[-1:]
        and component_ids[0] != component_ids[-1]
    )


def test_find_tree_roots_resolves_deep_trees_and_excludes_cycles(spark):
    chain = [(i + 1, i) for i in range(70)]
    siblings = [(i, 3) for i in range(100, 130)]
    cycle_with_tail = [(200, 201), (201, 202), (202, 200), (203, 200), (204, 203)]
    edges_df = make_df(
        spark, chain + siblings + cycle_with_tail, "child int, parent int"
    )
    expected = [(child, 0, child) for child, _ in chain] + [
        (child, 0, 4) for child, _ in siblings
    ]
    assert collect_sorted_rows(graphs.find_tree_roots(edges_df)) == expected


def test_finds_all_pairs_at_edit_distance_one(spark, as_if_large):
    rng = random.Random(4)
    words = {"".join(rng.choices("ab🙂", k=rng.randint(1, 7))) for _ in range(300)}
    words |= {"x" * 900 + suffix for suffix in ("", "x", "y", "yz", "zy")}

    def is_one_edit_apart(a, b):
        shorter, longer = sorted((a, b), key=len)
        if len(shorter) == len(longer):
            return sum(x != y for x, y in zip(a, b)) == 1
        deletions = (longer[:i] + longer[i + 1 :] for i in range(len(longer)))
        return len(longer) == len(shorter) + 1 and shorter in deletions

    pairs_df = find_single_edit_pairs(
        make_df(spark, [(word,) for word in words], "text string")
    )
    expected = [
        pair
        for pair in itertools.combinations(sorted(words), 2)
        if is_one_edit_apart(*pair)
    ]
    assert (
        collect_sorted_rows(pairs_df.selectExpr("a.text AS a", "b.text AS b"))
        == expected
    )


@pytest.mark.parametrize(
    "size, density, block", [(30, 0.15, 12), (30, 0.15, 256), (800, 0.002, 256)]
)
def test_expected_visits_match_fundamental_matrix(
    spark, monkeypatch, size, density, block
):
    monkeypatch.setattr(chains, "BLOCK_STATES", block)
    rng = np.random.default_rng(5)
    transition_matrix = rng.random((size, size)) * (
        rng.random((size, size)) < density
    ) + np.eye(size, k=1)
    transition_matrix[:, 0] = transition_matrix[-1] = 0
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True) + 1
    transitions = [
        (f"s{i:03}", f"s{j:03}", transition_matrix[i, j])
        for i, j in zip(*transition_matrix.nonzero())
    ]
    transitions_df = stage(
        make_df(spark, transitions, "origin string, target string, weight double")
    )
    fundamental_matrix = np.linalg.inv(np.eye(size) - transition_matrix)
    actual = [
        row[1:]
        for row in collect_sorted_rows(
            chains.compute_expected_visits(transitions_df, "s000", f"s{size - 1:03}")
        )
    ]
    assert np.array(actual).T == pytest.approx(
        np.array(
            [
                fundamental_matrix[0],
                fundamental_matrix.diagonal(),
                fundamental_matrix[:, -1],
            ]
        )
    )


def test_expected_visits_avoid_quadratic_blowup_around_hub_state(spark, monkeypatch):
    num_spokes, staged_row_counts = 1_500, []

    def stage_and_record_count(df):
        staged_df = stage(df)
        staged_row_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(chains, "stage", stage_and_record_count)
    transitions = [("hub", f"s{i}", 0.5 / num_spokes) for i in range(num_spokes)]
    transitions += [(spoke, "hub", 0.5) for _, spoke, _ in transitions] + [
        ("hub", "goal", 0.25)
    ]
    transitions_df = make_df(
        spark, transitions, "origin string, target string, weight double"
    )
    *_, (_, *spoke_visits) = collect_sorted_rows(
        chains.compute_expected_visits(transitions_df, "hub", "goal")
    )
    assert spoke_visits == pytest.approx(
        [2 / 3 / num_spokes, 1 + 1 / 3 / num_spokes, 1 / 6]
    )
    assert max(staged_row_counts) < 6 * num_spokes


def test_expected_visits_on_long_linear_chain(spark):
    transitions = [(f"s{i:03}", f"s{i + 1:03}", 0.99) for i in range(300)]
    transitions_df = make_df(
        spark, transitions, "origin string, target string, weight double"
    )
    actual = collect_sorted_rows(
        chains.compute_expected_visits(transitions_df, "s000", "s300")
    )
    assert [row[1] for row in actual] == pytest.approx(
        [0.99**steps for steps in range(301)]
    )
