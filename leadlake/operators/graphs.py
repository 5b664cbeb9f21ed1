"""Connected components and tree roots, in a number of passes that is logarithmic in path length.

Every pass is staged, which truncates the query plan and limits recomputation after an executor
failure to one pass.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.operators.joins import lookup_join
from leadlake.sources.scratch import release_staged, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``vertex`` of the edges (``a``, ``b``) with a representative of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). Each vertex is merged
    into its lowest-ranked neighbour. Ranks are rehashed on every pass, so a pass removes a constant
    fraction of any graph's vertices. Fully contracted components drop out of later passes.
    """
    edges = stage(edges)
    mappings = []
    while not mappings or not edges.isEmpty():
        mapping = stage(_find_min_neighbours(edges, seed=len(mappings)))
        mappings.append(mapping)
        contracted = stage(_contract_edges(edges, mapping))
        release_staged(edges)
        edges = contracted
    labels = stage(_resolve_final_labels(mappings))
    release_staged(edges, *mappings)
    return labels


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def rank_key(col_name: str) -> Column:
        # The first pass ranks by vertex id, which immediately collapses the most common
        # component shape: a star centred on its smallest vertex.
        rank = F.xxhash64(col_name, F.lit(seed)) if seed else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(col_name).alias("vertex"))

    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (vertex, neighbour)")
    min_rank_key = F.least(rank_key("vertex"), F.min(rank_key("neighbour")))
    return symmetric_edges.groupBy("vertex").agg(
        min_rank_key["vertex"].alias("component"), F.count("*").alias("count")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each endpoint with its representative, dropping self-loops and duplicate edges."""
    for endpoint in "ab":
        lookup = mapping.toDF(endpoint, f"merged_{endpoint}", "count")
        edges = lookup_join(
            edges,
            lookup.drop("count"),
            [endpoint],
            "inner",
            counts=lookup,
            spread_by=["a", "b"],
        )
    return (
        edges.filter("merged_a != merged_b")
        .selectExpr(
            "least(merged_a, merged_b) AS a", "greatest(merged_a, merged_b) AS b"
        )
        .distinct()
    )


def _resolve_final_labels(mappings: Sequence[DataFrame]) -> DataFrame:
    """Compose the per-pass vertex mappings into final component labels, in a single job."""
    labels = mappings[-1]
    for later, earlier in pairwise(reversed(mappings)):
        later_labels = labels.selectExpr("vertex AS via", "component")
        earlier_labels = earlier.selectExpr("vertex", "component AS via")
        joined = lookup_join(
            earlier_labels,
            later_labels,
            ["via"],
            spread_by=["vertex"],
            sized_like=later,
        )
        labels = joined.selectExpr("vertex", "coalesce(component, via) AS component")
    return labels.select("vertex", "component")


def find_tree_roots(edges: DataFrame) -> DataFrame:
    """Find the ``root`` and ``depth`` of each ``child``, given one stored row with its ``parent``.

    A root is a parent that never appears as a child. Children whose ancestry leads into a cycle are
    excluded. Uses pointer jumping: each pass doubles the jump length for the unresolved children.
    """
    pending = edges.selectExpr(
        "child", "parent AS ancestor", "1L AS depth", "false AS arrived"
    )
    resolved = pending.limit(0)
    while True:
        pointers = pending.union(resolved).toDF(
            "ancestor", "further", "steps", "at_root"
        )
        jumped = stage(
            lookup_join(pending, pointers, ["ancestor"]).selectExpr(
                "child",
                "coalesce(further, ancestor) AS ancestor",
                "depth + coalesce(steps, 0) AS depth",
                "coalesce(at_root, true) AS arrived",
            )
        )
        # In a tree, every pass resolves the shallowest pending child. No progress means only cycles remain.
        if jumped.filter("arrived").isEmpty():
            return resolved.selectExpr("child", "ancestor AS root", "depth")
        pending = jumped.filter("NOT arrived")
        resolved = resolved.union(jumped.filter("arrived"))
