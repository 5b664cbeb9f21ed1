"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014).

Edges are directed from a ``high`` vertex to a ``low`` one. Both steps preserve connectivity and
never increase the edge count, and within a few iterations every component converges to a star
centred on its smallest vertex. Each step is one min aggregation per vertex and one join, so
adjacency lists are never collected.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.operators.joins import lookup_join
from leadlake.sources.scratch import release_staged, stage


def star_components(pairs: DataFrame) -> DataFrame:
    """Map each ``vertex`` to its ``component``, identified by the component's smallest vertex.

    The smallest vertex itself has no output row. ``pairs`` has two vertex columns; pairs may be in
    either order and may be duplicated.
    """
    oriented_df = pairs.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = stage(oriented_df.filter("high != low").distinct())
    steps = cycle([_large_star, _small_star])
    unchanged_steps = 0
    while unchanged_steps < 2:
        rewired_df = next(steps)(edges.select("high", "low"))
        next_edges = stage(
            rewired_df.groupBy("high", "low").agg(F.max("moved").alias("moved"))
        )
        release_staged(edges)
        edges = next_edges
        unchanged_steps = unchanged_steps + 1 if edges.filter("moved").isEmpty() else 0
    return edges.selectExpr("high AS vertex", "low AS component")


def _with_min_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
    min_neighbours_df = edges.groupBy("high").agg(F.min("low")).toDF(join_key, "lowest")
    return lookup_join(edges, min_neighbours_df, [join_key], spread_by=["high", "low"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex's larger neighbours to the minimum of itself and its neighbours."""
    return _with_min_neighbour(edges, "low").selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its other smaller neighbours to its minimum neighbour."""
    return _with_min_neighbour(edges, "high").selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low", "low != lowest AS moved"
    )
