"""Expected visits in an absorbing Markov chain with an arbitrarily large state space.

Matrices are sparse tables of ``origin``, ``target`` and ``weight``. Given the transition matrix Q,
the expected visits are the fundamental matrix N = (I - Q)^-1. N is dense even when Q is sparse, so
it is never materialized. Instead this uses selected inversion (Erisman and Tinney, CACM 1975):
states are eliminated in passes, lowest degree first, and back substitution recovers only the
entries of N in the sparsity pattern of Q's transpose.
"""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.operators.joins import lookup_join, many_to_many_join
from leadlake.operators.sizing import repartition_if_small
from leadlake.session import run_concurrently
from leadlake.sources.scratch import release_staged, stage

# A clique would otherwise lose only one state per pass, so each pass also eliminates one block of
# this many states, which is inverted in a single task.
BLOCK_STATES = 256

_CELL_KEY = ["origin", "target"]


class _EliminationPass(NamedTuple):
    """The transitions (``moves``) before a pass, and the paths through the states it eliminates."""

    moves: DataFrame
    staying: DataFrame
    leaving: DataFrame
    arriving: DataFrame


def compute_expected_visits(transitions: DataFrame, start: str, goal: str) -> DataFrame:
    """Return three entries of N for every ``state`` s in the staged transitions.

    ``from_start`` is N(start, s), ``from_itself`` is N(s, s), and ``to_goal`` is N(s, goal), which
    for an absorbing goal is the probability of ever reaching it.
    """
    origin, target, weight, state = map(F.col, ("origin", "target", "weight", "state"))
    entries = {
        "from_start": (F.lit(start), state),
        "from_itself": (state, state),
        "to_goal": (state, F.lit(goal)),
    }
    endpoints = F.array(origin, target, F.lit(start), F.lit(goal))
    states = transitions.select(F.explode(endpoints).alias("state")).distinct()
    # A zero-probability transition leaves N unchanged but forces its transposed entry to be computed.
    placeholders = (
        states.select(column, row, F.lit(0.0)) for row, column in entries.values()
    )
    visits = _compute_reverse_visits(_sum_terms(transitions, *placeholders))

    totals = [
        F.sum(F.when((origin == row) & (target == column), weight).otherwise(0)).alias(
            name
        )
        for name, (row, column) in entries.items()
    ]
    endpoint = F.explode(F.array_distinct(F.array(origin, target)))
    return visits.withColumn("state", endpoint).groupBy(state).agg(*totals)


def _compute_reverse_visits(transitions: DataFrame) -> DataFrame:
    """Return N(b, a) for every transition from a to b. Every state must have a self-loop."""
    passes = []
    while True:
        labeled = _assign_elimination_blocks(transitions)
        block_inverse = stage(
            _invert_blocks(labeled.filter("origin_block = target_block"))
        )
        remaining = labeled.filter(
            "origin_block IS NULL AND target_block IS NULL"
        ).select(transitions.columns)
        if remaining.isEmpty():
            release_staged(transitions, labeled)
            return reduce(_back_substitute, reversed(passes), block_inverse)
        outbound = labeled.filter("origin_block IS NOT NULL AND target_block IS NULL")
        inbound = labeled.filter("origin_block IS NULL AND target_block IS NOT NULL")
        outbound_paths, inbound_paths = run_concurrently(
            transitions.sparkSession,
            lambda: _sum_terms(_product_terms(block_inverse, outbound)),
            lambda: _sum_terms(_product_terms(inbound, block_inverse)),
        )
        passes.append(
            _EliminationPass(transitions, block_inverse, outbound_paths, inbound_paths)
        )
        transitions = _sum_terms(remaining, _product_terms(inbound, outbound_paths))
        release_staged(labeled)


def _assign_elimination_blocks(transitions: DataFrame) -> DataFrame:
    """Label each transition endpoint with its elimination block, or null if this pass keeps it.

    The lowest-degree states form block 0. Any other state that ranks below all its neighbours by
    degree forms its own block. No transition connects two different blocks.
    """
    degrees = stage(
        transitions.select(F.explode(F.array(*_CELL_KEY)).alias("state"))
        .groupBy("state")
        .count()
    )
    ranks = degrees.select(
        "state", F.struct("count", F.xxhash64("state"), "state").alias("rank")
    )
    neighbours = transitions.selectExpr(
        "stack(2, origin, target, target, origin) AS (centre, state)"
    )
    local_minima = (
        lookup_join(neighbours, ranks, ["state"], counts=degrees, spread_by=["centre"])
        .groupBy("centre")
        .agg(F.min("rank").state.alias("state"))
        .filter("centre = state")
        .select("state", (F.monotonically_increasing_id() + 1).alias("block"))
    )
    lowest_degree = ranks.orderBy("rank").limit(BLOCK_STATES).select("state", F.lit(0))
    blocks = stage(
        local_minima.union(lowest_degree)
        .groupBy("state")
        .agg(F.min("block").alias("block"))
    )
    for endpoint in _CELL_KEY:
        endpoint_blocks = blocks.toDF(endpoint, f"{endpoint}_block")
        counts = degrees.toDF(endpoint, "count")
        transitions = lookup_join(
            transitions, endpoint_blocks, [endpoint], counts=counts, spread_by=_CELL_KEY
        )
    labeled = stage(transitions)
    release_staged(degrees, blocks)
    return labeled


def _invert_blocks(transitions: DataFrame) -> DataFrame:
    """Compute the expected visits before leaving each block, for every reachable pair of its states."""

    def invert(block: pa.Table) -> pa.Table:
        states = pa.concat_arrays(
            [block[name].combine_chunks() for name in _CELL_KEY]
        ).dictionary_encode()
        cells = tuple(states.indices.to_numpy().reshape(2, -1))
        size = len(states.dictionary)
        paths = np.zeros((size, size))
        reachable = np.zeros((size, size), bool)
        paths[cells], reachable[cells] = block["weight"].to_numpy(), True
        # Each iteration adds the paths through one more intermediate state.
        for pivot in range(size):
            paths += np.outer(paths[:, pivot], paths[pivot]) / (1 - paths[pivot, pivot])
            reachable |= np.outer(reachable[:, pivot], reachable[pivot])
        origins, targets = map(states.dictionary.take, reachable.nonzero())
        return pa.table(
            [origins, targets, (np.eye(size) + paths)[reachable]],
            [*_CELL_KEY, "weight"],
        )

    schema = "origin string, target string, weight double"
    return transitions.groupBy("origin_block").applyInArrow(invert, schema)


def _back_substitute(among_rest: DataFrame, done: _EliminationPass) -> DataFrame:
    """Extend the known entries of N to the states that a pass eliminated."""
    mask = _transpose(done.moves).drop("weight")
    outbound_visits = _sum_terms(
        _transpose(
            _masked_product_terms(
                done.arriving, _transpose(among_rest), _transpose(done.leaving)
            )
        )
    )
    visits_to_remaining = among_rest.union(outbound_visits)
    known_visits = visits_to_remaining.union(done.staying).join(
        mask, _CELL_KEY, "left_semi"
    )
    visits = _sum_terms(
        known_visits, _masked_product_terms(mask, visits_to_remaining, done.arriving)
    )
    release_staged(among_rest, outbound_visits, *done)
    return visits


def _transpose(matrix: DataFrame) -> DataFrame:
    return matrix.selectExpr("target AS origin", "origin AS target", "weight")


def _product_terms(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the unsummed terms of a matrix product."""
    left_terms = repartition_if_small(
        left.selectExpr("origin", "target AS via", "weight AS a")
    )
    joined = many_to_many_join(
        left_terms, right.selectExpr("origin AS via", "target", "weight AS b"), ["via"]
    )
    return joined.selectExpr("origin", "target", "a * b AS weight")


def _masked_product_terms(
    mask: DataFrame, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Return product terms only for the cells in ``mask``, via the sparse columns of ``right``."""
    terms = many_to_many_join(
        repartition_if_small(mask.select(*_CELL_KEY)),
        right.toDF("via", "target", "b"),
        ["target"],
    )
    joined = lookup_join(
        terms, left.toDF("origin", "via", "a"), ["origin", "via"], "inner"
    )
    return joined.selectExpr("origin", "target", "a * b AS weight")


def _sum_terms(*terms: DataFrame) -> DataFrame:
    cells = reduce(DataFrame.union, terms).groupBy(*_CELL_KEY)
    return stage(cells.agg(F.sum("weight").alias("weight")))
