"""Near-duplicate detection using MinHash LSH, with candidates verified on full shingle sets.

Texts with identical shingle sets collapse into one vertex, and vertices that share a band form a
bucket. Candidate pairs are never materialized: each task processes a block of bounded size and
returns a spanning forest.

The first pass assigns each candidate to a block based on the smallest set it shares a bucket with.
This connects almost all near-duplicate groups in linear time. Only buckets that still contain
multiple components are then compared exhaustively, block against block.
"""

from collections.abc import Iterator
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.llm.buffers import iter_text_slices
from leadlake.llm.components import star_components
from leadlake.llm.frames import DOC_KEY, join_results, select_keyed_text
from leadlake.llm.shingles import (
    MinHashConfig,
    find_component_edges,
    compute_shingles_and_signatures,
    compute_lsh_sketches,
)
from leadlake.operators.groups import top_n_per_key
from leadlake.operators.joins import join_on, lookup_join
from leadlake.sources.scratch import release_staged, release_shuffles, stage

# Approximate limits on the number of sets and the total number of shingles in a block.
BLOCK_SETS = 256
SHINGLES_PER_BLOCK = 1_000_000

# The blocks of a large group form a tree with this branching factor. One in _FAN_OUT members is
# also replicated to the parent block, which connects the blocks.
_FAN_OUT = 16


def group_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Assign each document to a near-duplicate group based on its full text.

    A-Z is lowercased. Each text is represented by its set of distinct shingles; a text with too few
    words becomes a single shingle. Shingles are compared by their 64-bit hashes.

    - ``n_shingles``: the size of the shingle set.
    - ``component_id``: the smallest ``doc_id`` in the row's connected component, including its own.
    - ``kept``: whether the row's ``doc_id`` equals ``component_id``.

    A null or empty text has no shingles, matches nothing, and is kept. IDs may be duplicated, and
    null IDs sort last. All rows that share the smallest ID are marked as kept, whereas
    ``drop_near_duplicates`` retains only one. Empty input gives empty output. Other columns pass
    through unless an output column has the same name.
    """
    groups = _find_duplicate_groups(select_keyed_text(docs), similarity)
    return join_results(
        docs, groups.select(*DOC_KEY, "n_shingles", "component_id", "kept")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one row with the smallest ID per near-duplicate group, plus all rows without words.

    Ties on ID are broken by text hash, then by row hash. The columns are unchanged.
    """
    groups = _find_duplicate_groups(select_keyed_text(docs), similarity).filter(
        "component IS NOT NULL"
    )
    representatives = stage(
        top_n_per_key(groups.filter("kept"), ["component"], ["text_hash"], 1, "place")
    )
    keys_to_drop = stage(
        _join_on_doc_key(
            groups, representatives.filter("copies = 1"), "left_anti"
        ).select(*DOC_KEY)
    )
    rows = select_keyed_text(docs, F.struct("*").alias("row")).drop("text")
    tied_rows = join_on(
        rows,
        stage(representatives.filter("copies > 1")),
        DOC_KEY,
        "left_semi",
        nulls_match=True,
    )
    deduplicated = top_n_per_key(
        tied_rows, DOC_KEY, [F.xxhash64(F.to_json("row"))], 1, "place"
    )
    release_staged(representatives)
    return (
        _join_on_doc_key(rows, keys_to_drop, "left_anti")
        .union(deduplicated.drop("place"))
        .select("row.*")
    )


def _join_on_doc_key(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    # The narrow side grows with the corpus, so use a shuffle hash join: no broadcast, no text sort.
    return join_on(left, right.hint("shuffle_hash"), DOC_KEY, how, nulls_match=True)


def _find_duplicate_groups(texts: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Return the output columns, ``copies`` and ``component`` (null if no words) per ``DOC_KEY``."""

    @F.arrow_udf("n_shingles long, set_key binary, buckets array<long>")
    def compute_sketches(batch: pa.Array) -> pa.Array:
        return compute_lsh_sketches(batch, similarity)

    sketches = texts.select(*DOC_KEY, compute_sketches("text").alias("sketch")).select(
        *DOC_KEY, "sketch.*"
    )
    doc_sketches = stage(sketches.withColumn("vertex", F.monotonically_increasing_id()))
    distinct_sets = stage(
        doc_sketches.filter("n_shingles > 0")
        .groupBy("set_key")
        .agg(F.min("vertex").alias("vertex"), F.min("doc_id").alias("first_id"))
    )
    members = _find_bucket_members(doc_sketches, distinct_sets)
    candidates = doc_sketches.select(*DOC_KEY, "vertex").join(
        members.select("vertex").distinct(), "vertex"
    )
    shingle_sets = stage(_with_shingles(candidates, texts, similarity))
    release_shuffles(texts.sparkSession)
    labeled_sets = stage(
        _with_component(
            distinct_sets, _find_components(members, shingle_sets, similarity)
        )
    )
    component_ids = labeled_sets.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    sets_with_ids = lookup_join(
        labeled_sets, component_ids, ["component"], spread_by=["vertex"]
    )
    distinct_docs = doc_sketches.groupBy(*DOC_KEY, "n_shingles", "set_key").agg(
        F.count("*").alias("copies")
    )
    groups = stage(
        lookup_join(
            distinct_docs,
            sets_with_ids,
            ["set_key"],
            counts=doc_sketches.groupBy("set_key").count(),
            spread_by=DOC_KEY,
        )
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .withColumn("kept", F.expr("doc_id <=> component_id"))
        .drop("set_key", "vertex", "first_id")
    )
    release_staged(doc_sketches, distinct_sets, members, shingle_sets, labeled_sets)
    release_shuffles(texts.sparkSession)
    return groups


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "vertex", "left")
    return joined.withColumn("component", F.coalesce("component", "vertex"))


def _find_bucket_members(
    doc_sketches: DataFrame, distinct_sets: DataFrame
) -> DataFrame:
    """Return the vertices of each multi-vertex ``bucket``, with its smallest set as ``leader``.

    When texts each add their own words to a common passage, the smallest is closest to all others.
    """
    banded = doc_sketches.filter("n_shingles > 0").selectExpr(
        "vertex", "n_shingles", "xxhash64(set_key) AS set", "explode(buckets) AS bucket"
    )
    shared_buckets = _count_multi_value_keys(banded, "bucket", "set")
    candidates = stage(
        _filter_by_keys(banded.drop("set"), shared_buckets).join(
            distinct_sets, "vertex", "left_semi"
        )
    )
    leaders = candidates.groupBy("bucket").agg(
        F.min(F.struct("n_shingles", "vertex")).alias("leader")
    )
    members = stage(
        lookup_join(
            candidates, leaders, ["bucket"], counts=shared_buckets, spread_by=["vertex"]
        )
    )
    release_staged(shared_buckets, candidates)
    release_shuffles(doc_sketches.sparkSession)
    return members


def _count_multi_value_keys(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return the row ``count`` of each key that has multiple distinct values in every given column."""
    has_multiple_values = reduce(and_, (F.min(name) < F.max(name) for name in columns))
    counts = df.groupBy(key).agg(
        F.count("*").alias("count"), has_multiple_values.alias("varies")
    )
    return stage(counts.filter("varies").drop("varies"))


def _filter_by_keys(df: DataFrame, counts: DataFrame) -> DataFrame:
    keys = counts.drop("count")
    return lookup_join(
        df, keys, keys.columns, "left_semi", counts=counts, spread_by=["vertex"]
    )


def _with_shingles(
    vertices: DataFrame, texts: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Recompute shingle sets for candidates only, since the sets are larger than their texts."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                shingled = pa.RecordBatch.from_struct_array(
                    compute_shingles_and_signatures(
                        batch["text"][row_slice], similarity
                    )
                )
                yield shingled.append_column("vertex", batch["vertex"][row_slice])

    candidate_texts = (
        _join_on_doc_key(texts, vertices, "inner").select("vertex", "text").distinct()
    )
    return candidate_texts.mapInArrow(
        compute_shingles, "shingles array<long>, signature array<int>, vertex long"
    )


def _find_components(
    members: DataFrame, shingle_sets: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    assignments = stage(_assign_initial_blocks(members))
    components = star_components(
        _verify_candidates(assignments, shingle_sets, similarity)
    )

    # A bucket whose members all share the same home block has already been compared exhaustively.
    home_blocks = assignments.groupBy("vertex").agg(
        F.min_by(F.col("blocks")[0], "leader").alias("home"),
        F.min("leader").alias("leader"),
    )
    labeled_members = stage(
        members.drop("leader").join(_with_component(home_blocks, components), "vertex")
    )
    unresolved_buckets = _count_multi_value_keys(
        labeled_members, "bucket", "component", "home"
    )
    release_shuffles(members.sparkSession)
    if not unresolved_buckets.isEmpty():
        remaining_edges = _find_remaining_edges(
            _filter_by_keys(labeled_members, unresolved_buckets),
            shingle_sets,
            similarity,
        )
        if not remaining_edges.isEmpty():
            components = star_components(components.union(remaining_edges))
        release_staged(remaining_edges)
    release_staged(assignments, labeled_members, unresolved_buckets)
    return components


def _find_remaining_edges(
    members: DataFrame, shingle_sets: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return edges that connect any remaining matching components in the members' buckets."""
    vertices = members.select("vertex", "component", "n_shingles").distinct()
    member_sets = stage(shingle_sets.join(vertices.hint("shuffle_hash"), "vertex"))
    candidates = stage(
        members.join(
            _filter_by_shared_shingles(member_sets, similarity), "vertex", "left_semi"
        )
    )
    edges = stage(
        _verify_candidates(
            _assign_block_pairs(candidates), member_sets.drop("component"), similarity
        )
    )
    release_staged(member_sets, candidates)
    return edges


def _block_load() -> Column:
    """Return the fraction of a block's capacity that a set uses."""
    return F.greatest(F.lit(1 / BLOCK_SETS), F.col("n_shingles") / SHINGLES_PER_BLOCK)


def _assign_initial_blocks(members: DataFrame) -> DataFrame:
    """Assign each vertex to ``blocks`` of its smallest leader, and each leader to its own as well."""
    vertex_leaders = members.groupBy("vertex", "n_shingles").agg(
        F.min("leader").alias("leader")
    )
    leaders = vertex_leaders.select("leader.vertex", "leader.n_shingles", "leader")
    groups = stage(vertex_leaders.union(leaders).distinct())
    block_counts = groups.groupBy("leader").agg(
        F.ceil(F.sum(_block_load())).alias("size")
    )
    home_block = F.pmod(F.xxhash64("vertex"), F.col("size"))
    replica_block = F.when(
        F.hash("vertex") % _FAN_OUT == 0, F.floor(home_block / _FAN_OUT)
    ).otherwise(home_block)
    blocks = F.array_distinct(
        F.array(F.xxhash64("leader", home_block), F.xxhash64("leader", replica_block))
    )
    with_block_counts = lookup_join(
        groups, block_counts, ["leader"], spread_by=["vertex"]
    )
    return with_block_counts.select(
        "vertex", "leader", F.col("vertex").alias("component"), blocks.alias("blocks")
    )


def _filter_by_shared_shingles(
    shingle_sets: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Keep each ``vertex`` that shares enough shingles with other components to allow a match.

    This runs in linear time and prunes texts that only have some boilerplate in common.
    """
    shingles = shingle_sets.selectExpr(
        "vertex", "component", "n_shingles", "explode(shingles) AS shingle"
    )
    shared_shingles = _filter_by_keys(
        shingles, _count_multi_value_keys(shingles, "shingle", "component")
    )
    shared_counts = shared_shingles.groupBy("vertex", "n_shingles").count()
    return shared_counts.filter(
        similarity.links(F.col("count"), F.col("n_shingles"), F.col("count"))
    )


def _assign_block_pairs(members: DataFrame) -> DataFrame:
    """Assign ``blocks`` so that every pair of components in a bucket is compared.

    A ``family`` is the subset of a component with the same leader. Buckets dominated by the same
    family overlap heavily, so they are processed together. Their largest component gets dedicated
    blocks, which do not need to be compared with each other.
    """
    bucket_families = stage(
        members.groupBy("bucket", "leader", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr("max_by(xxhash64(leader, component), (count, component)) AS family"),
            F.expr("sum(count) AS count"),
            F.expr("min(component) < max(component) AS mixed"),
        )
        .filter("mixed")
    )
    family_members = lookup_join(
        members,
        bucket_families,
        ["bucket"],
        "inner",
        counts=bucket_families,
        spread_by=["vertex"],
    )
    groups = stage(
        family_members.select("family", "vertex", "n_shingles", "component").distinct()
    )
    block_counts = stage(
        groups.groupBy("family", "component")
        .agg(F.sum(_block_load()).alias("load"))
        .groupBy("family")
        .agg(
            F.max_by("component", "load").alias("largest"),
            F.ceil(F.max("load")).alias("inner_blocks"),
            F.ceil(F.sum("load") - F.max("load")).alias("outer_blocks"),
        )
    )
    n_inner = F.col("inner_blocks")
    n_outer = F.col("outer_blocks")
    in_largest = F.col("component") == F.col("largest")
    vertex_hash = F.xxhash64("vertex")
    home_block = F.when(in_largest, n_outer + F.pmod(vertex_hash, n_inner)).otherwise(
        F.pmod(vertex_hash, n_outer)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
    )
    blocks = F.transform(
        paired_blocks,
        lambda other_block: F.xxhash64(
            "family", F.sort_array(F.array(home_block, other_block))
        ),
    )
    with_block_counts = lookup_join(
        groups, block_counts, ["family"], spread_by=["vertex"]
    )
    return with_block_counts.select("vertex", "component", blocks.alias("blocks"))


def _verify_candidates(
    assignments: DataFrame, shingle_sets: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return the verified edges between components that share a block."""

    def find_block_edges(block: pa.Table) -> pa.Table:
        return find_component_edges(block, similarity)

    return (
        shingle_sets.join(assignments.hint("shuffle_hash"), "vertex")
        .select(
            F.explode("blocks").alias("block"), "component", "signature", "shingles"
        )
        .groupBy("block")
        .applyInArrow(find_block_edges, "a long, b long")
    )
