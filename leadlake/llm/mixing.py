"""Mixing sources to target weights: a token budget handed down by domain, language and source."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlake.llm.frames import WORD_PATTERN, text_or_empty
from leadlake.operators.joins import join_on, lookup_join
from leadlake.sources.scratch import release_staged, stage

LEAF_COLUMNS = ["domain", "lang", "source"]


@dataclass(frozen=True)
class MixConfig:
    """What a mix should consist of.

    ``weights`` has, for each level of ``LEAF``, the weights of its names. They are relative to the
    siblings that exist, a name that is not listed weighs 1, and a weight of 0 leaves a branch out.
    ``tokens`` is the size of the mix, by default that of the corpus. No document is used more than
    ``max_epochs`` times.
    """

    domain_of_source: Mapping[str, str] = field(default_factory=dict)
    other_domain: str = "web"
    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    tokens: int | None = None
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.weights.keys() <= set(LEAF_COLUMNS):
            raise ValueError(
                f"Weights are given per level, which is one of {LEAF_COLUMNS}."
            )
        numbers = [
            weight for level in self.weights.values() for weight in level.values()
        ]
        if min(self.tokens or 0, self.max_epochs - 1, *numbers) < 0:
            raise ValueError(
                "Tokens and weights cannot be negative, and one epoch is the least."
            )

    def weight(self, level: str) -> Column:
        """The weight of a row's node at that level."""
        return _map_with_default(level, self.weights.get(level, {}), 1.0).cast("double")


def _map_with_default(name: str, values: Mapping, default: object) -> Column:
    if not values:
        return F.lit(default)
    table = F.create_map(*(F.lit(part) for entry in values.items() for part in entry))
    return F.coalesce(F.try_element_at(table, F.col(name)), F.lit(default))


def allocate_quotas(leaves: DataFrame, recipe: MixConfig) -> DataFrame:
    """Add the ``quota`` of each leaf that has a weight, given its ``tokens``.

    A node can supply ``max_epochs`` times the tokens below it. It passes its quota to its children
    by weight, and what one of them cannot supply goes to its siblings. Only what they cannot supply
    together moves to the parent's siblings. The quotas add up to the budget or to all there is.
    """
    budget = (
        recipe.tokens
        if recipe.tokens is not None
        else leaves.agg(F.sum("tokens")).first()[0]
    )
    weighted = leaves.filter(F.least(*map(recipe.weight, LEAF_COLUMNS)) > 0)
    supply = F.sum("tokens") * recipe.max_epochs
    quotas = None
    for depth, level in enumerate(LEAF_COLUMNS):
        above = LEAF_COLUMNS[:depth]
        nodes = weighted.groupBy(*above, level).agg(supply.alias("supply"))
        if above:
            nodes = join_on(nodes, quotas, above, "inner", nulls_match=True)
        else:
            nodes = nodes.withColumn("quota", F.lit(budget or 0).cast("long"))
        quotas = _distribute_quota(
            nodes.withColumn("weight", recipe.weight(level)), above, level
        )
    return join_on(weighted, quotas, LEAF_COLUMNS, "inner", nulls_match=True)


def _distribute_quota(nodes: DataFrame, parent: list[str], level: str) -> DataFrame:
    """Replace the parent's ``quota`` by each child's own.

    Children are lined up in the order in which they run dry. Were all before one of them to give
    their whole supply, the others would owe some amount per unit of weight; the true amount is the
    largest of these.
    """
    siblings = Window.partitionBy(*parent)
    line = [F.col("supply") / F.col("weight"), F.col(level)]
    up_to_here = siblings.orderBy(*line)
    from_here = siblings.orderBy(*map(F.desc, line))
    left = F.col("quota") - F.sum("supply").over(up_to_here) + F.col("supply")
    share = F.least("supply", F.max("owed").over(siblings) * F.col("weight"))
    # Rounding the running sum instead of each share keeps the total exact.
    reached = F.sum("share").over(up_to_here)
    quota = F.round(reached) - F.round(reached - F.col("share"))
    return (
        nodes.withColumn("owed", left / F.sum("weight").over(from_here))
        .withColumn("share", share.cast("decimal(27, 9)"))
        .select(*parent, level, quota.cast("long").alias("quota"))
    )


def mix_sources(docs: DataFrame, recipe: MixConfig = MixConfig()) -> DataFrame:
    """The mix: one row for each use of a document, which needs a ``lang`` and a ``source``.

    Tokens are words. Every epoch orders a leaf's documents anew by a seeded hash, and the leaf
    takes the first tokens of these epochs, one after the other, up to its quota. Added are
    ``domain``, ``n_tokens``, the ``epoch`` from 0, ``shuffle_key``, the order within it, and
    ``tokens_used``. That is less than ``n_tokens`` only where a quota ends inside a document, whose
    text stays whole. Texts are not shuffled unless there are too many leaves to broadcast.

    A null language or source is a node of its own. Null and empty texts have no tokens and are
    never used. Ids may be null or repeated; rows of a leaf with the same id and text tie in every
    order and are taken or left together. No rows give no rows, and other columns pass through
    unless a result has their name.
    """
    added = ["domain", "n_tokens", "epoch", "shuffle_key", "tokens_used"]
    with_words = docs.drop(*added).filter(F.col("text").rlike(WORD_PATTERN))
    placed = with_words.select(
        F.struct("*").alias("row"),
        _map_with_default("source", recipe.domain_of_source, recipe.other_domain).alias(
            "domain"
        ),
        "lang",
        "source",
        F.xxhash64("doc_id", "text").alias("identity"),
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        .cast("long")
        .alias("n_tokens"),
    )

    def order_in(epoch: str) -> Column:
        return F.shiftrightunsigned(
            F.xxhash64(F.lit(recipe.seed), epoch, "identity"), 1
        )

    sizes = stage(placed.drop("row"))
    leaves = stage(
        sizes.groupBy(*LEAF_COLUMNS).agg(
            F.sum("n_tokens").alias("tokens"), F.count("*").alias("count")
        )
    )
    quotas = stage(
        allocate_quotas(leaves, recipe).selectExpr(
            *LEAF_COLUMNS,
            "count",
            "int(quota DIV tokens) AS whole_epochs",
            "quota % tokens AS rest",
        )
    )
    ranked = lookup_join(
        sizes, quotas, LEAF_COLUMNS, "inner", nulls_match=True, counts=leaves
    )
    last = _find_partial_epoch_cutoff(
        ranked.withColumn("last_key", order_in("whole_epochs"))
    )
    plan = stage(
        join_on(quotas.drop("rest"), last, LEAF_COLUMNS, "left", nulls_match=True)
    )
    release_staged(sizes, quotas)

    in_last_epoch = (order_in("whole_epochs") <= F.col("last_key")).eqNullSafe(True)
    uses = F.col("whole_epochs") + in_last_epoch.cast("int")
    cut_at = F.expr("if(epoch = whole_epochs AND shuffle_key = last_key, rest, null)")
    return (
        lookup_join(
            placed, plan, LEAF_COLUMNS, "inner", nulls_match=True, counts=leaves
        )
        .withColumn(
            "epoch", F.explode(F.when(uses > 0, F.sequence(F.lit(0), uses - 1)))
        )
        .withColumn("shuffle_key", order_in("epoch"))
        .withColumn("tokens_used", F.least("n_tokens", cut_at))
        .select("row.*", *added)
    )


def _find_partial_epoch_cutoff(ranked: DataFrame) -> DataFrame:
    """Per leaf, the ``last_key`` at which its ``rest`` runs out, and what is left of it by then.

    A leaf of n documents is cut into √n ranges of keys. The ranges' sums tell in which one the rest
    runs out, and only that range's documents are put in order.
    """

    def running_out(rows: DataFrame, unit: str) -> DataFrame:
        earlier = F.sum("tokens").over(
            Window.partitionBy(*LEAF_COLUMNS).orderBy(unit)
        ) - F.col("tokens")
        return (
            rows.groupBy(*LEAF_COLUMNS, "rest", unit)
            .agg(F.sum("n_tokens").alias("tokens"))
            .withColumn("rest", F.col("rest") - earlier)
            .filter("rest BETWEEN 1 AND tokens")
            .drop("tokens")
        )

    ranged = ranked.withColumn(
        "range", F.floor(F.col("last_key") / 2.0**63 * F.sqrt("count"))
    )
    last_range = running_out(ranged, "range")
    inside = join_on(
        ranged.drop("rest"),
        last_range,
        [*LEAF_COLUMNS, "range"],
        "inner",
        nulls_match=True,
    )
    return running_out(inside, "last_key")
