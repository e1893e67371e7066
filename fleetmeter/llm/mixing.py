"""Resample a corpus to hierarchical target weights, such as domain, then language, then source.

The token budget is allocated top-down in proportion to the weights. A node's capacity is ``max_epochs`` times
its token count. Any shortfall is redistributed to its siblings first, and to its parent's siblings only once
those are at capacity. Each leaf then samples its documents in a seeded order, epoch by epoch, until its budget
is exhausted.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmeter.llm.expressions import text_or_empty, unpack_row, pack_row
from fleetmeter.llm.staging import materialize
from fleetmeter.runtime import broadcast_if_small

# Hash prefix lengths, in bits, used to progressively narrow down each leaf's budget cutoff. Only the hashes in the
# final bucket are sorted, so no task processes more than a small fraction of a leaf.
_BUCKET_BITS = (7, 14)


def _lookup(mapping: Mapping, key: Column) -> Column:
    entries = [F.lit(part) for part in chain.from_iterable(mapping.items())]
    return F.try_element_at(F.create_map(*entries), key) if mapping else F.lit(None)


@dataclass(frozen=True)
class MixLevel:
    """One level of the weight tree. Its nodes are the values of ``column``, optionally mapped through ``groups``.

    Weights are relative among siblings that have documents. Null and unmapped values form a separate node,
    which uses ``other_weight`` like any node missing from ``weights``. Nodes with weight 0 are never sampled.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    other_weight: float = 1.0
    groups: Mapping[str, str] | None = None

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf
            for weight in [*self.weights.values(), self.other_weight]
        ):
            raise ValueError(
                f"The weights for {self.column} must be finite and not negative"
            )

    def node(self) -> Column:
        """Return the node that a document belongs to at this level."""
        value = F.col(self.column).cast("string")
        return (
            value if self.groups is None else _lookup(self.groups, value).cast("string")
        )

    def weight(self, node: Column) -> Column:
        """Return the weight of a node, defaulting to ``other_weight``."""
        return F.coalesce(_lookup(self.weights, node), F.lit(self.other_weight)).cast(
            "double"
        )


@dataclass(frozen=True)
class MixConfig:
    """Corpus mixing parameters, with ``levels`` ordered from the root down.

    The budget is ``total_tokens`` if set, otherwise ``corpus_share`` times the corpus token count.
    """

    levels: Sequence[MixLevel]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def leaf(self) -> Column:
        """Return the path from the root to a document's leaf."""
        return F.array(*(level.node() for level in self.levels))

    def draw(self, doc_hash: Column, epoch: Column) -> Column:
        """Return the seeded hash used as a document's sort key within an epoch."""
        return F.xxhash64(F.lit(self.seed), epoch.cast("int"), doc_hash)


def _allocate_sibling_budgets(children_df: DataFrame) -> DataFrame:
    """Allocate budgets by water-filling: each sibling gets ``weight`` times a common level, capped at ``capacity``."""
    window = Window.partitionBy("parent")
    saturation_level = F.col("capacity") / F.col("weight")
    asc_window = window.orderBy(saturation_level, "path")
    desc_window = window.orderBy(saturation_level.desc(), F.desc("path"))
    # Each candidate level assumes that only the preceding siblings are at capacity. The true level is the maximum.
    preceding_capacity = F.sum("capacity").over(asc_window) - F.col("capacity")
    levels_df = children_df.withColumn(
        "level",
        (F.col("to_share") - preceding_capacity) / F.sum("weight").over(desc_window),
    )
    shares_df = levels_df.withColumn(
        "share",
        F.least(F.col("capacity"), F.max("level").over(window) * F.col("weight")),
    )
    # Round the running total so that the integer shares still sum to the parent's budget.
    cumulative_df = shares_df.withColumn(
        "end", F.round(F.sum("share").over(asc_window)).cast("long")
    )
    return cumulative_df.select(
        "path",
        "tokens",
        (F.col("end") - F.lag("end", 1, 0).over(asc_window)).alias("budget"),
    )


def plan_budgets(leaves_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the ``budget`` of each eligible leaf from its ``path`` and available ``tokens``.

    If the budget exceeds the tree's total capacity, every eligible leaf is used ``max_epochs`` times.
    """
    weights = [
        level.weight(F.col("path")[depth]) for depth, level in enumerate(config.levels)
    ]
    is_eligible = F.array_min(F.array(*weights)) > 0
    capacity_df = leaves_df.withColumn(
        "capacity",
        F.when(is_eligible, F.col("tokens") * config.max_epochs).otherwise(0),
    )

    def aggregate_to_depth(depth: int) -> DataFrame:
        nodes = capacity_df.groupBy(F.slice("path", 1, depth).alias("path"))
        return nodes.agg(
            F.sum("tokens").alias("tokens"), F.sum("capacity").alias("capacity")
        ).where("capacity > 0")

    total_budget = F.coalesce(
        F.lit(config.total_tokens),
        F.round(F.col("tokens") * config.corpus_share).cast("long"),
    )
    budgets_df = aggregate_to_depth(0).withColumn(
        "budget", F.least(total_budget, F.col("capacity"))
    )
    for depth, weight in enumerate(weights):
        parents_df = budgets_df.select(
            F.col("path").alias("parent"), F.col("budget").alias("to_share")
        )
        children_df = aggregate_to_depth(depth + 1).withColumns(
            {"parent": F.slice("path", 1, depth), "weight": weight}
        )
        budgets_df = _allocate_sibling_budgets(children_df.join(parents_df, "parent"))
    return budgets_df


def _find_budget_cutoffs(df: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value that exhausts each leaf's ``remainder``, and the amount left just before it."""
    totals_df = df.groupBy("path", "remainder", order_col).agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    preceding_tokens = F.sum("n_tokens").over(
        Window.partitionBy("path").orderBy(order_col)
    ) - F.col("n_tokens")
    remaining_df = totals_df.withColumn(
        "remainder", F.col("remainder") - preceding_tokens
    )
    return remaining_df.where(F.col("remainder").between(1, F.col("n_tokens"))).select(
        "path", "remainder", order_col
    )


def _plan_epochs(sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each leaf's budget, its ``whole_epochs`` and the hash cutoff (``last_draw``) for its partial epoch."""
    leaves_df = materialize(
        sizes_df.groupBy("path").agg(F.sum("n_tokens").alias("tokens")), "mix-leaves"
    )
    epoch_cols = {
        "whole_epochs": F.expr("budget div tokens"),
        "remainder": F.col("budget") % F.col("tokens"),
    }
    budgets_df = materialize(
        plan_budgets(leaves_df, config).withColumns(epoch_cols), "mix-budgets"
    )
    hashed_df = sizes_df.join(broadcast_if_small(budgets_df), "path")
    hashed_df = candidates_df = hashed_df.withColumn(
        "last_draw", config.draw(F.col("identity"), F.col("whole_epochs"))
    )
    for bits in _BUCKET_BITS:
        bucket = {"bucket": F.shiftright("last_draw", 64 - bits)}
        cutoff_buckets_df = materialize(
            _find_budget_cutoffs(candidates_df.withColumns(bucket), "bucket"),
            "mix-buckets",
        )
        bucketed_df = hashed_df.drop("remainder").withColumns(bucket)
        candidates_df = bucketed_df.join(
            broadcast_if_small(cutoff_buckets_df), ["path", "bucket"]
        )
    cutoffs_df = _find_budget_cutoffs(candidates_df, "last_draw")
    plan_df = budgets_df.join(cutoffs_df.drop("remainder"), "path", "left")
    return materialize(
        plan_df.select("path", "budget", "whole_epochs", "last_draw"), "mix-plan"
    )


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    tokens: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the sampled documents, with one row for each 0-based ``epoch`` in which a document is selected.

    Also adds ``leaf``, ``leaf_budget``, ``n_tokens`` and ``draw``, the sort key within an epoch. Documents are not
    truncated, so a leaf's last document may overshoot its budget. ``tokens`` defaults to a word count.

    A null text or count is treated as 0 tokens. Such documents use no budget, and leaves containing nothing else
    are skipped. Rows with the same id and text share a ``draw`` and are sampled together. Empty input gives empty
    output. Sampling depends on the seed, not on row order or partitioning. Texts are shuffled only if there are
    too many leaves to broadcast.
    """
    token_count = (
        F.regexp_count(text_or_empty(text_col), F.lit(r"\S+"))
        if tokens is None
        else tokens
    )
    packed_df = docs.select(
        pack_row(),
        config.leaf().alias("path"),
        F.xxhash64(id_col, text_col).alias("identity"),
        F.greatest(token_count.cast("long"), F.lit(0)).alias("n_tokens"),
    )
    plan_df = broadcast_if_small(
        _plan_epochs(materialize(packed_df.drop("row"), "mix-sizes"), config)
    )
    in_partial_epoch = config.draw(F.col("identity"), F.col("whole_epochs")) <= F.col(
        "last_draw"
    )
    num_epochs = F.col("whole_epochs").cast("int") + F.when(
        in_partial_epoch, 1
    ).otherwise(0)
    sampled_df = packed_df.join(plan_df, "path").withColumn(
        "epoch", F.explode(F.slice(F.sequence(F.lit(0), num_epochs), 1, num_epochs))
    )
    return unpack_row(
        sampled_df,
        leaf=F.col("path"),
        leaf_budget=F.col("budget"),
        n_tokens=F.col("n_tokens"),
        epoch=F.col("epoch"),
        draw=config.draw(F.col("identity"), F.col("epoch")),
    )
