"""Choose documents so that the corpus meets target weights over a tree of groups.

A token budget flows from the root of a tree (domain, language, source) to its
leaves in proportion to the weights.  A group that cannot fill its share leaves
the rest to its siblings; only what they cannot take goes to the siblings of
the parent.  Each leaf then takes whole seeded epochs of its documents and a
token-prefix of the next one.  The tree is a table that Spark works through level
by level, so it may have any number of leaves.

Defined results: NULL group values are groups of their own; a document without
words has no tokens and is taken only with a whole epoch; repeated rows count
one by one; an empty table gives no rows.  Groups of weight 0 get nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditpulse.llm.hashed_order import hash_slice, running_total
from creditpulse.operators.common import reusable

Path = tuple[str | None, ...]


@dataclass(frozen=True)
class MixturePlan:
    """Target weights and budget.

    ``weights`` maps a path (domain), (domain, lang) or (domain, lang, source)
    to its weight among its siblings; a one-part path may also name a value of
    the level in ``level_weights``.  What neither names weighs 1.
    """

    levels: Sequence[str] = ("domain", "lang", "source")
    weights: Mapping[Path, float] = field(default_factory=dict)
    level_weights: Mapping[str, Mapping[str | None, float]] = field(default_factory=dict)
    budget_share: float = 0.5
    max_epochs: int = 2
    seed: int = 23

    def weight(self, depth: int) -> Column:
        """The weight of a group of the first ``depth`` levels."""
        weight = F.lit(1.0)
        for value, given in self.level_weights.get(self.levels[depth - 1], {}).items():
            weight = F.when(F.col(self.levels[depth - 1]).eqNullSafe(F.lit(value)), F.lit(float(given))).otherwise(weight)
        for path, given in self.weights.items():
            if len(path) == depth:
                same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.lit(x)) for c, x in zip(self.levels, path)))
                weight = F.when(same, F.lit(float(given))).otherwise(weight)
        return weight


def _join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join on keys that may be NULL; the keys come once."""
    named = right.withColumnsRenamed({k: f"{k}_key" for k in keys})
    same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"{k}_key")) for k in keys))
    return left.join(named, same).drop(*(f"{k}_key" for k in keys))


def _pour(groups: DataFrame, above: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Split each parent's budget by ``weight`` among its groups, none above its ``room``.

    A group is full if its share would exceed its room after all groups with
    less room for their weight are full.  Groups are sorted by that ratio in
    slices of nearly equal ratio, so a parent of many groups spreads over many tasks.
    """
    ratio = F.col("room") / F.col("weight")
    rows = groups.where("weight > 0 AND room > 0").withColumns({"ratio": ratio, "slice": F.floor(64 * F.log2(ratio))})
    by_slice = rows.groupBy(*parent, "slice").agg(F.sum("room").alias("slice_room"), F.sum("weight").alias("slice_weight"))
    whole = Window.partitionBy(*parent)
    up_to = whole.orderBy("slice")
    begins = by_slice.select(
        *parent, "slice", (F.sum("slice_room").over(up_to) - F.col("slice_room")).alias("room_before"),
        (F.sum("slice_weight").over(whole) - F.sum("slice_weight").over(up_to) + F.col("slice_weight")).alias("weight_left"))
    before = Window.partitionBy(*parent, "slice").orderBy("ratio").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({f"{c}_in_slice": F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("room", "weight")})
    rows = _join(_join(rows, begins, [*parent, "slice"]), above, parent)
    needed = F.col("room_before") + F.col("room_in_slice") + F.col("ratio") * (F.col("weight_left") - F.col("weight_in_slice"))
    rows = rows.select(*groups.columns, "given", (needed <= F.col("given")).alias("full"))
    open_ = rows.groupBy(*parent).agg(
        F.sum(F.when(F.col("full"), F.col("room")).otherwise(0)).alias("taken"),
        F.sum(F.when(~F.col("full"), F.col("weight"))).alias("open_weight"))
    share = (F.col("given") - F.col("taken")) * F.col("weight") / F.col("open_weight")
    return _join(rows, open_, parent).withColumn("given", F.when(F.col("full"), F.col("room")).otherwise(share))


def leaf_budgets(leaves: DataFrame, plan: MixturePlan) -> DataFrame:
    """The levels of every leaf that gets any, and the ``budget`` of tokens it contributes, given the ``tokens`` it has."""
    levels = list(plan.levels)
    rows = leaves.withColumns({"root": F.lit(0), "room": F.col("tokens") * plan.max_epochs})
    given = rows.groupBy("root").agg(F.least(F.sum("tokens") * plan.budget_share, F.sum("room")).cast("double").alias("given"))
    for depth in range(1, len(levels) + 1):
        parent = ["root", *levels[:depth - 1]]
        groups = rows.groupBy(*parent, levels[depth - 1]).agg(F.sum("room").cast("double").alias("room"))
        given = _pour(groups.withColumn("weight", plan.weight(depth)), given, parent).select(*parent, levels[depth - 1], "given")
    return given.select(*levels, F.bround("given").cast("long").alias("budget"))


def mix_documents(docs: DataFrame, plan: MixturePlan, tokens: str) -> DataFrame:
    """The chosen documents: doc_id, the levels, tokens, and ``epochs`` (how often each is taken).

    ``tokens`` names the column with each document's token count.
    """
    levels = list(plan.levels)
    rows = reusable(docs.select("doc_id", *levels, F.coalesce(F.col(tokens), F.lit(0)).cast("long").alias("tokens")))
    leaves = reusable(rows.groupBy(*levels).agg(F.sum("tokens").alias("tokens")))
    size = F.greatest("leaf_tokens", F.lit(1))
    budgets = _join(leaves.withColumnRenamed("tokens", "leaf_tokens"), leaf_budgets(leaves, plan), levels) \
        .select(*levels, F.expr("budget div greatest(leaf_tokens, 1)").alias("whole"), (F.col("budget") % size).alias("rest"))
    ordered = _join(rows, reusable(budgets), levels).withColumn("shuffled", F.xxhash64(F.lit(plan.seed), "whole", "doc_id"))
    placed = running_total(ordered, levels, hash_slice(F.col("shuffled")), ["shuffled", "doc_id"], "tokens")
    # The document that crosses the budget is taken if at least half of it fits.
    in_prefix = F.col("before") + F.col("tokens") / 2 < F.col("rest")
    return (placed.withColumn("epochs", (F.col("whole") + in_prefix.cast("long")).cast("int"))
            .where("epochs > 0").select("doc_id", *levels, "tokens", "epochs"))
