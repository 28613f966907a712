"""Selecting documents so that a corpus meets target weights over a tree of groups.

The tree's levels are columns, e.g. domain, language, source.  A token budget
flows from the root to the leaves: siblings share their parent's budget by
weight, none gets more than its documents can give in the allowed epochs, and
what one cannot use goes to its siblings first; only what a whole family cannot
use goes to the families beside it.  A leaf then gives whole epochs and, of one
more epoch in a seeded order of its own, the documents that the rest pays for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodflow.llm.stored import stored

# Bits of a document's place in the seeded order that are summed up before any exact sums.
COARSE_BITS = 12


def word_count(text: str) -> Column:
    """White-space separated words of a text, at least 1."""
    return F.greatest(F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(1)).cast("long")


def share_out(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """``nodes`` (parent columns, budget of the parent, capacity, weight) with each node's own ``budget``.

    Siblings are taken by capacity for their weight: while the next one's fair
    part of what is left exceeds its capacity it is filled up, and the others
    share the rest by weight.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), "node")
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    fair = (F.col("budget") - F.coalesce(F.sum("capacity").over(earlier), F.lit(0))) / F.sum("weight").over(later)
    rate = F.max(F.when(F.col("capacity") > F.col("fair") * F.col("weight"), F.col("fair"))).over(Window.partitionBy(*parent))
    return (
        nodes.withColumn("fair", fair)
        .withColumn("rate", rate)
        .withColumn("budget", F.least(F.coalesce(F.col("rate") * F.col("weight"), "capacity"), "capacity").cast("double"))
        .drop("fair", "rate")
    )


def mix(
    docs: DataFrame,
    levels: dict[str, Column],
    weights: Sequence[Column] | None = None,
    budget: float | None = 1.0,
    epochs: int = 2,
    seed: int = 1,
) -> DataFrame:
    """The selected rows of ``docs`` (doc_id, text, ...), each as often as it was chosen, with its ``epoch`` from 1.

    ``levels`` names the tree's levels from the top, each with the column that
    gives a document's group.  ``weights`` has, for each level, a node's weight
    as an expression over ``tokens`` (its documents' words) and the level names;
    by default siblings weigh the same.  ``budget`` is the number of tokens to
    select as a part of those there are; None selects as many as it takes for the
    top group that is largest for its weight to give all its tokens once.  Null groups are groups of their own;
    null and empty texts count as one word.  Repeated rows are chosen together.
    All other columns are passed on, but for one named ``epoch``.
    """
    weights = weights or [F.lit(1.0)] * len(levels)
    names = [f"_level{i}" for i in range(len(levels))]
    place = [F.coalesce(c.cast("string"), F.lit("\0")).alias(n) for n, c in zip(names, levels.values())]
    placed = docs.select(F.struct(*[F.col(c) for c in docs.columns if c != "epoch"]).alias("row"), *place)
    sizes = stored(placed.select("row.doc_id", *names, word_count("row.text").alias("tokens")), "document_sizes")

    leaves = sizes.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    budgets = None
    for i, weight in enumerate(weights):
        path = names[: i + 1]
        nodes = leaves.groupBy(*path).agg(F.sum("tokens").alias("tokens"))
        named = nodes.select("*", *[F.col(n).alias(level) for n, level in zip(path, levels)])
        nodes = named.select(*path, "tokens", (F.col("tokens") * epochs).alias("capacity"), weight.cast("double").alias("weight"), F.col(names[i]).alias("node"))
        if budgets is None:
            total = F.sum("tokens") * budget if budget is not None else F.max(F.col("tokens") / F.col("weight")) * F.sum("weight")
            nodes = nodes.withColumn("budget", F.lit(nodes.agg(total.cast("double")).first()[0]))
        else:
            nodes = nodes.join(budgets, names[:i])
        budgets = share_out(nodes, names[:i]).select(*path, "tokens", "budget")
        if i < len(weights) - 1:
            budgets = budgets.drop("tokens")
    # In whole tokens, so that a leaf whose budget is its size gives every document.
    whole = budgets.withColumn("budget", F.round("budget").cast("long"))
    plan = stored(whole.select(*names, F.expr("budget div tokens").alias("full"), F.expr("budget % tokens").alias("rest")), "leaf_budgets")

    def order(doc_id: str) -> Column:
        return F.shiftrightunsigned(F.xxhash64(doc_id, "full", F.lit(seed)), 1)

    # The last epoch takes a prefix of the leaf's order: coarse sums find the stretch where it ends, exact ones the end.
    ranked = sizes.join(plan, names).withColumn("at", order("doc_id")).withColumn("stretch", F.shiftright("at", 63 - COARSE_BITS))
    before = Window.partitionBy(*names).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = (
        ranked.groupBy(*names, "stretch", "rest").agg(F.sum("tokens").alias("sum"))
        .withColumn("before", F.coalesce(F.sum("sum").over(before), F.lit(0)))
        .where("before <= rest and before + sum > rest")
        .select(*names, "stretch", "before")
    )
    upto = Window.partitionBy(*names).orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    ends = (
        ranked.join(stretches, [*names, "stretch"])
        .withColumn("upto", F.col("before") + F.sum("tokens").over(upto))
        .groupBy(*names, "stretch").agg(F.max(F.when(F.col("upto") <= F.col("rest"), F.col("at"))).alias("last"))
    )
    # If not even the first document of the stretch fits, the prefix ends with the stretch before.
    ends = ends.select(*names, F.coalesce("last", F.shiftleft("stretch", 63 - COARSE_BITS) - 1).alias("last"))
    passes = F.col("full") + F.when(order("row.doc_id") <= F.col("last"), 1).otherwise(0)
    return (
        placed.join(plan.join(ends, names, "left"), names)
        .select("row", passes.cast("int").alias("passes"))
        .where("passes > 0")
        .select("row.*", F.explode(F.sequence(F.lit(1), F.col("passes"))).alias("epoch"))
    )
