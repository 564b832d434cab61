"""Connected components: of any edge list, and of rows linked by shared values.

Labels start as each node's smallest neighbour.  In every round a node looks at
the label's label of its neighbours, takes the smallest, and also passes it to
the node that its own label names, so whole trees of nodes move at once; then
each label is replaced by its own label.  Chains shrink geometrically: a chain
of a thousand nodes takes about ten rounds, whatever the order of its ids.  There
is no round limit, because labels only ever decrease and so must settle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges`, which has two columns of one type.

    `component` is the smallest node of the connected component.  Each round's
    labels are checkpointed to the session's checkpoint folder, so the lineage
    stays short and a lost executor only repeats the last round.  Joins from
    many nodes to one label split under adaptive execution, and the minimum per
    node is combined before the shuffle, so a hub does not burden one task.
    """
    a, b = edges.columns
    both = edges.select(F.col(a).alias("node"), F.col(b).alias("near"))
    both = both.unionByName(both.select(F.col("near").alias("node"), F.col("node").alias("near")))
    both = both.where("node IS NOT NULL AND near IS NOT NULL").distinct().checkpoint()
    first = both.groupBy("node").agg(F.min("near").alias("near"))
    state = _shortcut(first.select("node", F.least("node", "near").alias("label"), F.lit(True).alias("changed")))
    while True:
        seen = state.select(F.col("node").alias("near"), F.col("above").alias("offer"))
        offers = both.join(seen, "near").groupBy("node").agg(F.min("offer").alias("offer"))
        state = state.join(offers, "node")
        own = state.select("node", F.least("above", "offer").alias("label"), F.col("label").alias("old"))
        passed = state.select(F.col("label").alias("node"), F.col("offer").alias("label"), F.lit(None).cast(own.schema["old"].dataType).alias("old"))
        merged = own.unionByName(passed).groupBy("node").agg(F.min("label").alias("label"), F.min("old").alias("old"))
        state = _shortcut(merged.select("node", "label", (F.col("label") < F.col("old")).alias("changed")))
        if state.where("changed").isEmpty():
            return state.select("node", F.col("label").alias("component"))


def _shortcut(labels: DataFrame) -> DataFrame:
    """Add `above`, the label of each node's label, and store the round."""
    names = labels.select(F.col("node").alias("label"), F.col("label").alias("above"))
    return labels.join(names, "label").select("node", "label", "above", "changed").checkpoint()


def connected_components(df: DataFrame, node: str, link_cols: tuple[str, ...]) -> DataFrame:
    """(node, component) for every node that shares a link value with another node.

    Nodes are linked when they share a non-null value of any of `link_cols`.
    Each value links its nodes to the smallest of them, one edge per node and
    value, so a shared group never turns into all its pairs.
    """
    parts = []
    for c in link_cols:
        held = df.where(F.col(c).isNotNull() & F.col(node).isNotNull()).select(F.col(node).alias("a"), F.col(c).alias("link"))
        hubs = held.groupBy("link").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b < last")
        parts.append(held.join(hubs.select("link", "b"), "link").select("a", "b"))
    labels = component_labels(reduce(DataFrame.unionByName, parts))
    return labels.select(F.col("node").alias(node), "component")
