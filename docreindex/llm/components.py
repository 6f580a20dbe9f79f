"""Connected components of a graph held in a DataFrame, by repeated contraction.

Every round maps each node to the smallest node among itself and its
neighbours and rewrites the links between the mapped nodes.  Links shrink
quickly (a star takes one round), nothing is gathered on the driver, and each
round's tables are written to the shared folder, so lost executors cost one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docreindex.session import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return ``(node, component)`` for every linked node; the component is its smallest node.

    ``links`` holds pairs of comparable ids in columns ``a`` and ``b``; direction, repeats and
    self-links do not matter, links with a null end are ignored, no links give no rows.
    """
    links = links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    links = materialize(links.filter("a < b").distinct(), "links")
    rounds = []
    while not links.isEmpty():
        both = links.select(F.col("a").alias("node"), F.col("a").alias("near")).unionAll(
            links.select(F.col("b").alias("node"), F.col("a").alias("near")))
        parents = materialize(both.groupBy("node").agg(F.min("near").alias("parent")), "parents")
        rounds.append(parents)
        up = lambda side: parents.select(F.col("node").alias(side), F.col("parent").alias("p" + side))
        moved = links.join(up("a"), "a").join(up("b"), "b")
        links = materialize(moved.select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b"))
                            .filter("a < b").distinct(), "links")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = rounds[-1].withColumnRenamed("parent", "component")
    for parents in reversed(rounds[:-1]):
        later = labels.withColumnRenamed("node", "parent")
        labels = parents.join(later, "parent", "left").select(
            "node", F.coalesce("component", "parent").alias("component"))
    return labels
