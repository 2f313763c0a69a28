"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b`` (longs); the root is one node of the component.

    Each round lets every node point at its smallest neighbour if that is smaller than itself,
    follows the pointers two steps at a time to their end, and renames the links by it. Links within one
    group vanish, so the link table shrinks until none is left. The minima are aggregated before
    the shuffle, so a node with very many links is no hot spot.
    """
    checkpoint_root(links.sparkSession)
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").checkpoint()
    members = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        step = step.select("node", F.least("node", "root").alias("root")).checkpoint()
        while True:
            ahead = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
            further = step.join(ahead, "root").select("node", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")).checkpoint()
            step = further.drop("moved")
            if further.where("moved").isEmpty():
                break
        if members is None:
            members = step
        else:
            renamed = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
            members = members.join(renamed, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
        a, b = step.toDF("a", "root_a"), step.toDF("b", "root_b")
        links = links.join(a, "a").join(b, "b").where("root_a <> root_b").select(
            F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b")
        ).distinct().checkpoint()
    if members is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return members
