"""Connected components of a graph held in a DataFrame of links.

Two steps take turns until nothing changes: every node passes the smallest
node it knows to its larger neighbours, then to its smaller ones. The links
shrink to stars around the smallest node of each component within a number of
rounds that grows with the logarithm of the component's size. Links never
leave the cluster; each round is written to the shared checkpoint folder. A
graph of few links is kept in one partition, where a round needs no shuffle: it
would otherwise cost more in tasks and files than in work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martline.session import materialize

#: Graphs of up to so many links are worked on in one partition.
FEW_LINKS = 20_000


def _to_smallest(links: DataFrame) -> DataFrame:
    """Per `node`, the smallest of itself and its `other`s."""
    return links.groupBy("node").agg(F.min("other").alias("smallest")).select(
        "node", F.least("node", "smallest").alias("smallest"))


def _larger_step(links: DataFrame) -> DataFrame:
    ends = F.struct("node", "other"), F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    both = links.select(F.inline(F.array(*ends)))
    return (both.filter("other > node").join(_to_smallest(both), "node")
            .select(F.col("other").alias("node"), F.col("smallest").alias("other")).distinct())


def _smaller_step(links: DataFrame) -> DataFrame:
    smallest = _to_smallest(links)
    moved = links.join(smallest, "node").select(F.col("other").alias("node"), F.col("smallest").alias("other"))
    return (moved.unionByName(smallest.select("node", F.col("smallest").alias("other")))
            .filter("node > other").distinct())


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, component) for every node with a link; the component is its smallest node.

    Links have no direction; repeated links, links of a node with itself and
    links with a NULL end add nothing. Without links there are no rows.
    """
    a, b = F.col(left), F.col(right)
    links = materialize(links.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
                        .distinct())
    state = None
    while True:
        # The sum of hashes tells whether the set of links has changed.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.select("node", F.col("other").alias("component"))
        state = now
        if now[0] <= FEW_LINKS:
            links = materialize(_smaller_step(_larger_step(links.coalesce(1))).coalesce(1))
        else:
            links = materialize(_smaller_step(_larger_step(links)))
