"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.llm.common import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link to another node.

    ``links`` has the columns ``a`` and ``b``, in either order, repeats allowed; rows with a null
    end or with both ends equal are ignored. Returns ``node`` and ``component``, the smallest node
    that can be reached.

    Each round hooks every node to the neighbour that comes first in a random order, and contracts
    the graph along the hooks. This takes about as many rounds as the logarithm of the longest
    path. Rounds are cut by checkpoints, and only the number of links left reaches the driver.
    """
    links = checkpointed(links.where("a != b").selectExpr("least(a, b) a", "greatest(a, b) b").distinct())
    hooks: list[DataFrame] = []
    while not hooks or not links.isEmpty():
        order = F.xxhash64(F.lit(len(hooks)), "b")
        ends = links.unionByName(links.selectExpr("b a", "a b"))
        first = ends.groupBy("a").agg(F.min(F.struct(order.alias("at"), "b")).alias("first"))
        own = F.xxhash64(F.lit(len(hooks)), "a")
        hook = checkpointed(first.select(F.col("a").alias("node"), F.when(F.col("first.at") < own, F.col("first.b")).otherwise(F.col("a")).alias("root")))
        hooks.append(hook)
        links = checkpointed(
            links.join(hook.selectExpr("node a", "root ra"), "a")
            .join(hook.selectExpr("node b", "root rb"), "b")
            .where("ra != rb")
            .selectExpr("least(ra, rb) a", "greatest(ra, rb) b")
            .distinct()
        )
    roots = hooks.pop()
    while hooks:
        later = roots.selectExpr("node root", "root later")
        roots = hooks.pop().join(later, "root", "left").selectExpr("node", "coalesce(later, root) root")
    roots = checkpointed(roots)
    smallest = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(smallest, "root").select("node", "component")
