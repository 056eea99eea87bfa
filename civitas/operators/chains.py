"""Groups of nodes that links connect, where each node has one link or any number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.sources.sinks import checkpoint_table


def chain_groups(links: DataFrame, node: str, link: str) -> DataFrame:
    """``(node, group)``: the least node that links connect with each node, in any number of steps and either way.

    ``links`` has one row for each node; its link is another node of the table,
    or NULL.  Followed far enough, links reach an end or run round a circle, and
    nodes that reach the same one belong together.  Each pass doubles how far
    every node looks ahead, so long chains take few passes.
    """
    ahead = F.coalesce(link, node)
    state = checkpoint_table(links.select(F.col(node).alias("node"), ahead.alias("ahead"), F.least(F.col(node), ahead).alias("least")))
    for _ in range(state.count().bit_length()):
        far = state.select(F.col("node").alias("ahead"), F.col("ahead").alias("far"), F.col("least").alias("far_least"))
        state = checkpoint_table(state.join(far, "ahead").select("node", F.col("far").alias("ahead"), F.least("least", "far_least").alias("least"), (F.col("far") != F.col("ahead")).alias("moved")))
        if state.where("moved").isEmpty():
            break
    # The least node seen from the end, or from anywhere on a circle, names it.
    ends = state.select(F.col("node").alias("ahead"), F.col("least").alias("end"))
    ended = state.join(ends, "ahead").select("node", "end")
    return ended.join(ended.groupBy("end").agg(F.min("node").alias("group")), "end").select(F.col("node").alias(node), "group")


def linked_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, group)``: the least node that ``links(a, b)`` connect with each node of ``nodes(node)``, in any number of steps.

    In each round every group follows the link to its least neighbour, which at
    least halves the number of linked groups; links within a group then drop out.
    """
    groups = checkpoint_table(nodes.select("node", F.col("node").alias("group")))
    both = links.union(links.select("b", "a")).where("a <> b").distinct()
    while True:
        both = checkpoint_table(both)
        if both.isEmpty():
            return groups
        merged = checkpoint_table(chain_groups(both.groupBy("a").agg(F.min("b").alias("b")), "a", "b"))
        joined = groups.join(merged.select(F.col("a").alias("old"), F.col("group").alias("new")), F.col("group") == F.col("old"), "left")
        groups = checkpoint_table(joined.select("node", F.coalesce("new", "group").alias("group")))
        ends = both.join(merged.withColumnRenamed("group", "from"), "a").join(merged.select(F.col("a").alias("b"), F.col("group").alias("to")), "b")
        both = ends.where(F.col("from") != F.col("to")).select(F.col("from").alias("a"), F.col("to").alias("b")).distinct()
