"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.sources.sinks import checkpoint_table


def _contract(links: DataFrame, upward: bool) -> DataFrame:
    """Link each node's neighbours straight to the least node among them.

    ``upward`` moves the neighbours above the node, otherwise the node and
    those below it.  Only a minimum is kept for each node, never its list of
    neighbours, and links to a busy node are split by the join.
    """
    if upward:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        moved = moved.union(least.select("a", F.col("m").alias("b")))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)`` but the roots; a root is its component's least node.

    Self links and repeated links change nothing.  The links are saved in the
    checkpoint folder after each pass, and passes end once none has moved.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    state, before = checkpoint_table(links), None
    while True:
        mark = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return state.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = mark
        state = checkpoint_table(_contract(_contract(state, upward=True), upward=False))
