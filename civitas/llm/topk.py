"""Exact top-k search by inner product, reading sorted lists without random access.

Every block of vectors keeps one list for each dimension, sorted by component.
A query reads all lists from its better end and keeps, for every vector, the
least and the greatest score that its unread components allow.  Reading stops
once no vector outside a short list can still qualify; that list is then scored.
Many queries read a block's lists together, which makes the bounds products of
matrices.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.sources.tables import table_path

SCALE = 1024
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 8192
# So many queries read a block's lists together.
TOGETHER = 512
# The lists are first read to this part of their length, then twice as far each time.
FIRST_PART = 4
# A query stops once it has at most so many candidates for each place.
FEW = 8


class SortedLists:
    """A block's vectors and, for each dimension, their components in ascending order."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows.astype(np.float64)
        self.sorted = np.sort(self.rows, axis=0)

    def bounds(self, queries: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest score of each vector, once each query has read ``depth`` components of every list.

        Lists are read from above for positive weights and from below for
        negative ones.  An unread component is no better than the last one read
        and no worse than the list's far end.
        """
        lower = upper = 0.0
        for weights, last, far, read in (
            (np.maximum(queries, 0), self.sorted[-depth], self.sorted[0], np.greater_equal), (np.minimum(queries, 0), self.sorted[depth - 1], self.sorted[-1], np.less_equal),
        ):
            known = read(self.rows, last)
            lower = lower + weights @ np.where(known, self.rows, far).T
            upper = upper + weights @ np.where(known, self.rows, last).T
        return lower, upper

    def candidates(self, queries: np.ndarray, k: int) -> list[np.ndarray]:
        """For each query, rows that hold its ``k`` best scores, all ties included, and few others."""
        n = len(self.rows)
        found = [np.arange(n)] * len(queries)
        going = np.arange(len(queries) if n > k else 0)
        queries = queries.astype(np.float64)
        slack = 1e-9 * np.abs(queries) @ np.abs(self.sorted[[0, -1]]).max(axis=0)
        depth = -(-n // FIRST_PART)
        while len(going):
            lower, upper = self.bounds(queries[going], depth)
            least = np.partition(lower, n - k, axis=1)[:, n - k] - slack[going]
            able = upper >= least[:, None]
            stops = (np.count_nonzero(able, axis=1) <= FEW * k) | (depth == n)
            for at in np.flatnonzero(stops):
                found[going[at]] = np.flatnonzero(able[at])
            going, depth = going[~stops], min(2 * depth, n)
        return found


def _matrix(table: pa.Table) -> np.ndarray:
    """Scaled vectors as rows; shorter ones are filled up with zeros."""
    vectors = table["vector"].to_pylist()
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)), np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def best_of_block(k: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if queries.num_rows and vectors.num_rows:
            asked, rows, ids = _matrix(queries), _matrix(vectors), vectors["id"].to_numpy()
            width = max(asked.shape[1], rows.shape[1])
            asked, rows = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (asked, rows))
            lists, query_ids = SortedLists(rows), queries["id"].to_numpy()
            # A query can't find its own id, so it needs as many more candidates.
            spare = np.unique(ids[np.isin(ids, query_ids)], return_counts=True)[1].max(initial=0)
            for start in range(0, len(asked), TOGETHER):
                part = slice(start, start + TOGETHER)
                for query_id, query, able in zip(query_ids[part].tolist(), asked[part], lists.candidates(asked[part], k + int(spare))):
                    able = able[ids[able] != query_id]
                    scores = rows[able] @ query
                    top = np.lexsort((ids[able], -scores))[:k]
                    out["query_id"] += [query_id] * len(top)
                    out["vec_id"] += ids[able[top]].tolist()
                    out["score"] += scores[top].tolist()
        return pa.table(out, pa.schema([(c, pa.int64()) for c in out]))

    return run


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10, scale: int = SCALE) -> DataFrame:
    """The ``k`` vectors with the greatest integer inner products for each query.

    Both tables have ``vec_id`` and ``embedding``, whose components become
    ``floor(scale * x)``.  Rows with a NULL id, a NULL vector or a component
    that is NULL or not finite take no part.  A query never finds vectors with
    its own id, ties go to the smaller id, and queries that share an id are one,
    with the least vector.  Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``.  Queries and vectors meet block by block.
    """

    def scaled(df: DataFrame) -> DataFrame:
        sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
        return df.where(F.col("vec_id").isNotNull() & sound).select(F.col("vec_id").cast("long").alias("id"), whole.alias("vector"))

    asked, rows = scaled(queries).groupBy("id").agg(F.min("vector").alias("vector")), scaled(vectors)
    query_blocks, blocks = asked.count() // BLOCK_QUERIES + 1, rows.count() // BLOCK_VECTORS + 1

    def dealt(df: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return df.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(own), every.alias(other))

    left = dealt(asked, "query_block", query_blocks, "block", blocks).groupBy("query_block", "block")
    right = dealt(rows, "block", blocks, "query_block", query_blocks).groupBy("query_block", "block")
    found = left.cogroup(right).applyInArrow(best_of_block(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = spark.read.parquet(table_path(folder, "embeddings"))
    return top_k(vectors.where("vec_id % 100 = 0"), vectors)
