"""Nearest neighbours among many short vectors, without comparing all pairs.

A sample of the vectors, about the square root of their number, are centres of
cells, so dense regions get many cells.  Each vector lives in the cell of its
nearest centre and looks for neighbours in a few more cells around it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Cells in which each vector looks for neighbours.
CELLS = 24
# So many vectors are compared with a cell at a time.
TOGETHER = 256


def _rows(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64).reshape(len(column), -1)


def half_l1(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Half the summed absolute differences of every row of ``a`` from every row of ``b``."""
    return sum(np.abs(x[:, None] - y) for x, y in zip(a.T, b.T)) / 2


def _place(centres: np.ndarray, cells: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(start, TOGETHER)
                near = np.argsort(half_l1(_rows(part.column("vector")), centres), axis=1, kind="stable")[:, :cells]
                rows = part.take(pa.array(np.repeat(np.arange(part.num_rows), near.shape[1])))
                lives = np.arange(near.size) % near.shape[1] == 0
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(near.ravel()), pa.array(lives)], ["vector", "ids", "cell", "lives"])

    return run


def _best_in_cell(n: int):
    def run(cell: pa.Table) -> pa.Table:
        living = cell.filter(cell["lives"])
        members, ids = _rows(living["vector"]), living["ids"].to_pylist()
        out = []
        for start in range(0, cell.num_rows if ids else 0, TOGETHER):
            asked = cell["vector"].slice(start, TOGETHER)
            distances = half_l1(_rows(asked), members)
            last = np.partition(distances, min(n, len(ids)) - 1, axis=1)[:, min(n, len(ids)) - 1]
            for vector, row, most in zip(asked.to_pylist(), distances, last):
                found = sorted((float(row[at]), i) for at in np.flatnonzero(row <= most) for i in ids[at])[:n]
                out.append({"vector": vector, "found": [{"distance": d, "peer": i} for d, i in found]})
        kind = pa.struct([("distance", pa.float64()), ("peer", pa.int64())])
        return pa.Table.from_pylist(out, pa.schema([("vector", pa.list_(pa.float64())), ("found", pa.list_(kind))]))

    return run


def nearest_peers(vectors: DataFrame, n: int, cells: int = CELLS) -> DataFrame:
    """The ``n`` nearest others for each row of ``vectors(id, vector)``: ``id``, ``rank``, ``peer`` and ``distance``.

    The distance is half the sum of absolute differences.  Every distance is
    right, but a near peer may be missed if it lives in a cell that wasn't looked
    at; more ``cells`` miss fewer.  Ties go to the smaller id.  Equal vectors are
    looked up once, however many there are.  Vectors have one length and no NULLs.
    """
    # Of equal vectors, only those with the least ids can be among the nearest.
    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = vectors.withColumn("at", first).where(F.col("at") <= n + 1).groupBy("vector").agg(F.collect_list("id").alias("ids"))
    sample = distinct.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(math.isqrt(distinct.count()) + 1).toArrow()
    if not sample.num_rows:
        return vectors.select("id", F.lit(0).alias("rank"), F.col("id").alias("peer"), F.lit(0.0).alias("distance")).limit(0)
    placed = distinct.mapInArrow(_place(_rows(sample["vector"]), cells), "vector array<double>, ids array<long>, cell long, lives boolean")
    found = placed.groupBy("cell").applyInArrow(_best_in_cell(n + 1), "vector array<double>, found array<struct<distance:double,peer:long>>")
    best = found.groupBy("vector").agg(F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, n + 1).alias("found"))
    others = F.slice(F.filter("found", lambda f: f["peer"] != F.col("id")), 1, n)
    ranked = vectors.join(best, "vector").select("id", F.posexplode(others).alias("at", "found"))
    return ranked.select("id", (F.col("at") + 1).alias("rank"), F.col("found.peer").alias("peer"), F.col("found.distance").alias("distance"))
