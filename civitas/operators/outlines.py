"""Which outlines contain which points.

An outline is a set of closed rings, given as vertices in order.  A point is
inside if a ray from it crosses the rings' edges an odd number of times, so
holes are outside.  Outlines are first laid on a grid by their bounds, and a
point is only tested against those that reach its cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL_DEGREES = 0.5


def _cell(degrees: Column | str) -> Column:
    return F.floor((F.col(degrees) if isinstance(degrees, str) else degrees) / CELL_DEGREES).cast("int")


def ring_edges(vertices: DataFrame, outline: str, ring: str, order: str) -> DataFrame:
    """Edges of the rings in ``vertices(long, lat, ...)``, the one that closes each ring included."""
    along = Window.partitionBy(ring).orderBy(order)
    first = along.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = [F.coalesce(F.lead(c).over(along), F.first(c).over(first)) for c in ("long", "lat")]
    return vertices.select(
        F.col(outline).alias("outline"), F.col("long").alias("x1"), F.col("lat").alias("y1"), following[0].alias("x2"), following[1].alias("y2")
    )


def containing_outlines(points: DataFrame, vertices: DataFrame, point: str, outline: str, ring: str, order: str) -> DataFrame:
    """``(point, outline)`` for every point of ``points(lng, lat, ...)`` inside an outline of ``vertices``.

    ``point`` names a unique column of the points; ``outline``, ``ring`` and
    ``order`` name columns of the vertices.  Points without coordinates are
    nowhere, and points exactly on an edge can fall on either side.
    """
    bounds = vertices.groupBy(F.col(outline).alias("outline")).agg(*[f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in ("long", "lat")])
    cells = bounds.withColumn("cell_x", F.explode(F.sequence(_cell("min_long"), _cell("max_long"))))
    cells = cells.withColumn("cell_y", F.explode(F.sequence(_cell("min_lat"), _cell("max_lat"))))
    placed = points.select(F.col(point).alias("point"), F.col("lng").alias("x"), F.col("lat").alias("y"), _cell("lng").alias("cell_x"), _cell("lat").alias("cell_y"))
    able = placed.join(cells, ["cell_x", "cell_y"]).where("x BETWEEN min_long AND max_long AND y BETWEEN min_lat AND max_lat")
    # The edge passes the point's height, right of the point.
    crossed = able.select("point", "outline", "x", "y").join(ring_edges(vertices, outline, ring, order), "outline").where(
        "(y1 > y) <> (y2 > y) AND x < (x2 - x1) * (y - y1) / (y2 - y1) + x1"
    )
    odd = crossed.groupBy("point", "outline").agg(F.count(F.lit(1)).alias("crossings")).where("crossings % 2 = 1")
    return odd.select(F.col("point").alias(point), F.col("outline").alias(outline))
