"""Point-in-box join through a coarse grid.

Joining points to bounding boxes on ``west <= lon <= east`` and
``south <= lat <= north`` has no equality key, so Spark would compare every
point with every box.  Both sides are mapped to cells of a coarse
longitude/latitude grid instead: a box to every cell it overlaps, a point to
its one cell.  The equi-join on the cell (broadcast when the box side is small
enough, a shuffle otherwise) yields candidate pairs that the exact test then
filters.  A point on a cell edge belongs to the cell on its east/north side,
and any box containing it overlaps that cell, so no match is lost.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.operators.joins import broadcast_if_small


def _cell(v, size: float):
    return F.floor(v / F.lit(size)).cast("int")


def points_in_boxes(points: DataFrame, boxes: DataFrame, cell_deg: float = 10.0) -> DataFrame:
    """Every (point, box) pair with the point inside the box.

    ``points`` has ``lon, lat`` (non-null); ``boxes`` has ``bbox_west,
    bbox_south, bbox_east, bbox_north``.  Returns the columns of both.
    """
    cells = boxes.select(
        "*",
        F.explode(F.sequence(_cell(F.col("bbox_west"), cell_deg), _cell(F.col("bbox_east"), cell_deg)))
        .alias("_cx"))
    cells = cells.select(
        "*",
        F.explode(F.sequence(_cell(F.col("bbox_south"), cell_deg), _cell(F.col("bbox_north"), cell_deg)))
        .alias("_cy"))
    pts = points.withColumn("_cx", _cell(F.col("lon"), cell_deg)).withColumn("_cy", _cell(F.col("lat"), cell_deg))
    pairs = pts.join(broadcast_if_small(cells), ["_cx", "_cy"])
    inside = (F.col("lon").between(F.col("bbox_west"), F.col("bbox_east"))
              & F.col("lat").between(F.col("bbox_south"), F.col("bbox_north")))
    return pairs.where(inside).drop("_cx", "_cy")
