"""Geographic jobs: heat-map cells, place matching and place lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.functions.geo import grid_cell
from plover.operators.dedup import latest_delivery
from plover.operators.joins import broadcast_if_small
from plover.operators.rangejoin import points_in_boxes
from plover.plans.posts import DISTINCT_POSTS_CTE
from plover.sources import tables


def _located(posts: DataFrame) -> DataFrame:
    xy = F.col("coordinates.coordinates")
    return latest_delivery(posts, {"lon": F.get(xy, 0), "lat": F.get(xy, 1)})


def geo_grid_counts(posts: DataFrame) -> DataFrame:
    """Located distinct posts per one-degree cell (lon 180 and lat 90 fold into the last cell)."""
    pts = _located(posts).where(F.col("lon").between(-180.0, 180.0) & F.col("lat").between(-90.0, 90.0))
    return (pts.groupBy(grid_cell(F.col("lon"), 180.0).alias("cell_lon"),
                        grid_cell(F.col("lat"), 90.0).alias("cell_lat"))
            .agg(F.count(F.lit(1)).alias("n")))


def geo_place_match(posts: DataFrame, places: DataFrame) -> DataFrame:
    """Each located distinct post with the smallest known place box containing it
    (ties: smaller place_id); null place when no box contains the point."""
    pts = _located(posts).where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    boxes = places.select("place_id", "country_code", "bbox_west", "bbox_south", "bbox_east", "bbox_north")
    pairs = points_in_boxes(pts, boxes)
    area = (F.col("bbox_east") - F.col("bbox_west")) * (F.col("bbox_north") - F.col("bbox_south"))
    best = (pairs.groupBy("id")
            .agg(F.min(F.struct(area.alias("area"), F.col("place_id"), F.col("country_code"))).alias("_b")))
    return (pts.select("id").join(best, "id", "left")
            .select("id", F.col("_b.place_id").alias("place_id"),
                    F.col("_b.country_code").alias("country_code")))


def geo_points_with_place_fallback(posts: DataFrame, places: DataFrame) -> DataFrame:
    """A map position per distinct post: its exact point, else its tagged place's box centre."""
    xy = F.col("coordinates.coordinates")
    dp = latest_delivery(posts, {"lon": F.get(xy, 0), "lat": F.get(xy, 1), "place_id": "place.id"})
    centres = places.select(
        "place_id",
        ((F.col("bbox_west") + F.col("bbox_east")) / 2).alias("plon"),
        ((F.col("bbox_south") + F.col("bbox_north")) / 2).alias("plat"))
    j = dp.join(broadcast_if_small(centres), "place_id", "left")
    has_point = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    out = j.select(
        "id",
        F.when(has_point, F.col("lon")).otherwise(F.col("plon")).alias("lon"),
        F.when(has_point, F.col("lat")).otherwise(F.col("plat")).alias("lat"),
        F.when(has_point, F.lit("point")).when(F.col("plon").isNotNull(), F.lit("place")).alias("source"))
    return out.where(F.col("source").isNotNull())


def posts_by_place_country(posts: DataFrame, places: DataFrame) -> DataFrame:
    """Records per country name of their tagged place, looked up in the place table.

    Records are first counted per place id (map-side combined), so only one
    row per place id meets the place table.
    """
    per_place = (posts.where(F.col("place.id").isNotNull())
                 .groupBy(F.col("place.id").alias("place_id")).agg(F.count(F.lit(1)).alias("c")))
    j = per_place.join(broadcast_if_small(places.select("place_id", "country")), "place_id")
    return j.groupBy("country").agg(F.sum("c").cast("bigint").alias("n"))


def _posts(spark, folder):
    return tables.stream_posts(spark, folder)


def geo_grid_counts_from(spark, folder):
    return geo_grid_counts(_posts(spark, folder))


def geo_place_match_from(spark, folder):
    return geo_place_match(_posts(spark, folder), tables.places(spark, folder))


def geo_points_with_place_fallback_from(spark, folder):
    return geo_points_with_place_fallback(_posts(spark, folder), tables.places(spark, folder))


def posts_by_place_country_from(spark, folder):
    return posts_by_place_country(_posts(spark, folder), tables.places(spark, folder))


_LON = "coordinates.coordinates[1]"
_LAT = "coordinates.coordinates[2]"

GEO_GRID_COUNTS_SQL = f"""
WITH {DISTINCT_POSTS_CTE},
p AS (SELECT {_LON} AS lon, {_LAT} AS lat FROM dp
      WHERE {_LON} BETWEEN -180 AND 180 AND {_LAT} BETWEEN -90 AND 90)
SELECT CAST(CASE WHEN lon = 180 THEN 179 ELSE floor(lon) END AS INTEGER) AS cell_lon,
       CAST(CASE WHEN lat = 90 THEN 89 ELSE floor(lat) END AS INTEGER) AS cell_lat,
       count(*) AS n FROM p GROUP BY 1, 2
"""

GEO_PLACE_MATCH_SQL = f"""
WITH {DISTINCT_POSTS_CTE},
p AS (SELECT id, {_LON} AS lon, {_LAT} AS lat FROM dp WHERE {_LON} IS NOT NULL AND {_LAT} IS NOT NULL),
m AS (SELECT p.id, pl.place_id, pl.country_code FROM p JOIN places pl
        ON p.lon BETWEEN pl.bbox_west AND pl.bbox_east AND p.lat BETWEEN pl.bbox_south AND pl.bbox_north
      QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY
        (pl.bbox_east - pl.bbox_west) * (pl.bbox_north - pl.bbox_south), pl.place_id) = 1)
SELECT p.id, m.place_id, m.country_code FROM p LEFT JOIN m USING (id)
"""

GEO_POINTS_WITH_PLACE_FALLBACK_SQL = f"""
WITH {DISTINCT_POSTS_CTE}
SELECT id,
  CASE WHEN {_LON} IS NOT NULL AND {_LAT} IS NOT NULL THEN {_LON} ELSE (bbox_west + bbox_east) / 2 END AS lon,
  CASE WHEN {_LON} IS NOT NULL AND {_LAT} IS NOT NULL THEN {_LAT} ELSE (bbox_south + bbox_north) / 2 END AS lat,
  CASE WHEN {_LON} IS NOT NULL AND {_LAT} IS NOT NULL THEN 'point' ELSE 'place' END AS source
FROM dp LEFT JOIN places ON dp.place.id = places.place_id
WHERE ({_LON} IS NOT NULL AND {_LAT} IS NOT NULL) OR places.place_id IS NOT NULL
"""

POSTS_BY_PLACE_COUNTRY_SQL = """
SELECT p.country, count(*) AS n FROM stream_posts s JOIN places p ON s.place.id = p.place_id GROUP BY 1
"""
