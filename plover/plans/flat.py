"""The nested posts as five flat tables that reporting tools can join.

``posts`` has one row per distinct post, ``authors`` one per account, and ``hashtags``,
``mentions`` and ``urls`` one per list element, by post id and position.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.operators.dedup import latest_delivery
from plover.plans.posts import DISTINCT_POSTS_CTE
from plover.session import new_folder
from plover.sources import tables

_PLAIN = ("created_at", "timestamp_ms", "received_at", "lang", "text", "truncated", "source", "retweet_count", "favorite_count",
          "in_reply_to_status_id", "in_reply_to_user_id")
_NESTED = ("user", "place", "coordinates", "entities", "extended_tweet", "retweeted_status")


def _elements(posts: DataFrame, field: str, **columns: str) -> DataFrame:
    """One row per element of a list in ``entities``, null elements included."""
    return posts.select(F.col("id").alias("post_id"), F.posexplode(f"entities.{field}").alias("position", "_e")).select(
        "post_id", "position", *[F.expr(f"_e.{path}").alias(name) for name, path in columns.items()])


def flatten_posts(posts: DataFrame) -> dict[str, DataFrame]:
    """The five tables of distinct posts (one row per ``id``), none with a nested column."""
    place = [F.col(f"place.{c}").alias(f"place_{c.removeprefix('place_')}") for c in ("id", "place_type", "full_name", "country_code", "country")]
    authors = posts.where("user.id is not null").groupBy(F.col("user.id").alias("author_id")).agg(
        F.max_by("user", F.struct("received_at", "id")).alias("u"))
    return {
        "posts": posts.select(
            "id", *_PLAIN, F.col("extended_tweet.full_text"), F.col("user.id").alias("author_id"), *place,
            F.get("coordinates.coordinates", 0).alias("longitude"), F.get("coordinates.coordinates", 1).alias("latitude"),
            F.col("retweeted_status.id").alias("reposted_id"), F.col("retweeted_status.user.id").alias("reposted_author_id"),
            F.col("retweeted_status.user.screen_name").alias("reposted_screen_name")),
        "hashtags": _elements(posts, "hashtags", text="text", start="indices[0]", end="indices[1]"),
        "mentions": _elements(posts, "user_mentions", account_id="id", screen_name="screen_name"),
        "urls": _elements(posts, "urls", expanded_url="expanded_url"),
        "authors": authors.select("author_id", *[f"u.{c}" for c in (
            "screen_name", "name", "verified", "location", "followers_count", "created_at")]),
    }


def broken_references(flat: dict[str, DataFrame]) -> DataFrame:
    """``table_name, id`` of every post or author that a row refers to and that has no row of its own."""
    posts, authors = flat["posts"].select("id"), flat["authors"].select(F.col("author_id").alias("id"))
    asked = [(name, F.col("post_id"), posts) for name in ("hashtags", "mentions", "urls")] + [("posts", F.col("author_id"), authors)]
    return reduce(DataFrame.unionByName, [
        flat[name].select(F.lit(name).alias("table_name"), key.alias("id")).where("id is not null").join(known, "id", "left_anti")
        for name, key, known in asked])


def flat_tables(posts: DataFrame, path: str) -> DataFrame:
    """Write the five tables under ``path`` and return, for each, its rows and the posts they come from.

    The distinct posts are worked out once and stored, so that all tables show the same deliveries.  A row that refers
    to a missing post or author raises an error.
    """
    spark = posts.sparkSession
    latest_delivery(posts, {c: c for c in _PLAIN + _NESTED}).write.parquet(f"{path}/_distinct")
    for name, table in flatten_posts(spark.read.parquet(f"{path}/_distinct")).items():
        table.write.parquet(f"{path}/{name}")
    flat = {name: spark.read.parquet(f"{path}/{name}") for name in ("posts", "hashtags", "mentions", "urls", "authors")}
    if broken := broken_references(flat).take(5):
        raise ValueError(f"rows refer to posts or authors that are missing: {broken}")
    one, none = F.lit(1).alias("row"), F.lit(None).alias("row")
    # Each row of a table, and the post it comes from; an author's posts are rows of another table.
    held = [flat[name].select(F.lit(name).alias("table_name"), one, F.col("id" if name == "posts" else "post_id").alias("post"))
            for name in ("posts", "hashtags", "mentions", "urls")]
    held += [flat["authors"].select(F.lit("authors").alias("table_name"), one, F.lit(None).alias("post")),
             flat["posts"].where("author_id is not null").select(F.lit("authors").alias("table_name"), none, F.col("id").alias("post"))]
    names = spark.createDataFrame([(name,) for name in flat], "table_name string")
    counts = reduce(DataFrame.unionByName, held).groupBy("table_name").agg(F.count("row").alias("n_rows"), F.countDistinct("post").alias("n_posts"))
    return names.join(counts, "table_name", "left").na.fill(0)


def flat_tables_from(spark: SparkSession, folder: str) -> DataFrame:
    return flat_tables(tables.stream_posts(spark, folder), new_folder(spark, "flat-tables"))


FLAT_TABLES_SQL = f"""
WITH {DISTINCT_POSTS_CTE}
SELECT 'posts' AS table_name, count(*) AS n_rows, count(*) AS n_posts FROM dp
UNION ALL SELECT 'hashtags', coalesce(sum(len(entities.hashtags)), 0)::BIGINT, count(*) FILTER (len(entities.hashtags) > 0) FROM dp
UNION ALL SELECT 'mentions', coalesce(sum(len(entities.user_mentions)), 0)::BIGINT, count(*) FILTER (len(entities.user_mentions) > 0) FROM dp
UNION ALL SELECT 'urls', coalesce(sum(len(entities.urls)), 0)::BIGINT, count(*) FILTER (len(entities.urls) > 0) FROM dp
UNION ALL SELECT 'authors', count(DISTINCT "user".id), count("user".id) FROM dp
"""
