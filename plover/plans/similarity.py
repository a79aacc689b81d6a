"""Near-copy texts: groups of posts whose texts are near duplicates."""

from pyspark.ml.feature import NGram
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.functions.records import full_text
from plover.functions.text import words
from plover.operators.dedup import latest_delivery
from plover.operators.graph import connected_components
from plover.operators.minhash import band_keys
from plover.session import cut_lineage
from plover.sources import tables


def near_duplicate_texts(posts: DataFrame, num_bands: int = 10, rows: int = 6,
                         min_authors: int = 2) -> DataFrame:
    """Groups of near-copy texts written by at least ``min_authors`` accounts.

    Each distinct post gets MinHash band keys of its word 3-grams.  Posts
    sharing a band key are linked to the key's smallest post, and the groups
    are the connected components of those links; no pair of posts is ever
    materialized, so a template copied by millions of accounts costs one edge
    per copy.  Returns ``group_id`` (smallest post id in the group), ``id``,
    ``user_id``, ``n_posts`` and ``n_authors`` of the group.
    """
    dp = latest_delivery(posts, {"text": full_text(), "user_id": "user.id"})
    # Repost prefixes ("RT @name: ") are dropped so that a repost, edited or
    # not, compares by the text it carries.
    body = F.regexp_replace(F.col("text"), r"^(RT @\w+: ?)+", "")
    tok = dp.where(F.col("text").isNotNull()).select("id", "user_id", words(body).alias("tokens"))
    grams = NGram(n=3, inputCol="tokens", outputCol="g").transform(tok)
    sh = cut_lineage(grams.select(
        "id", "user_id",
        F.when(F.size("g") > 0, F.array_distinct("g"))
        .when(F.size("tokens") > 0, F.array(F.array_join("tokens", " "))).alias("sh")))
    sh = sh.where(F.col("sh").isNotNull() & (F.size("sh") > 0))
    keys = cut_lineage(band_keys(sh, "id", "sh", num_bands, rows))
    # Most band keys hold one post; only shared keys can join posts.  Each
    # shared key becomes a star around its smallest post (one edge per post
    # in the key, computed by an aggregation, never a pairing of posts).
    hubs = (keys.groupBy("band", "key").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("k"))
            .where(F.col("k") >= 2))
    edges = cut_lineage(keys.join(hubs, ["band", "key"]).where(F.col("id") != F.col("hub"))
                        .select(F.col("id").alias("src"), F.col("hub").alias("dst")).distinct())
    nodes = edges.select(F.col("src").alias("node"))
    comp = connected_components(nodes, edges)
    members = comp.select(F.col("node").alias("id"), F.col("component").alias("_c")).join(sh.select("id", "user_id"), "id")
    stats = members.groupBy("_c").agg(F.count(F.lit(1)).alias("n_posts"),
                                       F.countDistinct("user_id").alias("n_authors"),
                                       F.min("id").alias("group_id"))
    groups = stats.where(F.col("n_authors") >= min_authors)
    return members.join(groups, "_c").select("group_id", "id", "user_id", "n_posts", "n_authors")


def near_duplicate_texts_from(spark, folder):
    return near_duplicate_texts(tables.stream_posts(spark, folder))
