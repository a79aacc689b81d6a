"""Graph jobs over who mentions whom and who replies to what."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.operators.dedup import latest_delivery
from plover.operators.graph import connected_components, follow_links, pagerank
from plover.sources import tables


def mention_components(posts: DataFrame) -> DataFrame:
    """Connected communities of the undirected mention graph.

    Nodes are all authors plus every mentioned account; an edge joins an
    author and each account the same record mentions (self-mentions add
    none).  ``component_id`` is the smallest account id of the community.
    """
    rows = posts.where(F.col("id").isNotNull())
    edges = (rows.select(F.col("user.id").alias("src"),
                         F.explode("entities.user_mentions.id").alias("dst"))
             .where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
             .distinct())
    nodes = (rows.select(F.col("user.id").alias("node")).where(F.col("node").isNotNull())
             .unionByName(edges.select(F.col("src").alias("node")))
             .unionByName(edges.select(F.col("dst").alias("node"))).distinct())
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (comp.join(sizes, "component")
            .select(F.col("node").alias("user_id"), F.col("component").alias("component_id"), "size"))


def mention_pagerank(posts: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of accounts over mentions, each edge weighted by the distinct posts
    of the author that mention the account."""
    dp = latest_delivery(posts, {"a": "user.id", "m": "entities.user_mentions.id"})
    edges = (dp.select("id", "a", F.explode(F.array_distinct("m")).alias("b"))
             .where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
             .groupBy(F.col("a").alias("src"), F.col("b").alias("dst"))
             .agg(F.count(F.lit(1)).cast("double").alias("w")))
    return pagerank(edges, damping).select(F.col("node").alias("user_id"), "rank")


def reply_threads(posts: DataFrame) -> DataFrame:
    """Root post and depth of every reply among the distinct posts."""
    dp = latest_delivery(posts, {"parent": "in_reply_to_status_id"})
    return follow_links(dp)


def _posts(spark, folder):
    return tables.stream_posts(spark, folder)


def mention_components_from(spark, folder):
    return mention_components(_posts(spark, folder))


def mention_pagerank_from(spark, folder):
    return mention_pagerank(_posts(spark, folder))


def reply_threads_from(spark, folder):
    return reply_threads(_posts(spark, folder))
