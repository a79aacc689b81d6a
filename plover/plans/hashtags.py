"""Hashtag jobs: co-occurrence, merged variants, first use and heavy hitters."""

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plover.functions.records import epoch_ms, millis_to_timestamp
from plover.operators.dedup import latest_delivery
from plover.plans.posts import DISTINCT_POSTS_CTE
from plover.sources import tables


def _occurrences(posts: DataFrame) -> DataFrame:
    return (posts.select(F.explode(F.col("entities.hashtags.text")).alias("hashtag"))
            .where(F.col("hashtag").isNotNull()))


def hashtag_cooccurrence(posts: DataFrame) -> DataFrame:
    """Posts in which each unordered pair of different lower-cased hashtags appears together.

    Each post's tag set is sorted, and its pairs are built inside the row with
    higher-order functions, so only (tag_a, tag_b) pairs of real posts are
    shuffled, pre-counted per task.
    """
    dp = latest_delivery(posts, {"tags": "entities.hashtags.text"})
    tagset = F.array_sort(F.array_distinct(F.transform(
        F.filter("tags", lambda t: t.isNotNull()), lambda t: F.lower(t))))
    sets = dp.select(tagset.alias("s")).where(F.size("s") >= 2)
    pairs = F.flatten(F.transform(
        "s", lambda a, i: F.transform(F.slice("s", i + 2, F.size("s")),
                                      lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))))
    return (sets.select(F.explode(pairs).alias("p"))
            .groupBy("p.tag_a", "p.tag_b").agg(F.count(F.lit(1)).alias("n")))


@F.pandas_udf(T.StringType())
def tag_key(texts: pd.Series) -> pd.Series:
    """NFKC form, then full case folding (accents stay)."""
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFKC", t).casefold())


def hashtag_variants(posts: DataFrame) -> DataFrame:
    """Hashtags merged by Unicode NFKC form and case folding, with their variants.

    Exact texts are counted first (map-side combined), so the Python key
    function runs once per distinct text, never per occurrence.
    """
    exact = _occurrences(posts).groupBy("hashtag").agg(F.count(F.lit(1)).alias("n"))
    keyed = exact.withColumn("tag_key", tag_key("hashtag"))
    agg = keyed.groupBy("tag_key").agg(
        F.sum("n").cast("bigint").alias("n"),
        F.count(F.lit(1)).alias("n_variants"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("hashtag"))).alias("_top"))
    return agg.select("tag_key", "n", "n_variants", F.col("_top.hashtag").alias("top_variant"))


def first_hashtag_appearance(posts: DataFrame) -> DataFrame:
    """For every exact hashtag, the distinct post that used it first (ties: smaller id)."""
    dp = latest_delivery(posts, {"ms": epoch_ms(), "user_id": "user.id",
                                 "tags": "entities.hashtags.text"})
    uses = (dp.where(F.col("ms").isNotNull())
            .select("id", "ms", "user_id", F.explode(F.array_distinct("tags")).alias("hashtag"))
            .where(F.col("hashtag").isNotNull()))
    first = uses.groupBy("hashtag").agg(F.min(F.struct("ms", "id", "user_id")).alias("_f"))
    return first.select("hashtag", millis_to_timestamp(F.col("_f.ms")).alias("first_at"),
                        F.col("_f.id").alias("post_id"), F.col("_f.user_id").alias("user_id"))


def approx_heavy_hitter_hashtags(posts: DataFrame, support: float = 0.01) -> DataFrame:
    """Hashtags with at least ``support`` of all hashtag occurrences, with their counts.

    Counts are exact (a partial-then-final hash aggregation, so hot tags are
    combined in every map task).  The total is a scalar subquery evaluated
    once, not a join.
    """
    occ = _occurrences(posts)
    counts = occ.groupBy("hashtag").agg(F.count(F.lit(1)).alias("n_est"))
    total = occ.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("n_est") >= total * F.lit(support))


def _posts(spark, folder):
    return tables.stream_posts(spark, folder)


def hashtag_cooccurrence_from(spark, folder):
    return hashtag_cooccurrence(_posts(spark, folder))


def hashtag_variants_from(spark, folder):
    return hashtag_variants(_posts(spark, folder))


def first_hashtag_appearance_from(spark, folder):
    return first_hashtag_appearance(_posts(spark, folder))


def approx_heavy_hitter_hashtags_from(spark, folder):
    return approx_heavy_hitter_hashtags(_posts(spark, folder))


HASHTAG_COOCCURRENCE_SQL = f"""
WITH {DISTINCT_POSTS_CTE},
t AS (SELECT DISTINCT id, lower(unnest(entities.hashtags)."text") AS tag FROM dp)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n
FROM t a JOIN t b ON a.id = b.id AND a.tag < b.tag
WHERE a.tag IS NOT NULL AND b.tag IS NOT NULL GROUP BY 1, 2
"""

FIRST_HASHTAG_APPEARANCE_SQL = f"""
WITH {DISTINCT_POSTS_CTE},
u AS (SELECT DISTINCT id, TRY_CAST(timestamp_ms AS BIGINT) AS ms, "user".id AS user_id,
             unnest(entities.hashtags)."text" AS hashtag FROM dp
      WHERE TRY_CAST(timestamp_ms AS BIGINT) IS NOT NULL)
SELECT hashtag, epoch_ms(ms) AS first_at, id AS post_id, user_id FROM u WHERE hashtag IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY hashtag ORDER BY ms, id) = 1
"""

APPROX_HEAVY_HITTER_HASHTAGS_SQL = """
WITH o AS (SELECT unnest(entities.hashtags)."text" AS hashtag FROM stream_posts),
c AS (SELECT hashtag, count(*) AS n_est FROM o WHERE hashtag IS NOT NULL GROUP BY 1)
SELECT hashtag, n_est FROM c
WHERE n_est >= 0.01 * (SELECT count(*) FROM o WHERE hashtag IS NOT NULL)
"""
