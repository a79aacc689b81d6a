"""Post-level jobs: repeated deliveries, current state, deletions and reposts.

"Distinct posts" below means one row per post id, from its latest delivery
(``operators.dedup.latest_delivery``).
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plover.functions.records import epoch_ms, millis_to_timestamp, record_kind
from plover.functions.records import hour_of_epoch_ms
from plover.operators.dedup import latest_delivery
from plover.operators.joins import with_exists_flag
from plover.operators.state import PostStateTable, current_posts, deleted_ids, deliveries, latest_rows
from plover.session import new_folder
from plover.sources import tables

# Latest delivery; among deliveries equal on the ordering fields the most complete one.
_NULLS = " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in (
    "timestamp_ms", "lang", "\"text\"", "source", "\"user\"", "\"user\".id", "\"user\".verified",
    "\"user\".followers_count", "place", "coordinates", "entities", "entities.hashtags",
    "extended_tweet", "retweeted_status", "in_reply_to_status_id"))
LATEST = "row_number() OVER (PARTITION BY id ORDER BY received_at DESC, " \
         "retweet_count DESC NULLS LAST, favorite_count DESC NULLS LAST, " + _NULLS + ") = 1"

# Distinct posts in SQL: one row per id, its latest delivery.
DISTINCT_POSTS_CTE = f"""
dp AS (SELECT * FROM stream_posts WHERE id IS NOT NULL QUALIFY {LATEST})
"""


def dedup_posts(posts: DataFrame) -> DataFrame:
    """One row per post id: the latest delivery's arrival and counters, the first
    arrival and the number of deliveries."""
    agg = (posts.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max(F.struct("received_at", "retweet_count", "favorite_count")).alias("_d"),
        F.min("received_at").alias("first_received_at"),
        F.count(F.lit(1)).alias("n_deliveries")))
    return agg.select("id", "_d.received_at", "first_received_at", "n_deliveries",
                      "_d.retweet_count", "_d.favorite_count")


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table and return the table as read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def post_state_upsert(posts: DataFrame) -> DataFrame:
    """Current posts: latest delivery per id, minus every id named in a deletion notice."""
    return current_posts(latest_rows(deliveries(posts)), deleted_ids(posts))


def deleted_posts(posts: DataFrame) -> DataFrame:
    """Every post named in a deletion notice: who deleted it, when, and whether it was seen."""
    notices = posts.where(F.col("delete.status.id").isNotNull())
    ms = epoch_ms("delete.timestamp_ms")
    first = (notices.groupBy(F.col("delete.status.id").alias("id"))
             .agg(F.min(F.struct(F.col("received_at"), ms.isNull(), ms.alias("ms"),
                                 F.col("delete.status.user_id").alias("user_id"))).alias("_n")))
    out = first.select("id", F.col("_n.user_id").alias("user_id"),
                       millis_to_timestamp(F.col("_n.ms")).alias("deleted_at"))
    return with_exists_flag(out, "id", posts.where(F.col("id").isNotNull()), "id", "seen")


def record_kinds(posts: DataFrame) -> DataFrame:
    """Rows per record kind: post, delete, limit or other."""
    return posts.groupBy(record_kind().alias("kind")).agg(F.count(F.lit(1)).alias("n"))


def engagement_top_posts(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` surviving posts with the most reposts plus likes at their latest delivery."""
    alive = post_state_upsert(posts)
    eng = (F.coalesce("retweet_count", F.lit(0)) + F.coalesce("favorite_count", F.lit(0)))
    top = (alive.select("id", "user_id", eng.cast("bigint").alias("engagement"))
           .orderBy(F.col("engagement").desc(), F.col("id").asc()).limit(k))
    # At most k rows reach this window.
    rank = F.row_number().over(Window.orderBy(F.col("engagement").desc(), F.col("id").asc()))
    return top.select(rank.cast("int").alias("rank"), "id", "user_id", "engagement")


def repost_cascades(posts: DataFrame) -> DataFrame:
    """Per reposted original: distinct reposts, reposting accounts, first repost time,
    and whether the original itself is in the stream."""
    dp = latest_delivery(posts, {"original_id": "retweeted_status.id", "user_id": "user.id",
                                 "ms": epoch_ms()})
    reposts = dp.where(F.col("original_id").isNotNull())
    agg = reposts.groupBy("original_id").agg(
        F.count(F.lit(1)).alias("n_reposts"),
        F.countDistinct("user_id").alias("n_reposters"),
        millis_to_timestamp(F.min("ms")).alias("first_repost_at"))
    return with_exists_flag(agg, "original_id", posts.where(F.col("id").isNotNull()), "id",
                            "original_seen")


def arrival_lag_report(posts: DataFrame, late_s: int = 300) -> DataFrame:
    """Per event hour: posts, posts first arriving more than ``late_s`` seconds after
    creation, and the largest lag."""
    first = (posts.where(F.col("id").isNotNull()).groupBy("id")
             .agg(F.min(F.struct(F.col("received_at"), epoch_ms().isNull(), epoch_ms().alias("ms"))).alias("_f")))
    ms = F.col("_f.ms")
    lag = (F.unix_micros(F.col("_f.received_at")) - ms * F.lit(1000)) / F.lit(1_000_000.0)
    per = first.where(ms.isNotNull()).select(hour_of_epoch_ms(ms).alias("hour"), lag.alias("lag"))
    return per.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count(F.when(F.col("lag") > late_s, 1)).alias("n_late"),
        F.max("lag").cast("double").alias("max_lag_s"))


def _posts(spark, folder):
    return tables.stream_posts(spark, folder)


def dedup_posts_from(spark: SparkSession, folder: str) -> DataFrame:
    return save_table(dedup_posts(_posts(spark, folder)), new_folder(spark, "dedup-posts"))


def post_state_upsert_from(spark: SparkSession, folder: str) -> DataFrame:
    table = PostStateTable(spark, new_folder(spark, "post-state"))
    table.merge(_posts(spark, folder))
    return table.table()


def deleted_posts_from(spark, folder):
    return deleted_posts(_posts(spark, folder))


def record_kinds_from(spark, folder):
    return record_kinds(_posts(spark, folder))


def engagement_top_posts_from(spark, folder):
    return engagement_top_posts(_posts(spark, folder))


def repost_cascades_from(spark, folder):
    return repost_cascades(_posts(spark, folder))


def arrival_lag_report_from(spark, folder):
    return arrival_lag_report(_posts(spark, folder))


DEDUP_POSTS_SQL = f"""
WITH {DISTINCT_POSTS_CTE},
agg AS (SELECT id, min(received_at) AS first_received_at, count(*) AS n_deliveries
        FROM stream_posts WHERE id IS NOT NULL GROUP BY id)
SELECT dp.id, dp.received_at, agg.first_received_at, agg.n_deliveries,
       dp.retweet_count, dp.favorite_count
FROM dp JOIN agg USING (id)
"""

POST_STATE_UPSERT_SQL = f"""
WITH {DISTINCT_POSTS_CTE}
SELECT id, "user".id AS user_id, epoch_ms(TRY_CAST(timestamp_ms AS BIGINT)) AS event_time,
       received_at, retweet_count, favorite_count
FROM dp WHERE id NOT IN (SELECT "delete".status.id FROM stream_posts
                         WHERE "delete".status.id IS NOT NULL)
"""

DELETED_POSTS_SQL = """
WITH n AS (
  SELECT "delete".status.id AS id, "delete".status.user_id AS user_id,
         TRY_CAST("delete".timestamp_ms AS BIGINT) AS ms, received_at
  FROM stream_posts WHERE "delete".status.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY "delete".status.id
                             ORDER BY received_at, TRY_CAST("delete".timestamp_ms AS BIGINT) NULLS LAST,
                                      "delete".status.user_id NULLS FIRST) = 1)
SELECT id, user_id, epoch_ms(ms) AS deleted_at,
       id IN (SELECT id FROM stream_posts WHERE id IS NOT NULL) AS seen
FROM n
"""

RECORD_KINDS_SQL = """
SELECT CASE WHEN id IS NOT NULL THEN 'post' WHEN "delete" IS NOT NULL THEN 'delete'
            WHEN "limit" IS NOT NULL THEN 'limit' ELSE 'other' END AS kind, count(*) AS n
FROM stream_posts GROUP BY 1
"""

ENGAGEMENT_TOP_POSTS_SQL = f"""
WITH {DISTINCT_POSTS_CTE},
alive AS (SELECT * FROM dp WHERE id NOT IN (SELECT "delete".status.id FROM stream_posts
                                            WHERE "delete".status.id IS NOT NULL))
SELECT CAST(row_number() OVER (ORDER BY coalesce(retweet_count, 0) + coalesce(favorite_count, 0) DESC, id)
            AS INTEGER) AS rank,
       id, "user".id AS user_id,
       CAST(coalesce(retweet_count, 0) + coalesce(favorite_count, 0) AS BIGINT) AS engagement
FROM alive ORDER BY engagement DESC, id LIMIT 10
"""

REPOST_CASCADES_SQL = f"""
WITH {DISTINCT_POSTS_CTE}
SELECT retweeted_status.id AS original_id, count(*) AS n_reposts,
       count(DISTINCT "user".id) AS n_reposters,
       epoch_ms(min(TRY_CAST(timestamp_ms AS BIGINT))) AS first_repost_at,
       retweeted_status.id IN (SELECT id FROM stream_posts WHERE id IS NOT NULL) AS original_seen
FROM dp WHERE retweeted_status.id IS NOT NULL GROUP BY retweeted_status.id
"""

ARRIVAL_LAG_REPORT_SQL = """
WITH f AS (
  SELECT id, received_at, TRY_CAST(timestamp_ms AS BIGINT) AS ms FROM stream_posts
  WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at,
                                TRY_CAST(timestamp_ms AS BIGINT) NULLS LAST) = 1),
l AS (SELECT epoch_ms(ms - ms % 3600000) AS hour,
             (epoch_us(received_at) - ms * 1000) / 1000000.0 AS lag FROM f WHERE ms IS NOT NULL)
SELECT hour, count(*) AS n_posts, count(*) FILTER (WHERE lag > 300) AS n_late,
       CAST(max(lag) AS DOUBLE) AS max_lag_s
FROM l GROUP BY hour
"""
