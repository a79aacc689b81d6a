"""Activity over time and by author: hourly counts, rolling totals, sessions,
author summaries, rollups, estimates and samples."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plover.functions.records import epoch_ms, full_text, hour_of_epoch_ms, millis_to_timestamp
from plover.operators.dedup import latest_delivery
from plover.operators.sequence import HOUR_MS
from plover.plans.posts import DISTINCT_POSTS_CTE
from plover.sources import tables

WEEK_START = datetime(2026, 3, 2, tzinfo=timezone.utc)
WEEK_HOURS = 168
SESSION_GAP_MS = 30 * 60 * 1000


def hourly_posts_by_lang(posts: DataFrame) -> DataFrame:
    """Distinct posts per (event hour, language); null language is its own group."""
    dp = latest_delivery(posts, {"lang": "lang", "ms": epoch_ms()})
    return (dp.where(F.col("ms").isNotNull())
            .groupBy(hour_of_epoch_ms(F.col("ms")).alias("hour"), "lang")
            .agg(F.count(F.lit(1)).alias("n")))


def hourly_top_hashtags(posts: DataFrame, k: int = 5) -> DataFrame:
    """Per event hour, the ``k`` most used lower-cased hashtags of distinct posts.

    The rank filter sits right on the window, so Spark keeps only the first
    ``k`` rows per hour inside each task before the final window shuffle.
    """
    dp = latest_delivery(posts, {"ms": epoch_ms(), "tags": "entities.hashtags.text"})
    occ = (dp.where(F.col("ms").isNotNull())
           .select(hour_of_epoch_ms(F.col("ms")).alias("hour"), F.explode("tags").alias("t"))
           .where(F.col("t").isNotNull())
           .select("hour", F.lower("t").alias("hashtag")))
    counts = occ.groupBy("hour", "hashtag").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("hour").orderBy(F.col("n").desc(), F.col("hashtag").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).select("hour", "rank", "hashtag", "n"))


def rolling_hourly_counts(posts: DataFrame, week_start: datetime = WEEK_START,
                          hours: int = WEEK_HOURS) -> DataFrame:
    """Per language and hour of the week: distinct posts and the trailing three-hour total.

    Every language with a post in the week gets all hours, zeros included:
    its hour axis is generated with ``sequence`` (no cross join), then the
    counts join onto it and a per-language window of ``hours`` rows sums.
    """
    start_ms = int(week_start.timestamp() * 1000)
    end_ms = start_ms + hours * 3_600_000
    dp = latest_delivery(posts, {"lang": "lang", "ms": epoch_ms()})
    inweek = dp.where(F.col("lang").isNotNull() & (F.col("ms") >= start_ms) & (F.col("ms") < end_ms))
    counts = (inweek.groupBy("lang", hour_of_epoch_ms(F.col("ms")).alias("hour"))
              .agg(F.count(F.lit(1)).alias("n")))
    axis = (counts.select("lang").distinct()
            .select("lang", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("_h"))
            .select("lang", F.timestamp_millis(F.lit(start_ms) + F.col("_h").cast("bigint")
                                               * F.lit(3_600_000)).alias("hour")))
    full = (axis.join(counts, ["lang", "hour"], "left")
            .withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint")))
    w = Window.partitionBy("lang").orderBy("hour").rowsBetween(-2, 0)
    return full.select("lang", "hour", "n", F.sum("n").over(w).cast("bigint").alias("n_3h"))


def topic_share_by_hour(posts: DataFrame, anchor: str = "coronavirus") -> DataFrame:
    """Per event hour: distinct posts, those whose full text mentions the anchor, and the share."""
    dp = latest_delivery(posts, {"ms": epoch_ms(), "text": full_text()})
    per = dp.where(F.col("ms").isNotNull()).select(
        hour_of_epoch_ms(F.col("ms")).alias("hour"),
        F.coalesce(F.lower("text").contains(anchor.lower()), F.lit(False)).alias("topic"))
    agg = per.groupBy("hour").agg(F.count(F.lit(1)).alias("n_posts"),
                                  F.count(F.when(F.col("topic"), 1)).alias("n_topic"))
    return agg.withColumn("share", F.col("n_topic") / F.col("n_posts"))


def verified_share_by_lang(posts: DataFrame) -> DataFrame:
    """Per language: distinct posts, those by verified accounts, and the share."""
    dp = latest_delivery(posts, {"lang": "lang", "verified": "user.verified"})
    agg = (dp.where(F.col("lang").isNotNull()).groupBy("lang")
           .agg(F.count(F.lit(1)).alias("n_posts"),
                F.count(F.when(F.col("verified"), 1)).alias("n_verified")))
    return agg.withColumn("share", F.col("n_verified") / F.col("n_posts"))


def author_activity(posts: DataFrame) -> DataFrame:
    """Per author: distinct posts, first and last event time, distinct hashtags used.

    Post counts and distinct tags are two aggregations joined on the author,
    so no author's tags are ever gathered into one list.
    """
    dp = latest_delivery(posts, {"user_id": "user.id", "ms": epoch_ms(),
                                 "tags": "entities.hashtags.text"})
    dp = dp.where(F.col("user_id").isNotNull())
    stats = dp.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_posts"),
                                      millis_to_timestamp(F.min("ms")).alias("first_at"),
                                      millis_to_timestamp(F.max("ms")).alias("last_at"))
    tags = (dp.select("user_id", F.explode("tags").alias("t")).where(F.col("t").isNotNull())
            .groupBy("user_id").agg(F.countDistinct("t").alias("n_tags")))
    return (stats.join(tags, "user_id", "left")
            .select("user_id", "n_posts", "first_at", "last_at",
                    F.coalesce("n_tags", F.lit(0)).cast("bigint").alias("n_tags")))


def author_sessions(posts: DataFrame, gap_ms: int = SESSION_GAP_MS, chunk_ms: int = HOUR_MS) -> DataFrame:
    """Split each author's distinct posts into sessions broken by more than ``gap_ms``.

    Posts are first gathered into the sessions of each author and chunk of
    time, so an author with a huge share of the posts is spread over many tasks.
    Those few pieces per chunk are then joined up along the author's time line.
    """
    dp = latest_delivery(posts, {"user_id": "user.id", "ms": epoch_ms()})
    dp = dp.where(F.col("user_id").isNotNull() & F.col("ms").isNotNull())
    rows = dp.select("user_id", F.floor(F.col("ms") / chunk_ms).alias("_chunk"), F.col("ms").alias("a"),
                     F.col("ms").alias("b"), F.lit(1).alias("n"))
    pieces = _joined_up(rows, ["user_id", "_chunk"], gap_ms)
    return _joined_up(pieces, ["user_id"], gap_ms).select(
        "user_id", millis_to_timestamp(F.col("a")).alias("session_start"),
        millis_to_timestamp(F.col("b")).alias("session_end"), F.col("n").alias("n_posts"))


def _joined_up(spans: DataFrame, keys: list[str], gap_ms: int) -> DataFrame:
    """Join each key's disjoint spans ``a`` to ``b`` of ``n`` posts where at most ``gap_ms`` lie between."""
    line = Window.partitionBy(*keys).orderBy("a", "b")
    opens = F.coalesce((F.col("a") - F.lag("b").over(line) > gap_ms).cast("int"), F.lit(0))
    numbered = spans.withColumn("_opens", opens).withColumn(
        "_session", F.sum("_opens").over(line.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*keys, "_session").agg(F.min("a").alias("a"), F.max("b").alias("b"), F.sum("n").alias("n"))


def verified_author_ranking(posts: DataFrame) -> DataFrame:
    """Distinct posts per author, counting posts verified on their latest delivery."""
    dp = latest_delivery(posts, {"user_id": "user.id", "verified": "user.verified"})
    return (dp.where(F.col("verified") & F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_posts")))


def distinct_authors_by_country(posts: DataFrame) -> DataFrame:
    """Different authors per tagged place country code ('' is a key)."""
    rows = posts.where(F.col("id").isNotNull() & F.col("user.id").isNotNull()
                       & F.col("place.country_code").isNotNull())
    return (rows.select(F.col("place.country_code").alias("country_code"),
                        F.col("user.id").alias("user_id"))
            .groupBy("country_code").agg(F.countDistinct("user_id").alias("n_authors")))


def country_lang_rollup(posts: DataFrame) -> DataFrame:
    """Records per (country, language), with per-country subtotals and a grand total.

    ``level`` is 0 for detail rows, 1 for a country's subtotal and 2 for the
    total, which tells a subtotal from a genuinely null language.
    """
    rows = posts.where(F.col("place.country_code").isNotNull()).select(
        F.col("place.country_code").alias("country_code"), "lang")
    agg = rows.rollup("country_code", "lang").agg(F.count(F.lit(1)).alias("n"),
                                                   F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).otherwise(2).cast("int")
    return agg.select(level.alias("level"), "country_code", "lang", "n")


def approx_distinct_authors_by_hour(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated different authors per event hour (HyperLogLog++, relative error ``rsd``)."""
    ms = epoch_ms()
    rows = posts.where(F.col("id").isNotNull() & F.col("user.id").isNotNull() & ms.isNotNull())
    return (rows.groupBy(hour_of_epoch_ms(ms).alias("hour"))
            .agg(F.approx_count_distinct("user.id", rsd).cast("bigint").alias("n_authors_est")))


def approx_follower_quantiles_by_lang(posts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile follower counts of distinct posts per language."""
    dp = latest_delivery(posts, {"lang": "lang", "followers": "user.followers_count"})
    q = F.percentile_approx("followers", [0.5, 0.9, 0.99], accuracy)
    agg = (dp.where(F.col("lang").isNotNull() & F.col("followers").isNotNull())
           .groupBy("lang").agg(q.alias("_q")))
    return agg.select("lang", *[F.col("_q")[i].cast("bigint").alias(n)
                                for i, n in enumerate(("p50", "p90", "p99"))])


def stratified_sample_by_lang(posts: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample of distinct posts, each kept with ``fraction``.

    The coin is a hash of (seed, id), so the same seed and input give the
    same rows on any cluster layout, and every language stratum is sampled at
    the same rate.
    """
    dp = latest_delivery(posts, {"lang": "lang"})
    buckets = 1_000_000
    coin = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(buckets))
    return dp.where(coin < int(round(fraction * buckets))).select("id", "lang")


def _posts(spark, folder):
    return tables.stream_posts(spark, folder)


def hourly_posts_by_lang_from(spark, folder):
    return hourly_posts_by_lang(_posts(spark, folder))


def hourly_top_hashtags_from(spark, folder):
    return hourly_top_hashtags(_posts(spark, folder))


def rolling_hourly_counts_from(spark, folder):
    return rolling_hourly_counts(_posts(spark, folder))


def topic_share_by_hour_from(spark, folder):
    return topic_share_by_hour(_posts(spark, folder))


def verified_share_by_lang_from(spark, folder):
    return verified_share_by_lang(_posts(spark, folder))


def author_activity_from(spark, folder):
    return author_activity(_posts(spark, folder))


def author_sessions_from(spark, folder):
    return author_sessions(_posts(spark, folder))


def verified_author_ranking_from(spark, folder):
    return verified_author_ranking(_posts(spark, folder))


def distinct_authors_by_country_from(spark, folder):
    return distinct_authors_by_country(_posts(spark, folder))


def country_lang_rollup_from(spark, folder):
    return country_lang_rollup(_posts(spark, folder))


def approx_distinct_authors_by_hour_from(spark, folder):
    return approx_distinct_authors_by_hour(_posts(spark, folder))


def approx_follower_quantiles_by_lang_from(spark, folder):
    return approx_follower_quantiles_by_lang(_posts(spark, folder))


def stratified_sample_by_lang_from(spark, folder):
    return stratified_sample_by_lang(_posts(spark, folder))


_MS = "TRY_CAST(timestamp_ms AS BIGINT)"
_HOUR = f"epoch_ms({_MS} - {_MS} % 3600000)"

HOURLY_POSTS_BY_LANG_SQL = f"""
WITH {DISTINCT_POSTS_CTE}
SELECT {_HOUR} AS hour, lang, count(*) AS n FROM dp WHERE {_MS} IS NOT NULL GROUP BY 1, 2
"""

HOURLY_TOP_HASHTAGS_SQL = f"""
WITH {DISTINCT_POSTS_CTE},
occ AS (SELECT {_HOUR} AS hour, lower(unnest(entities.hashtags)."text") AS hashtag
        FROM dp WHERE {_MS} IS NOT NULL),
c AS (SELECT hour, hashtag, count(*) AS n FROM occ WHERE hashtag IS NOT NULL GROUP BY 1, 2)
SELECT hour, CAST(rank AS INTEGER) AS rank, hashtag, n FROM (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY n DESC, hashtag) AS rank FROM c)
WHERE rank <= 5
"""

ROLLING_HOURLY_COUNTS_SQL = f"""
WITH {DISTINCT_POSTS_CTE},
w AS (SELECT lang, {_HOUR} AS hour FROM dp
      WHERE lang IS NOT NULL AND {_MS} >= 1772409600000 AND {_MS} < 1772409600000 + 168 * 3600000),
c AS (SELECT lang, hour, count(*) AS n FROM w GROUP BY 1, 2),
axis AS (SELECT l.lang, epoch_ms(1772409600000 + h * 3600000) AS hour
         FROM (SELECT DISTINCT lang FROM c) l, range(168) r(h)),
f AS (SELECT axis.lang, axis.hour, coalesce(c.n, 0) AS n FROM axis LEFT JOIN c USING (lang, hour))
SELECT lang, hour, n, CAST(sum(n) OVER (PARTITION BY lang ORDER BY hour
                                  ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS n_3h
FROM f
"""

TOPIC_SHARE_BY_HOUR_SQL = f"""
WITH {DISTINCT_POSTS_CTE},
p AS (SELECT {_HOUR} AS hour,
             coalesce(contains(lower(coalesce(extended_tweet.full_text, "text")), 'coronavirus'), false) AS t
      FROM dp WHERE {_MS} IS NOT NULL)
SELECT hour, count(*) AS n_posts, count(*) FILTER (WHERE t) AS n_topic,
       count(*) FILTER (WHERE t) / count(*) AS share FROM p GROUP BY hour
"""

VERIFIED_SHARE_BY_LANG_SQL = f"""
WITH {DISTINCT_POSTS_CTE}
SELECT lang, count(*) AS n_posts, count(*) FILTER (WHERE "user".verified) AS n_verified,
       count(*) FILTER (WHERE "user".verified) / count(*) AS share
FROM dp WHERE lang IS NOT NULL GROUP BY lang
"""

AUTHOR_ACTIVITY_SQL = f"""
WITH {DISTINCT_POSTS_CTE},
s AS (SELECT "user".id AS user_id, count(*) AS n_posts, epoch_ms(min({_MS})) AS first_at,
             epoch_ms(max({_MS})) AS last_at FROM dp WHERE "user".id IS NOT NULL GROUP BY 1),
t AS (SELECT user_id, count(DISTINCT tag) AS n_tags FROM (
        SELECT "user".id AS user_id, unnest(entities.hashtags)."text" AS tag FROM dp
        WHERE "user".id IS NOT NULL) GROUP BY 1)
SELECT s.user_id, n_posts, first_at, last_at, coalesce(n_tags, 0) AS n_tags
FROM s LEFT JOIN t USING (user_id)
"""

AUTHOR_SESSIONS_SQL = f"""
WITH {DISTINCT_POSTS_CTE},
p AS (SELECT id, "user".id AS user_id, {_MS} AS ms FROM dp
      WHERE "user".id IS NOT NULL AND {_MS} IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ms) OVER w IS NULL OR ms - lag(ms) OVER w > 1800000 THEN 1 ELSE 0 END AS s
      FROM p WINDOW w AS (PARTITION BY user_id ORDER BY ms, id)),
k AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY ms, id) AS sid FROM g)
SELECT user_id, epoch_ms(min(ms)) AS session_start, epoch_ms(max(ms)) AS session_end,
       count(*) AS n_posts FROM k GROUP BY user_id, sid
"""

VERIFIED_AUTHOR_RANKING_SQL = f"""
WITH {DISTINCT_POSTS_CTE}
SELECT "user".id AS user_id, count(*) AS n_posts FROM dp
WHERE "user".verified AND "user".id IS NOT NULL GROUP BY 1
"""

DISTINCT_AUTHORS_BY_COUNTRY_SQL = """
SELECT place.country_code AS country_code, count(DISTINCT "user".id) AS n_authors
FROM stream_posts WHERE id IS NOT NULL AND "user".id IS NOT NULL AND place.country_code IS NOT NULL
GROUP BY 1
"""

COUNTRY_LANG_ROLLUP_SQL = """
SELECT CAST(CASE grouping(place.country_code, lang) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER)
         AS level,
       place.country_code AS country_code, lang, count(*) AS n
FROM stream_posts WHERE place.country_code IS NOT NULL
GROUP BY ROLLUP (place.country_code, lang)
"""
