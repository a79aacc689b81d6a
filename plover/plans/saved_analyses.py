"""The ten saved analyses of the post stream and the numbers their charts show.

All of them count stream records as delivered: repeated deliveries and
notices count each time, as nothing removes repeats before these analyses.
Rankings come back in saved order (n descending, then key ascending).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions.geo import mercator_x, mercator_y
from plover.functions.records import TOPIC_TAGS, first_tag
from plover.functions.text import contains_all
from plover.operators.ranking import by_count, count_by, ranking_total, top_k, top_k_share
from plover.sources import tables

# Outbreak anchor searched in long-form text, and the terms counted with it.
ANCHOR = "coronavirus"
COMENTION_TERMS = ("china", "covid19", "usa")
SEARCH_KEYWORDS = ("coronavirus", "ital")
# Country label and the search term that stands for it in long-form text.
COUNTRY_TERMS = (("italy", "ital"), ("china", "china"), ("usa", "usa"),
                 ("india", "india"), ("japan", "japan"), ("france", "france"))


def posts_by_country(posts: DataFrame) -> DataFrame:
    """Records per tagged place country code ('' is a key, null is not)."""
    return by_count(count_by(posts, "place.country_code", "country_code"), "country_code")


def verified_topic_authors(posts: DataFrame, tags=TOPIC_TAGS) -> DataFrame:
    """Per verified handle: its records led by an outbreak hashtag that carry a display name.

    Only the first hashtag counts, case-sensitively; the count is of
    ``user.name`` so a handle can appear with n = 0.
    """
    kept = posts.where(F.col("user.verified")
                       & F.col("user.screen_name").isNotNull()
                       & first_tag().isin(*tags))
    ranking = (kept.groupBy(F.col("user.screen_name").alias("screen_name"))
               .agg(F.count("user.name").alias("n")))
    return by_count(ranking, "screen_name")


def hashtag_frequency(posts: DataFrame) -> DataFrame:
    """Occurrences of each exact hashtag text at any position (a repeat counts twice)."""
    tags = posts.select(F.explode(F.col("entities.hashtags.text")).alias("hashtag"))
    return by_count(count_by(tags, "hashtag", "hashtag"), "hashtag")


def topic_posts_by_country(posts: DataFrame, tags=TOPIC_TAGS) -> DataFrame:
    """posts_by_country over records whose first hashtag is an outbreak tag."""
    return posts_by_country(posts.where(first_tag().isin(*tags)))


def posts_by_minute(posts: DataFrame) -> DataFrame:
    """Records per ``HH:mm`` taken from characters 12-16 of the raw creation text.

    Days merge, the text is not parsed, and a null creation text is a bucket
    of its own, sorted first.
    """
    ranking = count_by(posts, F.substring("created_at", 12, 5), "minute_of_day", keep_null=True)
    return ranking.orderBy(F.col("minute_of_day").asc_nulls_first())


def location_frequency(posts: DataFrame, contains: str = "USA") -> DataFrame:
    """Records per raw profile location containing ``contains`` (case-sensitive, untrimmed)."""
    kept = posts.where(F.col("user.location").contains(contains))
    return by_count(count_by(kept, "user.location", "location"), "location")


def geo_points(posts: DataFrame) -> DataFrame:
    """Longitude and latitude of every record with a coordinates object (null when missing)."""
    xy = F.col("coordinates.coordinates")
    return (posts.where(F.col("coordinates").isNotNull())
            .select("id", F.get(xy, 0).alias("lon"), F.get(xy, 1).alias("lat")))


def _term_counts(posts: DataFrame, anchor: str, labelled_terms, label: str) -> DataFrame:
    """One scan: per (label, term), rows whose long text contains the anchor and the term.

    The anchor filter runs once; each term becomes a conditional count in a
    single global aggregate, which becomes one row per term, so
    every term gets a row even when it counts 0.
    """
    low = F.lower(F.col("extended_tweet.full_text"))
    hits = posts.where(low.contains(anchor.lower()))
    aggs = [F.count(F.when(low.contains(term.lower()), 1)).alias(f"c{i}")
            for i, (_, term) in enumerate(labelled_terms)]
    wide = hits.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias(label), F.col(f"c{i}").alias("n")) for i, (name, _) in enumerate(labelled_terms)])
    return wide.select(F.inline(rows))


def keyword_comention_counts(posts: DataFrame, anchor: str = ANCHOR,
                             terms=COMENTION_TERMS) -> DataFrame:
    """Per term: long-form records mentioning both the anchor and the term, ignoring case."""
    return _term_counts(posts, anchor, [(t, t) for t in terms], "term")


def keyword_search(posts: DataFrame, keywords=SEARCH_KEYWORDS) -> DataFrame:
    """Original long-form text of records whose text contains every keyword, ignoring case."""
    text = F.col("extended_tweet.full_text")
    return (posts.where(text.isNotNull() & contains_all(text, keywords))
            .select("id", text.alias("full_text")))


def top_leading_hashtags(posts: DataFrame, k: int = 6) -> DataFrame:
    """The ``k`` commonest first hashtags (exact text)."""
    return top_k(count_by(posts, first_tag(), "hashtag"), "hashtag", k)


def tagged_post_count(posts: DataFrame) -> DataFrame:
    """Number of records that have a first hashtag; 0 on empty input."""
    return posts.agg(F.count(first_tag()).alias("n"))


def language_frequency(posts: DataFrame) -> DataFrame:
    """Records per language code ('und' is an ordinary value, null is dropped)."""
    return by_count(count_by(posts, "lang", "lang"), "lang")


def top_countries(posts: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` rows of the country ranking, as its bar chart shows them."""
    return top_k(count_by(posts, "place.country_code", "country_code"), "country_code", k)


def country_total(posts: DataFrame) -> DataFrame:
    """Sum of the whole country ranking."""
    return ranking_total(count_by(posts, "place.country_code", "country_code"))


def author_total(posts: DataFrame) -> DataFrame:
    """Sum of the whole verified-author ranking."""
    return ranking_total(verified_topic_authors(posts))


def hashtag_share(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ten leading hashtags with their percentage of those ten, as the pie shows."""
    tags = posts.select(F.explode(F.col("entities.hashtags.text")).alias("hashtag"))
    return top_k_share(count_by(tags, "hashtag", "hashtag"), "hashtag", k)


def location_share(posts: DataFrame, k: int = 10, contains: str = "USA") -> DataFrame:
    """The ten leading USA profile locations with their percentage of those ten."""
    kept = posts.where(F.col("user.location").contains(contains))
    return top_k_share(count_by(kept, "user.location", "location"), "location", k)


def minute_series(posts: DataFrame) -> DataFrame:
    """posts_by_minute on a numeric hour axis: HH + mm / 60 (null for a null or odd key)."""
    m = F.col("minute_of_day")
    hh = F.substring(m, 1, 2).try_cast("int")
    mm = F.substring(m, 4, 2).try_cast("int")
    return (posts_by_minute(posts)
            .select("minute_of_day", (hh + mm / F.lit(60)).cast("double").alias("hour_of_day"), "n")
            .orderBy(F.col("minute_of_day").asc_nulls_first()))


def geo_sample(posts: DataFrame, k: int = 10) -> DataFrame:
    """A repeatable sample of ``k`` points: the first in (id, lon, lat) order, nulls first."""
    return (geo_points(posts)
            .orderBy(F.col("id").asc_nulls_first(), F.col("lon").asc_nulls_first(),
                     F.col("lat").asc_nulls_first())
            .limit(k))


def geo_mercator(posts: DataFrame, lat_ts: float = 20.0, max_lat: float = 80.0) -> DataFrame:
    """Mercator metres of every point inside the world map's frame.

    The frame is +-180 degrees of longitude and +-``max_lat`` of latitude with
    true scale at ``lat_ts``; the origin is the frame's lower-left corner.
    """
    pts = geo_points(posts).where(F.col("lon").between(-180.0, 180.0)
                                  & F.col("lat").between(-max_lat, max_lat))
    return pts.select("id", mercator_x(F.col("lon"), lat_ts).alias("x_m"),
                      mercator_y(F.col("lat"), lat_ts, max_lat).alias("y_m"))


def country_mentions(posts: DataFrame, anchor: str = ANCHOR, terms=COUNTRY_TERMS) -> DataFrame:
    """Per country: long-form records that mention the anchor and the country's term."""
    return _term_counts(posts, anchor, terms, "country")


# --- dataset-folder entry points -------------------------------------------

def _posts(spark: SparkSession, folder: str) -> DataFrame:
    return tables.stream_posts(spark, folder)


def posts_by_country_from(spark, folder):
    return posts_by_country(_posts(spark, folder))


def verified_topic_authors_from(spark, folder):
    return verified_topic_authors(_posts(spark, folder))


def hashtag_frequency_from(spark, folder):
    return hashtag_frequency(_posts(spark, folder))


def topic_posts_by_country_from(spark, folder):
    return topic_posts_by_country(_posts(spark, folder))


def posts_by_minute_from(spark, folder):
    return posts_by_minute(_posts(spark, folder))


def location_frequency_from(spark, folder):
    return location_frequency(_posts(spark, folder))


def geo_points_from(spark, folder):
    return geo_points(_posts(spark, folder))


def keyword_comention_counts_from(spark, folder):
    return keyword_comention_counts(_posts(spark, folder))


def keyword_search_from(spark, folder):
    return keyword_search(_posts(spark, folder))


def top_leading_hashtags_from(spark, folder):
    return top_leading_hashtags(_posts(spark, folder))


def tagged_post_count_from(spark, folder):
    return tagged_post_count(_posts(spark, folder))


def language_frequency_from(spark, folder):
    return language_frequency(_posts(spark, folder))


def top_countries_from(spark, folder):
    return top_countries(_posts(spark, folder))


def country_total_from(spark, folder):
    return country_total(_posts(spark, folder))


def author_total_from(spark, folder):
    return author_total(_posts(spark, folder))


def hashtag_share_from(spark, folder):
    return hashtag_share(_posts(spark, folder))


def location_share_from(spark, folder):
    return location_share(_posts(spark, folder))


def minute_series_from(spark, folder):
    return minute_series(_posts(spark, folder))


def geo_sample_from(spark, folder):
    return geo_sample(_posts(spark, folder))


def geo_mercator_from(spark, folder):
    return geo_mercator(_posts(spark, folder))


def country_mentions_from(spark, folder):
    return country_mentions(_posts(spark, folder))


# --- SQL statements of the same analyses (DuckDB dialect) --------------------

POSTS_BY_COUNTRY_SQL = """
SELECT place.country_code AS country_code, count(*) AS n
FROM stream_posts WHERE place.country_code IS NOT NULL
GROUP BY 1 ORDER BY n DESC, country_code
"""

VERIFIED_TOPIC_AUTHORS_SQL = """
SELECT "user".screen_name AS screen_name, count("user"."name") AS n
FROM stream_posts
WHERE "user".verified AND "user".screen_name IS NOT NULL
  AND entities.hashtags[1]."text" IN ('coronavirus', 'Coronavirus', 'COVID19')
GROUP BY 1 ORDER BY n DESC, screen_name
"""

HASHTAG_FREQUENCY_SQL = """
SELECT hashtag, count(*) AS n
FROM (SELECT unnest(entities.hashtags)."text" AS hashtag FROM stream_posts)
WHERE hashtag IS NOT NULL
GROUP BY 1 ORDER BY n DESC, hashtag
"""

TOPIC_POSTS_BY_COUNTRY_SQL = """
SELECT place.country_code AS country_code, count(*) AS n
FROM stream_posts
WHERE place.country_code IS NOT NULL
  AND entities.hashtags[1]."text" IN ('coronavirus', 'Coronavirus', 'COVID19')
GROUP BY 1 ORDER BY n DESC, country_code
"""

POSTS_BY_MINUTE_SQL = """
SELECT substring(created_at, 12, 5) AS minute_of_day, count(*) AS n
FROM stream_posts GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

LOCATION_FREQUENCY_SQL = """
SELECT "user"."location" AS location, count(*) AS n
FROM stream_posts WHERE contains("user"."location", 'USA')
GROUP BY 1 ORDER BY n DESC, location
"""

GEO_POINTS_SQL = """
SELECT id, coordinates.coordinates[1] AS lon, coordinates.coordinates[2] AS lat
FROM stream_posts WHERE coordinates IS NOT NULL
"""

KEYWORD_COMENTION_COUNTS_SQL = """
WITH t AS (SELECT lower(extended_tweet.full_text) AS low FROM stream_posts
           WHERE contains(lower(extended_tweet.full_text), 'coronavirus'))
SELECT 'china' AS term, (SELECT count(*) FROM t WHERE contains(low, 'china')) AS n
UNION ALL SELECT 'covid19', (SELECT count(*) FROM t WHERE contains(low, 'covid19'))
UNION ALL SELECT 'usa', (SELECT count(*) FROM t WHERE contains(low, 'usa'))
"""

KEYWORD_SEARCH_SQL = """
SELECT id, extended_tweet.full_text AS full_text FROM stream_posts
WHERE contains(lower(extended_tweet.full_text), 'coronavirus')
  AND contains(lower(extended_tweet.full_text), 'ital')
"""

TOP_LEADING_HASHTAGS_SQL = """
SELECT entities.hashtags[1]."text" AS hashtag, count(*) AS n
FROM stream_posts WHERE entities.hashtags[1]."text" IS NOT NULL
GROUP BY 1 ORDER BY n DESC, hashtag LIMIT 6
"""

TAGGED_POST_COUNT_SQL = """
SELECT count(entities.hashtags[1]."text") AS n FROM stream_posts
"""

LANGUAGE_FREQUENCY_SQL = """
SELECT lang, count(*) AS n FROM stream_posts WHERE lang IS NOT NULL
GROUP BY 1 ORDER BY n DESC, lang
"""

TOP_COUNTRIES_SQL = """
SELECT place.country_code AS country_code, count(*) AS n
FROM stream_posts WHERE place.country_code IS NOT NULL
GROUP BY 1 ORDER BY n DESC, country_code LIMIT 10
"""

COUNTRY_TOTAL_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n FROM stream_posts WHERE place.country_code IS NOT NULL
"""

AUTHOR_TOTAL_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n FROM stream_posts
WHERE "user".verified AND "user".screen_name IS NOT NULL AND "user"."name" IS NOT NULL
  AND entities.hashtags[1]."text" IN ('coronavirus', 'Coronavirus', 'COVID19')
"""

HASHTAG_SHARE_SQL = """
WITH top AS (
  SELECT hashtag, count(*) AS n
  FROM (SELECT unnest(entities.hashtags)."text" AS hashtag FROM stream_posts)
  WHERE hashtag IS NOT NULL GROUP BY 1 ORDER BY n DESC, hashtag LIMIT 10),
tot AS (SELECT sum(n) AS t FROM top)
SELECT hashtag, n, CAST((2000 * n + t) // (2 * t) AS DOUBLE) / 10 AS share_pct FROM top, tot
"""

LOCATION_SHARE_SQL = """
WITH top AS (
  SELECT "user"."location" AS location, count(*) AS n
  FROM stream_posts WHERE contains("user"."location", 'USA')
  GROUP BY 1 ORDER BY n DESC, location LIMIT 10),
tot AS (SELECT sum(n) AS t FROM top)
SELECT location, n, CAST((2000 * n + t) // (2 * t) AS DOUBLE) / 10 AS share_pct FROM top, tot
"""

MINUTE_SERIES_SQL = """
SELECT substring(created_at, 12, 5) AS minute_of_day,
       TRY_CAST(substring(substring(created_at, 12, 5), 1, 2) AS INTEGER)
         + TRY_CAST(substring(substring(created_at, 12, 5), 4, 2) AS INTEGER) / 60 AS hour_of_day,
       count(*) AS n
FROM stream_posts GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

GEO_SAMPLE_SQL = """
SELECT id, coordinates.coordinates[1] AS lon, coordinates.coordinates[2] AS lat
FROM stream_posts WHERE coordinates IS NOT NULL
ORDER BY id NULLS FIRST, lon NULLS FIRST, lat NULLS FIRST LIMIT 10
"""

GEO_MERCATOR_SQL = """
WITH p AS (SELECT id, coordinates.coordinates[1] AS lon, coordinates.coordinates[2] AS lat
           FROM stream_posts WHERE coordinates IS NOT NULL)
SELECT id,
  CAST(round(6370997 * cos(radians(20)) * radians(lon + 180)) AS BIGINT) AS x_m,
  CAST(round(6370997 * cos(radians(20)) * (ln(tan(pi() / 4 + radians(lat) / 2))
       - ln(tan(pi() / 4 + radians(-80) / 2)))) AS BIGINT) AS y_m
FROM p WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -80 AND 80
"""

COUNTRY_MENTIONS_SQL = """
WITH t AS (SELECT lower(extended_tweet.full_text) AS low FROM stream_posts
           WHERE contains(lower(extended_tweet.full_text), 'coronavirus'))
SELECT 'italy' AS country, (SELECT count(*) FROM t WHERE contains(low, 'ital')) AS n
UNION ALL SELECT 'china', (SELECT count(*) FROM t WHERE contains(low, 'china'))
UNION ALL SELECT 'usa', (SELECT count(*) FROM t WHERE contains(low, 'usa'))
UNION ALL SELECT 'india', (SELECT count(*) FROM t WHERE contains(low, 'india'))
UNION ALL SELECT 'japan', (SELECT count(*) FROM t WHERE contains(low, 'japan'))
UNION ALL SELECT 'france', (SELECT count(*) FROM t WHERE contains(low, 'france'))
"""
