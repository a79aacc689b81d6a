"""Trending hashtags and profile locations mapped to countries."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plover.functions.records import epoch_ms, full_text
from plover.functions.text import words
from plover.operators.dedup import latest_delivery
from plover.operators.joins import broadcast_if_small
from plover.plans.posts import DISTINCT_POSTS_CTE
from plover.session import cut_lineage
from plover.sources import tables


def trending_hashtags(posts: DataFrame, window_minutes: int = 60, baseline_hours: int = 24,
                      min_count: int = 5, ratio: float = 3.0, min_history_hours: int = 6) -> DataFrame:
    """Hashtags whose use in a time window jumps well above their own recent level.

    Per lower-cased tag and window of event time, ``n`` counts distinct posts
    using it.  The baseline is the tag's average per window over the
    preceding ``baseline_hours``, or over the hours since the first post if
    those are fewer (windows without the tag count as zero).  Nothing trends in
    the first ``min_history_hours``, when there is no level to rise above.  A
    window trends when ``n >= min_count`` and ``n >= ratio * (baseline + 1)``;
    ``score`` is the Poisson z-score ``(n - baseline) / sqrt(baseline + 1)``.
    The baseline window runs per tag over its windows with posts, which is
    bounded by the time span, however popular the tag.
    """
    win_ms = window_minutes * 60_000
    dp = latest_delivery(posts, {"ms": epoch_ms(), "tags": "entities.hashtags.text"})
    uses = (dp.where(F.col("ms").isNotNull())
            .select("id", (F.col("ms") - F.pmod("ms", F.lit(win_ms))).alias("w"),
                    F.explode(F.array_distinct(F.transform("tags", lambda t: F.lower(t)))).alias("hashtag"))
            .where(F.col("hashtag").isNotNull()))
    counts = uses.groupBy("hashtag", "w").agg(F.count(F.lit(1)).alias("n"))
    span = baseline_hours * 3_600_000
    start = counts.agg(F.min("w")).first()[0]
    observed = F.least(F.lit(span), F.col("w") - F.lit(start)) / F.lit(win_ms)
    prior = (Window.partitionBy("hashtag").orderBy("w").rangeBetween(-span, -win_ms))
    scored = counts.withColumn("earlier", F.coalesce(F.sum("n").over(prior), F.lit(0))) \
        .where(F.col("w") - F.lit(start) >= min_history_hours * 3_600_000).withColumn("baseline", F.col("earlier") / observed)
    score = (F.col("n") - F.col("baseline")) / F.sqrt(F.col("baseline") + 1)
    return (scored.where((F.col("n") >= min_count) & (F.col("n") >= F.lit(ratio) * (F.col("baseline") + 1)))
            .select(F.timestamp_millis("w").alias("window_start"), "hashtag", "n",
                    F.round("baseline", 3).alias("baseline"), score.alias("score")))


# Postal codes of the states of the USA; many are also country codes.
US_STATES = ("AL AK AZ AR CA CO CT DE FL GA HI ID IL IN IA KS KY LA ME MD MA MI MN MS MO MT NE NV NH NJ NM NY NC ND OH OK OR "
             "PA RI SC SD TN TX UT VT VA WA WV WI WY DC").split()


def location_names(places: DataFrame, terms: DataFrame, aliases: DataFrame) -> DataFrame:
    """``alias, country_code, n_countries``: lower-cased names and codes, and how many countries each may stand for."""
    states = aliases.sparkSession.createDataFrame([(s, "US") for s in US_STATES], "alias string, country_code string")
    named = [places.select(F.col(c).alias("alias"), "country_code") for c in ("name", "country", "country_code")]
    named += [terms.select(F.col("term").alias("alias"), "country_code"), aliases.select("alias", "country_code"), states]
    every = reduce(DataFrame.unionByName, named).select(
        F.lower(F.trim("alias")).alias("alias"), F.upper(F.trim("country_code")).alias("country_code"))
    every = every.where((F.col("alias") != "") & (F.col("country_code") != "")).distinct()
    return every.join(every.groupBy("alias").agg(F.count("*").alias("n_countries")), "alias")


def location_countries(locations: DataFrame, names: DataFrame) -> DataFrame:
    """``location, country_code`` for every distinct location text that names one country.

    The whole text and its comma-separated parts are looked up.  The country that
    most parts agree on wins, then one with a name that stands for it alone, then the
    right-most.  A text whose names all stand for several countries equally well, such
    as a state code that is also a country code, names none.
    """
    whole = F.lower(F.trim("location"))
    parts = F.array_distinct(F.concat(F.array(whole), F.transform(F.split(whole, ","), lambda x: F.trim(x))))
    found = (locations.select("location").distinct().select("location", F.posexplode(parts).alias("pos", "alias"))
             .join(broadcast_if_small(names), "alias").groupBy("location", "country_code")
             .agg(F.count("*").alias("n"), F.max((F.col("n_countries") == 1).cast("int")).alias("sure"), F.max("pos").alias("pos")))
    ranked = found.groupBy("location").agg(F.sort_array(F.collect_list(F.struct("n", "sure", "pos", "country_code")), False).alias("r"))
    first, second = F.get("r", F.lit(0)), F.get("r", F.lit(1))
    clear = (first["sure"] == 1) | second.isNull() | (first["n"] > second["n"])
    return ranked.where(clear).select("location", first["country_code"].alias("country_code"))


def author_locations(posts: DataFrame, accounts: DataFrame, columns: dict | None = None) -> DataFrame:
    """Distinct posts with ``location``, their author's most recently looked-up one or else the post's, and ``columns``."""
    dp = latest_delivery(posts, {"user_id": "user.id", "loc": "user.location"} | (columns or {}))
    latest = accounts.groupBy("user_id").agg(F.max(F.struct("observed_at", "location")).alias("_p"))
    return dp.join(latest, "user_id", "left").select(
        F.coalesce(F.col("_p.location"), F.col("loc")).alias("location"), *(columns or {}))


def location_to_country(posts: DataFrame, accounts: DataFrame, places: DataFrame, terms: DataFrame,
                        aliases: DataFrame) -> DataFrame:
    """Distinct posts per country of their author's profile location.

    The location is the author's most recent profile lookup, else the one on
    the post.  Locations that name no country count under a null country.
    """
    located = author_locations(posts, accounts).groupBy("location").agg(F.count("*").alias("n"))
    mapped = location_countries(located, location_names(places, terms, aliases))
    return located.join(mapped, "location", "left").groupBy("country_code").agg(F.sum("n").alias("n_posts"))


LOCATION_SHARES = 64


def country_vocabulary(posts: DataFrame, accounts: DataFrame, places: DataFrame, terms: DataFrame,
                       aliases: DataFrame) -> DataFrame:
    """How much more often each word occurs in the posts of an author country than in all posts.

    ``n_posts`` counts the country's posts with the word.  ``lift`` is the word's share of the country's posts divided
    by its share of all posts; posts without a country count among all posts.
    """
    located = author_locations(posts, accounts, {"post": "id", "words": F.array_distinct(words(full_text()))})
    mapped = location_countries(located.select("location"), location_names(places, terms, aliases))
    # Many posts share a location or have none, so each location's posts meet its country in many tasks.
    shares = F.sequence(F.lit(0), F.lit(LOCATION_SHARES - 1))
    located = located.withColumn("share", F.pmod(F.xxhash64("post"), F.lit(LOCATION_SHARES)).cast("int"))
    mapped = mapped.withColumn("share", F.explode(shares))
    # Read twice, for the totals and for the words: only the country and the words travel on.
    placed = cut_lineage(located.join(mapped, ["location", "share"], "left").select("country_code", "words"))
    totals = placed.groupBy("country_code").agg(F.count("*").alias("total"))
    totals = totals.withColumn("all_posts", F.sum("total").over(Window.partitionBy()))  # one row per country
    used = placed.select("country_code", F.explode("words").alias("word")).groupBy("country_code", "word").agg(F.count("*").alias("n_posts"))
    everywhere = used.groupBy("word").agg(F.sum("n_posts").alias("n_word"))
    lift = F.col("n_posts") / F.col("total") / (F.col("n_word") / F.col("all_posts"))
    return (used.where("country_code is not null").join(everywhere, "word").join(totals, "country_code")
            .select("country_code", "word", "n_posts", lift.alias("lift")))


def trending_hashtags_from(spark, folder):
    return trending_hashtags(tables.stream_posts(spark, folder))


def _location_tables(spark, folder):
    return (tables.stream_posts(spark, folder), tables.accounts(spark, folder), tables.places(spark, folder),
            tables.track_terms(spark, folder), tables.read_table(spark, folder, "location_aliases"))


def location_to_country_from(spark, folder):
    return location_to_country(*_location_tables(spark, folder))


def country_vocabulary_from(spark, folder):
    return country_vocabulary(*_location_tables(spark, folder))


TRENDING_HASHTAGS_SQL = f"""
WITH {DISTINCT_POSTS_CTE},
u AS (SELECT DISTINCT id, ms - ms % 3600000 AS w, lower(t) AS hashtag FROM (
        SELECT id, TRY_CAST(timestamp_ms AS BIGINT) AS ms, unnest(entities.hashtags)."text" AS t FROM dp)
      WHERE ms IS NOT NULL AND t IS NOT NULL),
c AS (SELECT hashtag, w, count(*) AS n FROM u GROUP BY 1, 2),
s AS (SELECT *, coalesce(sum(n) OVER (PARTITION BY hashtag ORDER BY w
                    RANGE BETWEEN 86400000 PRECEDING AND 3600000 PRECEDING), 0)
                / nullif(least(24.0, (w - (SELECT min(w) FROM c)) / 3600000.0), 0) AS baseline,
             w - (SELECT min(w) FROM c) AS age FROM c)
SELECT epoch_ms(w) AS window_start, hashtag, n, round(baseline, 3) AS baseline,
       (n - baseline) / sqrt(baseline + 1) AS score
FROM s WHERE age >= 21600000 AND n >= 5 AND n >= 3 * (baseline + 1)
"""
