"""The ten saved analyses and their chart numbers against their SQL statements."""

import pytest
from pyspark.sql import functions as F

from plover.plans import saved_analyses as sa
from tests.conftest import assert_same_rows, duck

CASES = [
    (sa.posts_by_country_from, sa.POSTS_BY_COUNTRY_SQL),
    (sa.verified_topic_authors_from, sa.VERIFIED_TOPIC_AUTHORS_SQL),
    (sa.hashtag_frequency_from, sa.HASHTAG_FREQUENCY_SQL),
    (sa.topic_posts_by_country_from, sa.TOPIC_POSTS_BY_COUNTRY_SQL),
    (sa.posts_by_minute_from, sa.POSTS_BY_MINUTE_SQL),
    (sa.location_frequency_from, sa.LOCATION_FREQUENCY_SQL),
    (sa.geo_points_from, sa.GEO_POINTS_SQL),
    (sa.keyword_comention_counts_from, sa.KEYWORD_COMENTION_COUNTS_SQL),
    (sa.keyword_search_from, sa.KEYWORD_SEARCH_SQL),
    (sa.top_leading_hashtags_from, sa.TOP_LEADING_HASHTAGS_SQL),
    (sa.tagged_post_count_from, sa.TAGGED_POST_COUNT_SQL),
    (sa.language_frequency_from, sa.LANGUAGE_FREQUENCY_SQL),
    (sa.top_countries_from, sa.TOP_COUNTRIES_SQL),
    (sa.country_total_from, sa.COUNTRY_TOTAL_SQL),
    (sa.author_total_from, sa.AUTHOR_TOTAL_SQL),
    (sa.hashtag_share_from, sa.HASHTAG_SHARE_SQL),
    (sa.location_share_from, sa.LOCATION_SHARE_SQL),
    (sa.minute_series_from, sa.MINUTE_SERIES_SQL),
    (sa.geo_sample_from, sa.GEO_SAMPLE_SQL),
    (sa.geo_mercator_from, sa.GEO_MERCATOR_SQL),
    (sa.country_mentions_from, sa.COUNTRY_MENTIONS_SQL),
]


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(fn(spark, folder), duck(folder), sql)


def test_saved_order(spark, sf01):
    rows = sa.hashtag_frequency_from(spark, sf01).collect()
    keys = [(-r.n, r.hashtag.encode("utf-8")) for r in rows]
    assert keys == sorted(keys)
    mins = [r.minute_of_day for r in sa.posts_by_minute_from(spark, sf01).collect()]
    assert mins[0] is None and mins[1:] == sorted(mins[1:])


def test_invariants(spark, sf01):
    posts = spark.read.parquet(f"{sf01}/stream_posts.parquet")
    total = posts.count()
    assert sa.posts_by_minute(posts).agg(F.sum("n")).first()[0] == total
    c1 = {r.country_code: r.n for r in sa.posts_by_country(posts).collect()}
    for r in sa.topic_posts_by_country(posts).collect():
        assert r.n <= c1[r.country_code]
    italy = [r.n for r in sa.country_mentions(posts).collect() if r.country == "italy"][0]
    assert italy == sa.keyword_search(posts).count()
    tagged = sa.tagged_post_count(posts).first().n
    from plover.operators.ranking import count_by
    from plover.functions.records import first_tag
    assert count_by(posts, first_tag(), "hashtag").agg(F.sum("n")).first()[0] == tagged


def test_empty_input(spark, sf01):
    posts = spark.read.parquet(f"{sf01}/stream_posts.parquet").limit(0)
    assert sa.country_total(posts).first().n == 0
    assert sa.tagged_post_count(posts).first().n == 0
    assert sorted(r.term for r in sa.keyword_comention_counts(posts).collect()) == ["china", "covid19", "usa"]
    assert sa.hashtag_share(posts).count() == 0


def test_terms_with_quotes_are_counted(spark):
    # Made-up posts.
    texts = [("coronavirus in c\u00f4te d'ivoire",), ("Coronavirus \"here\"",)]
    posts = spark.createDataFrame(texts, "t string").select(F.struct(F.col("t").alias("full_text")).alias("extended_tweet"))
    got = sa.keyword_comention_counts(posts, "coronavirus", ["c\u00f4te d'ivoire", "\"here\""]).collect()
    assert [tuple(r) for r in got] == [("c\u00f4te d'ivoire", 1), ("\"here\"", 1)]
