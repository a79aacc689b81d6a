"""Near-copy groups, trending windows and location mapping on made-up and real rows."""

import re

from pyspark.sql import functions as F

from plover.plans import similarity, trends
from plover.schema import STREAM_SCHEMA


def _posts(spark, rows):
    # Made-up posts for the test: (id, user id, text, epoch ms, hashtags).
    data = [{"id": i, "text": t, "timestamp_ms": str(ms), "user": {"id": u},
             "entities": {"hashtags": [{"text": h} for h in tags]},
             "received_at": None, "retweet_count": 0, "favorite_count": 0} for i, u, t, ms, tags in rows]
    from datetime import datetime
    for d in data:
        d["received_at"] = datetime(2026, 3, 9)
    return spark.createDataFrame(data, STREAM_SCHEMA)


def test_near_duplicates_group_edited_copies(spark):
    base = "stay home and wash your hands the hospital beds are full in the city tonight please"
    rows = [(1, 10, base, 0, []), (2, 11, base + " now", 0, []), (3, 12, base.replace("city", "town"), 0, []),
            (4, 13, "completely different words about the market and stock prices falling fast today", 0, []),
            (5, 10, base, 0, [])]
    got = similarity.near_duplicate_texts(_posts(spark, rows)).collect()
    groups = {}
    for r in got:
        groups.setdefault(r.group_id, set()).add(r.id)
    assert {1, 2, 5} <= groups.get(1, set())
    assert all(4 not in g for g in groups.values())


def test_trending_finds_burst(spark):
    hour = 3_600_000
    rows = [(i, i, "x", i * hour, ["calm"]) for i in range(48)]
    rows += [(1000 + i, i, "x", 40 * hour + i, ["Burst"]) for i in range(30)]
    rows += [(2000, 1, "x", 10 * hour, ["burst"])]
    got = trends.trending_hashtags(_posts(spark, rows)).collect()
    assert [(r.hashtag, r.n) for r in got] == [("burst", 30)]


def test_location_to_country_counts_all_posts(spark, sf01):
    posts = spark.read.parquet(f"{sf01}/stream_posts.parquet")
    got = trends.location_to_country_from(spark, sf01)
    total = got.agg(F.sum("n_posts")).first()[0]
    assert total == posts.where("id IS NOT NULL").select("id").distinct().count()
    codes = {r.country_code for r in got.collect()}
    assert "US" in codes


def test_trending_matches_sql(spark, sf01, odd):
    from tests.conftest import assert_same_rows, duck

    for folder in (sf01, odd):
        assert_same_rows(trends.trending_hashtags_from(spark, folder), duck(folder), trends.TRENDING_HASHTAGS_SQL)


def test_locations_with_ambiguous_codes(spark):
    places = spark.createDataFrame([("Berlin", "Germany", "DE"), ("Toronto", "Canada", "CA"), ("Bogota", "Colombia", "CO")],
                                   "name string, country string, country_code string")
    terms = spark.createDataFrame([(" usa ", "US")], "term string, country_code string")
    aliases = spark.createDataFrame([("Los Angeles", "US"), ("Boulder", "US"), ("Deutschland", "DE")],
                                    "alias string, country_code string")
    expected = {"Los Angeles, CA": "US", "Toronto, CA": "CA", "Boulder, CO": "US", "Dover, DE": None, "Berlin, DE": "DE",
                "Austin, TX": "US", "CA": None, "deutschland": "DE", "Paris? USA": None, "Somewhere, USA": "US", "": None, None: None}
    rows = spark.createDataFrame([(x,) for x in expected], "location string")
    got = trends.location_countries(rows, trends.location_names(places, terms, aliases)).collect()
    assert {r.location: r.country_code for r in got} == {k: v for k, v in expected.items() if v}


def test_posts_of_a_common_location_are_spread_over_tasks(spark, sf001, monkeypatch):
    plans, cut_lineage = [], trends.cut_lineage
    monkeypatch.setattr(trends, "cut_lineage", lambda df: plans.append(df._jdf.queryExecution().toString()) or cut_lineage(df))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        trends.country_vocabulary_from(spark, sf001)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert re.search(r"hashpartitioning\(location#\d+, share#\d+", plans[0])
