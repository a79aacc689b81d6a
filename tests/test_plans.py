"""Physical plan shapes: pruned scans, one pass for keyword counts, bounded top-k."""

import pytest

from plover.plans import saved_analyses as sa


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df):
    mode = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.fixture(scope="module")
def posts(spark, sf01):
    return spark.read.parquet(f"{sf01}/stream_posts.parquet")


@pytest.mark.parametrize("fn", [sa.posts_by_country, sa.verified_topic_authors, sa.hashtag_frequency,
                                sa.topic_posts_by_country, sa.posts_by_minute, sa.location_frequency,
                                sa.geo_points, sa.keyword_comention_counts, sa.keyword_search,
                                sa.top_leading_hashtags, sa.tagged_post_count, sa.language_frequency,
                                sa.country_mentions, sa.hashtag_share, sa.geo_mercator])
def test_no_python_evaluation(posts, fn):
    p = formatted(fn(posts))
    assert "EvalPython" not in p and "ArrowEvalPython" not in p


def test_one_scan_for_term_counts(posts):
    for fn in (sa.keyword_comention_counts, sa.country_mentions):
        tree = formatted(fn(posts)).split("\n\n")[0]
        assert tree.count("Scan parquet") == 1


def test_top_k_is_bounded(posts):
    for df in (sa.top_countries(posts), sa.top_leading_hashtags(posts)):
        assert "TakeOrderedAndProject" in formatted(df)


def test_scan_reads_only_used_leaves(posts):
    p = formatted(sa.posts_by_country(posts))
    assert "ReadSchema: struct<place:struct<country_code:string>>" in p
    assert "IsNotNull(place.country_code)" in p
