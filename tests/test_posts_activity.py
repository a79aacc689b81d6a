"""Distinct-post jobs against their SQL statements, and the estimates against exact counts."""

import math

import pytest
from pyspark.sql import functions as F

from plover.plans import activity as act
from plover.plans import posts as po
from tests.conftest import assert_same_rows, duck

CASES = [
    (po.dedup_posts_from, po.DEDUP_POSTS_SQL),
    (po.post_state_upsert_from, po.POST_STATE_UPSERT_SQL),
    (po.deleted_posts_from, po.DELETED_POSTS_SQL),
    (po.record_kinds_from, po.RECORD_KINDS_SQL),
    (po.engagement_top_posts_from, po.ENGAGEMENT_TOP_POSTS_SQL),
    (po.repost_cascades_from, po.REPOST_CASCADES_SQL),
    (po.arrival_lag_report_from, po.ARRIVAL_LAG_REPORT_SQL),
    (act.hourly_posts_by_lang_from, act.HOURLY_POSTS_BY_LANG_SQL),
    (act.hourly_top_hashtags_from, act.HOURLY_TOP_HASHTAGS_SQL),
    (act.rolling_hourly_counts_from, act.ROLLING_HOURLY_COUNTS_SQL),
    (act.topic_share_by_hour_from, act.TOPIC_SHARE_BY_HOUR_SQL),
    (act.verified_share_by_lang_from, act.VERIFIED_SHARE_BY_LANG_SQL),
    (act.author_activity_from, act.AUTHOR_ACTIVITY_SQL),
    (act.author_sessions_from, act.AUTHOR_SESSIONS_SQL),
    (act.verified_author_ranking_from, act.VERIFIED_AUTHOR_RANKING_SQL),
    (act.distinct_authors_by_country_from, act.DISTINCT_AUTHORS_BY_COUNTRY_SQL),
    (act.country_lang_rollup_from, act.COUNTRY_LANG_ROLLUP_SQL),
]


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(fn(spark, folder), duck(folder), sql)


def test_sessions_small_chunks_agree(spark, odd):
    """Cutting timelines into tiny chunks must not change the sessions."""
    posts = spark.read.parquet(f"{odd}/stream_posts.parquet")
    big = {tuple(r) for r in act.author_sessions(posts).collect()}
    small = {tuple(r) for r in act.author_sessions(posts, chunk_ms=60_000).collect()}
    assert big == small


def test_approx_distinct_authors(spark, sf01):
    posts = spark.read.parquet(f"{sf01}/stream_posts.parquet")
    est = {r.hour: r.n_authors_est for r in act.approx_distinct_authors_by_hour(posts).collect()}
    con = duck(sf01)
    exact = dict(con.execute("""
        SELECT epoch_ms(ms - ms % 3600000), count(DISTINCT uid) FROM (
          SELECT TRY_CAST(timestamp_ms AS BIGINT) AS ms, "user".id AS uid FROM stream_posts
          WHERE id IS NOT NULL AND "user".id IS NOT NULL) WHERE ms IS NOT NULL GROUP BY 1""").fetchall())
    assert set(est) == set(exact)
    for h, n in exact.items():
        assert abs(est[h] - n) <= max(1, 0.05 * n)


def test_follower_quantiles(spark, sf01):
    posts = spark.read.parquet(f"{sf01}/stream_posts.parquet")
    got = {r.lang: (r.p50, r.p90, r.p99) for r in act.approx_follower_quantiles_by_lang(posts).collect()}
    con = duck(sf01)
    vals = {}
    for lang, f in con.execute(f"""WITH {po.DISTINCT_POSTS_CTE}
            SELECT lang, "user".followers_count FROM dp
            WHERE lang IS NOT NULL AND "user".followers_count IS NOT NULL""").fetchall():
        vals.setdefault(lang, []).append(f)
    assert set(got) == set(vals)
    for lang, xs in vals.items():
        xs.sort()
        size = len(xs)
        for q, v in zip((0.5, 0.9, 0.99), got[lang]):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks, (lang, v)
            tol = max(1, 0.01 * size)
            assert min(abs(r - q * size) for r in ranks) <= tol + 1, (lang, q, v)


def test_stratified_sample(spark, sf01):
    posts = spark.read.parquet(f"{sf01}/stream_posts.parquet")
    a = act.stratified_sample_by_lang(posts)
    rows = a.collect()
    assert {tuple(r) for r in rows} == {tuple(r) for r in act.stratified_sample_by_lang(posts).collect()}
    assert len({r.id for r in rows}) == len(rows)
    from plover.operators.dedup import latest_delivery
    pop = latest_delivery(posts, {"lang": "lang"})
    sizes = {r.lang: r.n for r in pop.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    got = {}
    for r in rows:
        got[r.lang] = got.get(r.lang, 0) + 1
    for lang, n in sizes.items():
        assert abs(got.get(lang, 0) - n * 0.01) <= 3 * math.sqrt(n * 0.01) + 1
