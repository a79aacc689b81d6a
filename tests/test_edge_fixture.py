"""Nine hand-written feed lines with known answers for every saved analysis."""

import pytest

from plover.plans import saved_analyses as sa
from plover.sources.feed import feed_records

# Made-up feed lines for the test: the eighth is a rate-limit notice and the
# ninth is cut short on purpose.
LINES = [
    '{"id":1,"created_at":"Tue Jan 02 09:05:07 +0000 2024","lang":"en","user":{"screen_name":"acct_a","name":"A","verified":true,"location":"Ohio, USA"},"place":{"country_code":"US"},"coordinates":{"coordinates":[-83.0,40.0]},"entities":{"hashtags":[{"text":"coronavirus"},{"text":"health"},{"text":"health"}]},"extended_tweet":{"full_text":"Coronavirus news from China and the USA"}}',
    '{"id":2,"created_at":"Tue Jan 02 09:05:59 +0000 2024","lang":"en","user":{"screen_name":"acct_a","name":"A","verified":true,"location":"Ohio, USA"},"place":{"country_code":"GB"},"entities":{"hashtags":[{"text":"COVID19"}]},"extended_tweet":{"full_text":"A thousand hospital beds\\nfor coronavirus #COVID19"}}',
    '{"id":3,"created_at":"Wed Jan 03 09:05:00 +0000 2024","lang":"es","user":{"screen_name":"acct_b","name":null,"verified":true,"location":" USA"},"entities":{"hashtags":[{"text":"Coronavirus"}]},"extended_tweet":{"full_text":"CORONAVIRUS en Italia"}}',
    '{"id":4,"created_at":"Tue Jan 02 09:30:00 +0000 2024","lang":"und","user":{"screen_name":"acct_c","name":"C","verified":true,"location":"usa"},"place":{"country_code":"US"},"entities":{"hashtags":[{"text":"covid19"},{"text":"coronavirus"}]},"extended_tweet":{"full_text":"China, Italy and Japan"}}',
    '{"id":5,"created_at":"Tue Jan 02 23:45:00 +0000 2024","lang":"en","user":{"screen_name":"acct_d","name":"D","verified":false,"location":"LUSAKA"},"place":{"country_code":""},"coordinates":{"coordinates":[0.0,0.0]},"entities":{"hashtags":[{"text":"coronavirus"}]}}',
    '{"id":6,"created_at":"Tue Jan 02 00:00:00 +0000 2024","lang":"fr","text":"coronavirus in France","user":{"screen_name":"acct_e","name":"E","verified":true,"location":null},"place":{"country_code":null},"coordinates":{"coordinates":[10.0,-90.0]},"entities":{"hashtags":[]}}',
    '{"id":7,"created_at":"Tue Jan 02 09:30:30 +0000 2024","lang":null,"user":{"screen_name":null,"name":"F","verified":true,"location":"USA"},"coordinates":{"coordinates":null},"entities":{"hashtags":[{"text":"coronavirus"},{"text":null},{"text":"coronavírus"}]}}',
    '{"limit":{"track":12}}',
    '{"id":9,"created_at":"Tue Jan',
]


@pytest.fixture(scope="module")
def posts(spark):
    lines = spark.createDataFrame([(i, "edge.jsonl", i + 1, l) for i, l in enumerate(LINES)],
                                  "line_id bigint, file_name string, line_no bigint, line string")
    return feed_records(lines).cache()


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_nine_records(posts):
    assert posts.count() == 9
    assert posts.where("created_at IS NULL").count() == 2


def test_rankings(posts):
    assert rows(sa.posts_by_country(posts)) == rows_of([("US", 2), ("", 1), ("GB", 1)])
    assert rows(sa.verified_topic_authors(posts)) == rows_of([("acct_a", 2), ("acct_b", 0)])
    assert rows(sa.hashtag_frequency(posts)) == rows_of([
        ("coronavirus", 4), ("health", 2), ("COVID19", 1), ("Coronavirus", 1), ("coronavírus", 1), ("covid19", 1)])
    assert rows(sa.topic_posts_by_country(posts)) == rows_of([("", 1), ("GB", 1), ("US", 1)])
    assert rows(sa.posts_by_minute(posts)) == rows_of([
        (None, 2), ("00:00", 1), ("09:05", 3), ("09:30", 2), ("23:45", 1)])
    assert rows(sa.location_frequency(posts)) == rows_of([("Ohio, USA", 2), (" USA", 1), ("LUSAKA", 1), ("USA", 1)])
    assert rows(sa.top_leading_hashtags(posts)) == rows_of([
        ("coronavirus", 3), ("COVID19", 1), ("Coronavirus", 1), ("covid19", 1)])
    assert sa.tagged_post_count(posts).first().n == 6
    assert rows(sa.language_frequency(posts)) == rows_of([("en", 3), ("es", 1), ("fr", 1), ("und", 1)])


def rows_of(items):
    return sorted(items, key=repr)


def test_points_and_text(posts):
    assert rows(sa.geo_points(posts)) == rows_of([(1, -83.0, 40.0), (5, 0.0, 0.0), (6, 10.0, -90.0), (7, None, None)])
    assert rows(sa.keyword_comention_counts(posts)) == rows_of([("usa", 2), ("china", 1), ("covid19", 1)])
    assert sorted(r.id for r in sa.keyword_search(posts).collect()) == [2, 3]
    assert rows(sa.country_mentions(posts)) == rows_of([
        ("italy", 2), ("usa", 2), ("china", 1), ("france", 0), ("india", 0), ("japan", 0)])


def test_chart_numbers(posts):
    shares = [r.share_pct for r in sa.hashtag_share(posts).collect()]
    assert shares == [40.0, 20.0, 10.0, 10.0, 10.0, 10.0]
    series = {r.minute_of_day: r.hour_of_day for r in sa.minute_series(posts).collect()}
    assert series[None] is None and series["00:00"] == 0.0 and series["09:30"] == 9.5
    assert series["23:45"] == 23.75 and abs(series["09:05"] - (9 + 5 / 60)) < 1e-12
    assert rows(sa.geo_mercator(posts)) == rows_of([(1, 10135433, 19152638), (5, 18808021, 14585266)])
    assert sa.country_total(posts).first().n == 4


def test_read_posts_from_files(spark, tmp_path):
    from plover.sources.feed import read_posts

    path = tmp_path / "feed.jsonl"
    path.write_text("\n".join(LINES) + "\n", encoding="utf-8")
    declared = read_posts(spark, str(path))
    assert declared.count() == 9
    assert rows(sa.hashtag_frequency(declared)) == rows_of([
        ("coronavirus", 4), ("health", 2), ("COVID19", 1), ("Coronavirus", 1), ("coronavírus", 1), ("covid19", 1)])
    inferred = read_posts(spark, str(path), infer=True)
    assert "entities" in inferred.columns and "_corrupt_record" in inferred.columns


def test_the_analyses_run_on_inferred_files(spark, posts, tmp_path):
    """Tagged places, points and notices are missing or mistyped in some files; the results stay those of the declared schema."""
    from plover.plans.report import ANALYSES
    from plover.schema import RECORD_SCHEMA
    from plover.sources.feed import feed_records, read_posts

    # Made-up lines: a place that is text in one line, a count that is text in another, and a field nobody declared.
    odd = ['{"id":10,"place":"nowhere","retweet_count":"12","user":{"verified":"true","rank":3}}', '{"id":11,"retweet_count":4,"place":{"country_code":"IT"}}']
    for name, lines in (("whole", LINES), ("few", LINES[3:4]), ("notices", LINES[7:8]), ("odd", LINES + odd)):
        (tmp_path / name / "hour").mkdir(parents=True)
        (tmp_path / name / "hour" / "feed.jsonl").write_text("\n".join(lines) + "\n", encoding="utf-8")
        inferred = read_posts(spark, str(tmp_path / name), infer=True)
        assert [f.dataType.typeName() for f in inferred.select(*RECORD_SCHEMA.fieldNames()).schema] == [f.dataType.typeName() for f in RECORD_SCHEMA]
        assert inferred.count() == len(lines)
        if name != "odd":
            declared = feed_records(spark.createDataFrame([(line,) for line in lines], "line string"))
            for _, analysis, _ in ANALYSES:
                assert rows(analysis(inferred)) == rows(analysis(declared))
    kept = {r.id: (r.retweet_count, r.place and r.place.country_code, r.user and r.user.verified) for r in inferred.where("id > 9").collect()}
    assert kept == {10: (12, None, True), 11: (4, "IT", None)}
    assert {r.country_code: r.n for r in sa.posts_by_country(inferred).collect()} == {"US": 2, "": 1, "GB": 1, "IT": 1}
    assert inferred.where("_corrupt_record is not null").count() == 1
