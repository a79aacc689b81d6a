"""Author counts from hourly sketches, and the search index, against full scans."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from plover.plans import reach, search
from plover.schema import STREAM_SCHEMA
from tests.conftest import assert_same_rows, duck

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def test_every_range_of_hours_is_close_to_the_exact_count(spark, sf01, tmp_path):
    posts = spark.read.parquet(f"{sf01}/stream_posts.parquet")
    counted = reach.AuthorReach(spark, str(tmp_path / "reach"))
    for part in (0, 1, 0):  # in two loads, one of them repeated
        counted.add(posts.where(F.pmod(F.xxhash64("id"), F.lit(2)) == part))
    got = {(r.first_hour.replace(tzinfo=timezone.utc), r.last_hour.replace(tzinfo=timezone.utc)): r.n_authors_est for r in counted.ranges().collect()}
    active = duck(sf01).execute("""
        SELECT DISTINCT (TRY_CAST(timestamp_ms AS BIGINT) // 3600000)::BIGINT AS hour, "user".id AS author
        FROM stream_posts WHERE id IS NOT NULL AND "user".id IS NOT NULL AND TRY_CAST(timestamp_ms AS BIGINT) IS NOT NULL""").fetchall()
    by_hour = {}
    for hour, author in active:
        by_hour.setdefault(datetime.fromtimestamp(hour * 3600, timezone.utc), set()).add(author)
    checked = 0
    for first in by_hour:
        seen = set()
        for last in sorted(h for h in by_hour if h >= first):
            seen |= by_hour[last]
            assert abs(got[first, last] - len(seen)) <= max(1, 0.02 * len(seen))
            checked += 1
    assert checked == len(got) > 1000


def test_searches_equal_a_full_scan(spark, sf001, odd, tmp_path):
    for name, folder in (("small", sf001), ("odd", odd)):
        posts, terms = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("stream_posts", "track_terms"))
        if name == "odd":
            posts = posts.dropDuplicates(["id", "received_at", "retweet_count", "favorite_count"]).cache()
            con = duck(folder)
            con.execute("DROP VIEW stream_posts")
            rows = posts.select("id", "received_at", "retweet_count", "favorite_count", "text", "extended_tweet").toArrow()
            con.register("stream_posts", rows)
        else:
            con = duck(folder)
        assert_same_rows(search.post_search_index(posts, terms, str(tmp_path / name)), con, search.POST_SEARCH_SQL)


def test_new_and_changed_texts_without_a_rebuild(spark, tmp_path):
    def deliveries(*texts, hours=0):  # made-up posts
        return spark.createDataFrame([{"id": i, "received_at": START + timedelta(hours=hours), "text": t} for i, t in texts], STREAM_SCHEMA)

    index = search.PostSearchIndex(spark, str(tmp_path))
    assert index.search(["a"]).count() == 0
    index.add(deliveries((1, "Corona in Italy"), (2, "it"), (3, "x"), (4, None), (5, ""), (6, "🎉é")))
    files = {f.name for f in (tmp_path / "pieces").glob("*.parquet")}
    index.add(deliveries((1, "only the sun"), (7, "ITALY again"), hours=1))
    index.add(deliveries((7, "an older text"), hours=-1))
    assert files <= {f.name for f in (tmp_path / "pieces").glob("*.parquet")}
    words = ["Italy", "it", "x", "i", "é", "e", "🎉", "sun", " ", "nowhere"]
    now = {1: "only the sun", 2: "it", 3: "x", 5: "", 6: "🎉é", 7: "italy again"}
    want = {(k.lower(), i) for k in words for i, t in now.items() if k.lower() in t}
    assert {tuple(r) for r in index.search(words).collect()} == want
    assert {r.id for r in index.candidates(["italy"]).collect()} == {1, 7}  # post 1 is read, and turned down
    assert index.search([""]).count() == len(now)


def test_index_holds_a_piece_once_for_many_posts(spark, tmp_path):
    texts = [(i, f"made up for the test {i % 10}") for i in range(3000)]
    posts = spark.createDataFrame([{"id": i, "received_at": START, "text": t} for i, t in texts], STREAM_SCHEMA)
    index = search.PostSearchIndex(spark, str(tmp_path))
    index.add(posts)
    rows = spark.read.parquet(str(tmp_path / "pieces"))
    assert rows.count() <= 8 * len({(t + "\0" * 3)[i:i + 3] for _, t in texts for i in range(len(t) + 1)})
    assert {r.id for r in index.search(["test 7"]).collect()} == {i for i, t in texts if "test 7" in t}
