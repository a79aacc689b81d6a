"""Streaming jobs over made-up record files: restarts lose and double nothing."""

import os
from datetime import datetime, timedelta

from plover.operators.state import PostStateTable
from plover.schema import STREAM_SCHEMA
from plover.streaming import jobs

T0 = datetime(2026, 3, 2, 12, 0, 0)


def _records(spark):
    # Made-up stream: posts, a repeat with higher counts, a delete notice that
    # arrives before its post, and a rate-limit notice.
    def post(i, minute, rt, tags=()):
        return {"id": i, "timestamp_ms": str(int((T0 - datetime(1970, 1, 1)).total_seconds() * 1000) + i),
                "user": {"id": 100 + i}, "lang": "en", "text": f"post {i}",
                "entities": {"hashtags": [{"text": t} for t in tags]},
                "retweet_count": rt, "favorite_count": 0, "received_at": T0 + timedelta(minutes=minute)}
    rows = [post(1, 0, 0, ["Covid"]), post(2, 1, 0, ["covid", "news"]),
            {"delete": {"status": {"id": 3, "user_id": 103}, "timestamp_ms": "1"},
             "received_at": T0 + timedelta(minutes=2)},
            post(1, 3, 5, ["Covid"]), post(3, 4, 0), {"limit": {"track": 7}, "received_at": T0 + timedelta(minutes=5)},
            post(4, 6, 1, ["news"]), post(4, 6, 1, ["news"])]
    return spark.createDataFrame(rows, STREAM_SCHEMA)


def _land(spark, records, folder, parts):
    """Write records as one Parquet file per part, in arrival order."""
    rows = sorted(records.collect(), key=lambda r: r.received_at)
    size = (len(rows) + parts - 1) // parts
    paths = []
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        p = os.path.join(folder, f"stage-{i}")
        spark.createDataFrame(chunk, STREAM_SCHEMA).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _run_in_two_halves(spark, tmp_path, start):
    staged = _land(spark, _records(spark), str(tmp_path / "stage"), 4)
    source = tmp_path / "source"
    source.mkdir()
    ck = str(tmp_path / "ck")
    for group in (staged[:2], staged[2:]):
        for p in group:
            for f in os.listdir(p):
                if f.endswith(".parquet"):
                    os.link(os.path.join(p, f), source / f"{os.path.basename(p)}-{f}")
        start(jobs.read_records(spark, str(source)), ck).awaitTermination()


def test_ingest_restart(spark, tmp_path):
    out = str(tmp_path / "out")
    _run_in_two_halves(spark, tmp_path, lambda rec, ck: jobs.start_ingest(rec, out, ck, once=True))
    landed = sorted((r.id, r.retweet_count) for r in jobs.read_landed_posts(spark, out).collect())
    assert landed == [(1, 0), (1, 5), (2, 0), (3, 0), (4, 1), (4, 1)]
    n_notices = spark.read.parquet(os.path.join(out, "notices")).count()
    assert n_notices == 2


def test_post_state_restart(spark, tmp_path):
    table = PostStateTable(spark, str(tmp_path / "state"))
    _run_in_two_halves(spark, tmp_path, lambda rec, ck: jobs.start_post_state(rec, table, ck, once=True))
    got = sorted((r.id, r.retweet_count) for r in table.table().collect())
    assert got == [(1, 5), (2, 0), (4, 1)]
    table.merge(_records(spark))
    assert sorted((r.id, r.retweet_count) for r in table.table().collect()) == got


def test_hashtag_ranking_restart(spark, tmp_path):
    table = jobs.hashtag_ranking_table(spark, str(tmp_path / "tags"))
    _run_in_two_halves(spark, tmp_path, lambda rec, ck: jobs.start_hashtag_ranking(rec, table, ck, once=True))
    assert sorted(tuple(r) for r in table.read().collect()) == [("Covid", 2), ("covid", 1), ("news", 3)]


def test_windowed_counts_restart(spark, tmp_path):
    table = jobs.windowed_counts_table(spark, str(tmp_path / "win"))
    _run_in_two_halves(spark, tmp_path, lambda rec, ck: jobs.start_windowed_hashtags(rec, table, ck, once=True))
    got = sorted((r.tag, r.n) for r in table.read().collect())
    assert got == [("covid", 3), ("news", 3)]


def test_counts_keep_few_state_partitions(spark, tmp_path):
    source = str(tmp_path / "source")
    _records(spark).coalesce(1).write.parquet(source)
    table = jobs.hashtag_ranking_table(spark, str(tmp_path / "tags"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    records = jobs.read_records(spark, source, state_partitions=2)
    jobs.start_hashtag_ranking(records, table, str(tmp_path / "ck"), once=True).awaitTermination()
    assert len([d for d in os.listdir(tmp_path / "ck" / "state" / "0") if d.isdecimal()]) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == before != "2"
    assert sorted(tuple(r) for r in table.read().collect()) == [("Covid", 2), ("covid", 1), ("news", 3)]


def test_landed_posts_match_sql(spark, sf01, odd):
    from tests.conftest import assert_same_rows, duck

    for folder in (sf01, odd):
        records = spark.read.parquet(f"{folder}/stream_posts.parquet")
        assert_same_rows(jobs.landed_posts(records), duck(folder), jobs.LANDED_POSTS_SQL)


def test_final_windows_emitted_once(spark, tmp_path):
    out = str(tmp_path / "finals")
    _run_in_two_halves(spark, tmp_path, lambda rec, ck: jobs.start_final_windows(rec, out, ck, once=True))
    rows = spark.read.schema("window_start timestamp, tag string, n bigint").parquet(out).collect()
    # The made-up records span minutes, so no hour is final yet: nothing is emitted early.
    assert rows == []
    table = jobs.windowed_counts_table(spark, str(tmp_path / "running"))
    table.upsert(spark.createDataFrame([(T0, "a", 3), (T0, "b", 1)], "window_start timestamp, tag string, n bigint"))
    last = str(tmp_path / "last")
    for _ in range(2):  # closing again repeats nothing
        jobs.close_windows(table, out, last)
        assert sorted((r.tag, r.n) for r in jobs.final_windows(spark, out, last).collect()) == [("a", 3), ("b", 1)]
