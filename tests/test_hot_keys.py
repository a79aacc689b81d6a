"""One account with most of the posts: results stay exact and the work is split."""

import re
from datetime import datetime

from plover.plans import activity
from plover.schema import STREAM_SCHEMA

BASE_MS = 1_772_409_600_000  # 2026-03-02 00:00 UTC


def _hot_posts(spark):
    # Made-up posts: account 1 posts 3,000 times with gaps from 1 to 50
    # minutes; accounts 2-4 post a few times each.
    rows, t, i = [], BASE_MS, 0
    for k in range(3000):
        t += ((k * 7919) % 50 + 1) * 60_000
        rows.append((i, 1, t))
        i += 1
    for u in (2, 3, 4):
        for k in range(5):
            rows.append((i, u, BASE_MS + k * 45 * 60_000))
            i += 1
    data = [{"id": pid, "user": {"id": uid}, "timestamp_ms": str(ms), "received_at": datetime(2026, 3, 20),
             "retweet_count": 0, "favorite_count": 0} for pid, uid, ms in rows]
    return spark.createDataFrame(data, STREAM_SCHEMA), rows


def _python_sessions(rows, gap_ms=30 * 60_000):
    by_user = {}
    for pid, uid, ms in rows:
        by_user.setdefault(uid, []).append((ms, pid))
    out = set()
    for uid, items in by_user.items():
        items.sort()
        start = prev = items[0][0]
        n = 0
        for ms, _ in items:
            if ms - prev > gap_ms:
                out.add((uid, start, prev, n))
                start, n = ms, 0
            n += 1
            prev = ms
        out.add((uid, start, prev, n))
    return out


def test_hot_author_sessions_exact(spark):
    posts, rows = _hot_posts(spark)
    got = {(r.user_id, int(r.session_start.timestamp() * 1000), int(r.session_end.timestamp() * 1000), r.n_posts)
           for r in activity.author_sessions(posts).collect()}
    assert got == _python_sessions(rows)


def test_hot_author_timeline_is_split_by_chunk(spark):
    posts, _ = _hot_posts(spark)
    plan = activity.author_sessions(posts)._jdf.queryExecution().executedPlan().toString()
    # The per-row window runs on (author, time chunk) partitions, not per author.
    assert re.search(r"hashpartitioning\(user_id#\d+L?, _chunk#\d+L?", plan), plan
    assert re.search(r"Window \[.*\], \[user_id#\d+L?, _chunk#\d+L?\]", plan), plan
