"""Graph jobs against plain-Python versions over the same rows."""

from collections import defaultdict

from plover.operators.graph import follow_links
from plover.plans import graph
from plover.plans.posts import DISTINCT_POSTS_CTE
from tests.conftest import duck


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components(spark, sf01):
    con = duck(sf01)
    rows = con.execute("""SELECT "user".id, unnest(entities.user_mentions).id FROM stream_posts
                          WHERE id IS NOT NULL""").fetchall()
    authors = con.execute("""SELECT DISTINCT "user".id FROM stream_posts
                             WHERE id IS NOT NULL AND "user".id IS NOT NULL""").fetchall()
    pairs = [(a, b) for a, b in rows if a is not None and b is not None and a != b]
    nodes = {a for (a,) in authors} | {x for p in pairs for x in p}
    want = _union_find(pairs, nodes)
    got = {r.user_id: (r.component_id, r.size) for r in graph.mention_components_from(spark, sf01).collect()}
    assert got == want


def test_pagerank(spark, sf01):
    con = duck(sf01)
    rows = con.execute(f"""WITH {DISTINCT_POSTS_CTE}
        SELECT "user".id, m, count(*) FROM (SELECT id, "user", unnest(list_distinct(
            [x.id FOR x IN entities.user_mentions])) AS m FROM dp)
        WHERE "user".id IS NOT NULL AND m IS NOT NULL AND "user".id <> m GROUP BY 1, 2""").fetchall()
    out_w = defaultdict(float)
    for a, b, w in rows:
        out_w[a] += w
    nodes = sorted({a for a, _, _ in rows} | {b for _, b, _ in rows})
    n = len(nodes)
    r = {v: 1.0 / n for v in nodes}
    for _ in range(300):
        d = sum(r[v] for v in nodes if v not in out_w)
        new = {v: 0.15 / n + 0.85 * d / n for v in nodes}
        for a, b, w in rows:
            new[b] += 0.85 * r[a] * w / out_w[a]
        r = new
    got = {x.user_id: x.rank for x in graph.mention_pagerank_from(spark, sf01).collect()}
    assert set(got) == set(r)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[v] - r[v]) for v in r) < 1e-9


def _python_threads(links):
    parent = dict(links)
    out = {}
    for i, p in links:
        if p is None:
            continue
        seen, cur, depth = {i}, i, 0
        while True:
            nxt = parent[cur]
            depth += 1
            if nxt not in parent:
                out[i] = (nxt, depth)
                break
            if parent[nxt] is None:
                out[i] = (nxt, depth)
                break
            if nxt in seen:
                out[i] = (None, len(seen))
                break
            seen.add(nxt)
            cur = nxt
    return out


def test_follow_links_with_loops(spark):
    # Made-up reply links: a chain, a missing parent, a loop and a tail into a loop.
    links = [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 5),
             (10, 11), (11, 12), (12, 10), (13, 10), (14, 13), (20, 20)]
    df = spark.createDataFrame(links, "id bigint, parent bigint")
    got = {r.id: (r.root_id, r.depth) for r in follow_links(df).collect()}
    assert got == _python_threads(links)


def test_reply_threads(spark, sf01):
    con = duck(sf01)
    links = con.execute(f"WITH {DISTINCT_POSTS_CTE} SELECT id, in_reply_to_status_id FROM dp").fetchall()
    got = {r.id: (r.root_id, r.depth) for r in graph.reply_threads_from(spark, sf01).collect()}
    assert got == _python_threads(links)
