"""Hashtag, text, geo and account jobs against SQL or brute-force Python."""

import unicodedata
from collections import Counter

import pytest

from plover.plans import accounts as ac
from plover.plans import geo
from plover.plans import hashtags as ht
from plover.plans.posts import DISTINCT_POSTS_CTE
from tests.conftest import duck


def _distinct_texts(folder):
    con = duck(folder)
    return con.execute(f"""WITH {DISTINCT_POSTS_CTE}
        SELECT coalesce(extended_tweet.full_text, "text") FROM dp""").fetchall()


def _python_words(text):
    """Maximal runs of letters, combining marks, decimal digits and '_'."""
    out, cur = [], []
    for ch in text:
        cat = unicodedata.category(ch)
        if cat[0] in "LM" or cat == "Nd" or ch == "_":
            cur.append(ch)
        elif cur:
            out.append("".join(cur))
            cur = []
    if cur:
        out.append("".join(cur))
    return out


def test_hashtag_variants_brute_force(spark, odd):
    con = duck(odd)
    occ = [t for (t,) in con.execute(
        'SELECT unnest(entities.hashtags)."text" FROM stream_posts').fetchall() if t is not None]
    exact = Counter(occ)
    groups = {}
    for t, n in exact.items():
        groups.setdefault(unicodedata.normalize("NFKC", t).casefold(), []).append((t, n))
    want = {k: (sum(n for _, n in v), len(v), min(v, key=lambda p: (-p[1], p[0]))[0])
            for k, v in groups.items()}
    got = {r.tag_key: (r.n, r.n_variants, r.top_variant) for r in ht.hashtag_variants_from(spark, odd).collect()}
    assert got == want


def test_account_history_merge_in_two_batches(spark, sf01, tmp_path):
    from pyspark.sql import functions as F

    lookups = spark.read.parquet(f"{sf01}/accounts.parquet")
    table = ac.AccountHistoryTable(spark, str(tmp_path / "h"))
    table.merge(lookups.where(F.col("observed_at") < F.lit("2026-03-05").cast("timestamp")))
    table.merge(lookups.where(F.col("observed_at") >= F.lit("2026-03-05").cast("timestamp")))
    once = {tuple(r) for r in ac.account_history(lookups).collect()}
    assert {tuple(r) for r in table.history().collect()} == once


def test_profile_table_upsert_in_two_batches(spark, sf01, tmp_path):
    from pyspark.sql import functions as F

    lookups = spark.read.parquet(f"{sf01}/accounts.parquet")
    table = ac.ProfileTable(spark, str(tmp_path / "p"))
    cut = F.lit("2026-03-05").cast("timestamp")
    table.upsert(lookups.where(F.col("observed_at") >= cut))
    table.upsert(lookups.where(F.col("observed_at") < cut))
    table.upsert(lookups.where(F.col("observed_at") < cut))
    want = {tuple(r) for r in ac.account_latest_profile(lookups).collect()}
    assert {tuple(r) for r in table.read().select(*ac.account_latest_profile(lookups).columns).collect()} == want
