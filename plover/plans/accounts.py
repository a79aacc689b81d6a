"""Account profile jobs: current profile, follower change, history, as-of lookup."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions.records import epoch_ms
from plover.operators.dedup import latest_delivery
from plover.operators.sequence import previous_in_order, running_max
from plover.operators.store import VersionedTable
from plover.session import new_folder
from plover.plans.posts import DISTINCT_POSTS_CTE
from plover.sources import tables

PROFILE = ("screen_name", "name", "verified", "location", "followers_count")
TRACKED = ("screen_name", "verified", "location")
_HOUR_US = 3_600_000_000


def account_latest_profile(lookups: DataFrame) -> DataFrame:
    """One current profile per account: the columns of its most recent lookup."""
    best = lookups.groupBy("user_id").agg(F.max(F.struct("observed_at", *PROFILE)).alias("_p"))
    return best.select("user_id", "_p.observed_at", *[F.col(f"_p.{c}") for c in PROFILE])


def upsert_profiles(current: DataFrame, lookups: DataFrame) -> DataFrame:
    """Profile table after merging new lookups: the most recent lookup per account wins."""
    return account_latest_profile(current.unionByName(lookups.select("user_id", "observed_at", *PROFILE)))


def _by_account(buckets: int):
    return lambda: F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int")


class ProfileTable:
    """Current profiles in ``buckets`` hash parts; an upsert rewrites only the parts of its accounts."""

    SCHEMA = ("user_id bigint, observed_at timestamp, screen_name string, name string, "
              "verified boolean, location string, followers_count bigint")

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self._table = VersionedTable(spark, path, self.SCHEMA, _by_account(buckets))

    def read(self) -> DataFrame:
        return self._table.read()

    def upsert(self, lookups: DataFrame) -> None:
        self._table.update(account_latest_profile(lookups), upsert_profiles)


def follower_growth(lookups: DataFrame) -> DataFrame:
    """Per account looked up at two or more times: followers at the first and last lookup."""
    agg = lookups.groupBy("user_id").agg(
        F.min(F.struct("observed_at", "followers_count")).alias("_a"),
        F.max(F.struct("observed_at", "followers_count")).alias("_b"))
    return (agg.where(F.col("_a.observed_at") < F.col("_b.observed_at"))
            .select("user_id", F.col("_a.observed_at").alias("first_observed"),
                    F.col("_b.observed_at").alias("last_observed"),
                    F.col("_a.followers_count").alias("followers_first"),
                    F.col("_b.followers_count").alias("followers_last"),
                    (F.col("_b.followers_count") - F.col("_a.followers_count")).alias("delta")))


def account_history(lookups: DataFrame) -> DataFrame:
    """Validity intervals of each account's (screen_name, verified, location).

    A version opens at the first lookup and at every lookup whose tracked
    values differ from the previous lookup's (nulls equal nulls); ``valid_to``
    is the start of the next version.  Previous-lookup and next-version
    values come from the chunked sequence operators, so one account with a
    huge number of lookups is still spread over many tasks.
    """
    distinct = lookups.select("user_id", "observed_at", *TRACKED).dropDuplicates(["user_id", "observed_at"])
    ms = distinct.withColumn("_us", F.unix_micros("observed_at"))
    vals = F.struct(*[F.col(c) for c in TRACKED])
    prev = previous_in_order(ms, "user_id", "_us", [], vals, "_prev", chunk_ms=_HOUR_US)
    starts = prev.where(F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(vals)).drop("_prev")
    # valid_to: the next version's start, found by running the operator backwards in time.
    rev = starts.withColumn("_neg", -F.col("_us"))
    nxt = previous_in_order(rev, "user_id", "_neg", [], F.col("observed_at"), "valid_to",
                            chunk_ms=_HOUR_US)
    return nxt.select("user_id", F.col("observed_at").alias("valid_from"), "valid_to", *TRACKED)


class AccountHistoryTable:
    """History table with the lookup log it is derived from, both in hash parts by account.

    New lookups join the log, and the history of the parts they fall in is
    rebuilt from it, which closes open versions and handles lookups that arrive
    out of order.  Other parts are not read.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        tracked = "screen_name string, verified boolean, location string"
        part = _by_account(buckets)
        self._log = VersionedTable(spark, os.path.join(path, "log"), f"user_id bigint, observed_at timestamp, {tracked}", part)
        self._history = VersionedTable(
            spark, os.path.join(path, "history"), f"user_id bigint, valid_from timestamp, valid_to timestamp, {tracked}", part)

    def history(self) -> DataFrame:
        return self._history.read()

    def log(self) -> DataFrame:
        return self._log.read()

    def merge(self, lookups: DataFrame) -> None:
        new = lookups.select("user_id", "observed_at", *TRACKED)
        self._log.update(new, lambda old, rows: old.unionByName(rows).dropDuplicates(["user_id", "observed_at"]))
        self._history.update(account_history(self._log.read(beside=new)), lambda old, rows: rows)


def posts_with_author_profile_asof(posts: DataFrame, lookups: DataFrame) -> DataFrame:
    """Each distinct post with its author's profile as last looked up at or before
    the post's event time.

    Posts and lookups are merged into one time line per author and the latest
    lookup is carried forward with the chunked running-max operator: an
    as-of join without pairing posts against all lookups and without putting
    a busy author into one task.
    """
    dp = latest_delivery(posts, {"user_id": "user.id", "ms": epoch_ms()})
    prof = F.struct(F.col("observed_at"), F.col("verified"), F.col("location"), F.col("followers_count"))
    lk = (lookups.dropDuplicates(["user_id", "observed_at"])
          .select("user_id", F.unix_micros("observed_at").alias("_t"), F.lit(0).alias("_kind"),
                  F.lit(None).cast("bigint").alias("id"), prof.alias("_p")))
    ps = (dp.where(F.col("user_id").isNotNull() & F.col("ms").isNotNull())
          .select("user_id", (F.col("ms") * 1000).alias("_t"), F.lit(1).alias("_kind"), "id",
                  F.lit(None).cast(lk.schema["_p"].dataType).alias("_p")))
    line = lk.unionByName(ps)
    carried = running_max(line, "user_id", "_t", ["_kind", "id"], F.col("_p"), "_asof",
                          chunk_ms=_HOUR_US)
    matched = carried.where(F.col("_kind") == 1).select("id", "user_id", "_asof")
    # Posts without an author or a time have no place on the time line.
    apart = dp.where(F.col("user_id").isNull() | F.col("ms").isNull()).select("id", "user_id")
    out = matched.unionByName(apart, allowMissingColumns=True)
    return out.select("id", "user_id", F.col("_asof.observed_at").alias("observed_at"),
                      F.col("_asof.verified").alias("verified"), F.col("_asof.location").alias("location"),
                      F.col("_asof.followers_count").alias("followers_count"))


def _accounts(spark, folder):
    return tables.accounts(spark, folder)


def account_latest_profile_from(spark, folder):
    table = ProfileTable(spark, new_folder(spark, "profiles"))
    table.upsert(_accounts(spark, folder))
    return table.read()


def follower_growth_from(spark, folder):
    return follower_growth(_accounts(spark, folder))


def account_history_scd_from(spark, folder):
    table = AccountHistoryTable(spark, new_folder(spark, "account-history"))
    table.merge(_accounts(spark, folder))
    return table.history()


def posts_with_author_profile_asof_from(spark, folder):
    return posts_with_author_profile_asof(tables.stream_posts(spark, folder), _accounts(spark, folder))


ACCOUNT_LATEST_PROFILE_SQL = """
SELECT user_id, observed_at, screen_name, "name", verified, "location", followers_count FROM accounts
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY observed_at DESC) = 1
"""

FOLLOWER_GROWTH_SQL = """
WITH a AS (SELECT user_id, min(observed_at) AS f, max(observed_at) AS l FROM accounts
           GROUP BY 1 HAVING count(DISTINCT observed_at) >= 2),
v AS (SELECT a.user_id, a.f, a.l,
             (SELECT any_value(followers_count) FROM accounts x
              WHERE x.user_id = a.user_id AND x.observed_at = a.f) AS ff,
             (SELECT any_value(followers_count) FROM accounts x
              WHERE x.user_id = a.user_id AND x.observed_at = a.l) AS fl
      FROM a)
SELECT user_id, f AS first_observed, l AS last_observed, ff AS followers_first, fl AS followers_last,
       fl - ff AS delta FROM v
"""

ACCOUNT_HISTORY_SCD_SQL = """
WITH d AS (SELECT DISTINCT ON (user_id, observed_at) user_id, observed_at, screen_name, verified, "location"
           FROM accounts),
c AS (SELECT *, lag(screen_name) OVER w AS ps, lag(verified) OVER w AS pv, lag("location") OVER w AS pl,
             row_number() OVER w AS rn
      FROM d WINDOW w AS (PARTITION BY user_id ORDER BY observed_at)),
s AS (SELECT * FROM c WHERE rn = 1 OR ps IS DISTINCT FROM screen_name OR pv IS DISTINCT FROM verified
                        OR pl IS DISTINCT FROM "location")
SELECT user_id, observed_at AS valid_from,
       lead(observed_at) OVER (PARTITION BY user_id ORDER BY observed_at) AS valid_to,
       screen_name, verified, "location" FROM s
"""

POSTS_WITH_AUTHOR_PROFILE_ASOF_SQL = f"""
WITH {DISTINCT_POSTS_CTE},
p AS (SELECT id, "user".id AS user_id, epoch_ms(TRY_CAST(timestamp_ms AS BIGINT)) AS t FROM dp),
m AS (SELECT p.id, a.observed_at, a.verified, a."location", a.followers_count
      FROM p JOIN accounts a ON a.user_id = p.user_id AND a.observed_at <= p.t
      QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY a.observed_at DESC) = 1)
SELECT p.id, p.user_id, m.observed_at, m.verified, m."location", m.followers_count
FROM p LEFT JOIN m USING (id)
"""
