"""Post state: one row per post id, its latest delivery, and the ids named by deletion notices."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions.records import event_time
from plover.operators.store import VersionedTable

STATE_COLUMNS = "id bigint, user_id bigint, event_time timestamp, received_at timestamp, " \
                "retweet_count bigint, favorite_count bigint"


def deliveries(records: DataFrame) -> DataFrame:
    """Post rows of stream records in the state table's shape."""
    return records.where(F.col("id").isNotNull()).select(
        "id", F.col("user.id").alias("user_id"), event_time().alias("event_time"),
        "received_at", "retweet_count", "favorite_count")


def deleted_ids(records: DataFrame) -> DataFrame:
    """Distinct ids named by deletion notices."""
    return (records.select(F.col("delete.status.id").alias("id"))
            .where(F.col("id").isNotNull()).distinct())


def latest_rows(rows: DataFrame) -> DataFrame:
    """One row per id: greatest received_at, then retweet_count, then favorite_count."""
    best = rows.groupBy("id").agg(F.max(F.struct(
        "received_at", "retweet_count", "favorite_count", "user_id", "event_time")).alias("_d"))
    return best.select("id", "_d.user_id", "_d.event_time", "_d.received_at",
                       "_d.retweet_count", "_d.favorite_count")


def current_posts(state: DataFrame, tombstones: DataFrame) -> DataFrame:
    """Surviving posts: the state without any id named by a deletion notice."""
    return state.join(tombstones, "id", "left_anti")


def id_day(id_col: str = "id"):
    """Day bucket of a post id: ids are time-ordered with the creation time in
    milliseconds in their high bits, so every delivery and deletion notice of
    a post falls in the same bucket, and a batch of recent records touches only
    a few recent buckets."""
    return F.floor(F.shiftrightunsigned(F.col(id_col), 22) / F.lit(86_400_000)).cast("int")


class PostStateTable:
    """Post state and tombstones, each a versioned table in parts by ``id_day``.

    A merge rewrites only the days its batch touches.  Merging the same records
    again gives the same table, so a batch replayed after a failure completes it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._posts = VersionedTable(spark, os.path.join(path, "posts"), STATE_COLUMNS, id_day)
        self._dead = VersionedTable(spark, os.path.join(path, "deleted"), "id bigint", id_day)

    def state(self) -> DataFrame:
        return self._posts.read()

    def tombstones(self) -> DataFrame:
        return self._dead.read()

    def table(self) -> DataFrame:
        return current_posts(self.state(), self.tombstones())

    def merge(self, records: DataFrame) -> None:
        """Upsert a batch of stream records: latest delivery wins per id, and ids of
        deletion notices join the tombstones (applied on read, so a notice that
        arrives before its post still removes it)."""
        self._posts.update(latest_rows(deliveries(records)), lambda old, new: latest_rows(old.unionByName(new)))
        self._dead.update(deleted_ids(records), lambda old, new: old.unionByName(new).distinct())
