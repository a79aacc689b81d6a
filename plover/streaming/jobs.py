"""Streaming ingest, post state, hashtag ranking and windowed hashtag counts."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plover.functions.records import event_time, full_text
from plover.operators.state import PostStateTable
from plover.operators.store import VersionedTable
from plover.schema import STREAM_SCHEMA
from plover.session import session_with

LANDED_POSTS = ("id", "received_at", "event_time", "user_id", "lang", "full_text", "hashtags",
                "retweet_count", "favorite_count")

STATE_PARTITIONS = 32


def read_records(spark: SparkSession, source_dir: str, files_per_batch: int = 1,
                 state_partitions: int | None = None) -> DataFrame:
    """Stream of records from the Parquet files landing in ``source_dir``, oldest file first.

    For running counts, give ``state_partitions``, such as ``STATE_PARTITIONS``: the state has a row per counted key,
    however many records there are, and every task reports on each part of it to the driver.  Without it, the state has
    as many parts as the session has shuffle partitions, and those reports grow with their square.
    """
    if state_partitions:
        spark = session_with(spark, {"spark.sql.shuffle.partitions": str(state_partitions)})
    return (spark.readStream.schema(STREAM_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def _trigger(writer, once: bool, interval: str):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)


def _typed(records: DataFrame, *others: str) -> DataFrame:
    """The columns of landed posts, and ``others``."""
    return records.select(
        "id", "received_at", event_time().alias("event_time"), F.col("user.id").alias("user_id"),
        "lang", full_text().alias("full_text"),
        F.coalesce(F.col("entities.hashtags.text"), F.array().cast("array<string>")).alias("hashtags"),
        "retweet_count", "favorite_count", *others)


def landed_posts(records: DataFrame) -> DataFrame:
    """Typed post rows of a batch of records (notices excluded)."""
    return _typed(records.where(F.col("id").isNotNull()))


def notices(records: DataFrame) -> DataFrame:
    """Delete and limit notices (rows without a post id) of a batch of records."""
    return records.where(F.col("id").isNull()).select("received_at", "delete", "limit")


def start_ingest(records: DataFrame, out_dir: str, checkpoint_dir: str,
                 once: bool = False, interval: str = "1 minute") -> StreamingQuery:
    """Land posts in ``out_dir/posts`` and notices in ``out_dir/notices``.

    Each batch goes to a folder named by its batch id, written in overwrite
    mode: a batch replayed after a crash rewrites the same folder, so rows are
    never doubled, and the checkpoint makes sure none is skipped.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.where(F.col("id").isNotNull()).select(*LANDED_POSTS).write.mode("overwrite").parquet(
            os.path.join(out_dir, "posts", f"batch={batch_id}"))
        notices(batch).write.mode("overwrite").parquet(
            os.path.join(out_dir, "notices", f"batch={batch_id}"))
        batch.unpersist()

    # Selected in the stream, so that a batch reads and keeps no other columns.
    writer = _typed(records, "delete", "limit").writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, once, interval).start()


def read_landed_posts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The landed post table written by ``start_ingest``."""
    return spark.read.parquet(os.path.join(out_dir, "posts")).select(*LANDED_POSTS)


def start_post_state(records: DataFrame, table: PostStateTable, checkpoint_dir: str,
                     once: bool = False, interval: str = "1 minute") -> StreamingQuery:
    """Upsert every batch into the post-state table (latest delivery wins, deletion
    notices remove posts, also for posts that arrive after their notice)."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        table.merge(batch)
        batch.unpersist()

    # Selected in the stream, so that a batch reads and keeps no other columns.
    needed = records.select("id", "received_at", "timestamp_ms", "retweet_count", "favorite_count",
                            F.struct("user.id").alias("user"), F.struct(F.struct("delete.status.id").alias("status")).alias("delete"))
    writer = needed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, once, interval).start()


class KeyedTable:
    """Rows keyed by some columns; an upsert replaces rows by key in the parts it touches.

    Replaying a batch gives the same table, so a restart never doubles anything.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: str, part_of):
        self._keys = keys
        self._table = VersionedTable(spark, path, schema, part_of)

    def read(self) -> DataFrame:
        return self._table.read()

    def upsert(self, rows: DataFrame) -> None:
        self._table.update(rows, lambda old, new: old.join(new.select(*self._keys), self._keys, "left_anti").unionByName(new))


def hashtag_ranking_table(spark: SparkSession, path: str, buckets: int = 64) -> KeyedTable:
    """Ranking table keyed by hashtag, spread over ``buckets`` hash partitions."""
    return KeyedTable(spark, path, ["hashtag"], "hashtag string, n bigint",
                      lambda: F.pmod(F.xxhash64("hashtag"), F.lit(buckets)).cast("int"))


def windowed_counts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Windowed tag counts keyed by (window_start, tag), partitioned by window hour,
    so a batch rewrites only the hours still open under the watermark."""
    return KeyedTable(spark, path, ["window_start", "tag"], "window_start timestamp, tag string, n bigint",
                      lambda: F.floor(F.unix_seconds("window_start") / F.lit(3600)).cast("int"))


def hashtag_counts_stream(records: DataFrame) -> DataFrame:
    """Running occurrences per exact hashtag (kept in the streaming state store)."""
    return (records.select(F.explode(F.col("entities.hashtags.text")).alias("hashtag"))
            .where(F.col("hashtag").isNotNull())
            .groupBy("hashtag").agg(F.count(F.lit(1)).alias("n")))


def start_hashtag_ranking(records: DataFrame, table: KeyedTable, checkpoint_dir: str,
                          once: bool = False, interval: str = "1 minute") -> StreamingQuery:
    """Keep the hashtag ranking table current: each batch upserts the tags it changed."""
    writer = (hashtag_counts_stream(records).writeStream.outputMode("update")
              .foreachBatch(lambda df, bid: table.upsert(df))
              .option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, once, interval).start()


def windowed_hashtag_counts_stream(records: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Lower-cased hashtag occurrences of posts per hour of event time, with an
    event-time watermark of ``delay``: records later than that are dropped."""
    posts = records.where(F.col("id").isNotNull()).select(
        event_time().alias("event_time"), F.explode(F.col("entities.hashtags.text")).alias("t"))
    return (posts.where(F.col("t").isNotNull() & F.col("event_time").isNotNull())
            .withWatermark("event_time", delay)
            .groupBy(F.window("event_time", "1 hour").alias("w"), F.lower("t").alias("tag"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), "tag", "n"))


def start_windowed_hashtags(records: DataFrame, table: KeyedTable, checkpoint_dir: str,
                            delay: str = "2 hours", once: bool = False,
                            interval: str = "1 minute") -> StreamingQuery:
    """Upsert windowed counts as they change; a window stops changing once the
    watermark passes its end, and late records never reopen it."""
    writer = (windowed_hashtag_counts_stream(records, delay).writeStream.outputMode("update")
              .foreachBatch(lambda df, bid: table.upsert(df))
              .option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, once, interval).start()


def start_final_windows(records: DataFrame, out_dir: str, checkpoint_dir: str, delay: str = "2 hours",
                        once: bool = False, interval: str = "1 minute") -> StreamingQuery:
    """Append each (hour, tag) count to Parquet files under ``out_dir`` exactly once,
    when the watermark passes the end of its hour (the file sink's log makes
    the output exactly-once across restarts)."""
    writer = (windowed_hashtag_counts_stream(records, delay).writeStream.outputMode("append")
              .format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, once, interval).start()


_WINDOWS = "window_start timestamp, tag string, n bigint"


def close_windows(table: KeyedTable, out_dir: str, last_dir: str) -> None:
    """When the stream has ended, write the windows that never became final to ``last_dir``, with their running counts.

    If the stream goes on after all, close it again at its next end; until then ``final_windows`` prefers what it emitted.
    """
    running = table.read()
    finals = running.sparkSession.read.schema(_WINDOWS).parquet(out_dir)
    running.join(finals.select("window_start").distinct(), "window_start", "left_anti").write.mode("overwrite").parquet(last_dir)


def final_windows(spark: SparkSession, out_dir: str, last_dir: str) -> DataFrame:
    """Every final window once: those that the watermark closed, and those open at the end of the stream."""
    finals, last = (spark.read.schema(_WINDOWS).parquet(d) for d in (out_dir, last_dir))
    return finals.unionByName(last.join(finals.select("window_start").distinct(), "window_start", "left_anti"))


# The landed post table in SQL: one row per post delivery of the stream.
LANDED_POSTS_SQL = """
SELECT id, received_at, epoch_ms(TRY_CAST(timestamp_ms AS BIGINT)) AS event_time, "user".id AS user_id,
       lang, coalesce(extended_tweet.full_text, "text") AS full_text,
       coalesce([h."text" FOR h IN entities.hashtags], []) AS hashtags, retweet_count, favorite_count
FROM stream_posts WHERE id IS NOT NULL
"""
