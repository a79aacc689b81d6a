"""A daily report that stays current while late posts and deletion notices arrive.

Each run brings the records of one arrival date.  They are merged into a table of
known posts, the figures of the days they touch are worked out again, and what changed
is added to a log.  A day's newest log entry is its figure in the report.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions.records import day_of_epoch_ms, epoch_ms
from plover.operators.state import id_day
from plover.operators.store import VersionedTable
from plover.session import new_folder
from plover.sources import tables

_POSTS = ("id bigint, latest struct<received_at: timestamp, retweet_count: bigint, favorite_count: bigint, user_id: bigint, day: date>, "
          "deleted boolean, days array<date>")
_REVISIONS = "run_date date, day date, n_posts bigint, n_authors bigint"


def _known(records: DataFrame) -> DataFrame:
    """Deliveries and deletion notices in the shape of the table of known posts."""
    day = day_of_epoch_ms(epoch_ms())
    latest = F.struct("received_at", "retweet_count", "favorite_count", F.col("user.id").alias("user_id"), day.alias("day"))
    posts = records.where("id is not null").select("id", latest.alias("latest"), F.lit(False).alias("deleted"), F.array_compact(F.array(day)).alias("days"))
    gone = records.select(F.col("delete.status.id").alias("id")).where("id is not null").select(
        "id", F.lit(None).cast(posts.schema["latest"].dataType).alias("latest"), F.lit(True).alias("deleted"),
        F.array().cast("array<date>").alias("days"))
    return _merged(posts.unionByName(gone))


def _merged(rows: DataFrame) -> DataFrame:
    """One row per id: its latest delivery, whether a notice names it, and every day it was ever reported under."""
    return rows.groupBy("id").agg(F.max("latest").alias("latest"), F.bool_or("deleted").alias("deleted"),
                                  F.array_distinct(F.flatten(F.collect_set("days"))).alias("days"))


class DailyReport:
    """Posts and authors per day of posting, saved under ``path`` and revised run by run.

    Runs go in date order.  A run that stopped half-way is completed by running its date again; otherwise running a
    date again changes nothing.  Records that turn up later for an earlier date count for the newest run.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._posts = VersionedTable(spark, f"{path}/posts", _POSTS, id_day)
        self._log = VersionedTable(spark, f"{path}/revisions", _REVISIONS, lambda: F.lit(0))

    def revisions(self) -> DataFrame:
        """Every change of a day's figures, and the run that made it."""
        return self._log.read()

    def figures(self) -> DataFrame:
        """The report as it stands: ``day, n_posts, n_authors``."""
        newest = self.revisions().groupBy("day").agg(F.max_by(F.struct("n_posts", "n_authors"), "run_date").alias("now"))
        return newest.select("day", "now.*")

    def run(self, records: DataFrame, run_date: date) -> None:
        """Take in the ``records`` that arrived on ``run_date``."""
        batch = _known(records).persist()
        try:
            self._revise(batch, run_date)
        finally:
            batch.unpersist()

    def _revise(self, batch: DataFrame, run_date: date) -> None:
        self._posts.update(batch, lambda old, new: _merged(old.unionByName(new)))
        # A later delivery can move a post to another day, so all days it ever had are worked out again.
        touched = self._posts.read(beside=batch).join(batch.select("id"), "id", "left_semi").select(F.explode("days").alias("day")).distinct()
        days = [r.day for r in touched.collect()]  # as many as the days that one date's arrivals belong to
        if not days:
            return
        current = self._posts.read().where(F.col("latest.day").isin(days) & ~F.col("deleted")).groupBy(F.col("latest.day").alias("day")).agg(
            F.count("*").alias("n_posts"), F.countDistinct("latest.user_id").alias("n_authors"))
        before = self.figures().select("day", F.col("n_posts").alias("old_posts"), F.col("n_authors").alias("old_authors"))
        found = touched.sparkSession.createDataFrame([(d,) for d in days], "day date").join(current, "day", "left").na.fill(0).join(before, "day", "left")
        changed = found.where("not (n_posts <=> coalesce(old_posts, 0) and n_authors <=> coalesce(old_authors, 0))")
        newest = self.revisions().agg(F.max("run_date")).first()[0]
        self._log.update(changed.select(F.lit(max(run_date, newest or run_date)).alias("run_date"), "day", "n_posts", "n_authors"),
                         lambda old, new: old.join(new, ["run_date", "day"], "left_anti").unionByName(new))


def daily_report_revisions(posts: DataFrame, path: str) -> DataFrame:
    """Run the report for every arrival date of ``posts`` in order; returns the log of revisions."""
    spark, arrivals = posts.sparkSession, new_folder(posts.sparkSession, "daily-arrivals")
    report = DailyReport(spark, path)
    # Dealt by arrival date once, so that a run reads its own date and only what the report needs.
    needed = posts.select(
        day_of_epoch_ms(F.unix_millis("received_at")).alias("run_date"), "id", "received_at", "timestamp_ms", "retweet_count",
        "favorite_count", F.struct("user.id").alias("user"), F.struct(F.struct("delete.status.id").alias("status")).alias("delete"))
    needed.write.partitionBy("run_date").parquet(arrivals)
    dealt = spark.read.schema(needed.schema).parquet(arrivals)
    for (run_date,) in sorted(dealt.select("run_date").distinct().collect()):
        report.run(dealt.where(F.col("run_date") == F.lit(run_date)), run_date)
    return report.revisions()


def daily_report_revisions_from(spark: SparkSession, folder: str) -> DataFrame:
    return daily_report_revisions(tables.stream_posts(spark, folder), new_folder(spark, "daily-report"))


# Every run's report computed afresh from all rows known by then, and the days that differ from the run before.
DAILY_REPORT_REVISIONS_SQL = """
WITH runs AS (SELECT DISTINCT received_at::DATE AS run_date FROM stream_posts),
known AS (SELECT run_date, p.* FROM runs JOIN stream_posts p ON p.received_at::DATE <= run_date),
gone AS (SELECT DISTINCT run_date, "delete".status.id AS id FROM known WHERE "delete".status.id IS NOT NULL),
latest AS (
  SELECT run_date, id, "user".id AS user_id, epoch_ms(TRY_CAST(timestamp_ms AS BIGINT))::DATE AS day FROM known WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_date, id ORDER BY received_at DESC, retweet_count DESC NULLS LAST, favorite_count DESC NULLS LAST) = 1),
figures AS (SELECT run_date, day, count(*) AS n_posts, count(DISTINCT user_id) AS n_authors
            FROM latest ANTI JOIN gone USING (run_date, id) WHERE day IS NOT NULL GROUP BY ALL),
every AS (SELECT run_date, day, coalesce(n_posts, 0) AS n_posts, coalesce(n_authors, 0) AS n_authors
          FROM runs CROSS JOIN (SELECT DISTINCT day FROM figures) LEFT JOIN figures USING (run_date, day))
SELECT run_date, day, n_posts, n_authors FROM every WINDOW days AS (PARTITION BY day ORDER BY run_date)
QUALIFY (n_posts, n_authors) <> (coalesce(lag(n_posts) OVER days, 0), coalesce(lag(n_authors) OVER days, 0))
"""
