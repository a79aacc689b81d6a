"""How many authors posted in any range of hours, answered from small stored summaries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plover.functions.records import epoch_ms, hour_of_epoch_ms
from plover.operators.store import VersionedTable
from plover.session import new_folder
from plover.sources import tables

# 2**16 registers: a union's standard error is 0.4 %, and a summary takes 64 KB at most.
PRECISION = 16


class AuthorReach:
    """One sketch of the distinct authors per hour, saved under ``path``.

    Sketches can be merged, so a range of hours needs theirs alone, and an author active in several hours counts once.
    New posts change their own hours' sketches; posts that were added before change nothing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._hours = VersionedTable(spark, path, "hour timestamp, authors binary",
                                     lambda: F.floor(F.unix_seconds("hour") / 86_400).cast("int"))

    def add(self, posts: DataFrame) -> None:
        ms = epoch_ms()
        new = posts.where("id is not null and user.id is not null").where(ms.isNotNull()).groupBy(hour_of_epoch_ms(ms).alias("hour")).agg(
            F.hll_sketch_agg("user.id", PRECISION).alias("authors"))
        self._hours.update(new, lambda old, rows: old.unionByName(rows).groupBy("hour").agg(F.hll_union_agg("authors").alias("authors")))

    def ranges(self) -> DataFrame:
        """``first_hour, last_hour, n_authors_est`` for every two hours with posts, an hour with itself included."""
        summaries = self._hours.read()
        hours = [r.s for r in summaries.select(F.unix_seconds("hour").alias("s")).collect()]  # one number per hour of the stream
        earlier = F.filter(F.lit(hours).cast("array<bigint>"), lambda s: s <= F.unix_seconds("hour"))
        begun = summaries.select(F.explode(earlier).alias("s"), F.col("hour").alias("last_hour"), "authors").select(
            F.timestamp_seconds("s").alias("first_hour"), "last_hour", "authors")
        # From each first hour on, every further hour is merged into the union so far.
        so_far = Window.partitionBy("first_hour").orderBy("last_hour").rowsBetween(Window.unboundedPreceding, 0)
        return begun.select("first_hour", "last_hour", F.hll_sketch_estimate(F.hll_union_agg("authors").over(so_far)).alias("n_authors_est"))


def author_reach_ranges(posts: DataFrame, path: str) -> DataFrame:
    reach = AuthorReach(posts.sparkSession, path)
    reach.add(posts)
    return reach.ranges()


def author_reach_ranges_from(spark: SparkSession, folder: str) -> DataFrame:
    return author_reach_ranges(tables.stream_posts(spark, folder), new_folder(spark, "author-reach"))
