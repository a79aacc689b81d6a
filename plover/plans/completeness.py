"""How complete the stream is: posts delivered and posts withheld by its rate limit, hour by hour."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plover.functions.records import epoch_ms, hour_of_epoch_ms
from plover.operators.dedup import latest_delivery
from plover.plans.posts import DISTINCT_POSTS_CTE
from plover.sources import tables


def _rise(track, before):
    """Posts withheld since the notice before; the count starts again with each new connection."""
    return F.when(track >= before, track - before).otherwise(track)


def withheld_by_hour(posts: DataFrame) -> DataFrame:
    """``hour, n_withheld`` from the rate-limit notices, which report a running count.

    Notices are compared within their hour.  Only one row per hour, with the hour's first and last count, is
    put in order over the whole time, so no task sorts all notices.
    """
    notices = (posts.select(epoch_ms("limit.timestamp_ms").alias("ms"), F.col("limit.track").alias("track"))
               .where("ms is not null and track is not null").distinct()
               .withColumn("hour", hour_of_epoch_ms(F.col("ms"))))
    before = F.lag("track").over(Window.partitionBy("hour").orderBy("ms", "track"))
    at = F.struct("ms", "track")
    hours = (notices.withColumn("rise", F.when(before.isNotNull(), _rise(F.col("track"), before)).otherwise(0))
             .groupBy("hour").agg(F.sum("rise").alias("later"), F.min(at)["track"].alias("first"), F.max(at)["track"].alias("last")))
    return hours.select("hour", (F.col("later") + _rise(F.col("first"), F.lag("last").over(Window.orderBy("hour"))))
                        .cast("bigint").alias("n_withheld"))


def stream_completeness(posts: DataFrame) -> DataFrame:
    """Per UTC hour with posts or notices: distinct posts, posts withheld, and the share that was delivered."""
    delivered = (latest_delivery(posts, {"ms": epoch_ms()}).where("ms is not null")
                 .groupBy(hour_of_epoch_ms(F.col("ms")).alias("hour")).agg(F.count("*").alias("n_posts")))
    both = (delivered.join(withheld_by_hour(posts), "hour", "full")
            .select("hour", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_posts", "n_withheld")]))
    total = F.col("n_posts") + F.col("n_withheld")
    return both.withColumn("delivered_share", F.when(total != 0, F.col("n_posts") / total))


def stream_completeness_from(spark, folder):
    return stream_completeness(tables.stream_posts(spark, folder))


STREAM_COMPLETENESS_SQL = f"""
WITH {DISTINCT_POSTS_CTE},
p AS (SELECT TRY_CAST(timestamp_ms AS BIGINT) AS ms FROM dp),
ph AS (SELECT epoch_ms(ms - ms % 3600000) AS hour, count(*) AS n FROM p WHERE ms IS NOT NULL GROUP BY 1),
l AS (SELECT TRY_CAST("limit".timestamp_ms AS BIGINT) AS ms, "limit".track AS track FROM stream_posts),
r AS (SELECT ms, track, lag(track) OVER (ORDER BY ms, track) AS before FROM l WHERE ms IS NOT NULL AND track IS NOT NULL),
lh AS (SELECT epoch_ms(ms - ms % 3600000) AS hour,
              sum(CASE WHEN track >= before THEN track - before ELSE track END) AS n FROM r GROUP BY 1)
SELECT hour, coalesce(ph.n, 0) AS n_posts, CAST(coalesce(lh.n, 0) AS BIGINT) AS n_withheld,
       coalesce(ph.n, 0) / nullif(coalesce(ph.n, 0) + coalesce(lh.n, 0), 0) AS delivered_share
FROM ph FULL JOIN lh USING (hour)
"""
