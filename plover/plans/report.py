"""The batch report: parse the feed once, run the ten saved analyses, save each.

The feed is parsed with the declared record schema and staged once as
Parquet, so the ten analyses read a columnar copy (with column pruning)
instead of re-parsing JSON ten times.  Each analysis is saved under its own
name as one ordered JSON-lines file, replacing any earlier result, and a
manifest of row counts, read back from the saved files, closes the run.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.plans import saved_analyses as sa
from plover.session import new_folder
from plover.sources import tables
from plover.sources.feed import feed_records, read_posts
from plover.sources.sinks import write_result
from plover.sources.tables import literal_table


def _ranked(key: str):
    return lambda: [F.col("n").desc(), F.col(key).asc()]


def _ascending(*keys: str):
    return lambda: [F.col(k).asc_nulls_first() for k in keys]


# Analysis name, its function over records, and the order of its saved file.
ANALYSES = (
    ("posts_by_country", sa.posts_by_country, _ranked("country_code")),
    ("verified_topic_authors", sa.verified_topic_authors, _ranked("screen_name")),
    ("hashtag_frequency", sa.hashtag_frequency, _ranked("hashtag")),
    ("topic_posts_by_country", sa.topic_posts_by_country, _ranked("country_code")),
    ("posts_by_minute", sa.posts_by_minute, _ascending("minute_of_day")),
    ("location_frequency", sa.location_frequency, _ranked("location")),
    ("geo_points", sa.geo_points, _ascending("id", "lon", "lat")),
    ("country_mentions", sa.country_mentions, _ascending()),
    ("top_leading_hashtags", sa.top_leading_hashtags, _ranked("hashtag")),
    ("language_frequency", sa.language_frequency, _ranked("lang")),
)


def run_report(records: DataFrame, out_dir: str) -> DataFrame:
    """Run and save the ten analyses under ``out_dir``; return the manifest.

    ``records`` has the stream record fields.  The manifest ``(analysis,
    n_rows, total)``, where ``total`` sums the result's counts, is saved as ``out_dir/_manifest`` and returned as read back.
    """
    spark = records.sparkSession
    staged = os.path.join(out_dir, "_records")
    records.write.mode("overwrite").parquet(staged)
    posts = spark.read.parquet(staged)
    counts = []
    for name, fn, order in ANALYSES:
        path = os.path.join(out_dir, name)
        write_result(fn(posts), path, order_by=order() or None, single_file=True)
        counts.append(spark.read.text(path).select(F.lit(name).alias("analysis"),
                                                   F.coalesce(F.get_json_object("value", "$.n").cast("bigint"), F.lit(1)).alias("n")))
    saved = counts[0]
    for c in counts[1:]:
        saved = saved.unionByName(c)
    names = literal_table(spark, [(n,) for n, _, _ in ANALYSES], "analysis string")
    manifest = (names.join(saved.groupBy("analysis").agg(F.count("n").alias("n_rows"), F.sum("n").alias("total")),
                           "analysis", "left")
                .select("analysis", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "total")]))
    mpath = os.path.join(out_dir, "_manifest")
    write_result(manifest, mpath, order_by=[F.col("analysis")])
    return spark.read.schema("analysis string, n_rows bigint, total bigint").json(mpath)


def report_batch(spark: SparkSession, feed_folder: str, out_dir: str) -> DataFrame:
    """Parse the feed lines of a dataset folder and run the report into ``out_dir``."""
    return run_report(feed_records(tables.feed_lines(spark, feed_folder)), out_dir).select("analysis", "n_rows")


def report_from_files(spark: SparkSession, files: str, out_dir: str) -> DataFrame:
    """Run the report over a folder of JSON-lines files."""
    return run_report(read_posts(spark, files), out_dir)


def report_batch_from(spark: SparkSession, folder: str) -> DataFrame:
    return report_batch(spark, folder, new_folder(spark, "report"))
