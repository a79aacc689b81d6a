"""Naming tables for SQL, and saving results: round trip and overwrite."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.plans.saved_analyses import country_mentions, hashtag_frequency, posts_by_country
from plover.session import new_folder
from plover.sources import tables
from plover.sources.sinks import read_numbered_lines, write_result

# The language count written as SQL text against a registered name.
LANGUAGE_COUNT_SQL_TEXT = """
SELECT lang, count(*) AS n FROM {name} WHERE lang IS NOT NULL GROUP BY lang ORDER BY n DESC, lang
"""

# Mentions of each country as they were once counted and typed in by hand.
TYPED_COUNTRY_NUMBERS = (("india", "2"), ("italy", "80"), ("japan", "9"), ("usa", "13"), ("france", "6"), ("china", "76"))

COUNTRY_NUMBERS_CHECK_SQL_TEXT = """
SELECT country, number, coalesce(n, 0) AS n, coalesce(n, 0) - CAST(number AS BIGINT) AS difference
FROM country_numbers LEFT JOIN {counts} USING (country)
"""


def register_posts(posts: DataFrame, name: str = "posts") -> None:
    """Register the stream records under ``name`` for SQL text."""
    posts.createOrReplaceTempView(name)


def sql_view(posts: DataFrame, name: str = "posts") -> DataFrame:
    """Answer the language count from SQL text against the registered name."""
    register_posts(posts, name)
    return posts.sparkSession.sql(LANGUAGE_COUNT_SQL_TEXT.format(name=name))


def register_country_numbers(spark: SparkSession) -> None:
    """Name the typed numbers ``country_numbers`` (``country, number``, both text) for SQL text."""
    tables.literal_table(spark, TYPED_COUNTRY_NUMBERS, "country string, number string").createOrReplaceTempView("country_numbers")


def country_numbers_check(posts: DataFrame) -> DataFrame:
    """The typed country numbers beside the counts that the posts give."""
    register_country_numbers(posts.sparkSession)
    return posts.sparkSession.sql(COUNTRY_NUMBERS_CHECK_SQL_TEXT, counts=country_mentions(posts))


def write_result_roundtrip(posts: DataFrame, path: str) -> DataFrame:
    """Save the whole hashtag ranking as one ordered JSON-lines file and read it back.

    Returns ``(line_no, hashtag, n)`` parsed from the file's lines.
    """
    ranking = hashtag_frequency(posts)
    write_result(ranking, path, order_by=[F.col("n").desc(), F.col("hashtag")])
    lines = read_numbered_lines(posts.sparkSession, path)
    rec = F.from_json("line", "hashtag string, n bigint")
    return lines.select("line_no", rec["hashtag"].alias("hashtag"), rec["n"].alias("n"))


def overwrite_result(posts: DataFrame, path: str,
                     cutoff: datetime = datetime(2026, 3, 5, tzinfo=timezone.utc)) -> DataFrame:
    """Save the country ranking of the records before ``cutoff``, then of all records,
    to the same folder, and read the folder back."""
    early = posts.where(F.col("received_at") < F.lit(cutoff))
    order = [F.col("n").desc(), F.col("country_code")]
    write_result(posts_by_country(early), path, order_by=order)
    write_result(posts_by_country(posts), path, order_by=order)
    return posts.sparkSession.read.schema("country_code string, n bigint").json(path)


def sql_view_from(spark: SparkSession, folder: str) -> DataFrame:
    return sql_view(tables.stream_posts(spark, folder))


def country_numbers_check_from(spark: SparkSession, folder: str) -> DataFrame:
    return country_numbers_check(tables.stream_posts(spark, folder))


def write_result_roundtrip_from(spark: SparkSession, folder: str) -> DataFrame:
    return write_result_roundtrip(tables.stream_posts(spark, folder), new_folder(spark, "roundtrip"))


def overwrite_result_from(spark: SparkSession, folder: str) -> DataFrame:
    return overwrite_result(tables.stream_posts(spark, folder), new_folder(spark, "overwrite"))
