"""Jobs over the raw JSON-lines feed: typed scan, quarantine, inferred scan."""

from pyspark.sql import DataFrame, SparkSession

from plover.session import new_folder
from plover.sources import feed, tables


def json_scan(lines: DataFrame) -> DataFrame:
    """Every non-blank feed line as one typed record (declared schema); see ``sources.feed``."""
    return feed.json_scan(lines)


def json_quarantine(lines: DataFrame) -> DataFrame:
    """Feed lines that are not one JSON object, with their file and line number."""
    return feed.json_quarantine(lines)


def save_quarantine(lines: DataFrame, path: str) -> DataFrame:
    """Write the quarantined lines to their own Parquet table and return that table."""
    json_quarantine(lines).write.mode("overwrite").parquet(path)
    return lines.sparkSession.read.parquet(path)


def json_scan_from(spark: SparkSession, folder: str) -> DataFrame:
    return json_scan(tables.feed_lines(spark, folder))


def json_quarantine_from(spark: SparkSession, folder: str) -> DataFrame:
    return save_quarantine(tables.feed_lines(spark, folder), new_folder(spark, "quarantine"))


def json_scan_inferred_from(spark: SparkSession, folder: str) -> DataFrame:
    return feed.json_scan_inferred(tables.feed_lines(spark, folder), new_folder(spark, "feed-text"))

