"""Read the stored tables of a dataset folder.

A dataset folder holds one Parquet file (or folder) per table, named
``<table>.parquet``: ``stream_posts``, ``feed_lines``, ``accounts``,
``places``, ``track_terms`` and ``post_labels``.
"""

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; Parquet gives column pruning and filter push-down for free."""
    return spark.read.parquet(table_path(folder, name))


def stream_posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stream_posts")


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_lines")


def accounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "accounts")


def places(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "places")


def track_terms(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "track_terms")


def post_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "post_labels")


def literal_table(spark: SparkSession, rows, schema: str) -> DataFrame:
    """A small table from literal rows, e.g. a hand-kept lookup list."""
    return spark.createDataFrame(list(rows), schema)
