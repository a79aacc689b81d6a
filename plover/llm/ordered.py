"""Sorted sweeps over tables of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.session import cut_lineage


def in_chunks(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with ``chunk``: consecutive numbers of about equal stretches of the order by ``keys``.

    A sweep then runs as a window inside each chunk, and what it carries over a chunk's
    edge is one row per chunk.  Add a unique key last, so that equal keys can be split.
    """
    return cut_lineage(df.repartitionByRange(*keys).withColumn("chunk", F.spark_partition_id()))
