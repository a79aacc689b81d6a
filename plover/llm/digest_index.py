"""Exact deduplication against a stored index of text digests.

The index holds one row per distinct text: its digest and the id of the document
that stays.  It is bucketed and sorted by digest, so new documents meet it in a
sort-merge anti-join that moves only the new side, and the unseen digests are
appended.  What a load costs besides reading the index grows with the load alone.

Texts are equal when they are the same after every run of blanks, tabs and line
breaks has become one space; a null text counts as empty.  Adding the same
documents again, for example after a crash, gives the same answer.
"""

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.session import cut_lineage

_SPACES = r"[\x20\x09-\x0D]+"
_PARTS = 256  # a text's copies are counted in so many groups before they meet


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with every run of white space as one space, as 32 bytes."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), _SPACES, " "), 256))


class DigestIndex:
    """The index stored under ``path``; ``buckets`` counts only when it is first made.

    Choose ``buckets`` so that one holds a few hundred MB when the index is full (48 bytes a text).
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark, self._table = spark, f"text_digests_{uuid.uuid4().hex}"
        try:
            self.buckets = spark.read.schema("buckets int").parquet(f"{path}/layout").first()[0]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            spark.createDataFrame([(self.buckets,)], "buckets int").coalesce(1).write.parquet(f"{path}/layout")
        spark.sql(f"CREATE TABLE {self._table} (digest BINARY, doc_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{path}/digests'")

    def read(self) -> DataFrame:
        """``digest, doc_id`` of every known text."""
        return self.spark.table(self._table)

    def add(self, docs: DataFrame) -> DataFrame:
        """Add the texts of ``docs`` (``doc_id, text``) and tell for each row which document stays.

        Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per row of ``docs``.  A text keeps the
        document it was first added with; within one load that is the smallest id, and null only if no copy has an
        id.  ``group_size`` counts the load's rows with that text.  Of rows that repeat an id and a text, one is kept.
        """
        rows = cut_lineage(docs.select(F.col("doc_id").cast("long"), text_digest(F.col("text")).alias("digest"))
                           .withColumn("row", F.monotonically_increasing_id())
                           .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(_PARTS))))
        first = F.min(F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "row")).alias("first")
        parts = rows.groupBy("digest", "part").agg(first, F.count("*").alias("n"))
        texts = parts.groupBy("digest").agg(F.min("first").alias("first"),
                                            F.sum("n").alias("group_size"))
        unseen = texts.join(self.read().hint("merge"), "digest", "left_anti")
        unseen.select("digest", "first.doc_id").repartition(self.buckets, "digest").write.insertInto(self._table)

        known = texts.select("digest", "group_size").join(self.read().withColumnRenamed("doc_id", "keep_id").hint("merge"), "digest")
        # Each part of a text's copies gets the answer once, so the last join has no hot key.
        answers = parts.select("digest", "part", "first.row").withColumnRenamed("row", "first_row").join(known, "digest")
        return rows.join(answers, ["digest", "part"]).select(
            "doc_id", "keep_id", "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("row") == F.col("first_row"))).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"))
