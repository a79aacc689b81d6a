"""Save results as JSON lines and read them back.

A saved ranking is one JSON-lines file per result folder, in the ranking's
order, so that a reader sees the same rows in the same order.  Saving again
to the same folder replaces the earlier result.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_BUFFER = 1 << 22


def write_result(df: DataFrame, path: str, order_by: list[Column] | None = None,
                 single_file: bool = True) -> None:
    """Save ``df`` as JSON lines under ``path``, replacing any earlier result.

    The rows are sorted by ranges in parallel, and each range is written to a file of
    its own.  With ``single_file`` these files are then joined into one, byte by byte
    in their order: no task sorts or holds the whole result, and only one buffer of it
    is in memory at a time.  Every column is written, nulls included.
    """
    ordered = df.orderBy(*order_by) if order_by else df
    if not single_file:
        ordered.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
        return
    parts = f"{path.rstrip('/')}-parts-{uuid.uuid4().hex}"
    ordered.write.option("ignoreNullFields", "false").json(parts)
    _replace_by_joined(df.sparkSession, parts, path)


def _replace_by_joined(spark: SparkSession, parts: str, path: str) -> None:
    """Make the files of ``parts``, in the order of their names, the one file of ``path``, and remove ``parts``."""
    hadoop, conf = spark._jvm.org.apache.hadoop, spark._jsc.hadoopConfiguration()

    def place(*names: str):
        return hadoop.fs.Path("/".join(names))

    files = place(parts).getFileSystem(conf)

    def data_files(folder: str) -> list[str]:
        return sorted(f.getPath().getName() for f in files.listStatus(place(folder)) if f.getPath().getName().startswith("part-"))

    joined = place(parts, "joined.json")
    out = files.create(joined)
    try:
        for name in data_files(parts):
            part = files.open(place(parts, name))
            try:
                hadoop.io.IOUtils.copyBytes(part, out, _BUFFER, False)
            finally:
                part.close()
    finally:
        out.close()
    # Spark clears the earlier result and leaves one file, whose place the joined one takes.
    spark.createDataFrame([("",)], "value string").coalesce(1).write.mode("overwrite").text(path)
    for name in data_files(path):
        files.delete(place(path, name), False)
    if not files.rename(joined, place(path, "part-00000.json")):
        raise OSError(f"could not move the joined file {joined} to {path}")
    files.delete(place(parts), True)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` with their 1-based position.

    A distributed line numbering: each partition counts its rows, a prefix sum
    over those per-partition counts (one row per partition) gives each
    partition's offset, and rows add their index within the partition.  Line
    positions follow the file splits, which for one file are in byte order.
    """
    lines = (spark.read.text(path)
             .withColumn("_part", F.spark_partition_id())
             .withColumn("_mid", F.monotonically_increasing_id()))
    within = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    lines = lines.withColumn("_idx", within)
    counts = lines.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_part",
        (F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    # One row per input partition: its size is bounded by the partition count.
    numbered = lines.join(F.broadcast(offsets), "_part")
    return numbered.select(
        (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_idx") + F.lit(1)).alias("line_no"),
        F.col("value").alias("line"))
