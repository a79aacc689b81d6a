"""Order-dependent values per key that stay parallel when one key is huge.

A window ``partitionBy(key).orderBy(ts)`` sends every row of a key to one
task.  When one account writes a third of all posts, that task does a third
of the job.  These operators cut each key's timeline into fixed time chunks:

1. inside a ``(key, chunk)`` partition a window computes the value over the
   rows seen so far in that chunk;
2. a per-``(key, chunk)`` summary (one row per non-empty chunk) is
   prefix-combined over earlier chunks of the key, a window over at most
   ``time span / chunk`` rows;
3. the carried value joins back on ``(key, chunk)``.

The result equals the single-window answer; the largest task holds one
chunk of one key instead of the whole key.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def _chunk(ts_ms: Column, chunk_ms: int) -> Column:
    return F.floor(ts_ms / F.lit(chunk_ms)).cast("bigint")


def running_max(df: DataFrame, key: str, ts_ms: str, order: list[str], value: Column,
                out: str, include_current: bool = True, chunk_ms: int = HOUR_MS) -> DataFrame:
    """Add ``out``: the max of ``value`` over the rows of the same ``key`` that come
    before this row (and the row itself when ``include_current``) in the order
    ``(ts_ms, *order)``.  ``ts_ms`` is a non-null bigint of milliseconds.

    Null values are ignored; struct values compare field by field, so a
    struct led by the ordering fields yields the latest such row.
    """
    tmp = df.withColumn("_chunk", _chunk(F.col(ts_ms), chunk_ms)).withColumn("_v", value)
    ordering = [F.col(ts_ms)] + [F.col(c) for c in order]
    upper = Window.currentRow if include_current else -1
    w_in = (Window.partitionBy(key, "_chunk").orderBy(*ordering)
            .rowsBetween(Window.unboundedPreceding, upper))
    tmp = tmp.withColumn("_within", F.max("_v").over(w_in))
    summary = tmp.groupBy(key, "_chunk").agg(F.max("_v").alias("_chunk_max"))
    w_prev = (Window.partitionBy(key).orderBy("_chunk")
              .rowsBetween(Window.unboundedPreceding, -1))
    carried = summary.select(key, "_chunk", F.max("_chunk_max").over(w_prev).alias("_carried"))
    joined = tmp.join(carried, [key, "_chunk"], "left")
    return (joined.withColumn(out, F.greatest(F.col("_within"), F.col("_carried")))
            .drop("_chunk", "_v", "_within", "_carried"))


def previous_in_order(df: DataFrame, key: str, ts_ms: str, order: list[str], payload: Column,
                      out: str, chunk_ms: int = HOUR_MS) -> DataFrame:
    """Add ``out``: ``payload`` of the previous row of the same key in the order
    ``(ts_ms, *order)``, null for the first row.  The order must be total."""
    tagged = F.struct(F.col(ts_ms).alias("_t"), *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      payload.alias("_p"))
    res = running_max(df, key, ts_ms, order, tagged, "_prev", include_current=False,
                      chunk_ms=chunk_ms)
    return res.withColumn(out, F.col("_prev._p")).drop("_prev")
