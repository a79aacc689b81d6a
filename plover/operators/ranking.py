"""Rankings: count per key, ordered output, top-k, totals and top-k shares.

A ranking is a DataFrame ``(key, n)`` with ``n`` a bigint.  Counting is a
plain ``groupBy().count()`` so Spark does a partial (map-side) aggregation
before the shuffle; hot keys such as a dominant language are absorbed there.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plover.functions.numeric import share_pct


def count_by(df: DataFrame, key: Column | str, name: str, keep_null: bool = False) -> DataFrame:
    """Rows per value of ``key`` as ``(name, n)``; the null key is dropped unless asked for."""
    k = (F.col(key) if isinstance(key, str) else key).alias(name)
    out = df.select(k)
    if not keep_null:
        out = out.where(F.col(name).isNotNull())
    return out.groupBy(name).agg(F.count(F.lit(1)).alias("n"))


def by_count(ranking: DataFrame, key: str) -> DataFrame:
    """Saved order of a ranking: n descending, then key ascending (code point order)."""
    return ranking.orderBy(F.col("n").desc(), F.col(key).asc_nulls_first())


def top_k(ranking: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The first ``k`` rows in saved order; Spark plans this as a bounded top-k,
    never a full sort."""
    return by_count(ranking, key).limit(k)


def ranking_total(ranking: DataFrame) -> DataFrame:
    """One row ``n``: the sum of a ranking's counts, 0 for an empty ranking."""
    return ranking.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"))


def top_k_share(ranking: DataFrame, key: str, k: int = 10) -> DataFrame:
    """Top ``k`` rows with each row's percentage of those ``k`` rows (not of all rows).

    The window runs over at most ``k`` rows, so the single partition it needs
    is bounded by ``k``.
    """
    top = top_k(ranking, key, k)
    total = F.sum("n").over(Window.partitionBy())
    return (top.withColumn("share_pct", share_pct(F.col("n"), total))
            .select(key, "n", "share_pct")
            .orderBy(F.col("n").desc(), F.col(key).asc_nulls_first()))
