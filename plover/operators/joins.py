"""Join helpers: size-checked broadcast and existence flags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count of a dimension table that is shipped whole to every task.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it; otherwise leave the join
    to a shuffle.  Use on dimension tables (places, terms), whose count is cheap."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def with_exists_flag(df: DataFrame, key: str, other: DataFrame, other_key: str,
                     flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``other`` has a row whose ``other_key`` equals ``key``.

    ``other`` is first cut down to the keys that ``df`` asks about (a semi
    join) and made distinct, so the final left join never multiplies rows.
    """
    asked = df.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    found = (other.select(F.col(other_key).alias("_k"))
             .join(asked, "_k", "left_semi").distinct()
             .withColumn("_found", F.lit(True)))
    return (df.join(found, df[key] == found["_k"], "left")
            .withColumn(flag, F.coalesce(F.col("_found"), F.lit(False)))
            .drop("_k", "_found"))
