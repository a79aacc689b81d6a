"""Collapse repeated deliveries of a post to its latest delivery.

The stream delivers a post again when its counters change and sometimes
repeats a delivery verbatim.  "Latest" means the greatest ``received_at``;
ties go to the larger ``retweet_count``, then the larger ``favorite_count``
(a null count loses to any number).

The collapse is a single ``groupBy(id)`` whose aggregate is the maximum of a
struct ordered by those three fields, so each map task already keeps one row
per id before the shuffle.  Only the columns a caller asks for travel in the
struct, which keeps the shuffle narrow.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ORDER = ("received_at", "retweet_count", "favorite_count")


def latest_delivery(posts: DataFrame, columns: dict[str, Column | str]) -> DataFrame:
    """One row per non-null ``id``: ``id`` plus ``columns`` taken from its latest delivery.

    ``columns`` maps output names to expressions evaluated on the delivery.
    The ordering fields are available as ``received_at``, ``retweet_count``
    and ``favorite_count`` whether or not they are requested.
    """
    wanted = {k: (F.col(v) if isinstance(v, str) else v) for k, v in columns.items()}
    payload = [F.col(c).alias(f"_o{i}") for i, c in enumerate(_ORDER)]
    payload += [expr.alias(name) for name, expr in wanted.items() if name not in _ORDER]
    best = (posts.where(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.max(F.struct(*payload)).alias("_d")))
    out = [F.col("id")]
    for name in wanted:
        if name in _ORDER:
            out.append(F.col(f"_d._o{_ORDER.index(name)}").alias(name))
        else:
            out.append(F.col(f"_d.{name}").alias(name))
    return best.select(*out)
