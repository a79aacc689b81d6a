"""Exact arithmetic helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def share_pct(n: Column, total: Column) -> Column:
    """Percentage of ``total``, rounded half up to one decimal, in integer arithmetic.

    floor((2000 * n + T) / (2 * T)) / 10; null when the total is 0.
    """
    num = F.lit(2000) * n + total
    den = F.lit(2) * total
    whole = ((num - F.pmod(num, den)) / den).cast("bigint")
    return F.when(total != 0, whole.cast("double") / F.lit(10.0))
