"""MinHash signatures and LSH band keys, computed with built-in expressions.

A text's shingles (word n-grams) are hashed with ``num_bands * rows``
seeded 64-bit hashes; each signature entry is the smallest hash over the
shingles.  Signature entries are grouped into bands and each band is hashed
into one key.  Two texts with Jaccard similarity ``s`` share at least one
band key with probability ``1 - (1 - s**rows)**num_bands``.

The signature is a ``min`` aggregation over exploded shingles: plain
generated code, and the partial aggregation runs in the task that exploded
the post, so only one signature row per post is shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def band_keys(docs: DataFrame, id_col: str, shingle_col: str, num_bands: int = 10,
              rows: int = 6) -> DataFrame:
    """``id, band, key``: one LSH key per band of each document's MinHash signature."""
    k = num_bands * rows
    sh = docs.select(F.col(id_col).alias("id"), F.explode(shingle_col).alias("s"))
    sig = sh.groupBy("id").agg(*[F.min(F.xxhash64(F.lit(i), F.col("s"))).alias(f"h{i}") for i in range(k)])
    keys = F.array(*[F.xxhash64(F.lit(b), *[F.col(f"h{b * rows + j}") for j in range(rows)])
                     for b in range(num_bands)])
    return sig.select("id", F.posexplode(keys).alias("band", "key"))
