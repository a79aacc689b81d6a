"""Document fingerprints: 128-bit SimHash of whole texts, and a search by Hamming distance.

A text's terms are its pairs of neighbouring words.  Each term has a 128-bit
hash whose bits vote for or against the fingerprint's bits with the term's
weight, its number of letters up to 40, since long words are rare ones.  Two
counters share one number, so 64 sums hold all votes and a text is summed up
where its terms are made.  Equal texts have equal fingerprints.

The share of differing bits gives the angle between two texts' term vectors;
``likeness`` is its cosine, 1 for the same terms and about 0 for unrelated texts.

Null texts count as empty, and an empty text has the fingerprint of one empty
word.  Repeated rows stay repeated.  Where a ``doc_id`` repeats with different
texts, the next document's text is the smallest of them.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plover.llm.near_dedup import whole_text
from plover.llm.ordered import in_chunks
from plover.session import cut_lineage

BITS = 128
RADIUS = 10  # most texts with one changed word are within it; unrelated texts are about 45 bits apart
_LANES = 32
_FIRST_ID = -(1 << 63)  # sorts null ids first
_MASK = (1 << 32) + 1


def _half(name: str, n: int) -> Column:
    """64 fingerprint bits: a bit is set if more than half of all weight voted for it."""
    def bit(lane, high):
        votes = F.shiftrightunsigned(f"{name}{lane}", 32) if high else F.col(f"{name}{lane}").bitwiseAND((1 << 32) - 1)
        return F.when(votes * 2 > F.col("weight"), F.lit(1 << (lane + 32 * high) if lane + 32 * high < 63 else _FIRST_ID)) \
            .otherwise(F.lit(0))
    lanes = range(n)
    return reduce(lambda a, b: a.bitwiseOR(b), [bit(i, high).cast("long") for high in (0, 1) for i in lanes])


def fingerprint(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys``, the two halves ``hi`` and ``lo`` of the fingerprint, and ``n``, how many rows have these keys."""
    split = texts.select(*keys, F.split(text, r"\s+", -1).alias("words"))
    following = F.slice("words", 2, F.greatest(F.size("words"), F.lit(1)))
    terms = split.select(*keys, F.posexplode(F.arrays_zip(F.col("words").alias("word"), following.alias("next")))
                         .alias("pos", "term")).select(*keys, "pos", "term.*")
    terms = terms.select(*keys, (F.col("pos") == 0).cast("long").alias("one"), F.xxhash64("word", "next").alias("a"),
                         F.least(F.length("word") + F.coalesce(F.length("next"), F.lit(0)) + 1, F.lit(40)).cast("long").alias("w"))
    terms = terms.withColumn("b", F.xxhash64("a"))
    votes = [F.sum(F.shiftrightunsigned(h, i).bitwiseAND(_MASK) * F.col("w")).alias(f"{h}{i}")
             for h in ("a", "b") for i in range(_LANES)]
    summed = terms.groupBy(*keys).agg(F.sum("one").alias("n"), F.sum("w").alias("weight"), *votes)
    return summed.select(*keys, _half("a", _LANES).alias("hi"), _half("b", _LANES).alias("lo"), "n")


def distance(a: str, b: str) -> Column:
    """Differing bits of the fingerprints in columns ``<a>hi, <a>lo`` and ``<b>hi, <b>lo``."""
    return sum(F.bit_count(F.col(a + h).bitwiseXOR(F.col(b + h))) for h in ("hi", "lo"))


def likeness(a: str, b: str) -> Column:
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * F.lit(3.141592653589793 / BITS)))


def as_text(hi: str, lo: str) -> Column:
    return F.lower(F.concat(F.lpad(F.hex(hi), 16, "0"), F.lpad(F.hex(lo), 16, "0")))


def next_ids(ids: DataFrame) -> DataFrame:
    """``id, next_id``: each distinct id's successor in ascending order; the last one's is the first."""
    chunks = in_chunks(ids, "id")
    firsts = chunks.groupBy("chunk").agg(F.min("id").alias("first"))  # one row per chunk
    order = Window.orderBy("chunk")
    after = F.coalesce(F.lead("first").over(order), F.min("first").over(Window.partitionBy()))
    inside = Window.partitionBy("chunk").orderBy("id")
    return (chunks.withColumn("following", F.lead("id").over(inside))
            .join(firsts.select("chunk", after.alias("after")), "chunk")
            .withColumn("next_id", F.coalesce("following", "after")).drop("chunk", "following", "after"))


def find_near(fingerprints: DataFrame, queries: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All fingerprints within ``radius`` differing bits of each query: ``qhi, qlo, hi, lo, n``.

    The bits are cut into two blocks more than ``radius``, so at least two blocks of a match are equal.  A table
    per pair of blocks finds every match, and its first two equal blocks report it.  ``fingerprints`` has distinct
    ``hi, lo`` with ``n`` documents each, ``queries`` distinct ``qhi, qlo``.
    """
    if not 0 <= radius <= 14:
        raise ValueError("the radius must be from 0 to 14 bits: beyond, two blocks have too few bits to search by")
    halves = (radius + 3) // 2, (radius + 2) // 2

    def blocks(side):
        return [F.shiftrightunsigned(side + half, 64 * i // n).bitwiseAND((1 << (64 * (i + 1) // n - 64 * i // n)) - 1 if n > 1 else -1)
                for half, n in zip(("hi", "lo"), halves, strict=True) for i in range(n)]

    def keyed(side):
        parts = blocks(side)
        return F.explode(F.array(*[F.struct(F.lit(1 << i | 1 << j).alias("pair"), F.lit((2 << j) - 1).alias("upto"),
                                            F.xxhash64(parts[i], parts[j]).alias("bits"))
                                   for i, j in combinations(range(len(parts)), 2)])).alias("key")

    tables = fingerprints.select("hi", "lo", "n", keyed("")).select("hi", "lo", "n", "key.pair", "key.bits")
    wanted = queries.select("qhi", "qlo", keyed("q")).select("qhi", "qlo", "key.*")
    equal = sum(F.when(a == b, 1 << i).otherwise(0) for i, (a, b) in enumerate(zip(blocks(""), blocks("q"), strict=True)))
    return (tables.join(wanted, ["pair", "bits"])
            .where((distance("", "q") <= radius) & (equal.bitwiseAND(F.col("upto")) == F.col("pair")))
            .select("qhi", "qlo", "hi", "lo", "n"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited copy whose second half comes from the next document.

    The last ``floor(n / 2)`` characters are replaced by as many from the next document's start, or by all of it.
    """
    rows = docs.select("doc_id", F.coalesce("doc_id", F.lit(_FIRST_ID)).alias("id"), whole_text().alias("text"))
    order = next_ids(rows.groupBy("id").agg(F.max(F.floor(F.length("text") / 2)).alias("half")))
    order = cut_lineage(order)
    texts = rows.select("id", "text")
    heads = (texts.withColumnRenamed("id", "next_id").join(order, "next_id")
             .select("id", "next_id", F.col("text").substr(F.lit(1), F.col("half").cast("int")).alias("head"))
             .groupBy("id", "next_id").agg(F.min("head").alias("head")))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.col("text").substr(F.lit(1), F.length("text") - half), F.col("head").substr(F.lit(1), half))
    pairs = texts.join(heads, "id").select(
        "id", "next_id", F.xxhash64("text").alias("text_id"), F.length("text").cast("long").alias("n_chars"),
        "text", edited.alias("edited"))
    keys = ["id", "next_id", "text_id", "n_chars", "edited_sha256", "version"]
    versions = pairs.withColumn("edited_sha256", F.sha2("edited", 256)).select(
        *keys[:5], F.posexplode(F.array("text", "edited")).alias("version", "text"))
    made = fingerprint(versions, keys)
    both = cut_lineage(made.groupBy(*keys[:5]).agg(
        F.max("n").alias("n"),
        *[F.max(F.when(F.col("version") == v, F.col(h))).alias(p + h) for v, p in ((0, ""), (1, "e")) for h in ("hi", "lo")]))
    following = both.groupBy(F.col("id").alias("next_id")).agg(F.min(F.struct("text_id", "hi", "lo")).alias("f")) \
        .select("next_id", F.col("f.hi").alias("nhi"), F.col("f.lo").alias("nlo"))
    return both.join(following, "next_id").select(
        F.when(F.col("id") != _FIRST_ID, F.col("id")).alias("doc_id"), "n_chars", "edited_sha256",
        as_text("hi", "lo").alias("fingerprint"), as_text("ehi", "elo").alias("edited_fingerprint"),
        likeness("", "e").alias("near_edited"), likeness("", "n").alias("near_next"), "hi", "lo",
        F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("copy")).drop("copy")
