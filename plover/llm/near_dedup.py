"""Near-duplicate documents: classes of texts with largely the same word shingles.

Texts are compared as bags of five-word shingles by weighted Jaccard
similarity; 0.8 or more is a link, and linked texts form a class.

1. BagMinHash signatures are cut into bands; texts that share a band key are
   candidates.  Exact copies are one text from here on.
2. Each bucket has a hub, its text with the most partners over all bands, which
   is the text that the others were copied from if it is there.  Every other text
   is compared with the hub, both whole.  Connected links form first classes, so
   a group of near copies never becomes all its pairs.
3. Texts that share a bucket but not a class are compared too, unless a link is
   ruled out.  One minus the similarity is a distance, so two linked texts are
   about equally far from any third one, the hub.  And every text has a short
   sketch, which tells the least number of shingles that two texts differ in.
   No link is lost by this, and few pairs are left that are not links.
4. Classes that these links connect become one.

Null texts count as empty.  Texts without words are copies only of equal
texts.  Repeated rows are members like any other row.  A class is named by its
smallest ``doc_id`` (null if it has none).  Texts are told apart by a 64-bit
hash, with which two different texts among ten billion clash about three times.
"""

import functools
import math
import operator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.llm import bagminhash
from plover.llm.words import filled, hash_words, shingles, slices, split_words
from plover.operators.graph import connected_components
from plover.session import cut_lineage

SIMILARITY = 0.8
BANDS = 32
ROWS = 5  # signature slots per band: 32 bands miss a pair of similarity 0.8 three times in a million
SKETCH = 32  # 64-bit words of a sketch: enough to rule links out for texts of up to about 4,000 words


def whole_text(column: str = "text"):
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_id(column: str = "text"):
    """The number that equal texts share."""
    return F.xxhash64(whole_text(column))


def _bags(texts: list[str]):
    words, lengths = split_words(texts)
    return bagminhash.bags(*shingles(hash_words(words), lengths))


def _band_keys(bands: int, rows: int):
    def run(batches):
        for batch in batches:
            texts = filled(batch["text"])
            for a, b in slices(texts):
                text, shingle, count = _bags(texts[a:b])
                signature = bagminhash.signatures(text, shingle, count, b - a, bands * rows)
                keys = list(bagminhash.band_keys(signature, bands))
                for i in np.flatnonzero(np.bincount(text, minlength=b - a) == 0):
                    keys[i] = np.zeros(0, np.int64)
                yield batch.iloc[a:b][["doc_id", "text_id"]].assign(
                    keys=keys, sketch=list(bagminhash.parities(text, shingle, count, b - a, SKETCH)),
                    size=np.bincount(text, count, b - a).astype(np.int64))
    return run


def similarities(a: list[str], b: list[str]) -> np.ndarray:
    """Weighted Jaccard similarity of the texts' shingle bags, pair by pair."""
    where: dict[str, int] = {}
    for text in (*a, *b):
        where.setdefault(text, len(where))
    found = []
    distinct = list(where)
    for lo, hi in slices(distinct):
        text, shingle, count = _bags(distinct[lo:hi])
        cuts = np.searchsorted(text, np.arange(hi - lo + 1))
        found += [(shingle[i:j], count[i:j]) for i, j in zip(cuts[:-1], cuts[1:], strict=True)]
    return np.array([bagminhash.overlap(found[where[x]], found[where[y]]) for x, y in zip(a, b, strict=True)])


def _verified(threshold: float):
    def run(batches):
        for batch in batches:
            a, b = filled(batch["text_a"]), filled(batch["text_b"])
            for lo, hi in slices([x + y for x, y in zip(a, b, strict=True)], 1 << 22):
                found = similarities(a[lo:hi], b[lo:hi])
                keep = found >= threshold
                yield batch.iloc[lo:hi].loc[keep, ["src", "dst"]].assign(similarity=found[keep])
    return run


def bucket_members(texts: DataFrame) -> DataFrame:
    """``key, text_id, hub``: the texts of every bucket with more than one.  ``texts`` has ``text_id, keys``."""
    keys = texts.select("text_id", F.explode("keys").alias("key"))
    sizes = cut_lineage(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"))
    members = cut_lineage(keys.join(sizes, "key"))
    partners = cut_lineage(members.groupBy("text_id").agg(F.sum("n").alias("partners")))
    hubs = cut_lineage(members.join(partners, "text_id").groupBy("key")
                       .agg(F.max(F.struct("partners", "text_id"))["text_id"].alias("hub")))
    return members.join(hubs, "key").select("key", "text_id", "hub")


def _wanted_texts(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    wanted = pairs.select(F.explode(F.array("src", "dst")).alias("text_id")).distinct()
    return cut_lineage(docs.select(text_id().alias("text_id"), whole_text().alias("text"))
                       .join(wanted, "text_id", "left_semi").dropDuplicates(["text_id"]))


def links(docs: DataFrame, pairs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``src, dst, similarity`` of the pairs of text ids whose texts reach the threshold, compared whole."""
    texts = _wanted_texts(docs, pairs)
    both = (pairs.join(texts.select(F.col("text_id").alias("src"), F.col("text").alias("text_a")), "src")
            .join(texts.select(F.col("text_id").alias("dst"), F.col("text").alias("text_b")), "dst"))
    return both.mapInPandas(_verified(threshold), "src long, dst long, similarity double")


def dense_links(docs: DataFrame, pairs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``links`` for texts with many partners each: pairs are dealt in groups, and a text goes once to each group."""
    blocks = 1 + math.isqrt(pairs.count() // 20_000)
    of = lambda column: F.pmod(F.xxhash64(column), F.lit(blocks))
    dealt = pairs.withColumn("group", of("src") * blocks + of("dst"))
    texts = (dealt.select("group", F.explode(F.array("src", "dst")).alias("text_id")).distinct()
             .join(_wanted_texts(docs, pairs), "text_id").withColumnRenamed("group", "needed_by"))

    def run(some, held):
        text = dict(zip(held["text_id"], held["text"], strict=True))
        found = similarities([text[i] for i in some["src"]], [text[i] for i in some["dst"]])
        return some[["src", "dst"]].assign(similarity=found)[found >= threshold]

    # The number of tasks is given, as the comparisons take far longer than the size of their input suggests.
    by_group = [df.repartition(blocks * blocks, key).groupBy(key) for df, key in ((dealt, "group"), (texts, "needed_by"))]
    return by_group[0].cogroup(by_group[1]).applyInPandas(run, "src long, dst long, similarity double")


def open_pairs(texts: DataFrame, members: DataFrame, compared: DataFrame, parts: DataFrame, threshold: float) -> DataFrame:
    """``src, dst``: texts of a bucket that may be linked though neither is its hub and their classes differ.

    ``texts`` has the ``sketch`` and ``size`` of every text, ``compared`` its similarity (as ``src``) to its hubs
    (``dst``), and ``parts`` the class of each linked text.
    """
    near = compared.select(F.col("src").alias("text_id"), F.col("dst").alias("hub"), "similarity")
    placed = (members.join(near, ["text_id", "hub"])  # leaves out the hub itself, which all were compared with
              .join(parts.withColumnRenamed("node", "text_id"), "text_id", "left")
              .select("key", "text_id", "similarity", F.coalesce("component", "text_id").alias("component")))
    # Most texts of a large bucket are in one class already; only the others are paired, with all.
    classes = placed.groupBy("key", "component").agg(F.count("*").alias("n")).groupBy("key").agg(
        F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("n")).where("n > 1").drop("n")
    placed = cut_lineage(placed.join(classes, "key").withColumn("main", F.col("component") == F.col("main"))
                         .join(texts.select("text_id", "sketch", "size"), "text_id"))
    a, b = placed.where("not main").alias("a"), placed.alias("b")
    apart = F.abs(F.col("a.similarity") - F.col("b.similarity"))
    # Texts with n shingles together that differ in d of them have the similarity (n - d) / (n + d).
    differing = functools.reduce(operator.add, [F.bit_count(F.col("a.sketch")[i].bitwiseXOR(F.col("b.sketch")[i])) for i in range(SKETCH)])
    most = (F.col("a.size") + F.col("b.size")) * ((1 - threshold) / (1 + threshold)) + 1e-6
    return (a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("b.main") | (F.col("a.text_id") < F.col("b.text_id")))
                   & (F.col("a.component") != F.col("b.component")) & (apart <= 1 - threshold + 1e-9)
                   & (differing <= most))
            .select(F.least("a.text_id", "b.text_id").alias("src"), F.greatest("a.text_id", "b.text_id").alias("dst")).distinct())


def linked_parts(docs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """``node, component``: the class of every text that is linked to another."""
    members = cut_lineage(bucket_members(texts))
    pairs = cut_lineage(members.where("text_id != hub").select(F.col("text_id").alias("src"), F.col("hub").alias("dst")).distinct())
    compared = cut_lineage(links(docs, pairs, 0.0))
    found = compared.where(F.col("similarity") >= threshold)
    parts = cut_lineage(connected_components(found.select(F.col("src").alias("node")), found))
    more = cut_lineage(dense_links(docs, cut_lineage(open_pairs(texts, members, compared, parts, threshold)), threshold))
    if more.isEmpty():
        return parts
    # Links between classes, or texts that had none, join these as a whole.
    of = parts.select(F.col("node").alias("text_id"), "component")
    ends = more.join(of.toDF("src", "a"), "src", "left").join(of.toDF("dst", "b"), "dst", "left")
    joined = connected_components(more.select(F.col("src").alias("node")).limit(0), ends.select(
        F.coalesce("a", "src").alias("src"), F.coalesce("b", "dst").alias("dst")))
    every = parts.unionByName(more.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
                              .join(parts, "node", "left_anti").withColumn("component", F.col("node")))
    return every.join(joined.toDF("component", "whole"), "component", "left").select(
        "node", F.coalesce("whole", "component").alias("component"))


def text_classes(docs: DataFrame, threshold: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """One row per different text: ``text_id``, ``class_id`` and ``class_text``, the text that stands for the class."""
    # As text, ids stay whole in pandas even next to nulls.
    signed = cut_lineage(docs.select(F.col("doc_id").cast("string"), text_id().alias("text_id"), whole_text().alias("text"))
                         .mapInPandas(_band_keys(bands, rows), "doc_id string, text_id long, keys array<long>, sketch array<long>, size long")
                         .withColumn("doc_id", F.col("doc_id").cast("long")))
    texts = cut_lineage(signed.groupBy("text_id").agg(F.min("doc_id").alias("first_id"), *[F.first(c).alias(c) for c in ("keys", "sketch", "size")]))
    parts = linked_parts(docs, texts, threshold)
    grouped = cut_lineage(texts.select("text_id", "first_id")
                          .join(parts.withColumnRenamed("node", "text_id"), "text_id", "left")
                          .select("text_id", "first_id", F.coalesce("component", "text_id").alias("component")))
    # Texts without a document id come last, so that a class with any id is named by one.
    first = cut_lineage(grouped.groupBy("component").agg(
        F.min(F.struct(F.col("first_id").isNull(), "first_id", "text_id")).alias("first")))
    return grouped.join(first, "component").select(
        "text_id", F.col("first.first_id").alias("class_id"), F.col("first.text_id").alias("class_text"))


def near_duplicate_classes(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id``, and ``text_id``, which exact copies share."""
    classes = cut_lineage(text_classes(docs, threshold))
    return (docs.select("doc_id", text_id().alias("text_id")).join(classes, "text_id", "left")
            .select("doc_id", "class_id", "text_id"))


def drop_near_duplicates(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """The documents with one row of each class: the one with the smallest ``doc_id``."""
    kept = cut_lineage(text_classes(docs, threshold).where("text_id = class_text")
                       .select(F.col("text_id").alias("_kept_text"), F.col("class_id").alias("_kept_id")))
    same = (F.col("_text_id") == F.col("_kept_text")) & F.col("doc_id").eqNullSafe(F.col("_kept_id"))
    return (docs.withColumn("_text_id", text_id()).join(kept, same)
            .dropDuplicates(["_text_id", "doc_id"]).select(*docs.columns))
