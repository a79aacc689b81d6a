"""A stored search index over post texts: a keyword search reads few posts.

Every text is cut into its overlapping pieces of three characters, and the index tells
which posts hold a piece.  A post that holds a keyword holds all its pieces, so only
posts with all of them are read and compared.  Texts end in three padding characters:
each character then begins a piece, and keywords of one or two characters are found as
the beginning of one.

The index grows by segments: some thousand posts each, with the list of posts that hold a
piece in one row.  All pieces of a text stand in the same segment, so posts are indexed
where they lie, and a search compares the lists of one segment at a time.
"""

import functools
import operator
import uuid
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions.records import full_text
from plover.operators.dedup import latest_delivery
from plover.operators.state import id_day
from plover.operators.store import VersionedTable
from plover.session import new_folder
from plover.sources import tables

PIECE = 3
_SEGMENT = 1 << 20  # characters of a segment's texts, about
_PIECES = "segment string, piece string, ids array<bigint>"
_TEXTS = "id bigint, received_at timestamp, retweet_count bigint, favorite_count bigint, text string"


def _newest(rows: DataFrame) -> DataFrame:
    return latest_delivery(rows, {c.split()[0]: c.split()[0] for c in _TEXTS.split(", ")[1:]})


def _segment(ids: list[int], texts: list[str]) -> pa.RecordBatch:
    """One row per piece of the texts, with the ids of the posts that hold it."""
    points = np.frombuffer("".join(t + "\0" * PIECE for t in texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + PIECE
    post = np.repeat(np.arange(len(texts)), lengths)
    # A piece as one number, 21 bits a character.
    pieces = points[:-2] << np.uint64(42) | points[1:-1] << np.uint64(21) | points[2:]
    inside = post[:-2] == post[2:]
    pieces, post = pieces[inside], post[:-2][inside]
    order = np.argsort(pieces, kind="stable")
    pieces, post = pieces[order], post[order]
    first = np.concatenate([[True], (pieces[1:] != pieces[:-1]) | (post[1:] != post[:-1])])
    pieces, post = pieces[first], post[first]
    starts = np.flatnonzero(np.concatenate([[True], pieces[1:] != pieces[:-1]]))
    shifts = np.array([42, 21, 0], np.uint64)
    letters = (pieces[starts, None] >> shifts & np.uint64((1 << 21) - 1)).astype("<u4").tobytes().decode("utf-32-le")
    lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(pieces)), pa.int32()), pa.array(np.array(ids, np.int64)[post]))
    names = pa.array([letters[i:i + PIECE] for i in range(0, len(letters), PIECE)], pa.string())
    return pa.RecordBatch.from_arrays([pa.array([uuid.uuid4().hex] * len(names)), names, lists], ["segment", "piece", "ids"])


def _segments(batches):
    """The index rows of a task's posts, one segment after another."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for post, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            ids.append(post)
            texts.append(text)
            size += len(text) + PIECE
            if size >= _SEGMENT:
                yield _segment(ids, texts)
                ids, texts, size = [], [], 0
    if ids:
        yield _segment(ids, texts)


class PostSearchIndex:
    """The index and the lower-cased current text of every post, saved under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self._pieces = spark, f"{path}/pieces"
        self._texts = VersionedTable(spark, f"{path}/texts", _TEXTS, id_day)

    def add(self, posts: DataFrame) -> None:
        """Add new posts and later deliveries.  Pieces are only ever added: what a changed text no longer holds is
        sorted out when it is compared.  Adding the same posts again changes no answer."""
        texts = _newest(posts.select("id", "received_at", "retweet_count", "favorite_count", F.lower(full_text()).alias("text"))).persist()
        try:
            # Sorted files let a search skip all but the few stretches with its pieces.
            (texts.where("text is not null").select("id", "text").mapInArrow(_segments, _PIECES)
             .sortWithinPartitions("piece").write.mode("append").parquet(self._pieces))
            self._texts.update(texts, lambda old, new: _newest(old.unionByName(new)))
        finally:
            texts.unpersist()

    def candidates(self, keywords: Iterable[str]) -> DataFrame:
        """``keyword, id`` of the posts that hold every piece of a keyword, by the index alone."""
        wanted = {k: {k[i:i + PIECE] for i in range(len(k) - PIECE + 1)} or {k} for k in {k.lower() for k in keywords}}
        pieces = self.spark.createDataFrame([(k, p, len(of)) for k, of in wanted.items() for p in of], "keyword string, part string, n int")
        try:
            index = self.spark.read.schema(_PIECES).parquet(self._pieces)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], "keyword string, id bigint")
        whole = {p for of in wanted.values() for p in of if len(p) == PIECE}
        short = [F.col("piece").startswith(p) for of in wanted.values() for p in of if len(p) < PIECE]
        found = index.where(functools.reduce(operator.or_, short, F.col("piece").isin(*whole)))
        asked = F.lit(sorted({p for of in wanted.values() for p in of})).cast("array<string>")
        begun = F.array_intersect(F.transform(F.sequence(F.lit(0), F.lit(PIECE)), lambda n: F.left("piece", n)), asked)
        # The caller's keywords are a list in memory, so their pieces can go to every task.
        lists = (found.select("segment", "ids", F.explode(begun).alias("part")).join(F.broadcast(pieces), "part")
                 .groupBy("segment", "keyword", "n", "part").agg(F.flatten(F.collect_list("ids")).alias("ids"))
                 .groupBy("segment", "keyword", "n").agg(F.collect_list("ids").alias("lists")).where(F.size("lists") == F.col("n")))
        held = F.reduce(F.slice("lists", 2, F.size("lists")), F.array_distinct(F.col("lists")[0]), F.array_intersect)
        return lists.select("keyword", F.explode(held).alias("id")).distinct()

    def search(self, keywords: Iterable[str]) -> DataFrame:
        """``keyword, id`` of the posts whose current text holds a keyword anywhere; case is ignored, accents are not."""
        named = self.candidates(keywords).persist()
        texts = self._texts.read(beside=named).select("id", "text")
        return named.join(texts, "id").where(F.col("text").contains(F.col("keyword"))).select("keyword", "id")


def post_search_index(posts: DataFrame, terms: DataFrame, path: str) -> DataFrame:
    """Index ``posts`` and answer every tracked term; ``terms`` is the collector's short list of what it tracks."""
    index = PostSearchIndex(posts.sparkSession, path)
    index.add(posts)
    return index.search([r.keyword for r in terms.select(F.lower("term").alias("keyword")).distinct().collect()])


def post_search_index_from(spark: SparkSession, folder: str) -> DataFrame:
    return post_search_index(tables.stream_posts(spark, folder), tables.track_terms(spark, folder), new_folder(spark, "search-index"))


POST_SEARCH_SQL = """
WITH dp AS (SELECT id, coalesce(extended_tweet.full_text, "text") AS t FROM stream_posts WHERE id IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, retweet_count DESC NULLS LAST, favorite_count DESC NULLS LAST) = 1)
SELECT keyword, id FROM dp JOIN (SELECT DISTINCT lower(term) AS keyword FROM track_terms) ON contains(lower(t), keyword)
"""
