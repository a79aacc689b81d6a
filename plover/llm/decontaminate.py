"""Benchmark decontamination: find copies of test items, edited ones too, inside documents.

A first pass counts how many documents hold each of the items' runs of four
words.  Only the rarest three quarters of an item's runs count as seeds, so
everyday phrases lead nowhere while an item copied into many documents keeps
its seeds.  A second pass looks for the seeds, so a phrase that many documents
and items share is never expanded into their pairs.  The passage
around a seed is aligned with the item by the Smith-Waterman algorithm over
words (match 2, substitution or gap -1); its score is divided by that of an
exact copy.  From 0.6 on the document is contaminated.  So it is by an excerpt
of about 50 or more nearly equal words, however small a share of its item.

The items go to every task in blocks of at most ``BLOCK_CHARS`` characters (a
longer item is a block's only overrun), so memory does not grow with the
benchmark.  Null texts count as empty; an item of under four words is found
only in texts that consist of those words; repeated rows are each reported.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.llm.near_dedup import text_id, whole_text
from plover.llm.words import filled, hash_words, shingles, slices, split_words
from plover.session import cut_lineage

SEED_WORDS = 4
RARE_SHARE = 0.75
SCORE = 0.6
EXCERPT = 90  # alignment score of an excerpt: 50 equal words have 100, and three changed ones take 9
EXCERPT_RUNS = 10  # equal four-word runs, within EXCERPT words, that lead to an alignment however common they are
BLOCK_CHARS = 8_000_000
_FOUND = "doc_id string, text_id long, item_id long, score double, first_word long, last_word long"


class Items:
    """A block of test items: their words, and their four-word runs in searchable order."""

    def __init__(self, ids, texts: list[str]):
        self.ids = pd.array(ids, dtype="Int64")
        words, self.lengths = split_words(texts)
        self.words = hash_words(words).view(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        runs, counts = shingles(self.words.view(np.uint64), self.lengths, SEED_WORDS)
        item = np.repeat(np.arange(len(texts)), counts)
        offset = np.arange(len(runs)) - np.repeat(np.cumsum(counts) - counts, counts)
        self.runs, code, shared = np.unique(runs, return_inverse=True, return_counts=True)
        keep = rarest(item, shared[code])
        order = np.argsort(code[keep], kind="stable")
        self.code, self.item, self.offset = code[keep][order], item[keep][order], offset[keep][order]
        self.first = np.searchsorted(self.code, np.arange(len(self.runs) + 1))
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.runs >> np.uint64(42)] = True

    def hits(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are runs of items, and the number of each such run."""
        if not len(self.runs):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(42)])
        code = np.minimum(np.searchsorted(self.runs, hashes[at]), len(self.runs) - 1)
        same = self.runs[code] == hashes[at]
        return at[same], code[same]

    def choose_seeds(self, count: np.ndarray) -> None:
        """Make seeds of each item's rarest runs; ``count`` has the documents with each run."""
        self.seeds = np.flatnonzero(rarest(self.item, count[self.code])) if len(self.item) else np.zeros(0, np.int64)
        self.first_seed = np.searchsorted(self.code[self.seeds], np.arange(len(self.runs) + 1))

    def places(self, at: np.ndarray, code: np.ndarray):
        """Where hits stand in items: hit, run number, item, offset in the item, and whether the run is a seed there.

        Seeds are always looked up, other runs only where many hits stand close together.
        """
        close = np.zeros(len(at), bool)
        for i in np.flatnonzero(at[EXCERPT_RUNS - 1:] - at[:max(0, len(at) - EXCERPT_RUNS + 1)] <= EXCERPT):
            close[i:i + EXCERPT_RUNS] = True

        def spread(first, hit):
            n = first[code[hit] + 1] - first[code[hit]]
            return np.repeat(hit, n), np.repeat(first[code[hit]] - np.cumsum(n) + n, n) + np.arange(n.sum())

        hit, row = spread(self.first_seed, np.arange(len(at)))
        more, other = spread(self.first, np.flatnonzero(close))
        rows, hits = np.concatenate([self.seeds[row], other]), np.concatenate([hit, more])
        return at[hits], code[hits], self.item[rows], self.offset[rows], np.arange(len(rows)) < len(row)


def rarest(item: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Which rows are among their item's rarest three quarters; rows as rare as the last one stay too."""
    order = np.lexsort((count, item))
    sizes = np.bincount(item)
    last = np.cumsum(sizes) - sizes + np.maximum(np.ceil(sizes * RARE_SHARE).astype(np.int64) - 1, 0)
    limit = count[order][np.minimum(last, max(len(count) - 1, 0))] if len(count) else count
    return count <= limit[item]


def _documents_per_run(shared):
    def run(batches):
        items = shared.value
        count = np.zeros(len(items.runs), np.int64)
        for batch in batches:
            texts = filled(batch["text"])
            for a, b in slices(texts):
                words, lengths = split_words(texts[a:b])
                runs, counts = shingles(hash_words(words), lengths, SEED_WORDS)
                at, code = items.hits(runs)
                doc = np.searchsorted(np.cumsum(counts), at, side="right")
                count += np.bincount(np.unique(doc * len(count) + code) % max(1, len(count)), minlength=len(count))
        held = np.flatnonzero(count)
        yield pd.DataFrame({"run": held, "n": count[held]})
    return run


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """Smith-Waterman scores of item and passage, pair by pair, as a share of the item's own score."""
    scores = np.zeros(len(items))
    order = sorted(range(len(items)), key=lambda i: (len(items[i]), len(passages[i])))
    at = 0
    while at < len(order):
        # Pairs of about the same lengths are scored together, within a few million cells.
        end, most = at, 0
        while end < len(order) and (end == at or (end - at + 1) * max(most, len(passages[order[end]])) <= 1 << 20):
            most = max(most, len(passages[order[end]]))
            end += 1
        group = order[at:end]
        at = end
        item = np.zeros((len(group), len(items[group[-1]])), np.int64)
        text = np.full((len(group), most), 1, np.int64)
        for row, i in enumerate(group):
            item[row, :len(items[i])] = items[i]
            text[row, :len(passages[i])] = passages[i]
        steps = np.arange(most, dtype=np.int32)
        above = np.zeros((len(group), most + 1), np.int32)
        best = np.zeros(len(group), np.int32)
        for k in range(item.shape[1]):
            cell = np.maximum(above[:, :-1] + np.where(text == item[:, k:k + 1], 2, -1).astype(np.int32), above[:, 1:] - 1)
            cell = np.maximum.accumulate(np.maximum(cell, 0) + steps, axis=1) - steps
            above[:, 1:] = cell
            if most:
                best = np.maximum(best, cell.max(1))
        scores[group] = best / np.maximum(1, [2 * len(items[i]) for i in group])
    return scores


def _copies(shared, threshold: float):
    def run(batches):
        items = shared.value
        for batch in batches:
            texts = filled(batch["text"])
            for a, b in slices(texts):
                words, lengths = split_words(texts[a:b])
                hashes = hash_words(words)
                runs, counts = shingles(hashes, lengths, SEED_WORDS)
                at, code, item, offset, seed = items.places(*items.hits(runs))
                if not len(at):
                    continue
                first_run, first_word = np.cumsum(counts) - counts, np.cumsum(lengths) - lengths
                doc = np.searchsorted(first_run + counts, at, side="right")
                begin = at - first_run[doc] - offset  # where the item would start in the document
                order = np.lexsort((begin, item, doc))
                doc, item, begin, code, seed = (x[order] for x in (doc, item, begin, code, seed))
                new = (np.diff(doc) != 0) | (np.diff(item) != 0) | (np.diff(begin) > items.lengths[item[1:]])
                cuts = np.concatenate([[0], np.flatnonzero(new) + 1, [len(doc)]])
                rows, passages = [], []
                for i, j in zip(cuts[:-1], cuts[1:], strict=True):
                    # A part of an item that many documents quote has no seeds, but many runs in one passage.
                    if not seed[i:j].any() and len(np.unique(code[i:j])) < EXCERPT_RUNS:
                        continue
                    d, size = doc[i], items.lengths[item[i]]
                    lo = max(0, begin[i] - size // 4 - 4)
                    hi = min(lengths[d], begin[j - 1] + size + size // 4 + 4)
                    rows.append((a + d, item[i], lo, hi - 1))
                    passages.append(hashes[first_word[d] + lo:first_word[d] + hi].view(np.int64))
                if not rows:
                    continue
                row, found, lo, last = np.array(rows).T
                score = align([items.words[items.starts[i]:items.starts[i] + items.lengths[i]] for i in found], passages)
                copied = (score >= threshold) | (np.rint(score * 2 * items.lengths[found]) >= EXCERPT)
                yield pd.DataFrame({"doc_id": batch["doc_id"].array[row], "text_id": batch["text_id"].array[row],
                                    "item_id": items.ids[found], "score": score, "first_word": lo, "last_word": last})[copied]
    return run


def contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = SCORE) -> DataFrame:
    """Passages that copy a test item: ``doc_id, text_id, item_id, score`` and the passage's word range."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("string"), text_id().alias("text_id"), whole_text().alias("text"))
    items = benchmark.select("item_id", whole_text().alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS)
    found = spark.createDataFrame([], _FOUND)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toPandas()
        if rows.empty:
            continue
        held = Items(rows["item_id"], list(rows["text"]))
        shared = spark.sparkContext.broadcast(held)
        # At most one row for each run of the block.
        spread = (texts.select("text").mapInPandas(_documents_per_run(shared), "run long, n long")
                  .groupBy("run").agg(F.sum("n").alias("n")).toPandas())
        shared.unpersist()
        count = np.zeros(len(held.runs), np.int64)
        count[spread["run"]] = spread["n"]
        held.choose_seeds(count)
        found = found.unionByName(texts.mapInPandas(_copies(spark.sparkContext.broadcast(held), threshold), _FOUND))
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = SCORE) -> DataFrame:
    """The documents whose texts hold no copy of a test item."""
    bad = cut_lineage(contaminated(docs, benchmark, threshold).select(F.col("text_id").alias("_bad_text")).distinct())
    return (docs.withColumn("_text_id", text_id()).join(bad, F.col("_text_id") == F.col("_bad_text"), "left_anti")
            .select(*docs.columns))
