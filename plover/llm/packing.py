"""Best-fit packing of documents into training sequences of a fixed token length.

A document's tokens end with a separator token.  Only documents longer than a
sequence are cut, into full pieces and a rest.  Full pieces are sequences of
their own; all other pieces are packed by best-fit decreasing, in groups of a
bounded number of pieces, so no task ever holds the corpus:

1. Each group is packed, and a lower bound on its sequences is computed with
   dual feasible functions.  A group that meets its bound is certified and done.
2. Groups with a gap keep their full sequences and hand the pieces of all
   others to a common pool, which is dealt into new groups and packed again.
   The pool shrinks each time.  A repacking that saves nothing ends the exchange.

Null and empty texts are documents with the separator only.  Repeated rows and
repeated ids are packed like any other document.
"""

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.llm.tokens import kept_token_ids
from plover.llm.words import filled
from plover.session import cut_lineage

SEQUENCE = 4096
SEPARATOR = 1
GROUP = 100_000
_PIECES = "doc_id string, piece int, start long, length long, ids_crc32 long"


def _pieces(path: str, size: int, separator: int):
    def run(batches):
        token_ids = kept_token_ids(path)
        end = np.array([separator], np.uint32)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], filled(batch["text"]), strict=True):
                ids = np.concatenate([token_ids(text), end])
                rows += [(doc, i, a, min(size, len(ids) - a), zlib.crc32(ids[a:a + size].astype("<u4").tobytes()))
                         for i, a in enumerate(range(0, len(ids), size))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def best_fit(lengths: np.ndarray, size: int) -> np.ndarray:
    """The bin of each length, longest first, each into the fullest bin that still takes it.

    ``spare`` has bit ``s`` set if some bin has ``s`` places left, so the best bin is its lowest set bit from the length on.
    """
    bins = np.zeros(len(lengths), np.int64)
    with_space: list[list[int]] = [[] for _ in range(size + 1)]
    spare = used = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = spare >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            b = with_space[space].pop()
            if not with_space[space]:
                spare ^= 1 << space
        else:
            space, b, used = size, used, used + 1
        left = space - length
        if not with_space[left]:
            spare |= 1 << left
        with_space[left].append(b)
        bins[i] = b
    return bins


def least_bins(lengths: np.ndarray, size: int) -> int:
    """A lower bound on the bins that any packing needs.

    For a threshold ``t`` up to half a bin, lengths over ``size - t`` count as a full bin and lengths under
    ``t`` as nothing; no packing can then hold more than one bin's worth of these weights in a bin.
    """
    count = np.bincount(lengths, minlength=size + 1)
    tokens = count * np.arange(size + 1)
    t = np.arange(size // 2 + 1)
    many, much = np.concatenate([[0], np.cumsum(count)]), np.concatenate([[0], np.cumsum(tokens)])
    weight = (many[-1] - many[size - t + 1]) * size + much[size - t + 1] - much[t]
    return int(-(-weight.max() // size))


def _packed(size: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy()
        bins = best_fit(lengths, size)
        fill = np.bincount(bins, lengths).astype(np.int64)
        order = np.argsort(bins, kind="stable")
        ends = np.cumsum(lengths[order])
        offset = np.empty(len(group), np.int64)
        offset[order] = ends - lengths[order] - (np.cumsum(fill) - fill)[bins[order]]
        certified = len(fill) == least_bins(lengths, size)
        return group.assign(bin=bins, offset=offset, final=certified | (fill[bins] == size), bins=len(fill))[
            ["row", "length", "deal", "bin", "offset", "final", "bins"]]
    return run


def pack(pieces: DataFrame, size: int = SEQUENCE, group: int = GROUP) -> DataFrame:
    """``row, sequence_id, offset`` for ``pieces`` with a unique ``row`` and a ``length`` of at most ``size``."""
    done = []
    pool, held, turn = pieces.select("row", "length"), None, 0
    while True:
        n = pool.count()
        groups = max(1, -(-n // group))
        dealt = pool.withColumn("deal", F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(groups)))
        packed = cut_lineage(dealt.groupBy("deal").applyInPandas(
            _packed(size), "row long, length long, deal long, bin long, offset long, final boolean, bins long")
            .withColumn("turn", F.lit(turn)))
        open_bins = packed.where("not final").select("deal", "bin").distinct().count()
        used = packed.select("deal", "bin").distinct().count() if held else 0
        if held and used >= held[1]:  # the exchange saved nothing: keep the earlier packing of the pool
            done.append(held[0])
            break
        done.append(packed.where("final"))
        if not open_bins:
            break
        if groups == 1:
            done.append(packed.where("not final"))
            break
        held = (packed.where("not final"), open_bins)
        pool, turn = packed.where("not final").select("row", "length"), turn + 1
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    # Turn, group and bin in one number: a group has fewer than 2**20 bins, and there are fewer than 2**36 groups.
    number = F.col("turn") * F.lit(1 << 56) + F.col("deal") * F.lit(1 << 20) + F.col("bin")
    return out.select("row", number.alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE, separator: int = SEPARATOR) -> DataFrame:
    """One row per piece: document, place in it, checksum of its ids, and its sequence and offset there."""
    pieces = cut_lineage(docs.select(F.col("doc_id").cast("string"), F.col("text").cast("string"))
                         .mapInPandas(_pieces(tokenizer, size, separator), _PIECES)
                         .withColumn("doc_id", F.col("doc_id").cast("long"))
                         .withColumn("row", F.monotonically_increasing_id()))
    whole = pieces.where(F.col("length") == size).withColumn("sequence_id", -1 - F.col("row")) \
        .withColumn("offset", F.lit(0).cast("long"))
    rest = pieces.where(F.col("length") < size)
    packed = rest.join(pack(rest, size), "row")
    return whole.unionByName(packed).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
