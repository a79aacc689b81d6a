"""Which tokens of two tokenizers cover the same bytes of a text.

A byte-level BPE and a SentencePiece model cut the same bytes, a space followed by
the text, into different tokens.  Looking up each token's start among the other
side's starts gives the token that covers it; both directions together give all
pairs that overlap.  Where the tokens of a pair also end together, the text falls
into groups that both sides cut off, and the pair is linked.

Texts that are null or empty, and texts that a tokenizer changes (so that its
tokens' bytes do not add up to the text), have no tokens.
"""

import json
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.llm.words import slices

# How a byte-level BPE splits a text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_COLUMNS = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
            "links array<struct<a: int, b: int, n: int>>")


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as characters from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteTokens:
    """Ids and byte lengths of a byte-level BPE kept as a ``tokenizers`` file whose ids follow its merge order."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids, byte = spec["model"]["vocab"], _byte_of_char()
        merged = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"the ids of {path} do not follow its merges")
        special = {token["content"] for token in spec["added_tokens"]}
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in ids.items() if token not in special}
        self._encoding = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ids.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.sizes[i] = len(token)

    def __call__(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(f" {text}", disallowed_special=())

    def joined(self, ids: np.ndarray) -> bytes:
        return self._encoding.decode_bytes(ids.tolist())


class PieceTokens:
    """Ids and byte lengths of a SentencePiece model that puts a space before the text itself."""

    def __init__(self, path: str):
        self._model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self._bytes = [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
                       for i, piece in enumerate(pieces)]
        self.sizes = np.array([len(b) for b in self._bytes], np.int64)

    def __call__(self, text: str) -> np.ndarray:
        return np.array(self._model.encode(text), np.uint32)

    def joined(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self._bytes.__getitem__, ids.tolist()))


@cache
def kept_tokenizers(byte_path: str, piece_path: str):
    """One pair per Python worker, with each id spelled out before a comma and before a side's end."""
    both = ByteTokens(byte_path), PieceTokens(piece_path)
    spelled = [np.array([[f"{i}{mark}" for i in range(len(t.sizes))] for mark in (",", end)], object)
               for t, end in zip(both, "|;", strict=True)]
    return *both, *spelled


def token_table(encoded: list[np.ndarray], sizes: np.ndarray) -> pd.DataFrame:
    """One row per token of a batch: document, id, and the bytes it covers, counted through the whole batch."""
    counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
    ids = np.concatenate([np.zeros(0, np.int64), *encoded]).astype(np.int64)
    doc = np.repeat(np.arange(len(encoded)), counts)
    ends = np.cumsum(sizes[ids])
    return pd.DataFrame({"doc": doc, "id": ids, "start": ends - sizes[ids], "end": ends})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` of all pairs of tokens that share bytes, a pair that starts together twice.

    Of two tokens that overlap, the one that starts later starts inside the other.
    """
    left, right = (t[["doc", "start"]].assign(place=np.arange(len(t))) for t in (a, b))
    ab = pd.merge_asof(left, right, on="start", by="doc", suffixes=("_a", "_b"))
    ba = pd.merge_asof(right, left, on="start", by="doc", suffixes=("_b", "_a"))
    return (np.concatenate([ab["place_a"], ba["place_a"]]).astype(np.int64),
            np.concatenate([ab["place_b"], ba["place_b"]]).astype(np.int64))


def _groups_as_text(a, b, cut_a, cut_b, spelled_a, spelled_b, n_docs: int) -> list[str]:
    """Per document ``a1,a2|b1;a3|b2,b3``: the ids of each group's tokens, side by side."""
    last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    last_a[cut_a] = last_b[cut_b] = 1
    # A token stands behind its own side's earlier tokens and the other side's of all groups before (for b: and of its own).
    place_a = np.arange(len(a)) + np.concatenate([[0], cut_b + 1])[np.cumsum(last_a) - last_a]
    place_b = np.arange(len(b)) + (cut_a + 1)[np.cumsum(last_b) - last_b]
    words = np.empty(len(a) + len(b), object)
    words[place_a] = spelled_a[last_a, a["id"]]
    words[place_b] = spelled_b[last_b, b["id"]]
    words, out, at = words.tolist(), [], 0
    for n in np.bincount(a["doc"], minlength=n_docs) + np.bincount(b["doc"], minlength=n_docs):
        out.append("".join(words[at:at + n])[:-1])
        at += n
    return out


def _aligned(byte_path: str, piece_path: str):
    def columns(texts: list[str | None]) -> list[pa.Array]:
        tokens_a, tokens_b, spelled_a, spelled_b = kept_tokenizers(byte_path, piece_path)
        encoded_a, encoded_b = ([tokens(t or "") for t in texts] for tokens in (tokens_a, tokens_b))
        wanted = [f" {t}".encode() if t else b"" for t in texts]
        for i, want in enumerate(wanted):
            if not want or tokens_a.joined(encoded_a[i]) != want or tokens_b.joined(encoded_b[i]) != want:
                encoded_a[i] = encoded_b[i] = np.zeros(0, np.uint32)
        a, b = token_table(encoded_a, tokens_a.sizes), token_table(encoded_b, tokens_b.sizes)
        in_a, in_b = overlaps(a, b)
        together = a["end"].to_numpy()[in_a] == b["end"].to_numpy()[in_b]
        partner = np.full(len(a), -1)
        partner[in_a[together]] = in_b[together]
        cut_a = np.flatnonzero(partner >= 0)
        cut_b = partner[cut_a]

        n = len(texts)
        counts = [np.bincount(x, minlength=n) for x in (a["doc"], b["doc"], a["doc"].to_numpy()[cut_a])]
        width_a, width_b = len(tokens_a.sizes), len(tokens_b.sizes)
        pairs, times = np.unique((a["doc"].to_numpy()[cut_a] * width_a + a["id"].to_numpy()[cut_a]) * width_b
                                 + b["id"].to_numpy()[cut_b], return_counts=True)
        offsets = np.searchsorted(pairs, np.arange(n + 1) * width_a * width_b)
        link = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (pairs // width_b % width_a, pairs % width_b, times)],
                                          ["a", "b", "n"])
        return [*map(pa.array, (*counts, counts[2])),
                pa.array(_groups_as_text(a, b, cut_a, cut_b, spelled_a, spelled_b, n), pa.string()),
                pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), link)]

    def run(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, end in slices([t or "" for t in texts]):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[start:end], *columns(texts[start:end])],
                                                 ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])
    return run


def align(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``) with its two tokenizations, a and b, side by side.

    ``groups`` holds the token ids of each group, ``links`` how often each pair of ids ends together.  Texts without
    tokens have zeros, an empty ``groups`` and no links; repeated rows are aligned each.
    """
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(_aligned(byte_path, piece_path), _COLUMNS))


def score_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` (stored, with any columns beside ``links``) with what the whole corpus says about each row's links.

    A pair's count is how often the corpus links it.  ``count_sum`` adds it up over the row's links, and ``n_best``
    counts the links whose pair no other pair of the same b outnumbers.

    The counts are broadcast.  Tokens that end together end in the same bytes, so one is the tail of the other, and a
    token has at most as many tails as bytes: the two vocabularies alone bound the number of pairs, at a few hundred
    thousand for 50,000 and 32,000 tokens, whatever the corpus.
    """
    kept = [c for c in aligned.columns if c != "links"]
    links = aligned.withColumn("link_row", F.monotonically_increasing_id()).select("link_row", *kept, F.inline_outer("links"))
    counts = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.sum("n").alias("count"))
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    known = counts.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))
    return (links.join(F.broadcast(known), ["a", "b"], "left").groupBy("link_row", *kept)
            .agg(F.coalesce(F.sum(F.when(F.col("best"), F.col("n"))), F.lit(0)).alias("n_best"),
                 F.coalesce(F.sum(F.col("n") * F.col("count")), F.lit(0)).alias("count_sum")).drop("link_row"))
