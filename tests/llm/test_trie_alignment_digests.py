"""The conversation trie, token alignment and the digest index against plain versions over small made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plover.llm import prefix_trie as tries
from plover.llm import token_alignment
from plover.llm.digest_index import DigestIndex
from plover.llm.tokens import tokenizer_path

BYTE, PIECE = "byte_bpe_50k.json", "piece_bpe_32k.model"


def plain_trie(rows, without_turns=()):
    """Every prefix with its members, worked out in full."""
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ending = defaultdict(list), defaultdict(list)
    for conv in sorted({*turns, *without_turns}):
        path = tuple(t[2:] for t in sorted(turns.get(conv, []), key=lambda t: t[:2]))
        ending[path].append(conv)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += children[path] == 0
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1]) if path else 0
    return {(convs[0], len(path)): (
        members[path[:-1]][0] if path else None, len(convs), children[path], leaves[path], saved[path],
        hashlib.sha256(",".join(map(str, ending[path])).encode()).hexdigest()) for path, convs in members.items()}


def made_up_turns():
    """Made-up conversations over few texts, so that many begin alike, some are equal and some end inside others."""
    rng = random.Random(3)
    rows = [(conv, turn, rng.choice(["user", None]) if rng.random() < 0.1 else "user", rng.choice(["a", "bb", "", None, "héé"][:1 + turn % 4]))
            for conv in range(120) for turn in range(rng.randint(1, 9))]
    long = [(conv, turn, "user", "same") for conv in (500, 501, 502) for turn in range(40 - conv % 3)]
    return rows + long + [(7, None, "system", "first"), (None, 1, "user", "no id")]


@pytest.mark.parametrize("segment", [1024, 4])
def test_trie_equals_plain_version(spark, monkeypatch, segment):
    monkeypatch.setattr(tries, "SEGMENT", segment)
    rows = made_up_turns()
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("depth", F.lit("x"))
    ids = spark.createDataFrame([(600,), (601,), (7,), (None,)], "conv_id long")
    got = {(r.conv_id, r.depth): tuple(r)[2:] for r in tries.prefix_trie(turns, ids).collect()}
    assert got == plain_trie(rows, [600, 601, 7])
    assert tries.prefix_trie(turns.where("false")).count() == 0


def test_trie_batches_agree():
    class Segment:
        shared, leaf, first, x0, y0, chars0 = 0, 0, 0, 0, 0, 0

        def __init__(self, conv, steps):
            self.xs = self.ys = [hash((i, s)) >> 1 for i, s in enumerate(steps)]
            self.sizes, self.owner = [1] * len(steps), {"conv_id": conv}

    rng = random.Random(4)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 12))) for _ in range(300)]
    trie = tries.ZFastTrie()
    for conv, text in enumerate(texts):
        path = tries._Path(Segment(conv, text))
        if conv:
            node, edge = trie.exit(path)
            shared = max(next(d for d in range(len(text) + 1) if d == min(len(text), len(o)) or text[d] != o[d]) for o in texts[:conv])
            assert trie.depth[node] <= shared and (edge is not None) == (trie.depth[node] < shared)
        trie.insert(path, (0, 0, {"conv_id": conv}))
    nodes = tries._expanded(trie)
    counts = Counter(t[:d] for t in texts for d in range(len(t) + 1))
    assert len(nodes) == len(counts) and Counter(nodes["n_convs"]) == Counter(counts.values())


def plain_alignment(text, byte_tokenizer, pieces):
    """Token ends of both sides, one by one, with the ids between common ends; nothing if a tokenizer changes the text."""
    want = f" {text}".encode()
    char = token_alignment._byte_of_char()
    encoded = byte_tokenizer.encode(f" {text}", add_special_tokens=False)
    a = [(i, bytes(char[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens, strict=True)]
    b = [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode())
         for i in pieces.encode(text)]
    if not text or b"".join(t for _, t in a) != want or b"".join(t for _, t in b) != want:
        return [], [], []
    sides = []
    for tokens in (a, b):
        at, ends = 0, {}
        for i, t in tokens:
            at += len(t)
            ends[at] = i
        sides.append(ends)
    common, groups = sorted(sides[0].keys() & sides[1].keys()), []
    for low, high in zip([0, *common], common):
        groups.append("|".join(",".join(str(i) for e, i in side.items() if low < e <= high) for side in sides))
    return sides, groups, [(sides[0][e], sides[1][e]) for e in common]


def test_alignment_equals_plain_version(spark, tmp_path):
    rng = random.Random(5)
    texts = [None, "", " ", "a", "<|endoftext|> and <s>", "▁ is changed", "naïve café 漢字 🎉\r\n\t x", "word " * 3000, "a" * 3000, "same text", "same text"]
    texts += ["".join(rng.choices(["the ", "train", "ing", " ", "\n", "é", "🎉", "1", ".", "don't", "\x00"], k=rng.randint(1, 60))) for _ in range(300)]
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, links string").repartition(5)
    paths = tokenizer_path(BYTE), tokenizer_path(PIECE)
    token_alignment.align(docs, *paths).write.parquet(str(tmp_path / "aligned"))
    got = token_alignment.score_links(spark.read.parquet(str(tmp_path / "aligned")))

    byte_tokenizer = Tokenizer.from_file(paths[0])
    byte_tokenizer.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    plain = [plain_alignment(t or "", byte_tokenizer, pieces) for t in texts]
    counts = Counter(link for *_, links in plain for link in links)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    want = Counter((i // 2, *([len(side) for side in sides] or [0, 0]), len(groups), len(links), ";".join(groups),
                    sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))
                   for i, (sides, groups, links) in enumerate(plain))
    assert Counter(map(tuple, got.collect())) == want
    empty = token_alignment.align(docs.where("false"), *paths)
    assert token_alignment.score_links(empty).count() == 0


def normal(text):
    return re.sub(r"[ \t-\r]+", " ", text or "")


def test_digest_index_keeps_the_smallest_id(spark, tmp_path):
    rng = random.Random(6)
    rows = [(i, rng.choice(["a b", "a  b", "a\n\tb", "ab", None, "", " ", "\xa0", "x" * 50_000]), 1) for i in range(400)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    index = DigestIndex(spark, str(tmp_path / "index"), buckets=4)
    got = {r.doc_id: tuple(r)[1:] for r in index.add(docs).collect()}
    same = defaultdict(list)
    for i, text, _ in rows:
        same[normal(text)].append(i)
    assert got == {i: (min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in same.items() for i in ids}
    assert {r.doc_id for r in index.read().collect()} == {min(ids) for ids in same.values()}


def test_later_loads_meet_the_stored_texts(spark, tmp_path):
    schema, path = "doc_id long, text string", str(tmp_path / "index")
    first = spark.createDataFrame([(5, "one"), (6, "two"), (None, "two"), (None, "three")], schema)
    DigestIndex(spark, path, buckets=3).add(first)
    index = DigestIndex(spark, path, buckets=9)  # the stored layout counts
    assert index.buckets == 3
    again = {(r.doc_id, r.keep_id, r.kept) for r in index.add(first).collect()}
    assert again == {(5, 5, True), (6, 6, True), (None, 6, False), (None, None, True)}
    more = spark.createDataFrame([(1, "one"), (2, "four"), (2, "four"), (3, "four")], schema)
    assert sorted((r.doc_id, r.keep_id, r.kept) for r in index.add(more).collect()) == [
        (1, 5, False), (2, 2, False), (2, 2, True), (3, 2, False)]
    assert index.add(more.where("false")).count() == 0
    assert index.read().count() == 4
    plan = more.select(F.unhex(F.sha2("text", 256)).alias("digest")).join(index.read().hint("merge"), "digest", "left_anti")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in text and text.count("Exchange") == 1  # only the new side moves
