"""Secret scans: credentials in documents, by fixed patterns and a linear-chain conditional random field.

Three patterns find assignments to names such as ``password``, cloud access
keys and long hexadecimal strings.  The random field adds secrets that look or
stand like those but fit no pattern.  It splits every run of ten or more
non-blank characters with a digit into tokens, describes each token by its
shape, length and spread of characters, its neighbours, the words before and
after and the kind of file, and tags tokens as begin, inside or outside of a
secret with the Viterbi algorithm.  Text outside such runs is always outside.

The field is trained on at most ``SAMPLE`` texts, where the patterns mark the
secrets.  Up to half of them are drawn from all texts with a match, however rare
those are.  It learns from at most ``RUNS`` of their runs, which bounds its memory
however long the texts are; runs with a secret come first.  Without any match it adds nothing.  Null texts count as empty; spans count characters (code points), ends exclusive.
"""

import math
import re
from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.llm.columns import free_name
from plover.llm.near_dedup import text_id
from plover.llm.words import filled
from plover.session import cut_lineage

SAMPLE = 4000
RUNS = 40_000
KINDS = ("assign", "access", "hex", "model")  # in reporting order; the first three are patterns
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
SPANS = "array<struct<kind:string,start:int,end:int,value:int>>"
MASK = "[secret]"

_RUN = re.compile(r"\S{10,}")
_FREE = re.compile(rb"\0{10,}")
_DIGIT = re.compile(r"[0-9]")
_TOKEN = re.compile(r"[A-Za-z0-9]+|[^A-Za-z0-9]")
_LETTERS = str.maketrans({**dict.fromkeys("ghijklmnopqrstuvwxyz", "x"), **dict.fromkeys("abcdef", "h"),
                          **dict.fromkeys("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "X"), **dict.fromkeys("0123456789", "9")})
BEGIN, INSIDE, OUTSIDE = range(3)
_FEATURES = 1 << 12
_NEVER = -1e9


def pattern_spans(text: str) -> list[tuple[str, int, int, int]]:
    """``(kind, start, end, start of the secret itself)`` of all pattern matches."""
    found = [("assign", m.start(), m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end() - m.start(2) >= 12]
    found += [("access", m.start(), m.end(), m.start()) for m in ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end(), m.start()) for m in HEX.finditer(text)]
    return found


def _look(token: str) -> str:
    """A long token's set of character classes, or a short token itself."""
    return token.lower() if len(token) < 10 and not _DIGIT.search(token) else "".join(sorted(set(token.translate(_LETTERS))))


def _file_kind(text: str) -> str:
    """Whether the text reads like settings or code, or like prose."""
    return "config" if text.count("=") * 50 > len(text) else "prose"


def _features(text: str, start: int, end: int, kind: str) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Token positions of one run, and each token's feature numbers."""
    spans = [m.span() for m in _TOKEN.finditer(text, start, end)]
    before = text[max(0, start - 40):start].split()[-2:]
    after = text[end:end + 40].split()[:1]
    looks = ["", *([""] * (2 - len(before))), *map(_look, before), *(_look(text[a:b]) for a, b in spans),
             *map(_look, after), ""]
    rows = []
    for i, (a, b) in enumerate(spans, 3):
        counts = Counter(text[a:b])
        spread = -sum(n / (b - a) * math.log2(n / (b - a)) for n in counts.values())
        names = (f"look {looks[i]}", f"length {min(b - a, 48) // 4}", f"spread {round(2 * spread)}", f"last {looks[i - 1]}",
                 f"second last {looks[i - 2]}", f"third last {looks[i - 3]}", f"next {looks[i + 1]}", f"file {kind}",
                 f"look {looks[i]} length {min(b - a, 48) // 4}")
        rows.append([crc32(x.encode()) % _FEATURES for x in names])
    return spans, rows


def _runs(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in _RUN.finditer(text) if _DIGIT.search(text, m.start(), m.end())]


@dataclass
class Field:
    """Weights of a trained random field: tag scores of features, and of neighbouring tags."""

    emit: np.ndarray
    move: np.ndarray  # from tag, to tag; inside may not follow outside

    def tags(self, rows: list[list[int]]) -> list[int]:
        """The best tag sequence of one run (Viterbi)."""
        scores = self.emit[np.array(rows)].sum(1)
        best, back = scores[0] + self.move[OUTSIDE], []
        for s in scores[1:]:
            step = best[:, None] + self.move
            back.append(step.argmax(0))
            best = step.max(0) + s
        tag = int(best.argmax())
        tags = [tag]
        for b in reversed(back):
            tag = int(b[tag])
            tags.append(tag)
        return tags[::-1]

    def spans(self, text: str, known: list[tuple[str, int, int, int]]) -> list[tuple[str, int, int, int]]:
        """Secrets that overlap no known span; of one that does, the parts of ten or more characters outside."""
        found, kind = [], _file_kind(text)
        taken = bytearray(len(text))
        for _, a, b, _ in known:
            taken[a:b] = b"\1" * (b - a)
        for start, end in _runs(text):
            spans, rows = _features(text, start, end, kind)
            tags = self.tags(rows)
            for i, tag in enumerate(tags):
                if tag == BEGIN:
                    j = i + 1
                    while j < len(tags) and tags[j] == INSIDE:
                        j += 1
                    a, b = spans[i][0], spans[j - 1][1]
                    free = [(a, b)] if not any(taken[a:b]) else [(a + m.start(), a + m.end()) for m in _FREE.finditer(taken[a:b])]
                    found += [("model", x, y, x) for x, y in free]
        return found


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


def train(texts: list[str], steps: int = 80, most: int = RUNS) -> Field | None:
    """Fit the field to the patterns' matches by gradient ascent on the likelihood; None without any match."""
    runs, seen, draw = [], 0, np.random.default_rng(4)
    for text in texts:
        known, kind = pattern_spans(text), _file_kind(text)
        # Very long runs are learned in pieces.
        for start, end in ((a, min(a + 400, end)) for start, end in _runs(text) for a in range(start, end, 400)):
            seen += 1
            secret = any(v < end and start < b for _, _, b, v in known)
            place = len(runs) if len(runs) < most else int(draw.integers(most if secret else seen))
            if place >= most:
                continue
            spans, rows = _features(text, start, end, kind)
            tags, last = [], OUTSIDE
            for a, b in spans:
                inside = any(v <= a and b <= e for _, _, e, v in known)
                last = OUTSIDE if not inside else BEGIN if last == OUTSIDE else INSIDE
                tags.append(last)
            runs[place:place + 1] = [(np.array(rows, np.int16), np.array(tags, np.int8))]
    if not any(BEGIN in tags for _, tags in runs):
        return None
    move = np.zeros((3, 3))
    move[OUTSIDE, INSIDE] = _NEVER
    emit = np.zeros((_FEATURES, 3))
    sums_emit, sums_move = np.full(emit.shape, 1e-6), np.full((3, 3), 1e-6)
    rng = np.random.default_rng(3)
    for step in range(steps):
        pick = rng.choice(len(runs), min(len(runs), 1000), replace=False)
        length = max(len(runs[i][1]) for i in pick)
        r = np.zeros((len(pick), length, runs[0][0].shape[1]), np.int64)
        g, on = np.zeros((len(pick), length, 3)), np.zeros((len(pick), length), bool)
        for row, i in enumerate(pick):
            rows, tags = runs[i]
            r[row, :len(tags)], g[row, :len(tags)], on[row, :len(tags)] = rows, np.eye(3)[tags], True
        score = emit[r].sum(2)
        ahead = np.zeros(score.shape)
        ahead[:, 0] = score[:, 0] + move[OUTSIDE]
        for t in range(1, length):
            nxt = _log_sum(ahead[:, t - 1, :, None] + move, 1) + score[:, t]
            ahead[:, t] = np.where(on[:, t, None], nxt, ahead[:, t - 1])
        behind = np.zeros(score.shape)
        g_move = np.zeros((3, 3))
        total = _log_sum(ahead[:, -1], 1)
        for t in range(length - 1, 0, -1):
            link = move + (score[:, t] + behind[:, t])[:, None, :]
            both = np.exp(ahead[:, t - 1, :, None] + link - total[:, None, None]) * on[:, t, None, None]
            g_move += np.einsum("na,nb->ab", g[:, t - 1], g[:, t]) - both.sum(0)
            behind[:, t - 1] = np.where(on[:, t, None], _log_sum(link, 2), 0)
        error = g - np.exp(ahead + behind - total[:, None, None]) * on[:, :, None]
        g_emit = -1e-3 * len(pick) * emit / 10
        for k in range(r.shape[2]):
            for tag in range(3):
                g_emit[:, tag] += np.bincount(r[:, :, k].ravel(), error[:, :, tag].ravel(), _FEATURES)
        sums_emit += g_emit**2
        emit += 0.3 * g_emit / np.sqrt(sums_emit)
        g_move[OUTSIDE, INSIDE] = 0
        sums_move += g_move**2
        move += 0.3 * g_move / np.sqrt(sums_move)
    return Field(emit, move)


def fit(docs: DataFrame, sample: int = SAMPLE) -> Field | None:
    """Train on at most ``sample`` different texts, half with a pattern's match and half without, chosen by hash."""
    @F.pandas_udf("boolean")
    def matched(texts: pd.Series) -> pd.Series:
        return pd.Series([bool(pattern_spans(t)) for t in filled(texts)], dtype=bool)

    texts = docs.select(text_id().alias("text_id"), "text")
    marked = cut_lineage(texts.select("text_id", matched("text").alias("matched")).distinct())
    halves = [marked.where(F.col("matched") == m).orderBy("text_id").limit(n).select("text_id")
              for m, n in ((True, sample // 2), (False, sample - sample // 2))]
    chosen = F.broadcast(halves[0].unionByName(halves[1]))
    rows = texts.join(chosen, "text_id").dropDuplicates(["text_id"]).orderBy("text_id")
    return train(filled(rows.select("text").toPandas()["text"]))


def finder(field: Field | None):
    """A function from text to its secrets, ordered by start and kind."""
    def scan(text: str):
        found = pattern_spans(text)
        if field:
            found += field.spans(text, found)
        found.sort(key=lambda s: (s[1], KINDS.index(s[0])))
        return [dict(zip(("kind", "start", "end", "value"), s, strict=True)) for s in found]

    return scan


def with_secrets(docs: DataFrame, field: Field | None) -> DataFrame:
    """All columns of ``docs`` plus ``secrets``: kind, start, end and where the secret value itself starts.

    Where ``docs`` has a column of that name, the new one is called ``secrets_``.
    """
    scan = finder(field)

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([scan(t) for t in filled(texts)], dtype=object)

    return docs.withColumn(free_name("secrets", docs), spans("text"))


def mask(text: str, spans) -> str:
    """The text with every secret value replaced; names and quotes around it stay."""
    parts, at = [], 0
    for start, end in sorted((s["value"], s["end"]) for s in spans):
        if end > at:
            parts += [text[at:start], MASK] if start >= at else []
            at = end
    return "".join(parts) + text[at:]


def mask_secrets(docs: DataFrame, field: Field | None) -> DataFrame:
    """The documents with secret values replaced in ``text``; texts without secrets, nulls too, stay as they are."""
    scan = finder(field)

    # Found and masked in one function: two in a row would hold two Python workers for each task.
    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return pd.Series([t if t is None else mask(t, scan(t)) for t in texts.array], dtype=object)

    return docs.withColumn("text", masked("text"))
