"""Toxicity scores from a convolutional text classifier trained in numpy.

A word's embedding is looked up by hash: the toxic log-odds of the word itself
and of its longer-than-two-letter beginnings, so inflected forms of a toxic
stem share evidence.  Filters over one, two and three neighbouring words run
along the text, each keeps its largest response (max pooling), and a logistic
layer turns those into a score.  Thresholds are calibrated per language, which
is guessed from the text's function words, and moved to 0.5.

Training collects at most ``sample`` labelled documents to the Spark driver;
scoring runs over whole texts on the executors.
Null and empty texts get the score of a text without evidence.  If the labels
hold one class only, or none, every score is the label average (0 without labels).
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.llm.columns import free_name
from plover.llm.words import filled, hash_words, mix, slices, split_words

SAMPLE = 4000
TABLE_BITS = 20
PREFIXES = range(3, 10)
WIDTHS = (1, 2, 3)
FILTERS = 8
GAP = max(WIDTHS) - 1
# Frequent function words that tell the languages apart.
FUNCTION_WORDS = {
    "en": ("the", "of", "and", "to", "that", "is", "was", "for", "with"),
    "fr": ("le", "les", "des", "est", "et", "du", "dans", "pour", "une"),
    "de": ("der", "die", "und", "das", "den", "ist", "mit", "nicht", "von"),
    "es": ("el", "los", "las", "del", "que", "una", "por", "con", "para"),
}
_LANGUAGE = {w: i + 1 for i, words in enumerate(FUNCTION_WORDS.values()) for w in words}


@dataclass
class Encoded:
    """Texts as numbers: the distinct words' table cells and languages, and the texts as rows of them."""

    cells: np.ndarray  # distinct words x features; cell 0 is empty
    language: np.ndarray  # per text: 0 unknown, else its place in FUNCTION_WORDS, from 1
    order: np.ndarray  # word of each place; 0 is the gap between texts
    starts: np.ndarray  # first place of each text


def encode(texts: list[str]) -> Encoded:
    words, lengths = split_words(texts)
    codes, distinct = pd.factorize(words)
    distinct = np.asarray(distinct, dtype=object)
    longest = max(PREFIXES) + 1
    letters = np.asarray(distinct, dtype=f"U{longest}").view(np.uint32).reshape(len(distinct), longest) \
        if len(distinct) else np.zeros((0, longest), np.uint32)
    cells = [hash_words(distinct)]
    rolled = np.zeros(len(distinct), np.uint64)
    for i in range(max(PREFIXES)):
        rolled = mix(rolled * np.uint64(31) + letters[:, i] + np.uint64(1))
        if i + 1 in PREFIXES:  # only beginnings that the word goes beyond
            cells.append(np.where(letters[:, i + 1] > 0, rolled, np.uint64(0)))
    cells = np.stack(cells, 1) >> np.uint64(64 - TABLE_BITS)
    cells = np.concatenate([np.zeros((1, cells.shape[1]), np.uint64), cells]).astype(np.int32)
    text_of = np.repeat(np.arange(len(texts)), lengths)
    speaks = np.array([0] + [_LANGUAGE.get(w, 0) for w in distinct])[codes + 1]
    counts = np.bincount(text_of * 8 + speaks, minlength=8 * len(texts)).reshape(-1, 8)
    counts[:, 0] = 0
    order = np.zeros(len(words) + (GAP + 1) * len(texts), np.int64)
    order[np.arange(len(words)) + (GAP + 1) * text_of] = codes + 1
    starts = np.cumsum(lengths + GAP + 1) - lengths - GAP - 1
    return Encoded(cells, counts.argmax(1), order, starts)


def responses(vectors: np.ndarray, e: Encoded, weights: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Each filter's largest response in each text."""
    pooled = []
    for width, w in zip(WIDTHS, weights, strict=True):
        out = np.zeros((len(e.order), FILTERS), np.float32)
        for j in range(width):
            out[:len(out) - j] += (vectors @ w[j])[e.order[j:]]
        pooled.append(np.maximum.reduceat(out, e.starts, axis=0))
    return np.concatenate(pooled, 1)


@dataclass
class Model:
    """A trained classifier: hashed embedding table, filters, output layer, thresholds."""

    table: np.ndarray
    weights: list[np.ndarray]
    out: np.ndarray
    bias: float
    thresholds: np.ndarray

    def score(self, texts: list[str]) -> np.ndarray:
        scores = np.zeros(len(texts))
        for a, b in slices(texts):
            e = encode(texts[a:b])
            logit = np.maximum(responses(self.table[e.cells], e, self.weights), 0) @ self.out + self.bias
            scores[a:b] = 1 / (1 + np.exp(-np.clip(logit - self.thresholds[e.language], -30, 30)))
        return scores


def _log_odds(toxic, total, rate, prior=30.0):
    """Smoothed log of how much likelier a document with the feature is toxic."""
    return np.log((toxic + prior * rate) / (total * rate + prior * rate)).astype(np.float32)


def train(texts: list[str], toxic: np.ndarray, epochs: int = 20, seed: int = 1) -> Model:
    """Fit the classifier; each training text's embeddings leave that text's own label out."""
    y = np.asarray(toxic, np.float64)
    rate = float(np.clip(y.mean(), 1e-6, 1 - 1e-6)) if len(y) else 1e-9
    n_out = FILTERS * len(WIDTHS)
    features = len(PREFIXES) + 1
    rng = np.random.default_rng(seed)
    weights = [np.abs(rng.normal(0, 0.3, (w, features, FILTERS))).astype(np.float32) for w in WIDTHS]
    flat = Model(np.zeros(1 << TABLE_BITS, np.float32), weights, np.zeros(n_out), float(np.log(rate / (1 - rate))),
                 np.zeros(len(FUNCTION_WORDS) + 1))
    if not 0 < y.sum() < len(y):
        return flat
    encoded = [encode([t]) for t in texts]
    seen = [np.unique(e.cells) for e in encoded]
    total = np.bincount(np.concatenate(seen), minlength=1 << TABLE_BITS)
    hits = np.bincount(np.concatenate([s for s, t in zip(seen, y, strict=True) if t]), minlength=1 << TABLE_BITS)
    table = _log_odds(hits, total, rate)
    table[0] = 0
    # Only words with some evidence can win a filter; others count as a gap, which keeps training short.
    inputs = []
    for e, label in zip(encoded, y, strict=True):
        vectors = _log_odds(hits[e.cells] - label, total[e.cells] - 1, rate)
        vectors[e.cells == 0] = 0
        rows = vectors[e.order]
        near = np.convolve((vectors.max(1) > 0.25)[e.order], np.ones(2 * GAP + 1))[GAP:-GAP] > 0
        near[-1] = True
        inputs.append(np.concatenate([rows[near], np.zeros((GAP, features), np.float32)]))
    out, bias = np.full(n_out, 0.3), flat.bias - 1
    params = [*weights, out, np.array([bias])]
    sums = [np.full(p.shape, 1e-4) for p in params]
    for epoch in range(epochs):
        for batch in np.array_split(rng.permutation(len(y)), max(1, len(y) // 64)):
            x = np.concatenate([inputs[i] for i in batch])
            ends = np.cumsum([len(inputs[i]) for i in batch])
            grads = [np.zeros(p.shape) for p in params]
            pooled, wins = [], []
            for width, w in zip(WIDTHS, params, strict=False):
                r = np.zeros((len(x), FILTERS))
                for j in range(width):
                    r[:len(x) - j] += x[j:] @ w[j]
                win = np.stack([a + r[a:b].argmax(0) for a, b in zip([0, *ends[:-1]], ends, strict=True)])
                pooled.append(np.take_along_axis(r, win, 0))
                wins.append(win)
            p = np.concatenate(pooled, 1)
            z = np.maximum(p, 0) @ params[-2] + params[-1][0]
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y[batch]) / len(batch)
            grads[-1][0] = error.sum()
            grads[-2] = np.maximum(p, 0).T @ error + 1e-4 * params[-2]
            back = error[:, None] * params[-2] * (p > 0)
            for k, width in enumerate(WIDTHS):
                g = back[:, k * FILTERS:(k + 1) * FILTERS]
                for j in range(width):
                    at = np.minimum(wins[k] + j, len(x) - 1)
                    grads[k][j] = np.einsum("bfd,bf->df", x[at], g) + 1e-4 * params[k][j]
            for q, g, s in zip(params, grads, sums, strict=True):
                s += g * g
                q -= (0.1 * g / np.sqrt(s)).astype(q.dtype)
    model = Model(table, weights, params[-2], float(params[-1][0]), flat.thresholds)
    logits = []
    for x in inputs:
        one = Encoded(np.zeros((1, 1)), np.zeros(1), np.arange(len(x)), np.zeros(1, np.int64))
        logits.append(float((np.maximum(responses(x, one, weights), 0) @ model.out)[0] + model.bias))
    model.thresholds = _thresholds(np.array(logits), y, np.array([e.language[0] for e in encoded]))
    return model


def _thresholds(logits: np.ndarray, y: np.ndarray, language: np.ndarray) -> np.ndarray:
    """Per language, the logit that splits its training texts with the fewest errors.

    A language with few toxic texts keeps the threshold of all languages.
    """
    def best(z, t):
        order = np.argsort(z)
        z, t = z[order], t[order]
        errors = np.concatenate([[0], np.cumsum(t)]) + np.concatenate([np.cumsum((1 - t)[::-1])[::-1], [0]])
        least = np.flatnonzero(errors == errors.min())
        edges = np.concatenate([[z[0] - 1], (z[1:] + z[:-1]) / 2, [z[-1] + 1]])
        return float(edges[least[len(least) // 2]])

    common = best(logits, y)
    return np.array([best(logits[language == k], y[language == k]) if y[language == k].sum() >= 15 else common
                     for k in range(len(FUNCTION_WORDS) + 1)])


def is_held_out(doc_id="doc_id"):
    """True for the fifth of documents whose labels are kept for measuring."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Train on at most ``sample`` labelled documents outside the held-out fifth, chosen by hash of the id."""
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(sample).select("text", "toxic").toPandas())
    return train(filled(rows["text"]), rows["toxic"].to_numpy())


def score(docs: DataFrame, model: Model) -> DataFrame:
    """All columns of ``docs`` plus ``toxicity``, the score of its whole ``text`` (0 to 1, toxic from 0.5).

    Where ``docs`` has a column of that name, the new one is called ``toxicity_``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(filled(texts)))

    return docs.withColumn(free_name("toxicity", docs), toxicity("text"))
