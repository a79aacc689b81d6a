"""Words and word shingles of text batches as flat numpy arrays.

A batch of texts becomes one long array of 64-bit word hashes plus the number
of words of each text, so later steps run over whole batches and not per text.
Words are runs of letters, digits and underscores, lower-cased; a null text
counts as empty.
"""

import re
from itertools import chain

import numpy as np
import pandas as pd

WORD = re.compile(r"\w+")
SHINGLE = 5  # words per shingle in near-copy comparisons
_STEPS = np.random.default_rng(7).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def slices(texts: list[str], max_chars: int = 1 << 18):
    """``(start, end)`` runs of at most ``max_chars`` characters (or one text), which bound memory."""
    start = total = 0
    for i, text in enumerate(texts):
        if total and total + len(text) > max_chars:
            yield start, i
            start, total = i, 0
        total += len(text)
    if start < len(texts):
        yield start, len(texts)


def filled(texts: pd.Series) -> list[str]:
    """The texts with nulls as empty strings."""
    return ["" if t is None else t for t in texts.array]


def split_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All words of the texts in one array, and the number of words of each text."""
    per_text = [WORD.findall(t.lower()) for t in texts]
    lengths = np.fromiter(map(len, per_text), np.int64, len(per_text))
    words = np.empty(int(lengths.sum()), dtype=object)
    words[:] = list(chain.from_iterable(per_text))
    return words, lengths


def hash_words(words: np.ndarray) -> np.ndarray:
    """Stable 64-bit hashes, the same in every process."""
    return pd.util.hash_array(words, categorize=True) if len(words) else np.zeros(0, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(hashes: np.ndarray, lengths: np.ndarray, k: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words, text after text, and how many each text has.

    A text of one to ``k - 1`` words has one shingle of all its words; an empty text has none.
    """
    if len(lengths) and lengths.min() < k:
        padded = np.where(lengths > 0, np.maximum(lengths, k), 0)
        wide = np.zeros(int(padded.sum()), np.uint64)
        shift = np.cumsum(padded) - padded - (np.cumsum(lengths) - lengths)
        wide[np.arange(len(hashes)) + np.repeat(shift, lengths)] = hashes
        hashes, lengths = wide, padded
    if not len(hashes):
        return hashes, np.zeros(len(lengths), np.int64)
    n = len(hashes) - k + 1
    rolled = hashes[:n] * _STEPS[0]
    for j in range(1, k):
        rolled += hashes[j:n + j] * _STEPS[j]
    ends = np.cumsum(lengths)
    inside = np.arange(n) + k <= np.repeat(ends, lengths)[:n]
    return mix(rolled[inside]), np.maximum(lengths - k + 1, 0)
