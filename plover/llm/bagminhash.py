"""BagMinHash: signatures whose agreement estimates weighted Jaccard similarity.

A shingle that occurs ``w`` times in a text owns the weight axis from 0 to
``w``, cut into the levels [0, 1), [1, 2), [2, 4), [4, 8) and so on.  Each level
has a Poisson process of points in time, at a rate equal to its width, and a
point also has a place on the level and one of the signature's slots.  Points
beyond ``w`` are passed over.  A slot keeps its earliest point.  Equal shingles
make equal points in every text, so two texts agree in a slot with probability
``sum(min(w1, w2)) / sum(max(w1, w2))``.  A process stops as soon as its time is
later than every slot's, which leaves most shingles with a single point.
"""

import numpy as np

from plover.llm.words import mix

_ID_BITS = 44


def bags(shingles: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text with their counts: text index, shingle, count.

    Shingles keep their upper 44 bits, which leaves room for the text index in
    one sortable number; a batch has fewer than 2**20 texts.
    """
    text = np.repeat(np.arange(len(lengths), dtype=np.uint64), lengths)
    keys = np.sort((text << np.uint64(_ID_BITS)) | (shingles >> np.uint64(64 - _ID_BITS)))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.concatenate([first, [len(keys)]]))
    keys = keys[first]
    return (keys >> np.uint64(_ID_BITS)).astype(np.int64), keys & np.uint64((1 << _ID_BITS) - 1), counts


def signatures(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, n_texts: int, slots: int) -> np.ndarray:
    """One row of ``slots`` earliest times per text; a text without shingles keeps infinity."""
    least = np.full(n_texts * slots, np.inf)
    # The levels of each shingle: the first starts at 0, level k > 0 at 2**(k - 1).
    levels = 1 + np.ceil(np.log2(count)).astype(np.int64)
    owner = np.repeat(np.arange(len(text)), levels)
    level = np.arange(len(owner)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.maximum(low, 1.0)
    text, limit = text[owner], count[owner]
    state = mix(shingle[owner] + mix(level.astype(np.uint64) + np.uint64(1)))
    time = np.zeros(len(owner))
    while len(text):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53) / width
        other = mix(state ^ np.uint64(0xD6E8FEB86659FD93))
        slot = ((other >> np.uint64(40)) % np.uint64(slots)).astype(np.int64)
        place = low + width * ((other & np.uint64(0xFFFFFFFF)).astype(np.float64) / 2.0**32)
        used = place < limit
        np.minimum.at(least, text[used] * slots + slot[used], time[used])
        there = np.flatnonzero(np.bincount(text, minlength=n_texts))
        latest = np.zeros(n_texts)
        latest[there] = least.reshape(n_texts, slots)[there].max(1)
        going = time < latest[text]
        text, limit, state, time, low, width = (x[going] for x in (text, limit, state, time, low, width))
    return least.reshape(n_texts, slots)


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band of each signature row."""
    n, slots = signature.shape
    parts = signature.view(np.uint64).reshape(n, bands, slots // bands)
    keys = np.broadcast_to(mix(np.arange(1, bands + 1, dtype=np.uint64)), (n, bands)).copy()
    for j in range(parts.shape[2]):
        keys = mix(keys * np.uint64(31) + parts[:, :, j])
    return keys.view(np.int64)


def parities(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, n_texts: int, words: int) -> np.ndarray:
    """A sketch of ``words`` 64-bit words per text, whose bits tell if an odd number of shingles fall on them.

    Repeats of a shingle fall on bits of their own.  Each shingle that only one of two texts has changes one bit, so
    their sketches never differ in more bits than the texts do in shingles.
    """
    owner = np.repeat(np.arange(len(text)), count)
    repeat = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    bit = mix(shingle[owner] + mix(repeat.astype(np.uint64))) % np.uint64(64 * words)
    sketch = np.zeros(n_texts * words, np.uint64)
    np.bitwise_xor.at(sketch, text[owner] * words + (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
    return sketch.reshape(n_texts, words).view(np.int64)


def overlap(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags given as sorted shingles and counts; two empty bags are equal."""
    (x, n), (y, m) = a, b
    total = int(n.sum() + m.sum())
    if not total:
        return 1.0
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    both = int(np.minimum(n[i], m[j]).sum())
    return both / (total - both)
