"""Exact tokenizer output at about the speed of dictionary look-ups.

A tokenizer that drops white space treats a text's blank-separated pieces
independently, and each word of a piece too.  Pieces and words repeat a lot;
each is worked out once per Python worker and then looked up.  For tokenizers
that keep white space the whole text is encoded at once.
"""

import json
import os
from functools import cache

import numpy as np
import regex
from tokenizers import Tokenizer

_HELD = 400_000  # entries per table, about 80 MB; later ones are worked out anew each time


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # names of special tokens in a text are ordinary text
    return tokenizer


def pieces(text: str) -> list[str]:
    return text.replace("\n", " ").split(" ")


class Table(dict):
    """A dictionary that works out missing values, and keeps them while there is room."""

    def __init__(self, compute):
        super().__init__()
        self._compute = compute

    def __missing__(self, key):
        value = self._compute(key)
        if len(self) < _HELD:
            self[key] = value
        return value


class Words:
    """Splits pieces into the words that the tokenizer's model sees one at a time.

    Where the tokenizer lower-cases and splits by one pattern, pieces of plain
    letters (before U+0300, where the combining marks begin) go by that pattern
    directly; all others pass through the tokenizer's own steps.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        steps = json.loads(tokenizer.to_str())
        first = (steps["pre_tokenizer"].get("pretokenizers") or [{}])[0]
        lower = {"type": "Lowercase"} in (steps["normalizer"] or {}).get("normalizers", [])
        by_pattern = lower and first.get("type") == "Split" and first["behavior"] == "Removed" and first["invert"]
        self._pattern = regex.compile(first["pattern"]["Regex"]) if by_pattern else None

    def __call__(self, piece: str) -> list[str]:
        plain = piece.isprintable() and (piece.isascii() or max(piece) < "\u0300" and "\u0130" not in piece)
        if plain and self._pattern:
            found = self._pattern.findall(piece.lower())
            return found if piece.isascii() else [w if w.isascii() else self._split(w)[0][0] for w in found]
        return [word for word, _ in self._split(self._normalize(piece))]


class TokenIds:
    """Ids of whole texts as unsigned 32-bit numbers, the same as the tokenizer file's own.

    The name of a special token in a text becomes that token, so the few texts that hold one are encoded at once.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._names = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        encode = lambda text: self._tokenizer.encode(text, add_special_tokens=False).ids
        self._by_piece = not encode(" \n") and encode("a b\nc") == encode("a") + encode("b") + encode("c")
        split, tokenize = Words(self._tokenizer), self._tokenizer.model.tokenize
        words = Table(lambda word: np.array([t.id for t in tokenize(word)], np.uint32).tobytes())
        self._pieces = Table(lambda piece: b"".join(map(words.__getitem__, split(piece))))

    def __call__(self, text: str) -> np.ndarray:
        if self._by_piece and not any(name in text for name in self._names):
            return np.frombuffer(b"".join(map(self._pieces.__getitem__, pieces(text))), np.uint32)
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


@cache
def kept_token_ids(path: str) -> TokenIds:
    """One instance per Python worker, which later tasks of the worker use again."""
    return TokenIds(path)
