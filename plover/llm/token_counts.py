"""Greedy word-piece lengths of texts, in one pass over the characters of each word.

A word is cut into the longest vocabulary entries from its start.  The
vocabulary is a trie whose nodes know where matching goes on when no longer
entry fits (the failure link) and how many finished tokens that step gives
(the pops), so no character is read twice and no token string is built.  End
marks of word-end entries are ignored, and every single byte is an entry, so
each word can be cut.  Null and empty texts have no tokens.
"""

import json
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.llm.columns import free_name
from plover.llm.tokens import Table, Words, load, pieces
from plover.llm.words import filled


class Automaton:
    """Counts the greedy longest-match tokens of a word."""

    def __init__(self, entries):
        entries = set(entries) - {""}
        self.next: list[dict[str, int]] = [{}]
        text = [""]
        for entry in sorted(entries):
            node = 0
            for c in entry:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                    text.append(text[node] + c)
                node = self.next[node][c]
        self.link, self.pops = [-1] * len(text), [0] * len(text)
        level = [0]
        while level:
            below = []
            for parent in level:
                for c, node in self.next[parent].items():
                    below.append(node)
                    if text[node] in entries:
                        self.link[node], self.pops[node] = 0, 1
                        continue
                    at, popped = self.link[parent], self.pops[parent]
                    while at >= 0 and c not in self.next[at]:
                        at, popped = self.link[at], popped + self.pops[at]
                    if at >= 0:
                        self.link[node], self.pops[node] = self.next[at][c], popped
            level = below

    def count(self, word: str) -> int:
        node = tokens = 0
        for c in word:
            while c not in self.next[node]:
                tokens += self.pops[node]
                node = self.link[node]
                if node < 0:
                    raise ValueError(f"the vocabulary has no entry for {c!r}")
            node = self.next[node][c]
        while node > 0:
            tokens += self.pops[node]
            node = self.link[node]
        return tokens


@cache
def _counts(path: str) -> Table:
    """Token counts by blank-separated piece, one table per Python worker."""
    tokenizer = load(path)
    mark = json.loads(tokenizer.to_str())["model"].get("end_of_word_suffix") or ""
    automaton = Automaton(entry.removesuffix(mark) for entry in tokenizer.get_vocab(with_added_tokens=False))
    split = Words(tokenizer)
    return Table(lambda piece: sum(map(automaton.count, split(piece))))


def with_token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """All columns of ``docs`` plus ``n_tokens``, the greedy token count of its whole ``text``.

    Where ``docs`` has a column of that name, the new one is called ``n_tokens_``.
    """
    @F.pandas_udf("long")
    def n_tokens(texts: pd.Series) -> pd.Series:
        count = _counts(tokenizer).__getitem__
        return pd.Series([sum(map(count, pieces(t))) for t in filled(texts)], dtype="int64")

    return docs.withColumn(free_name("n_tokens", docs), n_tokens("text"))
