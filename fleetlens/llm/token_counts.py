"""Token counts under a unigram vocabulary, by dynamic programming over a trie of words.

The best split of a word's first i characters doesn't depend on what follows.
Distinct words are visited in order, which walks their trie: the scores of a
prefix are computed once and shared by all words that begin with it, and the
count at a word's last character is stored as its value.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame

from fleetlens.llm.word_table import by_distinct_word

#: Marks the start of a word in the vocabulary.
START = "▁"


def rank_scores(pieces: Sequence[str]) -> dict[str, float]:
    """Log-probabilities by Zipf's law for pieces listed from the most frequent to the rarest."""
    total = math.log(sum(1 / (r + 1) for r in range(len(pieces))) or 1)
    return {p: -math.log(r + 1) - total for r, p in reversed(list(enumerate(pieces)))}


class Trie:
    """Counts tokens of words given in ascending order; remembers the path to the last one only."""

    def __init__(self, scores: dict[str, float]):
        self.scores, self.longest = scores, max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - 10
        self.word, self.path = "", [(0.0, 0)]  # for each prefix: best score, and minus its tokens

    def count(self, word: str) -> int:
        shared, path = 0, self.path
        for a, b in zip(self.word, word):
            if a != b:
                break
            shared += 1
        del path[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            size = len(word[end - 1].encode("utf-8", "surrogatepass"))  # a character outside the vocabulary is spelled in bytes
            score, tokens = path[end - 1]
            best = (score + size * self.unknown, tokens - size)
            for start in range(max(0, end - self.longest), end):
                if (own := self.scores.get(word[start:end])) is not None:
                    score, tokens = path[start]
                    best = max(best, (score + own, tokens - 1))
            path.append(best)
        self.word = word
        return -path[-1][1]


def count_tokens(docs: DataFrame, scores: dict[str, float], text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row and ``n_tokens``, the tokens in the most probable split of its whole text.

    Words are parted by white space.  Among equally probable splits the one
    with fewer tokens counts.  Null, empty and blank texts have no tokens; repeated rows come back as often.
    """

    def valuer() -> Callable[[list[str]], Iterator[bytes]]:
        trie = Trie(scores)
        return lambda words: (trie.count(START + w).to_bytes(4, "little") for w in words)

    def finisher() -> Callable[[bytes], tuple[int]]:
        return lambda counts: (int(np.frombuffer(counts, "<u4").sum()),)

    return by_distinct_word(docs, text, keep, lambda: str.split, valuer, finisher, "n_tokens long")
