"""Token counts of texts under a unigram model of subword pieces.

A word's pieces are those of its most likely segmentation, where the piece of
rank r in the vocabulary has a probability in proportion to 1 / (r + 1). Words
of the texts at hand are put into a trie; the best score and piece count up to each node
are computed once from the nodes above it, so words with a common beginning
share that work, and a word seen before costs one lookup.
"""

from __future__ import annotations

import base64
import functools
import math
import os

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalstats.executors import ensure_on_executors

# Words as byte-level vocabularies split them: with the space before them.
WORDS = regex.compile(r""" ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Nodes and words kept; a full trie starts anew, which changes no result.
MAX_NODES = 500_000
# Longer words are scored by themselves and not kept.
MAX_KEPT = 64


class Trie(dict):
    """Piece counts by word; a missing word is scored and, unless very long, kept."""

    def __init__(self, pieces: dict[bytes, int]):
        super().__init__()
        total = math.log(sum(1 / (rank + 1) for rank in pieces.values()))
        self.scores = {piece: -math.log(rank + 1) - total for piece, rank in pieces.items()}
        self.endings = {piece[k:] for piece in pieces for k in range(len(piece))}
        self.nodes: dict[tuple[int, int], tuple[int, float, int]] = {}

    def _best(self, word: bytes, end: int, path: list[tuple[float, int]]) -> tuple[float, int]:
        """Best score and its negated piece count for ``word[:end]``, given those of all shorter starts."""
        best = (-math.inf, 0)
        for start in range(end - 1, -1, -1):
            piece = word[start:end]
            if piece not in self.endings:
                break
            if piece in self.scores:
                score, count = path[start]
                best = max(best, (score + self.scores[piece], count - 1))
        return best

    def __missing__(self, text: str) -> int:
        word = text.encode("utf-8", "surrogatepass")
        keep = len(word) <= MAX_KEPT
        if len(self.nodes) + len(self) > MAX_NODES:
            self.nodes.clear()
            self.clear()
        node, path = 0, [(0.0, 0)]
        for end, byte in enumerate(word, 1):
            known = self.nodes.get((node, byte)) if keep else None
            if known is None:
                known = (len(self.nodes) + 1, *self._best(word, end, path))
                if keep:
                    self.nodes[node, byte] = known
            node = known[0]
            path.append(known[1:])
        count = -path[-1][1]
        if keep:
            self[text] = count
        return count


@functools.lru_cache(maxsize=2)
def trie(folder: str) -> Trie:
    """The trie of this process for the vocabulary ``byte_bpe_50k`` in ``folder``; it knows every byte."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        return Trie({base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)})


def token_count(docs: DataFrame, tokenizers: str, text: str = "text") -> Column:
    """Column with the number of tokens of column ``text``; a null or empty text has none.

    ``tokenizers`` is the folder with the vocabulary file, which every executor must have.
    """
    ensure_on_executors(docs.sparkSession)

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        known = trie(tokenizers)
        return pa.array([sum(map(known.__getitem__, WORDS.findall(t.as_py() or ""))) for t in texts], pa.int64())

    return count(F.col(f"`{text}`").cast("string"))
