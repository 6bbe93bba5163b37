"""Count the tokens of texts under a fixed vocabulary.

A word is cut into pieces by always taking the longest vocabulary entry that
comes next. A trie of the vocabulary with failure links does that in one pass over
the word's bytes: where the trie ends, the link says which pieces are now final
and where matching goes on. Only their number is stored, so a count never
builds the pieces.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources import read_table

#: The pieces of text that tokens never cross, as byte-level vocabularies define them.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Words whose counts a task remembers; it starts afresh beyond.
REMEMBERED = 500_000


class LongestMatch:
    """Automaton over bytes. State 0 is the root; `child` maps state * 256 +
    byte to a state; a failure link (`link`) leads to what is left after `popped`
    pieces are final, and is -1 where the text so far can't be cut up."""

    def __init__(self, vocabulary: list[bytes]):
        self.child: dict[int, int] = {}
        whole = [False]
        for entry in sorted(set(vocabulary) - {b""}):
            state = 0
            for byte in entry:
                state = self.child.setdefault(state * 256 + byte, len(whole))
                if state == len(whole):
                    whole.append(False)
            whole[state] = True
        self.link, self.popped = [-1] * len(whole), [0] * len(whole)
        level = [(key, state) for key, state in self.child.items() if key < 256]
        below: dict[int, list[tuple[int, int]]] = {}
        for key, state in self.child.items():
            below.setdefault(key >> 8, []).append((key, state))
        while level:
            for key, state in level:
                if whole[state]:
                    self.link[state], self.popped[state] = 0, 1
                    continue
                parent, byte = key >> 8, key & 255
                at, pieces = self.link[parent], self.popped[parent]
                while at >= 0 and at * 256 + byte not in self.child:
                    pieces += self.popped[at]
                    at = self.link[at]
                if at >= 0:
                    self.link[state], self.popped[state] = self.child[at * 256 + byte], pieces
            level = [pair for _, state in level for pair in below.get(state, ())]

    def count(self, word: bytes) -> int:
        """The number of pieces of a word; 1 if it can't be cut up."""
        child, link, popped = self.child, self.link, self.popped
        state, pieces = 0, 0
        for byte in word:
            while (key := state * 256 + byte) not in child:
                pieces += popped[state]
                state = link[state]
                if state < 0:
                    return 1
            state = child[key]
        while state > 0:
            pieces += popped[state]
            state = link[state]
        return pieces if state == 0 else 1


class WordCounts(dict):
    """Word -> number of tokens, worked out once per word."""

    def __init__(self, automaton: LongestMatch):
        self.automaton = automaton

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        count = self[word] = self.automaton.count(word.encode())
        return count


def read_vocabulary(path: str) -> list[bytes]:
    """The entries of a rank file: one per line, in base64, then its rank."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def count_tokens(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """One row per document: doc_id and n_tokens.

    A null or empty text has 0 tokens. Each input row gives a row; other columns
    are ignored. The vocabulary is sent to every executor.
    """
    held = docs.sparkSession.sparkContext.broadcast(LongestMatch(vocabulary))

    @F.arrow_udf("long")
    def tokens(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts = WordCounts(held.value)
        for texts in parts:
            yield pa.array([sum(map(counts.__getitem__, WORDS.findall(text.as_py() or ""))) for text in texts], pa.int64())

    return docs.select("doc_id", tokens("text").alias("n_tokens"))


def run_count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the vocabulary file in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_tokens(read_table(spark, data_dir, "documents"), read_vocabulary(path))
