"""Texts of a batch as flat numpy arrays, so per-word work is vectorised.

A task hands its texts to `slices`, which cuts the batch into pieces of a
bounded number of characters (one very long text is a piece of its own, never
cut), and `words` turns a piece into one hash per word with the words' offsets
per text. A word is a run of letters and digits, compared in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

#: Letters and digits all lie below this code point.
LETTERS_END = 0x32400
SLICE_CHARS = 1 << 16
#: Odd multiplier that gives each position of a word its own weight.
POSITION = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """`hashes[offsets[i]:offsets[i + 1]]` are the words of text i, in order."""

    hashes: np.ndarray
    offsets: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def folded() -> np.ndarray:
    """Code point -> its lower-case form for letters and digits, else 0."""
    table = np.zeros(LETTERS_END + 1, np.uint32)
    for point in range(LETTERS_END):
        char = chr(point)
        if char.isalnum():
            table[point] = ord(char.lower()[0])
    return table


@cache
def letter_values() -> np.ndarray:
    """A pseudo-random 64-bit value per folded code point, 0 for the others."""
    fold = folded().astype(np.uint64)
    return np.where(fold > 0, mix((fold + np.uint64(1)) * POSITION), np.uint64(0))


def code_points(texts: Sequence[str]) -> np.ndarray:
    """The texts' code points, each text followed by one line feed."""
    joined = "\n".join([*texts, ""])
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)


def slices(texts: Sequence[str | None]) -> Iterator[tuple[int, list[str]]]:
    """(index of the first text, texts) in pieces; a null text becomes ''."""
    start, size, piece = 0, 0, []
    for i, text in enumerate(texts):
        text = text if isinstance(text, str) else ""
        if piece and size + len(text) > SLICE_CHARS:
            yield start, piece
            start, size, piece = i, 0, []
        piece.append(text)
        size += len(text) + 1
    if piece:
        yield start, piece


def words(texts: Sequence[str]) -> Words:
    """One 64-bit hash per word of every text."""
    values = letter_values()[np.minimum(code_points(texts), LETTERS_END)]
    inside = values != 0
    edges = np.flatnonzero(np.diff(inside, prepend=False))  # each text ends outside
    starts, ends = edges[::2], edges[1::2]
    bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
    offsets = np.searchsorted(starts, bounds)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), offsets)
    lengths = ends - starts
    chars = values[inside]
    firsts = np.cumsum(lengths) - lengths
    position = np.arange(len(chars)) - np.repeat(firsts, lengths)
    weights = np.cumprod(np.full(int(lengths.max()), POSITION))
    return Words(mix(np.add.reduceat(chars * weights[position], firsts)), offsets)


def shingles(found: Words, n: int) -> Words:
    """One hash per run of n consecutive words; a shorter text has one run."""
    counts = np.diff(found.offsets)
    runs = np.where(counts >= n, counts - n + 1, (counts > 0).astype(counts.dtype))
    offsets = np.concatenate([[0], np.cumsum(runs)])
    if not offsets[-1]:
        return Words(np.zeros(0, np.uint64), offsets)
    first = np.repeat(found.offsets[:-1] - offsets[:-1], runs) + np.arange(offsets[-1])
    end = np.repeat(found.offsets[1:], runs)
    out = np.zeros(len(first), np.uint64)
    for k in range(n):
        at = first + k
        word = found.hashes[np.minimum(at, len(found.hashes) - 1)]
        out = out * POSITION + np.where(at < end, word, np.uint64(k + 1))
    return Words(mix(out), offsets)
