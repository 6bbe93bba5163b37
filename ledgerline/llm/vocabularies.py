"""Bytes behind the ids of tokenizer vocabularies."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable
    bytes stand for themselves, the others are numbered from U+0100 on."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level_pieces(tokenizer: Tokenizer) -> pa.Array:
    """Id -> bytes for a byte-level vocabulary; ids that are not in use are empty.
    An entry with other letters stands for its own UTF-8."""
    letters, names = byte_letters(), {i: name for name, i in tokenizer.get_vocab(with_added_tokens=True).items()}
    pieces = (names.get(i, "") for i in range(max(names, default=-1) + 1))
    return pa.array([bytes(map(letters.__getitem__, p)) if letters.keys() >= set(p) else p.encode() for p in pieces],
                    pa.large_binary())


#: Where byte-level tokenizers split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def plain_encoding(tokenizer: Tokenizer) -> tiktoken.Encoding:
    """The same byte-level vocabulary in a form that encodes several times as fast and
    treats the names of special tokens as plain text. Its ids must follow the order of its merges."""
    model = json.loads(tokenizer.to_str())["model"]
    merged = [model["vocab"]["".join(pair)] for pair in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the vocabulary's ids don't follow the order of its merges")
    pieces = byte_level_pieces(tokenizer)
    return tiktoken.Encoding("plain", pat_str=SPLIT, special_tokens={},
                             mergeable_ranks={pieces[i].as_py(): i for i in model["vocab"].values()
                                              if i not in tokenizer.get_added_tokens_decoder()})


def sentence_pieces(model: SentencePieceProcessor) -> pa.Array:
    """Id -> bytes for a sentencepiece model: U+2581 is a space, `<0xHH>` one byte."""
    return pa.array([bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                     else model.id_to_piece(i).replace("▁", " ").encode() for i in range(len(model))], pa.large_binary())


def joined(pieces: pa.Array, ids: np.ndarray | pa.Array) -> tuple[memoryview, np.ndarray]:
    """The bytes of all ids in a row, and where each id's bytes start; the
    last value is the end. One join with the vocabulary for a whole batch."""
    found = pc.take(pieces, pa.array(ids))
    _, offsets, data = found.buffers()
    ends = np.frombuffer(offsets, np.int64)[found.offset:found.offset + len(found) + 1] if offsets else np.zeros(1, np.int64)
    return memoryview(data or b"").cast("B"), ends
