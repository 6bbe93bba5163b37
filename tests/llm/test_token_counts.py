"""Token counts against cutting words up piece by piece."""

from __future__ import annotations

import os
import random

import pytest

from ledgerline.llm.token_counts import WORDS, LongestMatch, count_tokens, read_vocabulary


def greedy(word, vocabulary):
    pieces = 0
    while word:
        end = next((n for n in range(len(word), 0, -1) if word[:n] in vocabulary), 0)
        if not end:
            return 1
        word, pieces = word[end:], pieces + 1
    return pieces


@pytest.mark.parametrize("seed", range(30))
def test_small_vocabularies(seed):
    rng = random.Random(seed)
    word = lambda longest: bytes(rng.choice(b"abc") for _ in range(rng.randint(1, longest)))
    vocabulary = {word(6) for _ in range(rng.randint(1, 15))} | ({b"a", b"b", b"c"} if seed % 2 else set())
    automaton = LongestMatch(list(vocabulary))
    for _ in range(400):
        text = word(14)
        assert automaton.count(text) == greedy(text, vocabulary), (text, vocabulary)


def test_documents(spark):
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    texts = ["The unbelievable cats' tokens, 1234!", "  two\n\n spaces ", "Straße \U0001f600 日本語", None, "", "word " * 50000,
             "x" * 3000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    entries = set(vocabulary)
    want = {i: sum(greedy(w.encode(), entries) for w in WORDS.findall(t or "")) for i, t in enumerate(texts)}
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs, vocabulary).collect()}
    assert got == want and got[3] == got[4] == 0 and got[5] == 50001
    assert count_tokens(docs.limit(0), vocabulary).collect() == []
