"""Token alignment against a plain loop over all documents."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerline.llm.token_alignment import align_tokens
from ledgerline.llm.vocabularies import byte_letters
from ledgerline.sources import read_table

SCHEMA = "doc_id long, text string, text_key string, copies int"


@pytest.fixture(scope="module")
def both():
    folder = os.environ["TOKENIZER_DIR"]
    return (Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model"))


def one_by_one(rows, tokenizer, model):
    letters = byte_letters()
    tokenizer.encode_special_tokens = True
    found, documents = [], Counter()
    for doc_id, text in rows:
        groups = []
        if text:
            a = tokenizer.encode(" " + text, add_special_tokens=False)
            a = [(i, bytes(letters[c] for c in t)) for i, t in zip(a.ids, a.tokens)]
            b = [(i, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode())
                 for i, p in ((i, model.id_to_piece(i)) for i in model.encode(text))]
            if b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
                while a:
                    own_a, own_b, size_a, size_b = [], [], 0, 0
                    while not own_a or size_a != size_b:
                        if size_a <= size_b:
                            own_a.append(a[0][0])
                            size_a += len(a.pop(0)[1])
                        else:
                            own_b.append(b[0][0])
                            size_b += len(b.pop(0)[1])
                    groups.append((own_a, own_b))
        links = Counter((x, y) for own_a, own_b in groups for x in own_a for y in own_b)
        documents.update(links.keys())
        found.append((doc_id, groups, links))
    top = {}
    for (x, _), n in documents.items():
        top[x] = max(n, top.get(x, 0))
    for doc_id, groups, links in found:
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(links.values()),
               sum(n for pair, n in links.items() if documents[pair] == top[pair[0]]),
               sum(n * documents[pair] for pair, n in links.items()), hashlib.sha256(text.encode()).hexdigest() if groups else "")


ODD = [None, "", " ", "\n", "a", "  two  spaces\tand\r\nlines  　", "<|endoftext|> stays text <s></s> <0x41>", "ΔΔΔ 漢字かな交じり文 😀👩‍👩‍👧 é é ﬁ",
       "=" * 5000, "word " * 3000, "漢" * 3000, "x▁y ▁ z", "\x00\x01 control", "1234567890" * 20, "same text", "same text", "same text"]


def test_odd_texts_equal_a_plain_loop(spark, both, monkeypatch):
    monkeypatch.setattr("ledgerline.llm.token_alignment.UNFOLD", 50)
    rows = [(i if i % 5 else None, t) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    got = align_tokens(docs, *both)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(one_by_one(rows, *both), key=str)
    assert align_tokens(docs.limit(0), *both).collect() == []


def test_given_documents_equal_a_plain_loop(spark, data_root, both):
    docs = read_table(spark, f"{data_root}/sf0.001", "documents")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert sorted(map(tuple, align_tokens(docs, *both).collect())) == sorted(one_by_one(rows, *both))
