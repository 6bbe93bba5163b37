"""Ids and decoded texts against the tokenizer's own results for whole texts."""

from __future__ import annotations

import os
import sys

import pytest
from tokenizers import Tokenizer

from ledgerline.llm.token_ids import decoder, encode
from ledgerline.sources import read_table

SCHEMA = "doc_id long, text string, part string, ids int"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def whole(rows, tokenizer):
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False)


def test_odd_texts_equal_the_tokenizer(spark, tokenizer):
    spaces = [c for c in map(chr, range(sys.maxunicode)) if c.isspace()] + ["​", "᠎", "﻿"]
    texts = [None, "", " ", "   ", "a", "it's  we'll\n\n\n x", "<|endoftext|>", " a  <|endoftext|> b<|endoftext|>", "é漢字 😀", "x" * 100_000,
             "the " * 20_000, "the cat", "the cat", "\x00\x7f"]
    texts += [f"a{c}b {c}c{c} d{c}{c}e {c} {c}" for c in spaces]
    rows = [(i if i % 4 else None, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    text = decoder(spark, tokenizer)
    got = [(r.doc_id, r.ids, r.text) for r in encode(docs, tokenizer).withColumn("text", text("ids")).collect()]
    assert sorted(got, key=str) == sorted(whole(rows, tokenizer), key=str)
    assert encode(docs.limit(0), tokenizer).collect() == []


def test_given_documents_survive_the_round_trip(spark, data_root, tokenizer):
    docs = read_table(spark, f"{data_root}/sf0.01", "documents")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    text = decoder(spark, tokenizer)
    got = sorted((r.doc_id, r.ids, r.text) for r in encode(docs, tokenizer).withColumn("text", text("ids")).collect())
    assert got == sorted(whole(rows, tokenizer))
    assert [(d, t) for d, _, t in got] == sorted((d, t or "") for d, t in rows)


def test_cut_sequences_decode_like_the_tokenizer(spark, tokenizer):
    ids = tokenizer.encode("漢字 😀é").ids
    rows = [(ids[a:b],) for a in range(len(ids)) for b in range(a, len(ids) + 1)] + [(None,)]
    got = spark.createDataFrame(rows, "ids array<int>").select("ids", decoder(spark, tokenizer)("ids").alias("text")).collect()
    assert [r.text for r in got] == [tokenizer.decode(r.ids or [], skip_special_tokens=False) for r in got]
