"""Importance resampling against a plain version of the same rules."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from ledgerline.llm.importance import resample
from ledgerline.sources import read_table

SCHEMA = "doc_id long, text string, weight string, rank int"


def runs(text, longest):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return len(words), [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plainly(rows, target, percent=10, min_words=20, longest=1, m=10_000, seed=2024):
    bucket = lambda run: crc32(run.encode()) % m
    corpus, wanted = (Counter(bucket(r) for t in texts for r in runs(t, longest)[1]) for texts in ([t for _, t in rows], target))
    s_all, t_all = corpus.total(), wanted.total()
    out = []
    for doc_id, text in rows:
        n_words, own = runs(text, longest)
        gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + m) / ((corpus[b] + 1) * (t_all + m)))) for b in map(bucket, own)]
        weight = math.floor(sum(gain) / len(gain)) if gain else 0
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n_words])
    entered = sorted((r for r in out if r[5] >= min_words), key=lambda r: (-r[3], r[0] is not None, r[0]))
    for rank, row in enumerate(entered[:percent * len(entered) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in out), key=str)


@pytest.mark.parametrize("longest", [1, 3])
def test_odd_documents(spark, longest):
    texts = [None, "", "...", "It's ÉCOLE école 漢字 x 12a-b_c", "long " * 50_000, "ÄÖ" * 9]
    rows = list(enumerate(texts)) + [(100 + i, " ".join(f"w{i * j % 17}" for j in range(i))) for i in range(60)]
    rows += [(150, rows[56][1]), (None, "a b c " * 10), (150, rows[56][1])]  # repeated and missing ids
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    target = spark.createDataFrame([("w3 w6 W9",), ("w3 école",), (None,)], "text string")
    got = resample(docs, target, percent=30, longest=longest)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect()), key=str) == plainly(rows, ["w3 w6 W9", "w3 école", None], 30, longest=longest)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a " * 30, "x", 1)] * 12, SCHEMA)
    assert resample(docs.limit(0), docs).collect() == []
    assert sorted(r["rank"] or 0 for r in resample(docs, docs.limit(0)).collect()) == [0] * 11 + [1]


def test_given_documents(spark, data_root):
    docs, target = (read_table(spark, f"{data_root}/sf0.01", t) for t in ("documents", "benchmark"))
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert sorted(map(tuple, resample(docs, target).collect()), key=str) == plainly(rows, [r.text for r in target.collect()])
