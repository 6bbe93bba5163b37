"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from ledgerline.llm.near_copies import banding, drop_near_copies, near_copies

SCHEMA = "doc_id long, text string, class_id string, linked int"


def grams(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [(d, grams(t)) for d, t in rows]
    parent = list(range(len(sets)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    links = [0] * len(sets)
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and len(a & b) >= 0.8 * len(a | b):
                links[i] += 1
                links[j] += 1
                parent[root(i)] = root(j)
    first = {}
    for i, (d, _) in enumerate(sets):
        first[root(i)] = min(d, first.get(root(i), d))
    return sorted((d, first[root(i)], links[i]) for i, (d, _) in enumerate(sets))


def made_up_rows(n_groups, copies, seed=5):
    """Random word texts, each with exact copies and copies with a few words changed."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n_groups):
        base = [rng.choice("abcdefghij") + str(rng.randrange(500)) for _ in range(rng.randrange(60, 200))]
        for _ in range(copies):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 4])):
                words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
            rows.append((len(rows), " ".join(words)))
    return rows


def test_banding_meets_the_recall():
    bands, rows = banding(0.8, 0.999)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.999 and bands * rows <= 96


@pytest.mark.parametrize("limits", [{}, {"BUCKET": 7, "TILE": 20}, {"BUCKET": 7, "TILE_GRAMS": 900}])
def test_links_and_classes_equal_brute_force(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(f"ledgerline.llm.near_copies.{name}", value)
    odd = [(9001, None), (9002, ""), (9003, "..."), (9004, "two words"), (9005, "Two, words!"), (9006, "word " * 30000),
           (9007, "...")]
    rows = made_up_rows(12, 9) + made_up_rows(1, 60, seed=8)
    rows = [(i, t) for i, (_, t) in enumerate(rows)] + odd
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], SCHEMA)
    got = near_copies(docs)
    assert got.columns == ["doc_id", "class_id", "n_links"]
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows)
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [d for d, c, _ in brute_force(rows) if d == c]


def test_no_documents(spark):
    assert near_copies(spark.createDataFrame([], SCHEMA)).collect() == []


def test_one_row_of_each_class_stays(spark):
    """Repeated rows, rows without an id, and an id that two different texts share."""
    text, other = (" ".join(f"{c}{i}" for i in range(50)) for c in "ab")
    rows = [(1, text), (1, text), (None, text), (2, text + " more"), (2, other), (3, None), (3, None), (None, "alone")]
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], SCHEMA).repartition(3)
    got = sorted(((r.doc_id, r.text) for r in drop_near_copies(docs).collect()), key=str)
    assert got == sorted([(1, text), (2, other), (3, None), (3, None), (None, "alone")], key=str)
