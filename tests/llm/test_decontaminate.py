"""Leaked test items: retrieval against scoring every pair, and planted passages."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest

from ledgerline.llm import decontaminate
from ledgerline.llm.decontaminate import build_index, drop_leaks, find_leaks, halves, retrieve
from ledgerline.llm.textarrays import words

ITEMS = "item_id long, question string, answer string"


def made_up_text(rng, n):
    return " ".join("w" + str(int(300 * rng.random() ** 3)) for _ in range(n))


@pytest.mark.parametrize("at_once", [(1 << 16, 1 << 20), (9, 30)])
def test_retrieval_equals_scoring_every_passage(monkeypatch, at_once):
    monkeypatch.setattr(decontaminate, "PAIRS", at_once[0])
    monkeypatch.setattr(decontaminate, "POSTINGS", at_once[1])
    rng = random.Random(2)
    items = [made_up_text(rng, rng.randrange(5, 40)) for _ in range(80)]
    texts = [made_up_text(rng, rng.randrange(0, 400)) for _ in range(60)] + items[:5]
    index = build_index(list(range(80)), items, [""] * 80)
    found = words(texts)
    weights = {}
    for t in range(len(index.terms)):
        for at in range(index.starts[t, 0], index.starts[t, -1]):
            weights.setdefault(int(index.item[at]), {})[index.terms[t]] = index.weight[at]
    want, half = set(), index.window // 2
    for i in range(len(texts)):
        own = found.hashes[found.offsets[i]:found.offsets[i + 1]]
        for start in range(0, len(own), half):
            terms = set(own[start:start + index.window])
            want |= {(i, int(found.offsets[i]) + start, item) for item, w in weights.items()
                     if sum(x for t, x in w.items() if t in terms) >= 0.3}
    got = {(text, start, item) for text, start, item, _ in retrieve(index, found, 0.3)}
    assert got == want and len(want) > 50


def test_planted_items_are_found_and_clean_documents_stay(spark):
    rng = random.Random(4)
    items = [(i, made_up_text(rng, 20) + f" q{i}", f"answer number {i}" if i % 2 else made_up_text(rng, 15)) for i in range(40)]
    odd = [(100, None, None), (101, "", "..."), (3, items[3][1], items[3][2])]
    docs = []
    for i in range(60):
        text = made_up_text(rng, 500)
        if i < 40:
            text = f"{text}. {items[i][1].upper()}?\n{items[i][2]}! {text}"
        docs.append((i, text, "x"))
    docs += [(60, items[0][1], "question only"), (61, None, "x"), (62, "", "x"), (63, made_up_text(rng, 100000), "x")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    table = spark.createDataFrame(items + odd, ITEMS)
    found = find_leaks(docs, table).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(40)}
    assert np.isclose([r.question_overlap for r in found], 1).all()
    kept = drop_leaks(docs, table)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(40, 64))


def test_halves_and_empty_tables(spark):
    texts = spark.createDataFrame([(1, " a b\nc "), (2, "a"), (3, None)], "item_id long, text string")
    assert [tuple(r) for r in texts.select("item_id", *halves(texts.text)).collect()] == [
        (1, "a b", "c"), (2, "a", ""), (3, None, None)]
    none, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], ITEMS)
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert find_leaks(none, items).collect() == [] and find_leaks(docs, items).collect() == []


def test_only_the_leaking_row_of_an_id_is_dropped(spark):
    items = spark.createDataFrame([(1, "one two three four five six", "seven eight nine ten eleven twelve")], ITEMS)
    leak = "so: one two three four five six seven eight nine ten eleven twelve"
    docs = spark.createDataFrame([(5, leak), (5, "clean"), (None, leak), (None, "also clean")], "doc_id long, text string")
    assert sorted(r.text for r in drop_leaks(docs, items).collect()) == ["also clean", "clean"]


def test_scores_do_not_depend_on_the_number_of_rounds(spark, monkeypatch):
    rng = random.Random(6)
    items = [(i, made_up_text(rng, rng.randrange(10, 40)), made_up_text(rng, 12)) for i in range(50)]
    docs = [(i, f"{made_up_text(rng, 80)} {q} {a} {made_up_text(rng, 80)}") for i, q, a in items]
    docs, table = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, ITEMS)
    rows = lambda: sorted((r.doc_id, r.item_id, round(r.score, 9)) for r in find_leaks(docs, table).collect())
    once = rows()
    monkeypatch.setattr(decontaminate, "ROUND_WORDS", 700)
    assert rows() == once and len(once) >= 50


def test_memory_stays_bounded_for_long_texts():
    """A long text in the benchmark's own words, against a benchmark of thousands of short items."""
    rng = random.Random(8)
    items = [made_up_text(rng, rng.randrange(7, 41)) for _ in range(14_000)]
    index = build_index(list(range(len(items))), items, [""] * len(items))
    found = words([made_up_text(rng, 20_000)])
    tracemalloc.start()
    retrieve(index, found, 0.9)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 300e6
