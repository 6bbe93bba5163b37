"""The source mix: targets against step-by-step resharing, and what is taken."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from ledgerline.llm import mixture

SCHEMA = "doc_id long, text string, source string, size string"


def reshared(sizes):
    """Targets by the rule itself: cut at twice the source, share out the rest."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, open_, left = dict.fromkeys(sizes, 0.0), set(sizes), 1.5 * sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        above = {s for s in open_ if weight[s] * level > 2 * sizes[s]}
        for s in above or open_:
            target[s] = 2.0 * sizes[s] if above else weight[s] * level
        left -= sum(target[s] for s in above)
        open_ = open_ - above if above else set()
    return target


@pytest.mark.parametrize("block, group", [(2048, 65536), (7, 5)])
def test_taken_words_meet_the_targets(spark, monkeypatch, block, group):
    monkeypatch.setattr(mixture, "BLOCK_WORDS", block)
    monkeypatch.setattr(mixture, "GROUP_ROWS", group)
    rows = [(i, "w " * (i * 37 % 90), ["a", "b", "B", "é", None, "z"][min(5, i % 11)], "x") for i in range(200)]
    rows += [(500, None, "a", "x"), (501, "", "only empty", "x"), (502, "a b\x1fc \x0b d", "c", "x"),
             (503, "long " * 40000, "b", "x"), (7, rows[7][1], rows[7][2], "x")]
    got = mixture.mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    size = {d: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t, _, _ in rows}
    source = {d: s for d, _, s, _ in rows}
    sizes, taken = defaultdict(int), defaultdict(int)
    for d, _, s, _ in rows:
        sizes[s] += size[d]
    target = reshared(sizes)
    for r in got:
        assert r["size"] == size[r.doc_id] and r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(target[source[r.doc_id]])
        assert 0 <= r.taken <= 2 * r["size"] and (r.first_slot is None) == (r.taken == 0)
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - target[s]) <= 0.51 for s in sizes)
    again = mixture.mix_sources(spark.createDataFrame(rows[::-1], SCHEMA).repartition(3)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_every_stretch_of_the_schedule_is_mixed(spark):
    goals = spark.createDataFrame([(0, 3_000_000, 3_000_000), (1, 9_000_000, 1_000_000), (2, 1_000, 2_000)],
                                  "source_no int, source_size long, goal long")
    slots = mixture.schedule(goals).orderBy("slot").collect()
    assert sum(s.words for s in slots) == 4_002_000
    for i in range(0, 1900, 100):
        assert 70 <= sum(s.source_no == 0 for s in slots[i:i + 100]) <= 80


def test_documents_of_the_mix(spark):
    docs = spark.createDataFrame([(1, "a b", "s", "x"), (2, None, "s", "x")], SCHEMA)
    got = [(r.doc_id, r.text, r.mix.first_word, r.mix.words) for r in mixture.mixed_documents(docs).collect()]
    assert got == [(1, "a b", 0, 2), (1, "a", 0, 1)]
    assert mixture.mix_sources(docs.limit(0)).collect() == mixture.mixed_documents(docs.limit(0)).collect() == []


def test_the_written_mix_meets_its_targets_in_every_stretch(spark, monkeypatch):
    """Also with rows that share a doc_id or have none; the parts of a text join up to it."""
    monkeypatch.setattr(mixture, "BLOCK_WORDS", 50)
    rows = [(i if i % 4 else None, " ".join(f"{i}.{k}" for k in range(i % 90)) + " \n", "abc"[i % 3], "x") for i in range(300)]
    rows += [(7, "two words", "a", "x")] * 4
    got = mixture.mixed_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.mix.slot for r in got] == sorted(r.mix.slot for r in got)
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, text, source, _ in rows:
        sizes[source] += len(text.split())
    for r in got:
        assert len(r.text.split()) == r.mix.words
        taken[r.source] += r.mix.words
    target = reshared(sizes)
    assert all(abs(taken[s] - target[s]) <= 0.51 for s in sizes)
    whole = sum(target.values())
    for i in range(0, len(got) - 400, 200):  # every stretch is mixed alike
        stretch = got[i:i + 400]
        own, everything = sum(r.mix.words for r in stretch if r.source == "a"), sum(r.mix.words for r in stretch)
        assert abs(own / everything - target["a"] / whole) < 0.1
