"""Quality scores: held-out accuracy, odd texts, and the additive model itself."""

from __future__ import annotations

import numpy as np

from ledgerline.llm import additive_model, quality
from ledgerline.sources import read_table


def test_additive_model_learns_an_interaction():
    x = np.random.default_rng(1).uniform(-1, 1, (6000, 4))
    y = (x[:, 0] * x[:, 1] > 0.2 * x[:, 2]).astype(float)  # a pair plus one feature
    model = additive_model.fit(x[:5000], y[:5000])
    assert ((model.predict(x[5000:]) > 0.5) == y[5000:]).mean() > 0.93


def test_one_label_or_none():
    x = np.zeros((4, 2))
    assert np.allclose(additive_model.fit(x, np.ones(4)).predict(x), 5 / 6)
    assert np.allclose(additive_model.fit(x[:0], np.ones(0)).predict(x), 0.5)


def test_held_out_documents_are_scored_well(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = read_table(spark, folder, "labels")
    rows = (quality.run_score_quality(spark, folder).join(labels, "doc_id").where("held_out")
            .select("predicted", "quality", "score").collect())
    assert len(rows) > 50
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark):
    docs = [(i, t, 0.1) for i, t in enumerate([None, "", "\n", "a" * 200000, "word. " * 50000, "\U0001f600 \U00020000", "ok then."])]
    docs = spark.createDataFrame(docs + [(None, "x", 0.1), (6, "ok then.", 0.1)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 0, 5), (2, None, 5), (3, 7, 5), (6, 1, 5), (6, 1, 5), (99, 1, 5)],
                                   "doc_id long, quality int, text int")
    got = quality.score_quality(docs, labels).collect()
    assert len(got) == 9 and all(0 <= r.score <= 1 for r in got)
    assert len({r.score for r in got if r.doc_id in (0, 1)}) == 1
    assert {r.score for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert quality.score_quality(docs.limit(0), labels).collect() == []
    assert quality.drop_low_quality(docs, labels.limit(0)).columns == docs.columns


def test_scores_equal_adding_up_the_tables_one_by_one():
    rng = np.random.default_rng(2)
    x = rng.integers(0, 6, (500, 3)).astype(float)  # many ties with the bins' edges
    model = additive_model.fit(x, (x[:, 0] + x[:, 1] * x[:, 2] > 9).astype(float))
    for row, got in zip(x[:60], model.predict(x[:60])):
        odds = model.intercept
        for term in model.terms:
            place = tuple(sum(edge <= row[f] for edge in edges) for f, edges in zip(term.features, term.edges))
            odds += term.table[place]
        assert np.isclose(got, 1 / (1 + np.exp(-odds)))


def test_the_first_cut_of_a_tree_is_the_best_of_all():
    rng = np.random.default_rng(3)
    for _ in range(20):
        pull, mass = rng.normal(size=9), rng.uniform(0.5, 2, 9)
        penalty = additive_model.PENALTY
        value = lambda a, b: pull[a:b].sum() / (mass[a:b].sum() + penalty)
        gain = lambda a, b: pull[a:b].sum() * value(a, b)
        cut = max(range(1, 9), key=lambda c: gain(0, c) + gain(c, 9))
        if gain(0, cut) + gain(cut, 9) > gain(0, 9):
            want = np.repeat([value(0, cut), value(cut, 9)], [cut, 9 - cut])
            assert np.allclose(additive_model.shallow_tree(pull, mass, 1), want)
