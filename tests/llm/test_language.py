"""Language identification: held-out accuracy, calibration, and odd texts."""

from __future__ import annotations

import numpy as np

from ledgerline.llm import language
from ledgerline.sources import read_table


def test_ngrams_stay_within_words():
    text, column = language.ngrams(["Ab, c", "", "ab"])
    # a, b, c; ^a ab b_ ^c c_; ^ab ab_ and c with its two ends
    assert np.bincount(text, minlength=3)[[0, 2]].tolist() == [11, 7]
    assert set(column[text == 2]) <= set(column[text == 0])


def test_held_out_documents_get_their_language(spark, data_root):
    folder = f"{data_root}/sf0.01"
    truth = read_table(spark, folder, "documents").select("doc_id", "lang")
    rows = language.run_identify_languages(spark, folder).where("held_out").join(truth, "doc_id").collect()
    right = [r.lang == r.lang_pred for r in rows]
    assert len(rows) > 100 and np.mean(right) > 0.97
    assert abs(np.mean([r.score for r in rows]) - np.mean(right)) < 0.05


def test_odd_texts(spark):
    rows = [(i, "the cat and the dog " * 3, "en") for i in range(20)]
    rows += [(i + 20, "der hund und die katze " * 3, "de") for i in range(20)]
    rows += [(50, None, "en"), (51, "", None), (52, "12 !?", "de"), (None, "und die katze", None),
             (53, "the dog " * 40000, None), (54, "\U00020000 \U0001f600 ш", None), (1, rows[1][1], "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language.identify_languages(docs).collect()
    by = {r.doc_id: (r.lang_pred, r.score) for r in got}
    assert len(got) == len(rows)
    assert by[50] == by[51] == by[52] == ("und", 0.0)
    assert by[None][0] == "de" and by[53][0] == "en" and by[54][0] in ("de", "en")
    nothing = language.identify_languages(docs.where("lang is null")).collect()
    assert {(r.lang_pred, r.score) for r in nothing} == {("und", 0.0)}
    assert language.identify_languages(docs.limit(0)).collect() == []


def slow_fit(rows, idf):
    """Follow the regularised leader one coordinate at a time, as the method is defined."""
    names, z, n = sorted({r[0] for r in rows}), {}, {}

    def weight(key):
        pull = z.get(key, 0.0)
        if abs(pull) <= language.L1:
            return 0.0
        shrunk = pull - language.L1 if pull > 0 else pull + language.L1
        return -shrunk / ((language.BETA + n.get(key, 0.0) ** 0.5) / language.ALPHA + language.L2)

    for _ in range(language.EPOCHS):
        for name, columns, counts in [r for i, r in enumerate(rows) if i % 5]:
            x = {int(c): 10 * k / sum(counts) * idf[c] for c, k in zip(columns, counts)} | {"bias": 1.0}
            scores = [sum(v * weight((c, k)) for c, v in x.items()) for k in range(len(names))]
            total = sum(np.exp(s) for s in scores)
            for k, known in enumerate(names):
                error = np.exp(scores[k]) / total - (known == name)
                for c, v in x.items():
                    w, g, old = weight((c, k)), v * error, n.get((c, k), 0.0)
                    z[c, k] = z.get((c, k), 0.0) + g - ((old + g * g) ** 0.5 - old ** 0.5) / language.ALPHA * w
                    n[c, k] = old + g * g
    return names, weight


def test_weights_equal_a_slow_fit():
    texts = ["the cat sat", "a dog and the cat", "der hund", "die katze und der hund", "le chat et le chien", "un chien"] * 2
    rows = [(name, *counts) for name, counts in zip(["en", "en", "de", "de", "fr", "fr"] * 2, language.counted(texts))]
    idf = np.linspace(1, 3, language.COLUMNS)
    model = language.fit(rows, idf)
    names, weight = slow_fit(rows, idf)
    assert model.languages == names
    used = sorted({int(c) for r in rows for c in r[1]})
    want = [[weight((c, k)) for k in range(3)] for c in used]
    assert np.allclose(model.weights[used], want) and np.allclose(model.bias, [weight(("bias", k)) for k in range(3)])
    columns, counts = next(language.counted(["the hund"]))
    scores = sum(10 * k / counts.sum() * idf[c] * model.weights[c] for c, k in zip(columns, counts)) + model.bias
    odds = np.exp(scores / model.temperature) / np.exp(scores / model.temperature).sum()
    (name,), (score,) = language.predict(model, ["the hund"])
    assert name == names[int(odds.argmax())] and np.isclose(score, odds.max())


def test_columns_may_have_any_name(spark):
    rows = [(i, ["the cat", "der hund"][i % 2], ["en", "de"][i % 2], i, "x", True) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int, lang_pred string, held_out boolean")
    got = language.identify_languages(docs)
    assert got.columns == ["doc_id", "held_out", "lang_pred", "score"]
    assert {(r.doc_id % 2, r.lang_pred) for r in got.collect()} == {(0, "en"), (1, "de")}
