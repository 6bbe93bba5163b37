"""Identify the language of texts.

Sparse multinomial logistic regression on TF-IDF of character n-grams. N-grams
of one to three letters are hashed into a fixed number of columns; runs of other
characters count as one space. The document frequencies come from all documents that
may be learned from. Weights are fitted by follow-the-regularised-leader
with L1 and L2 penalties, which leaves most of them exactly zero, and a temperature
fitted on texts set aside makes the scores honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import cut, held_out, small
from ledgerline.llm.textarrays import LETTERS_END, code_points, folded, mix, slices
from ledgerline.sources import read_table

COLUMNS = 1 << 15
#: Texts of each language that the weights are fitted on at most, chosen by a
#: hash of their ids.
TRAINING_TEXTS = 800
EPOCHS = 4
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.5
UNKNOWN = "und"


class Model(NamedTuple):
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # column x language
    bias: np.ndarray
    temperature: float


@cache
def letters() -> np.ndarray:
    """Code point -> lower-case letter, 0 for all other characters."""
    fold = folded()
    return np.where([chr(c).isalpha() for c in range(LETTERS_END + 1)], fold, 0).astype(np.uint32)


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text, column) of every n-gram that holds a letter, in the texts' order."""
    chars = letters()[np.minimum(code_points(texts), LETTERS_END)].astype(np.uint64)
    text = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    kept = chars > 0
    kept[1:] |= chars[:-1] > 0  # one space after each run of letters; each text ends with one
    chars, text = chars[kept], text[kept]
    last = np.concatenate([[0], chars[:-1]]).astype(np.uint64)  # the text before ended with a space, as if 0
    before = np.concatenate([[0], last[:-1]]).astype(np.uint64)
    before[last == 0] = 0  # n-grams don't reach over a word's start
    pair = last << np.uint64(20) | chars
    grams = np.stack([chars, pair | np.uint64(1 << 60), before << np.uint64(40) | pair | np.uint64(1 << 61)], 1)
    used = np.stack([chars > 0, np.ones(len(chars), bool), last > 0], 1)
    column = (mix(grams[used]) >> np.uint64(49)).astype(np.int64)
    return np.repeat(text, used.sum(1)), column


def counted(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(columns, counts) of each text."""
    text, column = ngrams(texts)
    keys, counts = np.unique(text * COLUMNS + column, return_counts=True)
    ends = np.searchsorted(keys, np.arange(len(texts) + 1) * COLUMNS)
    for a, b in zip(ends, ends[1:]):
        yield keys[a:b] % COLUMNS, counts[a:b]


def document_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many of a task's texts hold each column; column COLUMNS is in all."""
    total, held = 0, np.zeros(COLUMNS, np.int64)
    for batch in batches:
        for _, texts in slices(batch["text"]):
            text, column = ngrams(texts)
            seen = np.zeros((min(len(texts), 256), COLUMNS), bool)
            bounds = np.searchsorted(text, np.arange(0, len(texts) + 256, 256))
            for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
                seen[text[a:b] - 256 * k, column[a:b]] = True
                held += seen.sum(0)
                seen[:] = False
            total += len(texts)
    yield pd.DataFrame({"column": np.arange(COLUMNS + 1), "texts": np.append(held, total)})


def fit(rows: list[tuple[str, np.ndarray, np.ndarray]], idf: np.ndarray) -> Model:
    """Fit on (language, columns, counts) rows, in an order that the caller has shuffled."""
    languages = sorted({r[0] for r in rows})
    label = {name: k for k, name in enumerate(languages)}
    x = [(np.append(c, COLUMNS), np.append(values(c, n, idf), 1.0), label[name]) for name, c, n in rows]
    z = np.zeros((COLUMNS + 1, len(languages)))
    n = np.zeros_like(z)

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    learned = [r for i, r in enumerate(x) if i % 5] or x
    for _ in range(EPOCHS):
        for at, value, k in learned:
            w = weights(at)
            gradient = softmax(value @ w)
            gradient[k] -= 1
            g = np.outer(value, gradient)
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA * w
            n[at] += g * g
    w = weights(np.arange(COLUMNS + 1))
    checks = [(value @ w[at], k) for at, value, k in x[::5]]
    options = np.geomspace(0.05, 20, 61)
    losses = [-sum(np.log(softmax(s / t)[k] + 1e-12) for s, k in checks) for t in options]
    return Model(languages, idf, w[:-1], w[-1], float(options[int(np.argmin(losses))]))


def values(columns: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF of one text; term frequencies are shares of its n-grams, times 10."""
    return 10 * counts / max(1, counts.sum()) * idf[columns]


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def predict(model: Model, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its probability."""
    names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
    if not model.languages:
        return names, scores
    table = 10 * model.idf[:, None] * model.weights
    for first, piece in slices(texts):
        text, column = ngrams(piece)
        total = np.bincount(text, minlength=len(piece))
        sums = np.stack([np.bincount(text, table[column, k], len(piece)) for k in range(table.shape[1])], 1)
        odds = softmax((sums / np.maximum(total, 1)[:, None] + model.bias) / model.temperature)
        for i in np.flatnonzero(total):
            names[first + i] = model.languages[int(odds[i].argmax())]
            scores[first + i] = odds[i].max()
    return names, scores


def learn(docs: DataFrame, texts_per_language: int = TRAINING_TEXTS) -> Model:
    """Learn from the text and lang of documents that are not held out."""
    known = docs.where("text is not null and lang is not null").where(~held_out(F.col("doc_id")))
    seen = known.select("text").mapInPandas(document_frequencies, "column int, texts long")
    holding = np.zeros(COLUMNS + 1)
    for column, texts in seen.groupBy("column").agg(F.sum("texts")).collect():
        holding[column] = texts
    idf = np.log((1 + holding[-1]) / (1 + holding[:-1])) + 1
    order = [F.xxhash64("doc_id", "lang"), F.col("doc_id")]
    chosen = (known.select("doc_id", "lang").withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
              .where(F.col("n") <= texts_per_language).select("doc_id", "lang").distinct())
    chosen = small(cut(chosen))  # so that texts needn't be shuffled to meet it

    def columns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [r for _, texts in slices(batch["text"]) for r in counted(texts)]
            yield pd.DataFrame({"place": batch["place"], "lang": batch["lang"], "columns": [r[0].astype(np.int32) for r in rows],
                                "counts": [r[1].astype(np.int32) for r in rows]})

    sample = (known.join(chosen, ["doc_id", "lang"]).select(F.xxhash64("doc_id", "text").alias("place"), "lang", "text")
              .mapInPandas(columns, "place long, lang string, columns array<int>, counts array<int>").toArrow())
    rows = sorted(zip(*(sample[c].to_pylist() if c in ("place", "lang") else map(np.asarray, sample[c].to_pylist())
                        for c in ("place", "lang", "columns", "counts"))), key=lambda r: r[:2])
    return fit([r[1:] for r in rows if len(r[2])], idf)


def identify_languages(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out (not learned from), lang_pred and
    score, the probability of that language.

    Learns from the given documents' own `lang`, then predicts from the text
    alone. A null text and one without letters are `und` with score 0, as are all
    texts if there is nothing to learn from. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text", "lang")
    held = docs.sparkSession.sparkContext.broadcast(learn(docs))

    @F.arrow_udf("lang_pred string, score double")
    def language(text: pa.Array) -> pa.Array:
        names, scores = predict(held.value, text.to_pylist())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language("text").alias("found"))
            .select("doc_id", "held_out", "found.*"))


def run_identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    return identify_languages(read_table(spark, data_dir, "documents"))
