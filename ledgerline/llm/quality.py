"""Score the quality of documents by the form of their texts.

A text becomes a few measures of form: lengths, shares of kinds of characters
and how much it repeats itself. An additive model with pairwise interactions learns
from labelled documents which forms are good. Whole texts are measured, in one
pass, and scored where they are read.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ledgerline.llm import additive_model
from ledgerline.llm.common import held_out
from ledgerline.llm.textarrays import LETTERS_END, code_points, shingles, slices, words
from ledgerline.sources import read_table

#: Labelled documents that the model learns from at most, taken by a hash of their ids.
TRAINING_ROWS = 20_000
ACCEPTED = 0.3
FEATURES = ("log_words", "word_length", "lower", "upper", "digits", "white", "sentence_ends", "commas", "symbols",
            "words_per_line", "words_per_sentence", "distinct_words", "distinct_runs")
LOWER, UPPER, DIGIT, WHITE, LINE, END, COMMA, SYMBOL = range(8)


@cache
def kinds() -> np.ndarray:
    """Code point -> kind of character."""
    table = np.full(LETTERS_END + 1, SYMBOL, np.uint8)
    for point in range(LETTERS_END):
        char = chr(point)
        if char.isalpha():
            table[point] = UPPER if char.isupper() else LOWER
        elif char.isdigit():
            table[point] = DIGIT
        elif char.isspace():
            table[point] = WHITE
    table[ord("\n")] = LINE
    table[[ord(c) for c in ".!?"]] = END
    table[[ord(c) for c in ",;:'\"()-"]] = COMMA
    return table


def distinct_share(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Distinct hashes of each text over all its hashes; 1 where it has none."""
    count = np.diff(offsets)
    text = np.repeat(np.arange(len(count), dtype=np.uint64), count)
    keys = np.sort((text << np.uint64(44)) | (hashes >> np.uint64(20)))
    first = np.concatenate([keys[:1] == keys[:1], keys[1:] != keys[:-1]])
    distinct = np.bincount((keys[first] >> np.uint64(44)).astype(np.int64), minlength=len(count))
    return np.where(count > 0, distinct / np.maximum(count, 1), 1.0)


def measures(texts: list[str]) -> np.ndarray:
    """One row of FEATURES per text."""
    text = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    kind = kinds()[np.minimum(code_points(texts), LETTERS_END)]
    counts = np.bincount(text * 8 + kind, minlength=8 * len(texts)).reshape(-1, 8).astype(float)
    chars = np.maximum(counts.sum(1) - 1, 1)  # without the line feed after each text
    found = words(texts)
    n_words = np.diff(found.offsets)
    runs = shingles(found, 3)
    letters = counts[:, LOWER] + counts[:, UPPER] + counts[:, DIGIT]
    return np.column_stack([
        np.log1p(n_words), letters / np.maximum(n_words, 1), counts[:, LOWER] / chars, counts[:, UPPER] / chars,
        counts[:, DIGIT] / chars, counts[:, WHITE] / chars, counts[:, END] / chars, counts[:, COMMA] / chars,
        counts[:, SYMBOL] / chars, n_words / counts[:, LINE], n_words / (counts[:, END] + 1),
        distinct_share(found.hashes, found.offsets), distinct_share(runs.hashes, runs.offsets)])


def all_measures(texts: list[str | None]) -> np.ndarray:
    parts = [measures(piece) for _, piece in slices(texts)]
    return np.concatenate(parts) if parts else np.zeros((0, len(FEATURES)))


@F.arrow_udf(ArrayType(DoubleType()))
def text_measures(text: pa.Array) -> pa.Array:
    return pa.array(list(all_measures(text.to_pylist())), pa.list_(pa.float64()))


def learn(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> additive_model.AdditiveModel:
    """Fit on at most `rows` labelled documents that are not held out."""
    labels = (labels.where("quality in (0, 1)").where(~held_out(F.col("doc_id"))).select("doc_id", "quality").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows))
    known = (docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")
             .select("doc_id", "quality", text_measures("text").alias("x")).collect())
    known.sort(key=lambda r: (r.doc_id, r.quality, r.x))
    x = np.array([r.x for r in known]).reshape(-1, len(FEATURES))
    order = np.random.default_rng(0).permutation(len(known))
    return additive_model.fit(x[order], np.array([r.quality for r in known], float)[order])


def scorer(spark: SparkSession, model: additive_model.AdditiveModel) -> Callable[[Column | str], Column]:
    """A column function: text -> probability that its quality is good."""
    held = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(held.value.predict(all_measures(text.to_pylist())), pa.float64())

    return score


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out (no label of it was learned
    from), score (0 to 1) and predicted (1 from a score of 0.3 on).

    A null text is scored as an empty one. Labels other than 0 and 1 are
    ignored; without labels every score is 0.5. Other columns are ignored.
    """
    score = scorer(docs.sparkSession, learn(docs, labels))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int")))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents with a score of at least 0.3."""
    score = scorer(docs.sparkSession, learn(docs, labels))
    return docs.where(score("text") >= ACCEPTED)


def run_score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
