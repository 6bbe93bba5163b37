"""Draw documents that resemble a target collection, by importance resampling.

Documents and target texts become bags of hashed word runs. A bucket's gain is the
logarithm of how much likelier the target is to use it than the corpus; a
document's weight is its mean gain. Random noise of a fixed shape (Gumbel's) is added and
the highest scores are drawn, which is a weighted draw without replacement.

Texts are handled as UTF-8 bytes: one table of 256 bytes lower-cases A-Z and blanks
everything between words, `split` gives the words, and CRC-32 of a run goes on
from that of the run one word shorter. Counters add up what a task has seen,
so only a few thousand counts are shuffled, however common a word is.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline.llm.common import cut
from ledgerline.sources import read_table

RUN_WORDS = 1
BUCKETS = 10_000
PERCENT = 10
MIN_WORDS = 20
SEED = 2024
#: Byte -> itself, its lower case for A-Z, or a blank for what is neither a letter, a digit nor beyond ASCII.
TABLE = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(TABLE).split()


def run_hashes(words: list[bytes], longest: int) -> Iterator[list[int]]:
    """CRC-32 of all runs of 1, 2, ... `longest` words, joined by blanks."""
    sums = list(map(crc32, words))
    yield sums
    spaced = [b" " + word for word in words] if longest > 1 else []
    for n in range(1, longest):
        sums = list(map(crc32, spaced[n:], sums))
        yield sums


def count_buckets(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(buckets, np.int64)
        for batch in batches:
            sums: Counter[int] = Counter()
            for text in batch["text"]:
                for hashes in run_hashes(words_of(text.as_py()), longest):
                    sums.update(hashes)
            np.add.at(seen, np.fromiter(sums.keys(), np.int64, len(sums)) % buckets, np.fromiter(sums.values(), np.int64, len(sums)))
        full = np.flatnonzero(seen)
        yield pa.record_batch({"bucket": full, "runs": seen[full]})

    counts = np.zeros(buckets, np.int64)
    for bucket, runs in (texts.select("text").mapInArrow(count, "bucket long, runs long")
                         .groupBy("bucket").agg(F.sum("runs")).collect()):  # one row per bucket at most
        counts[bucket] = runs
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of both shares, one added to every count, rounded down."""
    n, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (all_corpus + n) / ((s + 1.0) * (all_target + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variable that depends on the id alone, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def ranked(rows: DataFrame, percent: int, min_words: int) -> DataFrame:
    """Add `rank` to the drawn rows. Scores are whole numbers of a narrow range, so counting them
    tells how many rows lie above each; only rows of equal score are sorted."""
    rows = rows.withColumn("entered", F.col("n_words") >= min_words)
    levels = rows.where("entered").groupBy("score").agg(F.count("*").alias("level"))
    above = F.sum("level").over(Window.orderBy(F.desc("score"))) - F.col("level")
    total = F.sum("level").over(Window.partitionBy())
    levels = levels.select(F.col("score").alias("at"), above.alias("above"), F.floor(total * percent / 100).alias("drawn"))
    place = F.col("above") + F.row_number().over(Window.partitionBy("entered", "score").orderBy("doc_id"))
    return (rows.join(levels, F.col("entered") & (F.col("score") == F.col("at")), "left")
            .withColumn("rank", place.cast("long")).withColumn("rank", F.when(F.col("rank") <= F.col("drawn"), F.col("rank"))))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
             longest: int = RUN_WORDS, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """One row per document: doc_id, n_features (word runs), weight, score and
    rank (1 for the highest score; null for those not drawn).

    Draws `percent` of the documents with at least `min_words` words; equal scores go to the
    smaller doc_id. A null or empty text has no runs and weight 0. Rows that
    repeat a doc_id are documents of their own with the same noise. `target`
    needs a column text. Other columns are ignored.
    """
    table = gains(count_buckets(docs, longest, buckets), count_buckets(target, longest, buckets))
    held = docs.sparkSession.sparkContext.broadcast(table)
    fields = StructType([StructField(name, LongType()) for name in ("n_words", "n_features", "weight")])

    @F.arrow_udf(fields)
    def weigh(texts: pa.Array) -> pa.Array:
        gain, out = held.value, np.zeros((len(texts), 3), np.int64)
        for row, text in zip(out, texts):
            words = words_of(text.as_py())
            runs = np.fromiter((h for hashes in run_hashes(words, longest) for h in hashes), np.int64)
            row[:] = len(words), len(runs), gain[runs % buckets].sum() // max(1, len(runs))
        return pa.StructArray.from_arrays(list(map(pa.array, out.T.copy())), names=fields.names)

    rows = cut(docs.select(F.col("doc_id").cast("long").alias("doc_id"), weigh("text").alias("found")).select("doc_id", "found.*")
               .withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)))
    return ranked(rows, percent, min_words).select("doc_id", "n_features", "weight", "score", "rank")


def run_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, those most like the benchmark's texts."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
