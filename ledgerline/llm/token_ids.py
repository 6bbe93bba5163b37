"""Encode texts to token ids through tables of distinct words, and back.

Spark splits the texts into words, each with the white space before it; tokens never
cross these. Words repeat endlessly, so each part of the documents (one Arrow batch)
makes a table of its distinct words and encodes each of them once. The ids are then
joined back by position: they take the place of the word wherever it stands. A part
needs nothing from other parts, so no text, word or id is shuffled.

Decoding joins the ids with the vocabulary's pieces, which are sent to all tasks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from tokenizers import Tokenizer

from ledgerline.llm.vocabularies import byte_level_pieces, joined
from ledgerline.sources import read_table

#: White space as Unicode defines it.
WHITE = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
#: Where a word ends and white space begins. Byte-level vocabularies end a token there too.
WORD_END = rf"(?=[\t-\r ])(?<=[^{WHITE}])"
#: Words that are encoded at a time.
AT_ONCE = 4096


def encode_words(tokenizer: Tokenizer, words: pa.StringArray) -> pa.ListArray:
    """The ids of each word. The tokenizer's results are bulky, so they are kept for few words at a time."""
    ids = [pa.array([], pa.list_(pa.int32()))]
    for start in range(0, len(words), AT_ONCE):
        found = tokenizer.encode_batch_fast(words[start:start + AT_ONCE].to_pylist(), add_special_tokens=False)
        ids.append(pa.array([f.ids for f in found], pa.list_(pa.int32())))
    return pa.concat_arrays(ids)


def in_place(words: pa.ListArray, table: pa.DictionaryArray, ids: pa.ListArray) -> pa.ListArray:
    """Documents of words -> documents of ids, given the ids of each distinct word."""
    placed = ids.take(table.indices)
    word_ends = np.cumsum(np.concatenate([[0], words.value_lengths().to_numpy()]))
    id_ends = np.cumsum(np.concatenate([[0], placed.value_lengths().to_numpy()])).astype(np.int32)
    return pa.ListArray.from_arrays(id_ends[word_ends], placed.flatten())


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """One row per document: doc_id and ids, as the tokenizer's own `encode`
    gives for the whole text without adding special tokens.

    The tokenizer must be byte-level. A null or empty text has no ids. Each input row gives a row,
    also where doc_id is null or repeated; other columns are ignored.
    """
    held = docs.sparkSession.sparkContext.broadcast(tokenizer.to_str())

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task on each core
        own = Tokenizer.from_str(held.value)
        for words in batches:
            table = words.flatten().dictionary_encode()
            yield in_place(words, table, encode_words(own, table.dictionary))

    words = F.split(F.coalesce("text", F.lit("")), WORD_END, -1)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), ids_of(words).alias("ids"))


def decoder(spark: SparkSession, tokenizer: Tokenizer):
    """A column function: ids -> text, special tokens included. Bytes that are
    not UTF-8, as a cut sequence may have, turn into U+FFFD; null gives ''."""
    held = spark.sparkContext.broadcast(byte_level_pieces(tokenizer))

    @F.arrow_udf("string")
    def text(ids: pa.Array) -> pa.Array:
        data, starts = joined(held.value, ids.flatten())
        ends = starts[np.cumsum(np.concatenate([[0], ids.value_lengths().fill_null(0).to_numpy()]))]
        return pa.array([str(data[a:b], "utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])], pa.string())

    return text


@F.arrow_udf(BinaryType())
def little_endian(ids: pa.Array) -> pa.Array:
    """The ids of each row as unsigned 32-bit integers in a row."""
    data = ids.flatten().to_numpy().astype("<u4")
    ends = np.cumsum(np.concatenate([[0], ids.value_lengths().to_numpy()]))
    return pa.array([data[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())


def sha256(value: Column) -> Column:
    return F.sha2(value, 256)


def run_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the text
    decoded from them, under the vocabulary file in TOKENIZER_DIR."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = decoder(spark, tokenizer)
    return encode(read_table(spark, data_dir, "documents"), tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), sha256(little_endian("ids")).alias("ids_sha256"),
        sha256(text("ids")).alias("decoded_sha256"))
