"""Align the tokens of two tokenizers over the same texts.

Wherever both tokenizers end a token at the same byte, the text is cut; the
tokens between two cuts belong together and are linked. How many documents link a pair
of ids tells which ids of one vocabulary stand for which of the other.

Copies are common in a corpus and tokenising is dear, so equal texts are grouped first,
by their full text, and each distinct text is tokenised and aligned once. Its
pairs count as often as it occurs, and its measures are joined back to the
documents by a digest, so whole texts are shuffled once only.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerline.llm.common import small, written
from ledgerline.llm.textarrays import slices
from ledgerline.llm.vocabularies import byte_level_pieces, joined, plain_encoding, sentence_pieces
from ledgerline.sources import read_table

#: Links that are unfolded at a time.
UNFOLD = 1 << 20
ALIGNED = ("text_key binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "pairs array<struct<pair: long, links: long>>")


class Tokens(NamedTuple):
    """Tokens of several texts in a row."""

    ids: np.ndarray
    text: np.ndarray  # which text each belongs to
    ends: np.ndarray  # where each ends, in bytes of all texts


def laid_out(texts: list[bytes], ids: list[list[int]], pieces: pa.Array) -> Tokens:
    """The tokens of the texts they spell exactly; those of other texts are left out."""
    counts = np.array([len(i) for i in ids], np.int64)
    flat = np.fromiter(chain.from_iterable(ids), np.int64, counts.sum())
    data, starts = joined(pieces, flat)
    bounds = starts[np.cumsum(np.concatenate([[0], counts]))]
    exact = np.array([data[a:b] == text for a, b, text in zip(bounds[:-1], bounds[1:], texts)], bool)
    text = np.repeat(np.arange(len(texts)), counts)
    begins = np.cumsum([0] + [len(t) for t in texts])[:-1]
    ends = starts[1:] - bounds[text] + begins[text]
    return Tokens(*(column[exact[text]] for column in (flat, text, ends)))


def only(tokens: Tokens, texts: np.ndarray) -> Tokens:
    keep = np.isin(tokens.text, texts)
    return Tokens(*(column[keep] for column in tokens))


def pair_counts(a: Tokens, b: Tokens, group_a: np.ndarray, group_b: np.ndarray, base: int) -> tuple[np.ndarray, ...]:
    """(text, pair, links): how often each text links each pair of ids; pair is a * base + b.
    Links are unfolded and added up piece by piece, so a long group needs no more room."""
    first = np.searchsorted(group_b, group_a)
    partners = np.searchsorted(group_b, group_a, side="right") - first
    sofar = np.cumsum(partners)
    found = []
    start = 0
    while start < len(partners):
        end = max(start + 1, int(np.searchsorted(sofar, (sofar[start - 1] if start else 0) + UNFOLD, side="right")))
        n = partners[start:end]
        at = np.repeat(first[start:end] - np.cumsum(n) + n, n) + np.arange(n.sum())
        key = np.stack([np.repeat(a.text[start:end], n), np.repeat(a.ids[start:end] * base, n) + b.ids[at]])
        order = np.lexsort(key[::-1])
        key = key[:, order]
        new = np.flatnonzero(np.concatenate([[True], (key[:, 1:] != key[:, :-1]).any(0)]))
        found.append(np.vstack([key[:, new], np.diff(np.append(new, key.shape[1]))]))
        start = end
    if len(found) < 2:
        return tuple(found[0]) if found else (np.zeros(0, np.int64),) * 3
    text, pair, links = np.concatenate(found, 1)
    order = np.lexsort((pair, text))
    text, pair, links = text[order], pair[order], links[order]
    new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (pair[1:] != pair[:-1])]))
    return text[new], pair[new], np.add.reduceat(links, new)


def spelled(a: Tokens, b: Tokens, last_a: np.ndarray, last_b: np.ndarray, n_texts: int, symbols: pa.Array) -> list[str]:
    """SHA-256 of each text's groups, written as `a1,a2|b1;a3|b2,b3`; '' for texts without tokens.

    `symbols` holds each number with a comma, then each with `|`, then each with `;`.
    """
    n = len(symbols) // 3
    before = lambda last: np.cumsum(last) - last  # the group of each token
    ids = np.concatenate([a.ids + n * last_a, b.ids + 2 * n * last_b])
    order = np.lexsort((np.repeat([0, 1], [len(a.ids), len(b.ids)]), np.concatenate([before(last_a), before(last_b)])))
    data, starts = joined(symbols, ids[order])
    bounds = starts[np.searchsorted(np.concatenate([a.text, b.text])[order], np.arange(n_texts + 1))]
    return [hashlib.sha256(data[x:y - 1]).hexdigest() if y > x else "" for x, y in zip(bounds[:-1], bounds[1:])]


def align(texts: list[str], ids_a: list[list[int]], ids_b: list[list[int]], pieces_a: pa.Array, pieces_b: pa.Array,
          symbols: pa.Array) -> pa.RecordBatch:
    """One row of measures per text. Only texts that both sets of tokens spell exactly have any."""
    spaced = [b" " + t.encode("utf-8", "surrogatepass") for t in texts]
    a, b = laid_out(spaced, ids_a, pieces_a), laid_out(spaced, ids_b, pieces_b)
    both = np.intersect1d(a.text, b.text)
    a, b = only(a, both), only(b, both)
    last_a, last_b = np.isin(a.ends, b.ends), np.isin(b.ends, a.ends)
    text, pair, links = pair_counts(a, b, np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b, len(pieces_b))
    per_text = lambda values, weights=None: np.bincount(values, weights, minlength=len(texts)).astype(np.int64)
    pairs = pa.StructArray.from_arrays([pa.array(pair), pa.array(links)], ["pair", "links"])
    ends = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.record_batch({
        "n_a": per_text(a.text), "n_b": per_text(b.text), "n_groups": per_text(a.text[last_a]), "n_links": per_text(text, links),
        "groups_sha256": pa.array(spelled(a, b, last_a, last_b, len(texts), symbols), pa.string()),
        "pairs": pa.ListArray.from_arrays(ends, pairs)})


def aligner(held):
    """A mapInArrow function: (text_key, copies, text) -> ALIGNED."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, pieces_a, model = held.value
        second = SentencePieceProcessor(model_proto=model)
        pieces_b = sentence_pieces(second)
        numbers = range(max(len(pieces_a), len(pieces_b)))
        symbols = pa.array([b"%d%c" % (i, mark) for mark in b",|;" for i in numbers], pa.large_binary())
        for batch in batches:
            for start, texts in slices(batch["text"].to_pylist()):
                ids_a = [first.encode_ordinary(" " + t) for t in texts]
                found = align(texts, ids_a, second.encode(texts, num_threads=1), pieces_a, pieces_b, symbols)
                own = batch.slice(start, len(texts))
                yield pa.record_batch({"text_key": own["text_key"], "copies": own["copies"]} | dict(zip(found.schema.names, found.columns)))

    return run


def digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def align_tokens(docs: DataFrame, tokenizer: Tokenizer, model: SentencePieceProcessor) -> DataFrame:
    """One row per document: doc_id; n_a and n_b, its tokens under the byte-level tokenizer
    (given a space and the text) and the sentencepiece model; n_groups; n_links;
    n_best, the links whose pair is the most common one of its first id; count_sum, the
    sum over all links of how many documents link the pair; groups_sha256, a digest of the groups.

    A null or empty text, and one that either tokenizer changes (as by normalising it),
    has no tokens: all its numbers are 0 and the digest is ''. Each input row is a document
    of its own, also where doc_id is null or repeated. Other columns are ignored.
    """
    held = docs.sparkSession.sparkContext.broadcast(
        (plain_encoding(tokenizer), byte_level_pieces(tokenizer), model.serialized_model_proto()))
    distinct = docs.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    aligned = written(distinct.select(digest(F.col("text")).alias("text_key"), "copies", "text").mapInArrow(aligner(held), ALIGNED),
                      "aligned")
    pairs = aligned.select("text_key", "copies", F.inline("pairs"))
    first_id = F.expr(f"pair div {len(model)}")
    counts = pairs.groupBy("pair").agg(F.sum("copies").alias("documents")).withColumn("first_id", first_id)
    top = counts.groupBy("first_id").agg(F.max("documents").alias("top"))
    counts = written(counts.join(top, "first_id").select("pair", "documents", (F.col("documents") == F.col("top")).alias("best")), "pairs")
    sums = (pairs.join(small(counts), "pair").groupBy("text_key")
            .agg(F.sum(F.when(F.col("best"), F.col("links"))).alias("n_best"),
                 F.sum(F.col("links") * F.col("documents")).alias("count_sum")))
    measures = aligned.drop("pairs", "copies").join(sums, "text_key", "left")
    numbers = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), digest(F.col("text")).alias("text_key"))
            .join(measures, "text_key", "left")
            .select("doc_id", *(F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in numbers),
                    F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")))


def run_align_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two vocabulary files come from the folder in TOKENIZER_DIR."""
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    model = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    return align_tokens(read_table(spark, data_dir, "documents"), tokenizer, model)
