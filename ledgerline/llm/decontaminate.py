"""Find test items of a benchmark inside training documents.

The benchmark is small next to the corpus, so it becomes the index and every
training passage is a query against it. Items are scored with BM25 and each
item's weights are divided by their sum: 1.0 means that a passage holds all of
the item's words, whatever its length.

Passages are overlapping windows of words, long enough that any copy of an
item lies within one. Retrieval follows block-max WAND with a fixed threshold, a
batch of passages at a time: a passage goes on only if the largest weights of its
terms could reach the threshold, then only those blocks of items whose own
largest weights could, and only their items are scored. Nothing above the
threshold is missed. A retrieved item counts once its question and its answer
each share enough five-word runs with the passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import cut, numbered, without
from ledgerline.llm.textarrays import Words, shingles, slices, words
from ledgerline.sources import read_table

MIN_SCORE = 0.6
MIN_OVERLAP = 0.6
N_WORDS = 5
#: Blocks that the items are divided into; each term has a bound per block.
BLOCKS = 32
#: Words of benchmark text indexed at a time, about 300 bytes each; a larger
#: benchmark is searched in as many rounds as it needs.
ROUND_WORDS = 500_000
#: Pairs of a passage and a word, and postings, that are worked on at a time.
PAIRS, POSTINGS = 1 << 16, 1 << 20
K1, B = 1.2, 0.75


def halves(text: Column) -> list[Column]:
    """Question and answer of an item given as one text: its first and second
    half by words."""
    parts = F.split(F.trim(F.regexp_replace(text, r"\s+", " ")), " ")
    middle = F.ceil(F.size(parts) / 2).cast("int")
    return [F.array_join(F.slice(parts, 1, middle), " ").alias("question"),
            F.array_join(F.slice(parts, middle + 1, F.size(parts)), " ").alias("answer")]


class Index(NamedTuple):
    terms: np.ndarray  # sorted word hashes
    blocks: np.ndarray  # per term and block of items, the largest weight
    starts: np.ndarray  # term t is in the items item[starts[t, b]:starts[t, b + 1]] of block b
    item: np.ndarray
    weight: np.ndarray
    ids: np.ndarray
    questions: Words
    answers: Words
    window: int  # words of a passage; passages start every half window


class Statistics(NamedTuple):
    """What the weights need to know of the whole benchmark."""

    items: int
    words: int
    longest: int
    terms: np.ndarray  # sorted word hashes, at least those of the items to index
    holding: np.ndarray  # how many items have each


def build_index(ids: list[int], questions: list[str], answers: list[str], known: Statistics | None = None) -> Index:
    """BM25 index of the items; an item without words matches nothing. Items of like length
    share a block, as short ones have the largest weights. Without `known`, these are all items."""
    both = words([f"{q} {a}" for q, a in zip(questions, answers)])
    order = np.argsort(np.diff(both.offsets), kind="stable")
    ids, questions, answers = ([values[i] for i in order] for values in (ids, questions, answers))
    both = words([f"{q} {a}" for q, a in zip(questions, answers)])
    lengths = np.diff(both.offsets)
    terms, term = np.unique(both.hashes, return_inverse=True)
    item = np.repeat(np.arange(len(ids)), lengths)
    pair, times = np.unique(item * len(terms) + term, return_counts=True)
    item, term = pair // max(1, len(terms)), pair % max(1, len(terms))
    known = known or Statistics(len(ids), int(lengths.sum()), int(lengths.max(initial=1)), terms,
                                np.bincount(term, minlength=len(terms)))
    holding = known.holding[np.searchsorted(known.terms, terms)]
    idf = np.log1p((known.items - holding + 0.5) / (holding + 0.5))
    norm = K1 * (1 - B + B * lengths * known.items / max(1, known.words))
    weight = idf[term] * times * (K1 + 1) / (times + norm[item])
    weight /= np.bincount(item, weight, minlength=len(ids))[item]
    order = np.argsort(term, kind="stable")  # items stay in order
    item, term, weight = item[order], term[order], weight[order]
    place = term * BLOCKS + item * BLOCKS // max(1, len(ids))
    blocks = np.zeros(len(terms) * BLOCKS)
    np.maximum.at(blocks, place, weight)
    starts = np.searchsorted(place, np.arange(len(terms) * BLOCKS + 1)).astype(np.int32)
    starts = np.column_stack([starts[:-1].reshape(-1, BLOCKS), starts[BLOCKS::BLOCKS]])
    return Index(terms, blocks.reshape(-1, BLOCKS), starts, item, weight, np.array(ids, np.int64), words(questions), words(answers),
                 2 * max(1, known.longest))


def _distinct(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])]


def _portions(starts: np.ndarray, sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Cut rows into runs of about `most` in total size, only where a group starts."""
    before = np.concatenate([[0], np.cumsum(sizes)])
    bounds = np.append(starts, len(sizes))
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(before[bounds], before[bounds[first]] + most, side="right")) - 1)
        yield int(bounds[first]), int(bounds[last])
        first = last


def _score(index: Index, passage: np.ndarray, term: np.ndarray, enough: float) -> Iterator[tuple[np.ndarray, ...]]:
    """(passage, item, score) above the threshold, given the passages' terms in order."""
    starts = np.flatnonzero(np.diff(passage, prepend=-1))
    row = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(passage))))
    open_blocks = np.add.reduceat(index.blocks[term], starts) >= enough
    entry, block = np.nonzero(open_blocks[row] & (index.blocks[term] > 0))
    if not len(entry):
        return
    unit = passage[entry] * BLOCKS + block  # a passage and one of its open blocks
    order = np.argsort(unit, kind="stable")
    entry, block, unit = entry[order], block[order], unit[order]
    first = index.starts[term[entry], block].astype(np.int64)
    n = index.starts[term[entry], block + 1] - first
    for a, b in _portions(np.flatnonzero(np.diff(unit, prepend=-1)), n, POSTINGS):
        count = n[a:b]
        at = np.repeat(first[a:b] - np.cumsum(count) + count, count) + np.arange(count.sum())
        keys, group = np.unique(np.repeat(passage[entry[a:b]], count) * len(index.ids) + index.item[at], return_inverse=True)
        score = np.bincount(group, index.weight[at], minlength=len(keys))
        good = score >= enough
        yield *np.divmod(keys[good], len(index.ids)), score[good]


def retrieve(index: Index, found: Words, min_score: float) -> list[tuple[int, int, int, float]]:
    """(text, first word of the passage, item, score) of all passages and
    items that score at least `min_score`."""
    if not len(index.terms) or not len(found.hashes):
        return []
    term = np.minimum(np.searchsorted(index.terms, found.hashes), len(index.terms) - 1)
    hits = np.flatnonzero(index.terms[term] == found.hashes)
    text = np.searchsorted(found.offsets, hits, side="right") - 1
    half = index.window // 2
    # passages are numbered through the batch; a text of n words has n // half + 1, each two halves long
    first_passage = np.cumsum(np.concatenate([[0], np.diff(found.offsets) // half + 2]))
    step = (hits - found.offsets[text]) // half
    late, again = first_passage[text] + step + 1, step > 0
    pair = np.concatenate([late * len(index.terms) + term[hits],
                           (late[again] - 1) * len(index.terms) + term[hits[again]]])
    if not len(pair):
        return []
    passage, term = np.divmod(_distinct(pair), len(index.terms))

    enough = min_score - 1e-9
    going = np.bincount(passage, index.blocks.max(axis=1)[term])[passage] >= enough
    passage, term = passage[going], term[going]
    out = []
    for a, b in _portions(np.flatnonzero(np.diff(passage, prepend=-1)), np.ones(len(passage), np.int64), PAIRS):
        for passages, items, scores in _score(index, passage[a:b], term[a:b], enough):
            texts = np.searchsorted(first_passage, passages, side="right") - 1
            begins = found.offsets[texts] + (passages - first_passage[texts] - 1) * half
            out += zip(texts.tolist(), begins.tolist(), items.tolist(), scores.tolist())
    return out


def overlap(part: Words, item: int, passage: np.ndarray) -> float:
    """The share of an item part's five-word runs that the passage has too. A
    shorter part is one run; a part without words is always there."""
    own = part.hashes[part.offsets[item]:part.offsets[item + 1]]
    n = min(N_WORDS, len(own))
    if not n:
        return 1.0
    runs, there = (shingles(Words(x, np.array([0, len(x)])), n).hashes for x in (own, passage))
    return float(np.isin(runs, there).mean())


def searcher(held, min_score: float, min_overlap: float):
    """A mapInPandas function: (doc_id, text) -> its verified items."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index: Index = held.value
        for batch in batches:
            best = {}
            for first, texts in slices(batch["text"]):
                found = words(texts)
                for text, start, item, score in retrieve(index, found, min_score):
                    end = min(start + index.window, found.offsets[text + 1])
                    passage = found.hashes[start:end]
                    asked, answered = (overlap(p, item, passage) for p in (index.questions, index.answers))
                    if min(asked, answered) >= min_overlap:
                        key = (batch["doc_id"].iloc[first + text], int(index.ids[item]))
                        best[key] = max(best.get(key, (0.0, 0.0, 0.0)), (score, asked, answered))
            yield pd.DataFrame([(*k, *v) for k, v in best.items()],
                               columns=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    return search


def item_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(round, question, answer) -> per item, its round, number of words and distinct word hashes."""
    for batch in batches:
        both = words((batch["question"] + " " + batch["answer"]).to_list())
        terms = [np.unique(both.hashes[a:b]).view(np.int64) for a, b in zip(both.offsets[:-1], both.offsets[1:])]
        yield pd.DataFrame({"round": batch["round"], "n": np.diff(both.offsets), "terms": terms})


def statistics(terms: DataFrame, k: int) -> Statistics:
    """Statistics over all items for the words of one round's items."""
    items, n_words, longest = terms.agg(F.count("*"), F.sum("n"), F.max("n")).first()
    each = terms.select(F.explode("terms").alias("term"), "round")
    own = (each.groupBy("term").agg(F.count("*").alias("holding"), F.max((F.col("round") == k).cast("int")).alias("own"))
           .where("own = 1").toPandas())
    hashes = own["term"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return Statistics(items, n_words, longest, hashes[order], own["holding"].to_numpy()[order])


def find_leaks(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE,
               min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """Pairs of a document and a test item found in it: doc_id, item_id, the
    best passage's score (0 to 1), question_overlap and answer_overlap.

    `items` has item_id, question and answer. Case and punctuation don't count.
    Items and documents that are null or have no words match nothing; repeated
    items give one row; rows that repeat a doc_id each give theirs. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    items = items.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), *(
        F.coalesce(part, F.lit("")).alias(part) for part in ("question", "answer")))
    size = F.size(F.split(F.concat_ws(" ", "question", "answer"), r"\s+"))
    rounds = max(1, -(-(items.agg(F.sum(size)).first()[0] or 0) // ROUND_WORDS))
    items = items.withColumn("round", F.pmod(F.xxhash64("item_id"), F.lit(rounds)))
    terms = cut(items.mapInPandas(item_terms, "round long, n long, terms array<long>")) if rounds > 1 else None
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = None
    for k in range(rounds):
        rows = items.where(F.col("round") == k).orderBy("item_id").collect()
        known = statistics(terms, k) if rounds > 1 else None
        held = spark.sparkContext.broadcast(build_index(*([r[i] for r in rows] for i in range(3)), known))
        leaks = docs.mapInPandas(searcher(held, min_score, min_overlap), "doc_id long, item_id long, "
                                 "score double, question_overlap double, answer_overlap double")
        found = leaks if found is None else found.union(leaks)
    return found


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents in which no test item was found, each row judged by its own text."""
    rows = numbered(docs)
    leaks = find_leaks(rows.select(F.col("row_key").alias("doc_id"), "row.text"), items)
    return without(rows, cut(leaks.select(F.col("doc_id").alias("row_key")).distinct()))


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "benchmark").select("item_id", *halves(F.col("text")))


def run_find_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_leaks(read_table(spark, data_dir, "documents"), benchmark_items(spark, data_dir))
