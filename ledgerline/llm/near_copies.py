"""Similarity join of documents on their word n-grams.

Two documents are linked if the Jaccard similarity of their sets of five-word
runs (words in lower case, punctuation ignored) is at least 0.8. Candidates
come from MinHash banding; every candidate pair is then verified on its full
n-gram sets.

Texts with the same words in the same order are one class from the start, so
a text repeated a million times is compared once. Documents that share a band
meet in a bucket. The texts of a large bucket are much alike, so each is reduced
to the n-grams in which it differs from the bucket's shortest text; these tell as
much about two texts' overlap as the full sets, and thousands of texts fit into one
tile. Each pair of tiles is one group of work, and it returns link counts and a
spanning forest instead of pairs: output stays linear in the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import cut, numbered, small, without, written
from ledgerline.llm.components import connected_components
from ledgerline.llm.textarrays import Words, mix, shingles, slices, words
from ledgerline.sources import read_table

N_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
#: MinHash values computed per document at most.
MAX_HASHES = 96
#: Texts of a bucket that are compared by their full n-gram sets.
BUCKET = 256
#: Texts of one side of a tile of a larger bucket, and n-grams in which they differ.
TILE, TILE_GRAMS = 8192, 2_000_000


def banding(similarity: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """(bands, rows): the most selective banding that finds a pair of the given
    similarity with the given probability within the number of hashes."""
    options = [(max(1, ceil(log(1 - recall) / log(1 - similarity ** rows))) if similarity < 1 else 1, rows)
               for rows in range(1, 17)]
    fitting = [(bands, rows) for bands, rows in options if bands * rows <= max_hashes]
    return fitting[-1] if fitting else options[0]


def text_keys(found: Words, full: np.ndarray) -> list[bytes]:
    """128 bits that tell word sequences apart, for the texts `full`, which
    must be all those with any word."""
    if not len(full):
        return []
    starts = found.offsets[full]
    place = np.arange(len(found.hashes)) - np.repeat(starts, np.diff(found.offsets)[full])
    order = mix(found.hashes + mix(place.astype(np.uint64) + np.uint64(1)))
    both = np.stack([np.add.reduceat(order, starts), np.add.reduceat(mix(order), starts)], 1)
    return [key.tobytes() for key in both]


def signer(n: int, bands: int, rows: int):
    """A mapInPandas function: (doc_id, text) -> (doc_id, text_key, runs, bands)."""
    multipliers = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, bands_of, counts = [None] * len(batch), [None] * len(batch), np.zeros(len(batch), np.int64)
            for first, texts in slices(batch["text"]):
                found = words(texts)
                runs = shingles(found, n)
                full = np.flatnonzero(np.diff(found.offsets))
                if not len(full):
                    continue
                x = (runs.hashes >> np.uint64(32)).astype(np.uint32)
                starts = runs.offsets[full]
                counts[first:first + len(texts)] = np.diff(runs.offsets)
                low = np.stack([np.minimum.reduceat(x * m, starts) for m in multipliers], 1)
                low = low.astype(np.uint64).reshape(len(full), bands, rows)
                code = np.full((len(full), bands), np.uint64(7))
                for r in range(rows):
                    code = mix(code + low[:, :, r] + np.arange(1, bands + 1, dtype=np.uint64))
                for i, key, codes in zip(full, text_keys(found, full), code.view(np.int64)):
                    keys[first + i], bands_of[first + i] = key, codes
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_key": keys, "runs": counts, "bands": bands_of})

    return sign


def grams_of(n: int):
    """A mapInPandas function: (doc_id, text) -> (text_key, grams), distinct."""

    def cut_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, texts in slices(batch["text"]):
                found = words(texts)
                runs = shingles(found, n)
                full = np.flatnonzero(np.diff(found.offsets))
                grams = [np.unique(runs.hashes[runs.offsets[i]:runs.offsets[i + 1]]).view(np.int64) for i in full]
                yield pd.DataFrame({"text_key": text_keys(found, full), "grams": grams})

    return cut_up


def tile_links(similarity: float):
    """An applyInPandas function over the texts of one tile.

    `size` counts a text's n-grams; `grams` are those in which it differs from a
    set that all texts of the tile share (the empty set in small buckets). With
    differences x and y, two texts of sizes a and b have
    (a - |x| + b - |y|) / 2 + |x & y| n-grams in common.

    A pair counts in the first band that both texts share and nowhere else, so
    no pair is verified or counted twice.
    """

    def links(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("text_key", ignore_index=True)
        left = np.flatnonzero(tile["part"] == tile["part_a"])
        right = np.flatnonzero(tile["part"] == tile["part_b"])
        within = tile["part_a"][0] == tile["part_b"][0]
        band = int(tile["band"][0])
        bands = np.stack(tile["bands"])
        copies = tile["copies"].to_numpy()
        size, length = tile["size"].to_numpy(), tile["grams"].map(len).to_numpy()
        _, gram = np.unique(np.concatenate(tile["grams"].to_list()), return_inverse=True)
        ends = np.cumsum(length)
        other = np.concatenate([gram[:0], *(gram[ends[i] - length[i]:ends[i]] for i in right)])
        full = np.flatnonzero(length[right])
        starts = (np.cumsum(length[right]) - length[right])[full]
        mark = np.zeros(len(gram), bool)
        linked, root = np.zeros(len(tile), np.int64), np.arange(len(tile))
        for i in left:
            candidate = (bands[right] == bands[i]).argmax(axis=1) == band
            if within:
                candidate &= right > i
            if not candidate.any():
                continue
            own = gram[ends[i] - length[i]:ends[i]]
            common = (size[i] - length[i] + size[right] - length[right]) // 2
            if len(own) and len(full):
                mark[own] = True
                common[full] += np.add.reduceat(mark[other], starts, dtype=np.int64)
                mark[own] = False
            near = right[candidate & (common >= similarity * (size[i] + size[right] - common))]
            linked[i] += copies[near].sum()
            linked[near] += copies[i]
            joined = np.unique(root[np.append(near, i)])
            if len(joined) > 1:
                root[np.isin(root, joined)] = joined[0]
        keep = linked > 0
        return pd.DataFrame({"text_key": tile["text_key"][keep], "linked": linked[keep],
                             "root_key": tile["text_key"].to_numpy()[root[keep]]})

    return links


def gram_sets(docs: DataFrame, classes: DataFrame, keys: DataFrame, n: int) -> DataFrame:
    """(text_key, copies, bands, grams) of the classes whose text_key is in `keys`."""
    wanted = cut(classes.join(keys.select("text_key").distinct(), "text_key", "left_semi"))
    first = small(wanted.select(F.col("first_doc").alias("doc_id")).distinct())
    texts = (docs.join(first, "doc_id", "left_semi").union(docs.where("doc_id is null"))
             .mapInPandas(grams_of(n), "text_key binary, grams array<long>")
             .dropDuplicates(["text_key"]))
    return texts.join(wanted.select("text_key", "copies", "bands"), "text_key")


def large_tiles(docs: DataFrame, classes: DataFrame, members: DataFrame, n: int) -> DataFrame:
    """The tiles of buckets with many texts. Full n-gram sets move once per bucket, and
    only the differences from its shortest text once per pair of tiles."""
    bucket = ["band", "code"]
    chunks = F.ceil(F.col("members") / BUCKET).cast("int")
    members = members.withColumn("chunk", F.pmod(F.xxhash64("text_key", F.lit(1)), chunks).cast("int"))
    shortest = cut(members.groupBy(*bucket, "members").agg(F.min(F.struct("runs", "text_key"))["text_key"].alias("text_key")))
    # one copy for every chunk, so that no task joins all texts of a large bucket
    shared = cut(shortest.join(gram_sets(docs, classes, shortest, n), "text_key")
                 .select(*bucket, F.explode(F.sequence(F.lit(0), chunks - 1)).alias("chunk"), F.col("grams").alias("shared")))
    differing = written(
        members.join(gram_sets(docs, classes, members, n), "text_key").join(small(shared), [*bucket, "chunk"])
        .select("text_key", *bucket, "copies", "bands", F.size("grams").alias("size"),
                F.concat(F.array_except("grams", "shared"), F.array_except("shared", "grams")).alias("grams")), "near_copies")
    parts = F.ceil(F.greatest(F.count("*") / TILE, F.sum(F.size("grams")) / TILE_GRAMS)).cast("int")
    parts = small(cut(differing.groupBy(*bucket).agg(parts.alias("parts"))))
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.struct(
        F.least("part", k).alias("part_a"), F.greatest("part", k).alias("part_b")))
    return (differing.join(parts, bucket)
            .withColumn("part", F.pmod(F.xxhash64("text_key", F.lit(2)), F.col("parts")).cast("int"))
            .withColumn("pair", F.explode(pairs)).select("*", "pair.*").drop("pair", "parts"))


def near_copies(docs: DataFrame, similarity: float = SIMILARITY, n: int = N_WORDS,
                recall: float = RECALL) -> DataFrame:
    """One row per document: doc_id, class_id, n_links.

    `n_links` counts the other documents whose n-gram sets are at least
    `similarity` alike; `class_id` is the smallest doc_id that can be reached
    over such links. A text of fewer than n words has one n-gram, all its
    words. A null text and one without letters or digits have none: they link
    to nothing and are their own class. Every input row gives a row; rows that
    repeat a doc_id count as documents of their own. Other columns are ignored.
    """
    bands, rows = banding(similarity, recall)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = cut(docs.mapInPandas(signer(n, bands, rows), "doc_id long, text_key binary, runs long, bands array<long>"))
    classes = cut(signed.where("text_key is not null").groupBy("text_key", "bands")
                  .agg(F.min("doc_id").alias("first_doc"), F.min("runs").alias("runs"), F.count("*").alias("copies")))

    entries = classes.select("text_key", "runs", F.posexplode("bands").alias("band", "code"))
    buckets = (entries.groupBy("band", "code")
               .agg(F.count("*").alias("members"), F.sum(F.xxhash64("text_key").cast("decimal(38,0)")).alias("who"))
               .where("members > 1")
               # the same documents met in several bands: the first bucket is enough
               .groupBy("members", "who").agg(F.min(F.struct("band", "code")).alias("bucket"))
               .select("bucket.band", "bucket.code", "members"))
    members = cut(entries.join(buckets, ["band", "code"]))

    few, many = members.where(F.col("members") <= BUCKET), members.where(F.col("members") > BUCKET)
    whole = F.lit(0)
    tiles = (few.join(gram_sets(docs, classes, few, n), "text_key")
             .select("text_key", "band", "code", "copies", "bands", F.size("grams").alias("size"), "grams",
                     whole.alias("part"), whole.alias("part_a"), whole.alias("part_b")))
    links = [cut(rows.groupBy("band", "code", "part_a", "part_b")
                 .applyInPandas(tile_links(similarity), "text_key binary, linked long, root_key binary"))
             for rows in [tiles, *([] if many.isEmpty() else [large_tiles(docs, classes, many, n)])]]
    links = reduce(DataFrame.union, links)

    node = F.xxhash64("text_key")
    roots = connected_components(links.select(node.alias("a"), F.xxhash64("root_key").alias("b")))
    groups = (classes.join(links.groupBy("text_key").agg(F.sum("linked").alias("linked")), "text_key", "left")
              .withColumn("node", node).join(roots, "node", "left")
              .select("text_key", "first_doc", F.coalesce("root", "node").alias("root"),
                      (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("links")))
    first = groups.groupBy("root").agg(F.min("first_doc").alias("first"))
    named = groups.where("links > 0").join(first, "root").select("text_key", "first", "links")
    return (signed.join(named, "text_key", "left")
            .select("doc_id", F.coalesce("first", "doc_id").alias("class_id"),
                    F.coalesce("links", F.lit(0)).cast("long").alias("n_links")))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The documents, one row of each class: the one with the smallest doc_id.
    Rows that repeat a doc_id, or have none, are documents of their own."""
    rows = numbered(docs)
    linked = (near_copies(rows.select(F.col("row_key").alias("doc_id"), "row.text")).where("n_links > 0")
              .select(F.col("doc_id").alias("row_key"), "class_id"))
    linked = cut(linked.join(rows.select("row_key", "row.doc_id"), "row_key"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    kept = linked.groupBy("class_id").agg(first.alias("row_key"))
    return without(rows, cut(linked.join(kept, "row_key", "left_anti").select("row_key")))


def run_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_copies(read_table(spark, data_dir, "documents"))
