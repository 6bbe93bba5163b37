"""Drop lines that many documents share.

A line's key is the line without white space at its ends and with A-Z in lower
case. Lines whose key occurs in at least ten documents (menus, notices,
boilerplate) go from every document; all other lines stay as they are.

One pass counts the documents of every distinct key hash. The frequent hashes
are cut into shards of bounded size, and each shard becomes a minimal perfect
hash over two arrays, fingerprints and document counts. A second pass probes
these arrays with each document's line hashes, so lines are never joined or
shuffled. If all shards together would be too large to send to the executors,
they go in rounds, and the documents pass once a round.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import cut
from ledgerline.llm.perfect_hash import build
from ledgerline.llm.textarrays import mix
from ledgerline.sources import read_table

MIN_DOCUMENTS = 10
#: Keys of one shard, about 13 bytes each.
SHARD_KEYS = 1_000_000
#: Shards sent to the executors at once.
ROUND_SHARDS = 16
WHITE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines_of(text: Column) -> Column:
    """The lines of a text; a null text has one empty line, as an empty one has."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_hash(line: Column) -> Column:
    """Hash of a line's key. Lower-casing is restricted to A-Z."""
    key = F.btrim(line, F.lit(WHITE))
    ascii_only = F.octet_length(key) == F.char_length(key)
    return F.xxhash64(F.when(ascii_only, F.lower(key)).otherwise(F.translate(key, UPPER, LOWER)))


def frequent_lines(docs: DataFrame, min_documents: int) -> DataFrame:
    """(line, documents): hashes of non-empty keys in at least so many documents."""
    hashes = F.array_distinct(F.transform(lines_of(F.col("text")), line_hash))
    return (docs.select(F.explode(hashes).alias("line")).where(F.col("line") != F.xxhash64(F.lit("")))
            .groupBy("line").agg(F.count("*").alias("documents")).where(F.col("documents") >= min_documents))


def shard_index(keys: pd.DataFrame) -> pd.DataFrame:
    """One shard's (line, documents) rows as one pickled index."""
    lines = keys["line"].to_numpy().view(np.uint64)
    hashed = build(lines)
    place = hashed.index(lines)
    prints, counts = np.zeros(len(lines), np.uint64), np.zeros(len(lines), np.uint32)
    prints[place] = mix(~lines)
    counts[place] = np.minimum(keys["documents"], 2**32 - 1)
    return pd.DataFrame({"shard": keys["shard"][:1], "index": [pickle.dumps((hashed, prints, counts))]})


def document_counts(lines: np.ndarray, shards: dict, n_shards: int) -> np.ndarray:
    """The number of documents of each line hash, 0 for those not indexed."""
    lines = lines.view(np.uint64)
    shard_of = (lines % np.uint64(n_shards)).astype(np.int64)
    counts = np.zeros(len(lines), np.int64)
    for shard, (hashed, prints, documents) in shards.items():
        own = np.flatnonzero(shard_of == shard)
        place = hashed.index(lines[own])
        known = (place >= 0) & (prints[place] == mix(~lines[own]))
        counts[own[known]] = documents[place[known]]
    return counts


def prober(shards, n_shards: int):
    """Column function: (line hashes, flags so far) -> flags of the lines to drop."""

    @F.arrow_udf("array<boolean>")
    def frequent(parts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        index = {shard: pickle.loads(data) for shard, data in shards.value.items()}
        for hashes, so_far in parts:
            lines = hashes.flatten().to_numpy()
            flags = document_counts(lines, index, n_shards) > 0
            if len(so_far.flatten()):
                flags |= so_far.flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum(np.concatenate([[0], hashes.value_lengths().to_numpy()]))
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flags))

    return frequent


def drop_shared_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, counts: bool = True) -> DataFrame:
    """The documents with `text` reduced to the lines that stay, joined by a
    line feed, and with `counts` two more columns, n_lines (before) and n_dropped.

    Every row of the input counts as one document and gives one row; other
    columns pass through (with `counts`, columns named n_lines or n_dropped are replaced).
    A null text becomes an empty one with one line.
    """
    spark = docs.sparkSession
    frequent = cut(frequent_lines(docs.select("text"), min_documents))
    n_shards = max(1, -(-frequent.count() // SHARD_KEYS))
    shard = F.expr(f"cast(pmod(cast(line as decimal(20,0)) + if(line < 0, 18446744073709551616, 0), {n_shards}) as int)")
    indexes = cut(frequent.withColumn("shard", shard).groupBy("shard")
                  .applyInPandas(shard_index, "shard int, index binary"))
    out = docs.select(F.struct("*").alias("row"), lines_of(F.col("text")).alias("lines"),
                      F.array().cast("array<boolean>").alias("drop"))
    for start in range(0, n_shards, ROUND_SHARDS):
        rows = indexes.where(F.col("shard").between(start, start + ROUND_SHARDS - 1)).collect()
        held = spark.sparkContext.broadcast({r["shard"]: bytes(r["index"]) for r in rows})
        out = out.withColumn("drop", prober(held, n_shards)(F.transform("lines", line_hash), "drop"))
        if start + ROUND_SHARDS < n_shards:
            out = cut(out)
            held.unpersist()
    kept = F.array_join(F.filter("lines", lambda _, i: ~F.get("drop", i)), "\n")
    numbers = {"n_lines": F.size("lines"), "n_dropped": F.size(F.filter("drop", lambda x: x))} if counts else {}
    return out.select(*(kept.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c not in numbers),
                      *(number.cast("long").alias(name) for name, number in numbers.items()))


def run_drop_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped",
                                          F.sha2("text", 256).alias("kept_sha256"))
