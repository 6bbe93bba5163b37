"""Nearest neighbours by inner product, with an adaptive scan of dimensions.

One more dimension gives all candidates the same length, so the largest inner
product is the smallest distance. Vectors are rotated at random and dealt into lists
around centres. A query scans the lists nearest to it. Within a list, vectors lie in
blocks of columns: after each block a hypothesis test compares the distance so far,
scaled up to all dimensions, with the k-th best, and drops candidates that are almost
surely farther. After a random rotation, the error of such an estimate is known: it
shrinks with every column read. The k-th best is that of the candidates that look nearest after the first block. What is left is ranked by the exact inner product of the original
vectors. How many lists to scan is measured: true neighbours of some queries are
found by brute force, and enough lists are taken to hold nearly all of them.

Lists of any size are worked on in blocks of bounded size, and so are the queries
that meet there, so a vector repeated a million times is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import cut
from ledgerline.sources import read_table

NEIGHBOURS = 20
#: Vectors that centres are fitted on, and queries that the number of lists is measured on.
SAMPLE_VECTORS, SAMPLE_QUERIES = 40_000, 100
COVERAGE = 0.98
MAX_LISTS = 2048
BLOCK_VECTORS, BLOCK_QUERIES = 4096, 512
COLUMNS = 16
#: Standard deviations by which an estimated distance must exceed the k-th best.
CONFIDENCE = 2.0


class Lists(NamedTuple):
    radius: float  # common length of the extended vectors
    rotation: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray

    def rotate(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Extended by one dimension (0 for queries) and rotated."""
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.radius**2 - (vectors**2).sum(1), 0))
        return np.column_stack([vectors, rest]) @ self.rotation


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of a from all rows of b."""
    return np.maximum((a**2).sum(1)[:, None] - 2 * a @ b.T + (b**2).sum(1), 0)


def centres_of(points: np.ndarray, n: int, rounds: int = 8) -> np.ndarray:
    """Centres by k-means, started from the first n distinct points."""
    _, first = np.unique(points, axis=0, return_index=True)
    centres = points[np.sort(first)[:n]]
    for _ in range(rounds):
        nearest = np.concatenate([distances(part, centres).argmin(1) for part in np.array_split(points, len(points) // 4096 + 1)])
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def scan(block: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, int]:
    """Rows of a rotated block that may be among the k nearest to the query, and
    how many components were read to find them."""
    n, dims = block.shape
    if n <= k:
        return np.arange(n), 0
    alive, so_far, kth, read = np.arange(n), np.zeros(n), np.inf, 0
    for start in range(0, dims, COLUMNS):
        part = block[alive, start:start + COLUMNS] - query[start:start + COLUMNS]
        so_far = so_far + np.einsum("ij,ij->i", part, part)
        read += part.size
        seen = min(start + COLUMNS, dims)
        if not start and n > 4 * k:
            likely = np.argpartition(so_far, 2 * k)[:2 * k]
            kth = np.partition(((block[likely] - query) ** 2).sum(1), k - 1)[k - 1]
            read += 2 * k * dims
        error = np.sqrt((dims - seen) / (seen * (dims / 2 + 1)))  # relative standard deviation of the estimate
        near = so_far * dims / seen <= kth * (1 + CONFIDENCE * error) * (1 + 1e-9) + 1e-12
        alive, so_far = alive[near], so_far[near]
    if len(alive) > k:
        kth = np.partition(so_far, k - 1)[k - 1]
        alive = alive[so_far <= kth * (1 + 1e-9) + 1e-12]
    return alive, read


def exact(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products in double precision, equal for equal vectors."""
    return (vectors * query).sum(axis=1)


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def searcher(held, k: int):
    """A cogrouped function: candidates and queries of one block -> its k best per query."""

    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(vectors) and len(queries):
            ids, x = vectors["vec_id"].to_numpy(), np.stack(vectors["vector"])
            block = held.value.rotate(x)
            wanted = np.stack(queries["vector"])
            for query_id, q, turned in zip(queries["query_id"], wanted, held.value.rotate(wanted, query=True)):
                near, _ = scan(block, turned, k + 1)  # the query itself may be among them
                near = near[ids[near] != query_id]
                scores = exact(x[near], q)
                found += [(query_id, ids[near[i]], scores[i]) for i in best(ids[near], scores, k)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    return search


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) in double precision, without null and zero vectors, those
    with null or non-finite components, and those not of the commonest length. Of rows
    that repeat a vec_id, the smallest vector stays."""
    whole = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
            .where("vec_id is not null and vector is not null").where(whole).where(F.exists("vector", lambda v: v != 0)))
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (size["size"] if size else 0)).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def fit_lists(rows: DataFrame, count: int) -> Lists:
    """Centres from a bounded sample, chosen by a hash of the ids."""
    radius = rows.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, v: a + v * v)))).first()[0]
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).toPandas()
    x = np.stack(sample["vector"])
    rotation, _ = np.linalg.qr(np.random.default_rng(11).standard_normal((x.shape[1] + 1,) * 2))
    lists = Lists(radius, rotation, np.zeros((1, x.shape[1] + 1)), np.array([count]))
    wanted = int(np.clip(np.sqrt(count) / 2, 1, min(MAX_LISTS, len(x) // 8 + 1)))
    return lists._replace(centres=centres_of(lists.rotate(x), wanted))


def lists_needed(placed: DataFrame, queries: DataFrame, lists: Lists, k: int) -> int:
    """How many lists hold COVERAGE of the true neighbours of some queries."""
    sample = queries.orderBy(F.xxhash64("vec_id", F.lit(1)), "vec_id").limit(SAMPLE_QUERIES).toPandas()
    ids, wanted = sample["vec_id"].to_numpy(), np.stack(sample["vector"])

    def all_scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own, x = batch["vec_id"].to_numpy(), np.stack(batch["vector"])
            for number, (query_id, q) in enumerate(zip(ids, wanted)):
                scores = np.where(own == query_id, -np.inf, x @ q)
                top = best(own, scores, k)
                yield pd.DataFrame({"query": number, "vec_id": own[top], "score": scores[top], "list": batch["list"].to_numpy()[top]})

    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    true = (placed.mapInPandas(all_scores, "query int, vec_id long, score double, list int")
            .withColumn("n", F.row_number().over(order)).where(F.col("n") <= k).toPandas())
    turn = distances(lists.rotate(wanted, query=True), lists.centres).argsort(1).argsort(1)
    return int(np.quantile(turn[true["query"], true["list"]], COVERAGE, method="higher")) + 1


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """query_id, rank (from 1), vec_id and score (the exact inner product) of each
    query's k nearest vectors found; ties go to the smaller vec_id.

    Both tables have vec_id and embedding. A vector with the query's vec_id is the
    query itself and no candidate. See `usable` for vectors that take no part and
    for rows that repeat a vec_id; other columns are ignored.
    """
    spark = vectors.sparkSession
    schema = "query_id long, vec_id long, score double"
    rows = cut(usable(vectors))
    count = rows.count()
    if not count:
        return spark.createDataFrame([], schema).selectExpr("query_id", "1 as rank", "vec_id", "score")
    queries = cut(usable(queries).where(F.size("vector") == F.lit(len(rows.first()["vector"]))))
    lists = fit_lists(rows, count)
    held = spark.sparkContext.broadcast(lists)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = held.value.rotate(np.stack(batch["vector"]))
            yield batch.assign(list=distances(x, held.value.centres).argmin(1).astype(np.int32))

    placed = cut(rows.mapInPandas(place, "vec_id long, vector array<double>, list int"))
    sizes = np.zeros(len(lists.centres), np.int64)
    for number, size in placed.groupBy("list").count().collect():
        sizes[number] = size
    probes = lists_needed(placed, queries, lists, k) if queries.count() else 1

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            turned = held.value.rotate(np.stack(batch["vector"]), query=True)
            order = distances(turned, held.value.centres).argsort(1)
            enough = (np.cumsum(sizes[order], 1) <= k).sum(1) + 1  # never fewer than k candidates, if there are
            yield pd.DataFrame({"query_id": batch["vec_id"], "vector": batch["vector"], "list": [
                o[:max(probes, n)].astype(np.int32) for o, n in zip(order, enough)]})

    asked = cut(queries.mapInPandas(choose, "query_id long, vector array<double>, list array<int>"))
    met = (asked.select(F.explode("list").alias("list")).groupBy("list").agg(F.count("*").alias("queries"))
           .join(placed.groupBy("list").agg(F.count("*").alias("members")), "list")
           .select("list", F.ceil(F.col("members") / BLOCK_VECTORS).cast("int").alias("blocks"),
                   F.ceil(F.col("queries") / BLOCK_QUERIES).cast("int").alias("rounds")))
    met = cut(met)  # at most MAX_LISTS rows
    again = met.select(F.col("list").alias("list"), F.col("blocks").alias("parts"), F.col("rounds").alias("turns"))
    spread = lambda column: F.explode(F.sequence(F.lit(0), F.col(column) - 1))
    share = lambda key, column: F.pmod(F.xxhash64(key), F.col(column)).cast("int")
    keys = ["list", "block", "round"]
    left = (placed.join(F.broadcast(met), "list").withColumn("block", share("vec_id", "blocks"))
            .withColumn("round", spread("rounds")).select(*keys, "vec_id", "vector"))
    right = (asked.withColumn("list", F.explode("list")).join(F.broadcast(again), "list")
             .withColumn("round", share("query_id", "turns")).withColumn("block", spread("parts"))
             .select(*keys, "query_id", "vector"))
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(searcher(held, k), schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbours of every vector whose id is divisible by 20, among all vectors."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
