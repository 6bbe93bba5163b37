"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerline.llm import neighbours
from ledgerline.sources import read_table

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows, queries, k=20):
    out = {}
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float32).astype(float)
    for i in queries:
        scores = (x * x[ids == i][0]).sum(1)
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
        out[i] = [(int(ids[j]), float(scores[j])) for j in order]
    return out


def by_query(result):
    out = {}
    for r in sorted(result.collect(), key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def recall(got, want):
    return np.mean([len({v for v, _ in got[q]} & {v for v, _ in want[q]}) / len(want[q]) for q in want])


def test_recall_on_the_given_vectors(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, folder, "embeddings").collect()]
    want = brute_force(rows, [i for i, _ in rows if i % 20 == 0])
    got = by_query(neighbours.run_nearest(spark, folder))
    assert set(got) == set(want) and all(len(v) == 20 for v in got.values())
    assert recall(got, want) >= 0.95


@pytest.mark.parametrize("block", [4096, 16])
def test_lengths_copies_and_odd_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", block)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", block)
    rng = np.random.default_rng(5)
    x = rng.standard_normal((600, 12)) * rng.uniform(0.2, 3, (600, 1))
    x[::3] = x[0]  # a third of the vectors are the same
    rows = [(i, v.astype(np.float32).tolist(), "x") for i, v in enumerate(x)]
    odd = [(1000, None, "x"), (1020, [0.0] * 12, "x"), (1040, [None] + [1.0] * 11, "x"), (1060, [float("nan")] * 12, "x"),
           (1080, [float("inf")] * 12, "x"), (1100, [1.0], "x"), (1120, [], "x"), (None, [1.0] * 12, "x")]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    want = brute_force(rows, range(0, 600, 20))
    got = by_query(neighbours.nearest(table, table.where("vec_id % 20 = 0")))
    assert set(got) == set(want) and recall(got, want) >= 0.95
    assert got[0] == want[0] or recall({0: got[0]}, {0: want[0]}) >= 0.9


def test_candidates_are_abandoned_early(spark, data_root):
    """The given vectors as one block: fewer components are read and neighbours stay."""
    rows = read_table(spark, f"{data_root}/sf0.1", "embeddings").where("embedding is not null").collect()
    x = np.array([r.embedding for r in rows], float)
    rotation, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((x.shape[1] + 1,) * 2))
    lists = neighbours.Lists(float(np.sqrt((x**2).sum(1).max())), rotation, None, None)
    block, queries = lists.rotate(x), lists.rotate(x[::20], query=True)
    read = kept = 0
    for q, turned in zip(x[::20], queries):
        near, components = neighbours.scan(block, turned, 21)
        read += components
        kept += np.isin(np.argsort(-(x @ q))[:21], near).mean()
    assert read < 0.85 * block.size * len(queries) and kept >= 0.97 * len(queries)


def test_repeated_ids_count_once(spark):
    rows = [(i % 5, [float(i % 5), 1.0], "x") for i in range(20)] + [(3, [9.0, 9.0], "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    assert by_query(neighbours.nearest(table, table)) == brute_force(rows[:5], range(5))


def test_few_vectors(spark):
    rows = [(i, [float(i), 1.0], "x") for i in range(1, 6)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert by_query(neighbours.nearest(table, table)) == brute_force(rows, range(1, 6))
    assert neighbours.nearest(table.limit(0), table).collect() == []
    assert neighbours.nearest(table, table.limit(0)).collect() == []
