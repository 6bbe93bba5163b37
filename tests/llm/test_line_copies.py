"""Shared lines: against SQL on the given tables, and on small odd documents."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerline.llm import line_copies
from ledgerline.llm.line_copies_sql import SHARED_LINES_SQL
from ledgerline.llm.perfect_hash import build
from tests.helpers import bag


def test_perfect_hash_numbers_the_keys():
    keys = np.unique(np.random.default_rng(3).integers(0, 2**63, 20000).astype(np.uint64))
    assert sorted(build(keys).index(keys)) == list(range(len(keys)))
    assert build(keys[:0]).index(keys[:3]).tolist() == [-1, -1, -1]


def test_equals_sql(spark, data_root):
    import duckdb

    folder = f"{data_root}/sf0.001"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    want = con.execute(SHARED_LINES_SQL).fetchall()
    assert bag(line_copies.run_drop_shared_lines(spark, folder).collect()) == bag(want)


@pytest.mark.parametrize("shard_keys, round_shards", [(10**6, 16), (2, 1)])
def test_odd_documents(spark, monkeypatch, shard_keys, round_shards):
    """Also with many small shards that are probed in several rounds."""
    monkeypatch.setattr(line_copies, "SHARD_KEYS", shard_keys)
    monkeypatch.setattr(line_copies, "ROUND_SHARDS", round_shards)
    shared = ["Menu", "Élan", "all rights", "x", "next", "last"]
    rows = [(i, "\n".join([*shared, "", f"own {i}"]), 5) for i in range(9)]
    rows += [(9, " menu\t\nélan\nall rights\nX\nnext\nlast\nnine", 5), (10, None, 5), (11, "", 5), (12, "\n", 5),
             (13, "Menu\nMENU\r", 5), (14, "a\n" * 50000, 5)]
    got = line_copies.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, n_lines int"))
    by = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got.collect()}
    # "Élan" is in nine documents: document 9 has it with a small "é", which is another key
    assert by[0] == ("Élan\n\nown 0", 8, 5)
    assert by[9] == ("élan\nnine", 7, 5)
    assert by[10] == by[11] == ("", 1, 0)
    assert by[12] == ("\n", 2, 0)
    assert by[13] == ("", 2, 2)
    assert by[14] == ("a\n" * 50000, 50001, 0)


def test_no_documents(spark):
    assert line_copies.drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
