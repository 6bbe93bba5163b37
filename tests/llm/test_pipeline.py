"""The corpus pipeline as a whole, and rows whose columns have unusual names."""

from __future__ import annotations

import os
from collections import defaultdict

import corpus_pipeline
import pytest

from ledgerline.llm.decontaminate import drop_leaks
from ledgerline.llm.line_copies import drop_shared_lines
from ledgerline.llm.mixture import mixed_documents, targets
from ledgerline.llm.near_copies import drop_near_copies
from ledgerline.llm.quality import drop_low_quality
from ledgerline.sources.tables import checkpoint_base


def test_the_written_mix(spark, data_root):
    """Each source's written words come near its target, and only the result stays on disk."""
    folder = f"{checkpoint_base(spark).removeprefix('file:')}/ledgerline"
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    mixed = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert len(set(os.listdir(folder)) - before) == 1
    rows = mixed.collect()
    assert rows and all(len(r.text) == r.n_chars for r in rows)
    written = defaultdict(int)
    for r in rows:
        written[r.source] += r.mix.words
    # the last stage's own input: what the stages before it keep
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, f"{data_root}/sf0.001").checkpoint()
    sizes = [(r.source, len(r.text.split())) for r in docs.collect()]
    for r in targets(spark.createDataFrame(sizes, "source string, size long")).collect():
        assert abs(written[r.source] - r.target) <= 0.01 * r.target + 1


NAMES = ("row_key", "row", "_score", "_lines", "_drop", "n_lines", "class_id", "size", "slot", "words")


@pytest.mark.parametrize("stage", ["quality", "lines", "copies", "leaks", "mix"])
def test_columns_may_have_any_name(spark, stage):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text, "s", *NAMES)], f"doc_id long, text string, source string, {', '.join(f'{n} string' for n in NAMES)}")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([(1, "other question", "other answer")], "item_id long, question string, answer string")
    run = {"quality": lambda: drop_low_quality(docs, labels), "lines": lambda: drop_shared_lines(docs, counts=False),
           "copies": lambda: drop_near_copies(docs), "leaks": lambda: drop_leaks(docs, items), "mix": lambda: mixed_documents(docs)}
    for row in run[stage]().collect():
        assert tuple(row[n] for n in NAMES) == NAMES
