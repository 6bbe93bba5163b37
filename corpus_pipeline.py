"""Clean a corpus of documents and mix it, stage by stage.

Each stage takes (spark, docs, data_dir) and works on all documents that the one
before kept. Stages are written as Parquet under the shared checkpoint folder
and read again, so a failure repeats one stage at most.

Rows without text, doc_id or source are documents like any other: the quality model
judges a null text as an empty one, rows that repeat a doc_id are judged one by one, an
empty table gives an empty result, and columns may have any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import remove, temporary_tables
from ledgerline.llm.decontaminate import benchmark_items, drop_leaks
from ledgerline.llm.line_copies import drop_shared_lines
from ledgerline.llm.mixture import mixed_documents
from ledgerline.llm.near_copies import drop_near_copies
from ledgerline.llm.quality import drop_low_quality
from ledgerline.sources import read_table
from ledgerline.sources.tables import shared_dir


def counted(docs: DataFrame) -> DataFrame:
    """The documents with n_chars, if they have it, as their texts are now."""
    return docs.withColumns({"n_chars": F.char_length("text").cast("long")} if "n_chars" in docs.columns else {})


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    return drop_low_quality(docs, read_table(spark, data_dir, "labels"))


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that ten or more documents share, from every document."""
    return counted(drop_shared_lines(docs, counts=False))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a test item of the benchmark."""
    return drop_leaks(docs, benchmark_items(spark, data_dir))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix in its order, repeats included: parts of documents, each with its place.
    Documents without words, and those that the weights leave out, are missing."""
    return counted(mixed_documents(docs))


STAGES = [
    ("quality", keep_good),
    ("shared lines", drop_lines),
    ("near copies", drop_copies),
    ("benchmark", drop_benchmark),
    ("mixture", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of `data_dir`. Only the last stage's table is
    left in the shared folder; the tables before it go as soon as they are used."""
    docs, before = read_table(spark, data_dir, "documents"), None
    for _, stage in STAGES:
        folder = shared_dir(spark, "corpus")
        with temporary_tables(spark):
            stage(spark, docs, data_dir).write.parquet(f"{folder}/documents")
        if before:
            remove(spark, before)
        docs, before = spark.read.parquet(f"{folder}/documents"), folder
    return docs
