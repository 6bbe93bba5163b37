"""Helpers the text operators share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import checkpoint_base, shared_dir

#: Rows, and bytes of them as text, that may be sent to every executor.
BROADCAST_ROWS, BROADCAST_BYTES = 1_000_000, 100_000_000
#: Folders made inside the open `temporary_tables` block, if there is one.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def cut(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder, so that later steps
    neither repeat the work before them nor depend on one executor."""
    checkpoint_base(df.sparkSession)
    return df.checkpoint()


def small(df: DataFrame) -> DataFrame:
    """Mark written rows for a broadcast join if their number and their size
    allow it; otherwise both sides of the join are shuffled."""
    if df.count() > BROADCAST_ROWS:
        return df
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made itself."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that `written` makes inside the block when it ends. Results
    that read them must be written or collected by then."""
    token = _made.set([])
    try:
        yield
    finally:
        for folder in _made.get():
            remove(spark, folder)
        _made.reset(token)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The rows written as Parquet under the shared folder and read again. Takes
    less room than `cut` where rows hold long arrays or texts."""
    folder = shared_dir(df.sparkSession, purpose)
    if (made := _made.get()) is not None:
        made.append(folder)
    df.write.option("compression", "zstd").parquet(f"{folder}/rows")
    return df.sparkSession.read.parquet(f"{folder}/rows")


def numbered(docs: DataFrame) -> DataFrame:
    """(row_key, row): each row as one struct, so that its columns may have any name, with a
    number of its own, as doc_id may be null or repeated. They are written, so that
    every later read sees the same numbers."""
    return written(docs.select(F.monotonically_increasing_id().alias("row_key"), F.struct("*").alias("row")), "numbered")


def without(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The numbered rows whose row_key is not in the written table `keys`, as they were."""
    return rows.join(small(keys.select("row_key")), "row_key", "left_anti").select("row.*")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(5)) == 0, F.lit(False))
