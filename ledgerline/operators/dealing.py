"""Dealing rows out for steps that hold their rows in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows per partition, on average. Removing copies, grouping and sorting take up to
#: 700 bytes for each of them.
PARTITION_ROWS = 200_000


def partitions_for(df: DataFrame) -> int:
    """As many partitions as the rows need, and at least ``spark.sql.shuffle.partitions``."""
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-df.count() // PARTITION_ROWS))


def deal_out(df: DataFrame, *keys: str, source: DataFrame | int | None = None) -> DataFrame:
    """Rows with equal ``keys`` together, in partitions that stay small as tables grow.

    Their number is :func:`partitions_for` ``source``, which is ``df`` unless given:
    where counting ``df`` would repeat joins, pass the table that it grows with, or the
    number of partitions if it is known already.

    Without a number of partitions, Spark merges small ones until there is one per
    core. Grouping or sorting then holds such a share of the whole table in memory,
    many times its size in the shuffle. A stated number is never reduced.
    """
    if not isinstance(source, int):
        source = partitions_for(df if source is None else source)
    return df.repartition(source, *keys)
