"""Top-of-group and top-k selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_with_ties(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Rows that rank first within each group, every tied row kept.

    ``rank() == 1`` right after the window lets Spark plan a
    ``WindowGroupLimit`` that drops losing rows before the window's sort.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def top_k(df: DataFrame, k: int, order_by: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows by ``order_by``; the order must break every tie.

    Spark plans this as ``TakeOrderedAndProject``: each task keeps its own
    best ``k`` rows and only those reach the final merge, so no full sort.
    """
    return df.orderBy(*order_by).limit(k)
