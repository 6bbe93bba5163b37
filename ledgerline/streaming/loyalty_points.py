"""Running loyalty points while purchases arrive as a stream.

Each micro-batch joins its purchases to the menu (a static, broadcastable
dimension), sums the points per customer within the batch and writes those
partial sums to a ledger partition of its batch id. Identical rows are
separate purchases, so nothing is de-duplicated and no streaming state is
needed: the checkpointed source offsets decide which rows each batch holds,
and a replayed batch overwrites its own partition. The current points of a
customer are the sum of its ledger rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.loyalty import dated_purchases, menu_dishes, points_of
from ledgerline.sources import read_table, shared_dir
from ledgerline.streaming.ledger import read_ledger, source_table, write_batch

LEDGER_SCHEMA = "customer_id string, points bigint, batch_id int"


def batch_points(purchases: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Points per customer earned by one batch of purchases."""
    mp = dated_purchases(purchases).join(menu_dishes(menu_items), "product_id")
    return (mp.groupBy("customer_id")
            .agg(F.sum(points_of(F.col("price"), F.col("product_id"))).cast("bigint")
                 .alias("points")))


def start_points_stream(purchases: DataFrame, menu_items: DataFrame, ledger_path: str,
                        checkpoint_path: str, available_now: bool = True):
    """Start the streaming query; returns the ``StreamingQuery``."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch_points(batch, menu_items), ledger_path, batch_id)

    writer = (purchases.writeStream
              .foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_points(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Points per customer over every batch written so far."""
    return (read_ledger(spark, ledger_path, LEDGER_SCHEMA)
            .groupBy("customer_id")
            .agg(F.sum("points").cast("bigint").alias("points")))


def run_points_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream ``diner_orders`` from ``data_dir`` until caught up; return the points."""
    work = work_dir or shared_dir(spark, "loyalty_points_stream")
    purchases = source_table(spark, data_dir, "diner_orders")
    q = start_points_stream(purchases, read_table(spark, data_dir, "menu_items"),
                            os.path.join(work, "ledger"), os.path.join(work, "checkpoint"))
    q.awaitTermination()
    return current_points(spark, os.path.join(work, "ledger"))
