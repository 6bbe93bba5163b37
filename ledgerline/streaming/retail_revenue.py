"""Daily revenue kept current while order lines (and orders) arrive as streams.

Everything stateful runs in Spark's own streaming operators, in the JVM:

* re-delivered lines are dropped by streaming de-duplication on
  ``order_item_id``; its state remembers every line id, so a copy is
  recognised however late it comes;
* lines meet their orders in a stream-stream inner join on the order id.
  Both sides are buffered in the join state, so a line that arrives before
  its order is joined as soon as the order appears, and vice versa.

State is keyed by line id and order id, spread over the cluster and kept in
the checkpoint folder with the source offsets, so a restart neither loses
nor double counts a line. Without an event-time bound on lateness the state
keeps every id; it lives in RocksDB, off the heap.

Each micro-batch sums its newly joined lines per (order date, order) and
writes them to a ledger partition of its batch id. The daily table reads the
ledger: revenue and lines are sums, and orders counts distinct order ids, so
an order whose lines arrive over several batches still counts once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import lenient_iso_date
from ledgerline.plans.retail import subtotal_cents
from ledgerline.sources import shared_dir
from ledgerline.streaming.ledger import read_ledger, source_table, write_batch

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

LEDGER_SCHEMA = ("order_date date, order_id bigint, revenue_cents bigint, priced bigint, "
                 "lines bigint, batch_id int")


def joined_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct lines joined to their orders (both may be streams)."""
    distinct = (lines.select(F.col("order_item_id").alias("line_id"),
                             F.col("order_item_order_id").alias("line_order_id"),
                             subtotal_cents(lines).alias("cents"))
                .dropDuplicates(["line_id"]))
    dated = orders.select("order_id", lenient_iso_date("order_date").alias("order_date"))
    return distinct.join(dated, F.col("line_order_id") == F.col("order_id"))


def per_order(joined: DataFrame) -> DataFrame:
    """One batch of joined lines summed per dated order."""
    return (joined.where(F.col("order_date").isNotNull())
            .groupBy("order_date", "order_id")
            .agg(F.sum("cents").alias("revenue_cents"), F.count("cents").alias("priced"),
                 F.count(F.lit(1)).alias("lines")))


def start_revenue_stream(lines: DataFrame, orders: DataFrame, ledger_path: str,
                         checkpoint_path: str, available_now: bool = True):
    """Start the streaming query over two streaming DataFrames."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(per_order(batch), ledger_path, batch_id)

    writer = (joined_lines(lines, orders).writeStream
              .foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    # The state keeps every line and order, so it must not live on the heap. A
    # query takes the store that is set when it starts.
    conf = lines.sparkSession.conf
    before = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        conf.set(STATE_STORE, before) if before else conf.unset(STATE_STORE)


def current_daily_revenue(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Revenue, orders with lines and lines per order date, from the ledger."""
    led = read_ledger(spark, ledger_path, LEDGER_SCHEMA)
    return (led.groupBy("order_date")
            .agg(F.sum("revenue_cents").alias("c"), F.sum("priced").alias("p"),
                 F.count_distinct("order_id").alias("orders"),
                 F.sum("lines").cast("bigint").alias("lines"))
            .select("order_date",
                    F.when(F.col("p") > 0, (F.col("c").cast("decimal(38,0)") / 100)
                           .cast("decimal(18,2)")).alias("revenue"),
                    "orders", "lines")
            .orderBy("order_date"))


def run_revenue_stream(spark: SparkSession, data_dir: str,
                       work_dir: str | None = None) -> DataFrame:
    """Stream lines and orders from ``data_dir`` until caught up; return the days."""
    work = work_dir or shared_dir(spark, "retail_daily_revenue_stream")
    lines = source_table(spark, data_dir, "order_items")
    orders = source_table(spark, data_dir, "retail_orders")
    q = start_revenue_stream(lines, orders, os.path.join(work, "ledger"),
                             os.path.join(work, "checkpoint"))
    q.awaitTermination()
    return current_daily_revenue(spark, os.path.join(work, "ledger"))
