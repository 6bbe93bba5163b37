"""Cleaning jobs that split raw tables into clean rows and a quarantine.

Each job tags every input row with a ``reason`` (NULL when the row is clean)
and writes the tagged rows once, partitioned by ``outcome`` ('clean' or
'quarantine'). One pass over the input produces both tables:
``<path>/outcome=clean`` is the clean table and ``<path>/outcome=quarantine``
holds the rejected rows with their raw values and reason. Readers of one
side touch only its folder (partition pruning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import cents, iso_date, lenient_iso_date
from ledgerline.plans.league import MATCH_COLUMNS
from ledgerline.plans.retail import distinct_lines
from ledgerline.sources import read_table, shared_dir

CLEAN, QUARANTINE = "clean", "quarantine"

ORDER_COLUMNS = ["order_id", "order_date", "order_customer_id", "order_status"]
LINE_COLUMNS = ["order_item_id", "order_item_order_id", "order_item_product_id",
                "order_item_quantity", "order_item_subtotal", "order_item_product_price"]
PURCHASE_COLUMNS = ["customer_id", "order_date", "product_id", "product_name", "price"]


def _outcome(df: DataFrame) -> DataFrame:
    return df.withColumn("outcome", F.when(F.col("reason").isNull(), CLEAN).otherwise(QUARANTINE))


def tag_orders(orders: DataFrame) -> DataFrame:
    """Orders with a parsed date, the raw date text and a quarantine reason.

    A date is valid when it reads as yyyy-MM-dd, optionally followed by a
    time, and names a real calendar day. Reasons: 'missing date' for NULL or
    blank text, 'invalid date' otherwise.
    """
    raw = F.col("order_date")
    parsed = lenient_iso_date(raw)
    reason = (F.when(raw.isNull() | (F.trim(raw) == ""), "missing date")
              .when(parsed.isNull(), "invalid date"))
    return _outcome(orders.select(
        "order_id", parsed.alias("order_date"), "order_customer_id", "order_status",
        raw.alias("raw_order_date"), reason.alias("reason")))


def tag_order_items(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct lines with money in cents and a quarantine reason.

    Reasons: 'unknown order' when no order has the line's order id,
    'unknown product' when no product has its product id (an unknown order
    is reported first). The existence checks are left joins against the
    id columns only; the catalogue side goes through Spark's size-checked
    broadcast. Product ids are unique, and without a ``distinct`` on them Spark
    can split the join's partition of a product that is on very many lines.
    """
    lines = distinct_lines(items.select(*LINE_COLUMNS))
    order_ids = orders.select(F.col("order_id").alias("_oid")).distinct()
    product_ids = products.select(F.col("product_id").alias("_pid"))
    joined = (lines
              .join(order_ids, F.col("order_item_order_id") == F.col("_oid"), "left")
              .join(product_ids, F.col("order_item_product_id") == F.col("_pid"), "left"))
    reason = (F.when(F.col("_oid").isNull(), "unknown order")
              .when(F.col("_pid").isNull(), "unknown product"))
    return _outcome(joined.select(
        "order_item_id", "order_item_order_id", "order_item_product_id", "order_item_quantity",
        cents("order_item_subtotal").alias("order_item_subtotal"),
        cents("order_item_product_price").alias("order_item_product_price"),
        F.col("order_item_subtotal").alias("raw_subtotal"),
        F.col("order_item_product_price").alias("raw_product_price"),
        reason.alias("reason")))


def tag_matches(matches: DataFrame) -> DataFrame:
    """Distinct matches with a quarantine reason.

    Valid when both goals are present and the result code agrees with them:
    'H' with more home goals, 'A' with fewer, 'D' with equal goals. Reasons:
    'missing goals', 'unknown result' (NULL or another code) and
    'result disagrees with goals'.
    """
    m = matches.select(*MATCH_COLUMNS).distinct()
    hg, ag, r = F.col("home_goals"), F.col("away_goals"), F.col("result")
    agrees = (((r == "H") & (hg > ag)) | ((r == "A") & (hg < ag)) | ((r == "D") & (hg == ag)))
    reason = (F.when(hg.isNull() | ag.isNull(), "missing goals")
              .when(r.isNull() | ~r.isin("H", "A", "D"), "unknown result")
              .when(~agrees, "result disagrees with goals"))
    return _outcome(m.withColumn("reason", reason))


def tag_purchases(diner_orders: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Restaurant purchases with date, dish and price, and a quarantine reason.

    Every row is one purchase and stays, repeated rows too. Reasons: 'unusable date'
    unless the date reads as yyyy-MM-dd and names a real day, then 'unknown dish' when
    the menu lacks the product id, compared exactly.
    """
    raw = F.col("order_date")
    parsed = F.when(raw.rlike(r"^\d{4}-\d{2}-\d{2}\z"), iso_date(raw))
    menu = menu_items.select(F.col("product_id").alias("_dish"), "product_name", "price")
    reason = F.when(parsed.isNull(), "unusable date").when(F.col("_dish").isNull(), "unknown dish")
    return _outcome(diner_orders.join(menu, F.col("product_id") == F.col("_dish"), "left").select(
        "customer_id", parsed.alias("order_date"), "product_id", "product_name", "price",
        raw.alias("raw_order_date"), reason.alias("reason")))


def write_tagged(tagged: DataFrame, path: str) -> None:
    """Write tagged rows once, split into clean and quarantine folders."""
    tagged.write.mode("overwrite").partitionBy("outcome").parquet(path)


def read_clean(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).where(F.col("outcome") == CLEAN).select(*columns)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col("outcome") == QUARANTINE).drop("outcome")


# --------------------------------------------------------------------------
# Runs over a folder of Parquet tables
# --------------------------------------------------------------------------

def run_orders_clean(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write clean and quarantined orders; return the clean table."""
    path = out_path or shared_dir(spark, "orders_clean")
    write_tagged(tag_orders(read_table(spark, data_dir, "retail_orders")), path)
    return read_clean(spark, path, ORDER_COLUMNS)


def run_order_items_clean(spark: SparkSession, data_dir: str,
                          out_path: str | None = None) -> DataFrame:
    """Write clean and quarantined order lines; return the clean table."""
    path = out_path or shared_dir(spark, "order_items_clean")
    tagged = tag_order_items(read_table(spark, data_dir, "order_items"),
                             read_table(spark, data_dir, "retail_orders"),
                             read_table(spark, data_dir, "products"))
    write_tagged(tagged, path)
    return read_clean(spark, path, LINE_COLUMNS)


def run_matches_clean(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write clean and quarantined matches; return the clean table."""
    path = out_path or shared_dir(spark, "matches_clean")
    write_tagged(tag_matches(read_table(spark, data_dir, "match_results")), path)
    return read_clean(spark, path, MATCH_COLUMNS)


def run_purchases_clean(spark: SparkSession, data_dir: str,
                        out_path: str | None = None) -> DataFrame:
    """Write clean and quarantined restaurant purchases; return the clean table."""
    path = out_path or shared_dir(spark, "purchases_clean")
    write_tagged(tag_purchases(read_table(spark, data_dir, "diner_orders"),
                               read_table(spark, data_dir, "menu_items")), path)
    return read_clean(spark, path, PURCHASE_COLUMNS)
