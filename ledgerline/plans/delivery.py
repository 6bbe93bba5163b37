"""Audit of a delivery of the six retail files before it is loaded.

Each rule names rows that would disturb later reports. The broken rows are written
with their rule, for repair, and the audit counts them against the rows checked.
Lookups are anti joins, so a missing id counts as unknown and repeated ids in the
table looked up change nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import float_cents, lenient_iso_date

#: The rules on each file, in the order of the report.
RULES = {
    "order_items": ["repeated_line", "unknown_order", "unknown_product", "wrong_subtotal"],
    "retail_orders": ["bad_date", "no_status", "unknown_customer"],
    "products": ["unknown_category"],
    "categories": ["unknown_department"],
}


def unknown(rows: DataFrame, key: str, table: DataFrame, table_key: str) -> DataFrame:
    """Rows whose `key` is not in the table."""
    return rows.join(table.select(F.col(table_key).alias("_id")), F.col(key) == F.col("_id"), "left_anti")


def broken_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """(rule, times, row): rows that break a rule, as JSON. Only the surplus copies of a line
    break `repeated_line`, `times` of them; the other rules on lines judge it once."""
    orders, products = tables["retail_orders"], tables["products"]
    items = tables["order_items"]
    lines = items.groupBy(*items.columns).agg(F.count("*").alias("_copies"))
    due = F.col("order_item_quantity") * float_cents("order_item_product_price")
    found = {
        "repeated_line": lines.where("_copies > 1"),
        "unknown_order": unknown(lines, "order_item_order_id", orders, "order_id"),
        "unknown_product": unknown(lines, "order_item_product_id", products, "product_id"),
        "wrong_subtotal": lines.where(F.coalesce(float_cents("order_item_subtotal") != due, F.lit(True))),
        "bad_date": orders.where(lenient_iso_date("order_date").isNull()),
        "no_status": orders.where(~F.coalesce(F.col("order_status").rlike(r"\S"), F.lit(False))),
        "unknown_customer": unknown(orders, "order_customer_id", tables["customers"], "customer_id"),
        "unknown_category": unknown(products, "product_category_id", tables["categories"], "category_id"),
        "unknown_department": unknown(tables["categories"], "category_department_id", tables["departments"], "department_id"),
    }
    return reduce(DataFrame.union, [
        rows.select(F.lit(rule).alias("rule"),
                    (F.col("_copies") - 1 if rule == "repeated_line" else F.lit(1)).cast("bigint").alias("times"),
                    F.to_json(F.struct(*[c for c in rows.columns if c != "_copies"])).alias("row"))
        for rule, rows in found.items()])


def delivery_audit(spark: SparkSession, tables: dict[str, DataFrame], broken_path: str) -> DataFrame:
    """Write the broken rows to `broken_path`; return (rule, checked, broken) for every rule."""
    broken_rows(tables).write.mode("overwrite").parquet(broken_path)
    broken = spark.read.parquet(broken_path).groupBy("rule").agg(F.sum("times").alias("broken"))
    counts = reduce(DataFrame.union, [
        tables[name].agg(F.count("*").alias("rows")).select(F.explode(F.array(*map(F.lit, rules))).alias("rule"), "rows")
        for name, rules in RULES.items()])
    report = counts.join(broken, "rule", "left").withColumn("broken", F.coalesce("broken", F.lit(0)))
    # one row per rule: lines are judged without their surplus copies
    surplus = F.max(F.when(F.col("rule") == "repeated_line", F.col("broken"))).over(Window.partitionBy(F.lit(0)))
    once = F.col("rule").isin(RULES["order_items"][1:])
    return report.select("rule", (F.col("rows") - F.when(once, surplus).otherwise(0)).alias("checked"), "broken")
