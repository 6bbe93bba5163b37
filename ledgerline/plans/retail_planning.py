"""Retail planning: what sells together, which customers matter, what will sell.

The rules of :mod:`ledgerline.plans.retail` hold here too: delivered copies of a
line count once, subtotals count in whole cents, malformed dates are NULL and joins
are inner on ids.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import from_cents
from ledgerline.operators import deal_out, partitions_for
from ledgerline.plans.retail import (
    distinct_lines,
    orders_with_totals,
    subtotal_cents,
    typed_orders,
)
from ledgerline.sources import read_table, shared_dir

#: Distinct values that are ranked together when customers are scored.
VALUES_PER_BLOCK = 10_000


def baskets(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """The distinct known products of every known order: order_id, held."""
    known = (items.select(F.col("order_item_order_id").alias("order_id"),
                          F.col("order_item_product_id").alias("product_id"))
             .join(products.select("product_id"), "product_id", "left_semi"))
    return (deal_out(known, "order_id", source=items).join(orders.select("order_id"), "order_id")
            .groupBy("order_id").agg(F.collect_set("product_id").alias("held")))


def _grow(sets: DataFrame) -> DataFrame:
    """Each order's sets with one more of its products: ``later`` are those still to come."""
    return (sets.select("items", "later", F.posexplode("later").alias("_at", "_next"))
            .select(F.array_append("items", F.col("_next")).alias("items"),
                    F.slice("later", F.col("_at") + 2, F.size("later")).alias("later")))


def bundles(orders: DataFrame, items: DataFrame, products: DataFrame,
            min_size: int = 3, min_orders: int = 3) -> DataFrame:
    """Sets of at least ``min_size`` products that at least ``min_orders`` orders hold in full.

    ``lift`` compares the share of orders that hold the whole set with what the shares of its single
    products would give by chance. Sets grow by one product at a time, in the order of ids, and only
    sets that enough orders hold grow on, so no order is unfolded into all its subsets. A round's
    sets are dealt out by their products and written under the shared checkpoint folder: no task
    holds more than its share of them.
    """
    spark, folder = orders.sparkSession, shared_dir(orders.sparkSession, "bundles")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    held = written(baskets(orders, items, products).select(F.array_sort("held").alias("later")), "held")
    total = held.count()
    single = (held.select(F.explode("later").alias("product_id"))
              .groupBy("product_id").agg((F.count(F.lit(1)) / total).alias("alone")))
    sets = held.select(F.slice("later", 1, 0).alias("items"), "later")
    if min_size > 1:
        sets = _grow(sets)  # single products all grow on, so the first sets to count are pairs
    for size in itertools.count(min(max(min_size, 1), 2)):
        # an order with too few products left cannot complete a set
        grown = deal_out(_grow(sets).where(F.size("later") + size >= min_size), "items", source=items)
        frequent = written(grown.groupBy("items").agg(F.count(F.lit(1)).alias("orders"))
                           .where(F.col("orders") >= min_orders), f"sets/size={size}")
        if frequent.isEmpty():
            break
        sets = written(grown.where(F.size("later") > 0).join(frequent, "items", "left_semi"), f"growing/{size}")
    return (spark.read.parquet(f"{folder}/sets").where(F.col("size") >= min_size)
            .select(F.array_join("items", ",").alias("products"), "size", "orders", F.explode("items").alias("product_id"))
            .join(single, "product_id").groupBy("products", "size", "orders").agg(F.product("alone").alias("by_chance"))
            .select("products", "size", "orders", (F.col("orders") / total / F.col("by_chance")).alias("lift")))


def also_bought(orders: DataFrame, items: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products most often bought in the same order as each product.

    ``orders`` counts the orders that hold both, ``share`` is their part of the orders
    that hold ``product_id``. Ties go to the smaller id. An order's products are
    gathered as a set, which is a few ids, and paired there. A pair is counted once for
    both its products, and pairs are dealt out by both ids, so neither a product in very
    many orders nor the number of pairs makes a task large.
    """
    held = baskets(orders, items, products).select("held", F.explode("held").alias("_one"))
    holders = held.groupBy(F.col("_one").alias("product_id")).agg(F.count(F.lit(1)).alias("_held"))
    pairs = held.select("_one", F.explode(F.filter("held", lambda other: other > F.col("_one"))).alias("_other"))
    counts = (deal_out(pairs, "_one", "_other", source=items)
              .groupBy("_one", "_other").agg(F.count(F.lit(1)).alias("orders")))
    both = F.array(F.struct(F.col("_one").alias("product_id"), F.col("_other").alias("other_product_id")),
                   F.struct(F.col("_other").alias("product_id"), F.col("_one").alias("other_product_id")))
    best = Window.partitionBy("product_id").orderBy(F.col("orders").desc(), "other_product_id")
    return (counts.select("orders", F.inline(both))
            .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)
            .join(holders, "product_id")
            .select("product_id", "place", "other_product_id", "orders",
                    (F.col("orders") / F.col("_held")).alias("share")))


def _score_limits(measures: DataFrame, columns: Sequence[str]) -> Column:
    """For each column the four values that a customer must exceed for scores 2 to 5.

    A value scores above s if at least s fifths of all rows are smaller. Rows are
    counted per value, values are ranked within blocks, and only the blocks' totals
    are ranked as a whole, so no task sorts all customers.
    """
    values = (measures.select(F.posexplode(F.array(*[F.col(c).cast("bigint") for c in columns]))
                              .alias("measure", "value"))
              .groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("block", F.floor(F.col("value") / VALUES_PER_BLOCK)))
    in_order = Window.partitionBy("measure").orderBy("block")
    blocks = (values.groupBy("measure", "block").agg(F.sum("n").alias("_rows"))
              .select("measure", "block", (F.sum("_rows").over(in_order) - F.col("_rows")).alias("before"),
                      F.sum("_rows").over(Window.partitionBy("measure")).alias("total")))
    inside = Window.partitionBy("measure", "block").orderBy("value")
    ranked = (values.withColumn("_inside", F.sum("n").over(inside) - F.col("n"))
              .join(blocks, ["measure", "block"])
              .withColumn("smaller", F.col("before") + F.col("_inside")))

    def limit(measure: int, fifths: int) -> Column:
        short = F.col("smaller") * 5 < F.col("total") * fifths
        return F.max(F.when((F.col("measure") == measure) & short, F.col("value")))

    return ranked.agg(F.array(*[F.array(*[limit(m, s) for s in range(1, 5)])
                                for m in range(len(columns))])).scalar()


def customer_segments(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each customer's latest order, orders and revenue, scored from 1 to 5 (best).

    A score is 1 plus the whole fifths of customers with a smaller value, so equal
    values score alike. Customers without a dated order that has lines are left out.
    """
    totals = (orders_with_totals(orders, items).where(F.col("order_date").isNotNull())
              .groupBy(F.col("order_customer_id").alias("customer_id"))
              .agg(F.max("order_date").alias("last_order"), F.count(F.lit(1)).alias("orders"),
                   F.coalesce(F.sum("revenue_cents"), F.lit(0)).alias("_cents"))
              .join(customers.select("customer_id"), "customer_id", "left_semi")
              .withColumn("_day", F.unix_date("last_order")))
    measures = ["_day", "orders", "_cents"]
    scored = totals.withColumn("_limits", _score_limits(totals, measures))

    def score(number: int) -> Column:
        value = F.col(measures[number])
        return (F.size(F.filter(F.col("_limits")[number], lambda limit: value > limit)) + 1).cast("int")

    return scored.select("customer_id", "last_order", "orders", from_cents("_cents").alias("revenue"),
                         score(0).alias("recency_score"), score(1).alias("frequency_score"),
                         score(2).alias("revenue_score"))


def demand_forecast(orders: DataFrame, items: DataFrame, products: DataFrame, categories: DataFrame,
                    horizon: int = 28) -> DataFrame:
    """Daily units per category for the next ``horizon`` days and, as proof, the last ones.

    The forecast of a day is the category's mean on that weekday, days without sales
    included (the mean of all days where history lacks the weekday). Forecasts for past
    days learn only from the time before them. Categories without earlier sales are
    left out. Lines are summed per product and day before they meet the catalogue; a
    category's history then holds one entry a day. There may be nearly as many sums as
    lines, so they are dealt out like them.
    """
    dated = typed_orders(orders).where(F.col("order_date").isNotNull()).select("order_id", "order_date")
    lines = distinct_lines(items)
    sold = (lines.join(dated, lines["order_item_order_id"] == dated["order_id"])
            .select(F.col("order_item_product_id").alias("product_id"), F.unix_date("order_date").alias("day"),
                    "order_item_quantity"))
    partitions = partitions_for(items)
    catalogue = products.select("product_id", F.col("product_category_id").alias("category_id"))
    daily = (deal_out(sold, "product_id", "day", source=partitions)
             .groupBy("product_id", "day").agg(F.sum("order_item_quantity").alias("units"))
             .join(deal_out(catalogue, "product_id", source=partitions), "product_id")
             .join(categories.select("category_id"), "category_id", "left_semi")
             .groupBy("category_id", "day").agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units")))
    everywhere = Window.partitionBy()  # over one row per category
    history = (daily.groupBy("category_id")
               .agg(F.collect_list(F.struct("day", "units")).alias("sold"),
                    F.min("day").alias("_from"), F.max("day").alias("_to"))
               .withColumn("first", F.min("_from").over(everywhere))
               .withColumn("last", F.max("_to").over(everywhere))
               .where(F.col("_from") <= F.col("last") - horizon))
    days = history.select("*", F.explode(F.sequence(F.col("last") - horizon + 1,
                                                    F.col("last") + horizon)).alias("_day"))
    day, last = F.col("_day"), F.col("last")
    until = F.when(day <= last, last - horizon).otherwise(last)

    def units(wanted) -> Column:
        return F.aggregate(F.filter("sold", wanted), F.lit(0).cast("bigint"), lambda total, s: total + s["units"])

    # the days of a weekday from `first` to `until`: whole weeks back from the last one
    latest = until - F.pmod(until - day, F.lit(7))
    weekdays = F.floor((latest - F.col("first")) / 7) + 1
    on_weekday = units(lambda s: (s["day"] <= until) & (F.pmod(s["day"] - day, F.lit(7)) == 0)) / weekdays
    on_any_day = units(lambda s: s["day"] <= until) / (until - F.col("first") + 1)
    return days.select("category_id", F.date_from_unix_date("_day").alias("day"),
                       F.when(day <= last, units(lambda s: s["day"] == day)).alias("actual_units"),
                       F.when(latest >= F.col("first"), on_weekday).otherwise(on_any_day).alias("forecast_units"))


def _month_number(month: str) -> int:
    """``yyyy-MM`` as a count of months."""
    year, number = month.split("-")
    return int(year) * 12 + int(number) - 1


def monthly_report(tables: dict[str, DataFrame], first_month: str = "", last_month: str = "",
                   exclude_statuses: Sequence[str] = ("CANCELED", "SUSPECTED_FRAUD")) -> DataFrame:
    """Orders, customers, revenue, its change and the best department per month.

    Counts orders that have a date, lines and a status that is not excluded.
    ``first_month`` and ``last_month`` (``yyyy-MM``) only select rows: the change of the
    first month still refers to the month before it. A change is missing after a month
    without orders or revenue.
    """
    month = F.year("order_date") * 12 + F.month("order_date") - 1
    kept = (typed_orders(tables["retail_orders"])
            .where(F.col("order_date").isNotNull() & F.col("order_status").isNotNull()
                   & ~F.col("order_status").isin(list(exclude_statuses)))
            .select("order_id", "order_customer_id", month.alias("ym")))
    if first_month:
        kept = kept.where(F.col("ym") >= _month_number(first_month) - 1)
    if last_month:
        kept = kept.where(F.col("ym") <= _month_number(last_month))
    lines = distinct_lines(tables["order_items"])
    sold = (lines.withColumn("_cents", F.coalesce(subtotal_cents(lines), F.lit(0)))
            .join(kept, lines["order_item_order_id"] == kept["order_id"]))
    per_order = sold.groupBy("order_id", "order_customer_id", "ym").agg(F.sum("_cents").alias("_cents"))
    listed = tables["customers"].select(F.col("customer_id").alias("_listed"))
    by_month = Window.orderBy("ym")  # over one row per month
    before = F.when(F.lag("ym").over(by_month) == F.col("ym") - 1, F.lag("_cents").over(by_month))
    months = (per_order.join(listed, F.col("order_customer_id") == F.col("_listed"), "left")
              .groupBy("ym").agg(F.count(F.lit(1)).alias("orders"), F.count_distinct("_listed").alias("customers"),
                                 F.sum("_cents").alias("_cents"))
              .withColumn("_before", before))

    catalogue = (tables["products"].select("product_id", "product_category_id")
                 .join(tables["categories"].select("category_id", "category_department_id"),
                       F.col("product_category_id") == F.col("category_id"))
                 .join(tables["departments"], F.col("category_department_id") == F.col("department_id")))
    best = Window.partitionBy("ym").orderBy(F.col("_sold").desc(), "department_id")
    departments = (sold.groupBy("ym", F.col("order_item_product_id").alias("product_id"))
                   .agg(F.sum("_cents").alias("_cents")).join(catalogue, "product_id")
                   .groupBy("ym", "department_id", "department_name").agg(F.sum("_cents").alias("_sold"))
                   .withColumn("_place", F.row_number().over(best)).where(F.col("_place") == 1)
                   .select("ym", F.col("department_name").alias("best_department")))
    report = months.join(departments, "ym", "left")
    if first_month:
        report = report.where(F.col("ym") >= _month_number(first_month))
    change = F.try_divide((F.col("_cents") - F.col("_before")) * F.lit(100.0), F.col("_before"))
    return (report.select(F.floor(F.col("ym") / 12).cast("int").alias("year"),
                          (F.col("ym") % 12 + 1).cast("int").alias("month"), "orders", "customers",
                          from_cents("_cents").alias("revenue"), change.alias("change_pct"), "best_department")
            .orderBy("year", "month"))


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def run_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    return bundles(*(read_table(spark, data_dir, name) for name in ("retail_orders", "order_items", "products")))


def run_also_bought(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return also_bought(*_tables(spark, data_dir, "retail_orders", "order_items", "products"), k)


def run_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_segments(*_tables(spark, data_dir, "customers", "retail_orders", "order_items"))


def run_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_forecast(*_tables(spark, data_dir, "retail_orders", "order_items", "products", "categories"))
