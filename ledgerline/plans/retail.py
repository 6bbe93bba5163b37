"""Retail revenue analyses over orders, order lines and the product catalogue.

Common rules:

* A line is an ``order_items`` row; delivered copies of a line share its
  ``order_item_id`` and count once.
* A subtotal counts as its value rounded half up to cents; sums are exact
  and skip NULLs. They run over integer cents (primitive longs, not
  per-row decimal objects) and become decimal(18,2) only in the output.
* An order's date is ``order_date`` read as ``yyyy-MM-dd`` with an optional
  time; malformed or impossible dates are NULL.
* Joins are inner on ids, so lines of unknown orders or products drop out.

Plan shape. Order lines are the largest table. They are shuffled once, by
order id; dropping copies, summing per order and meeting ``retail_orders`` all
use that one partitioning. Analyses by product
first reduce lines to one row per product, and map-side partial aggregates
absorb a product that is on a large share of all lines; only then is the
catalogue joined. Dimension tables are joined through Spark's
size-checked broadcast (``spark.sql.autoBroadcastJoinThreshold``), with a
sort-merge join beyond it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import (
    cents,
    div_half_up,
    float_cents,
    from_cents,
    lenient_iso_date,
    month_start,
)
from ledgerline.operators import deal_out, partitions_for, top_k
from ledgerline.sources import read_table

MONEY = "decimal(18,2)"


# --------------------------------------------------------------------------
# Building blocks
# --------------------------------------------------------------------------

def distinct_lines(items: DataFrame, order_ids: DataFrame | None = None) -> DataFrame:
    """Order lines, or those of the given orders, with delivered copies removed.

    Copies of a line are identical rows sharing ``order_item_id``. Lines are
    dealt out by order id first: copies meet there, and so do the lines of an
    order, so neither the totals per order nor the join with the orders shuffles
    them again. An order is a purchase of a few lines, never a large group. The
    number of partitions follows the number of lines, as each task holds its lines
    in memory.
    """
    partitions = partitions_for(items)
    wanted = items if order_ids is None else lines_of(items, order_ids, partitions)
    return (deal_out(wanted, "order_item_order_id", source=partitions)
            .dropDuplicates(["order_item_order_id", "order_item_id"]))


def typed_orders(orders: DataFrame) -> DataFrame:
    """Orders with ``order_date`` parsed to a date (NULL when malformed)."""
    return orders.select(
        "order_id",
        lenient_iso_date("order_date").alias("order_date"),
        "order_customer_id",
        "order_status",
    )


def subtotal_cents(items: DataFrame) -> F.Column:
    """A line's subtotal in integer cents, rounded half up.

    Single-precision subtotals take the exact primitive path of
    :func:`float_cents`; any other type is rounded as a decimal.
    """
    if dict(items.dtypes).get("order_item_subtotal") == "float":
        return float_cents("order_item_subtotal")
    return (cents("order_item_subtotal") * 100).cast("bigint")


def order_totals(items: DataFrame, order_ids: DataFrame | None = None) -> DataFrame:
    """Per order id that has lines: revenue in cents, priced lines and lines.

    ``revenue_cents`` sums the cent-rounded subtotals (NULL if all are
    NULL), ``priced_lines`` counts non-NULL subtotals and ``lines`` counts
    lines. ``order_ids`` limits them to the orders in its ``order_id``.
    """
    return (distinct_lines(items, order_ids)
            .groupBy(F.col("order_item_order_id").alias("order_id"))
            .agg(F.sum(subtotal_cents(items)).alias("revenue_cents"),
                 F.count("order_item_subtotal").alias("priced_lines"),
                 F.count(F.lit(1)).alias("lines")))


def lines_of(items: DataFrame, order_ids: DataFrame, partitions: int) -> DataFrame:
    """Only the lines of the given orders (``order_ids`` has ``order_id``).

    A left semi join keeps each line at most once, so it can run before the
    de-duplication; when the selected orders are few it is a broadcast join
    that drops other lines in the scan tasks, before any shuffle. When they are
    many, lines follow the ids into ``partitions`` partitions.
    """
    ids = deal_out(order_ids.select(F.col("order_id").alias("_sel_order_id")), "_sel_order_id", source=partitions)
    return items.join(ids, F.col("order_item_order_id") == F.col("_sel_order_id"), "left_semi")


def orders_with_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders that have at least one line, with their per-order totals."""
    return typed_orders(orders).join(order_totals(items), "order_id")


def _line_facts(orders: DataFrame, items: DataFrame,
                order_filter=None) -> DataFrame:
    """Distinct lines joined to their (optionally filtered) orders."""
    o = typed_orders(orders)
    if order_filter is not None:
        o = o.where(order_filter)
    lines = distinct_lines(items)
    return lines.join(o, lines["order_item_order_id"] == o["order_id"])


def _product_sums(lines: DataFrame) -> DataFrame:
    """Revenue (cents) and units per product id, reduced before any catalogue join."""
    return (lines.groupBy(F.col("order_item_product_id").alias("product_id"))
            .agg(F.sum(subtotal_cents(lines)).alias("revenue_cents"),
                 F.sum("order_item_quantity").alias("units")))


def _product_departments(products: DataFrame, categories: DataFrame,
                         departments: DataFrame) -> DataFrame:
    """Product id to department, dropping products whose chain breaks."""
    return (products.select("product_id", "product_category_id")
            .join(categories.select("category_id", "category_department_id"),
                  F.col("product_category_id") == F.col("category_id"))
            .join(departments.select("department_id", "department_name"),
                  F.col("category_department_id") == F.col("department_id"))
            .select("product_id", "department_id", "department_name"))


# --------------------------------------------------------------------------
# Analyses
# --------------------------------------------------------------------------

def order_count(orders: DataFrame) -> DataFrame:
    """Number of orders, whatever their date, customer, status or lines."""
    return orders.agg(F.count(F.lit(1)).alias("order_count"))


def avg_order_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue over all joined lines divided by the orders that have them."""
    t = orders_with_totals(orders, items)
    return t.agg(div_half_up(F.sum("revenue_cents"), F.count(F.lit(1)), 2, MONEY, num_scale=2)
                 .alias("avg_order_revenue"))


def daily_avg_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Average revenue per order for each order date, in date order."""
    t = orders_with_totals(orders, items).where(F.col("order_date").isNotNull())
    return (t.groupBy("order_date")
            .agg(div_half_up(F.sum("revenue_cents"), F.count(F.lit(1)), 2, MONEY, num_scale=2)
                 .alias("avg_order_revenue"))
            .orderBy("order_date"))


def monthly_avg_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per year and month: mean line subtotal and mean revenue per order."""
    t = orders_with_totals(orders, items).where(F.col("order_date").isNotNull())
    return (t.groupBy(F.year("order_date").alias("year"),
                      F.month("order_date").alias("month"))
            .agg(div_half_up(F.sum("revenue_cents"), F.sum("priced_lines"), 2, MONEY,
                             num_scale=2)
                 .alias("avg_line_revenue"),
                 div_half_up(F.sum("revenue_cents"), F.count(F.lit(1)), 2, MONEY, num_scale=2)
                 .alias("avg_order_revenue"))
            .orderBy("year", "month"))


def department_revenue(orders: DataFrame, items: DataFrame, products: DataFrame,
                       categories: DataFrame, departments: DataFrame,
                       exclude_statuses: Sequence[str] = ()) -> DataFrame:
    """Revenue per department over orders with a status not excluded."""
    keep = F.col("order_status").isNotNull()
    if exclude_statuses:
        keep = keep & ~F.col("order_status").isin(list(exclude_statuses))
    per_product = _product_sums(_line_facts(orders, items, keep))
    return (per_product
            .join(_product_departments(products, categories, departments), "product_id")
            .groupBy("department_id", "department_name")
            .agg(from_cents(F.sum("revenue_cents")).alias("revenue")))


def best_department(orders: DataFrame, items: DataFrame, products: DataFrame,
                    categories: DataFrame, departments: DataFrame,
                    exclude_statuses: Sequence[str] = (), k: int = 1) -> DataFrame:
    """The department(s) with the most revenue; ties go to the smaller id.

    By default only orders with a NULL status are left out; pass
    ``exclude_statuses`` to drop, for instance, canceled and fraud orders.
    """
    rev = department_revenue(orders, items, products, categories, departments,
                             exclude_statuses)
    return top_k(rev, k, [F.col("revenue").desc_nulls_last(), F.col("department_id")])


def most_expensive(products: DataFrame) -> DataFrame:
    """Every product at the catalogue's highest price, ties kept.

    The maximum is a scalar subquery, so the catalogue is scanned twice but
    never gathered into one partition.
    """
    top = products.agg(F.max("product_price")).scalar()
    return products.where(F.col("product_price") == top)


def product_revenue(orders: DataFrame, items: DataFrame,
                    products: DataFrame) -> DataFrame:
    """Revenue of every product that sold, highest first."""
    per_product = _product_sums(_line_facts(orders, items))
    return (per_product
            .join(products.select("product_id", "product_name"), "product_id")
            .select("product_id", "product_name", from_cents("revenue_cents").alias("revenue"))
            .orderBy(F.col("revenue").desc_nulls_last(), "product_id"))


def category_units(orders: DataFrame, items: DataFrame, products: DataFrame,
                   categories: DataFrame) -> DataFrame:
    """Units sold per category id and name, highest first.

    Categories that share a name stay separate; a category whose department
    is missing still counts.
    """
    per_product = _product_sums(_line_facts(orders, items))
    return (per_product
            .join(products.select("product_id", "product_category_id"), "product_id")
            .join(categories.select("category_id", "category_name"),
                  F.col("product_category_id") == F.col("category_id"))
            .groupBy("category_id", "category_name")
            .agg(F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"))
            .orderBy(F.col("units").desc(), "category_id"))


def category_monthly_units(orders: DataFrame, items: DataFrame, products: DataFrame,
                           categories: DataFrame) -> DataFrame:
    """Units sold per category and calendar month, over orders with a status.

    Orders with a NULL status or date are left out; categories sharing a
    name stay separate. Lines are first summed per (product, month), which a
    partial aggregate absorbs even for a product on a large share of lines,
    and only then joined to the catalogue.
    """
    keep = F.col("order_status").isNotNull() & F.col("order_date").isNotNull()
    per_product = (_line_facts(orders, items, keep)
                   .groupBy(F.col("order_item_product_id").alias("product_id"),
                            F.year("order_date").alias("year"),
                            F.month("order_date").alias("month"))
                   .agg(F.sum("order_item_quantity").alias("units")))
    return (per_product
            .join(products.select("product_id", "product_category_id"), "product_id")
            .join(categories.select("category_id", "category_name"),
                  F.col("product_category_id") == F.col("category_id"))
            .groupBy("category_id", "category_name", "year", "month")
            .agg(F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"))
            .orderBy("category_id", "year", "month"))


def category_share(units: DataFrame) -> DataFrame:
    """Each category's percentage of all units, rounded half up to 0.1.

    ``units`` is the output of :func:`category_units`; the total is a scalar
    subquery over it.
    """
    total = units.agg(F.sum("units")).scalar()
    return (units.withColumn("_total", total)
            .select("category_id", "category_name", "units",
                    div_half_up(F.col("units") * 100, F.col("_total"), 1, "decimal(20,1)")
                    .cast("double").alias("share_pct")))


def orders_by_status(orders: DataFrame) -> DataFrame:
    """Per status (NULL its own row): sum of order ids and number of orders."""
    return (orders.groupBy("order_status")
            .agg(F.sum(F.col("order_id").cast("decimal(38,0)"))
                 .cast("decimal(38,0)").alias("order_id_sum"),
                 F.count(F.lit(1)).alias("order_count")))


def large_orders(orders: DataFrame, items: DataFrame, status: str = "CANCELED",
                 over: float = 1000) -> DataFrame:
    """Orders in ``status`` whose total is strictly above ``over``."""
    o = orders.where(F.col("order_status") == status).select("order_id")
    return (o.join(order_totals(items, o), "order_id")
            .select("order_id", from_cents("revenue_cents").alias("revenue"))
            .where(F.col("revenue") > F.lit(over)))


def frequent_customers(customers: DataFrame, orders: DataFrame, items: DataFrame,
                       year: int = 2013, month: int = 8, over: int = 5,
                       unit: str = "lines") -> DataFrame:
    """Customers with more than ``over`` lines (or orders) in one month.

    ``unit="lines"`` counts joined order lines; ``unit="orders"`` counts
    distinct orders that have at least one line. A plain string range on the
    raw date is pushed into the orders scan first; it keeps every order whose
    parsed date can fall in the month, and the parsed date decides.
    """
    if unit not in ("lines", "orders"):
        raise ValueError("unit must be 'lines' or 'orders'")
    lo, hi = month_start(year, month)
    o = (orders.where((F.col("order_date") >= lo) & (F.col("order_date") < hi))
         .select("order_id", "order_customer_id", lenient_iso_date("order_date").alias("d"))
         .where((F.col("d") >= F.lit(lo).cast("date")) & (F.col("d") < F.lit(hi).cast("date"))))
    measure = F.sum("lines") if unit == "lines" else F.count(F.lit(1))
    per_customer = (o.join(order_totals(items, o), "order_id")
                    .groupBy(F.col("order_customer_id").alias("customer_id"))
                    .agg(measure.alias("n"))
                    .where(F.col("n") > over))
    return (per_customer
            .join(customers.select("customer_id", "customer_fname", "customer_lname"),
                  "customer_id")
            .select("customer_id", "customer_fname", "customer_lname",
                    F.col("n").cast("bigint").alias("n"))
            .orderBy(F.col("n").desc(), "customer_id"))


def customer_revenue(customers: DataFrame, orders: DataFrame,
                     items: DataFrame) -> DataFrame:
    """Revenue, orders with lines and lines per customer, highest first.

    Totals are summed per customer before the customer table is joined, so a
    customer with very many orders is reduced map-side, not in one task.
    """
    per_customer = (orders.select("order_id", "order_customer_id")
                    .join(order_totals(items), "order_id")
                    .groupBy(F.col("order_customer_id").alias("customer_id"))
                    .agg(F.sum("revenue_cents").alias("revenue_cents"),
                         F.count(F.lit(1)).alias("orders"),
                         F.sum("lines").alias("lines")))
    return (per_customer
            .join(customers.select("customer_id", "customer_fname", "customer_lname"),
                  "customer_id")
            .select("customer_id", "customer_fname", "customer_lname",
                    from_cents("revenue_cents").alias("revenue"),
                    F.col("orders").cast("bigint").alias("orders"),
                    F.col("lines").cast("bigint").alias("lines"))
            .orderBy(F.col("revenue").desc_nulls_last(), "customer_id"))


def basket_size(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Mean, median and 90th percentile of lines per order, per calendar month.

    Over dated orders that have lines. The exact percentiles are interpolated
    linearly; they keep one counter per distinct order size, so a month's
    orders are summed up in each task before they meet.
    """
    t = orders_with_totals(orders, items).where(F.col("order_date").isNotNull())
    return (t.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
            .agg(F.avg("lines").alias("mean_lines"), F.percentile("lines", 0.5).alias("median_lines"),
                 F.percentile("lines", 0.9).alias("p90_lines"))
            .orderBy("year", "month"))


def status_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per status: orders, orders with lines and the revenue of those lines."""
    t = orders.select("order_id", "order_status").join(
        order_totals(items), "order_id", "left")
    return (t.groupBy("order_status")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count("lines").alias("orders_with_lines"),
                 from_cents(F.coalesce(F.sum("revenue_cents"), F.lit(0))).alias("revenue")))


def department_monthly_revenue(orders: DataFrame, items: DataFrame,
                               products: DataFrame, categories: DataFrame,
                               departments: DataFrame) -> DataFrame:
    """Revenue and distinct orders per department and calendar month.

    Orders with a NULL status or date are left out. Lines are first reduced
    to one row per (order, product); distinct orders per department are then
    counted from (department, month, order) groups.
    """
    keep = F.col("order_status").isNotNull() & F.col("order_date").isNotNull()
    lines = _line_facts(orders, items, keep)
    per_order_product = (lines
                         .groupBy("order_id", "order_date",
                                  F.col("order_item_product_id").alias("product_id"))
                         .agg(F.sum(subtotal_cents(lines)).alias("revenue_cents")))
    per_order_dept = (per_order_product
                      .join(_product_departments(products, categories, departments),
                            "product_id")
                      .groupBy("department_id", "department_name",
                               F.year("order_date").alias("year"),
                               F.month("order_date").alias("month"), "order_id")
                      .agg(F.sum("revenue_cents").alias("revenue_cents")))
    return (per_order_dept
            .groupBy("department_id", "department_name", "year", "month")
            .agg(from_cents(F.sum("revenue_cents")).alias("revenue"),
                 F.count(F.lit(1)).alias("orders"))
            .orderBy("department_id", "year", "month"))


def repeat_customers(orders: DataFrame, within_days: int = 30) -> DataFrame:
    """Per calendar month: ordering customers and those who came back soon.

    A customer counts in a month when it has an order dated in it, and as a
    repeat customer there when, after one of those order days, its next order
    day follows within ``within_days`` days. Orders with a NULL or malformed
    date or a NULL customer are left out.

    Orders are first reduced to distinct (customer, day) rows, so the window
    that finds each next day runs over a customer's distinct days (bounded by
    the calendar), not over its orders: a customer with very many orders is
    no heavier than one who orders every day.
    """
    days = (typed_orders(orders)
            .where(F.col("order_date").isNotNull() & F.col("order_customer_id").isNotNull())
            .select(F.col("order_customer_id").alias("customer_id"), "order_date")
            .distinct())
    w = Window.partitionBy("customer_id").orderBy("order_date")
    soon = F.datediff(F.lead("order_date").over(w), F.col("order_date")) <= within_days
    flagged = days.select("customer_id", F.year("order_date").alias("year"),
                          F.month("order_date").alias("month"),
                          F.coalesce(soon, F.lit(False)).alias("soon"))
    per_customer = (flagged.groupBy("year", "month", "customer_id")
                    .agg(F.max("soon").alias("soon")))
    return (per_customer.groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if("soon").alias("repeat_customers"))
            .withColumn("repeat_pct",
                        div_half_up(F.col("repeat_customers") * 100, F.col("customers"), 2,
                                    "decimal(20,2)").cast("double"))
            .orderBy("year", "month"))


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Customers by month of first order, and how many order again later.

    A customer's cohort is the calendar month of its first dated order. For
    each cohort and each later month with activity, ``customers`` counts the
    cohort's customers with an order in that month (``months_after`` 0 is
    the cohort itself) and ``retention_pct`` is their share of the cohort,
    rounded half up to 2 places. Orders with a NULL or malformed date or a
    NULL customer are left out.

    Orders are first reduced to distinct (customer, month) rows, so no step
    sees more than one row per customer and month.
    """
    months = (typed_orders(orders)
              .where(F.col("order_date").isNotNull() & F.col("order_customer_id").isNotNull())
              .select(F.col("order_customer_id").alias("customer_id"),
                      (F.year("order_date") * 12 + F.month("order_date") - 1).alias("ym"))
              .distinct())
    first = months.groupBy("customer_id").agg(F.min("ym").alias("cohort"))
    counts = (months.join(first, "customer_id")
              .groupBy("cohort", (F.col("ym") - F.col("cohort")).alias("months_after"))
              .agg(F.count(F.lit(1)).alias("customers")))
    size = counts.where(F.col("months_after") == 0).select(
        "cohort", F.col("customers").alias("_size"))
    return (counts.join(size, "cohort")
            .select((F.floor(F.col("cohort") / 12)).cast("int").alias("cohort_year"),
                    (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
                    F.col("months_after").cast("int").alias("months_after"),
                    "customers",
                    div_half_up(F.col("customers") * 100, F.col("_size"), 2, "decimal(20,2)")
                    .cast("double").alias("retention_pct"))
            .orderBy("cohort_year", "cohort_month", "months_after"))


def monthly_customers_approx(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ordering customers per calendar month.

    HyperLogLog++ sketches are merged map-side, so no customer id is ever
    shuffled; ``rsd`` is the relative standard deviation of the estimate.
    """
    o = (typed_orders(orders)
         .where(F.col("order_date").isNotNull() & F.col("order_customer_id").isNotNull()))
    return (o.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
            .agg(F.approx_count_distinct("order_customer_id", rsd).cast("bigint")
                 .alias("customers"))
            .orderBy("year", "month"))


def order_value_quantiles_approx(orders: DataFrame, items: DataFrame,
                                 accuracy: int = 10000) -> DataFrame:
    """Per month: orders, and approximate median and 90th percentile revenue.

    Greenwald-Khanna summaries are merged map-side; the rank error is at most
    ``orders / accuracy``.
    """
    t = orders_with_totals(orders, items).where(F.col("order_date").isNotNull())
    q = F.percentile_approx("revenue_cents", [0.5, 0.9], accuracy)
    return (t.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("year", "month", "orders",
                    from_cents(F.col("_q")[0]).alias("p50"),
                    from_cents(F.col("_q")[1]).alias("p90"))
            .orderBy("year", "month"))


# --------------------------------------------------------------------------
# Runs over a folder of Parquet tables
# --------------------------------------------------------------------------

def _t(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def run_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_count(*_t(spark, data_dir, "retail_orders"))


def run_avg_order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_order_revenue(*_t(spark, data_dir, "retail_orders", "order_items"))


def run_daily_avg_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_avg_revenue(*_t(spark, data_dir, "retail_orders", "order_items"))


def run_monthly_avg_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_avg_revenue(*_t(spark, data_dir, "retail_orders", "order_items"))


_DEPT_TABLES = ("retail_orders", "order_items", "products", "categories", "departments")


def run_best_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_department(*_t(spark, data_dir, *_DEPT_TABLES))


def run_best_department_net(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_department(*_t(spark, data_dir, *_DEPT_TABLES),
                           exclude_statuses=("CANCELED", "SUSPECTED_FRAUD"))


def run_most_expensive(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_expensive(*_t(spark, data_dir, "products"))


def run_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_revenue(*_t(spark, data_dir, "retail_orders", "order_items", "products"))


def run_category_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_units(*_t(spark, data_dir, "retail_orders", "order_items",
                              "products", "categories"))


def run_category_monthly_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_monthly_units(*_t(spark, data_dir, "retail_orders", "order_items",
                                      "products", "categories"))


def run_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_share(run_category_units(spark, data_dir))


def run_orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_by_status(*_t(spark, data_dir, "retail_orders"))


def run_large_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return large_orders(*_t(spark, data_dir, "retail_orders", "order_items"))


def run_frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_customers(*_t(spark, data_dir, "customers", "retail_orders", "order_items"))


def run_frequent_customers_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_customers(*_t(spark, data_dir, "customers", "retail_orders", "order_items"),
                              unit="orders")


def run_customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_revenue(*_t(spark, data_dir, "customers", "retail_orders", "order_items"))


def run_basket_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_size(*_t(spark, data_dir, "retail_orders", "order_items"))


def run_status_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_revenue(*_t(spark, data_dir, "retail_orders", "order_items"))


def run_department_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return department_monthly_revenue(*_t(spark, data_dir, *_DEPT_TABLES))


def run_repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_customers(*_t(spark, data_dir, "retail_orders"))


def run_customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_cohorts(*_t(spark, data_dir, "retail_orders"))


def run_monthly_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_customers_approx(*_t(spark, data_dir, "retail_orders"))


def run_order_value_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_value_quantiles_approx(*_t(spark, data_dir, "retail_orders", "order_items"))


# --------------------------------------------------------------------------
# End-to-end report
# --------------------------------------------------------------------------

def insights(spark: SparkSession, tables: dict[str, DataFrame], year: int = 2013,
             month: int = 8, over: int = 5, lists_path: str | None = None) -> DataFrame:
    """One-row retail report from the six tables.

    ``order_count`` counts orders; ``best_department`` names the department
    with the most revenue over orders with a status (ties: smaller id);
    ``max_price`` is the top catalogue price and ``top_priced`` the number
    of products at it; ``frequent_customers`` counts customers with more than
    ``over`` lines in the given month. Each answer is a scalar subquery of
    its own distributed plan. With ``lists_path`` the full lists of the most
    expensive products and of the frequent customers are written there, as
    ``most_expensive`` and ``frequent_customers``, and counted from there.
    """
    o, i = tables["retail_orders"], tables["order_items"]
    p, c, d = tables["products"], tables["categories"], tables["departments"]
    cust = tables["customers"]
    expensive = most_expensive(p)
    frequent = frequent_customers(cust, o, i, year, month, over)
    if lists_path:
        for name, full in (("most_expensive", expensive), ("frequent_customers", frequent)):
            full.write.mode("overwrite").parquet(f"{lists_path}/{name}")
        expensive = spark.read.parquet(f"{lists_path}/most_expensive")
        frequent = spark.read.parquet(f"{lists_path}/frequent_customers")
    best = best_department(o, i, p, c, d).select("department_name")
    return spark.range(1).select(
        o.agg(F.count(F.lit(1))).scalar().alias("order_count"),
        best.scalar().alias("best_department"),
        p.agg(F.max("product_price")).scalar().alias("max_price"),
        expensive.agg(F.count(F.lit(1))).scalar().alias("top_priced"),
        frequent.agg(F.count(F.lit(1))).scalar().alias("frequent_customers"))
