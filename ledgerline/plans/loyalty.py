"""Restaurant loyalty analyses over purchases, the menu and memberships.

Common rules:

* A ``diner_orders`` row is one unit bought. Identical rows are separate
  purchases and all count, so nothing is de-duplicated.
* Rows whose ``order_date`` is NULL (or not an ISO date) are ignored; dates
  are compared as dates, not strings.
* ``product_id`` matches the menu exactly as a string, so unknown ids match
  nothing.
* A member is a ``customer_id`` in ``memberships``; its join date is its
  earliest ``join_date`` (re-delivered membership rows collapse there).

The menu is a small dimension and is joined through Spark's size-checked
broadcast. Purchases are never gathered per customer: per-customer results
come from partial (map-side) aggregates, so a customer who buys very often
is reduced before the shuffle, and per-customer windows run over identical
purchases collapsed into one row with a count (distinct day and dish).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import div_half_up, iso_date
from ledgerline.operators import first_on_or_after, last_before, top_k, top_with_ties
from ledgerline.sources import read_table


# --------------------------------------------------------------------------
# Typed inputs
# --------------------------------------------------------------------------

def dated_purchases(diner_orders: DataFrame) -> DataFrame:
    """Purchases with a parsed order date; undated rows are dropped."""
    return (diner_orders
            .select("customer_id", iso_date("order_date").alias("order_date"), "product_id")
            .where(F.col("order_date").isNotNull()))


def menu_dishes(menu_items: DataFrame) -> DataFrame:
    return menu_items.select("product_id", "product_name", "price")


def member_join_dates(memberships: DataFrame) -> DataFrame:
    """One row per member with its earliest join date."""
    return (memberships
            .select("customer_id", iso_date("join_date").alias("join_date"))
            .groupBy("customer_id")
            .agg(F.min("join_date").alias("join_date")))


def _collapse(rows: DataFrame) -> DataFrame:
    """Identical rows as one row with a ``_copies`` count (partial map-side)."""
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))


def _expand(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of :func:`_collapse` back to one row per original copy."""
    return (rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*columns))


def menu_purchases(diner_orders: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Dated purchases of dishes on the menu, with name and price."""
    return dated_purchases(diner_orders).join(menu_dishes(menu_items), "product_id")


def points_of(price: F.Column, product_id: F.Column, rate: int = 10,
              multipliers: dict[str, int] | None = None) -> F.Column:
    """Points earned by one unit: ``rate`` per unit of price, times a multiplier."""
    multipliers = {"3": 2} if multipliers is None else multipliers
    factor = F.lit(1)
    for pid, mult in multipliers.items():
        factor = F.when(product_id == pid, F.lit(mult)).otherwise(factor)
    return (price * rate * factor).cast("bigint")


# --------------------------------------------------------------------------
# Analyses
# --------------------------------------------------------------------------

def total_spend(diner_orders: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Amount each customer spent on menu dishes, highest first."""
    return (menu_purchases(diner_orders, menu_items)
            .groupBy("customer_id")
            .agg(F.sum("price").cast("bigint").alias("total_spend"))
            .orderBy(F.col("total_spend").desc(), "customer_id"))


def visit_days(diner_orders: DataFrame) -> DataFrame:
    """Distinct purchase dates per customer, on or off the menu."""
    return (dated_purchases(diner_orders)
            .groupBy("customer_id")
            .agg(F.count_distinct("order_date").alias("visit_days")))


def first_items(diner_orders: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Every menu dish bought on each customer's first purchase date.

    The first date is taken over all dated rows, on or off the menu; if all
    of that day's rows are off the menu the customer has no row.

    Identical purchases are collapsed with a count first, so the window that
    finds a customer's first day runs over its distinct (day, dish) rows and
    the table is scanned once; the counts are expanded again at the end.
    """
    reduced = _collapse(dated_purchases(diner_orders))
    first = F.min("order_date").over(Window.partitionBy("customer_id"))
    on_first = reduced.withColumn("_first", first).where(F.col("order_date") == F.col("_first"))
    return (_expand(on_first, ["customer_id", "product_id"])
            .join(menu_dishes(menu_items), "product_id")
            .select("customer_id", "product_id", "product_name")
            .orderBy("customer_id"))


def top_item(diner_orders: DataFrame, menu_items: DataFrame, k: int = 1) -> DataFrame:
    """The most bought menu dish(es); ties go to the smaller id as a string."""
    counts = (menu_purchases(diner_orders, menu_items)
              .groupBy("product_id", "product_name")
              .agg(F.count(F.lit(1)).alias("purchases")))
    return top_k(counts, k, [F.col("purchases").desc(), F.col("product_id")])


def favorite_items(diner_orders: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Each customer's most bought dish or dishes, ties kept.

    The window runs over (customer, dish) counts, at most one row per dish
    per customer, never over raw purchases.
    """
    counts = (menu_purchases(diner_orders, menu_items)
              .groupBy("customer_id", "product_id", "product_name")
              .agg(F.count(F.lit(1)).alias("purchases")))
    return (top_with_ties(counts, ["customer_id"], [F.col("purchases").desc()])
            .select("customer_id", "product_name", "purchases"))


def first_after_join(diner_orders: DataFrame, menu_items: DataFrame,
                     memberships: DataFrame) -> DataFrame:
    """Menu dishes each member bought on its first visit on or after joining."""
    picked = first_on_or_after(dated_purchases(diner_orders),
                               member_join_dates(memberships),
                               "customer_id", "order_date", "join_date")
    return (picked.join(menu_dishes(menu_items), "product_id")
            .select("customer_id", "product_name"))


def last_before_join(diner_orders: DataFrame, menu_items: DataFrame,
                     memberships: DataFrame) -> DataFrame:
    """Menu dishes each member bought on its last visit before joining."""
    picked = last_before(dated_purchases(diner_orders),
                         member_join_dates(memberships),
                         "customer_id", "order_date", "join_date")
    return (picked.join(menu_dishes(menu_items), "product_id")
            .select("customer_id", "product_name", "price"))


def pre_join_totals(diner_orders: DataFrame, menu_items: DataFrame,
                    memberships: DataFrame) -> DataFrame:
    """Per member: distinct dishes, units and spend on the menu before joining."""
    before = (_collapse(menu_purchases(diner_orders, menu_items))
              .join(member_join_dates(memberships), "customer_id")
              .where(F.col("order_date") < F.col("join_date")))
    return (before.groupBy("customer_id")
            .agg(F.count_distinct("product_id").alias("distinct_items"),
                 F.sum("_copies").cast("bigint").alias("purchases"),
                 F.sum(F.col("price") * F.col("_copies")).cast("bigint").alias("amount_spent")))


def points(diner_orders: DataFrame, menu_items: DataFrame, rate: int = 10,
           multipliers: dict[str, int] | None = None) -> DataFrame:
    """Loyalty points per customer, members and non-members alike."""
    mp = menu_purchases(diner_orders, menu_items)
    return (mp.groupBy("customer_id")
            .agg(F.sum(points_of(F.col("price"), F.col("product_id"), rate, multipliers))
                 .cast("bigint").alias("points")))


def member_flag(diner_orders: DataFrame, menu_items: DataFrame,
                memberships: DataFrame) -> DataFrame:
    """Every menu purchase, flagged Y if the customer ever joined."""
    members = member_join_dates(memberships).select("customer_id", F.lit(True).alias("_m"))
    flagged = (_collapse(menu_purchases(diner_orders, menu_items))
               .join(members, "customer_id", "left")
               .withColumn("ever_member", F.when(F.col("_m").isNotNull(), "Y").otherwise("N")))
    return _expand(flagged, ["customer_id", "order_date", "product_name", "price", "ever_member"])


def member_ranking(diner_orders: DataFrame, menu_items: DataFrame,
                   memberships: DataFrame) -> DataFrame:
    """Every menu purchase with a membership flag and, for members, a rank.

    ``is_member`` is Y on or after the customer's join date. A Y row's rank
    is 1 + the number of that customer's Y rows on earlier dates (same-day
    rows share a rank; ranks skip after ties); N rows get NULL.

    Identical purchases are collapsed with a count first (partial, map-side),
    so the window runs over a customer's distinct (day, dish) rows, bounded
    by the calendar and the menu however often the customer buys; a range
    frame over day numbers sums the copies on strictly earlier days. The
    table is scanned once and the counts are expanded at the end.
    """
    reduced = _collapse(menu_purchases(diner_orders, menu_items))
    flagged = (reduced.join(member_join_dates(memberships), "customer_id", "left")
               .withColumn("is_member",
                           F.when(F.col("order_date") >= F.col("join_date"), "Y").otherwise("N")))
    day = F.datediff(F.col("order_date"), F.lit("1970-01-01").cast("date"))
    earlier = (Window.partitionBy("customer_id", "is_member").orderBy(day)
               .rangeBetween(Window.unboundedPreceding, -1))
    rank = F.when(F.col("is_member") == "Y",
                  (F.coalesce(F.sum("_copies").over(earlier), F.lit(0)) + 1).cast("int"))
    return _expand(flagged.withColumn("rank", rank),
                   ["customer_id", "order_date", "product_name", "price", "is_member", "rank"])


def customer_summary(diner_orders: DataFrame, menu_items: DataFrame,
                     memberships: DataFrame) -> DataFrame:
    """One profile row per customer with a dated purchase.

    First visit, distinct visit days (on or off the menu), spend and points
    on menu dishes (0 if none) and whether the customer ever joined.
    """
    p = dated_purchases(diner_orders).join(menu_dishes(menu_items), "product_id", "left")
    per_customer = (p.groupBy("customer_id")
                    .agg(F.min("order_date").alias("first_visit"),
                         F.count_distinct("order_date").alias("visit_days"),
                         F.coalesce(F.sum("price"), F.lit(0)).cast("bigint").alias("total_spend"),
                         F.coalesce(F.sum(points_of(F.col("price"), F.col("product_id"))),
                                    F.lit(0)).cast("bigint").alias("points")))
    members = member_join_dates(memberships).select("customer_id", F.lit(True).alias("_m"))
    return (per_customer.join(members, "customer_id", "left")
            .select("customer_id", "first_visit", "visit_days", "total_spend", "points",
                    F.when(F.col("_m").isNotNull(), "Y").otherwise("N").alias("ever_member")))


def member_uplift(diner_orders: DataFrame, menu_items: DataFrame,
                  memberships: DataFrame) -> DataFrame:
    """Per member: visits and menu spend before and after joining.

    Visit days count dated purchases on or off the menu; spend counts menu
    prices. "Before" is strictly before the join date, "after" on or after
    it. ``per_visit_*`` is spend per visit day rounded half up to cents,
    NULL without visits. One row per member with a dated purchase.

    Purchases are first reduced to one row per (customer, day), so the
    per-member step only sees a member's distinct days.
    """
    days = (dated_purchases(diner_orders)
            .join(menu_dishes(menu_items), "product_id", "left")
            .groupBy("customer_id", "order_date")
            .agg(F.coalesce(F.sum("price"), F.lit(0)).alias("spend")))
    before = F.col("order_date") < F.col("join_date")
    per_member = (days.join(member_join_dates(memberships), "customer_id")
                  .groupBy("customer_id", "join_date")
                  .agg(F.count_if(before).alias("visits_before"),
                       F.coalesce(F.sum(F.when(before, F.col("spend"))), F.lit(0))
                       .cast("bigint").alias("spend_before"),
                       F.count_if(~before).alias("visits_after"),
                       F.coalesce(F.sum(F.when(~before, F.col("spend"))), F.lit(0))
                       .cast("bigint").alias("spend_after")))
    return per_member.select(
        "customer_id", "join_date", "visits_before", "spend_before", "visits_after",
        "spend_after",
        div_half_up(F.col("spend_before"), F.col("visits_before"), 2, "decimal(18,2)")
        .alias("per_visit_before"),
        div_half_up(F.col("spend_after"), F.col("visits_after"), 2, "decimal(18,2)")
        .alias("per_visit_after"))


def lapsed_members(diner_orders: DataFrame, menu_items: DataFrame,
                   memberships: DataFrame, days: int = 30) -> DataFrame:
    """Members whose last visit is more than ``days`` before the latest visit.

    The latest purchase date over all customers is the reference day (a
    scalar subquery). A member with at least one dated purchase is lapsed
    when its last visit (on or off the menu) lies more than ``days`` days
    before it; rows carry the join date, last visit, days since and the
    member's total menu spend.
    """
    p = dated_purchases(diner_orders).join(menu_dishes(menu_items), "product_id", "left")
    latest = p.agg(F.max("order_date")).scalar()
    per_customer = (p.groupBy("customer_id")
                    .agg(F.max("order_date").alias("last_visit"),
                         F.coalesce(F.sum("price"), F.lit(0)).cast("bigint").alias("total_spend")))
    per_member = per_customer.join(member_join_dates(memberships), "customer_id")
    return (per_member.withColumn("_latest", latest)
            .withColumn("days_since", F.datediff("_latest", "last_visit").cast("bigint"))
            .where(F.col("days_since") > days)
            .select("customer_id", "join_date", "last_visit", "days_since", "total_spend")
            .orderBy(F.col("days_since").desc(), "customer_id"))


def monthly_statement(diner_orders: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Opening balance, points earned and closing balance per customer and month.

    Runs from the month of a customer's first menu purchase to the latest month in
    the table, quiet months included. Points are summed per month first, so the window
    runs over a customer's active months; each then fills the months until the next.
    """
    dated = dated_purchases(diner_orders)
    latest = dated.agg(F.trunc(F.max("order_date"), "month")).scalar()
    by_month = Window.partitionBy("customer_id").orderBy("active")
    balance = (menu_purchases(diner_orders, menu_items)
               .groupBy("customer_id", F.trunc("order_date", "month").alias("active"))
               .agg(F.sum(points_of(F.col("price"), F.col("product_id"))).alias("_points"))
               .withColumn("closing", F.sum("_points").over(by_month))
               .withColumn("_until", F.coalesce(F.add_months(F.lead("active").over(by_month), -1), latest)))
    month = F.explode(F.sequence("active", "_until", F.expr("interval 1 month"))).alias("month")
    earned = F.when(F.col("month") == F.col("active"), F.col("_points")).otherwise(0)
    return (balance.select("*", month).withColumn("earned", earned)
            .select("customer_id", "month", (F.col("closing") - F.col("earned")).alias("opening"),
                    "earned", "closing"))


# --------------------------------------------------------------------------
# Runs over a folder of Parquet tables
# --------------------------------------------------------------------------

def return_curve(diner_orders: DataFrame, memberships: DataFrame) -> DataFrame:
    """How long customers stay away between visits, for members (Y) and others (N).

    A wait runs from a visit day to the customer's next one. Waits after the last visit are
    unfinished: they count as at risk until the latest day of the data and never as returned.
    ``away_share`` is the estimated share of customers still away after so many days
    (the product-limit estimate). Membership counts from the day of joining. Visits are
    summed per wait length before any order matters, so the windows see one row per day.
    """
    visits = dated_purchases(diner_orders).select("customer_id", "order_date").distinct()
    latest = visits.agg(F.max("order_date")).scalar()
    following = F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    waits = (visits.withColumn("next_visit", following).join(member_join_dates(memberships), "customer_id", "left")
             .select(F.when(F.col("join_date") <= F.col("order_date"), "Y").otherwise("N").alias("is_member"),
                     F.date_diff(F.coalesce("next_visit", latest), "order_date").alias("days"),
                     F.col("next_visit").isNotNull().alias("finished"))
             .groupBy("is_member", "days").agg(F.count("*").alias("waits"), F.count_if("finished").alias("returned")))
    longest_first = Window.partitionBy("is_member").orderBy(F.desc("days"))
    shortest_first = Window.partitionBy("is_member").orderBy("days")
    return (waits.withColumn("at_risk", F.sum("waits").over(longest_first)).where("returned > 0")
            .select("is_member", "days", "at_risk", "returned",
                    F.product(1 - F.col("returned") / F.col("at_risk")).over(shortest_first).alias("away_share")))


def load_loyalty(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Purchases, menu and memberships as stored."""
    return (read_table(spark, data_dir, "diner_orders"),
            read_table(spark, data_dir, "menu_items"),
            read_table(spark, data_dir, "memberships"))


def run_total_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    d, m, _ = load_loyalty(spark, data_dir)
    return total_spend(d, m)


def run_visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return visit_days(read_table(spark, data_dir, "diner_orders"))


def run_first_items(spark: SparkSession, data_dir: str) -> DataFrame:
    d, m, _ = load_loyalty(spark, data_dir)
    return first_items(d, m)


def run_top_item(spark: SparkSession, data_dir: str) -> DataFrame:
    d, m, _ = load_loyalty(spark, data_dir)
    return top_item(d, m)


def run_favorite_items(spark: SparkSession, data_dir: str) -> DataFrame:
    d, m, _ = load_loyalty(spark, data_dir)
    return favorite_items(d, m)


def run_first_after_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_after_join(*load_loyalty(spark, data_dir))


def run_last_before_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return last_before_join(*load_loyalty(spark, data_dir))


def run_pre_join_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return pre_join_totals(*load_loyalty(spark, data_dir))


def run_points(spark: SparkSession, data_dir: str) -> DataFrame:
    d, m, _ = load_loyalty(spark, data_dir)
    return points(d, m)


def run_member_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return member_flag(*load_loyalty(spark, data_dir))


def run_member_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return member_ranking(*load_loyalty(spark, data_dir))


def run_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_summary(*load_loyalty(spark, data_dir))


def run_member_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    return member_uplift(*load_loyalty(spark, data_dir))


def run_lapsed_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return lapsed_members(*load_loyalty(spark, data_dir))


def run_insights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end loyalty report: every menu purchase flagged and ranked.

    Purchases, menu and memberships are loaded once, their date strings are
    parsed once at load, and the member ranking is built from them.
    """
    diner_orders, menu_items, memberships = load_loyalty(spark, data_dir)
    return member_ranking(diner_orders, menu_items, memberships)


def run_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_statement(read_table(spark, data_dir, "diner_orders"),
                             read_table(spark, data_dir, "menu_items"))


def run_return_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return return_curve(read_table(spark, data_dir, "diner_orders"), read_table(spark, data_dir, "memberships"))
