"""Retail planning, movements and statements on small made-up tables, worked out by hand."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerline.__main__ import main
from ledgerline.plans import cleaning, league, loyalty, prices, retail_planning
from ledgerline.sources import read_table
from ledgerline.sources.text import RETAIL_SCHEMAS

ORDERS = "order_id long, order_date string, order_customer_id long, order_status string"
ITEMS = ("order_item_id long, order_item_order_id long, order_item_product_id long, "
         "order_item_quantity int, order_item_subtotal float, order_item_product_price float")


def tuples(df):
    return [tuple(r) for r in df.collect()]


def test_also_bought_ties_repeats_and_single_products(spark):
    orders = spark.createDataFrame([(n, None, 1, None) for n in (1, 2, 3, 4)], ORDERS)
    # order 4 holds product 4 alone; order 9 and product 99 do not exist
    held = [(1, 1), (1, 2), (1, 3), (1, 2), (2, 1), (2, 3), (3, 1), (3, 2), (4, 4), (9, 1), (9, 2), (1, 99)]
    items = spark.createDataFrame([(n, o, p, 1, 1.0, 1.0) for n, (o, p) in enumerate(held)], ITEMS)
    products = spark.createDataFrame([(n,) for n in (1, 2, 3, 4)], "product_id long")
    got = tuples(retail_planning.also_bought(orders, items, products, k=1))
    assert sorted(got) == [(1, 1, 2, 2, 2 / 3), (2, 1, 1, 2, 1.0), (3, 1, 1, 2, 1.0)]


def test_segments_give_equal_values_equal_scores(spark):
    spent = [5.0, 5.0, 5.0, 300.0, 40000.0]
    orders = spark.createDataFrame([(n, f"2014-01-0{n}", n, "COMPLETE") for n in range(1, 6)] + [(6, "n/a", 7, None)],
                                   ORDERS)
    items = spark.createDataFrame([(n, n, 1, 1, s, s) for n, s in enumerate(spent, 1)] + [(6, 6, 1, 1, 9.0, 9.0)], ITEMS)
    customers = spark.createDataFrame([(n,) for n in range(1, 9)], "customer_id long")
    got = retail_planning.customer_segments(customers, orders, items).orderBy("customer_id").collect()
    assert [r.recency_score for r in got] == [1, 2, 3, 4, 5]
    assert [r.frequency_score for r in got] == [1] * 5
    assert [r.revenue_score for r in got] == [1, 1, 1, 4, 5]


def test_forecast_learns_only_from_the_time_before(spark, data_root):
    folder = f"{data_root}/sf0.01"
    tables = {n: read_table(spark, folder, n) for n in ("retail_orders", "order_items", "products", "categories")}
    whole = retail_planning.demand_forecast(*tables.values()).cache()
    last = whole.where("actual_units is not null").agg(F.max("day")).first()[0]
    assert whole.where("forecast_units is null or forecast_units < 0").count() == 0
    assert whole.groupBy("category_id").count().where("count <> 56").count() == 0

    # other quantities in the last 28 days leave the forecasts of these days alone
    recent = tables["retail_orders"].where(F.col("order_date") >= str(last - timedelta(27))).select("order_id")
    recent = recent.withColumnRenamed("order_id", "order_item_order_id").withColumn("_recent", F.lit(True))
    changed = (tables["order_items"].join(recent, "order_item_order_id", "left")
               .withColumn("order_item_quantity", F.when(F.col("_recent"), 50).otherwise(F.col("order_item_quantity")))
               .select(tables["order_items"].columns))
    again = retail_planning.demand_forecast(**{"orders": tables["retail_orders"], "items": changed,
                                               "products": tables["products"], "categories": tables["categories"]})
    past = [sorted(tuples(f.where(F.col("day") <= last).select("category_id", "day", "forecast_units")))
            for f in (whole, again)]
    assert past[0] == past[1]

    # the error against that of each category's plain mean of the same history
    first = date(2013, 7, 25)
    sold = (tables["order_items"].distinct()
            .join(tables["retail_orders"], F.col("order_item_order_id") == F.col("order_id"))
            .where(F.col("order_date").rlike("^2") & (F.try_to_date(F.substring("order_date", 1, 10)) <= last - timedelta(28)))
            .join(tables["products"], F.col("order_item_product_id") == F.col("product_id"))
            .groupBy(F.col("product_category_id").alias("category_id"))
            .agg((F.sum("order_item_quantity") / ((last - timedelta(28) - first).days + 1)).alias("mean")))
    error = (whole.where(F.col("day") <= last).join(sold, "category_id")
             .agg(F.sum((F.col("actual_units") - F.col("forecast_units")) ** 2),
                  F.sum((F.col("actual_units") - F.col("mean")) ** 2)).first())
    assert error[0] <= 1.1 * error[1]


def test_forecast_of_a_steady_week(spark):
    """Seven units every Monday for ten weeks, nothing on other days."""
    monday = date(2014, 1, 6)
    orders = spark.createDataFrame([(n, str(monday + timedelta(7 * n)), 1, "COMPLETE") for n in range(10)], ORDERS)
    items = spark.createDataFrame([(n, n, 1, 7, 7.0, 1.0) for n in range(10)], ITEMS)
    products = spark.createDataFrame([(1, 5)], "product_id long, product_category_id long")
    categories = spark.createDataFrame([(5,)], "category_id long")
    rows = retail_planning.demand_forecast(orders, items, products, categories).orderBy("day").collect()
    assert len(rows) == 56 and rows[0].day == monday + timedelta(63 - 27)
    assert all(r.forecast_units == (7.0 if r.day.weekday() == 0 else 0.0) for r in rows)
    assert [r.actual_units for r in rows[:28]] == [7 if r.day.weekday() == 0 else 0 for r in rows[:28]]
    assert all(r.actual_units is None for r in rows[28:])


def test_statement_fills_quiet_months(spark):
    # 'g2' never bought from the menu, and its last visit ends the calendar
    orders = spark.createDataFrame([("g1", "2021-01-05", "1"), ("g1", "2021-01-05", "1"), ("g1", "2021-03-09", "3"),
                                    ("g2", "2021-04-01", "99"), ("g1", None, "1")],
                                   "customer_id string, order_date string, product_id string")
    menu = spark.createDataFrame([("1", "soup", 4), ("3", "rice", 5)], "product_id string, product_name string, price long")
    got = [(r.customer_id, r.month.month, r.opening, r.earned, r.closing)
           for r in loyalty.monthly_statement(orders, menu).orderBy("month").collect()]
    assert got == [("g1", 1, 0, 80, 80), ("g1", 2, 80, 0, 80), ("g1", 3, 80, 100, 180), ("g1", 4, 180, 0, 180)]


def test_purchases_are_kept_or_quarantined(spark):
    values = [("2021-01-05", "1"), ("2021-01-05", "1"), ("2021-02-30", "1"), (None, "9"), ("2021-01-05", "01"),
              ("2021-01-05 10:00", "1"), ("2021-01-05", None), ("2021-01-05\n", "1")]
    orders = spark.createDataFrame([("g1", d, p) for d, p in values],
                                   "customer_id string, order_date string, product_id string")
    menu = spark.createDataFrame([("1", "soup", 4)], "product_id string, product_name string, price long")
    tagged = cleaning.tag_purchases(orders, menu).groupBy("reason").count()
    assert dict(tuples(tagged)) == {None: 2, "unusable date": 4, "unknown dish": 2}


def test_movements(spark):
    def match(division, season, home, away):
        return (division, season, date(season, 9, 1), home, away, 1, 0, "H")

    # 'Bo' goes down, 'BO' is the same club; 'Cy' plays nowhere; 'Al' is renamed by case only
    matches = spark.createDataFrame(
        [match("X1", 2001, "Al", "Bo"), match("X1", 2001, "Al", "Cy"), match("X2", 2001, "Di", "Ed"),
         match("X1", 2002, "AL", "Di"), match("X2", 2002, "BO", "Ed"), match("Y2", 2002, "Cy", "Ed")],
        league.MATCH_SCHEMA)
    want = {("X1", 2001, "Bo", 2, "X2"), ("X1", 2001, "Cy", 2, None), ("X2", 2001, "Di", 1, "X1")}
    assert set(tuples(league.movements(matches))) == want
    assert set(tuples(league.movements(matches, "X2", 2001, 2001))) == {("X2", 2001, "Di", 1, "X1")}


def test_market_of_one_and_of_opposite_symbols(spark):
    def bars(series):
        rows = [(s, date(2015, 1, n), D(p)) for s, values in series.items() for n, p in enumerate(values, 1)]
        return prices.market_comparison(spark.createDataFrame(rows, "symbol string, trade_date date, adj_close decimal(10,2)"))

    only = bars({"AAAA": (100, 110, 99, 99)}).first()
    assert (only.returns, only.beta, only.correlation) == (3, pytest.approx(1), pytest.approx(1))
    # the market moves +10% and -10% twice over; BBBB never moves
    two = {r.symbol: r for r in bars({"AAAA": (100, 120, 96), "BBBB": (50, 50, 50)}).collect()}
    assert two["AAAA"].beta == pytest.approx(2) and two["BBBB"].beta == pytest.approx(0)
    assert two["BBBB"].correlation is None
    assert tuple(bars({"AAAA": (100, 110)}).first())[2:] == (1, None, None)


def test_monthly_report_from_files_with_a_period(spark, scratch):
    """Six made-up files; February's change refers to January, which the period leaves out."""
    files = {
        "retail_orders": ["1,2014-01-05 00:00:00.0,1,COMPLETE", "2,2014-02-05 00:00:00.0,1,COMPLETE",
                          "3,2014-02-06 00:00:00.0,8,CLOSED", "4,2014-02-07 00:00:00.0,1,CANCELED"],
        "order_items": ["1,1,1,1,20.0,20.0", "2,2,1,1,10.0,10.0", "2,2,1,1,10.0,10.0", "3,3,2,1,15.0,15.0",
                        "4,4,1,1,99.0,99.0"],
        "products": ["1,1,saw,,20.0,", "2,2,nail,,15.0,"],
        "categories": ["1,1,tools", "2,2,parts"],
        "departments": ["1,hand", "2,store"],
        "customers": ["1,Ann,A,x,x,s,c,t,1"],
    }
    assert set(files) == set(RETAIL_SCHEMAS)
    for name, lines in files.items():
        with open(f"{scratch}/{name}", "w") as out:
            out.write("\n".join(lines))
    main(["reports.monthly_report", scratch, f"{scratch}/report", "--set", "first_month=2014-02"])
    assert tuples(spark.read.parquet(f"{scratch}/report")) == [(2014, 2, 2, 1, D("25.00"), 25.0, "store")]
