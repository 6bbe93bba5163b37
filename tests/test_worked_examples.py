"""Small made-up tables with results worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D

import pytest

from ledgerline.functions import lenient_iso_date
from ledgerline.plans import league, prices, retail
from ledgerline.sources.text import read_matches


@pytest.fixture(scope="module")
def shop(spark):
    frame = spark.createDataFrame
    return {
        # order 4 has no usable date and no status, order 3 no lines but one
        "orders": frame([(1, "2014-01-05 00:00:00.0", 1, "COMPLETE"), (2, "2014-01-20 00:00:00.0", 2, "CANCELED"),
                         (3, "2014-02-01 23:59:59", 1, "COMPLETE"), (4, "n/a", 1, None)],
                        "order_id long, order_date string, order_customer_id long, order_status string"),
        # line 2 was delivered twice
        "items": frame([(1, 1, 1, 2, 20.0, 10.0), (2, 1, 2, 1, 5.5, 5.5), (2, 1, 2, 1, 5.5, 5.5),
                        (3, 2, 1, 1, 10.0, 10.0), (4, 3, 2, 3, 16.5, 5.5)],
                       "order_item_id long, order_item_order_id long, order_item_product_id long, "
                       "order_item_quantity int, order_item_subtotal float, order_item_product_price float"),
        "products": frame([(1, 1, "saw", 10.0), (2, 2, "nail", 5.5)],
                          "product_id long, product_category_id long, product_name string, product_price float"),
        "categories": frame([(1, 1, "tools"), (2, 2, "parts")],
                            "category_id long, category_department_id long, category_name string"),
        "departments": frame([(1, "hand"), (2, "store")], "department_id long, department_name string"),
        "customers": frame([(1, "Ann", "A"), (2, "Bob", "B")],
                           "customer_id long, customer_fname string, customer_lname string"),
    }


def rows(df, *columns):
    return [tuple(r[c] for c in columns) for r in df.collect()]


def test_retail(shop):
    o, i, p, c = (shop[k] for k in ("orders", "items", "products", "categories"))
    assert rows(retail.order_count(o), "order_count") == [(4,)]
    assert rows(retail.monthly_avg_revenue(o, i), "year", "month", "avg_line_revenue", "avg_order_revenue") == [
        (2014, 1, D("11.83"), D("17.75")), (2014, 2, D("16.50"), D("16.50"))]
    assert rows(retail.basket_size(o, i), "month", "mean_lines", "median_lines", "p90_lines") == [
        (1, 1.5, 1.5, 1.9), (2, 1.0, 1.0, 1.0)]
    assert rows(retail.product_revenue(o, i, p), "product_name", "revenue") == [("saw", D(30)), ("nail", D(22))]
    assert rows(retail.customer_revenue(shop["customers"], o, i), "customer_id", "revenue", "orders", "lines") == [
        (1, D(42), 2, 3), (2, D(10), 1, 1)]
    status = rows(retail.status_revenue(o, i), "order_status", "orders", "orders_with_lines", "revenue")
    assert {("COMPLETE", 2, 2, D(42)), ("CANCELED", 1, 1, D(10))} <= set(status)
    monthly = retail.department_monthly_revenue(o, i, p, c, shop["departments"])
    assert set(rows(monthly, "department_name", "month", "revenue", "orders")) == {
        ("hand", 1, D(30), 2), ("store", 1, D("5.5"), 1), ("store", 2, D("16.5"), 1)}
    assert set(rows(retail.category_monthly_units(o, i, p, c), "category_name", "month", "units")) == {
        ("tools", 1, 3), ("parts", 1, 1), ("parts", 2, 3)}


def test_retail_report_lists_are_whole(spark, shop, scratch):
    tables = {"retail_orders": shop["orders"], "order_items": shop["items"], "products": shop["products"],
              "categories": shop["categories"], "departments": shop["departments"], "customers": shop["customers"]}
    row = retail.insights(spark, tables, 2014, 1, over=0, lists_path=scratch).first()
    assert tuple(row) == (4, "hand", 10.0, 1, 2)
    assert spark.read.parquet(f"{scratch}/frequent_customers").count() == 2
    assert rows(spark.read.parquet(f"{scratch}/most_expensive"), "product_name") == [("saw",)]


def test_lines_are_shuffled_once(spark, shop):
    """Totals per order need no second exchange of order lines."""
    plan = retail.order_totals(shop["items"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(order_item_order_id") == 1 and plan.count("Exchange") == 1


def test_league(spark):
    played = spark.createDataFrame(
        [("D1", 2009, date(2009, 8, 8), "Ax", "By", 2, 1, "H"), ("D1", 2009, date(2009, 9, 8), "By", "Ax", 0, 0, "D"),
         ("D1", 2009, date(2009, 9, 9), "Ax", "Cz", 0, 3, "A")], league.MATCH_SCHEMA)
    outcomes = league.match_outcomes(played)
    record = ("team", "goals_for", "goals_against", "wins", "losses", "draws")
    assert set(rows(league.home_record(outcomes), *record)) == {("Ax", 2, 4, 1, 1, 0), ("By", 0, 0, 0, 0, 1)}
    assert set(rows(league.away_record(outcomes), *record)) == {
        ("By", 1, 2, 0, 1, 0), ("Ax", 0, 0, 0, 0, 1), ("Cz", 3, 0, 1, 0, 0)}
    table = league.season_table(league.standings(outcomes), 2009)
    assert {r[:3] for r in rows(table, "team", "points", "goal_diff", "rank")} == {
        ("Ax", 4, -2), ("By", 1, -1), ("Cz", 3, 3)}


def test_prices(spark):
    bars = prices.normalize(spark.createDataFrame(
        [("AAAA", date(2010, 1, 4), 1.0, 3.0, 1.0, 2.0, 2.0, 10), ("AAAA", date(2010, 1, 5), 1.0, 5.0, 1.0, 4.0, 4.0, 30),
         ("AAAA", date(2011, 1, 3), 1.0, 4.0, 1.0, 0.001, 3.0, 20), ("AAAA", date(2011, 1, 4), 1.0, 4.0, 1.0, 3.0, 3.0, 20)],
        "symbol string, trade_date date, open double, high double, low double, close double, adj_close double, volume long"))
    assert rows(prices.row_count(bars), "row_count") == [(4,)]
    assert rows(prices.volume_range(bars), "max_volume", "min_volume") == [(30, 10)]
    assert rows(prices.yearly_high(bars), "year", "max_high") == [(2010, D(5)), (2011, D(4))]
    assert rows(prices.monthly_avg_close(bars), "month", "avg_close") == [(1, D("2.25"))]
    # 1.00 after 2.00 and after 4.00; the last day follows a close of 0.00
    assert rows(prices.overnight_gaps(bars), "trade_date", "gap_pct") == [
        (date(2010, 1, 5), -50.0), (date(2011, 1, 3), -75.0)]
    assert rows(prices.overnight_gaps(bars, 50), "gap_pct") == [(-75.0,)]
    # the last day follows a close of 0.00 and has no return
    assert rows(prices.monthly_volatility(bars), "year", "days") == [(2010, 1), (2011, 1)]


def test_bad_values_do_not_stop_a_load(spark, scratch):
    texts = [("2014-01-05 99:99:99.0",), ("2014-01-05 24:00",), ("2014-01-05 23:59:59.5",)]
    dates = spark.createDataFrame(texts, "t string").select(lenient_iso_date("t").alias("d"))
    assert [r.d for r in dates.collect()] == [None, None, date(2014, 1, 5)]
    from ledgerline.sources.text import MATCH_FILE_COLUMNS

    values = {"division": "D1", "season": "2009", "match_date": "2009-08-08", "home_team": "Ax", "away_team": "By",
              "home_goals": "two", "away_goals": "1", "result": "H"}
    with open(f"{scratch}/m.csv", "w") as out:
        out.write(",".join(MATCH_FILE_COLUMNS) + "\n" + ",".join(values[c] for c in MATCH_FILE_COLUMNS.values()) + "\n")
    row = read_matches(spark, f"{scratch}/m.csv").first()
    assert (row.home_goals, row.away_goals, row.season) == (None, 1, 2009)
