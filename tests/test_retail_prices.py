"""Retail and price analyses on hand-built rows with boundary cases."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from ledgerline.plans import prices, retail

D = datetime.date


@pytest.fixture(scope="module")
def shop(spark):
    # Made-up retail rows: a repeated line, a line of an unknown order, a
    # line of an unknown product, a NULL status, a malformed date, two
    # categories sharing a name and one category without a department.
    orders = spark.createDataFrame([
        (1, "2013-08-01 00:00:00.0", 10, "COMPLETE"),
        (2, "2013-08-31 00:00:00.0", 10, "CANCELED"),
        (3, "2013-09-01 00:00:00.0", 11, None),
        (4, "2014-02-30 00:00:00.0", 11, "SUSPECTED_FRAUD"),
        (5, "2013-07-31 00:00:00.0", 10, "CANCELED"),
    ], "order_id long, order_date string, order_customer_id long, order_status string")
    items = spark.createDataFrame([
        (100, 1, 7, 2, 199.98, 99.99), (100, 1, 7, 2, 199.98, 99.99),
        (101, 1, 8, 1, 0.005, 0.005), (102, 2, 7, 3, 1000.0, 333.33),
        (103, 2, 8, 1, None, 5.0), (104, 3, 9, 4, 40.0, 10.0),
        (105, 4, 7, 1, 99.99, 99.99), (106, 99, 7, 1, 5.0, 5.0),
        (107, 5, 123, 1, 7.0, 7.0), (108, 5, 7, 1, 1000.01, 1000.01),
    ], "order_item_id long, order_item_order_id long, order_item_product_id long, "
       "order_item_quantity int, order_item_subtotal float, order_item_product_price float")
    products = spark.createDataFrame([
        (7, 1, "lamp", None, 99.99, None), (8, 2, "cord", "", 5.0, None),
        (9, 3, "desk", "x", 99.99, None),
    ], "product_id long, product_category_id long, product_name string, "
       "product_description string, product_price float, product_image string")
    categories = spark.createDataFrame([(1, 20, "Home"), (2, 21, "Home"), (3, 99, "Office")],
                                       "category_id long, category_department_id long, "
                                       "category_name string")
    departments = spark.createDataFrame([(20, "Living"), (21, "Tools")],
                                        "department_id long, department_name string")
    customers = spark.createDataFrame([(10, "Ann", "Lee"), (11, "Bo", None)],
                                      "customer_id long, customer_fname string, "
                                      "customer_lname string")
    return orders, items, products, categories, departments, customers


def test_average_and_daily_revenue(shop):
    o, i, *_ = shop
    # Orders with lines: 1 (199.98 + 0.00), 2 (1000.00), 3 (40.00), 4 (99.99), 5 (1007.01).
    # As a float, 0.005 is just below half a cent, so it rounds to 0.00.
    got = retail.avg_order_revenue(o, i).first()[0]
    assert got == Decimal("469.40")
    daily = {r.order_date: r.avg_order_revenue for r in retail.daily_avg_revenue(o, i).collect()}
    assert daily == {D(2013, 8, 1): Decimal("199.98"), D(2013, 8, 31): Decimal("1000.00"),
                     D(2013, 9, 1): Decimal("40.00"), D(2013, 7, 31): Decimal("1007.01")}


def test_best_department_counts_every_named_status(shop):
    o, i, p, c, d, _ = shop
    best = retail.best_department(o, i, p, c, d).first()
    assert (best.department_name, best.revenue) == ("Living", Decimal("2299.98"))
    net = retail.best_department(o, i, p, c, d,
                                 exclude_statuses=("CANCELED", "SUSPECTED_FRAUD")).first()
    assert (net.department_name, net.revenue) == ("Living", Decimal("199.98"))


def test_categories_sharing_a_name_stay_apart(shop):
    o, i, p, c, *_ = shop
    units = {r.category_id: (r.category_name, r.units)
             for r in retail.category_units(o, i, p, c).collect()}
    assert units == {1: ("Home", 7), 2: ("Home", 2), 3: ("Office", 4)}
    share = {r.category_id: r.share_pct for r in retail.category_share(
        retail.category_units(o, i, p, c)).collect()}
    assert share == {1: 53.8, 2: 15.4, 3: 30.8}


def test_large_orders_threshold_is_strict(shop):
    o, i, *_ = shop
    got = sorted(tuple(r) for r in retail.large_orders(o, i, over=1000).collect())
    assert got == [(5, Decimal("1007.01"))]


def test_frequent_customers_month_edges(shop):
    o, i, p, c, d, cust = shop
    got = [tuple(r) for r in retail.frequent_customers(cust, o, i, 2013, 8, over=2).collect()]
    assert got == [(10, "Ann", "Lee", 4)]
    got = [tuple(r) for r in retail.frequent_customers(cust, o, i, 2013, 8, over=1,
                                                       unit="orders").collect()]
    assert got == [(10, "Ann", "Lee", 2)]


def test_most_expensive_keeps_ties_and_status_counts(shop):
    o, _, p, *_ = shop
    assert sorted(r.product_id for r in retail.most_expensive(p).collect()) == [7, 9]
    st = {r.order_status: r.order_count for r in retail.orders_by_status(o).collect()}
    assert sum(st.values()) == 5 and st[None] == 1


@pytest.fixture(scope="module")
def bars(spark):
    # Made-up daily bars around the thresholds; one bar delivered twice.
    rows = [("AAA", D(2010, 1, 4), 59.0, 80.004, 58.0, 59.994, 50.0, 100),
            ("AAA", D(2010, 1, 5), 59.0, 80.005, 58.0, 59.996, 50.0, 0),
            ("AAA", D(2010, 1, 5), 59.0, 80.005, 58.0, 59.996, 50.0, 0),
            ("AAA", D(2011, 2, 1), 61.0, None, 60.0, None, 50.0, 300),
            ("BBB", D(2010, 1, 4), 10.0, 10.5, 9.5, 10.25, 9.0, 1000)]
    return spark.createDataFrame(rows, "symbol string, trade_date date, open double, "
                                       "high double, low double, close double, "
                                       "adj_close double, volume long")


def test_thresholds_use_rounded_prices(bars):
    b = prices.normalize(bars)
    below = {r.symbol: r.days for r in prices.days_below(b).collect()}
    assert below == {"AAA": 1, "BBB": 1}
    above = {r.symbol: r.pct_days for r in prices.pct_days_above(b).collect()}
    assert above == {"AAA": 100.0 / 3, "BBB": 0.0}


def test_ratio_is_null_for_zero_volume(bars):
    got = {(r.symbol, r.trade_date): r.hv_ratio
           for r in prices.high_volume_ratio(prices.normalize(bars)).collect()}
    assert got[("AAA", D(2010, 1, 5))] is None and got[("AAA", D(2011, 2, 1))] is None
    assert got[("AAA", D(2010, 1, 4))] == Decimal("0.80000000")


def test_summary_skips_dates_and_nulls(bars):
    s = {(r.symbol, r.column_name): r for r in prices.summary(bars).collect()}
    assert len(s) == 12
    assert s[("AAA", "close")].n == 2 and s[("BBB", "close")].stddev is None
    assert s[("AAA", "volume")].max == 300.0
    profile = [tuple(r) for r in prices.column_profile(bars).collect()]
    assert profile[1] == (2, "trade_date", "date", 5) and profile[3] == (4, "high", "double", 4)


def test_means_round_half_up(bars):
    mean = {r.symbol: r.mean_close for r in prices.mean_close(prices.normalize(bars)).collect()}
    assert mean == {"AAA": Decimal("59.995000"), "BBB": Decimal("10.250000")}
    yearly = [tuple(r) for r in prices.yearly_summary(prices.normalize(bars)).collect()]
    assert yearly[0] == ("AAA", 2010, 2, Decimal("80.01"), Decimal("58.00"),
                         Decimal("59.995000"), 100)
