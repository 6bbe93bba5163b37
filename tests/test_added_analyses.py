"""Edge cases of the run, cohort, lapse and volatility analyses."""

from __future__ import annotations

import datetime
import math

from ledgerline.plans import league, loyalty, prices, retail

D = datetime.date
MATCH_SCHEMA = ("division string, season int, match_date date, home_team string, "
                "away_team string, home_goals int, away_goals int, result string")


def test_unbeaten_runs_break_on_losses_and_skip_unknown_results(spark):
    # Made-up season: A wins, draws, loses, wins, wins; one unknown result.
    rows = [("D1", 2001, D(2001, 8, d), h, a, 1, 0, r) for d, h, a, r in [
        (1, "A", "B", "H"), (2, "C", "A", "D"), (3, "A", "D", "A"), (4, "B", "A", "A"),
        (5, "A", "C", "H"), (6, "A", "B", "X")]]
    df = spark.createDataFrame(rows, MATCH_SCHEMA)
    got = {r.team: (r.longest_unbeaten, r.matches) for r in league.unbeaten_runs(df).collect()}
    assert got["A"] == (2, 5)
    assert got["D"] == (1, 1) and got["B"] == (0, 2)


def test_cohorts_count_each_customer_once_per_month(spark):
    # Made-up orders: customer 1 orders twice in January and once in March;
    # customer 2 first orders in March; one malformed date.
    orders = spark.createDataFrame(
        [(1, "2014-01-02 00:00:00.0", 1, "COMPLETE"), (2, "2014-01-20 00:00:00.0", 1, "CLOSED"),
         (3, "2014-03-05 00:00:00.0", 1, "COMPLETE"), (4, "2014-03-06 00:00:00.0", 2, "PENDING"),
         (5, "n/a", 2, "PENDING")],
        "order_id long, order_date string, order_customer_id long, order_status string")
    got = [tuple(r) for r in retail.customer_cohorts(orders).collect()]
    assert got == [(2014, 1, 0, 1, 100.0), (2014, 1, 2, 1, 100.0), (2014, 3, 0, 1, 100.0)]


def test_lapsed_members_use_the_latest_purchase_day(spark):
    # Made-up purchases; the latest day in the data is 2021-03-31.
    sales = spark.createDataFrame(
        [("M1", "2021-01-10", "1"), ("M2", "2021-03-01", "1"), ("M3", "2021-02-28", "9"),
         ("N1", "2021-03-31", "1")],
        "customer_id string, order_date string, product_id string")
    menu = spark.createDataFrame([("1", "soup", 90)], "product_id string, product_name string, "
                                                      "price bigint")
    members = spark.createDataFrame([("M1", "2021-01-01"), ("M2", "2021-01-01"),
                                     ("M3", "2021-01-01"), ("M4", "2021-01-01")],
                                    "customer_id string, join_date string")
    got = [(r.customer_id, r.days_since, r.total_spend)
           for r in loyalty.lapsed_members(sales, menu, members).collect()]
    assert got == [("M1", 80, 90), ("M3", 31, 0)]


def test_volatility_needs_two_returns(spark):
    # Made-up closes: returns of +10% and -10% in February, one in March.
    bars = spark.createDataFrame(
        [("AAA", D(2010, 1, 29), 1.0, 1.0, 1.0, 100.0, 1.0, 10),
         ("AAA", D(2010, 2, 1), 1.0, 1.0, 1.0, 110.0, 1.0, 10),
         ("AAA", D(2010, 2, 2), 1.0, 1.0, 1.0, 99.0, 1.0, 10),
         ("AAA", D(2010, 3, 1), 1.0, 1.0, 1.0, None, 1.0, 10),
         ("AAA", D(2010, 3, 2), 1.0, 1.0, 1.0, 99.0, 1.0, 10)],
        "symbol string, trade_date date, open double, high double, low double, close double, "
        "adj_close double, volume long")
    got = {(r.year, r.month): (r.days, r.volatility)
           for r in prices.monthly_volatility(prices.normalize(bars)).collect()}
    assert got[(2010, 2)][0] == 2
    assert math.isclose(got[(2010, 2)][1], math.sqrt(2) * 0.1, rel_tol=1e-12)
    assert got[(2010, 3)] == (1, None)


def test_form_spells_the_last_matches_oldest_first(spark):
    # Made-up season of one team pair: A's results in date order W, L, D, W, W, L.
    rows = [("D1", 2001, D(2001, 8, d), h, a, 1, 0, r) for d, h, a, r in [
        (1, "A", "B", "H"), (2, "A", "B", "A"), (3, "B", "A", "D"), (4, "B", "A", "A"),
        (5, "A", "C", "H"), (6, "C", "A", "H")]]
    df = spark.createDataFrame(rows, MATCH_SCHEMA)
    got = {r.team: (r.form, r.form_points) for r in league.form_table(df, last=5).collect()}
    assert got["A"] == ("LDWWL", 7)
    assert got["C"] == ("LW", 3)


def test_moving_average_cross_directions(spark):
    # Made-up closes: flat, then a rise (short mean crosses up), then a fall.
    closes = [10.0] * 4 + [20.0] * 3 + [1.0] * 4
    rows = [("AAA", D(2010, 1, 1) + datetime.timedelta(days=i), 1.0, 1.0, 1.0, c, 1.0, 10)
            for i, c in enumerate(closes)]
    bars = spark.createDataFrame(rows, "symbol string, trade_date date, open double, "
                                       "high double, low double, close double, "
                                       "adj_close double, volume long")
    got = [(r.trade_date, r.direction)
           for r in prices.moving_average_cross(prices.normalize(bars), short=2, long=4).collect()]
    # Jan 8: short mean (20 + 1) / 2 = 10.5 falls below long mean 61 / 4 = 15.25.
    assert got == [(D(2010, 1, 5), "up"), (D(2010, 1, 8), "down")]


def test_drawdown_per_year(spark):
    # Made-up closes: a 100 -> 150 -> 120 path in 2010 and a steady rise in 2011.
    rows = [("AAA", d, 1.0, 1.0, 1.0, c, 1.0, 10) for d, c in [
        (D(2010, 1, 4), 100.0), (D(2010, 1, 5), 150.0), (D(2010, 1, 6), 120.0),
        (D(2011, 1, 3), 50.0), (D(2011, 1, 4), 60.0)]]
    bars = spark.createDataFrame(rows, "symbol string, trade_date date, open double, "
                                       "high double, low double, close double, "
                                       "adj_close double, volume long")
    got = {r.year: r.max_drawdown_pct for r in prices.drawdown(prices.normalize(bars)).collect()}
    assert got == {2010: 20.0, 2011: 0.0}


def test_repeat_customers_within_thirty_days(spark):
    # Made-up orders: customer 1 comes back after 30 days, customer 2 after 31.
    orders = spark.createDataFrame(
        [(1, "2014-01-01 00:00:00.0", 1, "COMPLETE"), (2, "2014-01-31 00:00:00.0", 1, "COMPLETE"),
         (3, "2014-01-01 00:00:00.0", 2, "COMPLETE"), (4, "2014-02-01 00:00:00.0", 2, "COMPLETE")],
        "order_id long, order_date string, order_customer_id long, order_status string")
    got = [tuple(r) for r in retail.repeat_customers(orders).collect()]
    assert got == [(2014, 1, 2, 1, 50.0), (2014, 2, 1, 0, 0.0)]


def test_home_advantage_shares(spark):
    # Made-up season: two home wins, one draw, one away win, one unknown code
    # and one match with a missing goal.
    rows = [("D1", 2001, D(2001, 8, d), h, a, hg, ag, r) for d, h, a, hg, ag, r in [
        (1, "A", "B", 2, 0, "H"), (2, "C", "D", 1, 0, "H"), (3, "B", "C", 1, 1, "D"),
        (4, "D", "A", 0, 3, "A"), (5, "A", "C", 2, 2, "X"), (6, "B", "D", None, 1, "A")]]
    df = spark.createDataFrame(rows, MATCH_SCHEMA)
    r = league.home_advantage(df).first()
    assert (r.matches, r.home_win_pct, r.draw_pct, r.away_win_pct) == (6, 40.0, 20.0, 40.0)
    # 2+0, 1+0, 1+1, 0+3 and 2+2 goals over the five matches with both scores.
    assert r.goals_per_match == 2.4


def test_member_uplift_splits_on_the_join_date(spark):
    # Made-up purchases of one member who joins on 2021-01-10.
    sales = spark.createDataFrame(
        [("M", "2021-01-01", "1"), ("M", "2021-01-01", "1"), ("M", "2021-01-05", "9"),
         ("M", "2021-01-10", "1"), ("M", "2021-01-12", "2")],
        "customer_id string, order_date string, product_id string")
    menu = spark.createDataFrame([("1", "soup", 90), ("2", "rice", 125)],
                                 "product_id string, product_name string, price bigint")
    members = spark.createDataFrame([("M", "2021-01-10")], "customer_id string, join_date string")
    r = loyalty.member_uplift(sales, menu, members).first()
    assert (r.visits_before, r.spend_before, r.visits_after, r.spend_after) == (2, 180, 2, 215)
    assert (str(r.per_visit_before), str(r.per_visit_after)) == ("90.00", "107.50")
