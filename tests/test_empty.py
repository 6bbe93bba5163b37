"""Every analysis runs on empty tables and returns empty or neutral answers."""

from __future__ import annotations

import os

import pytest

from ledgerline.plans import league, loyalty, prices, ratings, retail
from ledgerline.sources import read_table

TABLES = ["retail_orders", "order_items", "products", "categories", "departments",
          "customers", "match_results", "price_bars", "diner_orders", "menu_items",
          "memberships"]


@pytest.fixture(scope="module")
def empty(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    return {t: read_table(spark, base, t).limit(0) for t in TABLES}


def test_retail_on_empty_tables(spark, empty):
    o, i, p = empty["retail_orders"], empty["order_items"], empty["products"]
    c, d, cu = empty["categories"], empty["departments"], empty["customers"]
    assert retail.order_count(o).collect()[0][0] == 0
    assert retail.avg_order_revenue(o, i).collect()[0][0] is None
    for df in (retail.daily_avg_revenue(o, i), retail.monthly_avg_revenue(o, i),
               retail.best_department(o, i, p, c, d), retail.most_expensive(p),
               retail.product_revenue(o, i, p), retail.category_units(o, i, p, c),
               retail.category_share(retail.category_units(o, i, p, c)),
               retail.orders_by_status(o), retail.large_orders(o, i),
               retail.frequent_customers(cu, o, i), retail.customer_revenue(cu, o, i),
               retail.status_revenue(o, i), retail.department_monthly_revenue(o, i, p, c, d),
               retail.monthly_customers_approx(o), retail.order_value_quantiles_approx(o, i),
               retail.repeat_customers(o)):
        assert df.collect() == []
    row = retail.insights(spark, empty).first()
    assert (row.order_count, row.best_department, row.top_priced, row.frequent_customers) == (
        0, None, 0, 0)


def test_loyalty_on_empty_tables(empty):
    s, m, mem = empty["diner_orders"], empty["menu_items"], empty["memberships"]
    for df in (loyalty.total_spend(s, m), loyalty.visit_days(s), loyalty.first_items(s, m),
               loyalty.top_item(s, m), loyalty.favorite_items(s, m),
               loyalty.first_after_join(s, m, mem), loyalty.last_before_join(s, m, mem),
               loyalty.pre_join_totals(s, m, mem), loyalty.points(s, m),
               loyalty.member_flag(s, m, mem), loyalty.member_ranking(s, m, mem),
               loyalty.customer_summary(s, m, mem), loyalty.member_uplift(s, m, mem)):
        assert df.collect() == []


def test_league_and_prices_on_empty_tables(spark, empty):
    mt, pb = empty["match_results"], empty["price_bars"]
    o = league.match_outcomes(mt)
    st = league.standings(o)
    for df in (o, league.home_record(o), league.away_record(o), st, league.champions(st),
               league.season_table(st), league.most_titles(st), league.league_size(st),
               league.relegated(st), league.monthly_goals(mt),
               league.month_histogram(league.monthly_goals(mt)), league.title_race(st),
               league.closest_season(st), league.peak_months(o), league.best_month(o),
               league.all_standings(mt), league.home_advantage(mt), ratings.elo_ratings(mt)):
        assert df.collect() == []
    assert tuple(league.insights_row(spark, mt).first()) == (None, None, None, None, None)
    b = prices.normalize(pb)
    for df in (b, prices.row_count(pb), prices.summary(pb), prices.high_volume_ratio(b),
               prices.mean_close(b), prices.volume_range(b), prices.days_below(b),
               prices.pct_days_above(b), prices.yearly_high(b), prices.monthly_avg_close(b),
               prices.yearly_summary(b), prices.insights(b), prices.drawdown(b)):
        assert df.collect() == []
    assert [r.non_null for r in prices.column_profile(pb).collect()] == [0] * 8
