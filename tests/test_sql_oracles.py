"""Every analysis equals its DuckDB statement on the small and the dirty tables.

``odd`` is a copy of the tables with extra NULLs, repeated rows and
repeated keys; ``sf0.001`` is the smallest scale.
"""

from __future__ import annotations

import os

import pytest

from ledgerline.plans import (
    cleaning,
    cleaning_sql,
    league,
    league_sql,
    loyalty,
    loyalty_sql,
    prices,
    prices_sql,
    retail,
    retail_planning,
    retail_planning_sql,
    retail_sql,
)
from tests.helpers import bag, duckdb_over

CASES = {
    "retail_order_count": (retail.run_order_count, retail_sql.ORDER_COUNT_SQL),
    "retail_avg_order_revenue": (retail.run_avg_order_revenue, retail_sql.AVG_ORDER_REVENUE_SQL),
    "retail_daily_avg_revenue": (retail.run_daily_avg_revenue, retail_sql.DAILY_AVG_REVENUE_SQL),
    "retail_monthly_avg_revenue": (retail.run_monthly_avg_revenue,
                                   retail_sql.MONTHLY_AVG_REVENUE_SQL),
    "retail_best_department": (retail.run_best_department, retail_sql.BEST_DEPARTMENT_SQL),
    "retail_best_department_net": (retail.run_best_department_net,
                                   retail_sql.BEST_DEPARTMENT_NET_SQL),
    "retail_most_expensive": (retail.run_most_expensive, retail_sql.MOST_EXPENSIVE_SQL),
    "retail_product_revenue": (retail.run_product_revenue, retail_sql.PRODUCT_REVENUE_SQL),
    "retail_category_units": (retail.run_category_units, retail_sql.CATEGORY_UNITS_SQL),
    "retail_category_share": (retail.run_category_share, retail_sql.CATEGORY_SHARE_SQL),
    "retail_orders_by_status": (retail.run_orders_by_status, retail_sql.ORDERS_BY_STATUS_SQL),
    "retail_large_orders": (retail.run_large_orders, retail_sql.LARGE_ORDERS_SQL),
    "retail_frequent_customers": (retail.run_frequent_customers,
                                  retail_sql.FREQUENT_CUSTOMERS_SQL),
    "retail_frequent_customers_orders": (retail.run_frequent_customers_orders,
                                         retail_sql.FREQUENT_CUSTOMERS_ORDERS_SQL),
    "retail_customer_revenue": (retail.run_customer_revenue, retail_sql.CUSTOMER_REVENUE_SQL),
    "retail_status_revenue": (retail.run_status_revenue, retail_sql.STATUS_REVENUE_SQL),
    "retail_department_monthly_revenue": (retail.run_department_monthly_revenue,
                                          retail_sql.DEPARTMENT_MONTHLY_REVENUE_SQL),
    "retail_repeat_customers": (retail.run_repeat_customers, retail_sql.REPEAT_CUSTOMERS_SQL),
    "retail_category_monthly_units": (retail.run_category_monthly_units,
                                      retail_sql.CATEGORY_MONTHLY_UNITS_SQL),
    "retail_customer_cohorts": (retail.run_customer_cohorts, retail_sql.CUSTOMER_COHORTS_SQL),
    "retail_basket_size": (retail.run_basket_size, retail_sql.BASKET_SIZE_SQL),
    "prices_overnight_gaps": (prices.run_overnight_gaps, prices_sql.OVERNIGHT_GAPS_SQL),
    "loyalty_total_spend": (loyalty.run_total_spend, loyalty_sql.TOTAL_SPEND_SQL),
    "loyalty_visit_days": (loyalty.run_visit_days, loyalty_sql.VISIT_DAYS_SQL),
    "loyalty_first_items": (loyalty.run_first_items, loyalty_sql.FIRST_ITEMS_SQL),
    "loyalty_top_item": (loyalty.run_top_item, loyalty_sql.TOP_ITEM_SQL),
    "loyalty_favorite_items": (loyalty.run_favorite_items, loyalty_sql.FAVORITE_ITEMS_SQL),
    "loyalty_first_after_join": (loyalty.run_first_after_join, loyalty_sql.FIRST_AFTER_JOIN_SQL),
    "loyalty_last_before_join": (loyalty.run_last_before_join, loyalty_sql.LAST_BEFORE_JOIN_SQL),
    "loyalty_pre_join_totals": (loyalty.run_pre_join_totals, loyalty_sql.PRE_JOIN_TOTALS_SQL),
    "loyalty_points": (loyalty.run_points, loyalty_sql.POINTS_SQL),
    "loyalty_member_flag": (loyalty.run_member_flag, loyalty_sql.MEMBER_FLAG_SQL),
    "loyalty_member_ranking": (loyalty.run_member_ranking, loyalty_sql.MEMBER_RANKING_SQL),
    "loyalty_customer_summary": (loyalty.run_customer_summary, loyalty_sql.CUSTOMER_SUMMARY_SQL),
    "loyalty_insights": (loyalty.run_insights_job, loyalty_sql.MEMBER_RANKING_SQL),
    "loyalty_member_uplift": (loyalty.run_member_uplift, loyalty_sql.MEMBER_UPLIFT_SQL),
    "loyalty_lapsed_members": (loyalty.run_lapsed_members, loyalty_sql.LAPSED_MEMBERS_SQL),
    "league_match_outcomes": (league.run_match_outcomes, league_sql.MATCH_OUTCOMES_SQL),
    "league_home_record": (league.run_home_record, league_sql.HOME_RECORD_SQL),
    "league_away_record": (league.run_away_record, league_sql.AWAY_RECORD_SQL),
    "league_standings": (league.run_standings, league_sql.STANDINGS_SQL),
    "league_champions": (league.run_champions, league_sql.CHAMPIONS_SQL),
    "league_season_table": (league.run_season_table, league_sql.SEASON_TABLE_SQL),
    "league_most_titles": (league.run_most_titles, league_sql.MOST_TITLES_SQL),
    "league_size": (league.run_league_size, league_sql.LEAGUE_SIZE_SQL),
    "league_relegated": (league.run_relegated, league_sql.RELEGATED_SQL),
    "league_monthly_goals": (league.run_monthly_goals, league_sql.MONTHLY_GOALS_SQL),
    "league_month_histogram": (league.run_month_histogram, league_sql.MONTH_HISTOGRAM_SQL),
    "league_title_race": (league.run_title_race, league_sql.TITLE_RACE_SQL),
    "league_closest_season": (league.run_closest_season, league_sql.CLOSEST_SEASON_SQL),
    "league_peak_months": (league.run_peak_months, league_sql.PEAK_MONTHS_SQL),
    "league_best_month": (league.run_best_month, league_sql.BEST_MONTH_SQL),
    "league_all_standings": (league.run_all_standings, league_sql.ALL_STANDINGS_SQL),
    "league_home_advantage": (league.run_home_advantage, league_sql.HOME_ADVANTAGE_SQL),
    "league_form_table": (league.run_form_table, league_sql.FORM_TABLE_SQL),
    "league_unbeaten_runs": (league.run_unbeaten_runs, league_sql.UNBEATEN_RUNS_SQL),
    "prices_row_count": (prices.run_row_count, prices_sql.ROW_COUNT_SQL),
    "prices_column_profile": (prices.run_column_profile, prices_sql.COLUMN_PROFILE_SQL),
    "prices_summary": (prices.run_summary, prices_sql.SUMMARY_SQL),
    "prices_normalize": (prices.run_normalize, prices_sql.NORMALIZE_SQL),
    "prices_high_volume_ratio": (prices.run_high_volume_ratio, prices_sql.HIGH_VOLUME_RATIO_SQL),
    "prices_mean_close": (prices.run_mean_close, prices_sql.MEAN_CLOSE_SQL),
    "prices_volume_range": (prices.run_volume_range, prices_sql.VOLUME_RANGE_SQL),
    "prices_days_below": (prices.run_days_below, prices_sql.DAYS_BELOW_SQL),
    "prices_pct_days_above": (prices.run_pct_days_above, prices_sql.PCT_DAYS_ABOVE_SQL),
    "prices_yearly_high": (prices.run_yearly_high, prices_sql.YEARLY_HIGH_SQL),
    "prices_monthly_avg_close": (prices.run_monthly_avg_close, prices_sql.MONTHLY_AVG_CLOSE_SQL),
    "prices_yearly_summary": (prices.run_yearly_summary, prices_sql.YEARLY_SUMMARY_SQL),
    "prices_insights": (prices.run_insights, prices_sql.PRICES_INSIGHTS_SQL),
    "prices_drawdown": (prices.run_drawdown, prices_sql.DRAWDOWN_SQL),
    "prices_monthly_volatility": (prices.run_monthly_volatility,
                                  prices_sql.MONTHLY_VOLATILITY_SQL),
    "prices_moving_average_cross": (prices.run_moving_average_cross,
                                    prices_sql.MOVING_AVERAGE_CROSS_SQL),
    "retail_orders_clean": (cleaning.run_orders_clean, cleaning_sql.ORDERS_CLEAN_SQL),
    "order_items_clean": (cleaning.run_order_items_clean, cleaning_sql.ORDER_ITEMS_CLEAN_SQL),
    "matches_clean": (cleaning.run_matches_clean, cleaning_sql.MATCHES_CLEAN_SQL),
    "purchases_clean": (cleaning.run_purchases_clean, cleaning_sql.PURCHASES_CLEAN_SQL),
    "loyalty_monthly_statement": (loyalty.run_monthly_statement, loyalty_sql.MONTHLY_STATEMENT_SQL),
    "retail_also_bought": (retail_planning.run_also_bought, retail_planning_sql.ALSO_BOUGHT_SQL),
    "retail_customer_segments": (retail_planning.run_customer_segments,
                                 retail_planning_sql.CUSTOMER_SEGMENTS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, folder, name):
    run, sql = CASES[name]
    got = run(spark, folder).collect()
    want = duckdb_over(folder).execute(sql).fetchall()
    assert bag(got) == bag(want)
