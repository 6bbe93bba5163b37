"""Loyalty analyses on small hand-built tables with ties and dirty rows."""

from __future__ import annotations

import datetime

import pytest

from ledgerline.plans import loyalty

D = datetime.date


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up purchases. P1 joins on 01-05; P2 joins on 01-03 (listed twice);
    # P3 never joins; P4 is a member who never bought anything.
    sales = spark.createDataFrame([
        ("P1", "2021-01-01", "1"), ("P1", "2021-01-01", "2"), ("P1", "2021-01-03", "9x"),
        ("P1", "2021-01-05", "2"), ("P1", "2021-01-05", "2"), ("P1", "2021-01-06", "3"),
        ("P1", "2021-01-06", "1"), ("P1", "2021-01-09", "3"),
        ("P2", "2021-01-02", "99"), ("P2", "2021-01-04", "1"), ("P2", None, "1"),
        ("P2", "2021-01-04", None),
        ("P3", "2021-01-01", "3"), ("P3", "2021-01-02", "3"),
    ], "customer_id string, order_date string, product_id string")
    menu = spark.createDataFrame([("1", "soup", 90), ("2", "rice", 120), ("3", "tea", 40),
                                  ("4", "cake", 100)],
                                 "product_id string, product_name string, price bigint")
    members = spark.createDataFrame([("P1", "2021-01-05"), ("P2", "2021-01-03"),
                                     ("P2", "2021-01-03"), ("P4", "2021-01-01")],
                                    "customer_id string, join_date string")
    return sales, menu, members


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_total_spend_and_points(tables):
    s, m, _ = tables
    assert rows(loyalty.total_spend(s, m), "customer_id", "total_spend") == [
        ("P1", 90 + 120 + 120 + 120 + 40 + 90 + 40), ("P2", 90), ("P3", 80)]
    assert rows(loyalty.points(s, m), "customer_id", "points") == [
        ("P1", 10 * (90 + 120 * 3 + 90) + 20 * 80), ("P2", 900), ("P3", 1600)]


def test_visit_days_count_off_menu_days(tables):
    s, _, _ = tables
    assert rows(loyalty.visit_days(s), "customer_id", "visit_days") == [
        ("P1", 5), ("P2", 2), ("P3", 2)]


def test_first_items_use_first_date_even_if_off_menu(tables):
    s, m, _ = tables
    got = rows(loyalty.first_items(s, m), "customer_id", "product_id")
    # P2's first day only has an off-menu dish, so P2 has no row.
    assert got == [("P1", "1"), ("P1", "2"), ("P3", "3")]


def test_top_item_tie_break_by_id(tables):
    s, m, _ = tables
    got = loyalty.top_item(s, m).collect()
    assert [(r.product_id, r.purchases) for r in got] == [("3", 4)]
    # Dishes 1 and 2 tie on 3 purchases; the smaller id comes first.
    got = loyalty.top_item(s, m, k=2).collect()
    assert [(r.product_id, r.purchases) for r in got] == [("3", 4), ("1", 3)]


def test_favorites_keep_ties(tables):
    s, m, _ = tables
    got = rows(loyalty.favorite_items(s, m), "customer_id", "product_name", "purchases")
    assert got == [("P1", "rice", 3), ("P2", "soup", 1), ("P3", "tea", 2)]


def test_as_of_picks_keep_repeats(tables):
    s, m, mem = tables
    after = rows(loyalty.first_after_join(s, m, mem), "customer_id", "product_name")
    assert after == [("P1", "rice"), ("P1", "rice"), ("P2", "soup")]
    before = rows(loyalty.last_before_join(s, m, mem), "customer_id", "product_name", "price")
    # P1's last day before joining holds only an off-menu dish.
    assert before == []
    totals = rows(loyalty.pre_join_totals(s, m, mem), "customer_id", "distinct_items",
                  "purchases", "amount_spent")
    assert totals == [("P1", 2, 2, 210)]


def test_member_ranking_shares_and_skips(tables):
    s, m, mem = tables
    got = rows(loyalty.member_ranking(s, m, mem), "customer_id", "order_date", "is_member",
               "rank")
    p1 = [r for r in got if r[0] == "P1"]
    assert p1 == [("P1", D(2021, 1, 1), "N", None), ("P1", D(2021, 1, 1), "N", None),
                  ("P1", D(2021, 1, 5), "Y", 1), ("P1", D(2021, 1, 5), "Y", 1),
                  ("P1", D(2021, 1, 6), "Y", 3), ("P1", D(2021, 1, 6), "Y", 3),
                  ("P1", D(2021, 1, 9), "Y", 5)]
    assert all(r[2] == "N" and r[3] is None for r in got if r[0] == "P3")
    flags = rows(loyalty.member_flag(s, m, mem), "customer_id", "ever_member")
    assert set(flags) == {("P1", "Y"), ("P2", "Y"), ("P3", "N")}
    assert len(flags) == 10


def test_customer_summary(tables):
    s, m, mem = tables
    got = {r.customer_id: r for r in loyalty.customer_summary(s, m, mem).collect()}
    assert set(got) == {"P1", "P2", "P3"}
    assert got["P2"].first_visit == D(2021, 1, 2) and got["P2"].total_spend == 90
    assert got["P3"].ever_member == "N" and got["P1"].ever_member == "Y"
