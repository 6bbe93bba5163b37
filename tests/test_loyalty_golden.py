"""Loyalty analyses on three made-up diners, with answers worked out by hand.

Dish 3 earns double points. North joins on a day with purchases, South between
two visits, West never; West buys the same dish twice on one day.
"""

from __future__ import annotations

from collections import defaultdict

import pytest

from ledgerline.plans import loyalty

MENU = [("3", "tart", 5), ("10", "soup", 7), ("11", "pie", 12), ("12", "cider", 4)]
VISITS = {
    "north": {"2021-03-02": ["10", "11"], "2021-03-05": ["3"], "2021-03-09": ["11", "3"]},
    "south": {"2021-03-03": ["11"], "2021-03-20": ["11"], "2021-03-21": ["10"]},
    "west": {"2021-03-04": ["3"], "2021-03-06": ["3", "3"]},
}
JOINED = [("north", "2021-03-09"), ("south", "2021-03-10")]


@pytest.fixture(scope="module")
def tables(spark):
    rows = [(who, day, dish) for who, days in VISITS.items() for day, dishes in days.items()
            for dish in dishes]
    return (spark.createDataFrame(rows, "customer_id string, order_date string, product_id string"),
            spark.createDataFrame(MENU, "product_id string, product_name string, price bigint"),
            spark.createDataFrame(JOINED, "customer_id string, join_date string"))


def grouped(df, *columns):
    out = defaultdict(list)
    for row in df.collect():
        out[row.customer_id].append(tuple(row[c] for c in columns))
    return {who: sorted(rows, key=str) for who, rows in out.items()}


def test_totals(tables):
    orders, menu, _ = tables
    assert dict(map(tuple, loyalty.total_spend(orders, menu).collect())) == {
        "north": 41, "south": 31, "west": 15}
    assert dict(map(tuple, loyalty.visit_days(orders).collect())) == {
        "north": 3, "south": 3, "west": 2}
    assert dict(map(tuple, loyalty.points(orders, menu).collect())) == {
        "north": 510, "south": 310, "west": 300}
    assert [tuple(r) for r in loyalty.top_item(orders, menu).collect()] == [("3", "tart", 5)]


def test_first_and_favourite(tables):
    orders, menu, _ = tables
    assert grouped(loyalty.first_items(orders, menu), "product_id") == {
        "north": [("10",), ("11",)], "south": [("11",)], "west": [("3",)]}
    assert grouped(loyalty.favorite_items(orders, menu), "product_name", "purchases") == {
        "north": [("pie", 2), ("tart", 2)], "south": [("pie", 2)], "west": [("tart", 3)]}


def test_around_the_join_date(tables):
    assert grouped(loyalty.first_after_join(*tables), "product_name") == {
        "north": [("pie",), ("tart",)], "south": [("pie",)]}
    assert grouped(loyalty.last_before_join(*tables), "product_name", "price") == {
        "north": [("tart", 5)], "south": [("pie", 12)]}
    assert grouped(loyalty.pre_join_totals(*tables), "distinct_items", "purchases",
                   "amount_spent") == {"north": [(3, 3, 24)], "south": [(1, 1, 12)]}


def test_flags_and_ranks(tables):
    assert grouped(loyalty.member_flag(*tables), "ever_member") == {
        "north": [("Y",)] * 5, "south": [("Y",)] * 3, "west": [("N",)] * 3}
    assert grouped(loyalty.member_ranking(*tables), "rank") == {
        "north": [(1,), (1,), (None,), (None,), (None,)], "south": [(1,), (2,), (None,)],
        "west": [(None,)] * 3}
