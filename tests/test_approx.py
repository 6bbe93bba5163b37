"""Approximate analyses stay within their stated error of the exact answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import retail
from ledgerline.sources import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    base = os.path.join(data_root, request.param)
    if not os.path.isdir(base):
        base = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    return read_table(spark, base, "retail_orders"), read_table(spark, base, "order_items")


def test_monthly_customers_within_five_percent(tables):
    orders, _ = tables
    approx = {(r.year, r.month): r.customers
              for r in retail.monthly_customers_approx(orders).collect()}
    exact_df = (retail.typed_orders(orders)
                .where(F.col("order_date").isNotNull() & F.col("order_customer_id").isNotNull())
                .groupBy(F.year("order_date").alias("y"), F.month("order_date").alias("m"))
                .agg(F.count_distinct("order_customer_id").alias("n")))
    exact = {(r.y, r.m): r.n for r in exact_df.collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n


def test_quantiles_rank_within_one_percent(tables):
    orders, items = tables
    q = {(r.year, r.month): r for r in retail.order_value_quantiles_approx(orders, items).collect()}
    t = (retail.orders_with_totals(orders, items)
         .where(F.col("order_date").isNotNull())
         .select(F.year("order_date").alias("year"), F.month("order_date").alias("month"),
                 "revenue_cents"))
    exact = {(r.year, r.month): r.n
             for r in t.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert {k: r.orders for k, r in q.items()} == exact
    picks = t.sparkSession.createDataFrame(
        [(y, m, int(r.p50 * 100), int(r.p90 * 100)) for (y, m), r in q.items()],
        "year int, month int, p50 long, p90 long")
    ranks = (t.join(picks, ["year", "month"])
             .groupBy("year", "month")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.count_if(F.col("revenue_cents") < F.col("p50")).alias("b50"),
                  F.count_if(F.col("revenue_cents") <= F.col("p50")).alias("a50"),
                  F.count_if(F.col("revenue_cents") < F.col("p90")).alias("b90"),
                  F.count_if(F.col("revenue_cents") <= F.col("p90")).alias("a90")))
    for r in ranks.collect():
        for below, at_or_below, share in ((r.b50, r.a50, 0.5), (r.b90, r.a90, 0.9)):
            assert below - 0.01 * r.n <= share * r.n <= at_or_below + 0.01 * r.n
