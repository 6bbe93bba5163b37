"""Text sources, caller-held rows and the cleaning jobs."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from ledgerline.plans import cleaning
from ledgerline.sources.text import (
    RETAIL_SCHEMAS,
    read_headerless,
    read_matches,
    read_price_bars,
    rows_to_frame,
)

D = datetime.date


def _write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_headerless_binds_by_position_and_nulls_bad_fields(spark, scratch):
    # Made-up order lines: a malformed quantity, an empty subtotal and no
    # newline after the last line.
    p = _write(f"{scratch}/items/part.csv",
               "1,10,7,2,199.98,99.99\n2,10,8,x,,5.0\n3,11,7,1,5.5,5.5")
    df = read_headerless(spark, p, RETAIL_SCHEMAS["order_items"])
    got = sorted(tuple(r) for r in df.collect())
    assert got[1] == (2, 10, 8, None, None, 5.0)
    assert got[2][4] == 5.5 and len(got) == 3


def test_matches_infer_types_and_rename(spark, scratch):
    # Made-up match file: one full row and one with goals and result missing.
    p = _write(f"{scratch}/m/part.csv",
               "Div,Season,Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR\n"
               "D1,2001,2001-08-01,Alpha,Beta,2,1,H\n"
               "D1,2001,2001-08-02,Gamma,Delta,,,\n")
    df = read_matches(spark, p)
    assert df.dtypes == [("division", "string"), ("season", "int"), ("match_date", "date"),
                         ("home_team", "string"), ("away_team", "string"),
                         ("home_goals", "int"), ("away_goals", "int"), ("result", "string")]
    assert df.collect()[0] == ("D1", 2001, D(2001, 8, 1), "Alpha", "Beta", 2, 1, "H")


def test_price_files_bind_by_position_not_header(spark, scratch):
    # A made-up bar file whose header names are in another order; binding is
    # by position.
    p = _write(f"{scratch}/p/part.csv",
               "Date,Symbol,Open,High,Low,Close,Adj Close,Volume\n"
               "AAA,2010-01-04,1.5,2.5,1.0,2.0,1.9,100\n")
    df = read_price_bars(spark, p)
    assert df.columns == ["symbol", "trade_date", "open", "high", "low", "close",
                          "adj_close", "volume"]
    assert df.first() == ("AAA", D(2010, 1, 4), 1.5, 2.5, 1.0, 2.0, 1.9, 100)


def test_rows_to_frame_infers_types(spark):
    # Made-up purchase rows held by the caller.
    df = rows_to_frame(spark, [("A", "2021-01-01", "1"), ("B", "2021-01-02", "3b")],
                       ["customer_id", "order_date", "product_id"])
    assert df.dtypes == [("customer_id", "string"), ("order_date", "string"),
                         ("product_id", "string")]
    assert df.count() == 2


def test_clean_orders_split_and_law(spark, scratch):
    # Made-up orders with missing, impossible and foreign-layout dates.
    orders = spark.createDataFrame(
        [(1, "2013-08-01 00:00:00.0", 5, "COMPLETE"), (2, "", 5, None), (3, None, None, "X"),
         (4, "2014-02-30 00:00:00.0", 6, "CLOSED"), (5, "07/08/2014", 6, "CLOSED")],
        "order_id long, order_date string, order_customer_id long, order_status string")
    path = f"{scratch}/orders_clean"
    cleaning.write_tagged(cleaning.tag_orders(orders), path)
    clean = cleaning.read_clean(spark, path, cleaning.ORDER_COLUMNS).collect()
    assert [tuple(r) for r in clean] == [(1, D(2013, 8, 1), 5, "COMPLETE")]
    q = {r.order_id: r.reason for r in cleaning.read_quarantine(spark, path).collect()}
    assert q == {2: "missing date", 3: "missing date", 4: "invalid date", 5: "invalid date"}


def test_clean_lines_and_matches(spark):
    # Made-up lines (one repeated, one of an unknown order, one of an unknown
    # product) and matches (one repeated, one contradicting its goals).
    items = spark.createDataFrame(
        [(1, 10, 7, 1, 5.004, 5.0), (1, 10, 7, 1, 5.004, 5.0), (2, 99, 7, 1, 1.0, 1.0),
         (3, 10, 42, 1, 1.0, 1.0)],
        "order_item_id long, order_item_order_id long, order_item_product_id long, "
        "order_item_quantity int, order_item_subtotal float, order_item_product_price float")
    orders = spark.createDataFrame([(10,)], "order_id long")
    products = spark.createDataFrame([(7,)], "product_id long")
    tagged = {r.order_item_id: (r.outcome, r.reason, r.order_item_subtotal)
              for r in cleaning.tag_order_items(items, orders, products).collect()}
    assert tagged[1][:2] == ("clean", None) and str(tagged[1][2]) == "5.00"
    assert tagged[2][1] == "unknown order" and tagged[3][1] == "unknown product"

    m = spark.createDataFrame(
        [("D1", 2001, D(2001, 8, 1), "A", "B", 2, 1, "H"),
         ("D1", 2001, D(2001, 8, 1), "A", "B", 2, 1, "H"),
         ("D1", 2001, D(2001, 8, 2), "C", "D", 0, 0, "H"),
         ("D1", 2001, D(2001, 8, 3), "E", "F", None, 1, "A"),
         ("D1", 2001, D(2001, 8, 4), "G", "H", 1, 1, None)],
        "division string, season int, match_date date, home_team string, away_team string, "
        "home_goals int, away_goals int, result string")
    reasons = sorted((r.home_team, r.reason) for r in cleaning.tag_matches(m).collect())
    assert reasons == [("A", None), ("C", "result disagrees with goals"),
                       ("E", "missing goals"), ("G", "unknown result")]
    assert cleaning.tag_matches(m).where(F.col("outcome") == "clean").count() == 1
