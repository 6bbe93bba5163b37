"""Column helpers: exact half-up division, lenient dates, cents, month names."""

from __future__ import annotations

import datetime
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.functions import cents, div_half_up, lenient_iso_date, month_name


def _half_up(n: int, d: int, scale: int) -> Decimal:
    q = Decimal(n) / Decimal(d)
    return q.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**9)),
                min_size=50, max_size=50))
def test_div_half_up_matches_decimal_arithmetic(spark, pairs):
    pairs += [(5, 2), (-5, 2), (1, 3), (2, 3), (0, 7), (10**12, 10**9 - 1), (15, 10)]
    df = spark.createDataFrame(pairs, "n long, d long")
    for scale, typ in [(0, "decimal(20,0)"), (2, "decimal(20,2)"), (8, "decimal(30,8)")]:
        got = df.select(div_half_up(F.col("n"), F.col("d"), scale, typ)).collect()
        want = [_half_up(n, d, scale) for n, d in pairs]
        assert [r[0] for r in got] == want


def test_div_half_up_is_null_for_zero_or_null_denominator(spark):
    df = spark.createDataFrame([(1, 0), (1, None), (None, 3)], "n long, d long")
    got = df.select(div_half_up(F.col("n"), F.col("d"), 2, "decimal(20,2)")).collect()
    assert [r[0] for r in got] == [None, None, None]


def test_lenient_iso_date(spark):
    # Made-up raw date strings covering the layouts seen in order files.
    raw = ["2013-08-01 00:00:00.0", "2013-08-31", "2014-02-30 00:00:00.0", "07/08/2014",
           "n/a", "", None, "2013-8-1", "2013-08-01T10:11:12", "2013-08-01 junk"]
    df = spark.createDataFrame([(r,) for r in raw], "s string")
    got = [r[0] for r in df.select(lenient_iso_date("s")).collect()]
    assert got == [datetime.date(2013, 8, 1), datetime.date(2013, 8, 31), None, None, None,
                   None, None, None, datetime.date(2013, 8, 1), None]


def test_cents_rounds_single_precision_money(spark):
    df = spark.createDataFrame([(183.96,), (0.125,), (2.675,), (None,)], "x float")
    got = [r[0] for r in df.select(cents("x")).collect()]
    assert got == [Decimal("183.96"), Decimal("0.13"), Decimal("2.67"), None]


def test_month_name(spark):
    df = spark.createDataFrame([(m,) for m in [1, 4, 9, 12, 0, 13, None]], "m int")
    got = [r[0] for r in df.select(month_name("m")).collect()]
    assert got == ["January", "April", "September", "December", None, None, None]
