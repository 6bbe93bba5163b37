"""Calm and nervous periods against a search through every possible split."""

from __future__ import annotations

from datetime import date, timedelta
from functools import cache

import numpy as np
import pytest

from ledgerline.plans.prices import cheapest_periods, volatility_regimes


def cost(squares, starts):
    parts = np.split(squares, starts[1:])
    return sum(len(p) * np.log(max(p.mean(), 1e-8)) + 3 * np.log(len(squares)) for p in parts)


def every_split(n, least):
    @cache
    def splits(start):
        longer = [[start, *rest] for cut in range(start + least, n - least + 1) for rest in splits(cut)]
        return [[start], *longer]
    return splits(0)


@pytest.mark.parametrize("seed", range(6))
def test_no_split_is_cheaper(seed):
    rng = np.random.default_rng(seed)
    squares = (rng.normal(size=18) * np.repeat([0.01, 1.0, 0.05], 6)) ** 2
    squares[rng.integers(0, 18, seed)] = 0
    got = cheapest_periods(squares, 3)
    assert min(np.diff([*got, 18])) >= 3
    assert cost(squares, got) == pytest.approx(min(cost(squares, s) for s in every_split(18, 3)))


def test_periods_cover_each_history(spark):
    rng = np.random.default_rng(1)
    day = date(2020, 1, 1)
    # made-up returns: calm, then ten times as nervous
    size = np.repeat([0.01, 0.1], 60)
    rows = [("AAAA", day + timedelta(i), float(x)) for i, x in enumerate(rng.normal(size=120) * size)]
    rows += [("BBBB", day + timedelta(i), 0.0) for i in range(5)]
    got = volatility_regimes(spark.createDataFrame(rows[::-1], "symbol string, trade_date date, log_return double"))
    got = sorted(tuple(r) for r in got.collect())
    assert got[-1] == ("BBBB", day, day + timedelta(4), 5, 0.0)
    assert [g[0] for g in got] == ["AAAA", "AAAA", "BBBB"]
    assert sum(g[3] for g in got[:2]) == 120 and abs(got[0][3] - 60) < 5
    assert got[1][1] == got[0][2] + timedelta(1)
