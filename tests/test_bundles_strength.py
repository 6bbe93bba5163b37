"""Product bundles against counting all sets, club strengths against a dense solution, return curves against SQL."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from math import prod

import numpy as np
import pytest

from ledgerline.plans import loyalty, loyalty_sql, ratings, retail_planning
from ledgerline.sources import read_table
from tests.helpers import duckdb_over


def test_bundles_equal_counting_all_sets(spark, data_root):
    tables = [read_table(spark, f"{data_root}/sf0.001", t) for t in ("retail_orders", "order_items", "products")]
    held = [sorted(r.held) for r in retail_planning.baskets(*tables).collect()]
    sets = Counter(c for h in held for n in range(1, len(h) + 1) for c in combinations(h, n))
    for size, orders in ((3, 3), (2, 2)):
        want = {",".join(map(str, c)): (len(c), n, n / len(held) / prod(sets[(p,)] / len(held) for p in c))
                for c, n in sets.items() if len(c) >= size and n >= orders}
        got = {r.products: (r["size"], r.orders, pytest.approx(r.lift)) for r in
               retail_planning.bundles(*tables, min_size=size, min_orders=orders).collect()}
        assert want == got
    assert want and retail_planning.bundles(*(t.limit(0) for t in tables)).collect() == []


def test_strengths_minimise_the_penalised_error(spark):
    """Two divisions that only relegation connects; one club changes its spelling."""
    rng = np.random.default_rng(3)
    rows = [(f"X{1 + (t > 3)}", 2000 + y, h, a, int(rng.integers(5)), int(rng.integers(5)), "H")
            for y in range(3) for t in range(7) for h, a in [(f"T{t}", f"T{(t + y + 1) % 7}")]]
    rows += rows[:4] + [("X1", 2004, "t1", "T2", 3, 0, "H"), ("X1", 2004, "T5", "T2", None, 0, "H"), ("Y1", 2000, "T1", "Z", 9, 0, "H")]
    schema = "division string, season int, match_date date, home_team string, away_team string, home_goals int, away_goals int, result string"
    got = {r.team: r for r in ratings.club_strength(spark.createDataFrame([(*r[:2], None, *r[2:]) for r in rows], schema)).where("country = 'X'").collect()}
    matches = [r for r in dict.fromkeys(rows) if r[0] != "Y1" and r[4] is not None]
    a, b = np.zeros((len(matches) + 7, 8)), np.zeros(len(matches) + 7)
    for i, (_, _, home, away, x, y, _) in enumerate(matches):
        a[i, int(home[1])], a[i, int(away[1])], a[i, 7], b[i] = 1, -1, 1, x - y
    a[len(matches):, :7] = np.eye(7)
    want = np.linalg.lstsq(a, b, rcond=None)[0]
    assert set(got) == {f"T{t}" for t in range(7)}
    assert np.allclose([got[f"T{t}"].strength for t in range(7)], 100 + want[:7])
    assert np.isclose(np.mean([r.strength for r in got.values()]), 100)
    assert got["T1"].matches == sum("t1" in (m[2].lower(), m[3].lower()) for m in matches)


def test_return_curve_equals_its_sql(spark, data_root):
    """Shares are products of doubles, which two engines multiply in different orders."""
    folder = f"{data_root}/sf0.001"
    got = sorted(map(tuple, loyalty.run_return_curve(spark, folder).collect()))
    want = sorted(duckdb_over(folder).execute(loyalty_sql.RETURN_CURVE_SQL).fetchall())
    assert got == [(*row[:4], pytest.approx(row[4], rel=1e-9)) for row in want] and got


def test_return_curve_by_hand(spark):
    """A returns after 2 and 3 days, B never; A joins on the second visit; the data ends on the 9th."""
    days = [("A", 1), ("A", 1), ("A", 3), ("A", 6), ("B", 5), ("C", 9), ("C", None)]
    orders = spark.createDataFrame([(c, d and f"2021-01-0{d}", "1") for c, d in days], "customer_id string, order_date string, product_id string")
    members = spark.createDataFrame([("A", "2021-01-03")] * 2, "customer_id string, join_date string")
    got = sorted(map(tuple, loyalty.return_curve(orders, members).collect()))
    assert got == [("N", 2, 2, 1, 0.5), ("Y", 3, 2, 1, 0.5)]
