"""Elo ratings against a plain replay, the result model, and plan shapes."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from ledgerline.plans import league, loyalty, ratings, retail
from ledgerline.sources import read_table

D = datetime.date


def _replay(rows, k=20.0, start=1500.0):
    """Straightforward Elo over sorted (division, date, home, away, result)."""
    rating, played = {}, {}
    for div, _, home, away, res in sorted(r for r in rows if r[4] in ("H", "D", "A")):
        rh, ra = rating.get((div, home), start), rating.get((div, away), start)
        e = 1 / (1 + 10 ** ((ra - rh) / 400))
        s = {"H": 1.0, "D": 0.5, "A": 0.0}[res]
        rating[(div, home)], rating[(div, away)] = rh + k * (s - e), ra - k * (s - e)
        for t in (home, away):
            played[(div, t)] = played.get((div, t), 0) + 1
    return rating, played


def test_elo_matches_plain_replay(spark):
    # Made-up fixtures over two divisions, one copy and one unknown result.
    rows = [("D1", D(2001, 8, 1), "A", "B", "H"), ("D1", D(2001, 8, 1), "C", "D", "D"),
            ("D1", D(2001, 8, 8), "A", "C", "A"), ("D1", D(2001, 8, 8), "B", "D", "X"),
            ("D1", D(2002, 8, 1), "D", "A", "H"), ("D2", D(2001, 8, 1), "A", "Z", "A"),
            ("D1", D(2001, 8, 1), "A", "B", "H")]
    df = spark.createDataFrame(
        [(d, dt.year, dt, h, a, 1, 0, r) for d, dt, h, a, r in rows],
        "division string, season int, match_date date, home_team string, away_team string, "
        "home_goals int, away_goals int, result string")
    got = {(r.division, r.team): (r.rating, r.matches) for r in ratings.elo_ratings(df).collect()}
    want_r, want_n = _replay(list(dict.fromkeys(rows)))
    assert set(got) == set(want_r)
    for key, value in want_r.items():
        assert abs(got[key][0] - value) < 1e-9 and got[key][1] == want_n[key]
    for div in ("D1", "D2"):
        vals = [v for (d, _), (v, _) in got.items() if d == div]
        assert abs(sum(vals) / len(vals) - 1500) < 1e-9


def test_result_model_beats_always_home_on_held_out_seasons(spark, data_root):
    matches = read_table(spark, os.path.join(data_root, "sf0.01"), "match_results")
    pred = ratings.result_model(matches, train_until=2012)
    held = pred.where((F.col("season") > 2012) & F.col("result").isin("H", "D", "A"))
    row = held.agg(F.avg((F.col("predicted") == F.col("result")).cast("double")).alias("acc"),
                   F.avg((F.col("result") == "H").cast("double")).alias("home")).first()
    assert row.acc > row.home
    assert held.where("trained_on").count() == 0 and pred.where("trained_on").count() > 0
    probs = pred.select((F.col("p_home") + F.col("p_draw") + F.col("p_away")).alias("s"))
    assert probs.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_push_filters(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    t = {n: read_table(spark, base, n) for n in
         ("customers", "retail_orders", "order_items", "match_results", "diner_orders",
          "menu_items", "memberships")}
    freq = retail.frequent_customers(t["customers"], t["retail_orders"], t["order_items"])
    p = _plan(freq)
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date,2013-08-01)" in p
    st = league.standings(league.match_outcomes(t["match_results"]))
    p = _plan(st)
    assert p.count("FileScan parquet") == 1
    assert "EqualTo(division,D1)" in p
    ranking = loyalty.member_ranking(t["diner_orders"], t["menu_items"], t["memberships"])
    for df in (freq, st, ranking):
        p = _plan(df)
        assert "BatchEvalPython" not in p and "CartesianProduct" not in p


def test_hot_keys_are_reduced_before_the_shuffle(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    t = {n: read_table(spark, base, n) for n in
         ("retail_orders", "order_items", "customers", "diner_orders", "menu_items")}
    # Per-customer totals are partial aggregates before their exchange.
    for df in (retail.customer_revenue(t["customers"], t["retail_orders"], t["order_items"]),
               loyalty.total_spend(t["diner_orders"], t["menu_items"]),
               loyalty.points(t["diner_orders"], t["menu_items"])):
        assert "partial_sum" in _plan(df)
