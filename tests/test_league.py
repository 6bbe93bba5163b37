"""League analyses on hand-built seasons with ties and dirty rows."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import league

D = datetime.date
SCHEMA = ("division string, season int, match_date date, home_team string, away_team string, "
          "home_goals int, away_goals int, result string")


def match(season, day, home, away, hg, ag, res, division="D1"):
    return (division, season, day, home, away, hg, ag, res)


@pytest.fixture(scope="module")
def matches(spark):
    # Made-up fixtures. Season 2001: A and B level on points and goal
    # difference at the top, C and D level at the bottom; one copy of a
    # match and one unknown result code. Season 2002: E plays only at home.
    rows = [
        match(2001, D(2001, 8, 1), "A", "C", 2, 0, "H"),
        match(2001, D(2001, 8, 1), "A", "C", 2, 0, "H"),
        match(2001, D(2001, 8, 8), "B", "D", 2, 0, "H"),
        match(2001, D(2001, 9, 1), "C", "D", 1, 1, "D"),
        match(2001, D(2001, 9, 8), "A", "B", 1, 1, "D"),
        match(2001, D(2001, 10, 1), "D", "C", 3, 3, "X"),
        match(2002, D(2002, 8, 1), "E", "F", None, None, "H"),
        match(2002, D(2002, 8, 2), "E", "G", 0, 1, "A"),
        match(2001, D(2001, 8, 1), "A", "C", 5, 0, "H", division="d1"),
        match(1999, D(1999, 8, 1), "A", "C", 5, 0, "H"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def table(df):
    return {(r.season, r.team): r for r in df.collect()}


def test_outcomes_scope_and_dedupe(matches):
    o = league.match_outcomes(matches)
    assert o.count() == 7
    assert o.where(F.col("result") == "X").select("home_win", "away_win", "draw").first() == (
        0, 0, 0)


def test_standings_ties_share_rank(matches):
    st = table(league.standings(league.match_outcomes(matches)))
    a, b, c, d = (st[(2001, t)] for t in "ABCD")
    assert (a.points, a.goal_diff, a.rank) == (4, 2, 1)
    assert (b.points, b.goal_diff, b.rank) == (4, 2, 1)
    assert (c.rank, d.rank) == (3, 3)
    # The X match adds goals but no game: C played A, D, D(X) -> 2 games.
    assert (c.goals_for, c.goals_against, c.wins + c.losses + c.draws) == (4, 6, 2)
    assert c.win_pct == 0.0 and a.win_pct == 50.0
    e = st[(2002, "E")]
    assert (e.goals_for, e.goals_against, e.wins, e.losses, e.rank) == (0, 1, 1, 1, 2)


def test_wins_equal_losses_per_season(matches):
    st = league.standings(league.match_outcomes(matches))
    for r in st.groupBy("season").agg(F.sum("wins").alias("w"), F.sum("losses").alias("l"),
                                      F.sum("goal_diff").alias("gd")).collect():
        assert r.w == r.l and r.gd == 0


def test_champions_titles_relegation_and_race(matches):
    st = league.standings(league.match_outcomes(matches))
    champs = [(r.season, r.team) for r in league.champions(st).collect()]
    assert champs == [(2001, "A"), (2001, "B"), (2002, "G")]
    assert [tuple(r) for r in league.most_titles(st).collect()] == [("A", 1)]
    rel = [(r.season, r.team) for r in league.relegated(st).collect()]
    assert rel == [(2001, "C"), (2001, "D"), (2002, "E"), (2002, "F")]
    size = {r.season: (r.max_rank, r.teams) for r in league.league_size(st).collect()}
    assert size == {2001: (3, 4), 2002: (3, 3)}
    race = [tuple(r) for r in league.title_race(st).collect()]
    assert race == [(2001, "A", 0, 3, 3)]


def test_peak_months_keep_ties_and_best_month(matches):
    o = league.match_outcomes(matches)
    peaks = [(r.season, r.month, r.month_name) for r in league.peak_months(o).collect()]
    assert peaks == [(2001, 10, "October"), (2002, 8, "August")]
    # October and August each lead one season; the earlier month wins the tie.
    assert [tuple(r) for r in league.best_month(o).collect()] == [("August", 1)]


def test_month_histogram_zero_width_and_empty(matches):
    monthly = league.monthly_goals(matches)
    h = [tuple(r) for r in league.month_histogram(monthly, season=2002, bins=10).collect()]
    assert len(h) == 10 and h[5] == (6, 1, 1) and sum(n for _, n, _ in h) == 1
    assert league.month_histogram(monthly, season=1800).count() == 0
    h = [tuple(r) for r in league.month_histogram(monthly, season=2001, bins=4).collect()]
    # All divisions count here, so August also holds the lower-case d1 match.
    assert h == [(1, 1, 9), (2, 0, 0), (3, 1, 4), (4, 1, 6)]


def test_all_standings_write_replaces_only_given_seasons(spark, matches, scratch):
    path = f"{scratch}/standings"
    everything = league.all_standings(matches)
    league.write_standings(everything, path)
    league.write_standings(everything.where(F.col("season") == 2002), path)
    back = league.read_standings(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, everything.collect()))


def test_all_standings_return_only_seasons_of_the_present_input(spark, matches, scratch):
    for kept in (matches, matches.where("season = 2002")):
        kept.write.mode("overwrite").parquet(f"{scratch}/match_results.parquet")
        got = league.run_all_standings(spark, scratch)
        assert got.columns == league.all_standings(kept).columns
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, league.all_standings(kept).collect()))


def test_report_row(spark, matches):
    row = league.insights_row(spark, matches, decade=(2000, 2010), span=(2000, 2016)).first()
    assert row.team_of_decade == "A" and row.titles == 1
    assert (row.closest_season, row.closest_winner) == (2001, "A")
    assert row.best_month == "August"
