"""League analyses over football match results.

Common rules:

* Re-delivered matches count once. Copies are identical rows; (division,
  season, home_team, away_team) identifies a match in a double round robin.
* Result 'H' is a home win, 'A' an away win and 'D' a draw; NULL or any
  other code adds goals but no win, loss or draw.
* Goal sums skip NULLs; an empty sum is 0. Team names compare exactly.
* Standings: points = 3 per win + 1 per draw, goal_diff = for - against,
  win_pct = 100 * wins / games rounded half up to 2 places (NULL without
  games), rank by points then goal_diff, both descending; ties share a rank.

Plan shape. Every match row is turned into two team rows (home and away)
with ``inline`` and summed per (division, season, team) by a partial
aggregate, so the scan is read once and both sides are combined without a
join. Ranking windows run over standings rows (one per team and season);
the form table and unbeaten runs window over one team's matches of one
season, which the fixture list bounds. No window runs over all matches of a
division.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import div_half_up, month_name
from ledgerline.operators import top_k, top_with_ties
from ledgerline.sources import checkpoint_base, read_table

MATCH_COLUMNS = ["division", "season", "match_date", "home_team", "away_team",
                 "home_goals", "away_goals", "result"]
MATCH_KEY = ["division", "season", "home_team", "away_team"]
STANDING_COLUMNS = ["season", "team", "goals_for", "goals_against", "wins", "losses",
                    "draws", "points", "goal_diff", "win_pct", "rank"]


# --------------------------------------------------------------------------
# Matches and outcomes
# --------------------------------------------------------------------------

def distinct_matches(matches: DataFrame) -> DataFrame:
    """Matches with re-delivered copies removed.

    Copies are identical rows, so a plain distinct over the match columns is
    exact; it keeps every column a grouping key and thus a hash aggregate
    (keeping the first value of a string column would force a sort-based
    aggregate).
    """
    return matches.select(*MATCH_COLUMNS).distinct()


def _flags(df: DataFrame) -> DataFrame:
    r = F.col("result")
    return df.select(
        *MATCH_COLUMNS,
        F.when(r == "H", 1).otherwise(0).alias("home_win"),
        F.when(r == "A", 1).otherwise(0).alias("away_win"),
        F.when(r == "D", 1).otherwise(0).alias("draw"))


def match_outcomes(matches: DataFrame, division: str = "D1",
                   seasons: tuple[int, int] = (2000, 2016)) -> DataFrame:
    """Distinct matches of one division and inclusive season range, flagged.

    The division and season predicates reach the Parquet scan.
    """
    scoped = matches.where((F.col("division") == division)
                           & F.col("season").between(seasons[0], seasons[1]))
    return _flags(distinct_matches(scoped))


def all_outcomes(matches: DataFrame) -> DataFrame:
    """Distinct matches of every division and season, flagged."""
    return _flags(distinct_matches(matches))


def _record(outcomes: DataFrame, side: str) -> DataFrame:
    home = side == "home"
    team = "home_team" if home else "away_team"
    gf, ga = ("home_goals", "away_goals") if home else ("away_goals", "home_goals")
    win, loss = ("home_win", "away_win") if home else ("away_win", "home_win")
    return (outcomes.groupBy("season", F.col(team).alias("team"))
            .agg(F.coalesce(F.sum(gf), F.lit(0)).cast("bigint").alias("goals_for"),
                 F.coalesce(F.sum(ga), F.lit(0)).cast("bigint").alias("goals_against"),
                 F.sum(win).cast("bigint").alias("wins"),
                 F.sum(loss).cast("bigint").alias("losses"),
                 F.sum("draw").cast("bigint").alias("draws")))


def home_record(outcomes: DataFrame) -> DataFrame:
    """Home totals per season and team."""
    return _record(outcomes, "home")


def away_record(outcomes: DataFrame) -> DataFrame:
    """Away totals per season and team: the mirror of the home record."""
    return _record(outcomes, "away")


def _team_rows(outcomes: DataFrame, keys: list[str]) -> DataFrame:
    """One row per team and match: the home side and the away side."""
    home = F.struct(F.col("home_team").alias("team"),
                    F.col("home_goals").alias("gf"), F.col("away_goals").alias("ga"),
                    F.col("home_win").alias("w"), F.col("away_win").alias("l"),
                    F.col("draw").alias("d"))
    away = F.struct(F.col("away_team").alias("team"),
                    F.col("away_goals").alias("gf"), F.col("home_goals").alias("ga"),
                    F.col("away_win").alias("w"), F.col("home_win").alias("l"),
                    F.col("draw").alias("d"))
    return outcomes.select(*keys, F.inline(F.array(home, away)))


def _standings(outcomes: DataFrame, keys: list[str], win_points: int = 3,
               draw_points: int = 1) -> DataFrame:
    totals = (_team_rows(outcomes, keys)
              .groupBy(*keys, "team")
              .agg(F.coalesce(F.sum("gf"), F.lit(0)).cast("bigint").alias("goals_for"),
                   F.coalesce(F.sum("ga"), F.lit(0)).cast("bigint").alias("goals_against"),
                   F.sum("w").cast("bigint").alias("wins"),
                   F.sum("l").cast("bigint").alias("losses"),
                   F.sum("d").cast("bigint").alias("draws")))
    games = F.col("wins") + F.col("losses") + F.col("draws")
    w = Window.partitionBy(*keys).orderBy(F.col("points").desc(), F.col("goal_diff").desc())
    return (totals
            .withColumn("points", (F.col("wins") * win_points
                                   + F.col("draws") * draw_points).cast("bigint"))
            .withColumn("goal_diff", F.col("goals_for") - F.col("goals_against"))
            .withColumn("win_pct",
                        div_half_up(F.col("wins") * 100, games, 2, "decimal(20,2)").cast("double"))
            .withColumn("rank", F.rank().over(w).cast("int"))
            .select(*keys, *STANDING_COLUMNS[1:]))


def standings(outcomes: DataFrame, win_points: int = 3, draw_points: int = 1) -> DataFrame:
    """League table per season of flagged outcomes (one division).

    Teams with only home or only away games are kept.
    """
    return _standings(outcomes, ["season"], win_points, draw_points)


def all_standings(matches: DataFrame) -> DataFrame:
    """League tables of every division and season at once."""
    return _standings(all_outcomes(matches), ["division", "season"])


def movements(matches: DataFrame, division: str | None = None, first_season: int | None = None,
              last_season: int | None = None) -> DataFrame:
    """Clubs that left their division after a season, their final rank and next division.

    A club has left if its division plays on in the next season without it. Its next
    division is the one of the same country where it plays then, NULL if there is none.
    Between seasons letter case in names does not matter. Works on one row per division,
    season and team.
    """
    table = (all_standings(matches).select("division", "season", "team", "rank")
             .withColumn("_country", F.regexp_replace("division", r"[0-9]+$", ""))
             .withColumn("_club", F.lower("team")))
    after = table.select("_country", "_club", (F.col("season") - 1).alias("season"),
                         F.col("division").alias("_next"))
    plays_on = table.select("division", (F.col("season") - 1).alias("season")).distinct()
    if division is not None:
        table = table.where(F.col("division") == division)
    if first_season is not None:
        table = table.where(F.col("season") >= first_season)
    if last_season is not None:
        table = table.where(F.col("season") <= last_season)
    return (table.join(plays_on, ["division", "season"], "left_semi")
            .join(after, ["_country", "_club", "season"], "left")
            .groupBy("division", "season", "team", "rank")
            .agg(F.min("_next").alias("next_division"),
                 F.coalesce(F.max(F.col("_next") == F.col("division")), F.lit(False)).alias("_stays"))
            .where(~F.col("_stays")).drop("_stays"))


def write_standings(table: DataFrame, path: str) -> None:
    """Write standings partitioned by division and season.

    Dynamic partition overwrite replaces only the (division, season)
    partitions present in ``table``; other seasons already written stay.
    """
    (table.write
     .mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("division", "season")
     .parquet(path))


STANDINGS_SCHEMA = ("team string, goals_for bigint, goals_against bigint, wins bigint, "
                    "losses bigint, draws bigint, points bigint, goal_diff bigint, "
                    "win_pct double, rank int, division string, season int")
MATCH_SCHEMA = ("division string, season int, match_date date, home_team string, "
                "away_team string, home_goals int, away_goals int, result string")


def read_standings(spark: SparkSession, path: str) -> DataFrame:
    """Standings written by :func:`write_standings`.

    The schema is given, so partition values such as division codes are
    read as written rather than type-inferred.
    """
    try:
        t = spark.read.schema(STANDINGS_SCHEMA).parquet(path)
    except AnalysisException as error:  # nothing has been written yet
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        t = spark.createDataFrame([], STANDINGS_SCHEMA)
    return t.select("division", "season", *STANDING_COLUMNS[1:])


def champions(table: DataFrame) -> DataFrame:
    """Rank-1 rows of every season, ties kept, in season order."""
    return table.where(F.col("rank") == 1).orderBy("season", "team")


def season_table(table: DataFrame, season: int = 2009) -> DataFrame:
    """One season's table in rank order."""
    return table.where(F.col("season") == season).orderBy("rank", "team")


def most_titles(table: DataFrame, k: int = 1) -> DataFrame:
    """Team(s) with the most first places; ties go to the smaller name."""
    titles = (table.where(F.col("rank") == 1)
              .groupBy("team").agg(F.count(F.lit(1)).alias("titles")))
    return top_k(titles, k, [F.col("titles").desc(), F.col("team")])


def league_size(table: DataFrame) -> DataFrame:
    """Per season: the highest rank reached and the number of teams."""
    return (table.groupBy("season")
            .agg(F.max("rank").cast("int").alias("max_rank"),
                 F.count(F.lit(1)).alias("teams")))


def relegated(table: DataFrame, places: int = 2) -> DataFrame:
    """Rows whose rank is above the season's own largest rank minus ``places``."""
    w = Window.partitionBy("season")
    return (table.withColumn("_max", F.max("rank").over(w))
            .where(F.col("rank") > F.col("_max") - places)
            .drop("_max")
            .orderBy("season", "rank", "team"))


def _positions(table: DataFrame) -> DataFrame:
    """Per season with four or more teams: positions 1-4 by rank, then name."""
    w = Window.partitionBy("season").orderBy("rank", "team")
    wc = Window.partitionBy("season")
    return (table.select("season", "team", "points", "rank")
            .withColumn("_teams", F.count(F.lit(1)).over(wc))
            .withColumn("_pos", F.row_number().over(w))
            .where((F.col("_teams") >= 4) & (F.col("_pos") <= 4)))


def title_race(table: DataFrame) -> DataFrame:
    """Points gap from first place to second, third and fourth, per season."""
    p = _positions(table)

    def at(pos: int) -> Column:
        return F.max(F.when(F.col("_pos") == pos, F.col("points")))

    # Numeric pivots stay hash aggregates; the winner's name comes from the
    # first-place rows by a join rather than a max over strings.
    gaps = p.groupBy("season").agg((at(1) - at(2)).alias("gap_2"),
                                   (at(1) - at(3)).alias("gap_3"),
                                   (at(1) - at(4)).alias("gap_4"))
    winners = p.where(F.col("_pos") == 1).select("season", F.col("team").alias("winner"))
    return (gaps.join(winners, "season")
            .select("season", "winner", "gap_2", "gap_3", "gap_4")
            .orderBy("gap_2", "gap_3", "gap_4", "season"))


def closest_season(table: DataFrame, k: int = 1) -> DataFrame:
    """The season(s) with the smallest gaps, earliest first on ties."""
    return top_k(title_race(table), k,
                 [F.col("gap_2"), F.col("gap_3"), F.col("gap_4"), F.col("season")])


def monthly_goals(matches: DataFrame) -> DataFrame:
    """Goals per season and calendar month over all divisions."""
    m = distinct_matches(matches)
    return (m.groupBy("season", F.month("match_date").alias("month"))
            .agg(F.coalesce(F.sum("home_goals"), F.lit(0)).cast("bigint").alias("home_goals"),
                 F.coalesce(F.sum("away_goals"), F.lit(0)).cast("bigint").alias("away_goals"))
            .withColumn("total_goals", F.col("home_goals") + F.col("away_goals"))
            .orderBy("season", "month"))


def month_histogram(monthly: DataFrame, season: int = 2013, bins: int = 10) -> DataFrame:
    """Equal-width histogram of one season's month numbers.

    ``monthly`` is :func:`monthly_goals`. Bins run from 1 to ``bins``
    between the season's smallest and largest month, the last bin closed;
    when all months are equal every row falls in the middle bin. Empty bins
    are kept, and a season without matches gives no rows.
    """
    rows = monthly.where(F.col("season") == season).select("month", "total_goals")
    span = rows.agg(F.struct(F.min("month").alias("lo"), F.max("month").alias("hi"))).scalar()
    lo, hi = F.col("_span.lo"), F.col("_span.hi")
    width_bin = F.least(F.floor((F.col("month") - lo) * bins / (hi - lo)) + 1, F.lit(bins))
    binned = rows.withColumn("_span", span).select(
        F.when(hi == lo, F.lit(bins // 2 + 1)).otherwise(width_bin).cast("int").alias("bin"),
        "total_goals")
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"),
                                       F.sum("total_goals").alias("total_goals"))
    all_bins = (rows.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 0)
                .select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")))
    return (all_bins.join(counts, "bin", "left")
            .select("bin", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    F.coalesce("total_goals", F.lit(0)).cast("bigint").alias("total_goals"))
            .orderBy("bin"))


def _season_month_goals(outcomes: DataFrame) -> DataFrame:
    return (outcomes.groupBy("season", F.month("match_date").alias("month"))
            .agg((F.coalesce(F.sum("home_goals"), F.lit(0))
                  + F.coalesce(F.sum("away_goals"), F.lit(0))).cast("bigint").alias("total_goals")))


def peak_months(outcomes: DataFrame) -> DataFrame:
    """Per season, the month(s) with the most goals, ties kept."""
    top = top_with_ties(_season_month_goals(outcomes), ["season"],
                        [F.col("total_goals").desc()])
    return (top.select("season", F.col("month").cast("int").alias("month"),
                       month_name("month").alias("month_name"), "total_goals")
            .orderBy("season", "month"))


def best_month(outcomes: DataFrame, k: int = 1) -> DataFrame:
    """The month that most often is a season's peak month; ties: earliest month."""
    led = (peak_months(outcomes).groupBy("month")
           .agg(F.count(F.lit(1)).alias("seasons_led")))
    return (top_k(led, k, [F.col("seasons_led").desc(), F.col("month")])
            .select(month_name("month").alias("month_name"), "seasons_led"))


def form_table(matches: DataFrame, last: int = 5) -> DataFrame:
    """Each team's points from its last ``last`` matches of every season.

    Over distinct matches of all divisions: a team's matches of a season are
    ordered by date (then home and away team) and the latest ``last`` are
    kept; ``form_points`` sums their points (3 win, 1 draw, 0 otherwise) and
    ``form`` spells them oldest to newest as W, D, L (or ``-`` for an unknown
    result). Rows carry the team's final ``rank`` from the all-division
    standings. The window runs over one team's season, bounded by the
    fixture list.
    """
    m = distinct_matches(matches)
    r = F.col("result")

    def side(team: str, win: str, loss: str):
        return F.struct(F.col(team).alias("team"),
                        F.when(r == win, "W").when(r == "D", "D").when(r == loss, "L")
                        .otherwise("-").alias("code"))

    rows = m.select("division", "season", "match_date", "home_team", "away_team",
                    F.inline(F.array(side("home_team", "H", "A"), side("away_team", "A", "H"))))
    latest = Window.partitionBy("division", "season", "team").orderBy(
        F.col("match_date").desc(), F.col("home_team").desc(), F.col("away_team").desc())
    recent = (rows.withColumn("_n", F.row_number().over(latest))
              .where(F.col("_n") <= last))
    pts = F.when(F.col("code") == "W", 3).when(F.col("code") == "D", 1).otherwise(0)
    per_team = (recent.groupBy("division", "season", "team")
                .agg(F.sum(pts).cast("bigint").alias("form_points"),
                     F.array_sort(F.collect_list(F.struct(F.col("_n").alias("n"),
                                                          F.col("code").alias("code"))))
                     .alias("_codes")))
    spelled = F.array_join(F.reverse(F.transform("_codes", lambda x: x["code"])), "")
    table = all_standings(matches).select("division", "season", "team", "rank")
    return (per_team.join(table, ["division", "season", "team"])
            .select("division", "season", "team", "rank", "form_points",
                    spelled.alias("form"))
            .orderBy("division", "season", "rank", "team"))


def unbeaten_runs(matches: DataFrame) -> DataFrame:
    """Each team's longest run of matches without a loss, per season.

    Over distinct matches of all divisions with a result H, D or A, a team's
    season is read in date order (then home and away team); a loss ends a
    run. ``longest_unbeaten`` is the longest run of wins and draws (0 if the
    team lost every match), ``matches`` the team's matches with a result.
    Runs are numbered by the count of losses so far, a window over one
    team's season, bounded by the fixture list.
    """
    m = distinct_matches(matches).where(F.col("result").isin("H", "D", "A"))
    r = F.col("result")

    def side(team: str, loss: str):
        return F.struct(F.col(team).alias("team"), (r == loss).alias("lost"))

    rows = m.select("division", "season", "match_date", "home_team", "away_team",
                    F.inline(F.array(side("home_team", "A"), side("away_team", "H"))))
    so_far = (Window.partitionBy("division", "season", "team")
              .orderBy("match_date", "home_team", "away_team")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    runs = rows.withColumn("_run", F.sum(F.col("lost").cast("int")).over(so_far))
    per_run = (runs.groupBy("division", "season", "team", "_run")
               .agg(F.count_if(~F.col("lost")).alias("_len"),
                    F.count(F.lit(1)).alias("_n")))
    return (per_run.groupBy("division", "season", "team")
            .agg(F.max("_len").cast("bigint").alias("longest_unbeaten"),
                 F.sum("_n").cast("bigint").alias("matches"))
            .orderBy("division", "season", "team"))


def home_advantage(matches: DataFrame) -> DataFrame:
    """How strong home advantage is, per division and season.

    Over distinct matches: ``matches`` counts them; the home-win, draw and
    away-win percentages are shares of the matches with a result H, D or A,
    rounded half up to 2 places; ``goals_per_match`` is the mean of home plus
    away goals over matches with both goals known, rounded the same way.
    """
    m = distinct_matches(matches)
    r = F.col("result")
    decided = F.count_if(r.isin("H", "D", "A"))
    scored = F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()

    def pct(code: str):
        return div_half_up(F.count_if(r == code) * 100, decided, 2,
                           "decimal(20,2)").cast("double")

    return (m.groupBy("division", "season")
            .agg(F.count(F.lit(1)).alias("matches"),
                 pct("H").alias("home_win_pct"), pct("D").alias("draw_pct"),
                 pct("A").alias("away_win_pct"),
                 div_half_up(F.sum(F.when(scored, F.col("home_goals") + F.col("away_goals"))),
                             F.count_if(scored), 2, "decimal(20,2)").cast("double")
                 .alias("goals_per_match"))
            .orderBy("division", "season"))


def insights_row(spark: SparkSession, matches: DataFrame, division: str = "D1",
                 decade: tuple[int, int] = (2000, 2010),
                 span: tuple[int, int] = (2000, 2016)) -> DataFrame:
    """One-row league report: team of the decade, closest season, best month.

    The standings of ``span`` are built once and checkpointed to the shared
    checkpoint folder; every answer reads that table, and the decade's
    titles come from its seasons in ``decade``, since a season's ranks do
    not depend on the range around it. Each answer is a scalar subquery
    (paired answers share one); empty answers are NULL.
    """
    checkpoint_base(spark)
    outcomes = match_outcomes(matches, division, span)
    table = standings(outcomes).checkpoint()
    decade_table = table.where(F.col("season").between(decade[0], decade[1]))
    top = most_titles(decade_table).select(F.struct("team", "titles")).scalar()
    close = closest_season(table).select(F.struct("season", "winner")).scalar()
    month = best_month(outcomes).select("month_name").scalar()
    return spark.range(1).select(
        top["team"].alias("team_of_decade"), top["titles"].cast("bigint").alias("titles"),
        close["season"].cast("int").alias("closest_season"),
        close["winner"].alias("closest_winner"), month.alias("best_month"))


# --------------------------------------------------------------------------
# Runs over a folder of Parquet tables
# --------------------------------------------------------------------------

def _matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_results")


def _d1(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_outcomes(_matches(spark, data_dir))


def run_match_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _d1(spark, data_dir)


def run_home_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return home_record(_d1(spark, data_dir))


def run_away_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return away_record(_d1(spark, data_dir))


def run_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    return standings(_d1(spark, data_dir))


def run_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    return champions(standings(_d1(spark, data_dir)))


def run_season_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return season_table(standings(_d1(spark, data_dir)))


def run_most_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_titles(standings(_d1(spark, data_dir)))


def run_league_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return league_size(standings(_d1(spark, data_dir)))


def run_relegated(spark: SparkSession, data_dir: str) -> DataFrame:
    return relegated(standings(_d1(spark, data_dir)))


def run_monthly_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_goals(_matches(spark, data_dir))


def run_month_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return month_histogram(monthly_goals(_matches(spark, data_dir)))


def run_title_race(spark: SparkSession, data_dir: str) -> DataFrame:
    return title_race(standings(_d1(spark, data_dir)))


def run_closest_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return closest_season(standings(_d1(spark, data_dir)))


def run_peak_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_months(_d1(spark, data_dir))


def run_best_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_month(_d1(spark, data_dir))


def run_form_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return form_table(_matches(spark, data_dir))


def run_unbeaten_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return unbeaten_runs(_matches(spark, data_dir))


def run_home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    return home_advantage(_matches(spark, data_dir))


def run_all_standings(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Compute every division's standings, write them, and read them back.

    ``out_path`` defaults to one folder for each ``data_dir`` under the
    session's shared checkpoint folder, so a later run over the same source
    replaces the tables of its divisions and seasons. Tables of seasons that the
    source no longer has stay on disk but are not returned.
    """
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    path = out_path or f"{checkpoint_base(spark).rstrip('/')}/ledgerline/league_standings-{source}"
    matches = _matches(spark, data_dir)
    write_standings(all_standings(matches), path)
    present = matches.select("division", "season").distinct()
    return read_standings(spark, path).join(present, ["division", "season"], "left_semi")
