"""Team strength: Elo ratings and a match result model.

Elo replays a division's matches in date order, and each update depends on
the previous ones, so a division's replay is sequential by nature. The
matches are hash-partitioned by division and sorted within each partition;
``mapInPandas`` then streams each partition's Arrow batches through the
recurrence, keeping only one rating per team in memory. No division's
matches are ever gathered as a whole, and different divisions replay in
parallel.

The result model predicts H/D/A from both teams' form earlier in the same
season. Form features come from windows over (division, season, team), each
bounded by a season's fixtures, and the model is Spark ML's multinomial
logistic regression, trained distributedly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.plans.league import MATCH_COLUMNS, distinct_matches
from ledgerline.sources import checkpoint_base, read_table

ELO_SCHEMA = "division string, team string, rating double, matches bigint"


def _elo_replay(k: float, start: float):
    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rating: dict[tuple[str, str], float] = {}
        played: dict[tuple[str, str], int] = {}
        score = {"H": 1.0, "D": 0.5, "A": 0.0}
        for pdf in batches:
            for div, home, away, res in zip(pdf["division"], pdf["home_team"],
                                            pdf["away_team"], pdf["result"]):
                kh, ka = (div, home), (div, away)
                rh, ra = rating.get(kh, start), rating.get(ka, start)
                expected = 1.0 / (1.0 + 10.0 ** ((ra - rh) / 400.0))
                delta = k * (score[res] - expected)
                rating[kh], rating[ka] = rh + delta, ra - delta
                played[kh] = played.get(kh, 0) + 1
                played[ka] = played.get(ka, 0) + 1
        if rating:
            keys = list(rating)
            yield pd.DataFrame({"division": [d for d, _ in keys], "team": [t for _, t in keys],
                                "rating": [rating[x] for x in keys],
                                "matches": [played[x] for x in keys]})
    return replay


def elo_ratings(matches: DataFrame, k: float = 20.0, start: float = 1500.0) -> DataFrame:
    """Final Elo rating and rated matches of every team, per division.

    Distinct matches with result H, A or D are replayed per division by
    match_date, then home_team, then away_team (binary order). A team starts
    at ``start`` at its first match in the division and keeps its rating
    across seasons. Each match moves the home rating by k * (S - E) and the
    away rating by the opposite amount, where E = 1 / (1 + 10^((Ra - Rh)/400))
    and S is 1, 0.5 or 0 for H, D, A.
    """
    m = (distinct_matches(matches)
         .where(F.col("result").isin("H", "A", "D"))
         .select("division", "match_date", "home_team", "away_team", "result"))
    ordered = (m.repartition("division")
               .sortWithinPartitions("division", "match_date", "home_team", "away_team"))
    return ordered.mapInPandas(_elo_replay(k, start), ELO_SCHEMA)


def match_form(matches: DataFrame) -> DataFrame:
    """Each distinct match with both teams' form before it in the season.

    Form is taken over the team's earlier matches of the same division and
    season (by date): games played, points per game and goal difference per
    game, all 0 before a team's first match. Unknown results add goals only.
    """
    m = distinct_matches(matches)
    r = F.col("result")
    home = F.struct(F.lit("H").alias("side"), F.col("home_team").alias("team"),
                    F.when(r == "H", 3).when(r == "D", 1).otherwise(0).alias("pts"),
                    (F.coalesce("home_goals", F.lit(0)) - F.coalesce("away_goals", F.lit(0)))
                    .alias("gd"))
    away = F.struct(F.lit("A").alias("side"), F.col("away_team").alias("team"),
                    F.when(r == "A", 3).when(r == "D", 1).otherwise(0).alias("pts"),
                    (F.coalesce("away_goals", F.lit(0)) - F.coalesce("home_goals", F.lit(0)))
                    .alias("gd"))
    sides = m.select(*MATCH_COLUMNS, F.inline(F.array(home, away)))
    before = (Window.partitionBy("division", "season", "team")
              .orderBy("match_date", "home_team", "away_team")
              .rowsBetween(Window.unboundedPreceding, -1))
    games = F.count(F.lit(1)).over(before)
    form = sides.select(
        *MATCH_COLUMNS, "side", games.alias("games"),
        F.coalesce(F.sum("pts").over(before) / games, F.lit(0.0)).alias("ppg"),
        F.coalesce(F.sum("gd").over(before) / games, F.lit(0.0)).alias("gdpg"))

    def pick(side: str, c: str):
        return F.max(F.when(F.col("side") == side, F.col(c)))

    # Grouping by every match column (all fixed by the match) pairs the two
    # sides back into one row without a join to the matches.
    return form.groupBy(*MATCH_COLUMNS).agg(
        pick("H", "games").alias("home_games"), pick("H", "ppg").alias("home_ppg"),
        pick("H", "gdpg").alias("home_gdpg"), pick("A", "games").alias("away_games"),
        pick("A", "ppg").alias("away_ppg"), pick("A", "gdpg").alias("away_gdpg"))


FEATURES = ["home_ppg", "away_ppg", "home_gdpg", "away_gdpg", "home_games", "away_games"]
LABELS = ["H", "D", "A"]


def result_model(matches: DataFrame, train_until: int | None = None,
                 reg: float = 0.01) -> DataFrame:
    """Predicted result and class probabilities for every distinct match.

    A multinomial logistic regression on both teams' earlier form is fitted
    on matches with a known result (H, D or A) of seasons up to
    ``train_until`` (all seasons when None) and applied to every match.
    Output: the match columns plus ``predicted`` (H, D or A), ``p_home``,
    ``p_draw``, ``p_away`` and ``trained_on``, true for matches that the model
    has learned from: their predictions have seen the answer.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    checkpoint_base(matches.sparkSession)
    data = match_form(matches).checkpoint()  # read by every pass of the fit and by the scoring
    label = (F.when(F.col("result") == "H", 0.0).when(F.col("result") == "D", 1.0)
             .when(F.col("result") == "A", 2.0))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        data.withColumn("label", label))
    seen = F.lit(True) if train_until is None else F.col("season") <= train_until
    train = assembled.where(F.col("label").isNotNull() & seen)
    model = LogisticRegression(family="multinomial", regParam=reg).fit(train)
    scored = model.transform(assembled)
    p = vector_to_array("probability")
    labels = F.array(*[F.lit(x) for x in LABELS])
    return scored.select(
        "division", "season", "match_date", "home_team", "away_team", "result",
        F.element_at(labels, F.col("prediction").cast("int") + 1).alias("predicted"),
        p[0].alias("p_home"), p[1].alias("p_draw"), p[2].alias("p_away"),
        (F.col("label").isNotNull() & seen).alias("trained_on"))


def run_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return elo_ratings(read_table(spark, data_dir, "match_results"))


def run_result_model(spark: SparkSession, data_dir: str, train_until: int = 2012) -> DataFrame:
    """Learn from the seasons up to ``train_until`` and predict every match."""
    return result_model(read_table(spark, data_dir, "match_results"), train_until)


def solve_strengths(pairs: pd.DataFrame) -> pd.DataFrame:
    """One country's pairings (home, away, matches, goal_diff) -> strength per team, by
    ridge regression: penalised least squares with one home advantage."""
    teams, place = np.unique(pairs[["home", "away"]].to_numpy(str).ravel(), return_inverse=True)
    home, away = place.reshape(-1, 2).T
    n, diff = pairs["matches"].to_numpy(float), pairs["goal_diff"].to_numpy(float)
    size = len(teams)
    left, right = np.zeros((size + 1, size + 1)), np.zeros(size + 1)
    left[:size, :size] = np.eye(size)
    # a match says: home - away + advantage = goal difference
    sides = ((home, 1), (away, -1), (np.full(len(n), size), 1))
    for a, sign_a in sides:
        np.add.at(right, a, sign_a * diff)
        for b, sign_b in sides:
            np.add.at(left, (a, b), sign_a * sign_b * n)
    played = np.bincount(home, n, size) + np.bincount(away, n, size)
    return pd.DataFrame({"country": pairs["country"].iloc[0], "team_key": teams, "matches": played.astype(np.int64),
                         "strength": 100 + np.linalg.solve(left, right)[:size]})


def club_strength(matches: DataFrame) -> DataFrame:
    """Strength of every club of a country on one scale across its divisions.

    The difference of two strengths estimates their goal difference on neutral ground, also for
    clubs that never met; a country's strengths average 100. Matches without goals don't count, letter case
    in names doesn't matter. Matches are summed per pairing before they meet, so a
    country's group holds its pairs of clubs, however long its history.
    """
    played = (distinct_matches(matches).where("home_goals is not null and away_goals is not null")
              .withColumn("country", F.regexp_replace("division", "[0-9]+$", "")))
    pairs = (played.groupBy("country", F.lower("home_team").alias("home"), F.lower("away_team").alias("away"))
             .agg(F.count("*").alias("matches"), F.sum(F.col("home_goals") - F.col("away_goals")).alias("goal_diff")))
    names = (played.select("country", F.explode(F.array("home_team", "away_team")).alias("team"))
             .groupBy("country", F.lower("team").alias("team_key")).agg(F.min("team").alias("team")))
    strengths = pairs.groupBy("country").applyInPandas(
        solve_strengths, "country string, team_key string, matches long, strength double")
    return strengths.join(names, ["country", "team_key"]).select("country", "team", "matches", "strength")


def run_club_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    return club_strength(read_table(spark, data_dir, "match_results"))
