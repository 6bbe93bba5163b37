"""DuckDB SQL stating what each league analysis returns.

The view ``match_results`` holds the raw matches. ``_scoped`` selects the
distinct D1 matches of seasons 2000-2016, the default scope.
"""


def _scoped(lo: int = 2000, hi: int = 2016) -> str:
    return f"""
m AS (
  SELECT DISTINCT division, season, match_date, home_team, away_team,
         home_goals, away_goals, result
  FROM match_results WHERE division = 'D1' AND season BETWEEN {lo} AND {hi}
),
o AS (
  SELECT *, CASE WHEN result = 'H' THEN 1 ELSE 0 END AS home_win,
         CASE WHEN result = 'A' THEN 1 ELSE 0 END AS away_win,
         CASE WHEN result = 'D' THEN 1 ELSE 0 END AS draw FROM m
),
t AS (
  SELECT season, home_team AS team, home_goals AS gf, away_goals AS ga,
         home_win AS w, away_win AS l, draw AS d FROM o
  UNION ALL
  SELECT season, away_team, away_goals, home_goals, away_win, home_win, draw FROM o
),
tot AS (
  SELECT season, team, CAST(coalesce(sum(gf), 0) AS BIGINT) AS goals_for,
         CAST(coalesce(sum(ga), 0) AS BIGINT) AS goals_against,
         CAST(sum(w) AS BIGINT) AS wins, CAST(sum(l) AS BIGINT) AS losses,
         CAST(sum(d) AS BIGINT) AS draws
  FROM t GROUP BY season, team
),
st AS (
  SELECT season, team, goals_for, goals_against, wins, losses, draws,
         3 * wins + draws AS points, goals_for - goals_against AS goal_diff,
         CASE WHEN wins + losses + draws > 0 THEN
           CAST((2 * 10000 * wins + (wins + losses + draws)) // (2 * (wins + losses + draws))
                AS DOUBLE) / 100 END AS win_pct,
         CAST(rank() OVER (PARTITION BY season
              ORDER BY 3 * wins + draws DESC, goals_for - goals_against DESC) AS INTEGER) AS rank
  FROM tot
),
pos AS (
  SELECT season, team, points,
         row_number() OVER (PARTITION BY season ORDER BY rank, team) AS p,
         count(*) OVER (PARTITION BY season) AS n
  FROM st
),
race AS (
  SELECT season, max(CASE WHEN p = 1 THEN team END) AS winner,
         max(CASE WHEN p = 1 THEN points END) - max(CASE WHEN p = 2 THEN points END) AS gap_2,
         max(CASE WHEN p = 1 THEN points END) - max(CASE WHEN p = 3 THEN points END) AS gap_3,
         max(CASE WHEN p = 1 THEN points END) - max(CASE WHEN p = 4 THEN points END) AS gap_4
  FROM pos WHERE n >= 4 AND p <= 4 GROUP BY season
),
sm AS (
  SELECT season, CAST(month(match_date) AS INTEGER) AS month,
         CAST(coalesce(sum(home_goals), 0) + coalesce(sum(away_goals), 0) AS BIGINT) AS total_goals
  FROM o GROUP BY 1, 2
),
peak AS (
  SELECT * FROM sm
  WHERE total_goals = (SELECT max(total_goals) FROM sm s2 WHERE s2.season = sm.season)
)
"""


_MONTHS = ("['January', 'February', 'March', 'April', 'May', 'June', 'July', "
           "'August', 'September', 'October', 'November', 'December']")

MATCH_OUTCOMES_SQL = f"""WITH {_scoped()}
SELECT division, season, match_date, home_team, away_team, home_goals, away_goals, result,
       home_win, away_win, draw FROM o"""

HOME_RECORD_SQL = f"""WITH {_scoped()}
SELECT season, home_team AS team, CAST(coalesce(sum(home_goals), 0) AS BIGINT) AS goals_for,
       CAST(coalesce(sum(away_goals), 0) AS BIGINT) AS goals_against,
       CAST(sum(home_win) AS BIGINT) AS wins, CAST(sum(away_win) AS BIGINT) AS losses,
       CAST(sum(draw) AS BIGINT) AS draws
FROM o GROUP BY 1, 2"""

AWAY_RECORD_SQL = f"""WITH {_scoped()}
SELECT season, away_team AS team, CAST(coalesce(sum(away_goals), 0) AS BIGINT) AS goals_for,
       CAST(coalesce(sum(home_goals), 0) AS BIGINT) AS goals_against,
       CAST(sum(away_win) AS BIGINT) AS wins, CAST(sum(home_win) AS BIGINT) AS losses,
       CAST(sum(draw) AS BIGINT) AS draws
FROM o GROUP BY 1, 2"""

STANDINGS_SQL = f"WITH {_scoped()} SELECT * FROM st"

CHAMPIONS_SQL = f"WITH {_scoped()} SELECT * FROM st WHERE rank = 1 ORDER BY season, team"

SEASON_TABLE_SQL = f"WITH {_scoped()} SELECT * FROM st WHERE season = 2009 ORDER BY rank, team"

MOST_TITLES_SQL = f"""WITH {_scoped()}
SELECT team, count(*) AS titles FROM st WHERE rank = 1
GROUP BY team ORDER BY titles DESC, team LIMIT 1"""

LEAGUE_SIZE_SQL = f"""WITH {_scoped()}
SELECT season, max(rank) AS max_rank, count(*) AS teams FROM st GROUP BY season"""

RELEGATED_SQL = f"""WITH {_scoped()}
SELECT * FROM st WHERE rank > (SELECT max(rank) FROM st s2 WHERE s2.season = st.season) - 2
ORDER BY season, rank, team"""

TITLE_RACE_SQL = f"WITH {_scoped()} SELECT * FROM race ORDER BY gap_2, gap_3, gap_4, season"

CLOSEST_SEASON_SQL = f"""WITH {_scoped()}
SELECT * FROM race ORDER BY gap_2, gap_3, gap_4, season LIMIT 1"""

PEAK_MONTHS_SQL = f"""WITH {_scoped()}
SELECT season, month, {_MONTHS}[month] AS month_name, total_goals FROM peak
ORDER BY season, month"""

BEST_MONTH_SQL = f"""WITH {_scoped()}
SELECT {_MONTHS}[month] AS month_name, count(*) AS seasons_led FROM peak
GROUP BY month ORDER BY seasons_led DESC, month LIMIT 1"""

_MONTHLY = """
mg AS (
  SELECT season, CAST(month(match_date) AS INTEGER) AS month,
         CAST(coalesce(sum(home_goals), 0) AS BIGINT) AS home_goals,
         CAST(coalesce(sum(away_goals), 0) AS BIGINT) AS away_goals
  FROM (SELECT DISTINCT * FROM match_results) GROUP BY 1, 2
)"""

MONTHLY_GOALS_SQL = f"""WITH {_MONTHLY}
SELECT season, month, home_goals, away_goals, home_goals + away_goals AS total_goals
FROM mg ORDER BY season, month"""

MONTH_HISTOGRAM_SQL = f"""WITH {_MONTHLY},
r AS (SELECT month, home_goals + away_goals AS total_goals FROM mg WHERE season = 2013),
s AS (SELECT min(month) AS lo, max(month) AS hi, count(*) AS n FROM r),
b AS (SELECT CASE WHEN (SELECT hi FROM s) = (SELECT lo FROM s) THEN 6
                  ELSE least((month - (SELECT lo FROM s)) * 10
                             // ((SELECT hi FROM s) - (SELECT lo FROM s)) + 1, 10) END AS bin,
             total_goals FROM r),
bins AS (SELECT range AS bin FROM range(1, 11) WHERE (SELECT n FROM s) > 0)
SELECT CAST(bins.bin AS INTEGER) AS bin, count(b.bin) AS n,
       CAST(coalesce(sum(b.total_goals), 0) AS BIGINT) AS total_goals
FROM bins LEFT JOIN b ON bins.bin = b.bin GROUP BY bins.bin ORDER BY bins.bin"""

ALL_STANDINGS_SQL = """WITH m AS (
  SELECT DISTINCT * FROM match_results
),
t AS (
  SELECT division, season, home_team AS team, home_goals AS gf, away_goals AS ga,
         CASE WHEN result = 'H' THEN 1 ELSE 0 END AS w,
         CASE WHEN result = 'A' THEN 1 ELSE 0 END AS l,
         CASE WHEN result = 'D' THEN 1 ELSE 0 END AS d FROM m
  UNION ALL
  SELECT division, season, away_team, away_goals, home_goals,
         CASE WHEN result = 'A' THEN 1 ELSE 0 END,
         CASE WHEN result = 'H' THEN 1 ELSE 0 END,
         CASE WHEN result = 'D' THEN 1 ELSE 0 END FROM m
),
tot AS (
  SELECT division, season, team, CAST(coalesce(sum(gf), 0) AS BIGINT) AS goals_for,
         CAST(coalesce(sum(ga), 0) AS BIGINT) AS goals_against,
         CAST(sum(w) AS BIGINT) AS wins, CAST(sum(l) AS BIGINT) AS losses,
         CAST(sum(d) AS BIGINT) AS draws
  FROM t GROUP BY 1, 2, 3
)
SELECT division, season, team, goals_for, goals_against, wins, losses, draws,
       3 * wins + draws AS points, goals_for - goals_against AS goal_diff,
       CASE WHEN wins + losses + draws > 0 THEN
         CAST((2 * 10000 * wins + (wins + losses + draws)) // (2 * (wins + losses + draws))
              AS DOUBLE) / 100 END AS win_pct,
       CAST(rank() OVER (PARTITION BY division, season
            ORDER BY 3 * wins + draws DESC, goals_for - goals_against DESC) AS INTEGER) AS rank
FROM tot"""

LEAGUE_INSIGHTS_SQL = f"""WITH {_scoped()},
titles AS (
  SELECT team, count(*) AS titles FROM st WHERE rank = 1 AND season BETWEEN 2000 AND 2010
  GROUP BY team ORDER BY titles DESC, team LIMIT 1
),
close AS (SELECT * FROM race ORDER BY gap_2, gap_3, gap_4, season LIMIT 1),
best AS (
  SELECT {_MONTHS}[month] AS month_name FROM peak
  GROUP BY month ORDER BY count(*) DESC, month LIMIT 1
)
SELECT (SELECT team FROM titles) AS team_of_decade, (SELECT titles FROM titles) AS titles,
       (SELECT season FROM close) AS closest_season, (SELECT winner FROM close) AS closest_winner,
       (SELECT month_name FROM best) AS best_month"""

HOME_ADVANTAGE_SQL = """WITH m AS (SELECT DISTINCT * FROM match_results),
g AS (
  SELECT division, season, count(*) AS matches,
         count(*) FILTER (WHERE result IN ('H', 'D', 'A')) AS decided,
         count(*) FILTER (WHERE result = 'H') AS h, count(*) FILTER (WHERE result = 'D') AS d,
         count(*) FILTER (WHERE result = 'A') AS a,
         sum(home_goals + away_goals) AS goals,
         count(*) FILTER (WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL) AS scored
  FROM m GROUP BY 1, 2
)
SELECT division, season, matches,
       CASE WHEN decided > 0
            THEN CAST((2 * 10000 * h + decided) // (2 * decided) AS DOUBLE) / 100 END AS home_win_pct,
       CASE WHEN decided > 0
            THEN CAST((2 * 10000 * d + decided) // (2 * decided) AS DOUBLE) / 100 END AS draw_pct,
       CASE WHEN decided > 0
            THEN CAST((2 * 10000 * a + decided) // (2 * decided) AS DOUBLE) / 100 END AS away_win_pct,
       CASE WHEN scored > 0
            THEN CAST((2 * 100 * goals + scored) // (2 * scored) AS DOUBLE) / 100 END AS goals_per_match
FROM g ORDER BY division, season"""

FORM_TABLE_SQL = f"""WITH st AS ({ALL_STANDINGS_SQL}),
m AS (SELECT DISTINCT * FROM match_results),
r AS (
  SELECT division, season, match_date, home_team, away_team, home_team AS team,
         CASE result WHEN 'H' THEN 'W' WHEN 'D' THEN 'D' WHEN 'A' THEN 'L' ELSE '-' END AS code
  FROM m
  UNION ALL
  SELECT division, season, match_date, home_team, away_team, away_team,
         CASE result WHEN 'A' THEN 'W' WHEN 'D' THEN 'D' WHEN 'H' THEN 'L' ELSE '-' END
  FROM m
),
n AS (
  SELECT *, row_number() OVER (PARTITION BY division, season, team
             ORDER BY match_date DESC, home_team DESC, away_team DESC) AS k
  FROM r
),
f AS (
  SELECT division, season, team,
         CAST(sum(CASE code WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE 0 END) AS BIGINT) AS form_points,
         string_agg(code, '' ORDER BY k DESC) AS form
  FROM n WHERE k <= 5 GROUP BY 1, 2, 3
)
SELECT f.division, f.season, f.team, st.rank, f.form_points, f.form
FROM f JOIN st USING (division, season, team)
ORDER BY 1, 2, 4, 3"""

UNBEATEN_RUNS_SQL = """WITH m AS (
  SELECT DISTINCT * FROM match_results WHERE result IN ('H', 'D', 'A')
),
r AS (
  SELECT division, season, match_date, home_team, away_team, home_team AS team,
         result = 'A' AS lost FROM m
  UNION ALL
  SELECT division, season, match_date, home_team, away_team, away_team, result = 'H' FROM m
),
k AS (
  SELECT *, sum(CAST(lost AS INTEGER)) OVER (PARTITION BY division, season, team
             ORDER BY match_date, home_team, away_team
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM r
),
g AS (
  SELECT division, season, team, run, count(*) FILTER (WHERE NOT lost) AS len, count(*) AS n
  FROM k GROUP BY 1, 2, 3, 4
)
SELECT division, season, team, CAST(max(len) AS BIGINT) AS longest_unbeaten,
       CAST(sum(n) AS BIGINT) AS matches
FROM g GROUP BY 1, 2, 3 ORDER BY 1, 2, 3"""

MOVEMENTS_SQL = r"""WITH
m AS (SELECT DISTINCT * FROM match_results),
t AS (SELECT division, season, home_team AS team, home_goals AS gf, away_goals AS ga,
             CASE result WHEN 'H' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS pts FROM m
      UNION ALL
      SELECT division, season, away_team, away_goals, home_goals,
             CASE result WHEN 'A' THEN 3 WHEN 'D' THEN 1 ELSE 0 END FROM m),
s AS (SELECT division, season, team, regexp_replace(division, '[0-9]+$', '') AS country,
             CAST(rank() OVER (PARTITION BY division, season ORDER BY sum(pts) DESC,
                  coalesce(sum(gf), 0) - coalesce(sum(ga), 0) DESC) AS INTEGER) AS rank
      FROM t GROUP BY division, season, team)
SELECT division, season, team, rank,
       (SELECT min(n.division) FROM s n WHERE n.country = s.country AND n.season = s.season + 1
          AND lower(n.team) = lower(s.team)) AS next_division
FROM s
WHERE EXISTS (SELECT 1 FROM s n WHERE n.division = s.division AND n.season = s.season + 1)
  AND NOT EXISTS (SELECT 1 FROM s n WHERE n.division = s.division AND n.season = s.season + 1
                    AND lower(n.team) = lower(s.team))"""
