"""The command-line runner writes an analysis result."""

from __future__ import annotations

import os

import pytest

from ledgerline.__main__ import main, resolve
from ledgerline.plans import retail


def test_runner_writes_the_analysis(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "daily")
    main(["retail.daily_avg_revenue", base, out])
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    want = sorted(tuple(r) for r in retail.run_daily_avg_revenue(spark, base).collect())
    assert got == want


def test_unknown_names_are_rejected():
    with pytest.raises(SystemExit):
        resolve("retail.no_such_analysis")
    with pytest.raises(SystemExit):
        resolve("nowhere.daily_avg_revenue")


def test_report_from_raw_files_with_parameters(spark, scratch):
    """Made-up matches of two divisions; the report is asked for the second."""
    from ledgerline.sources.text import MATCH_FILE_COLUMNS

    lines = [",".join(MATCH_FILE_COLUMNS)]
    for division, winner in (("D1", "Ax"), ("D2", "By")):
        values = {"division": division, "season": "2005", "match_date": "2005-10-01", "home_team": winner,
                  "away_team": "Cz", "home_goals": "2", "away_goals": "0", "result": "H"}
        lines.append(",".join(values[c] for c in MATCH_FILE_COLUMNS.values()))
    with open(f"{scratch}/matches.csv", "w") as out:
        out.write("\n".join(lines))
    main(["reports.league_report", f"{scratch}/matches.csv", f"{scratch}/out", "--set", "division=D2"])
    row = spark.read.parquet(f"{scratch}/out").first()
    assert (row.team_of_decade, row.titles, row.best_month) == ("By", 1, "October")
    with pytest.raises(SystemExit):
        main(["reports.league_report", "x", "y", "--set", "colour=red"])
