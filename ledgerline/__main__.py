"""Run one analysis over a folder of tables and write its result.

    python -m ledgerline <module>.<analysis> <data_dir> <out_path> [--format parquet]

``<module>`` is one of the analysis modules (retail, retail_planning, loyalty,
league, prices, ratings, cleaning, reports) or a streaming job module (retail_revenue,
loyalty_points, absence_alerts, league_standings); ``<analysis>`` names its ``run_*``
function without the prefix. For example::

    python -m ledgerline retail.daily_avg_revenue /data/shop /data/out/daily
    spark-submit ledgerline/__main__.py league.standings /data/football /data/out/table

``--set name=value`` passes a parameter of the ``run_*`` function. The
``reports`` module starts from raw delimited files instead of tables::

    python -m ledgerline reports.league_report /raw/matches /data/out/league --set division=D2

The session comes from ``SparkSession.builder.getOrCreate()``, so
``spark-submit`` settings apply.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession

MODULES = {
    "retail": "ledgerline.plans.retail",
    "retail_planning": "ledgerline.plans.retail_planning",
    "loyalty": "ledgerline.plans.loyalty",
    "league": "ledgerline.plans.league",
    "prices": "ledgerline.plans.prices",
    "ratings": "ledgerline.plans.ratings",
    "cleaning": "ledgerline.plans.cleaning",
    "reports": "ledgerline.plans.reports",
    "retail_revenue": "ledgerline.streaming.retail_revenue",
    "loyalty_points": "ledgerline.streaming.loyalty_points",
    "absence_alerts": "ledgerline.streaming.absence_alerts",
    "league_standings": "ledgerline.streaming.league_standings",
}


def resolve(analysis: str):
    """The ``run_*`` function named by ``<module>.<analysis>``."""
    module, _, name = analysis.partition(".")
    if module not in MODULES or not name:
        raise SystemExit(f"unknown analysis {analysis!r}; modules: {', '.join(MODULES)}")
    run = getattr(importlib.import_module(MODULES[module]), f"run_{name}", None)
    if run is None:
        raise SystemExit(f"{MODULES[module]} has no run_{name}")
    return run


def parameters(run, settings: list[str]) -> dict[str, int | str]:
    """``name=value`` settings as keyword arguments of ``run``; whole numbers
    become ints."""
    known = list(inspect.signature(run).parameters)[2:]
    chosen = {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in known:
            raise SystemExit(f"no parameter {name!r}; there are: {', '.join(known) or 'none'}")
        chosen[name] = int(value) if value.lstrip("-").isdigit() else value
    return chosen


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ledgerline",
                                     description=__doc__.split("\n")[0])
    parser.add_argument("analysis", help="<module>.<analysis>, e.g. retail.daily_avg_revenue")
    parser.add_argument("data_dir", help="folder with one <table>.parquet per table")
    parser.add_argument("out_path", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="a parameter of the analysis; may be repeated")
    args = parser.parse_args(argv)
    run = resolve(args.analysis)
    chosen = parameters(run, args.set)
    spark = SparkSession.builder.appName(f"ledgerline {args.analysis}").getOrCreate()
    run(spark, args.data_dir, **chosen).write.mode("overwrite").format(args.format).save(args.out_path)


if __name__ == "__main__":
    main()
