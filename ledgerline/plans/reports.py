"""Reports straight from raw delimited files.

Each takes the place of the files and returns one table. Parameters choose the
division, seasons, month or limits, as in the analyses they are made of.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans import delivery, league, prices, retail, retail_planning
from ledgerline.sources import shared_dir
from ledgerline.sources.text import (
    RETAIL_SCHEMAS,
    read_matches,
    read_price_bars,
    read_retail_tables,
)


def run_league_report(spark: SparkSession, path: str, division: str = "D1",
                      first_season: int = 2000, last_season: int = 2016,
                      decade_until: int = 2010) -> DataFrame:
    """Team of the decade, closest season and best month, from match files."""
    return league.insights_row(spark, read_matches(spark, path), division,
                               (first_season, decade_until), (first_season, last_season))


def run_retail_report(spark: SparkSession, folder: str, year: int = 2013, month: int = 8,
                      over: int = 5, lists_path: str | None = None) -> DataFrame:
    """Order count, best department, top price and frequent customers, from six
    headerless files or folders named after their tables."""
    paths = {name: f"{folder.rstrip('/')}/{name}" for name in RETAIL_SCHEMAS}
    return retail.insights(spark, read_retail_tables(spark, paths), year, month, over, lists_path)


def run_prices_report(spark: SparkSession, path: str) -> DataFrame:
    """Bars, mean close, volumes and days at price limits per symbol, from bar files."""
    return prices.insights(prices.normalize(read_price_bars(spark, path)))


def run_movements_report(spark: SparkSession, path: str, division: str | None = None,
                         first_season: int | None = None, last_season: int | None = None) -> DataFrame:
    """Clubs that left their division after a season, from match files."""
    return league.movements(read_matches(spark, path), division, first_season, last_season)


def run_market_report(spark: SparkSession, path: str) -> DataFrame:
    """Yearly beta and correlation of each symbol against the market, from bar files."""
    return prices.market_comparison(prices.normalize(read_price_bars(spark, path)))


def run_monthly_report(spark: SparkSession, folder: str, first_month: str = "", last_month: str = "",
                       exclude_statuses: str = "CANCELED,SUSPECTED_FRAUD") -> DataFrame:
    """Monthly business figures from the six retail files; months as yyyy-MM, statuses
    separated by commas."""
    paths = {name: f"{folder.rstrip('/')}/{name}" for name in RETAIL_SCHEMAS}
    return retail_planning.monthly_report(read_retail_tables(spark, paths), first_month, last_month,
                                          exclude_statuses.split(","))


def run_delivery_audit(spark: SparkSession, folder: str, broken_path: str | None = None) -> DataFrame:
    """Rows checked and broken per rule, from the six retail files; the broken rows are
    written to `broken_path`, by default in the session's shared folder."""
    paths = {name: f"{folder.rstrip('/')}/{name}" for name in RETAIL_SCHEMAS}
    return delivery.delivery_audit(spark, read_retail_tables(spark, paths), broken_path or shared_dir(spark, "broken_rows"))
