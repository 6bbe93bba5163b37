"""Daily price bar analyses, per symbol.

Common rules:

* Re-delivered bars count once; copies agree on (symbol, trade_date).
* Normalized prices: each of open, high, low, close and adj_close read as
  its six-decimal value and rounded half up to cents, as decimal(10,2).
  Thresholds compare normalized prices, so 59.996 is not below 60. A price
  of 10^8 or more does not fit and fails the job (ANSI cast).
* Results are per symbol: each symbol is one stock's daily series.

Every per-symbol statistic is a single grouped aggregate with map-side
partial aggregation; wide per-column profiles aggregate first and unpivot the
handful of result rows afterwards, never the input. Time-series analyses
(drawdown, moving averages, returns) window over one symbol's distinct bars,
which the trading calendar bounds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import div_half_up
from ledgerline.sources import read_table

PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]
BAR_COLUMNS = ["symbol", "trade_date", *PRICE_COLUMNS, "volume"]
PRICE = "decimal(10,2)"


def normalized_price(c: Column | str) -> Column:
    """A raw double read at six decimals, then rounded half up to cents."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("decimal(18,6)").cast(PRICE)


def distinct_bars(price_bars: DataFrame) -> DataFrame:
    """Raw bars with re-delivered copies removed."""
    return price_bars.select(*BAR_COLUMNS).dropDuplicates(["symbol", "trade_date"])


def normalize(price_bars: DataFrame) -> DataFrame:
    """Distinct bars with the five prices normalized to decimal(10,2)."""
    return distinct_bars(price_bars).select(
        "symbol", "trade_date",
        *[normalized_price(c).alias(c) for c in PRICE_COLUMNS],
        "volume")


def _mean(c: str) -> Column:
    """Mean of non-NULL normalized values, rounded half up to 6 decimals."""
    return div_half_up(F.sum(c), F.count(c), 6, "decimal(14,6)")


def row_count(price_bars: DataFrame) -> DataFrame:
    """Distinct bars per symbol."""
    return distinct_bars(price_bars).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("row_count"))


def column_profile(price_bars: DataFrame) -> DataFrame:
    """Position, name, Spark type name and non-NULL count of every column.

    Every stored row counts, copies included. One aggregate pass counts all
    columns; the per-column rows are unpivoted from its single result row.
    """
    fields = price_bars.schema.fields
    counts = price_bars.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"c{i}")
                              for i, f in enumerate(fields)])
    rows = [F.struct(F.lit(i + 1).alias("ordinal"), F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col(f"c{i}").alias("non_null"))
            for i, f in enumerate(fields)]
    return counts.select(F.inline(F.array(*rows))).select(
        F.col("ordinal").cast("int"), "column_name", "data_type",
        F.col("non_null").cast("bigint"))


def summary(price_bars: DataFrame) -> DataFrame:
    """Count, mean, sample stddev, min and max of each numeric raw column.

    One grouped aggregate per symbol computes all statistics of the six
    columns; each symbol's result row is then unpivoted into six rows.
    """
    cols = PRICE_COLUMNS + ["volume"]
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"),
                 F.stddev_samp(x).alias(f"s{i}"), F.min(x).alias(f"lo{i}"),
                 F.max(x).alias(f"hi{i}")]
    stats = distinct_bars(price_bars).groupBy("symbol").agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n"),
                     F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("stddev"),
                     F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
            for i, c in enumerate(cols)]
    return stats.select("symbol", F.inline(F.array(*rows)))


def high_volume_ratio(bars: DataFrame) -> DataFrame:
    """Normalized bars with high / volume rounded half up to 8 decimals.

    NULL when the volume is 0 or the high is NULL.
    """
    return bars.withColumn(
        "hv_ratio", div_half_up(F.col("high"), F.col("volume"), 8, "decimal(17,8)"))


def mean_close(bars: DataFrame) -> DataFrame:
    return bars.groupBy("symbol").agg(_mean("close").alias("mean_close"))


def volume_range(bars: DataFrame) -> DataFrame:
    return bars.groupBy("symbol").agg(F.max("volume").alias("max_volume"),
                                      F.min("volume").alias("min_volume"))


def days_below(bars: DataFrame, threshold: float = 60) -> DataFrame:
    """Bars per symbol with a normalized close strictly below ``threshold``."""
    return bars.groupBy("symbol").agg(
        F.count_if(F.col("close") < F.lit(threshold)).alias("days"))


def pct_days_above(bars: DataFrame, threshold: float = 80) -> DataFrame:
    """100 x bars with a normalized high above ``threshold`` / all bars."""
    return bars.groupBy("symbol").agg(
        (F.lit(100.0) * F.count_if(F.col("high") > F.lit(threshold))
         / F.count(F.lit(1))).alias("pct_days"))


def yearly_high(bars: DataFrame) -> DataFrame:
    return (bars.groupBy("symbol", F.year("trade_date").alias("year"))
            .agg(F.max("high").alias("max_high"))
            .orderBy("symbol", "year"))


def monthly_avg_close(bars: DataFrame) -> DataFrame:
    """Mean close per symbol and month number, all years pooled."""
    return (bars.groupBy("symbol", F.month("trade_date").alias("month"))
            .agg(_mean("close").alias("avg_close"))
            .orderBy("symbol", "month"))


def yearly_summary(bars: DataFrame) -> DataFrame:
    """Per symbol and year: days, high, low, mean close and total volume."""
    return (bars.groupBy("symbol", F.year("trade_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("days"),
                 F.max("high").alias("max_high"),
                 F.min("low").alias("min_low"),
                 _mean("close").alias("avg_close"),
                 F.sum("volume").cast("bigint").alias("total_volume"))
            .orderBy("symbol", "year"))


def overnight_gaps(bars: DataFrame, threshold: int = 2) -> DataFrame:
    """Days whose open is more than ``threshold`` percent off the previous close.

    The previous close is that of the symbol's bar before, never an older one;
    there is no gap after a missing close or one of 0.00. The comparison is exact.
    The window runs over one symbol's bars, bounded by the trading calendar.
    """
    before = Window.partitionBy("symbol").orderBy("trade_date")
    rise = F.col("open") - F.col("prev_close")
    return (bars.select("symbol", "trade_date", F.lag("close").over(before).alias("prev_close"), "open")
            .where((F.col("prev_close") > 0) & (F.abs(rise) * 100 > F.col("prev_close") * threshold))
            .withColumn("gap_pct", (rise * 100).cast("double") / F.col("prev_close").cast("double"))
            .orderBy("symbol", "trade_date"))


def monthly_volatility(bars: DataFrame) -> DataFrame:
    """Spread of daily returns per symbol and calendar month.

    A day's return is its normalized close over the previous bar's close
    (the previous bar with a close, possibly in the month before) minus 1,
    in double precision; there is none after a close of 0.00. Per symbol and month of the day: ``days`` counts
    the returns and ``volatility`` is their sample standard deviation (NULL
    with fewer than two). The window that finds the previous close runs over
    one symbol's bars, bounded by the trading calendar.
    """
    w = Window.partitionBy("symbol").orderBy("trade_date")
    closes = bars.where(F.col("close").isNotNull()).select("symbol", "trade_date", "close")
    ret = F.try_divide(F.col("close").cast("double"), F.lag("close").over(w).cast("double")) - 1
    returns = closes.withColumn("_r", ret).where(F.col("_r").isNotNull())
    return (returns.groupBy("symbol", F.year("trade_date").alias("year"),
                            F.month("trade_date").alias("month"))
            .agg(F.count("_r").alias("days"), F.stddev_samp("_r").alias("volatility"))
            .orderBy("symbol", "year", "month"))


def daily_returns(bars: DataFrame) -> DataFrame:
    """Natural logarithm of each bar's adjusted close over that of the bar before; none for
    a first bar or where either is 0."""
    before = F.lag("adj_close").over(Window.partitionBy("symbol").orderBy("trade_date"))
    pairs = bars.select("symbol", "trade_date", F.col("adj_close").cast("double").alias("now"),
                        before.cast("double").alias("before"))
    return pairs.where("now > 0 and before > 0").select(
        "symbol", "trade_date", F.log(F.col("now") / F.col("before")).alias("log_return"))


def cheapest_periods(squares: np.ndarray, least: int) -> list[int]:
    """First places of the periods that split `squares`, squared returns, at the smallest cost.

    A period of k returns with mean square v costs k ln(v) plus 3 ln(n) for having one
    more. For every end, all starts are compared at once, so no split is missed."""
    n = len(squares)
    if n < 2 * least:
        return [0]
    sums = np.concatenate([[0.0], np.cumsum(squares)])
    best, start = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
    best[0] = 0.0
    for end in range(least, n + 1):
        first = np.arange(end - least + 1)
        length = end - first
        cost = best[first] + length * np.log(np.maximum((sums[end] - sums[first]) / length, 1e-8))
        start[end] = cost.argmin()
        best[end] = cost[start[end]] + 3 * np.log(n)
    starts, end = [], n
    while end:
        end = int(start[end])
        starts.append(end)
    return starts[::-1]


def volatility_regimes(returns: DataFrame, least: int = 20) -> DataFrame:
    """Each symbol's history as consecutive calm and nervous periods.

    Takes `daily_returns` and gives one row per period of at least `least` returns: dates
    of its first and last return, their number, and the root of their mean square. A
    shorter history is one period. A symbol's group is bounded by the trading calendar.
    """
    def split(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("trade_date", ignore_index=True)
        squares = rows["log_return"].to_numpy() ** 2
        starts = np.array(cheapest_periods(squares, least))
        ends = np.append(starts[1:], len(rows))
        return pd.DataFrame({"symbol": rows["symbol"][0], "start_date": rows["trade_date"][starts].to_numpy(),
                             "end_date": rows["trade_date"][ends - 1].to_numpy(), "returns": ends - starts,
                             "volatility": np.sqrt(np.add.reduceat(squares, starts) / (ends - starts))})

    return returns.groupBy("symbol").applyInPandas(
        split, "symbol string, start_date date, end_date date, returns bigint, volatility double")


def moving_average_cross(bars: DataFrame, short: int = 50, long: int = 200) -> DataFrame:
    """Days when the short mean close crosses the long mean close, per symbol.

    Means are over the last ``short`` and ``long`` bars with a close (NULL
    closes skipped); a mean exists once its window is full. A day is a cross
    when both means exist on it and on the previous bar, and the sign of
    short - long becomes strictly positive ('up') or strictly negative
    ('down') from the other side or from zero. Signs are compared exactly
    (window sums scaled by the window lengths); the reported means are
    rounded half up to 6 decimals. The windows run over one symbol's bars,
    bounded by the trading calendar.
    """
    w = Window.partitionBy("symbol").orderBy("trade_date")
    closes = bars.where(F.col("close").isNotNull()).select("symbol", "trade_date", "close")

    def frame_sum(n: int):
        frame = w.rowsBetween(-(n - 1), Window.currentRow)
        return F.when(F.count("close").over(frame) == n, F.sum("close").over(frame))

    sums = (closes.withColumn("_ss", frame_sum(short))
            .withColumn("_ls", frame_sum(long))
            .withColumn("_s", F.signum(F.col("_ss") * long - F.col("_ls") * short)))
    flagged = sums.withColumn("_prev", F.lag("_s").over(w))
    direction = (F.when((F.col("_s") > 0) & (F.col("_prev") <= 0), "up")
                 .when((F.col("_s") < 0) & (F.col("_prev") >= 0), "down"))
    return (flagged.withColumn("direction", direction)
            .where(F.col("direction").isNotNull())
            .select("symbol", "trade_date", "direction",
                    div_half_up(F.col("_ss"), F.lit(short), 6, "decimal(16,6)")
                    .alias("short_mean"),
                    div_half_up(F.col("_ls"), F.lit(long), 6, "decimal(16,6)")
                    .alias("long_mean"))
            .orderBy("symbol", "trade_date"))


def drawdown(bars: DataFrame) -> DataFrame:
    """Largest fall of the normalized close from its running peak, per year.

    Within each symbol and calendar year, each day's drawdown is
    100 * (peak - close) / peak, where peak is the highest close so far that
    year; ``max_drawdown_pct`` is the largest, rounded half up to 2 places
    (0 when the close never falls). NULL closes are skipped. The window runs
    over one symbol-year, at most a year of trading days.
    """
    w = (Window.partitionBy("symbol", "year").orderBy("trade_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    daily = (bars.where(F.col("close").isNotNull())
             .select("symbol", F.year("trade_date").alias("year"), "trade_date", "close")
             .withColumn("peak", F.max("close").over(w)))
    pct = div_half_up((F.col("peak") - F.col("close")) * 10000, F.col("peak") * 100, 2,
                      "decimal(20,2)")
    return (daily.groupBy("symbol", "year")
            .agg(F.max(pct).cast("double").alias("max_drawdown_pct"))
            .orderBy("symbol", "year"))


def market_comparison(bars: DataFrame) -> DataFrame:
    """Yearly beta and correlation of each symbol against the equally weighted market.

    A return is the adjusted close over that of the symbol's bar before, minus 1; there
    is none after 0.00. The market's return is the mean of all symbols' on a date: one
    row per date, which is small beside the bars. Both figures are missing where returns
    do not vary.
    """
    before = F.lag("adj_close").over(Window.partitionBy("symbol").orderBy("trade_date"))
    returns = (bars.select("symbol", "trade_date",
                           (F.try_divide(F.col("adj_close").cast("double"), before.cast("double")) - 1).alias("own"))
               .where(F.col("own").isNotNull()))
    market = returns.groupBy("trade_date").agg(F.avg("own").alias("market"))
    market_varies = F.min("market") < F.max("market")
    own_varies = F.min("own") < F.max("own")
    spread = F.stddev_pop("own") * F.stddev_pop("market")
    return (returns.join(market, "trade_date")
            .groupBy("symbol", F.year("trade_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("returns"),
                 F.when(market_varies, F.try_divide(F.covar_pop("own", "market"), F.var_pop("market"))).alias("beta"),
                 F.when(market_varies & own_varies, F.try_divide(F.covar_pop("own", "market"), spread))
                 .alias("correlation"))
            .orderBy("symbol", "year"))


def insights(bars: DataFrame, below: float = 60, above: float = 80) -> DataFrame:
    """Per-symbol report in one aggregate pass over normalized bars."""
    return bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("row_count"),
        _mean("close").alias("mean_close"),
        F.max("volume").alias("max_volume"),
        F.min("volume").alias("min_volume"),
        F.count_if(F.col("close") < F.lit(below)).alias("days_below"),
        (F.lit(100.0) * F.count_if(F.col("high") > F.lit(above))
         / F.count(F.lit(1))).alias("pct_above"))


# --------------------------------------------------------------------------
# Runs over a folder of Parquet tables
# --------------------------------------------------------------------------

def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_bars")


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize(_raw(spark, data_dir))


def run_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_count(_raw(spark, data_dir))


def run_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_profile(_raw(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary(_raw(spark, data_dir))


def run_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bars(spark, data_dir)


def run_high_volume_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return high_volume_ratio(_bars(spark, data_dir))


def run_mean_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_close(_bars(spark, data_dir))


def run_volume_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume_range(_bars(spark, data_dir))


def run_days_below(spark: SparkSession, data_dir: str) -> DataFrame:
    return days_below(_bars(spark, data_dir))


def run_pct_days_above(spark: SparkSession, data_dir: str) -> DataFrame:
    return pct_days_above(_bars(spark, data_dir))


def run_yearly_high(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_high(_bars(spark, data_dir))


def run_monthly_avg_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_avg_close(_bars(spark, data_dir))


def run_yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_summary(_bars(spark, data_dir))


def run_overnight_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return overnight_gaps(_bars(spark, data_dir))


def run_monthly_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_volatility(_bars(spark, data_dir))


def run_moving_average_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    return moving_average_cross(_bars(spark, data_dir))


def run_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return drawdown(_bars(spark, data_dir))


def run_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol report over the stored bars."""
    return insights(_bars(spark, data_dir))


def run_volatility_regimes(spark: SparkSession, data_dir: str, least: int = 20) -> DataFrame:
    return volatility_regimes(daily_returns(_bars(spark, data_dir)), least)
