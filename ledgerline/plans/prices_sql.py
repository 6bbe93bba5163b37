"""DuckDB SQL stating what each price analysis returns (view ``price_bars``)."""

_BARS = """
raw AS (SELECT DISTINCT * FROM price_bars),
b AS (
  SELECT symbol, trade_date,
         CAST(CAST(open AS DECIMAL(18,6)) AS DECIMAL(10,2)) AS open,
         CAST(CAST(high AS DECIMAL(18,6)) AS DECIMAL(10,2)) AS high,
         CAST(CAST(low AS DECIMAL(18,6)) AS DECIMAL(10,2)) AS low,
         CAST(CAST(close AS DECIMAL(18,6)) AS DECIMAL(10,2)) AS close,
         CAST(CAST(adj_close AS DECIMAL(18,6)) AS DECIMAL(10,2)) AS adj_close,
         volume
  FROM raw
)"""


def _mean6(c: str) -> str:
    n = f"CAST(sum({c}) * 1000000 AS HUGEINT)"
    d = f"count({c})"
    return (f"CASE WHEN {d} > 0 THEN CAST(sign({n}) * ((2 * abs({n}) + {d}) // (2 * {d}))"
            f" * 0.000001 AS DECIMAL(14,6)) END")


ROW_COUNT_SQL = f"WITH {_BARS} SELECT symbol, count(*) AS row_count FROM raw GROUP BY symbol"

COLUMN_PROFILE_SQL = """
SELECT 1 AS ordinal, 'symbol' AS column_name, 'string' AS data_type, count(symbol) AS non_null
FROM price_bars
UNION ALL SELECT 2, 'trade_date', 'date', count(trade_date) FROM price_bars
UNION ALL SELECT 3, 'open', 'double', count(open) FROM price_bars
UNION ALL SELECT 4, 'high', 'double', count(high) FROM price_bars
UNION ALL SELECT 5, 'low', 'double', count(low) FROM price_bars
UNION ALL SELECT 6, 'close', 'double', count(close) FROM price_bars
UNION ALL SELECT 7, 'adj_close', 'double', count(adj_close) FROM price_bars
UNION ALL SELECT 8, 'volume', 'bigint', count(volume) FROM price_bars"""

SUMMARY_SQL = "WITH raw AS (SELECT DISTINCT * FROM price_bars)\n" + "\nUNION ALL\n".join(
    f"SELECT symbol, '{c}' AS column_name, count({c}) AS n, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev, min(CAST({c} AS DOUBLE)) AS min, "
    f"max(CAST({c} AS DOUBLE)) AS max FROM raw GROUP BY symbol"
    for c in ["open", "high", "low", "close", "adj_close", "volume"])

NORMALIZE_SQL = f"WITH {_BARS} SELECT * FROM b"

HIGH_VOLUME_RATIO_SQL = f"""WITH {_BARS}
SELECT *, CASE WHEN volume > 0 AND high IS NOT NULL THEN
  CAST(((2 * CAST(high * 100000000 AS HUGEINT) + volume) // (2 * volume)) * 0.00000001
       AS DECIMAL(17,8)) END AS hv_ratio
FROM b"""

MEAN_CLOSE_SQL = f"""WITH {_BARS}
SELECT symbol, {_mean6('close')} AS mean_close FROM b GROUP BY symbol"""

VOLUME_RANGE_SQL = f"""WITH {_BARS}
SELECT symbol, max(volume) AS max_volume, min(volume) AS min_volume FROM b GROUP BY symbol"""

DAYS_BELOW_SQL = f"""WITH {_BARS}
SELECT symbol, count(*) FILTER (WHERE close < 60) AS days FROM b GROUP BY symbol"""

PCT_DAYS_ABOVE_SQL = f"""WITH {_BARS}
SELECT symbol, 100.0 * count(*) FILTER (WHERE high > 80) / count(*) AS pct_days
FROM b GROUP BY symbol"""

YEARLY_HIGH_SQL = f"""WITH {_BARS}
SELECT symbol, CAST(year(trade_date) AS INTEGER) AS year, max(high) AS max_high
FROM b GROUP BY 1, 2 ORDER BY 1, 2"""

MONTHLY_AVG_CLOSE_SQL = f"""WITH {_BARS}
SELECT symbol, CAST(month(trade_date) AS INTEGER) AS month, {_mean6('close')} AS avg_close
FROM b GROUP BY 1, 2 ORDER BY 1, 2"""

YEARLY_SUMMARY_SQL = f"""WITH {_BARS}
SELECT symbol, CAST(year(trade_date) AS INTEGER) AS year, count(*) AS days,
       max(high) AS max_high, min(low) AS min_low, {_mean6('close')} AS avg_close,
       CAST(sum(volume) AS BIGINT) AS total_volume
FROM b GROUP BY 1, 2 ORDER BY 1, 2"""

PRICES_INSIGHTS_SQL = f"""WITH {_BARS}
SELECT symbol, count(*) AS row_count, {_mean6('close')} AS mean_close,
       max(volume) AS max_volume, min(volume) AS min_volume,
       count(*) FILTER (WHERE close < 60) AS days_below,
       100.0 * count(*) FILTER (WHERE high > 80) / count(*) AS pct_above
FROM b GROUP BY symbol"""

DRAWDOWN_SQL = f"""WITH {_BARS},
d AS (
  SELECT symbol, CAST(year(trade_date) AS INTEGER) AS year, close,
         max(close) OVER (PARTITION BY symbol, year(trade_date) ORDER BY trade_date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM b WHERE close IS NOT NULL
)
SELECT symbol, year,
       max(CASE WHEN peak > 0 THEN CAST((2 * CAST((peak - close) * 1000000 AS HUGEINT)
                 + CAST(peak * 100 AS HUGEINT)) // (2 * CAST(peak * 100 AS HUGEINT)) AS DOUBLE)
                 / 100 END) AS max_drawdown_pct
FROM d GROUP BY 1, 2 ORDER BY 1, 2"""

MOVING_AVERAGE_CROSS_SQL = f"""WITH {_BARS},
c AS (SELECT symbol, trade_date, close FROM b WHERE close IS NOT NULL),
s AS (
  SELECT symbol, trade_date,
         CASE WHEN count(close) OVER w50 = 50 THEN sum(close) OVER w50 END AS ss,
         CASE WHEN count(close) OVER w200 = 200 THEN sum(close) OVER w200 END AS ls
  FROM c
  WINDOW w50 AS (PARTITION BY symbol ORDER BY trade_date
                 ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
         w200 AS (PARTITION BY symbol ORDER BY trade_date
                  ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
),
g AS (SELECT *, sign(ss * 200 - ls * 50) AS sg FROM s),
p AS (SELECT *, lag(sg) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev FROM g)
SELECT symbol, trade_date,
       CASE WHEN sg > 0 AND prev <= 0 THEN 'up' WHEN sg < 0 AND prev >= 0 THEN 'down' END
         AS direction,
       CAST(((2 * CAST(ss * 100 AS HUGEINT) * 10000 + 50) // 100) * 0.000001
            AS DECIMAL(16,6)) AS short_mean,
       CAST(((2 * CAST(ls * 100 AS HUGEINT) * 10000 + 200) // 400) * 0.000001
            AS DECIMAL(16,6)) AS long_mean
FROM p
WHERE (sg > 0 AND prev <= 0) OR (sg < 0 AND prev >= 0)
ORDER BY symbol, trade_date"""

MONTHLY_VOLATILITY_SQL = f"""WITH {_BARS},
c AS (SELECT symbol, trade_date, close FROM b WHERE close IS NOT NULL),
r AS (
  SELECT symbol, trade_date,
         CAST(close AS DOUBLE) / CAST(lag(close) OVER (PARTITION BY symbol ORDER BY trade_date)
                                     AS DOUBLE) - 1 AS ret
  FROM c
)
SELECT symbol, CAST(year(trade_date) AS INTEGER) AS year,
       CAST(month(trade_date) AS INTEGER) AS month,
       count(ret) AS days, stddev_samp(ret) AS volatility
FROM r WHERE ret IS NOT NULL GROUP BY 1, 2, 3 ORDER BY 1, 2, 3"""

OVERNIGHT_GAPS_SQL = f"""WITH {_BARS},
g AS (SELECT symbol, trade_date, open,
             lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_close FROM b)
SELECT symbol, trade_date, prev_close, open,
       CAST(100 * (open - prev_close) AS DOUBLE) / CAST(prev_close AS DOUBLE) AS gap_pct
FROM g WHERE prev_close > 0 AND abs(open - prev_close) * 100 > 2 * prev_close
ORDER BY symbol, trade_date"""

MARKET_COMPARISON_SQL = f"""WITH {_BARS},
l AS (SELECT symbol, trade_date, CAST(adj_close AS DOUBLE) AS now,
             CAST(lag(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) AS DOUBLE) AS before FROM b),
r AS (SELECT symbol, trade_date, now / before - 1 AS own FROM l WHERE before > 0 AND now IS NOT NULL),
m AS (SELECT *, avg(own) OVER (PARTITION BY trade_date) AS market FROM r)
SELECT symbol, CAST(year(trade_date) AS INTEGER) AS year, count(*) AS returns,
       CASE WHEN min(market) < max(market) THEN covar_pop(own, market) / var_pop(market) END AS beta,
       CASE WHEN min(market) < max(market) AND min(own) < max(own) THEN corr(own, market) END AS correlation
FROM m GROUP BY 1, 2 ORDER BY 1, 2"""
