"""Daily price series: returns, moving averages, volatility, resampling and a crossover backtest.

All symbols are processed together; each symbol is one series ordered by
date.  Monthly and period figures aggregate first and only then apply small
windows over the aggregated rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.functions.dates import business_month_end, months_between_starts
from sparkwright.operators import profile
from sparkwright.operators import timeseries as TS
from sparkwright.session import read_table

KEYS = ["symbol"]
ORDER = "date"


def prices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "prices")


def with_returns(df: DataFrame) -> DataFrame:
    """Add carried-forward previous/current adj_close, pct_change and cum_return."""
    prev, cur, pct = TS.pct_change_filled("adj_close", KEYS, ORDER)
    out = df.withColumn("_prev_px", prev).withColumn("_px", cur).withColumn("pct_change", pct)
    return out.withColumn("cum_return", TS.cumulative_product(F.col("pct_change") + 1, KEYS, ORDER))


def price_analysis_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily and log return, growth of one unit, 40/252-day moving averages and 75-day volatility."""
    r = with_returns(prices(spark, root))
    return r.select(
        "symbol", "date", "pct_change",
        F.log1p("pct_change").alias("log_return"),
        "cum_return",
        TS.rolling_mean_full("adj_close", KEYS, ORDER, 40).alias("ma_40"),
        TS.rolling_mean_full("adj_close", KEYS, ORDER, 252).alias("ma_252"),
        (TS.rolling_std_full(F.col("pct_change"), KEYS, ORDER, 75) * math.sqrt(75)).alias("vol_75"),
    )


def crossover(df: DataFrame, short: int = 30, long: int = 90, shares: int = 50, capital: float = 50000.0) -> DataFrame:
    """Moving-average crossover signal and a fee-free portfolio of ``shares`` shares per series."""
    w = TS.series_window(KEYS, ORDER)
    out = df.select(
        "symbol", "date", "close", "adj_close",
        TS.rolling_mean_partial("close", KEYS, ORDER, short).alias("short_mavg"),
        TS.rolling_mean_partial("close", KEYS, ORDER, long).alias("long_mavg"),
        F.row_number().over(w).alias("_i"),
    )
    sig = F.when((F.col("_i") > short) & (F.col("short_mavg") > F.col("long_mavg")), 1).otherwise(0)
    out = out.withColumn("signal", sig.cast("int"))
    out = out.withColumn("position", (F.col("signal") - F.coalesce(F.lag("signal").over(w), F.col("signal"))).cast("int"))
    run = TS.running(KEYS, ORDER)
    gap = F.max(F.col("adj_close").isNull().cast("int")).over(run) > 0
    trade = F.sum(F.lit(float(shares)) * F.col("position") * F.col("adj_close")).over(run)
    out = out.withColumn("holdings", F.lit(float(shares)) * F.col("signal") * F.col("adj_close"))
    out = out.withColumn("cash", F.when(~gap, F.lit(capital) - trade))
    out = out.withColumn("total", F.col("cash") + F.col("holdings"))
    out = out.withColumn("returns", F.try_divide(F.col("total"), F.lag("total").over(w)) - 1)
    return out


def crossover_backtest(spark: SparkSession, root: str, short: int = 30, long: int = 90) -> DataFrame:
    """Signal, position, holdings, cash, total and daily returns of the crossover strategy."""
    c = crossover(prices(spark, root), short, long)
    return c.select("symbol", "date", "short_mavg", "long_mavg", "signal", "position", "holdings", "cash",
                    "total", "returns")


def trade_events(spark: SparkSession, root: str) -> DataFrame:
    """Buy (+1) and sell (-1) events of the crossover strategy."""
    c = crossover(prices(spark, root)).where(F.col("position") != 0)
    return c.select("symbol", "date", F.when(F.col("position") == 1, "buy").otherwise("sell").alias("action"),
                    "adj_close", "short_mavg", "long_mavg")


def sharpe_ratio(spark: SparkSession, root: str, periods: int = 252) -> DataFrame:
    """Annualised Sharpe ratio of the strategy's daily returns (no risk-free rate)."""
    c = crossover(prices(spark, root))
    out = c.groupBy("symbol").agg(F.count("returns").alias("n_returns"), F.avg("returns").alias("mean_return"),
                                  F.stddev_samp("returns").alias("std_return"))
    sharpe = F.when(F.col("std_return") != 0, F.lit(math.sqrt(periods)) * F.col("mean_return") / F.col("std_return"))
    return out.withColumn("sharpe", sharpe)


def monthly_last_close(spark: SparkSession, root: str) -> DataFrame:
    """Last adjusted close per business month (weekend rows roll forward) and its monthly change."""
    p = prices(spark, root).withColumn("month_end", business_month_end(F.col("date")))
    m = p.groupBy("symbol", "month_end").agg(F.max_by("adj_close", "date").alias("last_adj_close"))
    w = Window.partitionBy("symbol").orderBy("month_end")
    return m.withColumn("pct_change", F.try_divide(F.col("last_adj_close"), F.lag("last_adj_close").over(w)) - 1)


def period_mean_close(spark: SparkSession, root: str, months: int = 4) -> DataFrame:
    """Mean adjusted close per 1- or ``months``-month period since each series' first month.

    The first month stands alone; then blocks of ``months`` months follow.
    Empty periods are listed with a null mean.
    """
    if months < 1:
        raise ValueError("months must be at least 1")
    p = prices(spark, root)
    first = p.groupBy("symbol").agg(F.trunc(F.min("date"), "month").alias("_start"))
    q = p.join(first, "symbol").withColumn(
        "period", F.ceil(months_between_starts(F.col("date"), F.col("_start")) / F.lit(months)).cast("int"))
    agg = q.groupBy("symbol", "period").agg(F.count("*").alias("n_rows"), F.avg("adj_close").alias("mean_adj_close"))
    span = agg.groupBy("symbol").agg(F.max("period").alias("_last")).join(first, "symbol")
    spine = span.select("symbol", "_start", F.explode(F.sequence(F.lit(0), F.col("_last"))).alias("period"))
    out = spine.join(agg, ["symbol", "period"], "left").select(
        "symbol", F.last_day(F.add_months("_start", F.col("period") * months)).alias("period_end"), "period",
        F.coalesce("n_rows", F.lit(0).cast("bigint")).alias("n_rows"), "mean_adj_close")
    w = Window.partitionBy("symbol").orderBy("period")
    out = out.withColumn("pct_change", F.try_divide(F.col("mean_adj_close"), F.lag("mean_adj_close").over(w)) - 1)
    return out.select("symbol", "period_end", "n_rows", "mean_adj_close", "pct_change")


def cumulative_return_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean of the growth of one unit invested at each series' start."""
    r = with_returns(prices(spark, root))
    return r.groupBy("symbol", F.last_day("date").alias("month_end")).agg(F.avg("cum_return").alias("mean_cum_return"))


def aligned_close_series(spark: SparkSession, root: str, symbols: list[str] | None = None,
                         start: str = "2015-01-01", end: str = "2019-12-31") -> DataFrame:
    """Adjusted closes of ``symbols`` on the dates in [start, end] that every one of them has."""
    wanted = sorted(set(symbols or ["ABMM", "ABMN"]))
    if not wanted:
        raise ValueError("symbols must not be empty")
    p = prices(spark, root).where(F.col("symbol").isin(wanted) & F.col("date").between(F.lit(start).cast("date"),
                                                                                       F.lit(end).cast("date")))
    full = p.groupBy("date").agg(F.count_distinct("symbol").alias("_k")).where(F.col("_k") == len(wanted))
    return p.join(full.select("date"), "date", "left_semi").select("date", "symbol", "adj_close")


def return_histogram(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    """Per symbol, an equal-width histogram of unfilled daily returns."""
    w = TS.series_window(KEYS, ORDER)
    r = prices(spark, root).select("symbol", (F.try_divide(F.col("adj_close"), F.lag("adj_close").over(w)) - 1).alias("r"))
    return profile.histogram(r, "r", bins, keys=["symbol"])


def drop_repeated_prices(spark: SparkSession, root: str) -> DataFrame:
    """Rows where close, adjusted close or volume changed from the previous day (or a series starts)."""
    p = prices(spark, root)
    kept = TS.changed_rows(p, KEYS, ORDER, ["close", "adj_close", "volume"])
    return kept.select("symbol", "date", "close", "adj_close", "volume")


def price_jump_flags(spark: SparkSession, root: str, threshold: float = 0.1) -> DataFrame:
    """Days whose relative change of the carried-forward adjusted close exceeds ``threshold``."""
    r = with_returns(prices(spark, root))
    return r.where(F.abs("pct_change") > threshold).select(
        "symbol", "date", F.col("_prev_px").alias("prev_adj_close"), F.col("_px").alias("adj_close"), "pct_change")


_RET_CTE = """
WITH a AS (SELECT *, LAST_VALUE(adj_close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS px FROM prices),
b AS (SELECT *, LAG(px) OVER (PARTITION BY symbol ORDER BY date) AS prev_px FROM a),
r AS (SELECT *, CASE WHEN prev_px IS NULL OR px IS NULL THEN 0.0 ELSE px / prev_px - 1 END AS pct_change FROM b)
"""

PRICE_ANALYSIS_JOB_SQL = _RET_CTE + """
SELECT symbol, date, pct_change, ln(1 + pct_change) AS log_return,
  exp(SUM(ln(1 + pct_change)) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS cum_return,
  CASE WHEN COUNT(adj_close) OVER w40 = 40 THEN AVG(adj_close) OVER w40 END AS ma_40,
  CASE WHEN COUNT(adj_close) OVER w252 = 252 THEN AVG(adj_close) OVER w252 END AS ma_252,
  CASE WHEN COUNT(*) OVER w75 = 75 THEN STDDEV_SAMP(pct_change) OVER w75 * sqrt(75) END AS vol_75
FROM r
WINDOW w40 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 39 PRECEDING AND CURRENT ROW),
       w252 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW),
       w75 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 74 PRECEDING AND CURRENT ROW)
"""

PRICE_JUMP_FLAGS_SQL = _RET_CTE + """
SELECT symbol, date, prev_px AS prev_adj_close, px AS adj_close, pct_change FROM r WHERE abs(pct_change) > 0.1
"""

DROP_REPEATED_PRICES_SQL = """
SELECT symbol, date, close, adj_close, volume FROM (
  SELECT *, ROW_NUMBER() OVER w AS rn, LAG(close) OVER w AS pc, LAG(adj_close) OVER w AS pa, LAG(volume) OVER w AS pv
  FROM prices WINDOW w AS (PARTITION BY symbol ORDER BY date))
WHERE rn = 1 OR COALESCE(close <> pc, true) OR COALESCE(adj_close <> pa, true) OR COALESCE(volume <> pv, true)
"""

_CROSS_CTE = """
WITH a AS (SELECT symbol, date, close, adj_close,
    AVG(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS short_mavg,
    AVG(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS long_mavg,
    ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY date) AS i FROM prices),
b AS (SELECT *, CAST(CASE WHEN i > 30 AND short_mavg > long_mavg THEN 1 ELSE 0 END AS INTEGER) AS signal FROM a),
c AS (SELECT *, CAST(signal - COALESCE(LAG(signal) OVER (PARTITION BY symbol ORDER BY date), signal) AS INTEGER) AS position FROM b),
d AS (SELECT *, 50.0 * signal * adj_close AS holdings,
    CASE WHEN MAX(CASE WHEN adj_close IS NULL THEN 1 ELSE 0 END) OVER run = 0
         THEN 50000.0 - SUM(50.0 * position * adj_close) OVER run END AS cash
  FROM c WINDOW run AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
e AS (SELECT *, cash + holdings AS total FROM d),
f AS (SELECT *, total / LAG(total) OVER (PARTITION BY symbol ORDER BY date) - 1 AS returns FROM e)
"""

CROSSOVER_BACKTEST_SQL = _CROSS_CTE + """
SELECT symbol, date, short_mavg, long_mavg, signal, position, holdings, cash, total, returns FROM f
"""

TRADE_EVENTS_SQL = _CROSS_CTE + """
SELECT symbol, date, CASE WHEN position = 1 THEN 'buy' ELSE 'sell' END AS action, adj_close, short_mavg, long_mavg
FROM f WHERE position <> 0
"""

SHARPE_RATIO_SQL = _CROSS_CTE + """
SELECT symbol, COUNT(returns) AS n_returns, AVG(returns) AS mean_return, STDDEV_SAMP(returns) AS std_return,
  CASE WHEN STDDEV_SAMP(returns) <> 0 THEN sqrt(252) * AVG(returns) / STDDEV_SAMP(returns) END AS sharpe
FROM f GROUP BY symbol
"""

MONTHLY_LAST_CLOSE_SQL = """
WITH a AS (SELECT *, last_day(date) AS me FROM prices),
b AS (SELECT *, CASE dayofweek(me) WHEN 6 THEN me - 1 WHEN 0 THEN me - 2 ELSE me END AS lw FROM a),
c AS (SELECT *, last_day(CAST(date_trunc('month', date) + INTERVAL 1 MONTH AS DATE)) AS nme FROM b),
d AS (SELECT *, CASE WHEN date > lw THEN CASE dayofweek(nme) WHEN 6 THEN nme - 1 WHEN 0 THEN nme - 2 ELSE nme END
                ELSE lw END AS month_end FROM c),
m AS (SELECT symbol, CAST(month_end AS DATE) AS month_end, arg_max(adj_close, date) AS last_adj_close FROM d GROUP BY 1, 2)
SELECT symbol, month_end, last_adj_close,
       last_adj_close / LAG(last_adj_close) OVER (PARTITION BY symbol ORDER BY month_end) - 1 AS pct_change
FROM m
"""

CUMULATIVE_RETURN_MONTHLY_SQL = _RET_CTE + """, k AS (SELECT *, exp(SUM(ln(1 + pct_change)) OVER (PARTITION BY symbol ORDER BY date
     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS cum_return FROM r)
SELECT symbol, last_day(date) AS month_end, AVG(cum_return) AS mean_cum_return FROM k GROUP BY 1, 2
"""

ALIGNED_CLOSE_SERIES_SQL = """
WITH p AS (SELECT * FROM prices WHERE symbol IN ('ABMM', 'ABMN') AND date BETWEEN DATE '2015-01-01' AND DATE '2019-12-31'),
d AS (SELECT date FROM p GROUP BY date HAVING COUNT(DISTINCT symbol) = 2)
SELECT date, symbol, adj_close FROM p WHERE date IN (SELECT date FROM d)
"""

PERIOD_MEAN_CLOSE_SQL = """
WITH f AS (SELECT symbol, date_trunc('month', MIN(date)) AS s FROM prices GROUP BY symbol),
q AS (SELECT p.symbol, p.adj_close, CAST(ceil(((year(p.date) - year(f.s)) * 12 + month(p.date) - month(f.s)) / 4.0) AS INTEGER) AS period
      FROM prices p JOIN f USING (symbol)),
a AS (SELECT symbol, period, COUNT(*) AS n_rows, AVG(adj_close) AS mean_adj_close FROM q GROUP BY 1, 2),
sp AS (SELECT f.symbol, f.s, g.period FROM f JOIN (SELECT symbol, MAX(period) AS mx FROM a GROUP BY symbol) m USING (symbol),
       range(0, m.mx + 1) g(period)),
o AS (SELECT sp.symbol, last_day(CAST(sp.s + to_months(CAST(sp.period * 4 AS INTEGER)) AS DATE)) AS period_end, sp.period,
             CAST(COALESCE(a.n_rows, 0) AS BIGINT) AS n_rows, a.mean_adj_close
      FROM sp LEFT JOIN a ON a.symbol = sp.symbol AND a.period = sp.period)
SELECT symbol, period_end, n_rows, mean_adj_close,
       mean_adj_close / LAG(mean_adj_close) OVER (PARTITION BY symbol ORDER BY period) - 1 AS pct_change
FROM o
"""
