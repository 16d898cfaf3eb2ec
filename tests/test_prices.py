import numpy as np
import pandas as pd

from sparkwright.plans import prices as PR
from tests.oracle import assert_same, duck

CASES = [
    (PR.price_analysis_job, PR.PRICE_ANALYSIS_JOB_SQL, 7),
    (PR.price_jump_flags, PR.PRICE_JUMP_FLAGS_SQL, 9),
    (PR.drop_repeated_prices, PR.DROP_REPEATED_PRICES_SQL, 9),
    (PR.crossover_backtest, PR.CROSSOVER_BACKTEST_SQL, 8),
    (PR.trade_events, PR.TRADE_EVENTS_SQL, 9),
    (PR.sharpe_ratio, PR.SHARPE_RATIO_SQL, 7),
    (PR.monthly_last_close, PR.MONTHLY_LAST_CLOSE_SQL, 9),
    (PR.cumulative_return_monthly, PR.CUMULATIVE_RETURN_MONTHLY_SQL, 7),
    (PR.aligned_close_series, PR.ALIGNED_CLOSE_SERIES_SQL, 9),
    (PR.period_mean_close, PR.PERIOD_MEAN_CLOSE_SQL, 9),
]


def test_prices_match_sql(spark, small, odd):
    for root in (small, odd):
        con = duck(root)
        for fn, sql, digits in CASES:
            try:
                assert_same(fn(spark, root), con, sql, digits)
            except AssertionError as e:
                raise AssertionError(f"{fn.__name__} on {root}: {e}") from None


def test_against_pandas_rolling(spark, small):
    pdf = pd.read_parquet(f"{small}/prices.parquet").sort_values(["symbol", "date"])
    got = PR.price_analysis_job(spark, small).toPandas().sort_values(["symbol", "date"])
    for sym, g in pdf.groupby("symbol"):
        mine = got[got.symbol == sym]
        px = g.adj_close.ffill()
        pct = (px / px.shift(1) - 1).fillna(0.0)
        np.testing.assert_allclose(mine["pct_change"].values, pct.values, rtol=1e-9, atol=1e-12)
        ma = g.adj_close.rolling(40).mean()
        np.testing.assert_allclose(mine.ma_40.values, ma.values, rtol=1e-9, equal_nan=True)
        vol = pct.rolling(75).std() * np.sqrt(75)
        np.testing.assert_allclose(mine.vol_75.values, vol.values, rtol=1e-7, equal_nan=True)
        np.testing.assert_allclose(mine.cum_return.values, (1 + pct).cumprod().values, rtol=1e-9)


def test_trade_events_alternate(spark, small):
    ev = PR.trade_events(spark, small).orderBy("symbol", "date").collect()
    last = {}
    for r in ev:
        expect = "sell" if last.get(r.symbol) == "buy" else "buy"
        assert r.action == expect
        last[r.symbol] = r.action


def test_return_histogram_counts(spark, small):
    h = PR.return_histogram(spark, small).groupBy("symbol").agg({"n": "sum", "bin": "count"}).collect()
    pdf = pd.read_parquet(f"{small}/prices.parquet").sort_values(["symbol", "date"])
    for r in h:
        g = pdf[pdf.symbol == r.symbol]
        n = (g.adj_close / g.adj_close.shift(1) - 1).notna().sum()
        assert r["sum(n)"] == n and r["count(bin)"] == 50
