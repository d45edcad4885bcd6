"""Risk reports: what holders earned over fixed periods, what moves a scheme, and how well loss forecasts held.

Holding periods and factor exposures are windows and aggregations over the
whole universe.  Loss forecasts need order statistics of sliding windows, so
each price series, which the calendar bounds, is tested in one grouped call.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundcast.functions.returns import TRADING_DAYS
from fundcast.kernels.value_at_risk import breach_report
from fundcast.operators.windows import spread_by_key
from fundcast.plans.funds import daily_returns, history_by_scheme, nav_history_lazy
from fundcast.plans.market import commodity_daily_returns, index_returns_lazy, stitched_closes_lazy, unpivot_commodity_prices
from fundcast.runtime import run_dir, write_table

HOLDING_YEARS = (1, 3, 5)
#: The factors that explain a scheme's returns, and the index or futures ticker behind each.
FACTORS = {"market": "MKT 50", "bank": "MKT BANK", "gold": "gold_fut", "crude": "crude_fut"}
INDICES = ["MKT 50", "MKT BANK"]
MIN_FACTOR_DAYS = 30


# --------------------------------------------------------------------------- transforms

def holding_returns(history: DataFrame, years: tuple[int, ...] = HOLDING_YEARS) -> DataFrame:
    """Per scheme and holding period: the yearly returns of buying on every date and selling that many years later.

    A sale takes the latest NAV up to its date.  Purchases and sales of a scheme
    are sorted together, so prices meet without a join, and one shuffle serves
    both windows and the aggregation.
    """
    scheme = Window.partitionBy("scheme_code")
    bought = history.where("nav IS NOT NULL").select("scheme_code", "nav_date", "nav", F.max("nav_date").over(scheme).alias("last"))
    sale = lambda y: F.add_months("nav_date", 12 * y)
    periods = F.filter(F.array(*[F.struct(sale(y).alias("at"), F.lit(y).alias("years")) for y in years]), lambda p: p["at"] <= F.col("last"))
    price = F.array(F.struct(F.col("nav_date").alias("at"), F.lit(0).alias("years")))
    events = bought.select("scheme_code", "nav_date", "nav", F.explode(F.concat(price, periods)).alias("e")).select(
        "scheme_code", "nav_date", "nav", "e.*")
    so_far = scheme.orderBy("at", "years").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sold = events.withColumn("sold", F.last(F.when(F.col("years") == 0, F.col("nav")), ignorenulls=True).over(so_far)).where("years > 0")
    earned = sold.withColumn("earned", F.pow(F.col("sold") / F.col("nav"), 1 / F.col("years")) - 1)
    return earned.groupBy("scheme_code", "years").agg(
        F.count("*").alias("purchases"), F.min("earned").alias("worst_return"), F.median("earned").alias("median_return"),
        F.max("earned").alias("best_return"), F.avg((F.col("earned") < 0).cast("int")).alias("loss_share"),
        F.min(F.struct("earned", "nav_date"))["nav_date"].alias("worst_purchase"))


def factor_table(index_returns: DataFrame, commodity_returns: DataFrame) -> DataFrame:
    """One row per date on which every factor has a log return."""
    both = index_returns.select("trade_date", F.col("trading_symbol").alias("series"), "log_return").union(
        commodity_returns.select("trade_date", "ticker", "log_return"))
    return both.groupBy("trade_date").agg(
        *[F.max(F.when(F.col("series") == s, F.col("log_return"))).alias(name) for name, s in FACTORS.items()]).dropna()


def factor_exposure(returns: DataFrame, factors: DataFrame) -> DataFrame:
    """Least-squares exposure of every scheme's log returns to the factors; NULLs where the factors don't determine it.

    Covariances are aggregated before the shuffle; only one small matrix per scheme is left to solve.
    """
    names = ["log_return", *FACTORS]
    dated = returns.where("log_return IS NOT NULL").join(factors, returns["nav_date"] == factors["trade_date"])
    moments = dated.groupBy("scheme_code").agg(
        F.count("*").alias("n_days"), F.array(*[F.avg(a) for a in names]).alias("means"),
        F.array(*[F.covar_pop(a, b) for i, a in enumerate(names) for b in names[i:]]).alias("covariances")).where(
        F.col("n_days") >= MIN_FACTOR_DAYS)
    betas = ", ".join(f"beta_{name} double" for name in FACTORS)
    return moments.mapInPandas(_solve_exposures, f"scheme_code long, n_days long, alpha double, {betas}, "
                                                 "systematic_share double, specific_volatility double")


def _solve_exposures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    size = len(FACTORS) + 1
    upper = np.triu_indices(size)

    def solve(n: int, means: np.ndarray, covariances: np.ndarray) -> list[float]:
        c = np.zeros((size, size))
        c[upper] = covariances
        c = c + np.triu(c, 1).T
        spread = np.sqrt(np.diag(c)[1:])
        if not spread.all() or np.linalg.eigvalsh(c[1:, 1:] / np.outer(spread, spread))[0] < 1e-10:
            return [np.nan] * (size + 2)
        betas = np.linalg.solve(c[1:, 1:] / np.outer(spread, spread), c[1:, 0] / spread) / spread
        unexplained = max(c[0, 0] - betas @ c[1:, 0], 0.0)
        share = 1 - unexplained / c[0, 0] if c[0, 0] > 0 else np.nan
        return [means[0] - betas @ means[1:], *betas, share, np.sqrt(TRADING_DAYS * n * unexplained / (n - size))]

    for batch in batches:
        solved = [solve(*row) for row in zip(batch["n_days"], batch["means"], batch["covariances"])]
        columns = ["alpha", *[f"beta_{name}" for name in FACTORS], "systematic_share", "specific_volatility"]
        yield pd.concat([batch[["scheme_code", "n_days"]], pd.DataFrame(solved, batch.index, columns, dtype="float64")], axis=1)


def loss_forecast_breaches(closes: DataFrame) -> DataFrame:
    """Per series and model: how often returns fell below the value at risk forecast from the days before."""
    usable = closes.where((F.col("close") > 0) & (F.col("close") < float("inf")))

    def report(series: pd.DataFrame) -> pd.DataFrame:
        close = series.sort_values("trade_date")["close"].to_numpy()
        return breach_report(close[1:] / close[:-1] - 1).assign(series=series["series"].iloc[0])[
            ["series", "model", "n_days", "breaches", "mean_breach", "p_value"]]

    return spread_by_key(usable.select("series", "trade_date", "close"), ["series"]).groupBy("series").applyInPandas(
        report, "series string, model string, n_days long, breaches long, mean_breach double, p_value double")


# --------------------------------------------------------------------------- jobs

def fund_holding_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worst, median and best yearly return of holding each scheme for 1, 3 and 5 years, and how often it lost money."""
    return write_table(holding_returns(history_by_scheme(spark, data_dir)), f"{run_dir(spark, 'holding_returns')}/returns")


def fund_factor_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every scheme's risk comes from the equity market, banks, gold and oil, and how much is its own."""
    factors = factor_table(index_returns_lazy(spark, data_dir, INDICES), commodity_daily_returns(spark, data_dir))
    out = run_dir(spark, "factor_risk")
    exposure = factor_exposure(daily_returns(nav_history_lazy(spark, data_dir)), write_table(factors, f"{out}/factors"))
    return write_table(exposure, f"{out}/exposure")


def value_at_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three value-at-risk models tested out of sample on every instrument and futures ticker."""
    instruments = stitched_closes_lazy(spark, data_dir).select(F.col("instrument_token").cast("string").alias("series"), "trade_date", "close")
    futures = unpivot_commodity_prices(spark, data_dir).select("ticker", "trade_date", "close")
    return loss_forecast_breaches(instruments.union(futures))
