"""Fund risk and portfolio jobs: falls and loss tails of every scheme, least-risk portfolios and their backtest.

A portfolio holds the best schemes of each type by Sharpe ratio.  Measuring and
ranking all schemes are aggregations over the whole universe; only the daily
returns of the few schemes chosen, one year of them, meet in one task, where the
weights are solved.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundcast.functions.returns import log_return
from fundcast.kernels.portfolio import least_variance_weights
from fundcast.operators.aggregates import annual_measures
from fundcast.operators.windows import series_window
from fundcast.plans.funds import daily_returns, nav_history, scheme_master
from fundcast.plans.market import index_returns_lazy
from fundcast.runtime import run_dir, write_table
from fundcast.sources.nav_payloads import flatten_nav_payloads
from fundcast.sources.tables import read_table

RISK_FREE_RATE = 0.06
SCHEMES_PER_TYPE = 5
MIN_RETURNS = 200
BENCHMARK = "MKT 50"


# --------------------------------------------------------------------------- transforms

def deepest_falls(history: DataFrame) -> DataFrame:
    """Per scheme: the deepest fall of its NAV from an earlier peak, with the dates of peak, trough and recovery.

    Every date at a new or equal high starts an episode, so a fall lies within
    one episode and the next one begins with its recovery.
    """
    order = series_window(["scheme_code"], "nav_date")
    high = history.where("nav IS NOT NULL").select("scheme_code", "nav_date", "nav", F.max("nav").over(order).alias("high"))
    fall = F.col("nav") / F.col("high") - 1
    episodes = high.withColumn("episode", F.count_if(F.col("nav") == F.col("high")).over(order)).groupBy("scheme_code", "episode").agg(
        F.min(F.struct(fall.alias("fall"), F.col("nav_date").alias("date"))).alias("trough"), F.min("nav_date").alias("peak_date"))
    ended = episodes.withColumn("recovery_date", F.lead("peak_date").over(series_window(["scheme_code"], "episode")))
    worst = ended.groupBy("scheme_code").agg(F.min(F.struct("trough", "peak_date", "recovery_date")).alias("w"))
    fell = F.col("w.trough.fall") < 0
    return worst.select("scheme_code", F.when(fell, F.col("w.trough.fall")).otherwise(0.0).alias("max_drawdown"),
                        F.when(fell, F.col("w.peak_date")).alias("peak_date"), F.when(fell, F.col("w.trough.date")).alias("trough_date"),
                        F.when(fell, F.col("w.recovery_date")).alias("recovery_date"))


def loss_tails(returns: DataFrame, one_in: int = 20) -> DataFrame:
    """Per scheme: the return that only one day in ``one_in`` falls short of, and the mean return of those days."""
    each = Window.partitionBy("scheme_code")
    ranked = returns.select("scheme_code", "simple_return", F.row_number().over(each.orderBy("simple_return")).alias("rank"),
                            F.count("*").over(each).alias("n"))
    worst = ranked.where((F.col("rank") - 1) * one_in < F.col("n"))
    return worst.groupBy("scheme_code").agg(F.max("simple_return").alias("var_95"), F.avg("simple_return").alias("es_95"))


def scheme_types(master: DataFrame) -> DataFrame:
    """The type of every scheme that has one."""
    return master.where("scheme_type IS NOT NULL").groupBy("scheme_code").agg(F.min("scheme_type").alias("scheme_type"))


def best_schemes(returns: DataFrame, types: DataFrame) -> DataFrame:
    """Per ``period``: the schemes of each type with the greatest Sharpe ratio, and their annualised measures."""
    measured = returns.groupBy("period", "scheme_code").agg(*annual_measures("log_return", "simple_return"))
    sharpe = (F.col("annual_return") - RISK_FREE_RATE) / F.col("annual_volatility")
    rated = measured.where((F.col("n_returns") >= MIN_RETURNS) & (F.col("annual_volatility") > 0)).withColumn("sharpe", sharpe)
    order = Window.partitionBy("period", "scheme_type").orderBy(F.desc("sharpe"), "scheme_code")
    return rated.join(types, "scheme_code").withColumn("place", F.row_number().over(order)).where(
        F.col("place") <= SCHEMES_PER_TYPE).drop("place")


def shared_dates(returns: DataFrame, chosen: DataFrame) -> DataFrame:
    """The returns of each period's ``chosen`` schemes on the dates on which all of them have one."""
    held = returns.join(chosen.select("period", "scheme_code"), ["period", "scheme_code"])
    schemes = chosen.groupBy("period").agg(F.count("*").alias("schemes"))
    dates = held.groupBy("period", "nav_date").agg(F.count("*").alias("present")).join(schemes, "period").where("present = schemes")
    return held.join(dates.select("period", "nav_date"), ["period", "nav_date"])


def least_risk_weights(shared: DataFrame) -> DataFrame:
    """Per ``period``: the weight of every scheme in the portfolio of least variance; no rows with fewer than two dates."""
    def solve(group: pd.DataFrame) -> pd.DataFrame:
        table = group.pivot(index="nav_date", columns="scheme_code", values="simple_return")
        if len(table) < 2:
            return pd.DataFrame({"period": [], "scheme_code": [], "weight": []})
        weights = least_variance_weights(np.atleast_2d(np.cov(table.to_numpy(), rowvar=False)))
        return pd.DataFrame({"period": group["period"].iloc[0], "scheme_code": table.columns, "weight": weights})

    return shared.select("period", "nav_date", "scheme_code", "simple_return").groupBy("period").applyInPandas(
        solve, "period int, scheme_code long, weight double")


def performance(ret: str, prefix: str = "annual") -> list[Column]:
    """Annualised ``<prefix>_return`` and ``<prefix>_volatility`` of the simple returns ``ret``, whose logarithms are in ``<ret>_log``."""
    _, gain, risk = annual_measures(f"{ret}_log", ret)
    return [gain.alias(f"{prefix}_return"), risk.alias(f"{prefix}_volatility")]


# --------------------------------------------------------------------------- jobs

def _master_and_history(spark: SparkSession, data_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    master = write_table(scheme_master(read_table(spark, data_dir, "scheme_catalog"), read_table(spark, data_dir, "broker_funds")),
                         f"{out}/scheme_master")
    fetches = read_table(spark, data_dir, "nav_fetches").join(master.select("scheme_code").distinct(), "scheme_code", "left_semi")
    return master, write_table(nav_history(master, flatten_nav_payloads(fetches)).select("scheme_code", "nav_date", "nav"),
                               f"{out}/nav_history")


def fund_downside_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deepest fall of every scheme with its dates, one-day value at risk and expected shortfall."""
    out = run_dir(spark, "downside_risk")
    _, history = _master_and_history(spark, data_dir, out)
    risk = deepest_falls(history).join(loss_tails(daily_returns(history)), "scheme_code", "left")
    return write_table(risk, f"{out}/risk")


def efficient_fund_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best schemes of each type over the last year, weighted for least risk.

    A report beside the portfolio table sets the portfolio against the benchmark
    index over the same dates.
    """
    out = run_dir(spark, "efficient_portfolio")
    master, history = _master_and_history(spark, data_dir, out)
    returns = write_table(daily_returns(history), f"{out}/returns")
    last = returns.agg(F.max("nav_date").alias("last"))
    recent = returns.join(last, F.datediff("last", "nav_date") < 365).withColumn("period", F.lit(0))
    chosen = write_table(best_schemes(recent, scheme_types(master)), f"{out}/chosen")
    shared = write_table(shared_dates(recent, chosen), f"{out}/shared")
    portfolio = write_table(chosen.join(least_risk_weights(shared).drop("period"), "scheme_code", "left").select(
        "scheme_code", "scheme_type", "n_returns", "annual_return", "annual_volatility", "sharpe", "weight"), f"{out}/portfolio")
    daily = shared.join(portfolio.select("scheme_code", "weight"), "scheme_code").groupBy("nav_date").agg(
        F.sum(F.col("weight") * F.col("simple_return")).alias("ret"))
    index = index_returns_lazy(spark, data_dir, [BENCHMARK]).select(F.col("trade_date").alias("nav_date"), F.col("pct_change").alias("ret"))
    both = daily.withColumn("held", F.lit("portfolio")).unionByName(
        index.join(daily.select("nav_date"), "nav_date", "left_semi").withColumn("held", F.lit(BENCHMARK)))
    report = both.withColumn("ret_log", log_return(F.col("ret"))).groupBy("held").agg(
        F.count("ret").alias("n_days"), *performance("ret"))
    write_table(report.withColumn("sharpe", F.try_divide(F.col("annual_return") - RISK_FREE_RATE, "annual_volatility")), f"{out}/report")
    return portfolio


def fund_portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's least-risk portfolio held through the next year, next to equal weights of the same schemes."""
    out = run_dir(spark, "portfolio_backtest")
    master, history = _master_and_history(spark, data_dir, out)
    returns = write_table(daily_returns(history).withColumn("period", F.col("year").cast("int")), f"{out}/returns")
    chosen = write_table(best_schemes(returns, scheme_types(master)), f"{out}/chosen")
    weights = write_table(least_risk_weights(shared_dates(returns, chosen)), f"{out}/weights")
    schemes = weights.groupBy("period").agg(F.count("*").alias("schemes"))
    held = weights.join(schemes, "period").withColumn("period", F.col("period") + 1)
    daily = returns.join(held, ["period", "scheme_code"]).groupBy("period", "schemes", "nav_date").agg(
        F.sum(F.col("weight") * F.col("simple_return")).alias("own"), (F.sum("simple_return") / F.col("schemes")).alias("equal"))
    logged = daily.withColumns({"own_log": log_return(F.col("own")), "equal_log": log_return(F.col("equal"))})
    return logged.groupBy(F.col("period").alias("year"), "schemes").agg(
        F.count("*").alias("n_days"), *performance("own"), *performance("equal", "equal")).select(
        "year", "schemes", "n_days", "annual_return", "annual_volatility", "equal_return", "equal_volatility")
