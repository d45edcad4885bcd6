"""Return arithmetic as Column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TRADING_DAYS = 252


def simple_return(price: Column, previous: Column) -> Column:
    """``price / previous - 1``; NULL when either is NULL or ``previous`` is 0."""
    return F.try_divide(price, F.nullif(previous, F.lit(0.0))) - F.lit(1.0)


def log_return(ret: Column) -> Column:
    """``ln(1 + r)``; NULL for a total loss (r = -1), where the log is undefined."""
    return F.when(ret > F.lit(-1.0), F.log1p(ret))


def annualised_return(mean_log_return: Column, periods: int = TRADING_DAYS) -> Column:
    """Compound a mean daily log return over ``periods`` days: ``exp(periods * m) - 1``."""
    return F.expm1(F.lit(float(periods)) * mean_log_return)


def annualised_volatility(daily_std: Column, periods: int = TRADING_DAYS) -> Column:
    return daily_std * F.lit(math.sqrt(periods))
