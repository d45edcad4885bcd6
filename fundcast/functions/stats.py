"""Vectorised (Arrow-batched) p-value functions for Spark columns.

Spark SQL has no error function or incomplete beta/gamma, so these three are
pandas UDFs.  They run once per result row (a test statistic per series), not
per input row, so they stay off the hot path.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundcast.kernels import distributions as D


def _to_series(values, index) -> pd.Series:
    out = pd.Series(values, index=index, dtype="float64")
    return out.where(out.notna(), None)


@F.pandas_udf(T.DoubleType())
def _t_two_sided(t: pd.Series, df: pd.Series) -> pd.Series:
    return _to_series(D.student_t_two_sided_v(t.astype("float64").to_numpy(), df.astype("float64").to_numpy()), t.index)


@F.pandas_udf(T.DoubleType())
def _chi2_sf(q: pd.Series, k: pd.Series) -> pd.Series:
    return _to_series(D.chi2_sf_v(q.astype("float64").to_numpy(), k.astype("float64").to_numpy()), q.index)


@F.pandas_udf(T.DoubleType())
def _normal_cdf(z: pd.Series) -> pd.Series:
    return _to_series(D.normal_cdf_v(z.astype("float64").to_numpy()), z.index)


def t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided Student-t p-value; NULL when either input is NULL."""
    return F.when(t.isNotNull() & df.isNotNull(), _t_two_sided(t.cast("double"), df.cast("double")))


def chi2_upper_p(q: Column, k: Column) -> Column:
    """Upper-tail chi-squared probability; NULL when either input is NULL."""
    return F.when(q.isNotNull() & k.isNotNull(), _chi2_sf(q.cast("double"), k.cast("double")))


def normal_cdf(z: Column) -> Column:
    return F.when(z.isNotNull(), _normal_cdf(z.cast("double")))
