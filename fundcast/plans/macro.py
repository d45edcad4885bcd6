"""Macro jobs: clean monthly panel, regular calendar, gap filling, decomposition and tests.

Every series is a (region_id, series_key) pair.  The panel is partitioned by
that key once (in ``clean_panel``); the calendar join, interpolation windows
and per-series kernels reuse the partitioning.  Each series is bounded by its
calendar (about 150 months), so per-series kernels never see unbounded input,
and parallelism grows with the number of regions and series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundcast.operators import decompose as Dc
from fundcast.operators import diagnostics as Dg
from fundcast.operators import periods as Pr
from fundcast.operators import windows as Wn
from fundcast.runtime import run_dir, table_path, write_table
from fundcast.sources.macro import REGRESSORS, SERIES_KEYS, TARGET, clean_panel
from fundcast.sources.tables import read_table

CUTOFF = dt.date(2024, 8, 1)
HORIZON = 60
WIDE_COLUMNS = ["y", *REGRESSORS]


# --------------------------------------------------------------------------- shared stages

def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_panel(read_table(spark, data_dir, "macro_observations"))


def regular(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pr.regularize_monthly(panel(spark, data_dir), SERIES_KEYS)


def filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pr.interpolate_time(regular(spark, data_dir), SERIES_KEYS)


def imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The imputed panel, written, so that every series is decomposed once however often the panel is read."""
    return write_table(Dc.stl_impute(filled(spark, data_dir), SERIES_KEYS), table_path(run_dir(spark, "stl_impute"), "imputed_panel"))


def imputed_target(filled_df: DataFrame) -> DataFrame:
    """The imputed target series alone; the regressors are left out before they would be decomposed."""
    return Dc.stl_impute(filled_df.filter(F.col("series_key") == TARGET), SERIES_KEYS)


def wide_panel(imputed_df: DataFrame, regular_df: DataFrame) -> DataFrame:
    """(region_id, period_date) rows with the imputed target and the four raw regressors, all present."""
    target = imputed_df.filter(F.col("series_key") == TARGET).select("region_id", "period_date", F.lit("y").alias("_k"), "value")
    names = F.create_map(*[x for name, key in REGRESSORS.items() for x in (F.lit(key), F.lit(name))])
    regs = regular_df.filter(F.col("series_key").isin(list(REGRESSORS.values()))).select(
        "region_id", "period_date", names[F.col("series_key")].alias("_k"), "value")
    long = target.unionByName(regs)
    wide = long.groupBy("region_id", "period_date").agg(
        *[F.max(F.when(F.col("_k") == c, F.col("value"))).alias(c) for c in WIDE_COLUMNS])
    cond = F.lit(True)
    for c in WIDE_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return wide.filter(cond)


def aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide_panel(imputed_target(filled(spark, data_dir)), regular(spark, data_dir))


def date_split(wide: DataFrame, cutoff=CUTOFF) -> DataFrame:
    return wide.withColumn("split", F.when(F.col("period_date") <= F.lit(cutoff), F.lit("train")).otherwise(F.lit("test")))


def verdicts(imputed_df: DataFrame) -> DataFrame:
    adf = Dg.adf_test(imputed_df, SERIES_KEYS)
    kpss = Dg.kpss_test(imputed_df, SERIES_KEYS)
    return Dg.stationarity_verdict(adf, kpss, SERIES_KEYS)


def month_grid(panel_df: DataFrame, cutoff=CUTOFF, horizon: int = HORIZON) -> DataFrame:
    target = panel_df.filter(F.col("series_key") == TARGET)
    last = Pr.last_month_start_before(target, ["region_id"], cutoff)
    return Pr.future_months(last, ["region_id"], horizon)


def naive_regressors(regular_df: DataFrame, grid: DataFrame, cutoff=CUTOFF) -> DataFrame:
    """Repeat each regressor's last non-NULL value on or before the cutoff over the region's grid."""
    hist = regular_df.filter(F.col("series_key").isin(list(REGRESSORS.values())) & (F.col("period_date") <= F.lit(cutoff))
                             & F.col("value").isNotNull())
    last = hist.groupBy(*SERIES_KEYS).agg(F.max_by("value", "period_date").alias("value"))
    return last.join(grid.select("region_id", "period_date"), "region_id").select(*SERIES_KEYS, "period_date", "value")


def naive_errors(wide_split: DataFrame) -> DataFrame:
    """RMSE and MAE of repeating the last training target over each region's test months."""
    last = wide_split.filter(F.col("split") == "train").groupBy("region_id").agg(F.max_by("y", "period_date").alias("_pred"))
    test = wide_split.filter(F.col("split") == "test").join(last, "region_id", "left")
    e = F.col("y") - F.col("_pred")
    return test.groupBy("region_id").agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(e * e)).alias("rmse"),
                                         F.avg(F.abs(e)).alias("mae"))


# --------------------------------------------------------------------------- jobs

def load_macro_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_table(panel(spark, data_dir), table_path(run_dir(spark, "macro_panel"), "macro_panel"))


def regularize_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return regular(spark, data_dir)


def interpolate_monthly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return filled(spark, data_dir)


def stl_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dc.stl_decompose(filled(spark, data_dir), SERIES_KEYS)


def stl_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    return imputed(spark, data_dir)


def classical_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dc.classical_decompose(filled(spark, data_dir), SERIES_KEYS)


def seasonal_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dc.seasonal_strength(stl_decompose(spark, data_dir), SERIES_KEYS)


def lag_difference_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = filled(spark, data_dir)
    cols = Wn.lag_columns("value", SERIES_KEYS, "period_date", (1, 2, 3), prefix="lag")
    return df.select(*SERIES_KEYS, "period_date", "value", *[c.alias(n) for n, c in cols.items()]).withColumn(
        "diff1", F.col("value") - F.col("lag1"))


def rolling_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = filled(spark, data_dir)
    means = [Wn.rolling_mean_col("value", SERIES_KEYS, "period_date", n).alias(f"roll_mean_{n}") for n in (3, 6, 12)]
    stds = [Wn.rolling_std_col("value", SERIES_KEYS, "period_date", n).alias(f"roll_std_{n}") for n in (3, 6, 12)]
    return df.select(*SERIES_KEYS, "period_date", *means, *stds)


def expanding_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    df = filled(spark, data_dir)
    return df.select(*SERIES_KEYS, "period_date",
                     Wn.expanding_mean_col("value", SERIES_KEYS, "period_date").alias("expanding_mean"))


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dg.adf_test(imputed(spark, data_dir), SERIES_KEYS)


def kpss_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dg.kpss_test(imputed(spark, data_dir), SERIES_KEYS)


def acf_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dg.acf_table(imputed(spark, data_dir), SERIES_KEYS).drop("_n")


def ljung_box_test(spark: SparkSession, data_dir: str) -> DataFrame:
    comps = stl_decompose(spark, data_dir).filter(F.col("status") == "ok")
    acf = Dg.acf_table(comps, SERIES_KEYS, value="remainder", nlags=24)
    return Dg.ljung_box(acf, SERIES_KEYS, 24)


def canova_hansen_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dg.canova_hansen_test(imputed(spark, data_dir), SERIES_KEYS)


def stationarity_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    return verdicts(imputed(spark, data_dir))


def pearson_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dg.pearson_screen(aligned(spark, data_dir), ["region_id"], "y", list(REGRESSORS))


def regressor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    imp = imputed(spark, data_dir)
    screen = Dg.pearson_screen(wide_panel(imp, regular(spark, data_dir)), ["region_id"], "y", list(REGRESSORS))
    names = F.create_map(*[x for name, key in REGRESSORS.items() for x in (F.lit(name), F.lit(key))])
    ver = verdicts(imp.filter(F.col("series_key").isin(list(REGRESSORS.values()))))
    report = screen.withColumn("series_key", names[F.col("regressor")]).join(ver, ["region_id", "series_key"], "left")
    report = report.select("region_id", "regressor", "n", "r", "p_value", "band", "adf_p_value", "kpss_p_value",
                           "verdict", "d")
    return write_table(report, table_path(run_dir(spark, "regressor_report"), "regressor_report"))


def panel_stationarity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    v = verdicts(imputed(spark, data_dir))
    counts = v.groupBy("series_key", "verdict").agg(F.count(F.lit(1)).alias("regions"))
    total = F.sum("regions").over(Window.partitionBy("series_key"))
    return counts.withColumn("share", F.col("regions") / total)


def future_month_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return month_grid(panel(spark, data_dir))


def align_macro_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return aligned(spark, data_dir).select("region_id", "period_date", *WIDE_COLUMNS)


def split_train_test_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return date_split(aligned(spark, data_dir)).select("region_id", "period_date", "split")


def naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    p = panel(spark, data_dir)
    return naive_regressors(Pr.regularize_monthly(p, SERIES_KEYS), month_grid(p))


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return naive_errors(date_split(aligned(spark, data_dir)))
