"""Inflation forecasting jobs: ARIMAX per region, boosted trees over all regions, comparison.

Stages (each region is one series; all regions run together):

    macro panel --impute (STL)--> target y; regressors from the regular panel
    aligned wide panel --date split--> ARIMAX training rows --per region--> parameters
    parameters + test regressors --> holdout forecasts; + forecast regressors --> 60-month intervals
    aligned panel --causal features--> fraction split --> pooled GBT (early stopping on a validation slice)
    GBT + future features --recursive, all steps in one pass--> 60-month forecasts
    all three models scored on the same holdout months --> comparison and winner

The imputed panel is written once per job and read back, so the expensive
STL pass is not recomputed by the several branches that use it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundcast.operators import arima as A
from fundcast.operators import boosting as B
from fundcast.operators import periods as Pr
from fundcast.operators.diagnostics import pearson_screen
from fundcast.operators.features import FEATURE_ORDER, REGRESSOR_COLUMNS, feature_array, forecast_features, fraction_split, series_features
from fundcast.plans import macro as M
from fundcast.runtime import run_dir, table_path, write_table
from fundcast.sources.macro import REGRESSORS, SERIES_KEYS

KEYS = ["region_id"]
AUTO_REGRESSORS = ["food", "brent", "fx"]
NAIVE_REGRESSORS = ["rate"]


class Study:
    """Shared, written stages of one run over one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, job: str, cutoff=M.CUTOFF, horizon: int = M.HORIZON):
        self.spark = spark
        self.data_dir = data_dir
        self.out = run_dir(spark, job)
        self.cutoff = cutoff
        self.horizon = horizon
        self._cache: dict[str, DataFrame] = {}

    def _once(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = write_table(build(), table_path(self.out, name))
        return self._cache[name]

    # ---- macro stages
    def panel(self) -> DataFrame:
        return self._once("macro_panel", lambda: M.panel(self.spark, self.data_dir))

    def regular(self) -> DataFrame:
        return Pr.regularize_monthly(self.panel(), SERIES_KEYS)

    def imputed(self) -> DataFrame:
        """The imputed target series; the regressors are used as they are."""
        return self._once("imputed_target", lambda: M.imputed_target(Pr.interpolate_time(self.regular(), SERIES_KEYS)))

    def wide(self) -> DataFrame:
        return self._once("aligned_panel", lambda: M.wide_panel(self.imputed(), self.regular()))

    def split(self) -> DataFrame:
        return M.date_split(self.wide(), self.cutoff)

    def grid(self) -> DataFrame:
        return M.month_grid(self.panel(), self.cutoff, self.horizon)

    def target_verdict(self) -> DataFrame:
        v = M.verdicts(self.imputed())
        return v.select("region_id", "verdict", "d", "trend")

    def screening(self) -> DataFrame:
        """How each regressor relates to the target, per region."""
        return self._once("regressor_screening", lambda: pearson_screen(self.wide(), KEYS, "y", REGRESSOR_COLUMNS))

    # ---- ARIMAX
    def arimax_rows(self) -> DataFrame:
        """The aligned months with the order and trend that each region's model takes."""
        return self.split().join(self.target_verdict(), KEYS, "left").withColumns({
            "d": F.coalesce(F.col("d"), F.lit(0)), "trend": F.coalesce(F.col("trend"), F.lit("n"))})

    def arimax_train(self) -> DataFrame:
        return self.arimax_rows().filter(F.col("split") == "train")

    def arimax_fits(self) -> DataFrame:
        return self._once("arimax_fits", lambda: A.fit_regression_ar1(self.arimax_train(), KEYS, "y", REGRESSOR_COLUMNS))

    def arimax_holdout(self) -> DataFrame:
        split = self.split()
        test = split.filter(F.col("split") == "test")
        hist = split.filter(F.col("split") == "train")
        fc = A.forecast_regression_ar1(self.arimax_fits(), hist, test, KEYS, "y", REGRESSOR_COLUMNS)
        return fc.join(test.select(*KEYS, "period_date", F.col("y").alias("actual")), [*KEYS, "period_date"]).select(
            *KEYS, "period_date", "step", "actual", F.col("mean").alias("forecast"))

    # ---- regressor forecasts
    def naive_long(self) -> DataFrame:
        return M.naive_regressors(self.regular(), self.grid(), self.cutoff)

    def naive_wide(self) -> DataFrame:
        names = F.create_map(*[x for name, key in REGRESSORS.items() for x in (F.lit(key), F.lit(name))])
        long = self.naive_long().withColumn("_k", names[F.col("series_key")])
        wide = long.groupBy(*KEYS, "period_date").agg(*[F.max(F.when(F.col("_k") == c, F.col("value"))).alias(c)
                                                        for c in REGRESSOR_COLUMNS])
        return wide.join(self.grid(), [*KEYS, "period_date"])

    def auto_forecasts(self, names: list[str] = AUTO_REGRESSORS) -> DataFrame:
        keys = [REGRESSORS[n] for n in names]
        filled = Pr.interpolate_time(self.regular(), SERIES_KEYS)
        hist = filled.filter(F.col("series_key").isin(keys) & (F.col("period_date") <= F.lit(self.cutoff)))
        fc = A.auto_arima_forecasts(hist, SERIES_KEYS, self.horizon)
        return fc.join(self.grid(), [*KEYS, "step"]).select(*SERIES_KEYS, "step", "period_date", "forecast", "p", "d", "q",
                                                            "with_constant", "aic")

    def regressor_forecasts(self) -> DataFrame:
        names = F.create_map(*[x for name, key in REGRESSORS.items() for x in (F.lit(key), F.lit(name))])
        auto = self.auto_forecasts().select(*SERIES_KEYS, "period_date", F.col("forecast").alias("value"))
        naive = self.naive_long().filter(F.col("series_key").isin([REGRESSORS[n] for n in NAIVE_REGRESSORS]))
        long = auto.unionByName(naive).withColumn("_k", names[F.col("series_key")])
        wide = long.groupBy(*KEYS, "period_date").agg(*[F.max(F.when(F.col("_k") == c, F.col("value"))).alias(c)
                                                        for c in REGRESSOR_COLUMNS])
        return self.grid().join(wide, [*KEYS, "period_date"], "left").select(*KEYS, "step", "period_date", *REGRESSOR_COLUMNS)

    def arimax_intervals(self, future_x: DataFrame | None = None) -> DataFrame:
        hist = self.split().filter(F.col("split") == "train")
        fut = future_x if future_x is not None else self.naive_wide()
        fc = A.forecast_regression_ar1(self.arimax_fits(), hist, fut.select(*KEYS, "period_date", *REGRESSOR_COLUMNS),
                                       KEYS, "y", REGRESSOR_COLUMNS)
        half = F.lit(1.959964) * F.col("mean_se")
        return fc.select(*KEYS, "period_date", "step", "mean", "mean_se", (F.col("mean") - half).alias("mean_ci_lower"),
                         (F.col("mean") + half).alias("mean_ci_upper"))

    # ---- boosted trees
    def features(self, mode: str = "causal") -> DataFrame:
        return self._once(f"features_{mode}", lambda: forecast_features(self.wide(), KEYS, "period_date", mode))

    def assembled(self) -> DataFrame:
        split = fraction_split(self.features("causal"), KEYS, "period_date", 0.9)
        return split.select(*KEYS, "period_date", feature_array().alias("features"), F.col("y").alias("label"), "split")

    def boost_rows(self) -> DataFrame:
        """The training rows, the last tenth of each region's marked for validation."""
        return self._once("gbt_training_rows", lambda: B.validation_flag(
            self.assembled().filter(F.col("split") == "train"), KEYS, "period_date", 0.1))

    @cached_property
    def boosted(self) -> B.BoostRun:
        return B.fit_trees(self.boost_rows(), [*KEYS, "period_date"], table_path(self.out, "gbt_model"))

    def future_features(self) -> DataFrame:
        hist = self.wide().filter(F.col("period_date") <= F.lit(self.cutoff)).select(*KEYS, "period_date", *REGRESSOR_COLUMNS)
        fut = self.naive_wide().select(*KEYS, "period_date", *REGRESSOR_COLUMNS)
        both = hist.withColumn("_future", F.lit(False)).unionByName(fut.withColumn("_future", F.lit(True)))
        food = series_features("food", KEYS, "period_date")
        cal = {"month": F.month("period_date"), "quarter": F.quarter("period_date"), "year": F.year("period_date")}
        feats = both.select(*KEYS, "period_date", "_future", *REGRESSOR_COLUMNS,
                            *[c.alias(n) for n, c in cal.items()], *[c.alias(n) for n, c in food.items()])
        cols = [c for c in FEATURE_ORDER if not c.startswith("y_")]
        return feats.filter(F.col("_future")).select(*KEYS, "period_date", *[F.col(c) for c in cols])

    def gbt_holdout(self) -> DataFrame:
        test = self.assembled().filter(F.col("split") == "test")
        return B.with_prediction(test, self.boosted.model).select(*KEYS, "period_date", F.col("label").alias("actual"), "prediction")

    def gbt_recursive(self) -> DataFrame:
        hist = self.wide().filter(F.col("period_date") <= F.lit(self.cutoff))
        fut = self.future_features().join(self.grid(), [*KEYS, "period_date"])
        return B.recursive_forecast(self.boosted.model.predict, hist, fut, KEYS)

    # ---- comparison
    def comparison(self) -> DataFrame:
        split = self.split()
        test = split.filter(F.col("split") == "test").select(*KEYS, "period_date", "y")
        arimax = self.arimax_holdout().select(*KEYS, "period_date", F.lit("arimax").alias("model"),
                                              F.col("forecast").alias("prediction"))
        feats = self.features("causal").join(test.select(*KEYS, "period_date"), [*KEYS, "period_date"], "left_semi")
        gbt = B.with_prediction(feats.select(*KEYS, "period_date", feature_array().alias("features")), self.boosted.model)
        gbt = gbt.select(*KEYS, "period_date", F.lit("gbt").alias("model"), "prediction")
        last = split.filter(F.col("split") == "train").groupBy(*KEYS).agg(F.max_by("y", "period_date").alias("prediction"))
        naive = test.join(last, KEYS).select(*KEYS, "period_date", F.lit("naive").alias("model"), "prediction")
        preds = arimax.unionByName(gbt).unionByName(naive).filter(F.col("prediction").isNotNull())
        common = preds.groupBy(*KEYS, "period_date").agg(F.count_distinct("model").alias("_m")).filter(F.col("_m") == 3)
        scored = preds.join(common.select(*KEYS, "period_date"), [*KEYS, "period_date"]).join(test, [*KEYS, "period_date"])
        e = F.col("y") - F.col("prediction")
        per_model = scored.groupBy(*KEYS, "model").agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(e * e)).alias("rmse"),
                                                      F.avg(F.abs(e)).alias("mae"))
        rank = F.when(F.col("model") == "arimax", 0).when(F.col("model") == "gbt", 1).otherwise(2)
        w = Window.partitionBy(*KEYS).orderBy(F.col("rmse").asc_nulls_last(), rank)
        return per_model.withColumn("winner", F.row_number().over(w) == 1)


# --------------------------------------------------------------------------- jobs

def arimax_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir, "arimax_fit")
    return A.parameter_table(s.arimax_fits(), KEYS, REGRESSOR_COLUMNS)


def arimax_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which ARIMAX coefficients of each region differ from zero."""
    return A.coefficient_significance(arimax_fit(spark, data_dir), KEYS)


def arimax_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir, "arimax_summary")
    return A.fit_summary(s.arimax_train(), KEYS, "y", REGRESSOR_COLUMNS)


def arimax_holdout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir, "arimax_holdout").arimax_holdout()


def arimax_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors by forecast step of an ARIMAX model refitted at every holdout month, next to the naive forecast.

    The coefficients fitted at each month and every single forecast are written beside them.
    """
    s = Study(spark, data_dir, "arimax_backtest")
    origins = write_table(A.refit_from_every_origin(s.arimax_rows(), KEYS, "y", REGRESSOR_COLUMNS), table_path(s.out, "origins"))
    forecasts = origins.select(*KEYS, "origin", F.col("last_y").alias("naive"), F.posexplode("ahead").alias("step", "a")).select(
        *KEYS, "origin", (F.col("step") + 1).alias("step"), "a.*", "naive")
    forecasts = write_table(forecasts, table_path(s.out, "forecasts"))
    errors = {name: F.col("actual") - F.col(column) for name, column in (("arimax", "forecast"), ("naive", "naive"))}
    return forecasts.groupBy(*KEYS, "step").agg(F.count("*").alias("n"), *[m for name, e in errors.items() for m in (
        F.sqrt(F.avg(e * e)).alias(f"{name}_rmse"), F.avg(F.abs(e)).alias(f"{name}_mae"))])


def arimax_forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir, "arimax_intervals")
    return write_table(s.arimax_intervals(), table_path(s.out, "arimax_forecast"))


def auto_arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir, "auto_arima").auto_forecasts()


def forecast_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir, "forecast_regressors").regressor_forecasts()


def build_forecast_features(spark: SparkSession, data_dir: str, mode: str = "causal") -> DataFrame:
    return Study(spark, data_dir, "forecast_features").features(mode)


def split_train_test_by_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir, "fraction_split")
    return fraction_split(s.features("causal"), KEYS, "period_date", 0.9).select(*KEYS, "period_date", "split")


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir, "feature_vectors").assembled()


def future_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir, "future_features").future_features()


def gbt_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the boosted trees and report how well they fit the training and the validation rows."""
    s = Study(spark, data_dir, "gbt_fit")
    e = F.col("label") - F.col("prediction")
    return B.with_prediction(s.boost_rows(), s.boosted.model).agg(
        F.lit(s.boosted.best_round).cast("int").alias("rounds"),
        F.sqrt(F.avg(F.when(~F.col("is_valid"), e * e))).alias("train_rmse"),
        F.sqrt(F.avg(F.when(F.col("is_valid"), e * e))).alias("valid_rmse"),
        F.stddev_samp(F.when(~F.col("is_valid"), F.col("label"))).alias("label_std"))


def gbt_best_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation error of the boosted trees after every round trained."""
    run = Study(spark, data_dir, "gbt_best_iteration").boosted
    return spark.createDataFrame([(i, v, i == run.best_round) for i, v in enumerate(run.valid_rmse, 1)],
                                 "round int, valid_rmse double, best boolean")


def gbt_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every feature contributes to the boosted trees, next to the regressors' mean correlation with inflation."""
    s = Study(spark, data_dir, "gbt_importance")
    shares = spark.createDataFrame([(i, f, float(v)) for i, (f, v) in enumerate(zip(FEATURE_ORDER, B.error_removed(s.boosted.model)))],
                                   "place int, feature string, importance double")
    related = s.screening().groupBy(F.col("regressor").alias("feature")).agg(
        F.avg(F.abs("r")).alias("mean_abs_r"))
    # One row per feature, so a window over all of them is small.
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), "place"))
    return shares.withColumn("importance_rank", rank).join(related, "feature", "left").select(
        "feature", "importance", "importance_rank", "mean_abs_r")


def gbt_holdout_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir, "gbt_holdout").gbt_holdout()


def gbt_recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir, "gbt_recursive")
    return write_table(s.gbt_recursive(), table_path(s.out, "gbt_forecast"))


def compare(study: Study) -> DataFrame:
    return write_table(study.comparison(), table_path(study.out, "model_comparison"))


def compare_forecast_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare(Study(spark, data_dir, "compare_models"))


def forecast_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole study: one row per region and forecast month.

    It has both models' forecasts, the model that was best on the holdout
    months, and the regressors that screening found related to inflation
    (significant and not negligible).  The stages are written beside it.
    """
    s = Study(spark, data_dir, "forecast_study")
    related = s.screening().where("band != 'negligible'").groupBy(*KEYS).agg(F.sort_array(F.collect_set("regressor")).alias("related"))
    winner = compare(s).filter("winner").select(*KEYS, F.col("model").alias("holdout_winner"))
    regs = write_table(s.regressor_forecasts(), table_path(s.out, "regressor_forecasts"))
    intervals = s.arimax_intervals(regs).drop("period_date")
    gbt = s.gbt_recursive().select(*KEYS, "step", F.col("prediction").alias("gbt_forecast"))
    out = (s.grid().join(intervals, [*KEYS, "step"], "left").join(gbt, [*KEYS, "step"], "left")
           .join(s.target_verdict(), KEYS, "left").join(winner, KEYS, "left").join(related, KEYS, "left"))
    out = out.select(*KEYS, "step", "period_date", F.col("verdict").alias("target_verdict"), "d", "trend",
                     F.coalesce("related", F.array().cast("array<string>")).alias("related_regressors"),
                     F.col("mean").alias("arimax_forecast"), "mean_ci_lower", "mean_ci_upper", "gbt_forecast", "holdout_winner")
    return write_table(out, table_path(s.out, "study_forecasts"))
