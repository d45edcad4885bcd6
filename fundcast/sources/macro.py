"""Monthly macro observations as one clean, typed panel.

Raw rows come from CSV loads of several regions and series: two date formats,
NaN values, exact repeats and later revisions.  The panel keeps one row per
(region_id, series_key, period_date): the latest load wins.

The panel is hash-partitioned by (region_id, series_key) before its rows are
compared.  Hardly any row is a repeat, so picking the latest within an input
file first would only sort that whole file in one task's memory.  Later steps work
per series, which that partitioning suits.  The number of partitions grows with
the rows, as each task sorts its own in memory; adaptive query execution would
join them by their compressed bytes, a small part of what their rows take.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.functions.dates import parse_period

#: Observations of one task, roughly.
ROWS_PER_TASK = 200_000
SERIES_KEYS = ["region_id", "series_key"]
TARGET = "CPI_YOY_PCT"
REGRESSORS = {
    "food": "FOOD_PRICE_INDEX",
    "brent": "BRENT_USD_PER_BBL",
    "fx": "FX_USD_TO_LCY",
    "rate": "POLICY_RATE_PCT",
}


def clean_panel(raw: DataFrame) -> DataFrame:
    """One row per (region_id, series_key, period_date) with the latest ``loaded_at``.

    Ties on ``loaded_at`` go to the larger non-NULL value.  Undated rows drop
    out; NaN becomes NULL.
    """
    tasks = max(int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions")), raw.count() // ROWS_PER_TASK + 1)
    typed = raw.select(
        "region_id", "series_key", parse_period("period").alias("period_date"),
        F.when(~F.isnan("value"), F.col("value")).alias("value"), "loaded_at",
    ).filter(F.col("period_date").isNotNull()).repartition(tasks, *SERIES_KEYS)
    pick = F.max(F.struct("loaded_at", F.col("value").isNotNull().alias("_has"), "value")).alias("_w")
    return typed.groupBy("region_id", "series_key", "period_date").agg(pick).select(
        "region_id", "series_key", "period_date", F.col("_w.value").alias("value"), F.col("_w.loaded_at").alias("loaded_at"))
