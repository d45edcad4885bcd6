"""Profile the input tables: per column its type, row count, NULL count and distinct count.

Each column is profiled by its own small aggregation that reads only that
column from the scan (exact distinct counts combine map-side, keyed by the
column's values), and the per-column rows of the seven tables are unioned
into one result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from fundcast.operators.aggregates import profile_table
from fundcast.sources.tables import table_location

INPUT_TABLES = ["scheme_catalog", "broker_funds", "nav_fetches", "instrument_master", "price_candles",
                "commodity_prices", "macro_observations"]


def profile_tables(spark: SparkSession, data_dir: str, tables: list[str] = INPUT_TABLES) -> DataFrame:
    """Profile of every input table, each read as stored (no declared schema), so types are as landed."""
    parts = [profile_table(spark.read.parquet(table_location(data_dir, t)), t) for t in tables]
    return reduce(DataFrame.unionByName, parts)
