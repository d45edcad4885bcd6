"""Table profiles against counts DuckDB computes over the same files."""

from __future__ import annotations

from fundcast.plans.profile import INPUT_TABLES, profile_tables

from helpers import duckdb_query


def test_profile_counts_match(spark, odd_dir):
    got = profile_tables(spark, odd_dir).toPandas()
    assert set(got["table_name"]) == set(INPUT_TABLES)
    assert not got.duplicated(["table_name", "column_name"]).any()
    for rec in got.itertuples():
        col = f'"{rec.column_name}"'
        exp = duckdb_query(odd_dir, f"SELECT count(*) AS n, count(*) - count({col}) AS nulls, "
                                    f"count(DISTINCT {col}) AS d FROM {rec.table_name}").iloc[0]
        assert (rec.rows, rec.nulls, rec.distinct_values) == (exp.n, exp.nulls, exp.d), rec


def test_profile_types_are_spark_short_names(spark, small_dir):
    got = profile_tables(spark, small_dir).toPandas().set_index(["table_name", "column_name"])["data_type"]
    assert got[("commodity_prices", "open")] == "struct<gold_fut:double,silver_fut:double,crude_fut:double>"
    assert got[("scheme_catalog", "scheme_code")] == "bigint"
