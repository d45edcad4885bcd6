"""Exported files: a later run replaces only the years that it covers."""

from __future__ import annotations

from pathlib import Path

from fundcast.plans import market

from helpers import assert_same_rows


def test_a_rerun_leaves_other_years_alone(spark, small_dir, scratch):
    # The same bars, a year earlier, stand for what an earlier run had.
    spark.read.parquet(f"{small_dir}/instrument_master.parquet").write.parquet(f"{scratch}/early/instrument_master.parquet")
    spark.read.parquet(f"{small_dir}/price_candles.parquet").selectExpr(
        "* EXCEPT (candle_ts)", "candle_ts - INTERVAL 1 YEAR AS candle_ts").write.parquet(f"{scratch}/early/price_candles.parquet")
    earlier = market.export_index_returns(spark, f"{scratch}/early", f"{scratch}/csv").count()

    def files():
        return {p.parent.name: p.name for p in Path(scratch, "csv").glob("year=*/*.csv")}

    before = files()
    both = market.export_index_returns(spark, small_dir, f"{scratch}/csv").toPandas()
    expected = market.index_daily_returns(spark, small_dir).toPandas()
    years = {f"year={d.year}" for d in expected["trade_date"]}
    assert before and not years & set(before)
    assert {y: files()[y] for y in before} == before and set(files()) == years | set(before)
    new = both[both["year"].map(lambda y: f"year={y}" in years)]
    assert len(both) == len(new) + earlier
    assert_same_rows(new.drop(columns="year"), expected, ["instrument_token", "trade_date"])
