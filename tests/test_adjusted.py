"""Adjusted prices against DuckDB and a small case with a known answer."""

import datetime as dt

from pyspark.sql import functions as F

from marketspark.operators.adjust import adjusted_prices
from marketspark.plans.adjusted import (
    ADJUSTED_DAILY_SQL,
    ADJUSTED_IN_RANGE_SQL,
    RECONCILE_ADJUSTED_SQL,
    reconcile_adjusted,
    adjusted_prices_in_range,
    build_adjusted_daily,
)
from tests.oracle import assert_same_rows


def test_build_adjusted_daily_matches_sql(spark, sf001, lake_root):
    out = build_adjusted_daily(spark, sf001, lake_root)
    assert_same_rows(out, ADJUSTED_DAILY_SQL, sf001)
    assert spark.table("v_daily_adj").count() == out.count()


def test_adjusted_in_range_matches_sql(spark, odd_dir):
    assert_same_rows(adjusted_prices_in_range(spark, odd_dir), ADJUSTED_IN_RANGE_SQL, odd_dir)


def test_falling_factor_anchor(spark):
    days = [dt.date(2024, 1, d) for d in (2, 3, 4, 5)]
    bars = spark.createDataFrame(
        [("A", d, c, c, c, c, c, 0.0, 0.0, 1.0, 1.0) for d, c in zip(days, [10.0, 5.0, 6.0, 8.0])],
        "ts_code string, trade_date date, open double, high double, low double, close double, pre_close double,"
        " change double, pct_chg double, vol double, amount double",
    )
    factors = spark.createDataFrame(
        [("A", days[0], 1.0), ("A", days[1], 2.0), ("A", days[3], 1.5), ("A", dt.date(2024, 1, 9), 9.0)],
        "ts_code string, trade_date date, adj_factor double",
    )
    rows = adjusted_prices(bars, factors).orderBy("trade_date").select("qfq_close", "hfq_close").collect()
    assert [tuple(r) for r in rows] == [(5.0, 10.0), (5.0, 10.0), (None, None), (6.0, 12.0)]
    first_day = adjusted_prices(bars.where(F.col("trade_date") == days[0]), factors)
    assert first_day.first()["qfq_close"] == 10.0


def test_reconcile_matches_sql_and_finds_falling_factors(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        assert_same_rows(reconcile_adjusted(spark, root), RECONCILE_ADJUSTED_SQL, root)
    assert reconcile_adjusted(spark, sf001).where("status = 'mismatch'").count() > 0


def test_range_reaches_both_scans_and_aggregates_by_hash(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = adjusted_prices_in_range(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert len(scans) >= 2
    for scan in scans:
        pushed = scan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
        assert "GreaterThanOrEqual(trade_date,20240101)" in pushed and "LessThanOrEqual(trade_date,20240630)" in pushed
    assert "SortAggregate" not in plan
