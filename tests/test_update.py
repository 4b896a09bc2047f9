"""The nightly update over made-up vendor tables of three sessions."""

import datetime as dt

import pytest

from marketspark.plans import update
from marketspark.sources.lake import Lake
from marketspark.sources.schemas import RAW

DAYS = ("20241226", "20241227", "20241230")


def vendor(spark, root, bar_days, amend=0.0):
    """Vendor tables with one code per market and bars on ``bar_days`` only."""
    at = dt.datetime(2025, 1, 1)

    def save(name, rows):
        schema = RAW.get(name, "ts_code string, trade_date string, suspend_type string")
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{root}/{name}.parquet")

    price = 10.0 + amend
    save("daily", [("1.SH", d, *[price] * 5, 0.0, 0.0, 1.0, 1.0, at) for d in bar_days])
    save("adj_factor", [("1.SH", d, 2.0) for d in bar_days])
    save("moneyflow", [("1.SH", d, "x") for d in bar_days[:1]])
    save("suspend_d", [("2.SH", DAYS[0], "S")] * 2)
    save("us_daily", [("AAA", d, *[price] * 5, 0.0, 1.0, 1.0) for d in bar_days])
    save("us_basic", [("AAA", "a", "a", "NYSE", None, None)])
    save("trade_cal", [("SSE", d, "1", None) for d in DAYS] + [("SSE", "20241228", "", None)])
    save("us_tradecal", [(d, 1, None) for d in DAYS])
    return str(root)


def run(spark, source, lake, today="2024-12-30"):
    rows = update.update_market_lake(spark, source, lake.root, "2024-12-26", today).collect()
    return {(r.dataset, f"{r.trade_date:%Y%m%d}"): (r.status, r.row_count) for r in rows}


@pytest.mark.parametrize("name", update.FEEDS)
def test_history_dealt_by_month_is_the_same_and_shuffled_once(spark, odd_dir, tmp_path, name):
    load = lambda **how: update.vendor_rows(spark, odd_dir, name, "1990-01-01", "2024-11-30", **how)
    dealt, lake = load(dealt=True), Lake(spark, str(tmp_path / "lake"))
    assert dealt._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    lake.write_by_month(dealt, name, dealt=True)
    rows = lambda df: sorted(map(repr, df.collect()))
    assert rows(lake.read_table(name)) == rows(load())
