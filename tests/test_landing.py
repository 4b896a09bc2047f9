"""Landing, merge, replacement and admission jobs against DuckDB, plus their laws."""

import datetime as dt

import pytest

from marketspark.operators import bars as bar_ops
from marketspark.sources.lake import Lake


def test_newest_delivery_picks_whole_rows_on_both_plans(spark):
    t = dt.datetime(2024, 1, 5, 12, 0)
    rows = [
        ("A", "20240102", 10.0, 100.0, t, "x"),
        ("A", "20240102", 10.5, None, t + dt.timedelta(hours=1), None),
        ("A", "20240102", 10.5, None, t + dt.timedelta(hours=1), None),
        ("A", "20240103", None, 7.0, t, "y"),
        ("B", "20240102", 9.0, float("nan"), t - dt.timedelta(days=3), "z"),
        ("B", "20240102", 8.0, 5.0, t - dt.timedelta(days=4), "w"),
    ]
    df = spark.createDataFrame(rows, "ts_code string, trade_date string, close double, vol double, fetched_at timestamp, note string")
    fixed = bar_ops.newest_delivery(df.drop("note"))
    assert "SortAggregate" not in fixed._jdf.queryExecution().executedPlan().toString()
    by_struct = bar_ops.newest_delivery(df).drop("note")
    want = {
        ("A", "20240102"): (10.5, None, t + dt.timedelta(hours=1)),
        ("A", "20240103"): (None, 7.0, t),
        ("B", "20240102"): (9.0, float("nan"), t - dt.timedelta(days=3)),
    }
    for got in (fixed, by_struct):
        rows_ = {(r.ts_code, r.trade_date): (r.close, r.vol, r.fetched_at) for r in got.collect()}
        assert rows_.keys() == want.keys()
        for k, (c, v, f) in want.items():
            gc, gv, gf = rows_[k]
            assert gc == c and gf == f
            assert (gv is None and v is None) or (gv != gv and v != v) or gv == v


def test_touched_partitions_prune_the_scan(spark, lake_root):
    lake = Lake(spark, lake_root)
    rows = [("A", dt.date(2024, m, 3), float(m)) for m in (1, 2, 3)] + [("B", dt.date(2023, 12, 4), 1.0)]
    lake.write_by_month(spark.createDataFrame(rows, "ts_code string, trade_date date, close double"), "bars")
    touched = spark.createDataFrame([(2024, 2), (2023, 12)], "year int, month int")
    got = lake.read_touched("bars", touched)
    assert sorted((r.ts_code, r.month) for r in got.collect()) == [("A", 2), ("B", 12)]
    scan = [line for line in got._jdf.queryExecution().executedPlan().toString().split("\n") if "PartitionFilters" in line]
    assert scan and "(month" in scan[0] and "(year" in scan[0]
    assert lake.read_touched("bars", touched.where("year = 1999")).count() == 0
