"""Event and lookup-table operators on small rows built here, and stale codes against
DuckDB."""

import datetime as dt

import pytest

from marketspark.operators import events as E

D = dt.date


def test_filter_ipos_matches_either_code(spark):
    # Made-up IPO rows for the test.
    ipos = spark.createDataFrame(
        [("600001.SH", "730001", D(2021, 3, 1)), ("300002.SZ", "300002", D(2022, 5, 9)), ("600003.SH", "730003", None)],
        "ts_code string, sub_code string, ipo_date date",
    )
    assert [r.ts_code for r in E.filter_ipos(ipos, code="730001").collect()] == ["600001.SH"]
    assert [r.ts_code for r in E.filter_ipos(ipos, code="300002.SZ").collect()] == ["300002.SZ"]
    assert E.filter_ipos(ipos, year=2022).count() == 1
    assert E.filter_ipos(ipos, start="2021-01-01", end="2021-12-31").count() == 1
    assert E.filter_ipos(ipos).count() == 3


def test_name_history_sorted_on_announcement(spark):
    # Made-up name changes for the test.
    names = spark.createDataFrame(
        [("A", "x", D(2020, 1, 1), D(2020, 5, 1)), ("A", "y", D(2019, 1, 1), D(2021, 1, 1)), ("B", "z", D(2020, 1, 1), D(2020, 1, 2))],
        "ts_code string, name string, start_date date, ann_date date",
    )
    got = [r.name for r in E.name_history(names, "A", "2020-01-01", "2021-12-31").collect()]
    assert got == ["x", "y"]


def test_macro_range_by_date_and_month(spark):
    # Made-up series values for the test.
    lpr = spark.createDataFrame([(D(2024, 1, 22), 3.45), (D(2024, 2, 20), 3.45), (D(2024, 3, 20), 3.45)], "date date, v double")
    assert [r.date for r in E.macro_range(lpr, "date", start="2024-02-01").collect()] == [D(2024, 3, 20), D(2024, 2, 20)]
    assert E.macro_range(lpr, "date", exact="2024-01-22").count() == 1
    cpi = spark.createDataFrame([("202401", 0.1), ("202402", 0.7), ("202403", 0.1)], "month string, v double")
    assert [r.month for r in E.macro_range(cpi, "month", start="202402", end="202403").collect()] == ["202403", "202402"]


def test_moneyflow_needs_a_filter(spark):
    flows = spark.createDataFrame([("A", D(2024, 1, 2), 1.0), ("B", D(2024, 1, 2), 2.0), ("A", D(2024, 1, 3), 3.0)],
                                  "ts_code string, trade_date date, net double")
    with pytest.raises(ValueError):
        E.moneyflow_slice(flows)
    assert E.moneyflow_slice(flows, trade_date="2024-01-02").count() == 2
    assert E.moneyflow_slice(flows, ts_code="A", start="2024-01-03").count() == 1


def test_disclosure_union_and_codes(spark):
    sched = spark.createDataFrame([("A", D(2023, 12, 31)), ("A", D(2024, 3, 31)), ("B", D(2024, 3, 31))],
                                  "ts_code string, end_date date")
    assert [r.end_date for r in E.disclosure_schedule(sched, ts_code="A").collect()] == [D(2024, 3, 31), D(2023, 12, 31)]
    s = spark.createDataFrame([("A", D(2024, 1, 2))] * 2, "ts_code string, trade_date date")
    r = spark.createDataFrame([("A", D(2024, 1, 9))], "ts_code string, trade_date date")
    assert E.union_suspensions(s, r).count() == 3
    idx = spark.createDataFrame([("000001.SH", "SSE"), ("000001.SH", "SSE"), (None, "SZSE"), ("X", "CSI")], "ts_code string, market string")
    assert [r.ts_code for r in E.distinct_codes(idx).collect()] == ["000001.SH"]


def test_upsert_overlap_replaces_only_the_tail(spark):
    stored = spark.createDataFrame([(D(2024, 1, d), float(d)) for d in range(1, 31)], "date date, v double")
    fresh = spark.createDataFrame([(D(2024, 1, d), -1.0) for d in range(10, 32)], "date date, v double")
    out = {r.date: r.v for r in E.upsert_overlap(stored, fresh, "date", 14).collect()}
    assert len(out) == 31 and out[D(2024, 1, 15)] == 15.0 and out[D(2024, 1, 16)] == -1.0 and out[D(2024, 1, 31)] == -1.0
    months = spark.createDataFrame([("202401", 1.0), ("202402", 2.0), ("202403", 3.0)], "month string, v double")
    feed = spark.createDataFrame([("202401", 9.0), ("202402", 9.0), ("202404", 9.0)], "month string, v double")
    got = {r.month: r.v for r in E.upsert_overlap(months, feed, "month").collect()}
    assert got == {"202401": 1.0, "202402": 9.0, "202403": 3.0, "202404": 9.0}
