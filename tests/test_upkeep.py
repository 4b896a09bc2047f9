"""Tables that are kept up to date in place: event years, per-code histories and adjusted
prices. All rows are made up, but for the comparison with a full build."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketspark.operators.adjust import ADJUSTED_COLUMNS, adjusted_prices
from marketspark.plans import adjusted, event_years, histories
from marketspark.sources.lake import Lake, month_keys

SHARES = "ts_code string, sub_code string, name string, ipo_date string, issue_date string, price double, amount double"
NAMES = "ts_code string, name string, start_date string, end_date string, ann_date string, change_reason string"


def written(root, dataset):
    """Data files of a dataset with the time of their last change."""
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(f"{root}/{dataset}") for f in names if f.endswith(".parquet")}


def event_source(spark, root, shares, names):
    rows = [(c, c[:3], n, d, None, 1.0, 1.0) for c, n, d in shares]
    spark.createDataFrame(rows, SHARES).write.mode("overwrite").parquet(f"{root}/new_share.parquet")
    spark.createDataFrame([(c, n, s, None, a, None) for c, n, s, a in names], NAMES).write.mode("overwrite").parquet(f"{root}/namechange.parquet")
    return str(root)


def events_of(df, dataset):
    return sorted((r.year, r.ts_code, r.name) for r in df.collect() if r.dataset == dataset)


def test_only_open_years_are_replaced(spark, tmp_path, lake_root):
    lake = Lake(spark, lake_root)
    first = event_source(spark, tmp_path / "a", [("1.SH", "a", "20210104"), ("2.SH", "b", "20220104"), ("3.SH", "c", "20230104")], [("1.SH", "old", "20221230", "20230102"), ("1.SH", "x", "20220101", "")])
    found = event_years.refresh_event_years(spark, first, lake_root, "2023-06-30", years_back=2)
    assert events_of(found, "new_share") == [(2022, "2.SH", "b"), (2023, "3.SH", "c")]
    assert events_of(found, "namechange") == [(2022, "1.SH", "x"), (2023, "1.SH", "old")]
    before = written(lake_root, "new_share")

    # 2022 is completed, so its changed answer is not asked for; 2023 is replaced whole.
    second = event_source(spark, tmp_path / "b", [("2.SH", "changed", "20220104"), ("4.SH", "d", "20230105"), ("5.SH", "e", "bad")], [])
    found = event_years.refresh_event_years(spark, second, lake_root, "2023-12-31", years_back=2)
    assert events_of(found, "new_share") == [(2022, "2.SH", "b"), (2023, "4.SH", "d")]
    assert events_of(found, "namechange") == [(2022, "1.SH", "x")]
    after = written(lake_root, "new_share")
    assert {p: t for p, t in after.items() if "year=2022" in p} == {p: t for p, t in before.items() if "year=2022" in p}
    log = lake.read_load_log().where("dataset = 'new_share'").groupBy("partition_key").count().collect()
    assert {r.partition_key: r["count"] for r in log} == {"2022": 1, "2023": 2}


def test_reading_one_year_opens_one_folder(spark, odd_dir, lake_root):
    rows = spark.read.parquet(f"{odd_dir}/new_share.parquet").collect()
    year = max(r.ipo_date for r in rows)[:4]
    one = event_years.scan_year_windows(spark, odd_dir, int(year), lake_root=lake_root)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and f"= {year})]" in plan
    assert {(r.ts_code, f"{r.ipo_date:%Y%m%d}") for r in one.collect()} == {(r.ts_code, r.ipo_date) for r in rows if r.ipo_date[:4] == year}
    assert event_years.scan_year_windows(spark, odd_dir, None, "namechange", lake_root).count() > 0


def test_stale_and_empty_answers_change_nothing(spark, lake_root):
    lake, schema = Lake(spark, lake_root), "ts_code string, trade_date date, close double, fetched_at timestamp"
    day, at = (lambda n: dt.date(2024, 1, n)), (lambda n: dt.datetime(2024, 2, n))
    table = lambda *rows: spark.createDataFrame([(c, day(d), p, at(f)) for c, d, p, f in rows], schema)
    codes = spark.createDataFrame([("A.SH",), ("B.SH",), ("C.SH",), ("D.SH",)], "ts_code string")
    first = histories.extend_histories(lake, "index_daily", codes, table(("A.SH", 2, 1.0, 1), ("B.SH", 2, 1.0, 1), ("C.SH", 2, 1.0, 1)), day(2))
    assert {r.ts_code: r.status for r in first.collect()} == {"A.SH": "completed", "B.SH": "completed", "C.SH": "completed", "D.SH": "skipped"}
    before = written(lake_root, "index_daily")

    answers = table(("A.SH", 2, 5.0, 2), ("A.SH", 4, 6.0, 2), ("B.SH", 2, 9.0, 2), ("B.SH", 3, 9.0, 2))
    for _ in range(2):
        outcomes = {r.ts_code: (r.status, r.error) for r in histories.extend_histories(lake, "index_daily", codes, answers, day(4)).collect()}
        assert outcomes["A.SH"] == ("completed", None) and outcomes["C.SH"] == ("skipped", "empty answer")
        assert outcomes["B.SH"] == ("skipped", "stale answer: ends 20240103 before 20240104")
        stored = {(r.ts_code, r.trade_date.day): r.close for r in lake.read("index_daily").collect()}
        assert stored == {("A.SH", 2): 5.0, ("A.SH", 4): 6.0, ("B.SH", 2): 1.0, ("C.SH", 2): 1.0}
    after = written(lake_root, "index_daily")
    assert {p: t for p, t in after.items() if "A.SH" not in p} == {p: t for p, t in before.items() if "A.SH" not in p}
    assert lake.read_load_log().where("partition_key = 'B.SH' and status = 'skipped' and error like 'stale%'").count() == 2


def stored_lake(spark, odd_dir, lake_root, until):
    lake = Lake(spark, lake_root)
    bars, factors = adjusted.clean_bars_and_factors(spark, odd_dir)
    lake.write_by_month(bars, "daily")
    lake.write_by_month(factors, "adj_factor")
    old = F.col("trade_date") <= F.lit(until).cast("date")
    lake.write_by_month(adjusted_prices(lake.read_table("daily").where(old), lake.read_table("adj_factor").where(old)), "adjusted_daily")
    return lake


def rows_of(df):
    return sorted(map(str, df.select(*ADJUSTED_COLUMNS).collect()))


def test_refreshed_prices_equal_a_full_build(spark, odd_dir, lake_root):
    lake = stored_lake(spark, odd_dir, lake_root, "2024-10-31")
    new = lake.read_table("daily").select("trade_date").where("trade_date > '2024-10-31'")
    returned = adjusted.refresh_adjusted(lake, new)
    full = adjusted_prices(lake.read_table("daily"), lake.read_table("adj_factor"))
    assert rows_of(lake.read_table("adjusted_daily")) == rows_of(full)
    assert 0 < returned.count() < full.count()
    before = written(lake_root, "adjusted_daily")
    assert adjusted.refresh_adjusted(lake, new.limit(0)).count() == 0
    assert written(lake_root, "adjusted_daily") == before


def test_a_lower_factor_and_a_vanished_bar_are_followed(spark, lake_root):
    lake = Lake(spark, lake_root)
    columns = ("open", "high", "low", "close", "pre_close", "change", "pct_chg", "vol", "amount")
    bars = lambda days: spark.createDataFrame([(c, d, *[10.0] * 9) for c, d in days], "ts_code string, trade_date date, " + ", ".join(f"{c} double" for c in columns))
    factors = lambda rows: spark.createDataFrame(rows, "ts_code string, trade_date date, adj_factor double")
    jan, feb, mar = dt.date(2024, 1, 5), dt.date(2024, 2, 5), dt.date(2024, 3, 5)
    held = [("A", jan), ("A", feb), ("B", jan), ("B", feb), ("B", mar)]
    lake.write_by_month(bars(held), "daily")
    lake.write_by_month(factors([("A", jan, 1.0), ("A", feb, 4.0), ("B", jan, 2.0), ("B", mar, 2.0)]), "adj_factor")
    lake.write_by_month(adjusted_prices(lake.read_table("daily"), lake.read_table("adj_factor")), "adjusted_daily")
    untouched = {p: t for p, t in written(lake_root, "adjusted_daily").items() if "month=3" in p}
    lake.write_by_month(bars([("A", feb)]), "daily")
    lake.write_by_month(factors([("A", feb, 2.0)]), "adj_factor")
    changed = spark.createDataFrame([(feb,)], "trade_date date")
    assert {(r.ts_code, r.trade_date) for r in adjusted.refresh_adjusted(lake, changed).collect()} == {("A", jan), ("A", feb)}
    found = {(r.ts_code, r.trade_date): r.qfq_close for r in lake.read_table("adjusted_daily").collect()}
    assert found == {("A", jan): pytest.approx(5.0), ("A", feb): 10.0, ("B", jan): 10.0, ("B", mar): 10.0}
    assert {p: t for p, t in written(lake_root, "adjusted_daily").items() if "month=3" in p} == untouched


def test_stopped_adjustment_keeps_only_what_prices_follow_from(spark, lake_root, monkeypatch):
    lake, day = Lake(spark, lake_root), dt.date(2024, 1, 2)
    bars = spark.createDataFrame([(c, day, *[p] * 5, 0.0, 0.0, 1.0, 1.0) for c, p in (("A", 10.0), ("B", 20.0))],
                                 "ts_code string, trade_date date, open double, high double, low double, close double, pre_close double, change double, pct_chg double, vol double, amount double")
    factors = spark.createDataFrame([("A", day, 2.0), ("B", day, 4.0)], "ts_code string, trade_date date, adj_factor double")
    prices = adjusted_prices(bars, factors)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(Lake, "_overwrite", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            lake.replace_partitions(prices.select("*", *month_keys("trade_date")), "adjusted_daily", ("year", "month"))
    pending = spark.read.option("recursiveFileLookup", "true").parquet(f"{lake_root}/_pending/adjusted_daily")
    assert pending.columns == [*ADJUSTED_COLUMNS[:13], "year", "month"]
    lake.finish_pending("adjusted_daily")
    assert lake.read_table("adjusted_daily").columns == list(ADJUSTED_COLUMNS)
    assert rows_of(lake.read_table("adjusted_daily")) == rows_of(prices)
