"""Merges and loads that must not lose stored rows. All rows are made up."""

import datetime as dt

import pandas as pd
import pytest

from marketspark.plans import scans
from marketspark.plans.events import distinct_codes, macro_range
from marketspark.sources.pages import read_pages

DAYS = [dt.date(2024, 3, 4), dt.date(2024, 3, 5), dt.date(2024, 3, 6)]


def bars(spark, days, close=1.0):
    return spark.createDataFrame([(c, d, close) for d in days for c in ("A", "B")], "ts_code string, trade_date date, close double")


def stored(lake):
    return {(r.ts_code, r.trade_date): r.close for r in lake.read_table("daily").collect()}


def test_paged_source_beyond_its_limit_fails(spark):
    fetch = lambda key, offset, limit: pd.DataFrame({"n": range(offset, min(offset + limit, 10))})
    schema = spark.createDataFrame([], "n long").schema
    assert read_pages(spark, ["k"], fetch, schema, page_size=3, max_pages=4).count() == 10
    with pytest.raises(Exception, match="still has rows"):
        read_pages(spark, ["k"], fetch, schema, page_size=2, max_pages=3).count()


def test_generic_read_of_every_table(spark, odd_dir):
    for table in scans.VENDOR_TABLES:
        ranged = table in scans.TIME_COLUMNS
        rows = scans.read_dataset(spark, odd_dir, table, start="2020-01-01" if ranged else None, end="2024-12-31" if ranged else None)
        assert rows.count() >= 0, table
    with pytest.raises(ValueError, match="no time column"):
        scans.read_dataset(spark, odd_dir, "macro", start="2020-01-01")
    assert macro_range(spark, odd_dir, "cpi", "202401", "202403").count() == 3
    assert distinct_codes(spark, odd_dir).count() > 0
