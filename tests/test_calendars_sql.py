"""Calendar jobs against DuckDB on the full and the odd tables."""

import pytest

from marketspark.plans import calendars as C
from tests.oracle import assert_same_rows

CASES = [
    (C.trading_days, C.TRADING_DAYS_SQL),
    (C.flag_trading_day, C.FLAG_TRADING_DAY_SQL),
    (C.prev_trading_day, C.PREV_TRADING_DAY_SQL),
    (C.next_trading_day, C.NEXT_TRADING_DAY_SQL),
    (C.effective_trading_day, C.EFFECTIVE_TRADING_DAY_SQL),
    (C.week_ends, C.WEEK_ENDS_SQL),
    (C.month_ends, C.MONTH_ENDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_calendar_job_matches_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_refresh_calendars(spark, sf001, lake_root):
    out = C.refresh_calendars(spark, sf001, lake_root)
    assert_same_rows(out, C.CALENDAR_SNAPSHOT_SQL, sf001)
    assert out.where("is_open IS NULL").count() == 0
