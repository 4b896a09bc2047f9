"""Scans, generic reads, watermarks, footprint, date normalisation and the quality report."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketspark.plans import scans as S
from tests.oracle import assert_same_rows

CASES = [
    (S.scan_trade_dates, S.SCAN_TRADE_DATES_SQL, False),
    (S.scan_report_periods, S.SCAN_REPORT_PERIODS_SQL, False),
    (S.query_dataset, S.QUERY_DATASET_SQL, True),
    (S.last_n_sessions, S.LAST_N_SESSIONS_SQL, False),
    (S.latest_date_per_code, S.LATEST_DATE_PER_CODE_SQL, False),
    (S.normalize_dates, S.NORMALIZE_DATES_SQL, False),
    (S.validate_lake, S.VALIDATE_LAKE_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_scan_matches_sql(spark, data_dir, which, job, sql, ordered):
    root = f"{data_dir}/{which}"
    assert_same_rows(job(spark, root), sql, root, ordered=ordered)


def test_unknown_column_is_an_error(spark, odd_dir):
    with pytest.raises(ValueError):
        S.read_dataset(spark, odd_dir, "daily", columns=("ts_code", "no_such_column"))


def test_code_history_reads_one_bucket(spark, odd_dir, lake_root):
    got = S.scan_code_history(spark, odd_dir, "900100.SH", lake_root)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(code_bucket" in plan
    days = [r["trade_date"] for r in got.collect()]
    raw = spark.read.parquet(f"{odd_dir}/adj_factor.parquet").where(F.col("ts_code") == "900100.SH")
    assert days == sorted(days) and len(days) == raw.select("trade_date").distinct().count()


def test_sql_over_views_binds_parameters(spark, odd_dir):
    rows = S.sql_over_views(spark, odd_dir).collect()
    assert rows and all(r["ts_code"] == "900100.SH" for r in rows)
    assert all(dt.date(2024, 1, 1) <= r["trade_date"] <= dt.date(2024, 3, 31) for r in rows)
    # A hostile value stays a value.
    none = S.sql_over_views(spark, odd_dir, args={"code": "x' OR '1'='1", "start": dt.date(2000, 1, 1), "end": dt.date(2030, 1, 1)})
    assert none.count() == 0


@pytest.mark.parametrize("statistics", ["true", "false"])
def test_footprint_lists_every_table(spark, odd_dir, tmp_path, statistics):
    # Without statistics in the files, the keys are read from the column instead.
    level = {"true": "ROWGROUP", "false": "NONE"}[statistics]
    for table in S.VENDOR_TABLES:
        if level == "ROWGROUP":
            rows = spark.read.parquet(f"{odd_dir}/{table}.parquet")
            rows.repartition(2).write.parquet(f"{tmp_path}/{table}.parquet")
            rows.limit(0).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{table}.parquet")
        else:
            (tmp_path / f"{table}.parquet").mkdir()
            pq.write_table(pq.read_table(f"{odd_dir}/{table}.parquet"), f"{tmp_path}/{table}.parquet/a.parquet", write_statistics=False)
    found = {r.dataset: r for r in S.lake_footprint(spark, str(tmp_path)).collect()}
    assert set(found) == set(S.VENDOR_TABLES) and len(found) == 16
    for table, row in found.items():
        rows = spark.read.parquet(f"{odd_dir}/{table}.parquet")
        assert row.n_files == (3 if level == "ROWGROUP" else 1) and row.bytes > 0
        key = S._RANGED.get(table)
        assert (row.min_key, row.max_key) == (tuple(rows.agg(F.min(key), F.max(key)).first()) if key else (None, None)), table
        assert row.n_codes == (rows.select("ts_code").where("ts_code is not null").distinct().count() if table in S.MASTERS else None)


def test_listing_dates(spark, odd_dir):
    valid = [r[0] for r in spark.read.parquet(f"{odd_dir}/us_basic.parquet").select("list_date").collect() if r[0] and r[0].strip()]
    assert S.earliest_listing(spark, odd_dir).first()[0] == dt.datetime.strptime(min(valid).strip(), "%Y%m%d").date()


def test_period_range_reaches_the_scan_and_keeps_padded_dates(spark, odd_dir, tmp_path):
    plan = S.scan_report_periods(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(end_date,20220101)" in plan
    raw = spark.read.parquet(f"{odd_dir}/income.parquet")
    raw.withColumn("end_date", F.concat(F.lit(" "), "end_date", F.lit(" "))).write.parquet(f"{tmp_path}/income.parquet")
    assert S.scan_report_periods(spark, str(tmp_path)).count() == S.scan_report_periods(spark, odd_dir).count() > 0
