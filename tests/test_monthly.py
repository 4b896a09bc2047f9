"""Monthly research tables and the migration of day files. Rows are made up unless read from
the test data."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketspark.plans import migration, monthly
from marketspark.sources.lake import Lake
from marketspark.sources.schemas import RAW
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_jobs_match_sql(spark, data_dir, folder, lake_root):
    root = f"{data_dir}/{folder}"
    assert_same_rows(monthly.build_research_panel(spark, root, lake_root), monthly.RESEARCH_PANEL_SQL, root)
    assert any(name.startswith("year=") for name in os.listdir(f"{lake_root}/research_panel"))
    assert_same_rows(monthly.backtest_momentum(spark, root), monthly.BACKTEST_MOMENTUM_SQL, root)


def write_bars(spark, root, rows):
    """One bar per code and month with the given growth."""
    bars = [(code, f"{y}{m:02d}15", growth, 1.0, dt.datetime(2024, 1, 1)) for code, y, m, growth in rows]
    table = spark.createDataFrame(bars, "ts_code string, trade_date string, close double, pre_close double, fetched_at timestamp")
    table.select(*[F.col(f.name) if f.name in table.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in RAW["daily"].fields]).write.parquet(f"{root}/daily.parquet")


def test_momentum_groups_on_small_rows(spark, tmp_path):
    year = [(2020, m) for m in range(1, 13)]
    rows = [("UP", y, m, 1.1) for y, m in year] + [("DOWN", y, m, 0.9) for y, m in year] + [("YOUNG", y, m, 2.0) for y, m in year[1:]]
    # DOWN has no bar in January, so it returns nothing there and is not ranked in February.
    write_bars(spark, tmp_path, [*rows, ("UP", 2021, 1, 1.5), ("YOUNG", 2021, 1, 1.0), ("YOUNG", 2021, 2, 3.0)])
    found = [(r.month, r.group, r.n_codes, round(r.mean_return, 9), round(r.wealth, 9)) for r in monthly.backtest_momentum(spark, str(tmp_path)).orderBy("month", "group").collect()]
    january, february = dt.date(2021, 1, 1), dt.date(2021, 2, 1)
    assert found == [(january, 1, 1, 0.0, 1.0), (january, 6, 1, 0.5, 1.5), (february, 1, 1, 0.0, 1.0), (february, 6, 1, 2.0, 4.5)]


def test_digests_see_every_difference(spark):
    schema = "month string, a int, b int, c double"
    rows = [("m", 1, None, float("nan")), ("m", 2, 3, 0.5), ("m", 2, 3, 0.5)]
    digest = lambda rows: migration.month_digests(spark.createDataFrame(rows, schema), ["a", "b", "c"]).first()
    assert digest(rows) == digest(rows[::-1])
    for other in ([("m", None, 1, float("nan")), *rows[1:]], [rows[0], rows[0], rows[1]], [("m", 1, None, None), *rows[1:]]):
        assert digest(other).digest != digest(rows).digest


def test_day_files_arrive_and_a_broken_month_fails(spark, odd_dir, tmp_path, monkeypatch):
    old, lake_root = f"{tmp_path}/old", f"{tmp_path}/lake"
    rows = spark.read.schema(RAW["adj_factor"]).parquet(f"{odd_dir}/adj_factor.parquet").where("trade_date rlike '^2024(0[1-9]|1[0-2])(0[1-9]|1[0-9]|2[0-8])$'")
    rows.withColumn("day", F.col("trade_date")).repartition("day").write.partitionBy("day").parquet(f"{old}/adj_factor")
    report = lambda: sorted(map(tuple, migration.migrate_day_files(spark, old, lake_root, ["adj_factor"]).collect()))
    first = report()
    assert report() == first and sum(r[3] for r in first) == rows.count() == Lake(spark, lake_root).read_table("adj_factor").count()
    assert sum(r[2] for r in first) == rows.select("trade_date").distinct().count()
    write = Lake.write_by_month
    monkeypatch.setattr(Lake, "write_by_month", lambda lake, df, name, day: write(lake, df.withColumn("adj_factor", F.col("adj_factor") + 1), name, day))
    with pytest.raises(RuntimeError, match="adj_factor 2024-"):
        report()
