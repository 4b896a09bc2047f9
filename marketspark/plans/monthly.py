"""Monthly research on all securities, later delisted ones included: the table that return
models are trained on, and a backtest of momentum."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketspark.functions.dates import parse_optional_yyyymmdd
from marketspark.functions.numeric import nan_to_null_all
from marketspark.operators.bars import clean_daily, split_on_date
from marketspark.plans.adjusted import CLEAN_BARS_AND_FACTORS_SQL
from marketspark.session import resolve_lake
from marketspark.sources.lake import Lake, cut_lineage
from marketspark.sources.vendor import read_vendor

#: Ten groups by the growth of months 12 to 2 before each month, and their return in it.
BACKTEST_MOMENTUM_SQL = "WITH" + CLEAN_BARS_AND_FACTORS_SQL + """,
g AS (SELECT ts_code, date_trunc('month', trade_date)::DATE AS month, product(close / pre_close) AS growth
      FROM bars WHERE close > 0 AND pre_close > 0 GROUP BY ALL),
m AS (SELECT DISTINCT month FROM g),
s AS (SELECT m.month, p.ts_code, round(product(p.growth) FILTER (p.month < m.month - INTERVAL 1 MONTH), 10) AS signal
      FROM m JOIN g p ON p.month < m.month AND p.month >= m.month - INTERVAL 12 MONTH GROUP BY ALL HAVING count(*) = 12),
r AS (SELECT month, ts_code, row_number() OVER (PARTITION BY month ORDER BY signal, ts_code) - 1 AS place, count(*) OVER (PARTITION BY month) AS n FROM s),
t AS (SELECT r.month, (10 * place // n + 1)::INT AS "group", count(*) AS n_codes, avg(coalesce(growth - 1, 0)) AS mean_return
      FROM r LEFT JOIN g USING (ts_code, month) GROUP BY ALL)
SELECT *, product(1 + mean_return) OVER (PARTITION BY "group" ORDER BY month) AS wealth FROM t"""

#: Per code and month: price, trading, money-flow and income figures known at its last bar. NaN
#: money flows are found as text, since DuckDB takes Parquet statistics, which skip NaN, to rule them out.
RESEARCH_PANEL_SQL = "WITH" + CLEAN_BARS_AND_FACTORS_SQL + """,
b AS (SELECT ts_code, date_trunc('month', trade_date)::DATE AS month, max(trade_date) AS as_of, sum(amount) AS amount,
             count(close / nullif(pre_close, 0)) = count(*) AS complete, product(close / nullif(pre_close, 0)) AS growth,
             stddev_samp(close / nullif(pre_close, 0) - 1) AS volatility FROM bars GROUP BY 1, 2),
f AS (SELECT ts_code, try_strptime(trade_date, '%Y%m%d')::DATE AS day, nullif(net_mf_amount::VARCHAR, 'nan')::DOUBLE AS net
      FROM (SELECT DISTINCT * FROM moneyflow) WHERE regexp_full_match(trade_date, '[0-9]{8}')),
n AS (SELECT b.ts_code, b.month, sum(net) AS net_flow FROM b JOIN f ON f.ts_code = b.ts_code AND day BETWEEN month AND as_of GROUP BY ALL),
i AS (SELECT ts_code, try_strptime(end_date, '%Y%m%d') AS end_date, try_strptime(ann_date, '%Y%m%d') AS ann_date, update_flag,
             CASE WHEN isnan(n_income) THEN NULL ELSE n_income END AS n_income FROM income),
k AS (SELECT b.ts_code, b.month, i.n_income FROM b JOIN i ON i.ts_code = b.ts_code AND i.ann_date < as_of AND i.end_date IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY b.ts_code, b.month ORDER BY end_date DESC, ann_date DESC, update_flag DESC NULLS LAST, n_income DESC NULLS LAST) = 1)
SELECT b.ts_code, b.month, b.as_of, CASE WHEN b.complete THEN b.growth END AS growth, CASE WHEN b.complete THEN b.volatility END AS volatility,
       b.amount, net_flow, n_income, CASE WHEN x.complete THEN x.growth END AS next_growth
FROM b LEFT JOIN n USING (ts_code, month) LEFT JOIN k USING (ts_code, month)
LEFT JOIN b x ON x.ts_code = b.ts_code AND x.month = b.month + INTERVAL 1 MONTH"""


def _month(date: str) -> Column:
    return F.trunc(date, "month")


def _month_number(month: str) -> Column:
    """Months counted through, so that neighbours differ by one."""
    return F.year(month) * 12 + F.month(month)


def backtest_momentum(spark: SparkSession, source_root: str, groups: int = 10, months: int = 12) -> DataFrame:
    """Mean return per month of ``groups`` equal groups of codes, from the weakest past growth to
    the strongest, and what holding a group since the start has grown to (``wealth``).

    Past growth covers the ``months`` before a month but for the last one; codes need a bar in
    each of them. A code without a bar in the month itself returns 0 and stays in its group, so
    the groups depend on nothing later than the month before."""
    bars, _ = clean_daily(read_vendor(spark, source_root, "daily"))
    bars = bars.where("close > 0 and pre_close > 0")
    growth = bars.groupBy("ts_code", _month("trade_date").alias("last")).agg(F.product(F.col("close") / F.col("pre_close")).alias("growth"))
    growth = cut_lineage(growth.withColumn("n", _month_number("last")))
    by_code = Window.partitionBy("ts_code").orderBy("n")
    held = growth.select(
        "ts_code", F.add_months("last", 1).alias("month"),
        F.count("*").over(by_code.rangeBetween(1 - months, 0)).alias("seen"),
        F.round(F.product("growth").over(by_code.rangeBetween(1 - months, -1)), 10).alias("signal"),
        F.when(F.lead("n").over(by_code) == F.col("n") + 1, F.lead("growth").over(by_code) - 1).otherwise(0.0).alias("return"),
    ).where(F.col("seen") == months)
    held = held.join(F.broadcast(growth.select(F.col("last").alias("month")).distinct()), "month", "left_semi")
    in_month = Window.partitionBy("month")
    place, total = F.row_number().over(in_month.orderBy("signal", "ts_code")) - 1, F.count("*").over(in_month)
    grouped = held.select("month", "return", (F.floor(place * groups / total) + 1).cast("int").alias("group"))
    means = grouped.groupBy("month", "group").agg(F.count("*").alias("n_codes"), F.avg("return").alias("mean_return"))
    return means.withColumn("wealth", F.product(1 + F.col("mean_return")).over(Window.partitionBy("group").orderBy("month")))


def build_research_panel(spark: SparkSession, source_root: str, lake_root: str | None = None) -> DataFrame:
    """One row per code and month with a bar, stored by year as the table ``research_panel``.

    Every figure but ``next_growth``, the value to predict, was known on the month's last bar
    day (``as_of``): money flows count up to that day, and income comes from the newest report
    period announced before it."""
    lake = Lake(spark, resolve_lake(spark, lake_root, "panel"))
    bars, _ = clean_daily(read_vendor(spark, source_root, "daily"))
    ratio = F.try_divide("close", "pre_close")
    complete = lambda figure: F.when(F.count(ratio) == F.count("*"), figure)
    panel = bars.groupBy("ts_code", _month("trade_date").alias("month")).agg(
        F.max("trade_date").alias("as_of"), complete(F.product(ratio)).alias("growth"),
        complete(F.stddev_samp(ratio - 1)).alias("volatility"), F.sum("amount").alias("amount"),
    )
    panel = cut_lineage(panel)
    months = panel.select("ts_code", "month", "as_of")

    flows, _ = split_on_date(nan_to_null_all(read_vendor(spark, source_root, "moneyflow")).distinct(), "trade_date")
    flows = flows.select("ts_code", _month("trade_date").alias("month"), "trade_date", "net_mf_amount")
    flows = flows.join(months, ["ts_code", "month"]).where("trade_date <= as_of").groupBy("ts_code", "month").agg(F.sum("net_mf_amount").alias("net_flow"))

    # Reports and months of a code share one time line; each month takes the greatest report before it.
    income = nan_to_null_all(read_vendor(spark, source_root, "income"))
    period, announced = parse_optional_yyyymmdd("end_date"), parse_optional_yyyymmdd("ann_date")
    report = F.struct(period.alias("end_date"), announced.alias("ann_date"), "update_flag", "n_income")
    reports = income.where(period.isNotNull() & announced.isNotNull()).select("ts_code", announced.alias("as_of"), report.alias("report"))
    earlier = Window.partitionBy("ts_code").orderBy(F.unix_date("as_of")).rangeBetween(Window.unboundedPreceding, -1)
    line = months.unionByName(reports, allowMissingColumns=True).withColumn("known", F.max("report").over(earlier))
    known = line.where("month is not null").select("ts_code", "month", F.col("known.n_income").alias("n_income"))

    by_code, number = Window.partitionBy("ts_code").orderBy("month"), _month_number("month")
    following = F.when(F.lead(number).over(by_code) == number + 1, F.lead("growth").over(by_code))
    rows = panel.withColumn("next_growth", following).join(flows, ["ts_code", "month"], "left").join(known, ["ts_code", "month"], "left")
    lake.replace_partitions(rows.withColumn("year", F.year("month")), "research_panel", ("year",))
    columns = ["ts_code", "month", "as_of", "growth", "volatility", "amount", "net_flow", "n_income", "next_growth"]
    return lake.read("research_panel").select(*columns)
