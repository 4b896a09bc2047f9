"""Point-in-time tables for research: what was known, and how a security was named, on the
day of each bar; weekly and monthly bars; and gaps in the bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketspark.functions.dates import parse_optional_yyyymmdd, parse_yyyymmdd
from marketspark.functions.numeric import nan_to_null_all
from marketspark.operators import bars as bar_ops
from marketspark.operators import calendars as cal_ops
from marketspark.plans.adjusted import CLEAN_BARS_AND_FACTORS_SQL, clean_bars_and_factors
from marketspark.plans.calendars import CALENDAR_CTE_SQL, load_calendar
from marketspark.session import resolve_lake
from marketspark.sources.lake import Lake, cut_lineage
from marketspark.sources.vendor import read_vendor

#: Every bar day with the name valid on it.
NAMES_PER_BAR_SQL = """
WITH b AS (SELECT DISTINCT ts_code, try_strptime(trade_date, '%Y%m%d')::DATE AS trade_date FROM daily),
n AS (SELECT ts_code, name, try_strptime(start_date, '%Y%m%d')::DATE AS since,
             try_strptime(nullif(end_date, ''), '%Y%m%d')::DATE AS until FROM namechange)
SELECT b.ts_code, b.trade_date, arg_max(n.name, n.since) AS name, max(n.since) AS since
FROM b LEFT JOIN n ON n.ts_code = b.ts_code AND n.since <= b.trade_date AND (n.until IS NULL OR n.until >= b.trade_date)
WHERE b.trade_date IS NOT NULL GROUP BY ALL"""

#: Bars whose previous close disagrees with the factors of both days, or that lack one.
AUDIT_ADJUSTMENTS_SQL = "WITH" + CLEAN_BARS_AND_FACTORS_SQL + """,
j AS (SELECT b.ts_code, b.trade_date, close, pre_close, nullif(adj_factor, 0) AS f
      FROM bars b LEFT JOIN factors USING (ts_code, trade_date) WHERE close IS NOT NULL AND pre_close IS NOT NULL),
p AS (SELECT *, lag(trade_date) OVER w AS previous_date, lag(close) OVER w * lag(f) OVER w / f AS expected
      FROM j WINDOW w AS (PARTITION BY ts_code ORDER BY trade_date))
SELECT ts_code, trade_date, previous_date, CASE WHEN expected IS NULL THEN 'no_factor' ELSE 'mismatch' END AS finding, pre_close, expected
FROM p WHERE previous_date IS NOT NULL AND (expected IS NULL OR abs(pre_close - expected) > 0.015)"""

#: Excess growth of each code around the first session after each report.
STUDY_ANNOUNCEMENTS_SQL = "WITH" + CLEAN_BARS_AND_FACTORS_SQL + "," + CALENDAR_CTE_SQL + """,
s AS (SELECT cal_date, row_number() OVER (ORDER BY cal_date) AS n FROM cal WHERE exchange = 'SSE' AND is_open = 1),
x AS (SELECT ts_code, trade_date, close / pre_close - avg(close / pre_close) OVER (PARTITION BY trade_date) AS excess
      FROM bars WHERE close > 0 AND pre_close > 0),
b AS (SELECT ts_code, n, excess FROM x JOIN s ON s.cal_date = x.trade_date),
e AS (SELECT DISTINCT ts_code, try_strptime(end_date, '%Y%m%d')::DATE AS end_date, try_strptime(actual_date, '%Y%m%d')::DATE AS actual_date FROM disclosure_date),
f AS (SELECT e.*, min(n) AS zero, min(cal_date) AS session_0 FROM e JOIN s ON s.cal_date > e.actual_date WHERE end_date IS NOT NULL GROUP BY ALL)
SELECT f.ts_code, end_date, actual_date, session_0, sum(excess) FILTER (n < zero) AS before, sum(excess) FILTER (n = zero) AS react,
       sum(excess) FILTER (n > zero) AS after, count(excess) AS n_bars
FROM f LEFT JOIN b ON b.ts_code = f.ts_code AND b.n BETWEEN zero - 5 AND zero + 20 GROUP BY f.ts_code, end_date, actual_date, session_0"""

#: Every bar day with the newest report period announced before it.
KNOWN_INCOME_SQL = """
WITH b AS (SELECT DISTINCT ts_code, try_strptime(trade_date, '%Y%m%d')::DATE AS trade_date FROM daily),
i AS (SELECT ts_code, try_strptime(end_date, '%Y%m%d')::DATE AS end_date, try_strptime(ann_date, '%Y%m%d')::DATE AS ann_date,
             update_flag, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue,
             CASE WHEN isnan(n_income) THEN NULL ELSE n_income END AS n_income FROM income)
SELECT b.ts_code, b.trade_date, i.end_date, i.ann_date, i.revenue, i.n_income
FROM b LEFT JOIN i ON i.ts_code = b.ts_code AND i.ann_date < b.trade_date AND i.end_date IS NOT NULL
WHERE b.trade_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY b.ts_code, b.trade_date ORDER BY i.end_date DESC NULLS LAST, i.ann_date DESC NULLS LAST,
        i.update_flag DESC NULLS LAST, i.revenue DESC NULLS LAST, i.n_income DESC NULLS LAST) = 1"""


def _bar_days(spark: SparkSession, source_root: str) -> DataFrame:
    days = read_vendor(spark, source_root, "daily").select("ts_code", parse_yyyymmdd("trade_date").alias("trade_date"))
    return days.where(F.col("trade_date").isNotNull()).distinct()


def names_per_bar(spark: SparkSession, source_root: str) -> DataFrame:
    """Every bar day with the name its security carried then and the day it took that name.
    Where names overlap, the later one counts; without a valid name both are NULL."""
    names = read_vendor(spark, source_root, "namechange").select(
        "ts_code", "name", parse_optional_yyyymmdd("start_date").alias("since"), parse_optional_yyyymmdd("end_date").alias("until")
    )
    # A security has a handful of names, so the join stays close to one row per bar.
    b, n = _bar_days(spark, source_root).alias("b"), names.distinct().alias("n")
    valid = (F.col("n.since") <= F.col("b.trade_date")) & (F.col("n.until").isNull() | (F.col("n.until") >= F.col("b.trade_date")))
    rows = b.join(n, (F.col("b.ts_code") == F.col("n.ts_code")) & valid, "left")
    return rows.groupBy("b.ts_code", "b.trade_date").agg(F.max_by("name", "since").alias("name"), F.max("since").alias("since"))


def known_income_per_bar(spark: SparkSession, source_root: str) -> DataFrame:
    """Every bar day with the newest income statement announced before that day.

    Bars and statements of a code are laid on one time line, and each bar takes the greatest
    statement (by report period, then version) of the days before it: one shuffle and one
    running maximum, however many versions a report has."""
    income = nan_to_null_all(read_vendor(spark, source_root, "income"))
    period, announced = parse_optional_yyyymmdd("end_date"), parse_optional_yyyymmdd("ann_date")
    statement = F.struct(period.alias("end_date"), announced.alias("ann_date"), "update_flag", "revenue", "n_income")
    known = income.where(period.isNotNull() & announced.isNotNull()).select("ts_code", announced.alias("trade_date"), statement.alias("statement"))
    line = _bar_days(spark, source_root).withColumn("is_bar", F.lit(True)).unionByName(known, allowMissingColumns=True)
    before = Window.partitionBy("ts_code").orderBy(F.unix_date("trade_date")).rangeBetween(Window.unboundedPreceding, -1)
    rows = line.withColumn("last", F.max("statement").over(before)).where("is_bar")
    return rows.select("ts_code", "trade_date", "last.end_date", "last.ann_date", "last.revenue", "last.n_income")


def build_period_bars(spark: SparkSession, source_root: str, lake_root: str | None = None) -> DataFrame:
    """Weekly (``W``) and monthly (``M``) bars of every security, stored as the tables
    ``weekly`` and ``monthly``.

    A bar is dated on the last SSE session of its period, or on the code's last bar if that is
    later. ``growth`` multiplies each day's close over its previous close, which vendors give
    on the day's own price basis, so splits between days do not distort it."""
    lake = Lake(spark, resolve_lake(spark, lake_root, "periods"))
    daily = cut_lineage(bar_ops.clean_daily(read_vendor(spark, source_root, "daily"))[0])
    sessions = cal_ops.open_days(load_calendar(spark, source_root), "SSE")
    for name, unit in (("weekly", "week"), ("monthly", "month")):
        period = lambda c, unit=unit: F.date_trunc(unit, c).cast("date")
        last_session = sessions.groupBy(period("cal_date").alias("period")).agg(F.max("cal_date").alias("last_session"))
        first, last = (lambda c: F.min_by(c, "trade_date").alias(c)), (lambda c: F.max_by(c, "trade_date").alias(c))
        ratio = F.try_divide("close", "pre_close")
        bars = daily.groupBy("ts_code", period("trade_date").alias("period")).agg(
            first("open"), F.max("high").alias("high"), F.min("low").alias("low"), last("close"), first("pre_close"),
            F.sum("vol").alias("vol"), F.sum("amount").alias("amount"),
            F.when(F.count(ratio) == F.count(F.lit(1)), F.product(ratio)).alias("growth"),
            F.max("trade_date").alias("last_bar"),
        )
        dated = bars.join(F.broadcast(last_session), "period", "left").withColumn("trade_date", F.greatest("last_session", "last_bar"))
        lake.write_by_month(dated.drop("period", "last_session", "last_bar"), name)
    columns = ["ts_code", "trade_date", "open", "high", "low", "close", "pre_close", "vol", "amount", "growth"]
    weekly, monthly = (lake.read_table(t).select(F.lit(f).alias("freq"), *columns) for t, f in (("weekly", "W"), ("monthly", "M")))
    return weekly.unionByName(monthly)


def audit_trading_gaps(spark: SparkSession, source_root: str) -> DataFrame:
    """Every run of sessions without bars inside a security's history, with how many of them
    are listed suspensions; a gap is explained when all are.

    Sessions are numbered per exchange, so a gap is a jump between the numbers of two
    neighbouring bars."""
    calendar = load_calendar(spark, source_root).where("is_open = 1 AND exchange IN ('SSE', 'SZSE', 'BSE')").select("exchange", "cal_date").distinct()
    numbered = calendar.withColumn("n", F.row_number().over(Window.partitionBy("exchange").orderBy("cal_date")))
    exchange = F.when(F.col("ts_code").endswith(".SH"), "SSE").when(F.col("ts_code").endswith(".SZ"), "SZSE").when(F.col("ts_code").endswith(".BJ"), "BSE")

    def on_sessions(days: DataFrame) -> DataFrame:
        found = days.withColumn("exchange", exchange).withColumnRenamed("trade_date", "cal_date")
        return found.join(F.broadcast(numbered), ["exchange", "cal_date"]).select("exchange", "ts_code", "n").distinct()

    bars = on_sessions(_bar_days(spark, source_root))
    gaps = bars.withColumn("before", F.lag("n").over(Window.partitionBy("exchange", "ts_code").orderBy("n"))).where("n - before > 1")
    halts = read_vendor(spark, source_root, "suspend_d").where("suspend_type = 'S'").select("ts_code", parse_optional_yyyymmdd("trade_date").alias("trade_date"))
    g, h = gaps.alias("g"), on_sessions(halts).alias("h")
    inside = (F.col("g.ts_code") == F.col("h.ts_code")) & (F.col("h.n") > F.col("g.before")) & (F.col("h.n") < F.col("g.n"))
    counted = g.join(h, inside, "left").groupBy("g.exchange", "g.ts_code", "g.before", "g.n").agg(F.count("h.n").alias("n_suspended"))
    day = lambda name, at: numbered.select("exchange", F.col("cal_date").alias(name), F.col("n").alias(at))
    rows = counted.withColumn("first", F.col("before") + 1).withColumn("last", F.col("n") - 1).drop("n")
    rows = rows.join(F.broadcast(day("gap_start", "first")), ["exchange", "first"]).join(F.broadcast(day("gap_end", "last")), ["exchange", "last"])
    size = (F.col("last") - F.col("first") + 1).cast("long")
    return rows.select("ts_code", "gap_start", "gap_end", size.alias("n_sessions"), "n_suspended", (size == F.col("n_suspended")).alias("explained"))


def audit_adjustments(spark: SparkSession, source_root: str, tolerance: float = 0.015) -> DataFrame:
    """Every bar whose previous close contradicts the adjustment factors (``mismatch``), or where
    the factor of the bar or of the one before it is missing or zero (``no_factor``): adjusted
    prices jump there without notice.

    ``expected`` is the close of the code's previous bar on this bar's price basis. Prices are
    rounded to cents, which ``tolerance`` allows for."""
    bars, factors = clean_bars_and_factors(spark, source_root)
    rows = bars.where("close is not null and pre_close is not null").select("ts_code", "trade_date", "close", "pre_close")
    rows = rows.join(factors.select("ts_code", "trade_date", F.nullif("adj_factor", F.lit(0.0)).alias("factor")), ["ts_code", "trade_date"], "left")
    previous = Window.partitionBy("ts_code").orderBy("trade_date")
    expected = F.lag("close").over(previous) * F.lag("factor").over(previous) / F.col("factor")
    rows = rows.withColumn("expected", expected).withColumn("previous_date", F.lag("trade_date").over(previous)).where("previous_date is not null")
    finding = F.when(F.col("expected").isNull(), "no_factor").when(F.abs(F.col("pre_close") - F.col("expected")) > tolerance, "mismatch")
    return rows.select("ts_code", "trade_date", "previous_date", finding.alias("finding"), "pre_close", "expected").where("finding is not null")


def study_announcements(spark: SparkSession, source_root: str, before: int = 5, after: int = 20) -> DataFrame:
    """How each security moved around every report's publication, compared with the market.

    A bar's excess is its growth on the day less the mean growth of all codes that day. It is
    summed over the ``before`` sessions ahead of the first session after publication, over that
    session (``react``) and over the ``after`` next ones; sums without a bar are null."""
    bars, _ = bar_ops.clean_daily(read_vendor(spark, source_root, "daily"))
    growth = bars.where("close > 0 and pre_close > 0").select("ts_code", "trade_date", (F.col("close") / F.col("pre_close")).alias("growth"))
    growth = cut_lineage(growth)
    market = growth.groupBy("trade_date").agg(F.avg("growth").alias("mean"))
    sessions = cal_ops.open_days(load_calendar(spark, source_root), "SSE").select("cal_date").distinct()
    in_order = Window.orderBy("cal_date")
    sessions = cut_lineage(sessions.select("cal_date", F.row_number().over(in_order).alias("n"), F.lag("cal_date", 1).over(in_order).alias("last")))
    excess = growth.join(F.broadcast(market), "trade_date").join(F.broadcast(sessions.select(F.col("cal_date").alias("trade_date"), "n")), "trade_date")
    excess = excess.select("ts_code", "n", (F.col("growth") - F.col("mean")).alias("excess"))
    # Every day before a session, back to the last one, leads to it; the first takes all earlier days.
    since = F.coalesce("last", F.lit("1990-01-01").cast("date"))
    leads = sessions.select(F.col("cal_date").alias("session_0"), F.col("n").alias("zero"), F.explode(F.sequence(since, F.date_sub("cal_date", 1))).alias("actual_date"))
    reports = read_vendor(spark, source_root, "disclosure_date").select("ts_code", *[parse_yyyymmdd(c).alias(c) for c in ("end_date", "actual_date")])
    events = reports.where("end_date is not null").distinct().join(F.broadcast(leads), "actual_date")
    around = events.withColumn("n", F.explode(F.sequence(F.col("zero") - before, F.col("zero") + after))).join(excess, ["ts_code", "n"], "left")
    total = lambda where: F.sum(F.when(where, F.col("excess")))
    return around.groupBy("ts_code", "end_date", "actual_date", "session_0").agg(
        total(F.col("n") < F.col("zero")).alias("before"), total(F.col("n") == F.col("zero")).alias("react"),
        total(F.col("n") > F.col("zero")).alias("after"), F.count("excess").alias("n_bars"),
    )
