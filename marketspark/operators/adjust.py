"""Forward- (qfq) and backward-adjusted (hfq) prices.

For each price ``p`` of ``open, high, low, close, pre_close``:

* ``hfq_p = p * adj_factor``
* ``qfq_p = p * adj_factor / latest_adj_factor``

``latest_adj_factor`` is the code's anchor: by default the largest factor among the code's
bars (factors on days without a bar do not count); ``anchor="last"`` takes the factor of the
code's latest bar that has one instead. Results are NULL when an operand is NULL, and
``qfq_p`` is NULL when the anchor is 0. Volume, amount, change and percent change are not
adjusted, and nothing is rounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.sources.schemas import BAR_PRICE_COLUMNS

ADJUSTED_COLUMNS = (
    "ts_code", "trade_date", "open", "high", "low", "close", "pre_close", "change", "pct_chg", "vol",
    "amount", "adj_factor", "latest_adj_factor",
    *[f"qfq_{p}" for p in BAR_PRICE_COLUMNS],
    *[f"hfq_{p}" for p in BAR_PRICE_COLUMNS],
)


def attach_factors(bars: DataFrame, factors: DataFrame) -> DataFrame:
    """Each bar with its same-day factor; bars without one keep a NULL factor.

    Both inputs arrive hash-partitioned on ``(ts_code, trade_date)`` from their own
    de-duplication, so the sort-merge join adds no further exchange.
    """
    return bars.join(factors.select("ts_code", "trade_date", "adj_factor"), ["ts_code", "trade_date"], "left")


def factor_anchors(bars_with_factor: DataFrame, anchor: str = "max") -> DataFrame:
    """One row per code with its ``latest_adj_factor``.

    A grouped aggregate, partially combined before the shuffle: one row per security
    leaves each task, however many bars a single security has.
    """
    if anchor == "max":
        agg = F.max("adj_factor")
    elif anchor == "last":
        agg = F.max_by("adj_factor", F.when(F.col("adj_factor").isNotNull(), F.col("trade_date")))
    else:
        raise ValueError(f"unknown anchor {anchor!r}; use 'max' or 'last'")
    return bars_with_factor.groupBy("ts_code").agg(agg.alias("latest_adj_factor"))


def adjusted_prices(bars: DataFrame, factors: DataFrame, anchor: str = "max") -> DataFrame:
    """Adjusted prices for every bar, anchored on each code's bars in ``bars``.

    Restricting ``bars`` to a date range before calling anchors on that range.
    The anchor table holds one row per security; adaptive execution broadcasts it when its
    measured size is under the broadcast threshold, and otherwise keeps a sort-merge join
    whose skewed partitions (a very active security) are split.
    """
    joined = attach_factors(bars, factors)
    return anchored_prices(joined, factor_anchors(joined, anchor))


def anchored_prices(bars_with_factor: DataFrame, anchors: DataFrame) -> DataFrame:
    """Adjusted prices of bars that have their factor, from one anchor per code."""
    out = bars_with_factor.join(anchors, "ts_code", "left")
    return out.select(*ADJUSTED_COLUMNS[:13]).withColumns(price_columns())


def price_columns() -> dict[str, Column]:
    """The adjusted prices of a row by name, from its raw prices, factor and anchor."""
    hfq = {p: F.col(p) * F.col("adj_factor") for p in BAR_PRICE_COLUMNS}
    qfq = {f"qfq_{p}": F.try_divide(c, F.col("latest_adj_factor")) for p, c in hfq.items()}
    return qfq | {f"hfq_{p}": c for p, c in hfq.items()}


def reconcile_closes(bars: DataFrame, factors: DataFrame, sessions: int = 30, tolerance: float = 1e-4, other: DataFrame | None = None) -> DataFrame:
    """Per code over the last ``sessions`` distinct trade dates: ``n_compared`` bars,
    ``n_mismatch`` where the close anchored on the largest factor and the close anchored
    on the latest factor differ by more than ``tolerance`` (or only one is NULL),
    ``max_abs_diff`` and ``status``. With ``other`` (``ts_code, trade_date, close``), a second
    source of adjusted closes takes the place of those anchored on the latest factor; a bar
    that it lacks is a mismatch.

    Both anchors come from one grouped pass over the bars with factors; the session list
    is a top-k of distinct dates (``sessions`` rows), broadcast to the bars."""
    joined = attach_factors(bars, factors)
    anchors = joined.groupBy("ts_code").agg(
        F.max("adj_factor").alias("_max"),
        F.max_by("adj_factor", F.when(F.col("adj_factor").isNotNull(), F.col("trade_date"))).alias("_last"),
    )
    recent = bars.select("trade_date").distinct().orderBy(F.col("trade_date").desc()).limit(sessions)
    window = joined.join(F.broadcast(recent), "trade_date").join(anchors, "ts_code")
    local = F.try_divide(F.col("close") * F.col("adj_factor"), F.col("_max"))
    source = F.try_divide(F.col("close") * F.col("adj_factor"), F.col("_last"))
    if other is not None:
        window = window.join(other.select("ts_code", "trade_date", F.col("close").alias("_other")), ["ts_code", "trade_date"], "left")
        source = F.col("_other")
    diff = F.abs(local - source)
    same = local.eqNullSafe(source) | F.coalesce(diff <= tolerance, F.lit(False))
    report = window.groupBy("ts_code").agg(
        F.count(F.lit(1)).alias("n_compared"),
        F.count_if(~same).alias("n_mismatch"),
        F.max(diff).alias("max_abs_diff"),
    )
    return report.withColumn("status", F.when(F.col("n_mismatch") == 0, F.lit("ok")).otherwise(F.lit("mismatch")))
