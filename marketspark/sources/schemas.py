"""Declared schemas of the vendor tables as they land, and of the clean lake tables.

Reading with a declared schema fixes column types up front, so a file with a drifted
physical type fails loudly instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, L, T, DT, I = StringType(), DoubleType(), LongType(), TimestampType(), DateType(), IntegerType()

BAR_PRICE_COLUMNS = ("open", "high", "low", "close", "pre_close")

RAW = {
    "stock_basic": _schema(
        ("ts_code", S), ("symbol", S), ("name", S), ("industry", S), ("market", S), ("list_date", S),
        ("list_status", S), ("exchange", S), ("area", S), ("delist_date", S),
    ),
    "daily": _schema(
        ("ts_code", S), ("trade_date", S), ("open", D), ("high", D), ("low", D), ("close", D),
        ("pre_close", D), ("change", D), ("pct_chg", D), ("vol", D), ("amount", D), ("fetched_at", T),
    ),
    "adj_factor": _schema(("ts_code", S), ("trade_date", S), ("adj_factor", D)),
    "income": _schema(
        ("ts_code", S), ("ann_date", S), ("f_ann_date", S), ("end_date", S), ("report_type", S),
        ("comp_type", S), ("revenue", D), ("operate_profit", D), ("total_profit", D), ("n_income", D),
        ("n_income_attr_p", D), ("basic_eps", D), ("update_flag", S),
    ),
    "trade_cal": _schema(("exchange", S), ("cal_date", S), ("is_open", S), ("pretrade_date", S)),
    "us_tradecal": _schema(("cal_date", S), ("is_open", L), ("pretrade_date", S)),
    "us_basic": _schema(
        ("ts_code", S), ("name", S), ("enname", S), ("classify", S), ("list_date", S), ("delist_date", S),
    ),
    "us_daily": _schema(
        ("ts_code", S), ("trade_date", S), ("open", D), ("high", D), ("low", D), ("close", D),
        ("pre_close", D), ("pct_change", D), ("vol", D), ("amount", D),
    ),
    "ingestion_state": _schema(
        ("dataset", S), ("partition_key", S), ("status", S), ("updated_at", T), ("row_count", L), ("error", S),
    ),
}

#: Clean lake tables: dates typed, NaN as NULL.
CLEAN = {
    "daily": _schema(
        ("ts_code", S), ("trade_date", DT), ("open", D), ("high", D), ("low", D), ("close", D),
        ("pre_close", D), ("change", D), ("pct_chg", D), ("vol", D), ("amount", D), ("fetched_at", T),
    ),
    "adj_factor": _schema(("ts_code", S), ("trade_date", DT), ("adj_factor", D)),
    "income": _schema(
        ("ts_code", S), ("ann_date", DT), ("f_ann_date", DT), ("end_date", DT), ("report_type", S),
        ("comp_type", S), ("update_flag", S), ("revenue", D), ("operate_profit", D), ("total_profit", D),
        ("n_income", D), ("n_income_attr_p", D), ("basic_eps", D),
    ),
    "us_daily": _schema(
        ("ts_code", S), ("trade_date", DT), ("open", D), ("high", D), ("low", D), ("close", D),
        ("pre_close", D), ("pct_change", D), ("vol", D), ("amount", D),
    ),
    "stock_basic": _schema(
        ("ts_code", S), ("symbol", S), ("name", S), ("industry", S), ("market", S), ("list_date", DT),
        ("list_status", S), ("exchange", S), ("area", S), ("delist_date", DT),
    ),
    "us_basic": _schema(
        ("ts_code", S), ("name", S), ("enname", S), ("classify", S), ("list_date", DT), ("delist_date", DT),
    ),
    "calendar": _schema(("exchange", S), ("cal_date", DT), ("is_open", I), ("pretrade_date", DT)),
    "ingestion_state": RAW["ingestion_state"],
    "us_index": _schema(
        ("index_name", S), ("trade_date", DT), ("index_value", D), ("daily_return", D),
        ("num_constituents", L), ("divisor", D), ("level_raw", D),
    ),
}
