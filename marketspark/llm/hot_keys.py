"""Join rows with one row per key when a few keys hold many of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys held by more than one in so many rows are joined by broadcast; there are fewer of them.
HOT_SHARE = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` with the columns of ``groups``, which has one row per ``key`` and says in
    ``size`` how many of the rows hold it at least.

    Fewer than ``HOT_SHARE`` keys can each hold more than that share of the rows, so those
    are broadcast. The others are joined by a shuffle in which no key weighs much. Both
    inputs are read twice; null keys join nothing."""
    total = groups.agg(F.sum(size)).first()[0] or 0
    hot = F.col(size) * HOT_SHARE > F.lit(total)
    few = F.broadcast(groups.where(hot))
    others = rows.join(few.select(key), key, "left_anti").join(groups.where(~hot), key)
    return rows.join(few, key).unionByName(others)
