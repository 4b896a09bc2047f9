"""Audit how filters overlap: what each one removes, in every order in which they can run.

Each filter stores the keys of the rows that fail it. Left-semi and left-anti joins with
these tables split the rows, one filter after the other, into those it catches and those it
leaves; what then lies together failed the same filters. Every prefix of every order is made
of such groups, so its survivors, removals and losses are sums over a few counts.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.sources.lake import cut_lineage

_SPACE = r"[\x20\x09-\x0D]+"


def text_filters(text: str) -> dict[str, Column]:
    """Conditions under which a text that is not null fails: too short, repetitive, shouting,
    or with symbols of markup."""
    words = F.array_remove(F.split(F.col(text), _SPACE), "")
    number = F.size(words)
    return {
        "A": number < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * number,
        "C": 100 * F.regexp_count(F.col(text), F.lit("[A-Z]")) > 5 * F.char_length(F.col(text)),
        "D": F.col(text).rlike(r"[#$%&*|]"),
    }


def failing_keys(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> tuple[DataFrame, dict[str, DataFrame]]:
    """All rows as ``(key, part, good, toxic)``, and for each filter the keys that fail it.

    Keys are given to rows here, so null and repeated ids do no harm. Null texts are empty,
    null parts the empty string. Filter E fails texts that are identical to that of a smaller
    id; a null id is not compared. Labels that repeat an id count as good or toxic if one of
    them does."""
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    checked = cut_lineage(source.select(
        F.monotonically_increasing_id().alias("key"), "id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
        *[failed.alias(name) for name, failed in text_filters("text").items()],
    ))
    failing = {name: cut_lineage(checked.where(name).select("key")) for name in text_filters("text")}
    # The row that is not a copy is found by its id: joined by text, copies would meet in one task.
    firsts = checked.groupBy("digest").agg(F.min("id").alias("id"))
    failing["E"] = cut_lineage(checked.where("id is not null").join(firsts, ["digest", "id"], "left_anti").select("key"))
    marked = labels.groupBy(F.col(id_col).alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = checked.select("key", "id", "part").join(marked, "id", "left")
    return rows.select("key", "part", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]), failing


def audit_filters(rows: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """What each filter does at each step of each order of the filters.

    ``rows`` are ``(key, part, good, toxic)`` with unique keys, ``failing`` has the keys that
    fail each filter. Returns per ``part``, ``filter_order`` and ``step`` (from 1) the rows
    ``kept`` after it and ``removed`` by it, the ``redundant`` ones that fail it but were gone
    before, ``unique_fails`` that fail no other filter, ``good_lost`` and ``toxic_lost`` among
    the removed, and ``shapley``, the filter's removals summed over all orders. Parts have all
    orders and steps, zeros included; without rows there are no parts."""
    names = list(failing)
    bits = {name: 1 << i for i, name in enumerate(names)}
    split = rows.withColumn("failed", F.lit(0))
    for name, keys in failing.items():
        split = cut_lineage(split)
        caught = split.join(keys, "key", "left_semi").withColumn("failed", F.col("failed") + bits[name])
        split = caught.unionByName(split.join(keys, "key", "left_anti"))
    counts = cut_lineage(split.groupBy("part", "failed").agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")))

    places: dict[tuple[int, int], list[tuple[str, int]]] = {}
    for order in permutations(names):
        before = 0
        for step, name in enumerate(order, 1):
            places.setdefault((before, bits[name]), []).append(("".join(order), step))
            before += bits[name]
    steps = counts.sparkSession.createDataFrame([(b, f, at) for (b, f), at in places.items()], "before int, filter int, places array<struct<filter_order: string, step: int>>")
    every = F.array(*[F.struct(F.lit(b).alias("before"), F.lit(f).alias("filter")) for b, f in places])
    cells = counts.select("*", F.explode(every).alias("s")).select("*", "s.before", "s.filter")
    fails, gone = F.col("failed").bitwiseAND(F.col("filter")) > 0, F.col("failed").bitwiseAND(F.col("before")) > 0
    total = lambda column, where: F.sum(F.when(where, F.col(column)).otherwise(0))
    sums = cells.groupBy("part", "before", "filter").agg(
        total("n", ~fails & ~gone).alias("kept"), total("n", fails & ~gone).alias("removed"), total("n", fails & gone).alias("redundant"),
        total("n", F.col("failed") == F.col("filter")).alias("unique_fails"), total("good", fails & ~gone).alias("good_lost"), total("toxic", fails & ~gone).alias("toxic_lost"),
    )
    placed = cut_lineage(sums.join(F.broadcast(steps), ["before", "filter"]))
    shapley = placed.groupBy("part", "filter").agg(F.sum(F.col("removed") * F.size("places")).alias("shapley"))
    found = placed.join(shapley, ["part", "filter"]).withColumn("place", F.explode("places"))
    return found.select("part", "place.filter_order", "place.step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
