"""Deal documents to shards of bounded size by extendible hashing.

A shard is a prefix of the bits of the document's hash. All documents start in one bucket;
a bucket above the byte limit splits on the next bit, and only such buckets do, until every
shard fits. The set of prefixes is the directory.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.sources.lake import cut_lineage, union_all

MAX_SHARD_BYTES = 32 << 20
_MOST_BITS = 62


def _prefix(bits: int) -> Column:
    """The first ``bits`` bits of the hash, as a number."""
    return F.shiftrightunsigned("hash", 64 - bits) if bits else F.lit(0).cast("long")


def shard_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """``(id, text_bytes, shard, shard_bytes)`` for every row.

    ``shard`` is ``b`` followed by the bits of the shard's prefix. Text bytes are counted in
    UTF-8; null texts have none. Rows with equal ids stay together. A shard is above the
    limit only if it holds a single id, whose texts alone exceed it.

    Sizes are summed once over fine prefixes, a few bits longer than the shards should need.
    Each fine prefix then belongs to the shortest of its own prefixes that fits. The rare
    fine prefixes that are themselves too large are split again in the next pass."""
    sized = cut_lineage(docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("text_bytes"),
        F.xxhash64(F.lit("shard"), F.col(id_col)).alias("hash"),
    ))
    total = sized.agg(F.sum("text_bytes")).first()[0] or 0
    bits = min(_MOST_BITS, max(0, math.ceil(math.log2(max(1, total / max_bytes)))) + 3)
    coarse, open_rows, done = 0, sized, []
    while True:
        fine = open_rows.groupBy(_prefix(bits).alias("fine")).agg(F.sum("text_bytes").alias("bytes"), (F.min("hash") < F.max("hash")).alias("divisible"))
        fine = cut_lineage(fine)
        depths = fine.select("fine", "bytes", F.explode(F.sequence(F.lit(coarse), F.lit(bits))).alias("depth"))
        prefix = F.expr(f"shiftrightunsigned(fine, {bits} - depth)")
        fits = depths.withColumn("prefix", prefix).groupBy("depth", "prefix").agg(F.sum("bytes").alias("shard_bytes")).where(F.col("shard_bytes") <= max_bytes)
        found = depths.select("fine", "depth", prefix.alias("prefix")).join(fits, ["depth", "prefix"])
        found = found.groupBy("fine").agg(F.min(F.struct("depth", "prefix", "shard_bytes")).alias("s")).select("fine", "s.*")
        last = bits >= _MOST_BITS
        alone = fine.where((F.col("bytes") > max_bytes) & (F.lit(last) | ~F.col("divisible")))
        found = found.unionByName(alone.select("fine", F.lit(bits).alias("depth"), F.col("fine").alias("prefix"), F.col("bytes").alias("shard_bytes")))
        name = F.concat(F.lit("b"), F.when(F.col("depth") > 0, F.expr("lpad(bin(prefix), depth, '0')")).otherwise(""))
        named = found.select("fine", name.alias("shard"), "shard_bytes")
        done.append(open_rows.withColumn("fine", _prefix(bits)).join(named, "fine").select(F.col("id").alias(id_col), "text_bytes", "shard", "shard_bytes"))
        again = fine.where((F.col("bytes") > max_bytes) & F.col("divisible")).select("fine")
        if last or again.isEmpty():
            return union_all(done)
        open_rows = open_rows.withColumn("fine", _prefix(bits)).join(again, "fine", "left_semi").drop("fine")
        coarse, bits = bits + 1, min(_MOST_BITS, bits + 8)


def in_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_bytes: int = MAX_SHARD_BYTES, order_col: str | None = None) -> DataFrame:
    """``docs`` with their ``shard`` (which replaces a column of that name), ready to be
    written: rows of a shard together, and sorted by ``order_col`` if there is one."""
    shards = shard_documents(docs, id_col, text_col, max_bytes).select(F.col(id_col).alias("_sharded"), F.col("shard").alias("_shard")).distinct()
    found = docs.join(shards, docs[id_col].eqNullSafe(shards["_sharded"]))
    found = found.select(*[docs[c] for c in docs.columns if c != "shard"], F.col("_shard").alias("shard"))
    return found.orderBy("shard", order_col) if order_col else found.hint("rebalance", "shard")
