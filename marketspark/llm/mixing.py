"""Mix sources to target weights along a curriculum.

Each source gets a share of the words to train on; small sources are repeated up to a
limit. Every source also has a schedule: its share opens training at one level and moves
evenly to another. Integrating the schedule gives the demand for its words up to any moment;
inverting that gives the moment at which each of its documents is due, its position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspark.sources.lake import cut_lineage

#: Weights dealt to the sources in turn, each with the level at which its share opens, as a
#: multiple of its mean; the share ends at two less that level.
WEIGHTS = ((5.0, 1.4), (2.0, 1.0), (1.0, 0.6))
MOST_REPEATS = 3
_BUCKETS = 4096
_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: tuple[tuple[float, float], ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` and ``opening`` to rows ``(source, source_size)``, one per source.

    Sources take the weights in turn, by code point with null last, and share the total
    size by weight. A target stops at ``most_repeats`` times its source's size, and the
    rest is shared again by weight. The sources that stop are those with the least room for
    their weight, so one ordered pass finds the level at which the others settle."""
    n = len(weights)
    turn = F.pmod(F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1, F.lit(n)) + 1
    pick = lambda k: F.element_at(F.array(*[F.lit(float(w[k])) for w in weights]), turn)
    rows = sources.select("source", "source_size", pick(0).alias("weight"), pick(1).alias("opening"))
    rows = rows.withColumn("most", F.col("source_size").cast("double") * most_repeats)
    all_rows = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    before, whole = all_rows.rowsBetween(Window.unboundedPreceding, -1), all_rows.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    rows = rows.withColumn("level", F.try_divide(left, F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    settled = F.first(F.when(F.col("most") > F.col("level") * F.col("weight"), F.col("level")), ignorenulls=True).over(whole)
    target = F.coalesce(F.least(F.col("most"), settled * F.col("weight")), F.lit(0.0))
    return rows.select("source", "source_size", target.alias("target"), "opening")


def due_at(share: Column, opening: Column) -> Column:
    """The moment, from 0 to 1, by which a source has delivered ``share`` of its words. Its
    rate moves evenly from ``opening`` to ``2 - opening``; this inverts the integral."""
    return 2 * share / (opening + F.sqrt(opening * opening + 4 * (1 - opening) * share))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: tuple[tuple[float, float], ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Decide how much of each document the mix takes, and when.

    Returns ``(id, size, source_size, target, taken, positions)`` for every row, sorted by
    first position over ranges. ``taken`` counts words with repeats. Within a source,
    documents come in the order of a hash of their id; the source is read as often as its
    target asks, and the last reading stops inside one document. ``positions`` has one
    moment per reading and is null for a document that is not taken. Null and empty texts
    have size 0 and are not taken. Reruns give the same mix.

    Running totals are taken over 4096 hash buckets of each source, then inside a bucket, so
    that one large source is spread over many tasks."""
    sized = cut_lineage(docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(_WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit("mix"), F.col(id_col)).alias("draw"),
    ).withColumn("bucket", F.pmod("draw", F.lit(_BUCKETS)).cast("int")))
    buckets = sized.groupBy("source", "bucket").agg(F.sum("size").alias("in_bucket"))
    ahead = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.select("source", "bucket", F.coalesce(F.sum("in_bucket").over(ahead), F.lit(0)).alias("offset"))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_repeats)
    offsets = offsets.alias("o").join(targets.alias("t"), F.col("o.source").eqNullSafe(F.col("t.source"))).select("o.*", "source_size", "target", "opening")
    inside = Window.partitionBy("source", "bucket").orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    placed = placed.alias("d").join(offsets.alias("o"), F.col("d.source").eqNullSafe(F.col("o.source")) & (F.col("d.bucket") == F.col("o.bucket")))
    rows = placed.select(
        "id", "size", "source_size", "target", "opening",
        (F.col("offset") + F.col("within")).alias("start"),
        F.round("target").cast("long").alias("words"),
    )
    full = F.coalesce(F.floor(F.try_divide("words", "source_size")), F.lit(0)).cast("long")
    rows = rows.withColumn("full", full)
    rows = rows.withColumn("part", F.greatest(F.lit(0), F.least(F.col("size"), F.col("words") - F.col("full") * F.col("source_size") - F.col("start"))))
    readings = F.when(F.col("size") > 0, F.col("full") + F.when(F.col("part") > 0, 1).otherwise(0)).otherwise(0)
    moment = lambda k: due_at(F.try_divide(k * F.col("source_size") + F.col("start"), F.col("words")), F.col("opening"))
    positions = F.when(readings > 0, F.transform(F.sequence(F.lit(0).cast("long"), readings - 1), moment))
    return rows.select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        (F.col("size") * F.col("full") + F.col("part")).alias("taken"),
        positions.alias("positions"),
    ).orderBy(F.asc_nulls_last(F.col("positions")[0]), id_col)


def mixed_documents(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` in training order, each once for every reading in ``mix``. A
    reading of which the mix takes less than half a document is left out."""
    at = mix.groupBy(F.col(id_col).alias("_mixed")).agg(F.first("positions").alias("_positions"), F.first(F.coalesce(F.round(F.try_divide("taken", "size")), F.lit(0))).cast("int").alias("_readings"))
    readings = at.where("_readings > 0").select("_mixed", F.slice("_positions", 1, F.col("_readings")).alias("_positions"))
    found = docs.join(readings, docs[id_col].eqNullSafe(readings["_mixed"]))
    return found.select(*[docs[c] for c in docs.columns], F.explode("_positions").alias("_position")).orderBy("_position").drop("_position")
