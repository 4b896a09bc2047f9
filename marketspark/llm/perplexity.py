"""A quality filter by perplexity under a language model of trusted text.

The model is an interpolated Kneser-Ney model with three discounts per order, over runs of
up to four characters. Documents are dealt to blocks. Every block lists its distinct runs
and how often trusted text has them; the counts of all blocks are summed and joined with
those of their contexts and of the next lower order, spread by run. Each block then gets
back the probabilities of its own runs alone, so nothing grows with the corpus but the
number of blocks. A text passes if its perplexity stays under a high quantile of the trusted
texts in its language.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.llm.tokens import mix, pieces
from marketspark.sources.lake import cut_lineage

ORDER = 4
QUANTILE = 0.995
#: Characters of text that a block holds on average; one task works on a block at a time.
BLOCK_CHARS = 16_000_000
_PAD = "\0" * (ORDER - 1)
_FACTORS = mix(np.arange(1, ORDER + 1, dtype=np.uint64)) | np.uint64(1)


def _laid_out(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
    """Texts end to end with padding between; their code points; the positions to predict,
    which are the characters and the end of each text; and the first one of each text."""
    joined = _PAD + _PAD.join(texts) + _PAD
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    firsts = np.cumsum(lengths) - lengths
    skipped = np.repeat(np.arange(1, len(texts) + 1) * (ORDER - 1) - np.arange(len(texts)), lengths)
    return joined, codes, np.arange(lengths.sum()) + skipped, firsts


def _runs(codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hashes of the runs of ``ORDER`` characters that end at ``at``."""
    total = np.zeros(len(at), np.uint64)
    for back in range(ORDER):
        total += (codes[at - back].astype(np.uint64) + np.uint64(1)) * _FACTORS[back]
    return mix(total).view(np.int64)


def _count_block(texts: pd.DataFrame, trusted: pd.DataFrame) -> pd.DataFrame:
    """Distinct runs of one block, with their number in the trusted texts among them."""
    keys, runs, numbers = [np.zeros(0, np.int64)], [], [np.zeros(0, np.int64)]
    for part in pieces([texts.assign(trusted=texts["id"].isin(trusted["id"]))]):
        joined, codes, at, firsts = _laid_out(part["text"].tolist())
        code, distinct = pd.factorize(_runs(codes, at))
        end = np.zeros(len(distinct), np.int64)
        end[code] = at
        counted = np.repeat(part["trusted"].to_numpy(np.bool_), np.diff(np.append(firsts, len(at))))
        keys.append(distinct)
        runs += [joined[e - ORDER + 1 : e + 1] for e in end]
        numbers.append(np.bincount(code[counted], minlength=len(distinct)))
    code, distinct = pd.factorize(np.concatenate(keys))
    some = np.zeros(len(distinct), np.int64)
    some[code] = np.arange(len(code))
    n = np.bincount(code, np.concatenate(numbers), len(distinct)).astype(np.int64)
    return pd.DataFrame({"block": texts["block"].iloc[0] if len(texts) else 0, "run": [runs[i] for i in some], "n": n})


def kneser_ney(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """``(run, log_prob)`` for every run of ``order`` characters in ``counts`` (``run``,
    ``n``): the probability of its last character after the others.

    Runs with a count of 0 take no part in the model but get their probability too, from
    what their context leaves to shorter ones. Orders below the highest count the distinct
    characters that precede a run. The discounts for counts of one, two, and three or more
    follow from how many runs have counts of one to four; where too few runs tell, they are
    0.5."""
    by_size = {order: counts}
    for size in range(order - 1, 0, -1):
        by_size[size] = cut_lineage(by_size[size + 1].groupBy(F.substring("run", 2, size).alias("run")).agg(F.count_if(F.col("n") > 0).alias("n")))
    lower = None
    characters = by_size[1].where("n > 0").count()
    for size in range(1, order + 1):
        few = {r.n: r.runs for r in by_size[size].where("n between 1 and 4").groupBy("n").agg(F.count("*").alias("runs")).collect()}
        ones, share = few.get(1, 0), few.get(1, 0) / max(1, few.get(1, 0) + 2 * few.get(2, 0))
        cuts = [k - (k + 1) * share * few.get(k + 1, 0) / few[k] if few.get(k) and ones else 0.5 for k in (1, 2, 3)]
        cuts = [min(max(c, 0.05), k - 0.05) for k, c in enumerate(cuts, 1)]
        cut = F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, cuts[0]).when(F.col("n") == 2, cuts[1]).otherwise(cuts[2])
        seen = by_size[size].select("run", "n", cut.alias("cut"), F.substring("run", 1, size - 1).alias("context"))
        contexts = seen.groupBy("context").agg(F.sum("n").alias("total"), F.sum("cut").alias("left"))
        # A context that trusted text never has leaves everything to the shorter one.
        rows = seen.join(contexts, "context").select(
            "run",
            F.coalesce(F.try_divide(F.col("n") - F.col("cut"), "total"), F.lit(0.0)).alias("own"),
            F.coalesce(F.try_divide("left", "total"), F.lit(1.0)).alias("rest"),
        )
        if lower is None:
            prob = F.col("own") + F.col("rest") / (characters + 1)
        else:
            rows = rows.withColumn("ending", F.substring("run", 2, size - 1)).join(lower.select(F.col("run").alias("ending"), F.col("prob").alias("shorter")), "ending")
            prob = F.col("own") + F.col("rest") * F.col("shorter")
        lower = rows.select("run", prob.alias("prob"))
    return lower.select("run", F.log("prob").alias("log_prob"))


def _score_block(texts: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """Perplexity of each text of one block, whose runs are all in ``known``."""
    letters = np.frombuffer("".join(known["run"]).encode("utf-32-le"), np.uint32)
    keys = _runs(letters, np.arange(ORDER - 1, len(letters), ORDER))
    order = np.argsort(keys)
    keys, values = keys[order], known["log_prob"].to_numpy(np.float64)[order]
    out = [pd.DataFrame({"id": texts["id"].iloc[:0], "lang": texts["lang"].iloc[:0], "perplexity": np.zeros(0)})]
    for part in pieces([texts]):
        _, codes, at, firsts = _laid_out(part["text"].tolist())
        filled = part["text"].str.len().to_numpy() > 0
        code, distinct = pd.factorize(_runs(codes, at))
        # Only the end of an empty text can be missing, and that has no perplexity.
        prob = np.append(values, 0.0)[np.searchsorted(keys, distinct)]
        value = np.exp(-np.add.reduceat(prob[code], firsts) / np.diff(np.append(firsts, len(at))))
        out.append(pd.DataFrame({"id": part["id"], "lang": part["lang"], "perplexity": np.where(filled, value, np.nan)}))
    return pd.concat(out)


def score_quality(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", quantile: float = QUANTILE, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``(id, lang, perplexity, threshold, keep)`` for every row of ``docs``.

    ``trusted`` holds the ids of the documents to learn from; all their text is counted. The
    threshold is the ``quantile`` of the trusted texts' perplexities per language, or over
    all of them for a language (or null) without any. A null or empty text has no
    perplexity and is not kept. Without trusted text nothing can be judged: perplexity and
    threshold are null and every text that is not empty is kept."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    kind = docs.schema[id_col].dataType.simpleString()
    chosen = trusted.select(F.col(id_col).cast(kind).alias("id")).where("id is not null").distinct()
    blocks = 1 + (source.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    # Rows without an id are dealt by their text, so that they do not meet in one block.
    block = F.pmod(F.when(F.col("id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("id")), F.lit(blocks)).alias("block")
    dealt = source.select("*", block)
    texts = dealt.where(F.length("text") > 0).select("id", "text", "block").groupBy("block")
    learned = chosen.select("id", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).groupBy("block")
    runs = cut_lineage(texts.cogroup(learned).applyInPandas(_count_block, "block long, run string, n long"))
    counts = cut_lineage(runs.groupBy("run").agg(F.sum("n").alias("n")))
    if counts.where("n > 0").isEmpty():
        nothing = F.lit(None).cast("double")
        return source.select(F.col("id").alias(id_col), "lang", nothing.alias("perplexity"), nothing.alias("threshold"), F.coalesce(F.length("text") > 0, F.lit(False)).alias("keep"))
    known = runs.select("block", "run").join(kneser_ney(counts), "run").select("block", "run", F.col("log_prob").cast("float").alias("log_prob"))
    scored = dealt.groupBy("block").cogroup(known.groupBy("block")).applyInPandas(_score_block, f"id {kind}, lang string, perplexity double")
    scored = cut_lineage(scored.withColumn("perplexity", F.nanvl("perplexity", F.lit(None).cast("double"))))
    judged = scored.join(chosen, "id", "left_semi").where("perplexity is not null")
    height = F.percentile_approx("perplexity", quantile, 10_000)
    by_language = judged.where("lang is not null").groupBy(F.col("lang").alias("of")).agg(height.alias("own"))
    overall = judged.agg(height.alias("overall"))
    rows = scored.join(by_language, F.col("lang") == F.col("of"), "left").join(F.broadcast(overall), F.lit(True), "left")
    rows = rows.withColumn("threshold", F.coalesce("own", "overall"))
    return rows.select(F.col("id").alias(id_col), "lang", "perplexity", "threshold", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False)).alias("keep"))
