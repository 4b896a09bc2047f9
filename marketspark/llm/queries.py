"""The corpus operators applied to a folder of tables, with the settings used in production.

Each function takes a session and the folder that holds ``documents``, ``labels``, ``pages``,
``embeddings`` and ``benchmark`` as Parquet, works on whole tables and returns its whole result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.llm.decontaminate import find_leaks
from marketspark.llm.exact_copies import exact_copies
from marketspark.llm.filter_audit import audit_filters, failing_keys
from marketspark.llm.fingerprints import edit_likeness
from marketspark.llm.language import identify_language, train_language
from marketspark.llm.mixing import mix_sources
from marketspark.llm.near_duplicates import near_duplicate_classes
from marketspark.llm.perplexity import score_quality
from marketspark.llm.repeats import remove_repeats
from marketspark.llm.sharding import shard_documents
from marketspark.llm.toxicity import score_toxicity, train_toxicity
from marketspark.llm.vector_codes import encode_vectors
from marketspark.llm.warc import archive_pages, read_archives

#: Texts that score at least this much count as toxic.
TOXIC_SCORE = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Fold of a document for held-out tests, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and how alike they are."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three of four folds of the labels."""
    docs = _table(spark, folder, "documents")
    held_out = _fold(4) == 2
    model = train_toxicity(docs, _table(spark, folder, "labels").where(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they are."""
    return edit_likeness(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four of five folds."""
    docs = _table(spark, folder, "documents")
    held_out = _fold(5) == 0
    found = identify_language(docs, train_language(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of the texts labelled as good."""
    return score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels").where("quality = 1"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from the archives it was written to."""
    return read_archives(archive_pages(_table(spark, folder, "pages"))).drop("payload", "url")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from every document, and when."""
    return mix_sources(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to."""
    return near_duplicate_classes(_table(spark, folder, "documents"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return remove_repeats(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    return shard_documents(_table(spark, folder, "documents"))


def filter_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, in every order in which they can run."""
    return audit_filters(*failing_keys(_table(spark, folder, "documents"), _table(spark, folder, "labels")))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which document with the same text stays."""
    return exact_copies(_table(spark, folder, "documents"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding, and how far it lies from what the code stands for."""
    return encode_vectors(_table(spark, folder, "embeddings"))
