"""From raw documents to token files, in five stages.

Each stage works on everything that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import decontamination, mixing, near_dedup, quality, queries
from larder.llm.storage import saved
from larder.llm.words import word_count
from larder.sources.catalog import load


def _packed(docs: DataFrame, *columns: str) -> DataFrame:
    """The named columns, and the whole row in one column that no stage touches."""
    return docs.select(*columns, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules or read like toxic ones.

    Null, empty and very short texts fail.
    """
    labels = load(spark, root, "labels")
    scored = quality.score_documents(_packed(docs, "doc_id", "text"), queries.trusted_documents(labels), labels=labels)
    return scored.filter("kept").select("_row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates.

    Rows with one doc_id are one document, of which one row stays.
    """
    kept = near_dedup.group_near_duplicates(docs.select("doc_id", "text")).filter("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item; those without text stay."""
    return decontamination.remove_contaminated(docs, load(spark, root, "benchmark")).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or thin out sources until they have their target shares.

    Documents without a source are a source of their own; all columns of a repeated
    document repeat.
    """
    prepared = _packed(docs.withColumns({"_words": word_count("text"), "_quality": queries.clean_share(), "_digest": F.xxhash64("text")}), "doc_id", "source", "_words", "_quality", "_digest")
    mixed = mixing.mix_sources(prepared, queries.MIX_WEIGHTS, size=F.col("_words"), quality=F.col("_quality"), identity=["doc_id", "_digest"])
    return mixing.repeat_by_mix(mixed).select(*[F.col(f"_row.`{c}`") for c in docs.columns])


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the corpus as token files and list what they hold."""
    return queries.encode_corpus(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table; returns the last one's result."""
    docs = load(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
