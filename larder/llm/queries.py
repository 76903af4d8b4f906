"""Corpus operations applied to whole tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import decontamination, lexical_search, license_scan, line_dedup, main_text, manifest, mixing, near_dedup, quality, sharding, substrings, token_files, unit_dedup
from larder.llm.words import count_characters, word_count
from larder.session import new_run_dir
from larder.sources.catalog import load

MIX_WEIGHTS = (5, 2, 1)
SHARDS = 8
VOCABULARY = "word_bpe_49k.json"
END_ID = 2


def clean_share(text: str = "text") -> Column:
    """Sampling weight of a document: the share of its characters that aren't
    symbols typical of markup and spam, 0.05 at least; 1 without any characters."""
    symbols = count_characters(text, "#*$%&|<>!")
    return F.greatest(F.lit(0.05), F.coalesce(1 - F.try_divide(symbols, F.char_length(text)), F.lit(1.0)))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Mix the documents' sources 5 : 2 : 1 in turn, at most three epochs each.

    One row per document: doc_id, size, source_size, target, taken.
    """
    docs = load(spark, root, "documents").select("doc_id", "source", "text")
    sized = docs.select("doc_id", "source", word_count("text").alias("words"), clean_share().alias("quality"), F.xxhash64("text").alias("digest"))
    mixed = mixing.mix_sources(sized, MIX_WEIGHTS, size=F.col("words"), quality=F.col("quality"), identity=["doc_id", "digest"])
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Put the documents into 8 shards of near-equal bytes, equal texts together.

    One row per document: doc_id, size, text_crc32, law, shard, slot, grown_shard.
    """
    placed = sharding.shard_documents(load(spark, root, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def find_leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, with the place of each passage.

    One row per passage: doc_id, item_id, start, length, edits.
    """
    return decontamination.find_benchmark_passages(load(spark, root, "documents"), load(spark, root, "benchmark"))


def find_repeated_units(spark: SparkSession, root: str) -> DataFrame:
    """Lines and long sentences that an earlier document already has.

    One row per removed unit: doc_id, start, length, first_doc_id.
    """
    return unit_dedup.repeated_units(load(spark, root, "documents"))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Documents that people judged good and harmless."""
    return labels.filter("quality = 1 AND toxic = 0").select("doc_id")


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measure every document and keep those that read like trusted text.

    One row per document: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, score.
    """
    docs = load(spark, root, "documents").select("doc_id", "text")
    labels = load(spark, root, "labels")
    return quality.score_documents(docs, trusted_documents(labels), labels=labels).drop("text")


def remove_repeated_substrings(spark: SparkSession, root: str) -> DataFrame:
    """Cut strings of 200 bytes that occur at any other place out of all documents.

    One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256.
    """
    return substrings.remove_repeats(load(spark, root, "documents")).drop("kept")


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group documents that share at least 85% of their 3-word shingles.

    One row per document: doc_id, n_shingles, component_id, kept.
    """
    return near_dedup.group_near_duplicates(load(spark, root, "documents"), words=3, similarity=0.85)


def extract_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Extract the article of every web page; page_id, url, text, n_chars."""
    return main_text.extract_main_text(load(spark, root, "pages").select("page_id", "url", "html"))


def encode_corpus(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Write documents as token files in the shared folder and read them back.

    The tokenizer is looked up in the folder, by default that in TOKENIZER_DIR.
    """
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    path = f"{new_run_dir(docs.sparkSession, 'tokens')}/records"
    token_files.write_token_files(docs, path, os.path.join(folder, VOCABULARY), END_ID)
    return token_files.read_token_files(docs.sparkSession, path)


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document and describe what its token files hold.

    One row per document: doc_id, start, n_tokens, ids_crc32.
    """
    return encode_corpus(load(spark, root, "documents"))


def find_near_duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that an earlier line says exactly or but for one edit per 20 characters.

    One row per repeated line: doc_id, line_no, first_doc_id, first_line_no,
    distance.
    """
    return line_dedup.repeated_lines(load(spark, root, "documents"))


def search_for_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents closest in wording to each benchmark item.

    One row per item and document: item_id, rank, doc_id, score.
    """
    return lexical_search.search_documents(load(spark, root, "documents"), load(spark, root, "benchmark"))


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences that the documents name or quote.

    One row per document: doc_id, n_words, n_base, first_word, last_word,
    base_labels, labels, score.
    """
    return license_scan.scan_licenses(load(spark, root, "documents"))


def prove_documents(spark: SparkSession, root: str) -> DataFrame:
    """Build the manifest of the documents and check a partly altered copy against it.

    In every fifth document or so, by the checksum of its id, the copy's text has lost its
    capitals.  One row per document: doc_id, leaf, subroot, root, proof_sha256,
    folded_root, verified.
    """
    docs = load(spark, root, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    altered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return manifest.prove_documents(docs, fields, [*fields[:-1], F.when(altered, lowered).otherwise(F.col("text"))])
