"""Mixing, sharding and token files on whole corpora."""

import os
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from larder.llm import mixing, queries, sharding, token_files


def mix(docs):
    return mixing.mix_sources(docs, (5, 2, 1), size=F.col("words"), quality=F.lit(1.0), identity=["doc_id"])


def test_mix_meets_targets_within_three_epochs(spark):
    rows = [(i, "abc"[min(2, i % 7)] if i % 11 else None, 1 + i % 50) for i in range(2000)]
    mixed = mix(spark.createDataFrame(rows, "doc_id long, source string, words long")).toPandas()
    by_source = mixed.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"), size=("source_size", "first"))
    assert (abs(by_source.target - by_source.taken) < 1).all()
    assert (by_source.target <= 3 * by_source["size"]).all() and abs(by_source.target.sum() - mixed["size"].sum()) < 1e-6
    assert (mixed.taken <= 3 * mixed["size"]).all()


def test_mix_of_odd_tables(spark, odd_docs, no_docs):
    sized = odd_docs.withColumn("words", F.coalesce(F.length("text"), F.lit(0)).cast("long"))
    assert mix(sized).count() == odd_docs.count()
    assert mixing.repeat_by_mix(mix(sized)).count() >= 1
    assert mix(no_docs.withColumn("words", F.lit(1).cast("long"))).count() == 0


def test_mix_of_documents_without_characters(odd_docs, scratch):
    odd_docs.write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in queries.mix_documents(odd_docs.sparkSession, scratch).collect()}
    assert len(rows) == odd_docs.count()
    assert (rows[0].taken, rows[1].taken, rows[2].taken) == (0, 0, 0)
    assert sum(r.taken for r in rows.values()) == sum(r["size"] for r in rows.values()) == 5007


def test_shards_have_equal_bytes_and_whole_groups(spark, odd_docs, no_docs):
    rows = [(i, f"text {i if i % 3 else 0} " * (1 + i % 9)) for i in range(3000)]
    placed = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 5).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 5 and sizes.max() < 1.02 * sizes.min()
    assert (placed.groupby("text_crc32").shard.nunique() == 1).all()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in placed.groupby("shard").slot)
    assert sharding.shard_documents(odd_docs, 8).count() == odd_docs.count()
    assert sharding.shard_documents(no_docs, 8).count() == 0


def test_token_files_match_the_tokenizer(spark, odd_docs, no_docs, scratch):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["It's 'tis, ÉCOLE é <|endoftext|> 12a»…", "a b c", *[r["text"] or "" for r in odd_docs.collect()]]
    docs = spark.createDataFrame([(9 - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    token_files.write_token_files(docs, f"{scratch}/tokens", file, end_id=2)
    start, expected = 0, []
    for i, text in sorted((9 - i, t) for i, t in enumerate(texts)):
        ids = np.array(Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids + [2], "<u4")
        expected.append((i, start, len(ids), crc32(ids)))
        start += len(ids)
    assert sorted(map(tuple, token_files.read_token_files(spark, f"{scratch}/tokens").collect())) == expected
    token_files.write_token_files(no_docs, f"{scratch}/none", file, end_id=2)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0
