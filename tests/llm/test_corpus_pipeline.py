"""The whole pipeline on a small made-up corpus."""

import os

import pytest

import corpus_pipeline
from test_text_operators import made_up

CLASHING = ["size", "key", "target", "copies", "k", "ratios", "score", "kept"]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good texts, a near copy, a repeated row, a benchmark leak, junk and empty texts, with
    columns whose names the stages use as well."""
    root = str(tmp_path_factory.mktemp("corpus"))
    texts = {k: made_up(k, 150, "ab") for k in range(60)}
    item = made_up(900, 40, "ab")
    texts |= {100: texts[3].replace(texts[3].split()[70], "other", 1), 101: f"{texts[7][:300]} {item} {texts[8][:300]}", 102: None, 103: "", 104: "too short"}
    rows = [(i, t, "ab"[i % 2] if i % 5 else None, *[f"{c}{i}" for c in CLASHING]) for i, t in texts.items()]
    schema = "doc_id long, text string, source string, " + ", ".join(f"`{c}` string" for c in CLASHING)
    spark.createDataFrame([*rows, rows[9], rows[9]], schema).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_each_stage_drops_only_what_it_should(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    left = [sorted(range(60)) + [9, 9, 100, 101], [*range(60), 101], [*range(60)]]
    for (name, stage), expected in zip(corpus_pipeline.STAGES[:3], left):
        docs = stage(spark, docs, corpus)
        assert sorted(r["doc_id"] for r in docs.select("doc_id").collect()) == sorted(expected), name
    mixed = corpus_pipeline.mix_to_weights(spark, docs, corpus)
    assert mixed.columns == docs.columns
    assert all(r[c] == f"{c}{r['doc_id']}" for r in mixed.collect() for c in CLASHING)


def test_the_pipeline_ends_in_token_files(spark, corpus):
    assert os.environ["TOKENIZER_DIR"]
    tokens = corpus_pipeline.run(spark, corpus).collect()
    assert {r["doc_id"] for r in tokens} <= set(range(60)) and min(r["n_tokens"] for r in tokens) > 150
    starts = sorted((r["start"], r["n_tokens"]) for r in tokens)
    assert all(a + n == b for (a, n), (b, _) in zip(starts, starts[1:]))


def test_an_empty_corpus_passes_through(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, corpus).count() == 0
